"""Rows are matched with large sets of keys while most of them stay where they are."""

import pytest
from pyspark.sql import functions as F

from reviewlens.operators.ingest import canonical_reviews, ingest_reviews, reviews_in_scope
from reviewlens.operators.keysets import having, lacking, set_apart
from reviewlens.operators.prepare import dedup_reviews, dedup_stored
from reviewlens.schemas import CANONICAL, RAW_PRODUCTS, RAW_REVIEWS


@pytest.fixture(scope="module")
def rows(spark):
    """20,000 made-up rows, every tenth without an id and every id twice."""
    number = F.col("id") % 10_000
    return spark.range(20_000).select("id", F.when(number % 10 > 0, F.sha2(number.cast("string"), 256)).alias("key"))


def test_few_other_rows_pass_and_none_is_lost(rows):
    keys = rows.where("id < 1000").select("key").distinct()
    maybe, others = set_apart(rows, keys, "key")
    assert 2_000 <= maybe.where("key IS NOT NULL").count() + 200 <= 2_100
    assert maybe.where("key IS NULL").count() == 2_000
    assert maybe.count() + others.count() == 20_000
    assert others.join(keys, "key", "left_semi").isEmpty()


@pytest.mark.parametrize("chosen", ["id < 0", "id < 1000", "id < 1000 AND key IS NOT NULL", "true"])
def test_matches_equal_plain_joins(rows, chosen):
    keys = rows.where(chosen).select("key").distinct()
    for found, how in ((having, "left_semi"), (lacking, "left_anti")):
        got = {r.id for r in found(rows, keys, "key").collect()}
        assert got == {r.id for r in rows.join(keys, "key", how).collect()}


def test_stored_tables_are_deduplicated_alike(spark):
    """Made-up reviews: ids occur once, twice, as exact copies, with equal votes, or are null."""
    ids = [("a", 1), ("a", 2), ("b", None), ("b", 0), ("c", 3), ("d", 1), ("d", 1), (None, 1), (None, 2), ("e", None)]
    rows = [(i, "B000000001", "t", f"text {n % 6}", 5.0, n, votes, True) for n, (i, votes) in enumerate(ids)]
    table = spark.createDataFrame(rows + rows[4:6], CANONICAL)
    assert sorted(map(str, dedup_stored(table).collect())) == sorted(map(str, dedup_reviews(table).collect()))


def test_ingest_joins_no_review_of_an_eligible_product(spark):
    """Made-up listings and reviews; without small tables to broadcast, a plain join would shuffle every review."""
    listed = [(f"B{n:09d}", "Headphones & Earbuds" if n % 4 else "Cables") for n in range(400)]
    products = spark.createDataFrame([(i, None, "headphones", None, None, None, None, [c], []) for i, c in listed], RAW_PRODUCTS)
    reviewed = [f"B{n % 500:09d}" for n in range(5_000)]
    reviews = spark.createDataFrame([(5.0, "t", f"x{n}", None, i, i, "u", n, 0, True) for n, i in enumerate(reviewed)], RAW_REVIEWS)
    got = ingest_reviews(products, reviews)
    eligible = products.where(F.array_contains("categories", "Headphones & Earbuds")).select("parent_asin")
    want = canonical_reviews(reviews_in_scope(reviews, eligible))
    assert sorted(r.review_id for r in got.collect()) == sorted(r.review_id for r in want.collect())
    assert got.count() == 3_000
    lost = reviews.select("parent_asin").distinct().join(eligible, "parent_asin", "left_anti")
    assert set_apart(reviews, lost, "parent_asin")[1].count() > 2_900
