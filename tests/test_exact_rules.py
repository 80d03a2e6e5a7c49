"""Cases with expected values worked out by hand."""

import datetime
import os

from reviewlens.functions.catalog_predicates import title_match
from reviewlens.operators import audit, sampling, summaries
from reviewlens.streaming.sources import review_stream


def test_split_shares_ties_by_label_name(spark):
    counts = spark.createDataFrame([("A", 7), ("B", 2), ("C", 6)], "weak_label string, n_c long")
    assert {r.weak_label: r.v_c for r in sampling.split_quotas(counts).collect()} == {"A": 2, "B": 0, "C": 1}


def test_sheet_checks_count_white_space_and_missing_columns(spark):
    # Made-up sheet without the notes column.
    rows = [(1, "a", "t", 5.0, "\t\n"), (2, "b", "t", 5.0, "OTHER"), (2, None, "t", 5.0, "other"), (None, None, "t", 5.0, None)]
    sheet = spark.createDataFrame(
        rows, "annotation_id long, review_id string, cleaned_review_text string, rating double, human_label string"
    )
    found = {r.check: r.violations for r in audit.validate_annotations(sheet, expected_rows=4).collect()}
    assert found == {
        "missing_columns": 1,
        "row_count": 0,
        "repeated_annotation_id": 2,
        "repeated_review_id": 2,
        "blank_label": 2,
        "invalid_label": 1,
    }


def test_months_are_those_of_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = spark.createDataFrame([("B0", 1704070800000)], "parent_asin string, timestamp long")
        assert summaries.hot_products_monthly(rows).first().month == datetime.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_reviewers_are_counted_exactly(spark):
    rows = [("p", f"u{i % 1500}") for i in range(3000)] + [("p", None), ("q", None)]
    found = summaries.reviewers_per_product(spark.createDataFrame(rows, "parent_asin string, user_id string"))
    assert {r.parent_asin: (r.reviewers, r.rows) for r in found.collect()} == {"p": (1500, 3001), "q": (0, 1)}


def test_streaming_one_file_leaves_older_copies_below_it_alone(spark, scratch):
    rows = spark.range(1).selectExpr("'B0' AS parent_asin").coalesce(1)
    for folder in ("", "old/"):
        rows.write.parquet(f"{scratch}/{folder}written")
        part = next(f for f in os.listdir(f"{scratch}/{folder}written") if f.endswith(".parquet"))
        os.rename(f"{scratch}/{folder}written/{part}", f"{scratch}/{folder}reviews.parquet")
    stream = review_stream(spark, f"{scratch}/reviews.parquet").select("parent_asin").writeStream
    stream = stream.option("checkpointLocation", f"{scratch}/state").trigger(availableNow=True)
    stream.start(f"{scratch}/seen", format="parquet").awaitTermination()
    assert spark.read.parquet(f"{scratch}/seen").count() == 1


def test_titles_match_terms_in_any_case(spark):
    rows = spark.createDataFrame([("New EarBuds!",), ("xearbuds",), ("earbuds5",), (None,)], "title string")
    assert [r[0] for r in rows.select(title_match(rows.title)).collect()] == [True, False, False, False]
