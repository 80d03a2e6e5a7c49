from pyspark.sql import functions as F

from reviewlens.operators.prepare import dedup_reviews, preprocess_reviews, prior_history, review_time_fields
from reviewlens.operators.summaries import dedup_summary
from reviewlens.schemas import CANONICAL

CANON = "review_id string, product_id string, review_title string, review_text string, rating double, timestamp bigint, helpful_votes bigint, verified_purchase boolean"


def _canon(spark, rows):
    return spark.createDataFrame(rows, CANON)


def test_dedup_keeps_most_helpful_and_is_order_independent(spark):
    # Made-up copies of reviews: vote bumps, an edited title, a null vote and null ids.
    rows = [
        ("r1", "p", "t", "x", 5.0, 1, 1, True),
        ("r1", "p", "t", "x", 5.0, 1, 9, True),
        ("r1", "p", "t", "x", 5.0, 1, 4, True),
        ("r2", "p", "a", "y", 5.0, 1, 3, True),
        ("r2", "p", "edited", "y", 5.0, 1, 3, True),
        ("r3", "p", "t", "z", 1.0, 1, None, True),
        ("r3", "p", "t", "z", 2.0, 1, 0, True),
        (None, "p", "t", "n1", 1.0, 1, 1, True),
        (None, "p", "t", "n2", 1.0, 1, 2, True),
    ]
    a = dedup_reviews(_canon(spark, rows)).collect()
    b = dedup_reviews(_canon(spark, list(reversed(rows))).repartition(5)).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    by_id = {r.review_id: r for r in a}
    assert len(a) == 4
    assert by_id["r1"].helpful_votes == 9
    assert by_id["r3"].helpful_votes == 0
    assert by_id[None].review_text == "n2"
    assert dedup_reviews(_canon(spark, rows)).columns == CANONICAL.fieldNames()


def _history(spark, rows, bucket_ms=86_400_000):
    df = spark.createDataFrame(rows, "review_id string, product_id string, timestamp bigint, rating double")
    out = prior_history(df, bucket_ms=bucket_ms).collect()
    return {r.review_id: (r.product_prior_review_count, r.product_prior_average_rating) for r in out}


def test_history_strictly_earlier_with_ties(spark):
    rows = [("a", "p", 1000, 5.0), ("b", "p", 2000, 3.0), ("c", "p", 2000, 4.0), ("d", "p", 3000, 2.0), ("e", "q", 1, 1.0)]
    for bucket in (86_400_000, 1000, 1):
        got = _history(spark, rows, bucket)
        assert got == {"a": (0, None), "b": (1, 5.0), "c": (1, 5.0), "d": (3, 4.0), "e": (0, None)}


def test_history_null_timestamps_and_ratings(spark):
    rows = [("n1", "p", None, 1.0), ("n2", "p", None, 2.0), ("x", "p", 1, 3.0), ("y", "p", 1, None), ("z", "p", 2, 5.0)]
    for bucket in (86_400_000, 1):
        got = _history(spark, rows, bucket)
        assert got["n1"] == (2, 1.5) and got["n2"] == (2, 1.5)
        assert got["x"] == (2, 1.5) and got["y"] == (2, 1.5)
        assert got["z"] == (4, 2.0)


def test_history_matches_brute_force_across_buckets(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for i in range(300):
        ts = rnd.choice([None] + [rnd.randrange(0, 10 * 86_400_000, 3_600_000) for _ in range(5)])
        rating = rnd.choice([None, 1.0, 2.0, 3.0, 4.0, 5.0])
        rows.append((f"r{i}", rnd.choice(["p", "q", "hot", "hot", "hot"]), ts, rating))
    got = _history(spark, rows)
    for rid, prod, ts, _ in rows:
        seen = [
            r for r in rows
            if r[1] == prod and (r[2] is None or (ts is not None and r[2] < ts))
        ]
        ratings = [r[3] for r in seen if r[3] is not None]
        mean = sum(ratings) / len(ratings) if ratings else None
        n, avg = got[rid]
        assert n == len(seen)
        assert (avg is None and mean is None) or abs(avg - mean) < 1e-9


def test_time_fields_ignore_session_zone(spark):
    df = spark.createDataFrame([(1704153599000,), (None,)], "timestamp bigint")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows = review_time_fields(df).select(F.col("review_date").cast("string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [r[0] for r in rows] == ["2024-01-01", None]


def test_preprocess_drops_blank_before_history(spark):
    rows = [
        ("blank", "p", "t", "<br /><br />", 5.0, 1000, 0, True),
        ("ok", "p", "t", "Sound<br>good", 4.0, 2000, 0, True),
    ]
    out = preprocess_reviews(_canon(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert r.review_id == "ok" and r.cleaned_review_text == "Sound good"
    assert r.product_prior_review_count == 0 and r.product_prior_average_rating is None
    assert r.review_text == "Sound<br>good"


def test_cleaning_the_cleaned_text_changes_nothing(spark):
    from reviewlens.operators.prepare import clean_text

    df = spark.createDataFrame([("a", "x<br/>  y\t"), ("b", "<br>")], "review_id string, review_text string")
    once = clean_text(df)
    twice = clean_text(once, source="cleaned_review_text")
    assert twice.columns == once.columns
    assert [tuple(r) for r in twice.collect()] == [tuple(r) for r in once.collect()] == [("a", "x<br/>  y\t", "x y")]


def test_dedup_summary_deals_out_a_hot_product_by_review(spark):
    rows = [("p", f"r{i % 7}", i % 3 or None) for i in range(40)] + [("p", "once", None), ("p", "null", None), ("p", "null", None)]
    reviews = spark.createDataFrame(rows, "product_id string, review_id string, helpful_votes bigint").repartition(8, "product_id")
    summary = dedup_summary(reviews)
    # The given partitioning, then one exchange by review and one by product.
    assert summary._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 3
    assert [tuple(r) for r in summary.collect()] == [("p", 43, 9, 8, 34, 7)]
