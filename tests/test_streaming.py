"""Streams over files that land in several drops, with restarts, equal the batch results."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from reviewlens.operators.catalog import eligible_products
from reviewlens.operators.ingest import ingest_reviews
from reviewlens.operators.prepare import dedup_reviews, preprocess_reviews
from reviewlens.operators.summaries import complaint_class_counts
from reviewlens.operators.weak import add_weak_labels
from reviewlens.plans import streams
from reviewlens.plans.compare import diff
from reviewlens.schemas import CANONICAL_COLUMNS, RAW_REVIEWS
from reviewlens.streaming import reviews as RS
from reviewlens.streaming import windows as WS
from reviewlens.streaming.sources import StreamFolders, review_stream, run_available


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    products = spark.read.parquet(f"{folder}/products.parquet")
    raw = spark.read.schema(RAW_REVIEWS).parquet(f"{folder}/reviews.parquet")
    # Split the rows into four drops; re-crawls land in later drops than their originals.
    rows = raw.withColumn("__pos", F.monotonically_increasing_id())
    return products, rows


def _land(spark, rows, landing, drop):
    part = rows.filter(F.col("__pos") % 4 == drop).drop("__pos")
    part.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, f"drop={drop}"))


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_labeling_stream_with_restarts_matches_batch(spark, inputs, scratch):
    products, rows = inputs
    eligible = eligible_products(products)
    landing = os.path.join(scratch, "landing")
    labels = StreamFolders(os.path.join(scratch, "labels"))
    counts = StreamFolders(os.path.join(scratch, "counts"))

    def run_both():
        run_available(RS.start_labeling_stream(spark, landing, eligible, labels.rows, labels.checkpoint))
        run_available(RS.start_counts_stream(spark, landing, eligible, counts.counts, counts.checkpoint, ["outcome"]))

    for drop in range(4):
        _land(spark, rows, landing, drop)
        run_both()
    # A restart with nothing new changes nothing.
    run_both()

    raw = rows.drop("__pos")
    canon = ingest_reviews(products, raw)
    assert not diff(_rows(RS.current_versions(spark, labels.rows).select(*CANONICAL_COLUMNS)), _rows(dedup_reviews(canon)))
    labeled = add_weak_labels(preprocess_reviews(canon))
    want = labeled.select("review_id", "weak_label", "weak_label_status")
    got = RS.current_versions(spark, labels.rows).filter("outcome IS NOT NULL").select(
        "review_id", "weak_label", "weak_label_status"
    )
    assert not diff(_rows(got), _rows(want))
    assert not diff(_rows(RS.current_counts(spark, counts.counts)), _rows(complaint_class_counts(labeled)))


def test_replayed_batch_does_not_double_count(spark, inputs, scratch):
    products, rows = inputs
    eligible = eligible_products(products)
    counts = os.path.join(scratch, "counts")
    writer = RS.CountsWriter(counts, ["outcome"])
    changes = (
        RS.versions(rows.drop("__pos"), eligible)
        .dropDuplicates(["review_id"])
        .select("review_id", "helpful_votes", "tie", "outcome", "review_date")
        .withColumn("old_outcome", F.lit(None).cast("string"))
        .withColumn("old_date", F.lit(None).cast("date"))
    )
    writer(changes, 0)
    first = _rows(RS.current_counts(spark, counts))
    writer(changes, 0)
    assert not diff(_rows(RS.current_counts(spark, counts)), first)
    moved = changes.limit(3).withColumn("old_outcome", F.col("outcome")).withColumn("outcome", F.lit("CONFLICT"))
    writer(moved, 1)
    after = {r.outcome: r.reviews for r in RS.current_counts(spark, counts).collect()}
    before = {r.outcome: r.reviews for r in spark.createDataFrame(first, "outcome string, reviews bigint").collect()}
    assert sum(after.values()) == sum(before.values())


def test_ingest_stream_exactly_once_across_restarts(spark, inputs, scratch):
    products, rows = inputs
    landing = os.path.join(scratch, "landing")
    folders = StreamFolders(os.path.join(scratch, "run"))
    for drop in range(4):
        _land(spark, rows, landing, drop)
        run_available(streams.ingest_stream(spark, landing, eligible_products(products), folders))
        run_available(streams.ingest_stream(spark, landing, eligible_products(products), folders))
    got = spark.read.parquet(folders.rows).select(*CANONICAL_COLUMNS)
    assert not diff(_rows(got), _rows(ingest_reviews(products, rows.drop("__pos"))))


def test_late_rows_beyond_the_bound_are_dropped(spark, scratch):
    day = 86_400_000
    landing = os.path.join(scratch, "landing")
    base = [(5.0, "t", "x", None, "a", "p", "u", 100 * day + i, 0, True) for i in range(3)]
    spark.createDataFrame(base, RAW_REVIEWS).write.parquet(os.path.join(landing, "f1"))
    folders = StreamFolders(os.path.join(scratch, "run"))

    def run():
        counts = WS.daily_event_counts(review_stream(spark, landing), "2 days")
        run_available(
            counts.writeStream.outputMode("update")
            .option("checkpointLocation", folders.checkpoint)
            .foreachBatch(WS.WindowBatchWriter(folders.rows))
        )

    run()
    late = [(5.0, "t", "x", None, "a", "p", "u", 99 * day, 0, True), (5.0, "t", "x", None, "a", "p", "u", 50 * day, 0, True)]
    spark.createDataFrame(late, RAW_REVIEWS).write.parquet(os.path.join(landing, "f2"))
    run()
    got = {r.window_start.date().isoformat(): r.reviews for r in WS.current_windows(spark, folders.rows).collect()}
    assert got == {"1970-04-11": 3, "1970-04-10": 1}


def test_counts_move_with_late_winners(spark, scratch):
    """Made-up versions: outcomes and days follow the best version of an id over all batches, replays included."""
    schema = "review_id string, helpful_votes bigint, tie string, outcome string, review_date date"
    day, counts = datetime.date(2020, 1, 2), os.path.join(scratch, "counts")
    batches = [
        [("a", 1, "t2", "ABSTAIN", day), ("a", None, "t1", "CONFLICT", day), ("b", None, "t5", "ABSTAIN", None)],
        [("a", 1, "t3", "CONFLICT", day), ("b", None, "t4", None, None), ("c", 0, "t1", "ABSTAIN", day)],
        [("a", 2, "t9", "CONFLICT", day), ("b", 0, "t9", "CONFLICT", None), ("d", 0, "t1", None, day)],
    ]
    want = [
        {(day, "ABSTAIN"): 1, (None, "ABSTAIN"): 1},
        {(day, "ABSTAIN"): 2},
        {(day, "ABSTAIN"): 1, (day, "CONFLICT"): 1, (None, "CONFLICT"): 1},
    ]
    writer = RS.OutcomesWriter(counts, ["review_date", "outcome"])
    for number, rows in enumerate(batches):
        for _ in range(2):
            writer(spark.createDataFrame(rows, schema), number)
            found = RS.current_counts(spark, counts).collect()
            assert {(r.review_date, r.outcome): r.reviews for r in found} == want[number]


def test_outcome_counts_need_no_python_per_review(spark, inputs):
    products, rows = inputs
    best = RS.best_versions(RS.versions(rows.drop("__pos"), eligible_products(products)))
    changes = RS.outcome_changes(best, best.where("review_id < '8'"))
    assert "Pandas" not in changes._jdf.queryExecution().executedPlan().toString()
    assert changes.count() == best.where("review_id >= '8'").count() > 0
    assert changes.where("old_outcome IS NOT NULL").isEmpty()
