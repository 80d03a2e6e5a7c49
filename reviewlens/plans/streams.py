"""Streaming jobs run to completion over the files available now: ``(spark, data_dir)``.

Each call streams the reviews of a data folder through a fresh run folder under the
session's checkpoint root and returns the resulting table.  Pointing the same functions in
:mod:`reviewlens.streaming` at a landing folder and a fixed run folder gives a long-running
job that resumes after restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators.ingest import canonical_reviews, reviews_in_scope
from reviewlens.operators.prepare import prior_history
from reviewlens.plans import tables
from reviewlens.schemas import CANONICAL_COLUMNS
from reviewlens.streaming import reviews as RS
from reviewlens.streaming import windows as WS
from reviewlens.streaming.sources import StreamFolders, review_stream, run_available
from reviewlens.workspace import new_run_folder


def _landing(data_dir: str) -> str:
    return tables.table_path(data_dir, "reviews")


def ingest_stream(spark: SparkSession, landing: str, eligible_ids: DataFrame, folders: StreamFolders):
    """Canonical reviews appended to a Parquet file sink; the sink's log makes it exactly-once."""
    canon = canonical_reviews(reviews_in_scope(review_stream(spark, landing), eligible_ids))
    return (
        canon.writeStream.format("parquet")
        .option("checkpointLocation", folders.checkpoint)
        .option("path", folders.rows)
        .outputMode("append")
    )


def stream_ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest review files as they land into canonical reviews."""
    folders = StreamFolders(new_run_folder(spark, "stream-ingest"))
    run_available(ingest_stream(spark, _landing(data_dir), tables.eligible(spark, data_dir), folders))
    return spark.read.parquet(folders.rows).select(*CANONICAL_COLUMNS)


def _labeling_run(spark: SparkSession, data_dir: str, name: str) -> StreamFolders:
    folders = StreamFolders(new_run_folder(spark, name))
    writer = RS.start_labeling_stream(
        spark, _landing(data_dir), tables.eligible(spark, data_dir), folders.rows, folders.checkpoint
    )
    run_available(writer)
    return folders


def _counts_run(spark: SparkSession, data_dir: str, name: str, count_keys: list[str]) -> StreamFolders:
    folders = StreamFolders(new_run_folder(spark, name))
    writer = RS.start_counts_stream(
        spark, _landing(data_dir), tables.eligible(spark, data_dir), folders.counts, folders.checkpoint, count_keys
    )
    run_available(writer)
    return folders


def stream_dedup_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most helpful version of every review id, kept by a stateful stream."""
    folders = _labeling_run(spark, data_dir, "stream-dedup")
    return RS.current_versions(spark, folders.rows).select(*CANONICAL_COLUMNS)


def stream_weak_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weak labels kept equal to a batch run while review files land."""
    folders = _labeling_run(spark, data_dir, "stream-labels")
    current = RS.current_versions(spark, folders.rows).filter(F.col("outcome").isNotNull())
    return current.select("review_id", "product_id", "cleaned_review_text", "rating", "weak_label", "weak_label_status")


def stream_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running distinct-review counts per outcome, moved (not double counted) on re-crawls."""
    folders = _counts_run(spark, data_dir, "stream-counts", ["outcome"])
    return RS.current_counts(spark, folders.counts).select("outcome", "reviews")


def daily_status_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per posting day and outcome, counts updated when late reviews arrive."""
    folders = _counts_run(spark, data_dir, "stream-daily", ["review_date", "outcome"])
    return RS.current_counts(spark, folders.counts).select("review_date", "outcome", "reviews")


def late_review_window_counts(spark: SparkSession, data_dir: str, lateness: str = "30 days") -> DataFrame:
    """Daily event-time counts of raw reviews; rows later than the lateness bound are dropped."""
    folders = StreamFolders(new_run_folder(spark, "stream-windows"))
    counts = WS.daily_event_counts(review_stream(spark, _landing(data_dir)), lateness)
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", folders.checkpoint)
        .foreachBatch(WS.WindowBatchWriter(folders.rows))
    )
    run_available(writer)
    return WS.current_windows(spark, folders.rows)


class HistoryBatchWriter(RS.RowsWriter):
    """After writing a batch's versions, recompute history for the products it touched."""

    def __init__(self, rows_path: str, history_path: str):
        super().__init__(rows_path)
        self.history_path = history_path

    def __call__(self, emitted: DataFrame, batch_id: int) -> None:
        super().__call__(emitted, batch_id)
        spark = emitted.sparkSession
        touched = spark.read.parquet(f"{self.rows_path}/batch={batch_id}").select("product_id").distinct()
        # Only the touched products' versions are deduplicated and re-scored.
        versions = spark.read.schema(RS.VERSION).parquet(self.rows_path).join(touched, "product_id", "left_semi")
        current = RS.dedup_reviews(versions, RS.CANONICAL_COLUMNS).filter(F.col("outcome").isNotNull())
        affected = current
        hist = prior_history(affected).select(
            "review_id",
            "product_id",
            "timestamp",
            "rating",
            "product_prior_review_count",
            "product_prior_average_rating",
        )
        hist.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{self.history_path}/batch={batch_id}"
        )


def stream_prior_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-in-time product history kept current as reviews, late ones included, stream in.

    Each batch recomputes history only for the products it touched; a review's current
    features are those of the latest batch that touched its product.
    """
    folders = StreamFolders(new_run_folder(spark, "stream-history"))
    raw = review_stream(spark, _landing(data_dir))
    emitted = RS.winners(RS.versions(raw, tables.eligible(spark, data_dir)))
    writer = (
        emitted.writeStream.outputMode("update")
        .option("checkpointLocation", folders.checkpoint)
        .foreachBatch(HistoryBatchWriter(folders.rows, folders.history))
    )
    run_available(writer)
    hist = spark.read.parquet(folders.history)
    current = RS.current_versions(spark, folders.rows).filter(F.col("outcome").isNotNull()).select("review_id")
    last = hist.groupBy("product_id").agg(F.max("batch").alias("batch"))
    newest = hist.join(last, ["product_id", "batch"], "left_semi").drop("batch")
    return newest.join(current, "review_id", "left_semi")
