"""Event-time daily review counts with a lateness bound.

Rows are counted per UTC day of their posting time.  The watermark trails the largest
posting time seen by ``lateness``; a row older than the watermark when it arrives is dropped
and its day's state is released, so state is bounded by the lateness window.  Updated day
counts are written per batch id (idempotent on replay); the latest version of a day wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def daily_event_counts(raw: DataFrame, lateness: str = "30 days") -> DataFrame:
    events = raw.select(F.timestamp_millis("timestamp").alias("event_time")).filter(F.col("event_time").isNotNull())
    return (
        events.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day"))
        .agg(F.count(F.lit(1)).alias("reviews"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "reviews",
        )
    )


class WindowBatchWriter:
    def __init__(self, path: str):
        self.path = path

    def __call__(self, updated: DataFrame, batch_id: int) -> None:
        updated.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")


def current_windows(spark: SparkSession, path: str) -> DataFrame:
    rows = spark.read.parquet(path)
    latest = Window.partitionBy("window_start").orderBy(F.col("batch").desc())
    return (
        rows.withColumn("__rn", F.row_number().over(latest))
        .filter("__rn = 1")
        .select("window_start", "window_end", "reviews")
    )
