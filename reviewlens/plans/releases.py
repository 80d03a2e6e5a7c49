"""Comparing a release of the labeled table with the one it is to replace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import releases
from reviewlens.schemas import LABELED_REVIEWS
from reviewlens.sources.parquet import read_declared


def compare_releases(spark: SparkSession, old_path: str, new_path: str, report_path: str) -> DataFrame:
    """Write which reviews the new release adds, removes or changes, and their counts, and return the reviews.

    The folder ``report_path`` gets the tables ``reviews`` and ``counts``.
    """
    old, new = (read_declared(spark, path, LABELED_REVIEWS) for path in (old_path, new_path))
    releases.release_diff(old, new).write.parquet(f"{report_path}/reviews")
    diff = spark.read.parquet(f"{report_path}/reviews")
    releases.change_counts(diff).write.parquet(f"{report_path}/counts")
    return diff
