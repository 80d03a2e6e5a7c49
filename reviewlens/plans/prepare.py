"""Preprocessing reports: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import summaries
from reviewlens.plans import jobs, tables
from reviewlens.schemas import CLEAN
from reviewlens.sources.parquet import read_declared


def preprocess_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, deduplicated reviews with text, time and point-in-time history features, as published."""
    return read_declared(spark, jobs.publish_folder(spark, data_dir, "clean").stage("clean"), CLEAN)


def dedup_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """One canonical row per review id: most helpful version, order-independent tie-break."""
    return tables.deduped(spark, data_dir)


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized text of each kept review; blank reviews dropped."""
    return tables.cleaned(spark, data_dir).select("review_id", "review_text", "cleaned_review_text")


def review_time_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC timestamp and date of each clean review's epoch-millisecond time."""
    return tables.cleaned(spark, data_dir).select("review_id", "timestamp", "review_datetime", "review_date")


def text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length in code points and word count of each cleaned review."""
    return tables.cleaned(spark, data_dir).select("review_id", "review_length_chars", "review_word_count")


def prior_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean rating of each review's strictly earlier reviews of the same product."""
    return tables.clean(spark, data_dir).select(
        "review_id",
        "product_id",
        "timestamp",
        "product_prior_review_count",
        "product_prior_average_rating",
    )


def dedup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: repeated review ids and the rows deduplication removes."""
    return summaries.dedup_summary(tables.canonical(spark, data_dir))


def monthly_review_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, mean rating and verified share per product and UTC month."""
    return summaries.monthly_review_volume(tables.cleaned(spark, data_dir))
