"""Catalog and ingest reports: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import catalog, ingest
from reviewlens.plans import jobs, tables
from reviewlens.sources import publish as pub
from reviewlens.sources.parquet import read_declared
from reviewlens.schemas import CANONICAL, RAW_REVIEWS
from reviewlens.workspace import new_run_folder


def product_filter_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog listing with the outcome of each headphone test."""
    return catalog.product_filter_flags(tables.products(spark, data_dir))


def eligible_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ids of listings that pass all headphone tests on one row."""
    return tables.eligible(spark, data_dir)


def review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable id of every raw review."""
    return ingest.review_ids(tables.reviews(spark, data_dir))


def ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical reviews of eligible headphone products, published and read back; repeated rows stay."""
    return read_declared(spark, jobs.publish_folder(spark, data_dir, "canonical").stage("canonical"), CANONICAL)


def ingest_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why raw reviews are left out, counted by reason; misspelled ids are written with the ids they match."""
    products, reviews = tables.products(spark, data_dir), tables.reviews(spark, data_dir)
    ingest.respelled_ids(products, reviews).write.parquet(new_run_folder(spark, "respelled"))
    return ingest.ingest_losses(products, reviews)


def dataset_profile(spark: SparkSession, data_dir: str, table: str = "reviews") -> DataFrame:
    """One row per data file of a table, empty ones included: path, rows and bytes.

    The column types and a preview of the table are written to a run folder.
    """
    path = tables.table_path(data_dir, table)
    schema, preview = profile_side_outputs(spark, data_dir, table)
    folder = new_run_folder(spark, "profile")
    spark.createDataFrame([(schema,)], "schema string").write.json(f"{folder}/schema")
    preview.write.parquet(f"{folder}/preview")
    files = spark.read.format("binaryFile").load(path).select("_metadata.file_path", "_metadata.file_size")
    rows = spark.read.parquet(path).groupBy("_metadata.file_path").agg(F.count(F.lit(1)).alias("row_count"))
    return files.join(rows, "file_path", "left").select(
        "file_path", F.coalesce("row_count", F.lit(0)).alias("row_count"), F.col("file_size").alias("file_bytes")
    )


def profile_side_outputs(spark: SparkSession, data_dir: str, table: str = "reviews") -> tuple[str, DataFrame]:
    """The schema (as a tree string) and a 5-row preview of a table."""
    df = spark.read.parquet(tables.table_path(data_dir, table))
    return df.schema.treeString(), df.limit(5)


def publish_atomic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reviews table into a fresh output folder and return what a reader sees."""
    out = new_run_folder(spark, "publish") + "/reviews"
    pub.publish(spark, tables.reviews(spark, data_dir), out)
    return read_declared(spark, out, RAW_REVIEWS, [f for f in RAW_REVIEWS.fieldNames() if f != "images"]).drop("images")


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts from raw files to weak-label outcomes, one row per stage."""
    from reviewlens.operators.summaries import complaint_class_counts
    from reviewlens.schemas import ABSTAIN, CONFLICT, MODEL_LABELS

    from reviewlens.operators.prepare import clean_text, dedup_reviews
    from reviewlens.operators.weak import add_weak_labels

    canon = tables.stored(tables.canonical(spark, data_dir))
    lab = tables.stored(add_weak_labels(clean_text(dedup_reviews(canon))).select("review_id", "weak_label", "weak_label_status"))

    def one(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("stage"), "row_count")

    parts = [
        one("raw_products", tables.products(spark, data_dir)),
        one("eligible_products", tables.eligible(spark, data_dir)),
        one("raw_reviews", tables.reviews(spark, data_dir)),
        one("in_scope", canon),
        canon.agg(
            (F.count_distinct("review_id") + F.max(F.col("review_id").isNull().cast("int"))).alias("row_count")
        ).select(F.lit("after_dedup").alias("stage"), F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")),
        one("after_cleaning", lab),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    outcomes = spark.createDataFrame([(o,) for o in MODEL_LABELS + [ABSTAIN, CONFLICT]], "outcome string")
    counts = outcomes.join(complaint_class_counts(lab), "outcome", "left").select(
        F.col("outcome").alias("stage"), F.coalesce("reviews", F.lit(0)).cast("bigint").alias("row_count")
    )
    return out.unionByName(counts)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, preprocess, label and assemble the training set end to end, resumably."""
    root = new_run_folder(spark, "refresh")
    return jobs.full_refresh(
        spark,
        tables.table_path(data_dir, "products"),
        tables.table_path(data_dir, "reviews"),
        tables.annotations(spark, data_dir),
        root,
    )
