"""Loading the raw tables of a data folder and the derived tables every report starts from.

A data folder holds ``products.parquet``, ``reviews.parquet`` and ``annotations.parquet``
(files or folders of shards).  Derived tables are lazy plans, except that the cleaned
reviews are checkpointed once before point-in-time history reads them twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators.catalog import eligible_products
from reviewlens.operators.holdout import heldout_ids, training_set
from reviewlens.operators.ingest import ingest_reviews
from reviewlens.operators.prepare import (
    clean_text,
    dedup_reviews,
    prior_history,
    review_time_fields,
    text_features,
)
from reviewlens.operators.weak import add_weak_labels
from reviewlens.schemas import (
    ANNOTATIONS,
    CANONICAL_COLUMNS,
    CLEAN_COLUMNS,
    PRODUCT_REQUIRED,
    RAW_PRODUCTS,
    RAW_REVIEWS,
    REVIEW_REQUIRED,
)
from reviewlens.sources.parquet import read_declared
from reviewlens.sources.publish import COMPRESSION


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "products"), RAW_PRODUCTS, PRODUCT_REQUIRED)


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "reviews"), RAW_REVIEWS, REVIEW_REQUIRED)


def annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "annotations"), ANNOTATIONS)


class ScratchTables:
    """Intermediate copies a job writes in this run, removed when the job finishes.

    Only folders this object created are removed, and only after the job's own outputs
    are published, so nothing a reader or another run depends on is touched.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: list[str] = []

    def store(self, df: DataFrame) -> DataFrame:
        from reviewlens.workspace import checkpoint_root, new_run_folder

        try:
            checkpoint_root(self.spark)
        except RuntimeError:
            return stored(df)
        path = new_run_folder(self.spark, "stored")
        df.write.option("compression", COMPRESSION).parquet(path)
        self.paths.append(path)
        return self.spark.read.parquet(path)

    def __enter__(self) -> "ScratchTables":
        return self

    def __exit__(self, *exc) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in self.paths:
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(conf).delete(p, True)
        self.paths.clear()


def stored(df: DataFrame) -> DataFrame:
    """Cut the lineage: write ``df`` as Parquet under the session's shared checkpoint folder.

    Readers of the stored copy get column pruning and predicate pushdown, unlike an RDD
    checkpoint, and a lost executor re-reads the copy instead of recomputing the lineage.
    A session without a checkpoint folder keeps the rows in memory and on local disk
    instead; lost blocks are then recomputed from the lineage.
    """
    from pyspark import StorageLevel

    from reviewlens.workspace import checkpoint_root, new_run_folder

    spark = df.sparkSession
    try:
        checkpoint_root(spark)
    except RuntimeError:
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        kept.count()
        return kept
    path = new_run_folder(spark, "stored")
    df.write.option("compression", COMPRESSION).parquet(path)
    return spark.read.parquet(path)


def eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    return eligible_products(products(spark, data_dir))


def canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_reviews(products(spark, data_dir), reviews(spark, data_dir))


def deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_reviews(canonical(spark, data_dir).select(*CANONICAL_COLUMNS))


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated, non-blank reviews with time and length fields, before history."""
    return text_features(review_time_fields(clean_text(deduped(spark, data_dir))))


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean review table: ``cleaned`` stored once, then point-in-time history."""
    return prior_history(stored(cleaned(spark, data_dir))).select(*CLEAN_COLUMNS)


def labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_weak_labels(clean(spark, data_dir))


def labeled_without_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weak labels over cleaned reviews, for reports that never read history columns."""
    return add_weak_labels(cleaned(spark, data_dir))


def training(spark: SparkSession, data_dir: str, labeled_df: DataFrame | None = None) -> DataFrame:
    lab = labeled_df if labeled_df is not None else labeled(spark, data_dir)
    return training_set(lab, heldout_ids(annotations(spark, data_dir)))
