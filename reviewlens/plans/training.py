"""Training-set and feature reports: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import holdout, model, sampling
from reviewlens.operators.weak import add_weak_labels
from reviewlens.plans import jobs, tables
from reviewlens.schemas import LABELED_REVIEWS
from reviewlens.sources.parquet import read_declared


def heldout_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review ids reserved for human evaluation, with their sheet row counts."""
    return holdout.heldout_ids(tables.annotations(spark, data_dir))


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted weak labels minus every held-out review, checked and published."""
    return read_declared(spark, jobs.publish_folder(spark, data_dir, "training").stage("training"), LABELED_REVIEWS)


def leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ids found in the training set; any is an error."""
    held = holdout.heldout_ids(tables.annotations(spark, data_dir))
    train = holdout.training_set(tables.labeled_without_history(spark, data_dir), held)
    holdout.assert_no_leakage(train, held)
    return holdout.leakage_check(train, held)


def training_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts from labeled reviews to final training rows."""
    held = holdout.heldout_ids(tables.annotations(spark, data_dir))
    return holdout.training_funnel(tables.labeled_without_history(spark, data_dir), held)


def validate_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrity checks of the held-out ids and the training set."""
    ann = tables.annotations(spark, data_dir)
    train = holdout.training_set(tables.labeled_without_history(spark, data_dir), holdout.heldout_ids(ann))
    written = tables.stored(train)
    return holdout.validate_training_set(ann, train, written)


def split_rows(spark: SparkSession, data_dir: str, cleaned: DataFrame | None = None) -> DataFrame:
    """The training set with its stratified ``split`` column, stored once for reuse.

    ``cleaned`` are the cleaned reviews of the data folder, if the caller has them already.
    """
    train = holdout.training_set(
        tables.labeled_without_history(spark, data_dir) if cleaned is None else add_weak_labels(cleaned),
        holdout.heldout_ids(tables.annotations(spark, data_dir)),
    ).select("review_id", "cleaned_review_text", "weak_label", "weak_label_status")
    train = tables.stored(train)
    sampling.check_splittable(train)
    return tables.stored(sampling.stratified_split(train))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible, exact 80/20 split of the training set that keeps class shares."""
    return split_rows(spark, data_dir).select("review_id", "weak_label", "split")


def split_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per class in each split."""
    return sampling.split_distribution(split_rows(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights from the train split."""
    return sampling.class_weights(split_rows(spark, data_dir))


def tfidf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training vocabulary with document frequency and idf."""
    rows = split_rows(spark, data_dir)
    return model.tfidf_idf(rows.filter(F.col("split") == "train"))


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized tf-idf weights of every training and validation review."""
    rows = split_rows(spark, data_dir)
    idf = tables.stored(model.tfidf_idf(rows.filter(F.col("split") == "train")))
    return model.tfidf_vectors(rows, idf)
