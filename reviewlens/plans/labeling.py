"""Weak-labeling reports: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import phrases, sampling, summaries, weak
from reviewlens.plans import jobs, tables
from reviewlens.schemas import LABELED_REVIEWS
from reviewlens.sources.parquet import read_declared
from reviewlens.workspace import new_run_folder


def rule_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which phrase rules vote on each clean review."""
    return weak.rule_votes(tables.cleaned(spark, data_dir))


def weak_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The resolved weak label and status of each clean review."""
    return weak.weak_labels(tables.cleaned(spark, data_dir))


def label_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean review with its weak label and status, as published."""
    return read_declared(spark, jobs.publish_folder(spark, data_dir, "labeled").stage("labeled"), LABELED_REVIEWS)


def complaint_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviews per weak-label outcome."""
    return summaries.complaint_class_counts(tables.labeled_without_history(spark, data_dir))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled reviews per status, with shares and a total."""
    return summaries.status_distribution(tables.labeled_without_history(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per accepted label in the labeled table and in the training set."""
    lab = tables.labeled_without_history(spark, data_dir)
    return summaries.label_distribution(lab, tables.training(spark, data_dir, lab))


def label_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten repeatable random examples per accepted label."""
    return sampling.label_examples(tables.labeled_without_history(spark, data_dir))


def phrase_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each rule phrase fires, alone or in conflicts."""
    return summaries.phrase_coverage(tables.labeled_without_history(spark, data_dir))


def conflict_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label pairs that vote together in conflicting reviews."""
    return summaries.conflict_pairs(weak.rule_votes(tables.cleaned(spark, data_dir)))


def product_complaint_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint profile of every product."""
    return summaries.product_complaint_rates(tables.labeled_without_history(spark, data_dir))


def monthly_label_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weak-label outcomes per UTC month of posting."""
    return summaries.monthly_label_trend(tables.labeled_without_history(spark, data_dir))


def rating_label_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star rating against weak-label outcome."""
    return summaries.rating_label_crosstab(tables.labeled_without_history(spark, data_dir))


def review_length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate cleaned-length percentiles overall and per accepted label."""
    return summaries.review_length_percentiles(tables.labeled_without_history(spark, data_dir))


def approx_reviewers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reviewers per product over the raw reviews."""
    return summaries.reviewers_per_product(tables.reviews(spark, data_dir))


def hot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty products with the most raw reviews and their share of all reviews."""
    return summaries.hot_products(tables.reviews(spark, data_dir))


def hot_products_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC month, the five products with the most raw reviews and their share of the month."""
    return summaries.hot_products_monthly(tables.reviews(spark, data_dir))


def phrase_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC month, how often each rule phrase fires over clean reviews."""
    return summaries.phrase_drift(tables.labeled_without_history(spark, data_dir))


def complaint_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly complaints per product and class against the product's own past, to spot sudden quality problems."""
    return summaries.complaint_surges(tables.labeled_without_history(spark, data_dir))


def phrase_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common wordings of low-rated reviews that no rule recognizes, as candidates for new rule phrases."""
    return phrases.phrase_candidates(tables.labeled_without_history(spark, data_dir), store=tables.stored)


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What reading curly apostrophes as straight ones would do to the labels; reviews that would change are written."""
    labeled = tables.labeled_without_history(spark, data_dir)
    changed = labeled.withColumn("cleaned_review_text", F.translate("cleaned_review_text", "\u2019", "'"))
    outcomes = tables.stored(summaries.outcome_changes(changed))
    outcomes.where("outcome_before <> outcome_after").write.parquet(new_run_folder(spark, "changed-outcomes"))
    return summaries.rule_change_impact(outcomes, tables.annotations(spark, data_dir))
