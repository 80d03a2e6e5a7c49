"""How common each complaint truly is, estimated from an uneven sample that people labeled.

The annotation sample takes about as many reviews of a rare outcome as of a common one, so plain shares of human
labels mislead. Each outcome of the phrase rules is a stratum here: its annotated reviews stand for all of its reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.weak import outcome
from reviewlens.schemas import LABELS


def agreed_labels(annotations: DataFrame) -> DataFrame:
    """review_id and human_label of reviews with one valid label, however often the sheet repeats it.

    Reviews that got several valid labels are left out; missing and misspelled labels are ignored.
    """
    valid = annotations.where(F.col("review_id").isNotNull() & F.col("human_label").isin(LABELS))
    labels = valid.groupBy("review_id").agg(F.min("human_label").alias("human_label"), F.max("human_label").alias("last"))
    return labels.where("human_label = last").drop("last")


def annotated_strata(labeled: DataFrame, annotations: DataFrame) -> DataFrame:
    """A row per outcome of the rules: ``reviews``, ``annotated`` ones, and how many of these have each human label."""
    reviews = labeled.select("review_id", outcome().alias("outcome")).join(agreed_labels(annotations), "review_id", "left")
    per_label = [F.count_if(F.col("human_label") == label).alias(label) for label in LABELS]
    return reviews.groupBy("outcome").agg(F.count(F.lit(1)).alias("reviews"), F.count("human_label").alias("annotated"), *per_label)


def complaint_prevalence(strata: DataFrame) -> DataFrame:
    """Estimated reviews and share per human label with the standard error of the estimated reviews.

    Outcomes without annotated reviews take no part: the estimate says nothing about them. The error is null when an
    outcome has a single annotated review among several, which doesn't show how much its reviews vary.
    """
    size, asked = F.col("reviews"), F.col("annotated")
    unknown = F.max((asked == 1) & (size > 1))

    def row(label: str):
        share = F.col(label) / asked
        variance = F.when(asked == size, 0.0).when(asked > 1, size * (size - asked) * share * (1 - share) / (asked - 1))
        reviews = F.coalesce(F.sum(size * share), F.lit(0.0))
        return F.struct(
            F.lit(label).alias("human_label"),
            F.coalesce(F.sum(label), F.lit(0)).alias("annotated_reviews"),
            reviews.alias("estimated_reviews"),
            (reviews / F.sum(size)).alias("estimated_share"),
            F.when(~unknown, F.sqrt(F.sum(variance))).alias("standard_error"),
        )

    rows = strata.where("annotated > 0").agg(F.array(*[row(label) for label in LABELS]).alias("rows"))
    return rows.select(F.inline("rows"))
