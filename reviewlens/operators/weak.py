"""Rule votes and their resolution into a weak label and a status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.rules import DEFAULT_RULES, votes
from reviewlens.schemas import ABSTAIN, CONFLICT, LABELED

_VOTES = "__reviewlens_votes"
_LOWER = "__reviewlens_lower"


def rule_votes(df: DataFrame, text: str = "cleaned_review_text", rating: str = "rating", rules=DEFAULT_RULES) -> DataFrame:
    """``review_id`` and the labels whose rules vote, in rule order."""
    lowered = df.select("review_id", F.lower(F.col(text)).alias(_LOWER), F.col(rating).alias("__rating"))
    return lowered.select("review_id", votes(F.col(_LOWER), F.col("__rating"), rules).alias("votes"))


def resolve(votes_col: F.Column) -> tuple[F.Column, F.Column]:
    """(weak_label, weak_label_status) from an array of distinct votes."""
    n = F.size(votes_col)
    status = F.when(n == 1, F.lit(LABELED)).when(n == 0, F.lit(ABSTAIN)).otherwise(F.lit(CONFLICT))
    label = F.when(n == 1, F.element_at(votes_col, 1))
    return label, status


def add_weak_labels(df: DataFrame, text: str = "cleaned_review_text", rating: str = "rating", rules=DEFAULT_RULES) -> DataFrame:
    """Append ``weak_label`` and ``weak_label_status``, replacing columns of those names.

    The lower-cased text is computed once and every phrase test is a JVM ``contains``, so
    the whole step stays inside one generated stage with no shuffle.
    """
    base = df.drop("weak_label", "weak_label_status")
    lowered = base.withColumn(_LOWER, F.lower(F.col(text)))
    with_votes = lowered.withColumn(_VOTES, votes(F.col(_LOWER), F.col(rating), rules))
    label, status = resolve(F.col(_VOTES))
    # Emitted through a generator so that filters on the status stop above it instead of
    # re-evaluating every phrase test inside the filter.
    pair = F.array(F.struct(label.alias("weak_label"), status.alias("weak_label_status")))
    return with_votes.select(*base.columns, F.inline(pair))


def weak_labels(df: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    labeled = add_weak_labels(df.select("review_id", "cleaned_review_text", "rating"), rules=rules)
    return labeled.select("review_id", "weak_label", "weak_label_status")


def outcome(label: str = "weak_label", status: str = "weak_label_status") -> F.Column:
    """The label for LABELED rows, otherwise the status itself."""
    return F.when(F.col(status) == F.lit(LABELED), F.col(label)).otherwise(F.col(status))
