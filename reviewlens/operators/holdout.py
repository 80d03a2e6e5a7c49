"""Keeping human-evaluated reviews out of training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.common import attach_row
from reviewlens.schemas import LABELED


def heldout_ids(annotations: DataFrame) -> DataFrame:
    """Distinct non-null annotated review ids, as stored, with the number of sheet rows."""
    return (
        annotations.filter(F.col("review_id").isNotNull())
        .groupBy("review_id")
        .agg(F.count(F.lit(1)).alias("sheet_rows"))
    )


def training_set(labeled: DataFrame, heldout: DataFrame) -> DataFrame:
    """LABELED reviews whose id is not held out (a left-anti join on the exact id)."""
    ids = heldout.select("review_id").distinct()
    return labeled.filter(F.col("weak_label_status") == F.lit(LABELED)).join(ids, "review_id", "left_anti")


def leakage_check(training: DataFrame, heldout: DataFrame) -> DataFrame:
    """Training rows and distinct ids that are held out; passed when there are none."""
    ids = heldout.select("review_id").distinct()
    leaked = training.select("review_id").join(ids, "review_id", "inner")
    out = leaked.agg(
        F.count(F.lit(1)).alias("leaked_rows"), F.count_distinct("review_id").alias("leaked_ids")
    )
    return out.withColumn("passed", F.col("leaked_rows") == 0)


class LeakageError(ValueError):
    """Held-out reviews reached the training set."""


def assert_no_leakage(training: DataFrame, heldout: DataFrame) -> None:
    row = leakage_check(training, heldout).first()
    if not row.passed:
        raise LeakageError(f"{row.leaked_rows} training rows ({row.leaked_ids} ids) are held out")


def training_funnel(labeled: DataFrame, heldout: DataFrame) -> DataFrame:
    """Counts from labeled reviews to training rows in one pass over a left join to the ids."""
    ids = heldout.select("review_id").distinct().withColumn("__held", F.lit(True))
    tagged = labeled.select("review_id", "weak_label_status").join(ids, "review_id", "left")
    held = F.coalesce(F.col("__held"), F.lit(False))
    cand = F.col("weak_label_status") == F.lit(LABELED)
    counts = tagged.agg(
        F.count(F.lit(1)).alias("all_rows"),
        F.count_if(cand).alias("candidates"),
        F.count_if(held).alias("heldout_labeled"),
        F.count_if(cand & held).alias("removed"),
    )
    n_ids = ids.agg(F.count(F.lit(1)).alias("heldout_ids"))
    out = attach_row(counts, n_ids)
    return out.select(
        "all_rows",
        "candidates",
        "heldout_ids",
        "heldout_labeled",
        "removed",
        (F.col("candidates") - F.col("removed")).alias("final_rows"),
    )


def validate_training_set(
    annotations: DataFrame, training: DataFrame, written: DataFrame | None = None
) -> DataFrame:
    """Five integrity checks in order; ``written`` is the re-read output when there is one."""
    from reviewlens.operators.audit import _check_rows

    held = heldout_ids(annotations)
    repeated = held.agg(F.count_if(F.col("sheet_rows") > 1).alias("rep"))
    leak = leakage_check(training, held).select(F.col("leaked_ids").alias("leak"))
    train = training.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("weak_label").isNull()).alias("nulls"),
        F.count_if(~F.coalesce(F.col("weak_label_status") == F.lit(LABELED), F.lit(False))).alias("bad"),
    )
    re_read = (written if written is not None else training).agg(F.count(F.lit(1)).alias("m"))
    base = attach_row(attach_row(attach_row(repeated, leak), train), re_read)
    rows = [
        ("repeated_heldout_ids", F.first("rep")),
        ("null_weak_label", F.first("nulls")),
        ("non_labeled_status", F.first("bad")),
        ("leaked_ids", F.first("leak")),
        ("row_count_mismatch", F.abs(F.first("n") - F.first("m"))),
    ]
    return _check_rows(training.sparkSession, rows, base)
