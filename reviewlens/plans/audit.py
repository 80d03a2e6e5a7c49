"""Annotation audit reports: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import audit, metrics, prevalence, sampling
from reviewlens.plans import jobs, tables
from reviewlens.plans.sampling import drawn_sample
from reviewlens.schemas import ANNOTATIONS
from reviewlens.sources import sheets
from reviewlens.sources.parquet import read_declared
from reviewlens.workspace import new_run_folder


def _merged(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.merge_annotations(
        tables.annotations(spark, data_dir), tables.labeled_without_history(spark, data_dir)
    )


def validate_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All checks of the returned annotation sheet, whatever columns it has."""
    return audit.validate_annotations(spark.read.parquet(tables.table_path(data_dir, "annotations")))


def validate_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks of the provenance sheet drawn from the labeled reviews, reconciled with the sheet."""
    sample = tables.stored(drawn_sample(spark, data_dir))
    return audit.validate_provenance(sampling.provenance_sheet(sample), tables.annotations(spark, data_dir))


def id_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotated ids unknown to the labeled table and labeled ids not annotated."""
    return audit.id_reconciliation(
        tables.annotations(spark, data_dir), tables.labeled_without_history(spark, data_dir)
    )


def merge_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheet rows with the weak label and status of their review."""
    return _merged(spark, data_dir)


def human_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheet rows per human label as written."""
    return audit.human_label_distribution(tables.annotations(spark, data_dir))


def weak_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of accepted weak labels that people confirm."""
    return audit.weak_label_agreement(_merged(spark, data_dir))


def weak_label_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted weak label: annotated rows and confirmed rows."""
    return audit.weak_label_precision(_merged(spark, data_dir))


def unresolved_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Human labels of reviews the rules abstained on or found conflicting."""
    return audit.unresolved_breakdown(_merged(spark, data_dir))


def annotation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks, status mix, agreement, precision and unresolved breakdown as one table.

    The sheet is read as CSV. The run folder keeps the merged sheet, all offending values, the
    rows that pair with no row of the sample drawn today, and the human labels.
    """
    paths = jobs.publish_folder(spark, data_dir, "labeled")
    sheet_csv, provenance_csv = f"{paths.root}/annotations.csv", f"{paths.root}/provenance.csv"
    sheets.write_sheet(spark.read.parquet(tables.table_path(data_dir, "annotations")), sheet_csv)
    jobs.run_annotation_sample(spark, paths.stage("labeled"), f"{paths.root}/blind.csv", provenance_csv)
    merged_csv = f"{paths.root}/merged.csv"
    report = jobs.run_audit(spark, sheet_csv, provenance_csv, paths.stage("labeled"), merged_csv, strict=False)
    report.offenders.write.parquet(f"{paths.root}/offenders")
    report.unpaired.write.parquet(f"{paths.root}/unpaired")
    report.human_labels.write.parquet(f"{paths.root}/human_labels")
    null_d = F.lit(None).cast("double")
    null_l = F.lit(None).cast("bigint")
    checks = report.checks.select(
        F.lit("check").alias("section"), F.col("check").alias("item"), F.col("violations").alias("total"),
        null_l.alias("correct"), null_d.alias("share"),
    )
    status = report.status.filter(F.col("weak_label_status") != "TOTAL").select(
        F.lit("status").alias("section"), F.col("weak_label_status").alias("item"), F.col("rows").alias("total"),
        null_l.alias("correct"), F.col("share"),
    )
    agreement = report.agreement.select(
        F.lit("agreement").alias("section"), F.lit("ALL").alias("item"), "total", "correct", "share"
    )
    precision = report.precision.select(
        F.lit("precision").alias("section"), F.col("weak_label").alias("item"), "total", "correct", "share"
    )
    unresolved = report.unresolved.select(
        F.lit("unresolved").alias("section"),
        F.concat_ws(":", F.col("weak_label_status"), F.coalesce(F.col("human_label"), F.lit("NULL"))).alias("item"),
        F.col("rows").alias("total"),
        null_l.alias("correct"),
        null_d.alias("share"),
    )
    return checks.unionByName(status).unionByName(agreement).unionByName(precision).unionByName(unresolved)


def annotation_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sheet as headed CSV, read it back by column name, return what was read."""
    path = new_run_folder(spark, "sheet") + "/annotations.csv"
    sheets.write_sheet(tables.annotations(spark, data_dir), path)
    return sheets.read_sheet(spark, path, ANNOTATIONS)


def _weak_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.stored(metrics.weak_predictions(_merged(spark, data_dir)))


def accuracy_macro_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and macro-F1 of the weak labels against people over the six model labels."""
    return metrics.accuracy_macro_f1(_weak_pairs(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the weak labels against people."""
    return metrics.classification_report(_weak_pairs(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-by-six counts of human truth against weak prediction."""
    return metrics.confusion_matrix(_weak_pairs(spark, data_dir))


def phrase_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule phrase, annotated reviews where it fires and how often people confirm its label."""
    return audit.phrase_agreement(tables.annotations(spark, data_dir))


def annotation_sheet_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose label changed between two returned versions of the sheet; rows without a counterpart are written."""
    old = tables.annotations(spark, data_dir)
    new = read_declared(spark, tables.table_path(data_dir, "annotations_revised"), ANNOTATIONS)
    audit.unmatched_rows(old, new).write.parquet(new_run_folder(spark, "unmatched"))
    return audit.changed_labels(old, new)


def complaint_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of all reviews truly hold each complaint; outcomes that no annotated review speaks for are written."""
    strata = tables.stored(prevalence.annotated_strata(tables.labeled_without_history(spark, data_dir), tables.annotations(spark, data_dir)))
    strata.where("annotated = 0").select("outcome", "reviews").write.parquet(new_run_folder(spark, "unannotated-outcomes"))
    return prevalence.complaint_prevalence(strata)
