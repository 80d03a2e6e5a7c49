"""Annotation sampling reports: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import sampling
from reviewlens.plans import jobs, tables
from reviewlens.schemas import PROVENANCE
from reviewlens.sources import sheets


def seeded_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty reproducible pseudo-random labeled reviews."""
    lab = tables.labeled_without_history(spark, data_dir).select(*sampling.SAMPLE_COLUMNS)
    return sampling.seeded_sample(lab)


def quota_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratified sample with the default quota per weak label and unresolved status."""
    return sampling.quota_sample(tables.labeled_without_history(spark, data_dir))


def labeled_sample_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns every draw needs, stored once: the strata and the global draw both read them."""
    return tables.stored(tables.labeled_without_history(spark, data_dir).select(*sampling.SAMPLE_COLUMNS))


def drawn_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbered annotation sample, without writing sheets."""
    return sampling.annotation_sample(labeled_sample_columns(spark, data_dir))


def annotation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the blind and provenance sheets of the annotation sample; returns the provenance sheet."""
    paths = jobs.publish_folder(spark, data_dir, "labeled")
    blind, provenance = f"{paths.root}/blind.csv", f"{paths.root}/provenance.csv"
    jobs.run_annotation_sample(spark, paths.stage("labeled"), blind, provenance)
    sheet = sheets.read_sheet(spark, provenance, PROVENANCE)
    return sheet.withColumn("annotation_id", sheet.annotation_id.cast("int"))


def sample_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled rows per weak-label status and label."""
    return sampling.sample_provenance(drawn_sample(spark, data_dir))
