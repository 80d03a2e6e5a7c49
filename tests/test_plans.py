"""Physical-plan properties that matter at scale, checked on the optimized plans."""

import os

import pytest

from reviewlens.operators import sampling
from reviewlens.plans import labeling, tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_batch_pipeline_has_no_python(spark, folder):
    plan = _plan(tables.labeled_without_history(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_review_scan_reads_only_needed_columns(spark, folder):
    plan = _plan(tables.labeled_without_history(spark, folder))
    schemas = [line for line in plan.split("\n") if "reviews.parquet" in line]
    assert schemas and all("images" not in s and "asin:" not in s.replace("parent_asin", "") for s in schemas)


def test_dedup_and_quotas_limit_groups_before_the_shuffle(spark, folder):
    plan = _plan(sampling.quota_sample(tables.labeled_without_history(spark, folder)))
    assert plan.count("WindowGroupLimit") >= 4
    assert "row_number(), 1, Partial" in plan and "row_number(), 100, Partial" in plan


def test_history_windows_run_on_aggregates_not_rows(spark, folder):
    plan = _plan(tables.clean(spark, folder))
    windows = [line for line in plan.split("\n") if "Window [" in line]
    assert len(windows) >= 2 and all("sum(__rl_" in line for line in windows)
    assert "hashpartitioning(__rl_pkey" in plan


def test_complaint_counts_use_no_distinct_aggregate(spark, folder):
    plan = _plan(labeling.complaint_class_counts(spark, folder))
    assert "count(distinct" not in plan.lower()
