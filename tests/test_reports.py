"""Approximate reports checked against brute-force exact answers."""

import math
import os

import duckdb
import pytest

from reviewlens.plans import labeling


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_reviewer_counts_exact_when_small_and_close_when_large(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = {r.parent_asin: (r.reviewers, r.rows) for r in labeling.approx_reviewers_per_product(spark, path).collect()}
    exact = {
        p: (n, m)
        for p, n, m in duckdb.sql(
            f"SELECT parent_asin, count(DISTINCT user_id), count(*) FROM read_parquet('{path}/reviews.parquet') GROUP BY 1"
        ).fetchall()
    }
    assert set(got) == set(exact)
    large = [p for p in exact if exact[p][0] > 100]
    for p, (n, m) in exact.items():
        assert got[p][1] == m
        if n <= 100:
            assert got[p][0] == n
    within = [p for p in large if abs(got[p][0] - exact[p][0]) <= 0.05 * exact[p][0]]
    assert len(within) >= 0.95 * len(large)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_length_percentiles_rank_within_one_percent(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    labeled = labeling.label_reviews(spark, path).select("weak_label", "weak_label_status", "review_length_chars").collect()
    groups = {"ALL": [r.review_length_chars for r in labeled]}
    for r in labeled:
        if r.weak_label_status == "LABELED":
            groups.setdefault(r.weak_label, []).append(r.review_length_chars)
    got = labeling.review_length_percentiles(spark, path).collect()
    assert {(r.label_group, r.percentile) for r in got} == {(g, p) for g in groups for p in (0.5, 0.9, 0.99)}
    for r in got:
        values = sorted(groups[r.label_group])
        n = len(values)
        assert r.rows == n
        target = math.ceil(r.percentile * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.length]
        assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_dataset_profile_rows_add_up(spark, data_root):
    from reviewlens.plans import ingest

    path = os.path.join(data_root, "sf0.01")
    rows = ingest.dataset_profile(spark, path).collect()
    total = duckdb.sql(f"SELECT count(*) FROM read_parquet('{path}/reviews.parquet')").fetchall()[0][0]
    assert sum(r.row_count for r in rows) == total
    assert all(r.file_bytes > 0 for r in rows)
    schema, preview = ingest.profile_side_outputs(spark, path)
    assert "parent_asin: string" in schema and preview.count() == 5


def test_publish_atomic_returns_the_input_rows(spark, data_root):
    from reviewlens.plans import ingest
    from reviewlens.plans.compare import diff

    path = os.path.join(data_root, "odd")
    got = ingest.publish_atomic(spark, path)
    want = spark.read.parquet(f"{path}/reviews.parquet").select(*got.columns)
    assert not diff([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_validate_provenance_reports_both_directions(spark):
    from reviewlens.operators import audit

    prov = spark.createDataFrame(
        [(1, "a", "t", 1.0, "SHIPPING", "LABELED"), (2, "b", "t", 1.0, None, "ABSTAIN"), (2, "b", "t", 1.0, None, "ABSTAIN")],
        "annotation_id bigint, review_id string, cleaned_review_text string, rating double, weak_label string, weak_label_status string",
    )
    sheet = spark.createDataFrame(
        [(1, "a", "t", 1.0, "SHIPPING", ""), (3, "c", "t", 1.0, "OTHER", ""), (4, None, "t", 1.0, "OTHER", "")],
        "annotation_id bigint, review_id string, cleaned_review_text string, rating double, human_label string, notes string",
    )
    checks = {r.check: r.violations for r in audit.validate_provenance(prov, sheet, expected_rows=3).collect()}
    assert checks == {
        "missing_columns": 0,
        "row_count": 0,
        "repeated_annotation_id": 2,
        "repeated_review_id": 2,
        "missing_from_provenance": 1,
        "missing_from_annotations": 1,
    }
