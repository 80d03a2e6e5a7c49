import pytest

from reviewlens.operators import audit, holdout

SHEET = "annotation_id bigint, review_id string, cleaned_review_text string, rating double, human_label string, notes string"


def _violations(df):
    return {r.check: r.violations for r in df.collect()}


def test_validate_annotations_each_check_fails(spark):
    good = [(i, f"r{i}", "t", 4.0, "OTHER", "") for i in range(1, 5)]
    ok = spark.createDataFrame(good, SHEET)
    assert all(v == 0 for v in _violations(audit.validate_annotations(ok, expected_rows=4)).values())
    assert _violations(audit.validate_annotations(ok.drop("notes"), expected_rows=4))["missing_columns"] == 1
    assert _violations(audit.validate_annotations(ok, expected_rows=5))["row_count"] == 1
    rep = spark.createDataFrame(good + [(1, "r9", "t", 4.0, "OTHER", ""), (None, "r1", "t", 1.0, "OTHER", ""), (None, "r7", "t", 1.0, "OTHER", "")], SHEET)
    c = _violations(audit.validate_annotations(rep, expected_rows=7))
    assert c["repeated_annotation_id"] == 4 and c["repeated_review_id"] == 2
    bad = spark.createDataFrame(
        [(1, "a", "t", 1.0, "  ", ""), (2, "b", "t", 1.0, None, ""), (3, "c", "t", 1.0, " OTHER", ""), (4, "d", "t", 1.0, "other", "")],
        SHEET,
    )
    c = _violations(audit.validate_annotations(bad, expected_rows=4))
    assert c["blank_label"] == 2 and c["invalid_label"] == 2
    checks = audit.validate_annotations(bad, expected_rows=4)
    with pytest.raises(audit.ValidationError, match="blank_label"):
        audit.raise_first_failure(checks, audit.annotation_offenders(bad))


def test_merge_unmatched_annotation_gives_null_weak_label(spark):
    sheet = spark.createDataFrame([(1, "r1", "t", 1.0, "SHIPPING", ""), (2, "typo", "t", 1.0, "SHIPPING", ""), (3, None, "t", 1.0, "OTHER", "")], SHEET)
    labeled = spark.createDataFrame([("r1", "SHIPPING", "LABELED"), ("r2", None, "ABSTAIN")], "review_id string, weak_label string, weak_label_status string")
    merged = {r.annotation_id: r for r in audit.merge_annotations(sheet, labeled).collect()}
    assert merged[1].correct is True
    assert merged[2].weak_label is None and merged[2].correct is False
    rec = audit.id_reconciliation(sheet, labeled).first()
    assert (rec.annotated_ids, rec.unknown_ids, rec.labeled_ids, rec.not_annotated, rec.matched) == (2, 1, 2, 1, 1)


def test_planted_leak_is_caught(spark):
    sheet = spark.createDataFrame([(1, "r1", "t", 1.0, "OTHER", ""), (2, "r1", "t", 1.0, "OTHER", "")], SHEET)
    held = holdout.heldout_ids(sheet)
    labeled = spark.createDataFrame([("r1", "SHIPPING", "LABELED"), ("r2", "SHIPPING", "LABELED")], "review_id string, weak_label string, weak_label_status string")
    train = holdout.training_set(labeled, held)
    assert [r.review_id for r in train.collect()] == ["r2"]
    leak = holdout.leakage_check(labeled, held).first()
    assert (leak.leaked_rows, leak.leaked_ids, leak.passed) == (1, 1, False)
    with pytest.raises(holdout.LeakageError):
        holdout.assert_no_leakage(labeled, held)
    checks = _violations(holdout.validate_training_set(sheet, train))
    assert checks["repeated_heldout_ids"] == 1 and checks["leaked_ids"] == 0
