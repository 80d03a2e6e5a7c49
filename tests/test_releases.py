from pyspark.sql import functions as F

from reviewlens.operators import prevalence, releases

SCHEMA = "review_id string, text string, rating double, votes bigint"


def _diff(old, new):
    return sorted((r.review_id, r.change, r.changed_columns) for r in releases.release_diff(old, new).collect())


def test_release_diff_names_every_change(spark):
    nan = float("nan")
    same = [("same", "a", 0.3, 1), ("nulls", None, None, None), ("nan", "", nan, 0), ("zero", "z", 0.0, 0)]
    old = spark.createDataFrame([*same, ("sum", "s", 0.1 + 0.2, 1), ("gone", None, None, None), ("edited", "x", 1.0, 1), ("large", "x", 1.0, 1)], SCHEMA)
    new = spark.createDataFrame(
        [*same, ("sum", "s", 0.3, 1), ("come", "c", nan, 2), ("edited", "X", None, 1), ("large", "x", float("inf"), None)], SCHEMA
    )
    expected = [("come", "added", []), ("edited", "changed", ["text", "rating"]), ("gone", "removed", []), ("large", "changed", ["rating", "votes"])]
    assert _diff(old, new) == expected
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert _diff(new, old) == [(key, swapped[change], columns) for key, change, columns in expected]
    assert _diff(old, old) == [] and _diff(old.limit(0), new.limit(0)) == []
    counts = {(r.change, r.changed_column): r.rows for r in releases.change_counts(releases.release_diff(old, new)).collect()}
    assert counts == {("added", None): 1, ("removed", None): 1, ("changed", None): 2, ("changed", "text"): 1, ("changed", "rating"): 2, ("changed", "votes"): 1}


def _prevalence(spark, labeled, sheet):
    reviews = spark.createDataFrame(labeled, "review_id string, weak_label string, weak_label_status string")
    strata = prevalence.annotated_strata(reviews, spark.createDataFrame(sheet, "review_id string, human_label string"))
    return {r.human_label: tuple(r)[1:] for r in prevalence.complaint_prevalence(strata).collect()}


def test_prevalence_weighs_each_outcome_by_its_size(spark):
    labeled = [(f"s{i}", "SHIPPING", "LABELED") for i in range(10)] + [(f"a{i}", None, "ABSTAIN") for i in range(100)] + [("c", None, "CONFLICT")]
    # Of 4 shipping reviews people confirm 3, and of 5 abstentions one is about shipping.
    sheet = [("s0", "SHIPPING"), ("s1", "SHIPPING"), ("s2", "SHIPPING"), ("s3", "OTHER"), ("a0", "SHIPPING")]
    sheet += [(f"a{i}", "NO_COMPLAINT") for i in range(1, 5)]
    ignored = [("s0", "SHIPPING"), ("s0", "shipping"), ("s5", None), ("s6", "OTHER"), ("s6", "SHIPPING"), (None, "OTHER"), ("elsewhere", "OTHER")]
    found = _prevalence(spark, labeled, sheet + ignored)
    assert found == _prevalence(spark, labeled, sheet)
    annotated, reviews, share, error = found["SHIPPING"]
    assert annotated == 4 and abs(reviews - (10 * 3 / 4 + 100 / 5)) < 1e-9 and abs(share - 27.5 / 110) < 1e-12
    assert abs(error - (100 * 0.6 * 0.75 * 0.25 / 3 + 10000 * 0.95 * 0.2 * 0.8 / 4) ** 0.5) < 1e-9
    assert len(found) == 7 and found["USABILITY_SETUP"] == (0, 0.0, 0.0, 0.0)


def test_prevalence_without_enough_annotations(spark):
    labeled = [("a", None, "ABSTAIN"), ("b", None, "ABSTAIN"), ("c", None, "CONFLICT")]
    assert set(_prevalence(spark, labeled, [("x", "OTHER")]).values()) == {(0, 0.0, None, None)}
    assert _prevalence(spark, labeled, [("a", "OTHER"), ("c", "OTHER")])["OTHER"] == (2, 3.0, 1.0, None)
    assert _prevalence(spark, labeled, [("c", "OTHER")])["OTHER"] == (1, 1.0, 1.0, 0.0)


def test_compared_releases_shuffle_no_long_text(spark):
    """Made-up texts around the length from which their hashes are compared."""
    texts = ["x" * n for n in (0, 1, 15, 16, 17, 40)]
    old = spark.createDataFrame([(str(n), t) for n, t in enumerate(texts)] + [("n", None)], "review_id string, review_text string")
    new = old.withColumn("review_text", F.concat("review_text", F.lit("y")))
    assert releases.release_diff(old, old).isEmpty()
    assert {r.review_id for r in releases.release_diff(old, new).collect()} == {str(n) for n in range(6)}
    assert old.select(F.max(F.octet_length(releases._compact(old.schema["review_text"])))).first()[0] == 16
