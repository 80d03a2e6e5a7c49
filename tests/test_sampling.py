import pytest
from pyspark.sql import functions as F

from reviewlens.operators import sampling

LABELS6 = ["NO_COMPLAINT", "FUNCTIONALITY", "BUILD_QUALITY", "SHIPPING", "FIT_COMPATIBILITY", "USABILITY_SETUP"]


def _labeled(spark, n_per=30):
    rows = []
    for li, lab in enumerate(LABELS6):
        for i in range(n_per):
            rows.append((f"{lab}-{i}", f"text {i}", 4.0, lab, "LABELED"))
    for i in range(50):
        rows.append((f"abs-{i}", "meh", 3.0, None, "ABSTAIN"))
    for i in range(7):
        rows.append((f"con-{i}", "both", 3.0, None, "CONFLICT"))
    return spark.createDataFrame(rows, "review_id string, cleaned_review_text string, rating double, weak_label string, weak_label_status string")


def _ids(df):
    return sorted(r.review_id for r in df.select("review_id").collect())


def test_quota_sample_is_partition_independent(spark):
    lab = _labeled(spark)
    quotas = sampling.default_quotas(label_quota=10, abstain=20, conflict=5)
    a = sampling.quota_sample(lab, quotas)
    b = sampling.quota_sample(lab.repartition(7).orderBy(F.rand(3)), quotas)
    assert _ids(a) == _ids(b)
    counts = {r.stratum: r["count"] for r in a.groupBy("stratum").count().collect()}
    assert counts == {**{lab_: 10 for lab_ in LABELS6}, "ABSTAIN": 20, "CONFLICT": 5}


def test_seeded_sample_smallest_hashes(spark):
    import hashlib

    lab = _labeled(spark)
    got = _ids(sampling.seeded_sample(lab, n=7, seed="43"))
    ids = [r.review_id for r in lab.collect()]
    want = sorted(sorted(ids, key=lambda i: (hashlib.sha256(f"43:{i}".encode()).hexdigest(), i))[:7])
    assert got == want


def test_annotation_sample_numbering(spark):
    lab = _labeled(spark)
    quotas = sampling.default_quotas(label_quota=10, abstain=20, conflict=5)
    s = sampling.annotation_sample(lab, quotas, global_draw=5).collect()
    ids = sorted(r.annotation_id for r in s)
    assert ids == list(range(1, len(s) + 1))
    assert len({r.review_id for r in s}) == len(s)
    assert 85 <= len(s) <= 90


def test_stratified_split_exact_counts(spark):
    rows = [(f"{lab}-{i}", lab) for lab in LABELS6 for i in range(10)]
    df = spark.createDataFrame(rows, "review_id string, weak_label string")
    for prefix in (1, 4):
        out = sampling.stratified_split(df, prefix_digits=prefix)
        counts = {(r.split, r.weak_label): r["count"] for r in out.groupBy("split", "weak_label").count().collect()}
        for lab in LABELS6:
            assert counts[("train", lab)] == 8 and counts[("validation", lab)] == 2
    a = _ids(sampling.stratified_split(df).filter("split = 'validation'"))
    b = _ids(sampling.stratified_split(df.repartition(5)).filter("split = 'validation'"))
    assert a == b


def test_stratified_split_matches_brute_force(spark):
    import hashlib
    import math

    sizes = {"A": 37, "B": 5, "C": 113, "D": 2}
    rows = [(f"{k}{i}", k) for k, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "review_id string, weak_label string")
    got = {r.review_id for r in sampling.stratified_split(df, prefix_digits=1).filter("split = 'validation'").collect()}
    n = len(rows)
    v = math.ceil(0.2 * n)
    exact = {k: v * c / n for k, c in sizes.items()}
    base = {k: math.floor(x) for k, x in exact.items()}
    left = v - sum(base.values())
    for k in sorted(sizes, key=lambda k: (-(exact[k] - base[k]), k))[:left]:
        base[k] += 1
    want = set()
    for k in sizes:
        ids = sorted((hashlib.sha256(f"42:{r}".encode()).hexdigest(), r) for r, lab in rows if lab == k)
        want |= {r for _, r in ids[: base[k]]}
    assert got == want


def test_split_rejects_singleton_class(spark):
    df = spark.createDataFrame([("a", "X"), ("b", "X"), ("c", "Y")], "review_id string, weak_label string")
    with pytest.raises(sampling.SplitError):
        sampling.check_splittable(df)


def test_class_weights_law(spark):
    rows = [(f"a{i}", "A", "train") for i in range(6)] + [(f"b{i}", "B", "train") for i in range(2)] + [("v", "A", "validation")]
    df = spark.createDataFrame(rows, "review_id string, weak_label string, split string")
    w = {r.weak_label: (r.rows, r.weight) for r in sampling.class_weights(df).collect()}
    assert w["A"] == (6, 8 / (2 * 6)) and w["B"] == (2, 8 / (2 * 2))
    assert abs(sum(n * x for n, x in w.values()) - 8) < 1e-9


def test_annotation_numbering_and_global_draw_ignore_partitioning(spark):
    lab = _labeled(spark)
    quotas = sampling.default_quotas(label_quota=4, abstain=6, conflict=2)
    a = sampling.annotation_sample(lab, quotas, global_draw=5).collect()
    b = sampling.annotation_sample(lab.repartition(9).orderBy(F.rand(11)), quotas, global_draw=5).collect()
    assert sorted((r.annotation_id, r.review_id) for r in a) == sorted((r.annotation_id, r.review_id) for r in b)
    ex_a = _ids(sampling.label_examples(lab, n=3))
    ex_b = _ids(sampling.label_examples(lab.repartition(4), n=3))
    assert ex_a == ex_b and len(ex_a) == 18
