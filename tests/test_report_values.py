"""Reports whose values follow from other tables, recomputed row by row in plain Python."""

from collections import Counter

import pytest

from reviewlens.operators.sampling import DEFAULT_ABSTAIN_QUOTA, DEFAULT_CONFLICT_QUOTA, DEFAULT_GLOBAL_DRAW, DEFAULT_LABEL_QUOTA, seeded_hash
from reviewlens.plans import ingest, labeling, sampling, streams, tables, training
from reviewlens.schemas import ABSTAIN, CONFLICT, LABELED, MODEL_LABELS

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def labeled(spark, folder):
    """Every labeled review as (id, day, label, status)."""
    rows = tables.labeled_without_history(spark, folder)
    return rows.select("review_id", "review_date", "weak_label", "weak_label_status").collect()


def _outcome(row):
    return row.weak_label if row.weak_label_status == LABELED else row.weak_label_status


def _held(spark, folder):
    return {r.review_id for r in tables.annotations(spark, folder).collect()}


def test_label_distribution(spark, folder, labeled):
    held = _held(spark, folder)
    accepted = [r for r in labeled if r.weak_label_status == LABELED]
    expected = Counter(("labeled", r.weak_label) for r in accepted)
    expected += Counter(("training", r.weak_label) for r in accepted if r.review_id not in held)
    assert {(r.source, r.label): r.rows for r in labeling.label_distribution(spark, folder).collect()} == expected


def test_sample_provenance(spark, folder, labeled):
    by_hash = {}
    rows = tables.labeled_without_history(spark, folder)
    for seed in ("42", "43"):
        hashed = rows.select(seeded_hash(seed, rows.review_id).alias("hash"), "review_id").collect()
        by_hash[seed] = {r.review_id: r.hash for r in hashed}
    quotas = dict.fromkeys(MODEL_LABELS, DEFAULT_LABEL_QUOTA) | {ABSTAIN: DEFAULT_ABSTAIN_QUOTA, CONFLICT: DEFAULT_CONFLICT_QUOTA}
    drawn = set()
    for outcome, quota in quotas.items():
        drawn |= set(sorted((r for r in labeled if _outcome(r) == outcome), key=lambda r: by_hash["42"][r.review_id])[:quota])
    drawn |= set(sorted(labeled, key=lambda r: by_hash["43"][r.review_id])[:DEFAULT_GLOBAL_DRAW])
    got = {(r.weak_label_status, r.weak_label): r.rows for r in sampling.sample_provenance(spark, folder).collect()}
    assert got == Counter((r.weak_label_status, r.weak_label) for r in drawn)


def test_stage_counts(spark, folder, labeled):
    eligible = {r.parent_asin for r in tables.eligible(spark, folder).collect()}
    raw = tables.reviews(spark, folder).select("parent_asin", "user_id", "timestamp", "text").collect()
    in_scope = [r for r in raw if r.parent_asin in eligible]
    expected = {
        "raw_products": tables.products(spark, folder).count(),
        "eligible_products": len(eligible),
        "raw_reviews": len(raw),
        "in_scope": len(in_scope),
        "after_dedup": len({tuple(r) for r in in_scope}),
        "after_cleaning": len(labeled),
    }
    outcomes = Counter(map(_outcome, labeled))
    expected |= {outcome: outcomes[outcome] for outcome in [*MODEL_LABELS, ABSTAIN, CONFLICT]}
    assert {r.stage: r.row_count for r in ingest.stage_counts(spark, folder).collect()} == expected


def test_split_distribution(spark, folder, labeled):
    held = _held(spark, folder)
    classes = Counter(r.weak_label for r in labeled if r.weak_label_status == LABELED and r.review_id not in held)
    got = {(r.split, r.weak_label): r.rows for r in training.split_distribution(spark, folder).collect()}
    total = sum(classes.values())
    assert {label: got[("train", label)] + got[("validation", label)] for label in classes} == classes
    assert sum(rows for (split, _), rows in got.items() if split == "validation") == -(-total // 5)
    assert all(abs(got[("validation", label)] - n / 5) < 1.5 for label, n in classes.items())


def test_daily_counts_of_the_stream(spark, folder, labeled):
    got = {(r.review_date, r.outcome): r.reviews for r in streams.daily_status_counts_stream(spark, folder).collect()}
    assert got == Counter((r.review_date, _outcome(r)) for r in labeled)


def test_history_of_the_stream(spark, folder):
    """A review's history is what the product's strictly earlier reviews say; reviews without a time come before all others."""
    products = {}
    rows = tables.cleaned(spark, folder).select("review_id", "product_id", "timestamp", "rating").collect()
    for r in rows:
        products.setdefault(r.product_id, []).append(r)
    got = {r.review_id: r for r in streams.stream_prior_history(spark, folder).collect()}
    assert set(got) == {r.review_id for r in rows}
    for r in rows:
        earlier = [o for o in products[r.product_id] if o.timestamp is None or (r.timestamp is not None and o.timestamp < r.timestamp)]
        rated = [o.rating for o in earlier if o.rating is not None]
        found = got[r.review_id]
        assert found.product_prior_review_count == len(earlier)
        mean = found.product_prior_average_rating
        assert mean == pytest.approx(sum(rated) / len(rated)) if rated else mean is None


def _scores(pairs, labels):
    """(accuracy, macro-F1) of (truth, prediction) pairs."""
    f1 = []
    for label in labels:
        both = sum(t == p == label for t, p in pairs)
        sizes = sum(t == label for t, _ in pairs) + sum(p == label for _, p in pairs)
        f1.append(2 * both / sizes if sizes else 0.0)
    return sum(t == p for t, p in pairs) / len(pairs), sum(f1) / len(f1)
