"""Hard negatives and whitening against brute force, on made-up vectors with odd rows among them."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.llm import eigen, hard_negatives, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector string, n string"


@pytest.fixture(scope="module")
def embeddings(spark):
    """Vectors in a few directions, with equal scores, repeated rows, one hot label, and broken vectors."""
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((6, 7))
    rows = [(i, (centres[i % 6] + 0.4 * rng.standard_normal(7)).tolist(), 0 if i % 3 else i % 4) for i in range(240)]
    rows += [(i, rows[3][1], 1) for i in range(240, 250)] + [rows[0], rows[7]]
    rows += [(300, None, 1), (310, [], 2), (320, [1.0, None, 2.0], 1), (330, [float("nan")] * 7, 0), (340, [float("inf")] * 7, 0)]
    rows += [(350, [1.0, 2.0], 1), (360, rows[1][1], None), (None, rows[2][1], 1)]
    return spark.createDataFrame([(*row, "x", "y", "z") for row in rows], SCHEMA).repartition(5)


def usable(rows):
    """Rows without broken vectors, with shorter vectors filled up."""
    good = [r for r in rows if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)]
    return good, np.array([r.embedding + [0.0] * (7 - len(r.embedding)) for r in good])


@pytest.mark.parametrize("blocks", ["one block", "many blocks"])
def test_hard_negatives_equal_brute_force(embeddings, monkeypatch, blocks):
    if blocks == "many blocks":
        monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 11)
    rows, vectors = usable(embeddings.where("vec_id IS NOT NULL AND label IS NOT NULL").collect())
    x = np.floor(256 * vectors).astype(np.int64)
    expected = []
    for i, anchor in enumerate(rows):
        if anchor.vec_id % 10:
            continue
        scores = (x @ x[i]).tolist()
        best = sorted((-score, row.vec_id, row.label) for score, row in zip(scores, rows))
        for positive, positive_id, _ in [b for b in best if b[2] == anchor.label and b[1] != anchor.vec_id][:5]:
            fitting = [b for b in best if b[2] != anchor.label and -50 * positive <= -100 * b[0] <= -95 * positive]
            expected += [(anchor.vec_id, positive_id, r, n, -positive, -s) for r, (s, n, _) in enumerate(fitting[:3], 1)]
    mined = hard_negatives.mine_hard_negatives(embeddings, F.col("vec_id") % 10 == 0)
    assert len(expected) > 200
    assert sorted(map(tuple, mined.collect())) == sorted(expected)


def test_matrix_products_are_exact():
    rng = np.random.default_rng(2)
    for rows, inner, columns in [(1, 1, 1), (70, 65, 33), (129, 64, 200), (100, 99, 101), (5, 0, 4)]:
        for largest in (100, 2**40):
            a, b = rng.integers(-largest, largest, (rows, inner)), rng.integers(-largest, largest, (inner, columns))
            assert (hard_negatives.multiply(a, b) == a @ b).all()


def test_whitening_equals_direct_solution(embeddings):
    shift = 1_000_000
    rows, vectors = usable(embeddings.collect())
    x = np.floor(64 * vectors).astype(np.int64) + shift
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = (n * distinct - sums) / n
    covariance = centred.T @ centred / n
    values, directions = np.linalg.eigh(covariance)
    expected = (n * x - sums) / n @ directions[:, ::-1] / np.sqrt(values[::-1])
    result = whitening.whiten(embeddings, shift=shift).collect()
    assert len(result) == 7 * len(rows)
    assert {r.n for r in result} == {n} and all(r.identity_error < 1e-9 for r in result)
    assert sorted({(r.component, round(r.explained, 9)) for r in result}) == [
        (i + 1, round(v, 9)) for i, v in enumerate(values[::-1] / values.sum())
    ]
    deviations = ((n * x - sums) ** 2).sum(axis=1).tolist()
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted(((r.vec_id, int(r.deviation)) for r in result if r.component == 1), key=key) == sorted(
        ((r.vec_id, d) for r, d in zip(rows, deviations)), key=key
    )
    for component in range(7):
        found = {r.vec_id: r.whitened for r in result if r.component == component + 1}
        given = {r.vec_id: value for r, value in zip(rows, expected[:, component])}
        sign = np.sign(found[1] * given[1])
        assert all(abs(found[i] - sign * given[i]) < 1e-9 for i in given)


def test_deviations_beyond_64_bits_are_exact():
    lines = np.array([[2**40, -(2**41)], [1, 2]])
    assert whitening._square_sums(lines).to_pylist() == [2**80 + 2**82, 5]


def test_tables_without_usable_vectors_give_no_rows(embeddings):
    for condition in ("false", "vec_id = 300", "vec_id = 330"):
        few = embeddings.where(condition)
        assert hard_negatives.mine_hard_negatives(few, F.lit(True)).count() == 0
        assert whitening.whiten(few).count() == 0
    assert whitening.whiten(embeddings.where("vec_id IN (3, 240, 241)")).count() == 0  # one distinct vector


@pytest.mark.parametrize("kind", ["random", "equal values", "one dominant", "rank 5", "tiny values"])
def test_eigenpairs(kind):
    rng = np.random.default_rng(9)
    turn = np.linalg.qr(rng.standard_normal((40, 40)))[0]
    values = {
        "random": rng.random(40),
        "equal values": np.repeat([5.0, 2.0], 20),
        "one dominant": np.r_[1e6, np.ones(39)],
        "rank 5": np.r_[np.arange(1.0, 6), np.zeros(35)],
        "tiny values": 10.0 ** -np.arange(40),
    }[kind]
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = eigen.largest_eigenpairs(matrix, 16)
    expected = np.sort(values)[::-1][:16]
    assert len(found) == {"rank 5": 5, "tiny values": 13}.get(kind, 16)
    assert np.allclose(found, expected[: len(found)], rtol=0, atol=1e-13 * expected[0])
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13 * expected[0]
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-9)
