"""Document quality by naive Bayes support vectors over character n-grams.

A document is described by which runs of three bytes it has, where a word that only repeats the word
before it is written as marks. Each run is scaled by the log of how
much more common it is among good than among bad documents, and a linear model with hinge loss is
fitted to the scaled indicators by dual coordinate descent. A logistic curve over the model's
margins turns them into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.bytetext import SPACED, Texts, find_words, map_texts
from reviewlens.llm.labelled import held_out, training_sample

BUCKETS = 1 << 15
#: Most documents of each class that the model is fitted on.
SAMPLE_PER_CLASS = 2000
#: A document counts as good from this probability on.
THRESHOLD = 0.3


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def score(self, texts: Texts) -> np.ndarray:
        margins = np.array([self.margin(grams) for grams in present_grams(texts)], np.float64)
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -50, 50)))

    def margin(self, grams: np.ndarray) -> float:
        return float(self.weights[grams].sum()) / max(1, len(grams)) ** 0.5 + self.bias


def mark_repeats(texts: Texts) -> np.ndarray:
    """The texts' bytes, with 1 for each byte of a word that repeats the word before it."""
    words = find_words(texts, SPACED)
    same = np.zeros(len(words.name), bool)
    same[1:] = words.name[1:] == words.name[:-1]
    same[words.first[:-1][words.counts() > 0]] = False
    data = texts.data.copy()
    for begin, end in zip(words.start[same], words.end[same]):
        data[begin:end] = 1
    return data


def present_grams(texts: Texts):
    """For each text the buckets of its runs of three bytes."""
    data = mark_repeats(texts).astype(np.uint32)
    if len(data) > 2:
        runs = data[:-2] * np.uint32(0x01000193) ^ data[1:-1] * np.uint32(0x9E3779B1) ^ data[2:] * np.uint32(0x85EBCA77)
        runs = (runs * np.uint32(0xC2B2AE35)) >> np.uint32(17)
    for begin, end in zip(texts.offsets[:-1], texts.offsets[1:]):
        seen = np.zeros(BUCKETS, bool)
        if end - begin > 2:
            seen[runs[begin : end - 2]] = True
        yield np.flatnonzero(seen)


def dual_coordinate_descent(rows: list[np.ndarray], ratio: np.ndarray, y: np.ndarray, cost: float, passes: int):
    """Weights and bias that minimise the hinge loss; the rows' values are ``ratio`` at their places."""
    rng = np.random.default_rng(0)
    weights, bias, dual = np.zeros(len(ratio)), 0.0, np.zeros(len(rows))
    values = [ratio[row] / max(1, len(row)) ** 0.5 for row in rows]
    square = [float(v @ v) + 1 for v in values]
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            slope = y[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(dual[i] - slope / square[i], 0), cost)
            step = (new - dual[i]) * y[i]
            if step:
                weights[rows[i]] += step * values[i]
                bias += step
                dual[i] = new
    return weights, bias


def logistic_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the curve that best gives the share of good documents at a margin."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    slope, shift = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * margins + shift, -50, 50)))
        w, error = p * (1 - p) + 1e-9, target - p
        hessian = np.array([[w @ margins**2 + 1e-6, w @ margins], [w @ margins, w.sum() + 1e-6]])
        step = np.linalg.solve(hessian, [error @ margins, error.sum()])
        step *= min(1, 2 / np.abs(step).max())
        slope, shift = slope + step[0], shift + step[1]
    return float(slope), float(shift)


def fit_quality(sample: DataFrame, cost: float = 1.0, passes: int = 20) -> QualityModel:
    """Fits the model to a bounded sample of texts with the label 1 (good) or 0.

    Without documents of both classes every document gets the probability of the only class, or 0.5.
    """

    def grams(part, texts):
        bits = np.zeros(BUCKETS, bool)
        packed = []
        for found in present_grams(texts):
            bits[:] = False
            bits[found] = True
            packed.append(np.packbits(bits).tobytes())
        return {"label": part.column("label").cast(pa.int32()), "grams": pa.array(packed, pa.binary())}

    rows = map_texts(sample, "label int, grams binary", grams).orderBy("label", "grams").collect()
    good = np.array([row.label == 1 for row in rows], bool)
    if good.all() or not good.any():
        return QualityModel(np.zeros(BUCKETS), 0.0, 0.0, 0.0 if not len(good) else 4.0 if good[0] else -4.0)
    found = [np.flatnonzero(np.unpackbits(np.frombuffer(row.grams, np.uint8))) for row in rows]
    counts = np.ones((2, BUCKETS))
    for row, label in zip(found, good):
        counts[int(label), row] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    weights, bias = dual_coordinate_descent(found, ratio, np.where(good, 1.0, -1.0), cost, passes)
    model = QualityModel(weights * ratio, bias, 1.0, 0.0)
    model.slope, model.shift = logistic_curve(np.array([model.margin(row) for row in found]), good)
    return model


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Probability that each whole text is good.

    Returns a row per row of ``documents``: doc_id and score (0 to 1). Null and empty texts get the
    score of a text without n-grams; other columns are ignored.
    """

    def compute(part, texts):
        return {"doc_id": part.column("doc_id"), "score": model.score(texts)}

    return map_texts(documents.select("doc_id", "text"), "doc_id long, score double", compute)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that aren't held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_quality(training_sample(documents, labels, "quality", SAMPLE_PER_CLASS))
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return score_quality(documents, model).select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"))
