"""Toxicity by a weighted lexicon that survives disguised spelling.

Text is folded first: letter case, look-alike letters of other scripts, full-width forms, and
digits or signs that stand for letters. An Aho-Corasick automaton then finds all words that begin
with a stem of the lexicon in one pass. Harmless phrases around such a word cancel its weight, and the
sum is normalised by the length of the text.

The lexicon is learned from labelled documents: stems and whole words that toxic documents have
far more often than others, the most common first, as long as they explain toxic documents that the
earlier ones don't. Two more passes over all toxic documents add common words that stood beside others.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.bytetext import map_texts
from reviewlens.llm.labelled import held_out, training_sample
from reviewlens.llm.quality import logistic_curve
from reviewlens.llm.storage import Scratch

#: Most documents of each class that the lexicon is learned from.
SAMPLE_PER_CLASS = 3000
#: Lengths of stems, toxic documents that have a stem at least (however many are sampled), and how much more common it is there.
STEM_LENGTHS = range(4, 13)
LEAST_DOCUMENTS = 4
LEAST_SHARE_LATER = 0.06
LEAST_RATIO = 40
THRESHOLD = 0.5

#: Phrases in which an insulting word means a thing.
HARMLESS = ("clown fish", "clown nose", "circus clown", "trash bag", "trash bin", "trash can", "pond scum", "soap scum")

#: Cyrillic and Greek letters and the Latin letters that they look like.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x",
    "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "һ": "h", "ո": "n", "ѵ": "v", "ԝ": "w",
    "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}
#: Digits and signs and the letters that they stand for.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s"}


class _Folding(dict):
    """Folds a character when it is first met. I and L become one letter, since 1 stands for both."""

    def __missing__(self, code: int) -> str:
        letter = chr(code).lower()[0]
        if 0xFF01 <= ord(letter) <= 0xFF5E:  # full-width forms
            letter = chr(ord(letter) - 0xFEE0).lower()
        letter = LOOKALIKES.get(letter, SUBSTITUTES.get(letter, letter))
        self[code] = "i" if letter == "l" else letter if letter.isalpha() else " "
        return self[code]


_folding = _Folding()


def fold(text: str) -> str:
    """Text of folded letters and spaces only."""
    return text.translate(_folding)


@dataclass
class Lexicon:
    """Stems with their weights, and the curve that turns a normalised sum into a probability."""

    weights: dict[str, float]
    slope: float = 1.0
    shift: float = -1.0
    harmless: tuple[str, ...] = HARMLESS
    _automaton: object = field(default=None, repr=False)

    def automaton(self):
        if self._automaton is None and self.weights:
            import ahocorasick

            found = ahocorasick.Automaton()
            for stem, weight in self.weights.items():
                found.add_word(" " + stem, weight)
            for phrase in map(fold, self.harmless):
                starts = [k for k in range(len(phrase)) if k == 0 or phrase[k - 1] == " "]
                cancelled = sum(w for s, w in self.weights.items() for k in starts if phrase.startswith(s, k))
                found.add_word(f" {phrase} ", -cancelled)
            found.make_automaton()
            self._automaton = found
        return self._automaton

    def density(self, text: str) -> float:
        """Weight of the text's words in the lexicon, normalised by its length."""
        if not self.weights:
            return 0.0
        total = sum(weight for _, weight in self.automaton().iter(f" {fold(text)} "))
        return math.log1p(1000 * max(0.0, total) / math.sqrt(len(text) + 500))

    def score(self, density: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * density + self.shift, -50, 50)))

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}


def _stems(text: str) -> set[str]:
    """Begins of the text's words, and the words themselves, marked by a space. Short words count only whole."""
    words = set(fold(text).split())
    return {word[:n] for word in words for n in STEM_LENGTHS if n <= len(word)} | {f"{word} " for word in words}


def _candidates(sample: DataFrame) -> dict[str, float]:
    """Stems that are far more common in toxic documents, with the log of how much."""

    def count(batches):
        found = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                found[int(label == 1)].update(_stems(text))
        for label, counts in found.items():
            columns = [pa.array(list(counts), pa.string()), pa.array([label] * len(counts), pa.int32())]
            numbers = pa.array(list(counts.values()), pa.int64())
            yield pa.RecordBatch.from_arrays([*columns, numbers], ["stem", "label", "n"])

    sizes = {row.label: row["count"] for row in sample.groupBy("label").count().collect()}
    if not sizes.get(1) or not sizes.get(0):
        return {}
    n = lambda label: F.sum(F.when(F.col("label") == label, F.col("n")).otherwise(0))
    counts = sample.mapInArrow(count, "stem string, label int, n long").groupBy("stem")
    ratio = F.log((F.col("toxic") + 0.5) / (sizes[1] + 1)) - F.log((F.col("clean") + 0.5) / (sizes[0] + 1))
    counts = counts.agg(n(1).alias("toxic"), n(0).alias("clean")).where(F.col("toxic") >= LEAST_DOCUMENTS)
    counts = counts.withColumn("ratio", ratio).where(F.col("ratio") >= math.log(LEAST_RATIO))
    return {row.stem: row.ratio for row in counts.collect()}


def _choose(documents: list[list[str]], candidates: dict[str, float]) -> dict[str, float]:
    """Takes the most common stems, longest among equals, that explain a document not yet explained."""
    holders: dict[str, set[int]] = {}
    for i, stems in enumerate(documents):
        for stem in stems:
            holders.setdefault(stem, set()).add(i)
    order = sorted(holders, key=lambda s: (-len(holders[s]), -len(s), s))
    chosen: dict[str, float] = {}
    for share in (0, LEAST_SHARE_LATER, LEAST_SHARE_LATER):
        left = set(range(len(documents)))
        for stem in order:
            new = not any(stem.startswith(c) or c.startswith(stem) for c in chosen)
            if new and holders[stem] & left and len(holders[stem]) >= share * len(documents):
                chosen[stem] = candidates[stem]
                left -= holders[stem]
    return chosen


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """Learns stems and weights from a bounded sample of texts with the label 1 (toxic) or 0.

    Without documents of both classes the lexicon is empty and every score low.
    """
    candidates = _candidates(sample)
    if not candidates:
        return Lexicon({})

    def known(batches):
        for batch in batches:
            found = [sorted(_stems(text) & candidates.keys()) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string()))], ["stems"])

    toxic = sample.where(F.col("label") == 1).mapInArrow(known, "stems array<string>")
    lexicon = Lexicon(_choose(sorted(row.stems for row in toxic.collect()), candidates))

    def densities(batches):
        for batch in batches:
            density = [lexicon.density(text) for text in batch.column("text").to_pylist()]
            columns = [batch.column("label").cast(pa.int32()), pa.array(density, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["label", "density"])

    rows = sample.mapInArrow(densities, "label int, density double").orderBy("label", "density").collect()
    density, is_toxic = np.array([r.density for r in rows]), np.array([r.label == 1 for r in rows])
    lexicon.slope, lexicon.shift = logistic_curve(density, is_toxic)
    return lexicon


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Probability that each whole text is toxic.

    Returns a row per row of ``documents``: doc_id and score (0 to 1). Null and empty texts have no
    words of the lexicon; other columns are ignored.
    """

    def compute(part, texts):
        density = np.array([lexicon.density(text or "") for text in part.column("text").to_pylist()])
        return {"doc_id": part.column("doc_id"), "score": lexicon.score(density)}

    return map_texts(documents.select("doc_id", "text"), "doc_id long, score double", compute)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that aren't held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    with Scratch() as scratch:
        sample = training_sample(documents, labels, "toxic", SAMPLE_PER_CLASS)
        lexicon = learn_lexicon(scratch.store(sample, "toxicity-sample"))
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return score_toxicity(documents, lexicon).select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"))
