"""Hard negatives: rows of another label that score nearly as high as an anchor's best partners.

Anchors are a stated part of a table of labelled vectors and meet all of its rows, a block of anchors
at a time. A task multiplies the block with tiles of its rows and keeps a short heap for each anchor,
so what leaves it depends on the number of anchors and not on the number of pairs. Spark merges the
heaps. Two passes are needed: the range of scores in which negatives lie follows from the positives.
"""

from __future__ import annotations

from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.storage import Scratch
from reviewlens.llm.vectors import fixed_point
from reviewlens.workspace import new_run_folder

#: Anchors that one pass over the table serves; they are sent to every task.
BLOCK_ANCHORS = 4096
#: Rows multiplied with a block at once.
TILE_ROWS = 1024
#: Matrices with a side of this length or less are multiplied directly.
DIRECT = 32

LOWEST = np.iinfo(np.int64).min
HEAP_SCHEMA = "anchor int, positive int, score long, id long"


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product; by floating point where every sum is sure to stay below 2**53 and thus exact."""
    largest = [float(np.abs(m).max(initial=0)) for m in (a, b)]
    if largest[0] * largest[1] * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices by Strassen's seven recursive products.

    Odd sides are filled up with zeros. Sums may wrap around on the way: they are exact modulo 2**64,
    so the result is right wherever it fits into 64 bits.
    """
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= DIRECT:
        return _direct(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    r, i, c = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    out = np.empty((2 * r, 2 * c), np.int64)
    both = multiply(a11 + a22, b11 + b22)
    lower, upper = multiply(a21 + a22, b11), multiply(a11 + a12, b22)
    right, left = multiply(a11, b12 - b22), multiply(a22, b21 - b11)
    out[:r, :c] = both + left - upper + multiply(a12 - a22, b21 + b22)
    out[:r, c:] = right + upper
    out[r:, :c] = lower + left
    out[r:, c:] = both - lower + right + multiply(a21 - a11, b11 + b12)
    return out[:rows, :columns]


class Heaps:
    """The best ``size`` rows of each anchor: highest score first, then smallest id."""

    def __init__(self, anchors: int, size: int) -> None:
        self.size, self.anchors = size, anchors
        self.anchor, self.score, self.id = (np.empty(0, np.int64) for _ in range(3))
        self.limit = np.full(anchors, LOWEST)

    def add(self, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        """Offers a tile of rows: ``scores`` and ``allowed`` have a line for each anchor."""
        limit = self.limit.copy()
        short = np.flatnonzero((limit == LOWEST) & allowed.any(axis=1))
        if len(short) and len(ids) > self.size:
            offered = np.where(allowed[short], scores[short], LOWEST)
            limit[short] = np.partition(offered, -self.size, axis=1)[:, -self.size]
        anchor, row = np.nonzero(allowed & (scores >= limit[:, None]))
        if len(anchor):
            self.merge(anchor, scores[anchor, row], ids[row])

    def merge(self, anchor: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> None:
        anchor, score, row_id = (
            np.concatenate(pair) for pair in ((self.anchor, anchor), (self.score, score), (self.id, row_id))
        )
        order = np.lexsort((row_id, ~score, anchor))
        anchor = anchor[order]
        rank = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
        kept, last = rank < self.size, rank == self.size - 1
        self.anchor, self.score, self.id = anchor[kept], score[order][kept], row_id[order][kept]
        self.limit[anchor[last]] = score[order][last]


def _merged(heaps: DataFrame, size: int) -> DataFrame:
    """The best ``size`` rows of all tasks' heaps, with their rank."""
    best = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
    return heaps.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size)


def _scan(rows: DataFrame, anchors: np.ndarray, scale: int, heaps, offer) -> DataFrame:
    """Multiplies the anchors with all rows; ``offer`` hands each tile of scores to the task's heaps."""

    def run(batches):
        kept = heaps()
        for batch in batches:
            vectors, good = fixed_point(batch, "vector", scale, anchors.shape[1])
            ids, labels = (batch.column(c).to_numpy(zero_copy_only=False)[good] for c in ("id", "label"))
            queries = np.pad(anchors, ((0, 0), (0, vectors.shape[1] - anchors.shape[1])))
            for at in range(0, len(vectors), TILE_ROWS):
                tile = slice(at, at + TILE_ROWS)
                offer(kept, multiply(queries, vectors[tile].T), ids[tile], labels[tile])
        for positive, heap in enumerate(kept):
            columns = [heap.anchor.astype(np.int32), np.full(len(heap.id), positive, np.int32), heap.score, heap.id]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "positive", "score", "id"])

    return rows.mapInArrow(run, HEAP_SCHEMA)


def _block(rows: DataFrame, block: tuple, scale: int, positives: int, negatives: int, percent: tuple[int, int]) -> DataFrame:
    """The hard negatives of one block of anchors."""
    spark, count = rows.sparkSession, len(block)
    ids, labels = (np.array([row[i] for row in block], np.int64) for i in (0, 1))
    vectors = np.zeros((count, max(len(row[2]) for row in block) // 8), np.int64)
    for line, row in zip(vectors, block):
        line[: len(row[2]) // 8] = np.frombuffer(row[2], np.int64)

    def same_label(kept, scores, row_ids, row_labels):
        kept[0].add(scores, row_ids, (labels[:, None] == row_labels) & (ids[:, None] != row_ids))

    found = _merged(_scan(rows, vectors, scale, lambda: [Heaps(count, positives)], same_label), positives).collect()
    # Bounds of the negatives' scores; an absent positive has an empty range.
    low, high = np.zeros((positives, count), np.int64), np.full((positives, count), -1)
    for row in found:
        low[row.rank - 1, row.anchor] = -(-percent[0] * row.score // 100)
        high[row.rank - 1, row.anchor] = percent[1] * row.score // 100

    def in_range(kept, scores, row_ids, row_labels):
        other = labels[:, None] != row_labels
        for heap, least, most in zip(kept, low, high):
            heap.add(scores, row_ids, other & (scores >= least[:, None]) & (scores <= most[:, None]))

    windows = _scan(rows, vectors, scale, lambda: [Heaps(count, negatives) for _ in range(positives)], in_range)
    pairs = spark.createDataFrame(
        [(row.anchor, row.rank - 1, int(ids[row.anchor]), row.id, row.score) for row in found],
        "anchor int, positive int, anchor_id long, positive_id long, positive_score long",
    )
    return _merged(windows, negatives).join(pairs, ["anchor", "positive"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    scale: int = 256,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
) -> DataFrame:
    """Finds hard negatives for every anchor and each of its positives.

    ``rows`` has vec_id, embedding and label (other columns are ignored); ``is_anchor`` selects the anchors.
    Entries become ``floor(scale * entry)``, and a score is the inner product of two such vectors. An
    anchor's positives are its ``positives`` best other rows of its label. Its negatives for one of them
    are the ``negatives`` best rows of other labels whose scores lie between the two ``percent`` of the
    positive's score. Equal scores are ordered by vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score. Rows
    with a null id, label, vector or entry, or an entry that isn't finite, take no part. Shorter vectors
    count as filled up with zeros. Rows with the anchor's id are never its partners; repeated rows count
    and are returned as often as they occur. Scores must fit into 64 bits. An empty table gives no rows.
    The table is read twice for each block of ``BLOCK_ANCHORS`` anchors, so store an expensive one first.
    """
    spark = rows.sparkSession
    labelled = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL")
    narrow = [F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector")]

    def packed(batches):
        for batch in batches:
            vectors, good = fixed_point(batch, "vector", scale)
            part = batch.take(pa.array(good))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("label"), pa.array([v.tobytes() for v in vectors], pa.binary())], ["id", "label", "vector"]
            )

    path = new_run_folder(spark, "hard-negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(path)
    with Scratch() as scratch:
        anchors = labelled.where(is_anchor).select(*narrow).mapInArrow(packed, "id long, label long, vector binary")
        for block in batched(scratch.store(anchors, "anchors").toLocalIterator(), BLOCK_ANCHORS):
            _block(labelled.select(*narrow), block, scale, positives, negatives, percent).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
