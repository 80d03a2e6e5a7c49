"""Packing documents into training sequences of a fixed length with little padding.

The documents of a partition fill groups of windows. Documents longer than a window first give
whole windows. The other pieces of a group are spread over its windows by multiway
differencing (Karmarkar and Karp): each piece begins as a partial partition that has it in
one window, and the two partial partitions with the largest imbalance are merged again and again,
the fullest windows of one with the emptiest of the other. That leaves nearly equal windows. If
one exceeds the capacity all the same, the group is divided again over one more window.

To make that rare, a group takes slightly less than its windows hold, and its last documents are
cut into small pieces, which come last in the merging and level the windows. What remains at the
end of a partition is cut off in sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.bytetext import slices
from reviewlens.llm.pieces import piece_table, tokenizer_file

#: Windows that are filled together.
GROUP_WINDOWS = 64
#: Share of a window that is left free, and shares that the levelling pieces have.
SPARE = 1 / 256
LEVELLING = (3 / 128, 3 / 256, 3 / 512)
#: Share of a group that is cut into levelling pieces.
LEVELLED = 1 / 32
#: Shortest sequence that the end of a partition is cut into, unless it fills no window.
SHORTEST = 128


def difference(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Spreads pieces over windows so that their sums are nearly equal; gives each its window."""
    loads, made = {i: None for i in range(len(sizes))}, []
    heap = [(-int(s), i) for i, s in enumerate(sizes)]
    heapq.heapify(heap)

    def partition(i: int) -> np.ndarray:
        if loads[i] is not None:
            return loads.pop(i)
        loads.pop(i)
        first = np.zeros(windows, np.int64)
        first[0] = sizes[i]
        return first

    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        merged = partition(a) + partition(b)[::-1]
        order = np.argsort(-merged, kind="stable")
        merged = merged[order] - merged[order[-1]]
        number = len(sizes) + len(made)
        made.append((a, b, order))
        loads[number] = merged
        heapq.heappush(heap, (-int(merged[0]), number))
    window = np.zeros(len(sizes), np.int64)
    places = {heap[0][1]: np.arange(windows)} if heap else {}
    for number in range(len(made) - 1, -1, -1):
        a, b, order = made[number]
        inner = np.empty(windows, np.int64)
        inner[order] = places.pop(len(sizes) + number)
        places[a], places[b] = inner, inner[::-1]
    for i, where in places.items():
        window[i] = where[0]
    return window


def balance(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Windows of the pieces; their number rises until none exceeds the capacity."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = difference(sizes, windows)
        if np.bincount(window, sizes).max() <= capacity:
            return window
        windows += 1


class _Packer:
    """Collects the pieces of a partition and turns full groups into output rows."""

    def __init__(self, capacity: int, first_sequence: int) -> None:
        self.capacity, self.sequence = capacity, first_sequence
        self.room = GROUP_WINDOWS * (capacity - int(capacity * SPARE))
        self.pieces: list[tuple] = []  # doc_id, start, ids, tokens of the document
        self.total = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        at = 0
        while len(ids) - at >= self.capacity:
            self._emit([(doc_id, at, ids[at : at + self.capacity], len(ids))])
            at += self.capacity
        while at < len(ids):
            part = ids[at : at + self.room - self.total]
            self.pieces.append((doc_id, at, part, len(ids)))
            self.total += len(part)
            at += len(part)
            if self.total == self.room:
                self._spread()

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, tokens in pieces:
            self.rows.append((doc_id, start, len(ids), tokens, self.sequence, offset, ids.astype("<u4").tobytes()))
            offset += len(ids)
        self.sequence += 1

    def _spread(self) -> None:
        if self.pieces:
            self._level()
            window = balance(np.array([len(p[2]) for p in self.pieces]), self.capacity)
            order = np.argsort(window, kind="stable")
            for same in np.split(order, np.flatnonzero(np.diff(window[order])) + 1):
                self._emit([self.pieces[i] for i in same])
        self.pieces, self.total = [], 0

    def _take(self, length: int) -> list[tuple]:
        """Takes the last ``length`` ids away, as pieces in their order."""
        taken = []
        while length:
            doc_id, start, ids, tokens = self.pieces.pop()
            keep = max(0, len(ids) - length)
            taken.append((doc_id, start + keep, ids[keep:], tokens))
            if keep:
                self.pieces.append((doc_id, start, ids[:keep], tokens))
            length -= len(ids) - keep
            self.total -= len(ids) - keep
        return taken[::-1]

    def _level(self) -> None:
        """Cuts the last part of a group into small pieces of several sizes."""
        if self.total <= self.capacity:
            return
        sizes, turn = [max(1, int(self.capacity * share)) for share in LEVELLING], 0
        for doc_id, start, ids, tokens in self._take(int(self.total * LEVELLED)):
            at = 0
            while at < len(ids):
                part = ids[at : at + sizes[turn % len(sizes)]]
                self.pieces.append((doc_id, start + at, part, tokens))
                at, turn = at + len(part), turn + 1

    def finish(self) -> None:
        """Cuts off what fills no window, longest sequences first, and spreads the rest."""
        filled = self.room // GROUP_WINDOWS
        windows = self.total // filled
        shortest = min(SHORTEST, self.capacity) if windows else 1
        rest = -(-(self.total - windows * filled) // shortest) * shortest
        length = 1 << (self.capacity.bit_length() - 1)
        while rest:
            while rest < length:
                length //= 2
            self._emit(self._take(length))
            rest -= length
        self._spread()


def pack_documents(documents: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """Packs the ids of all whole texts into sequences of at most ``capacity`` ids.

    Returns one row per piece of a document: doc_id, start (the document's ids before it),
    length, doc_tokens, sequence_id, offset (its place in the sequence, without gaps) and ids
    (little-endian unsigned 32-bit integers). Each document ends with ``end_id``. Null and empty texts are
    that id alone; repeated rows and null ids are packed as they are; other columns are ignored.
    Sequences take the documents of one partition, so nothing is shuffled.
    """
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def rows(packer: _Packer) -> pa.RecordBatch:
        columns, packer.rows = list(zip(*packer.rows)), []
        kinds = [pa.int64()] * 6 + [pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    def run(batches):
        table = piece_table(tokenizer_json)
        packer = _Packer(capacity, TaskContext.get().partitionId() << 36)
        for batch in batches:
            for part, texts in slices(batch):
                ids, at = table.encode(texts, end_id)
                for i, doc_id in enumerate(part.column("doc_id").to_pylist()):
                    packer.add(doc_id, ids[at[i] : at[i + 1]])
                if packer.rows:
                    yield rows(packer)
        packer.finish()
        if packer.rows:
            yield rows(packer)

    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents' pieces in training sequences of 4,096 ids."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    packed = pack_documents(documents, tokenizer_file("word_bpe_49k.json"))
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
