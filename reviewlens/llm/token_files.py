"""Token ids of a corpus as compact binary files in ascending document order.

The ids are stored in patched frame-of-reference blocks. A block of 1,024 ids keeps its
smallest id, and of every id the distance from it in a fixed number of bits. That number is
taken from a percentile of the block's distances; the few that need more bits are listed
as exceptions with their places. An index gives the place of each block, so one block can be
read alone.

The blocks of a few hundred documents form a segment, one row of a Parquet table with
the documents' ids and lengths beside it. Spark's own writer stores them, so files appear
whole or not at all when an executor is lost, on any file system that Spark can write.

Layout of a segment's ``blocks``, all little-endian: number of ids (uint32) and blocks
(uint32); per block smallest id (uint32), place of its bits (uint32), first exception (uint32)
and width (uint32); number of exceptions (uint32); per exception its place in the block
(uint16), then per exception its higher bits (uint32); then the bits, one plane of 128 bytes
for each bit of the width, lowest bit first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.bytetext import slices
from reviewlens.llm.pieces import piece_table, tokenizer_file
from reviewlens.workspace import new_run_folder

BLOCK = 1024
SEGMENT_SCHEMA = (
    "shard int, segment int, start_in_shard long, n_tokens long, doc_ids array<long>, lengths array<long>, blocks binary"
)


def pack(ids: np.ndarray, percentile: float = 98) -> bytes:
    """Encodes ids; ``percentile`` of each block's distances fit the block's width."""
    count = -(-len(ids) // BLOCK)
    full = np.zeros((count, BLOCK), np.uint32)
    full.ravel()[: len(ids)] = ids
    if len(ids) % BLOCK:
        full[-1, len(ids) % BLOCK :] = ids[-1]
    low = full.min(axis=1) if count else np.empty(0, np.uint32)
    full -= low[:, None]
    rank = min(BLOCK - 1, int(BLOCK * percentile / 100))
    limit = np.partition(full, rank, axis=1)[:, rank] if count else low
    width = np.ceil(np.log2(limit.astype(np.float64) + 1)).astype(np.uint32)
    block, place = np.nonzero(full.astype(np.uint64) >> width[:, None].astype(np.uint64))
    higher = full[block, place].astype(np.uint64) >> width[block].astype(np.uint64)
    planes = [np.zeros(0, np.uint8)] * count
    for bits in np.unique(width):
        chosen = np.flatnonzero(width == bits)
        part = full[chosen]
        packed = np.empty((len(chosen), int(bits), BLOCK // 8), np.uint8)
        for bit in range(int(bits)):
            packed[:, bit] = np.packbits((part >> np.uint32(bit)).astype(np.uint8) & 1, axis=1)
        for i, b in enumerate(chosen.tolist()):
            planes[b] = packed[i].ravel()
    at = (np.cumsum(width, dtype=np.uint32) - width) * (BLOCK // 8)
    index = np.stack([low, at, np.searchsorted(block, np.arange(count)), width], axis=1).astype("<u4")
    head = np.array([len(ids), count], "<u4").tobytes() + index.tobytes() + np.array([len(block)], "<u4").tobytes()
    return head + place.astype("<u2").tobytes() + higher.astype("<u4").tobytes() + b"".join(p.tobytes() for p in planes)


def unpack(blocks: bytes) -> np.ndarray:
    """The ids that ``pack`` encoded."""
    length, count = np.frombuffer(blocks, "<u4", 2).tolist()
    low, at, first, width = np.frombuffer(blocks, "<u4", 4 * count, 8).reshape(count, 4).T
    behind = 8 + 16 * count
    exceptions = int(np.frombuffer(blocks, "<u4", 1, behind)[0])
    place = np.frombuffer(blocks, "<u2", exceptions, behind + 4)
    higher = np.frombuffer(blocks, "<u4", exceptions, behind + 4 + 2 * exceptions)
    bits = np.frombuffer(blocks, np.uint8, -1, behind + 4 + 6 * exceptions)
    ids = np.zeros((count, BLOCK), np.uint32)
    for w in np.unique(width):
        chosen = np.flatnonzero(width == w)
        for bit in range(int(w)):
            where = at[chosen, None].astype(np.int64) + bit * (BLOCK // 8) + np.arange(BLOCK // 8)
            ids[chosen] |= np.unpackbits(bits[where], axis=1).astype(np.uint32) << np.uint32(bit)
    block = np.repeat(np.arange(count), np.diff(np.append(first, exceptions).astype(np.int64)))
    ids[block, place] |= higher << width[block]
    return (ids + low[:, None]).ravel()[:length]


def write_token_files(
    documents: DataFrame, path: str, tokenizer_json: str, end_id: int = 2, percentile: float = 98
) -> None:
    """Encodes every whole text and writes the ids in ascending ``doc_id`` order to ``path``.

    Each document's ids are followed by ``end_id``. Null and empty texts give that id alone;
    null ids come first; rows with equal ids follow each other in any order. Other columns are ignored.
    """

    def run(batches):
        table, shard, number, start = piece_table(tokenizer_json), TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for part, texts in slices(batch):
                ids, at = table.encode(texts, end_id)
                row = [shard, number, start, len(ids), part.column("doc_id"), np.diff(at), pack(ids, percentile)]
                arrays = [pa.array([x], t) for x, t in zip(row[:4], (pa.int32(), pa.int32(), pa.int64(), pa.int64()))]
                for x in (row[4].cast(pa.int64()), pa.array(row[5])):
                    arrays.append(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x))
                yield pa.RecordBatch.from_arrays([*arrays, pa.array([row[6]], pa.binary())], names)
                number, start = number + 1, start + len(ids)

    names = [field.split()[0] for field in SEGMENT_SCHEMA.split(", ")]
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, SEGMENT_SCHEMA).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Reads token files back: one row per document with its ids.

    Returns doc_id, start (ids of all documents before it), n_tokens (with the end id) and
    ids (little-endian unsigned 32-bit integers).
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    shards = segments.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("shard")) - F.col("size")  # one row per written shard
    placed = segments.join(shards.select("shard", before.alias("shard_start")), "shard")

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, lengths = unpack(row["blocks"]), np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                raw = pa.py_buffer(ids.astype("<u4", copy=False).tobytes())
                offsets = pa.py_buffer((np.append(0, ends) * 4).astype(np.int32).tobytes())
                columns = [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(row["start"] + ends - lengths),
                    pa.array(lengths),
                    pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, raw]),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    start = (F.col("shard_start") + F.col("start_in_shard")).alias("start")
    return placed.select(start, "doc_ids", "lengths", "blocks").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids binary"
    )


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the corpus as token files and lists what they hold, to check a training input."""
    path = new_run_folder(spark, "token-files")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_token_files(documents, path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
