"""Whole texts as byte arrays: splitting into words and naming words by 64-bit hashes.

Spark hands a task Arrow batches of texts. The helpers here lay the texts of a slice of such
a batch end to end and find and hash all their words with array operations, so that no
Python code runs per word. A slice holds a few megabytes (or one longer text), which bounds
the memory of a task whatever the sizes of the documents.

All word classes used by the operators separate words at ASCII bytes only, so cutting the
UTF-8 bytes cuts the characters correctly. A null text counts as an empty one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20
BLOCK_BYTES = 1 << 18

_SPACES = [0x20, *range(0x09, 0x0E)]


def byte_map(separators: list[int], lower: bool) -> np.ndarray:
    """Maps bytes to themselves (A-Z to lower case if asked), and separators to 0.

    A NUL that belongs to words becomes a byte that UTF-8 never has.
    """
    table = np.arange(256, dtype=np.uint8)
    table[0] = 0xFF
    if lower:
        table[0x41:0x5B] += 32
    table[separators] = 0
    return table


#: Words are runs of anything but ASCII white space.
SPACED = byte_map(_SPACES, lower=False)
#: The same words, with A-Z lower-cased.
SPACED_LOWER = byte_map(_SPACES, lower=True)
#: Words are runs of ASCII letters (lower-cased), digits and all characters beyond ASCII.
ALNUM_LOWER = byte_map([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)], lower=True)
#: "Words" are the lines that have a character.
LINES = byte_map([0x0A], lower=False)

_rng = np.random.default_rng(20240229)
_BYTE_VALUE = _rng.integers(1, 2**64, 256, dtype=np.uint64)
_BYTE_VALUE[0] = 0  # separators add nothing to a name
_STEP = 0x9E3779B97F4A7C13  # any odd number; its inverse below undoes one position
_UNSTEP = pow(_STEP, -1, 2**64)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class _PowerTable:
    """Powers of a number modulo 2**64, extended when a longer word comes."""

    def __init__(self, base: int) -> None:
        self.base, self.values = base, np.empty(0, np.uint64)

    def upto(self, count: int) -> np.ndarray:
        if len(self.values) < count:
            self.values = _powers(self.base, max(count, 2 * BLOCK_BYTES))
        return self.values


_UP, _DOWN = _PowerTable(_STEP), _PowerTable(_UNSTEP)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the information of each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Texts:
    """Texts laid end to end; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def bytes_of(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


@dataclass
class Words:
    """All words of some texts; those of text i have the numbers first[i] to first[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    name: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def as_texts(column: pa.Array) -> Texts:
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return Texts(data, offsets - offsets[0])


def slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cuts a batch between rows into parts whose texts have about ``SLICE_BYTES`` or less."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    total, begin = np.cumsum(sizes, dtype=np.int64), 0
    while begin < batch.num_rows:
        before = total[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(total, before + SLICE_BYTES, "right")))
        part = batch.slice(begin, end - begin)
        yield part, as_texts(part.column("text"))
        begin = end


def map_texts(documents: DataFrame, schema: str, compute: Callable[[pa.RecordBatch, Texts], dict]) -> DataFrame:
    """Applies ``compute`` to slices of whole texts; it returns the columns of ``schema``.

    A column ``rest`` of ``documents`` is handed through behind them; where ``compute`` leaves rows out,
    it returns that column too.
    """
    fields = StructType.fromDDL(schema)
    if "rest" in documents.columns:
        fields = fields.add(documents.schema["rest"])

    def run(batches):
        for batch in batches:
            for part, texts in slices(batch):
                columns = rest_of(part) | compute(part, texts)
                yield pa.RecordBatch.from_arrays([_arrow(columns[name]) for name in fields.names], fields.names)

    return documents.mapInArrow(run, fields)


def rest_of(part: pa.RecordBatch) -> dict:
    """The column ``rest`` of a batch that has one."""
    return {"rest": part.column("rest")} if "rest" in part.schema.names else {}


def pack_rest(documents: DataFrame) -> DataFrame:
    """Documents as doc_id, text and ``rest``, which holds all other columns whatever their names."""
    others = [F.col(f"`{c}`") for c in documents.columns if c not in ("doc_id", "text")]
    return documents.select("doc_id", "text", F.struct(F.lit(0).alias("doc_id"), *others).alias("rest"))


def unpack_rest(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of the documents that ``pack_rest`` got, in their order."""
    return rows.select(*[c if c in ("doc_id", "text") else F.col(f"rest.`{c}`").alias(c) for c in columns])


def keyed(documents: DataFrame) -> DataFrame:
    """Documents as ``pack_rest`` gives them, with the name of each as doc_key."""

    def compute(part, texts):
        names = signed(text_keys(part, texts))
        return {"doc_id": part.column("doc_id"), "text": part.column("text"), "doc_key": names}

    return map_texts(pack_rest(documents), "doc_id long, text string, doc_key long", compute)


def _arrow(values) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)


def signed(values: np.ndarray) -> np.ndarray:
    """64-bit names as Spark's long type holds them."""
    return values.view(np.int64)


def find_words(texts: Texts, letters: np.ndarray) -> Words:
    """Finds and names the words; ``letters`` maps bytes to word bytes, separators to 0."""
    data = letters[texts.data]
    inside = data != 0
    borders = texts.offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    begins[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(start, end, np.searchsorted(start, texts.offsets), _names(data, start, end))


def _names(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A word's name is a polynomial over its bytes, computed block by block."""
    names, i = np.empty(len(start), np.uint64), 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + BLOCK_BYTES, "right")))
        low, high = start[i], end[j - 1]
        values = _BYTE_VALUE[data[low:high]]
        values *= _UP.upto(high - low)[: high - low]
        at = start[i:j] - low
        names[i:j] = np.add.reduceat(values, at) * _DOWN.upto(high - low)[at]
        i = j
    return mix(names)


_WINDOW_STEP = 0xD1342543DE82EF95


def window_names(names: np.ndarray, length: int) -> np.ndarray:
    """Names the run of ``length`` names that begins at each place (fewer than given).

    A run's value is put together from those of its halves, so the work grows with the logarithm of ``length``.
    """
    if len(names) < length:
        return np.zeros(0, np.uint64)
    out, size = names, 1
    for bit in bin(length)[3:]:
        out = out[: len(out) - size] * np.uint64(pow(_WINDOW_STEP, size, 2**64)) + out[size:]
        size *= 2
        if bit == "1":
            out = out[:-1] * np.uint64(_WINDOW_STEP) + names[size:]
            size += 1
    return mix(out)


def run_names(names: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """The same names as ``window_names`` gives, of the runs that begin at some places only."""
    out = np.zeros(len(places), np.uint64)
    for i in range(length):
        out *= np.uint64(_WINDOW_STEP)
        out += names[places + i]
    return mix(out)


def window_places(first: np.ndarray, length: int) -> np.ndarray:
    """Numbers of the words at which a run of ``length`` words of one text begins."""
    total = int(first[-1])
    good = np.ones(total, bool)
    for back in range(1, length):
        last = first[1:] - back
        good[last[last >= first[:-1]]] = False
    return np.flatnonzero(good)


def owned(groups: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Names each (group, name) pair."""
    return mix(names ^ (groups.astype(np.uint64) * np.uint64(0xA24BAED4963EE407)))


def first_seen(groups: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Places, in order, of the first of equal (group, name) pairs; groups ascend."""
    return np.sort(np.unique(owned(groups, names), return_index=True)[1])


def covered(starts: np.ndarray, length, total: int) -> np.ndarray:
    """Marks the places 0 to ``total`` that a run beginning at one of ``starts`` covers."""
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return np.cumsum(change[:-1]) > 0


def text_keys(part: pa.RecordBatch, texts: Texts) -> np.ndarray:
    """A 64-bit name of each document from its id and whole text.

    Steps that read the documents again find them by it, also where ids are null or repeat.
    """
    keys = (
        hashlib.blake2b(texts.bytes_of(i), digest_size=8, salt=str(doc_id).encode()[-16:]).digest()
        for i, doc_id in enumerate(part.column("doc_id").to_pylist())
    )
    return np.frombuffer(b"".join(keys), np.uint64)
