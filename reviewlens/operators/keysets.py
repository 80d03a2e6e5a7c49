"""Finding the rows whose key is in a large set without shuffling the other rows.

A set of ids can be too large to send to every task, and joining with it would shuffle whole
reviews. Here its hashes go into a filter of fixed size (a Bloom filter in 64-bit words), which is
sent instead. Rows that don't pass are surely not in the set and stay where they are. A few others
pass by chance, so whoever needs the exact rows joins those that pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of the filter at most. More keys only let more other rows pass.
WORDS = 1 << 19
_WORD, _BITS = "__rl_word", "__rl_bits"


def _word(key: Column) -> Column:
    return F.xxhash64(key).bitwiseAND(F.lit(WORDS - 1))


def _bits(key: Column) -> Column:
    """Four bits of the key's word, from parts of its hash that don't choose the word."""
    bits = F.lit(0).cast("bigint")
    for part in (20, 26, 32, 38):
        place = F.shiftrightunsigned(F.xxhash64(key), part).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), place))
    return bits


def set_apart(rows: DataFrame, keys: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``column`` may be among ``keys``, and those where it surely is not.

    Both have ``column``; nulls count as equal. Both parts read ``rows``, so these should be stored.
    """
    key = F.col(column)
    words = keys.select(_word(key).alias(_WORD), _bits(key).alias(_BITS)).groupBy(_WORD).agg(F.bit_or(_BITS).alias(_BITS))
    marked = rows.withColumn(_WORD, _word(key)).join(F.broadcast(words), _WORD, "left")
    passes = F.coalesce(F.col(_BITS).bitwiseAND(_bits(key)) == _bits(key), F.lit(False))
    return marked.where(passes).select(*rows.columns), marked.where(~passes).select(*rows.columns)


def having(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is among ``keys``: a left-semi join that shuffles few others."""
    return set_apart(rows, keys, column)[0].join(keys, column, "left_semi").select(*rows.columns)


def lacking(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is not among ``keys``: a left-anti join that shuffles few of them."""
    maybe, others = set_apart(rows, keys, column)
    return others.unionByName(maybe.join(keys, column, "left_anti").select(*rows.columns))
