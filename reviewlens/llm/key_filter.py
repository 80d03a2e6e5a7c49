"""A filter of fixed size for sets of keys that may be too large to send to every task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The filter takes 8 MB, however many keys it holds; more keys only let more others pass.
BITS = 1 << 26
_PART = 1 << 15


class KeyFilter:
    """Tells of 64-bit names whether they may be in a set; names in the set always pass."""

    def __init__(self, keys: DataFrame, column: str) -> None:
        places = F.array(*[F.shiftrightunsigned(column, shift).bitwiseAND(BITS - 1) for shift in (0, 32)])
        place = keys.where(F.col(column).isNotNull()).select(F.explode(places).alias("place"))
        parts = place.groupBy(F.expr(f"place div {_PART}").alias("part"))
        self.bits = np.zeros(BITS // 8, np.uint8)
        for row in parts.agg(F.bitmap_construct_agg(F.col("place") % _PART).alias("bits")).collect():  # 2,048 rows at most
            self.bits[row.part * _PART // 8 :][: _PART // 8] = np.frombuffer(row.bits, np.uint8)

    def passes(self, names: np.ndarray) -> np.ndarray:
        return self._set(names) & self._set(names >> np.uint64(32))

    def _set(self, places: np.ndarray) -> np.ndarray:
        places = places & np.uint64(BITS - 1)
        return (self.bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 > 0
