"""Embedding columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def fixed_point(batch: pa.RecordBatch, column: str, scale: int, width: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of a batch as integers ``floor(scale * entry)``, and the numbers of their rows.

    Rows whose vector is null or has a null, infinite or NaN entry are left out. Shorter vectors
    are filled up with zeros to ``width``, or to the longest one of the batch.
    """
    vectors = batch.column(column)
    sizes = pc.fill_null(pc.list_value_length(vectors), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    entries = pc.list_flatten(vectors).cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)
    length = np.maximum(sizes, 0)
    row = np.repeat(np.arange(len(sizes)), length)
    good = sizes >= 0
    good[row[~np.isfinite(entries)]] = False
    place = np.arange(len(entries)) - np.repeat(np.cumsum(length) - length, length)
    matrix = np.zeros((len(sizes), max(width, int(length.max(initial=0)))))
    matrix[row, place] = entries
    return np.floor(scale * matrix[good]).astype(np.int64), np.flatnonzero(good)
