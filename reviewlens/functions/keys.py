"""Seeded, partition-independent ordering keys for reproducible sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: str, key: Column) -> Column:
    """Lower-case hex SHA-256 of ``seed || ':' || key``.

    Ordering by this value picks the same rows however the input is partitioned, unlike
    ``rand(seed)``.
    """
    return F.sha2(F.concat(F.lit(f"{seed}:"), key), 256)
