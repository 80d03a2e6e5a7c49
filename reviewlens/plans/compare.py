"""Comparing a Spark result with a reference result as multisets of rows.

Used by the tests: doubles are compared after rounding, timestamps and dates as ISO text,
and arrays element by element, so two engines' equal answers compare equal.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def normalize_rows(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def diff(spark_rows, reference_rows, digits: int = 9, show: int = 5) -> str:
    """Empty when equal as multisets; otherwise a short description of the difference."""
    a, b = normalize_rows(spark_rows, digits), normalize_rows(reference_rows, digits)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return (
        f"spark rows {sum(a.values())}, reference rows {sum(b.values())}; "
        f"only in spark: {only_a}; only in reference: {only_b}"
    )
