"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate (a global count, say) to every row of ``df``.

    They are scalar subqueries: Spark computes them once and uses them as constants.
    """
    return df.select("*", *[one_row.select(c).scalar().alias(c) for c in one_row.columns])
