"""What changes for readers when a new release of a table replaces the old one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Doubles this close, relative to the larger one, are the same value: sums may be added up in another order.
TOLERANCE = 1e-9


def _compact(field: T.StructField) -> Column:
    """A column as it is compared: texts of 16 bytes or more by half of their SHA-256, so that no long text is shuffled."""
    value = F.col(field.name)
    if not isinstance(field.dataType, T.StringType):
        return value
    return F.when(F.octet_length(value) < 16, value.cast("binary")).otherwise(F.substring(F.unhex(F.sha2(value, 256)), 1, 16))


def _same(field: T.StructField) -> Column:
    old, new = F.col(f"old.{field.name}"), F.col(f"new.{field.name}")
    if not isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return old.eqNullSafe(new)
    close = F.abs(old - new) < TOLERANCE * F.greatest(F.abs(old), F.abs(new))
    return old.eqNullSafe(new) | F.coalesce(close, F.lit(False))


def release_diff(old: DataFrame, new: DataFrame, key: str = "review_id") -> DataFrame:
    """The rows that were added, removed or changed from one release to the next, by their key.

    ``changed_columns`` lists what differs, in the order of the new release's columns; it is empty for added and
    removed rows. Null equals null and NaN equals NaN. Both releases need unique keys without nulls and the same
    columns; a column that only one of them has is an error.
    """
    if set(old.columns) != set(new.columns):
        raise ValueError(f"columns of only one release: {sorted(set(old.columns) ^ set(new.columns))}")
    values = [field for field in new.schema.fields if field.name != key]
    sides = [rows.select(key, F.struct(*[_compact(f).alias(f.name) for f in values]).alias(side)) for rows, side in ((old, "old"), (new, "new"))]
    both = sides[0].join(sides[1], key, "full")
    differing = F.array_compact(F.array(*[F.when(~_same(f), F.lit(f.name)) for f in values]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    none = F.array().cast("array<string>")
    listed = both.select(key, change.alias("change"), F.when(change == "changed", differing).otherwise(none).alias("changed_columns"))
    return listed.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def change_counts(diff: DataFrame) -> DataFrame:
    """Rows per kind of change (``changed_column`` null) and, of changed rows, per column that differs."""
    counted = diff.select("change", F.explode(F.concat(F.array(F.lit(None).cast("string")), "changed_columns")).alias("changed_column"))
    return counted.groupBy("change", "changed_column").agg(F.count(F.lit(1)).alias("rows"))
