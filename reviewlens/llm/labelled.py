"""Bounded samples of labelled documents to fit classifiers on, and the held-out share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """Every fifth document by the checksum of its id is kept from fitting, as are null ids."""
    remainder = F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5
    return F.coalesce(remainder == 0, F.lit(True))


def training_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Texts and labels of at most ``per_class`` documents of each class that may be learned from.

    ``labels`` has doc_id and ``label``. The documents with the smallest hashes of their ids are
    taken, so the sample doesn't depend on partitioning. Returns text and label.
    """
    known = labels.select("doc_id", F.col(label).alias("label")).where(F.col("label").isNotNull() & ~held_out())
    known = known.withColumn("hash", F.xxhash64("doc_id")).withColumn("range", F.shiftright("hash", 48))
    # Counts per range of hashes show where each class is cut, so that no task ranks a whole class.
    # There is one cut per class, fewer rows than the sample has.
    before = F.sum("n").over(Window.partitionBy("label").orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    counts = known.groupBy("label", "range").agg(F.count(F.lit(1)).alias("n")).withColumn("before", F.coalesce(before, F.lit(0)))
    cuts = counts.where(F.col("before") < per_class).groupBy("label").agg(F.max("range").alias("cut"))
    order = Window.partitionBy("label").orderBy("hash", "doc_id")
    chosen = known.join(F.broadcast(cuts), "label").where("range <= cut").withColumn("rank", F.row_number().over(order))
    chosen = chosen.where(F.col("rank") <= per_class)
    texts = documents.select("doc_id", "text").where(F.col("text").isNotNull())
    return texts.join(F.broadcast(chosen.select("doc_id", "label")), "doc_id").select("text", "label")
