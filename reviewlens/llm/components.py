"""Connected components of a graph of links that no single machine needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.storage import Scratch, StoredTable


def _towards_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Links each node's larger (or smaller) neighbours to the smallest node around it."""
    if larger:
        links = links.union(links.select("b", "a"))
    smallest = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = links.join(smallest, "a")
    if larger:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    return moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(smallest).where("a <> b").distinct()


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Finds the smallest node that each linked node can reach.

    ``links`` has the 64-bit nodes a and b. Stars grow around the smallest nodes: all links of a
    node are moved to its smallest neighbour, for larger and smaller neighbours in turn, until nothing
    changes. That takes a number of rounds that grows with the logarithm of a component's size.
    Returns node and root, without the roots themselves; nodes without links are absent. The result
    lasts as long as ``scratch``.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    table, before = StoredTable(ordered.distinct(), "links"), None
    while True:
        now = table.read().agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            scratch.tables.append(table)
            return table.read().select(F.col("a").alias("node"), F.col("b").alias("root"))
        after = StoredTable(_towards_smallest(_towards_smallest(table.read(), larger=True), larger=False), "links")
        table.remove()
        table, before = after, now
