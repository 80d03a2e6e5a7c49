"""Whitening of embeddings: uncorrelated components of variance one, strongest first.

Entries are fixed-point integers, so sums and distances are exact whatever the order in which tasks
add them. The covariance comes from every distinct vector once: a vector that fills a third of the
table counts as one. Tasks add up their own part of it, and only a matrix of the size of one vector
squared reaches Spark's driver, where its eigenvectors are found.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.eigen import largest_eigenpairs
from reviewlens.llm.storage import Scratch
from reviewlens.llm.vectors import fixed_point

#: Rows that a task turns into matrices at once.
ROWS = 4096

SCHEMA = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def _added(rows: DataFrame, compute: Callable[[np.ndarray], np.ndarray], width: int, kind: type) -> np.ndarray:
    """The sum of ``compute`` over all packed vectors; tasks add their parts, then eight tasks add those."""

    def part(batches):
        total = 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                column = batch.column("vector").slice(at, ROWS).to_pylist()
                total = total + compute(np.frombuffer(b"".join(column), np.int64).reshape(-1, width))
        if not isinstance(total, int):
            yield pa.RecordBatch.from_pydict({"total": [total.astype(kind).tobytes()]})

    def whole(batches):
        total = 0
        for batch in batches:
            for value in batch.column("total").to_pylist():
                total = total + np.frombuffer(value, kind)
        if not isinstance(total, int):
            yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    parts = rows.mapInArrow(part, "total binary").repartition(8).mapInArrow(whole, "total binary").collect()
    return np.sum([np.frombuffer(row.total, kind) for row in parts], axis=0)


def _square_sums(differences: np.ndarray) -> pa.Array:
    """Exact sums of the squares of each line, as decimals."""
    largest = float(np.abs(differences).max(initial=0))
    if largest**2 * differences.shape[1] < 2**62:
        return pa.array((differences**2).sum(axis=1)).cast(pa.decimal128(38, 0))
    return pa.array([Decimal(sum(x * x for x in line)) for line in differences.tolist()], pa.decimal128(38, 0))


def whiten(embeddings: DataFrame, components: int = 16, scale: int = 64, shift: int = 0) -> DataFrame:
    """Projects every vector on the strongest principal components and scales each to variance one.

    ``embeddings`` has vec_id and embedding (other columns are ignored). Entries become the integers
    ``floor(scale * entry) + shift``. Mean and covariance are those of the n distinct vectors.

    Returns, for each row and component (numbered from 1 by falling variance): vec_id, component, n,
    deviation (squared distance from the mean, times n squared, exact), whitened, explained (the
    component's share of the total variance), and identity_error (the largest difference between the
    covariance of the whitened vectors and the identity matrix, the same in all rows). Rows with a null
    vector or entry, or an entry that isn't finite, are dropped; shorter vectors are filled up with zeros.
    Repeated rows and null ids are kept as they are. Components without variance are left out: an empty
    table, or one that holds a single distinct vector, gives no rows. Deviations below 10**38 fit.
    """
    vectors = embeddings.select("vec_id", F.col("embedding").alias("vector")).where("vector IS NOT NULL")
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    if not width:
        return embeddings.sparkSession.createDataFrame([], SCHEMA)

    def packed(batches):
        for batch in batches:
            x = fixed_point(batch, "vector", scale, width)[0] + shift
            yield pa.RecordBatch.from_pydict({"vector": pa.array([v.tobytes() for v in x], pa.binary())})

    with Scratch() as scratch:
        fitted = scratch.store(vectors.select("vector").mapInArrow(packed, "vector binary").distinct(), "distinct-vectors")
        n = fitted.count()
        if not n:
            return embeddings.sparkSession.createDataFrame([], SCHEMA)
        sums = _added(fitted, lambda x: x.sum(axis=0), width, np.int64)

        def covariance(project: np.ndarray) -> np.ndarray:
            def products(x):
                centred = (n * x - sums) / n @ project
                return (centred.T @ centred).ravel()

            return _added(fitted, products, width, np.float64).reshape(project.shape[1], -1) / n

        spread = covariance(np.eye(width))
        values, directions = largest_eigenpairs((spread + spread.T) / 2, components)
        weights = directions / np.sqrt(values)
        identity_error = float(np.abs(covariance(weights) - np.eye(len(values))).max()) if len(values) else 0.0
    explained, found = values / np.trace(spread) if len(values) else values, len(values)

    def projected(batches):
        for batch in batches:
            x, good = fixed_point(batch, "vector", scale, width)
            for at in range(0, len(x), ROWS):
                differences = n * (x[at : at + ROWS] + shift) - sums
                rows, line = len(differences), np.repeat(np.arange(len(differences)), found)
                columns = {
                    "vec_id": batch.column("vec_id").take(pa.array(good[at : at + ROWS][line])),
                    "component": pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), rows)),
                    "n": pa.array(np.full(len(line), n)),
                    "deviation": _square_sums(differences).take(pa.array(line)),
                    "whitened": pa.array((differences / n @ weights).ravel()),
                    "explained": pa.array(np.tile(explained, rows)),
                    "identity_error": pa.array(np.full(len(line), identity_error)),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return vectors.mapInArrow(projected, SCHEMA)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 strongest whitened components of all embeddings, in steps of 1/64.

    A constant shift of the entries changes no result; it keeps them positive.
    """
    rows = whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"), shift=1_000_000)
    return rows.withColumn("deviation", F.expr("try_cast(deviation AS long)"))
