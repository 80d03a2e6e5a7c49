"""Parquet scans with declared schemas.

Raw files are read with the schema we declare, never an inferred one, so a drifted file
cannot silently change a column type.  A column that the job needs but a file lacks is an
error rather than a column of nulls.  Footers are read through the session's own file
systems, so the check works wherever Spark reads.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reviewlens.sources.publish import current
from reviewlens.workspace import new_run_folder

#: Footers read at the same time; each is a short wait for storage.
FOOTER_READERS = 32


class MissingColumnsError(ValueError):
    """A required column is absent from a table or from one of its files."""


def _as_list(paths: str | Iterable[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def missing_columns_by_file(spark: SparkSession, files: Sequence[str], required: Sequence[str]) -> DataFrame:
    """(path, missing) rows for files whose footer lacks any of ``required`` columns."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    columns_only = jvm.org.apache.parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS

    def missing(file: str) -> tuple[str, list[str]]:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        footer = jvm.org.apache.parquet.hadoop.ParquetFileReader.readFooter(conf, path, columns_only)
        schema = footer.getFileMetaData().getSchema()
        return file, [c for c in required if not schema.containsField(c)]

    with ThreadPoolExecutor(FOOTER_READERS) as readers:
        incomplete = [row for row in readers.map(missing, files) if row[1]]
    return spark.createDataFrame(incomplete, "path string, missing array<string>")


def read_declared(
    spark: SparkSession,
    paths: str | Iterable[str],
    schema: T.StructType,
    required: Sequence[str] | None = None,
    check_files: bool = False,
) -> DataFrame:
    """Read Parquet files or folders (globs and URIs allowed) as one table with ``schema``.

    ``required`` columns must exist in the data; ``check_files`` extends the check from the
    table's footer to every file.  Files with no rows add no rows.  Of a table published in
    versions, the current one is read.
    """
    paths = [current(spark, path) for path in _as_list(paths)]
    required = list(required if required is not None else schema.fieldNames())
    found = set(spark.read.parquet(*paths).columns)
    absent = [c for c in required if c not in found]
    if absent:
        raise MissingColumnsError(f"missing columns {absent} in {paths}")
    df = spark.read.schema(schema).parquet(*paths)
    if check_files:
        files = df.inputFiles()
        listed = new_run_folder(spark, "incomplete-files")
        missing_columns_by_file(spark, files, required).write.parquet(listed)
        count = spark.read.parquet(listed).count()
        if count:
            raise MissingColumnsError(f"{count} files lack required columns; they are listed in {listed}")
    return df
