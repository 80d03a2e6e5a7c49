"""Tables that a step writes for later steps, in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reviewlens.workspace import new_run_folder


class StoredTable:
    """A written copy of a DataFrame; a lost executor rereads it instead of recomputing it."""

    def __init__(self, rows: DataFrame, name: str) -> None:
        self.spark = rows.sparkSession
        self.path = new_run_folder(self.spark, name)
        rows.write.parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def remove(self) -> None:
        """Deletes the copy; call it when no later step reads it."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(rows: DataFrame, name: str) -> DataFrame:
    return StoredTable(rows, name).read()


class Scratch:
    """Tables that only the steps inside a ``with`` block read; they are deleted at its end."""

    def __init__(self) -> None:
        self.tables: list[StoredTable] = []

    def store(self, rows: DataFrame, name: str) -> DataFrame:
        self.tables.append(StoredTable(rows, name))
        return self.tables[-1].read()

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error) -> None:
        for table in self.tables:
            table.remove()
