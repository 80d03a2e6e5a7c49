"""The review file stream and the per-run folders a streaming job keeps its state in."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reviewlens.schemas import RAW_REVIEWS


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(p).isDirectory())


def review_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw reviews as a stream of Parquet files in arrival order, with the declared schema.

    ``landing`` is a folder that files land in, at any depth (for example one sub-folder per
    day); a single file is streamed as its folder filtered to that file name.
    """
    reader = spark.readStream.schema(RAW_REVIEWS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    landing = landing.rstrip("/")
    if not _is_directory(spark, landing):
        folder, name = landing.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.option("recursiveFileLookup", "true").parquet(landing)


@dataclass(frozen=True)
class StreamFolders:
    """Where one streaming job keeps its checkpoint and its outputs."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def rows(self) -> str:
        return f"{self.root}/rows"

    @property
    def counts(self) -> str:
        return f"{self.root}/counts"

    @property
    def history(self) -> str:
        return f"{self.root}/history"


def run_available(writer, timeout_s: float | None = None) -> None:
    """Process everything available now, then stop (one restartable run)."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()
