"""Publishing tables so that readers see the old complete output or the new one, never a part.

A run writes into a staging folder beside the output.  Only when the write has succeeded is
the old output moved to a backup name and the staging folder renamed into place; the backup
is then removed.  A failed write leaves the old output untouched and removes its own staging
folder.  A failed swap moves the backup back.  A backup orphaned by a crash between the two
renames is restored by the next run before it does anything else.

The renames go through the Hadoop file-system API of the session, so the same code runs on
HDFS and local disks.  Object stores copy a folder to rename it, which readers would see half
done.  There every run writes a new folder under ``_versions`` of the output, and only then an
empty file under ``_current`` that bears the folder's name; the last name is the table.  No
file is ever changed, so a stop at any point leaves the previous version in place, and readers
that began with it can finish.  Old versions stay until the store's own retention removes them.
Read published tables through ``current``, which finds the folder in either case.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

#: File systems that rename a folder in one step.
ATOMIC_RENAMES = ("file", "hdfs", "viewfs", "abfs", "abfss")
#: Codec of written tables. Unlike Snappy it also shortens hexadecimal ids.
COMPRESSION = "zstd"
#: Spark setting (true or false) that decides instead, e.g. for a viewfs link to an object store.
VERSIONED = "spark.reviewlens.publish.versioned"


def _beside(output_path: str, kind: str) -> str:
    """Begin of the names of an output's staging or backup folders, which readers don't see."""
    folder, name = output_path.rstrip("/").rsplit("/", 1)
    return f"{folder}/.{name}.{kind}-"


class _Fs:
    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self.jvm = jvm
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(self.conf)

    def path(self, p: str):
        return self.jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self.path(p)))

    def rename(self, src: str, dst: str) -> bool:
        return bool(self.fs.rename(self.path(src), self.path(dst)))

    def delete(self, p: str) -> None:
        self.fs.delete(self.path(p), True)

    def create(self, p: str) -> None:
        self.fs.create(self.path(p), False).close()

    def names(self, folder: str) -> list[str]:
        if not self.exists(folder):
            return []
        return sorted(status.getPath().getName() for status in self.fs.listStatus(self.path(folder)))

    def siblings(self, prefix: str) -> list[str]:
        parent = self.path(prefix).getParent()
        name = self.path(prefix).getName()
        if not self.fs.exists(parent):
            return []
        out = []
        for status in self.fs.listStatus(parent):
            child = status.getPath()
            if child.getName().startswith(name):
                out.append(child.toString())
        return sorted(out)


def current(spark: SparkSession, output_path: str) -> str:
    """The folder that holds the rows of a published table now; other paths, globs too, come back as they are."""
    if any(sign in output_path for sign in "*?[{"):
        return output_path
    output_path = output_path.rstrip("/")
    published = _Fs(spark, output_path).names(f"{output_path}/_current")
    return f"{output_path}/_versions/{published[-1]}" if published else output_path


def is_published(spark: SparkSession, output_path: str) -> bool:
    """Whether a table was ever published there; a first version that was never finished doesn't count."""
    return any(name != "_versions" for name in _Fs(spark, output_path).names(output_path))


def _versioned(spark: SparkSession, fs: _Fs, output_path: str) -> bool:
    if fs.exists(f"{output_path}/_current"):
        return True
    setting = spark.conf.get(VERSIONED, None)
    return setting.lower() == "true" if setting else fs.fs.getUri().getScheme() not in ATOMIC_RENAMES


def recover(spark: SparkSession, output_path: str) -> str | None:
    """Restore a backup orphaned by an interrupted swap; returns the restored backup, if any."""
    fs = _Fs(spark, output_path)
    backups = fs.siblings(_beside(output_path, "backup"))  # their names begin with the time
    if backups and not fs.exists(output_path):
        newest = backups[-1]
        if not fs.rename(newest, output_path):
            raise OSError(f"could not restore {newest} to {output_path}")
        return newest
    return None


def publish(
    spark: SparkSession,
    df: DataFrame,
    output_path: str,
    writer: Callable[[DataFrame, str], None] | None = None,
    check: Callable[[DataFrame], None] | None = None,
) -> str:
    """Write ``df`` to ``output_path`` atomically with respect to readers; returns the path.

    ``check`` gets the written Parquet rows before anyone sees them; if it raises, the old output stays.
    """
    output_path = output_path.rstrip("/")
    recover(spark, output_path)
    fs = _Fs(spark, output_path)
    run = f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
    versioned = _versioned(spark, fs, output_path)
    if versioned:
        last = fs.names(f"{output_path}/_current")[-1:] or ["0"]
        version = f"{int(last[0].split('-')[0]) + 1:012d}-{uuid.uuid4().hex[:12]}"
    staging = f"{output_path}/_versions/{version}" if versioned else _beside(output_path, "staging") + run
    backup = _beside(output_path, "backup") + run
    write = writer or (lambda d, p: d.write.mode("errorifexists").option("compression", COMPRESSION).parquet(p))
    try:
        write(df, staging)
        if check:
            check(spark.read.parquet(staging))
    except BaseException:
        if fs.exists(staging):
            fs.delete(staging)
        raise
    if versioned:
        # If this fails the version stays: the store may have kept the file all the same.
        fs.create(f"{output_path}/_current/{version}")
        return output_path
    had_old = fs.exists(output_path)
    if had_old and not fs.rename(output_path, backup):
        fs.delete(staging)
        raise OSError(f"could not move {output_path} aside")
    try:
        if not fs.rename(staging, output_path):
            raise OSError(f"could not promote {staging}")
    except BaseException:
        if had_old and fs.exists(backup) and not fs.exists(output_path):
            fs.rename(backup, output_path)
        if fs.exists(staging):
            fs.delete(staging)
        raise
    if had_old:
        fs.delete(backup)
    return output_path
