import os

import pytest
from pyspark.sql import types as T

from reviewlens.plans import ingest, jobs, tables
from reviewlens.sources import publish as pub
from reviewlens.sources.parquet import MissingColumnsError, missing_columns_by_file, read_declared
from reviewlens.schemas import RAW_REVIEWS


def test_publish_failure_keeps_previous_output(spark, scratch):
    out = os.path.join(scratch, "table")
    pub.publish(spark, spark.range(3), out)

    def broken_writer(df, path):
        df.write.parquet(path)
        raise RuntimeError("disk full")

    with pytest.raises(RuntimeError):
        pub.publish(spark, spark.range(10), out, writer=broken_writer)
    assert spark.read.parquet(out).count() == 3
    assert [n for n in os.listdir(scratch) if n != "table"] == []
    pub.publish(spark, spark.range(5), out)
    assert spark.read.parquet(out).count() == 5


def test_orphaned_backup_is_recovered(spark, scratch):
    out = os.path.join(scratch, "table")
    spark.range(4).write.parquet(os.path.join(scratch, ".table.backup-00000000000000000002-aa"))
    spark.range(9).write.parquet(os.path.join(scratch, ".table.backup-00000000000000000001-bb"))
    assert pub.recover(spark, out).endswith("-aa")
    assert spark.read.parquet(out).count() == 4


def test_rows_that_fail_their_check_are_never_published(spark, scratch):
    out = os.path.join(scratch, "table")
    pub.publish(spark, spark.range(4), out)

    def check(staged):
        raise ValueError(f"{staged.count()} rows are wrong")

    with pytest.raises(ValueError, match="9 rows"):
        pub.publish(spark, spark.range(9), out, check=check)
    assert spark.read.parquet(out).count() == 4
    assert os.listdir(scratch) == ["table"]


@pytest.fixture()
def versioned(spark):
    spark.conf.set(pub.VERSIONED, "true")
    yield
    spark.conf.unset(pub.VERSIONED)


def test_a_stop_at_any_step_leaves_one_whole_version(spark, scratch, versioned, monkeypatch):
    out = os.path.join(scratch, "table")

    def rows():
        return sorted(r.n for r in read_declared(spark, out, T.StructType([T.StructField("n", T.LongType())])).collect())

    def numbers(n):
        return spark.range(n).withColumnRenamed("id", "n")

    def killed_while_writing(df, path):
        df.write.parquet(path)
        raise KeyboardInterrupt

    def wrong(staged):
        raise ValueError("wrong rows")

    def refused(fs, path):
        raise OSError("store is down")

    spark.range(9).write.parquet(f"{out}/_versions/000000000001-left-by-a-killed-run")
    assert not pub.is_published(spark, out)
    for size in (3, 12, 5):
        pub.publish(spark, numbers(size), out)
        files = set(os.listdir(pub.current(spark, out)))
        assert rows() == list(range(size)) and pub.is_published(spark, out)
        with pytest.raises(KeyboardInterrupt):
            pub.publish(spark, numbers(7), out, writer=killed_while_writing)
        with pytest.raises(ValueError):
            pub.publish(spark, numbers(7), out, check=wrong)
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(pub._Fs, "create", refused)
            pub.publish(spark, numbers(7), out)
        assert rows() == list(range(size)) and set(os.listdir(pub.current(spark, out))) == files


def test_a_folder_published_by_rename_can_go_on_in_versions(spark, scratch, request):
    out = os.path.join(scratch, "table")
    pub.publish(spark, spark.range(4), out)
    assert pub.current(spark, out) == out
    request.getfixturevalue("versioned")
    pub.publish(spark, spark.range(6), out)
    spark.conf.unset(pub.VERSIONED)
    assert spark.read.parquet(pub.current(spark, out)).count() == 6
    pub.publish(spark, spark.range(2), out)
    assert spark.read.parquet(pub.current(spark, out)).count() == 2


def test_jobs_publish_and_read_versions(spark, scratch, data_root, versioned):
    folder = f"{data_root}/sf0.001"
    inputs = (f"{folder}/products.parquet", f"{folder}/reviews.parquet", tables.annotations(spark, folder), scratch)
    first = sorted(r.review_id for r in jobs.full_refresh(spark, *inputs).collect())
    assert first == sorted(r.review_id for r in tables.training(spark, folder).collect())
    jobs.full_refresh(spark, *inputs)
    assert all(len(os.listdir(f"{scratch}/{stage}/_versions")) == 1 for stage in ("canonical", "clean", "labeled", "training"))


def test_declared_read_rejects_missing_column_and_accepts_empty_file(spark, scratch):
    a = os.path.join(scratch, "a")
    full = spark.createDataFrame([], RAW_REVIEWS)
    full.write.parquet(a)
    assert read_declared(spark, a, RAW_REVIEWS).count() == 0
    b = os.path.join(scratch, "b")
    full.drop("text").write.parquet(b)
    with pytest.raises(MissingColumnsError):
        read_declared(spark, b, RAW_REVIEWS)
    c = os.path.join(scratch, "c")
    spark.createDataFrame([(1.0,)], "rating double").write.parquet(c)
    with pytest.raises(MissingColumnsError):
        read_declared(spark, [a, c], RAW_REVIEWS, check_files=True)


def test_footers_are_read_wherever_spark_reads(spark, scratch, data_root):
    """A path that only Spark's own file systems can open works, and a shard without a column is still an error."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("fs.viewfs.mounttable.reviewlens.link./data", f"file://{data_root}/sf0.001")
    conf.set("fs.viewfs.mounttable.reviewlens.link./shards", f"file://{scratch}")
    expected = ingest.ingest_reviews(spark, f"{data_root}/sf0.001").count()
    assert ingest.ingest_reviews(spark, "viewfs://reviewlens/data").count() == expected > 0
    spark.createDataFrame([], RAW_REVIEWS).write.parquet(f"{scratch}/whole shard")
    spark.createDataFrame([], RAW_REVIEWS).drop("text").write.parquet(f"{scratch}/shard without text")
    both = ["viewfs://reviewlens/shards/whole shard", "viewfs://reviewlens/shards/shard without text"]
    incomplete = missing_columns_by_file(spark, spark.read.parquet(*both).inputFiles(), ["rating", "text"]).collect()
    assert [(r.missing, "without%20text" in r.path) for r in incomplete] == [(["text"], True)]
    with pytest.raises(MissingColumnsError):
        read_declared(spark, both, RAW_REVIEWS, check_files=True)
