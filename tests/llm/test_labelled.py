"""The bounded sample that classifiers are fitted on; all rows are made up."""

import zlib

from pyspark.sql import functions as F

from reviewlens.llm.labelled import training_sample


def test_sample_has_the_smallest_hashes_of_each_class(spark):
    rows = [(i, f"text {i}", 0 if i % 10 else i % 3) for i in range(3000)] + [(None, "no id", 1), (3001, None, 0), (3002, "no label", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int").repartition(4)
    hashes = {r.doc_id: r.h for r in table.select("doc_id", F.xxhash64("doc_id").alias("h")).collect()}
    expected = []
    for label in (0, 1, 2):
        learned = [r for r in rows if r[2] == label and r[0] is not None and zlib.crc32(str(r[0]).encode()) % 5]
        expected += [(r[1], label) for r in sorted(learned, key=lambda r: hashes[r[0]])[:200] if r[1] is not None]
    sample = training_sample(table.drop("label"), table.drop("text"), "label", 200)
    assert sorted(map(tuple, sample.collect())) == sorted(expected)
    assert training_sample(table, table.limit(0), "label", 200).count() == 0
