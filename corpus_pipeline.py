"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, written as Parquet, and its decisions take effect:

1. quality rules remove menus and decoration and reject documents that are little else;
2. of documents that are nearly the same, the one with the smallest id stays;
3. passages that an earlier document has are cut out;
4. documents that hold passages of a benchmark are dropped;
5. the rest is tokenized and packed into sequences of 4,096 ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.contamination import without_contaminated
from reviewlens.llm.line_rules import keep_clean
from reviewlens.llm.packing import pack_documents
from reviewlens.llm.pieces import tokenizer_file
from reviewlens.llm.repeats import without_repeats
from reviewlens.llm.similar_texts import one_per_group
from reviewlens.llm.storage import stored


def _recounted(documents: DataFrame) -> DataFrame:
    """Brings the stated length up to date where texts were cut."""
    return documents.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else documents


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _recounted(keep_clean(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return one_per_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _recounted(without_repeats(docs))


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark passages", benchmark_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder and returns the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
