"""Streaming ingest, dedup, labeling and outcome counts.

Every new raw row is semi-joined with the static eligible product ids, made canonical and
given its dedup ordering key (votes, content hash) and its weak-label outcome; all of that
is stateless column expressions.  Two steps that remember earlier batches follow:

* **Winners** (dedup and labels): a streaming aggregation keeps, per review id, the
  minimum of a struct ordered like the batch dedup (most votes, nulls last, then smallest
  content hash).  It runs in the JVM with its state in the state store; in update mode each
  micro-batch emits the current winner of every id that received rows, which
  ``foreachBatch`` writes under the batch id (overwriting that batch's folder, so a replayed
  batch changes nothing).  The current table is the best emitted version per id, equal to
  a batch dedup of all input.
* **Outcome counts**: counting needs the outcome a new winner replaces, which an
  aggregation cannot expose.  So this stream has no state of its own: ``foreachBatch``
  writes the best version of every id in the batch, narrow rows, under the batch id, joins
  them with those of earlier batches and turns the changes into +1/-1 deltas on small count
  tables, again written per batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.functions.text import cleaned_text
from reviewlens.operators.ingest import canonical_reviews, reviews_in_scope
from reviewlens.operators.prepare import content_hash, dedup_reviews, review_time_fields
from reviewlens.operators.weak import add_weak_labels, outcome
from reviewlens.schemas import CANONICAL, CANONICAL_COLUMNS

VERSION = T.StructType(
    CANONICAL.fields
    + [
        T.StructField("tie", T.StringType()),
        T.StructField("cleaned_review_text", T.StringType()),
        T.StructField("weak_label", T.StringType()),
        T.StructField("weak_label_status", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("review_date", T.DateType()),
    ]
)


def versions(raw: DataFrame, eligible_ids: DataFrame) -> DataFrame:
    """Canonical rows of eligible products with ordering key, cleaned text, label and outcome.

    ``outcome`` is null for a version whose cleaned text is blank: if it wins, the review
    leaves the clean table.
    """
    canon = canonical_reviews(reviews_in_scope(raw, eligible_ids))
    canon = canon.withColumn("tie", content_hash(canon, CANONICAL_COLUMNS))
    canon = canon.withColumn("cleaned_review_text", cleaned_text(F.col("review_text")))
    labeled = add_weak_labels(canon)
    blank = F.col("cleaned_review_text").isNull() | (F.col("cleaned_review_text") == "")
    labeled = labeled.withColumn("outcome", F.when(~blank, outcome()))
    labeled = review_time_fields(labeled).drop("review_datetime")
    return labeled.select(*VERSION.fieldNames())


def winners(version_stream: DataFrame) -> DataFrame:
    """Per micro-batch, the current winner of every id that received rows (a JVM aggregation)."""
    order = F.struct(
        F.col("helpful_votes").isNull().alias("__missing"),
        F.bitwise_not(F.col("helpful_votes")).alias("__fewer"),
        F.col("tie").alias("__tie"),
        *[F.col(c) for c in VERSION.fieldNames()],
    )
    best = version_stream.groupBy("review_id").agg(F.min(order).alias("__best"))
    return best.select(*[F.col(f"__best.{c}").alias(c) for c in VERSION.fieldNames()])


#: The best version of an id, ordered like the batch dedup, with what the counts need of it.
_BEST = "best struct<missing: boolean, fewer: bigint, tie: string, outcome: string, review_date: date>"


def best_versions(versions: DataFrame) -> DataFrame:
    """(review_id, best): the preferred version of each id, without its texts."""
    order = F.struct(
        F.col("helpful_votes").isNull().alias("missing"),
        F.bitwise_not(F.col("helpful_votes")).alias("fewer"),
        "tie",
        "outcome",
        "review_date",
    )
    return versions.groupBy("review_id").agg(F.min(order).alias("best"))


def outcome_changes(new: DataFrame, earlier: DataFrame) -> DataFrame:
    """(new outcome, replaced outcome) of the ids whose winner changes; both inputs are ``best_versions`` rows.

    ``earlier`` may have several rows of an id. Of a small batch the ids are sent to the earlier rows, which are
    then read but not shuffled.
    """
    known = earlier.join(new.select("review_id"), "review_id", "left_semi")
    old = known.groupBy("review_id").agg(F.min("best").alias("old"))
    changed = new.join(old, "review_id", "left").where("old IS NULL OR best < old")
    return changed.select(
        "review_id",
        "best.outcome",
        "best.review_date",
        F.col("old.outcome").alias("old_outcome"),
        F.col("old.review_date").alias("old_date"),
    )


def _count_deltas(emitted: DataFrame, keys: list[str]) -> DataFrame:
    """+1 for each new outcome, -1 for each replaced one, summed per key."""
    one = F.lit(1).cast("bigint")
    new = F.struct("outcome", "review_date", one.alias("delta"))
    old = F.struct(F.col("old_outcome").alias("outcome"), F.col("old_date").alias("review_date"), (-one).alias("delta"))
    moves = emitted.select(F.inline(F.array(new, old))).where("outcome IS NOT NULL")
    return moves.groupBy(*keys).agg(F.sum("delta").alias("delta"))


def _previous_counts(spark: SparkSession, folder: str, batch_id: int, schema: str) -> DataFrame:
    """Counts as of the last committed batch before ``batch_id`` (empty at the start)."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    all_versions = spark.read.parquet(folder)
    prior = all_versions.filter(F.col("batch") < batch_id)
    last = prior.agg(F.max("batch")).first()[0]
    if last is None:
        return spark.createDataFrame([], schema)
    return prior.filter(F.col("batch") == last).drop("batch")


class RowsWriter:
    """``foreachBatch``: the batch's new winners, written under the batch id."""

    def __init__(self, rows_path: str):
        self.rows_path = rows_path

    def __call__(self, emitted: DataFrame, batch_id: int) -> None:
        emitted.write.mode("overwrite").parquet(f"{self.rows_path}/batch={batch_id}")


class CountsWriter:
    """``foreachBatch``: apply the batch's outcome changes to the count table of the last batch."""

    def __init__(self, counts_path: str, count_keys: list[str] | None = None):
        self.counts_path = counts_path
        self.count_keys = count_keys or ["outcome"]

    def __call__(self, changes: DataFrame, batch_id: int) -> None:
        spark = changes.sparkSession
        deltas = _count_deltas(changes, self.count_keys)
        schema = ", ".join(
            [("review_date date" if k == "review_date" else f"{k} string") for k in self.count_keys]
            + ["reviews bigint"]
        )
        previous = _previous_counts(spark, self.counts_path, batch_id, schema)
        merged = (
            previous.select(*self.count_keys, F.col("reviews").alias("delta"))
            .unionByName(deltas)
            .groupBy(*self.count_keys)
            .agg(F.sum("delta").cast("bigint").alias("reviews"))
            .filter(F.col("reviews") != 0)
        )
        merged.coalesce(1).write.mode("overwrite").parquet(f"{self.counts_path}/batch={batch_id}")


class OutcomesWriter:
    """``foreachBatch``: keep the batch's best versions and count the outcomes that they change."""

    def __init__(self, counts_path: str, count_keys: list[str] | None = None):
        self.winners_path = f"{counts_path.rstrip('/')}-winners"
        self.counts = CountsWriter(counts_path, count_keys)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        best_versions(batch).write.mode("overwrite").parquet(f"{self.winners_path}/batch={batch_id}")
        kept = batch.sparkSession.read.schema(f"review_id string, {_BEST}, batch bigint").parquet(self.winners_path)
        new, earlier = (kept.where(rows).drop("batch") for rows in (F.col("batch") == batch_id, F.col("batch") < batch_id))
        self.counts(outcome_changes(new, earlier), batch_id)


def start_labeling_stream(
    spark: SparkSession,
    landing: str,
    eligible_ids: DataFrame,
    rows_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
):
    """A restartable writer: stream -> versions -> winners -> rows written per batch."""
    from reviewlens.streaming.sources import review_stream

    raw = review_stream(spark, landing, max_files_per_trigger)
    return (
        winners(versions(raw, eligible_ids))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(RowsWriter(rows_path))
    )


def start_counts_stream(
    spark: SparkSession,
    landing: str,
    eligible_ids: DataFrame,
    counts_path: str,
    checkpoint: str,
    count_keys: list[str] | None = None,
    max_files_per_trigger: int | None = None,
):
    """A restartable writer: stream -> versions -> outcome changes -> counts per batch.

    The best versions of all batches are kept beside ``counts_path``, in a folder whose name ends in ``-winners``.
    """
    from reviewlens.streaming.sources import review_stream

    raw = review_stream(spark, landing, max_files_per_trigger)
    return (
        versions(raw, eligible_ids)
        .select("review_id", "helpful_votes", "tie", "outcome", "review_date")
        .writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(OutcomesWriter(counts_path, count_keys))
    )


def current_versions(spark: SparkSession, rows_path: str) -> DataFrame:
    """The winning version per review id among everything the stream has emitted."""
    emitted = spark.read.schema(VERSION).parquet(rows_path)
    return dedup_reviews(emitted.select(*VERSION.fieldNames()), CANONICAL_COLUMNS)


def current_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The count table of the last committed batch."""
    counts = spark.read.parquet(counts_path)
    last = counts.agg(F.max("batch")).first()[0]
    return counts.filter(F.col("batch") == last).drop("batch")
