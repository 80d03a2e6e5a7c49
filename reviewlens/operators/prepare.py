"""Canonical reviews to clean reviews: dedup, text cleaning, time fields, length, history.

The stage order matters: history only counts reviews that survived dedup and cleaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions import text as TX
from reviewlens.operators.keysets import set_apart
from reviewlens.schemas import CANONICAL_COLUMNS, CLEAN_COLUMNS

_ROW = "__reviewlens_row"
_TIE = "__reviewlens_tie"
MS_PER_DAY = 86_400_000
# A bucket number no epoch-millisecond value can produce; it holds the null timestamps.
_NULL_BUCKET = -(2**62)


def content_hash(df: DataFrame, columns: list[str]) -> F.Column:
    """SHA-256 of the compact JSON object of ``columns`` in name order, null fields left out."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in sorted(columns)])), 256)


def dedup_reviews(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``review_id``: most helpful votes first (nulls last), then smallest content hash.

    The winner depends only on row content, never on input order or partitioning.  The
    ``row_number() == 1`` filter becomes a group limit that Spark also applies before the
    shuffle, so exact and near copies are thinned on the map side.
    """
    columns = columns or CANONICAL_COLUMNS
    w = Window.partitionBy("review_id").orderBy(
        F.col("helpful_votes").desc_nulls_last(), F.col(_TIE).asc()
    )
    return (
        df.withColumn(_TIE, content_hash(df, columns))
        .withColumn(_ROW, F.row_number().over(w))
        .filter(F.col(_ROW) == 1)
        .select(*df.columns)
    )


def dedup_stored(df: DataFrame) -> DataFrame:
    """``dedup_reviews`` for a stored table: only reviews whose id may occur twice are shuffled.

    Repeated ids are found by counting 64-bit hashes, so few bytes move for each review.
    """
    name = F.xxhash64("review_id").alias("name")
    repeated = df.select(name).groupBy("name").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    named = df.withColumn("name", name)
    maybe, single = (part.drop("name") for part in set_apart(named, repeated, "name"))
    return single.unionByName(dedup_reviews(maybe))


def clean_text(df: DataFrame, source: str = "review_text") -> DataFrame:
    """Add ``cleaned_review_text`` and drop rows whose cleaned text is null or empty.

    The cleaned text is produced by exploding a one-element array that is empty for blank
    results.  A plain filter on the new column would be pushed below the projection and
    the regular expressions would run again inside every later filter; the generator keeps
    them to one evaluation per row.
    """
    cleaned = TX.cleaned_text(F.col(source))
    kept = F.filter(F.array(cleaned), lambda c: c.isNotNull() & (c != F.lit("")))
    out = df.select("*", F.explode(kept).alias("__rl_cleaned"))
    return out.drop("cleaned_review_text").withColumnRenamed("__rl_cleaned", "cleaned_review_text")


def review_time_fields(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """UTC instant and UTC calendar date of an epoch-millisecond column.

    The date comes from the epoch day number, so it does not depend on the session time zone.
    """
    millis = F.col(ts)
    day = F.floor(millis / F.lit(MS_PER_DAY)).cast("int")
    return df.withColumn("review_datetime", F.timestamp_millis(millis)).withColumn(
        "review_date", F.date_add(F.lit("1970-01-01").cast("date"), day)
    )


def text_features(df: DataFrame, cleaned: str = "cleaned_review_text") -> DataFrame:
    return df.withColumn("review_length_chars", TX.char_length(F.col(cleaned))).withColumn(
        "review_word_count", TX.word_count(F.col(cleaned))
    )


def prior_history(
    df: DataFrame,
    product: str = "product_id",
    ts: str = "timestamp",
    rating: str = "rating",
    bucket_ms: int = MS_PER_DAY,
) -> DataFrame:
    """Count and mean rating of each product's strictly earlier reviews.

    Reviews with equal timestamps do not see each other.  Null timestamps count as earlier
    than every other review, and a null-timestamp review sees all of its product's
    null-timestamp reviews, itself included.  Null ratings count but are not averaged.

    A window per product would put a hot product (possibly a third of all reviews) into one
    task, and even one (product, timestamp) may be hot.  All reviews of a product with the
    same timestamp share their history, so the work runs on aggregates:

    1. per (product, timestamp) counts and rating sums, a partial aggregate that combines
       a hot key on the map side;
    2. per (product, day) totals of those, and per product a running sum over its days
       (one row per active day, small);
    3. per (product, day) a running sum over the distinct timestamps of that day;
    4. the history of each (product, timestamp) joined back onto the reviews, which is the
       only shuffle of whole rows; adaptive execution splits a hot key in that join.
    """
    pkey, pnull, bucket = "__rl_pkey", "__rl_pnull", "__rl_bucket"
    tnull, tkey = "__rl_tnull", "__rl_tkey"
    keyed = (
        df.withColumn(pnull, F.col(product).isNull())
        .withColumn(pkey, F.coalesce(F.col(product).cast("string"), F.lit("")))
        .withColumn(tnull, F.col(ts).isNull())
        .withColumn(tkey, F.coalesce(F.col(ts), F.lit(0).cast("bigint")))
    )
    per_ts = keyed.groupBy(pkey, pnull, tnull, tkey).agg(
        F.count(F.lit(1)).alias("__rl_n"),
        F.count(F.col(rating)).alias("__rl_nr"),
        F.sum(F.col(rating)).alias("__rl_s"),
    )
    per_ts = per_ts.withColumn(
        bucket,
        F.when(F.col(tnull), F.lit(_NULL_BUCKET).cast("bigint")).otherwise(
            F.floor(F.col(tkey) / F.lit(bucket_ms)).cast("bigint")
        ),
    )
    totals = per_ts.groupBy(pkey, pnull, bucket).agg(
        F.sum("__rl_n").alias("__rl_bn"), F.sum("__rl_nr").alias("__rl_bnr"), F.sum("__rl_s").alias("__rl_bs")
    )
    earlier_days = Window.partitionBy(pkey, pnull).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        pkey,
        pnull,
        bucket,
        F.coalesce(F.sum("__rl_bn").over(earlier_days), F.lit(0)).alias("__rl_on"),
        F.coalesce(F.sum("__rl_bnr").over(earlier_days), F.lit(0)).alias("__rl_onr"),
        F.sum("__rl_bs").over(earlier_days).alias("__rl_os"),
    )
    earlier_ts = Window.partitionBy(pkey, pnull, bucket).orderBy(tkey).rowsBetween(Window.unboundedPreceding, -1)
    within = per_ts.select(
        pkey,
        pnull,
        bucket,
        tnull,
        tkey,
        "__rl_n",
        "__rl_nr",
        "__rl_s",
        F.coalesce(F.sum("__rl_n").over(earlier_ts), F.lit(0)).alias("__rl_wn"),
        F.coalesce(F.sum("__rl_nr").over(earlier_ts), F.lit(0)).alias("__rl_wnr"),
        F.sum("__rl_s").over(earlier_ts).alias("__rl_ws"),
    )
    hist = within.join(offsets, [pkey, pnull, bucket], "left")
    # A null-timestamp review sees its whole (null) group, itself included.
    own_n = F.when(F.col(tnull), F.col("__rl_n")).otherwise(F.col("__rl_wn"))
    own_nr = F.when(F.col(tnull), F.col("__rl_nr")).otherwise(F.col("__rl_wnr"))
    own_s = F.when(F.col(tnull), F.col("__rl_s")).otherwise(F.col("__rl_ws"))
    n_rated = F.col("__rl_onr") + own_nr
    total = F.when(F.col("__rl_os").isNull(), own_s).when(own_s.isNull(), F.col("__rl_os")).otherwise(
        F.col("__rl_os") + own_s
    )
    prior = hist.select(
        pkey,
        pnull,
        tnull,
        tkey,
        (F.col("__rl_on") + own_n).cast("bigint").alias("product_prior_review_count"),
        F.when(n_rated > 0, total / n_rated).cast("double").alias("product_prior_average_rating"),
    )
    return keyed.join(prior, [pkey, pnull, tnull, tkey], "left").select(
        *df.columns, "product_prior_review_count", "product_prior_average_rating"
    )


def preprocess_reviews(canonical: DataFrame, materialize=None) -> DataFrame:
    """Dedup, clean, time fields, text features, then point-in-time history, in that order.

    With ``materialize``, ``canonical`` should be a stored table, as deduplication then reads it twice.

    History reads its input twice (rows and per-day totals).  ``materialize``, when given,
    receives the cleaned rows and returns a DataFrame over a stored copy (for example
    ``DataFrame.checkpoint``), so the upstream scan, hashing and dedup run once.
    """
    cleaned = (
        canonical.select(*CANONICAL_COLUMNS)
        .transform(dedup_reviews if materialize is None else dedup_stored)
        .transform(clean_text)
        .transform(review_time_fields)
        .transform(text_features)
    )
    if materialize is not None:
        cleaned = materialize(cleaned)
    return prior_history(cleaned).select(*CLEAN_COLUMNS)
