"""Reproducible samples and splits.

Every draw orders rows by a seeded SHA-256 of the review id (ties by the id), never by
``rand``: the same rows come out however the input is partitioned or ordered.

Per-group top-k draws use ``row_number`` with a literal bound, which Spark turns into a
group limit applied before the shuffle as well as after it, so even a stratum holding most
of the table sends at most k rows per task across the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.keys import seeded_hash
from reviewlens.schemas import ABSTAIN, CONFLICT, LABELED, MODEL_LABELS

SAMPLE_COLUMNS = ["review_id", "cleaned_review_text", "rating", "weak_label", "weak_label_status"]
# Default annotation quotas: 60 per weak label, 100 abstentions, 20 conflicts, 20 global draws.
DEFAULT_LABEL_QUOTA = 60
DEFAULT_ABSTAIN_QUOTA = 100
DEFAULT_CONFLICT_QUOTA = 20
DEFAULT_GLOBAL_DRAW = 20
STRATUM_SEED, GLOBAL_SEED, NUMBERING_SEED = "42", "43", "44"

_KEY = "__rl_key"
_RANK = "__rl_rank"


def seeded_sample(df: DataFrame, n: int = 20, seed: str = GLOBAL_SEED, condition=None) -> DataFrame:
    """The ``min(n, rows)`` matching rows with the smallest seeded hash; a map-side top-k."""
    if condition is not None:
        df = df.filter(condition)
    return (
        df.withColumn(_KEY, seeded_hash(seed, F.col("review_id")))
        .orderBy(F.col(_KEY), F.col("review_id"))
        .limit(n)
        .drop(_KEY)
    )


def default_quotas(
    labels=MODEL_LABELS,
    label_quota: int = DEFAULT_LABEL_QUOTA,
    abstain: int = DEFAULT_ABSTAIN_QUOTA,
    conflict: int = DEFAULT_CONFLICT_QUOTA,
) -> dict[str, int]:
    quotas = {label: label_quota for label in labels}
    quotas[ABSTAIN] = abstain
    quotas[CONFLICT] = conflict
    return quotas


def stratum() -> F.Column:
    status = F.col("weak_label_status")
    return F.when(status == F.lit(LABELED), F.col("weak_label")).when(
        status.isin(ABSTAIN, CONFLICT), status
    )


def top_per_group(df: DataFrame, group: F.Column | str, key: F.Column, quota: F.Column, max_quota: int) -> DataFrame:
    """Rows ranked within ``group`` by (key, review_id) whose rank is within ``quota``.

    ``max_quota`` is the literal bound that enables the pre-shuffle group limit.
    """
    group = F.col(group) if isinstance(group, str) else group
    w = Window.partitionBy(group).orderBy(key, F.col("review_id"))
    ranked = df.withColumn(_RANK, F.row_number().over(w))
    return ranked.filter(F.col(_RANK) <= F.lit(max_quota)).filter(F.col(_RANK) <= quota).drop(_RANK)


def quota_sample(labeled: DataFrame, quotas: dict[str, int] | None = None, seed: str = STRATUM_SEED) -> DataFrame:
    """Up to ``quotas[s]`` rows of each stratum s with the smallest seeded hash."""
    quotas = quotas or default_quotas()
    quota = F.element_at(
        F.create_map(*[x for k, v in quotas.items() for x in (F.lit(k), F.lit(int(v)))]),
        F.col("stratum"),
    )
    base = labeled.select(*SAMPLE_COLUMNS).withColumn("stratum", stratum())
    base = base.filter(F.col("stratum").isin(list(quotas)))
    base = base.withColumn(_KEY, seeded_hash(seed, F.col("review_id")))
    picked = top_per_group(base, "stratum", F.col(_KEY), quota, max(quotas.values()))
    return picked.select("stratum", *SAMPLE_COLUMNS)


def annotation_sample(
    labeled: DataFrame,
    quotas: dict[str, int] | None = None,
    global_draw: int = DEFAULT_GLOBAL_DRAW,
    seeds: tuple[str, str, str] = (STRATUM_SEED, GLOBAL_SEED, NUMBERING_SEED),
) -> DataFrame:
    """Strata plus a global draw, each review once, numbered 1..n by a third seeded hash.

    The sample is bounded by the quotas (500 rows by default), so the final numbering
    window over the whole sample runs on a bounded input.
    """
    strata = quota_sample(labeled, quotas, seeds[0]).select(*SAMPLE_COLUMNS)
    extra = seeded_sample(labeled.select(*SAMPLE_COLUMNS), global_draw, seeds[1])
    return numbered(strata.unionByName(extra).dropDuplicates(["review_id"]), seeds[2])


def numbered(sample: DataFrame, seed: str = NUMBERING_SEED) -> DataFrame:
    """A bounded sample with annotation_id in front: 1 to n by a seeded hash, which tells nothing about the rows."""
    order = Window.orderBy(seeded_hash(seed, F.col("review_id")), F.col("review_id"))
    return sample.select(F.row_number().over(order).cast("int").alias("annotation_id"), *sample.columns)


def one_per_text(rows: DataFrame) -> DataFrame:
    """Of rows with equal text, the one with the smallest review id. Only hashes and ids are shuffled to find it."""
    text = F.sha2(F.coalesce("cleaned_review_text", F.lit("")), 256)
    first = rows.groupBy(text.alias("text")).agg(F.min("review_id").alias("review_id")).select("review_id")
    return rows.join(first, "review_id", "left_semi").select(*rows.columns)


def blind_sheet(sample: DataFrame) -> DataFrame:
    """The sheet people fill in: no weak label, empty ``human_label`` and ``notes``."""
    return sample.select(
        "annotation_id",
        "review_id",
        "cleaned_review_text",
        "rating",
        F.lit("").alias("human_label"),
        F.lit("").alias("notes"),
    )


def provenance_sheet(sample: DataFrame) -> DataFrame:
    return sample.select("annotation_id", *SAMPLE_COLUMNS)


def sample_provenance(sample: DataFrame) -> DataFrame:
    return sample.groupBy("weak_label_status", "weak_label").agg(F.count(F.lit(1)).alias("rows"))


def label_examples(labeled: DataFrame, n: int = 10, seed: str = "label-examples") -> DataFrame:
    """Up to ``n`` repeatable random examples per accepted label."""
    base = labeled.filter(F.col("weak_label_status") == F.lit(LABELED)).select(
        "weak_label", "review_id", "cleaned_review_text", "rating"
    )
    key = seeded_hash(seed, F.col("review_id"))
    return top_per_group(base, "weak_label", key, F.lit(n), n)


def split_quotas(class_counts: DataFrame, fraction: float = 0.2) -> DataFrame:
    """Validation rows per class: ``ceil(fraction * n)`` shared out by largest remainder.

    ``class_counts`` has one row per class (``weak_label``, ``n_c``); it is tiny, so the
    window without partitioning runs over a handful of rows.
    """
    all_w = Window.partitionBy()
    c = class_counts
    c = c.withColumn("__n", F.sum("n_c").over(all_w))
    c = c.withColumn("__v", F.ceil(F.lit(fraction) * F.col("__n")))
    share = F.col("__v").cast("decimal(19,0)") * F.col("n_c").cast("decimal(19,0)")  # whole numbers, so ties are exact
    c = c.withColumn("__frac", share % F.col("__n"))
    c = c.withColumn("__base", ((share - F.col("__frac")) / F.col("__n")).cast("bigint"))
    c = c.withColumn("__left", F.col("__v") - F.sum("__base").over(all_w))
    order = Window.orderBy(F.col("__frac").desc(), F.col("weak_label").asc())
    c = c.withColumn("__pos", F.row_number().over(order))
    return c.select(
        "weak_label",
        "n_c",
        (F.col("__base") + F.when(F.col("__pos") <= F.col("__left"), 1).otherwise(0)).cast("bigint").alias("v_c"),
    )


class SplitError(ValueError):
    """A class is too small to split."""


def split_cuts(rows: DataFrame, fraction: float = 0.2, prefix_digits: int = 4) -> DataFrame:
    """Per class, the last (hash, review id) of its validation rows; classes without validation rows are absent.

    ``rows`` has weak_label, review_id and the hash in ``__rl_key``. Rows are counted per class and hash prefix, and
    only the ids in the one prefix that holds the cut are sorted: with 4 hex digits about 1/65536 of a class.
    """
    buckets = rows.groupBy("weak_label", F.substring(_KEY, 1, prefix_digits).alias("__bucket")).agg(F.count(F.lit(1)).alias("__nb"))
    quotas = split_quotas(buckets.groupBy("weak_label").agg(F.sum("__nb").alias("n_c")), fraction)
    through = F.sum("__nb").over(Window.partitionBy("weak_label").orderBy("__bucket"))
    holds_cut = (
        buckets.withColumn("__through", through)
        .join(quotas, "weak_label")
        .withColumn("__take", F.col("v_c") - F.col("__through") + F.col("__nb"))
        .where((F.col("__take") > 0) & (F.col("__take") <= F.col("__nb")))
        .select("weak_label", "__bucket", "__take")
    )
    near = rows.withColumn("__bucket", F.substring(_KEY, 1, prefix_digits)).join(F.broadcast(holds_cut), ["weak_label", "__bucket"])
    order = Window.partitionBy("weak_label").orderBy(_KEY, "review_id")
    ranked = near.withColumn(_RANK, F.row_number().over(order)).where(F.col(_RANK) == F.col("__take"))
    return ranked.select("weak_label", F.struct(_KEY, "review_id").alias("__cut"))


def stratified_split(
    training: DataFrame,
    fraction: float = 0.2,
    seed: str = STRATUM_SEED,
    prefix_digits: int = 4,
) -> DataFrame:
    """Exact stratified train/validation split by seeded hash: the rows plus a ``split`` column.

    A class's validation rows are its ``v_c`` rows with the smallest seeded hash, so one cut per class decides every
    row where it lies: texts are neither sorted nor shuffled. Review ids must be unique.
    """
    key = seeded_hash(seed, F.col("review_id"))
    cuts = split_cuts(training.select("weak_label", "review_id", key.alias(_KEY)), fraction, prefix_digits)
    cuts = cuts.select(F.col("weak_label").alias("__class"), "__cut")  # a row per class, so small enough to send around
    tagged = training.join(F.broadcast(cuts), F.col("weak_label") == F.col("__class"), "left")
    in_validation = F.struct(key.alias(_KEY), F.col("review_id")) <= F.col("__cut")
    return tagged.select(*training.columns, F.when(in_validation, "validation").otherwise("train").alias("split"))


def check_splittable(training: DataFrame, minimum: int = 2) -> None:
    """Raise when a class has fewer than ``minimum`` rows (a tiny aggregate)."""
    small = (
        training.groupBy("weak_label")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") < minimum)
        .collect()
    )
    if small:
        raise SplitError(f"classes too small to split: {[(r.weak_label, r.n) for r in small]}")


def split_distribution(split: DataFrame) -> DataFrame:
    return split.groupBy("split", "weak_label").agg(F.count(F.lit(1)).alias("rows"))


def class_weights(split: DataFrame) -> DataFrame:
    """Balanced weights ``n / (k * n_c)`` over the train split's classes."""
    per = split.filter(F.col("split") == F.lit("train")).groupBy("weak_label").agg(
        F.count(F.lit(1)).alias("rows")
    )
    all_w = Window.partitionBy()
    n = F.sum("rows").over(all_w)
    k = F.count(F.lit(1)).over(all_w)
    return per.select("weak_label", "rows", (n / (k * F.col("rows"))).alias("weight"))
