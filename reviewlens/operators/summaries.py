"""Monitoring reports over ingested, clean and labeled reviews.

All of them are single aggregates (partial aggregation before the shuffle), so a hot product
or a dominant outcome is combined on the map side instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import rules as R
from reviewlens.operators.common import attach_row
from reviewlens.operators.weak import add_weak_labels, outcome
from reviewlens.schemas import ABSTAIN, CONFLICT, LABELED, MODEL_LABELS

COMPLAINT_CLASSES = [
    "FUNCTIONALITY",
    "BUILD_QUALITY",
    "SHIPPING",
    "FIT_COMPATIBILITY",
    "USABILITY_SETUP",
]


def complaint_class_counts(labeled: DataFrame) -> DataFrame:
    """Distinct reviews per outcome: the label when LABELED, else ABSTAIN or CONFLICT.

    The labeled table holds one row per review id, so counting non-null ids equals counting
    distinct ids, without the extra shuffle of a distinct aggregate.
    """
    return labeled.groupBy(outcome().alias("outcome")).agg(F.count("review_id").alias("reviews"))


def status_distribution(labeled: DataFrame, status: str = "weak_label_status") -> DataFrame:
    """Rows and share per status (null named NONE), plus a TOTAL row.

    The total is a window over the handful of grouped rows, not a second scan.
    """
    from pyspark.sql import Window

    per = labeled.groupBy(F.coalesce(F.col(status), F.lit("NONE")).alias("weak_label_status")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    total = F.sum("rows").over(Window.partitionBy())
    with_total = per.withColumn("__total", total)
    parts = with_total.select(
        "weak_label_status", "rows", (F.col("rows") / F.col("__total")).alias("share")
    )
    totals = with_total.groupBy().agg(F.max("__total").alias("rows")).select(
        F.lit("TOTAL").alias("weak_label_status"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.lit(1.0).alias("share"),
    )
    return parts.unionByName(totals)


def label_counts(df: DataFrame, label: str = "weak_label") -> DataFrame:
    """Rows per label of LABELED rows."""
    return (
        df.filter(F.col("weak_label_status") == F.lit(LABELED))
        .groupBy(F.col(label).alias("label"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def label_distribution(labeled: DataFrame, training: DataFrame) -> DataFrame:
    """Rows per accepted label in the labeled table and in the training set."""
    a = label_counts(labeled).select(F.lit("labeled").alias("source"), "label", "rows")
    b = (
        training.groupBy(F.col("weak_label").alias("label"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("training").alias("source"), "label", "rows")
    )
    return a.unionByName(b)


def _phrases(rules) -> list[tuple]:
    return [(rule, phrase) for rule in rules for phrase in rule.phrases]


def _phrase_hits(labeled: DataFrame, rules, every_row: bool = False) -> DataFrame:
    """A row per review and rule phrase that fires on it; ``phrase_no`` is its place in ``_phrases``.

    With ``every_row``, each review also gives a row with the number after the last phrase.
    """
    lowered, rating = F.lower(F.col("cleaned_review_text")), F.col("rating")
    phrases = _phrases(rules)
    numbers = [F.when(R.phrase_hit(lowered, p) & R.gate(rule, rating), i).otherwise(-1) for i, (rule, p) in enumerate(phrases)]
    if every_row:
        numbers.append(F.lit(len(phrases)))
    fired = labeled.withColumn("__fired", F.array_remove(F.array(*numbers), -1))
    return fired.withColumn("phrase_no", F.explode("__fired")).drop("__fired")


def _by_phrase(*counts: str) -> Column:
    """Gathers a few counts per phrase, of which there are as many as in the rules, in one map."""
    return F.map_from_entries(F.collect_list(F.struct("phrase_no", F.struct(*counts)))).alias("__counts")


def _phrase_rows(rules, *counts: str) -> Column:
    """One row per rule phrase from the map of ``_by_phrase``; phrases that never fire count 0."""
    rows = []
    for i, (rule, phrase) in enumerate(_phrases(rules)):
        found = [F.coalesce(F.col("__counts")[i][c], F.lit(0)).alias(c) for c in counts]
        rows.append(F.struct(F.lit(rule.label).alias("label"), F.lit(phrase).alias("phrase"), *found))
    return F.explode(F.array(*rows)).alias("r")


def phrase_coverage(labeled: DataFrame, rules=R.DEFAULT_RULES) -> DataFrame:
    """Per rule phrase: reviews it fires on, and how many of them are LABELED or CONFLICT."""
    status = F.col("weak_label_status")
    counts = _phrase_hits(labeled, rules).groupBy("phrase_no").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(status == F.lit(LABELED)).alias("labeled"),
        F.count_if(status == F.lit(CONFLICT)).alias("conflict"),
    )
    names = ("matches", "labeled", "conflict")
    return counts.agg(_by_phrase(*names)).select(_phrase_rows(rules, *names)).select("r.*")


def conflict_pairs(votes: DataFrame) -> DataFrame:
    """Unordered pairs of labels voting together in CONFLICT reviews (at most 15 pairs)."""
    conflicts = votes.filter(F.size("votes") >= 2).select(
        "review_id", F.array_sort(F.array_distinct("votes")).alias("v")
    )
    a = conflicts.select("review_id", "v", F.posexplode("v").alias("ia", "label_a"))
    pairs = a.select(
        "review_id",
        "label_a",
        F.explode(F.slice("v", F.col("ia") + 2, F.size("v"))).alias("label_b"),
    )
    return pairs.groupBy("label_a", "label_b").agg(F.count(F.lit(1)).alias("reviews"))


def product_complaint_rates(labeled: DataFrame) -> DataFrame:
    status = F.col("weak_label_status")
    label = F.col("weak_label")
    is_labeled = status == F.lit(LABELED)
    cols = [
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(is_labeled).alias("labeled"),
        F.count_if(is_labeled & (label != F.lit("NO_COMPLAINT"))).alias("complaints"),
    ]
    cols += [F.count_if(is_labeled & (label == F.lit(c))).alias(c.lower()) for c in COMPLAINT_CLASSES]
    cols += [
        F.count_if(status == F.lit(ABSTAIN)).alias("abstain"),
        F.count_if(status == F.lit(CONFLICT)).alias("conflict"),
        F.avg("rating").alias("mean_rating"),
    ]
    out = labeled.groupBy("product_id").agg(*cols)
    return out.select(
        "product_id",
        "reviews",
        "labeled",
        "complaints",
        (F.col("complaints") / F.col("reviews")).alias("complaint_share"),
        *[c.lower() for c in COMPLAINT_CLASSES],
        "abstain",
        "conflict",
        "mean_rating",
    )


def month_of(date_col: str = "review_date") -> F.Column:
    return F.trunc(F.col(date_col), "month")


def monthly_label_trend(labeled: DataFrame) -> DataFrame:
    """Outcome counts per UTC month and their share of the month."""
    from pyspark.sql import Window

    per = labeled.groupBy(month_of().alias("month"), outcome().alias("outcome")).agg(
        F.count(F.lit(1)).alias("reviews")
    )
    month_total = F.sum("reviews").over(Window.partitionBy("month"))
    return per.withColumn("share", F.col("reviews") / month_total)


def complaint_surges(labeled: DataFrame) -> DataFrame:
    """Complaints per product, class and month beside what the product's earlier months lead to expect.

    Reviews are counted per product, month and outcome first. Running totals over these few rows count all
    earlier months of a product, also those without a complaint. Reviews without a date take no part.
    """
    from pyspark.sql import Window

    dated = labeled.where(F.col("review_date").isNotNull())
    counts = dated.groupBy("product_id", month_of().alias("month"), outcome().alias("weak_label")).agg(F.count(F.lit(1)).alias("complaints"))
    month = (F.year("month") * 12 + F.month("month")).cast("bigint")
    product, label = Window.partitionBy("product_id").orderBy(month), Window.partitionBy("product_id", "weak_label").orderBy(month)
    earlier = (Window.unboundedPreceding, -1)
    totals = counts.select(
        "product_id",
        "weak_label",
        "month",
        "complaints",
        F.sum("complaints").over(Window.partitionBy("product_id", "month")).alias("reviews"),
        F.coalesce(F.sum("complaints").over(label.rangeBetween(*earlier)), F.lit(0)).alias("prior_complaints"),
        F.coalesce(F.sum("complaints").over(product.rangeBetween(*earlier)), F.lit(0)).alias("prior_reviews"),
    )
    expected = F.try_divide((F.col("reviews") * F.col("prior_complaints")).cast("double"), F.col("prior_reviews"))
    return totals.where(~F.col("weak_label").isin("NO_COMPLAINT", ABSTAIN, CONFLICT)).withColumn("expected", expected)


def rating_label_crosstab(labeled: DataFrame) -> DataFrame:
    return labeled.groupBy("rating", outcome().alias("outcome")).agg(
        F.count(F.lit(1)).alias("reviews")
    )


def monthly_review_volume(clean: DataFrame) -> DataFrame:
    vp = F.col("verified_purchase")
    return clean.groupBy("product_id", month_of().alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("rating").alias("mean_rating"),
        F.try_divide(F.count_if(vp).cast("double"), F.count(vp)).alias("verified_share"),
    )


def review_length_percentiles(
    labeled: DataFrame, percentiles=(0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate length percentiles per group ('ALL' and each accepted label).

    ``percentile_approx`` keeps a bounded sketch per group, merged across tasks, with rank
    error about ``1 / accuracy`` of the group size.
    """
    length = F.col("review_length_chars")
    groups = labeled.select(
        F.explode(
            F.array(
                F.lit("ALL"),
                F.when(F.col("weak_label_status") == F.lit(LABELED), F.col("weak_label")),
            )
        ).alias("label_group"),
        length,
    ).filter(F.col("label_group").isNotNull())
    agg = groups.groupBy("label_group").agg(
        F.percentile_approx(length, list(percentiles), accuracy).alias("q"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.select(
        "label_group",
        F.posexplode("q").alias("i", "length"),
        "rows",
    ).select(
        "label_group",
        F.element_at(F.array(*[F.lit(float(p)) for p in percentiles]), F.col("i") + 1).alias("percentile"),
        F.col("length").cast("int").alias("length"),
        "rows",
    )


def reviewers_per_product(reviews: DataFrame) -> DataFrame:
    """Distinct reviewers and rows per product.

    Rows are first counted per (product, user), which spreads a hot product over all tasks.
    """
    pairs = reviews.groupBy("parent_asin", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("parent_asin").agg(
        F.count("user_id").alias("reviewers"), F.sum("n").cast("bigint").alias("rows")
    )


def dedup_summary(canonical: DataFrame) -> DataFrame:
    """Per product: input rows, distinct ids, repeated ids, removed rows and vote changes.

    Two aggregates: per (product, review id), then per product. The first is keyed by one struct, so rows that
    arrive partitioned by product are dealt out again by review and a hot product is not left to one task.
    """
    votes = F.col("helpful_votes")
    per_id = canonical.groupBy(F.struct("product_id", "review_id").alias("review")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(votes).alias("voted"),
        F.min(votes).alias("fewest"),
        F.max(votes).alias("most"),
    )
    differ = (F.col("fewest") < F.col("most")) | ((F.col("voted") > 0) & (F.col("voted") < F.col("n")))
    out = per_id.groupBy("review.product_id").agg(
        F.sum("n").alias("input_rows"),
        F.count(F.lit(1)).alias("distinct_reviews"),
        F.count_if(F.col("n") > 1).alias("repeated_ids"),
        F.count_if(differ).alias("vote_changes"),
    )
    return out.select(
        "product_id",
        F.col("input_rows").cast("bigint").alias("input_rows"),
        "distinct_reviews",
        "repeated_ids",
        (F.col("input_rows") - F.col("distinct_reviews")).cast("bigint").alias("removed_rows"),
        "vote_changes",
    )


def hot_products(reviews: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` products by raw review rows, with their share of all rows and rank.

    For sizing skew handling before a run: one product can hold a large share of reviews.
    A partial aggregate per product, then a map-side top-k; the total is a second tiny
    aggregate, not a window over the whole table.
    """
    from pyspark.sql import Window

    per = reviews.groupBy("parent_asin").agg(F.count(F.lit(1)).alias("rows"))
    total = reviews.agg(F.count(F.lit(1)).alias("__total"))
    best = per.orderBy(F.col("rows").desc(), F.col("parent_asin").asc_nulls_last()).limit(top)
    ranked = best.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("parent_asin").asc_nulls_last()))
    )
    return attach_row(ranked, total).select(
        "rank", "parent_asin", "rows", (F.col("rows") / F.col("__total")).alias("share")
    )


def hot_products_monthly(reviews: DataFrame, top: int = 5) -> DataFrame:
    """Per UTC month of posting, the ``top`` products by raw review rows and their share.

    Shows whether one product's dominance grows over time.  A partial aggregate per
    (month, product), then a per-month top-k whose literal bound Spark applies before the
    shuffle as well; month totals come from a second small aggregate.
    """
    from pyspark.sql import Window

    month = F.trunc(F.expr("date_from_unix_date(cast(floor(timestamp / 86400000) AS int))"), "month")
    per = reviews.groupBy(month.alias("month"), "parent_asin").agg(F.count(F.lit(1)).alias("rows"))
    totals = per.groupBy("month").agg(F.sum("rows").alias("__month_rows"))
    order = Window.partitionBy("month").orderBy(F.col("rows").desc(), F.col("parent_asin").asc_nulls_last())
    ranked = per.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= F.lit(top))
    return ranked.join(totals, ranked["month"].eqNullSafe(totals["month"])).select(
        ranked["month"], "rank", "parent_asin", "rows", (F.col("rows") / F.col("__month_rows")).alias("share")
    )


def phrase_drift(labeled: DataFrame, rules=R.DEFAULT_RULES) -> DataFrame:
    """Per UTC month and rule phrase: clean reviews it fires on and its share of the month.

    One pass counts per month and phrase; the row that every review gives counts the month itself.
    """
    hits = _phrase_hits(labeled, rules, every_row=True).groupBy(month_of().alias("month"), "phrase_no")
    months = hits.agg(F.count(F.lit(1)).alias("matches")).groupBy("month").agg(_by_phrase("matches"))
    reviews = F.col("__counts")[len(_phrases(rules))]["matches"].alias("reviews")
    out = months.select("month", reviews, _phrase_rows(rules, "matches"))
    out = out.select("month", "r.label", "r.phrase", "r.matches", "reviews")
    return out.withColumn("share", F.col("matches") / F.col("reviews"))


def outcome_changes(labeled: DataFrame, rules=R.DEFAULT_RULES) -> DataFrame:
    """Each labeled review's outcome beside the one that ``rules`` give its text now."""
    kept = labeled.select("review_id", "cleaned_review_text", "rating", outcome().alias("outcome_before"))
    return add_weak_labels(kept, rules=rules).select("review_id", "outcome_before", outcome().alias("outcome_after"))


def rule_change_impact(outcomes: DataFrame, sheet: DataFrame) -> DataFrame:
    """Reviews per outcome before and after a change of the rules, and which of the two people confirm.

    ``outcomes`` has review_id, outcome_before and outcome_after; each row of the annotation sheet with a class
    that rules can give counts, also if the sheet repeats a review.
    """
    pair = ["outcome_before", "outcome_after"]
    people = sheet.where(F.col("human_label").isin(MODEL_LABELS)).select("review_id", "human_label")
    asked = outcomes.join(people, "review_id").groupBy(*pair)
    names = ["annotated", "confirmed_before", "confirmed_after"]
    asked = asked.agg(F.count(F.lit(1)).alias(names[0]), *[F.count_if(F.col("human_label") == F.col(o)).alias(n) for o, n in zip(pair, names[1:])])
    counts = outcomes.groupBy(*pair).agg(F.count(F.lit(1)).alias("reviews")).join(asked, pair, "left")
    return counts.select(*pair, "reviews", *[F.coalesce(name, F.lit(0)).alias(name) for name in names])
