"""Checking returned annotation sheets and scoring the rules against people.

Each check is a distributed aggregate that returns ``(check_order, check, violations,
passed)`` rows, so every failure is reported at once; :func:`raise_first_failure` turns the
table into the stop-at-first-error behaviour when a job wants it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.workspace import new_run_folder
from reviewlens.operators.common import attach_row
from reviewlens.schemas import ABSTAIN, CONFLICT, LABELED, LABELS

ANNOTATION_REQUIRED = ["annotation_id", "review_id", "cleaned_review_text", "rating", "human_label", "notes"]
PROVENANCE_REQUIRED = [
    "annotation_id",
    "review_id",
    "cleaned_review_text",
    "rating",
    "weak_label",
    "weak_label_status",
]
DEFAULT_SHEET_ROWS = 500


class ValidationError(ValueError):
    """A data-quality check failed."""


def _repeated_rows(df: DataFrame, key: str) -> F.Column:
    """Number of rows whose ``key`` value occurs more than once; null values are equal to each other."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))).scalar()


def _is_blank(label: F.Column) -> F.Column:
    """Null, or nothing but white space of any kind."""
    return label.isNull() | label.rlike(r"(?U)\A\s*\z")


def _check_rows(spark, rows: list[tuple[str, F.Column]], source: DataFrame) -> DataFrame:
    """Evaluate named violation counts as one aggregate and stack them in order."""
    wide = source.agg(*[c.cast("bigint").alias(f"c{i}") for i, (_, c) in enumerate(rows)])
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("check_order"),
                    F.lit(name).alias("check"),
                    F.coalesce(F.col(f"c{i}"), F.lit(0)).cast("bigint").alias("violations"),
                )
                for i, (name, _) in enumerate(rows)
            ]
        )
    ).alias("r")
    out = wide.select(stacked).select("r.*")
    return out.withColumn("passed", F.col("violations") == 0)


def _with_missing(df: DataFrame, required: list[str]) -> tuple[DataFrame, int]:
    missing = [c for c in required if c not in df.columns]
    for c in missing:
        df = df.withColumn(c, F.lit(None).cast("string"))
    return df, len(missing)


def completed(sheet: DataFrame, columns: list[str] = ANNOTATION_REQUIRED) -> DataFrame:
    """The sheet with its absent columns filled in as nulls."""
    return _with_missing(sheet, columns)[0]


def validate_annotations(
    sheet: DataFrame, expected_rows: int = DEFAULT_SHEET_ROWS, allowed=tuple(LABELS)
) -> DataFrame:
    """Checks of a returned sheet: columns, size, unique ids, blank and invalid labels."""
    df, n_missing = _with_missing(sheet, ANNOTATION_REQUIRED)
    label = F.col("human_label").cast("string")
    blank = _is_blank(label)
    rows = [
        ("missing_columns", F.lit(n_missing)),
        ("row_count", F.when(F.count(F.lit(1)) != F.lit(expected_rows), 1).otherwise(0)),
        ("repeated_annotation_id", F.first(_repeated_rows(df, "annotation_id"))),
        ("repeated_review_id", F.first(_repeated_rows(df, "review_id"))),
        ("blank_label", F.count_if(blank)),
        ("invalid_label", F.count_if(~blank & ~label.isin(list(allowed)))),
    ]
    return _check_rows(sheet.sparkSession, rows, df)


def annotation_offenders(sheet: DataFrame, allowed=tuple(LABELS)) -> DataFrame:
    """The offending values behind failed checks: (check, value, rows)."""
    absent = [c for c in ANNOTATION_REQUIRED if c not in sheet.columns]
    sheet, _ = _with_missing(sheet, ANNOTATION_REQUIRED)
    label = F.col("human_label")
    blank = _is_blank(label)
    parts = [sheet.sparkSession.createDataFrame([("missing_columns", c, 1) for c in absent], "check string, value string, rows bigint")]
    for key, name in (("annotation_id", "repeated_annotation_id"), ("review_id", "repeated_review_id")):
        parts.append(
            sheet.groupBy(F.col(key).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 1)
            .select(F.lit(name).alias("check"), "value", "rows")
        )
    for name, bad, value in (
        ("invalid_label", ~blank & ~label.isin(list(allowed)), label),
        ("blank_label", blank, F.col("annotation_id").cast("string")),
    ):
        counted = sheet.filter(bad).groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counted.select(F.lit(name).alias("check"), "value", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raise_first_failure(checks: DataFrame, offenders: DataFrame | None = None) -> None:
    """Raise :class:`ValidationError` for the first failed check in order.

    All offending values are written to a table that the error names.
    """
    failed = checks.filter(~F.col("passed")).orderBy("check_order").collect()
    if failed:
        first = failed[0]
        detail = ""
        if offenders is not None:
            path = new_run_folder(checks.sparkSession, "offenders")
            offenders.filter(F.col("check") == first.check).write.parquet(path)
            detail = f"; they are listed in {path}"
        raise ValidationError(f"{first.check} failed with {first.violations} violations{detail}")


def id_sets(annotations: DataFrame, labeled: DataFrame) -> DataFrame:
    """One row per id seen on either side: in_sheet, in_labeled (a full outer join)."""
    a = annotations.filter(F.col("review_id").isNotNull()).select("review_id").distinct()
    a = a.withColumn("in_sheet", F.lit(True))
    b = labeled.select("review_id").distinct().withColumn("in_labeled", F.lit(True))
    joined = a.join(b, "review_id", "full_outer")
    return joined.select(
        "review_id",
        F.coalesce("in_sheet", F.lit(False)).alias("in_sheet"),
        F.coalesce("in_labeled", F.lit(False)).alias("in_labeled"),
    )


def id_reconciliation(annotations: DataFrame, labeled: DataFrame) -> DataFrame:
    """Id counts in both directions without a full outer join of the big table.

    The labeled ids are unique (one row per review), so their count is a plain count, and
    the matched ids come from a semi-join against the sheet's small id set.
    """
    sheet_ids = annotations.filter(F.col("review_id").isNotNull()).select("review_id").distinct()
    lab_ids = labeled.select("review_id").filter(F.col("review_id").isNotNull())
    matched = lab_ids.join(sheet_ids, "review_id", "left_semi").agg(F.count_distinct("review_id").alias("matched"))
    n_sheet = sheet_ids.agg(F.count(F.lit(1)).alias("annotated_ids"))
    n_lab = lab_ids.agg(F.count(F.lit(1)).alias("labeled_ids"))
    out = attach_row(attach_row(n_sheet, n_lab), matched)
    return out.select(
        "annotated_ids",
        (F.col("annotated_ids") - F.col("matched")).alias("unknown_ids"),
        "labeled_ids",
        (F.col("labeled_ids") - F.col("matched")).alias("not_annotated"),
        "matched",
    )


def validate_provenance(
    sheet: DataFrame, annotations: DataFrame, expected_rows: int = DEFAULT_SHEET_ROWS
) -> DataFrame:
    """Provenance sheet checks, then id reconciliation against the returned sheet."""
    df, n_missing = _with_missing(sheet, PROVENANCE_REQUIRED)
    ann = annotations.filter(F.col("review_id").isNotNull()).select("review_id").distinct()
    ann = ann.withColumn("__in_ann", F.lit(True))
    prov = df.select("review_id").filter(F.col("review_id").isNotNull()).distinct().withColumn(
        "__in_prov", F.lit(True)
    )
    both = ann.join(prov, "review_id", "full_outer")
    recon = both.agg(
        F.count_if(F.col("__in_ann") & F.col("__in_prov").isNull()).alias("mfp"),
        F.count_if(F.col("__in_prov") & F.col("__in_ann").isNull()).alias("mfa"),
    )
    base = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.first(_repeated_rows(df, "annotation_id")).alias("ra"),
        F.first(_repeated_rows(df, "review_id")).alias("rr"),
    )
    base = attach_row(base, recon)
    rows = [
        ("missing_columns", F.lit(n_missing)),
        ("row_count", F.when(F.first("n") != F.lit(expected_rows), 1).otherwise(0)),
        ("repeated_annotation_id", F.first("ra")),
        ("repeated_review_id", F.first("rr")),
        ("missing_from_provenance", F.first("mfp")),
        ("missing_from_annotations", F.first("mfa")),
    ]
    return _check_rows(sheet.sparkSession, rows, base)


def merge_annotations(annotations: DataFrame, labeled: DataFrame) -> DataFrame:
    """Each sheet row with the weak label and status of the review with an equal id.

    A left join on ``review_id``; labeled ids are unique, so rows never multiply.  The big
    labeled table is first semi-joined with the sheet's ids (a small side Spark can
    broadcast), so only the annotated reviews travel to the left join.
    """
    sheet_ids = annotations.select("review_id").filter(F.col("review_id").isNotNull()).distinct()
    weak = labeled.select("review_id", "weak_label", "weak_label_status").join(sheet_ids, "review_id", "left_semi")
    merged = annotations.join(weak, "review_id", "left")
    correct = F.coalesce(
        (F.col("weak_label_status") == F.lit(LABELED)) & (F.col("weak_label") == F.col("human_label")),
        F.lit(False),
    )
    return merged.select(
        "annotation_id",
        "review_id",
        "cleaned_review_text",
        "rating",
        "human_label",
        "notes",
        "weak_label",
        "weak_label_status",
        correct.alias("correct"),
    )


def human_label_distribution(annotations: DataFrame) -> DataFrame:
    from pyspark.sql import Window

    per = annotations.groupBy("human_label").agg(F.count(F.lit(1)).alias("rows"))
    return per.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy()))


def weak_label_agreement(merged: DataFrame) -> DataFrame:
    lab = merged.filter(F.col("weak_label_status") == F.lit(LABELED))
    out = lab.agg(F.count(F.lit(1)).alias("total"), F.count_if("correct").alias("correct"))
    return out.withColumn("share", F.try_divide(F.col("correct").cast("double"), F.col("total")))


def weak_label_precision(merged: DataFrame) -> DataFrame:
    lab = merged.filter(F.col("weak_label_status") == F.lit(LABELED))
    out = lab.groupBy("weak_label").agg(
        F.count(F.lit(1)).alias("total"), F.count_if("correct").alias("correct")
    )
    return out.withColumn("share", F.try_divide(F.col("correct").cast("double"), F.col("total")))


def unresolved_breakdown(merged: DataFrame) -> DataFrame:
    return (
        merged.filter(F.col("weak_label_status").isin(ABSTAIN, CONFLICT))
        .groupBy("weak_label_status", "human_label")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def phrase_agreement(sheet: DataFrame, rules=None) -> DataFrame:
    """Per rule phrase: annotated reviews where it fires and how many people confirm its label.

    ``sheet`` is the returned annotation sheet (text, rating and human label as shown to
    people).  A phrase is confirmed on a row when the human label equals the phrase's rule
    label.  One pass of conditional counts over the sheet, stacked into one row per phrase.
    """
    from reviewlens.functions import rules as R

    rules = rules or R.DEFAULT_RULES
    lowered = F.lower(F.col("cleaned_review_text"))
    aggs, keys = [], []
    for i, rule in enumerate(rules):
        for j, phrase in enumerate(rule.phrases):
            hit = F.coalesce(R.phrase_hit(lowered, phrase) & R.gate(rule, F.col("rating")), F.lit(False))
            k = f"p{i}_{j}"
            keys.append((k, rule.label, phrase))
            aggs += [
                F.count_if(hit).alias(f"{k}_a"),
                F.count_if(hit & F.coalesce(F.col("human_label") == F.lit(rule.label), F.lit(False))).alias(f"{k}_c"),
            ]
    wide = sheet.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(label).alias("label"),
                    F.lit(phrase).alias("phrase"),
                    F.col(f"{k}_a").alias("annotated"),
                    F.col(f"{k}_c").alias("confirmed"),
                )
                for k, label, phrase in keys
            ]
        )
    ).alias("r")
    out = wide.select(rows).select("r.*")
    return out.withColumn("share", F.try_divide(F.col("confirmed").cast("double"), F.col("annotated")))


SHEET_KEY = ["annotation_id", "review_id"]


def _same_ids(a: DataFrame, b: DataFrame) -> F.Column:
    """Both ids are equal; null ids equal each other."""
    return a.annotation_id.eqNullSafe(b.annotation_id) & a.review_id.eqNullSafe(b.review_id)


def _label_sets(sheet: DataFrame, name: str) -> DataFrame:
    """Distinct labels per pair of ids in ascending order, null first; an empty label is null."""
    label = F.when(F.col("human_label") != "", F.col("human_label"))
    labels = F.sort_array(F.collect_set(label))
    with_null = F.when(F.bool_or(label.isNull()), F.concat(F.array(F.lit(None).cast("string")), labels)).otherwise(labels)
    return sheet.groupBy(*SHEET_KEY).agg(with_null.alias(name))


def changed_labels(old: DataFrame, new: DataFrame) -> DataFrame:
    """Pairs of ids in both versions of a sheet whose sets of labels differ."""
    a, b = _label_sets(old, "old_labels"), _label_sets(new, "new_labels")
    both = a.join(b, _same_ids(a, b)).where(F.col("old_labels") != F.col("new_labels"))
    return both.select(a.annotation_id, a.review_id, "old_labels", "new_labels")


def unmatched_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of either version of a sheet whose pair of ids the other lacks."""
    gone = old.join(new, _same_ids(old, new), "left_anti").withColumn("version", F.lit("old"))
    return gone.unionByName(new.join(old, _same_ids(new, old), "left_anti").withColumn("version", F.lit("new")))


def _with_counts(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Attaches what was aggregated per pair of ids; null ids equal each other."""
    counts = counts.withColumnsRenamed({"annotation_id": "__annotation", "review_id": "__review"})
    same = F.col("annotation_id").eqNullSafe(F.col("__annotation")) & F.col("review_id").eqNullSafe(F.col("__review"))
    return rows.join(counts, same, "left").drop("__annotation", "__review")


def pair_sheets(returned: DataFrame, provenance: DataFrame, strict: bool = False) -> DataFrame:
    """Each returned row with the weak label of the provenance row that has both its ids.

    ``pairing`` is ``repeated`` if the pair of ids occurs more than once in either sheet, else ``paired``
    if the provenance sheet has it, ``shifted`` if that has the review id beside other annotation ids only, else
    ``unknown``. When ``strict``, a repeated pair raises :class:`ValidationError`.
    """
    weak = F.min(F.struct("weak_label", "weak_label_status")).alias("weak")
    known = provenance.groupBy(*SHEET_KEY).agg(F.count(F.lit(1)).alias("known"), weak)
    again = returned.groupBy(*SHEET_KEY).agg(F.count(F.lit(1)).alias("again"))
    reviews = provenance.select(F.col("review_id").alias("__review"), F.lit(True).alias("seen")).distinct()
    joined = _with_counts(_with_counts(returned.select(*SHEET_KEY, "human_label"), known), again)
    joined = joined.join(reviews, F.col("review_id").eqNullSafe(F.col("__review")), "left")
    pairing = (
        F.when((F.col("known") > 1) | (F.col("again") > 1), "repeated")
        .when(F.col("known") == 1, "paired")
        .when(F.col("seen"), "shifted")
        .otherwise("unknown")
    )
    out = joined.select(*SHEET_KEY, "human_label", "weak.weak_label", "weak.weak_label_status", pairing.alias("pairing"))
    if strict and (repeated := out.where("pairing = 'repeated'").count()):
        raise ValidationError(f"{repeated} rows have a pair of ids that occurs more than once")
    return out


def raise_unpaired(unpaired: DataFrame) -> None:
    """Raise :class:`ValidationError` if there are rows; they are written to a table that the error names."""
    path = new_run_folder(unpaired.sparkSession, "unpaired")
    unpaired.write.parquet(path)
    if count := unpaired.sparkSession.read.parquet(path).count():
        raise ValidationError(f"{count} rows don't match the provenance sheet on both ids; they are listed in {path}")
