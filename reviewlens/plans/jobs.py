"""Publishing jobs: each reads its inputs from paths, writes its output atomically and checks it.

These are the batch programs a scheduler runs, stage by stage: ingest, preprocess, labeling,
annotation sample, annotation audit and training-set assembly, plus an end-to-end refresh
that resumes from the last published stage and an incremental preprocess that merges a new
batch of reviews into the published clean table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import audit, holdout, sampling, summaries
from reviewlens.operators.ingest import ingest_reviews
from reviewlens.operators.keysets import set_apart
from reviewlens.operators.prepare import (
    clean_text,
    content_hash,
    dedup_stored,
    preprocess_reviews,
    prior_history,
    review_time_fields,
    text_features,
)
from reviewlens.operators.weak import add_weak_labels
from reviewlens.schemas import (
    ANNOTATIONS,
    CANONICAL,
    CANONICAL_COLUMNS,
    CLEAN,
    CLEAN_COLUMNS,
    LABELED_REVIEWS,
    PRODUCT_REQUIRED,
    PROVENANCE,
    RAW_PRODUCTS,
    RAW_REVIEWS,
    REVIEW_REQUIRED,
)
from reviewlens.sources import sheets
from reviewlens.sources.parquet import read_declared
from reviewlens.plans.tables import ScratchTables, annotations, table_path
from reviewlens.sources.publish import is_published, publish, recover
from reviewlens.workspace import new_run_folder


class JobCheckError(RuntimeError):
    """A job's output failed a check; the published output is left as it was."""


def checkpointed(df: DataFrame) -> DataFrame:
    """Store ``df`` once in the session's checkpoint folder and read it from there."""
    from reviewlens.plans.tables import stored

    return stored(df)


def run_ingest(spark: SparkSession, product_paths, review_paths, output_path: str) -> str:
    """Raw products and review shards to published canonical reviews."""
    products = read_declared(spark, product_paths, RAW_PRODUCTS, PRODUCT_REQUIRED, check_files=True)
    reviews = read_declared(spark, review_paths, RAW_REVIEWS, REVIEW_REQUIRED, check_files=True)
    return publish(spark, ingest_reviews(products, reviews), output_path)


def run_preprocess(spark: SparkSession, canonical_path: str, output_path: str) -> str:
    """Published canonical reviews to the published clean table (restoring an orphaned backup first)."""
    recover(spark, output_path)
    canonical = read_declared(spark, canonical_path, CANONICAL)
    with ScratchTables(spark) as scratch:
        return publish(spark, preprocess_reviews(canonical, materialize=scratch.store), output_path)


@dataclass
class LabelingReport:
    rows: int
    status: DataFrame
    labels: DataFrame
    examples: DataFrame


def run_labeling(spark: SparkSession, clean_path: str, output_path: str, examples_per_label: int = 10) -> LabelingReport:
    """Label the clean table, publish it once its written rows are recounted, and summarize.

    Rows are counted as they are written, and the summaries read the published table, so nothing is cached.
    """
    labeled, counted = add_weak_labels(read_declared(spark, clean_path, CLEAN)), Observation()

    def check(staged: DataFrame) -> None:
        if (written := staged.count()) != counted.get["rows"]:
            raise JobCheckError(f"labeled table has {written} rows, expected {counted.get['rows']}")

    publish(spark, labeled.observe(counted, F.count(F.lit(1)).alias("rows")), output_path, check=check)
    published = read_declared(spark, output_path, LABELED_REVIEWS)
    return LabelingReport(
        counted.get["rows"],
        summaries.status_distribution(published).orderBy(F.col("rows").desc()),
        summaries.label_counts(published).orderBy(F.col("rows").desc()),
        sampling.label_examples(published, examples_per_label),
    )


def run_annotation_sample(
    spark: SparkSession,
    labeled_path: str,
    blind_csv: str,
    provenance_csv: str,
    quotas: dict[str, int] | None = None,
    global_draw: int = sampling.DEFAULT_GLOBAL_DRAW,
) -> DataFrame:
    """Draw the sample once, write the blind and provenance sheets from the same stored rows."""
    labeled = read_declared(spark, labeled_path, LABELED_REVIEWS)
    with ScratchTables(spark) as scratch:
        sample = scratch.store(sampling.annotation_sample(labeled, quotas, global_draw))
        publish(spark, sampling.blind_sheet(sample), blind_csv, writer=sheets.write_sheet)
        publish(spark, sampling.provenance_sheet(sample), provenance_csv, writer=sheets.write_sheet)
        report = sampling.sample_provenance(sample).collect()
    return spark.createDataFrame(report, "weak_label_status string, weak_label string, rows bigint")


@dataclass
class AuditReport:
    checks: DataFrame
    provenance_checks: DataFrame
    offenders: DataFrame
    unpaired: DataFrame
    human_labels: DataFrame
    status: DataFrame
    agreement: DataFrame
    precision: DataFrame
    unresolved: DataFrame


def run_audit(
    spark: SparkSession,
    sheet_csv: str,
    provenance_csv: str,
    labeled_path: str,
    merged_csv: str,
    expected_rows: int = audit.DEFAULT_SHEET_ROWS,
    strict: bool = True,
) -> AuditReport:
    """Check the returned sheet (stopping at the first failure when strict), merge, score, write.

    Rows must pair with the provenance sheet on both ids, one to one: people who sort or paste in a sheet can
    shift labels to other reviews, which no check of a single column shows.
    """
    sheet = checkpointed(sheets.read_sheet(spark, sheet_csv, ANNOTATIONS, required=[]))
    checks = audit.validate_annotations(sheet, expected_rows)
    offenders = audit.annotation_offenders(sheet)
    if strict:
        audit.raise_first_failure(checks, offenders)
    provenance = sheets.read_sheet(spark, provenance_csv, PROVENANCE, required=[])
    provenance_checks = audit.validate_provenance(provenance, sheet, expected_rows)
    unpaired = audit.pair_sheets(audit.completed(sheet), audit.completed(provenance, audit.PROVENANCE_REQUIRED), strict).where("pairing <> 'paired'")
    if strict:
        audit.raise_first_failure(provenance_checks)
        audit.raise_unpaired(unpaired)
    sheet = audit.completed(sheet)
    labeled = read_declared(spark, labeled_path, LABELED_REVIEWS)
    merged = checkpointed(audit.merge_annotations(sheet, labeled))
    publish(spark, merged, merged_csv, writer=sheets.write_sheet)
    return AuditReport(
        checks,
        provenance_checks,
        offenders,
        unpaired,
        audit.human_label_distribution(sheet),
        summaries.status_distribution(merged),
        audit.weak_label_agreement(merged),
        audit.weak_label_precision(merged),
        audit.unresolved_breakdown(merged),
    )


@dataclass
class TrainingSetReport:
    rows: int
    funnel: DataFrame
    labels: DataFrame
    checks: DataFrame


def run_training_set(spark: SparkSession, labeled_path: str, annotations: DataFrame, output_path: str) -> TrainingSetReport:
    """Accepted labels minus held-out reviews, checked before writing and after re-reading."""
    labeled = read_declared(spark, labeled_path, LABELED_REVIEWS)
    held = checkpointed(holdout.heldout_ids(annotations))
    train = holdout.training_set(labeled, held)
    before = holdout.validate_training_set(annotations, train).filter(
        F.col("check").isin("null_weak_label", "non_labeled_status")
    )
    audit.raise_first_failure(before)
    trained = checkpointed(train)
    reports = []

    def check(staged: DataFrame) -> None:
        reports.append(spark.createDataFrame(holdout.validate_training_set(annotations, trained, staged).collect()))
        audit.raise_first_failure(reports[0].filter(F.col("check") != "repeated_heldout_ids"))
        holdout.assert_no_leakage(staged, held)

    publish(spark, trained, output_path, check=check)
    written, checks = read_declared(spark, output_path, LABELED_REVIEWS), reports[0]
    return TrainingSetReport(
        written.count(),
        holdout.training_funnel(labeled, held),
        written.groupBy("weak_label").agg(F.count(F.lit(1)).alias("rows")),
        checks,
    )


@dataclass
class RefreshPaths:
    root: str
    stages: tuple[str, ...] = field(default=("canonical", "clean", "labeled", "training"))

    def stage(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def run_stages(
    spark: SparkSession, product_paths, review_paths, annotations: DataFrame, work_root: str, last: str = "training"
) -> RefreshPaths:
    """Publish the stages up to ``last`` under ``work_root``; stages published there before are not run again."""
    paths = RefreshPaths(work_root)
    canonical, clean, labeled, training = (paths.stage(name) for name in paths.stages)
    jobs = {
        canonical: lambda: run_ingest(spark, product_paths, review_paths, canonical),
        clean: lambda: run_preprocess(spark, canonical, clean),
        labeled: lambda: run_labeling(spark, clean, labeled),
        training: lambda: run_training_set(spark, labeled, annotations, training),
    }
    for path, job in jobs.items():
        recover(spark, path)
        if not is_published(spark, path):
            job()
        if path == paths.stage(last):
            break
    return paths


def publish_folder(spark: SparkSession, data_dir: str, last: str) -> RefreshPaths:
    """Run the jobs up to the stage ``last`` on the raw tables of a data folder, in a new run folder."""
    raw = (table_path(data_dir, name) for name in ("products", "reviews"))
    return run_stages(spark, *raw, annotations(spark, data_dir), new_run_folder(spark, "refresh"), last)


def full_refresh(
    spark: SparkSession, product_paths, review_paths, annotations: DataFrame, work_root: str
) -> DataFrame:
    """Ingest, preprocess, label and build the training set, each published atomically.

    A stage whose output is already published under ``work_root`` is not run again, so a
    restart resumes after the last published stage and a rerun after success changes nothing.
    """
    paths = run_stages(spark, product_paths, review_paths, annotations, work_root)
    return read_declared(spark, paths.stage("training"), LABELED_REVIEWS)


INCREMENTAL_COLUMNS = [
    "review_id",
    "product_id",
    "cleaned_review_text",
    "rating",
    "timestamp",
    "helpful_votes",
    "product_prior_review_count",
    "product_prior_average_rating",
]


def _cleaned(winners: DataFrame) -> DataFrame:
    return text_features(review_time_fields(clean_text(winners)))


def incremental_preprocess(spark: SparkSession, state_root: str, new_canonical: DataFrame) -> DataFrame:
    """Merge a batch of canonical reviews into the published winners and clean tables.

    State under ``state_root``: ``winners`` (the dedup winner of every review id, blank ones
    included, so a later but worse version can never displace a blank winner) and ``clean``
    (the published clean table).  Only products with a changed winner are recomputed; their
    earlier reviews get new history when a late review now precedes them.  Both tables are
    published atomically, winners last, so a stop before the end replays the same merge.

    Only the batch's review ids are deduplicated again, against their stored winners; the
    rest of the winners table passes through without a shuffle.
    """
    winners_path, clean_path = f"{state_root}/winners", f"{state_root}/clean"
    recover(spark, winners_path)
    recover(spark, clean_path)
    with ScratchTables(spark) as scratch:
        batch = scratch.store(new_canonical.select(*CANONICAL_COLUMNS))
        if not is_published(spark, winners_path):
            winners = dedup_stored(batch)
            publish(spark, prior_history(scratch.store(_cleaned(winners))).select(*CLEAN_COLUMNS), clean_path)
            publish(spark, winners, winners_path)
            return read_declared(spark, clean_path, CLEAN)
        old_winners = read_declared(spark, winners_path, CANONICAL)
        # Only ids present in the batch can change winner: dedup those, pass the rest through.
        old_touched, untouched = set_apart(old_winners, batch, "review_id")
        new_touched = scratch.store(dedup_stored(old_touched.unionByName(batch)))
        merged = untouched.unionByName(new_touched)
        new_keys, old_keys = (
            rows.select("product_id", F.unhex(content_hash(rows, CANONICAL_COLUMNS)).alias("__h")) for rows in (new_touched, old_touched)
        )
        affected = scratch.store(new_keys.join(old_keys, "__h", "left_anti").select("product_id").distinct())
        # A few other products pass the filter too; counting their history again changes nothing.
        _, kept = set_apart(read_declared(spark, clean_path, CLEAN).select(*CLEAN_COLUMNS), affected, "product_id")
        redo = _cleaned(set_apart(merged, affected, "product_id")[0])
        rebuilt = prior_history(scratch.store(redo)).select(*CLEAN_COLUMNS)
        publish(spark, kept.unionByName(rebuilt), clean_path)
        publish(spark, merged, winners_path)
    return read_declared(spark, clean_path, CLEAN)
