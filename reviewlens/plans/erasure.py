"""Erasing reviewers from everything that was published, as if they had never posted.

The published tables don't name reviewers, but a review's id is derived from its reviewer, so the
ids to erase follow from the raw reviews. They are written to a log before any table changes. A
run that stops is completed by the next one, whatever list that gets: every step may be repeated,
and an entry counts as open until the tables are seen to hold none of its ids.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators.ingest import review_ids
from reviewlens.operators.keysets import having, lacking, set_apart
from reviewlens.operators.prepare import prior_history
from reviewlens.plans.jobs import JobCheckError, RefreshPaths, run_labeling, run_training_set
from reviewlens.plans.tables import ScratchTables
from reviewlens.schemas import ANNOTATIONS, CANONICAL, CLEAN, CLEAN_COLUMNS, LABELED_REVIEWS, RAW_REVIEWS, REVIEW_REQUIRED
from reviewlens.sources import sheets
from reviewlens.sources.parquet import read_declared
from reviewlens.sources.publish import _Fs, publish, recover

HISTORY = ("product_prior_review_count", "product_prior_average_rating")


def ids_of_reviewers(reviews: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Distinct ids of the raw reviews that the listed reviewers posted; user ids compare exactly."""
    listed = reviewers.select("user_id").distinct()
    return review_ids(having(reviews, listed, "user_id")).select("review_id").distinct()


def _open_entries(spark: SparkSession, log: str) -> list[str]:
    """Log entries whose erasure isn't complete; an entry is complete when it has a ``done`` table."""
    fs = _Fs(spark, log)
    entries = fs.siblings(f"{log}/erasure-")
    return [e for e in entries if fs.exists(f"{e}/ids/_SUCCESS") and not fs.exists(f"{e}/done/_SUCCESS")]


def _clean_without(clean: DataFrame, ids: DataFrame, scratch: ScratchTables) -> DataFrame:
    """The clean table without some reviews; the history of their products is counted again.

    So is that of a few other products, which stays as it was.
    """
    products = scratch.store(having(clean, ids, "review_id").select("product_id").distinct())
    touched, others = set_apart(clean.select(*CLEAN_COLUMNS), products, "product_id")
    redone = scratch.store(lacking(touched, ids, "review_id").drop(*HISTORY))
    return others.unionByName(prior_history(redone).select(*CLEAN_COLUMNS))


def run_erasure(spark: SparkSession, paths: RefreshPaths, review_paths, sheet_csv: str, reviewers: DataFrame) -> int:
    """Erase the reviewers from the tables published under ``paths`` and from the annotation sheet.

    ``reviewers`` has the column user_id; a null there erases nothing. Each table is published atomically. Reviewers
    without a published review leave all tables untouched, so a second run with the same list changes nothing.
    The raw reviews are not changed: take the reviewers out there too before they are ingested again.
    Returns the number of reviews erased.
    """
    canonical, clean, labeled, training = (paths.stage(name) for name in paths.stages)
    log = f"{paths.root.rstrip('/')}/erasures"
    for path in (canonical, clean, labeled, training, sheet_csv):
        recover(spark, path)

    def published() -> dict[str, DataFrame]:
        tables = {canonical: CANONICAL, clean: CLEAN, labeled: LABELED_REVIEWS, training: LABELED_REVIEWS}
        found = {path: read_declared(spark, path, schema) for path, schema in tables.items()}
        return found | {sheet_csv: sheets.read_sheet(spark, sheet_csv, ANNOTATIONS)}

    def held(ids: DataFrame) -> DataFrame:
        """Those of the ids that the canonical table or the sheet still has; the other tables come from these."""
        now = published()
        known = now[canonical].select("review_id").unionByName(now[sheet_csv].select("review_id"))
        return ids.join(set_apart(known, ids, "review_id")[0], "review_id", "left_semi")

    raw = read_declared(spark, review_paths, RAW_REVIEWS, REVIEW_REQUIRED, check_files=True)
    with ScratchTables(spark) as scratch:
        listed = scratch.store(held(scratch.store(ids_of_reviewers(raw, scratch.store(reviewers)))))
        if not listed.isEmpty():
            listed.write.parquet(f"{log}/erasure-{time.time_ns():020d}-{uuid.uuid4().hex[:12]}/ids")
        entries = _open_entries(spark, log)
        if not entries:
            return 0
        ids = spark.read.schema("review_id string").parquet(*[f"{entry}/ids" for entry in entries]).distinct()
        publish(spark, lacking(published()[canonical], ids, "review_id"), canonical)
        if not having(published()[clean], ids, "review_id").isEmpty():
            publish(spark, _clean_without(published()[clean], ids, scratch), clean)
        run_labeling(spark, clean, labeled)
        publish(spark, lacking(published()[sheet_csv], ids, "review_id"), sheet_csv, writer=sheets.write_sheet)
        run_training_set(spark, labeled, published()[sheet_csv], training)
        for path, rows in published().items():
            if left := having(rows, ids, "review_id").count():
                raise JobCheckError(f"{path} still has {left} rows of erased reviewers")
        for entry in entries:
            spark.range(1).write.parquet(f"{entry}/done")
        return ids.count()
