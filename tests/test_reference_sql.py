"""Each report, run on Spark, equals its reference SQL run on DuckDB over the same files."""

import os

import duckdb
import pytest

from reviewlens.plans import audit, ingest, labeling, prepare, training
from reviewlens.plans import reference_sql as R
from reviewlens.plans.compare import diff

CASES = [
    (ingest.product_filter_flags, R.PRODUCT_FLAGS_SQL),
    (ingest.eligible_products, R.ELIGIBLE_PRODUCTS_SQL),
    (ingest.review_ids, R.REVIEW_IDS_SQL),
    (ingest.ingest_reviews, R.CANONICAL_REVIEWS_SQL),
    (prepare.dedup_reviews, R.DEDUPED_REVIEWS_SQL),
    (prepare.clean_text, R.CLEANED_TEXT_SQL),
    (prepare.review_time_fields, R.TIME_FIELDS_SQL),
    (prepare.text_features, R.TEXT_FEATURES_SQL),
    (prepare.prior_history, R.PRIOR_HISTORY_SQL),
    (prepare.preprocess_reviews, R.CLEAN_REVIEWS_SQL),
    (prepare.dedup_summary, R.DEDUP_SUMMARY_SQL),
    (prepare.monthly_review_volume, R.MONTHLY_PRODUCT_VOLUME_SQL),
    (labeling.rule_votes, R.RULE_VOTES_SQL),
    (labeling.weak_labels, R.WEAK_LABELS_SQL),
    (labeling.label_reviews, R.LABELED_REVIEWS_SQL),
    (labeling.complaint_class_counts, R.OUTCOME_COUNTS_SQL),
    (labeling.status_distribution, R.STATUS_DISTRIBUTION_SQL),
    (labeling.rating_label_crosstab, R.RATING_OUTCOME_CROSSTAB_SQL),
    (labeling.monthly_label_trend, R.MONTHLY_OUTCOME_TREND_SQL),
    (labeling.product_complaint_rates, R.PRODUCT_COMPLAINT_PROFILE_SQL),
    (labeling.conflict_pairs, R.CONFLICT_PAIRS_SQL),
    (labeling.phrase_coverage, R.PHRASE_COVERAGE_SQL),
    (labeling.hot_products, R.HOT_PRODUCTS_SQL),
    (labeling.hot_products_monthly, R.HOT_PRODUCTS_MONTHLY_SQL),
    (labeling.phrase_drift, R.PHRASE_DRIFT_SQL),
    (labeling.complaint_surges, R.COMPLAINT_SURGES_SQL),
    (labeling.rule_change_impact, R.RULE_CHANGE_IMPACT_SQL),
    (training.training_set, R.TRAINING_ROWS_SQL),
    (training.heldout_ids, R.HELDOUT_IDS_SQL),
    (training.training_funnel, R.TRAINING_FUNNEL_SQL),
    (audit.human_label_distribution, R.HUMAN_LABEL_COUNTS_SQL),
    (audit.merge_annotations, R.MERGED_ANNOTATIONS_SQL),
    (audit.weak_label_agreement, R.WEAK_LABEL_AGREEMENT_SQL),
    (audit.weak_label_precision, R.WEAK_LABEL_PRECISION_SQL),
    (audit.unresolved_breakdown, R.UNRESOLVED_BREAKDOWN_SQL),
    (audit.id_reconciliation, R.ID_RECONCILIATION_SQL),
    (audit.validate_annotations, R.ANNOTATION_CHECKS_SQL),
    (audit.confusion_matrix, R.WEAK_CONFUSION_SQL),
    (audit.accuracy_macro_f1, R.WEAK_ACCURACY_MACRO_F1_SQL),
    (audit.phrase_agreement, R.PHRASE_AGREEMENT_SQL),
    (audit.complaint_prevalence, R.COMPLAINT_PREVALENCE_SQL),
]


def _duck(folder):
    con = duckdb.connect()
    for t in ("products", "reviews", "annotations"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, data_root, folder, report, sql):
    path = os.path.join(data_root, folder)
    got = report(spark, path)
    rel = _duck(path).sql(sql)
    assert rel.columns == got.columns
    problem = diff([tuple(r) for r in got.collect()], rel.fetchall())
    assert not problem, problem
