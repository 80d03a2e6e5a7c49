import os

import pytest
from reviewlens.operators.ingest import ingest_reviews
from reviewlens.operators.prepare import preprocess_reviews
from reviewlens.operators.weak import add_weak_labels
from reviewlens.plans import jobs
from reviewlens.plans.compare import diff
from reviewlens.schemas import CANONICAL, CLEAN_COLUMNS
from reviewlens.sources import publish as pub


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def small(data_root):
    folder = os.path.join(data_root, "sf0.001")
    return f"{folder}/products.parquet", f"{folder}/reviews.parquet", folder


def test_full_refresh_resumes_after_a_failed_stage(spark, small, scratch, monkeypatch):
    products, reviews, folder = small
    annotations = spark.read.parquet(f"{folder}/annotations.parquet")
    root = os.path.join(scratch, "refresh")

    def fail(*args, **kwargs):
        raise RuntimeError("stopped during labeling")

    with monkeypatch.context() as m:
        m.setattr(jobs, "run_labeling", fail)
        with pytest.raises(RuntimeError):
            jobs.full_refresh(spark, products, reviews, annotations, root)
    assert sorted(os.listdir(root)) == ["canonical", "clean"]
    first_clean = _rows(spark.read.parquet(f"{root}/clean"))
    result = _rows(jobs.full_refresh(spark, products, reviews, annotations, root))
    assert sorted(os.listdir(root)) == ["canonical", "clean", "labeled", "training"]
    assert not diff(_rows(spark.read.parquet(f"{root}/clean")), first_clean)
    again = _rows(jobs.full_refresh(spark, products, reviews, annotations, root))
    assert not diff(result, again)
    raw_p = spark.read.parquet(products)
    raw_r = spark.read.parquet(reviews)
    labeled = add_weak_labels(preprocess_reviews(ingest_reviews(raw_p, raw_r)))
    held = annotations.select("review_id").filter("review_id IS NOT NULL")
    want = labeled.filter("weak_label_status = 'LABELED'").join(held, "review_id", "left_anti")
    assert not diff(result, _rows(want))


CANON = "review_id string, product_id string, review_title string, review_text string, rating double, timestamp bigint, helpful_votes bigint, verified_purchase boolean"


def test_incremental_equals_full_recompute(spark, scratch):
    # Made-up reviews: a late review, a blank winner with a worse later version, a vote bump.
    day = 86_400_000
    first = [
        ("a", "p", "t", "first review", 5.0, 10 * day, 1, True),
        ("b", "p", "t", "second review", 3.0, 20 * day, 1, True),
        ("blank", "p", "t", "<br />", 4.0, 30 * day, 9, True),
        ("c", "q", "t", "other product", 2.0, 5 * day, 0, True),
    ]
    second = [
        ("late", "p", "t", "posted before the others", 1.0, 1 * day, 0, True),
        ("blank", "p", "t", "a worse version with text", 4.0, 30 * day, 1, True),
        ("b", "p", "t", "second review", 3.0, 20 * day, 5, True),
        ("d", "r", "t", "new product", None, None, None, False),
    ]
    state = os.path.join(scratch, "state")
    jobs.incremental_preprocess(spark, state, spark.createDataFrame(first, CANONICAL))
    got = jobs.incremental_preprocess(spark, state, spark.createDataFrame(second, CANONICAL))
    want = preprocess_reviews(spark.createDataFrame(first + second, CANONICAL))
    assert not diff(_rows(got.select(*CLEAN_COLUMNS)), _rows(want))
    by_id = {r.review_id: r for r in got.collect()}
    assert "blank" not in by_id
    assert by_id["a"].product_prior_review_count == 1 and by_id["b"].helpful_votes == 5
    assert by_id["c"].product_prior_review_count == 0


def test_labeling_job_counts_its_rows_and_caches_nothing(spark, small, scratch, monkeypatch):
    products, reviews, _ = small
    clean = preprocess_reviews(ingest_reviews(spark.read.parquet(products), spark.read.parquet(reviews)))
    clean_path, labeled_path = os.path.join(scratch, "clean"), os.path.join(scratch, "labeled")
    pub.publish(spark, clean, clean_path)
    before = len(spark.sparkContext._jsc.getPersistentRDDs())
    report = jobs.run_labeling(spark, clean_path, labeled_path)
    assert report.rows == spark.read.parquet(labeled_path).count() == clean.count()
    assert {r.weak_label_status: r.rows for r in report.status.collect()}["TOTAL"] == report.rows
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) == before

    def loses_rows(spark, rows, path, check):
        rows.write.mode("overwrite").parquet(path)
        check(spark.read.parquet(path).limit(1))

    monkeypatch.setattr(jobs, "publish", loses_rows)
    with pytest.raises(jobs.JobCheckError, match="has 1 rows"):
        jobs.run_labeling(spark, clean_path, os.path.join(scratch, "again"))


def test_incremental_batch_is_computed_once(spark, scratch):
    """Made-up reviews; a costly batch must not be read or hashed again for each step of the merge."""
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    def batch(votes):
        rows = [(f"r{n}", f"p{n % 3}", "t", "a review", 4.0, n, votes, True) for n in range(60)]
        return spark.createDataFrame(rows, CANON).mapInArrow(counted, CANON)

    for votes in (1, 2):
        merged = jobs.incremental_preprocess(spark, scratch, batch(votes))
        assert computed.value == 60 * votes
        assert {r.helpful_votes for r in merged.collect()} == {votes}
