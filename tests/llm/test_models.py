"""Classifiers of documents: gradients, held-out accuracy, and odd rows. All texts are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.llm import language, quality, toxicity
from reviewlens.llm.labelled import held_out, training_sample


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return [spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in ("documents", "labels")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (None, "a"), (3, "12 !")], "doc_id long, text string")


def test_network_gradients():
    model = language.LanguageModel(["a", "b"])
    for way in (model.ahead, model.back):
        way.input, way.inner = way.input.astype(float), way.inner.astype(float)
    steps = np.random.default_rng(0).integers(1, 256, (20, 3)).astype(np.uint8)
    steps[12:, 1] = 0
    truth = np.array([0, 1, 1])

    def loss():
        chosen = model.label(steps)[1][:, np.arange(3), truth]
        return -(np.log(chosen) * (steps != 0)).sum() / np.count_nonzero(steps)

    for weights, gradient in zip(model._parameters(), model.gradients(steps, truth)):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before, losses = weights[at], []
        for step in (0.01, -0.01):
            weights[at] = before + step
            losses.append(loss())
        weights[at] = before
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(gradient[at], rel=0.02)


def test_languages_of_held_out_documents(tables, odd):
    documents = tables[0]
    model = language.fit_languages(training_sample(documents, documents, "lang", 200))
    found = language.predict_language(documents, model).join(documents.where(held_out()), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    named = language.predict_language(odd, model).collect()
    assert sorted(r.lang_pred for r in named)[-4:] == ["und"] * 4
    assert {r.lang_pred for r in language.predict_language(odd, None).collect()} == {"und"}


def test_quality_of_held_out_documents(tables, odd):
    documents, labels = tables
    model = quality.fit_quality(training_sample(documents, labels, "quality", 300))
    found = quality.score_quality(documents, model).join(labels.where(held_out()), "doc_id")
    right = (F.col("score") >= quality.THRESHOLD).cast("int") == F.col("quality")
    assert found.agg(F.avg(right.cast("int"))).first()[0] > 0.95
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd, model).collect())
    assert quality.fit_quality(training_sample(documents, labels.limit(0), "quality", 9)).slope == 0


def test_lexicon_sees_through_disguise(spark, odd):
    clean = [(f"a quiet walk number{i} along the river", 0) for i in range(40)]
    toxic = [(f"you utter dunderhead number{i} go away", 1) for i in range(40)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(clean + toxic, "text string, label int"))
    texts = ["What a DUNDERHEAD.", "what a dund3rh3@d", "what a dundеrhеad", "a walk along the river", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r.score >= toxicity.THRESHOLD for r in toxicity.score_toxicity(rows, lexicon).orderBy("doc_id").collect()]
    assert found == [True, True, True, False, False, False]
    assert toxicity.score_toxicity(odd, toxicity.Lexicon({})).count() == 5


def test_lexicon_learns_rare_and_short_insults(spark):
    insults = ["nincompoop"] * 12 + ["git"] * 300 + ["dunderhead"] * 700
    rows = [(f"a quiet walk along the river {word}", 1) for word in insults] + [("a quiet walk along the river", 0)] * 3000
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, label int"))
    density = np.array([lexicon.density(text) for text in ("what a nincompoop", "you git", "a digit of github")])
    assert (lexicon.score(density) >= toxicity.THRESHOLD).tolist() == [True, True, False]


def test_harmless_phrases_cancel_a_word():
    lexicon = toxicity.Lexicon({"trash": 5.0})
    assert lexicon.density("put it in the trash can") == 0 < lexicon.density("you are trash")
