"""Phrase mining against brute force."""

import os
from collections import Counter

import pytest
import regex

from reviewlens.functions.rules import DEFAULT_RULES
from reviewlens.operators.phrases import phrase_candidates
from reviewlens.plans import labeling, tables

RULE_PHRASES = [phrase for rule in DEFAULT_RULES for phrase in rule.phrases]


def phrases_of(text):
    found = set()
    for piece in regex.split(r"[^\p{L}\p{N}'’\- ]", text.lower()):
        words = [word for word in piece.split(" ") if word]
        found |= {" ".join(words[i : i + n]) for n in (2, 3, 4) for i in range(len(words) - n + 1)}
    return found


def expected(rows, share):
    low = [phrases_of(r.cleaned_review_text) for r in rows if r.rating is not None and r.rating < 4]
    high = [phrases_of(r.cleaned_review_text) for r in rows if r.rating is not None and not r.rating < 4]
    lows, highs = Counter(p for found in low for p in found), Counter(p for found in high for p in found)
    return {
        p: (n, highs[p], n / len(low), highs[p] / len(high) if high else None)
        for p, n in lows.items()
        if n >= share * len(low) and not any(known in p for known in RULE_PHRASES)
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_equals_brute_force(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = tables.labeled_without_history(spark, path).where("weak_label_status = 'ABSTAIN'").collect()
    result = {r.phrase: tuple(r)[1:] for r in labeling.phrase_candidates(spark, path).collect()}
    assert result == expected(rows, 0.001) and len(result) > 100


def test_odd_reviews(spark):
    # Made-up reviews: repeats inside a text, breaks, curly apostrophes, other scripts, NaN and missing ratings.
    texts = [
        ("Left side died. Left side died!", 1.0),
        ("the LEFT side  died", 2.0),
        ("left, side died", 3.0),
        ("It’s über-loud 中文 字", 1.0),
        ("it’s über-loud", float("nan")),
        ("left side died", None),
        ("left side too small", 1.0),
        ("", 1.0),
    ]
    schema = "cleaned_review_text string, rating double, weak_label_status string"
    labeled = spark.createDataFrame([(*row, "ABSTAIN") for row in texts] + [("left side died", 1.0, "LABELED")], schema)
    for share in (0.001, 0.3, 0.5):
        result = {r.phrase: tuple(r)[1:] for r in phrase_candidates(labeled, share).collect()}
        assert result == expected(labeled.where("weak_label_status = 'ABSTAIN'").collect(), share)
    assert phrase_candidates(labeled.where("rating > 3"), 0.001).count() == 0
