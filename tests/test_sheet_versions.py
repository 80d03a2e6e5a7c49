"""Comparing returned sheets, and explaining reviews that ingestion leaves out; all rows are made up for the test."""

import pytest

from reviewlens.operators import audit, ingest

SHEET = "annotation_id long, review_id string, human_label string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_changed_labels_of_two_versions(spark):
    old = spark.createDataFrame([(1, "a", "OTHER"), (1, "a", None), (2, "b", ""), (None, None, " OTHER"), (4, "d", "X")], SHEET)
    new = spark.createDataFrame([(1, "a", "OTHER"), (2, "b", None), (None, None, "OTHER"), (5, "d", "X")], SHEET)
    changed = [(1, "a", [None, "OTHER"], ["OTHER"]), (None, None, [" OTHER"], ["OTHER"])]
    assert rows(audit.changed_labels(old, new)) == sorted(changed, key=repr)
    assert rows(audit.changed_labels(old, old)) == []
    assert rows(audit.unmatched_rows(old, new)) == [(4, "d", "X", "old"), (5, "d", "X", "new")]


def test_pairing_names_shifted_and_repeated_rows(spark):
    returned = spark.createDataFrame([(1, "a", "X"), (2, "c", "X"), (3, "z", None), (4, "d", "X"), (4, "d", "Y"), (None, None, "X")], SHEET)
    known = [(1, "a", "OTHER", "LABELED"), (3, "c", None, "ABSTAIN"), (4, "d", None, None), (None, None, None, None)]
    provenance = spark.createDataFrame(known, "annotation_id long, review_id string, weak_label string, weak_label_status string")
    found = {(r.annotation_id, r.review_id, r.human_label): (r.pairing, r.weak_label) for r in audit.pair_sheets(returned, provenance).collect()}
    assert found == {
        (1, "a", "X"): ("paired", "OTHER"),
        (2, "c", "X"): ("shifted", None),
        (3, "z", None): ("unknown", None),
        (4, "d", "X"): ("repeated", None),
        (4, "d", "Y"): ("repeated", None),
        (None, None, "X"): ("paired", None),
    }
    with pytest.raises(audit.ValidationError):
        audit.pair_sheets(returned, provenance, strict=True)


def test_losses_name_what_listings_lack(spark):
    good, other = ["Headphones & Earbuds"], ["Cables"]
    listed = [("B00000000A", "Headset", good), ("B00000000A", "Headset", good), ("B00000000C", "Headset", other), ("B00000000C", "Cable", good)]
    products = spark.createDataFrame(listed, "parent_asin string, title string, categories array<string>")
    ids = ["B00000000A", "b00000000a", "B00000000A ", "B00000000C", "B00000000C", "B00000000X"]
    reviews = spark.createDataFrame([(i,) for i in ids], "parent_asin string")
    assert rows(ingest.ingest_losses(products, reviews)) == [
        (False, False, False, False, False, 1, 1),
        (False, False, False, False, True, 2, 2),
        (True, True, True, True, False, 2, 1),
    ]
    assert rows(ingest.respelled_ids(products, reviews).select("parent_asin", "eligible_id")) == [
        ("B00000000A ", "B00000000A"),
        ("b00000000a", "B00000000A"),
    ]
