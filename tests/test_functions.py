import hashlib
import json

import pytest
from pyspark.sql import functions as F

from reviewlens.functions import catalog_predicates as P
from reviewlens.functions import text as TX
from reviewlens.functions.json_ids import python_json_string, review_id
from reviewlens.operators.weak import add_weak_labels


def _digest(values):
    return hashlib.sha256(json.dumps(values).encode("utf-8")).hexdigest()


def test_review_id_known_digests(spark):
    rows = [
        ("B0CHEADPHN", "AGX7EXAMPLEUSER", 1711929600000, "These headphones sound great and last all day."),
        ("B000000001", "u1", 0, "é\U0001F600\n"),
        ("B000000001", "u1", 0, None),
    ]
    df = spark.createDataFrame(rows, "p string, u string, t bigint, x string")
    got = [r[0] for r in df.select(review_id(F.col("p"), F.col("u"), F.col("t"), F.col("x"))).collect()]
    assert got == [
        "a8f62595d11a44490fd0a627b65aafeaa0dc816bc1c74b9778addcc26135b81a",
        "bf254fc8eeda98e6cd2e332c75e2af3525ae67fd2295daa9173c809171bb6ce5",
        "bd927b91024a75708084e8adb1e3261e769b06bd9bd4ed5875a86dfd91347f41",
    ]


@pytest.mark.parametrize(
    "text",
    [
        "",
        "plain ascii",
        'quote " and backslash \\',
        "trailing newline\n",
        "tabs\tcr\rlf\nbs\x08ff\x0c vt\x0b del\x7f nul\x00",
        "café     \U0001F600\U0001F3A7 中文",
        "<br />mixed\r\né\"\\",
    ],
)
def test_json_string_matches_python(spark, text):
    df = spark.createDataFrame([(text,)], "x string")
    assert df.select(python_json_string(F.col("x"))).first()[0] == json.dumps(text)


def test_review_id_matches_hashlib_with_nulls(spark):
    rows = [("B0X\n", None, None, "téxt"), ("b0lower", "U", -5, "")]
    df = spark.createDataFrame(rows, "p string, u string, t bigint, x string")
    got = [r[0] for r in df.select(review_id(F.col("p"), F.col("u"), F.col("t"), F.col("x"))).collect()]
    assert got == [_digest(list(r)) for r in rows]


def _flags(spark, titles=None, ids=None, cats=None):
    if titles is not None:
        df = spark.createDataFrame([(t,) for t in titles], "title string")
        return [r[0] for r in df.select(P.title_match(F.col("title"))).collect()]
    if ids is not None:
        df = spark.createDataFrame([(t,) for t in ids], "id string")
        return [r[0] for r in df.select(P.id_format(F.col("id"))).collect()]
    df = spark.createDataFrame([(c,) for c in cats], "c array<string>")
    return [r[0] for r in df.select(P.in_category(F.col("c"))).collect()]


def test_title_terms(spark):
    titles = [
        "Gaming Headset",
        "WIRELESS HEADPHONES",
        "_headset_",
        "In-Ear monitors",
        "headsets",
        "ear buds",
        "Bluetooth5.3Earbuds",
        "Portable Bluetooth Speaker",
        "",
        None,
    ]
    assert _flags(spark, titles=titles) == [True, True, True, True, False, False, False, False, False, False]


def test_id_format(spark):
    ids = ["B0CHEADPHN", "b0cheadphn", "X0CHEADPHN", "B123", "B1234567890", "B1234_6789", "", None, "B0CHEADPHN\n", "B0CHEADPHN "]
    assert _flags(spark, ids=ids) == [True, True, False, False, False, False, False, False, False, False]


def test_category(spark):
    cats = [
        None,
        [],
        ["Headphones, Earbuds & Accessories"],
        ["Electronics", "Headphones & Earbuds"],
        ["Headphones & Earbuds "],
        ["headphones & earbuds"],
        [None, "Headphones & Earbuds"],
        ["Headphones &amp; Earbuds"],
    ]
    assert _flags(spark, cats=cats) == [False, False, False, True, False, False, True, False]


def test_clean_text_and_features(spark):
    rows = [
        ("good<br>sound",),
        ("good<br/>sound",),
        ("good<BR />sound",),
        ("a\t\x0b b\r\n<br\n/>c",),
        ("keep nbsp <p>tag</p> &amp;",),
        ("Not very good",),
        ("  \U0001F600  ",),
    ]
    df = spark.createDataFrame(rows, "t string")
    out = df.select(TX.cleaned_text(F.col("t")).alias("c"))
    out = out.select("c", TX.char_length(F.col("c")), TX.word_count(F.col("c")), TX.cleaned_text(F.col("c")))
    got = [tuple(r) for r in out.collect()]
    assert got[0][0] == got[1][0] == got[2][0] == "good sound"
    assert got[3][0] == "a b c"
    assert got[4][0] == "keep nbsp <p>tag</p> &amp;"
    assert got[5][1:3] == (13, 3)
    assert got[6][:3] == ("\U0001F600", 1, 1)
    assert all(r[0] == r[3] for r in got)


# Review texts made up for the test: each case exercises one rule, the gate or a resolution.
WEAK_CASES = [
    ("It STOPPED WORKING yesterday.", 1.0, "FUNCTIONALITY", "LABELED"),
    ("The headband cracked.", 2.0, "BUILD_QUALITY", "LABELED"),
    ("The box was crushed.", 1.0, "SHIPPING", "LABELED"),
    ("These are too tight.", 2.0, "FIT_COMPATIBILITY", "LABELED"),
    ("There were no instructions.", 2.0, "USABILITY_SETUP", "LABELED"),
    ("This was a great purchase.", 4.0, "NO_COMPLAINT", "LABELED"),
    ("This was a great purchase.", 3.0, None, "ABSTAIN"),
    ("It arrived yesterday.", 5.0, None, "ABSTAIN"),
    (None, 5.0, None, "ABSTAIN"),
    ("This works great.", None, None, "ABSTAIN"),
    ("It stopped working and the headband cracked.", 1.0, None, "CONFLICT"),
    ("It works great but stopped working.", 5.0, None, "CONFLICT"),
    ("It doesn’t work", 1.0, None, "ABSTAIN"),
    ("stopped working, not working, won't charge", 1.0, "FUNCTIONALITY", "LABELED"),
    ("Works great", float("nan"), "NO_COMPLAINT", "LABELED"),
]


def test_weak_label_resolution(spark):
    rows = [(str(i), t, r) for i, (t, r, _, _) in enumerate(WEAK_CASES)]
    df = spark.createDataFrame(rows, "review_id string, cleaned_review_text string, rating double")
    df = df.withColumn("weak_label", F.lit("stale")).withColumn("weak_label_status", F.lit("stale"))
    out = add_weak_labels(df)
    assert out.columns == ["review_id", "cleaned_review_text", "rating", "weak_label", "weak_label_status"]
    got = {r.review_id: (r.weak_label, r.weak_label_status) for r in out.collect()}
    for i, (_, _, label, status) in enumerate(WEAK_CASES):
        assert got[str(i)] == (label, status), WEAK_CASES[i]
