"""Corpus operators against brute force on small tables with odd rows; all texts are made up."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from reviewlens.llm import contamination, line_rules, packing, pieces, similar_texts, token_counts, token_files

SPACED = r"[^\x20\x09-\x0D]+"


def words(text):
    return re.findall(SPACED, text or "")


@pytest.fixture(scope="module")
def documents(spark):
    """Random texts, copies, near copies, shared passages, and null, empty, blank and very long texts."""
    rng = random.Random(3)
    vocabulary = ["the", "of", "é", "Über", "a.", "x\x00y", "中文", *(f"w{i}" for i in range(60))]
    text = lambda n: rng.choice([" ", "\n", " \t"]).join(rng.choice(vocabulary) for _ in range(n))
    passage = text(40)
    texts = [text(rng.randrange(1, 90)) for _ in range(30)] + [None, None, "", " \n ", "one", "One", text(20_000)]
    texts += [texts[3]] * 3 + [f"{text(9)} {passage} {text(9)}" for _ in range(4)] + ["the " * 60]
    base = text(150).split()
    texts += [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in range(0, 150, 25)]
    rows = [(i, t, "lang", "mine") for i, t in enumerate(texts)] + [(5, texts[5], None, None), (None, texts[6], None, None)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "doc_id long, text string, doc_key string, rest string").repartition(5)


def result(rows, *columns):
    return sorted(map(tuple, rows.select(*columns).collect()), key=repr)


def given(documents):
    return [(r.doc_id, r.text) for r in documents.collect()]


@pytest.mark.parametrize("length, percent", [(3, 90), (5, 80)])
def test_similar_groups_are_those_of_all_pairs(documents, length, percent):
    rows, group = given(documents), {}
    sets = []
    for _, text in rows:
        w = ["".join(c.lower() if "A" <= c <= "Z" else c for c in x) for x in words(text)]
        sets.append({tuple(w[i : i + length]) for i in range(max(1, len(w) - length + 1))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    named = [min((rows[j][0] for j in range(len(rows)) if group[j] == g and rows[j][0] is not None), default=None) for g in group]
    expected = sorted(((r[0], len(s), n) for r, s, n in zip(rows, sets, named)), key=repr)
    found = similar_texts.similar_groups(documents, length, percent)
    assert result(found, "doc_id", "n_shingles", "component_id") == expected
    kept = similar_texts.one_per_group(documents, length, percent)
    assert kept.columns == documents.columns
    assert kept.where("text LIKE '%changed%'").count() == 1


def test_contamination_is_that_of_all_runs(spark, documents):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
    rows = given(documents)
    long_texts = [t for _, t in sorted(rows, key=repr) if len(words(t)) > 60]
    items = [("b", " ".join(words(long_texts[0])[5:30])), ("a", long_texts[1]), ("c", "changed"), ("d", None), ("e", "!"), (None, "中文 w1")]
    runs = {}
    for name, text in items:
        w = split(text)
        for k in range(max(1, len(w) - 9)) if w else ():
            runs.setdefault(tuple(w[k : k + 10]), set()).add(name)
    expected = []
    for i, text in rows:
        w, hit, names = split(text), set(), set()
        for size in {len(r) for r in runs}:
            for k in range(len(w) - size + 1):
                if tuple(w[k : k + size]) in runs:
                    hit.update(range(k, k + size))
                    names |= runs[tuple(w[k : k + size])] - {None}
        expected.append((i, len(w), len(hit), sorted(names), bool(hit)))
    items = spark.createDataFrame(items, "item_id string, text string")
    found = contamination.contamination(documents, items)
    assert result(found, "doc_id", "n_words", "n_hit", "item_ids", "contaminated") == sorted(expected, key=repr)
    assert contamination.near_runs(documents, items).count() > 0
    assert contamination.without_contaminated(documents, items).columns == documents.columns


def test_near_runs_find_passages_with_replaced_rare_words(spark):
    passage = [f"rare{i}" if i % 10 == 4 else f"word{i}" for i in range(40)]
    edited = ["other" if w.startswith("rare") else w for w in passage]
    documents = [(1, " ".join(["so", *edited, "it", "ends"])), (2, " ".join(passage)), (3, " ".join(sorted(passage, key=lambda w: w[::-1])))]
    documents = spark.createDataFrame(documents, "doc_id long, text string")
    items = spark.createDataFrame([("a", " ".join(passage))], "item_id string, text string")
    for some, found in ((documents.where("doc_id <> 2"), {1}), (documents, {1, 2})):
        keys = {r.doc_key: r.doc_id for r in contamination.contamination(some, items).collect()}
        assert {keys[r.doc_key] for r in contamination.near_runs(some, items).collect()} == found


def test_line_rules_measure_as_stated(documents):
    expected = []
    for i, text in given(documents):
        w = words(text)
        triples = [tuple(w[k : k + 3]) for k in range(len(w) - 2)]
        times = Counter(triples)
        again = {k + d for k, t in enumerate(triples) if times[t] > 1 for d in range(3)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        expected.append((i, len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(again), len(w) < 50 or 2 * len(again) > len(w)))
    found = line_rules.clean_lines(documents.select("doc_id", "text"))
    columns = ("doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words", "base_failed")
    assert result(found, *columns) == sorted(expected, key=repr)


def test_failed_lines_go_and_good_documents_stay(spark):
    prose = "\n".join(" ".join(f"word{i * k}" for k in range(7, 15)) + "." for i in range(1, 13))
    menu = "Home | News | Sport | Weather | About"
    rows = [(1, f"{menu}\n{prose}\nWe use cookies on this site."), (2, "\n".join(f"{menu} | {i}" for i in range(40))), (3, None)]
    kept = line_rules.keep_clean(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [(r.doc_id, r.text) for r in kept.collect()] == [(1, prose)]


def test_markdown_pages_keep_their_lines(spark):
    items = [f"* Item{i}\n$5{i}\n**Sort{i}** 4{i} %" for i in range(20)]
    page = "\n".join(["# Prices", "###### In short", *items, "## All **new** & *fresh*"])
    rows = [(1, f"{page}\n*** $$$ ***\n#buy #now #or #never\nwow*** great$$$")]
    kept = line_rules.keep_clean(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [r.text for r in kept.collect()] == [page]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokens_are_those_of_the_library(spark, documents, scratch, name):
    from tokenizers import Tokenizer

    rng = random.Random(1)
    marks = [" ", "\n", "\r", "a", "B", "é", "'s", "'", ".", ",", "12", " ", "́", "中", "<|endoftext|>", "\x1c", "　"]
    odd = [(1000 + i, "".join(rng.choice(marks) for _ in range(rng.randrange(12)))) for i in range(3000)]
    rows = documents.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    vocabulary = pieces.tokenizer_file(name)
    tokenizer = Tokenizer.from_str(vocabulary)
    encode = lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

    counted = token_counts.token_counts(rows, vocabulary, limit=50)
    assert sorted(r.n_tokens for r in counted.collect()) == sorted(len(encode(r.text)) for r in rows.collect())

    token_files.write_token_files(rows, f"{scratch}/tokens", vocabulary)
    back = token_files.read_token_files(spark, f"{scratch}/tokens").orderBy("start").collect()
    ids = [r.doc_id for r in back]
    assert ids == sorted(ids, key=lambda i: -1 if i is None else i)
    assert [r.start for r in back] == [0, *np.cumsum([r.n_tokens for r in back])[:-1].tolist()]
    found = sorted(np.frombuffer(r.ids, "<u4").tolist() for r in back)
    texts = [r.text for r in rows.collect()]
    assert found == sorted([*encode(t), 2] for t in texts)


@pytest.mark.parametrize("capacity", [64, 4096])
def test_packing_keeps_every_id_once(documents, capacity):
    rows = packing.pack_documents(documents, pieces.tokenizer_file("word_bpe_49k.json"), capacity).collect()
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0) and len(r.ids) == 4 * r.length
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= capacity
    counts = token_counts.token_counts(documents, pieces.tokenizer_file("word_bpe_49k.json")).collect()
    assert sum(sequences.values()) == sum(r.n_tokens + 1 for r in counts)
    padding = sum(capacity - n for n in sequences.values() if n & (n - 1))
    assert padding <= 0.05 * sum(sequences.values())


def test_balance_adds_windows_when_one_is_too_full():
    sizes = np.array([6, 6, 6])
    assert np.bincount(packing.balance(sizes, 9), sizes).max() <= 9
    assert sorted(np.bincount(packing.difference(np.array([8, 7, 6, 5, 4]), 2), [8, 7, 6, 5, 4])) == [14, 16]


@pytest.mark.parametrize("ids", [[], [7], [0, 2**32 - 1] * 700, list(range(5000))])
def test_blocks_round_trip(ids):
    assert token_files.unpack(token_files.pack(np.array(ids, np.uint32))).tolist() == ids
