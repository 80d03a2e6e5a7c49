"""Streaming byte-pair encoding against the tokenizers library; all texts are made up."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from reviewlens.llm import merge_stream
from reviewlens.llm.pieces import tokenizer_file

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def texts():
    """Ordinary and odd texts, and words far longer than the lookahead."""
    rng = random.Random(4)
    letters = ["ab", "in", "aeiostrn", "abcdefghijklmnopqrstuvwxyz", "äöé中文"]
    long_words = ["".join(rng.choice(part) for _ in range(n)) for part in letters for n in (40, 5000)]
    special = ["<|endoftext|>", "a <|endoftext|>b<|startoftext|>", "<|endoftext"]
    plain = ["It's  a test!'s 12\n\n3", "ſ İstanbul ΟΔΟΣ é 🙂", "\x00\x1f x", " ", "don't don't"]
    return [None, "", *special, *plain, *long_words, "a" * 5000, "word " * 500_000]


@pytest.mark.parametrize("file", FILES)
def test_round_trips_equal_the_library(spark, file):
    library = Tokenizer.from_str(tokenizer_file(file))
    given = [(i, text, "a", "b") for i, text in enumerate(texts())] + [(None, "no id", "a", "b"), (5, "again", None, None)]
    documents = spark.createDataFrame(given, "doc_id long, text string, ids string, decoded string").repartition(3)
    expected = []
    for doc_id, text, *_ in given:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, ids, library.decode(ids, skip_special_tokens=False)))
    result = merge_stream.encode_and_decode(documents, tokenizer_file(file)).collect()
    assert sorted(map(tuple, result), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("file", FILES)
def test_tokens_are_settled_after_the_lookahead(file):
    """Tokens that end a lookahead before the end of a prefix are those of the whole word."""
    stream = merge_stream._streams(tokenizer_file(file))[0].stream
    rng = random.Random(8)
    for _ in range(20):
        word = [rng.choice("aeinorst") for _ in range(3000)]
        whole, cut = stream.merge(word), rng.randrange(stream.lookahead, 3000)
        at = 0
        for ours, theirs in zip(stream.merge(word[:cut]), whole):
            at += len(ours)
            if at > cut - stream.lookahead:
                break
            assert ours == theirs


def test_lookahead_follows_chains_of_merges():
    assert merge_stream.sufficient_lookahead([]) == 0
    assert merge_stream.sufficient_lookahead([("a", "b")]) == 1
    # A "d" decides whether "c" goes to it; that decides about "b", and that about "a".
    assert merge_stream.sufficient_lookahead([("c", "d"), ("b", "c"), ("a", "b")]) == 3
    with pytest.raises(ValueError):
        merge_stream.sufficient_lookahead([("ab", "c"), ("a", "b")])


def test_memory_for_a_long_word_is_bounded(monkeypatch):
    stream, longest = merge_stream.MergeStream([("a", "b"), ("ab", "ab")]), 0
    merge = stream.merge

    def watched(symbols):
        nonlocal longest
        longest = max(longest, len(symbols))
        return merge(symbols)

    monkeypatch.setattr(stream, "merge", watched)
    assert list(stream.encode("ab"[i % 2] for i in range(200_000))) == ["abab"] * 50_000
    assert longest < 2 * merge_stream.BLOCK


def test_query_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    library = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json"))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for doc_id, text in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append((doc_id, len(ids), sha(" ".join(map(str, ids))), sha(decoded)))
    assert sorted(map(tuple, merge_stream.document_round_trips(spark, folder).collect())) == sorted(expected)
