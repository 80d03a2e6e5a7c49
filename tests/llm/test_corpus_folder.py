"""Whole runs over a folder of documents: what is stored per document, and what the pipeline keeps. All texts are made up."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reviewlens.llm import packing, token_counts, token_files

VOCABULARY = [f"{a}{b}" for a in ("lan", "mor", "tis", "vel", "rud", "kep", "sol", "nim") for b in ("a", "ter", "ig", "on", "est", "u", "ra", "ple")]
CAPACITY = 4096


def prose(rng, length):
    """Sentences of 12 random words, each made of two parts, so that hardly any three words come twice."""
    words = [rng.choice(VOCABULARY) + rng.choice(VOCABULARY) for _ in range(length)]
    return " ".join(word + "." * (i % 12 == 11) for i, word in enumerate(words))


@pytest.fixture(scope="module")
def texts():
    """Documents by what is odd about them; the keys' order gives their ids."""
    rng = random.Random(11)
    found = {f"clean {i}": prose(rng, 300) for i in range(12)}
    item, passage = prose(rng, 40), prose(rng, 70)
    words = found["clean 0"].split()
    return found | {
        "null": None,
        "empty": "",
        "copy": found["clean 1"],
        "near copy": " ".join([*words[:150], "changed", *words[151:]]),
        "benchmark": f"{prose(rng, 150)} {item} {prose(rng, 150)}",
        "first with passage": f"{prose(rng, 200)} {passage} {prose(rng, 200)}",
        "second with passage": f"{prose(rng, 200)} {passage} {prose(rng, 200)}",
        "symbols": "<<< ### >>> | $$ | %% | && |\n" * 80,
        "very long": prose(rng, 300_000),
        "item": item,
        "passage": passage,
    }


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    documents = [(i, text, "la", "mine", len(text or "")) for i, (name, text) in enumerate(texts.items()) if name not in ("item", "passage")]
    random.Random(5).shuffle(documents)
    table = spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long")
    table.repartition(4).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("q1", texts["item"])], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def encoded(texts, name, end=(2,)):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.no_truncation(), tokenizer.no_padding()
    whole = [text or "" for key, text in texts.items() if key not in ("item", "passage")]
    return [np.array([*tokenizer.encode(text, add_special_tokens=False).ids, *end], "<u4") for text in whole]


def test_token_files_hold_each_document_where_they_say(spark, folder, texts):
    start, expected = 0, {}
    for doc_id, ids in enumerate(encoded(texts, "byte_bpe_50k.json")):
        expected[doc_id] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    found = token_files.document_token_files(spark, folder).collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in found} == expected and len(found) == len(expected)


def test_token_counts_of_each_document(spark, folder, texts):
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.document_token_counts(spark, folder).collect()}
    whole = [text or "" for key, text in texts.items() if key not in ("item", "passage")]
    sizes = [len(ids) for ids in encoded(texts, "word_bpe_49k.json", end=())]
    assert found == {i: (len(text.encode()), size, size > 2048) for i, (text, size) in enumerate(zip(whole, sizes))}


def test_packed_pieces_make_up_each_document(spark, folder, texts):
    pieces = packing.packed_sequences(spark, folder).collect()
    for doc_id, ids in enumerate(encoded(texts, "word_bpe_49k.json")):
        at = 0
        for piece in sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start):
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            assert piece.ids_crc32 == zlib.crc32(ids[at : at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    sequences = {}
    for piece in sorted(pieces, key=lambda p: p.offset):
        assert piece.offset == sequences.get(piece.sequence_id, 0)
        sequences[piece.sequence_id] = piece.offset + piece.length
    assert max(sequences.values()) <= CAPACITY
