"""Byte-pair encoding and decoding as streams that hold a bounded part of the text.

**Encoding.** Merges are applied in the order of the merge list, so a merge far to the right can change
one here, but only through a chain: each merge in it comes later in the list than the one before, and
moves the border between settled and open text left by the length of its first part. The longest
such chain of a list is its sufficient lookahead. Tokens that end at least that far before the end of
what was read stay as they are whatever follows, so they are emitted and forgotten.

**Decoding.** Tokens are byte strings that may end inside a character. An incremental decoder keeps the
open bytes until the rest of the character comes.

The normalizer and the split into words are those of the tokenizer's own library.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.bytetext import map_texts
from reviewlens.llm.pieces import PieceTable, tokenizer_file

#: Symbols or ids read at a time.
BLOCK = 1024
#: Up to this many symbols, looking through all pairs for the next merge is faster than a heap.
SHORT = 24
#: Ids decoded at a time.
DECODED_IDS = 1 << 16


def sufficient_lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """Symbols that must follow a token before no further text can change it."""
    first_part, size, chain_from, longest = {}, {}, {}, 0
    for left, right in merges:
        for part in (left, right):
            if len(part) > 1 and part not in size:
                size[part] = 1  # a symbol of several characters, such as one with an end-of-word mark
        before, part = 0, right
        while part is not None:
            before, part = max(before, chain_from.get(part, 0)), first_part.get(part)
        moved = size.get(left, 1) + before
        chain_from[left] = max(chain_from.get(left, 0), moved)
        longest = max(longest, moved)
        if left + right in size:
            raise ValueError(f"{left + right!r} is used before the merge that makes it, or is made twice")
        first_part[left + right], size[left + right] = left, size.get(left, 1) + size.get(right, 1)
    return longest


class MergeStream:
    """Encodes words, given symbol by symbol, into tokens."""

    def __init__(self, merges: list[tuple[str, str]]) -> None:
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.never = len(merges)
        self.lookahead = sufficient_lookahead(merges)

    def encode(self, symbols: Iterable[str]) -> Iterator[str]:
        """Yields each token as soon as it is settled; holds the lookahead and a block of symbols."""
        held: list[str] = []
        for block in batched(symbols, BLOCK):
            end = 0
            for token in self.merge(held) if len(held) > self.lookahead else ():
                if end + len(token) > len(held) - self.lookahead:
                    break
                end += len(token)
                yield token
            held = [*held[end:], *block]
        yield from self.merge(held)

    def merge(self, symbols: list[str]) -> list[str]:
        """Applies the merges to some symbols: the first of the list first, from left to right."""
        rank_of, parts, end = self.ranks.get, list(symbols), len(symbols)
        if end <= SHORT:
            while len(parts) > 1:
                ranks = [rank_of(pair, self.never) for pair in pairwise(parts)]
                rank = min(ranks)
                if rank == self.never:
                    break
                i = ranks.index(rank)
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            return parts
        heap = [(rank, i) for i, pair in enumerate(pairwise(parts)) if (rank := rank_of(pair)) is not None]
        heapify(heap)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        while heap:
            rank, i = heappop(heap)
            j = after[i]
            if j >= end or rank_of((parts[i], parts[j])) != rank:
                continue
            parts[i], parts[j] = parts[i] + parts[j], ""
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (rank := rank_of((parts[i], parts[k]))) is not None:
                    heappush(heap, (rank, i))
            if (h := before[i]) >= 0 and (rank := rank_of((parts[h], parts[i]))) is not None:
                heappush(heap, (rank, h))
        return [part for part in parts if part]


class _Ids(list):
    """Token ids in the form in which the piece table expects encoded parts."""

    @property
    def ids(self) -> list[int]:
        return self


class StreamTable(PieceTable):
    """Ids of the pre-tokens met so far, encoded by a ``MergeStream``."""

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json, keep_ids=True)
        model = json.loads(tokenizer_json)["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.stream, self.vocabulary = MergeStream(merges), model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        added = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.added = added
        self.added_pattern = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or r"(?!)")
        self.short_word = lru_cache(1 << 17)(self.word)

    def word(self, word: str) -> list[int]:
        symbols = chain(word[:-1], [word[-1] + self.suffix])
        tokens = self.stream.encode(symbols) if len(word) > BLOCK else self.stream.merge([*symbols])
        return [self.vocabulary[token] for token in tokens]

    def _text(self, text: str) -> Iterator[int]:
        normalizer = self.tokenizer.normalizer
        for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text):
            yield from (self.short_word if len(word) < 64 else self.word)(word)

    def _encode(self, parts: list[str]) -> list[_Ids]:
        encoded = []
        for part in parts:
            ids, at = _Ids(), 0
            for found in self.added_pattern.finditer(part):
                ids += [*self._text(part[at : found.start()]), self.added[found.group()]]
                at = found.end()
            ids += self._text(part[at:])
            encoded.append(ids)
        return encoded


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable characters of Latin-1 stand for themselves, all others for the characters from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TextStream:
    """Turns token ids into text as they come."""

    def __init__(self, tokenizer_json: str) -> None:
        parsed = json.loads(tokenizer_json)
        tokens = {i: token for token, i in parsed["model"]["vocab"].items()}
        tokens |= {t["id"]: t["content"] for t in parsed.get("added_tokens", [])}
        decoder = (parsed.get("decoder") or {}).get("type")
        if decoder not in (None, "ByteLevel"):
            raise ValueError(f"can't decode {decoder} tokens")
        letters = _byte_letters()
        plain = decoder is None or any(letter not in letters for t in tokens.values() for letter in t)
        self.tokens = {i: t.encode() if plain else bytes(letters[x] for x in t) for i, t in tokens.items()}
        self.separator = b" " if decoder is None else b""

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """Yields the text in parts. Ids that no token has are skipped."""
        state, separator = codecs.getincrementaldecoder("utf-8")("replace"), b""
        for block in batched(ids, DECODED_IDS):
            known = [self.tokens[i] for i in block if i in self.tokens]
            if known:
                yield state.decode(separator + self.separator.join(known))
                separator = self.separator
        yield state.decode(b"", final=True)


_workers: dict[str, tuple[StreamTable, TextStream]] = {}


def _streams(tokenizer_json: str) -> tuple[StreamTable, TextStream]:
    """The encoder and decoder of this Python worker for a tokenizer."""
    key = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    if key not in _workers:
        _workers.clear()
        _workers[key] = StreamTable(tokenizer_json), TextStream(tokenizer_json)
    return _workers[key]


def encode_and_decode(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encodes every whole text and decodes the ids again, to see what a model would be shown.

    Returns one row per row of ``documents`` (doc_id, text; other columns are ignored): doc_id, ids and
    decoded, the text that the ids stand for. Strings of special tokens inside a text become these tokens.
    Null and empty texts have no ids and an empty text; repeated rows and null ids are kept as they are.
    """

    def compute(part, texts):
        encoder, decoder = _streams(tokenizer_json)
        ids, begin = encoder.encode(texts, 0)
        inner = np.ones(len(ids), bool)
        inner[begin[1:] - 1] = False  # the id that the table puts behind each text
        ids, begin = ids[inner].astype(np.int32), (begin - np.arange(len(begin))).astype(np.int32)
        decoded = ["".join(decoder.decode(ids[a:b].tolist())) for a, b in pairwise(begin.tolist())]
        return {
            "doc_id": part.column("doc_id"),
            "ids": pa.ListArray.from_arrays(pa.array(begin), pa.array(ids)),
            "decoded": pa.array(decoded, pa.string()),
        }

    return map_texts(documents.select("doc_id", "text"), "doc_id long, ids array<int>, decoded string", compute)


def document_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document's ids and of their decoded text, to compare tokenizer versions."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode_and_decode(documents, tokenizer_file("word_bpe_49k.json")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
