"""Quality rules that clean a document line by line before judging it.

Web pages mix prose with menus, banners and decoration. Each line is tested by itself; lines that
fail are removed, and only a document that loses too much of its words is rejected. So a good
article keeps its place when its page has a menu.

A line fails when

* it is navigation: it has a separator (``|``, ``<``, ``>``) for every three words or more;
* it is decoration: it has another symbol (``#*$%&``) for every two words or more, three at least.
  A heading mark doesn't count, nor do one or two symbols on a word, as in prices, percentages and emphasis; hashtags do;
* its punctuation is loud: it has an exclamation mark for every two words or more, five at least;
* it repeats an earlier line of the document;
* it is boilerplate: it holds one of ``BOILERPLATE`` in any letter case and at most 30 words.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import bytetext
from reviewlens.llm.bytetext import Texts, find_words, map_texts, pack_rest, unpack_rest

#: Phrases of consent banners, page footers and error pages.
BOILERPLATE = (
    "accept all cookies",
    "all rights reserved",
    "click here to",
    "enable javascript",
    "privacy policy",
    "sign up for our newsletter",
    "terms of use",
    "we use cookies",
)
_BOILERPLATE = re.compile("|".join(map(re.escape, BOILERPLATE)).encode(), re.IGNORECASE)
BOILERPLATE_WORDS = 30

MIN_WORDS = 50
MAX_REPEATED = 0.5
MAX_LOST = 0.5


def _among(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS, _SEPARATORS, _DECORATION, _HASH, _LOUD = map(_among, ("#*$%&|<>", "|<>", "#*$%&", "#", "!"))
_LETTERS = np.array([i > 127 or chr(i).isalnum() for i in range(256)])


def _per(counted: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(counted, dtype=np.int64))
    return total[end] - total[begin]


def _repeats(groups: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Marks all but the first of equal names within a group."""
    later = np.ones(len(names), bool)
    later[bytetext.first_seen(groups, names)] = False
    return later


def _repeated_words(words: bytetext.Words) -> np.ndarray:
    """Per text, the words inside runs of three words that the text has twice or more."""
    places = bytetext.window_places(words.first, 3)
    names = bytetext.window_names(words.name, 3)[places]
    keys = bytetext.mix(names ^ (words.text_of_word()[places].astype(np.uint64) << np.uint64(32)))
    _, same, times = np.unique(keys, return_inverse=True, return_counts=True)
    inside = bytetext.covered(places[times[same] > 1], 3, len(words.start))
    return _per(inside, words.first[:-1], words.first[1:])


def _decoration(data: np.ndarray, words: bytetext.Words, first: np.ndarray, line_words: np.ndarray) -> np.ndarray:
    """Per line, the symbols that stand apart from letters and digits or three in a row, and those of hashtags."""
    symbols = _DECORATION[data]
    rows = np.flatnonzero(symbols[:-2] & symbols[1:-1] & symbols[2:])
    rows = rows[np.searchsorted(words.start, rows, "right") == np.searchsorted(words.start, rows + 2, "right")]
    hashes = _per(_HASH[data], words.start, words.end)
    apart = _per(_LETTERS[data], words.start, words.end) == 0
    on_words = bytetext.covered(rows, 3, len(data)) | _HASH[data]
    count = np.where(apart, _per(symbols, words.start, words.end), _per(on_words, words.start, words.end))
    begins = first[line_words > 1]
    heading = (hashes[begins] == words.end[begins] - words.start[begins]) & (hashes[begins] <= 6)
    count[begins[heading]] = 0
    return _per(count, first, first + line_words)


def measure(texts: Texts) -> tuple[dict, list[bytes | None]]:
    """Base figures per text, the words its failed lines hold, and the text without those lines."""
    data, offsets = texts.data, texts.offsets
    words, lines = find_words(texts, bytetext.SPACED), find_words(texts, bytetext.LINES)
    first = np.searchsorted(words.start, lines.start)
    line_words = np.searchsorted(words.start, lines.end) - first
    in_word = (bytetext.SPACED[data] != 0) & ((data & 0xC0) != 0x80)
    repeated = _repeats(lines.text_of_word(), lines.name) & (line_words > 0)

    failed = repeated.copy()
    separators, loud = (_per(characters[data], lines.start, lines.end) for characters in (_SEPARATORS, _LOUD))
    for count, share, least in ((separators, 3, 1), (_decoration(data, words, first, line_words), 2, 3), (loud, 2, 5)):
        failed |= (count * share >= line_words) & (count >= least)
    raw = data.tobytes()
    for found in _BOILERPLATE.finditer(raw):
        line = np.searchsorted(lines.end, found.start(), "right")
        if found.end() <= lines.end[line] and line_words[line] <= BOILERPLATE_WORDS:
            failed[line] = True

    cleaned: list[bytes | None] = []
    for i, (a, b) in enumerate(zip(lines.first[:-1], lines.first[1:])):
        if failed[a:b].any():
            keep = np.flatnonzero(~failed[a:b]) + a
            cleaned.append(b"\n".join(raw[lines.start[k] : lines.end[k]] for k in keep))
        else:
            cleaned.append(None)
    figures = {
        "n_words": words.counts().astype(np.int64),
        "word_chars": _per(in_word, offsets[:-1], offsets[1:]),
        "n_symbols": _per(_SYMBOLS[data], offsets[:-1], offsets[1:]),
        "n_dup_lines": _per(repeated, lines.first[:-1], lines.first[1:]),
        "n_repeat_words": _repeated_words(words),
        "n_lost_words": _per(np.where(failed, line_words, 0), lines.first[:-1], lines.first[1:]),
    }
    return figures, cleaned


def clean_lines(documents: DataFrame, with_text: bool = True) -> DataFrame:
    """Cleans every whole text line by line and says which documents to keep.

    Returns a row per row of ``documents`` (doc_id, text): doc_id,
    the base figures (words, code points in words, symbols, repeated lines, words in
    repeated runs of three), base_failed (fewer than 50 words, or more than half of them in
    repeated runs), n_lost_words (words of the removed lines), kept (neither base_failed nor
    more than half of the words lost) and, ``with_text``, cleaned_text (null where no line
    was removed). Null and empty texts have no words and are rejected.
    """

    def compute(part, texts):
        figures, cleaned = measure(texts)
        out = {"doc_id": part.column("doc_id"), **figures}
        return out | {"cleaned_text": pa.array(cleaned, pa.binary()).cast(pa.string())} if with_text else out

    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lost_words")
    schema = "doc_id long, " + ", ".join(f"{n} long" for n in names) + ", cleaned_text string" * with_text
    measured = map_texts(documents, schema, compute)
    n = F.col("n_words")
    failed = (n < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * n)
    kept = ~F.col("base_failed") & (F.col("n_lost_words") <= MAX_LOST * n)
    return measured.withColumn("base_failed", failed).withColumn("kept", kept)


def keep_clean(documents: DataFrame) -> DataFrame:
    """The documents that the rules keep, without their failed lines; all columns stay."""
    judged = clean_lines(pack_rest(documents).withColumn("rest", F.struct("text", "rest"))).where("kept")
    text = F.coalesce("cleaned_text", "rest.text").alias("text")
    return unpack_rest(judged.select("doc_id", text, F.col("rest.rest").alias("rest")), documents.columns)


def document_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-rule figures and verdict of every document, to tune the rules before a filter run."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return clean_lines(documents.select("doc_id", "text"), with_text=False)
