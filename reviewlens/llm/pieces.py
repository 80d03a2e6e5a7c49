"""Token ids of whole texts, encoding each distinct pre-token once.

A byte-pair tokenizer splits a text into pre-tokens and encodes each by itself. Words repeat,
so a task encodes every distinct pre-token once, keeps its pieces in a table, and joins the
table to the pre-tokens of its documents with array operations. The table outlives a task
when Spark reuses the Python worker, and is emptied when it is full.

Texts are cut before a white-space character that begins or ends a run, after a line break
before a word, and between an ASCII letter and a full stop or comma. The split patterns of
the supported tokenizers (byte-level pre-tokens with an optional leading space, or words with
white space dropped) have a border at every such place, so encoding the parts gives the ids
of the whole. Texts that hold a special token's string are encoded whole.
"""

from __future__ import annotations

import hashlib
import itertools
import os

import numpy as np

from reviewlens.llm.bytetext import Texts, _names, mix

#: Distinct pre-tokens that the table of a task holds before it is emptied.
TABLE_ENTRIES = 1 << 21

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
#: First bytes of characters that are surely not white space (some beyond ASCII are).
_SOLID = ~_SPACE
_SOLID[[*range(0x1C, 0x20), *range(0x80, 0xC0), 0xC2, 0xE1, 0xE2, 0xE3]] = False
_SOLID_BEFORE = ~_SPACE
_SOLID_BEFORE[[*range(0x1C, 0x20), *range(0x80, 0x100)]] = False


def cut_places(texts: Texts) -> np.ndarray:
    """Begins of the parts that can be encoded by themselves; texts begin a part each."""
    data = texts.data
    if not len(data):
        return np.empty(0, np.int64)
    space, solid = _SPACE[data], _SOLID[data]
    solid[texts.offsets[:-1][texts.offsets[:-1] < len(data)]] = False  # nothing follows a text's last byte
    cut = np.zeros(len(data), bool)
    cut[1:] = space[1:] & _SOLID_BEFORE[data[:-1]]
    cut[:-1] |= space[:-1] & solid[1:]
    stop = (data[1:] == 0x2E) | (data[1:] == 0x2C)
    cut[1:] |= stop & _LETTER[data[:-1]]
    cut[1:] |= solid[1:] & space[:-1] & (data[:-1] != 0x20)
    cut[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
    return np.flatnonzero(cut)


class PieceTable:
    """Pieces of the pre-tokens met so far; with ``keep_ids`` off, only their number."""

    def __init__(self, tokenizer_json: str, keep_ids: bool) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.keep_ids = Tokenizer.from_str(tokenizer_json), keep_ids
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._clear(TABLE_ENTRIES)

    def _clear(self, entries: int) -> None:
        self.mask = np.uint64((1 << (2 * entries - 1).bit_length()) - 1)
        self.slot = np.zeros(int(self.mask) + 1, np.int32)
        self.name = np.zeros(entries + 1, np.uint64)
        self.size = np.zeros(entries + 1, np.int32)
        self.begin = np.zeros(entries + 1, np.int64)
        self.ids, self.ids_used, self.used = np.empty(1 << 16, np.int32), 0, 1

    def _encode(self, parts: list[str]) -> list:
        return self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)

    def _learn(self, parts: list[str], names: np.ndarray) -> None:
        for i in range(0, len(parts), 20_000):
            encoded = self._encode(parts[i : i + 20_000])
            sizes = np.fromiter(map(len, encoded), np.int32, len(encoded))
            to, total = slice(self.used, self.used + len(encoded)), int(sizes.sum())
            self.size[to], self.name[to] = sizes, names[i : i + 20_000]
            if self.keep_ids:
                if self.ids_used + total > len(self.ids):
                    self.ids = np.concatenate([self.ids[: self.ids_used], np.empty(total + len(self.ids), np.int32)])
                self.begin[to] = self.ids_used + np.cumsum(sizes) - sizes
                flat = itertools.chain.from_iterable(e.ids for e in encoded)
                self.ids[self.ids_used : self.ids_used + total] = np.fromiter(flat, np.int32, total)
                self.ids_used += total
            self.used += len(encoded)

    def _entries(self, texts: Texts, start: np.ndarray) -> np.ndarray:
        """Number of the table's entry for each part."""
        end = np.append(start[1:], len(texts.data))
        names = mix(_names(texts.data, start, end) + (end - start).astype(np.uint64))
        entry = self.slot[names & self.mask]
        missing = np.flatnonzero(self.name[entry] != names)
        if len(missing):
            new, where, same = np.unique(names[missing], return_index=True, return_inverse=True)
            if self.used + len(new) > len(self.name):
                self._clear(max(TABLE_ENTRIES, len(start)))
                return self._entries(texts, start)
            data, at = texts.data.tobytes(), missing[where]
            parts = [data[a:b].decode("utf-8", "replace") for a, b in zip(start[at].tolist(), end[at].tolist())]
            numbers = np.arange(self.used, self.used + len(new), dtype=np.int32)
            self._learn(parts, new)
            self.slot[new & self.mask] = numbers
            entry[missing] = numbers[same]
        return entry

    def _whole(self, texts: Texts) -> dict:
        """Encodings of the texts that hold the string of a special token."""
        data = texts.data.tobytes()
        if not any(s in data for s in self.special):
            return {}
        found = [i for i in range(len(texts)) if any(s in texts.bytes_of(i) for s in self.special)]
        encoded = self._encode([texts.bytes_of(i).decode("utf-8", "replace") for i in found])
        return dict(zip(found, encoded))

    def count(self, texts: Texts) -> np.ndarray:
        """Number of tokens of each text."""
        start = cut_places(texts)
        total = np.append(0, np.cumsum(self.size[self._entries(texts, start)], dtype=np.int64))
        counts = np.diff(total[np.searchsorted(start, texts.offsets)])
        for i, encoded in self._whole(texts).items():
            counts[i] = len(encoded)
        return counts

    def encode(self, texts: Texts, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, each followed by ``end_id``; and where each text begins."""
        start = cut_places(texts)
        entry = self._entries(texts, start)
        size = self.size[entry].astype(np.int64)
        before = np.cumsum(size) - size
        ids = self.ids[np.repeat(self.begin[entry] - before, size) + np.arange(int(size.sum()))]
        total = np.append(before, size.sum())
        at = total[np.searchsorted(start, texts.offsets)]
        whole = self._whole(texts)
        if whole:
            parts = [ids[at[i] : at[i + 1]] for i in range(len(texts))]
            for i, encoded in whole.items():
                parts[i] = np.array(encoded.ids, np.int32)
            ids, at = np.concatenate(parts), np.append(0, np.cumsum([len(p) for p in parts]))
        return np.insert(ids, at[1:], end_id), at + np.arange(len(at))


_tables: dict[tuple[str, bool], PieceTable] = {}


def piece_table(tokenizer_json: str, keep_ids: bool = True) -> PieceTable:
    """The table of this Python worker for a tokenizer."""
    key = (hashlib.sha256(tokenizer_json.encode()).hexdigest(), keep_ids)
    if key not in _tables:
        _tables.clear()
        _tables[key] = PieceTable(tokenizer_json, keep_ids)
    return _tables[key]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer's file, read on the driver and sent to the tasks with the code."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
