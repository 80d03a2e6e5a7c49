"""Near-duplicate documents: a similarity join on their sets of word n-grams.

Two documents link when the Jaccard similarity of their n-gram sets reaches a threshold. Every set is
put in one order, rare n-grams first. Sets that are similar enough then share an n-gram among
their first few, the prefix, so only documents that share one are compared. Of these pairs most
fall away without looking at the texts again: by the sizes of the sets (length filter), by
the n-gram's places in them (positional filter), and by a lower bound of how many n-grams
stand in only one of the sets (suffix filter). The rest are verified, once per pair, on the whole sets.

Rarity comes from counts in a table of fixed size, so it costs the same for any corpus; a wrong
guess makes prefixes less selective but loses no pair.

Large groups of copies would give a pair for every two of their members. Equal sets are therefore
joined as one. Then each prefix n-gram first links its documents to one hub, and only pairs
whose documents are still in different groups are compared in the second pass. All links between
different groups are found, so the groups are exactly those of the full join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import bytetext
from reviewlens.llm.bytetext import Texts, keyed, map_texts, signed, unpack_rest
from reviewlens.llm.components import connected_components
from reviewlens.llm.key_filter import KeyFilter
from reviewlens.llm.storage import Scratch, stored

RARITY_BUCKETS = 1 << 17
#: 64-bit words of a sketch; each bit tells whether a set has an odd number of n-grams of one kind.
SKETCH_WORDS = 16


def gram_sets(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word n-grams of each text end to end, and where each text's begin.

    A text with fewer words has one n-gram, all its words; one without words has none.
    """
    words = bytetext.find_words(texts, bytetext.SPACED_LOWER)
    places = bytetext.window_places(words.first, length)
    names, owner = bytetext.window_names(words.name, length)[places], words.text_of_word()[places]
    short = np.flatnonzero((words.counts() > 0) & (words.counts() < length))
    if len(short):
        whole = [bytetext.window_names(words.name[words.first[i] : words.first[i + 1]], n)[0] for i in short for n in [words.counts()[i]]]
        names, owner = np.append(names, np.array(whole, np.uint64)), np.append(owner, short)
        order = np.argsort(owner, kind="stable")
        names, owner = names[order], owner[order]
    first = bytetext.first_seen(owner, names)
    return names[first], np.searchsorted(owner[first], np.arange(len(texts) + 1))


def _count_buckets(documents: DataFrame, length: int) -> np.ndarray:
    """How often n-grams fall in each bucket of a fixed table, over all documents."""

    def run(batches):
        counts = np.zeros(RARITY_BUCKETS, np.int64)
        for batch in batches:
            for _, texts in bytetext.slices(batch):
                grams, _ = gram_sets(texts, length)
                counts += np.bincount(grams & np.uint64(RARITY_BUCKETS - 1), minlength=RARITY_BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    rows = documents.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(RARITY_BUCKETS, np.int64)
    total[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return total


def _list_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(signed(values)))


def _prefixes(documents: DataFrame, length: int, percent: int, counts: np.ndarray) -> DataFrame:
    """Per document the size, name and parities of its set, and its prefix of rare n-grams.

    The sketch has the parities of 1,024 kinds of n-grams; ``parity`` folds them to 64, to travel with each prefix n-gram.
    """

    def compute(part, texts):
        grams, first = gram_sets(texts, length)
        size = np.diff(first)
        owner = np.repeat(np.arange(len(texts)), size)
        grams = grams[np.lexsort((grams, counts[grams & np.uint64(RARITY_BUCKETS - 1)], owner))]
        kept = np.where(size > 0, size - -(-percent * size // 100) + 1, 0)
        in_prefix = np.arange(len(grams)) - np.repeat(first[:-1], size) < np.repeat(kept, size)
        total, sketch = np.zeros(len(texts), np.uint64), np.zeros(len(texts) * SKETCH_WORDS, np.uint64)
        np.add.at(total, owner, bytetext.mix(grams + np.uint64(1)))
        word = owner * SKETCH_WORDS + (grams >> np.uint64(54)).astype(np.int64) % SKETCH_WORDS
        np.bitwise_xor.at(sketch, word, np.uint64(1) << (grams >> np.uint64(58)))
        parity = np.bitwise_xor.reduce(sketch.reshape(-1, SKETCH_WORDS), axis=1)
        return {
            "doc_id": part.column("doc_id"),
            "doc_key": signed(bytetext.text_keys(part, texts)),
            "size": size.astype(np.int64),
            "set_key": signed(bytetext.mix(total ^ size.astype(np.uint64))),
            "parity": signed(parity),
            "prefix": _list_column(grams[in_prefix], np.append(0, np.cumsum(kept))),
            "sketch": _list_column(sketch, np.arange(len(texts) + 1) * SKETCH_WORDS),
        }

    schema = "doc_id long, doc_key long, size long, set_key long, parity long, prefix array<long>, sketch array<long>"
    return map_texts(documents, schema, compute)


def _needed(both: Column, percent: int) -> Column:
    """How many n-grams two sets must share, given the sum of their sizes."""
    return F.ceil(percent * both / (100 + percent) - 1e-9)


def _may_link(percent: int) -> Column:
    """The length, positional and suffix filters for a pair a, b that shares an n-gram."""
    both = F.col("a.size") + F.col("b.size")
    needed = _needed(both, percent)
    length = F.least("a.size", "b.size") * 100 >= F.greatest("a.size", "b.size") * percent
    positional = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place")) >= needed
    suffix = F.bit_count(F.col("a.parity").bitwiseXOR(F.col("b.parity"))) <= both - 2 * needed
    return length & positional & suffix


def _close(pairs: DataFrame, standing: DataFrame, percent: int) -> DataFrame:
    """The suffix filter once more, on whole sketches: pairs (a, b) whose sets can't differ in too many n-grams."""
    for x in "ab":
        own = standing.select(F.col("doc_key").alias(x), F.col("size").alias(f"{x}_size"), F.col("sketch").alias(f"{x}_sketch"))
        pairs = pairs.join(own, x)
    apart = F.expr("aggregate(zip_with(a_sketch, b_sketch, (x, y) -> bit_count(x ^ y)), 0, (x, y) -> x + y)")
    both = F.col("a_size") + F.col("b_size")
    return pairs.where(apart <= both - 2 * _needed(both, percent)).select("a", "b")


def _verified(pairs: DataFrame, documents: DataFrame, length: int, percent: int, scratch: Scratch) -> DataFrame:
    """The pairs (a, b) of documents whose whole sets are similar enough.

    The texts travel to their pairs and the sets are made there, since compressed text is much smaller than names of n-grams.
    """
    wanted = KeyFilter(pairs.select("a").union(pairs.select("b")), "a")

    def choose(part, texts):
        keys = bytetext.text_keys(part, texts)
        found = np.flatnonzero(wanted.passes(keys))
        return {"doc_key": signed(keys[found]), "text": part.column("text").take(pa.array(found))}

    def compare(part, texts):
        grams, first = gram_sets(texts, length)
        others, other_first = gram_sets(bytetext.as_texts(part.column("other")), length)
        size, other_size = np.diff(first), np.diff(other_first)
        owner = np.repeat(np.arange(len(texts)), size)
        here, there = bytetext.owned(owner, grams), bytetext.owned(np.repeat(np.arange(len(texts)), other_size), others)
        places = np.intersect1d(here, there, assume_unique=True, return_indices=True)[1]
        common = np.bincount(owner[places], minlength=len(texts))
        similar = pa.array((100 + percent) * common >= percent * (size + other_size))
        return {name: part.column(name).filter(similar) for name in ("a", "b")}

    chosen = scratch.store(map_texts(documents, "doc_key long, text string", choose), "texts")
    a, b = (chosen.select(F.col("doc_key").alias(x), F.col("text").alias(text)) for x, text in (("a", "text"), ("b", "other")))
    return map_texts(pairs.join(a, "a").join(b, "b"), "a long, b long", compare)


def similar_groups(documents: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents that n-gram similarity of ``percent`` or more links, directly or through others.

    Words are separated by ASCII white space, with A-Z lower-cased; ``length`` words make an n-gram.
    Returns a row per row of ``documents``: doc_id, n_shingles (size of its set), component_id (the
    smallest doc_id of its group), doc_key and group_key (names of the document and group). Null, empty and blank texts have an empty set and stand alone.
    Repeated rows are in one group; null ids take part but never name a group of others.
    """
    with Scratch() as scratch:
        return stored(_groups(documents.select("doc_id", "text"), length, percent, scratch), "groups")


def _groups(documents: DataFrame, length: int, percent: int, scratch: Scratch) -> DataFrame:
    counts = _count_buckets(documents, length)
    listed = scratch.store(_prefixes(documents, length, percent, counts), "prefixes")
    sets = listed.where("size > 0").groupBy("set_key")
    sets = scratch.store(sets.agg(F.min("doc_key").alias("doc_key"), F.min("doc_id").alias("smallest")), "sets")

    # one document stands for all with the same set; n-grams of one set only give no pair
    standing = listed.join(sets.select("doc_key"), "doc_key", "left_semi").dropDuplicates(["doc_key"])
    standing = scratch.store(standing.select("doc_key", "size", "parity", "prefix", "sketch"), "standing")
    postings = standing.select("doc_key", "size", "parity", F.posexplode("prefix").alias("place", "gram"))
    shared = postings.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    postings = scratch.store(postings.join(shared, "gram", "left_semi"), "postings")
    hub = F.min_by(F.struct("doc_key", "size", "parity", "place"), F.struct("place", "doc_key")).alias("hub")
    hubs = postings.groupBy("gram").agg(hub).select("gram", "hub.*")

    a, b = hubs.alias("a"), postings.alias("b")
    pairs = a.join(b, F.col("a.gram") == F.col("b.gram")).where("a.doc_key <> b.doc_key").where(_may_link(percent))
    ordered = [F.least("a.doc_key", "b.doc_key").alias("a"), F.greatest("a.doc_key", "b.doc_key").alias("b")]
    compared = scratch.store(_close(pairs.select(*ordered).distinct(), standing, percent), "pairs")
    links = scratch.store(_verified(compared, documents, length, percent, scratch), "links")

    roots = connected_components(links, scratch)
    grouped = postings.join(roots, postings.doc_key == roots.node, "left")
    grouped = grouped.withColumn("group", F.coalesce("root", "doc_key")).drop("node", "root")
    mixed = grouped.groupBy("gram").agg(F.min("group").alias("low"), F.max("group").alias("high"))
    grouped = scratch.store(grouped.join(mixed.where("low < high").select("gram"), "gram", "left_semi"), "postings")
    a, b = grouped.alias("a"), grouped.alias("b")
    pairs = a.join(b, F.col("a.gram") == F.col("b.gram")).where("a.doc_key < b.doc_key AND a.group <> b.group")
    rest = pairs.where(_may_link(percent)).select(*ordered).distinct().join(compared, ["a", "b"], "left_anti")
    rest = scratch.store(_close(rest, standing, percent), "pairs")
    rest = _verified(rest, documents, length, percent, scratch)

    roots = connected_components(links.union(rest), scratch)
    placed = sets.join(roots, sets.doc_key == roots.node, "left").withColumn("root", F.coalesce("root", "doc_key"))
    names = placed.groupBy("root").agg(F.min("smallest").alias("component_id"))
    named = placed.join(names, "root").select("set_key", "component_id", F.col("root").alias("group_key"))
    listed = listed.select("doc_id", "doc_key", "size", "set_key")
    alone = listed.where("size = 0").withColumn("component_id", F.col("doc_id")).withColumn("group_key", F.col("doc_key"))
    out = listed.where("size > 0").join(named, "set_key").unionByName(alone)
    return out.select("doc_id", F.col("size").alias("n_shingles"), "component_id", "doc_key", "group_key")


def one_per_group(documents: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; all columns stay."""
    groups = similar_groups(documents, length, percent).groupBy("group_key")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "doc_key")).alias("first")
    kept = groups.agg(first).select("first.doc_key")
    rows = keyed(documents).join(kept, "doc_key").dropDuplicates(["doc_key"])
    return unpack_rest(rows, documents.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    groups = similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), length=3, percent=90)
    return groups.select("doc_id", "n_shingles", "component_id")
