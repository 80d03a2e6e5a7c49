"""Benchmark passages in training documents, found through a positional inverted index.

Every run of ten words of a benchmark item is searched. Of its words the two that are rarest in the corpus
are looked up: their postings list the documents and places where they stand. Shifted by the words'
offsets in the run, both lists name the places where the whole run could begin, and only
places on both lists are compared with the text.

The index holds the postings of the words that some run looks up, not those of the common
words, which no run needs. It is built and joined by Spark; nothing that grows with the corpus
or the benchmark is sent to all tasks but a filter of fixed size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm import bytetext
from reviewlens.llm.bytetext import keyed, map_texts, signed, unpack_rest
from reviewlens.llm.key_filter import KeyFilter
from reviewlens.llm.storage import stored

#: Words of a run that are looked up in the index.
LOOKED_UP = 2
#: Different words of a run that are looked up for edited passages, and the share of them that must be found.
NEAR_LOOKED_UP = 5
NEAR_SHARE = 0.6


def item_runs(items: DataFrame, length: int) -> DataFrame:
    """Runs of ``length`` words of each item (item_id, text): item_id, run (its name) and terms.

    An item with fewer words is one run; one without words has none.
    """

    def compute(part, texts):
        words = bytetext.find_words(texts, bytetext.ALNUM_LOWER)
        owner, runs, terms = [], [], []
        for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
            size = min(length, b - a)
            for at in range(a, b - size + 1) if size else ():
                owner.append(i)
                runs.append(bytetext.window_names(words.name[at : at + size], size)[0])
                terms.append(signed(words.name[at : at + size]).tolist())
        taken = part.column("item_id").take(pa.array(owner, pa.int64()))
        return {"item_id": taken, "run": signed(np.array(runs, np.uint64)), "terms": pa.array(terms, pa.list_(pa.int64()))}

    rows = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
    return map_texts(rows, "item_id string, run long, terms array<long>", compute)


def _term_counts(documents: DataFrame, terms: KeyFilter) -> DataFrame:
    """How often the terms that pass the filter stand in all documents."""

    def compute(part, texts):
        names = bytetext.find_words(texts, bytetext.ALNUM_LOWER).name
        found, times = np.unique(names[terms.passes(names)], return_counts=True)
        return {"term": signed(found), "n": times}

    return map_texts(documents, "term long, n long", compute).groupBy("term").agg(F.sum("n").alias("n"))


def _postings(documents: DataFrame, terms: KeyFilter) -> DataFrame:
    """Documents and places of the terms that pass the filter."""

    def compute(part, texts):
        words = bytetext.find_words(texts, bytetext.ALNUM_LOWER)
        found = np.flatnonzero(terms.passes(words.name))
        owner = words.text_of_word()[found]
        keys = signed(bytetext.text_keys(part, texts))
        return {"term": signed(words.name[found]), "doc_key": keys[owner], "place": found - words.first[owner]}

    return map_texts(documents, "term long, doc_key long, place long", compute)


def _lookups(runs: DataFrame, documents: DataFrame) -> DataFrame:
    """The rarest terms of each run, with their offsets; runs with a term that no document has are left out."""
    spread = runs.select("run", F.size("terms").alias("size"), F.posexplode("terms").alias("offset", "term"))
    counts = _term_counts(documents, KeyFilter(spread, "term"))
    ranked = F.array_sort(F.collect_list(F.struct("n", "term", "offset")))  # as many as a run has words
    known = spread.join(counts, "term").groupBy("run", "size").agg(ranked.alias("ranked")).where(F.size("ranked") == F.col("size"))
    chosen = known.select("run", "size", F.explode(F.slice("ranked", 1, LOOKED_UP)).alias("r"))
    return chosen.select("run", "size", F.least("size", F.lit(LOOKED_UP)).alias("lookups"), "r.term", "r.offset")


def _near_lookups(runs: DataFrame, documents: DataFrame) -> DataFrame:
    """The rarest different terms of each run that documents have; ``lookups`` says how many of them must be found."""
    size = F.size(F.array_distinct("terms")).alias("size")
    spread = runs.select("run", size, F.posexplode("terms").alias("offset", "term")).groupBy("run", "size", "term").agg(F.min("offset").alias("offset"))
    counts = _term_counts(documents, KeyFilter(spread, "term"))
    ranked = F.array_sort(F.collect_list(F.struct("n", "term", "offset")))  # as many as a run has words
    known = spread.join(counts, "term").groupBy("run", "size").agg(ranked.alias("ranked"))
    needed = F.ceil(F.least("size", F.lit(NEAR_LOOKED_UP)) * F.lit(NEAR_SHARE)).alias("lookups")
    chosen = known.select("run", "size", needed, F.explode(F.slice("ranked", 1, NEAR_LOOKED_UP)).alias("r"))
    return chosen.select("run", "size", "lookups", "r.term", "r.offset")


def _shifted(runs: DataFrame, documents: DataFrame, choose=_lookups) -> DataFrame:
    """For each posting of a looked-up term, where the run would begin."""
    lookups = stored(choose(runs.select("run", "terms").dropDuplicates(["run"]), documents), "lookups")
    found = _postings(documents, KeyFilter(lookups, "term")).join(lookups, "term")
    return found.select("doc_key", "run", "size", "lookups", "offset", (F.col("place") - F.col("offset")).alias("start"))


def find_runs(documents: DataFrame, runs: DataFrame) -> DataFrame:
    """Every place of a document at which a run stands: doc_key, run, start and size in words."""
    same = _shifted(runs, documents).groupBy("doc_key", "run", "size", "lookups", "start").agg(F.count("*").alias("n"))
    places = same.where("n >= lookups AND start >= 0").groupBy("doc_key", "start", "size").agg(F.collect_set("run").alias("runs"))
    places = stored(places, "places")
    wanted = KeyFilter(places, "doc_key")

    def names(part, texts):
        keys = bytetext.text_keys(part, texts)
        found = np.flatnonzero(wanted.passes(keys))
        words = bytetext.find_words(bytetext.as_texts(part.column("text").take(pa.array(found))), bytetext.ALNUM_LOWER)
        terms = pa.ListArray.from_arrays(pa.array(words.first, pa.int32()), pa.array(signed(words.name)))
        return {"doc_key": signed(keys[found]), "words": terms}

    def compare(batches):
        for batch in batches:
            columns = [batch.column(c) for c in ("doc_key", "start", "size", "run")]
            here = batch.column("here")
            sizes, same = columns[2].to_numpy(), np.zeros(len(here), bool)
            terms = here.flatten().to_numpy().view(np.uint64)
            first = np.append(0, np.cumsum(here.value_lengths().to_numpy()))
            for size in np.unique(sizes):
                rows = np.flatnonzero((sizes == size) & (np.diff(first) == size))
                if len(rows):
                    runs = bytetext.window_names(terms, int(size))[first[rows]]
                    same[rows] = signed(runs) == columns[3].to_numpy()[rows]
            yield pa.RecordBatch.from_arrays(columns, ["doc_key", "start", "size", "run"]).filter(pa.array(same))

    texts = map_texts(documents, "doc_key long, words array<long>", names).dropDuplicates(["doc_key"])
    here = F.slice("words", F.col("start").cast("int") + 1, F.col("size")).alias("here")
    placed = places.join(texts, "doc_key").select("doc_key", "start", "size", F.explode("runs").alias("run"), here)
    return placed.mapInArrow(compare, "doc_key long, start long, size int, run long")


def near_runs(documents: DataFrame, items: DataFrame, length: int = 10, slack: int = 3) -> DataFrame:
    """Items of which most rare words of a run stand in a document, at most ``slack`` words out of place.

    This finds edited passages that ``find_runs`` misses, also where rare words were replaced, and all that it finds.
    Returns doc_key, item_id and start.
    """
    documents, runs = documents.select("doc_id", "text"), stored(item_runs(items, length), "runs")
    close = Window.partitionBy("doc_key", "run").orderBy("start").rangeBetween(0, slack)
    near = _shifted(runs, documents, _near_lookups).withColumn("found", F.size(F.collect_set("offset").over(close))).where("found >= lookups")
    return near.join(runs.select("run", "item_id"), "run").groupBy("doc_key", "item_id").agg(F.min("start").alias("start"))


def contamination(documents: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """Says which documents hold passages of benchmark items.

    Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased. Returns a row
    per row of ``documents`` (doc_id, text): doc_id, doc_key, n_words, n_hit (words inside a found run),
    item_ids (sorted) and contaminated. Null, empty and wordless texts and items have no runs;
    repeated rows get equal results; items with a null id mark words but are not listed.
    """
    documents = documents.select("doc_id", "text")
    runs = stored(item_runs(items, length), "runs")
    found = stored(find_runs(documents, runs), "found")
    places = found.select("doc_key", F.explode(F.sequence("start", F.col("start") + F.col("size") - 1)).alias("place"))
    hits = places.distinct().groupBy("doc_key").agg(F.count("*").alias("n_hit"))
    known = found.select("doc_key", "run").distinct().join(runs.select("run", "item_id").distinct(), "run")
    listed = known.groupBy("doc_key").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))

    def sizes(part, texts):
        words = bytetext.find_words(texts, bytetext.ALNUM_LOWER)
        keys = signed(bytetext.text_keys(part, texts))
        return {"doc_id": part.column("doc_id"), "doc_key": keys, "n_words": words.counts().astype(np.int64)}

    every = map_texts(documents, "doc_id long, doc_key long, n_words long", sizes)
    n_hit = F.coalesce("n_hit", F.lit(0)).alias("n_hit")
    item_ids = F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")
    joined = every.join(hits.join(listed, "doc_key"), "doc_key", "left")
    return joined.select("doc_id", "doc_key", "n_words", n_hit, item_ids, (n_hit > 0).alias("contaminated"))


def without_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no passage of an item; all columns stay."""
    found = contamination(documents, items).where("contaminated").select("doc_key")
    return unpack_rest(keyed(documents).join(found, "doc_key", "left_anti"), documents.columns)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that also stand in the benchmark, with a digest of the items."""
    documents, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    digest = F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256")
    n_items = F.size("item_ids").cast("long").alias("n_items")
    return contamination(documents, items).select("doc_id", "n_words", "n_hit", n_items, digest, "contaminated")
