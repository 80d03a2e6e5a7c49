"""Number of tokens of each document, without making its ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from reviewlens.llm.bytetext import map_texts
from reviewlens.llm.pieces import piece_table, tokenizer_file


def token_counts(documents: DataFrame, tokenizer_json: str, limit: int = 2048) -> DataFrame:
    """Counts the tokens of every whole text.

    Each task counts the pieces of a distinct pre-token once, joins these counts to the
    pre-tokens of its documents and sums them per document, so nothing is shuffled.

    Returns one row per row of ``documents`` (doc_id, text; other columns are ignored):
    doc_id, n_bytes (UTF-8), n_tokens and over_limit (more tokens than ``limit``). Null and
    empty texts have 0 bytes and tokens; repeated rows and null ids are kept as they are.
    """

    def compute(part, texts):
        counts = piece_table(tokenizer_json, keep_ids=False).count(texts)
        return {
            "doc_id": part.column("doc_id"),
            "n_bytes": np.diff(texts.offsets),
            "n_tokens": counts,
            "over_limit": counts > limit,
        }

    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    return map_texts(documents.select("doc_id", "text"), schema, compute)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per document under the lower-casing word vocabulary, to size training runs."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return token_counts(documents, tokenizer_file("word_bpe_49k.json"))
