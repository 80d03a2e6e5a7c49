"""Common wordings that no phrase rule knows yet."""

from __future__ import annotations

import math
from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.rules import DEFAULT_RULES
from reviewlens.schemas import ABSTAIN

#: Characters that end a piece of text; phrases don't reach across them.
BREAKS = r"[^\p{L}\p{N}'’\- ]"
GOOD_RATING = max(rule.min_rating for rule in DEFAULT_RULES if rule.min_rating)


def text_pieces(text: Column) -> Column:
    """The words of each piece of a text, in lower case."""
    words = lambda piece: F.filter(F.split(piece, " "), lambda word: word != "")
    return F.transform(F.split(F.lower(text), BREAKS), words)


def piece_phrases(pieces: Column, length: int) -> Column:
    """The distinct phrases of ``length`` neighbouring words of a text."""

    def of_piece(words: Column) -> Column:
        begins = F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - (length - 1))).otherwise(F.array().cast("array<int>"))
        return F.transform(begins, lambda begin: F.array_join(F.slice(words, begin, length), " "))

    return F.array_distinct(F.flatten(F.transform(pieces, of_piece)))


def phrase_candidates(
    labeled: DataFrame,
    share: float = 0.001,
    longest: int = 4,
    rules=DEFAULT_RULES,
    store: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Phrases of two to ``longest`` words in at least ``share`` of the low-rated reviews that no rule labels.

    A phrase can't be more common than the phrases inside it. So words are counted first, and longer phrases
    only where both phrases of one word less are common; the others, nearly all, are dropped before the
    shuffle. A review of w words has fewer than w common phrases of a length, so there are at most w / share
    of them whatever the number of reviews.

    Phrases that contain a phrase of ``rules`` are left out. Returns phrase, low_reviews and high_reviews
    (reviews below and from four stars with the phrase) and their shares of all such reviews, null if there
    are none. Reviews without a rating take no part. ``store`` keeps tables that are read several times.
    """
    high = F.col("rating") >= GOOD_RATING
    unknown = labeled.where((F.col("weak_label_status") == ABSTAIN) & high.isNotNull())
    reviews = store(unknown.select(high.alias("high"), text_pieces(F.col("cleaned_review_text")).alias("pieces")))
    totals = reviews.agg(F.count_if(~F.col("high")).alias("low"), F.count_if("high").alias("high")).first()
    least = max(1, math.ceil(Decimal(str(share)) * totals.low))
    known = F.lit(False)
    for phrase in (phrase for rule in rules for phrase in rule.phrases):
        known = known | F.col("phrase").contains(phrase)

    common, found = None, []
    for length in range(1, longest + 1):
        phrases = reviews.where(~F.col("high")).select(F.explode(piece_phrases(F.col("pieces"), length)).alias("phrase"))
        for side in (length - 1, 1 - length) if common is not None else ():
            part = common.select(F.col("phrase").alias("part"))
            phrases = phrases.join(part, F.substring_index("phrase", " ", side) == part.part, "left_semi")
        counted = phrases.where(~known).groupBy("phrase").agg(F.count(F.lit(1)).alias("low_reviews"))
        common = store(counted.where(F.col("low_reviews") >= least))
        found.append(common)
    candidates = found[0].limit(0)
    for common in found[1:]:
        candidates = candidates.unionByName(common)
    praised = F.concat(*[piece_phrases(F.col("pieces"), length) for length in range(2, longest + 1)])
    praised = reviews.where("high").select(F.explode(praised).alias("phrase")).join(candidates.select("phrase"), "phrase", "left_semi")
    both = candidates.join(praised.groupBy("phrase").agg(F.count(F.lit(1)).alias("high_reviews")), "phrase", "left")
    both = both.withColumn("high_reviews", F.coalesce("high_reviews", F.lit(0)))
    shares = [F.try_divide(F.col(f"{side}_reviews"), F.lit(getattr(totals, side))).alias(f"{side}_share") for side in ("low", "high")]
    return both.select("phrase", "low_reviews", "high_reviews", *shares)
