"""Phrase rules that vote for a complaint class.

A rule votes when the lower-cased cleaned text contains any of its phrases as a plain
substring: no word boundaries, no negation handling, and ASCII apostrophes only.  The
``NO_COMPLAINT`` rule is gated: it votes only when the rating is at least 4.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PhraseRule:
    label: str
    phrases: tuple[str, ...]
    min_rating: float | None = None


# The default rules: label, phrases, and for the positive rule the minimum star rating.
DEFAULT_RULES = (
    PhraseRule(
        "FUNCTIONALITY",
        (
            "stopped working",
            "not working",
            "doesn't work",
            "won't turn on",
            "won't charge",
            "not charging",
            "keeps disconnecting",
            "won't connect",
            "microphone doesn't work",
        ),
    ),
    PhraseRule(
        "BUILD_QUALITY",
        (
            "headband cracked",
            "hinge broke",
            "ear pad fell off",
            "fell apart",
            "wire broke",
            "one earbud broke",
        ),
    ),
    PhraseRule(
        "SHIPPING",
        (
            "arrived broken",
            "box damaged",
            "damaged box",
            "box was crushed",
            "missing packaging",
        ),
    ),
    PhraseRule(
        "FIT_COMPATIBILITY",
        (
            "doesn't fit",
            "keeps falling out",
            "keep falling out",
            "start falling out",
            "starts falling out",
            "too tight",
            "too small",
            "too loose",
            "incompatible with",
            "not compatible with",
            "don't fit",
        ),
    ),
    PhraseRule(
        "USABILITY_SETUP",
        (
            "no instructions",
            "instruction unclear",
            "can't setup",
            "pairing process is confusing",
            "instructions confusing",
            "setup confusing",
        ),
    ),
    PhraseRule(
        "NO_COMPLAINT",
        (
            "works great",
            "great purchase",
            "no issues",
            "works perfectly",
            "awesome product",
            "seamless setup",
        ),
        min_rating=4.0,
    ),
)


def phrase_hit(lowered: Column, phrase: str) -> Column:
    return lowered.contains(phrase)


def gate(rule: PhraseRule, rating: Column) -> Column:
    """The rating gate of a rule; a null rating never passes and NaN passes, as in Spark SQL."""
    if rule.min_rating is None:
        return F.lit(True)
    return F.coalesce(rating >= F.lit(rule.min_rating), F.lit(False))


def rule_fires(rule: PhraseRule, lowered: Column, rating: Column) -> Column:
    any_phrase = phrase_hit(lowered, rule.phrases[0])
    for phrase in rule.phrases[1:]:
        any_phrase = any_phrase | phrase_hit(lowered, phrase)
    return F.coalesce(any_phrase & gate(rule, rating), F.lit(False))


def votes(lowered: Column, rating: Column, rules=DEFAULT_RULES) -> Column:
    """Array of the labels whose rule fires, in rule order; empty when none fires.

    Other rules leave an empty string that is removed: unlike removing nulls, Spark compiles this with the phrase tests.
    """
    fired = [F.when(rule_fires(r, lowered, rating), F.lit(r.label)).otherwise(F.lit("")) for r in rules]
    return F.array_remove(F.array(*fired), F.lit(""))
