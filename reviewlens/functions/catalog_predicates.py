"""Tests that decide whether a catalog listing is a headphone product."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The category a listing must carry, matched exactly (case and spaces count).
HEADPHONE_CATEGORY = "Headphones & Earbuds"

# Title terms that mark a headphone product, matched with ASCII case folding.
HEADPHONE_TITLE_TERMS = [
    "headphone",
    "headphones",
    "earbud",
    "earbuds",
    "earphone",
    "earphones",
    "headset",
    "in-ear",
    "over-ear",
    "on-ear",
]

# Product id format: "B" or "b" and nine ASCII letters or digits, matched against the whole value.
ID_FORMAT = r"\A[Bb][A-Za-z0-9]{9}\z"


def in_category(categories: Column, category: str = HEADPHONE_CATEGORY) -> Column:
    """True when the list holds an element equal to ``category``; null or empty lists are false."""
    return F.coalesce(F.exists(categories, lambda e: e == F.lit(category)), F.lit(False))


def title_terms_pattern(terms: list[str] = HEADPHONE_TITLE_TERMS) -> str:
    """A pattern for any term, in any letter case, that touches no ASCII letter or digit."""
    return f"(?i)(?<![A-Za-z0-9])(?:{'|'.join(map(re.escape, terms))})(?![A-Za-z0-9])"


def title_match(title: Column, terms: list[str] = HEADPHONE_TITLE_TERMS) -> Column:
    return F.coalesce(title.rlike(title_terms_pattern(terms)), F.lit(False))


def id_format(product_id: Column) -> Column:
    return F.coalesce(product_id.rlike(ID_FORMAT), F.lit(False))
