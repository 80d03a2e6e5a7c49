"""Review text normalization and length features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An HTML line break in any letter case: "<br", optional ASCII white space, optional "/", ">".
LINE_BREAK_TAG = r"(?i)<br[ \t\n\x0B\f\r]*/?>"
# A run of ASCII white space: space, tab, LF, VT, FF, CR (no-break and other Unicode spaces stay).
ASCII_SPACE_RUN = r"[ \t\n\x0B\f\r]+"


def cleaned_text(text: Column) -> Column:
    """Line-break tags and white-space runs become single spaces; outer spaces are stripped.

    Other tags, entities, case and punctuation are left alone, and cleaning is idempotent.
    """
    spaced = F.regexp_replace(F.regexp_replace(text, LINE_BREAK_TAG, " "), ASCII_SPACE_RUN, " ")
    return F.btrim(spaced, F.lit(" "))


def char_length(text: Column) -> Column:
    """Number of Unicode code points, so an emoji counts once."""
    return F.char_length(text).cast("int")


def word_count(cleaned: Column) -> Column:
    """Pieces of the cleaned text split on single spaces, that is the number of spaces plus one."""
    return (F.length(cleaned) - F.length(F.replace(cleaned, F.lit(" "), F.lit(""))) + 1).cast("int")
