"""Stable review ids.

A review id is the lower-case hex SHA-256 of the JSON list ``[parent_asin, user_id, timestamp,
text]`` written the way Python's standard ``json`` module writes it by default: ``", "`` between
elements, ``null`` for nulls, bare integers, and every character outside printable ASCII escaped
as ``\\uXXXX`` (lower-case hex, UTF-16 code units) except the short escapes ``\\n \\r \\t \\b \\f``.
Ids computed elsewhere with that recipe therefore match ours byte for byte.

Spark's ``to_json`` writes raw non-ASCII and upper-case hex, so the string is built here from
runs: a run of printable ASCII is escaped with two literal replacements, a short-escape control
character maps to its two-character form, and a run of any other characters is hex-encoded as
UTF-16BE and cut into four-digit groups.  Pure-ASCII strings skip the run split entirely.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of printable ASCII, one short-escape control character, or a run of anything else.
_RUNS = r"[ -~]+|[\t\n\r\x08\x0c]|[^ -~\t\n\r\x08\x0c]+"
_PRINTABLE_ONLY = r"\A[ -~]*\z"


def _escape_printable(c: Column) -> Column:
    return F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))


def _escape_run(run: Column) -> Column:
    return (
        F.when(run.rlike(r"^[ -~]"), _escape_printable(run))
        .when(run == "\n", F.lit("\\n"))
        .when(run == "\r", F.lit("\\r"))
        .when(run == "\t", F.lit("\\t"))
        .when(run == "\x08", F.lit("\\b"))
        .when(run == "\x0c", F.lit("\\f"))
        .otherwise(
            F.regexp_replace(F.lower(F.hex(F.encode(run, "UTF-16BE"))), r"(.{4})", r"\\u$1")
        )
    )


def python_json_string(c: Column) -> Column:
    """JSON text of a string column as Python's ``json.dumps`` writes it; ``null`` for null."""
    general = F.array_join(F.transform(F.regexp_extract_all(c, F.lit(_RUNS), 0), _escape_run), "")
    body = F.when(c.rlike(_PRINTABLE_ONLY), _escape_printable(c)).otherwise(general)
    return F.when(c.isNull(), F.lit("null")).otherwise(F.concat(F.lit('"'), body, F.lit('"')))


def python_json_integer(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def review_id(parent_asin: Column, user_id: Column, timestamp: Column, text: Column) -> Column:
    """Lower-case hex SHA-256 of the JSON list ``[parent_asin, user_id, timestamp, text]``."""
    payload = F.concat(
        F.lit("["),
        F.concat_ws(
            ", ",
            python_json_string(parent_asin),
            python_json_string(user_id),
            python_json_integer(timestamp),
            python_json_string(text),
        ),
        F.lit("]"),
    )
    return F.sha2(payload, 256)
