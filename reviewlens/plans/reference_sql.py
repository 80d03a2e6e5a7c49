"""Reference SQL (DuckDB dialect) stating what each report returns, for testing the Spark plans.

Each constant is one self-contained query over views named ``products``, ``reviews`` and
``annotations``.  They are written independently of the Spark code: review ids escape text
character by character as Python's ``json`` does, the dedup tie-break rebuilds Spark's
compact JSON object by hand, and history uses plain RANGE windows per product.
"""

from __future__ import annotations

from reviewlens.functions.catalog_predicates import HEADPHONE_TITLE_TERMS
from reviewlens.functions.rules import DEFAULT_RULES


def _pyjson(x: str) -> str:
    """Python ``json.dumps`` text of a string expression."""
    return (
        f"(CASE WHEN {x} IS NULL THEN 'null' ELSE '\"' || array_to_string(list_transform("
        f"regexp_extract_all({x}, '[ -~]+|[^ -~]'), lambda t: CASE "
        "WHEN regexp_matches(t, '^[ -~]') THEN replace(replace(t, '\\', '\\\\'), '\"', '\\\"') "
        "WHEN t = chr(10) THEN '\\n' WHEN t = chr(13) THEN '\\r' WHEN t = chr(9) THEN '\\t' "
        "WHEN t = chr(8) THEN '\\b' WHEN t = chr(12) THEN '\\f' "
        "WHEN unicode(t) < 65536 THEN printf('\\u%04x', unicode(t)) "
        "ELSE printf('\\u%04x\\u%04x', 55296 + ((unicode(t) - 65536) >> 10), "
        "56320 + ((unicode(t) - 65536) & 1023)) END), '') || '\"' END)"
    )


def _compact_json_string(x: str) -> str:
    """Spark's compact JSON text of a string: quotes, backslashes and control characters escaped."""
    short = {8: "\\b", 9: "\\t", 10: "\\n", 12: "\\f", 13: "\\r"}
    expr = f"replace(replace({x}, '\\', '\\\\'), '\"', '\\\"')"
    for code in range(32):
        repl = short.get(code, "\\u%04X" % code)
        expr = f"replace({expr}, chr({code}), '{repl}')"
    return f"('\"' || {expr} || '\"')"


def _double_json(x: str) -> str:
    return f"(CASE WHEN isnan({x}) THEN 'NaN' ELSE CAST({x} AS VARCHAR) END)"


def _title_regex() -> str:
    def fold(term: str) -> str:
        return "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in term)

    terms = "|".join(fold(t) for t in sorted(HEADPHONE_TITLE_TERMS, key=len, reverse=True))
    return f"(^|[^A-Za-z0-9])({terms})([^A-Za-z0-9]|$)"


_ELIGIBLE = f"""
flags AS (
  SELECT parent_asin, title,
    coalesce(list_contains(list_filter(categories, lambda c: c IS NOT NULL), 'Headphones & Earbuds'), false) AS in_category,
    coalesce(regexp_matches(title, '{_title_regex()}'), false) AS title_match,
    coalesce(regexp_matches(parent_asin, '^[Bb][A-Za-z0-9]{{9}}$'), false) AS id_format
  FROM products
),
eligible AS (
  SELECT DISTINCT parent_asin FROM flags
  WHERE in_category AND title_match AND id_format AND parent_asin <> ''
)"""

_CANONICAL = f"""
canonical AS (
  SELECT
    sha256('[' || {_pyjson('r.parent_asin')} || ', ' || {_pyjson('r.user_id')} || ', '
      || coalesce(CAST(r.timestamp AS VARCHAR), 'null') || ', ' || {_pyjson('r.text')} || ']') AS review_id,
    r.parent_asin AS product_id, r.title AS review_title, r.text AS review_text, r.rating,
    r.timestamp, r.helpful_vote AS helpful_votes, r.verified_purchase
  FROM reviews r WHERE r.parent_asin IN (SELECT parent_asin FROM eligible)
)"""

_TIE = (
    "sha256('{' || concat_ws(',', "
    "CASE WHEN helpful_votes IS NOT NULL THEN '\"helpful_votes\":' || CAST(helpful_votes AS VARCHAR) END, "
    f"CASE WHEN product_id IS NOT NULL THEN '\"product_id\":' || {_compact_json_string('product_id')} END, "
    f"CASE WHEN rating IS NOT NULL THEN '\"rating\":' || {_double_json('rating')} END, "
    f"CASE WHEN review_id IS NOT NULL THEN '\"review_id\":' || {_compact_json_string('review_id')} END, "
    f"CASE WHEN review_text IS NOT NULL THEN '\"review_text\":' || {_compact_json_string('review_text')} END, "
    f"CASE WHEN review_title IS NOT NULL THEN '\"review_title\":' || {_compact_json_string('review_title')} END, "
    "CASE WHEN timestamp IS NOT NULL THEN '\"timestamp\":' || CAST(timestamp AS VARCHAR) END, "
    "CASE WHEN verified_purchase IS NOT NULL THEN '\"verified_purchase\":' || CASE WHEN verified_purchase THEN 'true' ELSE 'false' END END"
    ") || '}')"
)

_DEDUP = f"""
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY helpful_votes DESC NULLS LAST, {_TIE} ASC) AS rn
  FROM canonical
),
deduped AS (
  SELECT review_id, product_id, review_title, review_text, rating, timestamp, helpful_votes, verified_purchase
  FROM ranked WHERE rn = 1
)"""

_CLEAN_EXPR = (
    "trim(regexp_replace(regexp_replace(review_text, '(?i)<br[ \\t\\n\\x0B\\f\\r]*/?>', ' ', 'g'), "
    "'[ \\t\\n\\x0B\\f\\r]+', ' ', 'g'), ' ')"
)

_CLEANED = f"""
cleaned0 AS (SELECT *, {_CLEAN_EXPR} AS cleaned_review_text FROM deduped),
cleaned AS (
  SELECT *,
    make_timestamp(timestamp * 1000) AS review_datetime,
    CAST(make_timestamp(timestamp * 1000) AS DATE) AS review_date,
    CAST(length(cleaned_review_text) AS INTEGER) AS review_length_chars,
    CAST(length(cleaned_review_text) - length(replace(cleaned_review_text, ' ', '')) + 1 AS INTEGER) AS review_word_count
  FROM cleaned0 WHERE cleaned_review_text IS NOT NULL AND cleaned_review_text <> ''
)"""


def _votes_expr(text: str = "cleaned_review_text", rating: str = "rating") -> str:
    lowered = f"lower(replace({text}, 'İ', 'i' || chr(775)))"
    parts = []
    for rule in DEFAULT_RULES:
        hits = " OR ".join(f"contains({lowered}, '{p.replace(chr(39), chr(39) * 2)}')" for p in rule.phrases)
        cond = f"({hits})"
        if rule.min_rating is not None:
            cond = f"({cond} AND coalesce({rating} >= {rule.min_rating} OR isnan({rating}), false))"
        parts.append(f"CASE WHEN coalesce({cond}, false) THEN '{rule.label}' END")
    return f"list_filter([{', '.join(parts)}], lambda v: v IS NOT NULL)"


_LABELED = f"""
voted AS (SELECT *, {_votes_expr()} AS votes FROM cleaned),
labeled AS (
  SELECT *,
    CASE WHEN len(votes) = 1 THEN votes[1] END AS weak_label,
    CASE WHEN len(votes) = 1 THEN 'LABELED' WHEN len(votes) = 0 THEN 'ABSTAIN' ELSE 'CONFLICT' END AS weak_label_status
  FROM voted
)"""

_HISTORY = """
nulls AS (
  SELECT product_id, count(*) AS n_null, count(rating) AS r_null, sum(rating) AS s_null
  FROM cleaned WHERE timestamp IS NULL GROUP BY product_id
),
hist0 AS (
  SELECT c.*,
    count(*) FILTER (WHERE timestamp IS NOT NULL) OVER w AS n_before,
    count(rating) FILTER (WHERE timestamp IS NOT NULL) OVER w AS r_before,
    sum(rating) FILTER (WHERE timestamp IS NOT NULL) OVER w AS s_before
  FROM cleaned c
  WINDOW w AS (PARTITION BY product_id ORDER BY timestamp ASC NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
history AS (
  SELECT h.*,
    CAST(coalesce(nu.n_null, 0) + CASE WHEN h.timestamp IS NULL THEN 0 ELSE coalesce(h.n_before, 0) END AS BIGINT) AS product_prior_review_count,
    (coalesce(nu.s_null, 0) + CASE WHEN h.timestamp IS NULL THEN 0 ELSE coalesce(h.s_before, 0) END)
      / nullif(coalesce(nu.r_null, 0) + CASE WHEN h.timestamp IS NULL THEN 0 ELSE coalesce(h.r_before, 0) END, 0)
      AS product_prior_average_rating
  FROM hist0 h LEFT JOIN nulls nu ON h.product_id IS NOT DISTINCT FROM nu.product_id
)"""


def _with(*blocks: str) -> str:
    return "WITH " + ",".join(blocks)


_UP_TO_LABELED = _with(_ELIGIBLE, _CANONICAL, _DEDUP, _CLEANED, _LABELED)
_OUTCOME = "CASE WHEN weak_label_status = 'LABELED' THEN weak_label ELSE weak_label_status END"

PRODUCT_FLAGS_SQL = (
    _with(_ELIGIBLE)
    + """
SELECT parent_asin, title, in_category, title_match, id_format,
  in_category AND title_match AND id_format AND coalesce(parent_asin <> '', false) AS eligible
FROM flags"""
)

ELIGIBLE_PRODUCTS_SQL = _with(_ELIGIBLE) + "\nSELECT parent_asin FROM eligible"

REVIEW_IDS_SQL = (
    "SELECT parent_asin, user_id, timestamp, sha256('[' || "
    + _pyjson("parent_asin")
    + " || ', ' || "
    + _pyjson("user_id")
    + " || ', ' || coalesce(CAST(timestamp AS VARCHAR), 'null') || ', ' || "
    + _pyjson("text")
    + " || ']') AS review_id FROM reviews"
)

CANONICAL_REVIEWS_SQL = _with(_ELIGIBLE, _CANONICAL) + "\nSELECT * FROM canonical"

DEDUPED_REVIEWS_SQL = _with(_ELIGIBLE, _CANONICAL, _DEDUP) + "\nSELECT * FROM deduped"

CLEANED_TEXT_SQL = (
    _with(_ELIGIBLE, _CANONICAL, _DEDUP, _CLEANED)
    + "\nSELECT review_id, review_text, cleaned_review_text FROM cleaned"
)

TIME_FIELDS_SQL = (
    _with(_ELIGIBLE, _CANONICAL, _DEDUP, _CLEANED)
    + "\nSELECT review_id, timestamp, review_datetime, review_date FROM cleaned"
)

TEXT_FEATURES_SQL = (
    _with(_ELIGIBLE, _CANONICAL, _DEDUP, _CLEANED)
    + "\nSELECT review_id, review_length_chars, review_word_count FROM cleaned"
)

PRIOR_HISTORY_SQL = (
    _with(_ELIGIBLE, _CANONICAL, _DEDUP, _CLEANED, _HISTORY)
    + "\nSELECT review_id, product_id, timestamp, product_prior_review_count, product_prior_average_rating FROM history"
)

CLEAN_REVIEWS_SQL = (
    _with(_ELIGIBLE, _CANONICAL, _DEDUP, _CLEANED, _HISTORY)
    + """
SELECT review_id, product_id, review_title, review_text, rating, timestamp, helpful_votes, verified_purchase,
  cleaned_review_text, review_datetime, review_date, review_length_chars, review_word_count,
  product_prior_review_count, product_prior_average_rating
FROM history"""
)

RULE_VOTES_SQL = _UP_TO_LABELED + "\nSELECT review_id, votes FROM labeled"

WEAK_LABELS_SQL = _UP_TO_LABELED + "\nSELECT review_id, weak_label, weak_label_status FROM labeled"

LABELED_REVIEWS_SQL = (
    _with(_ELIGIBLE, _CANONICAL, _DEDUP, _CLEANED, _HISTORY)
    + ",\n"
    + _LABELED.replace("FROM cleaned)", "FROM history)")
    + """
SELECT review_id, product_id, review_title, review_text, rating, timestamp, helpful_votes, verified_purchase,
  cleaned_review_text, review_datetime, review_date, review_length_chars, review_word_count,
  product_prior_review_count, product_prior_average_rating, weak_label, weak_label_status
FROM labeled"""
)

OUTCOME_COUNTS_SQL = (
    _UP_TO_LABELED
    + f"\nSELECT {_OUTCOME} AS outcome, count(DISTINCT review_id) AS reviews FROM labeled GROUP BY 1"
)

STATUS_DISTRIBUTION_SQL = (
    _UP_TO_LABELED
    + """
SELECT coalesce(weak_label_status, 'NONE') AS weak_label_status, count(*) AS rows,
  count(*) / sum(count(*)) OVER () AS share
FROM labeled GROUP BY 1
UNION ALL
SELECT 'TOTAL', count(*), 1.0 FROM labeled"""
)

RATING_OUTCOME_CROSSTAB_SQL = (
    _UP_TO_LABELED + f"\nSELECT rating, {_OUTCOME} AS outcome, count(*) AS reviews FROM labeled GROUP BY 1, 2"
)

MONTHLY_OUTCOME_TREND_SQL = (
    _UP_TO_LABELED
    + f"""
SELECT month, outcome, reviews, reviews / sum(reviews) OVER (PARTITION BY month) AS share FROM (
  SELECT date_trunc('month', review_date)::DATE AS month, {_OUTCOME} AS outcome, count(*) AS reviews
  FROM labeled GROUP BY 1, 2
)"""
)

PRODUCT_COMPLAINT_PROFILE_SQL = (
    _UP_TO_LABELED
    + """
SELECT product_id, count(*) AS reviews,
  count(*) FILTER (WHERE weak_label_status = 'LABELED') AS labeled,
  count(*) FILTER (WHERE weak_label_status = 'LABELED' AND weak_label <> 'NO_COMPLAINT') AS complaints,
  count(*) FILTER (WHERE weak_label_status = 'LABELED' AND weak_label <> 'NO_COMPLAINT') / count(*) AS complaint_share,
  count(*) FILTER (WHERE weak_label = 'FUNCTIONALITY') AS functionality,
  count(*) FILTER (WHERE weak_label = 'BUILD_QUALITY') AS build_quality,
  count(*) FILTER (WHERE weak_label = 'SHIPPING') AS shipping,
  count(*) FILTER (WHERE weak_label = 'FIT_COMPATIBILITY') AS fit_compatibility,
  count(*) FILTER (WHERE weak_label = 'USABILITY_SETUP') AS usability_setup,
  count(*) FILTER (WHERE weak_label_status = 'ABSTAIN') AS abstain,
  count(*) FILTER (WHERE weak_label_status = 'CONFLICT') AS conflict,
  avg(rating) AS mean_rating
FROM labeled GROUP BY product_id"""
)

MONTHLY_PRODUCT_VOLUME_SQL = (
    _with(_ELIGIBLE, _CANONICAL, _DEDUP, _CLEANED)
    + """
SELECT product_id, date_trunc('month', review_date)::DATE AS month, count(*) AS reviews, avg(rating) AS mean_rating,
  count(*) FILTER (WHERE verified_purchase) / nullif(count(verified_purchase), 0) AS verified_share
FROM cleaned GROUP BY 1, 2"""
)

DEDUP_SUMMARY_SQL = (
    _with(_ELIGIBLE, _CANONICAL)
    + """,
per_id AS (
  SELECT product_id, review_id, count(*) AS n, count(DISTINCT coalesce(CAST(helpful_votes AS VARCHAR), 'null')) AS vals
  FROM canonical GROUP BY 1, 2
)
SELECT product_id, CAST(sum(n) AS BIGINT) AS input_rows, count(*) AS distinct_reviews,
  count(*) FILTER (WHERE n > 1) AS repeated_ids, CAST(sum(n) - count(*) AS BIGINT) AS removed_rows,
  count(*) FILTER (WHERE vals > 1) AS vote_changes
FROM per_id GROUP BY product_id"""
)

CONFLICT_PAIRS_SQL = (
    _UP_TO_LABELED
    + """,
pairs AS (
  SELECT review_id, a.v AS label_a, b.v AS label_b
  FROM labeled, unnest(votes) AS a(v), unnest(votes) AS b(v)
  WHERE len(votes) >= 2 AND a.v < b.v
)
SELECT label_a, label_b, count(*) AS reviews FROM pairs GROUP BY 1, 2"""
)


def _phrase_rows() -> str:
    rows = []
    for rule in DEFAULT_RULES:
        gate = "NULL" if rule.min_rating is None else str(rule.min_rating)
        for p in rule.phrases:
            rows.append(f"('{rule.label}', '{p.replace(chr(39), chr(39) * 2)}', {gate})")
    return ", ".join(rows)


PHRASE_COVERAGE_SQL = (
    _UP_TO_LABELED
    + f""",
phrases(label, phrase, min_rating) AS (VALUES {_phrase_rows()})
SELECT p.label, p.phrase,
  count(l.review_id) AS matches,
  count(l.review_id) FILTER (WHERE l.weak_label_status = 'LABELED') AS labeled,
  count(l.review_id) FILTER (WHERE l.weak_label_status = 'CONFLICT') AS conflict
FROM phrases p LEFT JOIN labeled l
  ON contains(lower(replace(l.cleaned_review_text, 'İ', 'i' || chr(775))), p.phrase)
  AND (p.min_rating IS NULL OR coalesce(l.rating >= p.min_rating OR isnan(l.rating), false))
GROUP BY 1, 2"""
)

_HELD = "held AS (SELECT DISTINCT review_id FROM annotations WHERE review_id IS NOT NULL)"

TRAINING_ROWS_SQL = (
    _with(_ELIGIBLE, _CANONICAL, _DEDUP, _CLEANED, _HISTORY, _HELD)
    + ",\n"
    + _LABELED.replace("FROM cleaned)", "FROM history)")
    + """
SELECT review_id, product_id, review_title, review_text, rating, timestamp, helpful_votes, verified_purchase,
  cleaned_review_text, review_datetime, review_date, review_length_chars, review_word_count,
  product_prior_review_count, product_prior_average_rating, weak_label, weak_label_status
FROM labeled WHERE weak_label_status = 'LABELED' AND review_id NOT IN (SELECT review_id FROM held)"""
)

HELDOUT_IDS_SQL = (
    "SELECT review_id, count(*) AS sheet_rows FROM annotations WHERE review_id IS NOT NULL GROUP BY review_id"
)

HUMAN_LABEL_COUNTS_SQL = (
    "SELECT human_label, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM annotations GROUP BY 1"
)

_MERGED = """
merged AS (
  SELECT a.annotation_id, a.review_id, a.cleaned_review_text, a.rating, a.human_label, a.notes,
    l.weak_label, l.weak_label_status,
    coalesce(l.weak_label_status = 'LABELED' AND l.weak_label = a.human_label, false) AS correct
  FROM annotations a LEFT JOIN labeled l ON a.review_id = l.review_id
)"""

MERGED_ANNOTATIONS_SQL = _UP_TO_LABELED + "," + _MERGED + "\nSELECT * FROM merged"

WEAK_LABEL_AGREEMENT_SQL = (
    _UP_TO_LABELED
    + ","
    + _MERGED
    + """
SELECT count(*) AS total, count(*) FILTER (WHERE correct) AS correct,
  CAST(count(*) FILTER (WHERE correct) AS DOUBLE) / nullif(count(*), 0) AS share
FROM merged WHERE weak_label_status = 'LABELED'"""
)

WEAK_LABEL_PRECISION_SQL = (
    _UP_TO_LABELED
    + ","
    + _MERGED
    + """
SELECT weak_label, count(*) AS total, count(*) FILTER (WHERE correct) AS correct,
  CAST(count(*) FILTER (WHERE correct) AS DOUBLE) / count(*) AS share
FROM merged WHERE weak_label_status = 'LABELED' GROUP BY weak_label"""
)

UNRESOLVED_BREAKDOWN_SQL = (
    _UP_TO_LABELED
    + ","
    + _MERGED
    + """
SELECT weak_label_status, human_label, count(*) AS rows
FROM merged WHERE weak_label_status IN ('ABSTAIN', 'CONFLICT') GROUP BY 1, 2"""
)

ID_RECONCILIATION_SQL = (
    _UP_TO_LABELED
    + """,
a AS (SELECT DISTINCT review_id FROM annotations WHERE review_id IS NOT NULL),
b AS (SELECT DISTINCT review_id FROM labeled)
SELECT (SELECT count(*) FROM a) AS annotated_ids,
  (SELECT count(*) FROM a WHERE review_id NOT IN (SELECT review_id FROM b)) AS unknown_ids,
  (SELECT count(*) FROM b) AS labeled_ids,
  (SELECT count(*) FROM b WHERE review_id NOT IN (SELECT review_id FROM a)) AS not_annotated,
  (SELECT count(*) FROM a WHERE review_id IN (SELECT review_id FROM b)) AS matched"""
)

TRAINING_FUNNEL_SQL = (
    _UP_TO_LABELED
    + ","
    + _HELD
    + """
SELECT count(*) AS all_rows,
  count(*) FILTER (WHERE weak_label_status = 'LABELED') AS candidates,
  (SELECT count(*) FROM held) AS heldout_ids,
  count(*) FILTER (WHERE review_id IN (SELECT review_id FROM held)) AS heldout_labeled,
  count(*) FILTER (WHERE weak_label_status = 'LABELED' AND review_id IN (SELECT review_id FROM held)) AS removed,
  count(*) FILTER (WHERE weak_label_status = 'LABELED' AND review_id NOT IN (SELECT review_id FROM held)) AS final_rows
FROM labeled"""
)

_VALID_LABELS = "('NO_COMPLAINT', 'FUNCTIONALITY', 'BUILD_QUALITY', 'SHIPPING', 'FIT_COMPATIBILITY', 'USABILITY_SETUP', 'OTHER')"

ANNOTATION_CHECKS_SQL = f"""
WITH s AS (
  SELECT *, count(*) OVER (PARTITION BY annotation_id) AS ra, count(*) OVER (PARTITION BY review_id) AS rr
  FROM annotations
), c AS (
  SELECT CAST(CASE WHEN count(*) <> 500 THEN 1 ELSE 0 END AS BIGINT) AS row_count,
    count(*) FILTER (WHERE ra > 1) AS rep_a, count(*) FILTER (WHERE rr > 1) AS rep_r,
    count(*) FILTER (WHERE human_label IS NULL OR regexp_full_match(human_label, '\\s*')) AS blank,
    count(*) FILTER (WHERE NOT (human_label IS NULL OR regexp_full_match(human_label, '\\s*')) AND human_label NOT IN {_VALID_LABELS}) AS invalid
  FROM s
)
SELECT check_order, "check", violations, violations = 0 AS passed FROM (
  SELECT 1 AS check_order, 'missing_columns' AS "check", CAST(0 AS BIGINT) AS violations FROM c
  UNION ALL SELECT 2, 'row_count', row_count FROM c
  UNION ALL SELECT 3, 'repeated_annotation_id', rep_a FROM c
  UNION ALL SELECT 4, 'repeated_review_id', rep_r FROM c
  UNION ALL SELECT 5, 'blank_label', blank FROM c
  UNION ALL SELECT 6, 'invalid_label', invalid FROM c
) AS t(check_order, "check", violations)
"""

_LABEL_ORDER = "('NO_COMPLAINT', 0), ('FUNCTIONALITY', 1), ('BUILD_QUALITY', 2), ('SHIPPING', 3), ('FIT_COMPATIBILITY', 4), ('USABILITY_SETUP', 5)"

_PAIRS = """
pairs AS (
  SELECT human_label AS truth, CASE WHEN weak_label_status = 'LABELED' THEN weak_label ELSE 'NONE' END AS prediction
  FROM merged WHERE human_label IN ('NO_COMPLAINT', 'FUNCTIONALITY', 'BUILD_QUALITY', 'SHIPPING', 'FIT_COMPATIBILITY', 'USABILITY_SETUP')
)"""

WEAK_CONFUSION_SQL = (
    _UP_TO_LABELED
    + ","
    + _MERGED
    + ","
    + _PAIRS
    + f""",
grid(label, pos) AS (VALUES {_LABEL_ORDER})
SELECT t.label AS truth, p.label AS prediction, CAST(t.pos AS INTEGER) AS truth_order, CAST(p.pos AS INTEGER) AS prediction_order,
  (SELECT count(*) FROM pairs WHERE pairs.truth = t.label AND pairs.prediction = p.label) AS rows
FROM grid t CROSS JOIN grid p"""
)

WEAK_ACCURACY_MACRO_F1_SQL = (
    _UP_TO_LABELED
    + ","
    + _MERGED
    + ","
    + _PAIRS
    + f""",
grid(label, pos) AS (VALUES {_LABEL_ORDER}),
pc AS (
  SELECT g.label,
    (SELECT count(*) FROM pairs WHERE truth = g.label AND prediction = g.label) AS tp,
    (SELECT count(*) FROM pairs WHERE prediction = g.label) AS predicted,
    (SELECT count(*) FROM pairs WHERE truth = g.label) AS support
  FROM grid g
), f AS (
  SELECT label, coalesce(CAST(tp AS DOUBLE) / nullif(predicted, 0), 0) AS p, coalesce(CAST(tp AS DOUBLE) / nullif(support, 0), 0) AS r FROM pc
)
SELECT (SELECT count(*) FROM pairs) AS rows,
  coalesce((SELECT CAST(count(*) FILTER (WHERE truth = prediction) AS DOUBLE) / nullif(count(*), 0) FROM pairs), 0) AS accuracy,
  (SELECT sum(coalesce(2 * p * r / nullif(p + r, 0), 0)) / 6 FROM f) AS macro_f1"""
)

HOT_PRODUCTS_SQL = """
WITH per AS (SELECT parent_asin, count(*) AS rows FROM reviews GROUP BY parent_asin),
ranked AS (SELECT *, row_number() OVER (ORDER BY rows DESC, parent_asin ASC NULLS LAST) AS rank FROM per)
SELECT CAST(rank AS INTEGER) AS rank, parent_asin, rows, rows / (SELECT count(*) FROM reviews) AS share
FROM ranked WHERE rank <= 20"""

PHRASE_AGREEMENT_SQL = f"""
WITH phrases(label, phrase, min_rating) AS (VALUES {_phrase_rows()})
SELECT p.label, p.phrase,
  count(*) FILTER (WHERE a.hit) AS annotated,
  count(*) FILTER (WHERE a.hit AND a.human_label = p.label) AS confirmed,
  CAST(count(*) FILTER (WHERE a.hit AND a.human_label = p.label) AS DOUBLE)
    / nullif(count(*) FILTER (WHERE a.hit), 0) AS share
FROM phrases p LEFT JOIN LATERAL (
  SELECT annotation_id, review_id, human_label,
    coalesce(contains(lower(replace(cleaned_review_text, 'İ', 'i' || chr(775))), p.phrase)
      AND (p.min_rating IS NULL OR coalesce(rating >= p.min_rating OR isnan(rating), false)), false) AS hit
  FROM annotations
) a ON TRUE
GROUP BY 1, 2"""

HOT_PRODUCTS_MONTHLY_SQL = """
WITH per AS (
  SELECT date_trunc('month', make_timestamp(timestamp * 1000))::DATE AS month, parent_asin, count(*) AS rows
  FROM reviews GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY rows DESC, parent_asin ASC NULLS LAST) AS rank,
    sum(rows) OVER (PARTITION BY month) AS month_rows
  FROM per
)
SELECT month, CAST(rank AS INTEGER) AS rank, parent_asin, rows, rows / month_rows AS share
FROM ranked WHERE rank <= 5"""

PHRASE_DRIFT_SQL = (
    _UP_TO_LABELED
    + f""",
phrases(label, phrase, min_rating) AS (VALUES {_phrase_rows()}),
months AS (SELECT date_trunc('month', review_date)::DATE AS month, count(*) AS reviews FROM labeled GROUP BY 1)
SELECT m.month, p.label, p.phrase,
  (SELECT count(*) FROM labeled l
   WHERE date_trunc('month', l.review_date)::DATE IS NOT DISTINCT FROM m.month
     AND contains(lower(replace(l.cleaned_review_text, 'İ', 'i' || chr(775))), p.phrase)
     AND (p.min_rating IS NULL OR coalesce(l.rating >= p.min_rating OR isnan(l.rating), false))) AS matches,
  m.reviews,
  (SELECT count(*) FROM labeled l
   WHERE date_trunc('month', l.review_date)::DATE IS NOT DISTINCT FROM m.month
     AND contains(lower(replace(l.cleaned_review_text, 'İ', 'i' || chr(775))), p.phrase)
     AND (p.min_rating IS NULL OR coalesce(l.rating >= p.min_rating OR isnan(l.rating), false))) / m.reviews AS share
FROM months m CROSS JOIN phrases p"""
)

COMPLAINT_SURGES_SQL = (
    _UP_TO_LABELED
    + """,
dated AS (SELECT *, date_trunc('month', review_date)::DATE AS month FROM labeled WHERE review_date IS NOT NULL),
surges AS (
  SELECT product_id, weak_label, month, count(*) AS complaints FROM dated
  WHERE weak_label_status = 'LABELED' AND weak_label <> 'NO_COMPLAINT' GROUP BY ALL
),
counted AS (
  SELECT s.*,
    (SELECT count(*) FROM dated d WHERE d.product_id = s.product_id AND d.month = s.month) AS reviews,
    (SELECT coalesce(sum(e.complaints), 0)::BIGINT FROM surges e
     WHERE e.product_id = s.product_id AND e.weak_label = s.weak_label AND e.month < s.month) AS prior_complaints,
    (SELECT count(*) FROM dated d WHERE d.product_id = s.product_id AND d.month < s.month) AS prior_reviews
  FROM surges s
)
SELECT *, CASE WHEN prior_reviews > 0 THEN reviews * prior_complaints / prior_reviews END AS expected FROM counted"""
)

# Curly apostrophes count as straight ones after the change.
RULE_CHANGE_IMPACT_SQL = (
    _UP_TO_LABELED
    + ",\nreread AS (SELECT * REPLACE (replace(cleaned_review_text, '’', '''') AS cleaned_review_text) FROM cleaned),\n"
    + _LABELED.strip().replace("labeled AS", "relabeled AS", 1).replace("voted", "voted_again").replace("FROM cleaned", "FROM reread")
    + f""",
outcomes AS (
  SELECT a.review_id, a.outcome AS outcome_before, b.outcome AS outcome_after
  FROM (SELECT review_id, {_OUTCOME} AS outcome FROM labeled) a
  JOIN (SELECT review_id, {_OUTCOME} AS outcome FROM relabeled) b USING (review_id)
),
asked AS (
  SELECT outcome_before, outcome_after, count(*) AS annotated,
    count(*) FILTER (WHERE human_label = outcome_before) AS confirmed_before,
    count(*) FILTER (WHERE human_label = outcome_after) AS confirmed_after
  FROM outcomes JOIN annotations USING (review_id)
  WHERE human_label IN {_VALID_LABELS} AND human_label <> 'OTHER' GROUP BY 1, 2
)
SELECT outcome_before, outcome_after, reviews, coalesce(annotated, 0) AS annotated,
  coalesce(confirmed_before, 0) AS confirmed_before, coalesce(confirmed_after, 0) AS confirmed_after
FROM (SELECT outcome_before, outcome_after, count(*) AS reviews FROM outcomes GROUP BY 1, 2) LEFT JOIN asked USING (outcome_before, outcome_after)"""
)

COMPLAINT_PREVALENCE_SQL = (
    _UP_TO_LABELED
    + f""",
asked AS (
  SELECT review_id, min(human_label) AS human_label FROM annotations
  WHERE human_label IN {_VALID_LABELS} GROUP BY review_id HAVING count(DISTINCT human_label) = 1
),
known AS (SELECT {_OUTCOME} AS outcome, human_label FROM labeled LEFT JOIN asked USING (review_id)),
strata AS (SELECT outcome, count(*) AS size, count(human_label) AS n FROM known GROUP BY 1 HAVING n > 0),
labels AS (SELECT unnest({_VALID_LABELS.replace("(", "[").replace(")", "]")}) AS human_label),
parts AS (
  SELECT l.human_label, s.size, s.n, count(k.outcome) AS hits, hits / s.n AS p,
    CASE WHEN s.n = s.size THEN 0 WHEN s.n > 1 THEN s.size ** 2 * (1 - s.n / s.size) * p * (1 - p) / (s.n - 1) END AS variance
  FROM labels l CROSS JOIN strata s LEFT JOIN known k ON k.outcome = s.outcome AND k.human_label = l.human_label
  GROUP BY l.human_label, s.outcome, s.size, s.n
)
SELECT human_label, coalesce(sum(hits), 0)::BIGINT AS annotated_reviews, coalesce(sum(size * p), 0)::DOUBLE AS estimated_reviews,
  sum(size * p) / sum(size) AS estimated_share,
  CASE WHEN count(size) = count(variance) THEN sqrt(sum(variance)) END AS standard_error
FROM labels LEFT JOIN parts USING (human_label) GROUP BY human_label"""
)
