"""DuckDB SQL for the text cleaning queries."""

from reviewprep.queries.common_sql import (
    EMOJI_PATTERN,
    SYMBOLS_PATTERN,
    TAG_PATTERN,
    cleaned,
    expand_template,
    union_for_columns,
    strip_pattern,
)
from reviewprep.schemas import TEXT_COLUMNS


def _strip_symbols_capped(text_expr: str) -> str:
    return f"""list_reduce(
        list_resize([{text_expr}], 33, ''), lambda rest, step: regexp_replace(rest, {SYMBOLS_PATTERN}, ''))"""


CLEAN_TEXT_COLUMNS = f"""
SELECT split, _c0, {expand_template(cleaned("$c") + " AS $c", TEXT_COLUMNS)} FROM reviews
"""

CLEAN_TEXT_CAPPED = f"""
WITH plain AS (
    SELECT split, _c0, {expand_template(strip_pattern(strip_pattern("$c", TAG_PATTERN), EMOJI_PATTERN) + " AS $c", TEXT_COLUMNS)}
    FROM reviews)
SELECT split, _c0, {expand_template(_strip_symbols_capped("p.$c") + " AS $c", TEXT_COLUMNS)},
    greatest(0, {expand_template(f"len(regexp_extract_all(p.$c, {SYMBOLS_PATTERN}))", TEXT_COLUMNS)}) > 32
        AS differs
FROM plain p
"""

CLEAN_TEXT_STEPS = f"""
SELECT split, _c0,
    {strip_pattern("review_body", TAG_PATTERN)} AS without_markup,
    {strip_pattern("review_body", EMOJI_PATTERN)} AS without_emoji,
    {strip_pattern("review_body", SYMBOLS_PATTERN)} AS without_symbols
FROM reviews
"""

STRIP_MARKUP = f"SELECT split, _c0, {strip_pattern('review_body', TAG_PATTERN)} AS review_body FROM reviews"

STRIP_EMOJI = f"SELECT split, _c0, {strip_pattern('review_body', EMOJI_PATTERN)} AS review_body FROM reviews"

STRIP_SYMBOLS = f"SELECT split, _c0, {strip_pattern('review_body', SYMBOLS_PATTERN)} AS review_body FROM reviews"

STRIP_SYMBOLS_CAPPED = f"""
SELECT split, _c0, {_strip_symbols_capped("r.review_body")} AS review_body FROM reviews r
"""

_RAW_TEXTS = "SELECT split, '$c' AS column_name, nullif($c, '') AS raw FROM reviews"

CLEANING_IMPACT = f"""
WITH texts AS (
    {union_for_columns(_RAW_TEXTS, TEXT_COLUMNS)}
), steps AS (
    SELECT *, {strip_pattern("raw", TAG_PATTERN)} AS untagged, {strip_pattern("untagged", EMOJI_PATTERN)} AS plain,
        {strip_pattern("plain", SYMBOLS_PATTERN)} AS kept
    FROM texts)
SELECT split, column_name, count(raw) AS n_texts,
    count(*) FILTER (kept <> raw) AS n_changed,
    count(*) FILTER (kept = '') AS n_emptied,
    coalesce(sum(length(raw)), 0)::BIGINT AS chars_raw,
    coalesce(sum(length(raw) - length(untagged)), 0)::BIGINT AS chars_markup,
    coalesce(sum(length(untagged) - length(plain)), 0)::BIGINT AS chars_emoji,
    coalesce(sum(length(plain) - length(kept)), 0)::BIGINT AS chars_symbols,
    coalesce(sum(length(kept)), 0)::BIGINT AS chars_kept
FROM steps GROUP BY split, column_name
"""

REMOVED_CHARACTERS = f"""
WITH numbered AS (
    SELECT row_number() OVER () AS review, {strip_pattern("review_body", TAG_PATTERN)} AS body FROM reviews
), characters AS (
    SELECT review, unnest(regexp_extract_all(body, '[^a-zA-Z ]')) AS symbol FROM numbered)
SELECT unicode(symbol)::INTEGER AS code_point,
    CASE WHEN regexp_matches(symbol, {EMOJI_PATTERN}) THEN 'emoji' ELSE 'symbols' END AS step,
    count(*) AS n_occurrences, count(DISTINCT review) AS n_reviews
FROM characters
WHERE regexp_matches(symbol, {EMOJI_PATTERN}) OR regexp_matches(symbol, {SYMBOLS_PATTERN})
GROUP BY symbol
"""
