"""DuckDB SQL for the final output tables of the streaming queries."""

from reviewprep.queries.common_sql import (
    cleaned,
    expand_template,
    mode_subquery,
    union_for_columns,
)
from reviewprep.queries.preparation_sql import PREPARE_WITH_TRAIN_STATISTICS
from reviewprep.schemas import RAW_COLUMNS, TEXT_COLUMNS

STREAM_MISSING_REPORT = union_for_columns(
    """SELECT split, loaded_at::DATE AS load_day, '$c' AS column_name, count(*) AS n_rows,
        count(*) - count($c) AS n_missing
    FROM reviews GROUP BY split, load_day""",
    RAW_COLUMNS,
)

STREAM_WEEKLY_USABLE = f"""
SELECT split, review_date - dayofweek(review_date)::INT AS week_start, count(*) AS n_reviews,
    count(*) FILTER (
        {cleaned("product_title")} <> '' AND {cleaned("review_body")} <> ''
        AND marketplace_id IN (SELECT id FROM marketplaces)
        AND product_category_id IN (SELECT id FROM categories)) AS n_usable,
    count(*) FILTER (loaded_at::DATE - review_date > 14) AS n_late
FROM reviews WHERE review_date IS NOT NULL GROUP BY split, week_start
"""

_MODE_COLUMNS = ("product_parent", "product_title", "product_category_id")

STREAM_PRODUCT_MODES = f"""
WITH products AS (
    SELECT * REPLACE (nullif(product_title, '') AS product_title)
    FROM reviews WHERE product_id <> '')
SELECT *, {expand_template(mode_subquery("products", "$c", "product_id") + " AS $c", _MODE_COLUMNS)}
FROM (SELECT product_id, count(*) AS n_reviews FROM products GROUP BY product_id) r
"""

_TIEBREAK_COLUMNS = (
    "review_body",
    "review_headline",
    "product_title",
    "product_id",
    "review_date",
)

STREAM_UPSERT_REVIEWS = f"""
WITH winners AS (
    SELECT * FROM reviews WHERE _c0 IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY split, _c0
        ORDER BY loaded_at DESC, {expand_template("$c DESC NULLS LAST", _TIEBREAK_COLUMNS)}) = 1)
SELECT split, _c0, product_id, {expand_template(cleaned("$c") + " AS $c", TEXT_COLUMNS)},
    review_date, loaded_at
FROM winners
"""

STREAM_PREPARE_REVIEWS = (
    f"SELECT * FROM ({PREPARE_WITH_TRAIN_STATISTICS}) WHERE split <> 'train'"
)
