"""DuckDB reference SQL for the imputation queries."""

from reviewprep.queries.common_sql import (
    expand_template,
    coalesce_with_mode,
    scale_by_cap,
)
from reviewprep.schemas import FLAG_COLUMNS, KEY_COLUMNS, TEXT_COLUMNS

EMPTY_TO_NULL = f"""
SELECT split, * EXCLUDE (split, helpful, loaded_at)
    REPLACE ({expand_template("nullif($c, '') AS $c", ["product_id", *TEXT_COLUMNS, *FLAG_COLUMNS])})
FROM reviews
"""

DROP_MISSING_ROWS = """
SELECT split, review_id, price_paid, reviewer_score, device, member_since
FROM review_details
WHERE review_id IS NOT NULL AND NOT isnan(reviewer_score)
    AND device IS NOT NULL AND member_since IS NOT NULL
"""

IMPUTE_CONSTANT = """
SELECT split, _c0, coalesce(product_parent, 0) AS product_parent,
    coalesce(nullif(product_title, ''), 'no title') AS product_title,
    coalesce(nullif(review_headline, ''), 'no headline') AS review_headline,
    coalesce(review_body, '') AS review_body
FROM reviews
"""

_MODE_IMPUTED_COLUMNS = (*KEY_COLUMNS, *FLAG_COLUMNS, "product_parent", "review_date")

IMPUTE_MODE = f"SELECT split, _c0, {coalesce_with_mode('reviews', _MODE_IMPUTED_COLUMNS, 'split')} FROM reviews r"

IMPUTE_MEAN = f"""
WITH caps AS (
    SELECT split, quantile_cont(length(review_body), 0.95) AS cap FROM reviews GROUP BY split
), own AS (
    SELECT split, _c0, {scale_by_cap("length(review_body)", "cap")} AS ratio
    FROM reviews JOIN caps USING (split))
SELECT split, _c0, coalesce(ratio, avg(ratio) OVER (PARTITION BY split)) AS review_body_length,
    ratio IS NULL AS was_missing
FROM own
"""

_EXACT_NUMERIC_COLUMNS = ("star_rating", "photo_count", "view_count", "price_paid")
_FLOAT_COLUMNS = ("reading_seconds", "reviewer_score")
_CATEGORICAL_COLUMNS = ("device", "edited", "member_since", "checked_at")

IMPUTE_BY_TYPE = f"""
WITH details AS (
    SELECT * REPLACE ({expand_template("CASE WHEN NOT isnan($c) THEN $c::DOUBLE END AS $c", _FLOAT_COLUMNS)})
    FROM review_details)
SELECT review_id, split, {coalesce_with_mode("details", _EXACT_NUMERIC_COLUMNS, "split")},
    {expand_template("coalesce($c, avg($c) OVER (PARTITION BY split)) AS $c", _FLOAT_COLUMNS)},
    {coalesce_with_mode("details", _CATEGORICAL_COLUMNS, "split")}
FROM details r
"""
