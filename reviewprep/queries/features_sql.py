"""DuckDB reference SQL for the exact single-feature queries."""

from reviewprep.queries.common_sql import (
    expand_template,
    scale_by_cap,
    union_for_columns,
)
from reviewprep.schemas import FLAG_COLUMNS

ENCODE_FLAGS = f"""
SELECT split, _c0, {expand_template("CASE WHEN $c = 'Y' THEN 1 ELSE 0 END AS $c", FLAG_COLUMNS)}
FROM reviews
"""

DAY_OF_WEEK = """
SELECT split, _c0, review_date, dayofweek(review_date)::INT AS review_date_day_of_week FROM reviews
"""

LENGTH_PERCENTILE = union_for_columns(
    """
    SELECT split, '$c' AS column_name, count($c) AS n_texts,
        quantile_cont(length($c), 0.5) AS p50, quantile_cont(length($c), 0.9) AS p90,
        quantile_cont(length($c), 0.95) AS p95, quantile_cont(length($c), 0.99) AS p99
    FROM reviews GROUP BY split""",
    ["review_headline", "review_body"],
)

SCALED_TEXT_LENGTH = f"""
WITH caps AS (
    SELECT split, quantile_cont(length(review_headline), 0.95) AS headline_cap,
        quantile_cont(length(review_body), 0.95) AS body_cap
    FROM reviews GROUP BY split)
SELECT split, _c0,
    {scale_by_cap("length(review_headline)", "headline_cap")} AS review_headline_length,
    {scale_by_cap("length(review_body)", "body_cap")} AS review_body_length
FROM reviews JOIN caps USING (split)
"""
