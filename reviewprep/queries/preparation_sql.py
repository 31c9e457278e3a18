"""DuckDB SQL for the preparation pipeline and its reports."""

from reviewprep.queries.common_sql import (
    cleaned,
    expand_template,
    coalesce_with_mode,
    mode_subquery,
    scale_by_cap,
    union_for_columns,
)
from reviewprep.schemas import (
    FEATURE_COLUMNS,
    FLAG_COLUMNS,
    KEY_COLUMNS,
    RAW_COLUMNS,
    TEXT_COLUMNS,
)

_IMPUTED_COLUMNS = (*KEY_COLUMNS, *FLAG_COLUMNS)
_ENCODED_COLUMNS = (*_IMPUTED_COLUMNS, "review_date_day_of_week")
_FEATURES = expand_template("$c", ["split", *FEATURE_COLUMNS])

_CLEANED = f"""
SELECT * REPLACE (
    {expand_template(f"nullif({cleaned('$c')}, '') AS $c", TEXT_COLUMNS)},
    {expand_template("nullif($c, '') AS $c", ["product_id", *FLAG_COLUMNS])}),
    reviews.product_id AS raw_product_id
FROM reviews"""

_IS_COMPLETE = (
    "product_title IS NOT NULL AND review_body IS NOT NULL AND review_date IS NOT NULL"
)
_HAS_KNOWN_KEYS = """marketplace_id IN (SELECT id FROM marketplaces)
    AND product_category_id IN (SELECT id FROM categories)"""


def _build_stage_ctes(
    source_sql: str = _CLEANED, by: tuple[str, ...] = ("split",)
) -> str:
    """Build the WITH clause for the preparation stages. Use train statistics if ``by`` is empty."""
    mode_filter = (
        "true" if by else f"split = 'train' AND {_IS_COMPLETE} AND {_HAS_KNOWN_KEYS}"
    )
    statistics_filter = "true" if by else "split = 'train'"
    group_filter = expand_template(" AND o.$c = r.$c", by, "")
    return f"""
WITH cleaned AS MATERIALIZED ({source_sql}
), voters AS (
    SELECT * FROM cleaned WHERE {mode_filter}
), imputed AS MATERIALIZED (
    SELECT * REPLACE ({expand_template("coalesce($c, '') AS $c", TEXT_COLUMNS)}) FROM (
        SELECT * FROM cleaned WHERE split = 'train' AND {_IS_COMPLETE}
        UNION ALL
        SELECT * REPLACE ({coalesce_with_mode("voters", _IMPUTED_COLUMNS, *by)})
        FROM cleaned r WHERE split <> 'train')
), kept AS MATERIALIZED (
    SELECT *, dayofweek(review_date)::INT AS weekday,
        length(review_headline) AS headline_chars, length(review_body) AS body_chars
    FROM imputed WHERE {_HAS_KNOWN_KEYS}
), measured AS (
    SELECT * FROM kept WHERE {statistics_filter}
), fitted AS (
    SELECT *, {mode_subquery("measured", "weekday", *by)} AS weekday_fill,
        (SELECT quantile_cont(o.headline_chars, 0.95) FROM measured o WHERE true{group_filter})
            AS headline_cap,
        (SELECT quantile_cont(o.body_chars, 0.95) FROM measured o WHERE true{group_filter})
            AS body_cap
    FROM kept r
), prepared AS MATERIALIZED (
    SELECT * REPLACE ({expand_template("CASE WHEN $c = 'Y' THEN 1 ELSE 0 END AS $c", FLAG_COLUMNS)}),
        coalesce(weekday, weekday_fill) AS review_date_day_of_week,
        {scale_by_cap("headline_chars", "headline_cap")} AS review_headline_length,
        {scale_by_cap("body_chars", "body_cap")} AS review_body_length
    FROM fitted)"""


PREPARE_REVIEWS = f"{_build_stage_ctes()} SELECT {_FEATURES} FROM prepared"

FEATURE_PROJECTION = (
    f"SELECT * EXCLUDE ({expand_template('$c', TEXT_COLUMNS)}) FROM ({PREPARE_REVIEWS})"
)

SPLIT_MISSING_POLICY = f"{_build_stage_ctes()} SELECT split, {expand_template('$c', RAW_COLUMNS)} FROM imputed"

PREPARE_WITH_TRAIN_STATISTICS = (
    f"{_build_stage_ctes(by=())} SELECT {_FEATURES} FROM prepared"
)

_REPAIRED = f"""
WITH unrepaired AS MATERIALIZED ({_CLEANED})
SELECT * REPLACE (
    {coalesce_with_mode("unrepaired", ["product_title", "review_date", *_IMPUTED_COLUMNS], "split", "product_id")})
FROM unrepaired r"""

PREPARE_WITH_PRODUCT_FILLS = (
    f"{_build_stage_ctes(_REPAIRED)} SELECT {_FEATURES} FROM prepared"
)

PREPARE_LABELLED_TABLE = f"""{_build_stage_ctes()}
SELECT {_FEATURES}, helpful, c.name AS product_category,
    coalesce(nullif(m.name, ''), 'UNDEFINED') AS marketplace
FROM prepared JOIN categories c ON c.id = product_category_id
JOIN marketplaces m ON m.id = marketplace_id
"""

_ENCODING_STATISTICS = "count(*) AS n_kept, weekday_fill, headline_cap, body_cap FROM prepared GROUP BY ALL"

FITTED_SPLIT_STATISTICS = f"""{_build_stage_ctes()}, filled AS (SELECT * FROM cleaned WHERE split <> 'train')
SELECT split,
    {mode_subquery("filled", "marketplace_id", "split")} AS marketplace_fill,
    {mode_subquery("filled", "product_category_id", "split")} AS category_fill,
    {mode_subquery("filled", "verified_purchase", "split")} AS verified_fill,
    {mode_subquery("filled", "vine", "split")} AS vine_fill,
    coalesce(n_kept, 0) AS n_kept, weekday_fill, headline_cap, body_cap
FROM (SELECT DISTINCT split FROM reviews) r LEFT JOIN (SELECT split, {_ENCODING_STATISTICS}) USING (split)
"""

_CUMULATIVE_BY_QUARTER = f"""
SELECT * FROM ({_CLEANED})
JOIN (SELECT DISTINCT split, date_trunc('quarter', loaded_at)::DATE AS quarter_start FROM reviews)
    USING (split)
WHERE loaded_at < quarter_start + INTERVAL 3 MONTH"""

REFRESH_SPLIT_STATISTICS = f"""{_build_stage_ctes(_CUMULATIVE_BY_QUARTER, ("split", "quarter_start"))}
SELECT split, quarter_start, n_loaded, coalesce(n_kept, 0) AS n_kept,
    weekday_fill, headline_cap, body_cap
FROM (SELECT split, quarter_start, count(*) AS n_loaded FROM cleaned GROUP BY ALL)
LEFT JOIN (SELECT split, quarter_start, {_ENCODING_STATISTICS}) USING (split, quarter_start)
"""

DROPPED_REVIEWS = f"""
WITH cleaned AS MATERIALIZED ({_CLEANED}
), voters AS (
    SELECT * FROM cleaned WHERE split <> 'train'
), filled AS (
    SELECT *, {expand_template(f"coalesce($c, {mode_subquery('voters', '$c', 'split')}) AS new_$c", KEY_COLUMNS)}
    FROM cleaned r)
SELECT split, _c0, raw_product_id AS product_id, marketplace_id, product_category_id,
    CASE WHEN split = 'train' AND product_title IS NULL THEN 'no_title'
        WHEN split = 'train' AND review_body IS NULL THEN 'no_body'
        WHEN split = 'train' AND review_date IS NULL THEN 'no_date'
        WHEN new_product_category_id IS NULL THEN 'no_category'
        WHEN new_product_category_id NOT IN (SELECT id FROM categories) THEN 'unknown_category'
        WHEN new_marketplace_id IS NULL THEN 'no_marketplace'
        WHEN new_marketplace_id NOT IN (SELECT id FROM marketplaces) THEN 'unknown_marketplace'
    END AS reason
FROM filled WHERE reason IS NOT NULL
"""


def _build_stage_report(stage: str, table: str, columns: tuple[str, ...]) -> str:
    return union_for_columns(
        f"""SELECT split, '{stage}' AS stage, '$c' AS column_name, count(t.split) AS n_rows,
            count(t.split) - count(t.$c) AS n_missing
        FROM splits LEFT JOIN {table} t USING (split) GROUP BY split""",
        columns,
    )


_ENRICHED_COLUMNS = (*RAW_COLUMNS, "product_category", "marketplace")

MISSING_REPORT_BY_STAGE = f"""{_build_stage_ctes()}, splits AS (
    SELECT DISTINCT split FROM reviews
), joined AS (
    SELECT imputed.*, c.name AS product_category, m.name AS marketplace
    FROM imputed JOIN categories c ON c.id = product_category_id
    JOIN marketplaces m ON m.id = marketplace_id
), named AS (
    SELECT * REPLACE (coalesce(nullif(marketplace, ''), 'UNDEFINED') AS marketplace) FROM joined)
{_build_stage_report("raw", "reviews", RAW_COLUMNS)}
UNION ALL {_build_stage_report("cleaned", "cleaned", RAW_COLUMNS)}
UNION ALL {_build_stage_report("imputed", "imputed", RAW_COLUMNS)}
UNION ALL {_build_stage_report("joined", "joined", _ENRICHED_COLUMNS)}
UNION ALL {_build_stage_report("named", "named", _ENRICHED_COLUMNS)}
"""

USABLE_REVIEWS_BY_MARKETPLACE = f"""{_build_stage_ctes()}
SELECT split, marketplace_id, coalesce(nullif(name, ''), 'UNDEFINED') AS marketplace,
    count(*) AS n_reviews, avg(review_body_length) AS mean_body_length
FROM prepared JOIN marketplaces ON id = marketplace_id GROUP BY ALL
"""

COMPARE_SPLIT_FEATURES = f"""{_build_stage_ctes()}, cells AS (
    {union_for_columns("SELECT split, '$c' AS feature, $c::BIGINT AS value FROM prepared", _ENCODED_COLUMNS)}
    UNION ALL SELECT split, 'review_headline', headline_chars FROM prepared
    UNION ALL SELECT split, 'review_body', body_chars FROM prepared
), shares AS (
    SELECT split, feature, value, count(*) / sum(count(*)) OVER (PARTITION BY split, feature) AS p
    FROM cells GROUP BY split, feature, value
), signed AS (
    SELECT * FROM shares WHERE split <> 'train' AND 'train' IN (SELECT split FROM shares)
    UNION ALL
    SELECT other.split, feature, value, -p
    FROM shares JOIN (SELECT DISTINCT split, feature FROM shares) other USING (feature)
    WHERE shares.split = 'train' AND other.split <> 'train'
), gaps AS (
    SELECT split, feature, sum(p) AS gap,
        sum(sum(p)) OVER (PARTITION BY split, feature ORDER BY value) AS running_gap
    FROM signed GROUP BY split, feature, value)
SELECT split, feature,
    CASE WHEN feature IN ('review_headline', 'review_body') THEN max(abs(running_gap))
        ELSE sum(abs(gap)) / 2 END AS distance
FROM gaps GROUP BY split, feature
"""

HELPFUL_RATE_BY_FEATURE = f"""{_build_stage_ctes()}, labelled AS (
    SELECT *, body_chars // 100 AS body_hundreds
    FROM prepared WHERE split = 'train' AND helpful IS NOT NULL)
""" + union_for_columns(
    """SELECT '$c' AS feature, $c::BIGINT AS value, count(*) AS n_reviews,
        count(*) FILTER (helpful) AS n_helpful, avg(helpful::INT) AS helpful_rate
    FROM labelled GROUP BY $c""",
    [*_ENCODED_COLUMNS, "body_hundreds"],
)
