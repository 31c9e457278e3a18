"""DuckDB SQL for the product queries."""

from reviewprep.queries.common_sql import (
    cleaned,
    expand_template,
    coalesce_with_mode,
    mode_subquery,
    union_for_columns,
)
from reviewprep.schemas import FLAG_COLUMNS, KEY_COLUMNS, TEXT_COLUMNS

GROUP_MODE = f"""
SELECT product_id, {mode_subquery("reviews", "product_parent", "product_id")} AS product_parent
FROM (SELECT DISTINCT product_id FROM reviews WHERE product_id IS NOT NULL) r
"""

TOP_VALUE_PER_GROUP = """
SELECT product_id, product_title, count(*) AS n_rows,
    lead(count(*), 1, 0) OVER titles AS n_runner_up
FROM reviews
WHERE product_id IS NOT NULL AND product_title IS NOT NULL
GROUP BY product_id, product_title
WINDOW titles AS (PARTITION BY product_id ORDER BY count(*) DESC, product_title)
QUALIFY row_number() OVER titles = 1
"""

IMPUTE_GROUP_MODE = f"""
SELECT r.split, r._c0, r.product_id, coalesce(r.product_parent, m.product_parent) AS product_parent,
    r.product_parent IS NULL AND m.product_parent IS NOT NULL AS was_filled
FROM reviews r LEFT JOIN ({GROUP_MODE}) m USING (product_id)
"""

_PRODUCT_IMPUTED_COLUMNS = (
    "product_parent",
    "product_title",
    "review_date",
    *FLAG_COLUMNS,
    *KEY_COLUMNS,
)

PRODUCT_FILL_RULES = f"""
WITH blanked AS (
    SELECT * REPLACE (
        {expand_template("nullif($c, '') AS $c", ["product_id", *TEXT_COLUMNS, *FLAG_COLUMNS])})
    FROM reviews
), filled AS (
    SELECT * REPLACE ({coalesce_with_mode("blanked", _PRODUCT_IMPUTED_COLUMNS, "split", "product_id")}) FROM blanked r)
SELECT split, _c0, product_id, product_parent, coalesce(product_title, 'no title') AS product_title,
    vine, verified_purchase, coalesce(review_headline, 'no headline') AS review_headline,
    review_date, marketplace_id, product_category_id
FROM filled WHERE review_date IS NOT NULL
"""

_RANKED_VALUES = """
SELECT split, '$c' AS column_name, nullif(product_id, '') AS product_id,
    CASE WHEN $c::VARCHAR <> '' THEN dense_rank() OVER (ORDER BY $c) END AS value
FROM reviews"""

IMPUTATION_BACKTEST = f"""
WITH cells AS ({union_for_columns(_RANKED_VALUES, [*KEY_COLUMNS, *FLAG_COLUMNS])}
), counts AS (
    SELECT split, column_name, '' AS product_id, value, count(*) AS n
    FROM cells WHERE value IS NOT NULL GROUP BY split, column_name, value
    UNION ALL
    SELECT split, column_name, product_id, value, count(*)
    FROM cells WHERE value IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
), guesses AS (
    SELECT split, column_name, product_id, hidden.value, hidden.n,
        first(other.value ORDER BY other.n - (other.value = hidden.value)::INT DESC, other.value)
            AS guess
    FROM counts hidden JOIN counts other USING (split, column_name, product_id)
    WHERE other.n > (other.value = hidden.value)::INT
    GROUP BY split, column_name, product_id, hidden.value, hidden.n
), known AS (
    SELECT split, column_name, count(value) AS n_known FROM cells GROUP BY ALL)
SELECT split, column_name, n_known,
    coalesce(sum(n) FILTER (product_id = '' AND guess = value), 0)::BIGINT AS n_split_hits,
    coalesce(sum(n) FILTER (product_id <> ''), 0)::BIGINT AS n_product_guesses,
    coalesce(sum(n) FILTER (product_id <> '' AND guess = value), 0)::BIGINT AS n_product_hits
FROM known LEFT JOIN guesses USING (split, column_name)
GROUP BY split, column_name, n_known
"""

PRODUCT_CONFLICTS = f"""
WITH products AS (
    SELECT product_id, product_parent::VARCHAR AS product_parent,
        product_category_id::VARCHAR AS product_category_id,
        nullif({cleaned("product_title")}, '') AS product_title
    FROM reviews WHERE product_id <> ''
), counts AS (
    SELECT product_id, column_name, value, count(*) AS n
    FROM products
    UNPIVOT (value FOR column_name IN (product_parent, product_category_id, product_title))
    GROUP BY ALL)
SELECT product_id, column_name, count(*) AS n_values, sum(n)::BIGINT AS n_rows, max(n) AS n_top
FROM counts GROUP BY product_id, column_name HAVING count(*) > 1
"""

PRODUCT_FAMILIES = f"""
WITH RECURSIVE products AS (
    SELECT * FROM reviews WHERE product_id <> ''
), parents AS (
    SELECT DISTINCT product_id, product_parent FROM products
), reach(product_id, relative_id) AS (
    SELECT DISTINCT product_id, product_id FROM products
    UNION
    SELECT reach.product_id, b.product_id
    FROM reach JOIN parents a ON a.product_id = reach.relative_id
    JOIN parents b ON b.product_parent = a.product_parent
), membership AS (
    SELECT product_id, min(relative_id) AS family_id FROM reach GROUP BY product_id
), family_rows AS (
    SELECT * FROM products JOIN membership USING (product_id)
), families AS (
    SELECT family_id, count(DISTINCT product_id) AS n_products,
        count(DISTINCT product_parent) AS n_parents
    FROM family_rows GROUP BY family_id)
SELECT product_id, family_id, n_products, n_parents,
    {mode_subquery("family_rows", "product_category_id", "family_id")} AS family_category_id
FROM families r JOIN membership USING (family_id)
"""
