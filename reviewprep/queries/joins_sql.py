"""DuckDB reference SQL for the join queries."""

DIMENSION_LOOKUP = """
SELECT split, _c0, product_id, product_category_id, name AS product_category
FROM reviews JOIN categories ON id = product_category_id
"""

ENRICH_DIMENSIONS = """
SELECT split, _c0, product_id, product_category_id, c.name AS product_category,
    marketplace_id, coalesce(nullif(m.name, ''), 'UNDEFINED') AS marketplace
FROM reviews JOIN categories c ON c.id = product_category_id
JOIN marketplaces m ON m.id = marketplace_id
"""

REFERENTIAL_FILTER = """
SELECT split, _c0, product_id, marketplace_id, product_category_id
FROM reviews
WHERE product_category_id IN (SELECT id FROM categories)
    AND marketplace_id IN (SELECT id FROM marketplaces)
"""

ORPHAN_KEYS = """
WITH orphans AS (
    SELECT *, 'marketplace_id' AS column_name, marketplace_id AS unknown_id
    FROM reviews ANTI JOIN marketplaces ON id = marketplace_id
    UNION ALL
    SELECT *, 'product_category_id', product_category_id
    FROM reviews ANTI JOIN categories ON id = product_category_id)
SELECT split, column_name, unknown_id, count(*) AS n_rows,
    count(DISTINCT nullif(product_id, '')) AS n_products,
    min(review_date) AS first_date, max(review_date) AS last_date
FROM orphans WHERE unknown_id IS NOT NULL GROUP BY split, column_name, unknown_id
"""

JOIN_REVIEW_DETAILS = """
SELECT reviews.split, _c0, product_id, review_date, star_rating, view_count, price_paid
FROM reviews JOIN review_details ON review_id = _c0
"""
