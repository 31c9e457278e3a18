"""DuckDB reference implementations of the corpus queries expressible in SQL. Used only in tests."""

from string import ascii_lowercase, ascii_uppercase

URL_VERDICTS_SQL = f"""
WITH rules(domain, prefix, verdict) AS (VALUES
    ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            '{ascii_uppercase}', '{ascii_lowercase}') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path,
    arg_max(domain || prefix, length(domain || prefix)) AS rule,
    coalesce(arg_max(verdict, length(domain || prefix)), 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""

NEAREST_EMBEDDINGS_SQL = """
WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id,
        list_dot_product(asking.vector, other.vector)::BIGINT AS score
    FROM whole asking JOIN whole other ON asking.vec_id <> other.vec_id
    WHERE asking.vec_id % 50 = 0)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5
"""
