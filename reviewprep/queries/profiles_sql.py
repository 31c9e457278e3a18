"""DuckDB SQL for the exact profiling queries."""

from reviewprep.queries.common_sql import expand_template, union_for_columns
from reviewprep.schemas import FLAG_COLUMNS, KEY_COLUMNS, RAW_COLUMNS, TEXT_COLUMNS

_NUMERIC_REVIEW = ("_c0", "product_parent", *KEY_COLUMNS)
_CATEGORICAL_REVIEW = ("product_id", "review_date", *TEXT_COLUMNS, *FLAG_COLUMNS)
_NUMERIC_DETAILS = (
    "review_id",
    "star_rating",
    "photo_count",
    "view_count",
    "price_paid",
    "reading_seconds",
    "reviewer_score",
)
_CATEGORICAL_DETAILS = ("device", "edited", "member_since", "checked_at")

_MISSING_COUNT_TEMPLATES = {
    "numeric": "count(*) FILTER ($c IS NULL OR isnan($c::DOUBLE))",
    "categorical": "count(*) FILTER ($c IS NULL)",
}


def _build_missing_report(table: str, **columns_by_kind: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        union_for_columns(
            f"""SELECT split, '$c' AS column_name, '{kind}' AS kind, {_MISSING_COUNT_TEMPLATES[kind]} AS n_missing,
                count(*) AS n_rows FROM {table} GROUP BY split""",
            columns,
        )
        for kind, columns in columns_by_kind.items()
    )


MISSING_REPORT = _build_missing_report(
    "reviews", numeric=_NUMERIC_REVIEW, categorical=_CATEGORICAL_REVIEW
)

MISSING_REPORT_ALL_TYPES = _build_missing_report(
    "review_details", numeric=_NUMERIC_DETAILS, categorical=_CATEGORICAL_DETAILS
)

MISSING_NUMERIC = f"""
SELECT split, {expand_template(_MISSING_COUNT_TEMPLATES["numeric"] + " AS $c", _NUMERIC_DETAILS)}
FROM review_details GROUP BY split
"""

MISSING_CATEGORICAL = f"""
SELECT split, {expand_template(_MISSING_COUNT_TEMPLATES["categorical"] + " AS $c", _CATEGORICAL_DETAILS)}
FROM review_details GROUP BY split
"""

_NAME_IF_MISSING = "CASE WHEN coalesce($c::VARCHAR, '') = '' THEN '$c' END"

MISSING_PATTERNS = f"""
SELECT split, concat_ws(',', {expand_template(_NAME_IF_MISSING, RAW_COLUMNS)}) AS missing_columns,
    count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM reviews GROUP BY split, missing_columns
"""

_VALUE_COUNTS_TEMPLATE = """
SELECT split, '$c' AS column_name, $c::VARCHAR AS value, count(*) AS n_rows
FROM reviews GROUP BY split, $c"""

VALUE_COUNTS = union_for_columns(_VALUE_COUNTS_TEMPLATE, [*FLAG_COLUMNS, *KEY_COLUMNS])

TOP_VALUES = f"""
SELECT split, column_name,
    row_number() OVER (PARTITION BY split, column_name ORDER BY n_rows DESC, value)::INT AS place,
    value, n_rows
FROM ({union_for_columns(_VALUE_COUNTS_TEMPLATE, ["product_id", "product_title", "review_headline"])})
WHERE value IS NOT NULL QUALIFY place <= 10
"""
