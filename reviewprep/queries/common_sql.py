"""DuckDB SQL fragments shared by the reference queries."""

from collections.abc import Iterable

# Text cleaning patterns, as SQL string literals in RE2 syntax.
TAG_PATTERN = r"'<[^>\n]*>'"
EMOJI_PATTERN = r"'[\x{24C2}-\x{1F251}\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}]'"
SYMBOLS_PATTERN = r"'[^\p{L}\p{N}\p{Z}\x08-\x0D\x1C-\x1F\x85_''.,;()]+'"


def strip_pattern(text: str, pattern: str) -> str:
    return f"regexp_replace({text}, {pattern}, '', 'g')"


def cleaned(text: str) -> str:
    return strip_pattern(
        strip_pattern(strip_pattern(text, TAG_PATTERN), EMOJI_PATTERN), SYMBOLS_PATTERN
    )


def expand_template(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render ``template`` once per column, replacing ``$c`` with its name, and join the results."""
    return separator.join(template.replace("$c", column) for column in columns)


def union_for_columns(template: str, columns: Iterable[str]) -> str:
    """Build a UNION ALL of the query ``template`` rendered for each column."""
    return expand_template(f"({template})", columns, "\nUNION ALL\n")


def mode_subquery(table: str, column: str, *group_columns: str) -> str:
    """Build a subquery for the mode of ``column`` over rows matching ``r`` on ``group_columns``."""
    group_filter = expand_template(" AND o.$c = r.$c", group_columns, "")
    return f"""(
        SELECT o.{column} FROM {table} o WHERE o.{column} IS NOT NULL{group_filter}
        GROUP BY o.{column} ORDER BY count(*) DESC, o.{column} LIMIT 1)"""


def coalesce_with_mode(table: str, columns: Iterable[str], *group_columns: str) -> str:
    """Build SELECT expressions that fill nulls in each column of ``r`` using ``mode_subquery``."""
    return expand_template(
        f"coalesce(r.$c, {mode_subquery(table, '$c', *group_columns)}) AS $c", columns
    )


def scale_by_cap(length: str, cap: str) -> str:
    """Build an expression for ``length / cap`` that is clipped to 1 and null for 0 / 0."""
    return f"CASE WHEN {length} > {cap} THEN 1.0 ELSE {length} / nullif({cap}, 0) END::DOUBLE"
