"""Strict parsing and type inference for CSV fields.

Spark's casts are too lenient here: they trim whitespace and parse '2023-1' as a date. A field is
valid only if the entire string matches the format for its type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Required format for each SQL type.
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _DECIMAL_PATTERN,
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "boolean": r"(?i:true|false)",
}


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_as(text: Column, type_name: str) -> Column:
    """Parse ``text`` as the given SQL type, returning null if it is invalid."""
    value = text.try_cast(type_name)
    return (
        F.when(_matches_fully(text, _TYPE_PATTERNS[type_name]), value)
        if type_name in _TYPE_PATTERNS
        else value
    )


def whole_number(text: Column) -> Column:
    """Parse an integer in any decimal notation, such as '12.0' or '4.1e9', as a bigint."""
    number = F.when(
        _matches_fully(text, _DECIMAL_PATTERN), text.try_cast("decimal(38,18)")
    )
    return F.when(number % 1 == 0, number.try_cast("bigint"))


def narrowest_type(text: Column) -> Column:
    """Infer the first matching type of int, bigint, double, date and boolean, else 'string'."""
    as_long = parse_as(text, "bigint")
    # A range check is much cheaper than a failed cast to int, which throws an exception internally.
    int_type = F.when(as_long.between(-(2**31), 2**31 - 1), "int").when(
        as_long.isNotNull(), "bigint"
    )
    other_types = [
        F.when(parse_as(text, t).isNotNull(), t) for t in ("double", "date", "boolean")
    ]
    # Cheap prefilter to skip free text: numbers and dates sort before ':', and booleans are short.
    is_candidate = (text < ":") | (F.octet_length(text) <= len("false"))
    return F.coalesce(
        F.when(is_candidate, F.coalesce(int_type, *other_types)), F.lit("string")
    )


def widest_type(type_names: Column) -> Column:
    """Return the narrowest common supertype for an array of distinct type names."""

    def contains_only(*allowed_types: str) -> Column:
        return F.forall(type_names, lambda name: name.isin(*allowed_types))

    return (
        F.when(F.coalesce(F.array_size(type_names), F.lit(0)) == 0, "string")
        .when(F.array_size(type_names) == 1, type_names[0])
        .when(contains_only("int", "bigint"), "bigint")
        .when(contains_only("int", "bigint", "double"), "double")
        .otherwise("string")
    )
