"""Helpers for quoting column names and avoiding name collisions."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Return the top-level column ``name``, quoted so that dots are not parsed as field access."""
    return F.expr("`" + name.replace("`", "``") + "`")


def quoted_columns(names: Iterable[str]) -> list[Column]:
    return [named(name) for name in names]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
