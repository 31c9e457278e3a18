"""Helpers for normalizing missing values to null, by column type."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType


def is_floating(data_type: DataType) -> bool:
    return isinstance(data_type, (FloatType, DoubleType))


def is_string_type(data_type: DataType) -> bool:
    return isinstance(data_type, StringType)


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return F.nullif(text, F.lit(""))


def nan_as_null(value: Column, data_type: DataType) -> Column:
    """Replace NaN with null. Non-floating-point columns are returned unchanged."""
    return F.when(~F.isnan(value), value) if is_floating(data_type) else value
