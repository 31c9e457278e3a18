"""Missing-value reports. Each takes one pass over the table and shuffles only counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StructField

from reviewprep.functions.gaps import nan_as_null
from reviewprep.functions.names import quoted_columns, named
from reviewprep.operators.imputation import empty_to_null

NUMERIC = "numeric"
CATEGORICAL = "categorical"


def classify_data_type(data_type: DataType) -> str:
    """Return 'numeric' for numeric types and 'categorical' for all others."""
    return NUMERIC if isinstance(data_type, NumericType) else CATEGORICAL


def missing_report(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``kind``, ``n_missing`` and ``n_rows`` per group and ``column_name``.

    Covers every column not in ``by``. Null and NaN count as missing; zero, false and '' do not.
    Supports streaming DataFrames.
    """
    column_stats = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(classify_data_type(field.dataType)).alias("kind"),
            F.count_if(_is_missing(field)).alias("n_missing"),
        )
        for field in df.schema
        if field.name not in by
    ]
    group_cols = quoted_columns(by)
    return (
        df.groupBy(group_cols)
        .agg(F.array(*column_stats).alias("_entries"), F.count("*").alias("n_rows"))
        .select(*group_cols, F.inline("_entries"), "n_rows")
    )


def missing_counts(df: DataFrame, kind: str, by: Sequence[str] = ()) -> DataFrame:
    """Count missing values for each column of the given kind, in wide format (one row per group)."""
    counts = [
        F.count_if(_is_missing(field)).alias(field.name)
        for field in df.schema
        if field.name not in by and classify_data_type(field.dataType) == kind
    ]
    if not counts:
        raise ValueError(f"The table has no {kind} column")
    return df.groupBy(quoted_columns(by)).agg(*counts)


def missing_patterns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Count rows per group and combination of missing (null, NaN or '') columns.

    ``missing_columns`` holds the comma-separated column names, and ``share`` is the fraction of the
    group's rows. A group has at most one row per subset of ``columns``.
    """
    missing_names = [F.when(_is_missing(df.schema[name]), name) for name in columns]
    group_cols = quoted_columns(by)
    return (
        empty_to_null(df, columns)
        .groupBy(*group_cols, F.concat_ws(",", *missing_names).alias("missing_columns"))
        .agg(F.count("*").alias("n_rows"))
        .withColumn(
            "share",
            F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy(*group_cols)),
        )
    )


def _is_missing(field: StructField) -> Column:
    return nan_as_null(named(field.name), field.dataType).isNull()
