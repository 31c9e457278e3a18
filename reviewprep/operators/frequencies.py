"""Exact value counts, and the modes and rankings derived from them.

Everything builds on the frequency table from ``tally``: row counts per group, column and value.
Counts are partially aggregated before the shuffle and partitioned by value, so neither a dominant
value nor a group with millions of distinct values causes partition skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewprep.functions.names import quoted_columns, named

COLUMN_NAME = "column_name"
N_ROWS = "n_rows"


def tally(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Build a frequency table for several columns in one pass.

    The result has the ``by`` columns, ``columns``, ``column_name`` and ``n_rows``. Each row counts
    one value of the column in ``column_name``; the other value columns are null, which preserves
    data types. Null is counted like any other value.
    """
    group_columns = quoted_columns(by)
    values = quoted_columns(columns)
    column_labels = [
        F.when(F.grouping(value) == 0, name) for name, value in zip(columns, values)
    ]
    return df.groupingSets(
        [[*group_columns, value] for value in values], *group_columns, *values
    ).agg(F.coalesce(*column_labels).alias(COLUMN_NAME), F.count("*").alias(N_ROWS))


def roll_up_counts(
    counts: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Roll up a frequency table to coarser groups without rescanning the source rows."""
    return counts.groupBy(quoted_columns([*by, *columns, COLUMN_NAME])).agg(
        F.sum(N_ROWS).alias(N_ROWS)
    )


def has_non_null_value(columns: Sequence[str]) -> Column:
    """Return whether a frequency table row counts a non-null value."""
    return F.greatest(
        F.lit(False), *[value.isNotNull() for value in quoted_columns(columns)]
    )


def mode_struct(column: str) -> Column:
    """Aggregate a frequency table to the column's mode, as a struct of negated count and ``value``.

    The minimum of several such structs holds the most frequent value among them.
    """
    value = named(column)
    sort_key = F.struct(F.negative(N_ROWS).alias("negated_count"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), sort_key))


def mode_of(column: str) -> Column:
    """Aggregate a frequency table to the most frequent non-null value; ties go to the lowest."""
    return mode_struct(column)["value"]


def percentile_of(column: str, fraction: float | Sequence[float]) -> Column:
    """Aggregate a frequency table to the column's exact, linearly interpolated percentile.

    Keeps one counter per distinct value in memory, which suits lengths and other small integers.
    """
    return F.percentile(named(column), fraction, F.col(N_ROWS))


def total_count(column: str) -> Column:
    """Aggregate a frequency table to the column's total row count, including nulls."""
    return F.coalesce(
        F.sum(F.when(F.col(COLUMN_NAME) == column, F.col(N_ROWS))), F.lit(0)
    )


def compute_modes(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group with each column's mode, or null if all its values are null."""
    counts = tally(df, columns, by)
    return counts.groupBy(quoted_columns(by)).agg(
        *[mode_of(name).alias(name) for name in columns]
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows`` per group, ``column_name`` and ``value`` (as a string), including nulls."""
    return tally(df, columns, by).select(
        *quoted_columns(by), COLUMN_NAME, _value_as_string(columns), N_ROWS
    )


def top_values(
    df: DataFrame, columns: Sequence[str], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` most frequent non-null values per group and column, ranked in ``place``."""
    return rank_values(tally(df, columns, by), columns, k, by).select(
        *quoted_columns(by), COLUMN_NAME, "place", _value_as_string(columns), N_ROWS
    )


def top_value_with_runner_up(
    df: DataFrame, column: str, by: Sequence[str]
) -> DataFrame:
    """Return each group's mode, its ``n_rows`` and the next value's ``n_runner_up`` (0 if none).

    Groups with only null values are omitted.
    """
    top_two = rank_values(tally(df, [column], by), [column], 2, by)
    modes = top_two.groupBy(quoted_columns([*by, COLUMN_NAME])).agg(
        mode_of(column).alias(column),
        F.max(N_ROWS).alias(N_ROWS),
        (F.sum(N_ROWS) - F.max(N_ROWS)).alias("n_runner_up"),
    )
    return modes.drop(COLUMN_NAME)


def rank_values(
    counts: DataFrame, columns: Sequence[str], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` values of a frequency table per group and column, ranked in ``place``.

    Spark applies the rank limit in each task before shuffling, so large groups do not cause skew.
    """
    rank_window = Window.partitionBy(*quoted_columns(by), COLUMN_NAME).orderBy(
        F.desc(N_ROWS), *quoted_columns(columns)
    )
    return (
        counts.filter(has_non_null_value(columns))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= k)
    )


def find_conflicts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Find the groups and columns with more than one distinct non-null value.

    ``n_values`` is the distinct count, ``n_rows`` the non-null row count and ``n_top`` the row
    count of the most frequent value.
    """
    return (
        tally(df, columns, by)
        .filter(has_non_null_value(columns))
        .groupBy(*quoted_columns(by), COLUMN_NAME)
        .agg(
            F.count("*").alias("n_values"),
            F.sum(N_ROWS).alias(N_ROWS),
            F.max(N_ROWS).alias("n_top"),
        )
        .filter(F.col("n_values") > 1)
    )


def _value_as_string(columns: Sequence[str]) -> Column:
    return F.coalesce(
        *[value.cast("string") for value in quoted_columns(columns)]
    ).alias("value")
