"""Drop or impute missing values. Non-missing values are never changed.

Statistics are computed per ``by`` group, or over the whole table if ``by`` is empty. A row stays
unfilled if its group key is null or all values in its group are missing.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, IntegralType, StringType

from reviewprep.functions.gaps import (
    empty_as_null,
    is_floating,
    is_string_type,
    nan_as_null,
)
from reviewprep.functions.names import quoted_columns, named, unique_column_name
from reviewprep.operators.frequencies import N_ROWS, has_non_null_value, mode_of, tally
from reviewprep.operators.groups import mark_small_groups
from reviewprep.operators.joins import join_statistics

_N_GAPS = "_n_gaps"

# Spark's ``mode`` keeps a counter per value and cannot spill, so larger groups use frequency tables.
_MOST_ROWS_IN_A_WINDOW = 50_000


def empty_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace '' with null in the string columns among ``columns`` (default: all columns)."""
    string_columns = [
        field.name
        for field in df.schema
        if is_string_type(field.dataType) and (columns is None or field.name in columns)
    ]
    return df.withColumns({name: empty_as_null(named(name)) for name in string_columns})


def drop_missing(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop the rows in which a required column is null or NaN."""
    for name in required:
        df = df.filter(nan_as_null(named(name), df.schema[name].dataType).isNotNull())
    return df


def fill_with_constants(df: DataFrame, fill_values: Mapping[str, object]) -> DataFrame:
    """Replace null, NaN and '' with each column's fill value."""
    return empty_to_null(df, list(fill_values)).withColumns(
        {
            name: F.coalesce(
                nan_as_null(named(name), df.schema[name].dataType), F.lit(value)
            )
            for name, value in fill_values.items()
        }
    )


def fill_with_mode(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    many_groups: bool = False,
) -> DataFrame:
    """Replace null with the group's mode; ties go to the lowest value. '' is not considered missing.

    ``many_groups`` only affects performance. Set it to fill several columns by a high-cardinality
    key such as the product: a small group's frequency table is larger than its rows, so the rows
    are shuffled instead.
    """
    if not columns:
        return df
    if (
        many_groups
        and by
        and all(_supports_window_mode(df, name) for name in (*by, *columns))
    ):
        return _fill_by_group_size(df, columns, by)
    return _apply_fills(df, _compute_mode_fills(df, columns, by), columns, by)


def fill_with_mean(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Replace null and NaN with the mean of the group's non-missing values, casting to double."""
    if not columns:
        return df
    df = df.withColumns(
        {
            n: nan_as_null(named(n), df.schema[n].dataType).cast("double")
            for n in columns
        }
    )
    means = [F.avg(named(name)).alias(_fill_column_name(name)) for name in columns]
    n_missing = F.count_if(_has_gap(columns)).alias(_N_GAPS)
    return _apply_fills(
        df, df.groupBy(quoted_columns(by)).agg(n_missing, *means), columns, by
    )


def fill_by_type(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Fill floating-point columns with their mean and all others with their mode."""
    float_columns = [name for name in columns if is_floating(df.schema[name].dataType)]
    other_columns = [name for name in columns if name not in float_columns]
    return fill_with_mean(fill_with_mode(df, other_columns, by), float_columns, by)


def _fill_column_name(column: str) -> str:
    return f"_fill_{column}"


def _has_gap(columns: Sequence[str]) -> Column:
    return F.greatest(
        F.lit(False), *[value.isNull() for value in quoted_columns(columns)]
    )


def _supports_window_mode(df: DataFrame, column: str) -> bool:
    """Return whether hashing and ``mode`` share ``tally``'s equality semantics for this column."""
    data_type = df.schema[column].dataType
    return data_type == StringType() or isinstance(
        data_type, (IntegralType, DateType, BooleanType)
    )


def _fill_by_group_size(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Fill small groups with a window function, and large ones from value counts to avoid skew."""
    flag_column = unique_column_name(df, "_is_small")
    flagged_df = mark_small_groups(df, by, flag_column, _MOST_ROWS_IN_A_WINDOW)
    is_small = named(flag_column)
    window_filled_df = _fill_with_window(
        flagged_df.filter(is_small).drop(flag_column), columns, by
    )
    remaining_df = flagged_df.filter(~(is_small & _has_gap(columns)).eqNullSafe(True))
    fills = _compute_mode_fills(flagged_df.filter(~is_small), columns, by)
    return (
        _apply_fills(remaining_df, fills, columns, by, among=~is_small)
        .drop(flag_column)
        .unionByName(window_filled_df)
    )


def _fill_with_window(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return only the rows with missing values, filled with group modes in a single shuffle."""
    missing_flag = unique_column_name(df, "_has_gap")
    group_window = Window.partitionBy(*quoted_columns(by))
    # Complete rows only contribute to the modes, so null their other columns to shrink the shuffle.
    passthrough_columns = [name for name in df.columns if name not in (*by, *columns)]
    modes = {
        name: F.mode(named(name), deterministic=True).over(group_window)
        for name in columns
    }
    return (
        df.withColumn(missing_flag, _has_gap(columns))
        .withColumns(
            {
                name: F.when(named(missing_flag), named(name))
                for name in passthrough_columns
            }
        )
        # Rows in a group share most of their values, so sorting improves shuffle compression.
        .sortWithinPartitions(quoted_columns(by))
        .withColumns({name: F.coalesce(named(name), modes[name]) for name in columns})
        .filter(named(missing_flag))
        .drop(missing_flag)
    )


def _compute_mode_fills(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return modes only for groups with missing values, to keep the join small."""
    n_missing = F.sum(F.when(~has_non_null_value(columns), F.col(N_ROWS)))
    fills = (
        tally(df, columns, by)
        .groupBy(quoted_columns(by))
        .agg(
            n_missing.alias(_N_GAPS),
            *[mode_of(name).alias(_fill_column_name(name)) for name in columns],
        )
    )
    return fills.filter(F.col(_N_GAPS) > 0) if by else fills


def _apply_fills(
    df: DataFrame,
    fills: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    among: Column | None = None,
) -> DataFrame:
    """Fill nulls from ``fills``. ``among`` selects the rows they cover, so others skip the shuffle."""
    needs_fill = _has_gap(columns) if among is None else among & _has_gap(columns)
    return (
        join_statistics(df, fills, by, needed=needs_fill, n_needed=_N_GAPS)
        .withColumns(
            {
                name: F.coalesce(named(name), named(_fill_column_name(name)))
                for name in columns
            }
        )
        .drop(*map(_fill_column_name, columns))
    )
