"""Tests for dropping, imputing and reporting missing values."""

import datetime
import random

import pytest

from reviewprep.operators import imputation, profiling
from reviewprep.operators.backtest import backtest_modes
from reviewprep.operators.frequencies import (
    compute_modes,
    top_value_with_runner_up,
    top_values,
)
from reviewprep.session import session_settings
from tests import brute_force
from tests.support import assert_same_rows, frame

NAN = float("nan")


def _make_single_column_df(spark, data_type, values):
    return frame(spark, f"value {data_type}", zip(values))


def test_mode_ignores_nulls_and_breaks_ties_by_lowest_value(spark):
    df = _make_single_column_df(spark, "int", [10, 10, 9, 9, None, None, None])
    assert_same_rows(
        imputation.fill_with_mode(df, ["value"]), zip([10, 10, 9, 9, 9, 9, 9])
    )


def test_mode_breaks_string_ties_in_code_point_order(spark):
    df = _make_single_column_df(spark, "string", ["\U0001d400", "\uff21"])
    assert_same_rows(compute_modes(df, ["value"]), [("\uff21",)])


@pytest.mark.parametrize("values", [[], [None, None]])
def test_empty_or_all_null_column_is_unchanged(spark, values):
    df = _make_single_column_df(spark, "int", values)
    assert_same_rows(imputation.fill_with_mode(df, ["value"]), zip(values))


def test_timestamp_ntz_is_not_shifted_by_session_time_zone(spark):
    timestamp = datetime.datetime(2023, 3, 26, 2, 30)
    with session_settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        df = _make_single_column_df(spark, "timestamp_ntz", [timestamp, None])
        assert_same_rows(
            imputation.fill_with_mode(df, ["value"]), zip([timestamp, timestamp])
        )


def test_grouped_imputation_matches_brute_force_with_skewed_key(spark, either_join):
    choice = random.Random(1).choice
    keys = [None, *range(40), *[0] * 30]
    rows = [
        (choice(keys), choice([None, None, 1, 2, 3]), choice([None, "", "a"]))
        for _ in range(300)
    ]

    def impute_value(row, index):
        group_values = [
            other[index] for other in rows if other[0] == row[0] and row[0] is not None
        ]
        return brute_force.mode(group_values) if row[index] is None else row[index]

    df = frame(spark, "key int, `a.b` int, `c d` string", rows).repartition(5)
    assert_same_rows(
        imputation.fill_with_mode(df, ["a.b", "c d"], ["key"]),
        [(row[0], impute_value(row, 1), impute_value(row, 2)) for row in rows],
    )


def test_mean_imputation_fills_null_and_nan(spark):
    df = _make_single_column_df(spark, "float", [1.0, 3.0, None, NAN])
    assert_same_rows(imputation.fill_by_type(df, ["value"]), zip([1.0, 3.0, 2.0, 2.0]))


def test_constant_imputation_fills_each_type_and_preserves_whitespace(spark):
    df = frame(spark, "n int, x double, s string", [(1, 0.0, " "), (None, NAN, "")])
    assert_same_rows(
        imputation.fill_with_constants(df, {"n": 0, "x": -1.0, "s": "none"}),
        [(1, 0.0, " "), (0, -1.0, "none")],
    )


def test_drop_missing_checks_only_required_columns(spark):
    df = frame(spark, "x double, s string", [(0.0, None), (NAN, "a"), (None, "a")])
    assert_same_rows(imputation.drop_missing(df, ["x"]), [(0.0, None)])


def test_reports_count_missing_values_by_column_type(spark):
    rows = [(1.0, 1, "a"), (NAN, 2, ""), (None, None, None)]
    df = frame(spark, "`x.y` double, n bigint, s string", rows)
    assert_same_rows(
        profiling.missing_report(df),
        [("x.y", "numeric", 2, 3), ("n", "numeric", 1, 3), ("s", "categorical", 1, 3)],
    )
    assert_same_rows(profiling.missing_counts(df, profiling.NUMERIC), [(2, 1)])
    with pytest.raises(ValueError, match="no categorical column"):
        profiling.missing_counts(df.drop("s"), profiling.CATEGORICAL)


def test_rankings_break_ties_numerically_not_lexicographically(spark):
    rows = [(1, 10), (1, 9), (1, 200), (1, None), (2, 5), (3, None)]
    df = frame(spark, "g int, value int", rows)
    assert_same_rows(
        top_values(df, ["value"], 2, ["g"]),
        [(1, "value", 1, "9", 1), (1, "value", 2, "10", 1), (2, "value", 1, "5", 1)],
    )
    assert_same_rows(
        top_value_with_runner_up(df, "value", ["g"]), [(1, 9, 1, 1), (2, 5, 1, 0)]
    )


def test_backtest_matches_brute_force_leave_one_out(spark):
    choice = random.Random(2).choice
    rows = [
        (choice(range(25)), choice([None, 1, 2, 3]), choice([None, 1, 2, 2, 3]))
        for _ in range(300)
    ]
    rows.append((99, 1, None))
    expected = {row[0]: [0, 0, 0, 0] for row in rows}
    for index, (group, subgroup, value) in enumerate(rows):
        if value is not None:
            others = [
                row for i, row in enumerate(rows) if i != index and row[0] == group
            ]
            group_mode = brute_force.mode(row[2] for row in others)
            subgroup_mode = brute_force.mode(
                row[2] for row in others if subgroup and row[1] == subgroup
            )
            for j, hit in enumerate(
                [
                    True,
                    group_mode == value,
                    subgroup_mode is not None,
                    subgroup_mode == value,
                ]
            ):
                expected[group][j] += hit
    assert_same_rows(
        backtest_modes(
            frame(spark, "g int, sub int, value int", rows), ["value"], ["g"], "sub"
        ),
        [(group, "value", *counts) for group, counts in expected.items()],
    )
