"""Tests for flag, weekday and text length features, and for strict parsing."""

import datetime

import pytest
from pyspark.sql import functions as F

from reviewprep.functions import features, parsing
from reviewprep.operators.lengths import length_percentiles, scale_lengths, with_lengths
from tests.support import assert_same_rows, frame, collect_tuples


def _assert_maps(spark, transform, expected):
    df = frame(spark, "text string", [(value,) for value in expected])
    assert (
        dict(
            collect_tuples(df.select("text", transform(F.col("text")).alias("result")))
        )
        == expected
    )


def test_yes_flag_matches_only_uppercase_y(spark):
    _assert_maps(
        spark, features.yes_flag, {"Y": 1, "y": 0, "Y ": 0, "N": 0, "": 0, None: 0}
    )


def test_weeks_start_on_sunday(spark):
    expected = {"2023-01-01": 0, "2023-01-07": 6, "bad": None, None: None}
    _assert_maps(spark, features.day_of_week, expected)


@pytest.mark.parametrize(
    ("type_name", "valid", "invalid"),
    [
        (
            "bigint",
            {"007": 7, "+1": 1, str(-(2**63)): -(2**63)},
            [" 1", "1 ", "1\x85", "12.0", "4e9", "-", "٣", str(2**63), None],
        ),
        (
            "date",
            {"2024-02-29": datetime.date(2024, 2, 29)},
            [
                "2023-02-30",
                "2023-1-01",
                "2023",
                "31/12/2023",
                "2023-01-01 ",
                "2023-01-01T00",
            ],
        ),
        (
            "double",
            {"1": 1.0, "-.5": -0.5, "4.1e9": 4.1e9},
            ["NaN", "Infinity", "1d", "e5"],
        ),
        ("boolean", {"TRUE": True, "False": False}, ["1", "y", "t"]),
    ],
)
def test_parsing_is_strict(spark, type_name, valid, invalid):
    expected = valid | dict.fromkeys(invalid)
    _assert_maps(spark, lambda text: parsing.parse_as(text, type_name), expected)


def test_whole_number_accepts_decimal_and_scientific_notation(spark):
    expected = {
        "12.0": 12,
        "4.1e9": 4_100_000_000,
        "9007199254740993": 9007199254740993,
    }
    _assert_maps(
        spark, parsing.whole_number, expected | dict.fromkeys(["1.5", "n/a", "1e99"])
    )


def test_percentiles_interpolate_and_ignore_nulls(spark):
    rows = [("a", "x" * n) for n in (0, 10, 20, 30, 100)] + [("a", None), ("b", None)]
    assert_same_rows(
        length_percentiles(
            frame(spark, "g string, text string", rows), ["text"], [50, 95], ["g"]
        ),
        [("a", "text", 5, 20.0, 86.0), ("b", "text", 0, None, None)],
    )


def test_scaling_caps_at_one_and_preserves_nulls(spark):
    rows = [
        ("a", "😀"),
        ("a", "xx"),
        ("a", "xxxx"),
        ("a", None),
        ("b", ""),
        ("b", ""),
        ("b", "x"),
    ]
    lengths_df = with_lengths(frame(spark, "g string, text string", rows), ["text"])
    assert_same_rows(
        scale_lengths(lengths_df, ["text_length"], 0.5, ["g"]),
        [
            (*row, value)
            for row, value in zip(rows, [0.5, 1.0, 1.0, None, None, None, 1.0])
        ],
    )
