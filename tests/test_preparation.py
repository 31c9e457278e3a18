"""Tests for the preparation pipeline, using cases small enough to verify by hand."""

import datetime

import pytest
from pyspark.sql import functions as F

from reviewprep.operators.drift import distribution_distances
from reviewprep.plans import audit, preparation
from reviewprep.plans.statistics import QuarterlyStatistics
from reviewprep.plans.steps import Settings
from reviewprep.queries.preparation_sql import REFRESH_SPLIT_STATISTICS
from reviewprep.schemas import RAW_COLUMNS, TEXT_COLUMNS
from reviewprep.sources.tables import read_reviews_and_lookups
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    frame,
    physical_plan,
    review,
    make_reviews_df,
    small_lookups,
)


def _day(day_of_month):
    return datetime.date(2023, 1, day_of_month)


EIGHT_ROWS = [
    (0, "A", 10, "<b>Lamp</b>", "N", "Y", "Good!", "Works well", _day(1), 1, 0),
    (1, "A", 10, "Lamp", "Y", "Y", None, "ok<br />fine", _day(2), 1, 0),
    (2, "A", None, None, "N", "N", "Bad", "Broke", _day(2), 2, 3),
    (3, "B", 21, "Mug", "N", None, "Très bien", "!!!", _day(7), 0, 0),
    (4, "B", 20, "Mug", None, "Y", "Meh", "So so", None, 3, 6),
    (5, "B", None, "Mug", "N", "Y", "Hi", "No market", _day(2), None, 0),
    (6, "C", None, "Pen", "N", "Y", "Lost", "Orphan key", _day(3), 1, 99),
    (
        7,
        "C",
        None,
        "Pen",
        "y",
        None,
        "Long title",
        "abcdefghijklmnopqrst",
        _day(4),
        0,
        28,
    ),
]


@pytest.fixture
def reviews(spark):
    """Return a DataFrame with the same eight rows in both the train and test splits."""
    rows = [dict(zip(RAW_COLUMNS, row)) for row in EIGHT_ROWS]
    return make_reviews_df(
        spark, [review(**r, split=s) for s in ("train", "test") for r in rows]
    )


def test_incomplete_rows_are_dropped_in_train_and_imputed_in_test(
    spark, reviews, either_join
):
    assert_same_rows(
        preparation.prepare(reviews, small_lookups(spark)).drop(
            "product_id", *TEXT_COLUMNS
        ),
        [
            ("train", 0, 1, 0, 1, 0, 0, 4 / 9.4, 10 / 19),
            ("train", 1, 1, 0, 1, 1, 1, 0.0, 6 / 19),
            ("train", 7, 0, 28, 0, 0, 3, 1.0, 1.0),
            ("test", 0, 1, 0, 1, 0, 0, 4 / 9.7, 10 / 17),
            ("test", 1, 1, 0, 1, 1, 1, 0.0, 6 / 17),
            ("test", 2, 2, 3, 0, 0, 1, 3 / 9.7, 5 / 17),
            ("test", 3, 0, 0, 1, 0, 6, 9 / 9.7, 0.0),
            ("test", 4, 3, 6, 1, 0, 1, 3 / 9.7, 5 / 17),
            ("test", 5, 1, 0, 1, 0, 1, 2 / 9.7, 9 / 17),
            ("test", 7, 0, 28, 1, 0, 3, 1.0, 1.0),
        ],
    )


def test_audit_reports_reason_for_each_dropped_row(spark, reviews):
    dropped_df = audit.dropped_reviews(reviews, small_lookups(spark))
    assert_same_rows(
        dropped_df.select("split", "review_body", "reason"),
        [
            ("train", "Broke", "no_title"),
            ("train", "!!!", "no_body"),
            ("train", "So so", "no_date"),
            ("train", "No market", "no_marketplace"),
            ("train", "Orphan key", "unknown_category"),
            ("test", "Orphan key", "unknown_category"),
        ],
    )


def test_settings_control_length_cap_and_legacy_cleaning(spark):
    df = make_reviews_df(
        spark, [review(review_body=body) for body in ("a!b!", "a!b!c!d")]
    )
    prepared_df = preparation.prepare(
        df, small_lookups(spark), Settings(1.0, max_symbol_runs=1)
    )
    assert_same_rows(
        prepared_df.select("review_body", "review_body_length"),
        [("ab!", 0.5), ("ab!c!d", 1.0)],
    )
    with pytest.raises(ValueError, match="cap_fraction"):
        Settings(cap_fraction=95)


def test_prepare_avoids_shuffle_and_prunes_unused_columns(spark, odd_tables):
    plan = physical_plan(
        preparation.prepare(*read_reviews_and_lookups(spark, odd_tables))
    )
    assert plan.count("Exchange") == plan.count("BroadcastExchange")
    assert "Window" not in plan
    assert "product_parent" not in plan


def test_distances_are_zero_for_equal_and_one_for_disjoint_distributions(spark):
    groups = {"base": [1, 2, 2], "same": [1, 1, 2, 2, 2, 2], "above": [5], "below": [0]}
    df = frame(
        spark, "g string, a int, b int", [(g, v, v) for g in groups for v in groups[g]]
    )
    assert_same_rows(
        distribution_distances(df, "g", "base", categorical=["a"], ordered=["b"]),
        [
            (g, column, float(g != "same"))
            for g in ("same", "above", "below")
            for column in "ab"
        ],
        tolerance=0,
    )
    assert distribution_distances(df, "g", "absent", categorical=["a"]).isEmpty()


def test_incremental_refresh_recovers_from_interrupted_write(
    spark, odd_tables, tmp_path
):
    reviews_df, lookups = read_reviews_and_lookups(spark, odd_tables)
    statistics = QuarterlyStatistics(spark, str(tmp_path))
    statistics.refresh(reviews_df, lookups, today=datetime.date(2023, 5, 20))
    assert {row.quarter_start for row in statistics.read().collect()} == {_day(1)}

    # Simulate an interrupted refresh: the summary is written, but the statistics lack _SUCCESS.
    statistics.refresh(reviews_df, lookups, today=datetime.date(2023, 12, 1))
    max(tmp_path.glob("statistics/*/_SUCCESS")).unlink()

    statistics.refresh(reviews_df.filter(F.col("loaded_at") >= "2023-04-01"), lookups)
    assert_matches_sql(statistics.read(), REFRESH_SPLIT_STATISTICS, odd_tables)
    statistics.refresh(reviews_df, lookups)
    assert_matches_sql(statistics.read(), REFRESH_SPLIT_STATISTICS, odd_tables)


def test_refresh_includes_current_and_late_arriving_quarters(spark, tmp_path):
    statistics = QuarterlyStatistics(spark, str(tmp_path))
    ingested_rows = []

    def ingest_and_get_counts(*months):
        ingested_rows.extend(
            review(loaded_at=datetime.datetime(*month, 15)) for month in months
        )
        statistics.refresh(make_reviews_df(spark, ingested_rows), small_lookups(spark))
        return [
            row.n_loaded for row in statistics.read().orderBy("quarter_start").collect()
        ]

    assert ingest_and_get_counts((2023, 1)) == [1]
    assert ingest_and_get_counts((2023, 2), (2023, 4)) == [2, 3]
    assert ingest_and_get_counts((2022, 8)) == [1, 3, 4]
