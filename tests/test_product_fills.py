"""Tests for per-product imputation.

Small groups use a single shuffle and large groups use value counts. Both must give the same results.
"""

import random

import pytest

from reviewprep.operators import imputation
from reviewprep.operators.frequencies import tally
from reviewprep.queries.products import product_fill_rules
from reviewprep.queries.products_sql import PRODUCT_FILL_RULES
from reviewprep.session import session_settings
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    frame,
    physical_plan,
    read_rows,
    review,
    write_tables,
)


@pytest.fixture(scope="module")
def catalogue(tmp_path_factory, odd_tables):
    """Write synthetic edge-case reviews, including duplicates.

    The data has one large product group, many small ones, and rows with no product ID.
    """
    choice = random.Random(5).choice
    edge_case_rows = read_rows(odd_tables, "reviews")
    product_ids = (
        [f"P{n // 5}" for n in range(12_000)] + ["large"] * 4_000 + [None, ""] * 1_000
    )
    reviews = [
        choice(edge_case_rows) | {"product_id": product_id}
        for product_id in product_ids
    ]
    return write_tables(tmp_path_factory.mktemp("catalogue"), reviews + reviews[::9])


@pytest.fixture
def tallied(monkeypatch):
    """Capture the DataFrames passed to ``tally`` during imputation."""
    captured_dfs = []

    def tally_spy(df, columns, by):
        captured_dfs.append(df)
        return tally(df, columns, by)

    monkeypatch.setattr(imputation, "tally", tally_spy)
    return captured_dfs


def test_small_groups_shuffle_once_and_large_groups_use_value_counts(
    spark, catalogue, tallied
):
    plan = physical_plan(product_fill_rules(spark, catalogue))
    (captured_df,) = tallied
    n_large = sum(
        row["product_id"] == "large" for row in read_rows(catalogue, "reviews")
    )
    assert captured_df.filter("product_id = 'large'").count() > 0.99 * n_large
    assert captured_df.count() < 1.1 * n_large
    assert plan.count("Exchange hashpartitioning") == 1


def test_edge_case_imputation_matches_sql_for_any_group_size(
    spark, catalogue, either_join
):
    assert_matches_sql(
        product_fill_rules(spark, catalogue), PRODUCT_FILL_RULES, catalogue
    )


@pytest.mark.parametrize("products", [[], [None, ""], ["A"]])
def test_handles_empty_table_missing_product_ids_and_single_product(
    spark, tmp_path, products
):
    reviews = [
        review(product_id=key, vine=vine)
        for key in products
        for vine in ("Y", "", None)
    ]
    tables_dir = write_tables(tmp_path, reviews)
    assert_matches_sql(
        product_fill_rules(spark, tables_dir), PRODUCT_FILL_RULES, tables_dir
    )


def test_many_groups_matches_default_with_special_column_names(spark, either_join):
    choice = random.Random(6).choice
    rows = [
        (
            choice([None, 0, n // 6, n // 6]),
            choice([None, 9, 10]),
            choice([None, "", "a"]),
            n,
            -n,
        )
        for n in range(12_000)
    ]
    df = frame(
        spark, "`k.y` int, count int, `c d` string, _is_small int, _has_gap int", rows
    )
    args = df, ["count", "c d"], ["k.y"]
    filled_df = imputation.fill_with_mode(*args, many_groups=True)
    assert filled_df.schema == df.schema
    assert_same_rows(filled_df, imputation.fill_with_mode(*args))


@pytest.mark.parametrize(
    ("data_type", "values"),
    [("binary", [b"b", b"b", b"a"]), ("double", [0.0, -0.0, -1.0])],
)
def test_equal_bytes_and_signed_zeros_count_as_one_value(spark, data_type, values):
    rows = [(key, value) for key in range(4_000) for value in [*values, None]]
    df = frame(spark, f"key int, value {data_type}", rows)
    assert_same_rows(
        imputation.fill_with_mode(df, ["value"], ["key"], many_groups=True),
        [(key, values[0] if value is None else value) for key, value in rows],
    )


def test_groups_above_window_row_limit_use_value_counts(spark, tallied, monkeypatch):
    monkeypatch.setattr(imputation, "_MOST_ROWS_IN_A_WINDOW", 9)
    df = spark.range(50_000).selectExpr(
        "id div 10 AS key", "nullif(id % 10, 0) AS value"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        imputation.fill_with_mode(df, ["value"], ["key"], many_groups=True)
    assert tallied[0].count() == 50_000
