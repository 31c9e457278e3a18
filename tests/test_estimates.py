"""Tests that approximate aggregations stay within their stated error bounds."""

from collections import Counter, defaultdict

from reviewprep.operators.sketches import (
    distinct_profile,
    frequent_items,
    merge_bucket,
    merged_quantile,
    quantile_sketch,
)
from reviewprep.queries import features, preparation, preparation_sql, profiles
from reviewprep.schemas import RAW_COLUMNS
from tests.support import assert_same_rows, read_rows, run_sql, collect_tuples


def _lengths_within_rank_error(lengths, quantile, rank_error):
    """Return the lengths whose 1-based rank is within the error bound of the quantile's rank."""
    n = len(lengths)
    ranked = enumerate(sorted(lengths), 1)
    return [
        length
        for rank, length in ranked
        if abs(rank - quantile * n) <= rank_error * n + 1
    ]


def test_length_percentiles_by_category(spark, tables):
    groups = defaultdict(list)
    for row in read_rows(tables, "reviews"):
        if row["review_body"] is not None:
            groups[row["split"], row["product_category_id"]].append(
                len(row["review_body"])
            )
    actual = {
        row[:3]: row[3:]
        for row in collect_tuples(features.approx_length_percentile(spark, tables))
    }
    assert len(actual) == 3 * len(groups)
    for group, lengths in groups.items():
        estimates = {percent: actual[(*group, percent)] for percent in (50, 95, 99)}
        assert list(estimates.values()) == sorted(estimates.values())
        for percent, (n_texts, length) in estimates.items():
            assert n_texts == len(lengths)
            assert length in _lengths_within_rank_error(lengths, percent / 100, 0.001)


def test_preparation_with_estimated_caps(spark, tables):
    rows = preparation.prepare_reviews_approx(spark, tables).collect()
    exact = collect_tuples(run_sql(preparation_sql.PREPARE_REVIEWS, tables))
    assert_same_rows([row[:-4] for row in rows], [row[:-2] for row in exact])
    for split in {row["split"] for row in rows}:
        split_rows = [row for row in rows if row["split"] == split]
        for field in ("headline", "body"):
            (cap,) = {row[f"{field}_cap"] for row in split_rows}
            lengths = [len(row[f"review_{field}"]) for row in split_rows]
            assert cap in _lengths_within_rank_error(lengths, 0.95, 0.005)
            scaled = [1.0 if n > cap else n / cap if cap else None for n in lengths]
            assert [row[f"review_{field}_length"] for row in split_rows] == scaled


def test_distinct_profile(spark, tables):
    reviews = read_rows(tables, "reviews")
    profile = collect_tuples(profiles.approx_distinct_profile(spark, tables))
    assert len(profile) == len(RAW_COLUMNS) * len({row["split"] for row in reviews})
    for split, column, n_rows, n_missing, estimate in profile:
        values = [row[column] for row in reviews if row["split"] == split]
        exact = len(set(values) - {None})
        assert (n_rows, n_missing) == (len(values), values.count(None))
        assert abs(estimate - exact) <= 0.05 * exact


def test_frequent_values(spark, tables):
    reviews = read_rows(tables, "reviews")
    reported = collect_tuples(profiles.approx_frequent_values(spark, tables))
    for column in ("product_id", "product_parent", "review_headline"):
        exact = Counter(str(row[column]) for row in reviews if row[column] is not None)
        actual = {value: rest for name, value, *rest in reported if name == column}
        assert {
            value for value, n in exact.items() if n >= 0.01 * exact.total()
        } <= set(actual)
        for value, (n_present, estimate) in actual.items():
            assert n_present == exact.total()
            assert exact[value] >= 0.005 * n_present
            assert abs(estimate - exact[value]) <= 0.0025 * n_present


def test_merging_quantile_sketches_preserves_accuracy(spark):
    quantiles = [percent / 100 for percent in range(1, 100)]
    n_rows = 2_000_000
    df = spark.range(0, n_rows, numPartitions=40).select("id", merge_bucket())
    partial_sketches = df.groupBy("_lane").agg(
        quantile_sketch("id", 0.001).alias("sketch")
    )
    (estimates,) = partial_sketches.agg(merged_quantile("sketch", quantiles)).first()
    assert (
        max(
            abs(value / n_rows - quantile)
            for value, quantile in zip(estimates, quantiles)
        )
        < 0.001
    )
    assert collect_tuples(
        partial_sketches.filter("_lane < 0").agg(merged_quantile("sketch", 0.5))
    ) == [(None,)]


def test_error_bounds_hold_when_merging_many_saturated_sketches(spark):
    df = spark.range(0, 1_000_000, numPartitions=40).selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS value"
    )
    ((value, n_present, estimate),) = collect_tuples(
        frequent_items(df, "value", min_share=0.01)
    )
    assert (value, n_present) == (-1, 1_000_000)
    assert abs(estimate - 10_000) <= 1_250
    assert (
        abs(distinct_profile(df, ["value"]).first().approx_distinct / 986_002 - 1)
        < 0.05
    )
