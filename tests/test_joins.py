"""Tests that broadcast and shuffle joins follow SQL semantics and spread hot keys across tasks."""

import random

import pytest
from pyspark.sql import functions as F

from reviewprep.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    JoinSide,
    join_statistics,
    join,
)
from reviewprep.operators.sizes import estimate_size_bytes, repartition_small_scan
from reviewprep.session import session_settings
from tests.support import assert_same_rows, frame, physical_plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_handles_hot_null_and_duplicate_keys_on_either_side(
    spark, either_join, how
):
    choice = random.Random(3).choice
    left = [
        (i % 7, choice([None, None, 0, 0, 0, 1, 1, choice(range(30))]))
        for i in range(120)
    ]
    right = [
        (choice([None, 0, 0, 2, 2, choice(range(1, 40))]), i % 5) for i in range(60)
    ]
    row_matches = [
        (row, [b for key, b in right if key == row[1] and key is not None])
        for row in left
    ]
    expected = {
        "inner": [(*row, b) for row, matches in row_matches for b in matches],
        "left": [(*row, b) for row, matches in row_matches for b in matches or [None]],
        "left_semi": [row for row, matches in row_matches if matches],
        "left_anti": [row for row, matches in row_matches if not matches],
    }
    input_dfs = frame(spark, "a int, key int", left), frame(
        spark, "key bigint, b int", right
    )
    assert_same_rows(join(*input_dfs, ["key"], how), expected[how])


@pytest.mark.parametrize(("hot_key", "how"), [("0", "inner"), ("null", "left")])
def test_duplicate_hot_key_rows_are_spread_across_partitions(
    spark, no_broadcast, hot_key, how
):
    left = spark.range(0, 60_000, numPartitions=64).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) key"
    )
    right = spark.range(60_000).selectExpr("id AS key", "id AS value")
    conf = {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"}
    with session_settings(spark, conf):
        partition_sizes = (
            join(left, right, ["key"], how)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert sum(row["count"] for row in partition_sizes) == 60_000
    assert max(row["count"] for row in partition_sizes) < 3 * 60_000 / 32


@pytest.mark.parametrize("content", ["id", "if(id < 2000, 0, id)"])
def test_hot_key_on_both_sides_is_redistributed_from_single_partition(
    spark, either_join, content
):
    df = spark.range(0, 32_000, numPartitions=16)
    left, right = (
        df.selectExpr("if(id < 2000, 0, id) key", f"{content} {c}") for c in "ab"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        partition_sizes = (
            join(left, right, ["key"]).groupBy(F.spark_partition_id()).count().collect()
        )
    assert sum(row["count"] for row in partition_sizes) == 4_030_000
    assert max(row["count"] for row in partition_sizes) < 3 * 4_030_000 / 32


def test_partition_assignment_is_independent_of_input_order(spark, no_broadcast):
    def join_with_partition_id(id_expr):
        df = spark.range(0, 60, numPartitions=1).select(id_expr.alias("id"))
        left, right = (
            df.selectExpr("0 key", f"map(id % 25, 1) {name}") for name in "ab"
        )
        return join(left, right, ["key"]).withColumn("task", F.spark_partition_id())

    assert_same_rows(
        join_with_partition_id(F.col("id")), join_with_partition_id(59 - F.col("id"))
    )


def test_input_columns_do_not_collide_with_internal_columns(spark, either_join):
    columns = ["_right_key", "_key_hash", "_content", "_left_piece", "__left_cuts"]
    df = spark.range(200).selectExpr("0 AS key", *[f"id AS {name}" for name in columns])
    joined_df = join(df, spark.range(1).toDF("key"), ["key"])
    assert_same_rows(joined_df, [(0, *[n] * len(columns)) for n in range(200)])


def test_precomputed_counts_skip_skew_detection_scan(spark, no_broadcast):
    failing_df = spark.range(9).select(
        F.raise_error("read too early").cast("long").alias("key")
    )
    stats_df = spark.range(3).selectExpr("id AS key", "1000 AS n", "id AS value")
    joined_df = join_statistics(failing_df, stats_df, ["key"], n_needed="n")
    assert joined_df.columns == ["key", "value"] and "_left_piece" in physical_plan(
        joined_df
    )


def test_large_side_with_underestimated_size_is_not_broadcast(spark):
    df = spark.range(1).selectExpr(
        "explode(sequence(1, 100000)) key", "repeat('x', 1000) text"
    )
    assert estimate_size_bytes(df) < 1000
    assert not JoinSide.stored(df).fits_broadcast
    assert "Broadcast" not in physical_plan(
        join(spark.range(9).toDF("key"), df, ["key"], "left")
    )


def test_long_strings_count_towards_broadcast_limit(spark):
    left = spark.range(10).toDF("key")
    conf = {
        BROADCAST_LIMIT_SETTING: "10000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, conf):
        for width, strategy in [(10, "BroadcastHashJoin"), (10_000, "SortMergeJoin")]:
            right = left.withColumn("value", F.repeat(F.lit("x"), width))
            plan = physical_plan(join_statistics(left, right, ["key"])).splitlines()
            assert any(strategy in line and "_right_key" in line for line in plan)


def test_broadcast_check_measures_uncompressed_size(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(100_000).selectExpr("id", "repeat('x', 1000) AS text").write.parquet(
        path
    )
    df = spark.read.parquet(path)
    assert estimate_size_bytes(df) < 1_000_000
    assert not JoinSide.stored(df).fits_broadcast


def test_repartition_small_scan_skips_tiny_and_large_inputs(spark):
    for n_rows, expect_shuffle in [(1_000, False), (140_000, True), (10**12, False)]:
        plan = physical_plan(repartition_small_scan(spark.range(n_rows)))
        assert ("Exchange" in plan) == (
            expect_shuffle and spark.sparkContext.defaultParallelism > 1
        )


def test_detects_empty_join_side(spark):
    assert JoinSide.computed(
        spark.range(9).filter("id * id = 5").groupBy("id").count()
    ).is_empty


def test_rejects_joins_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="different types"):
        join(spark.range(1), spark.range(1).selectExpr("string(id) AS id"), ["id"])
    with pytest.raises(ValueError, match="Unsupported"):
        join(spark.range(1), spark.range(1), ["id"], "full")
