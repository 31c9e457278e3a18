"""Estimates from mergeable sketches: one pass, bounded memory and no shuffle of raw values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewprep.functions.gaps import nan_as_null
from reviewprep.functions.names import quoted_columns, named

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_LOG_REGISTERS = 14

# A frequent-items sketch tracking m items has a count error of at most this factor times rows / m.
_ERROR_PER_TRACKED_ITEM = 3.5

# Rank estimates from a KLL sketch of size k have a standard error of about rows / k.
_MARGIN_STANDARD_ERRORS = 8

_MERGE_BUCKETS = 1024


def merge_bucket() -> Column:
    """Return a bucket column, ``_lane``, for two-stage aggregation of partial results.

    Without it, a single task would receive a group's partial aggregates from every scan task.
    """
    return F.pmod(F.spark_partition_id(), F.lit(_MERGE_BUCKETS)).alias("_lane")


def quantile_sketch(column: str, rank_error: float) -> Column:
    """Aggregate an integer column into a KLL sketch accurate to the relative ``rank_error``."""
    return F.kll_sketch_agg_bigint(
        named(column), int(_MARGIN_STANDARD_ERRORS / rank_error)
    )


def merged_quantile(sketch_col: str, fraction: float | list[float]) -> Column:
    """Merge ``quantile_sketch`` results and return each quantile, or null if there is no sketch."""
    quantile = F.kll_sketch_get_quantile_bigint(
        F.kll_merge_agg_bigint(sketch_col), F.lit(fraction)
    )
    return F.when(F.count(sketch_col) > 0, quantile)


def frequent_items(
    df: DataFrame, column: str, min_share: float, by: Sequence[str] = ()
) -> DataFrame:
    """Find the non-null values that make up at least ``min_share`` of their group.

    ``n_present`` is the group's exact non-null count, and the error in ``approx_count`` is at most
    ``min_share * n_present / 8``. Every value reaching ``min_share`` is reported, and none below
    5/8 of that threshold, so each group returns fewer than ``2 / min_share`` rows.
    """
    if not 0 < min_share <= 1:
        raise ValueError(
            f"min_share must lie above 0 and at most at 1, not {min_share}"
        )
    max_items_tracked = F.lit(math.ceil(8 * _ERROR_PER_TRACKED_ITEM / min_share))
    top_k = F.lit(math.ceil(2 / min_share))
    group_cols = quoted_columns(by)
    value = named(column)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    return (
        df.filter(value.isNotNull())
        .select(*group_cols, value, merge_bucket())
        .groupBy(*group_cols, "_lane")
        .agg(
            F.call_function("approx_top_k_accumulate", value, max_items_tracked).alias(
                "sketch"
            ),
            F.count("*").alias("n_present"),
        )
        # Without any grouping key, Spark's merge would fail on a partition that has no sketch.
        .groupBy(*group_cols, F.lit(True))
        .agg(
            F.call_function("approx_top_k_estimate", merged_sketch, top_k).alias(
                "items"
            ),
            F.sum("n_present").alias("n_present"),
        )
        .select(
            *group_cols, "n_present", F.inline("items").alias(column, "approx_count")
        )
        .filter(F.col("approx_count") >= 0.75 * min_share * F.col("n_present"))
        .select(*group_cols, value, "n_present", "approx_count")
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Run ``frequent_items`` on several columns, keyed by ``column_name`` and string ``value``."""
    as_strings = df.select([named(name).cast("string").alias(name) for name in columns])
    unpivoted = as_strings.unpivot([], quoted_columns(columns), "column_name", "value")
    return frequent_items(unpivoted, "value", min_share, by=["column_name"])


def distinct_profile(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return exact ``n_rows`` and ``n_missing``, plus ``approx_distinct``, per group and column."""

    def hash_column(name: str) -> Column:
        # Hashing lets the sketch accept any type, and count '', which it would otherwise skip.
        value = nan_as_null(named(name), df.schema[name].dataType)
        return F.when(value.isNotNull(), F.xxhash64(value))

    def profile_column(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(named(name)).alias("n_present"),
            F.hll_sketch_agg(named(name), _LOG_REGISTERS).alias("sketch"),
        )

    group_cols = quoted_columns(by)
    return (
        df.select(
            *group_cols, merge_bucket(), *[hash_column(n).alias(n) for n in columns]
        )
        .groupBy(*group_cols, "_lane")
        .agg(
            F.count("*").alias("n_rows"),
            F.array(*map(profile_column, columns)).alias("profiles"),
        )
        .select(*group_cols, "n_rows", F.inline("profiles"))
        .groupBy(*group_cols, "column_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(F.col("n_rows") - F.col("n_present")).alias("n_missing"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )
