"""Partition all-pairs comparisons into tiles of bounded size."""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from reviewprep.operators.joins import join_statistics


def group_into_tiles(
    df: DataFrame,
    cell_columns: Sequence[str],
    key_column: str,
    max_build_rows: int,
    max_probe_rows: int,
) -> GroupedData:
    """Group rows so that each pair of build and probe rows in a cell occurs in exactly one tile.

    The boolean column ``is_home`` is true for the build side and false for the probe side. A cell
    with too many rows on either side is split into a grid: each side is salted into buckets by a
    hash of ``key_column``, and each row is replicated to every bucket of the other side. No tile is
    therefore much larger than the limits, regardless of skew.
    """
    is_build = F.col("is_home")
    grid_sizes = df.groupBy(*cell_columns).agg(
        F.ceil(F.count_if(is_build) / max_build_rows).alias("home_parts"),
        F.ceil(F.count_if(~is_build) / max_probe_rows).alias("guest_parts"),
    )
    df = join_statistics(
        df, grid_sizes.filter(F.greatest("home_parts", "guest_parts") > 1), cell_columns
    )
    build_buckets = F.greatest("home_parts", F.lit(1))
    probe_buckets = F.greatest("guest_parts", F.lit(1))
    # The input partition id spreads out exact duplicates and is stable across task retries.
    salt = F.xxhash64(key_column, F.spark_partition_id())
    salted = df.withColumn(
        "own", F.pmod(salt, F.when(is_build, build_buckets).otherwise(probe_buckets))
    )
    other_buckets = F.sequence(
        F.lit(0), F.when(is_build, probe_buckets).otherwise(build_buckets) - 1
    )
    bucket = F.col("own")
    other_bucket = F.col("other")
    return (
        salted.withColumn("other", F.explode(other_buckets))
        .withColumn(
            "tile",
            F.when(is_build, bucket * probe_buckets + other_bucket).otherwise(
                other_bucket * probe_buckets + bucket
            ),
        )
        .drop("own", "other", "home_parts", "guest_parts")
        .groupBy(*cell_columns, "tile")
    )


def split_tile_sides(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    return tile.filter(tile["is_home"]), tile.filter(pc.invert(tile["is_home"]))
