"""Equi-joins that check table size before broadcasting and salt hot keys when shuffling.

Null keys never match, as in SQL. The left side's columns come first, in their original order.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegralType,
    MapType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from reviewprep.functions.names import quoted_columns, named
from reviewprep.operators.sizes import (
    bytes_in_memory,
    row_overhead,
    estimate_size_bytes,
)
from reviewprep.scratch import checkpoint_with_aggregate

_log = logging.getLogger(__name__)

BROADCAST_LIMIT_SETTING = "spark.reviewprep.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Target bytes per task when measuring a table's size, so that a small table needs no shuffle.
_MEASURED_BYTES_PER_TASK = 4 * 1024 * 1024

# Salt buckets for a hot key are sized so that this many fill an average shuffle partition.
_SALTS_PER_PARTITION = 8

# A key with at most this many input and output rows combined is never worth salting.
_LIGHT_LOAD = 32

_LEFT_JOIN_TYPES = ("left", "left_semi", "left_anti")


@dataclass(frozen=True)
class JoinSide:
    """The right side of a join, with its estimated in-memory size in bytes.

    ``most_per_key`` is the maximum number of rows per join key, if it has been measured.
    """

    frame: DataFrame
    n_bytes: int
    most_per_key: int = 1

    @classmethod
    def stored(cls, df: DataFrame, keys: Sequence[str] = ()) -> "JoinSide":
        """Measure a table by scanning it. The optimizer's estimate can only rule out a broadcast."""
        n_bytes = estimate_size_bytes(df)
        if n_bytes > _broadcast_limit(df):
            return cls(df, n_bytes)
        coalesced_df = df.coalesce(1 + n_bytes // _MEASURED_BYTES_PER_TASK)
        grouped = (
            coalesced_df.groupBy(_key_hash(df, keys))
            if keys
            else coalesced_df.groupBy()
        )
        n_rows = F.count_if(_keys_not_null(keys)) if keys else F.lit(1)
        key_stats = grouped.agg(
            bytes_in_memory(df.schema).alias("bytes"), n_rows.alias("rows")
        )
        ((n_bytes, max_rows_per_key),) = key_stats.agg(
            F.sum("bytes"), F.max("rows")
        ).collect()
        return cls(df, n_bytes or 0, max_rows_per_key or 0)

    @classmethod
    def computed(cls, df: DataFrame) -> "JoinSide":
        """Checkpoint an aggregate and measure its size, since it has no file statistics."""
        return cls(*checkpoint_with_aggregate(df, bytes_in_memory(df.schema)))

    @classmethod
    def local(cls, spark: SparkSession, table: pa.Table) -> "JoinSide":
        """Create a join side from an Arrow table on the driver, such as a file listing."""
        overhead = table.num_rows * row_overhead(table.num_columns)
        return cls(spark.createDataFrame(table), table.nbytes + overhead)

    @property
    def is_empty(self) -> bool:
        return self.n_bytes == 0

    @property
    def fits_broadcast(self) -> bool:
        return self.n_bytes <= _broadcast_limit(self.frame)


def join(
    left: DataFrame,
    right: DataFrame | JoinSide,
    keys: Sequence[str],
    how: str = "inner",
    row_counts: DataFrame | None = None,
) -> DataFrame:
    """Join on shared ``keys``, using a broadcast if ``right`` is small and a salted shuffle if not.

    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'. Both sides may have duplicate keys; if
    the fan-out creates a hot key, even a small right side is shuffled. A shuffle join first counts
    the left rows per key, unless ``row_counts`` supplies the key columns followed by that count.
    """
    if how != "inner" and how not in _LEFT_JOIN_TYPES:
        raise ValueError(f"Unsupported join type {how!r}")
    is_semi_or_anti = how in ("left_semi", "left_anti")
    if isinstance(right, DataFrame):
        right = JoinSide.stored(right, () if is_semi_or_anti else keys)
    if _key_types(left, keys) != _key_types(right.frame, keys):
        raise ValueError(
            f"The keys {', '.join(keys)} have different types on the two sides"
        )
    # Without a hint, Spark would still broadcast a large table whose size it underestimates.
    hinted_right = right.frame.hint("broadcast" if right.fits_broadcast else "merge")
    # A stream's keys cannot be profiled in advance; its micro-batch size bounds each shuffle.
    if left.isStreaming or (right.fits_broadcast and right.most_per_key <= _LIGHT_LOAD):
        return _equi_join(left, hinted_right, keys, how)

    _log.info(
        "Looking for hot keys in the join on %s with %d bytes", keys, right.n_bytes
    )
    right_df = (
        right.frame.select(quoted_columns(keys)).distinct()
        if is_semi_or_anti
        else right.frame
    )
    if row_counts is None:
        row_counts = left.select(*quoted_columns(keys), F.lit(1))
    hot_keys = _find_hot_keys(row_counts, right_df, keys, how)
    is_many_to_many = hot_keys.agg(F.max("_multiplies")).first()[0]
    if is_many_to_many is None or (right.fits_broadcast and not is_many_to_many):
        return _equi_join(left, hinted_right, keys, how)
    return _salted_join(left, right_df, keys, how, hot_keys, is_many_to_many)


def join_statistics(
    df: DataFrame,
    statistics: DataFrame,
    by: Sequence[str],
    needed: Column | None = None,
    n_needed: str | None = None,
) -> DataFrame:
    """Left join ``statistics``, an aggregate with one row per group, onto ``df``.

    Rows whose group has no statistics get nulls. If the statistics are too large to broadcast,
    only rows matching ``needed`` are shuffled, and the others get nulls too. ``n_needed`` names a
    statistics column with an approximate count of the matching rows, which saves a pass over them;
    it is excluded from the result.
    """
    count_columns = [] if n_needed is None else [n_needed]
    if not by:
        return df.withColumns(_collect_as_literals(statistics.drop(*count_columns)))
    checkpointed = JoinSide.computed(statistics)
    right = JoinSide(checkpointed.frame.drop(*count_columns), checkpointed.n_bytes)
    row_counts = (
        checkpointed.frame.select(quoted_columns([*by, *count_columns]))
        if count_columns
        else None
    )
    if needed is None or right.fits_broadcast:
        return join(df, right, by, "left", row_counts)
    joined_df = join(df.filter(needed), right, by, "left", row_counts)
    return joined_df.unionByName(
        df.filter(~needed.eqNullSafe(True)), allowMissingColumns=True
    )


def _collect_as_literals(statistics: DataFrame) -> dict[str, Column]:
    """Collect the single row of a global aggregate as typed literals."""
    (row,) = statistics.collect()

    def to_literal(field: StructField, value: object) -> Column:
        if value is not None and isinstance(field.dataType, TimestampNTZType):
            value = str(
                value
            )  # As a datetime it would be shifted by the local time zone.
        return F.lit(value).cast(field.dataType)

    return {
        field.name: to_literal(field, value)
        for field, value in zip(statistics.schema, row)
    }


def _broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
    )


def _key_types(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the join key types, widening integers to bigint so equal keys have the same hash."""
    types = [df.schema[key].dataType for key in keys]
    return [
        "bigint" if isinstance(dtype, IntegralType) else dtype.simpleString()
        for dtype in types
    ]


def _typed_keys(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    types = _key_types(df, keys)
    return [
        key.cast(dtype) if dtype == "bigint" else key
        for key, dtype in zip(quoted_columns(keys), types)
    ]


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.xxhash64(*_typed_keys(df, keys))


def _keys_not_null(keys: Sequence[str]) -> Column:
    return F.least(F.lit(True), *[key.isNotNull() for key in quoted_columns(keys)])


def _equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    n_partitions: int | None = None,
) -> DataFrame:
    """Join like ``left.join(right, keys)``, but without moving the key columns to the front."""
    key_aliases = {key: f"{_unused_prefix(left, right)}right_{key}" for key in keys}
    right = right.withColumnsRenamed(key_aliases)
    left_keys = _typed_keys(left, keys)
    right_keys = _typed_keys(right, list(key_aliases.values()))
    if n_partitions is not None:
        left, right = left.repartition(n_partitions, *left_keys), right.repartition(
            n_partitions, *right_keys
        )
    conditions = [
        left_key == right_key for left_key, right_key in zip(left_keys, right_keys)
    ]
    return left.join(right, conditions, how).drop(*key_aliases.values())


def _unused_prefix(*dfs: DataFrame) -> str:
    """Return an underscore prefix that no existing column starts with, for temporary columns."""
    names = [name for df in dfs for name in df.columns]
    return "_" * (1 + max(len(name) - len(name.lstrip("_")) for name in names))


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _find_hot_keys(
    row_counts: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Return each hot ``_key_hash`` with its salt counts, ``_left_cuts`` and ``_right_cuts``.

    A key is hot if it would overload a task. Its load is its input plus output row count, so
    moderate counts on both sides can make it hot. The null key can be hot as well. There are at
    most a few hot keys per shuffle partition at any data size, and retried tasks see the same ones.
    """
    left_count = F.col("ours")
    right_count = F.col("theirs")
    load = F.col("load")
    non_null_right = right.filter(_keys_not_null(keys))
    key_loads = (
        row_counts.select(_key_hash(row_counts, keys), row_counts[len(keys)], F.lit(0))
        .union(non_null_right.select(_key_hash(right, keys), F.lit(0), F.lit(1)))
        .toDF("_key_hash", "ours", "theirs")
        .groupBy("_key_hash")
        .agg(F.sum(left_count).alias("ours"), F.sum(right_count).alias("theirs"))
        .withColumn(
            "load", left_count.cast("double") * right_count + left_count + right_count
        )
        # Low-load keys only contribute to the total, so aggregate them into one row.
        .groupBy(F.when(load > _LIGHT_LOAD, F.col("_key_hash")).alias("_key_hash"))
        .agg(*[F.sum(name).alias(name) for name in ("ours", "theirs", "load")])
    )
    key_loads, total_load = checkpoint_with_aggregate(key_loads, F.sum(load))
    n_salts = F.ceil(
        load * _shuffle_partitions(right) * _SALTS_PER_PARTITION / max(total_load, 1)
    )
    # Salting the sides proportionally minimizes replication. Only an inner join can salt the right.
    n_left_salts = F.least(n_salts, left_count)
    n_right_salts = F.lit(1)
    if how == "inner":
        n_left_salts = F.least(
            n_left_salts,
            F.ceil(F.sqrt(F.try_divide(n_salts * left_count, right_count))),
        )
        n_right_salts = F.least(
            F.ceil(n_salts / F.greatest(n_left_salts, F.lit(1))), right_count
        )
    return key_loads.filter(F.isnotnull("_key_hash") & (n_salts > 2)).select(
        "_key_hash",
        n_left_salts.alias("_left_cuts"),
        n_right_salts.alias("_right_cuts"),
        (F.least(left_count, right_count) > 1).alias("_multiplies"),
    )


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: DataFrame,
    is_many_to_many: bool,
) -> DataFrame:
    """Join by salting each side's hot keys and replicating their rows for the other side's salts."""
    prefix = _unused_prefix(left, right)
    hot_keys = hot_keys.toDF(*[prefix + name for name in hot_keys.columns])
    key_hash = f"{prefix}_key_hash"
    row_hash = f"{prefix}_content"

    def add_salts(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        n_salts, n_other_salts = (
            F.greatest(f"{side}_cuts", F.lit(1)) for side in (this_side, other_side)
        )
        annotated_df = (
            df.withColumn(key_hash, _key_hash(df, keys))
            .join(F.broadcast(hot_keys), key_hash, "left")
            .withColumn(row_hash, F.when(n_salts > 1, content_hash(df)).otherwise(0))
        )
        # Both salts are deterministic across task retries. The hash salt keeps exact duplicates from
        # one input partition together, which is harmless unless the join is many-to-many. In that
        # case, assign salts round-robin after sorting, so they do not depend on input row order.
        salt = F.xxhash64(row_hash, F.spark_partition_id())
        if is_many_to_many:
            annotated_df = annotated_df.sortWithinPartitions(key_hash, row_hash)
            salt = F.monotonically_increasing_id() + F.hash(F.spark_partition_id())
        return (
            annotated_df.withColumn(f"{this_side}_piece", F.pmod(salt, n_salts))
            .withColumn(
                f"{other_side}_piece",
                F.explode(F.sequence(F.lit(0), n_other_salts - 1)),
            )
            .drop(row_hash, *hot_keys.columns)
        )

    sides = [f"{prefix}_left", f"{prefix}_right"]
    left = add_salts(left, *sides)
    right = add_salts(right, *reversed(sides))
    salt_columns = [f"{side}_piece" for side in sides]
    # AQE sizes partitions by their input, and would coalesce ones that produce far more output.
    n_partitions = _shuffle_partitions(left) if is_many_to_many else None
    return _equi_join(
        left, right.hint("merge"), [*keys, *salt_columns], how, n_partitions
    ).drop(*salt_columns)


def content_hash(df: DataFrame) -> Column:
    """Hash the whole row. Spark's hash skips nulls and rejects maps, so encode both explicitly."""
    nested_types = (ArrayType, MapType, StructType, VariantType)
    values = [
        (
            F.to_json(named(field.name))
            if isinstance(field.dataType, nested_types)
            else named(field.name)
        )
        for field in df.schema
    ]
    return F.xxhash64(*values, *[value.isNull() for value in values])
