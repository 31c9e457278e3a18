"""Distinguish groups that fit in a single task from those that must stay distributed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewprep.functions.names import quoted_columns, named, unique_column_name
from reviewprep.operators.joins import join_statistics
from reviewprep.scratch import checkpoint_with_aggregate

# Hash buckets per shuffle partition. Counting rows by bucket avoids shuffling every key.
_BUCKETS_PER_PARTITION = 512

# A bucket above this multiple of the average row count is assumed to contain a large group.
_SKEW_FACTOR = 4


def mark_small_groups(
    df: DataFrame, by: Sequence[str], flag_column: str, max_rows: int
) -> DataFrame:
    """Flag small groups in ``flag_column``, which is constant per group and null if a key is null.

    A small group has at most ``max_rows`` rows and is under 1% of an average shuffle partition.
    A group in an oversized hash bucket is never flagged as small, regardless of its own size.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = n_partitions * _BUCKETS_PER_PARTITION
    keys = quoted_columns(by)
    bucket_column = unique_column_name(df, f"{flag_column}_bucket")
    keys_not_null = F.least(F.lit(True), *[key.isNotNull() for key in keys])
    bucketed_df = df.withColumn(
        bucket_column, F.when(keys_not_null, F.pmod(F.xxhash64(*keys), n_buckets))
    )
    bucket_sizes = bucketed_df.filter(keys_not_null).groupBy(bucket_column).count()
    bucket_sizes, n_rows = checkpoint_with_aggregate(bucket_sizes, F.sum("count"))
    threshold = min(max_rows, _SKEW_FACTOR * n_rows / n_buckets)
    oversized_buckets = bucket_sizes.filter(F.col("count") > threshold).select(
        bucket_column, F.lit(False).alias(flag_column)
    )
    return (
        join_statistics(bucketed_df, oversized_buckets, [bucket_column])
        .withColumn(
            flag_column,
            F.when(keys_not_null, F.coalesce(named(flag_column), F.lit(True))),
        )
        .drop(bucket_column)
    )
