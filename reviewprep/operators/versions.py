"""Deduplicate records by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewprep.functions.names import quoted_columns


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the top row for each key, sorted by ``order_by`` descending with nulls last.

    Spark applies the rank limit before the shuffle, so each task sends at most one row per key,
    regardless of the number of duplicates.
    """
    window = Window.partitionBy(quoted_columns(keys)).orderBy(
        [column.desc_nulls_last() for column in quoted_columns(order_by)]
    )
    ranked = df.withColumn("_rank", F.row_number().over(window))
    return ranked.filter(F.col("_rank") == 1).drop("_rank")
