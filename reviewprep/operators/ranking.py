"""Compute exact ROC AUC without a self-join or a single-task sort of each group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewprep.functions.names import quoted_columns, named
from reviewprep.scratch import checkpoint


def area_under_roc(
    df: DataFrame, score_col: str, label_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute AUC per group: the fraction of positive-negative pairs that are ranked correctly.

    Ties count as 0.5, and ``auc`` is null for groups with only one class. Rows with a null score
    or label are excluded.

    Rows are counted per score, and the counts are range-partitioned. Pairs are then summed within
    each partition, and across partitions using the partition totals.
    """
    group_cols = quoted_columns(by)
    is_positive = named(label_col)
    counts = (
        df.filter(named(score_col).isNotNull() & is_positive.isNotNull())
        .groupBy(*group_cols, named(score_col).alias("_score"))
        .agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
        )
        .withColumn("wins", F.col("positives") / 2 * F.col("negatives"))
    )
    # Checkpoint to avoid recomputing the input when Spark samples it for range boundaries.
    partitioned = (
        checkpoint(counts)
        .repartitionByRange(*group_cols, "_score")
        .withColumn("_range", F.spark_partition_id())
    )
    totals = _merge_partial_counts(
        _merge_partial_counts(partitioned, [*by, "_range"], "_score"), by, "_range"
    )
    n_pairs = F.col("positives").cast("double") * F.col("negatives")
    return totals.select(*group_cols, F.try_divide("wins", n_pairs).alias("auc"))


def _merge_partial_counts(
    partial_counts: DataFrame, by: Sequence[str], order_col: str
) -> DataFrame:
    """Sum partial counts, adding each row's positives times all preceding negatives to ``wins``."""
    group_cols = quoted_columns(by)
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_negatives = F.sum("negatives").over(window) - F.col("negatives")
    concordant_pairs = (
        F.col("wins") + F.col("positives").cast("double") * preceding_negatives
    )
    return (
        partial_counts.withColumn("wins", concordant_pairs)
        .groupBy(group_cols)
        .agg(*[F.sum(name).alias(name) for name in ("positives", "negatives", "wins")])
    )
