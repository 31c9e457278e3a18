"""Leave-one-out accuracy of mode imputation, computed from value counts.

Holding out a row decrements its value's count. The prediction is then correct only if that value
is the mode and still ranks above the runner-up. A group's top two values therefore determine the
result for every held-out row, so no self-join is needed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewprep.functions.names import quoted_columns, named
from reviewprep.operators.frequencies import (
    COLUMN_NAME,
    N_ROWS,
    has_non_null_value,
    rank_values,
    roll_up_counts,
    tally,
)
from reviewprep.scratch import stage


def backtest_modes(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], subgroup: str
) -> DataFrame:
    """Compare the leave-one-out accuracy of ``by`` group modes and ``subgroup`` modes.

    Returns one row per group and ``column_name``. Of the ``n_known`` non-null rows, the group mode
    predicts ``n_group_hits`` correctly. Subgroup modes make ``n_subgroup_guesses`` predictions, of
    which ``n_subgroup_hits`` are correct. Rows with a null subgroup get no subgroup prediction.
    """
    subgroup_counts = stage(tally(df, columns, [*by, subgroup]), "subgroup-counts")
    has_subgroup = named(subgroup).isNotNull()
    n_known = F.when(has_non_null_value(columns), F.col(N_ROWS))
    keys = quoted_columns([*by, COLUMN_NAME])

    non_null_counts = subgroup_counts.select(
        *keys,
        n_known.alias("n_known"),
        F.when(has_subgroup, n_known).alias("n_subgroup_guesses")
    )
    group_hits = _count_correct_predictions(
        roll_up_counts(subgroup_counts, columns, by), columns, by
    ).select(*keys, F.col("hits").alias("n_group_hits"))
    subgroup_hits = _count_correct_predictions(
        subgroup_counts.filter(has_subgroup), columns, [*by, subgroup]
    ).select(
        *keys,
        F.col("hits").alias("n_subgroup_hits"),
        (-F.col("alone")).alias("n_subgroup_guesses")
    )
    metric_columns = (
        "n_known",
        "n_group_hits",
        "n_subgroup_guesses",
        "n_subgroup_hits",
    )
    return (
        non_null_counts.unionByName(group_hits, allowMissingColumns=True)
        .unionByName(subgroup_hits, allowMissingColumns=True)
        .groupBy(keys)
        .agg(
            *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metric_columns]
        )
    )


def _count_correct_predictions(
    counts: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Count correct predictions per group and column. ``alone`` is 1 if only one row is non-null."""
    is_mode = F.col("place") == 1
    remaining_count = F.col(N_ROWS) - is_mode.cast("int")
    prediction = F.min(
        F.struct(-remaining_count, *quoted_columns(columns), is_mode.alias("_leads"))
    )
    return (
        rank_values(counts, columns, 2, by)
        .groupBy(quoted_columns([*by, COLUMN_NAME]))
        .agg(
            F.when(prediction["_leads"] & (F.max(N_ROWS) > 1), F.max(N_ROWS)).alias(
                "hits"
            ),
            (F.sum(N_ROWS) == 1).cast("long").alias("alone"),
        )
    )
