"""Measure distribution drift between each group and a baseline group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewprep.functions.names import quoted_columns, named
from reviewprep.operators.frequencies import COLUMN_NAME, N_ROWS, tally


def distribution_distances(
    df: DataFrame,
    group_column: str,
    baseline: object,
    categorical: Sequence[str] = (),
    ordered: Sequence[str] = (),
) -> DataFrame:
    """Compute a ``distance`` from 0 to 1 per ``column_name`` and non-baseline group.

    Uses total variation distance for ``categorical`` columns and Kolmogorov-Smirnov distance for
    ``ordered`` ones. The result is empty if the baseline is empty. Windows run over histograms
    rather than input rows, so columns should have low cardinality, such as codes, flags or lengths.
    """
    columns = [*categorical, *ordered]
    values = quoted_columns(columns)
    is_baseline = named(group_column).eqNullSafe(baseline)
    group_count = F.col(N_ROWS)
    count_if_baseline = F.when(is_baseline, group_count).otherwise(0)
    column_window = Window.partitionBy(COLUMN_NAME)
    group_window = Window.partitionBy(COLUMN_NAME, named(group_column))

    histograms = (
        tally(df, columns, [group_column])
        .withColumns(
            {
                "base_at": F.sum(count_if_baseline).over(
                    Window.partitionBy(COLUMN_NAME, *values)
                ),
                "base_up_to": F.sum(count_if_baseline).over(
                    column_window.orderBy(values)
                ),
                "base_total": F.sum(count_if_baseline).over(column_window),
                "own_up_to": F.sum(group_count).over(group_window.orderBy(values)),
                "own_total": F.sum(group_count).over(group_window),
            }
        )
        .filter(~is_baseline & (F.col("base_total") > 0))
    )
    base_count, base_cumsum, base_total, group_cumsum, group_total = quoted_columns(
        ["base_at", "base_up_to", "base_total", "own_up_to", "own_total"]
    )

    # Baseline-only values have no row here; they account for the remaining probability mass.
    baseline_only_mass = (F.max(base_total) - F.sum(base_count)) / F.max(base_total)
    total_variation = (
        F.sum(F.abs(group_count / group_total - base_count / base_total))
        + baseline_only_mass
    ) / 2

    # A group's empirical CDF is constant between its observed values, so the maximum difference
    # occurs at one of them or just before it.
    cdf_diff_at = group_cumsum / group_total - base_cumsum / base_total
    cdf_diff_before = (group_cumsum - group_count) / group_total - (
        base_cumsum - base_count
    ) / base_total
    ks_distance = F.max(F.greatest(F.abs(cdf_diff_at), F.abs(cdf_diff_before)))

    distance = F.when(F.col(COLUMN_NAME).isin(list(ordered)), ks_distance).otherwise(
        total_variation
    )
    return histograms.groupBy(named(group_column), COLUMN_NAME).agg(
        F.least(distance, F.lit(1.0)).alias("distance")
    )
