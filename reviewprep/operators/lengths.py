"""Compute text length percentiles (in code points) and scale lengths by a percentile cap.

Exact percentiles come from a frequency table of lengths. It stays small at any scale, because n
distinct lengths require n * n / 2 characters of text. Null texts have no length and are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewprep.functions.features import capped_ratio
from reviewprep.functions.names import quoted_columns, named
from reviewprep.operators.frequencies import COLUMN_NAME, N_ROWS, percentile_of, tally
from reviewprep.operators.joins import join_statistics
from reviewprep.operators.sketches import merge_bucket, merged_quantile, quantile_sketch


def length_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percents: Sequence[int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``n_texts`` and exact length percentiles (e.g. ``p95``) per group and column."""
    lengths = df.withColumns({name: F.length(named(name)) for name in columns})
    counts = tally(lengths, columns, by).withColumn(
        "_length", F.coalesce(*quoted_columns(columns))
    )
    n_texts = F.sum(F.when(F.col("_length").isNotNull(), F.col(N_ROWS)).otherwise(0))
    return (
        counts.groupBy(*quoted_columns(by), COLUMN_NAME)
        .agg(
            n_texts.alias("n_texts"),
            percentile_of("_length", [percent / 100 for percent in percents]).alias(
                "_found"
            ),
        )
        .withColumns(
            {f"p{percent}": F.col("_found")[i] for i, percent in enumerate(percents)}
        )
        .drop("_found")
    )


def approx_length_percentiles(
    df: DataFrame,
    column: str,
    percents: Sequence[int],
    by: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Return ``approx_length`` per group and ``percent``, within the relative ``rank_error``."""
    group_cols = quoted_columns(by)
    quantiles = merged_quantile("_sketch", [percent / 100 for percent in percents])
    return (
        df.filter(named(column).isNotNull())
        .select(*group_cols, merge_bucket(), F.length(named(column)).alias("_length"))
        .groupBy(*group_cols, "_lane")
        .agg(
            F.count("*").alias("n_texts"),
            quantile_sketch("_length", rank_error).alias("_sketch"),
        )
        .groupBy(group_cols)
        .agg(
            F.sum("n_texts").alias("n_texts"),
            quantiles.cast("array<int>").alias("_found"),
        )
        .select(
            *group_cols,
            "n_texts",
            F.posexplode("_found").alias("_index", "approx_length"),
        )
        .withColumn("percent", F.lit(list(percents))[F.col("_index")])
        .select(*group_cols, "percent", "n_texts", "approx_length")
    )


def with_lengths(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_length`` for each text column."""
    return df.withColumns({f"{name}_length": F.length(named(name)) for name in columns})


def scale_lengths(
    df: DataFrame,
    length_columns: Sequence[str],
    fraction: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Divide each length column by its group's exact percentile, capping the result at 1."""
    cap_names = {name: f"_cap_{name}" for name in length_columns}
    caps = (
        tally(df, length_columns, by)
        .groupBy(quoted_columns(by))
        .agg(
            *[
                percentile_of(name, fraction).alias(cap)
                for name, cap in cap_names.items()
            ]
        )
    )
    return (
        join_statistics(df, caps, by)
        .withColumns(
            {n: capped_ratio(named(n), named(cap)) for n, cap in cap_names.items()}
        )
        .drop(*cap_names.values())
    )
