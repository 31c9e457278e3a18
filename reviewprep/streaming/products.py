"""Incrementally maintain each product's most frequent parent, title and category."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewprep.operators.frequencies import (
    has_non_null_value,
    mode_struct,
    tally,
    total_count,
)
from reviewprep.operators.imputation import empty_to_null
from reviewprep.plans.products import CATEGORY, PARENT, PRODUCT, TITLE
from reviewprep.sources.keyed_table import KeyedTable
from reviewprep.streaming.jobs import (
    LARGE_STATE_SETTINGS,
    StreamJob,
    table_path,
    create_upsert_job,
)

_MODE_COLUMNS = (PARENT, TITLE, CATEGORY)
_COUNTED_COLUMNS = (*_MODE_COLUMNS, "review")


def product_modes(reviews: DataFrame, folder: str) -> StreamJob:
    """Maintain one row per product with its ``n_reviews`` and three modes, ignoring null and ''.

    State is keyed by product and value, so a product with many distinct titles does not cause skew.
    Counts only increase, so a new mode is always among the values updated by a batch. The table
    stores each mode with its count and compares it with the most frequent updated value.
    """
    valid_df = empty_to_null(reviews.filter(F.col(PRODUCT) != ""), [TITLE])
    # Count a constant column alongside the values to get each product's review count.
    counts = tally(
        valid_df.withColumn("review", F.lit(True)), _COUNTED_COLUMNS, [PRODUCT]
    )
    table = KeyedTable(
        reviews.sparkSession, table_path(folder), [PRODUCT], _merge_product_modes
    )

    def read_table() -> DataFrame:
        return table.read().withColumns(
            {name: F.col(name)["value"] for name in _MODE_COLUMNS}
        )

    job = create_upsert_job(
        counts.filter(has_non_null_value(_COUNTED_COLUMNS)),
        folder,
        table,
        LARGE_STATE_SETTINGS,
        _compute_product_modes,
    )
    return replace(job, read=read_table)


def _compute_product_modes(changed_counts: DataFrame) -> DataFrame:
    return changed_counts.groupBy(PRODUCT).agg(
        total_count("review").alias("n_reviews"),
        *[mode_struct(name).alias(name) for name in _MODE_COLUMNS]
    )


def _merge_product_modes(stored: DataFrame) -> DataFrame:
    return stored.groupBy(PRODUCT).agg(
        F.max("n_reviews").alias("n_reviews"),
        *[F.min(name).alias(name) for name in _MODE_COLUMNS]
    )
