"""Streaming reports that update incrementally as reviews arrive.

No watermark is used, because rows must be counted however late they arrive. State remains small:
one row per split and calendar day or week.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewprep.functions.features import week_start
from reviewprep.operators.profiling import missing_report
from reviewprep.plans.enrichment import known_flag_name, mark_known_ids
from reviewprep.plans.steps import clean_reviews
from reviewprep.schemas import KEY_COLUMNS, RAW_COLUMNS, SPLIT
from reviewprep.sources.keyed_table import KeyedTable
from reviewprep.sources.lookups import Lookups
from reviewprep.streaming.jobs import (
    SMALL_STATE_SETTINGS,
    StreamJob,
    table_path,
    create_upsert_job,
)


def daily_missing_report(reviews: DataFrame, folder: str) -> StreamJob:
    """Count nulls in each raw column by split and load date to detect faulty exports."""
    load_day = F.col("loaded_at").cast("date").alias("load_day")
    raw_df = reviews.select(SPLIT, load_day, *RAW_COLUMNS)
    keys = [SPLIT, "load_day", "column_name"]
    report = missing_report(raw_df, [SPLIT, "load_day"]).select(
        *keys, "n_rows", "n_missing"
    )
    table = KeyedTable(reviews.sparkSession, table_path(folder), keys)
    return create_upsert_job(report, folder, table, SMALL_STATE_SETTINGS)


def weekly_usable_reviews(
    reviews: DataFrame, lookups: Lookups, folder: str, late_after_days: int = 14
) -> StreamJob:
    """Count total, usable and late-arriving reviews by split and week of the review date.

    Weeks start on Sunday, and reviews without a date are excluded. A review is usable for training
    if its title and body are non-empty after cleaning and both its ids exist in the lookup tables.
    """
    review_date = F.col("review_date")
    is_usable = F.col("lacks").isNull()
    for key in KEY_COLUMNS:
        is_usable &= F.col(known_flag_name(key))
    is_late = F.datediff(F.col("loaded_at").cast("date"), review_date) > late_after_days
    weekly_counts = (
        mark_known_ids(clean_reviews(reviews.filter(review_date.isNotNull())), lookups)
        .groupBy(SPLIT, week_start(review_date).alias("week_start"))
        .agg(
            F.count("*").alias("n_reviews"),
            F.count_if(is_usable).alias("n_usable"),
            F.count_if(is_late).alias("n_late"),
        )
    )
    table = KeyedTable(reviews.sparkSession, table_path(folder), [SPLIT, "week_start"])
    return create_upsert_job(weekly_counts, folder, table, SMALL_STATE_SETTINGS)
