"""Streaming queries, each run until all available reviews are processed."""

from pyspark.sql import DataFrame, SparkSession

from reviewprep.scratch import result_path
from reviewprep.sources.tables import (
    read_lookup_tables,
    read_reviews_and_lookups,
    stream_reviews,
)
from reviewprep.streaming.current import current_reviews
from reviewprep.streaming.features import prepare_arrivals, score_review_stream
from reviewprep.streaming.products import product_modes
from reviewprep.streaming.reports import daily_missing_report, weekly_usable_reviews


def stream_missing_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count missing values per split and load date."""
    review_stream = stream_reviews(spark, table_dir)
    return daily_missing_report(
        review_stream, result_path(spark, "daily-missing")
    ).catch_up()


def stream_weekly_usable(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count total, usable and late-arriving reviews per split and review week."""
    review_stream = stream_reviews(spark, table_dir)
    lookups = read_lookup_tables(spark, table_dir)
    output_dir = result_path(spark, "weekly-usable")
    return weekly_usable_reviews(review_stream, lookups, output_dir).catch_up()


def stream_product_modes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute each product's most frequent parent, title and category for use in imputation."""
    review_stream = stream_reviews(spark, table_dir)
    return product_modes(review_stream, result_path(spark, "product-modes")).catch_up()


def stream_upsert_reviews(spark: SparkSession, table_dir: str) -> DataFrame:
    """Upsert incoming reviews and return the latest cleaned version of each."""
    review_stream = stream_reviews(spark, table_dir)
    return current_reviews(
        review_stream, result_path(spark, "current-reviews")
    ).catch_up()


def stream_prepare_reviews(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute features for non-train reviews using fixed statistics fitted on the train split."""
    history, lookups = read_reviews_and_lookups(spark, table_dir, for_cleaning=True)
    output_dir = result_path(spark, "arrival-features")
    return prepare_arrivals(
        stream_reviews(spark, table_dir), history, lookups, output_dir
    ).catch_up()


def stream_score_helpfulness(spark: SparkSession, table_dir: str) -> DataFrame:
    """Predict the probability that each non-train review is helpful, using a saved model."""
    history, lookups = read_reviews_and_lookups(spark, table_dir, for_cleaning=True)
    output_dir = result_path(spark, "arrival-scores")
    return score_review_stream(
        stream_reviews(spark, table_dir), history, lookups, output_dir
    ).catch_up()
