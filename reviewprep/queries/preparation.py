"""The feature preparation pipeline, its variants and its audit reports."""

from pyspark.sql import DataFrame, SparkSession

from reviewprep.plans import audit, frozen, preparation, steps
from reviewprep.plans.statistics import QuarterlyStatistics, split_statistics
from reviewprep.schemas import RAW_COLUMNS, SPLIT, TEXT_COLUMNS
from reviewprep.scratch import result_path
from reviewprep.sources.lookups import Lookups
from reviewprep.sources.tables import (
    read_reviews,
    read_reviews_and_lookups,
    overwrite_table,
)


def prepare_reviews(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the twelve model-ready features of every usable review."""
    return preparation.prepare(*_read_inputs(spark, table_dir))


def feature_projection(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the prepared reviews without text columns, for models that need numeric input."""
    return prepare_reviews(spark, table_dir).drop(*TEXT_COLUMNS)


def split_missing_policy(spark: SparkSession, table_dir: str) -> DataFrame:
    """Clean reviews, drop incomplete train rows and impute other splits, before lookup checks."""
    cleaned = steps.clean_reviews(read_reviews(spark, table_dir, for_cleaning=True))
    return preparation.apply_missing_policy(cleaned).select(SPLIT, *RAW_COLUMNS)


def prepare_reviews_approx(spark: SparkSession, table_dir: str) -> DataFrame:
    """Prepare features using estimated length caps, and include the caps in the output."""
    return preparation.prepare_with_estimated_caps(*_read_inputs(spark, table_dir))


def prepare_with_train_statistics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Prepare all splits with train statistics, so identical reviews get identical features."""
    return frozen.prepare_with_train_statistics(*_read_inputs(spark, table_dir))


def prepare_with_product_fills(spark: SparkSession, table_dir: str) -> DataFrame:
    """Prepare features after imputing missing values per product, which retains more rows."""
    return preparation.prepare_with_product_fills(*_read_inputs(spark, table_dir))


def prepare_labelled_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Publish the features with their label and lookup names, and return the stored table."""
    reviews, lookups = _read_inputs(spark, table_dir)
    return preparation.publish_labelled_table(
        reviews, lookups, result_path(spark, "labelled")
    )


def fitted_split_statistics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Save and return the modes and percentiles used to prepare each split."""
    statistics = split_statistics(*_read_inputs(spark, table_dir))
    return overwrite_table(statistics, result_path(spark, "split-statistics"))


def refresh_split_statistics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Refresh and return each split's statistics as of the end of every ingestion quarter."""
    statistics = QuarterlyStatistics(spark, result_path(spark, "quarterly-statistics"))
    statistics.refresh(*_read_inputs(spark, table_dir))
    return statistics.read()


def dropped_reviews(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quarantine the reviews dropped during preparation and return their ids and drop reasons."""
    dropped = audit.dropped_reviews(*read_reviews_and_lookups(spark, table_dir))
    return overwrite_table(dropped, result_path(spark, "dropped-reviews")).select(
        SPLIT, "_c0", "product_id", "marketplace_id", "product_category_id", "reason"
    )


def missing_report_by_stage(spark: SparkSession, table_dir: str) -> DataFrame:
    """Report missing values and dropped rows at each preparation stage."""
    return audit.missing_by_stage(*read_reviews_and_lookups(spark, table_dir))


def usable_reviews_by_marketplace(spark: SparkSession, table_dir: str) -> DataFrame:
    """Report usable reviews and their mean scaled body length per split and marketplace."""
    return audit.usable_by_marketplace(*_read_inputs(spark, table_dir))


def compare_split_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Measure each split's feature drift from train, to check whether per-split fitting is safe."""
    return audit.distance_from_train(*_read_inputs(spark, table_dir))


def helpful_rate_by_feature(spark: SparkSession, table_dir: str) -> DataFrame:
    """Report how the share of helpful reviews varies with each prepared feature."""
    return audit.helpful_rates(*_read_inputs(spark, table_dir))


def _read_inputs(spark: SparkSession, table_dir: str) -> tuple[DataFrame, Lookups]:
    return read_reviews_and_lookups(spark, table_dir, for_cleaning=True)
