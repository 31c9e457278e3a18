"""Profiling queries for the raw tables: missing values, frequent values and distinct counts."""

from pyspark.sql import DataFrame, SparkSession

from reviewprep.operators import frequencies, profiling, sketches
from reviewprep.schemas import FLAG_COLUMNS, KEY_COLUMNS, RAW_COLUMNS, SPLIT
from reviewprep.sources.tables import read_reviews, read_table


def missing_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count missing values in each raw review column, per split."""
    reviews = read_reviews(spark, table_dir).select(SPLIT, *RAW_COLUMNS)
    return profiling.missing_report(reviews, [SPLIT])


def missing_report_all_types(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count missing values per split in ``review_details``, which has a column of every type."""
    return profiling.missing_report(_read_review_details(spark, table_dir), [SPLIT])


def missing_numeric(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count nulls and NaNs in each numeric detail column, one row per split."""
    return profiling.missing_counts(
        _read_review_details(spark, table_dir), profiling.NUMERIC, [SPLIT]
    )


def missing_categorical(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count nulls in each string, boolean, date and timestamp detail column, one row per split."""
    return profiling.missing_counts(
        _read_review_details(spark, table_dir), profiling.CATEGORICAL, [SPLIT]
    )


def missing_patterns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Report each combination of missing review columns and its share of rows per split."""
    return profiling.missing_patterns(
        read_reviews(spark, table_dir), RAW_COLUMNS, [SPLIT]
    )


def value_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count rows for each raw value of the flag and id columns, per split."""
    columns = [*FLAG_COLUMNS, *KEY_COLUMNS]
    return frequencies.value_counts(read_reviews(spark, table_dir), columns, [SPLIT])


def top_values(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the ten most frequent products, titles and headlines per split."""
    columns = ["product_id", "product_title", "review_headline"]
    return frequencies.top_values(read_reviews(spark, table_dir), columns, 10, [SPLIT])


def approx_distinct_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Report missing and approximate distinct counts to find columns suited to mode imputation."""
    return sketches.distinct_profile(
        read_reviews(spark, table_dir), RAW_COLUMNS, [SPLIT]
    )


def approx_frequent_values(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find the products, parents and headlines that make up at least 1% of their column."""
    columns = ["product_id", "product_parent", "review_headline"]
    return sketches.frequent_values(
        read_reviews(spark, table_dir), columns, min_share=0.01
    )


def _read_review_details(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "review_details")
