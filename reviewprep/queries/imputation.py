"""Dropping and filling missing values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewprep.operators import imputation
from reviewprep.operators.lengths import scale_lengths, with_lengths
from reviewprep.plans.products import PLACEHOLDERS
from reviewprep.plans.steps import DEFAULTS
from reviewprep.schemas import (
    FLAG_COLUMNS,
    KEY_COLUMNS,
    RAW_COLUMNS,
    SPLIT,
    TEXT_COLUMNS,
)
from reviewprep.scratch import stage
from reviewprep.sources.tables import read_reviews, read_table


def empty_to_null(spark: SparkSession, table_dir: str) -> DataFrame:
    """Replace empty strings in the raw reviews with null."""
    reviews = read_reviews(spark, table_dir).select(SPLIT, *RAW_COLUMNS)
    return imputation.empty_to_null(reviews, RAW_COLUMNS)


def drop_missing_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Drop review details that are missing an id, score, device or membership date."""
    details = read_table(spark, table_dir, "review_details").select(
        SPLIT, "review_id", "price_paid", "reviewer_score", "device", "member_since"
    )
    required_columns = ["review_id", "reviewer_score", "device", "member_since"]
    return imputation.drop_missing(details, required_columns)


def impute_constant(spark: SparkSession, table_dir: str) -> DataFrame:
    """Impute missing parents, titles, headlines and bodies with constant placeholders."""
    reviews = read_reviews(spark, table_dir).select(
        SPLIT, "_c0", "product_parent", *TEXT_COLUMNS
    )
    placeholders = {**PLACEHOLDERS, "review_body": "", "product_parent": 0}
    return imputation.fill_with_constants(reviews, placeholders)


def impute_mode(spark: SparkSession, table_dir: str) -> DataFrame:
    """Impute null ids, flags, parents and dates with the split's mode."""
    columns = [*KEY_COLUMNS, *FLAG_COLUMNS, "product_parent", "review_date"]
    reviews = read_reviews(spark, table_dir).select(SPLIT, "_c0", *columns)
    return imputation.fill_with_mode(reviews, columns, [SPLIT])


def impute_mean(spark: SparkSession, table_dir: str) -> DataFrame:
    """Scale raw body lengths and impute nulls with the split's mean, flagged by ``was_missing``."""
    length_col = "review_body_length"
    reviews_with_lengths = with_lengths(read_reviews(spark, table_dir), ["review_body"])
    # The cap, the mean and the result all need the lengths, so stage them to scan the text once.
    lengths_df = stage(reviews_with_lengths.select(SPLIT, "_c0", length_col), "lengths")
    scaled = scale_lengths(lengths_df, [length_col], DEFAULTS.cap_fraction, [SPLIT])
    flagged = scaled.withColumn("was_missing", F.isnull(length_col))
    return imputation.fill_with_mean(flagged, [length_col], [SPLIT])


def impute_by_type(spark: SparkSession, table_dir: str) -> DataFrame:
    """Impute review details per split: the mean for floating-point columns, otherwise the mode."""
    details = read_table(spark, table_dir, "review_details")
    columns = [name for name in details.columns if name not in ("review_id", SPLIT)]
    return imputation.fill_by_type(details, columns, [SPLIT])
