"""Text cleaning queries and reports on the content they remove."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewprep.functions import text
from reviewprep.operators import cleaning
from reviewprep.schemas import SPLIT, TEXT_COLUMNS
from reviewprep.sources.tables import read_reviews

# The legacy cleaner removes at most this many runs of symbols from each value.
LEGACY_SYMBOL_RUNS = 32


def clean_text_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Strip markup, emoji and disallowed symbols from each review's title, headline and body."""
    return cleaning.clean_columns(_read_text_columns(spark, table_dir), TEXT_COLUMNS)


def clean_text_capped(spark: SparkSession, table_dir: str) -> DataFrame:
    """Apply the legacy capped cleaning and flag mismatches with full cleaning in ``differs``."""
    return cleaning.clean_columns_capped(
        _read_text_columns(spark, table_dir), TEXT_COLUMNS, LEGACY_SYMBOL_RUNS
    )


def clean_text_steps(spark: SparkSession, table_dir: str) -> DataFrame:
    """Apply the three cleaning steps independently to the raw body, one output column per step."""
    return _derive_body_columns(
        spark,
        table_dir,
        without_markup=text.strip_markup(_body_column()),
        without_emoji=text.strip_emoji(_body_column()),
        without_symbols=text.strip_symbols(_body_column()),
    )


def strip_markup(spark: SparkSession, table_dir: str) -> DataFrame:
    """Strip markup tags from each review body."""
    return _derive_body_columns(
        spark, table_dir, review_body=text.strip_markup(_body_column())
    )


def strip_emoji(spark: SparkSession, table_dir: str) -> DataFrame:
    """Strip emoji from each review body."""
    return _derive_body_columns(
        spark, table_dir, review_body=text.strip_emoji(_body_column())
    )


def strip_symbols(spark: SparkSession, table_dir: str) -> DataFrame:
    """Strip disallowed symbols from each review body."""
    return _derive_body_columns(
        spark, table_dir, review_body=text.strip_symbols(_body_column())
    )


def strip_symbols_capped(spark: SparkSession, table_dir: str) -> DataFrame:
    """Strip the first 32 runs of symbols from each review body."""
    return _derive_body_columns(
        spark,
        table_dir,
        review_body=text.strip_symbols(_body_column(), LEGACY_SYMBOL_RUNS),
    )


def cleaning_impact(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count the characters removed by each cleaning step and the values left empty, per split."""
    return cleaning.cleaning_impact(
        _read_text_columns(spark, table_dir), TEXT_COLUMNS, [SPLIT]
    )


def removed_characters(spark: SparkSession, table_dir: str) -> DataFrame:
    """List the characters removed from bodies, to detect lost writing systems and punctuation."""
    character_counts = cleaning.removed_characters(
        _read_text_columns(spark, table_dir), "review_body"
    )
    return character_counts.withColumnRenamed("n_texts", "n_reviews")


def _read_text_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_reviews(spark, table_dir, for_cleaning=True).select(
        SPLIT, "_c0", *TEXT_COLUMNS
    )


def _body_column() -> Column:
    return F.col("review_body")


def _derive_body_columns(
    spark: SparkSession, table_dir: str, **columns: Column
) -> DataFrame:
    derived_columns = [column.alias(name) for name, column in columns.items()]
    return _read_text_columns(spark, table_dir).select(SPLIT, "_c0", *derived_columns)
