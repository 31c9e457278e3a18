"""Individual features of the raw reviews: flags, weekdays and text lengths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewprep.functions import features
from reviewprep.operators import lengths
from reviewprep.plans.steps import DEFAULTS
from reviewprep.schemas import FLAG_COLUMNS, SPLIT
from reviewprep.sources.tables import read_reviews

_MEASURED_TEXTS = ("review_headline", "review_body")


def encode_flags(spark: SparkSession, table_dir: str) -> DataFrame:
    """Encode both flags of every review as 1 for 'Y' and 0 otherwise."""
    flags = [features.yes_flag(F.col(name)).alias(name) for name in FLAG_COLUMNS]
    return read_reviews(spark, table_dir).select(SPLIT, "_c0", *flags)


def day_of_week(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the day of the week of each review date, with Sunday as 0."""
    weekday = features.day_of_week(F.col("review_date")).alias(
        "review_date_day_of_week"
    )
    return read_reviews(spark, table_dir).select(SPLIT, "_c0", "review_date", weekday)


def length_percentile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute exact headline and body length percentiles per split, for choosing the length cap."""
    reviews = read_reviews(spark, table_dir)
    return lengths.length_percentiles(
        reviews, _MEASURED_TEXTS, [50, 90, 95, 99], [SPLIT]
    )


def approx_length_percentile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimate body length percentiles per split and category, to check if one cap is enough."""
    return lengths.approx_length_percentiles(
        read_reviews(spark, table_dir),
        "review_body",
        [50, 95, 99],
        [SPLIT, "product_category_id"],
    )


def scaled_text_length(spark: SparkSession, table_dir: str) -> DataFrame:
    """Scale raw headline and body lengths to [0, 1] using the split's 95th percentile."""
    length_columns = [f"{name}_length" for name in _MEASURED_TEXTS]
    reviews_with_lengths = lengths.with_lengths(
        read_reviews(spark, table_dir), _MEASURED_TEXTS
    )
    lengths_df = reviews_with_lengths.select(SPLIT, "_c0", *length_columns)
    return lengths.scale_lengths(
        lengths_df, length_columns, DEFAULTS.cap_fraction, [SPLIT]
    )
