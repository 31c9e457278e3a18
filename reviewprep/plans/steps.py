"""The steps that transform raw reviews into features, and the statistics they need.

The result depends on the order of the steps:

1. ``clean_reviews``: a body such as '!!!' is empty after cleaning and then counts as missing.
2. ``handle_missing_values``: incomplete train rows are dropped. Other splits need a prediction for
   every review, so their ids and flags are imputed with the modes from ``fit_fill_values``.
3. ``filter_known_ids``: rows with an id that is not in the lookups are dropped in every split.
4. ``encode_features``: encodes flags, weekday and lengths, using the statistics that
   ``fit_encoding`` computes over the remaining rows.

Statistics are always aggregated first and then attached to the rows. No step shuffles review rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewprep.functions.features import capped_ratio, day_of_week, yes_flag
from reviewprep.functions.text import is_nonempty_after_cleaning
from reviewprep.operators.cleaning import clean_columns
from reviewprep.operators.frequencies import mode_of, percentile_of, tally, total_count
from reviewprep.operators.imputation import empty_to_null
from reviewprep.operators.sketches import merge_bucket, merged_quantile, quantile_sketch
from reviewprep.schemas import (
    FEATURE_COLUMNS,
    FLAG_COLUMNS,
    RAW_COLUMNS,
    SPLIT,
    TEXT_COLUMNS,
    TRAIN,
)

# Maps each column imputed in non-train splits to the column holding its fill value.
FILL_COLUMNS = {
    "marketplace_id": "marketplace_fill",
    "product_category_id": "category_fill",
    "verified_purchase": "verified_fill",
    "vine": "vine_fill",
}

# Columns that ``clean_reviews`` derives for ``fit_encoding``.
METRIC_COLUMNS = ("weekday", "headline_chars", "body_chars")

# Columns added by the steps, which the input must not already contain.
RESERVED_NAMES = (
    "lacks",
    *METRIC_COLUMNS,
    *FILL_COLUMNS.values(),
    *("n_kept", "weekday_fill", "headline_cap", "body_cap"),
    *(name for name in FEATURE_COLUMNS if name not in RAW_COLUMNS),
)


@dataclass(frozen=True)
class Settings:
    """Configuration for the preparation pipeline."""

    cap_fraction: float = 0.95
    """Lengths are divided by this percentile."""

    max_symbol_runs: int | None = None
    """Maximum number of symbol runs to remove per text. 32 reproduces the legacy cleaning."""

    def __post_init__(self):
        if not 0 <= self.cap_fraction <= 1:
            raise ValueError(
                f"cap_fraction must lie between 0 and 1, not {self.cap_fraction}"
            )


DEFAULTS = Settings()


def is_train() -> Column:
    return F.col(SPLIT) == TRAIN


def passes_missing_policy() -> Column:
    """Return a predicate for the cleaned rows that ``handle_missing_values`` keeps."""
    return ~is_train() | F.col("lacks").isNull()


def clean_reviews(reviews: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Clean text columns, fill null text with '', and convert '' to null in product id and flags.

    Adds ``METRIC_COLUMNS`` and ``lacks``, the first of 'no_title', 'no_body' and 'no_date' that
    applies. Later steps use these small columns and do not need to scan the text again.
    """
    missing_reason = (
        F.when(~is_nonempty_after_cleaning(F.col("product_title")), "no_title")
        .when(~is_nonempty_after_cleaning(F.col("review_body")), "no_body")
        .when(F.col("review_date").isNull(), "no_date")
    )
    flagged = empty_to_null(reviews, ["product_id", *FLAG_COLUMNS]).withColumn(
        "lacks", missing_reason
    )
    cleaned = clean_columns(flagged, TEXT_COLUMNS, settings.max_symbol_runs)
    return cleaned.fillna("", TEXT_COLUMNS).withColumns(
        {
            "weekday": day_of_week(F.col("review_date")),
            "headline_chars": F.length("review_headline"),
            "body_chars": F.length("review_body"),
        }
    )


def fill_value_aggregates() -> list[Column]:
    """Return mode aggregates to apply to the value counts of ``FILL_COLUMNS``."""
    return [
        mode_of(column).alias(fill_col) for column, fill_col in FILL_COLUMNS.items()
    ]


def fit_fill_values(cleaned: DataFrame) -> DataFrame:
    """Compute fill values per non-train split over all rows, including those with unknown ids."""
    counts = tally(cleaned.filter(~is_train()), list(FILL_COLUMNS), [SPLIT])
    return counts.groupBy(SPLIT).agg(*fill_value_aggregates())


def apply_fill_values(df: DataFrame) -> DataFrame:
    """Impute ids and flags in non-train splits from the fill values already attached to ``df``."""
    is_non_train = ~is_train()
    return df.withColumns(
        {
            name: F.coalesce(name, F.when(is_non_train, F.col(fill_col)))
            for name, fill_col in FILL_COLUMNS.items()
        }
    )


def handle_missing_values(df: DataFrame) -> DataFrame:
    """Drop incomplete train rows and impute missing values in the other splits."""
    return apply_fill_values(df.filter(passes_missing_policy()))


def encoding_aggregates(settings: Settings = DEFAULTS) -> list[Column]:
    """Return aggregates to apply to the value counts of the kept rows' ``METRIC_COLUMNS``."""
    return [
        total_count("weekday").alias("n_kept"),
        mode_of("weekday").alias("weekday_fill"),
        percentile_of("headline_chars", settings.cap_fraction).alias("headline_cap"),
        percentile_of("body_chars", settings.cap_fraction).alias("body_cap"),
    ]


def fit_encoding(
    kept: DataFrame, settings: Settings = DEFAULTS, by: Sequence[str] = (SPLIT,)
) -> DataFrame:
    """Compute the row count, weekday mode and exact length caps per group (default: per split)."""
    return (
        tally(kept, METRIC_COLUMNS, by).groupBy(*by).agg(*encoding_aggregates(settings))
    )


def estimate_encoding(
    kept: DataFrame, settings: Settings = DEFAULTS, rank_error: float = 0.005
) -> DataFrame:
    """Like ``fit_encoding``, but estimate caps with quantile sketches, within ``rank_error``."""
    cap_columns = {"headline_chars": "headline_cap", "body_chars": "body_cap"}
    weekday_columns = [f"n_weekday_{day}" for day in range(7)]
    partial_aggregates = (
        kept.select(SPLIT, merge_bucket(), *METRIC_COLUMNS)
        .groupBy(SPLIT, "_lane")
        .agg(
            *[
                F.count_if(F.col("weekday") == day).alias(name)
                for day, name in enumerate(weekday_columns)
            ],
            *[
                quantile_sketch(length_col, rank_error).alias(length_col)
                for length_col in cap_columns
            ],
        )
    )
    day_counts = F.array(*map(F.sum, weekday_columns))
    weekday_mode = F.when(
        F.array_max(day_counts) > 0,
        F.array_position(day_counts, F.array_max(day_counts)) - 1,
    )
    cap_estimates = [
        merged_quantile(length_col, settings.cap_fraction).cast("double").alias(cap_col)
        for length_col, cap_col in cap_columns.items()
    ]
    return partial_aggregates.groupBy(SPLIT).agg(
        weekday_mode.cast("int").alias("weekday_fill"), *cap_estimates
    )


def encoded_flags() -> dict[str, Column]:
    return {flag: yes_flag(F.col(flag)) for flag in FLAG_COLUMNS}


def encode_features(df: DataFrame) -> DataFrame:
    """Derive the features using the encoding statistics already attached to ``df``."""
    return df.withColumns(
        {
            **encoded_flags(),
            "review_date_day_of_week": F.coalesce("weekday", "weekday_fill"),
            "review_headline_length": capped_ratio(
                F.col("headline_chars"), F.col("headline_cap")
            ),
            "review_body_length": capped_ratio(F.col("body_chars"), F.col("body_cap")),
        }
    )
