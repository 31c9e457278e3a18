"""Prepare raw reviews for machine learning. See ``steps`` for the row-level transformations.

Each function takes one table with a ``split`` column, so all splits share the same scans.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from reviewprep.functions.names import quoted_columns
from reviewprep.operators.cleaning import clean_columns
from reviewprep.operators.imputation import empty_to_null, fill_with_mode
from reviewprep.operators.joins import join_statistics
from reviewprep.plans import steps
from reviewprep.plans.enrichment import filter_known_ids, with_lookup_names
from reviewprep.plans.steps import DEFAULTS, Settings
from reviewprep.schemas import FEATURE_COLUMNS, FLAG_COLUMNS, KEY_COLUMNS, LABEL, SPLIT
from reviewprep.scratch import stage
from reviewprep.sources.lookups import Lookups
from reviewprep.sources.tables import overwrite_table

# Columns imputed from other reviews of the same product. Headline and body are review-specific.
_IMPUTED_COLUMNS = ("product_title", "review_date", *KEY_COLUMNS, *FLAG_COLUMNS)


def prepare(
    reviews: DataFrame,
    lookups: Lookups,
    settings: Settings = DEFAULTS,
    keep: Sequence[str] = (),
    read_once: bool = False,
) -> DataFrame:
    """Return ``split`` and the twelve features, using modes and percentiles fitted per split.

    ``keep`` lists extra columns to return: input columns, such as the label, or metrics and
    statistics, such as ``body_chars`` and ``body_cap``.

    Statistics are fitted eagerly, and text cleaning is recomputed on every action on the result.
    With ``read_once``, the cleaned rows are staged in the shared folder instead. Use it when the
    input is expensive to compute (e.g. parsed from CSV) or the result is read several times.
    """
    cleaned = steps.clean_reviews(reviews, settings)
    if read_once:
        cleaned = stage(cleaned, "cleaned-reviews")
    return select_features(prepare_cleaned(cleaned, lookups, settings), keep)


def prepare_with_estimated_caps(
    reviews: DataFrame, lookups: Lookups, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run ``prepare`` with approximate percentiles, added as ``headline_cap`` and ``body_cap``."""
    cleaned = steps.clean_reviews(reviews, settings)
    prepared = prepare_cleaned(cleaned, lookups, settings, steps.estimate_encoding)
    return select_features(prepared, keep=["headline_cap", "body_cap"])


def prepare_with_product_fills(reviews: DataFrame, lookups: Lookups) -> DataFrame:
    """Impute missing values with the mode per split and product, then run ``prepare``."""
    # Clean titles before computing their mode. Cleaning is idempotent, so repeating it is safe.
    normalised = empty_to_null(
        clean_columns(reviews, ["product_title"]), ["product_id", *_IMPUTED_COLUMNS]
    )
    imputed = fill_with_mode(normalised, _IMPUTED_COLUMNS, [SPLIT, "product_id"])
    return prepare(imputed, lookups, read_once=True)


def prepare_numbers(
    reviews: DataFrame, lookups: Lookups, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of ``prepare`` with numeric features only, for reports and small models."""
    return prepare_cleaned(stage_review_metrics(reviews, keep), lookups)


def stage_review_metrics(reviews: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Stage ``clean_reviews`` output without text columns, so text is read and cleaned only once."""
    columns = [SPLIT, "lacks", *steps.FILL_COLUMNS, *steps.METRIC_COLUMNS, *keep]
    return stage(
        steps.clean_reviews(reviews).select(quoted_columns(columns)), "measures"
    )


def prepare_cleaned(
    cleaned: DataFrame,
    lookups: Lookups,
    settings: Settings = DEFAULTS,
    fit_encoding: Callable[[DataFrame, Settings], DataFrame] = steps.fit_encoding,
) -> DataFrame:
    """Apply all steps after ``clean_reviews``, keeping every column, including the statistics."""
    valid = filter_known_ids(apply_missing_policy(cleaned), lookups)
    return steps.encode_features(
        join_statistics(valid, fit_encoding(valid, settings), [SPLIT])
    )


def apply_missing_policy(cleaned: DataFrame) -> DataFrame:
    """Drop incomplete train rows and impute ids and flags in other splits with per-split modes."""
    return steps.handle_missing_values(
        join_statistics(cleaned, steps.fit_fill_values(cleaned), [SPLIT])
    )


def select_features(prepared: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select ``split``, the twelve features in output order, and the columns in ``keep``."""
    return prepared.select(SPLIT, *FEATURE_COLUMNS, *quoted_columns(keep))


def publish_labelled_table(
    reviews: DataFrame, lookups: Lookups, path: str
) -> DataFrame:
    """Write the features with their label and lookup names, partitioned by split."""
    labelled = with_lookup_names(prepare(reviews, lookups, keep=[LABEL]), lookups)
    return overwrite_table(labelled, path, partition_by=[SPLIT])
