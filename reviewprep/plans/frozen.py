"""Prepare reviews with statistics that are fitted once on the train split and then frozen.

Rows outside train never affect other rows, so a review gets the same features in a batch job, in a
stream, or in a later run that loads the saved statistics.
"""

from pyspark.sql import DataFrame

from reviewprep.operators.frequencies import tally
from reviewprep.operators.joins import join_statistics
from reviewprep.plans import steps
from reviewprep.plans.enrichment import filter_known_ids
from reviewprep.plans.preparation import select_features
from reviewprep.plans.steps import DEFAULTS, Settings
from reviewprep.sources.lookups import Lookups


def prepare_with_train_statistics(
    reviews: DataFrame, lookups: Lookups, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return ``split`` and the twelve features for all splits. Train rows match ``prepare``."""
    cleaned = steps.clean_reviews(reviews, settings)
    statistics = fit_train_statistics(cleaned, lookups, settings)
    return select_features(apply_train_statistics(cleaned, lookups, statistics))


def filter_train_rows(cleaned: DataFrame, lookups: Lookups) -> DataFrame:
    """Return the train rows that preprocessing retains. Requires no fitted statistics."""
    return filter_known_ids(
        cleaned.filter(steps.is_train() & steps.passes_missing_policy()), lookups
    )


def fit_train_statistics(
    cleaned: DataFrame, lookups: Lookups, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit all statistics on the output of ``filter_train_rows`` and return them as one row."""
    counts = tally(
        filter_train_rows(cleaned, lookups),
        [*steps.FILL_COLUMNS, *steps.METRIC_COLUMNS],
    )
    return counts.agg(
        *steps.fill_value_aggregates(), *steps.encoding_aggregates(settings)
    )


def apply_train_statistics(
    cleaned: DataFrame, lookups: Lookups, statistics: DataFrame
) -> DataFrame:
    """Apply all steps after ``clean_reviews`` with the given statistics, in batch or streaming."""
    with_stats = join_statistics(cleaned, statistics, by=[])
    return steps.encode_features(
        filter_known_ids(steps.handle_missing_values(with_stats), lookups)
    )
