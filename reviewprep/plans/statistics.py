"""Tables of fitted preparation statistics, for auditing and incremental refresh by quarter."""

import datetime
from itertools import dropwhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewprep.operators.frequencies import (
    COLUMN_NAME,
    roll_up_counts,
    tally,
    total_count,
)
from reviewprep.operators.joins import join_statistics
from reviewprep.plans import steps
from reviewprep.plans.enrichment import known_flag_name, mark_known_ids
from reviewprep.plans.steps import DEFAULTS, FILL_COLUMNS, METRIC_COLUMNS, Settings
from reviewprep.schemas import KEY_COLUMNS, SPLIT
from reviewprep.scratch import checkpoint
from reviewprep.sources.keyed_table import KeyedTable
from reviewprep.sources.lookups import Lookups

QUARTER = "quarter_start"

_COUNTED_COLUMNS = (*FILL_COLUMNS, *METRIC_COLUMNS)
_MISSING_KEY_FLAGS = tuple(f"{key}_missing" for key in KEY_COLUMNS)
_ELIGIBILITY_COLUMNS = ("eligible", *_MISSING_KEY_FLAGS)


def summarise_reviews(
    reviews: DataFrame, lookups: Lookups, by: list[str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate reviews in one pass into additive counts from which every statistic is derived.

    Whether a row with a missing id is kept depends on a mode that later rows can still change, so
    counts are grouped by which ids are missing and by whether the row is otherwise ``eligible``.
    """
    flagged = mark_known_ids(steps.clean_reviews(reviews, settings), lookups)
    is_eligible = steps.passes_missing_policy()
    for key in KEY_COLUMNS:
        is_eligible &= F.col(known_flag_name(key)) | F.col(key).isNull()
    missing_flags = {
        flag: F.col(key).isNull() for flag, key in zip(_MISSING_KEY_FLAGS, KEY_COLUMNS)
    }
    return tally(
        flagged.withColumns({"eligible": is_eligible, **missing_flags}),
        _COUNTED_COLUMNS,
        [*by, *_ELIGIBILITY_COLUMNS],
    )


def statistics_from_summary(
    summary: DataFrame, lookups: Lookups, by: list[str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute ``n_loaded``, fill values, ``n_kept``, weekday mode and length caps per group."""
    fill_values = (
        roll_up_counts(
            summary.filter(F.col(COLUMN_NAME).isin(*FILL_COLUMNS)),
            list(FILL_COLUMNS),
            by,
        )
        .groupBy(by)
        .agg(total_count("vine").alias("n_loaded"), *steps.fill_value_aggregates())
        .withColumns(
            {
                fill_col: F.when(~steps.is_train(), F.col(fill_col))
                for fill_col in FILL_COLUMNS.values()
            }
        )
    )
    imputed_ids = fill_values.withColumns(
        {key: F.col(FILL_COLUMNS[key]) for key in KEY_COLUMNS}
    )
    flagged = join_statistics(
        summary, mark_known_ids(imputed_ids, lookups).drop(*KEY_COLUMNS), by
    )

    is_kept = F.col("eligible")
    for missing_flag, key in zip(_MISSING_KEY_FLAGS, KEY_COLUMNS):
        is_kept &= ~F.col(missing_flag) | F.col(known_flag_name(key))
    # Null out rejected rows instead of filtering them, so a group with no kept rows still appears.
    masked = flagged.withColumns(
        {c: F.when(is_kept, F.col(c)) for c in (*METRIC_COLUMNS, COLUMN_NAME)}
    )
    group_columns = [*by, "n_loaded", *FILL_COLUMNS.values()]
    counts = roll_up_counts(masked, METRIC_COLUMNS, group_columns)
    return counts.groupBy(group_columns).agg(*steps.encoding_aggregates(settings))


def split_statistics(
    reviews: DataFrame, lookups: Lookups, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per split with the statistics ``prepare`` fits. Train has no id/flag fills."""
    summary = checkpoint(summarise_reviews(reviews, lookups, [SPLIT], settings))
    return statistics_from_summary(summary, lookups, [SPLIT], settings).drop("n_loaded")


class QuarterlyStatistics:
    """A table of cumulative statistics per split, as of the end of each ingestion quarter.

    Each quarter's reviews are stored as a summary and are not read again once the quarter is
    closed. A refresh takes the batch id after the last completed one, so a retry overwrites a
    partial refresh instead of adding to it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        summary_keys = [
            SPLIT,
            QUARTER,
            *_ELIGIBILITY_COLUMNS,
            *_COUNTED_COLUMNS,
            COLUMN_NAME,
        ]
        self._summaries = KeyedTable(spark, f"{folder}/summaries", summary_keys)
        self._statistics = KeyedTable(spark, f"{folder}/statistics", [SPLIT, QUARTER])

    def read(self) -> DataFrame:
        """Return one row per split and processed quarter in which that split received reviews."""
        return self._statistics.read().drop("is_closed")

    def refresh(
        self, reviews: DataFrame, lookups: Lookups, today: datetime.date | None = None
    ) -> None:
        """Process every ``loaded_at`` quarter that is not yet closed, regardless of its age.

        The latest quarter may still be receiving reviews, so its rows are provisional and the next
        refresh reprocesses it; all earlier quarters are closed. Pass ``today`` to use a calendar
        cutoff instead: the quarter containing it is deferred, and all earlier ones are closed.
        """
        last_batch_id = self._statistics.last_batch()
        batch_id = 0 if last_batch_id is None else last_batch_id + 1
        closed_quarters = (
            []
            if last_batch_id is None
            else _collect_quarters(self._statistics.read().filter("is_closed"))
        )

        loaded_at = F.col("loaded_at")
        for quarter in map(F.lit, closed_quarters):
            reviews = reviews.filter(
                (loaded_at < quarter) | (loaded_at >= F.add_months(quarter, 3))
            )
        if today is not None:
            reviews = reviews.filter(loaded_at < _quarter_start(F.lit(today)))
        if last_batch_id is not None and reviews.isEmpty():
            return
        with_quarter = reviews.withColumn(QUARTER, _quarter_start(loaded_at))
        self._summaries.upsert(
            summarise_reviews(with_quarter, lookups, [SPLIT, QUARTER]), batch_id
        )

        summaries = checkpoint(self._summaries.read())
        quarters = _collect_quarters(summaries)
        # A late-arriving quarter also changes the running totals of all later quarters.
        changed_quarters = list(
            dropwhile(lambda quarter: quarter in closed_quarters, quarters)
        )
        current_quarter = _quarter_start(F.lit(today or max(quarters, default=None)))
        is_closed = F.col(QUARTER).isin(closed_quarters) | (
            F.col(QUARTER) < current_quarter
        )
        cumulative = _expand_to_changed_quarters(summaries, changed_quarters)
        statistics = statistics_from_summary(cumulative, lookups, [SPLIT, QUARTER])
        statistics = statistics.drop(*FILL_COLUMNS.values()).withColumn(
            "is_closed", is_closed
        )
        self._statistics.upsert(statistics, batch_id)


def _quarter_start(timestamp: Column) -> Column:
    return F.trunc(timestamp.cast("date"), "quarter")


def _collect_quarters(df: DataFrame) -> list[datetime.date]:
    return sorted(df.agg(F.collect_set(QUARTER)).first()[0])


def _expand_to_changed_quarters(
    summaries: DataFrame, changed_quarters: list[datetime.date]
) -> DataFrame:
    """Replicate each quarter's counts to every changed quarter whose running total includes it."""
    changed_summaries = summaries.filter(F.col(QUARTER).isin(changed_quarters))
    quarters_by_split = changed_summaries.groupBy(SPLIT).agg(
        F.collect_set(QUARTER).alias("quarters")
    )
    target_quarters = F.filter("quarters", lambda quarter: quarter >= F.col(QUARTER))
    exploded = join_statistics(summaries, quarters_by_split, [SPLIT]).withColumn(
        QUARTER, F.explode(target_quarters)
    )
    return exploded.drop("quarters")
