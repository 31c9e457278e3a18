"""Audit reports for the review preprocessing pipeline."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewprep.functions.text import is_nonempty_after_cleaning
from reviewprep.operators.drift import distribution_distances
from reviewprep.operators.imputation import fill_with_constants
from reviewprep.operators.joins import join_statistics, join
from reviewprep.plans import steps
from reviewprep.plans.enrichment import (
    UNNAMED_MARKETPLACE,
    known_flag_name,
    mark_known_ids,
)
from reviewprep.plans.frozen import filter_train_rows
from reviewprep.plans.preparation import prepare_numbers
from reviewprep.schemas import (
    FLAG_COLUMNS,
    KEY_COLUMNS,
    LABEL,
    RAW_COLUMNS,
    SPLIT,
    TEXT_COLUMNS,
    TRAIN,
)
from reviewprep.sources.lookups import Lookups

_CATEGORICAL_FEATURES = (*KEY_COLUMNS, *FLAG_COLUMNS, "review_date_day_of_week")


def _trace_stages(reviews: DataFrame, lookups: Lookups) -> DataFrame:
    """Apply cleaning, imputation and lookup joins without dropping any rows.

    The input row is preserved in the ``raw`` struct.
    """
    cleaned = steps.clean_reviews(reviews.withColumn("raw", F.struct("*")))
    imputed = steps.apply_fill_values(
        join_statistics(cleaned, steps.fit_fill_values(cleaned), [SPLIT])
    )
    return mark_known_ids(imputed, lookups)


def dropped_reviews(reviews: DataFrame, lookups: Lookups) -> DataFrame:
    """Return the raw rows that preprocessing drops, with the first applicable ``reason``."""
    reason = (
        F.when(~steps.passes_missing_policy(), F.col("lacks"))
        .when(F.col("product_category_id").isNull(), "no_category")
        .when(~F.col(known_flag_name("product_category_id")), "unknown_category")
        .when(F.col("marketplace_id").isNull(), "no_marketplace")
        .when(~F.col(known_flag_name("marketplace_id")), "unknown_marketplace")
    )
    with_reason = _trace_stages(reviews, lookups).select(
        "raw.*", reason.alias("reason")
    )
    return with_reason.filter(F.col("reason").isNotNull())


def missing_by_stage(reviews: DataFrame, lookups: Lookups) -> DataFrame:
    """Return ``n_rows`` and ``n_missing`` per split, ``stage`` and ``column_name``.

    The stages are 'raw', 'cleaned' ('' counts as missing), 'imputed' (after drops and fills),
    'joined' (known ids only, with their names) and 'named' (missing marketplace names defaulted).
    A single scan counts the rows per missing-value pattern, and all five stages are derived from
    those counts.
    """
    indicators = {
        **{f"raw_{name}": F.isnull(f"raw.{name}") for name in RAW_COLUMNS},
        **{
            f"now_{name}": F.isnull(name)
            for name in (*steps.FILL_COLUMNS, "product_id")
        },
        **{
            f"now_{name}": F.isnull(name)
            for name in ("product_category", "marketplace")
        },
        **{
            f"empty_{name}": ~is_nonempty_after_cleaning(F.col(f"raw.{name}"))
            for name in TEXT_COLUMNS
        },
        **{
            f"empty_{name}": F.ifnull(f"raw.{name}", F.lit("")) == ""
            for name in FLAG_COLUMNS
        },
        "passes": steps.passes_missing_policy(),
        "known": F.col(known_flag_name("marketplace_id"))
        & F.col(known_flag_name("product_category_id")),
    }
    pattern_counts = (
        _trace_stages(reviews, lookups)
        .groupBy(
            SPLIT, *[indicator.alias(name) for name, indicator in indicators.items()]
        )
        .count()
    )

    # For each stage, map each column to its missing-value indicator, or None if never missing.
    raw = {name: f"raw_{name}" for name in RAW_COLUMNS}
    empty_indicators = {
        name: f"empty_{name}" for name in (*TEXT_COLUMNS, *FLAG_COLUMNS)
    }
    cleaned = raw | empty_indicators | {"product_id": "now_product_id"}
    imputed = (
        cleaned
        | {name: f"now_{name}" for name in steps.FILL_COLUMNS}
        | dict.fromkeys(TEXT_COLUMNS)
    )
    joined = imputed | {
        name: f"now_{name}" for name in ("product_category", "marketplace")
    }
    all_rows = F.lit(True)
    passes_policy = F.col("passes")
    stages = F.array(
        _stage_struct("raw", all_rows, raw),
        _stage_struct("cleaned", all_rows, cleaned),
        _stage_struct("imputed", passes_policy, imputed),
        _stage_struct("joined", passes_policy & F.col("known"), joined),
        _stage_struct(
            "named", passes_policy & F.col("known"), joined | {"marketplace": None}
        ),
    )
    n_rows = F.when(F.col("reached"), F.col("count")).otherwise(0)
    return (
        pattern_counts.select(SPLIT, "count", F.inline(stages))
        .select("*", F.explode("gaps").alias("column_name", "missing"))
        .groupBy(SPLIT, "stage", "column_name")
        .agg(
            F.sum(n_rows).alias("n_rows"),
            F.sum(n_rows * F.col("missing").cast("int")).alias("n_missing"),
        )
    )


def _stage_struct(
    name: str, reached: Column, indicators: Mapping[str, str | None]
) -> Column:
    flags = F.array(*[indicator or F.lit(False) for indicator in indicators.values()])
    by_column = F.map_from_arrays(F.lit(list(indicators)), flags)
    return F.struct(
        F.lit(name).alias("stage"), reached.alias("reached"), by_column.alias("gaps")
    )


def usable_by_marketplace(reviews: DataFrame, lookups: Lookups) -> DataFrame:
    """Return the prepared review count and mean scaled body length per split and marketplace."""
    totals = (
        prepare_numbers(reviews, lookups)
        .groupBy(SPLIT, "marketplace_id")
        .agg(
            F.count("*").alias("n_reviews"),
            F.avg("review_body_length").alias("mean_body_length"),
        )
    )
    enriched = join(totals, lookups.marketplaces, ["marketplace_id"])
    return fill_with_constants(enriched, {"marketplace": UNNAMED_MARKETPLACE}).select(
        SPLIT, "marketplace_id", "marketplace", "n_reviews", "mean_body_length"
    )


def distance_from_train(reviews: DataFrame, lookups: Lookups) -> DataFrame:
    """Measure distribution drift (0 to 1) from train for each other split and prepared ``feature``."""
    length_aliases = {"headline_chars": "review_headline", "body_chars": "review_body"}
    prepared = prepare_numbers(reviews, lookups).withColumnsRenamed(length_aliases)
    distances = distribution_distances(
        prepared,
        SPLIT,
        TRAIN,
        categorical=_CATEGORICAL_FEATURES,
        ordered=list(length_aliases.values()),
    )
    return distances.withColumnRenamed("column_name", "feature")


def helpful_rates(reviews: DataFrame, lookups: Lookups) -> DataFrame:
    """Return the fraction of labelled train rows marked helpful, per ``feature`` and ``value``."""
    # Train is not imputed and its retained rows all have a date, so no statistics need fitting.
    features = {
        **steps.encoded_flags(),
        "review_date_day_of_week": F.col("weekday"),
        "body_hundreds": F.floor(F.col("body_chars") / 100),
    }
    return (
        filter_train_rows(steps.clean_reviews(reviews), lookups)
        .filter(F.col(LABEL).isNotNull())
        .withColumns(features)
        .unpivot(LABEL, [*_CATEGORICAL_FEATURES, "body_hundreds"], "feature", "value")
        .groupBy("feature", "value")
        .agg(F.count("*").alias("n_reviews"), F.count_if(LABEL).alias("n_helpful"))
        .withColumn("helpful_rate", F.col("n_helpful") / F.col("n_reviews"))
    )
