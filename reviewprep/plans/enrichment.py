"""Validate reviews against the category and marketplace lookups, and enrich them with names."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewprep.functions.gaps import empty_as_null
from reviewprep.operators.imputation import fill_with_constants
from reviewprep.operators.joins import JoinSide, join
from reviewprep.schemas import KEY_COLUMNS, SPLIT
from reviewprep.sources.lookups import Lookups

UNNAMED_MARKETPLACE = "UNDEFINED"


def filter_known_ids(reviews: DataFrame, lookups: Lookups) -> DataFrame:
    """Keep reviews whose category and marketplace ids are both in the lookups, even if unnamed."""
    for key, lookup in lookups.by_key().items():
        reviews = join(reviews, lookup, [key], "left_semi")
    return reviews


def with_lookup_names(reviews: DataFrame, lookups: Lookups) -> DataFrame:
    """Filter as in ``filter_known_ids`` and add ``product_category`` and ``marketplace``."""
    for key, lookup in lookups.by_key().items():
        reviews = join(reviews, lookup, [key])
    return fill_with_constants(reviews, {"marketplace": UNNAMED_MARKETPLACE})


def known_flag_name(key: str) -> str:
    """Return the name of the column that flags whether the id in ``key`` exists in its lookup."""
    return f"{key}_known"


def mark_known_ids(reviews: DataFrame, lookups: Lookups) -> DataFrame:
    """Left join both lookups, adding their raw names and a ``known_flag_name`` column per key."""
    for key, lookup in lookups.by_key().items():
        flagged = lookup.frame.withColumn(known_flag_name(key), F.lit(True))
        reviews = join(reviews, JoinSide(flagged, lookup.n_bytes), [key], "left")
    return reviews.fillna(False, [known_flag_name(key) for key in KEY_COLUMNS])


def find_orphan_ids(reviews: DataFrame, lookups: Lookups) -> DataFrame:
    """Report ids missing from their lookup per split, with row and product counts and date range."""
    lookup_ids = [
        lookup.frame.select(
            F.lit(key).alias("column_name"), F.col(key).alias("unknown_id")
        )
        for key, lookup in lookups.by_key().items()
    ]
    n_bytes = sum(lookup.n_bytes for lookup in lookups.by_key().values())
    referenced_ids = reviews.unpivot(
        [SPLIT, "product_id", "review_date"], KEY_COLUMNS, "column_name", "unknown_id"
    ).filter(F.col("unknown_id").isNotNull())
    known_ids = JoinSide(reduce(DataFrame.union, lookup_ids), n_bytes)
    return (
        join(referenced_ids, known_ids, ["column_name", "unknown_id"], "left_anti")
        .groupBy(SPLIT, "column_name", "unknown_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(empty_as_null(F.col("product_id"))).alias("n_products"),
            F.min("review_date").alias("first_date"),
            F.max("review_date").alias("last_date"),
        )
    )
