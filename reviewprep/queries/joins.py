"""Reviews joined with their lookups and details."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewprep.operators.joins import join
from reviewprep.plans import enrichment
from reviewprep.schemas import KEY_COLUMNS, SPLIT
from reviewprep.sources.tables import read_reviews, read_reviews_and_lookups, read_table

_REVIEW = (SPLIT, "_c0", "product_id")


def dimension_lookup(spark: SparkSession, table_dir: str) -> DataFrame:
    """Inner join reviews to the category lookup to add the category name."""
    reviews, lookups = read_reviews_and_lookups(spark, table_dir)
    join_key = "product_category_id"
    return join(reviews.select(*_REVIEW, join_key), lookups.categories, [join_key])


def enrich_dimensions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Add category and marketplace names, keeping only reviews that match both lookups."""
    return enrichment.with_lookup_names(
        *read_reviews_and_lookups(spark, table_dir)
    ).select(
        *_REVIEW,
        "product_category_id",
        "product_category",
        "marketplace_id",
        "marketplace"
    )


def referential_filter(spark: SparkSession, table_dir: str) -> DataFrame:
    """Keep reviews whose category and marketplace ids are in the lookups, without adding names."""
    matched = enrichment.filter_known_ids(*read_reviews_and_lookups(spark, table_dir))
    return matched.select(*_REVIEW, *KEY_COLUMNS)


def orphan_keys(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return ids missing from the lookups, whose reviews are dropped during preparation."""
    return enrichment.find_orphan_ids(*read_reviews_and_lookups(spark, table_dir))


def join_review_details(spark: SparkSession, table_dir: str) -> DataFrame:
    """Join reviews to their details on review id. Both tables grow, and ids may be duplicated."""
    details = read_table(spark, table_dir, "review_details").select(
        F.col("review_id").alias("_c0"), "star_rating", "view_count", "price_paid"
    )
    return join(
        read_reviews(spark, table_dir).select(*_REVIEW, "review_date"), details, ["_c0"]
    )
