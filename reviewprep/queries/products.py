"""Product-level statistics and the imputation queries based on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewprep.operators.frequencies import compute_modes, top_value_with_runner_up
from reviewprep.operators.imputation import fill_with_mode
from reviewprep.plans import products
from reviewprep.plans.products import CATEGORY, PARENT, PRODUCT, TITLE
from reviewprep.schemas import RAW_COLUMNS, SPLIT
from reviewprep.sources.tables import read_reviews


def group_mode(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each product's most frequent parent, or null if none of its reviews has one."""
    return compute_modes(
        _read_reviews_with_product_id(spark, table_dir), [PARENT], [PRODUCT]
    )


def top_value_per_group(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each product's most frequent raw title, its count and the runner-up's count."""
    return top_value_with_runner_up(
        _read_reviews_with_product_id(spark, table_dir), TITLE, [PRODUCT]
    )


def impute_group_mode(spark: SparkSession, table_dir: str) -> DataFrame:
    """Impute missing parents with the product's most frequent parent across all splits."""
    reviews = read_reviews(spark, table_dir).select(
        SPLIT, "_c0", PRODUCT, PARENT, F.isnull(PARENT).alias("was_missing")
    )
    imputed = fill_with_mode(reviews, [PARENT], [PRODUCT])
    was_filled = F.col("was_missing") & F.isnotnull(PARENT)
    return imputed.withColumn("was_filled", was_filled).drop("was_missing")


def product_fill_rules(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fill missing values with product modes or placeholders. Drop reviews left without a date."""
    reviews = (
        read_reviews(spark, table_dir).select(SPLIT, *RAW_COLUMNS).drop("review_body")
    )
    return products.repair_from_product(reviews)


def imputation_backtest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compare the accuracy of product-mode and split-mode imputation on known ids and flags."""
    return products.backtest_product_fills(read_reviews(spark, table_dir))


def product_conflicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find products with conflicting values, for which product-level imputation is unsafe."""
    return products.conflicting_products(read_reviews(spark, table_dir))


def product_families(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each product's family (products connected by shared parents) and family category."""
    return products.product_families(read_reviews(spark, table_dir))


def impute_until_stable(spark: SparkSession, table_dir: str) -> DataFrame:
    """Impute categories by propagating them through products and parents until convergence."""
    reviews = read_reviews(spark, table_dir).select(
        SPLIT, "_c0", PRODUCT, PARENT, CATEGORY
    )
    return products.spread_categories(reviews)


def _read_reviews_with_product_id(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_reviews(spark, table_dir).filter(F.isnotnull(PRODUCT))
