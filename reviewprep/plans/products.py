"""Impute missing review values from other reviews of the same product and of related products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewprep.functions.gaps import empty_as_null
from reviewprep.operators.backtest import backtest_modes
from reviewprep.operators.cleaning import clean_columns
from reviewprep.operators.components import component_roots
from reviewprep.operators.frequencies import (
    COLUMN_NAME,
    N_ROWS,
    find_conflicts,
    mode_of,
    tally,
)
from reviewprep.operators.imputation import (
    drop_missing,
    empty_to_null,
    fill_with_constants,
    fill_with_mode,
)
from reviewprep.operators.joins import join_statistics, join
from reviewprep.operators.propagation import fill_until_stable
from reviewprep.schemas import FLAG_COLUMNS, KEY_COLUMNS, RAW_COLUMNS, SPLIT
from reviewprep.scratch import stage

PRODUCT = "product_id"
PARENT = "product_parent"
TITLE = "product_title"
CATEGORY = "product_category_id"

# Fallback values for text that cannot be imputed from the product's other reviews.
PLACEHOLDERS = {TITLE: "no title", "review_headline": "no headline"}


def repair_from_product(reviews: DataFrame) -> DataFrame:
    """Impute missing values with the mode per split and product.

    Titles and headlines that are still missing get a placeholder, and rows that still have no date
    are dropped. Text is not cleaned, but empty strings count as missing.
    """
    impute_columns = [PARENT, TITLE, "review_date", *FLAG_COLUMNS, *KEY_COLUMNS]
    imputed = fill_with_mode(
        empty_to_null(reviews, RAW_COLUMNS),
        impute_columns,
        [SPLIT, PRODUCT],
        many_groups=True,
    )
    return drop_missing(fill_with_constants(imputed, PLACEHOLDERS), ["review_date"])


def conflicting_products(reviews: DataFrame) -> DataFrame:
    """Return products whose reviews have conflicting parents, categories or cleaned titles."""
    cleaned = empty_to_null(
        clean_columns(_filter_with_product_id(reviews), [TITLE]), [TITLE]
    )
    return find_conflicts(cleaned, [PARENT, CATEGORY, TITLE], [PRODUCT])


def backtest_product_fills(reviews: DataFrame) -> DataFrame:
    """Count how often the split mode and the product mode correctly predict a known id or flag."""
    normalised = empty_to_null(reviews, [PRODUCT, *FLAG_COLUMNS])
    return backtest_modes(
        normalised, [*KEY_COLUMNS, *FLAG_COLUMNS], [SPLIT], PRODUCT
    ).withColumnsRenamed(
        {
            "n_group_hits": "n_split_hits",
            "n_subgroup_guesses": "n_product_guesses",
            "n_subgroup_hits": "n_product_hits",
        }
    )


def spread_categories(reviews: DataFrame) -> DataFrame:
    """Fill missing categories by product, then by parent, repeating until convergence.

    ``fill_round`` is 0 for a category present in the input, otherwise the iteration that filled it.
    """
    keyed = reviews.withColumn("_product", empty_as_null(F.col(PRODUCT)))
    return fill_until_stable(keyed, CATEGORY, "_product", PARENT, "fill_round").drop(
        "_product"
    )


def product_families(reviews: DataFrame) -> DataFrame:
    """Return one row per product with its family: the connected component over shared parents.

    ``family_id`` is the family's lowest product id and ``family_category_id`` the most frequent
    category across its reviews. ``n_products`` and ``n_parents`` give its size.
    """
    counts = stage(
        tally(_filter_with_product_id(reviews), [PARENT, CATEGORY], [PRODUCT]),
        "product-counts",
    )

    # Represent each product by its lowest parent id. The graph then contains only parent nodes,
    # and only the few products with multiple parents add edges.
    product_nodes = counts.groupBy(PRODUCT).agg(F.min(PARENT).alias("node"))
    with_nodes = join_statistics(counts, product_nodes, [PRODUCT])
    with_roots = join(
        with_nodes, component_roots(with_nodes.select(PARENT, "node")), ["node"], "left"
    )

    root = F.coalesce("root", "node")
    family_key = F.struct(
        root.alias("root"), F.when(root.isNull(), F.col(PRODUCT)).alias("loner")
    )
    # Flag exactly one row per product: the count for its lowest parent, or for null if it has none.
    is_product = (F.col(COLUMN_NAME) == PARENT) & F.col(PARENT).eqNullSafe(
        F.col("node")
    )
    members = with_roots.withColumns({"family": family_key, "is_product": is_product})

    families = (
        members.groupBy("family", PARENT, CATEGORY)
        .agg(
            F.sum(N_ROWS).alias(N_ROWS),
            F.min(PRODUCT).alias(PRODUCT),
            F.count_if("is_product").alias("n_products"),
        )
        .groupBy("family")
        .agg(
            F.min(PRODUCT).alias("family_id"),
            F.sum("n_products").alias("n_products"),
            F.count(PARENT).alias("n_parents"),
            mode_of(CATEGORY).alias("family_category_id"),
        )
    )
    products = members.filter("is_product").select(PRODUCT, "family")
    return join_statistics(products, families, ["family"]).drop("family")


def _filter_with_product_id(reviews: DataFrame) -> DataFrame:
    return reviews.filter(F.col(PRODUCT) != "")
