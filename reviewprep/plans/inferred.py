"""Clean and impute reviews from shards that have no declared schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField

from reviewprep.operators.imputation import fill_by_type
from reviewprep.plans import steps
from reviewprep.schemas import (
    FLAG_COLUMNS,
    KEY_COLUMNS,
    LABEL,
    RAW_REVIEW,
    SPLIT,
    TEXT_COLUMNS,
)
from reviewprep.scratch import stage
from reviewprep.sources.inference import read_inferred
from reviewprep.sources.shards import Shards

# Identifiers and columns that preprocessing cleans or encodes, which have their own missing-value
# rules. These and the join keys are the only columns whose inferred types are overridden.
_SPECIAL_CASE_COLUMNS = ("_c0", "product_id", *TEXT_COLUMNS, "review_date")
_TYPE_OVERRIDES = {
    name: RAW_REVIEW[name].dataType.simpleString()
    for name in (*_SPECIAL_CASE_COLUMNS, *KEY_COLUMNS)
}


def clean_inferred_reviews(
    shards: Shards, shard_types: DataFrame, settings: steps.Settings = steps.DEFAULTS
) -> DataFrame:
    """Read shards with inferred types, apply ``clean_reviews`` and impute the non-train splits.

    The product parent, flags and any extra columns keep their inferred types. They are imputed with
    the split's mean for fractional types and its mode otherwise; only the label is never imputed.
    Join keys are always read as integers, since the mean of two ids is not a valid id.
    """
    required_types = _TYPE_OVERRIDES | dict.fromkeys(FLAG_COLUMNS)
    reviews = read_inferred(shards, required_types, steps.RESERVED_NAMES, shard_types)
    reviews = stage(steps.clean_reviews(reviews, settings), "inferred-reviews")
    excluded_cols = (SPLIT, LABEL, *_SPECIAL_CASE_COLUMNS, *steps.RESERVED_NAMES)
    impute_cols = [name for name in reviews.columns if name not in excluded_cols]
    imputed = fill_by_type(reviews.filter(~steps.is_train()), impute_cols, [SPLIT])
    flags = {flag: _flag_to_string(reviews.schema[flag]) for flag in FLAG_COLUMNS}
    return reviews.filter(steps.is_train()).unionByName(imputed).withColumns(flags)


def _flag_to_string(field: StructField) -> Column:
    """Convert a flag to the string that feature encoding expects; booleans become 'Y' or 'N'."""
    value = F.col(field.name)
    if field.dataType == BooleanType():
        return F.when(value, "Y").when(~value, "N")
    return value.cast("string")
