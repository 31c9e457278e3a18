"""Schemas and column groups for the review data."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SPLIT = "split"
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
SPLITS = (TRAIN, TEST, VALIDATION)

LABEL = "helpful"


def struct_of(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def text_schema(names: Iterable[str]) -> StructType:
    return struct_of(**dict.fromkeys(names, StringType()))


# Schema of the raw export. ``_c0`` is the row id, which has a blank header in the CSV shards.
RAW_REVIEW = struct_of(
    _c0=LongType(),
    product_id=StringType(),
    product_parent=LongType(),
    product_title=StringType(),
    vine=StringType(),
    verified_purchase=StringType(),
    review_headline=StringType(),
    review_body=StringType(),
    review_date=DateType(),
    marketplace_id=LongType(),
    product_category_id=LongType(),
)

LABELLED_REVIEW = StructType([*RAW_REVIEW, *struct_of(helpful=BooleanType())])

DELIVERED_REVIEW = StructType(
    [*LABELLED_REVIEW, *struct_of(split=StringType(), loaded_at=TimestampNTZType())]
)

REVIEW_DETAILS = struct_of(
    review_id=LongType(),
    split=StringType(),
    star_rating=ByteType(),
    photo_count=ShortType(),
    view_count=IntegerType(),
    price_paid=DecimalType(9, 2),
    reading_seconds=FloatType(),
    reviewer_score=DoubleType(),
    device=StringType(),
    edited=BooleanType(),
    member_since=DateType(),
    checked_at=TimestampNTZType(),
)

LOOKUP = struct_of(id=LongType(), name=StringType())

# The model-ready columns, in output order.
FEATURES = struct_of(
    _c0=LongType(),
    product_id=StringType(),
    product_title=StringType(),
    review_headline=StringType(),
    review_body=StringType(),
    marketplace_id=LongType(),
    product_category_id=LongType(),
    verified_purchase=IntegerType(),
    vine=IntegerType(),
    review_date_day_of_week=IntegerType(),
    review_headline_length=DoubleType(),
    review_body_length=DoubleType(),
)

RAW_COLUMNS = tuple(RAW_REVIEW.names)
FEATURE_COLUMNS = tuple(FEATURES.names)
TEXT_COLUMNS = ("product_title", "review_headline", "review_body")
KEY_COLUMNS = ("marketplace_id", "product_category_id")
FLAG_COLUMNS = ("verified_purchase", "vine")
