"""Read the category (record-oriented JSON) and marketplace (column-oriented JSON) lookups."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewprep.operators.joins import JoinSide
from reviewprep.sources.folder import (
    CATEGORY,
    MARKETPLACE,
    DataFile,
    DataFolder,
    readable_paths,
    source_file,
)

_log = logging.getLogger(__name__)

# Read fields as variants, because Spark would coerce any JSON value to fit a string field.
_RECORDS_SCHEMA = "array<struct<id: variant, name: variant>>"
_COLUMNS_SCHEMA = "struct<id: map<string, variant>, name: map<string, variant>>"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


@dataclass(frozen=True)
class Lookups:
    """Both lookup tables, with one row per ID and column names that match the reviews."""

    categories: JoinSide
    marketplaces: JoinSide

    @classmethod
    def of(cls, categories: DataFrame, marketplaces: DataFrame) -> "Lookups":
        """Build the lookups from two stored (id, name) tables, each with unique IDs."""
        return cls(
            JoinSide.stored(categories.toDF("product_category_id", "product_category")),
            JoinSide.stored(marketplaces.toDF("marketplace_id", "marketplace")),
        )

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: DataFolder) -> "Lookups":
        """Load the lookups from a data folder's JSON files, keeping the minimum name per ID."""

        def deduplicate_by_id(
            lookup_df: DataFrame, key_col: str, name_col: str
        ) -> JoinSide:
            deduped_df = lookup_df.groupBy(F.col("id").alias(key_col)).agg(
                F.min(name_col).alias(name_col)
            )
            join_side = JoinSide.computed(deduped_df)
            if join_side.is_empty:
                _log.warning(
                    "No %s could be read in %s; no review will match",
                    name_col,
                    folder.path,
                )
            return join_side

        folder.require(CATEGORY, MARKETPLACE)
        return cls(
            deduplicate_by_id(
                read_categories(spark, folder),
                "product_category_id",
                "product_category",
            ),
            deduplicate_by_id(
                read_marketplaces(spark, folder), "marketplace_id", "marketplace"
            ),
        )

    def by_key(self) -> dict[str, JoinSide]:
        """Map each foreign key column of the reviews to its lookup."""
        return {
            "product_category_id": self.categories,
            "marketplace_id": self.marketplaces,
        }


def read_categories(spark: SparkSession, folder: DataFolder) -> DataFrame:
    """Read ``id`` and ``product_category`` from record-oriented JSON.

    Each file must hold exactly one array of objects, such as ``[{"id": 4, "name": "a"}]``; other
    files yield no rows. Non-integer IDs and non-string names become null.
    """
    records = F.col("records")
    # Spark would otherwise accept a single object as a one-element array.
    is_array = F.col("text").rlike(r"(?s)\A\s*\[.*\]\s*\z")
    return (
        _read_documents(spark, folder.having(CATEGORY))
        .select(F.when(is_array, _parse_json(_RECORDS_SCHEMA)).alias("records"))
        .select(
            F.inline(
                F.when(F.forall(records, lambda record: record.isNotNull()), records)
            )
        )
        .select(
            _strict_variant_cast("id", "bigint"),
            _strict_variant_cast("name", "string").alias("product_category"),
        )
    )


def read_marketplaces(spark: SparkSession, folder: DataFolder) -> DataFrame:
    """Read ``id`` and ``marketplace`` from column-oriented JSON.

    Each file must hold exactly one object of the form ``{"id": {"0": 3}, "name": {"0": "b"}}``;
    other files yield no rows. Returns one row per index under ``id``, with the name at the same
    index, if any. Non-integer IDs and non-string names become null.
    """
    parsed_df = _read_documents(spark, folder.having(MARKETPLACE)).withColumn(
        "columns", _parse_json(_COLUMNS_SCHEMA)
    )
    id_map = F.when(F.col("columns.name").isNotNull(), F.col("columns.id"))
    ids = parsed_df.select("file_path", F.explode(id_map).alias("index", "id"))
    names = parsed_df.select(
        "file_path", F.explode("columns.name").alias("index", "marketplace")
    )
    # Each map lookup scans the whole map, so use a join to stay linear in the number of indexes.
    joined_df = ids.join(names, ["file_path", "index"], "left")
    return joined_df.select(
        _strict_variant_cast("id", "bigint"),
        _strict_variant_cast("marketplace", "string"),
    )


def _read_documents(spark: SparkSession, files: Sequence[DataFile]) -> DataFrame:
    text = F.ltrim("value", F.lit("\N{BYTE ORDER MARK}")).alias("text")
    documents = spark.read.text(readable_paths(files), wholetext=True)
    return documents.select(source_file("file_path"), text)


def _parse_json(schema: str) -> Column:
    """Parse the ``text`` column, returning null unless it holds exactly one JSON value.

    Spark ignores anything after the first value, so wrap the text in brackets to force a full
    parse. Only a single value gives an array of length 1, and of length 2 with an element appended.
    """
    wrapped_length, appended_length = (
        F.json_array_length(F.concat(F.lit("["), "text", F.lit(suffix)))
        for suffix in ("]", ",0]")
    )
    return F.when(
        (wrapped_length == 1) & (appended_length == 2),
        F.from_json("text", schema, _STRICT_JSON),
    )


def _strict_variant_cast(col_name: str, sql_type: str) -> Column:
    """Cast a variant column to 'bigint' or 'string', returning null if it holds another type."""
    type_matches = F.schema_of_variant(col_name) == sql_type.upper()
    return F.when(type_matches, F.col(col_name).cast(sql_type)).alias(col_name)
