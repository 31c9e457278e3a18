"""Infer column types from shard data, for exports without a declared schema."""

from collections import Counter
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewprep.functions.names import named
from reviewprep.functions.parsing import (
    narrowest_type,
    parse_as,
    whole_number,
    widest_type,
)
from reviewprep.operators.profiling import CATEGORICAL, NUMERIC
from reviewprep.schemas import SPLIT, text_schema
from reviewprep.sources.shards import Shards


def read_inferred(
    shards: Shards,
    required: Mapping[str, str | None] | None = None,
    reserved: Collection[str] = (),
    shard_types: DataFrame | None = None,
) -> DataFrame:
    """Read ``split`` and the union of all shard columns, typed by ``merge_shard_types``.

    The ``required`` columns come first, even if absent, with the given SQL type or else the
    inferred one. A widened column required as bigint keeps every whole-number value, such as
    '12.0', so an invalid value becomes null without affecting the rest of the column. Extra columns
    must not use a ``reserved`` name. Pass the result of ``infer_shard_types`` to save a scan.
    """
    inferred = merge_shard_types(
        infer_shard_types(shards) if shard_types is None else shard_types
    )
    required_types = {
        name: dtype or inferred.get(name, "string")
        for name, dtype in (required or {}).items()
    }
    extra_types = {
        name: dtype for name, dtype in inferred.items() if name not in required_types
    }
    name_counts = Counter(
        name.lower()
        for name in (SPLIT, "file_name", *reserved, *required_types, *extra_types)
    )
    if conflicts := [name for name in extra_types if name_counts[name.lower()] > 1]:
        raise ValueError(
            f"These column names of the shards are taken: {', '.join(conflicts)}"
        )

    def cast_column(name: str, type_name: str) -> Column:
        is_widened = type_name == "bigint" and inferred.get(name) not in (
            "int",
            "bigint",
        )
        if is_widened or type_name == "whole":
            return whole_number(named(name)).alias(name)
        return parse_as(named(name), type_name).alias(name)

    types = required_types | extra_types
    raw_df = shards.read(text_schema(types))
    return raw_df.select(
        SPLIT, *[cast_column(name, type_name) for name, type_name in types.items()]
    )


def infer_shard_types(shards: Shards) -> DataFrame:
    """Return one row per file and header column, with the narrowest type that fits its values.

    ``position`` is 1-based. ``n_values`` counts non-empty fields; a column with none is typed as
    'string'. ``has_fractions`` distinguishes fractional values from whole numbers such as '12.0'.
    ``n_records`` holds the file's record count for its first column and 0 for the others. All files
    are read in a single scan, and only per-type counts are shuffled.
    """
    text = F.col("text")
    is_fractional = (F.col("type") == "double") & whole_number(text).isNull()
    column_stats = (
        shards.records()
        .select("file_name", F.posexplode("fields").alias("index", "text"))
        .withColumn("type", F.when(text.isNotNull(), narrowest_type(text)))
        .groupBy("file_name", "index", "type")
        .agg(
            F.count("*").alias("n_fields"),
            F.bool_or(is_fractional).alias("has_fractions"),
        )
        .groupBy("file_name", "index")
        .agg(
            F.collect_set("type").alias("types"),
            F.sum(F.when(F.isnotnull("type"), F.col("n_fields"))).alias("n_values"),
            F.sum(F.when(F.col("index") == 0, F.col("n_fields"))).alias("n_records"),
            F.bool_or("has_fractions").alias("has_fractions"),
        )
    )
    header_columns = shards.headers().select(
        "file_name", SPLIT, F.posexplode("names").alias("index", "column_name")
    )
    return header_columns.join(column_stats, ["file_name", "index"], "left").select(
        "file_name",
        (F.col("index") + 1).alias("position"),
        SPLIT,
        "column_name",
        widest_type(F.col("types")).alias("inferred_type"),
        F.coalesce("n_values", F.lit(0)).alias("n_values"),
        F.coalesce("has_fractions", F.lit(False)).alias("has_fractions"),
        F.coalesce("n_records", F.lit(0)).alias("n_records"),
    )


def inferred_missing_report(shard_types: DataFrame) -> DataFrame:
    """Report the type and missing-value count of each header column, per non-empty split.

    ``inferred_type`` is the widest type across the split's files with values in the column, and
    determines ``kind``. ``n_missing`` is the number of ``n_rows`` whose field is empty or missing,
    or whose file lacks the column. For duplicate column names only the first is used, and unnamed
    columns are excluded.
    """
    first_occurrence = F.min(
        F.struct("position", "inferred_type", "n_values", "n_records")
    )
    n_rows = F.sum("n_records").over(Window.partitionBy(SPLIT))
    is_numeric = F.col("inferred_type").isin("int", "bigint", "double")
    return (
        shard_types.filter(F.col("column_name") != "")
        .groupBy(SPLIT, "file_name", "column_name")
        .agg(first_occurrence.alias("own"))
        .select(SPLIT, "column_name", "own.*")
        .groupBy(SPLIT, "column_name")
        .agg(
            _widest_type_across_files().alias("inferred_type"),
            *[F.sum(name).alias(name) for name in ("n_values", "n_records")],
        )
        .select(
            SPLIT,
            "column_name",
            "inferred_type",
            F.when(is_numeric, NUMERIC).otherwise(CATEGORICAL).alias("kind"),
            n_rows.alias("n_rows"),
            (n_rows - F.col("n_values")).alias("n_missing"),
        )
        .filter(F.col("n_rows") > 0)
    )


def merge_shard_types(shard_types: DataFrame) -> dict[str, str]:
    """Return the widest type of each named column across all shards.

    Files with no values in the column are ignored. A floating-point column with no fractional
    values is reported as 'whole', because exporters write integer columns with nulls as floats.
    """
    widest = _widest_type_across_files()
    merged_type = F.when(
        (widest == "double") & ~F.bool_or("has_fractions"), "whole"
    ).otherwise(widest)
    column_types = (
        shard_types.filter(F.col("column_name") != "")
        .groupBy("column_name")
        .agg(F.min("position").alias("position"), merged_type.alias("type"))
    )
    rows = sorted(
        column_types.collect(), key=lambda row: (row.position, row.column_name)
    )
    return {row.column_name: row.type for row in rows}


def _widest_type_across_files() -> Column:
    return widest_type(
        F.collect_set(F.when(F.col("n_values") > 0, F.col("inferred_type")))
    )
