"""Validate shard records against the review schema."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, LongType

from reviewprep.functions.parsing import parse_as
from reviewprep.operators.joins import join_statistics
from reviewprep.schemas import LABELLED_REVIEW, SPLIT
from reviewprep.scratch import stage
from reviewprep.sources.dialect import is_well_quoted
from reviewprep.sources.shards import Shards, bind_fields, field_text

_POSITION_COLUMNS = ("file_name", "block", "sequence")


def validate_records(shards: Shards) -> tuple[DataFrame, DataFrame]:
    """Return the valid and rejected records, reading each shard once.

    Both results have ``file_name`` and ``split``. Valid records are typed. Rejected ones keep their
    ``line_no`` and ``line_text`` and get the first ``reason`` that applies: 'repeated_header',
    'bad_quoting', 'field_count', 'bad_integer' or 'bad_date'. Blank lines are skipped.
    """
    reason = F.col("reason")
    validated_df = (
        shards.lines(LABELLED_REVIEW.names)
        .withColumn("reason", _rejection_reason())
        .withColumn("line_text", F.when(reason.isNotNull(), F.col("line_text")))
    )
    passthrough_columns = [
        *_POSITION_COLUMNS,
        SPLIT,
        "is_record",
        "reason",
        "line_text",
    ]
    lines = stage(
        bind_fields(validated_df, LABELLED_REVIEW, passthrough_columns), "judged-lines"
    )

    records = lines.filter("is_record")
    valid_df = records.filter(reason.isNull()).select(
        "file_name", SPLIT, *LABELLED_REVIEW.names
    )
    rejected_df = (
        join_statistics(
            records.filter(reason.isNotNull()),
            _block_offsets(lines),
            ["file_name", "block"],
        )
        .withColumn("line_no", F.col("sequence") + F.col("offset"))
        .select("file_name", "line_no", SPLIT, "reason", "line_text")
    )
    return valid_df, rejected_df


def _rejection_reason() -> Column:
    line = F.col("line_text")
    return (
        F.when(line == F.col("header"), "repeated_header")
        .when(~is_well_quoted(line), "bad_quoting")
        .when(F.array_size("fields") != F.array_size("names"), "field_count")
        .when(_any_unparsable(LongType()), "bad_integer")
        .when(_any_unparsable(DateType()), "bad_date")
    )


def _any_unparsable(data_type: DataType) -> Column:
    fields = enumerate(LABELLED_REVIEW)
    raw_values = [
        field_text(index) for index, field in fields if field.dataType == data_type
    ]
    parse_failures = [
        raw.isNotNull() & parse_as(raw, data_type.simpleString()).isNull()
        for raw in raw_values
    ]
    return F.greatest(F.lit(False), *parse_failures)


def _block_offsets(lines: DataFrame) -> DataFrame:
    """Compute each block's offset from ``sequence`` to line number, sorting blocks, not lines."""
    block_window = Window.partitionBy("file_name").orderBy("block")
    lines_before = F.sum("n_lines").over(block_window) - F.col("n_lines")
    return (
        lines.groupBy("file_name", "block")
        .agg(F.count("*").alias("n_lines"))
        .select("file_name", "block", (lines_before + 1).alias("offset"))
    )
