"""Clean text columns, and measure what the cleaning removes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewprep.functions import text
from reviewprep.functions.names import quoted_columns, named


def clean_columns(
    df: DataFrame, columns: Sequence[str], max_symbol_runs: int | None = None
) -> DataFrame:
    """Strip markup, emoji and symbols from ``columns``, replacing the original columns."""
    return df.withColumns(
        {name: text.clean_text(named(name), max_symbol_runs) for name in columns}
    )


def clean_columns_capped(
    df: DataFrame, columns: Sequence[str], max_symbol_runs: int
) -> DataFrame:
    """Clean with a cap on removed symbol runs; ``differs`` flags rows in which symbols remain."""
    uncapped_names = {name: f"_uncapped_{name}" for name in columns}

    def clean_with_cap(name: str) -> Column:
        # If the bytes removed are within the cap, so are the runs. Most texts skip a second pass.
        bytes_removed = F.octet_length(named(name)) - F.octet_length(
            named(uncapped_names[name])
        )
        return F.when(
            bytes_removed <= max_symbol_runs, named(uncapped_names[name])
        ).otherwise(text.clean_text(named(name), max_symbol_runs))

    mismatches = [named(name) != named(uncapped_names[name]) for name in columns]
    return (
        df.withColumns(
            {uncapped_names[name]: text.clean_text(named(name)) for name in columns}
        )
        .withColumns({name: clean_with_cap(name) for name in columns})
        .withColumn("differs", F.greatest(F.lit(False), *mismatches))
        .drop(*uncapped_names.values())
    )


def cleaning_impact(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count changed and emptied texts, and characters removed by each step, per group and column.

    Nulls and empty strings are not counted.
    """

    def sum_or_zero(char_count: Column) -> Column:
        return F.coalesce(F.sum(char_count), F.lit(0))

    group_columns = quoted_columns(by)
    text_columns = ("raw", "untagged", "deleted", "symbols")
    lengths = (
        df.unpivot(group_columns, quoted_columns(columns), "column_name", "raw")
        .withColumn("untagged", text.strip_markup(F.col("raw")))
        .withColumn("deleted", text.deleted_characters(F.col("untagged")))
        .withColumn("symbols", text.strip_emoji(F.col("deleted")))
        .withColumns({name: F.length(name) for name in text_columns})
    )
    raw_len, untagged_len, deleted_len, symbols_len = quoted_columns(text_columns)
    cleaned_len = untagged_len - deleted_len
    return lengths.groupBy(*group_columns, "column_name").agg(
        F.count_if(raw_len > 0).alias("n_texts"),
        F.count_if(cleaned_len < raw_len).alias("n_changed"),
        F.count_if((raw_len > 0) & (cleaned_len == 0)).alias("n_emptied"),
        sum_or_zero(raw_len).alias("chars_raw"),
        sum_or_zero(raw_len - untagged_len).alias("chars_markup"),
        sum_or_zero(deleted_len - symbols_len).alias("chars_emoji"),
        sum_or_zero(symbols_len).alias("chars_symbols"),
        sum_or_zero(cleaned_len).alias("chars_kept"),
    )


def removed_characters(df: DataFrame, column: str) -> DataFrame:
    """Return each ``code_point`` that the emoji or symbol ``step`` removes from the column.

    ``n_occurrences`` counts the removals and ``n_texts`` the texts with at least one. Characters
    inside tags are excluded.
    """
    deleted = text.deleted_characters(text.strip_markup(named(column)))
    # Explode each text's distinct characters followed by all of its characters. This gives both
    # counts in one pass, without row IDs or a distinct aggregate.
    exploded_df = (
        df.select(F.split(deleted, "").alias("every"))
        .select("every", F.array_distinct("every").alias("unique"))
        .select(
            F.array_size("unique").alias("n_unique"),
            F.concat("unique", "every").alias("both"),
        )
        .select("n_unique", F.posexplode_outer("both").alias("position", "character"))
    )
    in_distinct_prefix = F.col("position") < F.col("n_unique")
    return (
        exploded_df.groupBy("character")
        .agg(
            F.count_if(~in_distinct_prefix).alias("n_occurrences"),
            F.count_if(in_distinct_prefix).alias("n_texts"),
        )
        .filter(F.col("character") != "")
        .select(
            F.ascii("character").alias("code_point"),
            F.when(text.is_emoji(F.col("character")), "emoji")
            .otherwise("symbols")
            .alias("step"),
            "n_occurrences",
            "n_texts",
        )
    )
