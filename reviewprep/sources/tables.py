"""Read and write the typed tables in a warehouse folder, each stored as ``<name>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reviewprep import schemas
from reviewprep.functions.names import quoted_columns
from reviewprep.operators.sizes import repartition_small_scan
from reviewprep.sources.folder import file_stream_reader
from reviewprep.sources.lookups import Lookups
from reviewprep.storage import escape_glob_path

_SCHEMAS = {
    "reviews": schemas.DELIVERED_REVIEW,
    "review_details": schemas.REVIEW_DETAILS,
    "categories": schemas.LOOKUP,
    "marketplaces": schemas.LOOKUP,
}


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, from a single file or a folder of files."""
    return spark.read.schema(_SCHEMAS[name]).parquet(
        escape_glob_path(f"{table_dir}/{name}.parquet")
    )


def read_reviews(
    spark: SparkSession, table_dir: str, for_cleaning: bool = False
) -> DataFrame:
    """Read the reviews table. ``for_cleaning`` repartitions a small table for more parallelism."""
    reviews = read_table(spark, table_dir, "reviews")
    return repartition_small_scan(reviews) if for_cleaning else reviews


def read_lookup_tables(spark: SparkSession, table_dir: str) -> Lookups:
    return Lookups.of(
        read_table(spark, table_dir, "categories"),
        read_table(spark, table_dir, "marketplaces"),
    )


def read_reviews_and_lookups(
    spark: SparkSession, table_dir: str, for_cleaning: bool = False
) -> tuple[DataFrame, Lookups]:
    return read_reviews(spark, table_dir, for_cleaning), read_lookup_tables(
        spark, table_dir
    )


def stream_reviews(
    spark: SparkSession, table_dir: str, max_files_per_batch: int = 10_000
) -> DataFrame:
    """Read the reviews table as a stream, picking up files as they are added."""
    reader = file_stream_reader(spark, table_dir, max_files_per_batch).schema(
        schemas.DELIVERED_REVIEW
    )
    # The file stream source accepts a single file only if its path is a glob pattern.
    return reader.parquet(table_dir + "/{reviews.parquet}")


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df``, then read it back and return it."""
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(escape_glob_path(path))
    return stored_df.select(quoted_columns(df.columns)) if partition_by else stored_df
