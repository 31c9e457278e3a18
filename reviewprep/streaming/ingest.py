"""Watch a data folder and append each new shard to a review table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from reviewprep.operators.cleaning import clean_columns
from reviewprep.operators.imputation import empty_to_null
from reviewprep.schemas import RAW_REVIEW, SPLIT, SPLITS, TEXT_COLUMNS, struct_of
from reviewprep.sources.folder import (
    find_hidden_files,
    require_readable,
    collect_routed_files,
    watch_folder,
)
from reviewprep.sources.shards import Shards
from reviewprep.storage import Storage, escape_glob_path
from reviewprep.streaming.jobs import StreamJob, table_path

_INGESTED_SCHEMA = StructType(
    [*struct_of(split=StringType(), file_name=StringType()), *RAW_REVIEW]
)


def ingest_shards(
    spark: SparkSession,
    data_folder: str,
    folder: str,
    max_files_per_batch: int = 10_000,
) -> StreamJob:
    """Append each shard's typed, cleaned records. Text that is empty after cleaning becomes null.

    The stream carries file names, so each batch can use the regular shard reader, which parses
    each file by its own header. Files must be moved into the folder atomically. A shard that Spark
    treats as a hidden file fails the job at startup or on the next batch, with an error naming it.
    """
    path = table_path(folder)

    def validate_file_names() -> None:
        require_readable(
            [
                file
                for file in find_hidden_files(spark, data_folder)
                if file.role in SPLITS
            ]
        )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        validate_file_names()
        files = collect_routed_files(batch_df)
        if files:
            cleaned_df = clean_columns(Shards.open(spark, files).read(), TEXT_COLUMNS)
            output_df = empty_to_null(cleaned_df, TEXT_COLUMNS).withColumn(
                "batch", F.lit(batch_id)
            )
            # A replayed batch has the same files, so it overwrites exactly its own partitions.
            writer = output_df.write.partitionBy(SPLIT, "batch")
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                path, mode="overwrite"
            )

    def read_table() -> DataFrame:
        if not Storage(spark, path).exists(path):
            return spark.createDataFrame([], _INGESTED_SCHEMA)
        return (
            spark.read.schema(_INGESTED_SCHEMA)
            .parquet(escape_glob_path(path))
            .select(_INGESTED_SCHEMA.names)
        )

    new_files = watch_folder(spark, data_folder, max_files_per_batch)
    shards = new_files.filter(F.col("role").isin(*SPLITS))
    writer = shards.writeStream.foreachBatch(append_batch)
    return StreamJob(spark, folder, writer, read_table, check_input=validate_file_names)
