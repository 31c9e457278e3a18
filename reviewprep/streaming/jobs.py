"""Streaming jobs that append or upsert to an output table."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reviewprep.schemas import SPLIT
from reviewprep.session import session_settings
from reviewprep.sources.keyed_table import KeyedTable
from reviewprep.storage import escape_glob_path

# For small state keyed by date. With the cluster's shuffle partition count, every batch would
# commit a nearly empty state store for each partition.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}

# For state that grows with the data: store it on disk in RocksDB with changelog checkpointing.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query; ``read`` returns the current contents of its output table.

    ``settings`` override the session configuration for this query only. ``check_input`` runs
    before the query starts and may raise to reject the input.
    """

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    settings: Mapping[str, str] = field(default_factory=dict)
    check_input: Callable[[], None] | None = None

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start the query with ``every`` as its trigger interval. It runs until stopped."""
        return self._start(processingTime=every)

    def catch_up(self) -> DataFrame:
        """Process all available input, then stop and return the output table."""
        self._start(availableNow=True).awaitTermination()
        return self.read()

    def _start(self, **trigger: object) -> StreamingQuery:
        if self.check_input is not None:
            self.check_input()
        # A streaming query copies the session configuration when it starts.
        with session_settings(self.spark, self.settings):
            writer = self.writer.trigger(**trigger)
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")


def table_path(folder: str) -> str:
    """Return the path of the output table within a job's folder."""
    return f"{folder}/table"


def create_append_job(stream_df: DataFrame, folder: str) -> StreamJob:
    """Create a job that appends to a Parquet table partitioned by split.

    The file sink's metadata log provides exactly-once semantics.
    """
    spark = stream_df.sparkSession
    path = table_path(folder)

    def read_table() -> DataFrame:
        return (
            spark.read.schema(stream_df.schema)
            .parquet(escape_glob_path(path))
            .select(stream_df.columns)
        )

    writer = (
        stream_df.writeStream.format("parquet").partitionBy(SPLIT).option("path", path)
    )
    return StreamJob(spark, folder, writer, read_table)


def create_upsert_job(
    stream_df: DataFrame,
    folder: str,
    table: KeyedTable,
    settings: Mapping[str, str],
    transform_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamJob:
    """Create a job that upserts each batch's changed rows. Replaying a batch is idempotent."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(transform_batch(batch_df), batch_id)
        table.compact()

    writer = stream_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return StreamJob(stream_df.sparkSession, folder, writer, table.read, settings)
