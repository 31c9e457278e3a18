"""Estimate DataFrame sizes and choose partition counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from reviewprep.functions.names import named

# Compressed tables are scanned in splits of at least _MIN_SCAN_SPLIT_BYTES. Regex processing is
# expensive enough to justify a separate task for as little as _MIN_TEXT_TASK_BYTES.
_MIN_SCAN_SPLIT_BYTES = 4 * 1024 * 1024
_MIN_TEXT_TASK_BYTES = 512 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate (total file size for a scan) without reading data."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def row_overhead(n_fields: int) -> int:
    """Return the fixed bytes per hash table row: one word per field plus the entry overhead."""
    return 8 * n_fields + 32


def bytes_in_memory(schema: StructType) -> Column:
    """Return an aggregate expression that estimates the size of the rows in a hash table."""
    row_bytes = F.lit(row_overhead(len(schema))).cast("long")
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.zeroifnull(F.octet_length(named(field.name)))
        elif isinstance(field.dataType, (StructType, ArrayType, MapType)):
            row_bytes += F.zeroifnull(F.octet_length(named(field.name).cast("string")))
    return F.sum(row_bytes)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small table to parallelise text processing that costs more than a shuffle.

    The input is returned unchanged if its scan already uses at least half the cores.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_bytes = estimate_size_bytes(df)
    n_partitions = min(cores, n_bytes // _MIN_TEXT_TASK_BYTES)
    low_parallelism = n_bytes / _MIN_SCAN_SPLIT_BYTES < cores / 2
    return df.repartition(n_partitions) if low_parallelism and n_partitions > 1 else df
