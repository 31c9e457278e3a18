"""Union CSV shards into one DataFrame, resolving columns by name from each file's header.

Spark's CSV reader resolves columns by position, and would silently misalign a shard with a
different column order; it also drops some lines and caps the number of fields. Headers are
therefore fetched first. All shards are then read in one splittable text scan, split into fields in
the JVM, and joined to a small header table that holds the column positions.

Each line after the header is one record, unless it is empty or contains only spaces.
"""

import csv
import itertools
import sys
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewprep.functions.parsing import parse_as
from reviewprep.operators.joins import JoinSide, join
from reviewprep.operators.sizes import estimate_size_bytes
from reviewprep.schemas import RAW_REVIEW, SPLIT, SPLITS, text_schema
from reviewprep.sources.dialect import QUOTING, split_fields
from reviewprep.sources.folder import (
    DataFile,
    DataFolder,
    readable_paths,
    require_readable,
    source_file,
)
from reviewprep.storage import Storage

ROW_ID = "_c0"

# Fetching a header takes about 1 ms on the driver and 100 ms in its own task, so a Spark job is
# only worthwhile above this many files.
DIRECT_HEADER_LIMIT = 10_000

# The lower 33 bits of ``monotonically_increasing_id`` hold the row number within a partition.
_ROWS_PER_TASK = 1 << 33

_FILES = pa.schema({"file_name": pa.string(), "layout": pa.int32()})
_LAYOUTS = pa.schema(
    {
        "layout": pa.int32(),
        SPLIT: pa.string(),
        "header": pa.string(),
        "names": pa.list_(pa.string()),
        "positions": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class Shards:
    """CSV files from one folder, with their header lines.

    With ``multi_line``, quoted fields may contain line breaks. The files are then not splittable,
    and an unclosed quote consumes the following lines.
    """

    spark: SparkSession
    files: Sequence[DataFile]
    header_lines: Sequence[str]
    multi_line: bool = False

    @classmethod
    def open(
        cls, spark: SparkSession, files: Sequence[DataFile], multi_line: bool = False
    ) -> "Shards":
        """Fetch the header lines of ``files`` without reading any records."""
        require_readable(files)
        read_headers = (
            _read_headers_on_driver
            if len(files) <= DIRECT_HEADER_LIMIT
            else _read_headers_on_executors
        )
        return cls(
            spark, files, read_headers(spark, files) if files else [], multi_line
        )

    @classmethod
    def in_folder(
        cls, spark: SparkSession, path: str, all_splits: bool = True
    ) -> "Shards":
        """Open a data folder's shards. With ``all_splits``, raise an error if a split has none."""
        folder = DataFolder.open(spark, path)
        return cls.open(
            spark, folder.require(*SPLITS) if all_splits else folder.having(*SPLITS)
        )

    def read(self, schema: StructType = RAW_REVIEW) -> DataFrame:
        """Return one row per record, with ``split``, ``file_name`` and the columns of ``schema``.

        Absent columns and missing, empty or unparsable fields are null. Columns not in the schema
        and extra fields are ignored.
        """
        return bind_fields(
            self.records(schema.names), schema, carry=[SPLIT, "file_name"]
        )

    def headers(self) -> DataFrame:
        """Return each file's ``file_name``, ``split``, ``header`` line and column ``names``."""
        files, layouts = self._layouts(())
        return join(files.frame, layouts, ["layout"]).drop("layout", "positions")

    def records(self, columns: Sequence[str] = ()) -> DataFrame:
        """Return each record's ``fields`` as a string array, joined to its file's ``headers`` row.

        ``positions`` holds the 0-based index of each of ``columns`` in the file, or -1 if absent.
        """
        if self.multi_line:
            return self._with_headers(self._multi_line_records(), columns)
        records = self._scan().filter("is_record")
        fields = split_fields(F.col("line_text")).alias("fields")
        return self._with_headers(records.select("file_name", fields), columns)

    def lines(self, columns: Sequence[str] = ()) -> DataFrame:
        """Like ``records``, but return every line with its ``line_text`` and an ``is_record`` flag.

        ``block`` is the byte offset of the file block read by a task, and ``sequence`` is the
        0-based line index within that block.
        """
        lines = self._scan().withColumn("fields", split_fields(F.col("line_text")))
        return self._with_headers(lines, columns)

    def _scan(self) -> DataFrame:
        lines = _read_text_blocks(self.spark, self.files).select(
            source_file("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            (F.monotonically_increasing_id() % _ROWS_PER_TASK).alias("sequence"),
            F.col("value").alias("line_text"),
        )
        # A union inherits the session of its left side, so later steps use the caller's session.
        nulls = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in lines.schema
        ]
        lines = self.spark.range(1).select(nulls).limit(0).union(lines)
        is_header = (F.col("block") == 0) & (F.col("sequence") == 0)
        return lines.withColumn("is_record", ~is_header & (F.ltrim("line_text") != ""))

    def _multi_line_records(self) -> DataFrame:
        """Read records with Spark's CSV reader, which is required for multiline quoted fields."""
        max_columns = max(
            (len(_parse_header(line)) for line in set(self.header_lines)), default=1
        )
        fields = [f"field_{index}" for index in range(max_columns)]
        # Declaring an extra, unselected column keeps records with too few or too many fields off
        # the reader's slow path for malformed rows.
        schema = text_schema([*fields, "spare"])

        def read_csv(files: Sequence[DataFile], header: bool) -> DataFrame:
            reader = self.spark.read.options(header=header, multiLine=True, **QUOTING)
            df = reader.csv(readable_paths(files), schema)
            return df.select(source_file("file_name"), F.array(*fields).alias("fields"))

        # The reader already skips a blank first line, so header=True would also drop a record.
        headerless = {
            file
            for file, line in zip(self.files, self.header_lines)
            if not line.strip(" \t")
        }
        df = read_csv(
            [file for file in self.files if file not in headerless], header=True
        )
        return (
            df.union(read_csv(sorted(headerless), header=False)) if headerless else df
        )

    def _with_headers(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        files, layouts = self._layouts(columns)
        return join(join(df, files, ["file_name"], "left"), layouts, ["layout"], "left")

    def _layouts(self, columns: Sequence[str]) -> tuple[JoinSide, JoinSide]:
        """Return a table of each file's layout ID and a table of the distinct layouts.

        Keeping them separate lets the first be broadcast even for hundreds of thousands of files.
        """
        layout_ids: dict[tuple[str, str], int] = {}
        files = [
            (file.file_name, layout_ids.setdefault((file.role, line), len(layout_ids)))
            for file, line in zip(self.files, self.header_lines)
        ]
        layouts = []
        for (split, line), layout_id in layout_ids.items():
            names = _parse_header(line)
            positions = [names.index(name) if name in names else -1 for name in columns]
            layouts.append((layout_id, split, line, names, positions))
        return self._side(files, _FILES), self._side(layouts, _LAYOUTS)

    def _side(self, rows: Sequence[tuple], schema: pa.Schema) -> JoinSide:
        records = [dict(zip(schema.names, row)) for row in rows]
        return JoinSide.local(self.spark, pa.Table.from_pylist(records, schema))


def read_shards(
    spark: SparkSession, folder: str, schema: StructType = RAW_REVIEW
) -> DataFrame:
    """Read all shards in a data folder, assigning each file to a split by its name."""
    return Shards.in_folder(spark, folder).read(schema)


def field_text(index: int) -> Column:
    """Return the raw string value of a record's field at ``positions[index]``."""
    return F.expr(f"get(fields, positions[{index}])")


def bind_fields(
    records: DataFrame, schema: StructType, carry: Sequence[str]
) -> DataFrame:
    """Select the ``carry`` columns, then parse ``fields`` into the columns of ``schema``.

    The records' ``positions`` array must list the schema's columns in order.
    """
    typed_columns = [
        parse_as(field_text(index), field.dataType.simpleString()).alias(field.name)
        for index, field in enumerate(schema)
    ]
    return records.select(*carry, *typed_columns)


def _parse_header(header_line: str) -> list[str]:
    first, *rest = next(csv.reader([header_line])) or [""]
    return [first or ROW_ID, *rest]


def _read_headers_on_driver(
    spark: SparkSession, files: Sequence[DataFile]
) -> list[str]:
    storage = Storage(spark, files[0].path)
    with ThreadPoolExecutor(max_workers=min(32, 1 + len(files) // 16)) as pool:
        return list(
            pool.map(lambda file: sys.intern(storage.first_line(file.path)), files)
        )


def _read_headers_on_executors(
    spark: SparkSession, files: Sequence[DataFile]
) -> list[str]:
    """Read each file's first line in its own task, collecting each distinct header only once."""
    lines = _read_text_blocks(spark, files, 1 << 42).select(
        "value", source_file("file_name")
    )
    layouts = lines.rdd.mapPartitions(lambda rows: itertools.islice(rows, 1))
    layouts = (
        layouts.groupByKey(spark.sparkContext.defaultParallelism)
        .mapValues(list)
        .collect()
    )
    header_by_file = {name: header for header, names in layouts for name in names}
    return [header_by_file.get(file.file_name, "") for file in files]


def _read_text_blocks(
    spark: SparkSession, files: Sequence[DataFile], block_bytes: int | None = None
) -> DataFrame:
    """Read ``files`` as lines of text, with exactly one file block per partition.

    Setting the file open cost to the block size stops Spark from packing several blocks into one
    partition. The scan uses its own session to keep these settings isolated. The block size
    defaults to the size Spark would have chosen.
    """
    scan_session = spark.newSession()
    caller_conf = spark._jsparkSession.sessionState().conf()
    for key, value in spark.conf.getAll.items():
        if key.startswith(("fs.", "spark.sql.files.")):
            scan_session.conf.set(key, value)
    lines = scan_session.read.text(readable_paths(files))
    if block_bytes is None:
        bytes_per_core = (
            estimate_size_bytes(lines) // spark.sparkContext.defaultParallelism
        )
        min_bytes = caller_conf.filesOpenCostInBytes()
        max_bytes = caller_conf.filesMaxPartitionBytes()
        block_bytes = min(max(bytes_per_core, min_bytes), max_bytes)
    for conf_key in (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.files.openCostInBytes",
    ):
        scan_session.conf.set(conf_key, block_bytes)
    scan_session.conf.unset("spark.sql.files.maxPartitionNum")
    return lines
