"""Write and read WARC archives that are packaged as ZIP files (see ``packages``).

Reading has three steps. First, tasks parse the ZIP directories and split the indexes into ranges.
Next, those ranges are read into a table of record locations, which can be filtered like any table.
Finally, the rows are repartitioned by path and offset, and each task fetches only its byte ranges.
Nothing is extracted, and one large package can be read by many tasks in parallel.
"""

import datetime
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reviewprep.functions.names import quoted_columns, named
from reviewprep.llm.columns import utf8
from reviewprep.llm.packages import (
    IndexRange,
    read_index_entries,
    index_ranges,
    opened,
    read_ranges,
    write_package,
)
from reviewprep.llm.warc_records import REVISIT, Capture, Record, extract_record_fields
from reviewprep.operators.joins import join_statistics
from reviewprep.scratch import stage
from reviewprep.storage import Storage, escape_glob_path

_BATCH_BYTES = 4 * 1024 * 1024
_ROW_OVERHEAD = 1024

_MANIFEST_SCHEMA = pa.schema({"path": pa.string(), "n_records": pa.int64()})
_INDEX_RANGES_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        **dict.fromkeys(["first", "last", "start", "stop"], pa.int64()),
        "layers": pa.list_(pa.int32()),
        "archives": pa.map_(pa.string(), pa.list_(pa.int64())),
    }
)
_ENTRIES_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        **dict.fromkeys(["offset", "length"], pa.int64()),
        **dict.fromkeys(["url", "mime", "status", "digest"], pa.string()),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.string(),
        "refers_to_page_id": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_packages(
    pages: DataFrame,
    folder: str,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    min_revisit_bytes: int = 0,
    package_bytes: int = 1 << 30,
    captured_at: datetime.datetime | None = None,
) -> DataFrame:
    """Archive one record per page in the new ``folder``, and return the packages' manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest integer
    id is written as a response, and the others as revisits of it. A task starts a new package after
    about ``package_bytes``. The manifest, stored under ``manifest/``, lists each package's ``path``
    and ``n_records``. It is the source of truth and excludes orphan files left by failed tasks.

    Null html is an empty payload, and a null or empty URL becomes ``about:blank``. Spaces, control
    characters and angle brackets in URLs are percent-encoded. Null ids sort last, and all rows that
    tie for the smallest id are responses. Empty input gives no packages. Other columns are ignored.
    """
    spark = pages.sparkSession
    folder = Storage(spark, folder).qualified(folder)
    timestamp = (captured_at or datetime.datetime.now()).astimezone(
        datetime.timezone.utc
    )
    date = timestamp.strftime("%Y-%m-%dT%H:%M:%SZ")
    page_id = named(id_column).cast("long")
    payload = utf8(named(html_column))
    page = F.struct(
        page_id.alias("page_id"), F.make_valid_utf8(named(url_column)).alias("url")
    )
    # Deduplicate payloads by SHA-256, since SHA-1 is vulnerable to collision attacks.
    rows = pages.select(page, payload, F.sha2(payload, 256)).toDF(
        "page", "payload", "content"
    )
    min_id_page = F.min(F.struct(F.col("page.page_id").isNull(), "page")).page
    originals = (
        rows.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.when(F.count("*") > 1, min_id_page).alias("original"))
        .dropna()
    )
    is_revisit = ~F.col("original.page_id").eqNullSafe(F.col("page.page_id"))
    rows = join_statistics(rows, originals, ["content"])
    rows = rows.select(
        "page", "payload", F.when(is_revisit, F.col("original")).alias("original")
    )

    def build_record(
        page: pa.Scalar, payload: pa.Scalar, original: pa.Scalar
    ) -> Record:
        original_capture = Capture(**original.as_py()) if original.is_valid else None
        return Record.of(
            Capture(**page.as_py()), payload.as_py(), original_capture, date
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            build_record(*row) for batch in batches for row in zip(*batch.columns)
        )
        for first_record in records:
            path = f"{folder}/{uuid.uuid4().hex}.wacz"
            count = write_package(path, chain([first_record], records), package_bytes)
            yield pa.record_batch([[path], [count]], schema=_MANIFEST_SCHEMA)

    rows.mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA)).write.parquet(
        f"{folder}/manifest"
    )
    return list_packages(spark, folder)


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """List each package's ``path`` from the manifest, falling back to all .wacz and .zip files."""
    if Storage(spark, folder).exists(f"{folder}/manifest"):
        reader = spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA))
        return reader.parquet(escape_glob_path(f"{folder}/manifest"))
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.{wacz,zip}")
    return reader.load(escape_glob_path(folder)).select("path")


def read_index(packages: DataFrame, bytes_per_task: int = 1 << 24) -> DataFrame:
    """Return the index entries of the packages in the ``path`` column, without reading any records.

    Each row has the package's ``path``, the record's ``offset`` and ``length`` in it, and the
    ``url``, ``mime``, ``status`` and ``digest`` from the index. A compressed index is not
    splittable and is read by a single task.

    Null paths are ignored and duplicate paths are read once. A package that is corrupt, lacks an
    index or contains a ZIP-compressed WARC file fails the job with an error that names it.
    """

    def split_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in _iter_rows(batches):
            with opened(row["path"]) as file:
                yield from (
                    row | split._asdict()
                    for split in index_ranges(file, bytes_per_task)
                )

    def read_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for split in _iter_rows(batches):
            with opened(path := split.pop("path")) as file:
                yield from (
                    entry | {"path": path}
                    for entry in read_index_entries(file, IndexRange(**split))
                )

    splits = _map_rows(
        _repartition_locations(packages.select("path").dropna()).distinct(),
        split_indexes,
        _INDEX_RANGES_SCHEMA,
    )
    return _map_rows(
        _repartition_locations(splits, "start"), read_entries, _ENTRIES_SCHEMA
    )


def fetch_records(index: DataFrame, bytes_per_task: int = 1 << 23) -> DataFrame:
    """Fetch the gzipped or uncompressed record that each row of ``read_index`` points to.

    Each row has ``path``, ``offset``, ``record_type``, ``record_id``, ``date``, ``url``,
    ``page_id``, ``refers_to``, ``refers_to_page_id``, ``payload_digest`` and the raw ``payload``.
    The digest is recomputed from the payload. A revisit has no payload and keeps its header digest;
    see ``resolve_revisits``. Missing headers become nulls, and rows without a location are skipped.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for path, rows in groupby(_iter_rows(batches), itemgetter("path")):
            ranges = ((row["offset"], row["offset"] + row["length"]) for row in rows)
            with opened(path) as file:
                for offset, data in read_ranges(file, ranges):
                    yield {"path": path, "offset": offset} | extract_record_fields(
                        Record.parse(data)
                    )

    locations = index.select("path", "offset", "length").dropna()
    partitioned = _repartition_locations(
        locations, F.floor(F.col("offset") / bytes_per_task)
    )
    return _map_rows(
        partitioned.sortWithinPartitions("path", "offset"),
        fetch_partition,
        _RECORDS_SCHEMA,
    )


def read_packages(packages: DataFrame) -> DataFrame:
    """Read all indexed records of the packages in the ``path`` column; see ``fetch_records``."""
    return fetch_records(read_index(packages))


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill ``columns`` of each revisit from the record it refers to, or null if that is missing.

    ``records`` is written out once, so reduce the payload to the values you need beforehand.
    """
    records = stage(records, "records")
    is_revisit = F.col("record_type").eqNullSafe(REVISIT)
    revisits = records.where(is_revisit).drop(*columns)
    non_revisits = records.where(~is_revisit)
    originals = (
        non_revisits.select(
            F.col("record_id").alias("refers_to"), *quoted_columns(columns)
        )
        .join(revisits.select("refers_to").distinct(), "refers_to")
        .dropDuplicates(["refers_to"])
    )
    return non_revisits.unionByName(join_statistics(revisits, originals, ["refers_to"]))


def _repartition_locations(
    locations: DataFrame, *extra_keys: Column | str
) -> DataFrame:
    """Repartition with a fixed partition count, since location rows are tiny but costly to read."""
    n_partitions = int(locations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return locations.repartition(n_partitions, "path", *extra_keys)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _map_rows(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each partition and emit its rows in Arrow batches of bounded size."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for row in func(batches):
            rows.append(row)
            n_bytes += _ROW_OVERHEAD + len(row.get("payload") or b"")
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return df.mapInArrow(map_partition, from_arrow_schema(schema))
