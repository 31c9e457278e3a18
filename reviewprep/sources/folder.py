"""List a data folder's CSV shards and JSON lookups, and classify them by file name."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from reviewprep.schemas import SPLITS
from reviewprep.storage import Storage, escape_glob_path

CATEGORY = "category"
MARKETPLACE = "marketplace"
IGNORED = "ignored"

ROLES = (*SPLITS, CATEGORY, MARKETPLACE)

# Maps each role, in order of precedence, to a regex for the file stem. Defaults to the role name.
DEFAULT_ROUTES = {role: role for role in ROLES}

# Spark's file index skips the first three patterns, and Hadoop parses names with a colon as URIs.
_UNREADABLE_NAMES = ("_*", ".*", "*._COPYING_", "*:*")

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class MissingInputError(FileNotFoundError):
    """Raised when a data folder has no file for a required split or lookup."""


class DataFile(NamedTuple):
    path: str
    file_name: str
    role: str


@dataclass(frozen=True)
class DataFolder:
    """A snapshot of a folder listing, so that all steps of a run see the same files."""

    path: str
    files: Sequence[DataFile]

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, routes: Mapping[str, str] = DEFAULT_ROUTES
    ) -> "DataFolder":
        """List the files directly in ``path`` and assign their roles."""
        return cls(path, collect_routed_files(list_folder(spark, path, routes)))

    def having(self, *roles: str) -> list[DataFile]:
        return [file for file in self.files if file.role in roles]

    def require(self, *roles: str) -> list[DataFile]:
        """Return the files with any of ``roles``, or raise an error listing the missing roles."""
        matching_files = self.having(*roles)
        missing = [
            role for role in roles if all(file.role != role for file in matching_files)
        ]
        if missing:
            raise MissingInputError(
                f"{self.path} has no file for: {', '.join(missing)}"
            )
        return matching_files


def list_folder(
    spark: SparkSession, folder: str, routes: Mapping[str, str] = DEFAULT_ROUTES
) -> DataFrame:
    """Apply ``route_paths`` to the files directly in ``folder``, without opening them."""
    paths = [
        entry.path for entry in Storage(spark, folder).entries(folder) if entry.is_file
    ]
    return route_paths(_create_paths_df(spark, paths), routes)


def watch_folder(
    spark: SparkSession, folder: str, max_files_per_batch: int
) -> DataFrame:
    """Return the streaming equivalent of ``list_folder``, with one row per new file."""
    root = Storage(spark, folder).qualified(folder)
    reader = file_stream_reader(spark, root, max_files_per_batch).schema(_FILE_SCHEMA)
    routed_df = route_paths(reader.load(root, format="binaryFile").select("path"))
    return routed_df.filter(F.col("path") == F.concat(F.lit(f"{root}/"), "file_name"))


def file_stream_reader(
    spark: SparkSession, folder: str, max_files_per_batch: int
) -> DataStreamReader:
    """Return a stream reader that picks up every new file in ``folder``, regardless of its age."""
    # Spark's file stream source rereads the whole batch for each path that looks like a glob.
    if escape_glob_path(folder) != folder:
        raise ValueError(
            f"Cannot stream from a folder with brackets or wildcards: {folder}"
        )
    return spark.readStream.options(
        maxFilesPerTrigger=max_files_per_batch, maxFileAge="36500d"
    )


def route_paths(
    paths_df: DataFrame, routes: Mapping[str, str] = DEFAULT_ROUTES
) -> DataFrame:
    """Derive ``file_name``, ``role`` and ``ambiguous`` from ``path``, in batch or streaming mode.

    The role is the first of ``routes`` whose regex matches the stem (the name before its first
    dot). By default ``latest.csv`` is therefore a test shard, and ``Train.csv`` is ignored. A name
    is ambiguous if it matches multiple patterns.
    """
    file_name = F.substring_index("path", "/", -1)
    stem = F.substring_index(file_name, ".", 1)
    matches = F.array_compact(
        F.array(*[F.when(stem.rlike(routes[role]), role) for role in routes])
    )
    return paths_df.withColumns(
        {
            "file_name": file_name,
            "role": F.coalesce(F.get(matches, 0), F.lit(IGNORED)),
            "ambiguous": F.array_size(matches) > 1,
        }
    )


def collect_routed_files(routed_df: DataFrame) -> list[DataFile]:
    """Collect the files that have a role, deduplicated because a stream may repeat a file."""
    rows = (
        routed_df.filter(F.col("role") != IGNORED).select(*DataFile._fields).collect()
    )
    return sorted({DataFile(*row) for row in rows})


def find_hidden_files(spark: SparkSession, folder: str) -> list[DataFile]:
    """Return the files directly in ``folder`` that have a role but are hidden from file streams."""
    paths = Storage(spark, folder).files_matching(folder, _UNREADABLE_NAMES)
    return (
        collect_routed_files(route_paths(_create_paths_df(spark, paths)))
        if paths
        else []
    )


def require_readable(files: Sequence[DataFile]) -> None:
    """Raise an error listing any files that Spark would silently skip or fail to open."""
    names = [file.file_name for file in files]
    invalid = [
        name
        for name in names
        if any(fnmatchcase(name, glob) for glob in _UNREADABLE_NAMES)
    ]
    if invalid:
        patterns = " ".join(_UNREADABLE_NAMES)
        raise ValueError(
            f"Spark cannot read names like {patterns}; rename {', '.join(invalid)}"
        )


def readable_paths(files: Sequence[DataFile]) -> list[str]:
    """Validate ``files`` with ``require_readable`` and return their glob-escaped paths."""
    require_readable(files)
    return [escape_glob_path(file.path) for file in files]


def source_file(field: str) -> Column:
    """Return the percent-decoded ``file_name`` or ``file_path`` of a row's source file."""
    encoded = F.col(f"_metadata.{field}")
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.when(encoded.contains("%"), decoded).otherwise(encoded).alias(field)


def _create_paths_df(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))
