"""File utilities built on the Hadoop FileSystem API, supporting any path that Spark can read."""

import re
from collections.abc import Sequence
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


def escape_glob_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def write_with_success_marker(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as Parquet, adding a ``_SUCCESS`` marker on completion."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.parquet(path, mode="overwrite")


class FileEntry(NamedTuple):
    """A file or folder, with its fully qualified path."""

    path: str
    is_file: bool

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


class Storage:
    """A wrapper for the file system of ``location``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(self._settings)

    def qualified(self, path: str) -> str:
        """Return the absolute, normalised form of ``path``, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_marked(self, folder: str) -> bool:
        """Check ``folder`` for the ``_SUCCESS`` marker left by ``write_with_success_marker``."""
        return self.exists(f"{folder}/_SUCCESS")

    def size(self, path: str) -> int:
        """Return the total size in bytes of the file or folder at ``path``."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def entries(self, folder: str) -> list[FileEntry]:
        """List ``folder`` non-recursively, sorted by name, without opening any files."""
        if not self.exists(folder):
            raise FileNotFoundError(f"There is no folder {folder}")
        statuses = self._files.listStatus(self._path(folder))
        return sorted(
            FileEntry(status.getPath().toString(), status.isFile())
            for status in statuses
        )

    def files_matching(self, folder: str, patterns: Sequence[str]) -> list[str]:
        """List the files directly in ``folder`` that match a glob pattern, filtering in the JVM."""
        glob_filter = getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(
            f"{{{','.join(patterns)}}}"
        )
        statuses = self._files.listStatus(self._path(folder), glob_filter)
        return [status.getPath().toString() for status in statuses if status.isFile()]

    def first_line(self, path: str) -> str:
        """Return the first line of a possibly compressed UTF-8 file, or '' if the file is empty."""
        hadoop_path = self._path(path)
        codec_factory = getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._settings).getCodec(hadoop_path)
        line = getattr(self._jvm, "org.apache.hadoop.io.Text")()
        with closing(self._files.open(hadoop_path)) as raw_stream:
            stream = (
                raw_stream if codec is None else codec.createInputStream(raw_stream)
            )
            getattr(self._jvm, "org.apache.hadoop.util.LineReader")(stream).readLine(
                line
            )
        return line.toString().removeprefix("\N{BYTE ORDER MARK}")

    def create_temporary(self, folder: str) -> None:
        """Create ``folder``, which must not exist, and register it for deletion on exit."""
        if self.exists(folder):
            raise FileExistsError(folder)
        self._files.mkdirs(self._path(folder))
        self.remove_on_exit(folder)

    def remove_on_exit(self, folder: str) -> None:
        """Register a folder created by this application for deletion on exit."""
        self._files.deleteOnExit(self._path(folder))

    def remove_early(self, folder: str) -> None:
        """Delete ``folder`` now if it is registered for deletion on exit; otherwise do nothing."""
        if self._files.cancelDeleteOnExit(self._path(folder)):
            self._files.delete(self._path(folder), True)
