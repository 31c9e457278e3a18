"""Executor-side I/O for a single ZIP package: write it, read its indexes, or fetch its records.

Packages use the WACZ layout. WARC files are stored under ``archive/`` without ZIP compression, so
each record is addressable by byte range, and CDXJ indexes under ``indexes/``. Packages are accessed
through PyArrow file systems: a shared mount, S3, GCS or HDFS.
"""

import hashlib
import io
import json
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs

from reviewprep.llm.warc_records import Record, index_fields, format_index_line
from reviewprep.llm.zip_directory import DEFLATED, STORED, read_members

_WARC_NAME = "pages.warc.gz"
_INDEX_PATH = "indexes/index.cdxj"
_IS_WARC = re.compile(r"\.warc(\.gz)?$")
_IS_INDEX = re.compile(r"\.cdxj?(\.gz)?$")
_RAW_DEFLATE = -zlib.MAX_WBITS
_GZIP = 16 + zlib.MAX_WBITS

_REQUEST_BYTES = 4 * 1024 * 1024
_INDEX_REQUEST_BYTES = 256 * 1024
_LARGEST_GAP = 64 * 1024


class IndexRange(NamedTuple):
    """A byte range ``[start, stop)`` of an index located at ``[first, last)`` in its package.

    ``layers`` lists the index's compression layers, and ``archives`` lists the name, offset and
    size of every WARC file in the package.
    """

    first: int
    last: int
    start: int
    stop: int
    layers: list[int]
    archives: list[tuple[str, list[int]]]


@contextmanager
def opened(path: str) -> Iterator[pa.NativeFile]:
    """Open a package for range reads, re-raising read errors as ``OSError`` with its path."""
    filesystem, fs_path = _resolve_filesystem(path)
    try:
        with filesystem.open_input_file(fs_path) as file:
            yield file
    except (ValueError, KeyError, EOFError, OSError, zlib.error) as error:
        raise OSError(f"Cannot read the package {path}: {error!r}") from error


def write_package(path: str, records: Iterator[Record], max_bytes: int) -> int:
    """Write records until the package is full, and return the number written."""
    index_lines = []

    def iter_compressed_records() -> Iterator[bytes]:
        offset = index_bytes = 0
        for record in records:
            yield (data := record.compressed())
            index_lines.append(format_index_line(record, _WARC_NAME, offset, len(data)))
            offset = offset + len(data)
            index_bytes = index_bytes + len(index_lines[-1])
            # The index is sorted in memory, so cap its size too. Tiny records hit this limit first.
            if max(offset, 16 * index_bytes) >= max_bytes:
                return

    filesystem, fs_path = _resolve_filesystem(path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    with (
        filesystem.open_output_stream(
            fs_path, compression=None, buffer_size=_REQUEST_BYTES
        ) as out,
        zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package,
    ):
        resources = [
            _add_member(package, f"archive/{_WARC_NAME}", iter_compressed_records())
        ]
        resources.append(_add_member(package, _INDEX_PATH, sorted(index_lines)))
        manifest = {"profile": "data-package", "resources": resources}
        package.writestr("datapackage.json", json.dumps(manifest))
    return len(index_lines)


def index_ranges(file: pa.NativeFile, max_bytes: int) -> Iterator[IndexRange]:
    """Split a package's indexes into byte ranges. Compressed indexes are not splittable."""
    members, archives = list(read_members(file)), []
    for member in members:
        if _IS_WARC.search(member.name):
            if member.method != STORED:
                raise ValueError(
                    f"{member.name} is compressed by ZIP, so it has no byte ranges"
                )
            name = member.name.removeprefix("archive/")
            archives.append((name, [member.data_offset(file), member.size]))
    indexes = [member for member in members if _IS_INDEX.search(member.name)]
    if archives and not indexes:
        raise ValueError("There is no CDXJ index")
    for index in indexes:
        if index.method not in (STORED, DEFLATED):
            raise ValueError(f"{index.name} has the unknown compression {index.method}")
        layers = [_RAW_DEFLATE] * (index.method == DEFLATED) + [
            _GZIP
        ] * index.name.endswith(".gz")
        first = index.data_offset(file)
        last = first + index.size
        step = index.size + 1 if layers else max_bytes
        for start in range(first, last, step):
            yield IndexRange(
                first, last, start, min(start + step, last), layers, archives
            )


def read_index_entries(file: pa.NativeFile, split: IndexRange) -> Iterator[dict]:
    """Yield the entries in an index range, with each ``offset`` relative to the package start."""
    archives = dict(split.archives)
    for fields in map(
        index_fields, filter(bytes.strip, _read_index_lines(file, split))
    ):
        warc_offset, warc_size = archives[fields["filename"].removeprefix("archive/")]
        offset = int(fields["offset"])
        length = int(fields["length"])
        if not 0 <= offset <= offset + length <= warc_size:
            raise ValueError(f"The index points outside {fields['filename']}")
        string_fields = {
            name: str(value) for name, value in fields.items() if value is not None
        }
        yield string_fields | {"offset": warc_offset + offset, "length": length}


def read_ranges(
    file: pa.NativeFile, ranges: Iterable[tuple[int, int]]
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(start, bytes)`` for each sorted range, coalescing nearby ranges into one request."""
    batch = []
    for start, stop in ranges:
        if batch and (
            start - batch[-1][1] > _LARGEST_GAP or stop - batch[0][0] > _REQUEST_BYTES
        ):
            yield from _read_coalesced(file, batch)
            batch = []
        batch.append((start, stop))
    if batch:
        yield from _read_coalesced(file, batch)


def _read_coalesced(
    file: pa.NativeFile, ranges: Sequence[tuple[int, int]]
) -> Iterator[tuple[int, bytes]]:
    base_offset = ranges[0][0]
    data = file.read_at(max(stop for _, stop in ranges) - base_offset, base_offset)
    return (
        (start, data[start - base_offset : stop - base_offset])
        for start, stop in ranges
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path (not percent-encoded) to a PyArrow file system and path."""
    scheme, authority, rest = re.fullmatch(
        r"(?s)(?:(\w+):)?(?://([^/]*))?(.*)", path
    ).groups("")
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), rest
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, root.rstrip("/") + rest


def _add_member(package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    """Stream a member into the package and return its manifest entry."""
    digest, size = hashlib.sha256(), 0
    with package.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            size += member.write(chunk)
    name = path.rpartition("/")[2]
    return {
        "name": name,
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _read_index_lines(file: pa.NativeFile, split: IndexRange) -> Iterator[bytes]:
    """Yield the lines that start in an index range. The last line may extend past its end."""
    offset, step = max(split.start - 1, split.first), _INDEX_REQUEST_BYTES
    blocks = (
        file.read_at(min(step, split.last - n), n)
        for n in range(offset, split.last, step)
    )
    for layer in split.layers:
        blocks = _decompress_blocks(blocks, layer)
    for line in _iter_lines(blocks):
        if offset >= split.stop and not split.layers:
            return
        if offset >= split.start:
            yield line
        offset += len(line)


def _decompress_blocks(blocks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress a stream of one or more members into chunks of bounded size."""
    inflater = None
    for block in blocks:
        while block:
            if inflater is None or inflater.eof:
                inflater = zlib.decompressobj(window_bits)
            while not inflater.eof and (
                chunk := inflater.decompress(block, _REQUEST_BYTES)
            ):
                yield chunk
                block = inflater.unconsumed_tail
            block = inflater.unused_data
    if inflater and not inflater.eof:
        raise EOFError("The index is cut short")


def _iter_lines(blocks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for block in blocks:
        complete_lines, newline, partial_line = (partial_line + block).rpartition(b"\n")
        yield from io.BytesIO(complete_lines + newline)
    yield partial_line
