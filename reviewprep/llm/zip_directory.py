"""Locate the members of a ZIP or ZIP64 file with a few range reads, without extracting them."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _Record(NamedTuple):
    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return len(self.signature) + struct.calcsize(self.fields)

    def unpack(self, data: bytes, pos: int = 0) -> tuple:
        if not data.startswith(self.signature, pos) or len(data) < pos + self.size:
            raise ValueError("The ZIP directory is damaged")
        return struct.unpack_from(self.fields, data, pos + len(self.signature))


# ZIP record layouts, with unused fields skipped.
_LOCAL_HEADER = _Record(b"PK\x03\x04", "<22xHH")
_CENTRAL_HEADER = _Record(b"PK\x01\x02", "<4xHH8xIIHHH8xI")
_ZIP64_END = _Record(b"PK\x06\x06", "<12xI20xQQ")
_ZIP64_LOCATOR = _Record(b"PK\x06\x07", "<4xQ4x")
_END = _Record(b"PK\x05\x06", "<H6xIIH")
_ZIP64_EXTRA = 1
_SEE_ZIP64 = 0xFFFFFFFF
_LONGEST_COMMENT = 0xFFFF
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800


class Member(NamedTuple):
    """A ZIP entry's name, compression method, compressed size and local header offset."""

    name: str
    method: int
    size: int
    header_offset: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Return the data offset. The local header has its own extra field length, so read it."""
        lengths = _LOCAL_HEADER.unpack(
            file.read_at(_LOCAL_HEADER.size, self.header_offset)
        )
        return self.header_offset + _LOCAL_HEADER.size + sum(lengths)


def read_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the central directory entries. A corrupt or encrypted file raises ``ValueError``."""
    directory = file.read_at(*_locate_directory(file))
    pos = 0
    while pos < len(directory):
        header = _CENTRAL_HEADER.unpack(directory, pos)
        (
            flags,
            method,
            size,
            uncompressed_size,
            name_len,
            extra_len,
            comment_len,
            offset,
        ) = header
        extra_pos = pos + _CENTRAL_HEADER.size + name_len
        name = directory[extra_pos - name_len : extra_pos]
        name = name.decode("utf-8" if flags & _UTF8_NAME else "cp437")
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        extra = directory[extra_pos : extra_pos + extra_len]
        _, size, offset = _apply_zip64_extra([uncompressed_size, size, offset], extra)
        yield Member(name, method, size, offset)
        pos = extra_pos + extra_len + comment_len


def _locate_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the size and offset of the central directory."""
    tail_len = min(file.size(), _ZIP64_LOCATOR.size + _END.size + _LONGEST_COMMENT)
    tail = file.read_at(tail_len, file.size() - tail_len)
    # The comment may also contain the signature, so find the end record whose comment ends at EOF.
    pos = len(tail)
    while (pos := tail.rfind(_END.signature, 0, pos)) >= 0:
        comment_len = len(tail) - pos - _END.size
        if comment_len >= 0 and _END.unpack(tail, pos)[-1] == comment_len:
            break
    else:
        raise ValueError("There is no ZIP directory; the file may be cut short")
    disk, size, offset, _ = _END.unpack(tail, pos)
    locator_pos = pos - _ZIP64_LOCATOR.size
    if locator_pos >= 0 and tail.startswith(_ZIP64_LOCATOR.signature, locator_pos):
        (end_offset,) = _ZIP64_LOCATOR.unpack(tail, locator_pos)
        disk, size, offset = _ZIP64_END.unpack(
            file.read_at(_ZIP64_END.size, end_offset)
        )
    if disk or offset + size > file.size():
        raise ValueError("The ZIP directory lies outside this file")
    return size, offset


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace the values that overflowed 32 bits with those in the ZIP64 extra field."""
    n_overflowed = values.count(_SEE_ZIP64)
    if not n_overflowed:
        return values
    while len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        field = extra[4 : 4 + size]
        extra = extra[4 + size :]
        if header_id == _ZIP64_EXTRA and len(field) >= 8 * n_overflowed:
            zip64_values = iter(struct.unpack_from(f"<{n_overflowed}Q", field))
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
    raise ValueError("A ZIP64 field is missing")
