import base64
import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest

from reviewprep.llm import packages, queries
from reviewprep.llm.packages import (
    read_index_entries,
    index_ranges,
    opened,
    read_ranges,
    write_package,
)
from reviewprep.llm.warc_records import Capture, Record, extract_record_fields
from reviewprep.llm.web_archives import (
    fetch_records,
    list_packages,
    read_index,
    read_packages,
    resolve_revisits,
    write_packages,
)
from reviewprep.llm.zip_directory import read_members
from tests.llm.support import generate_text
from tests.support import assert_same_rows, data_dir, frame, read_rows, collect_tuples

PAGE_SCHEMA = "page_id long, url string, html string"
PLAIN_RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n <http://a.org/>\r\n"
)
PLAIN_RECORD += b"Content-Length: 5\r\n\r\nhello\r\n\r\n"


def _read_payloads(path, index_bytes=1 << 20):
    with opened(str(path)) as file:
        entries = [
            e
            for part in index_ranges(file, index_bytes)
            for e in read_index_entries(file, part)
        ]
        ranges = sorted(
            (entry["offset"], entry["offset"] + entry["length"]) for entry in entries
        )
        return [
            extract_record_fields(Record.parse(data))["payload"]
            for _, data in read_ranges(file, ranges)
        ]


def _write_third_party_package(
    path, index="i.cdx", warc_method=zipfile.ZIP_STORED, offset=0
):
    """Write a synthetic package with a plain (non-gzipped) WARC file and a deflated index."""
    entry = {
        "filename": "a.warc",
        "offset": str(offset),
        "length": str(len(PLAIN_RECORD)),
    }
    line = f"org,a)/ 20240101000000 {json.dumps(entry)}".encode()
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("archive/a.warc", PLAIN_RECORD * 2, warc_method)
        data = (
            gzip.compress(line[:9]) + gzip.compress(line[9:])
            if index.endswith("gz")
            else line
        )
        package.writestr(f"indexes/{index}", data, zipfile.ZIP_DEFLATED)
    return path


@pytest.mark.parametrize("zip64_limit", [zipfile.ZIP64_LIMIT, 10])
def test_read_members_supports_zip_and_zip64_directories(monkeypatch, zip64_limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_limit)
    contents = {"a": b"first" * 9, "dir/é": b"", "c": b"PK\x05\x06" * 20}
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = b"PK\x05\x06" + b" a comment that looks like the end" * 2
        for name, data in contents.items():
            package.writestr(name, data)
    zip_bytes = bytearray(buffer.getvalue())
    if (locator := zip_bytes.find(b"PK\x06\x07")) >= 0:
        zip_bytes[locator + 32 : locator + 40] = b"\xff" * 8
    assert (locator >= 0) == (zip64_limit == 10)
    file = pa.BufferReader(bytes(zip_bytes))
    actual = {
        member.name: file.read_at(member.size, member.data_offset(file))
        for member in read_members(file)
    }
    assert actual == contents


@pytest.mark.parametrize("index_bytes", [1, 97, 1 << 20])
def test_each_record_is_read_once_regardless_of_index_split_size(tmp_path, index_bytes):
    payloads = [f"page {n}".encode() for n in range(6)]
    records = (
        Record.of(Capture(1, "u"), data, None, "2024-01-01T00:00:00Z")
        for data in payloads
    )
    write_package(str(tmp_path / "p.wacz"), records, 1 << 30)
    assert sorted(_read_payloads(tmp_path / "p.wacz", index_bytes)) == payloads


def test_lists_and_reads_third_party_packages(spark, tmp_path):
    _write_third_party_package(tmp_path / "a b%41.wacz")
    _write_third_party_package(tmp_path / "b.zip", index="i.cdx.gz")
    records = read_packages(list_packages(spark, str(tmp_path)))
    actual = records.select("record_type", "url", "page_id", "payload")
    assert collect_tuples(actual) == [("resource", "http://a.org/", None, b"hello")] * 2


@pytest.mark.parametrize("block_bytes", [1, 50, 1 << 20])
def test_index_is_decompressed_in_bounded_chunks(monkeypatch, block_bytes):
    monkeypatch.setattr(packages, "_REQUEST_BYTES", 100)
    members = [b"a line\n" * 50_000, b"", b"the last line\n" * 50]
    data = b"".join(map(gzip.compress, members))
    blocks = (data[n : n + block_bytes] for n in range(0, len(data), block_bytes))
    chunks = list(packages._decompress_blocks(blocks, packages._GZIP))
    assert b"".join(chunks) == b"".join(members) and max(map(len, chunks)) == 100


@pytest.mark.parametrize(
    "fault, message",
    [
        ({"index": "notes.txt"}, "no CDXJ index"),
        ({"warc_method": zipfile.ZIP_DEFLATED}, "compressed by ZIP"),
        ({"offset": 3}, "other than a whole WARC record"),
        ({"offset": 10_000}, "points outside"),
        ({}, "no ZIP directory"),
    ],
)
def test_malformed_package_error_includes_filename(tmp_path, fault, message):
    path = _write_third_party_package(tmp_path / "faulty.wacz", **fault)
    if not fault:
        path.write_bytes(path.read_bytes()[:-5])
    with pytest.raises(OSError, match=f"faulty.wacz.*{message}"):
        _read_payloads(path)


def test_edge_case_pages_round_trip(spark, tmp_path, either_join):
    special_text = "é\r\n\r\nWARC/1.1\r\n\0"
    long_text = generate_text(1, 700_000)
    rows = [
        (3, "http://a.org/x y\r\n", special_text),
        (2, None, special_text),
        (None, "", special_text),
    ]
    rows += [
        (4, "u", None),
        (5, "u", ""),
        (6, "u", long_text),
        (7, "u", "twin"),
        (7, "u", "twin"),
    ]
    rows += [(n, "u", "twin") for n in range(8, 60)]
    pages = frame(spark, f"{PAGE_SCHEMA}, payload int", [(*row, 1) for row in rows])
    manifest = write_packages(pages, str(tmp_path), package_bytes=30_000)
    (tmp_path / "left-by-a-lost-task.wacz").write_bytes(b"PK")
    records = resolve_revisits(
        fetch_records(read_index(manifest.union(manifest), 500), 1000)
    )
    expected = [
        (3, "http://a.org/x%20y%0D%0A", "revisit", 2, special_text.encode()),
        (2, "about:blank", "response", None, special_text.encode()),
        (None, "about:blank", "revisit", 2, special_text.encode()),
        (4, "u", "response", None, b""),
        (5, "u", "revisit", 4, b""),
        (6, "u", "response", None, long_text.encode()),
        *[(7, "u", "response", None, b"twin")] * 2,
        *[(n, "u", "revisit", 7, b"twin") for n in range(8, 60)],
    ]
    actual = records.select(
        "page_id", "url", "record_type", "refers_to_page_id", "payload"
    )
    assert_same_rows(actual, expected)
    for path, n_records in collect_tuples(manifest):
        with zipfile.ZipFile(path.removeprefix("file:")) as package:
            archive = gzip.decompress(package.read("archive/pages.warc.gz"))
        assert archive.count(b"WARC-Record-ID") == n_records < len(rows)


def test_fetch_records_reads_only_selected_index_entries(spark, tmp_path):
    pages = frame(
        spark, PAGE_SCHEMA, [(n, f"http://a.org/{n}", f"page {n}") for n in range(3)]
    )
    index = read_index(write_packages(pages.coalesce(1), str(tmp_path)))
    for entry in index.filter("url != 'http://a.org/1'").collect():
        # Deliberately corrupt the records that should not be fetched.
        with open(entry.path.removeprefix("file:"), "r+b") as package:
            package.seek(entry.offset)
            package.write(bytes(entry.length))
    selected = index.filter(
        "url = 'http://a.org/1' AND mime = 'text/html' AND status = '200'"
    )
    assert collect_tuples(fetch_records(selected).select("payload")) == [(b"page 1",)]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = frame(spark, PAGE_SCHEMA, [(n, "u", "x" * (n // 2)) for n in range(4)])
    records = read_packages(write_packages(pages, str(tmp_path), min_revisit_bytes=1))
    assert collect_tuples(
        records.filter("record_type = 'revisit'").select("page_id")
    ) == [(3,)]


def test_empty_input_writes_no_packages(spark, tmp_path):
    manifest = write_packages(frame(spark, PAGE_SCHEMA, []), str(tmp_path))
    assert manifest.count() == resolve_revisits(read_packages(manifest)).count() == 0


def test_query_returns_record_metadata_for_every_page(spark):
    first_id_by_payload, expected = {}, []
    for page in sorted(
        read_rows(data_dir("sf0.01"), "pages"), key=lambda page: page["page_id"]
    ):
        page_id = page["page_id"]
        data = page["html"].encode()
        original_id = first_id_by_payload.setdefault(data, page_id)
        record_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected.append((page_id, len(data), digest, *record_fields))
    assert_same_rows(queries.archived_pages(spark, data_dir("sf0.01")), expected)
