"""Serialize and parse individual WARC 1.1 records and their CDXJ index lines."""

import base64
import gzip
import hashlib
import json
import re
import uuid
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f<>]")
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_URL_PARTS_PATTERN = re.compile(r"[^:/]*://([^/?#]*)/?([^#]*)")


class Capture(NamedTuple):
    """The id and URL of the page a payload was captured from."""

    page_id: int | None
    url: str | None

    @property
    def target(self) -> str:
        """The target URI, with characters that are unsafe in a header percent-encoded."""
        return _UNSAFE_HEADER_CHARS.sub(
            lambda match: quote(match[0]), self.url or "about:blank"
        )

    def record_id(self, digest: str) -> str:
        name = f"{self.page_id} {self.target} {digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


class Record(NamedTuple):
    """A WARC record's ``headers`` and content ``block``."""

    headers: Mapping[str, object]
    block: bytes

    @classmethod
    def of(
        cls, page: Capture, payload: bytes, original: Capture | None, date: str
    ) -> "Record":
        """Build a response record, or a revisit record with no payload if ``original`` is given."""
        digest = sha1_digest(payload)
        http_head = _HTTP_HEAD % len(payload) + _BLANK_LINE
        headers = {
            "WARC-Type": REVISIT if original else RESPONSE,
            "WARC-Record-ID": page.record_id(digest),
            "WARC-Date": date,
            "WARC-Target-URI": page.target,
            "WARC-Payload-Digest": digest,
            "Content-Type": "application/http; msgtype=response",
            PAGE_ID: page.page_id,
        }
        if original is None:
            return cls(headers, http_head + payload)
        revisit_headers = {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original.record_id(digest),
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": date,
            REFERS_TO_PAGE_ID: original.page_id,
        }
        return cls(headers | revisit_headers, http_head)

    @classmethod
    def parse(cls, data: bytes) -> "Record":
        """Parse one gzipped or uncompressed record. Header names are lowercased."""
        if data.startswith(b"\x1f\x8b"):
            data = gzip.decompress(data)
        head, _, body = data.partition(_BLANK_LINE)
        version, *lines = _HEADER_FOLD_PATTERN.sub(
            " ", head.decode(errors="replace")
        ).split("\r\n")
        fields = (line.partition(":") for line in lines)
        headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
        length = int(headers.get("content-length", -1))
        if not version.startswith("WARC/") or not 0 <= length <= len(body):
            raise ValueError(
                "The index points to something other than a whole WARC record"
            )
        return cls(headers, body[:length])

    def compressed(self) -> bytes:
        """Serialize the record as a separate gzip member so that it can be read independently."""
        headers = {**self.headers, "Content-Length": len(self.block)}
        lines = [
            f"{name}: {value}" for name, value in headers.items() if value is not None
        ]
        head = "\r\n".join(["WARC/1.1", *lines]).encode()
        return gzip.compress(head + _BLANK_LINE + self.block + _BLANK_LINE, 6, mtime=0)


def extract_record_fields(record: Record) -> dict:
    """Extract a parsed record's main headers and its payload (the block without HTTP headers)."""
    get_header = record.headers.get
    payload = record.block
    if get_header("warc-type") == REVISIT:
        payload = None
    elif get_header("content-type", "").startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]
    page_id, original_id = (
        get_header(name.lower()) for name in (PAGE_ID, REFERS_TO_PAGE_ID)
    )
    return {
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "date": get_header("warc-date"),
        "url": get_header("warc-target-uri", "").strip("<>") or None,
        "page_id": int(page_id) if page_id else None,
        "refers_to": get_header("warc-refers-to"),
        "refers_to_page_id": int(original_id) if original_id else None,
        "payload_digest": (
            get_header("warc-payload-digest")
            if payload is None
            else sha1_digest(payload)
        ),
        "payload": payload,
    }


def sha1_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_index_line(record: Record, filename: str, offset: int, length: int) -> bytes:
    """Format a record's CDXJ line: a reversed-host sort key, a timestamp and a JSON block."""
    url = record.headers["WARC-Target-URI"]
    key = url.lower()
    if parts := _URL_PARTS_PATTERN.match(key):
        key = f"{','.join(reversed(parts[1].split('.')))})/{parts[2]}"
    fields = {
        "url": url,
        "mime": (
            "warc/revisit" if record.headers["WARC-Type"] == REVISIT else "text/html"
        ),
        "status": 200,
        "digest": record.headers["WARC-Payload-Digest"],
        "filename": filename,
        "offset": offset,
        "length": length,
    }
    timestamp = "".join(filter(str.isdigit, record.headers["WARC-Date"]))
    return f"{key} {timestamp} {json.dumps(fields)}\n".encode()


def index_fields(line: bytes) -> dict:
    """Parse the JSON block of a CDXJ line."""
    return json.loads(line.split(b" ", 2)[-1])
