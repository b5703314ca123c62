"""Read and write WARC 1.1 page records. Each record is a deterministic gzip member."""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha256
from typing import BinaryIO, NamedTuple

_VERSION_LINE = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
# Standard WARC profile URI for revisit records with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Placeholder for a missing URL, since every page record requires a target URI.
_NO_URL = "about:invalid#no-url"
_DIGEST_PREFIX = "sha256:"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_COMPRESSION_LEVEL = 6


class Capture(NamedTuple):
    """Fields that identify a record. ``repeat`` is the number of preceding duplicate rows."""

    page_id: int | None
    url: str | None
    repeat: int = 0

    def target(self) -> str:
        """Return the URL with unsafe characters percent-encoded to prevent header injection."""
        if self.url is None:
            return _NO_URL
        return _UNSAFE_IN_HEADER.sub(lambda match: f"%{ord(match[0]):02X}", self.url)

    def record_id(self, digest: str) -> str:
        """Return a deterministic record ID that any task can compute independently."""
        return _record_id(f"{self.page_id} {self.repeat} {digest} {self.url!a}")


class ArchivedPage(NamedTuple):
    """A parsed response or revisit record."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def format_warc_date(timestamp: datetime) -> str:
    """Format a timestamp for a WARC header. Naive datetimes are treated as UTC."""
    utc_timestamp = timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp
    return f"{utc_timestamp:%Y-%m-%dT%H:%M:%SZ}"


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record that starts a WARC file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(f"{file_name} {date}"),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: tracetally\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: Capture, payload: bytes, date: str, original: Capture | None
) -> bytes:
    """Build a response record, or a revisit record with no payload if ``original`` is given."""
    digest = _digest(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(digest),
        "WARC-Date": date,
        "WARC-Target-URI": page.target(),
        "WARC-Payload-Digest": digest,
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(payload)
    if not original:
        return _build_gzip_member(headers, http_header + payload)
    revisit_headers = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original.record_id(digest),
        "WARC-Refers-To-Target-URI": original.target(),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original.page_id,
    }
    return _build_gzip_member(headers | revisit_headers, http_header)


def read_pages(stream: BinaryIO) -> Iterator[ArchivedPage]:
    """Yield page records from an uncompressed stream, verifying their digests."""
    for headers, block in _records(stream):
        record_type = headers["WARC-Type"]
        if record_type not in ("response", "revisit"):
            continue
        http_header, _, payload = block.partition(_BLANK_LINE)
        digest = headers["WARC-Payload-Digest"]
        url = headers["WARC-Target-URI"]
        if record_type == "response" and _digest(payload) != digest:
            raise ValueError(f"the payload of {headers['WARC-Record-ID']} is damaged")
        yield ArchivedPage(
            page_id=_optional_int(headers.get("Page-ID")),
            url=None if url == _NO_URL else url,
            record_type=record_type,
            refers_to=_optional_int(headers.get("Refers-To-Page-ID")),
            payload_bytes=int(
                _fields(http_header.split(b"\r\n")[1:])["Content-Length"]
            ),
            payload_digest=digest.removeprefix(_DIGEST_PREFIX),
            payload=payload if record_type == "response" else None,
        )


def _records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    while version := stream.readline():
        if version != _VERSION_LINE:
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        headers = _fields(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        block = stream.read(int(headers["Content-Length"]))
        if (
            stream.read(4) != _BLANK_LINE
            or _digest(block) != headers["WARC-Block-Digest"]
        ):
            raise ValueError(f"the block of {headers['WARC-Record-ID']} is damaged")
        yield headers, block


def _build_gzip_member(headers: dict[str, object], block: bytes) -> bytes:
    headers = headers | {
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    lines = "\r\n".join(
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    record = b"".join((_VERSION_LINE, lines.encode(), _BLANK_LINE, block, _BLANK_LINE))
    return gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)


def _fields(lines) -> dict[str, str]:
    return dict(line.decode().split(": ", 1) for line in lines)


def _digest(content: bytes) -> str:
    return _DIGEST_PREFIX + sha256(content).hexdigest()


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
