"""Reader for ARC, the web archive format that preceded WARC.

Each record is a header line ending in a content length, followed by that many bytes. The first record describes the
file and declares the ARC version, which determines the remaining header fields.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

# Old crawlers left spaces in URLs and content types, so the patterns anchor on the date and the end of the line.
_COMMON_HEADER_PATTERN = (
    rb"(?P<url>.+?) (?P<ip>[0-9A-Fa-f.:-]+) (?P<date>[0-9]{8,17}) (?P<content_type>.*)"
)
_HEADER_PATTERNS = {
    b"1": re.compile(_COMMON_HEADER_PATTERN + rb" (?P<length>[0-9]+)"),
    b"2": re.compile(
        _COMMON_HEADER_PATTERN
        + rb" (?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) [0-9]+ \S+ (?P<length>[0-9]+)"
    ),
}
_MAX_LINE_BYTES = 2**24


@dataclass(frozen=True)
class ArcRecord:
    """A parsed ARC record. Placeholder values become None. The last three fields exist only in version 2."""

    url: str
    ip: str | None
    date: datetime
    content_type: str | None
    content: bytes
    status: str | None = None
    checksum: str | None = None
    location: str | None = None


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield all records in an uncompressed stream, including `filedesc` records. Raise ValueError if it is corrupt."""
    header_pattern = None
    while line := stream.readline(_MAX_LINE_BYTES):
        if not (line := line.rstrip(b"\r\n")):
            continue
        length = line.rpartition(b" ")[2]
        if not length.isdigit():
            raise ValueError(
                f"an ARC header line ends without a length: {line[:200]!r}"
            )
        content = stream.read(int(length))
        if len(content) < int(length):
            raise ValueError(f"an ARC record is shorter than declared: {line[:200]!r}")
        if line.startswith(
            b"filedesc:"
        ):  # The version can change mid-stream in concatenated files.
            header_pattern = _HEADER_PATTERNS.get(
                content.partition(b" ")[0], header_pattern
            )
        if header_pattern is None or (header := header_pattern.fullmatch(line)) is None:
            raise ValueError(f"not a header line of ARC version 1 or 2: {line[:200]!r}")
        yield _parse_record(
            {name: _decode_field(value) for name, value in header.groupdict().items()},
            content,
        )


def _decode_field(field: bytes) -> str:
    try:
        return field.decode()
    except UnicodeDecodeError:
        return field.decode("latin-1")


def _parse_record(fields: dict[str, str], content: bytes) -> ArcRecord:
    del fields["length"]
    url = fields.pop("url")
    raw_date = fields.pop("date").ljust(14, "0")
    metadata = {
        name: None if value in ("", "-", "0.0.0.0", "no-type") else value
        for name, value in fields.items()
    }
    return ArcRecord(
        url=url,
        date=datetime.fromisoformat(f"{raw_date[:8]}T{raw_date[8:14]}Z"),
        content=content,
        **metadata,
    )
