"""Reader for the legacy ARC web archive format, versions 1 and 2."""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple

# Record header patterns for each version. Old crawlers left spaces in URLs and content types,
# so fields are matched by pattern rather than by splitting on spaces.
_HEADER_PREFIX = (
    rb"(?P<url>\S.*?) (?P<ip>[0-9A-Fa-f.:]+|-) (?P<date>\d{12}|\d{14}) (?P<type>.*?)"
)
_HEADER_V2_FIELDS = rb" (?:\d{1,3}|-) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) \S+"
_HEADER_SUFFIX = rb" (?P<length>\d{1,18})\r?\n"
_HEADER_PATTERNS = {
    1: re.compile(_HEADER_PREFIX + _HEADER_SUFFIX),
    2: re.compile(_HEADER_PREFIX + _HEADER_V2_FIELDS + _HEADER_SUFFIX),
}
_VERSION_BLOCK = b"filedesc://"
_MAX_LINE_BYTES = 1 << 16
_READ_BYTES = 1 << 24


class ArcRecord(NamedTuple):
    """An ARC record. ``offset`` locates its header in the uncompressed file; ``date`` is in UTC."""

    offset: int
    url: str
    ip: str | None
    date: datetime
    content_type: str
    checksum: str | None
    location: str | None
    content: bytes
    truncated: bool

    @property
    def is_version_block(self) -> bool:
        return self.url.startswith(_VERSION_BLOCK.decode())


class ArcReader:
    """Iterate over the records in an uncompressed ARC stream, using their declared lengths.

    Each version block sets the format of subsequent headers. Malformed lines found where a header
    is expected are skipped and counted in ``skipped_bytes``, so only the corrupt record is lost.
    """

    def __init__(self, stream: BinaryIO) -> None:
        self.stream, self.skipped_bytes = stream, 0

    def __iter__(self) -> Iterator[ArcRecord]:
        offset, version = 0, 1
        while line := self.stream.readline(_MAX_LINE_BYTES):
            if line.startswith(_VERSION_BLOCK):
                header = _HEADER_PATTERNS[2].fullmatch(line) or _HEADER_PATTERNS[
                    1
                ].fullmatch(line)
            else:
                header = _HEADER_PATTERNS[version].fullmatch(line)
            if header and (date := _parse_date(header["date"])):
                record = self._record(offset, header, date)
                if record.is_version_block:
                    version = 2 if record.content.startswith(b"2 ") else 1
                offset += len(record.content)
                yield record
            elif line.strip():
                self.skipped_bytes += len(line)
            offset += len(line)

    def _record(self, offset: int, header: re.Match, date: datetime) -> ArcRecord:
        fields = {name: _text(value) for name, value in header.groupdict().items()}
        present_fields = {name: value for name, value in fields.items() if value != "-"}
        # A corrupt length may be huge, so read in chunks instead of allocating it up front.
        remaining, chunks = int(header["length"]), []
        while remaining and (chunk := self.stream.read(min(remaining, _READ_BYTES))):
            chunks.append(chunk)
            remaining -= len(chunk)
        return ArcRecord(
            offset,
            fields["url"].replace(" ", "%20"),
            present_fields.get("ip"),
            date,
            fields["type"],
            present_fields.get("checksum"),
            present_fields.get("location"),
            b"".join(chunks),
            truncated=remaining > 0,
        )


def _text(field: bytes) -> str:
    """Decode a header field of unknown encoding, percent-encoding bytes outside printable ASCII."""
    return re.sub(rb"[^ -~]", lambda match: b"%%%02X" % match[0][0], field).decode()


def _parse_date(digits: bytes) -> datetime | None:
    try:
        return datetime.fromisoformat(f"{digits[:8].decode()}T{digits[8:].decode()}")
    except ValueError:
        return None
