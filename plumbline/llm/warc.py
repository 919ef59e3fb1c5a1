"""Reading and writing WARC 1.1 records, and converting ARC records to WARC."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

from plumbline.llm.arc import ArcRecord

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http; msgtype=response"
_END_OF_HEAD = re.compile(rb"\r?\n\r?\n")


class WarcRecord(NamedTuple):
    """WARC header ``fields`` and a block of optional HTTP headers (``head``) plus ``payload``."""

    fields: dict[str, str]
    head: bytes
    payload: bytes

    def serialized(self) -> bytes:
        """Serialize the record, adding its content length and block digest."""
        block = self.head + self.payload
        fields = self.fields | {
            "WARC-Block-Digest": digest(block),
            "Content-Length": len(block),
        }
        header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)

    def as_revisit(self, original: Mapping[str, str]) -> WarcRecord:
        """Return a revisit record that omits the payload and refers to ``original`` for it."""
        fields = self.fields | {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        }
        return WarcRecord(fields, self.head, b"")


def digest(data: bytes) -> str:
    """Return the base32-encoded SHA-1 digest in the format used by web archives."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def from_arc(record: ArcRecord, archive_name: str) -> WarcRecord:
    """Convert an ARC record to a WARC record.

    Version blocks become ``warcinfo`` records, HTTP and DNS responses become ``response`` records,
    and everything else becomes a ``resource`` record.

    The record id is derived from the archive name and the record's offset, URL and date, so
    converting a file again produces the same ids.
    """
    warc_type = "resource"
    head = b""
    payload = record.content
    content_type = (
        record.content_type
        if "/" in record.content_type
        else "application/octet-stream"
    )
    if record.is_version_block:
        warc_type = "warcinfo"
    elif payload.startswith(b"HTTP/"):
        warc_type, content_type, (head, payload) = (
            "response",
            HTTP_RESPONSE,
            _split_http(payload),
        )
    elif record.url.startswith("dns:"):
        warc_type = "response"
    date = record.date.isoformat() + "Z"
    record_key = f"{archive_name} {record.offset} {record.url} {date}"
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>",
        "WARC-Date": date,
        "WARC-Truncated": "unspecified" if record.truncated else None,
        "Content-Type": content_type,
    }
    if warc_type != "warcinfo":
        fields |= {
            "WARC-Target-URI": record.url,
            "WARC-IP-Address": None if record.ip == "0.0.0.0" else record.ip,
            "WARC-Payload-Digest": digest(payload),
            "ARC-Checksum": record.checksum,
            "ARC-Location": record.location,
        }
    return WarcRecord(
        {name: value for name, value in fields.items() if value}, head, payload
    )


def read_warc_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the records of an uncompressed WARC stream.

    Raises ``ValueError`` on a content length or SHA-1 block digest mismatch.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record cannot start with {line[:40]!r}")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name] = value.strip()
        block = stream.read(int(fields["Content-Length"]))
        actual = digest(block)
        expected = fields.get("WARC-Block-Digest", "")
        can_verify = expected.startswith("sha1:") and len(expected) == len(actual)
        if (
            len(block) != int(fields["Content-Length"])
            or can_verify
            and expected != actual
        ):
            raise ValueError(f"WARC record {fields.get('WARC-Record-ID')} is damaged")
        is_http = fields.get("Content-Type", "").startswith("application/http")
        yield WarcRecord(fields, *(_split_http(block) if is_http else (b"", block)))


def _split_http(message: bytes) -> tuple[bytes, bytes]:
    match = _END_OF_HEAD.search(message)
    return (message[: match.end()], message[match.end() :]) if match else (message, b"")
