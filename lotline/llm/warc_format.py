"""Serialise and parse individual WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_BLANK_LINE = b"\r\n\r\n"
_MAX_HEADER_BYTES = 16 << 20
_READ_BYTES = 16 << 20


class CorruptArchiveError(ValueError):
    """Raised when the next WARC record in a stream is malformed or truncated."""


class WarcRecord(NamedTuple):
    """A raw WARC record, with its parsed header `fields` keyed by lower-case name."""

    header: bytes
    fields: dict[str, str]
    block: bytes

    def to_bytes(self) -> bytes:
        """Serialise the record, including its terminating blank lines."""
        return self.header + self.block + _BLANK_LINE

    def http_parts(self) -> tuple[dict[str, str], bytes]:
        """Return the HTTP headers and payload. A non-HTTP block is returned entirely as payload."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return {}, self.block
        header, _, payload = self.block.partition(_BLANK_LINE)
        return _fields(header), payload


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in upper-case base32, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
) -> bytes:
    """Build a response record, or a revisit if `refers_to` names a page with the same payload."""
    digest = payload_digest(payload)

    def build_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{target_page_id}/{digest}').urn}>"

    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "X-Page-ID": page_id,
    }
    if refers_to is None:
        block += payload
    else:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": build_record_id(refers_to),
            "X-Refers-To-Page-ID": refers_to,
        }
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def iter_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield records from an uncompressed stream, holding one in memory at a time.

    Record boundaries come from Content-Length, so a payload that resembles a record is safe.
    """
    while line := stream.readline(_MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError("a record does not begin with its version")
        header = line
        while line.strip():
            line = stream.readline(_MAX_HEADER_BYTES - len(header))
            header += line
        fields = _fields(header)
        if not line.endswith(b"\n") or not fields.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record's header is incomplete")
        yield WarcRecord(
            header, fields, _read_block(stream, int(fields["content-length"]))
        )


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read `length` bytes in chunks, so a corrupt length cannot cause an oversized allocation."""
    chunks = []
    while length:
        chunks.append(stream.read(min(length, _READ_BYTES)))
        if not chunks[-1]:
            raise CorruptArchiveError("a record is shorter than it declares")
        length -= len(chunks[-1])
    return b"".join(chunks)


def _fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":") for line in header.decode(errors="replace").split("\n")[1:]
    )
    return {name.lower(): value.strip() for name, colon, value in lines if colon}
