"""Serialize and parse individual records in the WARC 1.1 web archive format."""

import base64
import hashlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

VERSION = b"WARC/1.1\r\n"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
BLANK_LINE = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when a record is truncated, is malformed or does not match its digest."""


def labelled_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_http_header(payload: bytes) -> bytes:
    """Build the HTTP status line and response headers for an HTML payload."""
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block digest and content length and omitting fields that are ``None``."""
    fields = {
        **fields,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([VERSION, header.encode(), BLANK_LINE, block, BLANK_LINE])


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and content block, validating the block's length and digest."""
    while first_line := stream.readline():
        if first_line != VERSION:
            raise CorruptArchiveError(f"a record begins with {first_line[:20]!r}")
        fields = {}
        while line := stream.readline().removesuffix(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = stream.read(int(fields.get("Content-Length", 0)))
        if stream.read(len(BLANK_LINE)) != BLANK_LINE or labelled_digest(
            block
        ) != fields.get("WARC-Block-Digest"):
            raise CorruptArchiveError(
                f"record {fields.get('WARC-Record-ID')} does not match its length or its digest"
            )
        yield fields, block
