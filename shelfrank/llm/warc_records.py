"""The bytes of WARC 1.1 records (ISO 28500), for use inside tasks."""

import base64
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

RECORD_END = b"\r\n\r\n"
CHUNK_BYTES = 2**20
MAX_HEADER_BYTES = 2**24


class WarcError(ValueError):
    """The bytes are not a sequence of whole WARC records."""


class RecordHeader(NamedTuple):
    """A record's header as it was written, and its fields by lower-cased name."""

    raw: bytes
    fields: dict[str, str]


def format_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """A WARC or HTTP header. Null fields are left out, and control characters are percent-encoded."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    safe = (
        re.sub(r"[\x00-\x1f\x7f]", lambda found: quote(found[0]), line)
        for line in lines
    )
    return "\r\n".join([first_line, *safe]).encode() + RECORD_END


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    return (
        format_header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + RECORD_END
    )


def parse_fields(head: bytes) -> dict[str, str]:
    """The fields after the first line of a WARC or HTTP header; folded lines are joined."""
    lines = re.sub(r"\r?\n[ \t]+", " ", head.decode(errors="replace")).split("\n")[1:]
    parts = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t\r") for name, colon, value in parts if colon}


def read_header(stream: BinaryIO) -> RecordHeader | None:
    """The header of the next record, after any blank lines, or None at the end of the stream."""
    while (line := stream.readline(MAX_HEADER_BYTES)) in (b"\r\n", b"\n"):
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise WarcError(f"expected a record, found {line[:40]!r}")
    raw = bytearray(line)
    while line not in (b"\r\n", b"\n"):
        if not (line := stream.readline(MAX_HEADER_BYTES - len(raw))):
            raise WarcError("a record header does not end")
        raw += line
    fields = parse_fields(raw)
    if not fields.get("content-length", "").isdecimal():
        raise WarcError("a record has no valid Content-Length")
    return RecordHeader(bytes(raw), fields)


def read_block(stream: BinaryIO, head: RecordHeader) -> Iterator[bytes]:
    """The content that follows a header, in pieces, so that a record of any size can be copied."""
    missing = int(head.fields["content-length"])
    while missing:
        if not (piece := stream.read(min(missing, CHUNK_BYTES))):
            raise WarcError(f"a record ends {missing} bytes early")
        missing -= len(piece)
        yield piece
    if stream.readline(2) not in (b"\r\n", b"\n", b""):
        raise WarcError("a record is longer than its Content-Length")
