"""Reading WARC records (ISO 28500) from a byte stream, inside a task."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import BinaryIO

RECORD_END = b"\r\n\r\n"
MAX_HEADER_BYTES = 2**24
COPY_CHUNK_BYTES = 2**20

# The white space around a field's value. Any other, such as a no-break space, is part of it.
_WHITESPACE = " \t\r\n"


class CorruptArchiveError(ValueError):
    """The stream does not go on with a whole WARC record."""


def read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """The next record's header as it was written, and its fields under lower-case names."""
    while (line := stream.readline(MAX_HEADER_BYTES)) in (b"\r\n", b"\n"):
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError("expected the start of a record")
    header, fields, name = bytearray(line), {}, None
    while (line := stream.readline(MAX_HEADER_BYTES)) not in (b"\r\n", b"\n"):
        header += line
        if not line or len(header) > MAX_HEADER_BYTES:
            raise CorruptArchiveError("a header does not end")
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            fields[name] += f" {text.strip(_WHITESPACE)}"
        else:
            key, _, value = text.partition(":")
            fields[name := key.strip().lower()] = value.strip(_WHITESPACE)
    return bytes(header + line), fields


def read_block(stream: BinaryIO, fields: dict[str, str]) -> Iterator[bytes]:
    """The block that follows a header, piece by piece."""
    if not re.fullmatch("[0-9]{1,30}", fields.get("content-length", "")):
        raise CorruptArchiveError("a record has no valid Content-Length")
    missing = int(fields["content-length"])
    while missing:
        piece = stream.read(min(missing, COPY_CHUNK_BYTES))
        if not piece:
            raise CorruptArchiveError("a record is cut short")
        missing -= len(piece)
        yield piece


def extract_payload(block: bytes, fields: dict[str, str]) -> bytes:
    """The body of an HTTP message as it was sent; any other block is its own payload."""
    is_http = fields.get("content-type", "").startswith("application/http")
    return block.partition(b"\r\n\r\n")[2] if is_http else block
