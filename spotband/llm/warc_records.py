"""Serialise and parse WARC records (ISO 28500): header fields, a blank line, a block and two CRLFs."""

from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

WARC_VERSION = "WARC/1.1"
TERMINATOR = b"\r\n\r\n"
CHUNK_BYTES = 1 << 20
MAX_HEADER_BYTES = 16 << 20


class WarcError(ValueError):
    """Raised when an archive is truncated or does not contain valid WARC records."""


class Header(NamedTuple):
    """A record's raw header bytes and its parsed fields, keyed by lowercase name."""

    raw: bytes
    fields: dict[str, str]


def format_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialise a WARC or HTTP header, omitting fields whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + TERMINATOR


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a complete WARC record."""
    return (
        format_header(WARC_VERSION, {**fields, "Content-Length": len(block)})
        + block
        + TERMINATOR
    )


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after the start line of a WARC or HTTP header, joining folded lines."""
    unfolded = (
        header.replace(b"\r\n", b"\n").replace(b"\n ", b" ").replace(b"\n\t", b" ")
    )
    pairs = (
        line.partition(":")
        for line in unfolded.decode(errors="replace").split("\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, colon, value in pairs if colon}


def read_header(stream: BinaryIO) -> Header | None:
    """Read the next record's header, or return ``None`` at the end of the stream."""
    while (line := stream.readline(MAX_HEADER_BYTES)).isspace():
        continue
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise WarcError(f"A record starts with {line[:40]!r}")
    raw = bytearray(line)
    while line not in (b"\r\n", b"\n"):
        if not (line := stream.readline(MAX_HEADER_BYTES - len(raw))):
            raise WarcError("A record's header has no end")
        raw += line
    fields = parse_fields(bytes(raw))
    if not fields.get("content-length", "").isdecimal():
        raise WarcError("A record has no Content-Length")
    return Header(bytes(raw), fields)


def read_block(stream: BinaryIO, header: Header) -> Iterator[bytes]:
    """Yield the content block that follows the header, in chunks."""
    remaining = int(header.fields["content-length"])
    while remaining:
        if not (chunk := stream.read(min(remaining, CHUNK_BYTES))):
            raise WarcError(f"A record lacks its last {remaining} bytes")
        remaining -= len(chunk)
        yield chunk
