"""The WARC 1.1 record format (ISO 28500)."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

RECORD_END = b"\r\n\r\n"

_CHUNK_BYTES = 1 << 20


class DamagedArchiveError(ValueError):
    """Raised when a WARC stream is malformed or truncated."""


@dataclass(frozen=True)
class RecordHeader:
    """A record's raw header bytes, its fields keyed by lower-case name, and the length of its content block."""

    raw: bytes
    fields: dict[str, str]
    block_bytes: int


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete record, omitting fields whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + RECORD_END
    )


def read_header(stream: BinaryIO) -> RecordHeader | None:
    """Read the next header, skipping leading blank lines, or return None at EOF. Header size is not limited."""
    while (raw := stream.readline(_CHUNK_BYTES)).isspace():
        pass
    if not raw:
        return None
    if not raw.startswith(b"WARC/"):
        raise DamagedArchiveError("a record doesn't begin with its version")
    raw, fields, name = bytearray(raw), {}, ""
    while (line := stream.readline()) not in (b"\r\n", b"\n"):
        raw += line
        if not line.endswith(b"\n"):
            raise DamagedArchiveError("a header doesn't end")
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            fields[name] += " " + text.strip()
        else:
            raw_name, _, value = text.partition(":")
            fields[name := raw_name.strip().lower()] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise DamagedArchiveError("a record has no length")
    return RecordHeader(bytes(raw + line), fields, int(fields["content-length"]))


def read_block(stream: BinaryIO, size: int) -> Iterator[bytes]:
    """Yield the next ``size`` bytes in chunks, so that records of any size can be streamed in bounded memory."""
    while size:
        chunk = stream.read(min(size, _CHUNK_BYTES))
        if not chunk:
            raise DamagedArchiveError("a record breaks off")
        size -= len(chunk)
        yield chunk


def extract_payload(header: RecordHeader, block: bytes) -> bytes:
    """Return the block's payload, stripping the HTTP header if the block is an HTTP message."""
    is_http = header.fields.get("content-type", "").startswith("application/http")
    return block.partition(b"\r\n\r\n")[2] if is_http else block
