"""Parse and serialize individual WARC records (ISO 28500), either plain or one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
HEADER_TERMINATOR = b"\r\n\r\n"
MAX_HEADER_BYTES = 1 << 20

_READ_AHEAD_BYTES = 4 << 20
_INITIAL_READ_BYTES = 4096
_HEADER_PATTERN = re.compile(rb"WARC/1\.\d\r\n(?:(?:[\w.-]+:|[ \t])[^\r\n]*\r\n)*+")


@dataclass(frozen=True)
class WarcRecord:
    """A parsed record: header fields by lowercase name, the block (if requested) and the next record's offset."""

    fields: dict[str, str]
    block: bytes
    successor: int


class WarcReader:
    """Random-access reader for the records of an open file, buffering a few megabytes at a time."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._held, self._held_from = b"", 0
        self.size = file.size()
        self.magic = (
            GZIP_MAGIC
            if file.read_at(len(GZIP_MAGIC), 0) == GZIP_MAGIC
            else PLAIN_MAGIC
        )

    def magic_offsets(self, start: int, end: int) -> list[int]:
        """Return the offsets in ``[start, end)`` where the magic bytes indicate a possible record start."""
        matches = re.finditer(
            re.escape(self.magic), self._bytes(start, end - start + len(self.magic) - 1)
        )
        return [start + match.start() for match in matches]

    def record_at(self, offset: int, with_block: bool = True) -> WarcRecord | None:
        """Return the well-formed record at ``offset``, or None. It may be embedded in another record's payload."""
        return (
            self._inflated(offset, with_block)
            if self.magic == GZIP_MAGIC
            else self._plain(offset, with_block)
        )

    def _plain(self, offset: int, with_block: bool) -> WarcRecord | None:
        header_bytes = self._bytes(offset, _INITIAL_READ_BYTES)
        if (match := _HEADER_PATTERN.match(header_bytes)) and b"\n" not in header_bytes[
            match.end() :
        ]:
            header_bytes = self._bytes(offset, MAX_HEADER_BYTES)
        if not (header := _parse_header(header_bytes)):
            return None
        fields, start, end = header
        block = self._bytes(offset + start, end - start) if with_block else b""
        if (
            self._bytes(offset + end, len(HEADER_TERMINATOR), read_ahead=with_block)
            != HEADER_TERMINATOR
        ):
            return None
        return WarcRecord(fields, block, offset + end + len(HEADER_TERMINATOR))

    def _inflated(self, offset: int, with_block: bool) -> WarcRecord | None:
        decompressor = zlib.decompressobj(wbits=31)
        content = bytearray()
        length = 0
        read_size = _INITIAL_READ_BYTES
        while not decompressor.eof:
            if not (compressed := self._bytes(offset, read_size)):
                return None
            try:
                chunk = decompressor.decompress(compressed)
            except zlib.error:
                return None
            if with_block or length < MAX_HEADER_BYTES:
                content += chunk
            length = length + len(chunk)
            offset = offset + len(compressed)
            read_size = min(2 * read_size, 1 << 16)
        header = _parse_header(content := bytes(content))
        if not header or header[2] + len(HEADER_TERMINATOR) != length:
            return None
        fields, start, end = header
        return WarcRecord(
            fields,
            content[start:end] if with_block else b"",
            offset - len(decompressor.unused_data),
        )

    def _bytes(self, offset: int, length: int, read_ahead: bool = True) -> bytes:
        length = min(length, self.size - offset)
        if length <= 0:
            return b""
        if offset < self._held_from or offset + length > self._held_from + len(
            self._held
        ):
            if not read_ahead:
                return self._file.read_at(length, offset)
            self._held = self._file.read_at(
                min(max(length, _READ_AHEAD_BYTES), self.size - offset), offset
            )
            self._held_from = offset
        return self._held[offset - self._held_from : offset - self._held_from + length]


def serialize_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize header fields and a block into a complete WARC record."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items()),
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + HEADER_TERMINATOR + block + HEADER_TERMINATOR


def parse_header_fields(header_bytes: bytes) -> dict[str, str]:
    """Parse the ``name: value`` lines after the first line of a WARC or HTTP header, keyed by lowercase name."""
    unfolded = re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace"))
    lines = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, colon, value in lines if colon}


def payload_digest(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 digest of a payload, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def parse_content_length(fields: Mapping[str, str]) -> int | None:
    """Return the ``Content-Length`` header as an integer, or None if it is missing or invalid."""
    length = fields.get("content-length", "")
    return int(length) if re.fullmatch("[0-9]{1,18}", length) else None


def _parse_header(data: bytes) -> tuple[dict[str, str], int, int] | None:
    """Parse the header at the start of ``data`` into its fields and the block's start and end offsets."""
    match = _HEADER_PATTERN.match(data)
    if not match or not data.startswith(b"\r\n", match.end()):
        return None
    fields = parse_header_fields(match[0])
    start = match.end() + 2
    length = parse_content_length(fields)
    return None if length is None else (fields, start, start + length)
