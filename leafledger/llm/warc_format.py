"""Serialize and parse WARC records (ISO 28500), uncompressed or with one gzip member per record."""

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

_MAGIC = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_HEADER = re.compile(rb"WARC/\d\.\d+\r\n((?:(?:[^\s:]+:|[ \t])[^\r\n]*\r\n)+)\r\n")
_FIELD = re.compile(r"([^\s:]+):(.*(?:\n[ \t].*)*)")
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d{1,18})[ \t]*\r")

_GZIP_MAGIC = re.compile(b"\x1f\x8b\x08")
_GZIP_WBITS = 31
_READ_CHUNK_BYTES = 1 << 14


class Record(NamedTuple):
    """A WARC record: header fields by lowercase name, content block and next record's offset."""

    fields: dict[str, str]
    block: bytes
    successor: int

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers removed."""
        is_http = (
            self.fields.get("content-type", "").lower().startswith("application/http")
        )
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def serialize_record(fields: dict[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a record, omitting fields set to None. Values must not contain line breaks."""
    fields = fields | {"Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    record = (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )
    return zlib.compress(record, wbits=_GZIP_WBITS) if compress else record


class FileRange:
    """A byte range of an archive, buffered in memory. Bytes past its end are read on demand."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file = file
        self._start = start
        self._end = end
        self._size = file.size()
        self._is_compressed = bool(_GZIP_MAGIC.match(file.read_at(3, 0)))
        self._held = b""
        self._held = self._read(start, end - start + len(_MAGIC))

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the offset of each candidate record in the range and the offset of its successor.

        Records embedded in a payload are false positives that the range alone cannot rule out.
        """
        for offset, successor in (
            self._members() if self._is_compressed else self._headers()
        ):
            if offset < self._end and successor <= self._size:
                yield offset, successor

    def record_at(self, offset: int) -> Record | None:
        """Parse the record at a candidate offset in this range, or return None if malformed."""
        if self._is_compressed:
            content, successor = self._inflate(offset)
            header = _HEADER.match(content)
        else:
            content = self._held
            header = _HEADER.match(content, offset - self._start)
        end = header and _record_end(header)
        if not end or content[end - len(_BLANK_LINE) : end] != _BLANK_LINE:
            return None
        if not self._is_compressed:
            successor = self._start + end
        elif end < len(content):
            return None
        raw_fields = _FIELD.findall(header[1].decode(errors="replace"))
        fields = {
            name.lower(): re.sub(r"\r\n[ \t]+", " ", value).strip()
            for name, value in raw_fields
        }
        return Record(fields, content[header.end() : end - len(_BLANK_LINE)], successor)

    def _read(self, offset: int, count: int) -> bytes:
        buffer_offset = offset - self._start
        count = min(count, self._size - offset)
        if buffer_offset + count <= len(self._held) or count == 0:
            return self._held[buffer_offset : buffer_offset + count]
        return self._file.read_at(count, offset)

    def _headers(self) -> Iterator[tuple[int, int]]:
        # The last header may extend past the end of the range.
        last_header = self._held.rfind(_MAGIC)
        read_size = _READ_CHUNK_BYTES
        while last_header >= 0 and self._held.find(_BLANK_LINE, last_header) < 0:
            if not (chunk := self._read(self._start + len(self._held), read_size)):
                break
            self._held, read_size = self._held + chunk, read_size * 2
        for header in _HEADER.finditer(self._held):
            if end := _record_end(header):
                yield self._start + header.start(), self._start + end

    def _members(self) -> Iterator[tuple[int, int]]:
        for magic in _GZIP_MAGIC.finditer(self._held):
            content, successor = self._inflate(self._start + magic.start())
            if content.startswith(_MAGIC):
                yield self._start + magic.start(), successor

    def _inflate(self, offset: int) -> tuple[bytes, int]:
        """Return the decompressed gzip member at ``offset`` (empty if invalid) and its end."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        try:
            while not decompressor.eof and (
                chunk := self._read(offset, _READ_CHUNK_BYTES)
            ):
                parts.append(decompressor.decompress(chunk))
                offset += len(chunk)
        except zlib.error:
            return b"", offset
        return b"".join(parts) if decompressor.eof else b"", offset - len(
            decompressor.unused_data
        )


def _record_end(header: re.Match) -> int | None:
    length = _CONTENT_LENGTH.search(header[1])
    return length and header.end() + int(length[1]) + len(_BLANK_LINE)
