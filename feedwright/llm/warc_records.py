"""Encode WARC 1.1 records as one gzip member each, and read the records that start within a byte range."""

import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

from feedwright.execution import register_pickle_by_value

register_pickle_by_value(__name__)

BLANK_LINE = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION = b"WARC/1."
_READ_AHEAD = 1 << 20
_INFLATE_STEP = 1 << 13
# An archive nested in a payload is only visible inside an uncompressed (stored) deflate block, which is at most this
# many bytes long. Any longer run of consecutive gzip members must therefore belong to the outer file.
_STORED_BLOCK = 1 << 16


class CorruptArchiveError(ValueError):
    """Raised when the bytes at an offset do not form a complete WARC record."""


class Record(NamedTuple):
    """A WARC record with lowercase header names. `start` and `end` are the file offsets of its gzip member."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes


def encode_record(headers: Mapping[str, object], block: bytes, level: int = 6) -> bytes:
    """Encode a record as a single gzip member, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        header.encode() + BLANK_LINE + block + BLANK_LINE, level, _GZIP_WBITS
    )


def parse_fields(raw_header: bytes) -> dict[str, str]:
    """Parse the fields of a WARC or HTTP header, skipping the first line."""
    unfolded = (
        raw_header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip(" \t") for name, _, value in pairs}


class ArchiveFile:
    """Reads records from any offset of a seekable file, keeping one buffer and one record in memory at a time."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, end: int) -> Iterator[Record]:
        """Yield every record that starts in `[start, end)`, reading past `end` if needed to complete it.

        The next split skips candidate records that are closely followed by corrupt data. To prevent silent data loss,
        this method also validates a short distance past `end` and raises if it finds corruption.
        """
        for record in self._chain(self._first_record(start, end) if start else 0, end):
            yield record
            if record.end >= end:
                self._confirm(record.end)

    def _first_record(self, start: int, end: int) -> int:
        for chunk_start in range(start, end, _INFLATE_STEP):
            chunk = self._read(
                chunk_start,
                min(_INFLATE_STEP, end - chunk_start) + len(_GZIP_MAGIC) - 1,
            )
            magic_offset = -1
            while (magic_offset := chunk.find(_GZIP_MAGIC, magic_offset + 1)) >= 0:
                try:
                    return self._confirm(chunk_start + magic_offset)
                except CorruptArchiveError:
                    continue
        return end

    def _confirm(self, offset: int) -> int:
        for _ in self._chain(offset, offset + _STORED_BLOCK):
            pass
        return offset

    def _chain(self, offset: int, end: int) -> Iterator[Record]:
        while offset < min(end, self._size):
            record = self._record_at(offset)
            yield record
            offset = record.end

    def _record_at(self, start: int) -> Record:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        position = start
        corruption_error = CorruptArchiveError(
            f"no whole WARC record at byte {start} of {self._name}"
        )
        while not decompressor.eof:
            chunk = self._read(position, _INFLATE_STEP)
            position += len(chunk)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error as error:
                raise corruption_error from error
            if not chunk or not _VERSION.startswith(content[: len(_VERSION)]):
                raise corruption_error
        raw_header, _, body = bytes(content).partition(BLANK_LINE)
        headers = parse_fields(raw_header)
        block = body.removesuffix(BLANK_LINE)
        length = headers.get("content-length", "")
        if (
            "warc-type" not in headers
            or not length.isdecimal()
            or int(length) != len(block)
        ):
            raise corruption_error
        return Record(start, position - len(decompressor.unused_data), headers, block)

    def _read(self, offset: int, num_bytes: int) -> bytes:
        end = min(offset + num_bytes, self._size)
        if offset < self._buffer_start or end > self._buffer_start + len(self._buffer):
            self._buffer, self._buffer_start = (
                self._file.read_at(_READ_AHEAD, offset),
                offset,
            )
        return self._buffer[offset - self._buffer_start : end - self._buffer_start]
