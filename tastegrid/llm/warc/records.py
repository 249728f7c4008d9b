"""Read and write WARC records, either uncompressed or with one gzip member per record."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_END_OF_RECORD = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_BITS = zlib.MAX_WBITS | 16

# Maximum size of a stored (uncompressed) deflate block. Longer input is interrupted by a new block header.
_STORED_BLOCK_BYTES = 65_535

# A gzip header whose "sl" extra field holds the compressed and uncompressed sizes, so readers can skip the member.
_SIZED_MEMBER = "<4s6x6sII"
_MEMBER_HEAD_BYTES = struct.calcsize(_SIZED_MEMBER)
_WITH_EXTRA_FIELD = _GZIP_MAGIC + b"\x08\x04"
_LENGTHS_FIELD = b"\x0c\x00sl\x08\x00"

_MAX_HEADER_BYTES = 64 << 20
_READ_BYTES = 1 << 14
_HEADER_PEEK_BYTES = 512


class CorruptArchiveError(ValueError):
    """Raised when a file is not valid WARC or is truncated."""


@dataclass
class Record:
    """A record with parsed headers. Its content block is readable only until the iterator advances."""

    headers: dict[str, str]
    length: int
    _stream: BinaryIO
    _unread: int

    def block(self) -> bytes:
        """Read the record's content block, decompressing it if needed."""
        content, self._unread = self._stream.read(self.length), 0
        if len(content) < self.length:
            raise CorruptArchiveError("The last record is cut short")
        return content


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield the records of a seekable file, skipping unread content blocks where the format allows."""
    while header := file.read(_MEMBER_HEAD_BYTES):
        start = file.tell() - len(header)
        flags, extra_field, member_size, _ = struct.unpack(
            _SIZED_MEMBER, header.ljust(_MEMBER_HEAD_BYTES)
        )
        if (flags, extra_field) != (
            _WITH_EXTRA_FIELD,
            _LENGTHS_FIELD,
        ) or member_size <= len(header):
            file.seek(start)
            yield from _parse_records(
                gzip.GzipFile(fileobj=file) if header.startswith(_GZIP_MAGIC) else file
            )
            return
        file.seek(start)
        if record := next(
            _parse_records(
                io.BufferedReader(_GzipMember(file, member_size), _HEADER_PEEK_BYTES)
            ),
            None,
        ):
            yield record
        file.seek(start + member_size - 1)
        if not file.read(1):
            raise CorruptArchiveError("The last record is cut short")


def open_split(
    file: BinaryIO, split_start: int, split_end: int, file_size: int
) -> io.RawIOBase:
    """Return a file-like view of the records whose gzip members start in ``[split_start, split_end)``.

    Adjacent splits resolve to the same boundary, so each byte belongs to exactly one split. If a boundary is a
    false positive, the preceding split ends mid-record and is reported as corrupt.
    """
    start = split_start and _next_boundary(file, split_start, split_end)
    return _ByteRangeReader(
        file,
        start,
        _next_boundary(file, split_end, file_size) if start < split_end else start,
    )


def encode_record(
    headers: Mapping[str, str | None], block: bytes, compress: bool
) -> bytes:
    """Serialise a record, omitting null headers and percent-encoding control characters and outer spaces in values."""
    fields = {name: value for name, value in headers.items() if value is not None} | {
        "Content-Length": str(len(block))
    }
    lines = [
        "WARC/1.1",
        *(
            f"{_validate_header_name(name)}: {_escape_header_value(value)}"
            for name, value in fields.items()
        ),
    ]
    raw = "\r\n".join(lines).encode() + _END_OF_RECORD + block + _END_OF_RECORD
    if not compress:
        return raw
    body = zlib.compress(raw, level=3, wbits=-zlib.MAX_WBITS) + struct.pack(
        "<II", zlib.crc32(raw), len(raw)
    )
    lengths = _MEMBER_HEAD_BYTES + len(body), len(raw)
    return (
        struct.pack(_SIZED_MEMBER, _WITH_EXTRA_FIELD, _LENGTHS_FIELD, *lengths) + body
    )


def payload_digest(payload: bytes) -> str:
    """Return the payload's digest in the ``sha1:<base32>`` format used by WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_http(block: bytes) -> tuple[int | None, bytes]:
    """Return an HTTP message's status code (None unless it is a response) and its raw body."""
    status = re.match(rb"HTTP/\S+ (\d{3})", block)
    blank_line = re.search(rb"\r?\n\r?\n", block)
    return status and int(status[1]), block[blank_line.end() :] if blank_line else b""


class _GzipMember(io.RawIOBase):
    """A stream that lazily decompresses a single gzip member."""

    def __init__(self, file: BinaryIO, member_size: int):
        self._file = file
        self._left = member_size
        self._inflater = zlib.decompressobj(_GZIP_BITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = self._inflater.decompress(
            self._inflater.unconsumed_tail, len(buffer)
        )
        while not decompressed and (
            compressed := self._file.read(min(self._left, _READ_BYTES))
        ):
            self._left -= len(compressed)
            decompressed = self._inflater.decompress(compressed, len(buffer))
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)


class _ByteRangeReader(io.RawIOBase):
    """A seekable, read-only view of a byte range in a file."""

    def __init__(self, file: BinaryIO, start: int, end: int):
        self._file = file
        self._start = start
        self._end = end
        self._position = start

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = (self._start, self._position, self._end)[whence] + offset
        return self._position - self._start

    def readinto(self, buffer: memoryview) -> int:
        if self._position >= self._end:
            return 0
        self._file.seek(self._position)
        content = self._file.read(min(len(buffer), self._end - self._position))
        buffer[: len(content)] = content
        self._position += len(content)
        return len(content)


def _next_boundary(file: BinaryIO, search_start: int, search_end: int) -> int:
    """Return the first record boundary in ``[search_start, search_end)``, or ``search_end`` if there is none."""
    for window_start in range(search_start, search_end, _STORED_BLOCK_BYTES):
        file.seek(window_start)
        window = file.read(
            min(_STORED_BLOCK_BYTES, search_end - window_start) + len(_GZIP_MAGIC) - 1
        )
        for match in re.finditer(_GZIP_MAGIC, window):
            if _is_boundary(file, window_start + match.start()):
                return window_start + match.start()
    return search_end


def _is_boundary(file: BinaryIO, start: int) -> bool:
    """Return whether valid WARC gzip members run from ``start`` to EOF, or for longer than a stored deflate block.

    An archive nested in a payload can appear verbatim in the compressed stream, but only one stored block at a time.
    """
    file.seek(start)
    while file.tell() - start <= _STORED_BLOCK_BYTES and (
        compressed := file.read(_READ_BYTES)
    ):
        inflater = zlib.decompressobj(_GZIP_BITS)
        try:
            if not inflater.decompress(compressed).startswith(b"WARC/"):
                return False
            while not inflater.eof and (compressed := file.read(_READ_BYTES)):
                inflater.decompress(compressed)
        except zlib.error:
            return False
        if not inflater.eof:
            return False
        file.seek(file.tell() - len(inflater.unused_data))
    return True


def _parse_records(stream: BinaryIO) -> Iterator[Record]:
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"Expected a record, found {line[:40]!r}")
        headers = _parse_headers(stream)
        if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
            raise CorruptArchiveError("A record has no valid Content-Length")
        length = int(headers["content-length"])
        record = Record(headers, length, stream, length)
        yield record
        stream.seek(record._unread, io.SEEK_CUR)
        if not stream.read(1):
            raise CorruptArchiveError("The last record is cut short")


def _parse_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse headers, keyed by lowercase name. Folded lines are joined by a space and repeated fields by a comma."""
    headers, name = {}, None
    while (
        line := stream.readline(_MAX_HEADER_BYTES)
        .decode(errors="replace")
        .rstrip("\r\n")
    ):
        if name and line[0] in " \t":
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _escape_header_value(value: str) -> str:
    return re.sub(
        r"[\x00-\x1f\x7f]|\A | \Z", lambda match: f"%{ord(match[0]):02X}", value
    )


def _validate_header_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", name):
        raise ValueError(f"{name!r} cannot be the name of a WARC header")
    return name
