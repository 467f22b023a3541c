"""Read and write individual WARC records (ISO 28500), uncompressed or as gzip members."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_CHUNK_BYTES = 1 << 16
_HEADER_READ_BYTES = 1 << 10
_MAX_HEADER_BYTES = 16 << 20

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x1f\x7f]|\A | \Z")

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with the conventional `sl` (skip lengths) extra field, which stores the member's
# compressed and uncompressed sizes so a reader can seek past it without decompressing it.
_SKIP_HEADER_PREFIX = (
    _GZIP_MAGIC + b"\x08\x04" + bytes(5) + b"\xff" + b"\x0c\x00sl\x08\x00"
)
_SKIP_LENGTHS_STRUCT = struct.Struct("<II")
_SKIP_HEADER_BYTES = len(_SKIP_HEADER_PREFIX) + _SKIP_LENGTHS_STRUCT.size


class WarcError(ValueError):
    """Raised when an archive is truncated or is not in WARC format."""


def payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_header_block(first_line: str, fields: Mapping[str, str | None]) -> bytes:
    """Serialize a header block, omitting null fields and percent-encoding unsafe characters."""
    non_null_fields = (
        (name, value) for name, value in fields.items() if value is not None
    )
    lines = [
        f"{_escape_header_text(name)}: {_escape_header_text(value)}"
        for name, value in non_null_fields
    ]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    header_block = format_header_block(
        "WARC/1.1", {**fields, "Content-Length": str(len(block))}
    )
    return b"".join([header_block, block, b"\r\n\r\n"])


def build_gzip_member(record: bytes, level: int) -> bytes:
    compressed = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    size = _SKIP_HEADER_BYTES + len(compressed) + _SKIP_LENGTHS_STRUCT.size
    trailer = _SKIP_LENGTHS_STRUCT.pack(zlib.crc32(record), len(record))
    return b"".join(
        [
            _SKIP_HEADER_PREFIX,
            _SKIP_LENGTHS_STRUCT.pack(size, len(record)),
            compressed,
            trailer,
        ]
    )


class WarcRecord:
    """A WARC record with parsed headers and a lazily read content block.

    The block can only be read sequentially, before advancing to the next record.
    """

    def __init__(self, reader: _PlainReader, offset: int, headers: dict[str, str]):
        if not headers.get("content-length", "").isdecimal():
            raise WarcError(f"the record at byte {offset} has no valid Content-Length")
        self.offset, self.headers = offset, headers
        self._content = reader
        self._left = int(headers["content-length"])

    def read_http_head(self) -> tuple[int | None, dict[str, str]]:
        """Read the HTTP status and headers, if the content block holds an HTTP message."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return None, {}
        header_block = self._content.read_head(self._left)
        self._left -= len(header_block)
        first_line, headers = _parse_header_block(header_block)
        status_match = re.match(r"HTTP/\S+ +([0-9]{3})", first_line)
        return status_match and int(status_match[1]), headers

    def read_rest(self) -> bytes:
        data, self._left = self._content.read(self._left), 0
        return data

    def skip_rest(self) -> None:
        self._content.skip(self._left)
        self._left = 0


def read_records(file: BinaryIO, size: int) -> Iterator[WarcRecord]:
    """Yield the records in a seekable file of ``size`` bytes, with header names lowercased."""
    reader = (
        _GzipReader(file, size)
        if file.read(2) == _GZIP_MAGIC
        else _PlainReader(file, size)
    )
    file.seek(0)
    while reader.skip_line_ends():
        offset = reader.offset()
        version, headers = _parse_header_block(reader.read_head(_MAX_HEADER_BYTES))
        if not version.startswith("WARC/"):
            raise WarcError(f"no WARC record starts at byte {offset}")
        record = WarcRecord(reader, offset, headers)
        yield record
        record.skip_rest()


def _escape_header_text(text: str) -> str:
    return _UNSAFE_HEADER_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", text)


def _parse_header_block(header_block: bytes) -> tuple[str, dict[str, str]]:
    first_line, *lines = _HEADER_CONTINUATION.sub(
        " ", header_block.decode(errors="replace")
    ).split("\n")
    fields = (line.split(":", 1) for line in lines if ":" in line)
    return first_line, {name.lower(): value.strip(" \t\r") for name, value in fields}


class _PlainReader:
    """Buffered reader that fetches bytes from an uncompressed archive on demand."""

    def __init__(self, file: BinaryIO, size: int):
        self.file = file
        self.size = size
        self.pending = bytearray()

    def offset(self) -> int:
        return self.file.tell() - len(self.pending)

    def skip_line_ends(self) -> bool:
        """Skip line endings up to the next record. Return False at end of file."""
        while not (stripped := self.pending.lstrip(b"\r\n")):
            self.pending = bytearray(self._fetch(_HEADER_READ_BYTES))
            if not self.pending:
                return False
        self.pending = stripped
        return True

    def read_head(self, limit: int) -> bytes:
        """Read up to and including the first blank line, but no more than ``limit`` bytes."""
        while (
            not (match := _BLANK_LINE.search(self.pending, 0, limit))
            and len(self.pending) < limit
        ):
            self._extend(max(len(self.pending), _HEADER_READ_BYTES))
        return self.read(match.end() if match else limit)

    def read(self, n_bytes: int) -> bytes:
        while len(self.pending) < n_bytes:
            self._extend(n_bytes - len(self.pending))
        data = bytes(self.pending[:n_bytes])
        del self.pending[:n_bytes]
        return data

    def skip(self, n_bytes: int) -> None:
        remaining = n_bytes - len(self.pending)
        del self.pending[:n_bytes]
        if remaining > 0:
            self._pass_over(remaining)

    def _extend(self, n_bytes: int) -> None:
        if not (chunk := self._fetch(n_bytes)):
            raise WarcError("the archive ends inside a record")
        self.pending += chunk

    def _fetch(self, n_bytes: int) -> bytes:
        return self.file.read(n_bytes)

    def _pass_over(self, n_bytes: int) -> None:
        self._seek(self.file.tell() + n_bytes)

    def _seek(self, position: int) -> None:
        if position > self.size:
            raise WarcError("the archive ends inside a record")
        self.file.seek(position)


class _GzipReader(_PlainReader):
    """Buffered reader that decompresses concatenated gzip members."""

    def __init__(self, file: BinaryIO, size: int):
        super().__init__(file, size)
        self.inflater = None
        self.member_start = self.n_inflated = 0
        self.lengths: tuple[int, int] | None = None

    def offset(self) -> int:
        return self.member_start

    def _fetch(self, n_bytes: int) -> bytes:
        while self.inflater or self._open_member():
            compressed = self.inflater.unconsumed_tail or self.file.read(
                min(n_bytes, _CHUNK_BYTES)
            )
            decompressed = self.inflater.decompress(compressed, n_bytes)
            self.n_inflated += len(decompressed)
            if self.inflater.eof:
                self.file.seek(-len(self.inflater.unused_data), 1)
                self.inflater = None
            elif not compressed and not decompressed:
                raise WarcError("the archive ends inside a gzip member")
            if decompressed:
                return decompressed
        return b""

    def _open_member(self) -> bool:
        self.member_start, self.n_inflated = self.file.tell(), 0
        header = self.file.read(_SKIP_HEADER_BYTES)
        self.file.seek(self.member_start)
        has_lengths = (
            len(header) == _SKIP_HEADER_BYTES
            and header[3] & 4
            and header[12:16] == b"sl\x08\x00"
        )
        self.lengths = (
            _SKIP_LENGTHS_STRUCT.unpack(header[len(_SKIP_HEADER_PREFIX) :])
            if has_lengths
            else None
        )
        self.inflater = zlib.decompressobj(16 + zlib.MAX_WBITS) if header else None
        return bool(header)

    def _pass_over(self, n_bytes: int) -> None:
        """Skip ``n_bytes`` of decompressed data.

        Seeks directly to the next member if the skip lengths show that at most the record's
        trailing line endings would remain in this one.
        """
        if self.lengths and 0 <= self.lengths[1] - self.n_inflated - n_bytes <= len(
            b"\r\n\r\n"
        ):
            self._seek(self.member_start + self.lengths[0])
            self.inflater, n_bytes = None, 0
        while n_bytes:
            n_bytes -= len(self.read(min(n_bytes, _CHUNK_BYTES)))
