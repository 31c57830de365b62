"""Serialize and parse WARC 1.1 (ISO 28500) records, compressed individually to allow random access by offset."""

import gzip
import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from typing import NamedTuple
from urllib.parse import quote

VERSION = b"WARC/1.1"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 14
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_HEADER_FOLD = re.compile(r"\r\n[ \t]+")


class CorruptArchiveError(ValueError):
    """The bytes are not a sequence of whole records, or a payload does not have its digest."""


class Record(NamedTuple):
    """A WARC record's byte range in its file, header ``fields`` keyed by lowercase name, and content ``block``."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The HTTP body if the block is an HTTP message, otherwise the entire block."""
        is_http = (
            self.fields.get("content-type", "").lower().startswith("application/http")
        )
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def sha1_base32(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest commonly used in web archives, without the ``sha1:`` prefix."""
    return b32encode(hashlib.sha1(data).digest()).decode()


def header_uri(url: str | None) -> str | None:
    """Percent-encode spaces and control characters in ``url`` so they cannot terminate the header line."""
    return url and _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url)


def http_header(payload_bytes: int) -> bytes:
    """Build the HTTP status line and headers for an HTML response."""
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_bytes
    )


def serialize_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a gzip member, omitting fields whose value is None."""
    lines = (
        f"{name}: {value}".encode()
        for name, value in fields.items()
        if value is not None
    )
    header = b"\r\n".join([VERSION, *lines, b"Content-Length: %d" % len(block)])
    return gzip.compress(
        b"".join([header, _BLANK_LINE, block, _BLANK_LINE]), level, mtime=0
    )


def _parse_uncompressed_records(data: bytes) -> Iterator[Record]:
    start = 0
    while start < len(data):
        header_end = data.find(_BLANK_LINE, start)
        if header_end < 0 or not data.startswith(b"WARC/", start):
            raise CorruptArchiveError("a record has no header")
        lines = _HEADER_FOLD.sub(
            " ", data[start:header_end].decode("utf-8", "replace")
        ).split("\r\n")[1:]
        fields = {
            name.lower(): value.strip(" \t")
            for name, _, value in (line.partition(":") for line in lines)
        }
        if not fields.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record has no length")
        block_start = header_end + len(_BLANK_LINE)
        block_end = block_start + int(fields["content-length"])
        if not data.startswith(_BLANK_LINE, block_end):
            raise CorruptArchiveError("a record does not end where its length says")
        end = block_end + len(_BLANK_LINE)
        yield Record(start, end - start, fields, data[block_start:block_end])
        start = end


def _decompress_member(data: memoryview, start: int) -> tuple[bytes, int]:
    """Decompress the gzip member at ``start`` and return its content and end offset."""
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    parts = []
    end = start
    while not decompressor.eof:
        if not (chunk := data[end : end + _READ_BYTES]):
            raise CorruptArchiveError(f"the record at byte {start} is cut off")
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error as error:
            raise CorruptArchiveError(
                f"the record at byte {start} cannot be decompressed"
            ) from error
        end += len(chunk)
    return b"".join(parts), end - len(decompressor.unused_data)


def parse_records(data: bytes | memoryview) -> Iterator[Record]:
    """Parse a plain or gzipped WARC file. Records in the same gzip member share that member's offset and length."""
    if bytes(data[: len(_GZIP_MAGIC)]) != _GZIP_MAGIC:
        yield from _parse_uncompressed_records(bytes(data))
        return
    start, data = 0, memoryview(data)
    while start < len(data):
        content, end = _decompress_member(data, start)
        yield from (
            record._replace(offset=start, length=end - start)
            for record in _parse_uncompressed_records(content)
        )
        start = end
