"""Byte-level parsing and serialization of WARC records (ISO 28500), uncompressed or gzipped."""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from typing import BinaryIO

BLANK_LINE = b"\r\n\r\n"
MAX_HEADER_BYTES = 2**24
# Some servers send crawlers decompression bombs: small bodies that expand to gigabytes.
MAX_INFLATED_BYTES = 2**26

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header whose only extra field is "sl": the member's compressed and uncompressed lengths.
# The WARC standard suggests it so that readers can skip a record without decompressing it.
_SIZED_HEADER_FORMAT = "<4s6x6sII"
_SIZED_HEADER_BYTES = struct.calcsize(_SIZED_HEADER_FORMAT)
_SIZED_START = _GZIP_MAGIC + b"\x08\x04"
_SIZED_FIELD = b"\x0c\x00sl\x08\x00"
_HEADER_STEP, _BLOCK_STEP = 2**9, 2**16
_MEMBER_START = _GZIP_MAGIC + b"\x08"
# Maximum run of uncompressed bytes in a deflate stream (RFC 1951, stored blocks).
_MAX_STORED_BLOCK_BYTES = 2**16 - 1
# Prefix patterns that confirm a body actually uses its declared encoding.
_ENCODING_SIGNATURES = {
    "gzip": _GZIP_MAGIC,
    "x-gzip": _GZIP_MAGIC,
    "chunked": rb"[0-9a-fA-F]+[ \t]*[;\r\n]",
}


class WarcError(ValueError):
    """Raised when a file is truncated or is not a valid WARC file."""


def format_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a header block, omitting null fields and percent-encoding control characters."""
    lines = [first_line]
    lines += (f"{name}: {value}" for name, value in fields.items() if value is not None)
    escaped = (
        re.sub(r"[\x00-\x1f\x7f]", lambda match: f"%{ord(match[0]):02X}", line)
        for line in lines
    )
    return "\r\n".join(escaped).encode() + BLANK_LINE


def parse_headers(block: bytes) -> tuple[str, dict[str, str]]:
    """Return the first line and the fields by lowercase name. Repeated fields are comma-joined."""
    first_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", block.decode(errors="replace")
    ).split("\r\n")
    fields = {}
    for line in lines:
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return first_line, fields


def build_gzip_member(content: bytes, level: int) -> bytes:
    """Compress `content` into a single gzip member whose header records the member's length."""
    body = zlib.compress(content, level, wbits=-zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(content), len(content))
    size = _SIZED_HEADER_BYTES + len(body) + len(trailer)
    header = struct.pack(
        _SIZED_HEADER_FORMAT, _SIZED_START, _SIZED_FIELD, size, len(content)
    )
    return header + body + trailer


def parse_http_response(
    block: bytes,
) -> tuple[int | None, str | None, bytes, str | None]:
    """Parse an HTTP response into its status, content type, body and any remaining encodings.

    An encoding remains if it is unknown, or if the body is corrupt or decompresses to more than
    `MAX_INFLATED_BYTES`. Multiple encodings are listed in the order they were applied.
    """
    header, _, body = block.partition(BLANK_LINE)
    first_line, fields = parse_headers(header)
    declared = (
        f"{fields.get('content-encoding', '')},{fields.get('transfer-encoding', '')}"
    )
    encodings = [
        name for name in re.findall(r"[^,\s]+", declared.lower()) if name != "identity"
    ]
    while encodings and (decoded := _decode_body(body, encodings[-1])) is not None:
        body = decoded
        encodings.pop()
    status = re.match(r"HTTP/\S+ (\d{3})", first_line)
    return (
        status and int(status[1]),
        fields.get("content-type"),
        body,
        ", ".join(encodings) or None,
    )


def parse_http_message(block: bytes) -> tuple[int | None, str | None, bytes]:
    """Return only the status, content type and body from `parse_http_response`."""
    return parse_http_response(block)[:3]


def _decode_body(body: bytes, encoding: str) -> bytes | None:
    """Return the decoded body, or None if it cannot be decoded.

    A body that does not match its declared encoding is treated as already decoded.
    """
    with suppress(ValueError, EOFError, zlib.error, gzip.BadGzipFile):
        if encoding == "chunked":
            return _decode_chunked(body)
        if encoding in ("gzip", "x-gzip", "deflate"):
            inflater = zlib.decompressobj(wbits=zlib.MAX_WBITS | 32)
            inflated = inflater.decompress(body, MAX_INFLATED_BYTES + 1)
            if inflater.unused_data.startswith(_GZIP_MAGIC):
                inflated = gzip.GzipFile(fileobj=io.BytesIO(body)).read(
                    MAX_INFLATED_BYTES + 1
                )
            if inflater.eof or inflated:
                return (
                    inflated
                    if inflater.eof and len(inflated) <= MAX_INFLATED_BYTES
                    else None
                )
    return (
        None
        if body and re.match(_ENCODING_SIGNATURES.get(encoding, b""), body)
        else body
    )


def _decode_chunked(body: bytes) -> bytes:
    chunks, offset = [], 0
    while True:
        start = body.index(b"\r\n", offset) + 2
        size = int(body[offset:start].partition(b";")[0], 16)
        if size <= 0:
            return b"".join(chunks)
        chunks.append(body[start : start + size])
        offset = start + size + 2


class RecordStream:
    """Sequential WARC reader. After each header, the caller must read or skip the content block."""

    def __init__(self, file: BinaryIO):
        self._file, self._size = file, file.seek(0, 2)
        file.seek(0)
        self._zipped = file.read(2) == _GZIP_MAGIC
        file.seek(0)
        self._ahead = b""
        self._inflater = None
        self._member_start = self._member_end = self._member_left = 0

    def headers(self, start: int, stop: int) -> Iterator[tuple[int, dict[str, str]]]:
        """Yield the offset and header fields of each record assigned to a byte range.

        Reading runs from the first split point in the range to the first one after it. A split
        point is the start of the file, or a gzip member that starts with a record. Ranges that
        partition a file therefore yield each record exactly once, wherever their boundaries fall.
        """
        split_points = filter(self._is_entry, self._possible_members(start, stop))
        if (split_point := next(split_points, None) if start else 0) is None:
            return
        self._seek(split_point)
        last_checked = None
        for offset, fields in iter(self.next_header, None):
            if (
                offset >= stop
                and offset != last_checked
                and self._is_entry(last_checked := offset)
            ):
                return
            yield offset, fields

    def next_header(self) -> tuple[int, dict[str, str]] | None:
        """Return the offset of the next record (or its gzip member) and its fields; None at EOF."""
        while not (buffer := self._ahead.lstrip(b"\r\n")):
            self._ahead = self._decode(_HEADER_STEP)
            if not self._ahead:
                return None
        offset = self._member_start if self._zipped else self._file.tell() - len(buffer)
        while BLANK_LINE not in buffer and len(buffer) < MAX_HEADER_BYTES:
            buffer += self._more(max(len(buffer), _HEADER_STEP))
        header, _, self._ahead = buffer.partition(BLANK_LINE)
        version, fields = parse_headers(header)
        if not (
            version.startswith("WARC/") and fields.get("content-length", "").isdecimal()
        ):
            raise WarcError(f"no WARC header at byte {offset}")
        return offset, fields

    def read_block(self, length: int) -> bytes:
        """Read the current record's content block."""
        chunks, self._ahead = [self._ahead[:length]], self._ahead[length:]
        remaining = length - len(chunks[0])
        while remaining:
            chunks.append(self._more(min(remaining, _BLOCK_STEP)))
            remaining -= len(chunks[-1])
        return b"".join(chunks)

    def skip_block(self, length: int) -> None:
        """Skip the current block, decompressing it only if its gzip member has no length field."""
        remaining, self._ahead = length - len(self._ahead), self._ahead[length:]
        if remaining > 0 and not self._zipped:
            self._seek(self._file.tell() + remaining)
        elif remaining > 0 and self._member_left == remaining + len(BLANK_LINE):
            self._seek(self._member_end)
        else:
            while remaining > 0:
                remaining -= len(self._more(min(remaining, _BLOCK_STEP)))

    def _possible_members(self, start: int, stop: int) -> Iterator[int]:
        for offset in range(start, stop, _BLOCK_STEP):
            self._file.seek(offset)
            data = self._file.read(
                min(_BLOCK_STEP, stop - offset) + len(_MEMBER_START) - 1
            )
            yield from (
                offset + match.start() for match in re.finditer(_MEMBER_START, data)
            )

    def _is_entry(self, offset: int) -> bool:
        """Return whether `offset` starts a top-level gzip member that begins with a record.

        The members of an archive nested in a payload are interrupted within
        `_MAX_STORED_BLOCK_BYTES` bytes, so a longer run of members with valid checksums must
        belong to the outer file.
        """
        position = self._file.tell()
        probe = RecordStream(self._file)
        try:
            probe._seek(offset)
            starts_record = has_more = self._zipped and probe._decode(
                _HEADER_STEP
            ).startswith(b"WARC/")
            while has_more and probe._member_start <= offset + _MAX_STORED_BLOCK_BYTES:
                has_more = probe._decode(_BLOCK_STEP)
            return starts_record
        except WarcError:
            return False
        finally:
            self._file.seek(position)

    def _seek(self, position: int) -> None:
        if position > self._size:
            raise WarcError("the last record is cut short")
        self._file.seek(position)
        self._inflater = None

    def _more(self, most: int) -> bytes:
        if data := self._decode(most):
            return data
        raise WarcError("the last record is cut short")

    def _decode(self, most: int) -> bytes:
        """Read up to `most` decompressed bytes from one member. The result is empty only at EOF."""
        if not self._zipped:
            return self._file.read(most)
        data = b""
        while not data and (self._inflater or self._open_member()):
            inflater = self._inflater
            compressed = inflater.unconsumed_tail or self._file.read(
                max(most, _HEADER_STEP)
            )
            try:
                data = inflater.decompress(compressed, most)
            except zlib.error as error:
                raise WarcError(
                    f"broken gzip member at byte {self._member_start}"
                ) from error
            if inflater.eof:
                self._seek(self._file.tell() - len(inflater.unused_data))
            elif not (compressed or data):
                raise WarcError("the last record is cut short")
        self._member_left -= len(data)
        return data

    def _open_member(self) -> bool:
        self._member_start = self._file.tell()
        header = self._file.read(_SIZED_HEADER_BYTES).ljust(_SIZED_HEADER_BYTES)
        self._file.seek(self._member_start)
        prefix, extra_field, member_size, content_size = struct.unpack(
            _SIZED_HEADER_FORMAT, header
        )
        self._member_end = self._member_start + member_size
        self._member_left = (
            content_size if (prefix, extra_field) == (_SIZED_START, _SIZED_FIELD) else 0
        )
        if self._member_start < self._size:
            self._inflater = zlib.decompressobj(wbits=zlib.MAX_WBITS | 16)
        return self._inflater is not None
