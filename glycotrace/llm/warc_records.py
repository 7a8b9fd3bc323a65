"""Encode and parse individual WARC records (ISO 28500), uncompressed or in gzip members."""

import io
import zlib
from collections import deque
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_GZIP_LEVEL = 3
_READ_BYTES = 4096
_BLOCK_STEP = 1 << 20


class MalformedRecord(Exception):
    """Raised when the bytes at an offset are not a complete, valid record."""


class Record(NamedTuple):
    """A record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes


def encode_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a WARC record, omitting ``None`` fields. Values must not contain line breaks."""
    header = encode_header("WARC/1.1", {**fields, "Content-Length": len(block)})
    record = header + block + _BLANK_LINE
    return zlib.compress(record, _GZIP_LEVEL, _GZIP_WBITS) if compress else record


def encode_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def parse_http_message(block: bytes) -> Record:
    """Parse an HTTP message into its header fields and raw, undecoded body."""
    header, _, body = block.partition(_BLANK_LINE)
    return Record(
        _read_fields(io.BytesIO(header.partition(b"\n")[2] + _BLANK_LINE)) or {}, body
    )


class Archive:
    """Random-access reader for the records of an open WARC file."""

    def __init__(self, file: io.BufferedReader, size: int, compressed: bool):
        self._file = file
        self._size = size
        self._compressed = compressed

    def magic_offsets(self, start: int, end: int) -> list[int]:
        """Return the offsets of magic bytes in a range, including false positives inside payloads."""
        magic = GZIP_MAGIC if self._compressed else PLAIN_MAGIC
        self._file.seek(start)
        data = self._file.read(end - start + len(magic) - 1)
        offsets = []
        position = -1
        while (position := data.find(magic, position + 1)) >= 0:
            offsets.append(start + position)
        return offsets

    def read(self, offset: int) -> Iterator[Record]:
        """Yield the record at ``offset``, or every record in the gzip member that starts there.

        Once exhausted, ``tell`` returns the next offset. Raises ``MalformedRecord`` on corrupt data.
        """
        if not self._compressed and self.successor(offset) is None:
            raise MalformedRecord
        self._file.seek(offset)
        stream = (
            io.BufferedReader(_GzipMember(self._file))
            if self._compressed
            else self._file
        )
        while True:
            (fields, remaining), chunks = _read_header(stream), []
            # Read in chunks so that an untrusted Content-Length cannot trigger a huge allocation.
            while remaining and (chunk := stream.read(min(remaining, _BLOCK_STEP))):
                chunks.append(chunk)
                remaining -= len(chunk)
            _skip_record_trailer(stream)
            yield Record(fields, b"".join(chunks))
            if not (self._compressed and stream.peek(1)):
                return

    def tell(self) -> int:
        return self._file.tell()

    def successor(self, offset: int) -> int | None:
        """Return the end offset of the record or gzip member at ``offset``, or ``None`` if malformed."""
        try:
            if self._compressed:
                deque(self.read(offset), maxlen=0)
            else:
                self._file.seek(offset)
                _, length = _read_header(self._file)
                self._file.seek(min(self.tell() + length, self._size))
                _skip_record_trailer(self._file)
        except MalformedRecord:
            return None
        return self.tell()


class _GzipMember(io.RawIOBase):
    """Decompressed stream of the gzip member at a file's current position.

    Reading to the end leaves the file positioned just after the member.
    """

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            data = self._inflater.unconsumed_tail or self._file.read(_READ_BYTES)
            try:
                decompressed = self._inflater.decompress(data, len(buffer))
            except zlib.error as error:
                raise MalformedRecord from error
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not data and not decompressed:
                raise MalformedRecord
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)


def _read_header(stream: BinaryIO) -> tuple[dict[str, str], int]:
    """Read a record header and return its fields and content length."""
    if stream.read(len(_VERSION_LINES[0])) in _VERSION_LINES:
        fields = _read_fields(stream) or {}
        length = fields.get("content-length", "")
        if length.isascii() and length.isdigit() and len(length) < 20:
            return fields, int(length)
    raise MalformedRecord


def _skip_record_trailer(stream: io.BufferedReader) -> None:
    """Consume the two CRLFs after a block, plus any extra newlines from a non-conforming writer."""
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise MalformedRecord
    while (lookahead := stream.peek(1)).startswith((b"\r", b"\n")):
        stream.read(len(lookahead) - len(lookahead.lstrip(b"\r\n")))


def _read_fields(file: BinaryIO) -> dict[str, str] | None:
    """Parse header fields up to the first blank line; leading whitespace marks a continuation line."""
    fields, name = {}, None
    while (line := file.readline().decode(errors="replace")) != "\r\n":
        if name and line.startswith((" ", "\t")):
            fields[name] = f"{fields[name]} {line.strip()}".strip()
            continue
        name, colon, value = line.partition(":")
        if not colon:
            return None
        name = name.lower()
        fields[name] = value.strip()
    return fields
