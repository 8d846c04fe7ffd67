"""Encode WARC records (ISO 28500) and recover valid records from corrupt archives."""

import base64
import hashlib
import io
import math
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

MAX_RECORD_BYTES = 2**30

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_RECORD_START_PATTERN = re.compile(
    b"|".join(map(re.escape, (_GZIP_MAGIC, *_VERSION_LINES)))
)
_VERSION_LINE_PATTERN = re.compile(b"|".join(map(re.escape, _VERSION_LINES)))
_HEADER_FIELD_PATTERN = re.compile(r"([\w-]+):[ \t]*([^\x00-\x08\x0a-\x1f]*)", re.ASCII)
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_BLANK_LINE = b"\r\n\r\n"
_MAX_HEADER_BYTES = 2**24
_READ_BYTES = 2**14
# Smaller than any record, so scanning for a line ending never decompresses an entire later record.
_LINE_BYTES = 64
_COMPRESSION_LEVEL = 3


class Record(NamedTuple):
    """A valid record with lowercase field names.

    `start` and `end` are the byte offsets of the record, or of the part of its gzip member read so far.
    """

    start: int
    end: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block without its HTTP header, if it has one."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


class Gap(NamedTuple):
    """A byte range [`start`, `end`) with no valid record, and the first validation failure in it.

    For a gap inside a gzip member, `start` is the member's offset, and the quarantined bytes are the range
    [`unpacked_start`, `unpacked_end`) of its decompressed content.
    """

    start: int
    end: int
    reason: str
    unpacked_start: int | None = None
    unpacked_end: int | None = None


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def encode_record(
    fields: Mapping[str, str | None], block: bytes, compress: bool = True
) -> bytes:
    """Serialize a record with its non-null fields, length and digest, as one gzip member if `compress`."""
    fields = {
        **fields,
        "WARC-Block-Digest": compute_warc_digest(block),
        "Content-Length": str(len(block)),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    record = b"".join(
        [_VERSION_LINES[-1], header.encode(), _BLANK_LINE, block, _BLANK_LINE]
    )
    return (
        zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_WBITS) if compress else record
    )


def compute_warc_digest(content: bytes) -> str:
    """Return the SHA-1 digest of `content` in WARC format (`sha1:<base32>`)."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def recover_records(
    stream: BinaryIO, max_bytes: int = MAX_RECORD_BYTES, section: range | None = None
) -> Iterator[Record | Gap]:
    """Yield every valid record in a compressed or uncompressed archive, and gaps for all other bytes.

    After a validation failure, the reader scans from the next byte for a gzip member or version line that
    passes all checks, so an incorrect length cannot cause later records to be skipped. The same recovery
    applies within a member, which is decompressed as a stream and may be of any size. Records larger than
    `max_bytes` are also quarantined, which limits the memory a decompression bomb can consume.

    If `section` is given, yield only the records and members that start in that byte range, each with any
    gap that follows it.
    """
    archive_size = stream.seek(0, io.SEEK_END)
    gap = None
    start, stop = (
        (0, archive_size)
        if section is None
        else (section.start, min(section.stop, archive_size))
    )
    # Bytes before a later section's first record are reported by an earlier section.
    owns_gaps = start == 0
    while start < (limit := archive_size if owns_gaps else stop):
        last_end = start
        try:
            for entry in _read_records_at(stream, start, archive_size, max_bytes):
                if gap and owns_gaps:
                    yield gap._replace(end=start)
                if start >= stop:
                    return
                yield entry
                last_end, gap, owns_gaps = entry.end, None, True
            start = last_end
        except _CorruptRecordError as error:
            gap = gap or Gap(last_end, archive_size, str(error))
            start = _find_next_record_start(stream, max(last_end, start + 1), limit)
    if gap and owns_gaps:
        yield gap


def _find_next_record_start(stream: BinaryIO, start: int, limit: int) -> int:
    for offset in range(start, limit, _READ_BYTES):
        stream.seek(offset)
        match = _RECORD_START_PATTERN.search(
            stream.read(_READ_BYTES + len(_VERSION_LINES[0]))
        )
        if match:
            return offset + match.start()
    return limit


def _read_records_at(
    stream: BinaryIO, start: int, archive_size: int, max_bytes: int
) -> Iterator[Record | Gap]:
    """Yield the uncompressed record at `start`, or the records and gaps of the gzip member at that offset."""
    stream.seek(start)
    is_gzip_member = stream.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    stream.seek(start)
    if is_gzip_member:
        yield from _read_member(_GzipMemberReader(stream), start, max_bytes)
    else:
        fields, block = _read_record(stream, archive_size, max_bytes)
        yield Record(start, stream.tell(), fields, block)


class _GzipMemberReader:
    """Streaming decompressor for one gzip member. Corruption or truncation sets `failure` and acts as EOF."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self._held = bytearray()
        self._held_from = 0
        self._cursor = 0
        self._consumed = self._consumed_before = stream.tell()
        self.failure: str | None = None

    def tell(self) -> int:
        return self._held_from + self._cursor

    def packed_position(self) -> int:
        """Return an offset in the compressed archive at or just before the next unread bytes."""
        return (
            self._consumed if self._cursor == len(self._held) else self._consumed_before
        )

    def read(self, size: int) -> bytes:
        while (
            bytes_needed := self._cursor + size - len(self._held)
        ) > 0 and self._inflate(bytes_needed):
            continue
        content = bytes(memoryview(self._held)[self._cursor : self._cursor + size])
        self._cursor += len(content)
        return content

    def readline(self, limit: int) -> bytes:
        search_start = self._cursor
        while (
            end := self._held.find(b"\n", search_start)
        ) < 0 and search_start - self._cursor < limit:
            search_start = len(self._held)
            if not self._inflate(_LINE_BYTES):
                break
        return self.read(limit if end < 0 else min(end + 1 - self._cursor, limit))

    def begin_record(self) -> bool:
        """Discard consumed bytes from the buffer and return whether more data is available."""
        del self._held[: self._cursor]
        self._held_from, self._cursor = self.tell(), 0
        return bool(self._held) or self._inflate(_LINE_BYTES)

    def skip_record(self) -> None:
        """Rewind to one byte past the last `begin_record`, then advance to the next version line or EOF."""
        self._cursor = 1
        while not (match := _VERSION_LINE_PATTERN.search(self._held, self._cursor)):
            self._cursor = max(self._cursor, len(self._held) - len(_VERSION_LINES[0]))
            self.begin_record()
            if not self._inflate(_READ_BYTES):
                break
        self._cursor = match.start() if match else len(self._held)

    def _inflate(self, max_length: int) -> bool:
        while not self._inflater.eof and not self.failure:
            compressed = self._inflater.unconsumed_tail or self._stream.read(
                _READ_BYTES
            )
            try:
                decompressed = self._inflater.decompress(compressed, max_length)
            except zlib.error:
                self.failure = "corrupt gzip member"
                break
            unconsumed = (
                self._inflater.unused_data
                if self._inflater.eof
                else self._inflater.unconsumed_tail
            )
            self._consumed_before, self._consumed = (
                self._consumed,
                self._stream.tell() - len(unconsumed),
            )
            if decompressed:
                self._held += decompressed
                return True
            if not compressed and not self._inflater.eof:
                self.failure = "truncated gzip member"
        return False


def _read_member(
    member: _GzipMemberReader, start: int, max_bytes: int
) -> Iterator[Record | Gap]:
    """Yield a gzip member's records and gaps. The last record is valid only if the trailing checksum is."""
    gap_reason = None
    last_valid_end = 0
    has_more = member.begin_record()
    while has_more:
        record_start = member.tell()
        try:
            fields, block = _read_record(member, math.inf, max_bytes)
        except _CorruptRecordError as error:
            member.skip_record()
            gap_reason, has_more = gap_reason or str(error), member.begin_record()
            continue
        has_more = member.begin_record()
        if has_more or not member.failure:
            if gap_reason:
                yield Gap(
                    start,
                    member.packed_position(),
                    gap_reason,
                    last_valid_end,
                    record_start,
                )
            yield Record(start, member.packed_position(), fields, block)
            gap_reason, last_valid_end = None, member.tell()
    if member.failure or not last_valid_end:
        raise _CorruptRecordError(member.failure or gap_reason or "no version line")
    if gap_reason:
        yield Gap(
            start, member.packed_position(), gap_reason, last_valid_end, member.tell()
        )


def _read_record(
    stream: BinaryIO | _GzipMemberReader, stream_size: float, max_bytes: int
) -> tuple[dict[str, str], bytes]:
    if stream.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        raise _CorruptRecordError("no version line")
    fields = _read_header_fields(stream)
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("malformed header")
    length = int(fields["content-length"])
    if stream.tell() + length + len(_BLANK_LINE) > stream_size:
        raise _CorruptRecordError("truncated record")
    if length > max_bytes:
        raise _CorruptRecordError("oversized record")
    block = stream.read(length)
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("wrong length")
    algorithm, _, expected = fields.get("warc-block-digest", "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, block).digest()
        if expected.rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise _CorruptRecordError("wrong digest")
    return fields, block


def _read_header_fields(stream: BinaryIO | _GzipMemberReader) -> dict[str, str]:
    fields, name, remaining_bytes = {}, None, _MAX_HEADER_BYTES
    while (line := stream.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(line)
        if not line.endswith(b"\r\n"):
            raise _CorruptRecordError("malformed header")
        text = line[:-2].decode(errors="replace")
        if name and text[0] in " \t":
            fields[name] += f" {text.strip()}"
            continue
        match = _HEADER_FIELD_PATTERN.fullmatch(text)
        name = match and match[1].lower()
        # A required field appears twice when a truncated header runs into the next record's header.
        if not match or name in _REQUIRED_FIELDS and name in fields:
            raise _CorruptRecordError("malformed header")
        fields[name] = match[2].rstrip(" \t")
    if not all(name in fields for name in _REQUIRED_FIELDS):
        raise _CorruptRecordError("malformed header")
    return fields
