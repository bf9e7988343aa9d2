"""Streaming reader for a single WARC file that resynchronizes after corrupt data.

A file is any sequence of uncompressed records and gzip members containing records. When a check fails, the
reader searches for the next gzip signature or version line that starts a valid record, and reports the skipped
bytes as one gap. It holds one record in memory at a time, regardless of file or member size.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Generator, Iterator
from dataclasses import dataclass, replace

import pyarrow as pa

READ_BYTES = 2**18
DECOMPRESS_CHUNK_SIZE = 2**13
# Members that decompress to more than this are not buffered until checksum validation, but decompressed twice.
KEPT_MEMBER_BYTES = 2**23
GZIP_SIGNATURE = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
REQUIRED_FIELDS = ("warc-type", "warc-record-id", "content-length")
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

_VERSION_LINE = re.compile(rb"WARC/\d\.\d\d?\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(GZIP_SIGNATURE) + b"|" + _VERSION_LINE.pattern
)
_MAX_START_MARKER_BYTES = len(b"WARC/0.18\r\n")
_HEADER_END_OR_BINARY = re.compile(rb"\r\n\r\n|\x00")
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")


class CorruptRecordError(Exception):
    """Raised when a validation check fails. The message is the reason code for the quarantined bytes."""


@dataclass(frozen=True)
class Record:
    """A valid WARC record. `offset` and `length` give its byte range in the file, or that of its gzip member."""

    offset: int
    length: int
    fields: dict[str, str]
    payload: bytes


@dataclass(frozen=True)
class Gap:
    offset: int
    length: int
    reason: str


class _ByteCursor:
    """Forward-only cursor over byte chunks that buffers only the requested lookahead."""

    def __init__(
        self,
        chunks: Iterator[bytes],
        offset: int,
        end: int,
        file: pa.NativeFile | None = None,
    ):
        self._chunks = chunks
        self._buffer = bytearray()
        self._file = file
        self.offset, self.end = offset, end

    @classmethod
    def in_file(cls, file: pa.NativeFile, offset: int) -> _ByteCursor:
        size = file.size()
        chunks = (
            file.read_at(min(READ_BYTES, size - pos), pos)
            for pos in range(offset, size, READ_BYTES)
        )
        return cls(chunks, offset, size, file)

    def _fill(self) -> bool:
        chunk = next(self._chunks, None)
        self._buffer += chunk or b""
        return chunk is not None

    def peek(self, count: int) -> bytes:
        while len(self._buffer) < count and self._fill():
            pass
        return bytes(self._buffer[:count])

    def ends_with(self, suffix: bytes, count: int) -> bool:
        """Return whether the next `count` bytes end with `suffix`.

        In a file, a suffix far beyond the buffer is read directly, without reading the bytes in between.
        """
        if self._file is not None and count > len(self._buffer) + READ_BYTES:
            return (
                self._file.read_at(len(suffix), self.offset + count - len(suffix))
                == suffix
            )
        while len(self._buffer) < count and self._fill():
            pass
        return self._buffer.endswith(suffix, 0, count)

    def skip(self, count: int) -> None:
        """Consume `count` bytes, which must already be buffered."""
        del self._buffer[:count]
        self.offset += count

    def advance_to(self, pattern: re.Pattern) -> None:
        """Advance to the next match of `pattern`, or to the end if there is none."""
        while not (match := pattern.search(self._buffer)):
            self.skip(max(len(self._buffer) - _MAX_START_MARKER_BYTES, 0))
            if not self._fill():
                return self.skip(len(self._buffer))
        self.skip(match.start())


def scan(file: pa.NativeFile) -> Iterator[Record | Gap]:
    """Yield the file's valid records and gaps, merging adjacent gaps. Together they cover every byte."""
    pending_gap = None
    for entry in _iter_entries(file):
        if (
            isinstance(entry, Gap)
            and pending_gap
            and entry.offset <= pending_gap.offset + pending_gap.length
        ):
            pending_gap = replace(
                pending_gap,
                length=max(
                    pending_gap.length, entry.offset + entry.length - pending_gap.offset
                ),
            )
            continue
        if pending_gap:
            yield pending_gap
        pending_gap = entry if isinstance(entry, Gap) else None
        if not pending_gap:
            yield entry
    if pending_gap:
        yield pending_gap


def _iter_entries(file: pa.NativeFile) -> Iterator[Record | Gap]:
    cursor = _ByteCursor.in_file(file, 0)
    while cursor.peek(1):
        if cursor.peek(len(GZIP_SIGNATURE)) == GZIP_SIGNATURE:
            cursor = yield from _iter_gzip_member_entries(file, cursor)
        else:
            yield _read_uncompressed_entry(cursor, _RECORD_START_PATTERN)


def _iter_gzip_member_entries(
    file: pa.NativeFile, cursor: _ByteCursor
) -> Generator[Record | Gap, None, _ByteCursor]:
    """Yield the entries of the gzip member at the cursor, and return a cursor to resume reading from.

    If the member fails gzip validation, only records verified by their block digest are kept.
    """
    start = cursor.offset
    buffered_chunks = []
    decompressed_size = 0
    failure_reason = None
    try:
        for chunk in _inflate(cursor):
            decompressed_size += len(chunk)
            if decompressed_size <= KEPT_MEMBER_BYTES:
                buffered_chunks.append(chunk)
    except CorruptRecordError as error:
        failure_reason = str(error)
    chunks = (
        iter(buffered_chunks)
        if decompressed_size <= KEPT_MEMBER_BYTES
        else _inflate(_ByteCursor.in_file(file, start), strict=False)
    )
    member_cursor = _ByteCursor(chunks, 0, decompressed_size)
    member_range = {"offset": start, "length": cursor.offset - start}
    recovered_any = False
    while member_cursor.peek(1):
        entry = _read_uncompressed_entry(member_cursor, _VERSION_LINE)
        if (
            not failure_reason
            or isinstance(entry, Record)
            and _parse_digest_algorithm(entry.fields.get("warc-block-digest", ""))
        ):
            recovered_any = True
            yield replace(entry, **member_range)
    if failure_reason:
        cursor = _ByteCursor.in_file(file, start + 1)
        # A member may store its records uncompressed, so avoid matching already recovered records again.
        cursor.advance_to(
            re.compile(re.escape(GZIP_SIGNATURE))
            if recovered_any
            else _RECORD_START_PATTERN
        )
        yield Gap(start, cursor.offset - start, failure_reason)
    return cursor


def _inflate(cursor: _ByteCursor, strict: bool = True) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    try:
        while not decompressor.eof and (data := cursor.peek(DECOMPRESS_CHUNK_SIZE)):
            chunk = decompressor.decompress(data)
            cursor.skip(len(data) - len(decompressor.unused_data))
            yield chunk
    except zlib.error as error:
        if strict:
            raise CorruptRecordError("bad_gzip_member") from error
    if strict and not decompressor.eof:
        raise CorruptRecordError("truncated")


def _read_uncompressed_entry(
    cursor: _ByteCursor, resync_pattern: re.Pattern
) -> Record | Gap:
    start = cursor.offset
    try:
        return _parse_record(cursor)
    except CorruptRecordError as error:
        cursor.skip(1)
        cursor.advance_to(resync_pattern)
        return Gap(start, cursor.offset - start, str(error))


def _parse_record(cursor: _ByteCursor) -> Record:
    """Parse and validate the record at the cursor, advancing past it only if it is valid."""
    fields, block_start = _parse_header(cursor)
    length = block_start + int(fields["content-length"]) + len(BLANK_LINE)
    if cursor.offset + length > cursor.end:
        raise CorruptRecordError("truncated")
    if not cursor.ends_with(BLANK_LINE, length):
        raise CorruptRecordError("bad_length")
    payload = block = cursor.peek(length)[block_start : -len(BLANK_LINE)]
    _check_digest(fields.get("warc-block-digest", ""), block)
    is_response = fields["warc-type"] in ("response", "revisit") and block.startswith(
        b"HTTP/"
    )
    if is_response or fields.get("content-type", "").lower().startswith(
        "application/http"
    ):
        payload = b"".join(re.split(rb"\r?\n\r?\n", block, maxsplit=1)[1:])
    if (
        "warc-block-digest" not in fields
        and fields["warc-type"] != "revisit"
        and "warc-truncated" not in fields
    ):
        _check_digest(fields.get("warc-payload-digest", ""), payload)
    cursor.skip(length)
    return Record(cursor.offset - length, length, fields, payload)


def _parse_header(cursor: _ByteCursor) -> tuple[dict[str, str], int]:
    """Return the header fields, keyed by lowercase name, and the header length in bytes."""
    window = cursor.peek(1024)
    if not (version_match := _VERSION_LINE.match(window)):
        raise CorruptRecordError("no_version_line")
    while not (end_match := _HEADER_END_OR_BINARY.search(window)):
        if cursor.offset + len(window) >= cursor.end:
            raise CorruptRecordError("truncated")
        window = cursor.peek(2 * len(window))
    lines = _HEADER_CONTINUATION.sub(
        " ", window[version_match.end() : end_match.start()].decode(errors="replace")
    ).split("\r\n")
    parts = [line.partition(":") for line in lines]
    names = [name.lower() for name, colon, _ in parts if colon]
    fields = {name.lower(): value.strip() for name, _, value in parts}
    if (
        end_match[0] != BLANK_LINE
        or len(names) < len(lines)
        or any(names.count(name) != 1 for name in REQUIRED_FIELDS)
    ):
        raise CorruptRecordError("bad_header")
    if not re.fullmatch("[0-9]{1,19}", fields["content-length"]):
        raise CorruptRecordError("bad_length")
    return fields, end_match.end()


def _parse_digest_algorithm(labelled_digest: str) -> str | None:
    algorithm = labelled_digest.partition(":")[0].lower().replace("-", "")
    return algorithm if algorithm in DIGEST_ALGORITHMS else None


def _check_digest(labelled_digest: str, content: bytes) -> None:
    """Verify `content` against a base32, base16 or base64 digest. Missing or unsupported digests are skipped."""
    if algorithm := _parse_digest_algorithm(labelled_digest):
        actual = hashlib.new(algorithm, content).digest()
        expected = labelled_digest.partition(":")[2].rstrip("=")
        encoded_digests = (
            encode(actual)
            for encode in (base64.b32encode, base64.b16encode, base64.b64encode)
        )
        if not any(
            encoded.decode().rstrip("=").upper() == expected.upper()
            for encoded in encoded_digests
        ):
            raise CorruptRecordError("bad_digest")
