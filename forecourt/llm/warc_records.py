"""Serialize WARC records (ISO 28500) and recover valid records from possibly corrupt files."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RESYNC_PATTERN = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_BLANK_LINE = b"\r\n\r\n"
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_READ_BYTES = 4096
_MAX_HEADER_BYTES = 16 * 1024 * 1024


class Record(NamedTuple):
    """A valid record. `start` and `end` are the file offsets of the record or its gzip member."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block without HTTP headers, with any transfer encoding left intact."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


class Gap(NamedTuple):
    """A byte range with no valid record, and the first validation error found in it."""

    start: int
    end: int
    problem: str


class _CorruptRecordError(Exception):
    """Raised when a record fails validation. The message identifies the failed check."""


def labelled_sha1(content: bytes) -> str:
    """Return the SHA-1 digest in WARC header format: `sha1:<base32>`."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding its length and digest and omitting headers set to None."""
    fields = {
        **headers,
        "WARC-Block-Digest": labelled_sha1(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def recover_records(
    file: BinaryIO, max_record_bytes: int, start: int = 0, stop: int | None = None
) -> Iterator[Record | Gap]:
    """Yield the valid records and corrupt byte ranges of a seekable plain or gzipped file.

    After a validation error, reading resumes at the next gzip member or version line that passes
    all checks. The scan starts one byte into the corrupt record, so an incorrect length cannot
    cause later records to be skipped. Only records that begin in [`start`, `stop`) are read.
    """
    size, offset, gap = file.seek(0, io.SEEK_END), start, None
    stop = size if stop is None else min(stop, size)
    while offset < stop:
        try:
            end, records = _read_records_at(file, offset, size, max_record_bytes)
        except _CorruptRecordError as error:
            gap = gap or Gap(offset, stop, str(error))
            offset = _find_resync_offset(file, offset + 1, stop)
            continue
        if gap:
            yield gap._replace(end=offset)
        yield from (Record(offset, end, headers, block) for headers, block in records)
        offset, gap = end, None
    if gap:
        yield gap


def _find_resync_offset(file: BinaryIO, start: int, stop: int) -> int:
    for offset in range(start, stop, _READ_BYTES):
        file.seek(offset)
        if match := _RESYNC_PATTERN.search(
            file.read(_READ_BYTES + len(b"WARC/1.1\r\n"))
        ):
            return offset + match.start()
    return stop


def _read_records_at(
    file: BinaryIO, offset: int, size: int, max_bytes: int
) -> tuple[int, list[tuple[dict[str, str], bytes]]]:
    """Read the plain record or gzip member at `offset` and return its end offset and records."""
    file.seek(offset)
    is_gzipped = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    file.seek(offset)
    if not is_gzipped:
        record = _parse_record(file, size, max_bytes)
        return file.tell(), [record]
    member = _inflate_member(file, max_bytes)
    member_stream, records = io.BytesIO(member), []
    while not records or member_stream.tell() < len(member):
        records.append(_parse_record(member_stream, len(member), max_bytes))
    return file.tell(), records


def _inflate_member(file: BinaryIO, max_bytes: int) -> bytes:
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    member = bytearray()
    while not decompressor.eof:
        chunk = file.read(_READ_BYTES)
        if not chunk:
            raise _CorruptRecordError("truncated gzip member")
        try:
            member += decompressor.decompress(chunk)
        except zlib.error as error:
            raise _CorruptRecordError("corrupt gzip member") from error
        if len(member) > max_bytes:
            raise _CorruptRecordError("oversized record")
    file.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return bytes(member)


def _parse_record(
    file: BinaryIO, size: int, max_bytes: int
) -> tuple[dict[str, str], bytes]:
    headers = _parse_headers(file)
    length = int(headers["content-length"])
    if length > size - file.tell():
        raise _CorruptRecordError("truncated block")
    if length > max_bytes:
        raise _CorruptRecordError("oversized record")
    block = file.read(length)
    if file.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("no record end after the block")
    if not _digest_matches(headers.get("warc-block-digest", ""), block):
        raise _CorruptRecordError("block digest mismatch")
    return headers, block


def _parse_headers(file: BinaryIO) -> dict[str, str]:
    """Parse headers into a dict keyed by lowercase name, unfolding continuation lines."""
    max_offset = file.tell() + _MAX_HEADER_BYTES
    if not _VERSION_LINE.fullmatch(file.readline(len(b"WARC/1.1\r\n"))):
        raise _CorruptRecordError("no version line")
    headers, name = {}, None
    while (
        line := file.readline(max_offset - file.tell()).decode(errors="replace")
    ) != "\r\n":
        field = re.fullmatch(r"(?:([!-9;-~]+):|[ \t])(.*)\r\n", line)
        if not field or not (field[1] or name):
            raise _CorruptRecordError("malformed header")
        value = field[2].strip(" \t")
        if not field[1]:
            headers[name] += f" {value}"
        elif (name := field[1].lower()) in _REQUIRED_HEADERS and name in headers:
            raise _CorruptRecordError("header runs into another record")
        else:
            headers[name] = value
    if not all(map(headers.get, _REQUIRED_HEADERS)):
        raise _CorruptRecordError("missing mandatory field")
    if not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
        raise _CorruptRecordError("malformed length")
    return headers


def _digest_matches(digest_header: str, block: bytes) -> bool:
    """Verify a base32 or hex digest. Missing digests and unknown algorithms are accepted."""
    algorithm, _, expected = digest_header.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    base32 = base64.b32encode(digest).decode().lower()
    return expected.rstrip("=") in (base32.rstrip("="), digest.hex())
