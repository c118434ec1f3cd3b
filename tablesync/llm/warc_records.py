"""Encode and parse WARC records (ISO 28500), and recover valid records from corrupt files."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass, replace
from itertools import islice
from typing import BinaryIO

GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
MAX_RECORD_BYTES = 2**30

_VERSION_LINE = re.compile(rb"WARC/\d\.\d{1,2}\r\n")
_MAX_START_MARKER_BYTES = len(b"WARC/0.18\r\n")
_START_MARKER = re.compile(re.escape(GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
# A header with a corrupt version line can still be detected by its record id field.
_HEADER_MARKER = re.compile(_VERSION_LINE.pattern + rb"|\n(?i:warc-record-id):")
_FIELD = re.compile(rb"([!-9;-~]+):(.*)\r\n")
_CHUNK_BYTES = 2**14
# These fields mark records that contain only part of the payload covered by their payload digest.
_PARTIAL_RECORD_FIELDS = ("warc-truncated", "warc-segment-number")


class CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


@dataclass(frozen=True)
class Record:
    """A valid record at byte range [start, end) of its file, with lowercase field names.

    ``verified`` is True if validation included the record's own block or payload digest.
    """

    start: int
    end: int
    fields: dict[str, str]
    payload: bytes
    verified: bool


@dataclass(frozen=True)
class Gap:
    """A byte range outside any valid record, with the validation error raised at its start."""

    start: int
    end: int
    problem: str


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting None fields and adding the block's length and digest."""
    headers = {
        **fields,
        "WARC-Block-Digest": sha1_label(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE


def sha1_label(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def scan(
    source: BinaryIO, max_bytes: int = MAX_RECORD_BYTES, *, inflate: bool = True
) -> Iterator[Record | Gap]:
    """Yield the records and gaps of a seekable file, uncompressed or gzipped, in file order.

    After a validation failure, scanning resumes at the next byte because the length field may be corrupt. A gap ends
    at the next valid gzip member or version line. Only one member, up to ``max_bytes``, is in memory at a time.

    A corrupt multi-record member, such as a file gzipped as a whole, is also reported as a gap. Any of its records
    that can still be decompressed and verified are recovered and yielded before that gap.
    """
    size = source.seek(0, io.SEEK_END)
    position, gap, recovered_end_offsets = 0, None, {}
    while position < size:
        source.seek(position)
        is_gzip = inflate and source.read(len(GZIP_MAGIC)) == GZIP_MAGIC
        source.seek(position)
        try:
            entries = (
                _read_member(source, max_bytes)
                if is_gzip
                else [_read_record(source, size, max_bytes)]
            )
        except CorruptRecordError as error:
            for record in (
                _recover_records(source, position, max_bytes) if is_gzip else ()
            ):
                recovered_end_offsets[record.fields["warc-record-id"]] = record.end
                yield record
            gap = gap or Gap(position, size, str(error))
            position = _find_next_start(source, position + 1, size)
            continue
        # Gzip stores incompressible data verbatim, so the scan may find an already recovered record again.
        if not is_gzip and position < recovered_end_offsets.get(
            entries[0].fields["warc-record-id"], 0
        ):
            position = source.tell()
            continue
        if gap:
            yield replace(gap, end=position)
        position, gap = source.tell(), None
        yield from entries
    if gap:
        yield gap


def _find_next_start(source: BinaryIO, position: int, size: int) -> int:
    for offset in range(position, size, _CHUNK_BYTES):
        source.seek(offset)
        if match := _START_MARKER.search(
            source.read(_CHUNK_BYTES + _MAX_START_MARKER_BYTES)
        ):
            if match.start() < _CHUNK_BYTES:
                return offset + match.start()
    return size


def _read_member(source: BinaryIO, max_bytes: int) -> Iterator[Record | Gap]:
    """Decompress one gzip member and validate its CRC and length. Every entry gets the member's byte range."""
    start = source.tell()
    decompressor = zlib.decompressobj(wbits=31)
    buffer = io.BytesIO()
    while not decompressor.eof:
        if not (chunk := source.read(_CHUNK_BYTES)):
            raise CorruptRecordError("truncated member")
        try:
            buffer.write(decompressor.decompress(chunk))
        except zlib.error as error:
            raise CorruptRecordError("corrupt member") from error
        if buffer.tell() > max_bytes:
            raise CorruptRecordError("oversized member")
    end = source.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return (
        replace(entry, start=start, end=end)
        for entry in scan(buffer, max_bytes, inflate=False)
    )


def _recover_records(source: BinaryIO, start: int, max_bytes: int) -> Iterator[Record]:
    """Yield verified records from the corrupt member at ``start``. ``source`` must be where the failed read left it.

    A single-record member yields nothing: even if its block is valid, its header may be corrupt. Scanning continues
    past any corrupt record, including the first, as it does in an uncompressed file.
    """
    end = source.tell()
    decompressor = zlib.decompressobj(wbits=31)
    buffer = io.BytesIO()
    source.seek(start)
    with suppress(zlib.error):
        # A failed decompress call returns no partial output, so feed the last chunk one byte at a time.
        while (remaining := end - source.tell()) > 0:
            buffer.write(
                decompressor.decompress(
                    source.read(_CHUNK_BYTES if remaining > _CHUNK_BYTES else 1)
                )
            )
    decompressed = buffer.getvalue()
    entries = scan(buffer, max_bytes, inflate=False)
    entries_with_header = (
        entry
        for entry in entries
        if _HEADER_MARKER.search(decompressed, entry.start, entry.end)
    )
    if any(islice(entries_with_header, 1, None)):
        for entry in scan(buffer, max_bytes, inflate=False):
            if isinstance(entry, Record) and entry.verified:
                yield replace(entry, start=start, end=source.tell())


def _read_record(source: BinaryIO, size: int, max_bytes: int) -> Record:
    start = source.tell()
    if not _VERSION_LINE.fullmatch(source.readline(_MAX_START_MARKER_BYTES)):
        raise CorruptRecordError("no version line")
    fields = _read_fields(source, max_bytes)
    length = fields.get("content-length", "")
    if not (
        re.fullmatch("[0-9]{1,18}", length)
        and "warc-type" in fields
        and "warc-record-id" in fields
    ):
        raise CorruptRecordError("malformed header")
    if int(length) > max_bytes:
        raise CorruptRecordError("oversized record")
    # Check the record terminator first, so a corrupt length doesn't trigger a large read.
    block_start = source.tell()
    source.seek(min(block_start + int(length), size))
    if source.read(len(BLANK_LINE)) != BLANK_LINE:
        raise CorruptRecordError("wrong length")
    source.seek(block_start)
    block = source.read(int(length))
    is_http = fields.get("content-type", "").startswith("application/http")
    http_headers, _, payload = (
        block.partition(BLANK_LINE) if is_http else (b"", b"", block)
    )
    verified = _verify_digest(block, fields.get("warc-block-digest", ""))
    if not verified and _has_plain_payload(fields, http_headers):
        verified = _verify_digest(payload, fields.get("warc-payload-digest", ""))
    return Record(
        start, source.seek(len(BLANK_LINE), io.SEEK_CUR), fields, payload, verified
    )


def _read_fields(source: BinaryIO, max_bytes: int) -> dict[str, str]:
    fields, name = {}, None
    while (line := source.readline(max_bytes)) != b"\r\n":
        if name and line.startswith((b" ", b"\t")):
            fields[name] += " " + line.strip().decode(errors="replace")
            continue
        match = _FIELD.fullmatch(line)
        name = match and match[1].decode().lower()
        # A duplicate type or id means this header was truncated and runs into the next record's header.
        if not name or (name in fields and name in ("warc-type", "warc-record-id")):
            raise CorruptRecordError("malformed header")
        fields[name] = match[2].strip().decode(errors="replace")
    return fields


def _has_plain_payload(fields: Mapping[str, str], http_headers: bytes) -> bool:
    """Return whether the payload digest covers the payload as stored. Writers hash chunked responses inconsistently."""
    is_complete = fields["warc-type"] in (
        "response",
        "resource",
    ) and fields.keys().isdisjoint(_PARTIAL_RECORD_FIELDS)
    return (
        is_complete
        and b"\ntransfer-encoding:" not in http_headers.lower()
        and b"\n\n" not in http_headers
    )


def _verify_digest(content: bytes, digest_header: str) -> bool:
    """Verify a base32 or hex digest. A missing digest or unknown algorithm returns False and is not corruption."""
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, content).digest()
    if expected.rstrip("=") not in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    ):
        raise CorruptRecordError("wrong digest")
    return True
