"""Encode and decode WARC 1.1 records, one gzip member each, and locate them from any byte offset."""

import gzip
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW_BITS = 31
_VERSION_PREFIX = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 16 << 10
# Maximum size of a stored (uncompressed) deflate block. Consecutive blocks are separated by a header.
_MAX_STORED_BLOCK_BYTES = 65_535


class Record(NamedTuple):
    """A WARC record and its byte range ``[offset, end)`` in the archive. Header names are lowercased."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


class DamagedArchiveError(ValueError):
    """Raised when the bytes at an offset are not a complete gzip member holding exactly one WARC record."""


def encode_message(
    start_line: str, headers: Mapping[str, object], body: bytes
) -> bytes:
    """Serialize a message in the format shared by WARC records and HTTP messages."""
    head = "\r\n".join(
        [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    )
    return head.encode() + _BLANK_LINE + body


def decode_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a message into its headers, keyed by lowercase name, and its body."""
    head, _, body = message.partition(_BLANK_LINE)
    unfolded = (
        head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}, body


def encode_record(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    record = encode_message(
        "WARC/1.1", {**headers, "Content-Length": len(block)}, block + _BLANK_LINE
    )
    return gzip.compress(record, compression_level, mtime=0)


def records_starting_in(
    archive: BinaryIO, file_size: int, start: int, stop: int
) -> Iterator[Record]:
    """Yield the records whose first byte lies in ``[start, stop)``, even if they end past ``stop``.

    Splits that cover a file therefore yield each record exactly once. Corruption raises
    :class:`DamagedArchiveError` in at least one split, because each also validates the next split's first record.
    """
    offset = _find_first_record_offset(archive, file_size, start, stop) if start else 0
    if offset is None:
        return
    while offset < stop:
        record = _read_record(archive, offset)
        yield record
        offset = record.end
    _validate_record_chain(archive, file_size, offset)


def _find_first_record_offset(
    archive: BinaryIO, file_size: int, start: int, stop: int
) -> int | None:
    for candidate in _magic_offsets(archive, start, stop):
        try:
            _validate_record_chain(archive, file_size, candidate)
        except DamagedArchiveError:
            continue
        return candidate
    return None


def _magic_offsets(archive: BinaryIO, start: int, stop: int) -> Iterator[int]:
    for chunk_start in range(start, stop, _READ_BYTES):
        archive.seek(chunk_start)
        chunk = archive.read(
            min(_READ_BYTES, stop - chunk_start) + len(_GZIP_MAGIC) - 1
        )
        match_idx = -1
        while (match_idx := chunk.find(_GZIP_MAGIC, match_idx + 1)) >= 0:
            yield chunk_start + match_idx


def _validate_record_chain(archive: BinaryIO, file_size: int, offset: int) -> None:
    """Validate consecutive records from ``offset`` until EOF or past the maximum stored block size.

    One valid record is not enough: a payload that is itself a WARC archive may be stored uncompressed.
    """
    lookahead_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, file_size)
    while offset < lookahead_end:
        offset = _read_record(archive, offset).end


def _read_record(archive: BinaryIO, offset: int) -> Record:
    archive.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_WINDOW_BITS)
    message = bytearray()
    while not decompressor.eof:
        chunk = archive.read(_READ_BYTES)
        try:
            message += decompressor.decompress(chunk)
        except zlib.error as error:
            raise DamagedArchiveError(
                f"no valid gzip member at byte {offset}"
            ) from error
        if not chunk or not _VERSION_PREFIX.startswith(message[: len(_VERSION_PREFIX)]):
            raise DamagedArchiveError(f"no whole WARC record at byte {offset}")

    headers, body = decode_message(bytes(message))
    block = body.removesuffix(_BLANK_LINE)
    if "warc-type" not in headers or headers.get("content-length") != str(len(block)):
        raise DamagedArchiveError(
            f"the gzip member at byte {offset} is not exactly one WARC record"
        )
    return Record(
        offset, archive.tell() - len(decompressor.unused_data), headers, block
    )
