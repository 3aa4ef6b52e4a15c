"""WARC record serialisation (ISO 28500), and a parser that recovers records from corrupt archives."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from itertools import chain, islice
from typing import NamedTuple

from ridetrace.llm.long_bytes import ReplayableStreamBytes, Sliceable

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_EMPTY_GZIP_MEMBER = zlib.compress(b"", wbits=_GZIP_WBITS)
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER_START = re.compile(re.escape(_GZIP_MAGIC))
_MEMBER_OR_VERSION_LINE = re.compile(
    _MEMBER_START.pattern + b"|" + _VERSION_LINE.pattern
)
_LINE_END = re.compile(rb"\r\n")
_MAX_MATCH_BYTES = len(b"WARC/1.1\r\n")
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_INFLATE_BYTES = 1 << 14
_SEARCH_BYTES = 1 << 10

# Members that decompress to more than this are not buffered, but decompressed again when read.
_HELD_BYTES = 1 << 24


class Record(NamedTuple):
    """A record that passed validation, with its byte range in the archive."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """A corrupt byte range in an archive, and the first validation check that it failed."""

    start: int
    end: int
    reason: str


class _CorruptDataError(Exception):
    """A validation failure, carrying any records that could still be verified as intact."""

    def __init__(self, reason: str, recovered: Iterable[Record] = ()):
        super().__init__(reason)
        self.rescued = recovered


def format_digest(data: bytes) -> str:
    """Return the SHA-1 of ``data`` in the format of a WARC digest header."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def format_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialise a record, adding its length and block digest and omitting headers set to None."""
    fields = {
        **headers,
        "WARC-Block-Digest": format_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def gzip_member(data: bytes, level: int = zlib.Z_DEFAULT_COMPRESSION) -> bytes:
    """Compress ``data`` as a single gzip member that can be decompressed independently."""
    return zlib.compress(data, level, _GZIP_WBITS)


def extract_payload(record: Record) -> bytes:
    """Return a record's block, stripping the HTTP headers if it is an HTTP message."""
    if record.headers.get("content-type", "").startswith("application/http"):
        return record.block.partition(_BLANK_LINE)[2]
    return record.block


def recover_records(archive: Sliceable) -> Iterator[Record | Gap]:
    """Yield every valid record of a plain or gzipped archive, and the gaps between them, in order.

    After a validation failure, the parser resynchronises at the next gzip member or version line
    that passes all checks. After a plain record it only searches for version lines, and after a
    gzipped one only for members, so a payload in the other format is never mistaken for part of the
    archive. Items read from a gzip member have the byte range of that member.

    A truncated or corrupt member is a gap, but the records before the corruption are kept if they
    have a matching block digest. They have the byte range of the gap.

    Memory use is limited to a record or two plus some megabytes, whatever the archive or member size.
    """
    return _recover_records(archive, _MEMBER_OR_VERSION_LINE)


def _recover_records(
    data: Sliceable, start_pattern: re.Pattern
) -> Iterator[Record | Gap]:
    position = 0
    gap = None
    recovered = ()
    resync_pattern = start_pattern
    while position < len(data):
        try:
            if start_pattern is not _VERSION_LINE and _match(
                data, _MEMBER_START, position
            ):
                (items, end), resync_pattern = (
                    _read_member(data, position),
                    _MEMBER_START,
                )
            else:
                record = _read_record(data, position)
                items, end, resync_pattern = [record], record.end, _VERSION_LINE
        except _CorruptDataError as error:
            if recovered and error.rescued:
                yield from _assign_bounds(gap.start, position, chain(recovered, [gap]))
                gap = None
            gap = gap or Gap(position, len(data), str(error))
            recovered = error.rescued or recovered
            resync_pattern = _MEMBER_START if recovered else resync_pattern
            position = _search(data, resync_pattern, position + 1)
            continue
        if gap:
            yield from _assign_bounds(gap.start, position, chain(recovered, [gap]))
        yield from items
        position, gap, recovered = end, None, ()
    if gap:
        yield from _assign_bounds(gap.start, gap.end, chain(recovered, [gap]))


def _match(data: Sliceable, pattern: re.Pattern, start: int) -> re.Match | None:
    return pattern.match(data[start : start + _MAX_MATCH_BYTES])


def _search(data: Sliceable, pattern: re.Pattern, start: int) -> int:
    """Return the offset of the next match of ``pattern``, or ``len(data)`` if there is none."""
    for chunk_start in range(start, len(data), _SEARCH_BYTES):
        if match := pattern.search(
            data[chunk_start : chunk_start + _SEARCH_BYTES + _MAX_MATCH_BYTES]
        ):
            return chunk_start + match.start()
    return len(data)


def _assign_bounds(
    start: int, end: int, items: Iterable[Record | Gap]
) -> Iterator[Record | Gap]:
    """Yield the records in ``items`` and then the first gap, all with the given byte range."""
    gap = None
    for item in items:
        if isinstance(item, Record):
            yield Record(start, end, item.headers, item.block)
        else:
            gap = gap or Gap(start, end, item.reason)
    if gap:
        yield gap


def _read_member(data: Sliceable, start: int) -> tuple[Iterator[Record | Gap], int]:
    """Return the records and gaps in the gzip member at ``start``, and its end offset."""
    content, end, failure_reason = _open_member(data, start)
    items = (
        _iter_verified_records(content)
        if failure_reason
        else _recover_records(content, _VERSION_LINE)
    )
    # Gaps are never consecutive here, so if there are any records, one is in the first two items.
    head = list(islice(items, 2))
    if failure_reason:
        raise _CorruptDataError(failure_reason, head and chain(head, items))
    if not any(isinstance(item, Record) for item in head):
        raise _CorruptDataError(head[0].reason if head else "empty_member")
    if data[end : end + len(_EMPTY_GZIP_MEMBER)] == _EMPTY_GZIP_MEMBER:
        end += len(_EMPTY_GZIP_MEMBER)
    return _assign_bounds(start, end, chain(head, items)), end


def _open_member(data: Sliceable, start: int) -> tuple[Sliceable, int, str | None]:
    """Decompress a member as far as possible; return the content, end offset and failure reason."""
    chunks = []
    size = 0
    end = start
    failure_reason = None
    try:
        for chunk, end in _inflate(data, start):
            size += len(chunk)
            if size <= _HELD_BYTES:
                chunks.append(chunk)
    except _CorruptDataError as error:
        failure_reason = str(error)
    if size <= _HELD_BYTES:
        return b"".join(chunks), end, failure_reason
    stream = ReplayableStreamBytes(
        lambda: (chunk for chunk, _ in _inflate(data, start)), size, _HELD_BYTES
    )
    return stream, end, failure_reason


def _inflate(data: Sliceable, start: int) -> Iterator[tuple[bytes, int]]:
    """Yield a member's decompressed chunks, each with the offset reached in ``data``."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    end = start
    while not decompressor.eof:
        chunk = data[end : end + _INFLATE_BYTES]
        snapshot = decompressor.copy()
        if not chunk:
            raise _CorruptDataError("cut_member")
        try:
            decompressed = decompressor.decompress(chunk)
        except zlib.error:
            # zlib discards the output of a failed call, so replay the chunk byte by byte.
            with suppress(zlib.error):
                for offset in range(len(chunk)):
                    yield snapshot.decompress(
                        chunk[offset : offset + 1]
                    ), end + offset + 1
            raise _CorruptDataError("corrupt_member") from None
        end += len(chunk) - len(decompressor.unused_data)
        yield decompressed, end


def _iter_verified_records(decompressed: Sliceable) -> Iterator[Record]:
    """Yield the leading records of ``decompressed`` until one lacks a verified block digest."""
    position = 0
    with suppress(_CorruptDataError):
        while _get_digest_algorithm(
            (record := _read_record(decompressed, position)).headers
        ):
            yield record
            position = record.end


def _read_record(data: Sliceable, start: int) -> Record:
    version_match = _match(data, _VERSION_LINE, start)
    if not version_match:
        raise _CorruptDataError("no_version_line")
    headers, block_start = _read_headers(data, start + version_match.end())
    if any(name not in headers for name in _MANDATORY_FIELDS):
        raise _CorruptDataError("missing_field")
    if not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
        raise _CorruptDataError("wrong_length")
    block_end = block_start + int(headers["content-length"])
    if block_end + len(_BLANK_LINE) > len(data):
        raise _CorruptDataError("cut_record")
    if data[block_end : block_end + len(_BLANK_LINE)] != _BLANK_LINE:
        raise _CorruptDataError("wrong_length")
    block = data[block_start:block_end]
    if not _digest_matches(headers, block):
        raise _CorruptDataError("wrong_digest")
    return Record(start, block_end + len(_BLANK_LINE), headers, block)


def _read_headers(data: Sliceable, position: int) -> tuple[dict[str, str], int]:
    """Return headers by lowercase name, merging folded lines and repeats, and their end offset."""
    headers: dict[str, str] = {}
    name = None
    while (line_end := _search(data, _LINE_END, position)) < len(data):
        if line_end == position:
            return headers, position + 2
        line = data[position:line_end].decode(errors="replace")
        if name and line[0] in " \t":
            headers[name] += f" {line.strip()}"
        else:
            name, colon, value = line.partition(":")
            name, value = name.lower(), value.strip()
            # A record truncated within its headers runs into the headers of the next record.
            if not colon or (name in headers and name in _MANDATORY_FIELDS):
                raise _CorruptDataError("bad_header")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
        position = line_end + 2
    raise _CorruptDataError("cut_record")


def _get_digest_algorithm(headers: Mapping[str, str]) -> str | None:
    """Return the block digest algorithm, or None if it is missing or unsupported."""
    algorithm = headers.get("warc-block-digest", "").lower().partition(":")[0]
    return algorithm if algorithm in _DIGEST_ALGORITHMS else None


def _digest_matches(headers: Mapping[str, str], data: bytes) -> bool:
    """Check ``data`` against the base32 or hex block digest. Missing or unsupported digests pass."""
    if not (algorithm := _get_digest_algorithm(headers)):
        return True
    expected = headers["warc-block-digest"].lower().partition(":")[2]
    digest = hashlib.new(algorithm, data).digest()
    base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
    return expected.rstrip("=") in (base32_digest, digest.hex())
