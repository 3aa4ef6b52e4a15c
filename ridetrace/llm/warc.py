"""Write pages as deduplicated WARC archives, and read archives back, tolerating corruption."""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetrace.llm.frames import NULL_ID_SENTINEL, salted_join, stored
from ridetrace.llm.long_bytes import ARROW_SCHEMES, Sliceable, opened
from ridetrace.llm.tasks import Columns, map_partitions, iter_slices
from ridetrace.llm.warc_records import (
    Gap,
    format_record,
    gzip_member,
    format_digest,
    extract_payload,
    recover_records,
)
from ridetrace.sources.storage import Location

# Profile URI that the WARC standard defines for revisits with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_PAGE_ID_FIELD = "X-Page-ID"

_ENTRY_SCHEMA = (
    "archive string, start bigint, end bigint, damage string, headers map<string, string>,"
    " payload binary"
)
_BATCH_BYTES = 1 << 21
_GAP_CHUNK_BYTES = 1 << 24


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = 1 << 24,
    compression_level: int = 3,
) -> None:
    """Write a gzipped record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is a
    ``response``, and the others are ``revisit`` records that refer to it and have no payload.

    An archive is at most ``archive_bytes`` long, unless it holds a single oversized record. Spark
    tasks write and commit the archives, so their names end in ``.txt``; see ``add_archive_suffixes``.

    Null html becomes an empty payload, a null or empty url becomes ``about:blank``, and unsafe url
    characters are percent-encoded. A null id is omitted from the headers and ranks lowest; ties are
    broken by url hash. Duplicate rows produce duplicate records. Other columns are ignored. Empty
    input produces no records.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    page_id = F.col("page_id").cast("bigint")
    page_key = F.struct(
        F.coalesce(page_id, F.lit(-NULL_ID_SENTINEL)).alias("id"),
        F.xxhash64("url").alias("url"),
    )
    content_hash = F.unhex(F.sha2(payload, 256))
    keyed_pages = pages.select(
        page_id,
        "url",
        payload.alias("payload"),
        page_key.alias("page"),
        content_hash.alias("content"),
    )

    dedup_candidates = keyed_pages.filter(F.length("payload") >= min_revisit_bytes)
    page_hashes = stored(
        dedup_candidates.select("page", "content").distinct(), "payloads"
    )
    originals = page_hashes.groupBy("content").agg(F.max("page").alias("original"))
    revisits = salted_join(page_hashes, originals, "content", spread_by="page").filter(
        "page != original"
    )
    keyed_pages = keyed_pages.join(revisits, ["page", "content"], "left")

    def format_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        records = (
            _format_page_record(date, *row)
            for batch in batches
            for columns in iter_slices(*batch.columns)
            for row in zip(*(column.to_pylist() for column in columns))
        )
        members = (
            _ensure_trailing_zero_byte(gzip_member(record, compression_level))
            for record in records
        )
        return ([[archive[:-1]]] for archive in _roll_archives(members, archive_bytes))

    record_inputs = keyed_pages.select(
        "page_id", "url", "payload", "content", "page", "original"
    )
    archives = map_partitions(record_inputs, format_archives, "archive binary")
    # The text writer copies bytes verbatim, and its line separator restores the stripped zero byte.
    # This lets Spark commit the archives itself, on any storage backend and once per task.
    writer = archives.select(F.col("archive").cast("string")).write
    writer.option("maxRecordsPerFile", 1).text(folder, "none", lineSep="\0")


def add_archive_suffixes(spark: SparkSession, folder: str) -> None:
    """Rename written archives to end in ``.warc.gz``, for tools that rely on the file extension.

    ``read_archives`` doesn't need this. On an object store, every rename is a copy.
    """
    output_dir = Location(spark, folder)
    for part_file in output_dir.children():
        if part_file.name.startswith("part-") and part_file.name.endswith(".txt"):
            part_file.move_to(
                output_dir / f"{part_file.name.removesuffix('.txt')}.warc.gz"
            )


def _roll_archives(members: Iterable[bytes], limit: int) -> Iterator[bytearray]:
    archive = bytearray()
    for member in members:
        if archive and len(archive) + len(member) > limit:
            yield archive
            archive = bytearray()
        archive += member
    if archive:
        yield archive


def _ensure_trailing_zero_byte(member: bytes) -> bytes:
    """Append an empty member unless the last byte is zero, as it is below 16 MiB uncompressed."""
    return member + gzip_member(b"") if member[-1] else member


def _record_id(page_key: dict, content_hash: bytes) -> str:
    name = f"{page_key['id']} {page_key['url']} {content_hash.hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    content_hash: bytes,
    page_key: dict,
    original_key: dict | None,
) -> bytes:
    headers = {
        "WARC-Type": "revisit" if original_key else "response",
        "WARC-Record-ID": _record_id(page_key, content_hash),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, _URL_SAFE_CHARS) if url else "about:blank",
        "WARC-Payload-Digest": format_digest(payload),
        "WARC-Profile": original_key and _REVISIT_PROFILE,
        "WARC-Refers-To": original_key and _record_id(original_key, content_hash),
        _PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
    return format_record(
        headers, http_header if original_key else http_header + payload
    )


def read_archives(
    spark: SparkSession, path: str, whole_bytes: int = 1 << 25
) -> DataFrame:
    """Read the plain or gzipped archives under ``path`` into one entry per valid record or gap.

    Each entry has its ``archive`` and a byte range from ``start`` to ``end``. A record has
    ``headers`` keyed by lowercase name and a ``payload``. A gap (a corrupt byte range) has the failed
    check in ``damage`` and its raw bytes in ``payload``; very long gaps are split into several
    entries. Every byte of an archive is covered by an entry, and an empty file produces none.

    Spark loads files of up to ``whole_bytes`` fully into memory. Larger files, of any size, are
    streamed through Arrow's file system, which resolves its own credentials. If Arrow doesn't
    support the storage scheme, all files are loaded fully and must be smaller than 2 GB.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )

    def read_in_memory(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for name, content in zip(*batch.columns):
                yield from _batch_entries(_iter_entries(name.as_py(), content.as_py()))

    def read_streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for name, url in zip(*batch.columns):
                with opened(url.as_py()) as archive:
                    yield from _batch_entries(_iter_entries(name.as_py(), archive))

    # The length filter is pushed down to the file listing, before any content is read.
    large_files = files.filter(F.col("length") > whole_bytes).select(
        "path", "_metadata.file_path"
    )
    sample_file = large_files.first()
    if not sample_file or sample_file.path.partition(":")[0] not in ARROW_SCHEMES:
        return map_partitions(
            files.select("path", "content"), read_in_memory, _ENTRY_SCHEMA
        )
    small_files = files.filter(F.col("length") <= whole_bytes).select("path", "content")
    return map_partitions(small_files, read_in_memory, _ENTRY_SCHEMA).union(
        map_partitions(large_files, read_streamed, _ENTRY_SCHEMA)
    )


def _iter_entries(name: str, archive: Sliceable) -> Iterator[tuple]:
    for item in recover_records(archive):
        if isinstance(item, Gap):
            for start in range(item.start, item.end, _GAP_CHUNK_BYTES):
                end = min(start + _GAP_CHUNK_BYTES, item.end)
                yield name, start, end, item.reason, None, archive[start:end]
        else:
            yield name, item.start, item.end, None, item.headers, extract_payload(item)


def _batch_entries(entries: Iterable[tuple]) -> Iterator[Columns]:
    batch, batch_bytes = [], 0
    for entry in entries:
        _, start, end, *_, payload = entry
        batch.append(entry)
        batch_bytes += len(payload) + min(end - start, 1024)
        if batch_bytes >= _BATCH_BYTES:
            yield list(zip(*batch))
            batch, batch_bytes = [], 0
    if batch:
        yield list(zip(*batch))


def select_quarantined_gaps(entries: DataFrame) -> DataFrame:
    """Return the gaps in ``entries`` with their location, failure reason and raw ``bytes``."""
    return entries.filter("damage IS NOT NULL").select(*_gap_fields())


def _gap_fields() -> list[Column | str]:
    return ["archive", "start", "end", "damage", F.col("payload").alias("bytes")]


def records(entries: DataFrame) -> DataFrame:
    """Return the valid records in ``entries``, with their main fields extracted as columns."""
    return _add_record_fields(entries.filter("damage IS NULL").drop("damage"))


def _add_record_fields(entries: DataFrame) -> DataFrame:
    headers = F.col("headers")
    fields = {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "original_id": headers["warc-refers-to"],
        "url": headers["warc-target-uri"],
        "page_id": headers[_PAGE_ID_FIELD.lower()].try_cast("bigint"),
        "payload_digest": F.substring_index(headers["warc-payload-digest"], ":", -1),
        "payload_bytes": F.length("payload").cast("bigint"),
    }
    return entries.withColumns(fields)


def split_records_and_gaps(
    entries: DataFrame, fields: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the given ``fields`` of the valid records, and the quarantined gaps, in one scan."""
    is_gap = F.col("damage").isNotNull()
    gap = F.when(is_gap, F.struct(*_gap_fields())).alias("gap")
    materialised = stored(_add_record_fields(entries).select(*fields, gap), "entries")
    return materialised.filter("gap IS NULL").drop("gap"), materialised.filter(
        "gap IS NOT NULL"
    ).select("gap.*")


def resolve_revisits(found: DataFrame) -> DataFrame:
    """Fill in each revisit record's ``payload_bytes``, and ``payload`` if present, from its response.

    ``refers_to`` is the response's page id. All three are null if the response is missing.
    """
    found = stored(found, "records")
    payload_columns = [
        name for name in ("payload_bytes", "payload") if name in found.columns
    ]
    is_revisit = F.col("record_type") == "revisit"
    non_revisits = found.filter(~is_revisit)
    originals = non_revisits.selectExpr(
        "record_id AS original_id", "page_id AS refers_to", *payload_columns
    )
    originals = originals.dropDuplicates(["original_id"])
    revisits = found.filter(is_revisit).drop(*payload_columns)
    revisits = salted_join(
        revisits, originals, "original_id", spread_by="record_id", how="left"
    )
    return non_revisits.unionByName(revisits, allowMissingColumns=True)
