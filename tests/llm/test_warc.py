"""Tests for WARC round trips and record recovery. All pages and archive corruption are synthetic."""

import base64
import gzip
import hashlib
import random
import tracemalloc
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import pytest

from ridetrace.llm import queries, warc, warc_records
from ridetrace.llm.long_bytes import opened
from ridetrace.llm.warc_records import (
    Gap,
    Record,
    format_record,
    gzip_member,
    recover_records,
)
from tests.building import settings, values

PAGE_SCHEMA = "page_id bigint, url string, html string, payload string, content string"


def record(record_id: int, block: bytes) -> bytes:
    headers = {"WARC-Type": "resource", "WARC-Record-ID": f"<urn:test:{record_id}>"}
    return format_record({**headers, "WARC-Date": "2019-05-13T08:00:00Z"}, block)


BLOCKS = [random.Random(i).randbytes(40 * i) for i in range(5)]
UNCOMPRESSED_RECORDS = [record(i, block) for i, block in enumerate(BLOCKS)]
GZIPPED_RECORDS = [gzip_member(uncompressed) for uncompressed in UNCOMPRESSED_RECORDS]


def decompress_partial_member(member_prefix: bytes) -> bytes:
    return zlib.decompressobj(16 + zlib.MAX_WBITS).decompress(member_prefix)


def read(archive: bytes) -> tuple[list[bytes], list[Gap]]:
    """Return an archive's record blocks and gaps, asserting that records and gaps cover every byte."""
    items = list(recover_records(archive))
    spans = [(0, 0), *dict.fromkeys(item[:2] for item in items), (len(archive), None)]
    assert all(prev_span[1] == next_span[0] for prev_span, next_span in pairwise(spans))
    blocks = [item.block for item in items if isinstance(item, Record)]
    return blocks, [item for item in items if isinstance(item, Gap)]


@pytest.mark.parametrize(
    "parts", [UNCOMPRESSED_RECORDS, GZIPPED_RECORDS], ids=["plain", "gzipped"]
)
def test_truncated_record_does_not_affect_other_records(parts):
    start = len(parts[0] + parts[1])
    for prefix_len in range(1, len(parts[2]) - 4):
        blocks, gaps = read(b"".join([*parts[:2], parts[2][:prefix_len], *parts[3:]]))
        is_recoverable = (
            parts is GZIPPED_RECORDS
            and decompress_partial_member(parts[2][:prefix_len])
            == UNCOMPRESSED_RECORDS[2]
        )
        assert blocks == (BLOCKS if is_recoverable else BLOCKS[:2] + BLOCKS[3:])
        assert [gap[:2] for gap in gaps] == [(start, start + prefix_len)]


@pytest.mark.parametrize(
    ("parts", "reason"),
    [(UNCOMPRESSED_RECORDS, "wrong_digest"), (GZIPPED_RECORDS, "corrupt_member")],
)
def test_bit_flip_and_garbage_bytes_are_reported_as_gaps(parts, reason):
    corrupted = bytearray(parts[2])
    corrupted[-7] ^= 1
    garbage = b"?\x1f\x8b\x08 WARC/1.1\r\n"
    segments = [garbage, *parts[:2], bytes(corrupted), *parts[3:], garbage]
    offsets = [0, *accumulate(map(len, segments))]
    reasons = {0: "no_version_line", 3: reason, 6: "no_version_line"}
    expected_gaps = [
        Gap(offsets[i], offsets[i + 1], gap_reason) for i, gap_reason in reasons.items()
    ]
    # In a gzip member the flipped bit is in the checksum, so the record's own digest is still valid.
    assert read(b"".join(segments)) == (
        BLOCKS if parts is GZIPPED_RECORDS else BLOCKS[:2] + BLOCKS[3:],
        expected_gaps,
    )


def test_recovers_records_preceding_corruption_in_gzip_member():
    blocks = [random.Random(i).randbytes(200).hex().encode() for i in range(100)]
    member = gzip_member(b"".join(record(i, block) for i, block in enumerate(blocks)))
    assert read(member[:-4]) == (blocks, [Gap(0, len(member) - 4, "cut_member")])
    recovered_blocks, gaps = read(
        member[:20_000] + b"\xff" * 40 + member[20_040:] + GZIPPED_RECORDS[1]
    )
    intact_count = decompress_partial_member(member[:20_000]).count(b"WARC/1.1") - 1
    assert recovered_blocks == [*blocks[:intact_count], BLOCKS[1]] and intact_count > 50
    assert [gap[:2] for gap in gaps] == [(0, len(member))]
    record_without_digest = UNCOMPRESSED_RECORDS[1].replace(
        b"Block-Digest", b"Other-Digest"
    )
    assert read(gzip_member(record_without_digest)[:-4])[0] == []


@pytest.mark.parametrize("length", [b"39", b"41", b"9999", b"-1", b"x"])
def test_invalid_content_length_does_not_affect_later_records(length):
    malformed_record = UNCOMPRESSED_RECORDS[1].replace(
        b"Length: 40", b"Length: " + length
    )
    assert (
        read(malformed_record + UNCOMPRESSED_RECORDS[2] + UNCOMPRESSED_RECORDS[3])[0]
        == BLOCKS[2:4]
    )


def test_archive_nested_in_payload_is_not_parsed():
    nested_archive = UNCOMPRESSED_RECORDS[1] + GZIPPED_RECORDS[2]
    assert read(record(9, nested_archive) + UNCOMPRESSED_RECORDS[0]) == (
        [nested_archive, b""],
        [],
    )
    assert read(gzip.compress(b"".join(UNCOMPRESSED_RECORDS))) == (BLOCKS, [])
    assert read(b"") == ([], [])


def test_member_exceeding_buffer_limit_matches_in_memory_result(monkeypatch):
    records = [record(i, random.Random(i).randbytes(900)) for i in range(80)]
    records[30] = records[30].replace(b"Length: 900", b"Length: 40000")
    member = gzip_member(b"".join(records))
    archives = [
        member + GZIPPED_RECORDS[1],
        member[:-4] + member[:50_000] + GZIPPED_RECORDS[1],
        member[:70_000],
    ]
    in_memory_results = [list(recover_records(archive)) for archive in archives]
    assert len(read(archives[0])[0]) == 80 and len(read(archives[1])[1]) == 2
    monkeypatch.setattr(warc_records, "_HELD_BYTES", 2000)
    assert [list(recover_records(archive)) for archive in archives] == in_memory_results


@pytest.mark.parametrize("write", [open, gzip.open], ids=["plain", "one member"])
def test_large_archive_is_read_in_bounded_memory(tmp_path, monkeypatch, write):
    path = tmp_path / "long.warc"
    block = random.Random(0).randbytes(1 << 12) * 16
    with write(path, "wb") as file:
        file.writelines(record(i, block) for i in range(1000))
    monkeypatch.setattr(warc_records, "_HELD_BYTES", 1 << 20)
    tracemalloc.start()
    with opened(path.as_uri()) as archive:
        intact_count = sum(item.block == block for item in recover_records(archive))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert intact_count == 1000 and peak_bytes < 1000 * len(block) / 4


def test_streaming_archives_over_binary_file_limit_returns_same_entries(
    spark, tmp_path
):
    (tmp_path / "small.warc").write_bytes(UNCOMPRESSED_RECORDS[0])
    (tmp_path / "100% plain.warc").write_bytes(b"junk".join(UNCOMPRESSED_RECORDS))
    (tmp_path / "cut.warc.gz").write_bytes(b"".join(GZIPPED_RECORDS)[:-60])
    in_memory = warc.read_archives(spark, str(tmp_path)).collect()
    with settings(
        spark,
        {"spark.sql.sources.binaryFile.maxLength": str(len(UNCOMPRESSED_RECORDS[0]))},
    ):
        streamed = warc.read_archives(
            spark, str(tmp_path), whole_bytes=len(UNCOMPRESSED_RECORDS[0])
        ).collect()
    assert len(in_memory) == 15 and sorted(streamed, key=repr) == sorted(
        in_memory, key=repr
    )


def test_edge_case_pages_round_trip_through_revisit_records(spark, tmp_path):
    large_html = "é" * 2**23
    warc_like_html = "\r\n\r\nWARC/1.1\r\n\x00"
    rows = [
        (1, "http://a.example/\r\nX: y", warc_like_html),
        (7, None, warc_like_html),
        (None, "", warc_like_html),
    ]
    rows += [(2, "u", None), (3, "u", ""), *[(4, "u", "twice")] * 2]
    rows += [(5, "u", large_html), (6, "u", "last")]
    pages_df = spark.createDataFrame(
        [(*row, "clash", "clash") for row in rows], PAGE_SCHEMA
    )
    warc.write_archives(pages_df, f"{tmp_path}/out", archive_bytes=1000)
    warc.add_archive_suffixes(spark, f"{tmp_path}/out")
    entries_df = warc.read_archives(spark, f"{tmp_path}/out")
    resolved_df = warc.resolve_revisits(warc.records(entries_df))
    assert values(resolved_df, "page_id", "refers_to", "url", "payload") == [
        (None, 7, "about:blank", warc_like_html.encode()),
        (1, 7, "http://a.example/%0D%0AX:%20y", warc_like_html.encode()),
        (2, 3, "u", b""),
        (3, None, "u", b""),
        *[(4, None, "u", b"twice")] * 2,
        (5, None, "u", large_html.encode()),
        (6, None, "u", b"last"),
        (7, None, "about:blank", warc_like_html.encode()),
    ]
    assert warc.select_quarantined_gaps(entries_df).isEmpty()
    archives = [path.read_bytes() for path in tmp_path.glob("out/*.warc.gz")]
    assert all(
        len(archive) <= 1000 or len(read(archive)[0]) == 1 for archive in archives
    )
    decompressed = b"".join(map(gzip.decompress, archives))
    assert (
        decompressed.count(b"WARC-Type: revisit") == 3
        and decompressed.count(warc_like_html.encode()) == 1
    )


def test_small_payloads_are_not_written_as_revisits(spark, tmp_path):
    rows = [
        (n, "u", html, None, None) for n, html in enumerate(["ab", "ab", "abc", "abc"])
    ]
    warc.write_archives(
        spark.createDataFrame(rows, PAGE_SCHEMA), f"{tmp_path}/out", min_revisit_bytes=3
    )
    records_df = warc.records(warc.read_archives(spark, f"{tmp_path}/out"))
    assert values(records_df.filter("record_type = 'revisit'"), "page_id") == [(2,)]


def test_gaps_are_quarantined_with_raw_bytes(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(GZIPPED_RECORDS[0] + GZIPPED_RECORDS[1][:30])
    (tmp_path / "b.warc").write_bytes(b"junk" + UNCOMPRESSED_RECORDS[2])
    entries_df = warc.read_archives(spark, str(tmp_path))
    assert values(warc.records(entries_df), "record_id") == [
        ("<urn:test:0>",),
        ("<urn:test:2>",),
    ]
    assert values(warc.select_quarantined_gaps(entries_df).drop("archive")) == [
        (0, 4, "no_version_line", b"junk"),
        (
            len(GZIPPED_RECORDS[0]),
            len(GZIPPED_RECORDS[0]) + 30,
            "cut_member",
            GZIPPED_RECORDS[1][:30],
        ),
    ]


def test_empty_input(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], PAGE_SCHEMA), f"{tmp_path}/out")
    records_df = warc.records(warc.read_archives(spark, f"{tmp_path}/out"))
    assert not warc.resolve_revisits(records_df).collect()


def test_sample_pages_with_duplicates_round_trip(spark, tiny_dir, tmp_path):
    pages_df = queries.read(spark, tiny_dir, "pages")
    pages_df = pages_df.union(
        pages_df.selectExpr("-1 - page_id", "url", "html").filter("page_id % 3 = 0")
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    payloads = {
        page_id: html.encode() for page_id, html in values(pages_df, "page_id", "html")
    }
    canonical_ids = {payload: page_id for page_id, payload in payloads.items()}
    assert values(queries.archived_pages(spark, str(tmp_path))) == [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if canonical_ids[payload] == page_id
            else ("revisit", canonical_ids[payload])
        )
        for page_id, payload in payloads.items()
    ]


def test_missing_page_fails_query_and_logs_gap(spark, tiny_dir, monkeypatch):
    original_write = warc.write_archives

    def write_and_truncate(pages_df, output_dir: str, **options) -> None:
        original_write(pages_df, output_dir, **options)
        archive = max(
            Path(output_dir).glob("part-*"), key=lambda path: path.stat().st_size
        )
        archive.with_name(f".{archive.name}.crc").unlink()
        archive.write_bytes(archive.read_bytes()[:-100])

    monkeypatch.setattr(warc, "write_archives", write_and_truncate)
    with pytest.raises(RuntimeError, match="1 pages") as exc_info:
        queries.archived_pages(spark, tiny_dir)
    gaps_df = spark.read.parquet(str(exc_info.value).partition("see ")[2])
    assert values(gaps_df, "damage") == [("cut_member",)]
