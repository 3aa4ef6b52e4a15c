"""Deduplicates blocks of lines across a corpus using content-defined chunking."""

from collections.abc import Callable
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetrace.llm.frames import (
    bucket_by_document,
    stored,
    stores_only_its_result,
    unpack_row,
    filter_duplicate_keys,
)
from ridetrace.llm.tasks import DOC_KEY_DDL, Columns, apply_batched_udf, map_slices
from ridetrace.llm.words import RollingHash, TokenizedTexts, to_byte_buffer, span_hashes

_MIN_CHUNK_LINES = 2
_LOCATION_SCHEMA = f"{DOC_KEY_DDL}, first int, lines int"
_PAIR_TYPE = "struct<first: int, lines: int, origin: int, offset: int, length: int>"
_SNIPPET_SCHEMA = (
    f"{_LOCATION_SCHEMA}, origin int, bytes binary, pairs array<{_PAIR_TYPE}>"
)


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, radius: int = 1, max_lines: int = 32
) -> DataFrame:
    """Remove duplicate chunks of lines from ``text`` and add ``n_removed_lines``.

    A rolling hash is computed over the hashes of every ``window`` lines. A chunk starts where that
    hash is a strict local minimum within ``radius`` lines, so a block of lines is split the same
    way wherever it appears, into chunks of 2 * radius + 1 lines on average. Runs longer than
    ``max_lines``, such as one line repeated many times, are split by line count. A chunk has at
    least two lines.

    Among byte-identical chunks, the first one in the document with the smallest id is kept and all
    others are removed, including those in the same document. Chunking misses short blocks and the
    edges of long ones, where boundaries depend on the surrounding lines, so the same rule is then
    applied to each pair of adjacent lines. Every later copy of a block of two or more lines is thus
    removed in full, however it was chunked. Duplicates are determined on the original input, and
    hashes only select the candidates to compare.

    Overlapping blocks are not duplicates of each other, so a run of four or more equal lines keeps
    its first two, and a run of three is kept in full, unless that pair also occurs earlier.

    Lines are split on line feeds. Blank lines are not counted, and are removed only when they are
    inside a removed block. A null, empty or one-line text is returned unchanged. Duplicate rows are
    treated as one document, so they are not deduplicated against each other.
    """
    if window < 1 or radius < 1 or max_lines < _MIN_CHUNK_LINES:
        raise ValueError("window and radius must be positive, and max_lines at least 2")
    chunker = partial(_blocks, window, radius, max_lines)
    rows = bucket_by_document(docs)
    rows = rows.join(_repeated_lines(rows.drop("row"), chunker), "doc", "left")
    text = F.col("text")
    has_duplicates = F.col("repeated").isNotNull()
    affected_text = F.when(has_duplicates, text.cast("binary"))
    deduplicated = apply_batched_udf(
        _remove_lines, "binary", affected_text, "repeated"
    ).cast("string")
    num_removed = F.when(has_duplicates, F.size("repeated")).otherwise(0)
    return unpack_row(
        rows, text=F.coalesce(deduplicated, text), n_removed_lines=num_removed
    )


@stores_only_its_result
def _repeated_lines(texts: DataFrame, cut: Callable[..., Columns]) -> DataFrame:
    """Return the line numbers of duplicate chunks and pairs as ``repeated``, per affected ``doc``."""
    blocks = stored(
        map_slices(texts, cut, f"{_LOCATION_SCHEMA}, hash bigint"), "blocks"
    )
    spans = F.collect_set(F.struct("first", "lines")).alias("spans")
    candidates = filter_duplicate_keys(blocks, "hash").groupBy("doc").agg(spans)
    snippets = stored(
        map_slices(texts.join(candidates, "doc"), _extract_snippets, _SNIPPET_SCHEMA),
        "quotes",
    )

    is_chunk = F.size("pairs") > 0
    chunks = snippets.filter(is_chunk)
    unique_chunks = stored(_get_first_occurrences(chunks, "pairs"), "chunks")
    # Pairs inside a duplicate chunk are already removed with it, and can't be first occurrences.
    inner_pairs = unique_chunks.select("doc", "bytes", F.inline("pairs"))
    inner_pairs = inner_pairs.withColumn(
        "bytes", F.expr("substring(bytes, offset + 1, length)")
    )
    pairs = (
        snippets.filter(~is_chunk)
        .drop("pairs")
        .unionByName(inner_pairs.drop("offset", "length"))
    )

    lines = _explode_duplicate_lines(chunks, unique_chunks, "first")
    lines = lines.unionByName(
        _explode_duplicate_lines(pairs, _get_first_occurrences(pairs), "origin")
    )
    return lines.groupBy("doc").agg(F.collect_set("line").alias("repeated"))


def _get_first_occurrences(snippets: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the first location of each distinct ``bytes``, with that row's ``extra_columns``."""
    first_location = F.min(F.struct("doc", "first", *extra_columns)).alias("place")
    return snippets.groupBy("bytes").agg(first_location).select("bytes", "place.*")


def _explode_duplicate_lines(
    snippets: DataFrame, originals: DataFrame, start: str
) -> DataFrame:
    """Return each ``doc`` and ``line`` of the ``snippets`` whose ``start`` matches no original."""
    locations = originals.select("doc", F.col("first").alias(start))
    duplicates = snippets.join(locations, locations.columns, "left_anti")
    return duplicates.selectExpr(
        "doc", "explode(sequence(first, first + lines - 1)) AS line"
    )


def find_chunk_starts(
    hashes: np.ndarray,
    text_indices: np.ndarray,
    window: int,
    radius: int,
    max_lines: int,
) -> np.ndarray:
    """Return the indices of the lines that start chunks, given each line's hash and text index."""
    lines = np.arange(len(hashes))
    text_start, text_end = (
        np.searchsorted(text_indices, text_indices, side) for side in ("left", "right")
    )
    rolling = RollingHash(hashes).of(
        np.maximum(lines + 1 - window, text_start), lines + 1
    )
    is_local_min = (lines - text_start >= _MIN_CHUNK_LINES) & (
        text_end - lines >= _MIN_CHUNK_LINES
    )
    for step in range(1, radius + 1):
        is_local_min &= rolling < rolling[np.maximum(lines - step, text_start)]
        is_local_min &= rolling < rolling[np.minimum(lines + step, text_end - 1)]
    last_boundary = np.maximum.accumulate(np.where(is_local_min, lines, text_start))
    return np.flatnonzero((lines - last_boundary) % max_lines == 0)


def _blocks(
    window: int, radius: int, max_lines: int, docs: pa.Array, texts: pa.Array
) -> Columns:
    """Return the location and hash of each chunk and pair. Two-line chunks appear only as pairs."""
    split = pc.split_pattern(texts.cast(pa.binary()).fill_null(b""), "\n")
    lines = split.flatten()
    line_offsets = split.offsets.to_numpy()
    non_blank = np.flatnonzero(TokenizedTexts(lines).counts)
    text_indices = np.searchsorted(line_offsets, non_blank, "right") - 1
    data, byte_offsets = to_byte_buffer(lines)
    hashes = span_hashes(
        data, byte_offsets[non_blank], np.diff(byte_offsets)[non_blank]
    )

    chunk_starts = find_chunk_starts(hashes, text_indices, window, radius, max_lines)
    sizes = np.diff(chunk_starts, append=len(hashes))
    pair_starts = np.flatnonzero(text_indices[:-1] == text_indices[1:])
    starts = np.concatenate([chunk_starts[sizes > 2], pair_starts])
    ends = np.concatenate([(chunk_starts + sizes)[sizes > 2], pair_starts + 2])
    return (
        docs.take(text_indices[starts]),
        non_blank[starts] - line_offsets[text_indices[starts]],
        non_blank[ends - 1] + 1 - non_blank[starts],
        RollingHash(hashes).of(starts, ends).view(np.int64),
    )


def _extract_snippets(docs: pa.Array, texts: pa.Array, spans: pa.Array) -> Columns:
    rows = zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist())
    snippets = [
        (index, *snippet)
        for index, row in enumerate(rows)
        for snippet in _extract_text_snippets(*row)
    ]
    text_indices, *columns = map(list, zip(*snippets))
    return docs.take(text_indices), *columns


def _extract_text_snippets(text: bytes, spans: list[dict]) -> list[tuple]:
    """Return each span with its bytes. Pairs inside a chunk are listed as offsets into that chunk.

    A span's ``origin`` is its first line, or the first line of an identical span that ends there.
    """
    lines = text.split(b"\n")
    offsets = [0, *accumulate(len(line) + 1 for line in lines)]
    snippets = []
    pairs = []
    snippet_start = 0
    snippet_end = 0
    for span in sorted(spans, key=lambda span: (span["first"], -span["lines"])):
        first, size = span["first"], span["lines"]
        start = offsets[first]
        end = offsets[first + size] - 1
        prev_first = first + 1 - size
        overlaps = (
            prev_first >= 0
            and lines[prev_first : first + 1] == lines[first : first + size]
        )
        location = first, size, prev_first if overlaps else first
        if end <= snippet_end:
            pairs.append((*location, start - snippet_start, end - start))
        else:
            pairs, snippet_start, snippet_end = [], start, end
            snippets.append((*location, text[start:end], pairs))
    return snippets


def _remove_lines(texts: pa.Array, numbers: pa.Array) -> pa.Array:
    def drop_lines(text: bytes, to_remove: set[int]) -> bytes:
        lines = enumerate(text.split(b"\n"))
        return b"\n".join(
            line for line_number, line in lines if line_number not in to_remove
        )

    rows = zip(texts.to_pylist(), numbers.to_pylist())
    return pa.array(
        [
            line_numbers and drop_lines(text, set(line_numbers))
            for text, line_numbers in rows
        ],
        pa.binary(),
    )
