"""Exact substring deduplication of a corpus, using one FM-index per shard.

Searching every shard for every document would take quadratic time, so the data is sharded by
content. The *anchor* (minimizer) of a window of words is the minimum hash of its n-grams, where n
is half the window size. Identical windows have the same anchor, so each window only needs to be
looked up in its anchor's shard. Consecutive windows usually share an anchor and are shuffled
together as one *passage*. A passage with a unique anchor can't match, so it is filtered out before
its text is shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetrace.llm.fm_index import FMIndex, find_covered_intervals
from ridetrace.llm.frames import (
    bucket_by_document,
    salted_join,
    stored,
    stores_only_its_result,
    unpack_row,
    filter_duplicate_keys,
)
from ridetrace.llm.tasks import (
    DOC_KEY_DDL,
    Columns,
    apply_batched_udf,
    to_list_array,
    map_partitions,
    map_slices,
    iter_slices,
)
from ridetrace.llm.words import (
    RollingHash,
    TokenizedTexts,
    counts_to_offsets,
    concat_ranges,
    find_true_runs,
)

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_NUM_HASH_VARIANTS = 64
_MAX_PASSAGE_WINDOWS = 4
_SHARD_BYTES = 1 << 20
_EXTRACT_BATCH_BYTES = 1 << 18


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, crowded_passages: int = 4096
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    All occurrences are removed, including those within a single document, and matching is done on
    the original input. ``text`` is replaced by the remaining words joined with single spaces. Adds
    ``n_words``, ``n_removed`` and ``removed_spans``, a list of zero-based word ranges from
    ``start`` (inclusive) to ``end`` (exclusive).

    An anchor with more than ``crowded_passages`` passages, many of them distinct, is a hot key that
    would skew one shard. Its windows are partitioned individually by their own hash instead, which
    does not affect the result.

    Null and empty texts have no words and become empty strings. Texts shorter than one window keep
    all their words. Duplicate rows count as one document, so they don't match each other.
    """
    if window < 1:
        raise ValueError("window must be positive")
    df = bucket_by_document(docs)
    df = df.join(
        _repeated_spans(df.drop("row"), window, crowded_passages), "doc", "left"
    )
    return_type = (
        f"struct<kept: binary, words: bigint, removed: bigint, spans: {_SPANS_TYPE}>"
    )
    df = df.withColumn(
        "cut", apply_batched_udf(_remove_spans, return_type, "text", "spans")
    )
    return unpack_row(
        df,
        text=F.col("cut.kept").cast("string"),
        n_words=F.col("cut.words"),
        n_removed=F.col("cut.removed"),
        removed_spans=F.col("cut.spans"),
    )


@stores_only_its_result
def _repeated_spans(texts: DataFrame, window: int, crowded_passages: int) -> DataFrame:
    """Return the repeated word ``spans`` of each ``doc`` that has any. Spans may overlap."""
    ddl = f"{DOC_KEY_DDL}, start int, windows int, anchor bigint, variant tinyint"
    locations = stored(
        map_slices(texts, partial(_locate_passages, window), ddl), "anchors"
    )
    # Exact duplicates are aggregated before sharding, so only distinct passages cause skew.
    num_variants = F.bit_count(F.bit_or(F.expr("shiftleft(1L, variant)")))
    is_skewed = (F.count("*") > crowded_passages) & (
        num_variants >= min(_NUM_HASH_VARIANTS, crowded_passages)
    )
    locations = filter_duplicate_keys(locations, "anchor", crowded=is_skewed)
    candidates = F.collect_set(F.struct("start", "windows", "anchor", "crowded")).alias(
        "wanted"
    )
    candidates = stored(locations.groupBy("doc").agg(candidates), "wanted")

    candidate_docs = texts.join(candidates, "doc").dropDuplicates(["doc"])
    ddl = f"{DOC_KEY_DDL}, start int, shard_key bigint, words binary"
    passages = map_slices(
        candidate_docs, partial(_extract_passages, window), ddl, _EXTRACT_BATCH_BYTES
    )
    passages = stored(
        passages.withColumn("passage", F.unhex(F.md5("words"))), "passages"
    )

    passage_counts = passages.groupBy("shard_key", "passage", "words").count()
    shards = passage_counts.repartition("shard_key").sortWithinPartitions("shard_key")
    ddl = f"passage binary, matches {_SPANS_TYPE}"
    matches = stored(
        map_partitions(shards, partial(_search_shards, window), ddl), "matches"
    )

    doc_matches = salted_join(
        passages.select("doc", "start", "passage"), matches, "passage", spread_by="doc"
    )
    doc_matches = doc_matches.select(
        "doc", F.col("start").alias("offset"), F.inline("matches")
    )
    span = F.expr("struct(offset + start AS start, offset + end AS end)")
    return doc_matches.groupBy("doc").agg(F.collect_list(span).alias("spans"))


def _locate_passages(window: int, docs: pa.Array, texts: pa.Array) -> Columns:
    """Return each passage's document key, start word, window count, anchor and low hash bits."""
    words = TokenizedTexts(texts)
    ngram_size = (window + 1) // 2
    rolling_hash = RollingHash(words.hashes())
    windows_per_doc = np.maximum(words.counts - window + 1, 0)
    starts = concat_ranges(words.bounds[:-1], windows_per_doc)
    hashes = rolling_hash.sliding(ngram_size)
    anchor_positions = _sliding_argmin(hashes, window - ngram_size + 1)[starts]
    anchors = hashes[anchor_positions]
    doc_indices = np.repeat(np.arange(len(windows_per_doc)), windows_per_doc)
    is_passage_start = np.ones(len(starts), bool)
    is_passage_start[1:] = (anchors[1:] != anchors[:-1]) | (
        doc_indices[1:] != doc_indices[:-1]
    )
    first_windows = np.flatnonzero(is_passage_start)
    # The anchor never changes in highly repetitive text, so cap the number of windows per passage.
    num_splits = -(
        -np.diff(first_windows, append=len(starts)) // (_MAX_PASSAGE_WINDOWS * window)
    )
    first_windows = (
        np.repeat(first_windows, num_splits)
        + concat_ranges(0 * num_splits, num_splits) * _MAX_PASSAGE_WINDOWS * window
    )
    num_windows = np.diff(first_windows, append=len(starts))
    # A passage that contains its anchor more than once may match itself, so emit it twice.
    num_copies = 1 + (
        anchor_positions[first_windows]
        != anchor_positions[first_windows + num_windows - 1]
    )
    first_windows = np.repeat(first_windows, num_copies)
    num_windows = np.repeat(num_windows, num_copies)
    starts = starts[first_windows]
    doc_indices = doc_indices[first_windows]
    return (
        docs.take(doc_indices),
        starts - words.bounds[doc_indices],
        num_windows,
        anchors[first_windows].view(np.int64),
        rolling_hash.of(starts, starts + num_windows + window - 1) % _NUM_HASH_VARIANTS,
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each sliding window by the upper 32 bits, taking the first on ties."""
    packed = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        packed = np.minimum(packed[:-step], packed[step:])
        current_width = current_width + step
    return (packed & 0xFFFFFFFF).view(np.int64)


def _extract_passages(
    window: int, docs: pa.Array, texts: pa.Array, wanted: pa.Array
) -> Columns:
    words = TokenizedTexts(texts)
    fields = (
        field.to_numpy(zero_copy_only=False) for field in wanted.flatten().flatten()
    )
    starts, num_windows, shard_keys, is_skewed = fields
    num_splits = np.where(is_skewed, num_windows, 1)
    lengths = np.repeat(num_windows - num_splits + window, num_splits)
    doc_indices = np.repeat(pc.list_parent_indices(wanted).to_numpy(), num_splits)
    starts = concat_ranges(starts, num_splits)
    shard_keys = np.repeat(shard_keys, num_splits)
    is_skewed = np.repeat(is_skewed, num_splits)
    absolute_starts = words.bounds[doc_indices] + starts
    if is_skewed.any():
        window_hashes = RollingHash(words.hashes()).of(
            absolute_starts[is_skewed], absolute_starts[is_skewed] + window
        )
        shard_keys[is_skewed] = window_hashes.view(np.int64)
    passages = words.joined(
        concat_ranges(absolute_starts, lengths), counts_to_offsets(lengths)
    )
    return docs.take(doc_indices), starts, shard_keys, passages


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
    """Regroup passages sorted by key into size-bounded shards, keeping each key in one shard."""
    buffer: list[list[pa.Array]] = []
    for batch in batches:
        for columns in iter_slices(*batch.columns, limit=_SHARD_BYTES):
            keys = columns[0].to_numpy()
            if last_key_start := np.searchsorted(keys, keys[-1]):
                buffer.append([column[:last_key_start] for column in columns])
                yield [pa.concat_arrays(chunks) for chunks in zip(*buffer)]
                buffer = []
            buffer.append([column[last_key_start:] for column in columns])
    if buffer:
        yield [pa.concat_arrays(chunks) for chunks in zip(*buffer)]


def _search_shards(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for _, passage_ids, passages, counts in _iter_shards(batches):
        words = TokenizedTexts(passages)
        encoded = words.strings().dictionary_encode()
        symbols = encoded.indices.to_numpy() + 1
        # Every sequence matches itself, so a repeat needs two matches. Further copies are redundant.
        index = FMIndex(
            symbols, words.bounds, len(encoded.dictionary) + 1, counts.to_numpy() > 1
        )
        statistics = index.matching_statistics(symbols, words.bounds, min_count=2)
        passage_indices, starts, ends = find_covered_intervals(
            statistics, words.bounds, window
        )
        matched_indices, span_counts = np.unique(passage_indices, return_counts=True)
        yield passage_ids.take(matched_indices), _build_span_lists(
            counts_to_offsets(span_counts), starts, ends
        )


def _build_span_lists(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    endpoints = [pa.array(starts, pa.int32()), pa.array(ends, pa.int32())]
    return to_list_array(
        offsets, pa.StructArray.from_arrays(endpoints, ["start", "end"])
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    doc_starts = np.repeat(
        words.bounds[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    start_counts, end_counts = (
        np.bincount(doc_starts + endpoints.to_numpy(), minlength=len(words) + 1)
        for endpoints in spans.flatten().flatten()
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    kept_indices = np.flatnonzero(~is_removed)
    kept_offsets = np.searchsorted(kept_indices, words.bounds)

    starts, ends = find_true_runs(is_removed, words.bounds)
    span_offsets = np.searchsorted(starts, words.bounds)
    doc_starts = np.repeat(words.bounds[:-1], np.diff(span_offsets))
    fields = {
        "kept": words.joined(kept_indices, kept_offsets).cast(pa.binary()),
        "words": pa.array(words.counts),
        "removed": pa.array(words.counts - np.diff(kept_offsets)),
        "spans": _build_span_lists(
            span_offsets, starts - doc_starts, ends - doc_starts
        ),
    }
    return pa.StructArray.from_arrays(fields.values(), fields)
