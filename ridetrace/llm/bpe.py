"""Byte-level BPE encoding and decoding using a published merge ranks file.

Encoding and decoding are both single-pass and shuffle-free. To encode, each task pre-tokenizes a
batch of texts into pieces, runs BPE on the distinct uncached pieces, and assembles the token ids
for all texts with a single gather.
"""

import base64
import heapq
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetrace.llm.frames import unpack_row
from ridetrace.llm.pretokenizer import Pretokenizer
from ridetrace.llm.tasks import apply_batched_udf, to_list_array
from ridetrace.llm.words import (
    counts_to_offsets,
    from_byte_buffer,
    to_byte_buffer,
    span_hashes,
)

_CACHE_BYTES = 1 << 23
_CACHE_SLOTS = 1 << 20
_LONG_PIECE_BYTES = 48
_TOKEN_FIELDS = {"token_ids": "array<int>", "token_offsets": "array<int>"}


class _BytesCache:
    """Vectorized bytes-to-bytes cache that is cleared when it exceeds its size limit.

    Each key hashes to a slot that points to the last entry written there. Keys are then compared
    to detect collisions.
    """

    def __init__(self):
        self._keys = self._values = pa.array([b""], pa.large_binary())

    def get(self, keys: pa.Array, compute: Callable[[pa.Array], pa.Array]) -> pa.Array:
        """Return the values for distinct ``keys``, calling ``compute`` on the cache misses."""
        if self._keys.nbytes > _CACHE_BYTES:
            self._keys, self._values, self._slots[:] = (
                self._keys[:1],
                self._values[:1],
                0,
            )
        data, bounds = to_byte_buffer(keys)
        slots = (
            span_hashes(data, bounds[:-1], np.diff(bounds)).view(np.int64)
            & _CACHE_SLOTS - 1
        )
        entries = self._slots[slots]
        missing = pc.indices_nonzero(
            pc.not_equal(self._keys.take(entries), keys)
        ).to_numpy()
        entries[missing] = self._slots[slots[missing]] = len(self._keys) + np.arange(
            len(missing)
        )
        self._values = pa.concat_arrays([self._values, compute(keys.take(missing))])
        self._keys = pa.concat_arrays([self._keys, keys.take(missing)])
        return self._values.take(entries)

    @cached_property
    def _slots(self) -> np.ndarray:
        return np.zeros(_CACHE_SLOTS, np.int32)


class Tokenizer:
    """Byte-level BPE tokenizer in which each token's id is also its merge rank."""

    def __init__(self, tokens: list[bytes]):
        ranks = {token: rank for rank, token in enumerate(tokens)}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte"
            )
        self.size = len(tokens)
        # The extra entry is the fallback for out-of-vocabulary ids.
        self.tokens = pa.array(
            [*tokens, "\N{REPLACEMENT CHARACTER}".encode()], pa.large_binary()
        )
        self._lengths = pc.binary_length(self.tokens).to_numpy()
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = {
            ranks[token[:split]] * (self.size + 1) + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        self._merged = np.array([*merges.values(), self.size], np.int32)
        byte_pairs = self._byte_ids.repeat(256), np.tile(self._byte_ids, 256)
        self._byte_ranks = self._rank_of(*byte_pairs).reshape(256, 256)
        self._pretokenizer = Pretokenizer()
        self._cache = _BytesCache()

    @classmethod
    def from_file(cls, path: str | Path) -> "Tokenizer":
        """Load a file with one base64 token and rank per line. Executors don't need the file."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        if sorted(tokens) != list(range(len(tokens))):
            raise ValueError(f"The ranks in {path} must count up from 0 without gaps")
        return cls([tokens[rank] for rank in range(len(tokens))])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets delimiting each text."""
        data, text_bounds = to_byte_buffer(texts)
        piece_bounds = self._pretokenizer.piece_bounds(data, text_bounds)
        pieces = from_byte_buffer(data, piece_bounds).dictionary_encode()
        merged = self._cache.get(pieces.dictionary, self._merge)
        packed, id_bounds = to_byte_buffer(merged.take(pieces.indices))
        return (
            packed.view(np.int32),
            id_bounds[np.searchsorted(piece_bounds, text_bounds)] // 4,
        )

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Decode each slice of ``ids`` delimited by ``bounds`` to bytes."""
        data, token_bounds = to_byte_buffer(self.tokens.take(ids))
        return from_byte_buffer(data, token_bounds[bounds])

    def offsets(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of each token within its text."""
        starts = counts_to_offsets(self._lengths.take(ids))
        return (starts[:-1] - np.repeat(starts[bounds[:-1]], np.diff(bounds))).astype(
            np.int32
        )

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        return dict(zip(self.tokens.to_numpy(zero_copy_only=False), range(self.size)))

    def _merge(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids as packed int32. Pieces in the vocabulary skip merging."""
        vocab_ids = (
            pc.index_in(pieces, self.tokens[: self.size]).fill_null(-1).to_numpy()
        )
        lengths = np.where(vocab_ids < 0, pc.binary_length(pieces).to_numpy(), 0)
        groups = [(np.flatnonzero(vocab_ids >= 0), vocab_ids[vocab_ids >= 0, None])]
        groups += self._merge_short(*to_byte_buffer(pieces), lengths)
        for index in np.flatnonzero(lengths > _LONG_PIECE_BYTES):
            groups.append(
                ([index], np.array([self._merge_long(pieces[index].as_py())]))
            )
        indices, ids = zip(*groups)
        sizes = np.repeat(
            [4 * matrix.shape[1] for matrix in ids], [len(matrix) for matrix in ids]
        )
        packed = np.concatenate([matrix.ravel() for matrix in ids], dtype=np.int32)
        return from_byte_buffer(packed, counts_to_offsets(sizes)).take(
            np.argsort(np.concatenate(indices))
        )

    def _merge_short(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run vectorized BPE on short pieces, yielding their indices and token ids as they finish.

        Pieces with the same token count form the columns of one matrix. Each iteration merges the
        lowest-ranked pair in every piece, then batches the results with the pieces that are one
        byte shorter.
        """
        max_length = min(lengths.max(initial=0), _LONG_PIECE_BYTES)
        indices = np.empty(0, np.intp)
        ids = ranks = np.empty((max_length + 1, 0), np.int32)
        for n_tokens in range(max_length, 0, -1):
            incoming = np.flatnonzero(lengths == n_tokens)
            positions = np.arange(n_tokens)[:, None]
            piece_bytes = data[starts[incoming] + positions].astype(np.intp)
            # The last row is a sentinel id that never merges. It pads both ends of each piece.
            new_ids, new_ranks = np.full(
                (2, n_tokens + 1, len(incoming)), self.size, np.int32
            )
            new_ids[:-1] = self._byte_ids[piece_bytes]
            new_ranks[:-2] = self._byte_ranks[piece_bytes[:-1], piece_bytes[1:]]
            indices = np.append(indices, incoming)
            ids = np.hstack([ids, new_ids])
            ranks = np.hstack([ranks, new_ranks])

            merged, merge_pos = np.divmod(
                (ranks[:-1] * n_tokens + positions).min(axis=0), n_tokens
            )
            yield indices[merged == self.size], ids[:-1].compress(
                merged == self.size, axis=1
            ).T
            active = np.flatnonzero(merged < self.size)
            indices = indices[active]
            merged = merged[active]
            merge_pos = merge_pos[active]
            gather_idx = (positions + (positions > merge_pos)) * ids.shape[1] + active
            ids = ids.take(gather_idx)
            ranks = ranks.take(gather_idx)
            columns = np.arange(len(active))
            ids[merge_pos, columns] = merged
            ranks[merge_pos, columns] = self._rank_of(
                merged, ids[merge_pos + 1, columns]
            )
            ranks[merge_pos - 1, columns] = self._rank_of(
                ids[merge_pos - 1, columns], merged
            )

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[
            self._pairs.get_indexer(left * np.int64(self.size + 1) + right)
        ]

    def _merge_long(self, piece: bytes) -> list[int]:
        """Run BPE on one piece, using a heap of adjacent pairs to keep the runtime near linear."""
        ranks, size = self._ranks, len(piece)
        end_by_start = {start: start + 1 for start in range(size)}
        start_by_end = {start + 1: start for start in range(size)}
        heap: list[tuple[int, int, int, int]] = []

        def push_pair(middle: int) -> None:
            if 0 < middle < size:
                start = start_by_end[middle]
                end = end_by_start[middle]
                if (rank := ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, middle, end))

        for middle in range(1, size):
            push_pair(middle)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if end_by_start.get(start) == middle and end_by_start.get(middle) == end:
                del end_by_start[middle], start_by_end[middle]
                end_by_start[start], start_by_end[end] = end, start
                push_pair(start)
                push_pair(end)
        return [ranks[piece[start:end]] for start, end in end_by_start.items()]


def sanitized_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8("text").alias("text")


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize each text, adding ``token_ids`` and their starting bytes as ``token_offsets``.

    Special tokens are not recognized and are encoded as ordinary text. Null or empty text produces
    no tokens, and invalid UTF-8 bytes are read as U+FFFD. Rank ties are merged left to right. Rows
    are encoded independently, so duplicate rows are preserved and row ids may be null.
    """
    return _add_computed_columns(docs, partial(_encode_batch, tokenizer), _TOKEN_FIELDS)


def decode(
    rows: DataFrame, tokenizer: Tokenizer, check_offsets: bool = True
) -> DataFrame:
    """Decode each row's ``token_ids`` into a binary ``decoded`` column.

    A null list is treated as empty, and a null or unknown id decodes to U+FFFD. With
    ``check_offsets``, a row decodes to null if its tokens don't match its ``token_offsets``, for
    example because of a wrong vocabulary or a missing token. Offsets are compared relative to the
    row's first offset, so both lists may be sliced.
    """
    input_cols = ["token_ids", "token_offsets"] if check_offsets else ["token_ids"]
    decoded = apply_batched_udf(
        partial(_decode_batch, tokenizer), "binary", *input_cols
    )
    return rows.withColumn("decoded", decoded)


def encode_and_decode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Apply ``encode`` and then ``decode`` using one Python worker per task instead of two."""

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        tokens = _encode_batch(tokenizer, texts)
        return [*tokens, _decode_batch(tokenizer, *tokens)]

    return _add_computed_columns(
        docs, round_trip, {**_TOKEN_FIELDS, "decoded": "binary"}
    )


def _add_computed_columns(
    docs: DataFrame,
    compute: Callable[[pa.Array], list[pa.Array]],
    fields: dict[str, str],
) -> DataFrame:
    """Add the columns ``compute`` derives from the text. ``fields`` maps their names to types."""

    def compute_struct(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(compute(texts), list(fields))

    fields_ddl = ", ".join(f"{name}: {dtype}" for name, dtype in fields.items())
    computed = apply_batched_udf(
        compute_struct, f"struct<{fields_ddl}>", sanitized_text()
    )
    rows = docs.select(F.struct("*").alias("row"), computed.alias("added"))
    return unpack_row(rows, **{name: F.col("added")[name] for name in fields})


def _encode_batch(tokenizer: Tokenizer, texts: pa.Array) -> list[pa.Array]:
    ids, bounds = tokenizer.encode(texts)
    return [
        to_list_array(bounds, ids),
        to_list_array(bounds, tokenizer.offsets(ids, bounds)),
    ]


def _decode_batch(
    tokenizer: Tokenizer, id_lists: pa.Array, offset_lists: pa.Array | None = None
) -> pa.Array:
    ids, bounds = _flatten_lists(id_lists)
    ids = np.where((ids >= 0) & (ids < tokenizer.size), ids, tokenizer.size)
    decoded = tokenizer.decode(ids, bounds).cast(pa.binary())
    if offset_lists is None:
        return decoded
    offsets, offset_bounds = _flatten_lists(offset_lists)
    actual_offsets = np.split(tokenizer.offsets(ids, bounds), bounds[1:-1])
    expected_offsets = np.split(offsets, offset_bounds[1:-1])
    is_valid = [
        np.array_equal(a, e - e[:1]) for a, e in zip(actual_offsets, expected_offsets)
    ]
    return pc.if_else(pa.array(is_valid), decoded, None)


def _flatten_lists(int_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    counts = pc.list_value_length(int_lists).fill_null(0).to_numpy()
    return int_lists.flatten().fill_null(-1).to_numpy(), counts_to_offsets(counts)
