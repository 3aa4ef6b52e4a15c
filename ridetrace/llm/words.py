"""Vectorised tokenization of text batches into flat arrays, with token and n-gram hashing."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ridetrace.llm.tasks import to_list_array

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX64_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_SPAN_BYTES = 32


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mix with full avalanche."""
    values = (values ^ (values >> 30)) * _SPLITMIX64_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _SPLITMIX64_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the last segment's end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + count)`` into one array."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each true run in ``mask``, split at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``data`` and its byte ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def ascii_lowercase(texts: pa.Array) -> pa.Array:
    """Return ``texts`` as bytes with ASCII letters lowercased, treating nulls as empty."""
    data, offsets = to_byte_buffer(texts)
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    return from_byte_buffer(data | is_upper.view(np.uint8) * np.uint8(0x20), offsets)


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each span of ``data``. Short spans are read in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    chunks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix_hash64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.astype(np.uint64) * GOLDEN_RATIO_64
    pending = np.flatnonzero((lengths > 8) & (lengths <= _LONG_SPAN_BYTES))
    for offset in range(8, _LONG_SPAN_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        chunk = (
            chunks[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix_hash64(hashes[pending] ^ chunk)
        pending = pending[remaining_bytes > 8]
    long_indices = np.flatnonzero(lengths > _LONG_SPAN_BYTES)
    view = memoryview(padded)
    spans = zip(starts[long_indices].tolist(), lengths[long_indices].tolist())
    digests = (
        xxhash.xxh3_64_intdigest(view[start : start + length])
        for start, length in spans
    )
    hashes[long_indices] = np.fromiter(digests, np.uint64, len(long_indices))
    return hashes


class RollingHash:
    """Position-independent polynomial hash of any contiguous range in a sequence of hashes."""

    def __init__(self, hashes: np.ndarray):
        inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
        self._undo_shift = np.cumprod(np.full(len(hashes) + 1, inverse))
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.cumprod(np.full(len(hashes), GOLDEN_RATIO_64)),
            out=self._sums[1:],
        )

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each half-open range ``[start, end)``."""
        return mix_hash64(
            (self._sums[ends] - self._sums[starts]) * self._undo_shift[starts]
        )

    def sliding(self, width: int) -> np.ndarray:
        """Return the hash of every sliding window of ``width`` items."""
        return mix_hash64(
            (self._sums[width:] - self._sums[:-width]) * self._undo_shift[:-width]
        )


class TokenizedTexts:
    """Whitespace tokens indexed across a batch. Text ``i`` starts at token ``bounds[i]``."""

    def __init__(self, texts: pa.Array):
        self.data, text_offsets = to_byte_buffer(texts)
        self._inside = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        self.starts, ends = find_true_runs(self._inside, text_offsets)
        self.lengths = ends - self.starts
        self.bounds = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each token."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        return span_hashes(self.data, self.starts, self.lengths)

    def strings(self) -> pa.Array:
        """Return the tokens as an Arrow binary array."""
        return from_byte_buffer(
            self.data[self._inside], counts_to_offsets(self.lengths)
        )

    def joined(self, indices: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Join the tokens at ``indices`` with spaces, into one text per segment of ``offsets``."""
        space = pa.scalar(b" ", pa.large_binary())
        return pc.binary_join(
            to_list_array(offsets, self.strings().take(indices)), space
        )
