"""Order MinHash sketches and bounded edit distance for sequences of word shingles."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from ridetrace.llm.words import (
    GOLDEN_RATIO_64,
    RollingHash,
    TokenizedTexts,
    counts_to_offsets,
    ascii_lowercase,
    mix_hash64,
    concat_ranges,
)

_PARITY_BITS_PER_SHINGLE = 4
_MAX_DIAGONAL_SCAN_CELLS = 1 << 16
_MAX_SKETCH_CELLS = 1 << 20


def shingle_sequences(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Yield each text's ``size``-word shingle hashes. A shorter text becomes a single shingle."""
    words = TokenizedTexts(ascii_lowercase(texts))
    counts = np.maximum(words.counts - size + 1, 1)
    starts = concat_ranges(words.bounds[:-1], counts)
    ends = np.minimum(starts + size, np.repeat(words.bounds[1:], counts))
    hashes = RollingHash(words.hashes()).of(starts, ends)
    return (
        hashes[start:end] for start, end in pairwise(counts_to_offsets(counts).tolist())
    )


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Make repeated shingles distinct by mixing each one's occurrence index into its hash."""
    sorted_shingles = np.sort(shingles)
    if (sorted_shingles[1:] != sorted_shingles[:-1]).all():
        return shingles
    occurrence_idx = np.empty(len(shingles), np.uint64)
    order = np.argsort(shingles, kind="stable")
    occurrence_idx[order] = np.arange(
        len(sorted_shingles)
    ) - sorted_shingles.searchsorted(sorted_shingles)
    return shingles ^ mix_hash64(occurrence_idx * (shingles | 1))


class OrderMinHash:
    """The Order MinHash sketch of Marcais, DeBlasio, Pandey and Kingsford (2019).

    Each of the ``bands`` hash functions selects the ``picks`` occurrence-labelled shingles with the
    smallest hashes. Two texts collide in a band only if they select the same shingles *and* those
    shingles appear in the same order.
    """

    def __init__(self, bands: int, picks: int, seed: int):
        random_ints = np.random.default_rng(seed).integers(
            1 << 64, size=(bands, 1), dtype=np.uint64
        )
        self._picks = picks
        self._multipliers = random_ints | 1

    def buckets(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Return an LSH bucket per sequence and band, hashing its selected shingles in text order."""
        sketches = np.zeros(
            (len(sequences), len(self._multipliers), self._picks), np.uint64
        )
        for sketch, shingles in zip(sketches, sequences):
            labelled = label_occurrences(shingles)
            if len(labelled) <= self._picks:
                sketch[:, : len(labelled)] = labelled
                continue
            step = max(1, _MAX_SKETCH_CELLS // len(labelled))
            for band in range(0, len(sketch), step):
                hashes = self._multipliers[band : band + step] * labelled
                sketch[band : band + step] = labelled[
                    _bottom_k_positions(hashes, self._picks)
                ]
        buckets = self._multipliers.T
        for i in range(self._picks):
            buckets = mix_hash64(buckets * GOLDEN_RATIO_64 + sketches[:, :, i])
        return buckets.view(np.int64)


def _bottom_k_positions(hashes: np.ndarray, picks: int) -> np.ndarray:
    positions = np.empty((len(hashes), picks), np.intp)
    rows = np.arange(len(hashes))
    for i in range(picks):
        positions[:, i] = min_positions = hashes.argmin(axis=1)
        hashes[rows, min_positions] = (1 << 64) - 1
    return np.sort(positions)


def max_edit_distance(
    max_length: np.ndarray | int, min_similarity: float
) -> np.ndarray:
    """Return the largest edit distance that meets ``min_similarity``, given the longer length."""
    return np.floor((1 - min_similarity) * max_length + 1e-9).astype(np.int64)


def parity_bits(shingles: np.ndarray) -> bytes:
    """Return a bitmap with one bit per hash bin, set if the bin holds an odd number of shingles.

    The bitmap size is a power of two, so a longer bitmap can be XOR-folded to match a shorter one.
    Each differing bit implies a shingle that is in only one of the two sequences, which gives a
    lower bound on their edit distance.
    """
    num_bits = max(64, 1 << (_PARITY_BITS_PER_SHINGLE * len(shingles) - 1).bit_length())
    bins = (label_occurrences(shingles) & num_bits - 1).view(np.int64)
    return np.packbits(np.bincount(bins, minlength=num_bits) & 1).tobytes()


def is_within_edit_distance(left: np.ndarray, right: np.ndarray, limit: int) -> bool:
    """Return whether the edit distance is at most ``limit``.

    Cheap upper and lower bounds decide most pairs without calling ``bounded_edit_distance``.
    """
    left, right = sorted((left, right), key=len)
    length_diff = len(right) - len(left)
    if length_diff > limit:
        return False
    if length_diff + _count_single_gap_substitutions(left, right) <= limit:
        return True
    sorted_left = np.sort(left)
    if (
        sorted_left.take(sorted_left.searchsorted(right), mode="clip") != right
    ).sum() > limit:
        return False
    return bounded_edit_distance(left, right, limit) <= limit


def bounded_edit_distance(left: np.ndarray, right: np.ndarray, limit: int) -> int:
    """Return the Levenshtein distance of two sequences, or ``limit`` + 1 if it exceeds ``limit``.

    Uses Ukkonen's (1985) banded alignment, which tracks the furthest row reached on each diagonal
    for each edit count. It only needs memory for the band and is fast for similar sequences.
    """
    left, right = sorted((left, right), key=len)
    length_diff = len(right) - len(left)
    if length_diff > limit:
        return limit + 1
    diagonals = np.arange(-limit - 1, limit + 2)
    last_rows = np.minimum(len(left), len(right) - diagonals)
    centre = limit + 1
    furthest_rows = np.full(len(diagonals), -2 * centre)
    furthest_rows[centre] = -1
    for edits in range(limit + 1):
        low = centre + max(-edits, length_diff - (limit - edits), -len(left))
        high = centre + min(edits, length_diff + (limit - edits), len(right)) + 1
        rows = (
            np.maximum(furthest_rows[low:high], furthest_rows[low + 1 : high + 1]) + 1
        )
        rows = np.minimum(
            np.maximum(rows, furthest_rows[low - 1 : high - 1]), last_rows[low:high]
        )
        furthest_rows[low:high] = _extend_diagonals(
            left, right, rows, diagonals[low:high], last_rows[low:high]
        )
        if furthest_rows[centre + length_diff] >= len(left):
            return edits
    return limit + 1


def _count_single_gap_substitutions(shorter: np.ndarray, longer: np.ndarray) -> int:
    left_aligned_mismatches = counts_to_offsets(shorter != longer[: len(shorter)])
    right_aligned_mismatches = counts_to_offsets(
        shorter != longer[len(longer) - len(shorter) :]
    )
    return (
        left_aligned_mismatches - right_aligned_mismatches
    ).min() + right_aligned_mismatches[-1]


def _extend_diagonals(
    left: np.ndarray,
    right: np.ndarray,
    rows: np.ndarray,
    diagonals: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Extend each diagonal from its row while the sequences match, scanning in growing steps."""
    is_match = left.take(rows, mode="clip") == right.take(rows + diagonals, mode="clip")
    active, step = np.flatnonzero(is_match), 16
    while len(active):
        step = max(1, min(4 * step, _MAX_DIAGONAL_SCAN_CELLS // len(active)))
        left_idx = rows[active, None] + np.arange(step)
        right_idx = left_idx + diagonals[active, None]
        is_match = left.take(left_idx, mode="clip") == right.take(
            right_idx, mode="clip"
        )
        match_lengths = np.logical_and.accumulate(
            is_match & (left_idx < ends[active, None]), axis=1
        ).sum(axis=1)
        rows[active] += match_lengths
        active = active[match_lengths == step]
    return rows
