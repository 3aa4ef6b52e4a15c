"""Compressed FM-index over word sequences, with vectorized batch search."""

import numpy as np

from ridetrace.llm.words import counts_to_offsets


class BitVector:
    """Bit vector packed into 64-bit blocks, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)])
        self._blocks = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_before = counts_to_offsets(np.bitwise_count(self._blocks))
        self.zeros = len(bits) - self._ones_before[-1]

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block = positions >> 6
        prefix_bits = self._blocks.take(block) << (~positions & 63).view(np.uint64) << 1
        return self._ones_before.take(block) + np.bitwise_count(prefix_bits)


class WaveletTree:
    """Stores symbols as one bit vector per level, in log2(alphabet) bits each plus rank counters.

    Uses the pointerless wavelet matrix layout of Claude, Navarro and Ordonez (2015): the nodes of
    each level are contiguous, with all zero branches before all one branches.
    """

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self._levels = []
        for level in reversed(range((alphabet - 1).bit_length())):
            bits = (symbols >> level & 1).astype(bool)
            self._levels.append((level, BitVector(bits)))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        self._leaf_starts = self._descend(
            np.arange(alphabet), np.zeros(alphabet, np.int64)
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before its position.

        ``positions`` may also be 2-D, with one column of positions per symbol.
        """
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for level, bits in self._levels:
            rank1 = bits.rank(positions)
            rank0 = positions - rank1
            positions = rank0 + (symbols >> level & 1) * (bits.zeros + rank1 - rank0)
        return positions


class FMIndex:
    """Stores the Burrows-Wheeler transform of a set of texts in a wavelet tree, with an LCP array.

    The texts are the slices of ``symbols`` delimited by ``bounds``. Symbols must be at least 1 and
    less than ``alphabet``. A text flagged in ``doubled`` counts as two identical texts, at a cost
    of one bit per symbol. Neither the texts nor their suffix array are retained.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        bounds: np.ndarray,
        alphabet: int,
        doubled: np.ndarray,
    ):
        text = np.insert(symbols.astype(np.int32), bounds[1:], 0)
        suffixes, rank_levels = _build_suffix_array(text)
        self._size = len(text)
        self._smaller = counts_to_offsets(np.bincount(text, minlength=alphabet))
        self._transform = WaveletTree(text[suffixes - 1], alphabet)
        self._doubled = BitVector(np.repeat(doubled, np.diff(bounds) + 1)[suffixes])
        # Entry i is the longest common prefix (LCP) length of suffixes i - 1 and i. The sentinels
        # at both ends are smaller than any length.
        self._common = np.concatenate(
            [[-1], _build_lcp_array(suffixes, rank_levels), [-1]]
        )
        self._common = self._common.astype(np.min_scalar_type(-self._common.max() - 2))
        self._previous_less = _previous_less(self._common)
        self._next_less = self._size - _previous_less(self._common[::-1])[::-1]

    def matching_statistics(
        self, symbols: np.ndarray, bounds: np.ndarray, min_count: int = 1
    ) -> np.ndarray:
        """For each position in the query texts, return the length of the longest match starting
        there that occurs at least ``min_count`` times in the index.

        Runs a vectorized backward search over all texts. When a match can't be extended by the
        preceding symbol, it is shortened to the parent LCP interval and retried (Ohlebusch, Gog
        and Kuegel, 2010), so each text takes at most two steps per symbol.
        """
        match_lengths = np.zeros(len(symbols), np.int32)
        non_empty = np.flatnonzero(np.diff(bounds))
        start = bounds[non_empty]
        pos = bounds[non_empty + 1] - 1
        interval = np.repeat([[0], [self._size]], len(pos), axis=1)
        length = np.zeros(len(pos), np.int32)
        while len(pos):
            symbol = symbols[pos].astype(np.int64)
            extended = self._smaller[symbol] + self._transform.rank(symbol, interval)
            weighted_low, weighted_high = extended + self._doubled.rank(extended)
            is_match = weighted_high - weighted_low >= min_count
            retry = np.flatnonzero(~is_match & (length > 0))
            interval = np.where(is_match, extended, interval)
            length += is_match
            match_lengths[pos] = length
            pos -= 1
            pos[retry] += 1
            interval[:, retry], length[retry] = self._enclosing(*interval[:, retry])
            active = pos >= start
            start = start[active]
            pos = pos[active]
            interval = interval[:, active]
            length = length[active]
        return match_lengths

    def _enclosing(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        boundary = np.where(self._common[low] >= self._common[high], low, high)
        length = np.maximum(self._common[boundary], 0)
        parent_interval = np.stack(
            [self._previous_less[boundary], self._next_less[boundary]]
        )
        return np.where(length > 0, parent_interval, [[0], [self._size]]), length


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build the suffix array by prefix doubling, with the ranks for prefix lengths 1, 2, 4, ...

    Each zero terminator is treated as a unique symbol so that matches never cross text boundaries.
    """
    is_terminator = text == 0
    keys = np.where(is_terminator, np.cumsum(is_terminator) - is_terminator.sum(), text)
    suffixes = np.arange(len(text))
    tied = np.arange(len(text))
    ranks = np.zeros(len(text), np.int32)
    rank_levels = []
    while len(tied):
        order = np.argsort(keys)
        keys = keys[order]
        tied_suffixes = suffixes[tied[order]]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffixes[tied] = tied_suffixes
        ranks[tied_suffixes] = np.maximum.accumulate(tied * is_group_start[:-1])
        still_tied = ~(is_group_start[:-1] & is_group_start[1:])
        tied = tied[still_tied]
        tied_suffixes = tied_suffixes[still_tied]
        keys = (
            ranks[tied_suffixes].astype(np.int64) << 32
            | ranks[tied_suffixes + (1 << len(rank_levels))]
        )
        rank_levels.append(ranks.copy())
    return suffixes, rank_levels


def _build_lcp_array(suffixes: np.ndarray, rank_levels: list[np.ndarray]) -> np.ndarray:
    lcp = np.zeros(len(suffixes) - 1, np.int64)
    for level, ranks in reversed(list(enumerate(rank_levels[:-1]))):
        lcp += (
            ranks.take(suffixes[:-1] + lcp) == ranks.take(suffixes[1:] + lcp)
        ) << level
    return lcp


def _previous_less(values: np.ndarray) -> np.ndarray:
    """For each positive value, find the index of the previous smaller value by pointer jumping."""
    pointers = np.arange(-1, len(values) - 1, dtype=np.int32)
    pending = np.flatnonzero(values > 0)
    while len(pending):
        targets = pointers[pending]
        unresolved = np.flatnonzero(values.take(targets) >= values.take(pending))
        pending = pending[unresolved]
        pointers[pending] = pointers[targets[unresolved]]
    return pointers


def find_covered_intervals(
    match_lengths: np.ndarray, bounds: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping matches of at least ``min_length`` into (text index, start, end) arrays."""
    starts = np.flatnonzero(match_lengths >= min_length)
    ends = starts + match_lengths[starts]
    is_interval_start = starts >= np.append(0, ends)[:-1]
    starts = starts[is_interval_start]
    ends = ends[np.roll(is_interval_start, -1)]
    text_idx = np.searchsorted(bounds, starts, "right") - 1
    return text_idx, starts - bounds[text_idx], ends - bounds[text_idx]
