"""Detects periodic runs (tandem repeats) of words in a text and collapses each to one period.

A run of period q is a diagonal in the text's self-alignment: consecutive words each equal the word
q positions earlier. Diagonals are tracked online, and only matching ones are kept in memory.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetrace.llm.frames import unpack_row
from ridetrace.llm.tasks import apply_batched_udf, to_list_array
from ridetrace.llm.words import RollingHash, TokenizedTexts, find_true_runs

_RUN_FIELDS = ("start", "length", "period")
_RESULT_TYPE = (
    "struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>,"
    " kept: binary>"
)


@dataclass(frozen=True)
class RunThresholds:
    """Minimum size of a run: at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 3:
            raise ValueError("A run must repeat its period at least three times")

    def matches_needed(self, lag: int) -> int:
        """Return how many consecutive words must equal the word ``lag`` positions earlier."""
        return max(self.min_words, self.min_repeats * lag) - lag

    @property
    def fewest_matches(self) -> int:
        """The minimum of ``matches_needed`` over all lags."""
        return min(map(self.matches_needed, range(1, max(self.min_words, 1) + 1)))


def collapse_periodic_runs(
    docs: DataFrame, limits: RunThresholds = RunThresholds()
) -> DataFrame:
    """Collapse each periodic run in ``text`` to one period, and add ``n_words`` and ``runs``.

    A run is a maximal span of words with smallest period q that meets ``limits``. ``runs`` lists
    the ``start`` (a 0-based word index), ``length`` and ``period`` of each, sorted by start and
    then period; runs may overlap or nest. A word is removed if it falls in any run after that run's
    first period. The remaining words are joined with single spaces.

    Words are compared byte for byte. A null, empty or blank text has no runs and becomes empty.
    Long texts are scanned in full, using memory linear in their length. Rows are processed
    independently with no shuffle, so ids may be null or duplicated. Other columns pass through
    unless their names collide with an output column.
    """
    result = apply_batched_udf(
        partial(_collapse_runs_batch, limits),
        _RESULT_TYPE,
        F.col("text").cast("binary"),
    )
    rows = docs.select(F.struct("*").alias("row"), result.alias("found"))
    collapsed_text = F.col("found.kept").cast("string")
    return unpack_row(
        rows,
        text=collapsed_text,
        n_words=F.col("found.n_words"),
        runs=F.col("found.runs"),
    )


def _collapse_runs_batch(limits: RunThresholds, texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    starts, lengths, periods = find_periodic_runs(words, limits).T
    run_bounds = np.searchsorted(starts, words.bounds)
    relative_starts = starts - np.repeat(words.bounds[:-1], np.diff(run_bounds))
    runs = pa.StructArray.from_arrays(
        list(map(pa.array, (relative_starts, lengths, periods))), _RUN_FIELDS
    )
    kept_indices = np.flatnonzero(
        ~_coverage_mask(len(words), starts + periods, starts + lengths)
    )
    collapsed = words.joined(
        kept_indices, np.searchsorted(kept_indices, words.bounds)
    ).cast(pa.binary())
    columns = [pa.array(words.counts), to_list_array(run_bounds, runs), collapsed]
    return pa.StructArray.from_arrays(columns, ["n_words", "runs", "kept"])


def find_periodic_runs(words: TokenizedTexts, limits: RunThresholds) -> np.ndarray:
    """Return one (start, length, period) row per run, with words indexed across the whole batch.

    A diagonal needs at least ``fewest_matches`` matches, so each word is keyed by the hash of the
    n-gram of that size ending at it. Only spans in which those n-grams repeat are scanned.
    """
    ngram_size, all_runs = limits.fewest_matches, []
    if len(words) > ngram_size:
        ngram_hashes = np.zeros(len(words), np.uint64)
        ngram_hashes[ngram_size - 1 :] = RollingHash(words.hashes()).sliding(ngram_size)
        ngram_hashes += words.owners().view(np.uint64)
        ends = np.flatnonzero(pd.Index(ngram_hashes).duplicated(keep=False)) + 1
        is_repeated = _coverage_mask(len(words), np.maximum(ends - ngram_size, 0), ends)
        positions = np.flatnonzero(is_repeated)
        token_ids = np.zeros(len(words), np.int32)
        token_ids[positions] = (
            words.strings().take(positions).dictionary_encode().indices
        )
        for span_start, span_end in zip(
            *(bounds.tolist() for bounds in find_true_runs(is_repeated, words.bounds))
        ):
            if span_end - span_start > ngram_size:
                span = (
                    token_ids[span_start:span_end].tolist(),
                    ngram_hashes[span_start:span_end].tolist(),
                )
                runs = scan_diagonals(*span, limits)
                all_runs += [
                    (span_start + start, period, length)
                    for start, length, period in runs
                ]
    return np.array(sorted(all_runs), np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def scan_diagonals(
    words: Sequence[int], ngram_hashes: Sequence[int], limits: RunThresholds
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, length and period of each run as soon as it ends.

    Each earlier occurrence of a word, nearest first, increments the match count for its lag. Inside
    a run, no lag greater than the run's period is activated, and any such lag that still needs more
    than a full period of matches is suspended. This keeps the scan linear on long runs. Neither
    optimisation misses a longer run: in each period after its second, it passes a word that no
    shorter run has reached yet, where its lag is activated and its earlier matches are counted.
    """
    occurrences: dict[int, list[int]] = defaultdict(list)
    active: dict[int, int] = {}
    suspended: dict[int, tuple[int, int]] = {}
    min_matches = [
        limits.matches_needed(lag)
        for lag in range(len(words) // limits.min_repeats + 1)
    ]
    for pos, (word, ngram_hash) in enumerate([*zip(words, ngram_hashes), (None, None)]):
        next_active, max_lag = {}, len(min_matches) - 1
        for prev_pos in reversed(occurrences[ngram_hash]):
            lag = pos - prev_pos
            if lag > max_lag:
                break
            if words[prev_pos] == word:
                next_active[lag] = (
                    active.get(lag)
                    or _count_preceding_matches(words, pos, lag, suspended)
                ) + 1
                if next_active[lag] >= min_matches[lag]:
                    max_lag = lag
        # Lags are in ascending order, so a run is seen before any multiples of its period.
        emitted_lengths = set()
        for lag, matches in active.items():
            if words[pos - lag] != word:
                if matches >= min_matches[lag] and matches + lag not in emitted_lengths:
                    emitted_lengths.add(matches + lag)
                    yield pos - matches - lag, matches + lag, lag
            elif lag > max_lag and matches + lag < min_matches[lag]:
                suspended[lag] = pos, matches
            else:
                next_active[lag] = matches + 1
        active = next_active
        occurrences[ngram_hash].append(pos)


def _count_preceding_matches(
    words: Sequence[int], pos: int, lag: int, suspended: dict[int, tuple[int, int]]
) -> int:
    """Count a diagonal's consecutive matches before ``pos``, reusing any count saved on suspension."""
    suspended_at, saved_matches = suspended.pop(lag, (lag, 0))
    start = pos
    while start > suspended_at and words[start - 1] == words[start - 1 - lag]:
        start -= 1
    return pos - start + (saved_matches if start == suspended_at else 0)


def _coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any [start, end) range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0
