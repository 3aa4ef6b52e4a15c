"""Tests for periodic run detection against a brute-force search of all periods and positions."""

import re
from hashlib import sha256
from itertools import groupby, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridetrace.llm.periodic_runs import (
    RunThresholds,
    collapse_periodic_runs,
    scan_diagonals,
    find_periodic_runs,
)
from ridetrace.llm.queries import periodic_run_report
from ridetrace.llm.words import WORD_PATTERN, TokenizedTexts
from tests.building import values
from tests.llm.corpora import (
    LONG_DOC_WORD_COUNT,
    EDGE_CASE_DOCUMENTS,
    documents,
    random_words,
)

# Nested repetitions, each of which may be truncated partway through its last repeat.
NESTED_REPEATS = st.recursive(
    st.text("abc", min_size=1, max_size=4),
    lambda inner: st.builds(
        lambda parts, repeats, trim: ("".join(parts) * repeats)[: -trim or None][:400],
        st.lists(inner, min_size=1, max_size=3),
        st.integers(1, 8),
        st.integers(0, 3),
    ),
    max_leaves=6,
)
LIMITS = st.builds(RunThresholds, st.integers(1, 14), st.integers(3, 5))


def reference_runs(words, thresholds: RunThresholds = RunThresholds()) -> list[tuple]:
    periods = {}
    for lag in range(1, len(words) // thresholds.min_repeats + 1):
        start = 0
        for is_match, group in groupby(
            left == right for left, right in zip(words, words[lag:])
        ):
            group_len = len(list(group))
            if is_match and group_len + lag >= max(
                thresholds.min_words, thresholds.min_repeats * lag
            ):
                periods.setdefault((start, group_len + lag), lag)
            start += group_len
    return sorted(
        ((*span, lag) for span, lag in periods.items()), key=lambda run: run[::2]
    )


def reference_report(words: list[str]) -> tuple:
    runs = reference_runs(words)
    removed = {
        pos for start, length, lag in runs for pos in range(start + lag, start + length)
    }
    collapsed_text = " ".join(
        word for pos, word in enumerate(words) if pos not in removed
    )
    runs_csv = "".join("%d,%d,%d\n" % run for run in runs)
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    longest_stats = (*longest, 1000 * longest[1] // longest[2]) if runs else [None] * 4
    return (
        len(runs),
        *longest_stats,
        *(sha256(text.encode()).hexdigest() for text in (runs_csv, collapsed_text)),
    )


def detect_runs(texts, thresholds: RunThresholds = RunThresholds()) -> list[tuple]:
    words = TokenizedTexts(pa.array([" ".join(text) for text in texts], pa.string()))
    return list(map(tuple, find_periodic_runs(words, thresholds).tolist()))


@settings(max_examples=300, deadline=None)
@given(st.lists(NESTED_REPEATS, max_size=3), LIMITS)
def test_finds_all_nested_runs_within_document_boundaries(texts, thresholds):
    expected, offset = [], 0
    for text in texts:
        expected += [
            (start + offset, *rest) for start, *rest in reference_runs(text, thresholds)
        ]
        offset += len(text)
    assert detect_runs(texts, thresholds) == expected


def test_finds_short_binary_periods_when_all_contexts_collide():
    for pattern in product("ab", repeat=9):
        words = pattern * 3 + pattern[:2]
        thresholds = RunThresholds(3, 3)
        runs = scan_diagonals(words, [0] * len(words), thresholds)
        assert sorted(runs) == sorted(reference_runs(words, thresholds))


def test_emits_runs_in_order_of_end_position():
    words = list("aaaaaab" * 4)
    runs = scan_diagonals(words, words, RunThresholds())
    assert list(runs) == [(0, 6, 1), (7, 6, 1), (14, 6, 1), (21, 6, 1), (0, 28, 7)]


@pytest.mark.parametrize("period", [1, 7, LONG_DOC_WORD_COUNT // 4])
def test_detects_very_long_run(period):
    words = (
        (random_words(0, period) * LONG_DOC_WORD_COUNT)[:LONG_DOC_WORD_COUNT]
        if period < 9
        else random_words(0, period) * 4
    )
    assert detect_runs([["start", *words, "end"]]) == [(1, LONG_DOC_WORD_COUNT, period)]


class ReadCountingSequence(list):
    reads = 0

    def __getitem__(self, place):
        self.reads += 1
        return super().__getitem__(place)


@pytest.mark.parametrize("root", ["a", "abc", "aab"])
def test_scans_repeated_long_runs_in_linear_time(root):
    run = root * (6000 // len(root))
    text = f"{run}x{run}y{run}"
    words = ReadCountingSequence(text)
    contexts = [text[end - 4 : end + 1] for end in range(len(text))]
    runs = list(scan_diagonals(words, contexts, RunThresholds()))
    assert runs == [(6001 * i, 6000, len(root)) for i in range(3)]
    assert words.reads < 20 * len(text)


@pytest.mark.parametrize("limits", [RunThresholds(), RunThresholds(3, 3)], ids=str)
def test_finds_nested_runs_at_any_start_and_end_offset(limits):
    text = ("a" * 7 + "b" + "ca" * 5) * 6
    for start, length in product(range(18), range(50, 91)):
        substring = text[start : start + length]
        assert detect_runs([substring], limits) == reference_runs(substring, limits)


def test_report_matches_reference_with_edge_case_rows(spark):
    texts = [
        "a a a a a",
        "a\ta a\na a a",
        "x y x y x y x",
        "x y " * 4,
        "A a " * 3,
        "é " * 9 + "e",
    ]
    texts += ["a a a a a a b " * 4, "a " * 8 + "b a " * 3 + "b", "a " * 6 + "b " * 6]
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    expected = [
        (doc_id, *reference_report(re.findall(WORD_PATTERN, text or "")))
        for doc_id, text in rows
    ]
    report_df = periodic_run_report(documents(spark, rows, runs="mine", longest="mine"))
    assert sorted(values(report_df), key=repr) == sorted(expected, key=repr)
    assert {dtype for _, dtype in report_df.dtypes[:6]} == {"bigint"}


def test_preserves_input_columns_unless_names_conflict(spark):
    docs = documents(
        spark, [(1, "so " + "on and " * 5 + "on")], runs="clash", row="r", found="f"
    )
    (row,) = collapse_periodic_runs(docs).collect()
    assert tuple(row) == (1, "so on and", [(1, 11, 2)], "r", "f", 12)
    assert not collapse_periodic_runs(docs.limit(0)).collect()


def test_rejects_min_repeats_of_two():
    with pytest.raises(ValueError):
        RunThresholds(min_repeats=2)
