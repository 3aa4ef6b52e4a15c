"""Tests for the FM-index and substring deduplication, against brute force."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridetrace import specs
from ridetrace.llm import queries
from ridetrace.llm.fm_index import FMIndex, WaveletTree
from ridetrace.llm.substring_dedup import remove_repeated_passages
from ridetrace.llm.words import WORD_PATTERN, counts_to_offsets
from tests.comparing import assert_same_rows, run_sql_on
from tests.llm.corpora import (
    LONG_DOC_WORD_COUNT,
    EDGE_CASE_DOCUMENTS,
    documents,
    random_words,
)


def texts_strategy(alphabet_size: int):
    return st.lists(
        st.lists(st.integers(1, alphabet_size), max_size=25), min_size=1, max_size=5
    )


def flatten_texts(texts) -> tuple[np.ndarray, np.ndarray]:
    return np.array(sum(texts, []), np.int32), counts_to_offsets(
        [len(text) for text in texts]
    )


@pytest.mark.parametrize("size", [1, 63, 64, 200])
def test_wavelet_tree_rank(size):
    symbols = np.random.default_rng(size).integers(11, size=size)
    query_symbols, positions = np.divmod(np.arange(11 * (size + 1)), size + 1)
    expected = [
        (symbols[:position] == symbol).sum()
        for symbol, position in zip(query_symbols, positions)
    ]
    assert WaveletTree(symbols, 11).rank(query_symbols, positions).tolist() == expected


@settings(deadline=None)
@given(texts_strategy(3), texts_strategy(4), st.integers(1, 3))
def test_matching_statistics(indexed_texts, query_texts, min_count):
    substring_counts = Counter(
        tuple(text[start:end])
        for text in indexed_texts + indexed_texts[1::2]
        for end in range(len(text) + 1)
        for start in range(end)
    )
    expected = [
        sum(
            substring_counts[tuple(text[start:end])] >= min_count
            for end in range(start + 1, len(text) + 1)
        )
        for text in query_texts + indexed_texts
        for start in range(len(text))
    ]
    index = FMIndex(
        *flatten_texts(indexed_texts),
        alphabet=5,
        doubled=np.arange(len(indexed_texts)) % 2 == 1
    )
    assert (
        index.matching_statistics(
            *flatten_texts(query_texts + indexed_texts), min_count
        ).tolist()
        == expected
    )


def brute_force_dedup(rows, window: int) -> Counter:
    words_by_row = {row: re.findall(WORD_PATTERN, row[1] or "") for row in rows}

    def get_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    ngram_counts = Counter(
        ngram for words in words_by_row.values() for ngram in get_ngrams(words)
    )
    results = Counter()
    for row in rows:
        starts = [
            start
            for start, ngram in enumerate(get_ngrams(words_by_row[row]))
            if ngram_counts[ngram] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        deduped_text = " ".join(
            word
            for pos, word in enumerate(words_by_row[row])
            if pos not in removed_positions
        )
        results[
            row[0], deduped_text, len(words_by_row[row]), frozenset(removed_positions)
        ] += 1
    return results


def collect_dedup_results(deduped_df) -> Counter:
    results = Counter()
    for row in deduped_df.collect():
        removed_positions = frozenset(
            pos for span in row.removed_spans for pos in range(*span)
        )
        assert len(removed_positions) == row.n_removed
        results[row.doc_id, row.text, row.n_words, removed_positions] += 1
    return results


@pytest.mark.parametrize(("window", "crowded"), [(1, 4096), (8, 4096), (8, 2)])
def test_small_vocabulary_with_and_without_hot_anchors(spark, window, crowded):
    rows = [
        (n, " \n"[n % 2].join(random_words(n, 3 * n, 3))) for n in range(40)
    ] + EDGE_CASE_DOCUMENTS
    deduped_df = remove_repeated_passages(documents(spark, rows), window, crowded)
    assert collect_dedup_results(deduped_df) == brute_force_dedup(rows, window)


def test_duplicate_passages_at_and_below_window_size(spark):
    long_doc = random_words(0, LONG_DOC_WORD_COUNT)
    at_window = random_words(1, 35)
    below_window = random_words(2, 34)
    texts = [
        long_doc,
        random_words(3, 9) + long_doc[-60:],
        at_window + random_words(4, 50) + below_window,
        below_window + random_words(5, 50) + at_window + random_words(6, 5),
        random_words(7, 40) * 2,
        ["again"] * 36,
        ["once"] * 35,
        *[random_words(8, 100)] * 30,
    ]
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    docs_df = documents(
        spark, rows, n_words="clash", spans="mine", doc="mine", cut="mine"
    )
    deduped_df = remove_repeated_passages(docs_df, 35)
    assert collect_dedup_results(
        deduped_df.filter("spans = doc AND doc = cut")
    ) == brute_force_dedup(rows, 35)


def test_empty_input(spark):
    assert not remove_repeated_passages(documents(spark, [])).collect()


def test_sample_documents_match_reference_sql(spark, tiny_dir):
    tables = {"documents": queries.read(spark, tiny_dir, "documents").toArrow()}
    expected = run_sql_on(tables, specs.build_query("repeated_passages"))
    assert_same_rows(queries.repeated_passages(spark, tiny_dir).toArrow(), expected)
