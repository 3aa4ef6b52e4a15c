"""Tests for Order MinHash and banded alignment against brute-force pairwise edit distances."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridetrace.llm import queries
from ridetrace.llm.class_links import ClassLinker
from ridetrace.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from ridetrace.llm.order_minhash import (
    OrderMinHash,
    bounded_edit_distance,
    shingle_sequences,
    is_within_edit_distance,
)
from tests.building import values
from tests.llm.corpora import (
    LONG_DOC_WORD_COUNT,
    EDGE_CASE_DOCUMENTS,
    documents,
    brute_force_components,
    random_words,
)

SEQUENCES = st.lists(st.integers(0, 2), min_size=1, max_size=30).map(np.array)


def edit_distance(left, right) -> int:
    indices = row = np.arange(len(right) + 1)
    for i, item in enumerate(left, 1):
        row = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (right != item)))
        row = np.minimum.accumulate(row - indices) + indices
    return row[-1]


def make_shingles(*texts: list[str]) -> list[np.ndarray]:
    return list(shingle_sequences(pa.array([" ".join(words) for words in texts]), 5))


def apply_random_edits(words: list[str], num_edits: int, seed: int) -> list[str]:
    rng, words = random.Random(seed), list(words)
    for edit in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [f"new{seed}x{edit}"] * rng.randrange(2)
    return words


@settings(max_examples=300, deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_banded_alignment_matches_exact_edit_distance(left, right):
    distance = edit_distance(left, right)
    assert is_within_edit_distance(left, right, distance) and is_within_edit_distance(
        left, right, distance + 7
    )
    assert not is_within_edit_distance(left, right, distance - 1)
    assert bounded_edit_distance(left, right, 9) == min(distance, 10)


def test_sketches_are_sensitive_to_order_and_repetition():
    passages = [random_words(seed, 100) for seed in range(10)]
    forwards = sum(passages, [])
    backwards = sum(passages[::-1], [])
    shingles = make_shingles(
        forwards, apply_random_edits(forwards, 9, 0), backwards, forwards * 3
    )
    baseline, *variants = OrderMinHash(bands=400, picks=4, seed=0).buckets(shingles)
    edited_rate, reordered_rate, repeated_rate = (
        (baseline == variant).mean() for variant in variants
    )
    assert edited_rate > 0.6 and reordered_rate < 0.05 and repeated_rate < 0.05


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(bands=8, picks=1, tile_rows=7)]
)
def test_clusters_match_brute_force(spark, similarity):
    edit_chain = [random_words(0, 150)]
    for step in range(15):
        edit_chain.append(apply_random_edits(edit_chain[-1], 3, step))
    template = random_words(1, 100)
    texts = edit_chain + [
        apply_random_edits(random_words(2, 200), seed % 12, seed) for seed in range(30)
    ]
    texts += [
        template + apply_random_edits(random_words(10 + seed // 2, 40), 2, seed)
        for seed in range(40)
    ]
    texts += [
        random_words(3, 104),
        random_words(3, 84),
        random_words(4, 104),
        random_words(4, 83),
    ]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(make_shingles(*texts)), 2)
        if np.isin(left, right).any()
        and 5 * edit_distance(left, right) <= max(len(left), len(right))
    ]
    components = brute_force_components(range(len(texts)), edges)
    docs = documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    )
    assert values(cluster_near_duplicates(docs, similarity)) == [
        (doc_id, root, doc_id == root) for doc_id, root in components.items()
    ]
    assert [components[doc_id] for doc_id in range(86, 90)] == [86, 86, 88, 89]


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    long_doc = random_words(0, LONG_DOC_WORD_COUNT)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (5, " ".join(long_doc)),
        (6, "\n".join(apply_random_edits(long_doc, 300, 0))),
    ]
    rows += [(7, "A  TEXT without an id"), (8, "two words"), (9, "two other")]
    docs = documents(spark, rows, root="mine", doc="mine", row="mine")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and deduped_df.subtract(docs).isEmpty()
    assert [row[0] for row in values(deduped_df, "doc_id")] == [
        5,
        7,
        8,
        9,
        1000,
        1003,
        1003,
        1004,
    ]


def make_swapped_half_texts(num_copies: int) -> list[list[str]]:
    """Return near-duplicates of a text, then near-duplicates of it with its halves swapped."""
    first = random_words(0, 150)
    second = random_words(1, 150)
    base_texts = [first + second] * num_copies + [second + first] * num_copies
    return [
        [*apply_random_edits(words, 2, seed), f"copy{seed}"]
        for seed, words in enumerate(base_texts)
    ]


def test_non_matching_clusters_need_one_alignment_per_text():
    shingles = make_shingles(*make_swapped_half_texts(1000))
    linker = ClassLinker(shingles[:1000], np.zeros(1000, int), 0.8)
    candidates = np.arange(1000)
    assert not [
        match
        for probe in shingles[1000:]
        for match in linker.links(probe, 1, candidates)
    ]
    assert linker.alignments == 2001
    assert [len(list(linker.links(shingles[5], 1, candidates))) for _ in range(2)] == [
        1,
        0,
    ]


def test_swapped_halves_form_separate_clusters(spark):
    docs = documents(
        spark, list(enumerate(map(" ".join, make_swapped_half_texts(150))))
    )
    clusters_df = cluster_near_duplicates(
        docs, SimilarityConfig(bands=8, picks=1, tile_rows=64)
    )
    assert values(clusters_df) == [
        (n, n // 150 * 150, n % 150 == 0) for n in range(300)
    ]


def test_clusters_edge_case_rows_and_extreme_ids(spark):
    max_id = 2**63 - 1
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (max_id, "a text without an id"),
        (None, "alone"),
        (-max_id - 1, ""),
    ]
    assert values(
        cluster_near_duplicates(documents(spark, rows, class_id="clash"))
    ) == [
        (None, None, True),
        (None, max_id, False),
        (-max_id - 1, -max_id - 1, True),
        *[(doc_id, -max_id - 1, False) for doc_id in (1000, 1001, 1002)],
        *[(1003, 1003, True)] * 3,
        (1004, 1004, True),
        (max_id, max_id, True),
    ]


def test_sample_clusters_agree_with_jaccard_similarity(spark, tiny_dir):
    shingles = {}
    for doc_id, text in values(
        queries.read(spark, tiny_dir, "documents"), "doc_id", "text"
    ):
        words = text.encode().lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }
    cluster_ids = dict(
        values(queries.document_duplicates(spark, tiny_dir), "doc_id", "class_id")
    )
    scored_pairs = [
        (
            len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]),
            cluster_ids[a] == cluster_ids[b],
        )
        for a, b in combinations(shingles, 2)
    ]
    assert {
        same_cluster for jaccard, same_cluster in scored_pairs if jaccard >= 0.8
    } == {True}
    assert {
        same_cluster for jaccard, same_cluster in scored_pairs if jaccard < 0.4
    } == {False}


def test_handles_empty_input(spark):
    assert not drop_near_duplicates(documents(spark, [])).collect()
