"""Tests for hard-negative mining against a brute-force ranking in integer arithmetic."""

from math import floor

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ridetrace import specs
from ridetrace.llm import queries
from ridetrace.llm.hard_negatives import (
    MiningConfig,
    mine_hard_negatives,
    pack_sort_key,
    triplets,
)
from tests.building import values
from tests.comparing import assert_same_rows, run_sql_on
from tests.llm.corpora import EDGE_CASE_VECTORS, embeddings, random_vectors

LONGS = st.integers(-(2**63), 2**63 - 1) | st.integers(-2, 2)


def reference_triplets(
    rows: dict[int, tuple], anchors, config: MiningConfig
) -> list[tuple]:
    quantized = {
        n: [floor(config.scale * float(x)) for x in vector]
        for n, (vector, _) in rows.items()
    }
    results = []
    for anchor in anchors:
        dot_products = {
            n: sum(x * y for x, y in zip(quantized[anchor], quantized[n])) for n in rows
        }
        scores = {
            n: min(max(product, -(2**63)), 2**63 - 1)
            for n, product in dot_products.items()
        }
        ranking = sorted(rows.keys() - {anchor}, key=lambda n: (-scores[n], n))
        negatives = [n for n in ranking if rows[n][1] != rows[anchor][1]]
        for positive in [n for n in ranking if n not in negatives][: config.positives]:
            pos_score = scores[positive]
            hard_negatives = [
                n
                for n in negatives
                if config.min_percent * pos_score <= 100 * scores[n] <= 100 * pos_score
            ]
            ranked = enumerate(hard_negatives[: config.negatives], 1)
            results += [
                (anchor, positive, rank, n, pos_score, scores[n]) for rank, n in ranked
            ]
    return sorted(results)


@given(st.lists(st.tuples(LONGS, LONGS, LONGS, st.booleans())))
def test_sort_key_orders_by_anchor_score_desc_negative_flag_and_id(pairs):
    expected = sorted(pairs, key=lambda pair: (pair[0], -pair[1], pair[3], pair[2]))
    assert sorted(pairs, key=lambda pair: pack_sort_key(*pair)) == expected


def test_score_window_is_inclusive_and_stops_at_negative_limit():
    negatives = [(101, 1), (100, 2), (90, 3), (85, 4), (68, 5), (67, 6)]
    keys = [pack_sort_key(0, score, vec_id, True) for score, vec_id in negatives]
    keys += [
        pack_sort_key(0, 100, 8, False),
        pack_sort_key(0, 85, 9, False),
        pack_sort_key(1, 80, 7, True),
    ]
    assert list(triplets(MiningConfig(negatives=2), sorted(keys))) == [
        (0, 8, 1, 2, 100, 100),
        (0, 8, 2, 3, 100, 90),
        (0, 9, 1, 4, 85, 85),
        (0, 9, 2, 5, 85, 68),
    ]


@pytest.mark.parametrize(
    "mining", [MiningConfig(), MiningConfig(2, 7, 50, scale=2, block_rows=20)]
)
def test_triplets_match_reference_with_ties_skew_and_edge_cases(spark, mining):
    vectors = [
        *random_vectors(0, 200, 4),
        *[[1.0, 0.5, 0.0, -0.5]] * 100,
        [3.0],
        [0.1] * 6,
    ]
    vectors += [
        [2.0**19, 1.0],
        [2.0**19, 0.5],
        [2.0**19, 2.0],
        [2.0**100] * 4,
        [-(2.0**90)] * 4,
    ]
    rows = [*enumerate(vectors, -7), *EDGE_CASE_VECTORS]
    labels = [None if i % 17 == 16 else "abc"[i % 5 % 3] for i in range(len(rows))]
    df = embeddings(
        spark, rows + rows[:9], label=labels + labels[:9], score="mine", cell="mine"
    )
    valid_rows = {
        vec_id: (vector, label)
        for (vec_id, vector), label in zip(rows, labels)
        if label and vec_id not in (2000, 2003, 2004, 2005, None)
    }
    anchors = [vec_id for vec_id in valid_rows if vec_id % 10 == 0 or vec_id > 290]
    result_df = mine_hard_negatives(
        df, df.filter("vec_id % 10 = 0 OR vec_id > 290"), mining
    )
    assert values(result_df) == reference_triplets(valid_rows, anchors, mining)


def test_sample_triplets_match_reference_sql(spark, small_dir):
    df = queries.read(spark, small_dir, "embeddings")
    tables = {"labelled_vectors": df.toArrow()}
    expected = run_sql_on(tables, specs.build_query("training_triplets"))
    assert expected.num_rows
    assert_same_rows(queries.training_triplets(df).toArrow(), expected)


def test_handles_empty_input(spark):
    empty_df = embeddings(spark, [], label=[])
    result_df = mine_hard_negatives(empty_df, empty_df)
    assert result_df.columns[:4] == ["anchor_id", "positive_id", "rank", "negative_id"]
    assert not result_df.collect()
