"""Tests for nearest neighbour search and the embedding range join, against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridetrace import specs
from ridetrace.llm import queries
from ridetrace.llm.embedding_dedup import link_near_duplicates, nearby_cell_mask
from ridetrace.llm.frames import salt_skewed_cells
from ridetrace.llm.kd_tree import KDTree
from ridetrace.llm.neighbours import chi_square_quantile, nearest_neighbours
from tests.building import values
from tests.comparing import assert_same_rows, run_sql_on
from tests.llm.corpora import EDGE_CASE_VECTORS, embeddings, random_vectors


def exact_neighbours(rows, query_ids, k: int) -> list[tuple]:
    vectors = {vec_id: np.array(vector, np.float64) for vec_id, vector in rows}
    neighbours = []
    for query_id in query_ids:
        candidate_ids = (
            n
            for n in vectors
            if n != query_id and len(vectors[n]) == len(vectors[query_id])
        )
        nearest = sorted(
            (np.linalg.norm(vectors[n] - vectors[query_id]), n) for n in candidate_ids
        )[:k]
        neighbours += [
            (query_id, rank, n, pytest.approx(distance))
            for rank, (distance, n) in enumerate(nearest, 1)
        ]
    return neighbours


def recall(actual, expected) -> float:
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


@pytest.mark.parametrize(
    ("degrees", "quantile"), [(1, 3.8415), (2, 5.9915), (16, 26.2962)]
)
def test_chi_square_quantile_matches_reference_values(degrees, quantile):
    assert chi_square_quantile(0.95, degrees) == pytest.approx(quantile, abs=1e-4)


def test_leaf_distance_is_lower_bound_on_point_distance():
    points = random_vectors(0, 300, 3)
    query_points = random_vectors(1, 20, 3)
    tree = KDTree(points, depth=5)
    leaf_ids = tree.leaf_of(points)
    assert all(
        (leaf_ids[members] == leaf_id).all()
        for leaf_id, members in enumerate(tree.leaves)
    )
    distances = np.linalg.norm(query_points[:, None] - points, axis=2)
    assert (
        tree.distances_to_leaves(query_points)[:, leaf_ids] <= distances + 1e-6
    ).all()


def test_full_confidence_is_exact_with_ties_duplicates_and_edge_cases(spark):
    vectors = [
        *random_vectors(0, 200, 4).round() + 0.5,
        *[[9.0] * 4] * 100,
        [1.0, 2.0],
        [2.0, 2.0],
    ]
    rows = list(enumerate(vectors))
    embeddings_df = embeddings(
        spark, rows + rows[:9] + EDGE_CASE_VECTORS, vector="mine", rank="mine"
    )
    query_df = embeddings_df.filter("vec_id % 20 = 0 OR vec_id >= 2000")
    neighbours_df = nearest_neighbours(
        embeddings_df, query_df, k=5, confidence=1, projections=3, shard_rows=32
    )
    assert values(neighbours_df) == exact_neighbours(rows, range(0, 302, 20), 5)


def test_queries_exceeding_shard_capacity_are_split_across_replicas(spark):
    rows = list(enumerate(random_vectors(0, 150, 12)))
    embeddings_df = embeddings(spark, rows)
    neighbours_df = nearest_neighbours(
        embeddings_df, embeddings_df, k=3, confidence=1, shard_rows=40
    )
    assert values(neighbours_df) == exact_neighbours(rows, range(150), 3)


def test_recall_across_shards(spark):
    rows = list(enumerate(random_vectors(0, 3000, 32)))
    embeddings_df = embeddings(spark, rows)
    actual = values(
        nearest_neighbours(
            embeddings_df, embeddings_df.filter("vec_id % 50 = 0"), shard_rows=1000
        )
    )
    assert len(actual) == 600
    assert recall(actual, exact_neighbours(rows, range(0, 3000, 50), 10)) >= 0.95


def test_recall_on_sample_embeddings(spark, small_dir):
    rows = values(queries.read(spark, small_dir, "embeddings"), "vec_id", "embedding")
    expected = exact_neighbours(
        rows, [vec_id for vec_id, _ in rows if vec_id % 100 == 0], 10
    )
    assert (
        recall(values(queries.embedding_neighbours(spark, small_dir)), expected) >= 0.9
    )


@pytest.mark.parametrize("sizes", [(16, 4096), (2048, 4096), (8, 4)], ids=str)
def test_near_duplicates_across_cell_boundaries_match_brute_force(spark, sizes):
    dense_cluster = 5 + random_vectors(1, 250, 3) / 3
    vectors = [
        *random_vectors(0, 500, 3),
        *dense_cluster,
        *[[1.0, 2.0, 3.0]] * 90,
        [1.0, 1.0],
        [7.0, 7.0],
    ]
    rows = [*enumerate(vectors), *EDGE_CASE_VECTORS[:-1]]
    labels = [None if i % 10 == 9 else "ab"[i % 7 == 0] for i in range(len(rows))]
    embeddings_df = embeddings(spark, rows, label=labels, copies="mine", kept="clash")
    expected = run_sql_on(
        {"embeddings": embeddings_df.toArrow()},
        specs.build_query("embedding_duplicates"),
    )
    assert_same_rows(
        link_near_duplicates(embeddings_df, 0.98, "label", *sizes).toArrow(), expected
    )


@pytest.mark.parametrize(("length", "radius"), [(3, 0.2), (8, 0.6), (24, 1.0)])
def test_cell_pruning_has_no_false_negatives(length, radius):
    points = random_vectors(0, 1500, length).astype(np.float64)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    sq_distances = np.maximum(2 - 2 * points @ points.T, 0)
    pivot_sq_distances, (left_idx, right_idx) = sq_distances[:, :60], np.nonzero(
        sq_distances <= radius**2
    )
    assert len(left_idx) > 2 * len(points)
    assert nearby_cell_mask(pivot_sq_distances, points[:60], radius)[
        left_idx, pivot_sq_distances.argmin(axis=1)[right_idx]
    ].all()


def test_salting_skewed_cell_splits_probe_rows_and_replicates_build_rows(spark):
    df = spark.range(3000).selectExpr("id", "struct(id % 100 = 0 AS quiet) AS cell")
    salted_df = salt_skewed_cells(
        df.selectExpr("*", "id >= 10 AS visitor"), 300, spread_by="id"
    )
    sizes_df = salted_df.groupBy("cell").agg(
        F.count_if("visitor").alias("visitors"), F.count("*")
    )
    *salted_cells, unsalted_cell = values(sizes_df)
    assert unsalted_cell == ((True, 0), 29, 30)
    assert (
        len(salted_cells) == 10
        and sum(probe_count for _, probe_count, _ in salted_cells) == 2961
    )
    assert all(
        probe_count < 400 and row_count == probe_count + 9
        for _, probe_count, row_count in salted_cells
    )


def test_duplicate_and_null_ids_without_labels(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [5.0, 0.1]), (None, [1.0, 0.0])]
    actual = values(link_near_duplicates(embeddings(spark, rows)))
    assert actual == [(None, 0, None, True), *[(1, 1, 1, True)] * 2, (2, 1, 1, False)]


def test_empty_inputs(spark):
    empty_df = embeddings(spark, [])
    assert not nearest_neighbours(empty_df, embeddings(spark, [(1, [1.0])])).collect()
    assert not nearest_neighbours(embeddings(spark, [(1, [1.0])]), empty_df).collect()
    assert not link_near_duplicates(empty_df).collect()
