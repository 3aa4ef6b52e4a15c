"""Approximate nearest neighbour search using stable projections and a kd-tree (Sun et al., 2014).

Vectors are projected onto a few Gaussian random directions. For any two vectors, the ratio of
squared projected distance to squared true distance follows a chi-square distribution. A search
scans the leaves of a kd-tree over the projections, nearest first, and verifies candidates against
the original vectors. It terminates once any point closer than the current k-th neighbour would
already have been found with the requested confidence.

The top levels of the tree partition the vectors into regions, and each task builds the subtree for
its region. A query searches its home region first, then probes only the regions that the
early-termination test cannot prune.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, lgamma, log, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetrace.llm.frames import (
    salt_skewed_cells,
    salted_join,
    stored,
    stores_only_its_result,
)
from ridetrace.llm.kd_tree import KDTree, required_depth
from ridetrace.llm.tasks import (
    Columns,
    apply_batched_udf,
    matrix_to_list_array,
    cogroup_cells,
)
from ridetrace.llm.vectors import as_matrix, group_by_length, select_valid_vectors

_LEAF_SIZE = 128
_QUERY_BLOCK = 128
_SAMPLE_PER_REGION = 64
_ROUNDING_TOLERANCE = 1e-9


@stores_only_its_result
def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 10,
    confidence: float = 0.98,
    projections: int = 32,
    shard_rows: int = 16_384,
    max_sample: int = 100_000,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. The output has
    ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. The score is the exact Euclidean
    distance in double precision, with ties broken by the smaller id. Each true neighbour is found
    with probability at least ``confidence``; at 1 the search is exact. More ``projections`` tighten
    the termination test, so fewer vectors are verified at the same confidence.

    Only the top of the tree is fitted on a sample, of at most ``max_sample`` vectors. Every vector
    is indexed, and a region larger than ``shard_rows`` (e.g. due to duplicates) is sharded by id.
    A shard probed by more than ``shard_rows`` queries is replicated, and the queries are split
    across the replicas.

    A query never matches its own id or a vector of a different dimension, and returns fewer than
    ``k`` rows if there are too few candidates. See ``select_valid_vectors`` for how null, invalid
    and duplicate rows are handled.
    """
    if k < 1 or not 0 < confidence <= 1:
        raise ValueError("k must be positive, and confidence above 0 and at most 1")
    searcher = _ShardSearcher(
        k, projections, sqrt(chi_square_quantile(confidence, projections)), seed
    )
    points = select_valid_vectors(embeddings)
    valid_queries = select_valid_vectors(queries)
    depth = required_depth(points.count(), shard_rows // 2)
    sample = points.orderBy(F.xxhash64(F.lit(seed), "vec_id"))
    sample = sample.limit(min(max_sample, _SAMPLE_PER_REGION << depth))

    def project(vectors: pa.Array) -> pa.Array:
        return matrix_to_list_array(searcher.project(vectors))

    sample = sample.select(
        apply_batched_udf(project, "array<double>", "vector")
    ).toArrow()
    top_tree = KDTree(
        sample[0].combine_chunks().flatten().to_numpy().reshape(-1, projections), depth
    )

    def assign_region(vectors: pa.Array) -> pa.Array:
        return pa.array(top_tree.leaf_of(searcher.project(vectors)), pa.int32())

    def find_candidate_regions(vectors: pa.Array, radii: pa.Array) -> pa.Array:
        projected = searcher.project(vectors)
        cutoffs = searcher.reach(projected, radii.fill_null(np.inf).to_numpy())
        distances = (
            top_tree.distances_to_leaves(point[None])[0] for point in projected
        )
        regions = [
            np.flatnonzero(leaf_distances <= cutoff)
            for leaf_distances, cutoff in zip(distances, cutoffs)
        ]
        return pa.array(regions, pa.list_(pa.int64())).cast(pa.list_(pa.int32()))

    home_region = _region_key(apply_batched_udf(assign_region, "int", "vector"))
    points = stored(points.select("vec_id", "vector", home_region), "regions")
    shard_counts = points.groupBy("region").agg(
        F.ceil(F.count("*") / shard_rows).alias("shards")
    )
    home_shard = F.pmod(F.xxhash64("vec_id"), F.col("shards"))
    indexed_points = salted_join(
        points, shard_counts, "region", spread_by="vec_id"
    ).withColumn("shard", home_shard)
    indexed_points = stored(indexed_points, "index")

    def search_shards(probes: DataFrame) -> DataFrame:
        rows = indexed_points.withColumn("visitor", F.lit(False)).unionByName(
            probes.withColumn("visitor", F.lit(True)), allowMissingColumns=True
        )
        cell = F.struct("region.*", "shard").alias("cell")
        rows = rows.select(cell, "visitor", "vec_id", "vector", "radius")
        rows = salt_skewed_cells(rows, shard_rows, spread_by="vec_id")
        return cogroup_cells(
            rows, searcher, "query_id bigint, vec_id bigint, score double"
        )

    valid_queries = stored(
        valid_queries.select("vec_id", "vector", home_region), "queries"
    )
    home_probes = salted_join(
        valid_queries, shard_counts, "region", spread_by="vec_id"
    ).withColumn("shard", home_shard)
    home_results = stored(
        search_shards(home_probes.withColumn("radius", F.lit(None).cast("double"))),
        "first-finds",
    )

    radii = home_results.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") == k, F.max("score")).alias("radius")
    )
    extra_probes = valid_queries.withColumnRenamed("region", "home").join(
        radii, "vec_id", "left"
    )
    candidate_regions = apply_batched_udf(
        find_candidate_regions, "array<int>", "vector", "radius"
    )
    extra_probes = stored(extra_probes.withColumn("open", candidate_regions), "visits")
    extra_probes = extra_probes.withColumn("open", F.explode("open"))
    extra_probes = salted_join(
        extra_probes.select("*", _region_key(F.col("open"))),
        shard_counts,
        "region",
        "vec_id",
    )
    extra_probes = extra_probes.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )
    extra_probes = extra_probes.filter(
        (F.col("region") != F.col("home")) | (F.col("shard") != home_shard)
    )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = home_results.unionByName(search_shards(extra_probes)).withColumn(
        "rank", rank
    )
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _region_key(leaf: Column) -> Column:
    return F.struct(F.size("vector").alias("length"), leaf.alias("leaf")).alias(
        "region"
    )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the chi-square quantile (inverse CDF) at ``probability``, computed by bisection."""
    if probability >= 1:
        return float(np.finfo(np.float32).max)
    low, high = 0.0, 4.0 * degrees_of_freedom + 200
    for _ in range(60):
        half_mid = (low + high) / 4
        powers = (degrees_of_freedom / 2 + term for term in range(int(high) + 50))
        cdf = sum(
            exp(power * log(half_mid) - half_mid - lgamma(power + 1))
            for power in powers
        )
        low, high = (2 * half_mid, high) if cdf < probability else (low, 2 * half_mid)
    return high


class _Points(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray
    projected: np.ndarray


class _Leaves(NamedTuple):
    """A tree's points grouped by leaf. Short leaves are padded with NaN points that never match."""

    tree: KDTree
    numbers: np.ndarray
    projected: np.ndarray

    @classmethod
    def of(cls, tree: KDTree, projected: np.ndarray) -> "_Leaves":
        sizes = np.array([len(leaf) for leaf in tree.leaves])
        indices = np.full((len(sizes), sizes.max()), -1)
        indices[np.arange(sizes.max()) < sizes[:, None]] = np.concatenate(tree.leaves)
        return cls(
            tree, indices, np.where(indices[:, :, None] < 0, np.nan, projected[indices])
        )


@dataclass(frozen=True)
class _ShardSearcher:
    """Searches the vectors of one shard for a stream of query batches."""

    k: int
    projections: int
    stretch: float
    seed: int

    def project(self, vectors: pa.Array) -> np.ndarray:
        projected = np.empty((len(vectors), self.projections))
        for indices, matrix in group_by_length(vectors):
            shape = matrix.shape[1], self.projections
            projected[indices] = matrix @ np.random.default_rng(
                self.seed
            ).standard_normal(shape)
        return projected

    def reach(self, projected: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return each query's projected-distance cutoff for the chi-square termination test."""
        return self.stretch * radii + _ROUNDING_TOLERANCE * np.abs(projected).max(
            axis=1
        )

    def __call__(
        self, index_rows: pa.RecordBatch, query_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        points = self._points(index_rows)
        tree = KDTree(points.projected, required_depth(len(index_rows), _LEAF_SIZE))
        leaves = _Leaves.of(tree, points.projected)
        for batch in query_batches:
            for start in range(0, len(batch), _QUERY_BLOCK):
                block = batch[start : start + _QUERY_BLOCK]
                radii = block["radius"].fill_null(np.inf).to_numpy().copy()
                yield self._walk(leaves, points, self._points(block), radii)

    def _points(self, rows: pa.RecordBatch) -> _Points:
        vectors = rows["vector"]
        return _Points(
            rows["vec_id"].to_numpy(), as_matrix(vectors), self.project(vectors)
        )

    def _walk(
        self, leaves: _Leaves, points: _Points, query_points: _Points, radii: np.ndarray
    ) -> Columns:
        """Scan leaves nearest first for all queries in lockstep, until each passes its cutoff."""
        leaf_distances = leaves.tree.distances_to_leaves(query_points.projected)
        queries = np.empty(0, np.intp)
        neighbours = np.empty(0, np.intp)
        scores = np.empty(0)
        for next_leaf in np.argsort(leaf_distances, axis=1).T:
            cutoffs = self.reach(query_points.projected, radii)
            active = np.flatnonzero(
                leaf_distances[np.arange(len(next_leaf)), next_leaf] <= cutoffs
            )
            if not len(active):
                break
            diffs = leaves.projected.take(next_leaf[active], axis=0)
            diffs -= query_points.projected[active, None]
            is_candidate = (
                np.sqrt(np.einsum("qpa,qpa->qp", diffs, diffs)) <= cutoffs[active, None]
            )
            members = leaves.numbers[next_leaf[active]]
            is_candidate &= query_points.ids[active, None] != points.ids[members]
            query_idx = np.repeat(active, is_candidate.sum(axis=1))
            point_idx = members[is_candidate]
            distances = _paired_distances(
                query_points.vectors, query_idx, points.vectors, point_idx
            )

            in_radius = distances <= radii[query_idx]
            queries = np.append(queries, query_idx[in_radius])
            neighbours = np.append(neighbours, point_idx[in_radius])
            scores = np.append(scores, distances[in_radius])
            order = np.lexsort((points.ids[neighbours], scores, queries))
            ranks = np.arange(len(order)) - np.searchsorted(
                queries[order], queries[order]
            )
            kth = order[ranks == self.k - 1]
            top_k = order[ranks < self.k]
            radii[queries[kth]] = scores[kth]
            queries = queries[top_k]
            neighbours = neighbours[top_k]
            scores = scores[top_k]
        return query_points.ids[queries], points.ids[neighbours], scores


def _paired_distances(
    matrix: np.ndarray,
    rows: np.ndarray,
    other_matrix: np.ndarray,
    other_rows: np.ndarray,
) -> np.ndarray:
    diffs = matrix.take(rows, axis=0)
    diffs -= other_matrix.take(other_rows, axis=0)
    return np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
