"""Near-duplicate embedding detection using an exact range join with pivot-based partitioning.

For unit vectors, a minimum cosine similarity is equivalent to a maximum Euclidean distance. Each
vector is assigned to its home cell, the Voronoi cell of its nearest pivot. By the triangle
inequality, it can only match a vector in another cell if it lies within that distance of the cell
boundary, so it is replicated there only in that case. Each cell is then joined independently, with
its home vectors (residents) as the build side and the replicas (visitors) as the probe side. Cells
emit link counts and a spanning forest rather than all matching pairs. Oversized cells are
recursively repartitioned with their own pivots for as long as that reduces their size.

Vectors within half the maximum distance of a pivot form its *core*. The triangle inequality
guarantees that they all match each other, so a dense cluster of near-duplicates is counted without
pairwise comparisons.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetrace.llm.components import connected_components, find_component_roots
from ridetrace.llm.frames import (
    salt_skewed_cells,
    salted_join,
    stored,
    stores_only_its_result,
)
from ridetrace.llm.tasks import Columns, apply_batched_udf, cogroup_cells
from ridetrace.llm.vectors import as_matrix, group_by_length, select_valid_vectors
from ridetrace.operators.frames import union_all

_BLOCK_ROWS = 256
_ROUNDING_TOLERANCE = 1e-6
_SAMPLE_PER_PIVOT = 8
_UNREACHABLE_DISTANCE = 1e12

# For cells of up to this many shards, pairwise comparison is cheaper than repartitioning.
_SMALL_SHARD_COUNT = 4

# Maximum number of probe rows a task streams per build row it holds in memory.
_PROBE_ROWS_PER_BUILD_ROW = 8

# Values of k for bounding the distance to a cell, by comparing its pivot with the mean of a
# vector's k nearest pivots.
_RIVAL_PIVOT_COUNTS = (1, 3)

_POINT_COLUMNS = ("id", "copies", "vector")
_CELL_PIVOTS_SCHEMA = (
    "cell struct<label: string, length: int, path: string>, pivots array<array<double>>"
)


@stores_only_its_result
def link_near_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    within: str | None = None,
    cell_rows: int = 2048,
    max_pivots: int = 4096,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each input row.

    Two vectors are linked if their double-precision cosine similarity is at least ``min_cosine``
    and they have the same value in the ``within`` column, if given. The smallest id in each
    connected component is its ``component_id`` and is the one marked as ``kept``.

    Identical vectors are deduplicated before the join. Each partitioning step selects up to
    ``max_pivots`` pivots, sampling eight vectors per pivot. Cells that still exceed ``cell_rows``
    are split into shards that are joined with each other, and shards with many probe rows are
    replicated. None of this affects the result.

    Rows filtered out by ``select_valid_vectors`` have no links and are kept. Vectors of different
    lengths are never linked. Rows with the same id share a result. Other columns are ignored.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be from -1 to 1")
    vectors = select_valid_vectors(embeddings, embeddings[within] if within else None)
    hashes = (
        F.xxhash64(F.lit(name), "label", "vector").alias(name)
        for name in ("high", "low")
    )
    vectors = vectors.withColumn("content", F.struct(*hashes))
    space = F.struct("label", F.size("vector").alias("length")).alias("space")
    points = vectors.groupBy("content", space, "vector").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")
    )
    points = stored(points, "distinct-vectors")

    partitioner = _PivotPartitioner(sqrt(2 - 2 * min_cosine), cell_rows, max_pivots)
    joined = stored(
        _similarity_join(partitioner.visits(points), min_cosine, cell_rows), "forest"
    )
    edges = joined.filter("id != to").selectExpr(
        "struct(id) AS node", "struct(to AS id) AS other"
    )
    roots = connected_components(edges).selectExpr("node.id", "root.id AS root")
    link_counts = joined.groupBy("id").agg(F.sum("links").alias("links"))

    results = points.join(link_counts.join(roots, "id"), "id", "left").selectExpr(
        "content",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(root, id) AS root",
    )
    members = vectors.select("vec_id", "content")
    linked = salted_join(
        members, results.filter("n_links > 0"), "content", spread_by="vec_id"
    )
    rows = embeddings.select(F.col("vec_id").cast("bigint")).join(
        linked, "vec_id", "left"
    )
    return rows.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(root, vec_id) AS component_id",
        "coalesce(root = vec_id, true) AS kept",
    )


@dataclass(frozen=True)
class _PivotPartitioner:
    """Partitions vectors into cells and replicates each to the cells that may contain a match."""

    radius: float
    cell_rows: int
    max_pivots: int

    def visits(self, points: DataFrame) -> DataFrame:
        """Return one row per point and assigned leaf ``cell``. ``at_home`` is false on replicas."""
        leaf_dfs = []
        assignments = self._first_visits(points)
        while True:
            cell_stats = (
                assignments.filter("at_home")
                .groupBy("cell")
                .agg(
                    F.count("*").alias("residents"),
                    F.min("id").alias("first_id"),
                    F.sum("copies").alias("all_copies"),
                    F.expr(
                        f"NOT any(is_core) AND count(*) > {_SMALL_SHARD_COUNT * self.cell_rows}"
                        " AND (count(*) > 0.75 * max(parent_residents)) IS NOT TRUE AS is_divided"
                    ),
                )
            )
            cell_stats = stored(cell_stats, "cell-sizes")
            assignments = salted_join(assignments, cell_stats, "cell", spread_by="id")
            leaf_dfs.append(assignments.filter("NOT is_divided"))
            if cell_stats.filter("is_divided").isEmpty():
                return union_all(leaf_dfs)
            assignments = self._visits_within(assignments.filter("is_divided"))

    def _pivots_for(self, row_count: Column) -> Column:
        return F.least(F.ceil(row_count * 2 / self.cell_rows), F.lit(self.max_pivots))

    def _first_visits(self, points: DataFrame) -> DataFrame:
        """Assign points to top-level cells. Each space uses a prefix of one shared pivot list."""
        spaces = points.groupBy("space").agg(
            self._pivots_for(F.count("*")).alias("pivots")
        )
        n_pivots = spaces.agg(F.max("pivots")).first()[0] or 0
        sample = (
            points.orderBy("content")
            .limit(_SAMPLE_PER_PIVOT * n_pivots)
            .select("vector")
        )
        pivots = _select_pivots(
            sample.toArrow()[0].combine_chunks(), n_pivots, self.radius
        )
        find_cells = partial(_find_candidate_cells, pivots, self.radius)
        candidates = salted_join(
            points.drop("content"), spaces, "space", spread_by="id"
        ).select(
            F.col("space").withField("path", F.lit("")).alias("cell"),
            F.lit(True).alias("at_home"),
            F.lit(None).cast("bigint").alias("residents"),
            *_POINT_COLUMNS,
            apply_batched_udf(find_cells, "array<int>", "vector", "pivots").alias(
                "cells"
            ),
        )
        return _explode_cell_assignments(candidates)

    def _visits_within(self, assignments: DataFrame) -> DataFrame:
        """Split each cell into subcells using pivots selected from its home vectors.

        A cell's pivots are replicated to each of its salt buckets.
        """
        n_pivots = self._pivots_for(F.col("residents"))
        is_sampled = (
            F.pmod(F.xxhash64("id", "cell"), "residents") < _SAMPLE_PER_PIVOT * n_pivots
        )
        sample = assignments.filter(
            F.col("at_home") & (is_sampled | F.expr("id = first_id"))
        )
        build_side_flag = F.lit(False).alias("visitor")
        sample = sample.select(
            "cell", build_side_flag, "vector", n_pivots.alias("wanted")
        )
        pivots = cogroup_cells(
            sample, partial(_select_cell_pivots, self.radius), _CELL_PIVOTS_SCHEMA
        )
        pivots = stored(pivots, "pivots").select("*", build_side_flag)

        members = assignments.select("cell", "at_home", "residents", *_POINT_COLUMNS)
        rows = union_all([members.withColumn("visitor", F.lit(True)), pivots])
        rows_per_bucket = _PROBE_ROWS_PER_BUILD_ROW * self.cell_rows
        rows = salt_skewed_cells(
            rows.withColumn("parent", F.col("cell")), rows_per_bucket, "id"
        )
        ddl = ", ".join(map(" ".join, [*members.dtypes, ("cells", "array<int>")]))
        return _explode_cell_assignments(
            cogroup_cells(rows, partial(_assign_subcells, self.radius), ddl)
        )


def _select_cell_pivots(
    radius: float, sample: pa.RecordBatch, _: Iterator
) -> Iterator[Columns]:
    pivots = _select_pivots(sample["vector"], sample["wanted"][0].as_py(), radius)
    yield sample["cell"].take([0]), [pivots]


def _assign_subcells(
    radius: float, chosen: pa.RecordBatch, members: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    pivots = list(as_matrix(chosen["pivots"].flatten()))
    for batch in members:
        pivot_counts = pa.repeat(len(pivots), len(batch))
        cells = _find_candidate_cells(
            pivots, radius, batch["vector"], pivot_counts, batch["at_home"]
        )
        yield *batch.select(
            ["parent", "at_home", "residents", *_POINT_COLUMNS]
        ).columns, cells


def _explode_cell_assignments(candidates: DataFrame) -> DataFrame:
    """Explode ``cells`` into one row per subcell of ``cell``. The home subcell, if any, is last."""
    path = F.concat_ws("/", "cell.path", "number")
    return (
        stored(candidates, "cells")
        .withColumn("number", F.explode("cells"))
        .select(
            F.col("cell").withField("path", path).alias("cell"),
            F.expr("at_home AND number = element_at(cells, -1) AS at_home"),
            F.expr("number % 2 = 0 AS is_core"),
            F.col("residents").alias("parent_residents"),
            *_POINT_COLUMNS,
        )
    )


def _similarity_join(
    assignments: DataFrame, min_cosine: float, cell_rows: int
) -> DataFrame:
    """Join within each cell, returning edges (``id``, ``to``) with partial ``links`` counts."""
    core_edges = assignments.filter("at_home AND is_core AND all_copies > copies")
    core_edges = core_edges.selectExpr(
        "id", "first_id AS to", "all_copies - copies AS links"
    )

    n_shards = F.ceil(F.col("residents") / cell_rows)
    home_shard = F.when(F.col("at_home"), F.pmod(F.xxhash64("id"), n_shards))
    first_shard = F.coalesce(F.when(F.col("is_core"), home_shard), F.lit(0))
    shard = F.explode(F.sequence(first_shard, F.coalesce(home_shard, n_shards - 1)))
    sharded = assignments.withColumn("shard", shard).select(
        F.struct("cell.*", "shard").alias("cell"),
        (~F.col("shard").eqNullSafe(home_shard)).alias("visitor"),
        *("is_core", *_POINT_COLUMNS),
    )
    salted = salt_skewed_cells(
        sharded, _PROBE_ROWS_PER_BUILD_ROW * cell_rows, spread_by="id"
    )
    ddl = "id bigint, to bigint, links bigint"
    return cogroup_cells(salted, partial(_join_cell, min_cosine), ddl).union(core_edges)


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _select_pivots(
    sample: pa.Array, max_pivots: int, radius: float
) -> list[np.ndarray]:
    """Greedily cluster ``sample`` and return the centroids, largest cluster first.

    Clustering ensures that a dense group of near-duplicates gets a single pivot.
    """
    clusters = []
    for _, matrix in group_by_length(sample):
        normalized = _l2_normalize(matrix)
        pending = np.ones(len(matrix), bool)
        while pending.any() and len(clusters) < max_pivots:
            near = pending & (
                _squared_distances(normalized, normalized[[pending.argmax()]])[:, 0]
                <= radius**2
            )
            near[pending.argmax()] = True
            clusters.append((near.sum(), normalized[near].mean(axis=0)))
            pending &= ~near
    return [
        centroid for _, centroid in sorted(clusters, key=lambda cluster: -cluster[0])
    ]


def _find_candidate_cells(
    pivots: list[np.ndarray],
    radius: float,
    vectors: pa.Array,
    used: pa.Array,
    at_home: pa.Array | None = None,
) -> pa.Array:
    """For each vector, list the lower-numbered cells that may contain a match, then its home cell.

    Only the first ``used`` pivots are considered. Pivot p has core cell 2p and outer cell 2p + 1.
    A vector that isn't ``at_home`` is never on the build side, so it must also probe the
    higher-numbered cells.
    """
    cells: list = [None] * len(vectors)
    is_home = [True] * len(vectors) if at_home is None else at_home.to_pylist()
    for indices, matrix in group_by_length(vectors):
        # Any point is a valid pivot, so pivots of another length are truncated or tiled to fit.
        centres = np.array([np.resize(pivot, matrix.shape[1]) for pivot in pivots])
        for start in range(0, len(indices), _BLOCK_ROWS):
            block = slice(start, start + _BLOCK_ROWS)
            sq_dists = _squared_distances(_l2_normalize(matrix[block]), centres)
            is_unused = np.arange(len(centres)) >= used.to_numpy()[indices[block], None]
            sq_dists[is_unused] = _UNREACHABLE_DISTANCE
            near = nearby_cell_mask(sq_dists, centres, radius)
            near = np.stack(
                [
                    near & (np.sqrt(sq_dists) <= 1.5 * radius + _ROUNDING_TOLERANCE),
                    near,
                ],
                axis=2,
            )
            is_outer = np.sqrt(sq_dists.min(axis=1)) > radius / 2 - _ROUNDING_TOLERANCE
            home_cells = 2 * sq_dists.argmin(axis=1) + is_outer
            for index, mask, home_cell in zip(
                indices[block], near, home_cells.tolist()
            ):
                if is_home[index]:
                    cells[index] = [
                        *np.flatnonzero(mask.ravel()[:home_cell]).tolist(),
                        home_cell,
                    ]
                else:
                    cells[index] = np.flatnonzero(mask).tolist()
    return pa.array(cells, pa.list_(pa.int32()))


def nearby_cell_mask(
    sq_dists: np.ndarray, centres: np.ndarray, radius: float
) -> np.ndarray:
    """Return a mask of the cells that may be within ``radius`` of each vector.

    ``sq_dists`` holds the squared distances from the vectors to ``centres``. For any point in a
    cell, the squared distance to its pivot is at most its mean squared distance to any other set
    of pivots. In Euclidean space this defines a half-space, whose distance is known exactly.
    """
    distances = np.sqrt(sq_dists)
    near = (
        distances - distances.min(axis=1, keepdims=True)
        <= 2 * radius + _ROUNDING_TOLERANCE
    )
    for k in (k for k in _RIVAL_PIVOT_COUNTS if k < len(centres)):
        nearest = np.argpartition(sq_dists, k - 1, axis=1)[:, :k]
        excess = sq_dists - np.take_along_axis(sq_dists, nearest, axis=1).mean(
            axis=1, keepdims=True
        )
        pivot_dists = np.sqrt(
            _squared_distances(centres[nearest].mean(axis=1), centres)
        )
        near &= excess <= 2 * radius * pivot_dists + _ROUNDING_TOLERANCE
    return near


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    sq_dists = (
        (points**2).sum(axis=1)[:, None]
        + (centres**2).sum(axis=1)
        - 2 * points @ centres.T
    )
    return np.maximum(sq_dists, 0)


def _join_cell(
    min_cosine: float, residents: pa.RecordBatch, visitors: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield (id, root id, link count) for each point and build-side component it links to."""
    ids = residents["id"].to_numpy()
    copies = residents["copies"].to_numpy()
    normalized = _l2_normalize(as_matrix(residents["vector"]))
    roots = np.arange(len(ids))
    link_counts = np.zeros(len(ids), np.int64)
    # Self-join the build side only in the first salt bucket, and never for a core cell.
    skip_self_join = (
        residents["is_core"][0].as_py() or residents["cell"][0]["lane"].as_py() > 0
    )
    n_to_compare = 0 if skip_self_join else len(ids)
    for start in range(0, n_to_compare, _BLOCK_ROWS):
        end = start + _BLOCK_ROWS
        is_linked = np.tril(
            normalized[start:end] @ normalized[:end].T >= min_cosine, start - 1
        )
        link_counts[start:end] += is_linked @ copies[:end]
        link_counts[:end] += copies[start:end] @ is_linked
        row_idx, col_idx = np.nonzero(is_linked)
        roots = find_component_roots(len(ids), roots[row_idx + start], roots[col_idx])[
            roots
        ]

    for batch in visitors:
        for start in range(0, len(batch), _BLOCK_ROWS):
            block = batch[start : start + _BLOCK_ROWS]
            probe_idx, build_idx = np.nonzero(
                _l2_normalize(as_matrix(block["vector"])) @ normalized.T >= min_cosine
            )
            np.add.at(link_counts, build_idx, block["copies"].to_numpy()[probe_idx])
            edge_keys, edge_idx = np.unique(
                probe_idx * len(ids) + roots[build_idx], return_inverse=True
            )
            probe_counts = np.bincount(edge_idx, copies[build_idx]).astype(np.int64)
            yield block["id"].take(edge_keys // len(ids)), ids[
                edge_keys % len(ids)
            ], probe_counts
    yield ids[link_counts > 0], ids[roots[link_counts > 0]], link_counts[
        link_counts > 0
    ]
