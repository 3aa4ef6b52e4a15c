"""Connected components using partition-local union-find.

Nodes are hash-partitioned, and each partition receives the edges incident to its nodes. It
contracts each local component into a two-level star: every node points to the component's smallest
node in its own partition, which in turn points to the smallest overall. This limits skew, as no
node accumulates more edges than one partition holds, regardless of component size. Iterations
repeat until convergence.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetrace.llm.frames import stored
from ridetrace.llm.tasks import Columns, map_slices, matrix_to_list_array, cogroup_cells
from ridetrace.llm.words import mix_hash64

_EDGES_PER_PARTITION = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the smallest node in its connected component as ``root``.

    ``edges`` has the columns ``node`` and ``other``, both structs of non-null integers. It is
    read twice.
    """
    dtype = edges.schema["node"].dataType.simpleString()
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    parts = max(parallelism, ceil(edges.count() / _EDGES_PER_PARTITION))
    ddl = f"node {dtype}, other {dtype}, root {dtype}, parts array<int>, own boolean, changed boolean"
    stars = map_slices(
        edges.select("node", "other"), partial(_contract_edges, parts, -1), ddl
    )

    def contract_partition(
        batch: pa.RecordBatch, _: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        yield _contract_edges(
            parts, batch["cell"][0]["part"].as_py(), batch["node"], batch["other"]
        )

    while True:
        routed = stars.filter("node != other").withColumn(
            "part", F.explode(F.array_distinct("parts"))
        )
        routed = routed.selectExpr(
            "struct(part) AS cell", "false AS visitor", "node", "other"
        )
        stars = stored(cogroup_cells(routed, contract_partition, ddl), "stars")
        if stars.filter("changed").isEmpty():
            return stars.filter("own").select("node", "root")


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's component, given edges ``src`` to ``dst``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _contract_edges(
    parts: int, part: int, nodes: pa.Array, others: pa.Array
) -> Columns:
    endpoints = pa.concat_arrays([nodes, others.cast(nodes.type)])
    keys = np.column_stack([field.to_numpy() for field in endpoints.flatten()]).astype(
        np.int64
    )
    unique_keys, first_idx, node_idx = np.unique(
        keys, axis=0, return_index=True, return_inverse=True
    )
    lower, higher = np.sort(node_idx.reshape(2, -1), axis=0)
    roots = find_component_roots(len(unique_keys), lower, higher)

    part_ids = (mix_hash64(unique_keys.sum(axis=1).view(np.uint64)) % parts).astype(
        np.int32
    )
    _, hubs, hub_idx = np.unique(
        roots * parts + part_ids, return_index=True, return_inverse=True
    )
    parents = np.where(hubs[hub_idx] == np.arange(len(roots)), roots, hubs[hub_idx])
    unique_nodes = endpoints.take(first_idx)
    return (
        unique_nodes,
        unique_nodes.take(parents),
        unique_nodes.take(roots),
        matrix_to_list_array(np.column_stack([part_ids, part_ids[parents]])),
        part_ids == part,
        np.full(len(roots), (parents[higher] != lower).any()),
    )
