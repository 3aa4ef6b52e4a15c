"""Graph algorithms as iterative joins, checkpointed to limit recomputation after executor loss."""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetrace.operators.frames import union_all
from ridetrace.session import checkpoint

_PASSES_BY_ID = 4
_PASSES_PER_CHECKPOINT = 5


def connected_components(
    nodes: DataFrame, edges: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Label each ``node`` with its ``component`` (the smallest node in it) and component ``size``.

    ``edges`` are undirected and link ``node`` to ``other`` within each ``group_by`` group. Uses
    randomised contraction (Boegeholz, Brand and Todor, 2020): every node merges into the neighbour
    with the smallest hash. The graph shrinks by a constant fraction per iteration, even for a path
    graph, and the neighbours of a high-degree node are only aggregated, never collected into a list.
    """
    mappings = []
    for iteration in count():
        symmetric_edges = edges.filter("node != other").selectExpr(
            *group_by, "stack(2, node, other, other, node) AS (node, other)"
        )
        edges = checkpoint(symmetric_edges.distinct())
        if edges.isEmpty():
            break
        mapping = edges.groupBy("node", *group_by).agg(
            F.expr(_merge_target_expr(iteration)).alias("target")
        )
        edges = _relabel_nodes(
            _relabel_nodes(edges, mapping, "node", group_by), mapping, "other", group_by
        )
        mappings.append(mapping)

    # Compose the mappings from the last and smallest, so the full node table is joined only once.
    labels = nodes.select(*group_by, F.col("node").alias("member"), "node")
    if mappings:
        composed = reduce(
            lambda acc, mapping: _relabel_nodes(mapping, acc, "target", group_by),
            mappings[::-1],
        )
        labels = checkpoint(_relabel_nodes(labels, composed, "node", group_by))
    components = labels.groupBy("node", *group_by).agg(
        F.min("member").alias("component"), F.count("*").alias("size")
    )
    return labels.join(components, ["node", *group_by]).select(
        *group_by, F.col("member").alias("node"), "component", "size"
    )


def _merge_target_expr(iteration: int) -> str:
    """Build the SQL expression for a node's merge target: the minimum of it and its neighbours.

    Early iterations compare by ID, which collapses stars. Later ones compare by hash.
    """
    if iteration < _PASSES_BY_ID:
        return "least(node, min(other))"
    min_neighbour = f"min_by(other, xxhash64({iteration}, other))"
    return f"IF(xxhash64({iteration}, {min_neighbour}) < xxhash64({iteration}, node), {min_neighbour}, node)"


def _relabel_nodes(
    df: DataFrame, mapping: DataFrame, node_column: str, group_by: Sequence[str]
) -> DataFrame:
    lookup_df = mapping.selectExpr(
        *group_by, f"node AS {node_column}", "target AS moved_to"
    )
    joined_df = df.join(lookup_df, [node_column, *group_by], "left")
    return joined_df.withColumn(node_column, F.coalesce("moved_to", node_column)).drop(
        "moved_to"
    )


def compute_hop_counts(memberships: DataFrame) -> DataFrame:
    """Compute the minimum ``hops`` from each ``source`` to every other reachable ``node``.

    Nodes are one hop apart if they share a ``hub`` in ``memberships``. Runs a breadth-first search
    from all sources at once, traversing through hubs to avoid materializing each hub's node pairs.
    """
    memberships = memberships.select("node", "hub").distinct()
    shared_hubs = memberships.groupBy("hub").count().filter("count > 1")
    memberships = checkpoint(memberships.join(shared_hubs, "hub", "left_semi"))
    levels = [memberships.selectExpr("node AS source", "node", "0 AS hops").distinct()]
    for hops in count(1):
        hubs = levels[-1].join(memberships, "node").select("source", "hub").distinct()
        reached = hubs.join(memberships, "hub").select(
            "source", "node", F.lit(hops).alias("hops")
        )
        # The graph is undirected, so any neighbour already visited is in the last two levels.
        candidates = union_all([*levels[-2:], reached]).groupBy("source", "node")
        levels.append(
            checkpoint(
                candidates.agg(F.min("hops").alias("hops")).filter(f"hops = {hops}")
            )
        )
        if levels[-1].isEmpty():
            break
    return union_all(levels[1:])


def page_rank(edges: DataFrame, passes: int = 20, damping: float = 0.85) -> DataFrame:
    """Compute each ``node``'s ``outflow`` and PageRank ``score``.

    ``edges`` has the columns ``source``, ``target`` and ``weight``. In each iteration, rank that
    doesn't flow along an edge is redistributed uniformly (teleportation), and that amount depends on
    a sum over all nodes. To avoid a global aggregation per iteration, one unit of rank per node is
    propagated through all iterations and recorded in ``history``. The score is a weighted sum of
    that history, with weights derived from its totals at the end.
    """
    edges = checkpoint(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, 0L) AS (node, weight)"
    )
    nodes = checkpoint(endpoints.groupBy("node").agg(F.sum("weight").alias("outflow")))
    # A zero-weight self-loop carries each node's state into the next iteration.
    links = edges.unionByName(
        nodes.selectExpr("node AS source", "node AS target", "0L AS weight")
    )
    self_loop_filter = "FILTER (WHERE source = target)"
    inflow_expr = (
        f"{damping}D * sum(element_at(history, -1) * weight / greatest(outflow, 1))"
    )
    nodes = nodes.withColumn("history", F.lit([1.0]))
    for iteration in range(1, passes + 1):
        nodes = (
            nodes.join(links.hint("merge"), F.expr("node = source"))
            .groupBy(F.col("target").alias("node"))
            .agg(
                F.expr(f"first(outflow) {self_loop_filter} AS outflow"),
                F.expr(
                    f"array_append(first(history) {self_loop_filter}, {inflow_expr}) AS history"
                ),
            )
        )
        if iteration % _PASSES_PER_CHECKPOINT == 0 or iteration == passes:
            nodes = checkpoint(nodes)
    totals = nodes.selectExpr(
        *(f"coalesce(sum(history[{step}]), 1)" for step in range(passes + 1))
    )
    weights = _compute_teleport_shares(totals.first())
    score_expr = " + ".join(
        f"{weight!r}D * history[{step}]" for step, weight in enumerate(weights)
    )
    return nodes.selectExpr("node", "outflow", f"{score_expr} AS score")


def _compute_teleport_shares(totals: Sequence[float]) -> list[float]:
    """Return each iteration's teleport share per node, latest first, so that scores sum to 1."""
    num_nodes, *remaining_totals = totals
    shares: list[float] = []
    for _ in totals:
        propagated_rank = sum(
            share * total for share, total in zip(shares, remaining_totals)
        )
        shares.insert(0, (1 - propagated_rank) / num_nodes)
    return shares
