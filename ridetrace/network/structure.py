"""Network topology: transfers between routes, connected components and stop centrality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetrace.network.stops import with_feed
from ridetrace.operators.graphs import (
    connected_components,
    compute_hop_counts,
    page_rank,
)
from ridetrace.service.runs import hops
from ridetrace.session import checkpoint


def route_transfer_hops(
    shape_points: DataFrame, shape_stops: DataFrame, bus_stops: DataFrame
) -> DataFrame:
    """Compute the minimum transfers between routes, which connect at shared stops or stations."""
    route_stops = shape_stops.join(shape_points, ["shape_id", "seq"]).select(
        "route", "stop_id"
    )
    platforms = bus_stops.filter("parent_station IS NOT NULL").select(
        "stop_id", "parent_station"
    )
    hubs_expr = """explode(array(
        struct('stop' AS kind, stop_id AS id), struct('station' AS kind, parent_station AS id)))"""
    memberships = (
        route_stops.distinct()
        .join(platforms, "stop_id", "left")
        .selectExpr("route AS node", f"{hubs_expr} AS hub")
        .filter("hub.id IS NOT NULL")
    )
    return compute_hop_counts(memberships).selectExpr(
        "source AS from_route", "node AS to_route", "hops AS transfers"
    )


def daily_components(
    stop_events: DataFrame, bus_stops: DataFrame, feed_versions: DataFrame
) -> DataFrame:
    """Group each day's served stops into connected components, linked by trips and stations."""
    trip_key = ["bus_code", "trip_num"]
    calls = stop_events.filter("event_time IS NOT NULL").select(
        "service_date", "stop_id", *trip_key
    )
    served_stops = checkpoint(calls.select("service_date", "stop_id").distinct())
    platforms = with_feed(served_stops, feed_versions).join(
        bus_stops.filter("parent_station IS NOT NULL"), ["stop_id", "feed_id"]
    )
    edges = _build_star_edges(calls, trip_key).union(
        _build_star_edges(platforms, ["parent_station"])
    )
    nodes = served_stops.withColumnRenamed("stop_id", "node")
    return connected_components(nodes, edges, ["service_date"]).selectExpr(
        "service_date",
        "node AS stop_id",
        "component AS component_id",
        "size AS component_stops",
    )


def _build_star_edges(stops: DataFrame, group_columns: list[str]) -> DataFrame:
    """Link each stop to its group's minimum stop ID, giving the same connectivity as all pairs."""
    key = [*group_columns, "service_date"]
    min_stops = stops.groupBy(*key).agg(F.min("stop_id").alias("other"))
    return stops.join(min_stops, key).selectExpr(
        "service_date", "stop_id AS node", "other"
    )


def stop_centrality(stop_events: DataFrame, num_iterations: int = 20) -> DataFrame:
    """Compute each stop's PageRank, weighting edges by the number of observed hops."""
    edges = hops(stop_events).groupBy("from_stop_id", "to_stop_id").count()
    ranks = page_rank(edges.toDF("source", "target", "weight"), num_iterations)
    return ranks.selectExpr("node AS stop_id", "outflow AS departures", "score")
