"""Snap timetable stops to the vertices of their shapes, preserving stop order."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetrace.functions.geo import haversine_m
from ridetrace.network.stops import LOCATION_COLUMNS
from ridetrace.session import register_pickle_by_value

register_pickle_by_value(__name__)


def number_calls(shape_stops: DataFrame) -> DataFrame:
    """Deduplicate each shape's calls and add a 1-based ``call_num``, using ``seq`` only to sort."""
    calls = (
        shape_stops.filter("seq IS NOT NULL")
        .select("shape_id", "seq", "stop_id")
        .distinct()
    )
    shape_window = Window.partitionBy("shape_id").orderBy("seq", "stop_id")
    return calls.select(
        "shape_id", F.row_number().over(shape_window).alias("call_num"), "stop_id"
    )


def place_stops(
    shape_stops: DataFrame, shape_points: DataFrame, bus_stops: DataFrame
) -> DataFrame:
    """Return the matched shape vertex and the ``offset_m`` from it for each feed and call.

    Nearest-vertex matching would snap a loop's last call to its start. Instead, a shape's calls are
    matched jointly, minimizing total offset while keeping vertex order non-decreasing. A task holds
    one shape's vertices and calls at a time, regardless of how many trips use the shape.
    """
    stop_locations = bus_stops.select("feed_id", "stop_id", *LOCATION_COLUMNS).dropna()
    calls = (
        number_calls(shape_stops)
        .join(stop_locations, "stop_id")
        .groupBy("shape_id", "feed_id")
    )
    calls = calls.agg(
        _collect_sorted("call_num", "stop_id", *LOCATION_COLUMNS).alias("calls")
    )
    polyline = _collect_sorted("seq", "dist_m", "lat", "lon").alias("line")
    coordinate_columns = "calls.stop_lat", "calls.stop_lon", "line.lat", "line.lon"
    offset_m = haversine_m("call.stop_lat", "call.stop_lon", "vertex.lat", "vertex.lon")
    return (
        calls.join(shape_points.groupBy("shape_id").agg(polyline), "shape_id")
        .withColumn(
            "places",
            F.arrow_udf(_match_stops_to_vertices_batch, "array<int>")(
                *coordinate_columns
            ),
        )
        .withColumn("vertices", F.expr("transform(places, place -> line[place])"))
        .selectExpr(
            "feed_id",
            "shape_id",
            "inline(arrays_zip(calls, vertices)) AS (call, vertex)",
        )
        .select(
            "feed_id",
            "shape_id",
            "call.call_num",
            "call.stop_id",
            F.col("vertex.seq").alias("shape_seq"),
            "vertex.dist_m",
            offset_m.alias("offset_m"),
        )
    )


def find_unplaced_calls(
    shape_stops: DataFrame, shape_points: DataFrame, bus_stops: DataFrame
) -> DataFrame:
    """Return the distinct calls per feed that ``place_stops`` drops, each with a ``reason``."""
    shapes = shape_points.select("shape_id", F.lit(True).alias("has_shape")).distinct()
    reason_expr = """
        CASE
            WHEN seq IS NULL THEN 'no_order'
            WHEN has_shape IS NULL THEN 'unknown_shape'
            WHEN is_listed IS NULL THEN 'unknown_stop'
            WHEN stop_lat IS NULL OR stop_lon IS NULL THEN 'unlocated'
        END AS reason"""
    return (
        shape_stops.distinct()
        .join(shapes, "shape_id", "left")
        .withColumn("feeds", bus_stops.agg(F.collect_set("feed_id")).scalar())
        .withColumn("feed_id", F.explode("feeds"))
        .join(
            bus_stops.withColumn("is_listed", F.lit(True)),
            ["stop_id", "feed_id"],
            "left",
        )
        .selectExpr("feed_id", "shape_id", "seq", "stop_id", reason_expr)
        .filter("reason IS NOT NULL")
    )


def _collect_sorted(*fields: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*fields)))


def _match_stops_to_vertices_batch(
    stop_lats: pa.Array, stop_lons: pa.Array, lats: pa.Array, lons: pa.Array
) -> pa.Array:
    shapes = zip(stop_lats, stop_lons, lats, lons)
    shapes_rad = (
        [np.radians(coords.values.to_numpy()) for coords in shape] for shape in shapes
    )
    return pa.array(
        [
            find_min_cost_monotonic_path(_iter_angular_distances(*shape))
            for shape in shapes_rad
        ],
        pa.list_(pa.int32()),
    )


def _iter_angular_distances(
    stop_lats: np.ndarray, stop_lons: np.ndarray, lats: np.ndarray, lons: np.ndarray
) -> Iterator[np.ndarray]:
    """For each stop, yield half the central angle to every vertex."""
    cos_lats = np.cos(lats)
    for lat, lon in zip(stop_lats, stop_lons):
        haversine = (
            np.sin((lats - lat) / 2) ** 2
            + np.cos(lat) * cos_lats * np.sin((lons - lon) / 2) ** 2
        )
        yield np.arcsin(np.sqrt(haversine.clip(0, 1)))


def find_min_cost_monotonic_path(costs: Iterable[np.ndarray]) -> list[int]:
    """Return one index per row of ``costs``, in non-decreasing order, minimizing the total cost.

    Backtracking needs only one bit per row and index: whether its cumulative cost is lower than at
    all preceding indices.
    """
    prefix_min, new_min_masks = 0.0, []
    for row in costs:
        prefix_min = np.minimum.accumulate(row + prefix_min)
        new_min_masks.append(np.packbits(np.diff(prefix_min, prepend=np.inf) < 0))
    path = []
    for packed_mask in reversed(new_min_masks):
        candidates = np.unpackbits(packed_mask, count=path[-1] + 1 if path else None)
        path.append(int(np.flatnonzero(candidates)[-1]))
    return path[::-1]
