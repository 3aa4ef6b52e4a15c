"""Build GeoJSON isochrones: the area within walking range of the stops reached before a cutoff.

Spark rasterizes the walking circles on a grid around each place, merges them row by row and
extracts the boundary edges of their union. Python only traces those edges into rings, so its memory
use scales with an isochrone's perimeter rather than with the number of stops or buses.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridetrace.functions.geo import METRES_PER_DEGREE
from ridetrace.network.reachability import TravelConfig
from ridetrace.session import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

CELL_SIZE_M = 100

_AREA_KEY = ["place_id", "cutoff_mins"]

Corner = tuple[int, int]
Ring = list[Corner]


def build_isochrones(
    places: DataFrame,
    reached_stops: DataFrame,
    config: TravelConfig = TravelConfig(),
    cell_size_m: float = CELL_SIZE_M,
) -> DataFrame:
    """Return one GeoJSON ``feature`` per place and cutoff, with its area in ``area_km2``.

    ``reached_stops`` must have ``place_id``, ``travel_s``, ``stop_lat`` and ``stop_lon`` columns.
    """
    grids = places.selectExpr(
        "*",
        f"{cell_size_m / METRES_PER_DEGREE}D AS cell_lat",
        "cell_lat / cos(radians(lat)) AS cell_lon",
    )
    origins = places.selectExpr(
        "place_id", "0L AS travel_s", "lat AS stop_lat", "lon AS stop_lon"
    )
    remaining_walk_m = f"(cutoff_mins * 60 - travel_s) * {config.walk_speed_m_s}D"
    circles = (
        origins.unionByName(reached_stops.select(*origins.columns).dropna())
        .join(grids, "place_id")
        .withColumn("cutoff_mins", F.explode(F.lit(list(config.cutoffs_mins))))
        .selectExpr(
            *_AREA_KEY,
            "(pmod(stop_lon - lon + 180, 360) - 180) / cell_lon AS centre_x",
            "(stop_lat - lat) / cell_lat AS centre_y",
            f"least({remaining_walk_m}, {config.max_walk_m}D) / {cell_size_m}D AS radius",
        )
        .filter("radius >= 0")
    )
    boundaries = (
        _extract_boundary_edges(checkpoint(_rasterize_circles(circles)))
        .groupBy(*_AREA_KEY)
        .agg(
            F.expr(f"sum(x * dy) * {cell_size_m**2 / 1e6}D AS area_km2"),
            F.expr("collect_list(array(x, y, dx, dy)) AS sides"),
        )
    )
    geometry_udf = F.udf(_to_geojson_geometry, "string", useArrow=True)
    geometry = geometry_udf("sides", "lon", "lat", "cell_lon", "cell_lat")
    properties = F.to_json(F.struct("place_id", "place_name", "cutoff_mins"))
    feature = F.format_string(
        '{"type":"Feature","properties":%s,"geometry":%s}', properties, geometry
    )
    return boundaries.join(grids, "place_id").select(
        "place_id", "place_name", "cutoff_mins", "area_km2", feature.alias("feature")
    )


def _rasterize_circles(circles: DataFrame) -> DataFrame:
    """Rasterize circles into merged ``[west, east)`` runs of covered cells in each grid row.

    A cell is covered if its centre is inside a circle. A circle always covers its own stop's cell.
    """
    row_window = Window.partitionBy(*_AREA_KEY, "y").orderBy("west")
    prev_max_east = F.max("east").over(
        row_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        circles.withColumn("radius", F.expr("greatest(radius, 0.71D)"))
        .selectExpr(
            "*",
            "explode(sequence(floor(centre_y - radius), ceil(centre_y + radius))) y",
        )
        .filter("abs(y + 0.5D - centre_y) <= radius")
        .selectExpr("*", "sqrt(pow(radius, 2) - pow(y + 0.5D - centre_y, 2)) AS half")
        .groupBy(*_AREA_KEY, "y", F.expr("ceil(centre_x - half - 0.5D) AS west"))
        .agg(F.expr("max(floor(centre_x + half + 0.5D)) AS east"))
        .filter("west < east")
        .withColumn("after_gap", F.col("west") > prev_max_east)
        .withColumn("run", F.count_if("after_gap").over(row_window))
        .groupBy(*_AREA_KEY, "y", "run")
        .agg(F.min("west").alias("west"), F.max("east").alias("east"))
    )


def _extract_boundary_edges(runs: DataFrame) -> DataFrame:
    """Return directed unit edges (``x``, ``y``, ``dx``, ``dy``) with the interior on their left.

    Each horizontal grid line is swept from west to east. It is a boundary wherever exactly one of
    its two adjacent rows is covered, so interior cells are never enumerated.
    """
    endpoints_expr = "stack(4, y, west, 1, y, east, -1, y + 1, west, -1, y + 1, east, 1) AS (y, x, change)"
    sweep_window = Window.partitionBy(*_AREA_KEY, "y").orderBy("x")
    horizontal_edges = (
        runs.selectExpr(*_AREA_KEY, endpoints_expr)
        .withColumns(
            {
                "dx": F.sum("change").over(sweep_window),
                "until": F.lead("x").over(sweep_window),
            }
        )
        .filter("dx != 0 AND x < until")
        .selectExpr(*_AREA_KEY, "explode(sequence(x, until - 1)) AS x", "y", "dx")
        .selectExpr(*_AREA_KEY, "x - least(dx, 0) AS x", "y", "dx", "0L AS dy")
    )
    vertical_edges_expr = (
        "stack(2, east, y, 0L, 1L, west, y + 1, 0L, -1L) AS (x, y, dx, dy)"
    )
    return horizontal_edges.unionByName(
        runs.selectExpr(*_AREA_KEY, vertical_edges_expr)
    )


def _to_geojson_geometry(
    sides: list, lon: float, lat: float, cell_lon: float, cell_lat: float
) -> str:
    coordinates = [
        [
            [
                [round(lon + x * cell_lon, 6), round(lat + y * cell_lat, 6)]
                for x, y in ring
            ]
            for ring in polygon
        ]
        for polygon in build_polygons(sides)
    ]
    return json.dumps(
        {"type": "MultiPolygon", "coordinates": coordinates}, separators=(",", ":")
    )


def build_polygons(sides: Iterable[Iterable[int]]) -> list[list[Ring]]:
    """Assemble unit edges into polygons, each an anticlockwise shell then its clockwise holes."""
    rings = sorted(_trace_rings(sides), key=_signed_area)
    polygons = [[ring] for ring in rings if _signed_area(ring) > 0]
    for hole in rings[: len(rings) - len(polygons)]:
        next(
            polygon
            for polygon in polygons
            if _ring_contains_cell(polygon[0], min(hole))
        ).append(hole)
    return polygons[::-1]


def _trace_rings(sides: Iterable[Iterable[int]]) -> Iterator[Ring]:
    """Yield simple closed rings, turning left where two cells touch only at a corner."""
    out_edges = defaultdict(list)
    for x, y, dx, dy in sorted(map(tuple, sides)):
        out_edges[x, y].append((dx, dy))
    for corner in list(out_edges):
        path, path_index, (dx, dy) = [], {}, (0, 0)
        while out_edges[corner]:
            dx, dy = (
                (-dy, dx) if (-dy, dx) in out_edges[corner] else out_edges[corner][0]
            )
            out_edges[corner].remove((dx, dy))
            path_index[corner] = len(path)
            path.append((corner, (dx, dy)))
            corner = (corner[0] + dx, corner[1] + dy)
            if corner in path_index:
                path, cycle = path[: path_index[corner]], path[path_index[corner] :]
                for visited_corner, _ in cycle:
                    del path_index[visited_corner]
                vertices = [
                    vertex
                    for (_, in_dir), (vertex, out_dir) in pairwise([cycle[-1], *cycle])
                    if in_dir != out_dir
                ]
                yield [*vertices, vertices[0]]


def _signed_area(ring: Ring) -> int:
    return sum(x * (next_y - y) for (x, y), (_, next_y) in pairwise(ring))


def _ring_contains_cell(ring: Ring, cell: Corner) -> bool:
    """Return whether ``ring`` contains the centre of ``cell``, using even-odd ray casting."""
    crossings = sum(
        x > cell[0] and min(y, next_y) <= cell[1] < max(y, next_y)
        for (x, y), (_, next_y) in pairwise(ring)
    )
    return crossings % 2 == 1
