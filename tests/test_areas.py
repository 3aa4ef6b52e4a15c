"""Tests that isochrone polygons cover exactly the grid cells a rider can reach."""

import json
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridetrace.network import areas, queries
from ridetrace.network.reachability import TravelConfig
from ridetrace.network.stops import get_stops_for_day
from ridetrace.schemas import PLACES
from ridetrace.sources.tables import read_tables
from tests.building import MONDAY, make_df

REACHED_STOP_SCHEMA = {
    "place_id": "bigint",
    "travel_s": "bigint",
    "stop_lat": "double",
    "stop_lon": "double",
}
CELL_DEGREES = 100 / 111_194.9266


def in_ring(ring, x, y) -> bool:
    crossings = (
        x1 > x and (y1 > y) != (y2 > y) for (x1, y1), (_, y2) in pairwise(ring)
    )
    return sum(crossings) % 2 == 1


def count_covering_polygons(polygons, x, y) -> int:
    return sum(
        in_ring(shell, x, y) and not any(in_ring(hole, x, y) for hole in holes)
        for shell, *holes in polygons
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from([True, True, False]), min_size=49, max_size=49))
def test_polygons_cover_exactly_the_filled_cells(filled):
    grid = list(product(range(7), repeat=2))
    cells = {cell for cell, is_filled in zip(grid, filled) if is_filled}
    boundary_edges = [
        (x + x_offset, y + y_offset, dx, dy)
        for x, y in cells
        for x_offset, y_offset, dx, dy in [
            (0, 0, 1, 0),
            (1, 0, 0, 1),
            (1, 1, -1, 0),
            (0, 1, 0, -1),
        ]
        if (x + dy, y - dx) not in cells
    ]
    polygons = areas.build_polygons(boundary_edges)
    assert [
        count_covering_polygons(polygons, x + 0.5, y + 0.5) for x, y in grid
    ] == filled
    for ring in (ring for polygon in polygons for ring in polygon):
        assert ring[0] == ring[-1] and len(set(ring)) == len(ring) - 1


def test_isochrone_is_union_of_walk_buffers_around_stops(spark):
    stops = [(0, 0.0, 0.0), (240, 0.0, 0.0052), (420, 0.0203, 0.0), (900, -0.02, 0.0)]
    reached_df = make_df(
        spark,
        REACHED_STOP_SCHEMA,
        [*((1, *stop) for stop in stops[1:]), (1, 0, None, None)],
    )
    config = TravelConfig(cutoffs_mins=(5, 10), max_walk_m=500, walk_speed_m_s=1)
    isochrones_df = areas.build_isochrones(
        make_df(spark, PLACES, [(1, 'Sé "A"', 0.0, 0.0)]), reached_df, config
    )

    cell_centres = [(i + 0.5) * CELL_DEGREES for i in range(-30, 30)]
    assert isochrones_df.count() == 2
    for area in isochrones_df.collect():
        feature = json.loads(area.feature)
        assert feature["properties"]["place_name"] == 'Sé "A"'
        walkable = [
            any(
                abs(complex(y - lat, x - lon)) / CELL_DEGREES * 100
                <= min(500, area.cutoff_mins * 60 - travel_s)
                for travel_s, lat, lon in stops
            )
            for x, y in product(cell_centres, repeat=2)
        ]
        polygons = feature["geometry"]["coordinates"]
        assert [
            count_covering_polygons(polygons, *point)
            for point in product(cell_centres, repeat=2)
        ] == walkable
        assert area.area_km2 == pytest.approx(sum(walkable) / 100)


def test_reached_stops_are_inside_their_isochrone(spark, small_dir):
    polygons_by_key = {
        (area.place_id, area.cutoff_mins): json.loads(area.feature)["geometry"][
            "coordinates"
        ]
        for area in queries.isochrone_polygons(spark, small_dir).collect()
    }
    stops_df = get_stops_for_day(
        MONDAY, *read_tables(spark, small_dir, "bus_stops", "feed_versions")
    )
    reached_df = queries.isochrone_from_places(spark, small_dir).join(
        stops_df, "stop_id"
    )
    located_stops = reached_df.dropna(subset=["stop_lat", "stop_lon"]).collect()
    assert located_stops and len(polygons_by_key) == 12 * 3
    for stop in located_stops:
        assert count_covering_polygons(
            polygons_by_key[stop.place_id, stop.band_mins], stop.stop_lon, stop.stop_lat
        )
