"""Map matching tests with hand-computed expected results."""

import pytest
from ridetrace.schemas import GPS_PINGS, SHAPE_POINTS
from ridetrace.tracking import tracks
from ridetrace.tracking.shapes import build_shape_profiles
from tests.building import time_at, make_df, values

VISIT_SCHEMA = {
    "service_date": "date",
    "bus_code": "string",
    "shape_id": "string",
    "kind": "string",
    "idx": "int",
    "ping_time": "timestamp_ntz",
}


def latitude(position: float) -> float:
    return -7.3 + 0.0009 * position


def make_straight_route(spark, *shape_ids: str):
    """Build 10 km shapes of 101 vertices each; ``out`` runs north and ``return`` south."""
    rows = [
        (
            shape_id,
            seq,
            "001",
            latitude(seq if shape_id == "out" else 100 - seq),
            -35.9,
            seq * 100.0,
            None,
        )
        for shape_id in shape_ids
        for seq in range(101)
    ]
    return make_df(spark, SHAPE_POINTS, rows)


def make_pings(spark, trajectory, line_code: str = "001"):
    """Build pings for one bus from (seconds, position along the outbound shape) tuples."""
    rows = [
        {
            "gps_id": gps_id,
            "ping_time": time_at("08:00", seconds),
            "latitude": latitude(position),
        }
        for gps_id, (seconds, position) in enumerate(trajectory)
    ]
    return make_df(
        spark, GPS_PINGS, rows, bus_code="B1", longitude=-35.9, line_code=line_code
    )


def test_threshold_is_eleven_vertex_spacings(spark):
    profile = build_shape_profiles(make_straight_route(spark, "out")).first()
    assert (profile.vertices, profile.threshold_m, profile.is_loop) == (
        101,
        1100,
        False,
    )


@pytest.mark.usefixtures("as_at_scale")
def test_pings_with_identical_timestamps_are_partitioned_by_gps_id(spark):
    gps_ids = [i * 50_000 for i in range(-20, 20)]
    defaults = {
        "bus_code": "B1",
        "ping_time": time_at("08:00"),
        "latitude": 1.0,
        "longitude": 1.0,
    }
    pings = make_df(
        spark, GPS_PINGS, [{"gps_id": gps_id} for gps_id in gps_ids], **defaults
    )
    assert len(tracks.build_track_groups(pings).levels) == 4
    steps = values(tracks.compute_ping_steps(pings), "gps_id", "next_gps_id")
    assert steps == list(zip(gps_ids, [*gps_ids[1:], None]))
