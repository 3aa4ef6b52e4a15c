"""Tests for map matching on GPS tracks packed into array columns."""

import random

import pytest
from ridetrace.plans.queries import transfer_study_end_to_end
from ridetrace.schemas import GPS_PINGS
from ridetrace.sources.tables import read_table
from ridetrace.tracking.tracks import assign_track_routes
from tests.building import time_at, make_df, values
from tests.comparing import find_operators, stored_frames
from tests.test_worked_examples import pings, shape


def test_transfer_study_packs_tracks_once(spark, tiny_dir):
    with stored_frames(spark) as frames:
        transfer_study_end_to_end(spark, tiny_dir)
    events_df = next(df for df in frames if "snap_m" in df.columns)
    assert events_df.collect()
    assert len(list(find_operators(events_df, "MapInArrow"))) == 1
    assert len(list(find_operators(events_df, "FlatMapCoGroupsInArrow"))) == 1


def test_route_is_first_valid_line_code_ordered_by_time_then_id(spark):
    records = [
        ("tie", 0, 9, "a"),
        ("tie", 0, 7, "b"),
        ("tie", 0, 5, "a"),
        ("tie", 0, 8, "a"),
    ]
    records += [
        ("wide", 0, 2**62, "a"),
        ("wide", 0, -(2**62), "b"),
        ("wide", 0, 0, "c"),
    ]
    records += [("late", 10**6, 1, "a"), ("late", 1, 2, "b"), ("late", 0, 3, "c")]
    records += [("late", -1, 4, "REC"), ("late", -2, 6, None), ("idle", 0, 10, "REC")]
    rows = [
        {
            "bus_code": bus,
            "ping_time": time_at("08:00", second),
            "gps_id": gps_id,
            "line_code": line,
        }
        for bus, second, gps_id, line in records
    ]
    routes_df = assign_track_routes(
        make_df(spark, GPS_PINGS, rows, latitude=0.0, longitude=0.0)
    )
    expected = [("idle", None, 1), ("late", "c", 5), ("tie", "a", 4), ("wide", "b", 3)]
    assert values(routes_df, "bus_code", "route", "pings") == expected
