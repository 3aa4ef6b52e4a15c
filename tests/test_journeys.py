"""Tests for leg matching, transfers and destination inference against hand-computed results."""

import pytest

from ridetrace import schemas
from ridetrace.ridership.fares import build_fare_chains
from ridetrace.ridership.inference import DestinationInference, PlausibilityThresholds
from ridetrace.transfers import connections, fare_window
from tests.building import MONDAY, time_at, make_df, values

ONE_TRANSFER = [
    ("WALK", "07:57", 2.5, None, None, None),
    ("BUS", "08:05", 20, "1.0", 1, 2),
    ("WALK", "08:25", 3.5, None, None, None),
    ("BUS", "08:40", 25, "002", 3, 4),
    ("WALK", "09:05", 1, None, None, None),
]
RUNS = [
    ("A", "001", {1: "08:00", 2: "08:20"}),
    ("B", "1", {1: "08:09", 2: "08:30"}),
    ("C", "002", {3: "08:24", 4: "08:50"}),
    ("D", "002", {3: "09:11", 4: "09:35"}),
]


def planned(spark, *itineraries):
    rows = [
        (MONDAY, 7, itinerary_id, leg_id, MONDAY)
        + (
            time_at(start, 3 * 3600),
            time_at(start, 3 * 3600 + int(mins * 60)),
            mode,
            *ride_fields,
            mins,
        )
        for itinerary_id, legs in enumerate(itineraries, 1)
        for leg_id, (mode, start, mins, *ride_fields) in enumerate(legs, 1)
    ]
    return make_df(spark, schemas.PLANNED_LEGS, rows)


def events(spark, trips):
    rows = [
        {
            "bus_code": bus_code,
            "route": route,
            "stop_id": stop_id,
            "event_time": time_at(time),
        }
        for bus_code, route, stop_times in trips
        for stop_id, time in stop_times.items()
    ]
    return make_df(spark, schemas.STOP_EVENTS, rows, trip_num=1)


@pytest.fixture
def stop_lists(spark):
    stops = [
        (stop_id, "a", None, -5.0, -38 + stop_id / 100, None) for stop_id in range(1, 5)
    ]
    feeds = [("a", MONDAY, MONDAY)]
    return make_df(spark, schemas.BUS_STOPS, stops), make_df(
        spark, schemas.FEED_VERSIONS, feeds
    )


def test_infers_destination_from_fastest_plausible_itinerary(spark, stop_lists):
    tap = {
        "o_boarding_id": 7,
        "o_route": "001",
        "o_bus_code": "B",
        "o_trip_num": 1,
        "o_stop_id": 1,
        "o_stop_lat": -5.0,
        "o_stop_lon": -37.99,
        "o_boarding_time": time_at("08:09:20"),
        "next_o_stop_lat": -5.0,
        "next_o_stop_lon": -37.955,
    }
    inference = DestinationInference(
        make_df(spark, schemas.BOARDINGS, [tap, tap]),
        planned(spark, ONE_TRANSFER[:2], ONE_TRANSFER),
        events(spark, RUNS),
        *stop_lists,
    )
    assert values(inference.features(), "to_stop_id", "is_valid") == [
        (2, False),
        (4, True),
    ]
    actual = values(
        inference.destinations(), "to_stop_id", "obs_start", "obs_end", "num_transfers"
    )
    assert actual == [(4, time_at("08:07:20"), time_at("09:36"), 1)]


def test_plausibility_thresholds_are_exclusive(spark):
    valid_row = {
        "obs_duration_mins": 119,
        "start_diff_s": 5399,
        "origin_km": 0.09,
        "next_origin_km": 1,
    }
    boundary_rows = [
        {name: threshold} for name, threshold in zip(valid_row, (120, 5400, 0.1, 2.0))
    ]
    rows = [{}, {"origin_km": None}, {"obs_duration_mins": 0}, *boundary_rows]
    candidates_df = make_df(
        spark, dict.fromkeys(valid_row, "double"), rows, **valid_row
    )
    assert candidates_df.filter(PlausibilityThresholds().holds()).count() == 1
    assert (
        candidates_df.filter(
            PlausibilityThresholds(keep_unlocated=True).holds()
        ).count()
        == 2
    )


def test_noise_floor_and_fare_window_are_inclusive(spark):
    rows = [{"transfer_s": seconds} for seconds in (None, -5, 605, 606, 4200, 4201)]
    report_df = fare_window.report(make_df(spark, schemas.TRANSFERS, rows))
    assert values(
        report_df, "period", "transfers", "late", "late_pct", "median_mins"
    ) == [
        (period, 3, 1, pytest.approx(100 / 3), 70) for period in ("2019-05-13", "all")
    ]


def test_report_includes_total_row_for_empty_input(spark):
    report_df = fare_window.report(make_df(spark, schemas.TRANSFERS, []))
    assert values(report_df) == [("all", 0, 0, 0, 0, *[None] * 8)]


def test_fare_window_starts_at_paid_tap(spark):
    rows = [
        {"o_boarding_id": boarding_id, "o_boarding_time": time_at("08:00", offset_s)}
        for boarding_id, offset_s in enumerate([0, 0, 4200, 4201, 8401, 8402])
    ]
    chains_df = build_fare_chains(
        make_df(spark, schemas.BOARDINGS, rows * 2, card_num="1")
    )
    paid_taps = values(chains_df, "chain_num", "boarding_id", "free_taps")
    assert paid_taps == [(1, 0, 2), (2, 3, 1), (3, 5, 0)]
