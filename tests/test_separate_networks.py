"""Journey search on disconnected networks: shuffle size stays low and both strategies agree."""

import numpy as np
import pytest

from ridetrace.network import ride_table
from ridetrace.network.queries import fastest_real_journeys
from ridetrace.operators.groups import SKEW_THRESHOLD_CONF_KEY
from tests.building import time_at, settings, values, write_tables
from tests.comparing import get_shuffle_write_bytes
from tests.test_worked_examples import FEEDS, east, run


def make_stops(offsets_m: dict[int, float]) -> list[tuple]:
    return [
        (stop, "a", None, 0.0, east(metres), None) for stop, metres in offsets_m.items()
    ]


def make_tap(boarding_id: int, seconds: int, destination_m: float) -> dict:
    coords = {"o_stop_lat": 0.0, "o_stop_lon": 0.0, "next_o_stop_lat": 0.0}
    boarding = {
        "o_boarding_id": boarding_id,
        "o_boarding_time": time_at("08:02", seconds),
    }
    return {**coords, **boarding, "next_o_stop_lon": east(destination_m)}


def test_busy_route_does_not_shuffle_walks_or_stop_events(spark, tmp_path):
    offsets_m = {n: 40 * n for n in range(12)} | {
        n: 9000 + 40 * (n - 12) for n in range(12, 24)
    }
    events, riders = [], range(1000)
    for n in riders:
        events += run(f"bus {n}", {stop: 7 * n + stop for stop in offsets_m})
    tables = {
        "bus_stops": make_stops(offsets_m),
        "stop_events": events,
        "feed_versions": FEEDS,
    }
    data_dir = write_tables(
        tmp_path, {**tables, "boardings": [make_tap(n, 7 * n, 9000) for n in riders]}
    )
    bytes_before = get_shuffle_write_bytes(spark)
    with settings(
        spark,
        {
            SKEW_THRESHOLD_CONF_KEY: "20000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        rides = fastest_real_journeys(spark, data_dir).collect()
    assert get_shuffle_write_bytes(spark) - bytes_before < 1_500_000
    actual = sorted(
        (ride.request_id, ride.bus_code, ride.arrive_time) for ride in rides
    )
    assert actual == [(n, f"bus {n}", time_at("08:00", 7 * n + 12)) for n in riders]


def test_selects_fastest_journey_across_small_and_large_networks(spark, tmp_path):
    events = run("twin", {1: 0, 2: 500}) + run("first", {1: 0, 2: 500})
    events += run("also leaves", {1: 0, 2: 600}) + run("late", {1: 900, 2: 2000})
    for n in range(30):
        events += run(f"bus {n}", {3: 100 * n, 4: 100 * n + 700})
    stops = make_stops({1: 0, 2: 9000, 3: 0, 4: 9000})
    tables = {"bus_stops": stops, "stop_events": events, "feed_versions": FEEDS}
    data_dir = write_tables(
        tmp_path, {**tables, "boardings": [make_tap(1, 0, 9000), make_tap(2, 1, 9000)]}
    )
    with settings(spark, {SKEW_THRESHOLD_CONF_KEY: "25"}):
        rides = fastest_real_journeys(spark, data_dir)
    assert values(rides, "request_id", "bus_code", "from_stop_id", "arrive_time") == [
        (1, "first", 1, time_at("08:00", 500)),
        (2, "bus 1", 3, time_at("08:00", 800)),
    ]


@pytest.mark.parametrize("held", [1, 200])
def test_ride_table_result_is_independent_of_in_memory_pair_limit(monkeypatch, held):
    rng = np.random.default_rng(0)
    stop_events = np.sort(rng.integers(90, size=300)), *rng.integers(
        [[20], [7], [12]], size=(3, 300)
    )
    riders = np.arange(100), *rng.integers([[8], [90]], size=(2, 100))
    expected = ride_table.RideTable(*stop_events).earliest(*riders)
    monkeypatch.setattr(ride_table, "_PAIRS_HELD", held)
    assert np.array_equal(
        ride_table.RideTable(*stop_events).earliest(*riders), expected
    )
