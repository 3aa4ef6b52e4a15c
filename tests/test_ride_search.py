"""Tests for the earliest-arrival search, checked against brute force when many buses share a code."""

import random
from itertools import count

import pytest

from ridetrace.network.ride_search import RideSearch
from ridetrace.operators.groups import SKEW_THRESHOLD_CONF_KEY
from tests.building import make_df, settings, values

TRANSFER_S = 60
STOP_SCHEMA = {
    "service_date": "date",
    "stop_id": "bigint",
    "hub_id": "bigint",
    "is_station": "boolean",
    "time_s": "bigint",
}
ORIGINS = {100: 0, 101: 7, 102: 15, 103: 999}


def generate_calls() -> list[tuple[str, int, int]]:
    """Generate (bus, stop, time) calls for short runs along a chain of stops. Many runs share one bus code."""
    rng, calls = random.Random(5), set()
    for run in range(21):
        first_stop, start_s = 3 * (run // 3), 60 * (run + rng.randrange(6))
        bus_code = "shared" if run < 12 else f"bus {run}"
        calls |= {
            (bus_code, first_stop + step, start_s + 30 * step) for step in range(4)
        }
    return sorted(calls)


def brute_force_arrivals(calls: list[tuple[str, int, int]], origin: int) -> list[tuple]:
    """Compute earliest arrivals by checking every pair of calls in each iteration."""
    ready_times, best_times, arrivals = {ORIGINS[origin]: 0}, {}, []
    for rides in count(1):
        boardings = [
            (bus, time)
            for bus, stop, time in calls
            if time >= ready_times.get(stop, time + 1)
        ]
        improved = {}
        for bus, stop, time in calls:
            is_reached = any(
                bus == boarded_bus and time > boarded_at
                for boarded_bus, boarded_at in boardings
            )
            if is_reached and time < (best_times | improved).get(stop, time + 1):
                improved[stop] = time
        if not improved:
            return arrivals
        best_times |= improved
        ready_times = {stop: time + TRANSFER_S for stop, time in best_times.items()}
        arrivals += [(origin, stop, time, rides) for stop, time in improved.items()]


def search(
    spark, calls: list[tuple], origins: dict[int, int], skew_threshold="25"
) -> list[tuple]:
    def make_stop_row(stop: int, time: int, **extra_fields) -> dict:
        return {
            "stop_id": stop,
            "hub_id": stop,
            "is_station": False,
            "time_s": time,
            **extra_fields,
        }

    access_rows = [
        make_stop_row(stop, 0, origin=origin) for origin, stop in origins.items()
    ]
    call_rows = [
        make_stop_row(stop, time, bus_code=bus, trip_num=1) for bus, stop, time in calls
    ]
    access_df = make_df(spark, {**STOP_SCHEMA, "origin": "bigint"}, access_rows)
    calls_df = make_df(
        spark, {**STOP_SCHEMA, "bus_code": "string", "trip_num": "int"}, call_rows
    )
    with settings(spark, {SKEW_THRESHOLD_CONF_KEY: skew_threshold}):
        arrivals_df = RideSearch(access_df, calls_df, TRANSFER_S).arrivals()
    return values(arrivals_df, "origin", "stop_id", "time_s", "rides")


@pytest.mark.parametrize("crowd_rows", ["25", "200000"])
def test_arrivals_match_brute_force_with_shared_bus_codes(spark, crowd_rows):
    calls = generate_calls()
    expected = sorted(
        row for origin in ORIGINS for row in brute_force_arrivals(calls, origin)
    )
    assert max(rides for *_, rides in expected) > 3
    assert search(spark, calls, ORIGINS, crowd_rows) == expected


def test_origin_without_service_has_no_arrivals(spark):
    assert search(spark, generate_calls(), {103: ORIGINS[103]}) == []
