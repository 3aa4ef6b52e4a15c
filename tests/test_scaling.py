"""Scalability tests on inputs that would stall a plan that cross joins within a key or enumerates every date."""

import re
from datetime import date
from itertools import combinations_with_replacement

import numpy as np
import pytest

from ridetrace import schemas
from ridetrace.matching import rides
from ridetrace.network.placement import find_min_cost_monotonic_path
from ridetrace.network.stops import with_feed
from ridetrace.operators.groups import SKEW_THRESHOLD_CONF_KEY
from ridetrace.ridership.queries import approx_distinct_riders
from ridetrace.service.queries import approx_travel_time_quantiles
from tests.building import MONDAY, time_at, make_df, settings, values, write_tables
from tests.comparing import get_physical_plan, collect_operator_metrics

NUM_STOP_EVENTS = 40_000


def test_shared_bus_code_is_matched_without_join_explosion(spark):
    events_df = spark.range(2 * NUM_STOP_EVENTS).selectExpr(
        f"DATE '{MONDAY}' AS service_date",
        "id % 2 + 1 AS stop_id",
        "'shared' AS bus_code",
        "1 AS trip_num",
        "'010' AS route",
        f"TIMESTAMP_NTZ '{MONDAY} 00:00:00' + CAST(id AS interval second) AS event_time",
    )
    planned_leg = {
        "from_stop_id": 1,
        "to_stop_id": 2,
        "sch_start": time_at("08:00"),
        "sch_end": time_at("09:00"),
    }
    legs_df = make_df(spark, schemas.MATCHED_LEGS, [planned_leg], route="010").drop(
        *rides.RIDE_COLUMNS
    )
    fastest_df = rides.get_fastest_rides(legs_df, rides.StopLookup(legs_df, events_df))
    assert (
        fastest_df.filter("bigint(obs_end - obs_start) = 1").count() == NUM_STOP_EVENTS
    )
    nearest_df = rides.with_nearest_ride(legs_df, events_df)
    assert values(nearest_df, "ride.obs_start", "ride.obs_end") == [
        (time_at("08:00"), time_at("08:59:59"))
    ]
    assert max(collect_operator_metrics(nearest_df, "Join")) <= 2 * NUM_STOP_EVENTS


@pytest.mark.parametrize("crowd_rows", ["40", "200000"])
def test_departure_is_kept_once_if_any_arrival_is_strictly_later(spark, crowd_rows):
    calls = [(1, "B", second) for second in range(100)] + [(1, "never arrives", 0)]
    calls += [(2, "B", second) for second in range(61)]
    rows = [
        {"stop_id": stop, "bus_code": bus, "event_time": time_at("08:00", second)}
        for stop, bus, second in calls
    ]
    events_df = make_df(spark, schemas.STOP_EVENTS, rows, route="010", trip_num=1)
    legs_df = make_df(
        spark, schemas.MATCHED_LEGS, [{"from_stop_id": 1, "to_stop_id": 2}], route="010"
    )
    with settings(spark, {SKEW_THRESHOLD_CONF_KEY: crowd_rows}):
        lookup = rides.StopLookup(legs_df, events_df)
        departures_df = rides.filter_departures_with_arrival(
            rides.get_candidate_departures(legs_df, lookup), lookup
        )
    assert ("_salt" in get_physical_plan(departures_df)) == (crowd_rows == "40")
    assert values(departures_df, "bus_code", "obs_start") == [
        ("B", time_at("08:00", n)) for n in range(60)
    ]


def test_open_ended_feed_is_resolved_without_calendar_join(spark):
    feeds = [
        ("b", date.min, date.max),
        ("a", MONDAY, MONDAY),
        ("0", date.max, date.min),
    ]
    days_df = make_df(spark, {"service_date": "date"}, [(MONDAY,), (date.max,)])
    result_df = with_feed(days_df, make_df(spark, schemas.FEED_VERSIONS, feeds))
    assert values(result_df) == [
        (MONDAY, "a"),
        (date.max, "b"),
    ] and "Join" not in get_physical_plan(result_df)


def test_sketch_queries_return_grand_total_for_empty_input(spark, tmp_path):
    empty_dir = write_tables(tmp_path, {})
    assert values(approx_distinct_riders(spark, empty_dir)) == [(None, None, 0, 0)]
    assert values(approx_travel_time_quantiles(spark, empty_dir)) == [
        (None, 0, None, None, None)
    ]


@pytest.mark.parametrize("seed", range(20))
def test_min_cost_monotonic_path_matches_brute_force(seed):
    costs = np.random.default_rng(seed).integers(4, size=(4, 6)).astype(float)
    positions = find_min_cost_monotonic_path(costs)
    stops = range(4)
    min_cost = min(
        costs[stops, path].sum() for path in combinations_with_replacement(range(6), 4)
    )
    assert positions == sorted(positions) and costs[stops, positions].sum() == min_cost
