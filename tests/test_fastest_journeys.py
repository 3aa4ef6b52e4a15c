"""Tests that fastest journeys match an exhaustive search and that every ride is feasible."""

import pytest

from ridetrace import specs
from ridetrace.network.queries import fastest_real_journeys
from ridetrace.plans.analysis import find_fastest_journeys
from ridetrace.transfers.queries import fastest_journey_transfers
from tests.building import (
    LARGE_SCALE_SETTINGS,
    MONDAY,
    time_at,
    settings,
    values,
    write_tables,
)
from tests.comparing import assert_matches_spec, run_sql, get_shuffle_write_bytes
from tests.test_worked_examples import FEEDS, east, run

# Selects rides that have no matching stop events or violate an access, transfer or egress constraint.
IMPOSSIBLE_RIDES_SQL = """
    WITH stops AS (
        FROM bus_stops JOIN ({feeds}) USING (feed_id)
    ), taps AS (
        SELECT DISTINCT * RENAME (o_boarding_id AS request_id) FROM boardings
    ), rides AS (
        SELECT ride.*, o_boarding_time,
            coalesce('s' || a.parent_station, from_stop_id::text) AS from_hub,
            coalesce('s' || b.parent_station, to_stop_id::text) AS to_hub,
            {first_walk} AS first_m, {last_walk} AS last_m
        FROM '{rides}/*.parquet' ride JOIN taps USING (service_date, request_id)
        LEFT JOIN stops a ON a.service_date = ride.service_date AND a.stop_id = from_stop_id
        LEFT JOIN stops b ON b.service_date = ride.service_date AND b.stop_id = to_stop_id
    ), calls AS (
        SELECT (service_date, bus_code, trip_num, stop_id, event_time) FROM stop_events
    )
    FROM rides
    WINDOW journey AS (PARTITION BY service_date, request_id ORDER BY ride_num)
    QUALIFY (
        obs_end > obs_start AND ride_num = row_number() OVER journey
        AND (service_date, bus_code, trip_num, from_stop_id, obs_start) IN (FROM calls)
        AND (service_date, bus_code, trip_num, to_stop_id, obs_end) IN (FROM calls)
        AND if(ride_num = 1,
            first_m <= 1000
                AND obs_start >= o_boarding_time + to_seconds(ceil(first_m / 1.33) - 120),
            from_hub = lag(to_hub) OVER journey
                AND obs_start >= lag(obs_end) OVER journey + INTERVAL 60 SECOND)
        AND if(ride_num = rides.rides,
            last_m <= 1000 AND arrive_time = obs_end + to_seconds(ceil(last_m / 1.33)),
            lead(ride_num) OVER journey IS NOT NULL)) IS NOT TRUE"""

WALK = """2 * 6371000 * asin(sqrt(pow(sin(radians({0}stop_lat - {1}stop_lat) / 2), 2)
    + cos(radians({0}stop_lat)) * cos(radians({1}stop_lat))
    * pow(sin(radians({0}stop_lon - {1}stop_lon) / 2), 2)))"""


@pytest.mark.parametrize(
    ("folder", "changes"), [("small_dir", {}), ("odd_dir", LARGE_SCALE_SETTINGS)]
)
def test_journeys_are_optimal_and_feasible(spark, request, tmp_path, folder, changes):
    data_dir = request.getfixturevalue(folder)
    rides_path = f"{tmp_path}/rides"
    with settings(spark, changes):
        fastest_real_journeys(spark, data_dir).write.parquet(rides_path)
    rides_df = spark.read.parquet(rides_path)
    journeys_df = rides_df.select("service_date", "request_id", "rides", "arrive_time")
    assert_matches_spec(journeys_df.distinct(), "fastest_arrivals", data_dir)
    assert journeys_df.filter("rides > 1").count()
    walk_exprs = {
        "first_walk": WALK.format("o_", "a."),
        "last_walk": WALK.format("next_o_", "b."),
    }
    sql = IMPOSSIBLE_RIDES_SQL.format(
        feeds=specs.build_query("daily_feeds"), rides=rides_path, **walk_exprs
    )
    assert not run_sql(data_dir, sql).to_pylist()


@pytest.fixture(scope="module")
def town(tmp_path_factory) -> str:
    """Write a small test network and return its data directory.

    Stops 2 and 3 share a parent station. The first rider reaches stop 1 at exactly 08:00.
    """
    stop_offsets_m = {1: 133, 2: 5000, 3: 7000, 4: 10_000, 5: 10_133, 6: 20_000}
    stops = [
        (n, "a", None, 0.0, east(m), 9 if n in (2, 3) else None)
        for n, m in stop_offsets_m.items()
    ]
    events = run("gone", {1: -1, 4: 10}) + run(
        "slow", {1: 0, 2: 4400, 4: 9000, 6: 9100}
    )
    events += run("express", {1: 100, 2: 4300}) + run("tight", {3: 4359, 4: 4400})
    events += run("onward", {3: 4360, 5: 4900, 4: 5001, 6: 9100})
    base_tap = {"o_stop_lat": 0.0, "o_stop_lon": east(0.1), "next_o_stop_lat": 0.0}
    taps = [
        {
            **base_tap,
            "o_boarding_id": n,
            "o_boarding_time": time_at(time),
            "next_o_stop_lon": east(destination_m),
        }
        for n, time, destination_m in [
            (1, "08:00:20", 10_000.1),
            (2, "08:00:20", 20_000),
            (3, "09:00", 300),
        ]
    ]
    tables = {
        "bus_stops": stops,
        "stop_events": events,
        "boardings": taps,
        "feed_versions": FEEDS,
    }
    return write_tables(tmp_path_factory.mktemp("journeys"), tables)


def test_selects_earliest_arrival_and_breaks_ties_by_fewest_rides(
    spark, town, tmp_path
):
    input_paths = f"{town}/boardings.parquet", f"{town}/stop_events.parquet", town
    assert values(find_fastest_journeys(spark, *input_paths, str(tmp_path))) == [
        (MONDAY, 2, 1)
    ]
    columns = (
        "request_id",
        "ride_num",
        "bus_code",
        "from_stop_id",
        "to_stop_id",
        "arrive_time",
    )
    assert values(spark.read.parquet(str(tmp_path)), *columns) == [
        (1, 1, "express", 1, 2, time_at("08:00", 5000)),
        (1, 2, "onward", 3, 5, time_at("08:00", 5000)),
        (2, 1, "slow", 1, 6, time_at("08:00", 9100)),
    ]


def test_transfer_report_does_not_require_planner(spark, town):
    report_df = fastest_journey_transfers(spark, town)
    assert values(report_df, "period", "transfers", "late") == [
        ("2019-05-13", 1, 1),
        ("all", 1, 1),
    ]


def test_transfer_report_avoids_join_explosion_on_busy_lines(spark, tmp_path):
    stops = [(n, "a", None, 0.0, east(5000 * n), None) for n in (1, 2, 3)]
    events = []
    taps = []
    base_tap = {"o_stop_lon": east(5000), "next_o_stop_lon": east(15_000)}
    base_tap |= {"o_stop_lat": 0.0, "next_o_stop_lat": 0.0}
    for n in range(1500):
        events += run(f"in {n}", {1: 7 * n, 2: 7 * n + 900})
        events += run(f"out {n}", {2: 7 * n + 960, 3: 7 * n + 2000})
        taps.append(
            {**base_tap, "o_boarding_id": n, "o_boarding_time": time_at("08:00", 7 * n)}
        )
    tables = {
        "bus_stops": stops,
        "stop_events": events,
        "boardings": taps,
        "feed_versions": FEEDS,
    }
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    report_df = fastest_journey_transfers(spark, write_tables(tmp_path, tables))
    assert values(report_df, "transfers", "late", "max_mins") == [(1500, 0, 16)] * 2
    assert get_shuffle_write_bytes(spark) - shuffle_bytes_before < 5_000_000


def test_empty_input_returns_no_journeys(spark, tmp_path):
    assert not fastest_real_journeys(spark, write_tables(tmp_path, {})).collect()
