"""Tests for the observed timetable: stop time validation and GTFS export."""

import csv
from itertools import combinations, pairwise
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ridetrace.plans.loading import export_timetable
from ridetrace.service import timetable
from ridetrace.service.queries import export_observed_timetable
from ridetrace.sources import gtfs
from ridetrace.sources.tables import read_tables
from tests.building import MONDAY, time_at, values, write_tables

STOPS = [
    (1, "a", 'Praça "A", 1', -7.1, -35.1, 9),
    (2, "a", None, -7.2, -35.2, 3),
    (3, "a", "Three", -7.3, -35.3, 8),
    (4, "a", "Unlocated", None, -35.4, None),
    (9, "a", "Station", -7.9, -35.9, None),
]


def run(bus_code: str, *stop_times) -> list[dict]:
    """Build one trip's stop events from (shape_seq, stop_id, seconds after 23:50, route) tuples."""
    event = {"bus_code": bus_code, "trip_num": 1, "shape_id": "s"}
    return [
        {
            **event,
            "shape_seq": seq,
            "stop_id": stop,
            "event_time": time_at("23:50", s),
            "route": route,
        }
        for seq, stop, s, route in stop_times
    ]


@pytest.fixture(scope="module")
def town(tmp_path_factory) -> str:
    late_start = [
        (1, 3, 2000, "7"),
        (2, 1, 0, "21.0"),
        (2, 2, 30, "21"),
        (3, 4, 60, "1"),
    ]
    out_of_order = [
        (4, 2, 500, "21"),
        (5, 3, 400, "21"),
        (6, 1, 900, "21"),
        (7, 2, -90_000, "2"),
    ]
    events = run("B:1", *late_start, *out_of_order) + run(
        "back", (1, 1, 9, "5"), (2, 2, 8, "5")
    )
    feeds = [("a", MONDAY, MONDAY)]
    tables = {"stop_events": events * 2, "bus_stops": STOPS, "feed_versions": feeds}
    return write_tables(tmp_path_factory.mktemp("timetable"), tables)


def lines(path: Path) -> list[list[str]]:
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


@given(st.lists(st.integers(0, 4), max_size=8))
def test_selects_first_longest_non_decreasing_subsequence(times):
    candidates = (
        indices
        for size in range(9, -1, -1)
        for indices in combinations(range(len(times)), size)
    )
    expected = next(
        indices
        for indices in candidates
        if all(times[a] <= times[b] for a, b in pairwise(indices))
    )
    assert timetable.longest_non_decreasing_indices(times) == list(expected)


def test_trip_is_trimmed_to_trusted_stop_times(spark, town):
    timetable_df = export_observed_timetable(spark, town)
    assert values(
        timetable_df,
        "stop_sequence",
        "route_id",
        "shape_seq",
        "stop_id",
        "arrival_time",
    ) == [
        (1, "007", 2, 1, "23:50:00"),
        (2, "007", 4, 2, "23:58:20"),
        (3, "007", 5, 3, None),
        (4, "007", 6, 1, "24:05:00"),
    ]


def test_export_writes_gtfs_files_and_rerun_archives_previous_feed(
    spark, town, tmp_path
):
    paths = f"{town}/stop_events.parquet", town, str(tmp_path)
    report = export_timetable(spark, *paths, agency={"name": "Town buses"})
    counts = values(report, "trips", "dropped_runs", "stop_times", "untrusted_calls")
    assert counts == [(1, 1, 4, 1)]
    feed = {
        path.stem: lines(path) for path in (tmp_path / "2019_05_13_gtfs").glob("*.txt")
    }
    assert {name: rows.pop(0) for name, rows in feed.items()} == gtfs.FEED_FILES
    trip_id = "B%3A1:1:s"
    assert feed == {
        "agency": [["1", "Town buses", "https://example.org", "Etc/GMT+3"]],
        "calendar_dates": [["20190513", "20190513", "1"]],
        "routes": [["007", "1", "007", "3"]],
        "trips": [[trip_id, "007", "20190513"]],
        "stop_times": [
            [trip_id, "1", "1", "23:50:00", "23:50:00"],
            [trip_id, "2", "2", "23:58:20", "23:58:20"],
            [trip_id, "3", "3", "", ""],
            [trip_id, "4", "1", "24:05:00", "24:05:00"],
        ],
        "stops": [
            ["1", 'Praça "A", 1', "-7.1", "-35.1", "0", "9"],
            ["2", "2", "-7.2", "-35.2", "0", ""],
            ["3", "Three", "-7.3", "-35.3", "0", ""],
            ["9", "Station", "-7.9", "-35.9", "1", ""],
        ],
    }
    export_timetable(spark, *paths)
    (superseded_dir,) = tmp_path.glob("_superseded-*")
    assert lines(superseded_dir / "agency.txt") != lines(
        tmp_path / "2019_05_13_gtfs/agency.txt"
    )


def test_feed_violating_referential_integrity_is_not_published(spark, town, tmp_path):
    stop_tables = read_tables(spark, town, "bus_stops", "feed_versions")
    tables = timetable.build_feed_tables(
        export_observed_timetable(spark, town).checkpoint(), *stop_tables
    )
    tables["stops"] = tables["stops"].filter("stop_id != 3")
    with pytest.raises(gtfs.FeedIntegrityError, match="value='3', file='stop_times'"):
        gtfs.write_feeds(tables, str(tmp_path), [MONDAY], {})
    assert not list(tmp_path.glob("*_gtfs"))
