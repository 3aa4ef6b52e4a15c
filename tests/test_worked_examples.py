"""Query tests on small synthetic tables, with hand-computed results for boundaries and ties.

All points lie on the equator, so a position is its distance in metres east of the prime meridian.
"""

import math
from datetime import date

import pytest

from ridetrace import catalog
from tests.building import MONDAY, time_at, values, write_tables

FEEDS = [("a", MONDAY, MONDAY)]


@pytest.fixture
def answer(spark, tmp_path_factory):
    """Run a query on the given tables and return its sorted rows without ``service_date``."""

    def run_query(name: str, **tables: list) -> list:
        data_dir = write_tables(
            tmp_path_factory.mktemp("worked"), {"feed_versions": FEEDS, **tables}
        )
        rows = values(catalog.queries()[name](spark, data_dir).drop("service_date"))
        return [
            tuple(round(x, 5) if isinstance(x, float) else x for x in row)
            for row in rows
        ]

    return run_query


def east(metres: float) -> float:
    return math.degrees(metres / 6_371_000)


def shape(shape_id: str, route: str, positions) -> list:
    positions = list(positions)
    cumulative_m = [
        sum(abs(b - a) for a, b in zip(positions, positions[1:n]))
        for n in range(1, 200)
    ]
    return [
        (shape_id, seq, route, 0.0, east(position), float(dist_m), None)
        for seq, (position, dist_m) in enumerate(zip(positions, cumulative_m), 1)
    ]


def straight_positions(start: int, end: int) -> range:
    return range(start, end + 1, 100) if start < end else range(start, end - 1, -100)


def pings(*fixes) -> list:
    """Build GPS pings from (bus, seconds after 08:00, position, line), with IDs starting at 1."""
    return [
        (
            gps_id,
            MONDAY,
            bus,
            0.0,
            east(pos),
            None if time is None else time_at("08:00", time),
            line,
        )
        for gps_id, (bus, time, pos, line) in enumerate(fixes, 1)
    ]


def make_bus_pings(line: str, **positions_by_bus: list[int]) -> list:
    """Build pings for each bus at the given positions, 20 minutes apart."""
    points = (
        (bus, *point)
        for bus, path in positions_by_bus.items()
        for point in enumerate(path)
    )
    return pings(*((bus, 1200 * step, pos, line) for bus, step, pos in points))


def run(
    bus: str, stop_times: dict, route: str = "001", start: str = "08:00", **fields
) -> list[dict]:
    """Build stop events for one bus run from a mapping of stop ID to seconds after ``start``."""
    event = {"bus_code": bus, "trip_num": 1, "route": route, "shape_id": "s", **fields}
    return [
        {
            "stop_id": stop,
            "shape_seq": stop,
            "event_time": time_at(start, seconds),
            **event,
        }
        for stop, seconds in stop_times.items()
    ]


def plan(request_id: int, itinerary_id: int, *legs) -> list:
    """Build planned legs from (route, from stop, to stop, local start) per ride or minutes per walk."""
    rows = []
    for leg_id, leg in enumerate(legs, 1):
        mode, mins = ("BUS", 10) if isinstance(leg, tuple) else ("WALK", leg)
        *ride, start = leg if mode == "BUS" else (None, None, None, "07:50")
        times = time_at(start, 3 * 3600), time_at(start, 3 * 3600 + 60 * mins)
        rows.append(
            (
                MONDAY,
                request_id,
                itinerary_id,
                leg_id,
                MONDAY,
                *times,
                mode,
                *ride,
                mins,
            )
        )
    return rows


def leg(
    request_id: int, leg_id: int, planned: tuple, observed: tuple, **fields
) -> dict:
    """Build a matched leg from planned and observed (start, end) times in seconds after 08:00."""
    times = [
        None if time is None else time_at("08:00", time)
        for time in (*planned, *observed)
    ]
    time_fields = dict(zip(("sch_start", "sch_end", "obs_start", "obs_end"), times))
    ride = {
        "leg_mode": "BUS",
        "route": "A",
        "bus_code": "A",
        "trip_num": 1,
        "from_stop_id": 1,
    }
    return {
        "request_id": request_id,
        "itinerary_id": 1,
        "leg_id": leg_id,
        **time_fields,
        **ride,
        **fields,
    }


SHORT_TURN_SHAPES = [
    *shape("a", "M", straight_positions(0, 10_000)),
    *shape("b", "M", straight_positions(10_000, 0)),
    *shape("c", "M", straight_positions(0, 6000)),
]
TWO_ROUND_TRIPS = [0, 3000, 6000, 8000, 10_000, 8000, 6000, 3000] * 2 + [0]
IDENTICAL_SHAPES = [
    *shape("9", "001", [0, 100, 100, 400]),
    *shape("10", "001", [0, 100, 100, 400]),
]


def test_vehicle_track_uses_first_in_service_line(answer):
    fixes = [
        ("A", 60, 350, "001"),
        ("A", 60, 300, "002"),
        ("A", 0, 0, "REC"),
        ("A", 30, 100, None),
    ]
    fixes += [("A", None, 9000, "003"), ("B", 5, 0, "REC")]
    assert answer(
        "vehicle_tracks", shape_points=IDENTICAL_SHAPES, gps_pings=pings(*fixes)
    ) == [
        ("A", "001", 4, 1, time_at("08:00"), time_at("08:01"), 250, 2),
        ("B", None, 1, 1, time_at("08:00:05"), time_at("08:00:05"), 0, 0),
    ]


def test_snapping_breaks_ties_by_lexicographic_shape_id_then_last_vertex(answer):
    fixes = [(None, None, 90, "001"), ("A", 0, 1510.9, "001"), ("A", 0, 1511.1, "001")]
    fixes += [("A", 0, 90, "1"), ("A", 0, 90, "REC"), ("A", 0, 90, None)]
    assert answer(
        "snap_pings_to_route", shape_points=IDENTICAL_SHAPES, gps_pings=pings(*fixes)
    ) == [
        (1, "10", 3, 100, 10, False),
        (2, "10", 4, 400, 1110.9, False),
        (3, "10", 4, 400, 1111.1, True),
    ]


def test_untagged_bus_is_assigned_route_near_most_in_service_pings(answer):
    fixes = [("U", 0, pos, None) for pos in (499.9, 500.1, 5050)] + [
        ("U", 9, 5000, "REC")
    ]
    fixes += [("V", 0, 3000, "777"), ("W", 0, 0, "REC"), ("X", 0, 0, "001")]
    fixes += [("Y", 0, 5000, "777"), ("Y", 0, 5000, "777"), ("Y", 1, 50, "001")]
    shapes = IDENTICAL_SHAPES + shape("z", "002", [5000])
    assert answer(
        "untagged_bus_routes", shape_points=shapes, gps_pings=pings(*fixes)
    ) == [
        ("U", 3, "001", 1),
        ("V", 1, None, 0),
        ("Y", 3, "002", 2),
    ]


def test_gap_of_exactly_ten_minutes_is_not_an_outage(answer):
    fixes = [
        ("A", 0, 0, "1"),
        ("A", 600, 5, "1"),
        ("A", 600, 5, "2"),
        ("A", 1201, 9, "1"),
    ]
    fixes += [("A", 600, 7, "1"), ("A", None, 7, "1"), (None, 0, 0, "1")]
    assert answer("gps_quality_report", gps_pings=pings(*fixes)) == [
        (None, 1, 1, 0, 0, 0, 0, None),
        ("A", 6, 1, 1, 1, 1, 1, 601),
    ]


def test_stop_spacing_uses_max_stop_id_per_vertex(answer):
    stops = [
        (1, "9", 1),
        (2, "9", 2),
        (7, "9", 2),
        (3, "9", 4),
        (3, "9", 4),
        (4, "9", None),
    ]
    assert answer("stop_spacing", shape_points=IDENTICAL_SHAPES, shape_stops=stops) == [
        ("9", 1, 1, 7, 100, 0.10011, 0.0009),
        ("9", 2, 7, 3, 300, 0.30034, 0.0027),
        ("9", 4, 3, None, None, None, None),
    ]


NOON_TABLES = {
    "places": [(1, "Square", 0.0, 0.0)],
    "bus_stops": [
        (stop, "a", None, 0.0, east(pos), {1: 60, 2: 50, 3: 50}.get(stop))
        for stop, pos in {1: 132.5, 2: 5000, 3: 5000, 8: 1599.9, 9: 1600.1}.items()
    ],
    "stop_events": [
        *run("caught on arrival", {1: 100, 2: 1800}, start="12:00"),
        *run("a second too early", {1: 99, 7: 500}, start="12:00"),
        *run(
            "a minute to change", {3: 1860, 11: 3600, 4: 4200, 5: 4201}, start="12:00"
        ),
        *run("no time to change", {2: 1859, 6: 2000}, start="12:00"),
        *run("direct and as late", {1: 200, 4: 4200}, start="12:00"),
        *run("onward", {5: 4261, 10: 5000}, start="12:00"),
    ],
}


def test_isochrone_limits_are_inclusive(answer):
    assert answer("isochrone_from_places", **NOON_TABLES) == [
        (1, 1, 100, 0, 30),
        (1, 2, 1800, 1, 30),
        (1, 4, 4200, 1, 70),
        (1, 8, 1203, 0, 30),
        (1, 11, 3600, 2, 60),
    ]


def test_station_reachability_has_no_travel_time_limit(answer):
    assert answer("station_reachability", **NOON_TABLES) == [
        *[
            (50, 2, 0, 0, 30),
            (50, 3, 0, 0, 30),
            (50, 4, 4200, 1, 70),
            (50, 5, 4201, 1, None),
        ],
        *[(50, 6, 2000, 1, 60), (50, 10, 5000, 2, None), (50, 11, 3600, 1, 60)],
        *[
            (60, 1, 0, 0, 30),
            (60, 2, 1800, 1, 30),
            (60, 4, 4200, 1, 70),
            (60, 5, 4201, 2, None),
        ],
        *[(60, 7, 500, 1, 30), (60, 10, 5000, 3, None), (60, 11, 3600, 2, 60)],
    ]


def make_tap(
    boarding_id: int,
    bus: str | None,
    route: str | None,
    stop: int,
    time: str,
    card=None,
) -> dict:
    origin = {"o_bus_code": bus, "o_route": route, "o_stop_id": stop, "o_trip_num": 1}
    coords = {"o_stop_lat": 0.0, "o_stop_lon": east(3000 if stop == 2 else 0)}
    coords |= {"next_o_stop_lat": 0.0, "next_o_stop_lon": east(6000)}
    boarding = {
        "o_boarding_id": boarding_id,
        "card_num": card,
        "o_boarding_time": time_at(time),
    }
    return boarding | origin | coords


LEGS_WITH_TRANSFER = ("001", 1, 2, "08:00"), ("002", 3, 4, "08:25")
TAP_TABLES = {
    "bus_stops": [
        (stop, "a", None, 0.0, east(pos), 50 if stop == 1 else None)
        for stop, pos in {1: 0, 2: 3000, 3: 3100, 4: 6000, 5: 6500}.items()
    ],
    "stop_events": run("A", {1: 0, 2: 1200, 5: 2400})
    + run("C", {3: 1440, 4: 2280}, "2"),
    "boardings": [
        *[make_tap(1, "A", "1", 1, "08:00", card="007")] * 2,
        make_tap(2, "A", "1.0", 1, "08:01", card="007"),
        make_tap(3, "A", "001", 2, "08:20"),
        make_tap(4, "unseen", "001", 1, "08:06"),
        make_tap(5, "A", "001", 1, "08:05"),
        make_tap(6, "42 ", "009", 1, "08:00"),
        make_tap(7, "0042", "21", 50, "09:00"),
        make_tap(8, "0042", None, 50, "09:00"),
        make_tap(9, None, None, 9, "09:00"),
    ],
    "planned_legs": [
        *plan(1, 1, ("001", 1, 5, "08:00")),
        *plan(1, 2, 1, *LEGS_WITH_TRANSFER),
        *plan(2, 1, *LEGS_WITH_TRANSFER),
        *plan(2, 2, *LEGS_WITH_TRANSFER),
        *plan(3, 1, ("001", 2, 5, "08:20")),
        *plan(4, 1, ("001", 1, 2, "08:10")),
        *plan(5, 1, ("002", 3, 4, "08:25")),
        *plan(7, 1, ("21.0", 1, 2, "09:00")),
        *plan(7, 2, ("001", 1, 2, "09:00")),
        *plan(8, 1, 2, ("001", 1, 2, "09:00")),
        *plan(8, 2, ("002", 3, 4, "09:00"), ("001", 1, 2, "09:30")),
    ],
}


def test_terminal_tap_requires_route_match_only_if_route_has_own_turnstiles(answer):
    assert answer("match_terminal_taps", **TAP_TABLES) == [
        (7, 1, 50, 1, "021", 1),
        (8, 1, 50, 2, "001", 1),
    ]


def test_tap_matching_breaks_ties_by_lowest_request_id(answer):
    assert answer("match_taps_by_stop", **TAP_TABLES) == [
        *[
            (1, 7, 1, 1, 0),
            (2, 7, 1, 1, 60),
            (3, 1, 3, 1, 0),
            (4, 7, 4, 1, 240),
            (5, 7, 1, 1, 300),
        ],
        *[(boarding_id, 0, None, None, None) for boarding_id in (6, 7, 8, 9)],
    ]


def test_penalty_can_favour_slower_direct_ride(answer):
    assert answer("infer_destinations_by_penalty", **TAP_TABLES) == [
        (1, "007", 1, 5, 2400, False),
        (2, "007", 1, 4, 2230, True),
        (3, None, 1, 5, 1200, True),
    ]


def test_match_rates_count_remaining_taps_per_inference_stage(answer):
    assert answer("inference_match_rates", **TAP_TABLES) == [(9, 6, 5, 4, 3, 80, 60)]


def test_od_matrix_is_scaled_to_total_taps_per_origin(answer):
    assert answer("od_matrix", **TAP_TABLES) == [
        (1, 4, 2, 1, 2, 38, 5),
        (2, 5, 1, 0, 0, 20, 1),
    ]


def test_trip_load_applies_alightings_before_boardings(answer):
    assert answer("bus_trip_loads", **TAP_TABLES) == [
        ("001", "A", 1, 3, 59, 2, time_at("08:01")),
        ("002", "C", 1, 2, 28, 2, time_at("08:24")),
    ]


def test_export_preserves_special_characters_in_card_number(answer):
    card = ' 0,"7"\r\né '
    taps = [
        make_tap(1, "A", "1", 1, "08:00", card),
        make_tap(3, "A", "1", 2, "08:20", ""),
    ]
    assert answer("export_inferred_trips", **TAP_TABLES | {"boardings": taps}) == [
        (1, card, 2, 4, time_at("07:59"), time_at("08:38"), 3, "001>002", 2040),
        (3, None, 1, 5, time_at("08:20"), time_at("08:40"), 1, "001", 1200),
    ]


def test_tap_pairs_use_nearest_event_and_wrap_around_per_card(answer):
    taps = [
        *[make_tap(1, "A", "1", 99, "08:10", "c")] * 2,
        make_tap(2, "A", "1", 99, "09:10", "c"),
        make_tap(3, "0042", "1", 4, "09:10", "c"),
        make_tap(4, "A", "1", 1, "09:10:01", "lone"),
        make_tap(5, "A", "2", 1, "08:00"),
        make_tap(6, None, "1", 1, "08:00"),
    ]
    first = (time_at("08:00"), 0, 0)
    second = (time_at("08:40"), 0, 0.05846)
    assert answer("build_tap_pairs", **TAP_TABLES | {"boardings": taps}) == [
        (1, "c", time_at("08:10"), 1, 1, *first, 2, time_at("09:10"), *second),
        (
            2,
            "c",
            time_at("09:10"),
            5,
            1,
            *second,
            3,
            time_at("09:10"),
            None,
            0,
            0.05396,
        ),
        (
            3,
            "c",
            time_at("09:10"),
            4,
            None,
            None,
            0,
            0.05396,
            1,
            time_at("08:10"),
            *first,
        ),
        (4, "lone", time_at("09:10:01"), *[None] * 10),
        *[
            (boarding_id, None, time_at("08:00"), *[None] * 10)
            for boarding_id in (5, 6)
        ],
    ]


def test_loop_terminus_is_placed_at_both_ends_of_shape(answer):
    stops = [
        (1, "o", 10),
        (1, "o", 10),
        (5, "o", 20),
        (99, "o", 25),
        (2, "o", 30),
        (1, "o", 40),
    ]
    stops += [(3, "o", None), (3, "absent", 1)]
    loop = shape("o", "001", [0, 3000, 6490, 3020, 5])
    assert answer(
        "place_stops_on_shapes", shape_points=loop, shape_stops=stops, **TAP_TABLES
    ) == [
        ("a", "o", 1, 1, 1, 0, 0),
        ("a", "o", 2, 5, 3, 6490, 10),
        ("a", "o", 4, 2, 4, 9960, 20),
        ("a", "o", 5, 1, 5, 12_975, 5),
    ]


def test_one_shared_leg_flags_itinerary_as_duplicate(answer):
    leg_counts = {1: 5, 2: 5, 3: 4, 4: 6, 5: 5}
    shared_with = {(2, 5): 1, (5, 1): 2}
    legs = [
        leg(
            request_id,
            n,
            (shared_with.get((request_id, n), request_id), 99),
            (None, None),
        )
        for request_id, leg_count in leg_counts.items()
        for n in range(1, leg_count + 1)
    ]
    assert answer("screen_matched_itineraries", matched_legs=legs + legs[:2]) == [
        (1, 1, 5, False, False, True),
        (2, 1, 5, False, True, False),
        (3, 1, 4, True, False, False),
        (4, 1, 6, False, False, False),
        (5, 1, 5, False, True, False),
    ]


def test_leg_position_is_not_shifted_by_missing_legs(answer):
    legs = [*[leg(1, 4, (0, 60), (90, 0))] * 2, leg(2, 5, (0, 60), (0, 60))]
    legs += [leg(3, 4, (0, 60), (0, None), leg_mode="WALK")]
    rows = answer("legs_at_position", matched_legs=legs)
    assert [(row[0], row[3], row[-1]) for row in rows] == [
        (1, "BUS", -1.5),
        (3, "WALK", None),
    ]


# Each tuple: first boarding time, observed and planned seconds to the second boarding, both routes.
TRANSFERS = [
    ride
    for request_id, (start, observed_s, planned_s, *routes) in enumerate(
        [
            (0, 605, 0, "A", "B"),
            (0, 606, 0, "A", "B"),
            (3599, 4200, 5000, "A", "B"),
            (3600, 4201, 4200, "A", "B"),
            (3600, 7201, 4201, "B", "A"),
            (3600, 4500, 0, None, "A"),
            (3600, 4300, 0, "B", "B"),
        ]
    )
    for ride in (
        leg(request_id, 1, (0, 0), (start, None), route=routes[0]),
        leg(request_id, 4, (planned_s, 0), (start + observed_s, None), route=routes[1]),
    )
]


def test_fare_window_by_hour_includes_exactly_seventy_minutes(answer):
    by_hour = answer("fare_window_by_hour", matched_legs=TRANSFERS * 2)
    assert by_hour == [(8, 2, 0, 2, 0, 0), (9, 4, 4, 0, 100, 1)]


def test_fare_window_sweep_upper_bound_is_inclusive(answer):
    assert answer("fare_window_sweep", matched_legs=TRANSFERS) == [
        *[(mins, 1, 5, 83.33333, -1) for mins in range(30, 70, 5)],
        (70, 2, 4, 66.66667, 0),
        *[(mins, 5, 1, 16.66667, 3) for mins in range(75, 121, 5)],
    ]


def test_worst_route_pairs_break_ties_by_fewer_transfers_then_name(answer):
    assert answer("worst_route_pairs", matched_legs=TRANSFERS) == [
        (1, "B", "A", 1, 1, 100, 7201),
        (2, "B", "B", 1, 1, 100, 4300),
        (3, "A", "B", 3, 1, 33.33333, 4201),
    ]


def change(
    request_id: int,
    obs_arrival,
    walk_s,
    sch_departure: int,
    obs_departure,
    stop: int = 1,
) -> list[dict]:
    """Build a transfer: a ride due at 600 s, a planned 100 s walk and a second ride from ``stop``."""
    return [
        leg(request_id, 1, (0, 600), (0, obs_arrival)),
        leg(request_id, 2, (600, 700), (0, walk_s), leg_mode="WALK"),
        leg(
            request_id,
            3,
            (sch_departure, 9999),
            (obs_departure, 9999),
            route="B",
            from_stop_id=stop,
        ),
    ]


def test_transfer_time_splits_into_ride_walk_and_wait(answer):
    legs = (
        change(1, 600, 200, 0, 700)
        + change(2, 1000, None, 0, 4200)
        + change(3, None, 0, 0, 900)
    )
    legs += change(4, 600, 100, 0, 4201) + change(5, 600, 100, 0, 800, stop=77)
    assert answer("transfer_breakdown_by_station", **TAP_TABLES, matched_legs=legs) == [
        (50, False, 2, 800, 100, 1550),
        (50, True, 1, 600, 100, 3501),
        (77, False, 1, 600, 100, 100),
    ]


def test_connection_is_missed_only_when_delay_exceeds_slack(answer):
    legs = (
        change(1, 650, 0, 750, 750)
        + change(2, 651, 0, 750, 1650)
        + change(3, 601, 0, 700, None)
    )
    legs += change(4, 900, 0, 699, 999) + change(5, None, 0, 700, 999)
    assert answer("missed_connections", matched_legs=legs) == [
        (2, 1, 1, "A", "B", 50, 51, 900),
        (3, 1, 1, "A", "B", 0, 1, None),
    ]


def test_stop_events_are_deduplicated_after_route_normalisation(answer):
    valid_fields = {"problem": "NO_PROBLEM", "snap_m": 10.0}
    events = run("A", {1: 0}, "1", **valid_fields) + run(
        "A", {1: 0}, "1.0", **valid_fields
    )
    events += run("A", {2: 9}, problem="BETWEEN") + run(
        "B", {1: 0}, problem="TRIP_PROBLEM"
    )
    events += run("B", {2: 0}, problem="OUTLIER_POINT", snap_m=40.0)
    events += run(None, {3: 0}, problem="BETWEEN", event_time=None)
    assert answer("stop_event_quality", stop_events=events) == [
        ("001", 5, 1, 1, 1, 1, 1, 2, 25)
    ]


TWO_RUNS = [
    event
    | {
        "dist_m": [0.0, 100.0, 400.0, 400.0][event["stop_id"] - 1],
        "problem": "NO_PROBLEM",
    }
    for event in (
        *run("A", {1: 0, 2: 40, 3: 120, 4: 120}),
        *run("B", {1: 600, 2: 610, 3: 720}),
        *run("B", {2: 700}),
    )
]


def test_interpolation_error_is_computed_from_adjacent_events(answer):
    assert answer("interpolation_error", stop_events=TWO_RUNS) == [
        ("s", 3, 10, 12.90994, 20)
    ]


def test_zero_duration_segments_are_excluded(answer):
    assert answer("segment_travel_times", stop_events=TWO_RUNS) == [
        (1, 2, 8, 2, 25, 25, 37, 14.4),
        (2, 3, 8, 2, 95, 95, 107, 11.36842),
    ]


def test_bunching_requires_different_bus_under_quarter_of_median_headway(answer):
    arrivals = zip("ABCDEFFG", [0, 100, 199, 599, 999, 1399, 1400, 1800])
    events = [event for bus, time in arrivals for event in run(bus, {1: time})]
    assert [
        row[4:] for row in answer("stop_headways", stop_events=events + events[:3])
    ] == [
        *[("B", 100, False), ("C", 99, True), ("D", 400, False), ("E", 400, False)],
        *[("F", 400, False), ("F", 1, False), ("G", 400, False), (None, None, False)],
    ]


def test_irregular_headways_increase_expected_wait(answer):
    events = run("A", {1: 0, 2: 5}) + run("B", {1: 100}, "1")
    events += run("C", {1: 100}) + run(None, {1: 400})
    assert answer("expected_waits", stop_events=events) == [
        ("001", 1, 2, 200, 300, 125)
    ]


def make_run_events(*spans: tuple) -> list[dict]:
    """Build stop events for bus A from one (trip, shape, start second, end second) per run."""
    runs = (
        run("A", {1: a, 2: b}, trip_num=trip, shape_id=shape_id)
        for trip, shape_id, a, b in spans
    )
    return [event for events in runs for event in events]


def test_longest_layover_breaks_ties_by_earliest(answer):
    spans = (
        (1, "a", 0, 1800),
        (1, "b", 2400, 3600),
        (2, "a", 3300, 4800),
        (2, "b", 5400, 7200),
    )
    assert answer("terminal_layovers", stop_events=make_run_events(*spans)) == [
        ("A", 1, "a", time_at("08:00"), time_at("08:30"), None, False),
        ("A", 1, "b", time_at("08:40"), time_at("09:00"), 600, True),
        ("A", 2, "a", time_at("08:55"), time_at("09:20"), -300, False),
        ("A", 2, "b", time_at("09:30"), time_at("10:00"), 600, False),
    ]


def departures(*starts: tuple) -> list[dict]:
    """Build a single-leg itinerary on bus A for each (trip, planned second, observed second)."""
    numbered = enumerate(starts)
    return [
        leg(n, 1, (sch, 0), (obs, 0), trip_num=trip) for n, (trip, sch, obs) in numbered
    ]


DEPARTURES_AROUND_NINE = departures(
    (1, 0, -60), (1, 0, -60), (1, 9, 9), (1, 3599, 3899), (1, 3600, 3610)
)


def test_departures_are_deduplicated_and_grouped_by_scheduled_hour(answer):
    assert answer("schedule_deviation", matched_legs=DEPARTURES_AROUND_NINE) == [
        ("A", 8, 3, 1, 80, 120, 0, 240),
        ("A", 9, 1, 0, 10, 10, 10, 10),
    ]


def test_fleet_and_delay_includes_hours_from_any_table(answer):
    taps = [*[make_tap(1, "A", "1", 1, "08:00")] * 2, make_tap(2, "A", "1", 1, "10:00")]
    events = run("A", {1: 0, 2: 3599}) + run("B", {1: 5}) + run(None, {1: 16 * 3600})
    tables = {
        "matched_legs": DEPARTURES_AROUND_NINE,
        "boardings": taps,
        "stop_events": events,
    }
    assert answer("fleet_and_delay_by_hour", **tables) == [
        (time_at("08:00"), 2, 1, 3, 0.5, 80),
        (time_at("09:00"), 0, 0, 1, None, 10),
        (time_at("10:00"), 0, 1, 0, None, None),
        (time_at("08:00", 16 * 3600), 0, 0, 0, None, None),
    ]


def test_layover_buckets_are_floored_and_capped(answer):
    spans = [
        (1, "a", 0, 100),
        (2, "a", 399, 500),
        (3, "a", 800, 900),
        (4, "a", 3900, 4000),
    ]
    starts = [
        (1, 0, 50),
        (2, 389, 399),
        (3, 800, 900),
        (3, 800, 901),
        (3, 800, 810),
        (3, 800, 840),
    ]
    tables = {
        "stop_events": make_run_events(*spans, (5, "a", 3950, 4100)),
        "matched_legs": departures(*starts, (4, 3950, 3900), (5, 0, 4000)),
    }
    by_layover = answer("layover_delay_effect", **tables)
    assert by_layover == [(0, 1, 10, 10), (5, 3, 50, 40), (40, 1, -50, -50)]


def test_itinerary_feature_summary_for_two_direct_rides(answer):
    # Tap 1 boards bus A at 08:00 and tap 3 at 08:20; both are planned to take ten minutes.
    direct_legs = [
        *plan(1, 1, ("001", 1, 5, "08:00")),
        *plan(3, 1, ("001", 2, 5, "08:20")),
    ]
    summary = answer(
        "itinerary_feature_summary", **TAP_TABLES | {"planned_legs": direct_legs}
    )
    assert [row for row in summary if not row[0].startswith("next_")] == [
        ("obs_duration_mins", 2, 30, 14.14214, 20, 25, 30, 35, 40),
        ("origin_km", 2, *[0] * 7),
        ("sch_duration_mins", 2, 10, 0, *[10] * 5),
        ("start_diff_s", 2, *[0] * 7),
    ]


def test_only_gaps_over_100_minutes_are_outliers(answer):
    starts_by_request = {1: [0, 6000], 2: [0, 6001, 6100, 13_100]}
    legs = [
        leg(request_id, leg_id, (0, 1), (start, None))
        for request_id, starts in starts_by_request.items()
        for leg_id, start in enumerate(starts)
    ]
    assert answer("outlier_itineraries", matched_legs=legs * 2) == [(2, 1, 2, 7000)]


def test_planner_attempts_include_retries_but_not_duplicate_rows(answer):
    attempts = [
        (1, "01:00", 1.0),
        (1, "01:00", 1.0),
        (1, "02:00", 3.0),
        (2, "01:00", None),
    ]
    responses = [
        (request_id, MONDAY, time_at(time), latency, None)
        for request_id, time, latency in attempts
    ]
    summary = answer("planner_latency_summary", plan_responses=responses)
    assert summary == [(3, 2, 2, 2, 1.41421, 1, 1.5, 2, 2.5, 3)]


def test_grid_cell_coordinates_are_truncated_not_rounded(answer):
    fixes = [
        ("A", -38.20417, "06:10"),
        ("A", -38.209, "06:19:59"),
        ("B", -38.2, "06:20"),
    ]
    rows = [
        (n, MONDAY, bus, -5.1, lon, time_at(time), None)
        for n, (bus, lon, time) in enumerate(fixes)
    ]
    rows += [
        (7, MONDAY, "B", 5.12345, 0.0, time_at("06:10"), None),
        (8, MONDAY, None, *rows[0][3:]),
    ]
    assert answer("ping_grid_counts", gps_pings=rows) == [
        ("-5.1**-38.2*", "062", 1, 1),
        ("-5.1**-38.20", "061", 2, 1),
        ("5.1230.0**", "061", 1, 1),
    ]


def test_missing_service_days_checks_each_table_over_combined_date_range(answer):
    saturday_pings = [
        {"gps_id": gps_id, "service_date": date(2019, 5, 11)} for gps_id in (1, 2)
    ]
    days = answer(
        "missing_service_days", gps_pings=saturday_pings, stop_events=run("A", {1: 0})
    )
    assert len(days) == 18 and {row[-1] for row in days if row[0] == "boardings"} == {3}
    assert [row[1:] for row in days if row[0] == "gps_pings"] == [
        (0, True, False, 2),
        (0, True, True, 2),
        (2, False, False, 2),
    ]


def test_walking_links_are_limited_to_one_km_and_same_feed(answer):
    stop_specs = [
        (1, "a", 0, 9),
        (2, "a", 0, 9),
        (3, "a", 999.99, None),
        (4, "a", -1000.01, 9),
    ]
    stops = [
        (n, feed, None, 0.0, east(m), station)
        for n, feed, m, station in [*stop_specs, (5, "b", 0, 9)]
    ]
    assert answer("walking_links", bus_stops=stops) == [
        ("a", 1, 2, 0, True),
        ("a", 1, 3, 999.99, False),
        ("a", 2, 3, 999.99, False),
    ]


def test_ride_summary_requires_positive_duration_and_keeps_null_route_group(answer):
    ends = [(60, "A"), (180, "A"), (0, "A"), (None, "A"), (300, None)]
    legs = [
        leg(1, n, (0, 1), (0, end), route=route) for n, (end, route) in enumerate(ends)
    ]
    assert answer("ride_time_summary", matched_legs=legs * 2) == [
        ("all", None, 3, 3, 2, 1, 2, 3, 4, 5),
        ("route", None, 1, 5, None, 5, 5, 5, 5, 5),
        ("route", "A", 2, 2, 1.41421, 1, 1.5, 2, 2.5, 3),
    ]


def test_prepare_planned_legs_converts_to_local_time_and_joins_feed_stops(answer):
    planned = plan(1, 1, ("21.0", 1, 99, "22:55"), 2)
    prepared = answer(
        "prepare_planned_legs", **TAP_TABLES | {"planned_legs": planned * 2}
    )
    assert [row[2:] for row in prepared] == [
        (
            1,
            "BUS",
            "021",
            time_at("22:55"),
            time_at("23:05"),
            "a",
            1,
            99,
            50,
            None,
            0,
            0,
            None,
            None,
        ),
        (2, "WALK", None, time_at("07:50"), time_at("07:52"), "a", *[None] * 8),
    ]
