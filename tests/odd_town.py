"""Generate a small synthetic transit dataset covering the edge cases the schemas allow.

Values are drawn from small sets and timestamps are coarse, so ties, boundary values, duplicates
and nulls are common. Bus positions are random, which exercises branches that a bus following its
route would never reach.
"""

import json
import random
from datetime import UTC, date, timedelta
from itertools import product
from pathlib import Path

from ridetrace.schemas import BOARDINGS, STOP_EVENTS
from tests.building import MONDAY, time_at, write_tables

# The first day has no feed version, the second has two, and the third is a Sunday.
DAYS = [date(2019, 5, 9), date(2019, 5, 11), date(2019, 5, 12), MONDAY]

STOPS = range(1, 9)
ROUTE_ID_VARIANTS = {
    "021": ["21", "21.0", "021"],
    "005": ["5", "005"],
    "903A": ["903A"],
}
BUSES = ["A1", "A2", "a1"]

_LINE_POINTS = [(0.0, 0.003 * step) for step in range(31)]
_LOOP_POINTS = [*_LINE_POINTS[:12], *((0.003, lon) for _, lon in _LINE_POINTS[11::-1])]
SHAPES = {
    "021": {"9": _LINE_POINTS, "10": _LINE_POINTS[::-1]},
    "005": {
        "20": _LINE_POINTS,
        "21": _LINE_POINTS[::-1],
        "22": _LINE_POINTS[:25],
        "23": _LINE_POINTS[24::-1],
    },
    "903A": {
        "30": _LOOP_POINTS,
        "31": [*_LOOP_POINTS[::-1], _LOOP_POINTS[-1]],
        "32": _LINE_POINTS,
    },
    "007": {"40": _LINE_POINTS[:1], "41": _LINE_POINTS[4:6]},
    "008": {"50": _LINE_POINTS, "51": _LINE_POINTS[5:], "52": _LINE_POINTS[:4:-1]},
}
_ORIGIN = (-5.1, -38.2)


def write(output_dir: Path, seed: int = 1) -> str:
    """Write all input tables to ``output_dir``."""
    generator = _TownGenerator(seed)
    planned_legs = generator.planned_legs()
    events = generator.stop_events()
    tables = {
        "feed_versions": [("b", DAYS[1], MONDAY), ("a", date(2019, 5, 10), DAYS[1])],
        "places": [
            (1, "Praça", -5.1, -38.2),
            (2, "Cais", -5.103, -38.12),
            (3, "Longe", 5.1, 10.0),
        ],
        "shape_points": generator.shape_points(),
        "shape_stops": generator.repeated(generator.shape_stops()),
        "bus_stops": generator.bus_stops(),
        "gps_pings": generator.pings(),
        "gps_feed_lines": generator.repeated(generator.feed_lines()),
        "stop_events": generator.repeated(events),
        "planned_legs": generator.repeated(planned_legs),
        "plan_responses": generator.repeated(generator.responses()),
        "boardings": generator.repeated(generator.boardings(events)),
        "matched_legs": generator.repeated(generator.matched_legs()),
    }
    for rows in tables.values():
        generator.shuffle(rows)
    tables["planner_replies"] = generator.replies(
        tables["boardings"], tables["plan_responses"]
    )
    return write_tables(output_dir, tables)


def _place(stop_id: int) -> tuple[float, float]:
    return _ORIGIN[0], round(_ORIGIN[1] + 0.006 * (stop_id - 1), 6)


def _first_ride(request_idx: int) -> tuple[str, int]:
    """Return the origin route and stop shared by the boarding and itineraries with this index."""
    return (
        list(ROUTE_ID_VARIANTS)[request_idx % len(ROUTE_ID_VARIANTS)],
        STOPS[request_idx % len(STOPS)],
    )


class _TownGenerator(random.Random):
    def maybe(self, value, null_rate: float = 0.05):
        return None if self.random() < null_rate else value

    def repeated(self, rows: list) -> list:
        return rows + self.sample(rows, len(rows) // 8)

    def moment(self, day: date, step_s: int = 300):
        return time_at("11:00", step_s * self.randrange(4 * 3600 // step_s), day)

    def spelled(self, route: str) -> str:
        return self.choice(ROUTE_ID_VARIANTS[route])

    def shape_points(self) -> list:
        rows = []
        for route, shapes in SHAPES.items():
            for shape_id, points in shapes.items():
                dist_m = 0.0
                for point_idx, (lat_offset, lon_offset) in enumerate(points):
                    lat = round(_ORIGIN[0] + lat_offset, 6)
                    lon = round(_ORIGIN[1] + lon_offset, 6)
                    for duplicate_idx in range(self.choice([1, 1, 1, 2])):
                        seq = 2 * point_idx + duplicate_idx - 4
                        rows.append(
                            (shape_id, seq, route, lat, lon, dist_m, self.maybe("low"))
                        )
                    dist_m += self.choice([0, 100, 150.5])
        return rows

    def shape_stops(self) -> list:
        shape_ids = [
            *(shape_id for shapes in SHAPES.values() for shape_id in shapes),
            "absent",
        ]
        return [
            (self.choice([*STOPS, 99]), shape_id, self.maybe(self.randrange(-4, 60)))
            for shape_id in shape_ids
            for _ in range(45)
        ]

    def bus_stops(self) -> list:
        names = ['Rua "A", 1', " São João ", "", "a\\b", "two\nlines", "#7", None]
        extreme_coords = {
            50: (89.999, 0.0),
            51: (89.999, 180.0),
            60: (0.0, 179.998),
            61: (0.0, -179.998),
        }
        parent_ids = {1: 50, 2: 50, 5: 6, 7: 6}
        return [
            (
                stop_id,
                feed,
                self.choice(names),
                *map(self.maybe, extreme_coords.get(stop_id) or _place(stop_id)),
                self.maybe(parent_ids.get(stop_id), 0.1),
            )
            for feed in "ab"
            for stop_id in (*STOPS, *extreme_coords)
            if (feed, stop_id) != ("a", 8)
        ]

    def pings(self) -> list:
        rows = []
        for day in DAYS[1::2]:
            ping_ids = iter(self.sample(range(10_000), 10_000))
            for bus_idx, route in enumerate(
                [*SHAPES, "005", "005", "903A", "777", None, "REC"]
            ):
                time = time_at("23:00" if bus_idx % 4 == 3 else "10:00", day=day)
                for _ in range(70 if bus_idx < 3 else self.choice([1, 20, 70, 70])):
                    time += timedelta(
                        seconds=self.choice([0, 45, 45, 45, 600, 601, 900])
                    )
                    mid_route_offsets = self.uniform(0, 0.09), self.uniform(0, 0.09)
                    lon_offset = self.choice([0, 0.09, 0.072, *mid_route_offsets])
                    lat_offset = self.choice([0, 0, 0.0004, 0.0031, 0.03])
                    coords = (
                        round(_ORIGIN[0] + lat_offset, 5),
                        round(_ORIGIN[1] + lon_offset, 4) + 0.00003,
                    )
                    for _ in range(self.choice([1, 1, 1, 1, 2])):
                        reported_coords = (0.0, 0.0) if self.random() < 0.02 else coords
                        reported_route = self.choice([route] * 12 + ["REC", "021"])
                        fields = (f"B{bus_idx}", *reported_coords, time, reported_route)
                        nullable_fields = (self.maybe(field, 0.02) for field in fields)
                        rows.append((next(ping_ids), day, *nullable_fields))
        return rows

    def feed_lines(self) -> list:
        files = [
            (
                "x/2020-01-01/vehicle_locations_2019-05-17.csv",
                "wide",
                17,
                (12, 16, 6, 8, 9),
            ),
            ("x/preprocessed_2019-05-17.csv", "wide", 17, (12, 16, 6, 8, 9)),
            ("preprocessed_/unit_log_2018-11-04.csv", "unit", 11, (0, 4, 5, 1, 6)),
            ("x/unit_log_2019-02-30.csv", "unit", 11, (0, 4, 5, 1, 6)),
            ("2019_03_01_veiculos.csv", "narrow", 5, range(5)),
            ("x/veiculos.csv", "narrow", 5, range(5)),
            ("x/other_2019-05-17.csv", "other", 5, range(5)),
        ]
        rows = []
        for path, layout, num_columns, positions in files:
            time_format = (
                "%d/%m/%Y %H:%M:%S" if layout == "narrow" else "%Y-%m-%d %H:%M:%S"
            )
            # This local time falls in a daylight saving time gap in São Paulo.
            well_formed_time = time_at("00:30", day=date(2018, 11, 4)).strftime(
                time_format
            )
            field_options = [
                ['"007"', ' " ab " ', "X", "X", '""'],
                ["-5.1", " 90 ", "-.5", "0", "-5.1", "90.01", "NaN", "-5,1"],
                ["-38.2", "180", "+3.", "-38.2", "-181", "2f", ""],
                [well_formed_time] * 6
                + [well_formed_time.replace("00:30", "25:30"), "00:30:00"],
                ["021", '"REC"', " "],
            ]
            for line_no in self.sample(range(1, 60), 40):
                fields = ["x"] * num_columns
                for position, options in zip(positions, field_options):
                    fields[position] = self.choice(options)
                text = self.choice([",".join(fields)] * 8 + ["", ",".join(fields[:-1])])
                rows.append((path, line_no**4, layout, text))
        return rows

    def stop_events(self) -> list:
        rows = []
        for day in DAYS:
            for _ in range(70):
                route = self.choice(list(ROUTE_ID_VARIANTS))
                bus_code = self.choice(BUSES)
                trip_num = self.randint(1, 4)
                time = self.moment(day)
                shape_id = self.choice(list(SHAPES[route]))
                for seq, stop_id in enumerate(
                    self.choices(STOPS, k=self.randint(1, 10))
                ):
                    time += timedelta(seconds=self.choice([-60, 0, 60, 300, 300, 600]))
                    ping = self.choice(
                        [(None,) * 4, (seq, -5.1, -38.2, self.choice([0.0, 12.5]))]
                    )
                    rows.append(
                        (
                            day,
                            self.maybe(bus_code),
                            self.maybe(trip_num),
                            shape_id,
                            seq,
                            stop_id,
                        )
                        + (
                            self.spelled(route),
                            self.maybe("low"),
                            *_place(stop_id),
                            seq // 2 * 90.0,
                        )
                        + (*ping, self.maybe(time))
                        + (
                            self.choice(
                                ["BETWEEN", "TRIP_PROBLEM", *["NO_PROBLEM"] * 4]
                            ),
                        )
                    )
        return rows

    def itinerary(self, day: date, first_ride: tuple) -> list[dict]:
        legs = []
        time = self.moment(day + timedelta(self.choice([0] * 12 + [-1, 1])))
        for leg_id in sorted(
            self.sample(range(1, 8), self.choice([1, 2, 3, 3, 5, 5, 6]))
        ):
            mode = self.choice(["BUS", "WALK"] * 20 + ["TRAM"])
            leg = {"leg_id": leg_id, "leg_mode": mode, "sch_start": time}
            time += timedelta(seconds=self.choice([0, 300, 600, 2100]))
            leg |= {
                "sch_end": time,
                "duration_mins": self.choice([-6, 0, 0.5, 2.5, 3.5, 4.5, 5]),
            }
            if mode != "WALK":
                route, stop_id = first_ride or (
                    self.choice(list(ROUTE_ID_VARIANTS)),
                    self.choice(STOPS),
                )
                ride = (self.spelled(route), stop_id, self.choice(STOPS))
                columns, first_ride = ("route", "from_stop_id", "to_stop_id"), ()
                leg |= {
                    column: self.maybe(value, 0.02)
                    for column, value in zip(columns, ride)
                }
            legs.append(leg)
            time += timedelta(seconds=self.choice([0, 0, 300]))
        return legs

    def itineraries(
        self, num_requests: int, transform_leg=lambda leg: leg
    ) -> list[dict]:
        rows, legs = [], []
        for day in DAYS:
            for request_idx in range(num_requests):
                first_ride = _first_ride(request_idx)
                for itinerary_id in range(1, self.randint(2, 5)):
                    if not legs or self.random() > 0.15:
                        legs = [
                            transform_leg(leg)
                            for leg in self.itinerary(day, first_ride)
                        ]
                    key = {
                        "service_date": day,
                        "request_id": request_idx**3,
                        "itinerary_id": itinerary_id,
                    }
                    rows += [{**key, **leg} for leg in legs]
        return rows

    def planned_legs(self, num_requests: int = 120) -> list[dict]:
        rows = self.itineraries(num_requests)
        for leg in rows:
            leg["start_utc"] = leg["sch_start"] + timedelta(hours=3)
            leg["end_utc"] = leg["sch_end"] + timedelta(hours=3)
            leg["plan_date"] = leg["start_utc"].date()
        return rows

    def matched_legs(self) -> list[dict]:
        def add_observed_fields(leg: dict) -> dict:
            delay_s = self.choice([-900, 0, 0, 5, 6, 1800, 3900])
            start = leg["sch_start"] + timedelta(seconds=delay_s)
            end = start + timedelta(seconds=self.choice([-30, 0, 300, 450, 600, 2400]))
            observed = {"bus_code": self.choice(BUSES), "trip_num": self.randint(1, 4)}
            observed |= {"obs_start": start, "obs_end": end}
            return leg | {
                column: self.maybe(value) for column, value in observed.items()
            }

        return self.itineraries(25, add_observed_fields)

    def responses(self) -> list:
        rows = []
        for attempt, num_requests in enumerate([120, 20, 10]):
            plans = {}
            for leg in self.planned_legs(num_requests):
                plan = plans.setdefault((leg["request_id"], leg["service_date"]), {})
                plan.setdefault(leg["itinerary_id"], []).append(self.answered(leg))
            for (request_id, day), itineraries in plans.items():
                itinerary_payloads = [{"legs": legs} for legs in itineraries.values()]
                body = json.dumps(
                    {
                        "plan": {
                            "date": 1557791999000,
                            "itineraries": itinerary_payloads,
                        },
                        "x": 1,
                    }
                )
                invalid_bodies = [
                    None,
                    "",
                    body[:-1],
                    body + "}",
                    "<html>",
                    '{"error": {"id": 404}}',
                ]
                body = self.choice(
                    [body] * 14 + invalid_bodies + ['{"plan": {"itineraries": []}}'] * 2
                )
                fetched_at = time_at(
                    "03:00", attempt, MONDAY + timedelta(self.randrange(2))
                )
                rows.append(
                    (request_id, day, fetched_at, self.maybe(self.expovariate()), body)
                )
        return rows

    def replies(self, boardings: list, responses: list) -> list:
        rows = []
        for boarding in (dict(zip(BOARDINGS, row)) for row in boardings):
            coords = [
                value or 0
                for column, value in boarding.items()
                if column.endswith(("_lat", "_lon"))
            ]
            url = "routers/{}/plan?fromPlace={:.6f},{:.6f}&toPlace={:.6f},{:.6f}&mode=TRANSIT,WALK"
            url = url.format(
                "a" if boarding["service_date"] == DAYS[1] else "b", *coords
            )
            url += f"{boarding['o_boarding_time'] - timedelta(minutes=2):&date=%Y-%m-%d&time=%H:%M:%S}"
            url += "&numItineraries=10&maxWalkingDistance=1000"
            for _ in range(self.randrange(5)):
                status = self.choice([200, 200, 200, 404, 500, 502, 503, 504, None])
                rows.append((len(rows), url, status, 0.5, self.choice(responses)[-1]))
        return rows[::-1]

    def answered(self, leg: dict) -> dict:
        fields = {"mode": leg["leg_mode"], "route": leg.get("route") or ""}
        for prefix in ("start", "end"):
            fields[f"{prefix}Time"] = (
                int(leg[f"{prefix}_utc"].replace(tzinfo=UTC).timestamp()) * 1000
            )
        for prefix in ("from", "to"):
            stop_id = leg.get(f"{prefix}_stop_id", 3)
            fields[prefix] = {
                "stopId": self.choice(
                    [f"1:{stop_id}"] * 20 + [f"1:{stop_id}:x", "4", "1:t4"]
                )
            }
        return {name: value for name, value in fields.items() if self.random() > 0.01}

    def boardings(self, events: list) -> list:
        event_records = [dict(zip(STOP_EVENTS, event)) for event in events]
        rows = []
        for day, boarding_idx in product(DAYS, range(130)):
            route, stop_id = _first_ride(boarding_idx)
            event_trips = [
                (
                    record["bus_code"],
                    record["trip_num"],
                    record["event_time"] or self.moment(day),
                )
                for record in event_records
                if (record["service_date"], record["stop_id"]) == (day, stop_id)
                and record["route"] in ROUTE_ID_VARIANTS[route]
            ]
            gps_trip = (
                f"B{list(SHAPES).index(route)}",
                self.randint(1, 4),
                time_at("10:00", day=day),
            )
            unknown_bus_trip = (
                self.choice(["0042", "0042", "42 "]),
                1,
                self.moment(day, 600),
            )
            bus_code, trip_num, time = self.choice(
                [self.choice(event_trips)] * 3 + [gps_trip] * 2 + [unknown_bus_trip]
            )
            origin = self.spelled(route), bus_code, trip_num, stop_id
            if bus_code == "0042":
                origin = (
                    self.choice(["000", "21", None]),
                    bus_code,
                    trip_num,
                    50 if stop_id < 4 else 6,
                )
            card_id, next_time = self.choice(["001", "001", "1"]), time + timedelta(
                hours=2
            )
            trailing_fields = (
                time,
                boarding_idx + 1,
                *_place(self.choice(STOPS)),
                next_time,
                next_time,
            )
            origin_fields = (
                self.maybe(field, 0.02)
                for field in (card_id, *origin, *_place(stop_id))
            )
            rows.append(
                (
                    boarding_idx**3,
                    day,
                    *origin_fields,
                    time,
                    *map(self.maybe, trailing_fields),
                )
            )
        return rows
