"""Tests that goal-directed search matches brute force and keeps shuffles small on busy lines."""

import random

import pyarrow as pa
import pytest

from ridetrace.network import lines, ride_table, separate
from ridetrace.network.calls import LABEL_KEY
from ridetrace.network.ride_search import RideSearch
from ridetrace.operators.buckets import materialize_bucketed
from ridetrace.operators.groups import SKEW_THRESHOLD_CONF_KEY
from tests.building import MONDAY, make_arrow_table, make_df, settings, values
from tests.comparing import get_shuffle_write_bytes
from tests.test_lines import (
    DAY_SCHEMA,
    RIDER_SCHEMA,
    STOP_SCHEMA,
    Call,
    Rider,
    reference_ride,
    make_stop,
)

CALL_SCHEMA = {
    **DAY_SCHEMA,
    **STOP_SCHEMA,
    "time_s": "bigint",
    "bus_code": "string",
    "trip_num": "int",
}
END = {
    **DAY_SCHEMA,
    **STOP_SCHEMA,
    "origin": "bigint",
    "time_s": "bigint",
    "walk_s": "bigint",
}


def random_calls(randrange) -> list[Call]:
    return sorted(
        Call(randrange(-5, 35), randrange(9), *make_stop(randrange(1, 12)))
        for _ in range(randrange(1, 40))
    )


def is_valid_ride(calls: list[Call], label: dict) -> bool:
    endpoints = (label["boarded_s"], label["from_stop_id"]), (
        label["time_s"],
        label["stop_id"],
    )
    from_trips, to_trips = (
        {call.trip for call in calls if (call.time_s, call.stop_id) == end}
        for end in endpoints
    )
    return bool(from_trips & to_trips) and label["boarded_s"] < label["time_s"]


@pytest.mark.parametrize("is_first", [True, False])
@pytest.mark.parametrize("held", [1, 1 << 20])
def test_traced_arrivals_match_reference_before_deadline(monkeypatch, is_first, held):
    monkeypatch.setattr(ride_table, "_LOOKUPS_HELD", held)
    for seed in range(150):
        randrange = random.Random(seed).randrange
        calls, deadline = random_calls(randrange), randrange(40) or None
        origin_stops = [
            (origin, n)
            for n in (randrange(3), 3, 5, 7, 19)
            for origin in range(seed % 7)
        ]
        riders = [
            Rider(origin, randrange(-8, 38), None, *make_stop(n))
            for origin, n in origin_stops
            if randrange(2)
        ]
        arrays = {
            name: [list(column)] for name, column in zip(Call._fields, zip(*calls))
        }
        line_table = pa.table({"service_date": [MONDAY], **arrays})
        deadline_schema = {"deadline_s": "bigint"}
        riders_table = make_arrow_table(
            RIDER_SCHEMA | deadline_schema,
            map(Rider._asdict, riders),
            deadline_s=deadline,
        )
        actual = lines.traced_arrivals(is_first, riders_table, line_table).to_pylist()
        expected = [
            row
            for row in reference_ride(calls, riders, is_first)
            if row[2] < (deadline or 99)
        ]
        assert (
            sorted((row["origin"], row["stop_id"], row["time_s"]) for row in actual)
            == expected
        )
        assert all(is_valid_ride(calls, row) for row in actual)


def reference_best_arrival(
    calls: list[Call], start: Rider, egress_walks: dict[int, int]
) -> tuple | None:
    riders, candidates = [start], []
    for num_rides in range(1, 20):
        arrivals = reference_ride(calls, riders, num_rides == 1)
        candidates += [
            (time + egress_walks[stop], num_rides)
            for _, stop, time in arrivals
            if stop in egress_walks
        ]
        riders = [
            Rider(origin, time + 2, None, *make_stop(stop))
            for origin, stop, time in arrivals
        ]
    return min(candidates, default=None)


@pytest.mark.parametrize("held", [1, 1 << 20])
def test_journey_labels_form_complete_fastest_journeys(monkeypatch, held):
    monkeypatch.setattr(ride_table, "_LOOKUPS_HELD", held)
    for seed in range(150):
        rng = random.Random(seed)
        calls = random_calls(rng.randrange)
        starts = [
            Rider(n, rng.randrange(-8, 9), None, *rng.choice(calls)[2:])
            for n in range(4)
        ]
        egress_walks = {rng.choice(calls).stop_id: rng.randrange(9) for _ in range(2)}
        endpoints = [{**start._asdict(), "time_s": start.ready_s} for start in starts]
        endpoints += [
            {"origin": n, "stop_id": k, "walk_s": egress_walks[k]}
            for k in egress_walks
            for n in range(4)
        ]
        call_rows = [{**call._asdict(), "trip_num": call.trip} for call in calls]
        network = make_arrow_table(
            {**CALL_SCHEMA, "turn": "bigint"}, call_rows, bus_code="B", turn=0
        )
        labels = separate.compute_journey_labels(
            2, make_arrow_table(END, endpoints), network
        ).to_pylist()
        arrival_times = {
            (row["origin"], row["stop_id"], row["rides"]): row["time_s"]
            for row in labels
        }
        for start in starts:
            goal_keys = [
                key
                for key in arrival_times
                if key[0] == start.origin and key[1] in egress_walks
            ]
            best = min(
                (
                    (arrival_times[key] + egress_walks[key[1]], key[2])
                    for key in goal_keys
                ),
                default=None,
            )
            assert best == reference_best_arrival(calls, start, egress_walks)
        for row in labels:
            previous_key = row["origin"], row["previous_stop_id"], row["rides"] - 1
            ready_s = (
                arrival_times[previous_key] + 2
                if previous_key[2]
                else starts[row["origin"]].ready_s
            )
            assert is_valid_ride(calls, row) and ready_s <= row["boarded_s"]


@pytest.mark.parametrize("crowd_rows", ["4000", "200000"])
def test_search_does_not_join_riders_to_every_later_bus(spark, crowd_rows):
    def make_stop_row(stop_id: int, **fields) -> dict:
        return {**dict(zip(STOP_SCHEMA, make_stop(stop_id))), **fields}

    trip_nums = range(1500)
    call_rows = [
        make_stop_row(4 + k, time_s=7 * n + 100 * k, trip_num=n)
        for n in trip_nums
        for k in range(3)
    ]
    access_df = make_df(
        spark, END, [make_stop_row(4, origin=n, time_s=7 * n - 3) for n in trip_nums]
    )
    egress_df = make_df(
        spark, END, [make_stop_row(6, origin=n, walk_s=5) for n in trip_nums]
    )
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    with settings(
        spark,
        {
            SKEW_THRESHOLD_CONF_KEY: crowd_rows,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        search = RideSearch(
            access_df.drop("walk_s"),
            make_df(spark, CALL_SCHEMA, call_rows, bus_code="B"),
            60,
        )
        labels_df = search.arrivals(
            materialize_bucketed(egress_df.select(*LABEL_KEY, "walk_s"), LABEL_KEY)
        )
    assert get_shuffle_write_bytes(spark) - shuffle_bytes_before < 2_000_000
    goal_arrivals = values(
        labels_df.filter("stop_id = 6"), "origin", "boarded_s", "time_s", "rides"
    )
    assert goal_arrivals == [(n, 7 * n, 7 * n + 200, 1) for n in trip_nums]
