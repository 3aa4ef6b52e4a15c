"""Tests for single-ride arrivals per line, checked against a brute-force reference."""

import random
from collections import namedtuple

import pyarrow as pa
import pytest

from ridetrace.network import lines
from ridetrace.operators.groups import SKEW_THRESHOLD_CONF_KEY
from tests.building import MONDAY, make_arrow_table, make_df, settings, values
from tests.comparing import collect_operator_metrics

STOP_SCHEMA = {"stop_id": "bigint", "hub_id": "bigint", "is_station": "boolean"}
RIDER_SCHEMA = {
    "origin": "bigint",
    "ready_s": "bigint",
    "was_ready_s": "bigint",
    **STOP_SCHEMA,
}
DAY_SCHEMA = {"service_date": "date"}

Call = namedtuple("Call", ["time_s", "trip", *STOP_SCHEMA])
Rider = namedtuple("Rider", RIDER_SCHEMA)


def make_stop(stop_id: int) -> tuple:
    """Build a stop tuple. Stops 0-2 are platforms of a station that shares its ID with standalone stop 3."""
    return stop_id, max(stop_id, 3), stop_id < 3


def reference_ride(
    calls: list[Call], riders: list[Rider], is_first: bool
) -> list[tuple]:
    def can_board(rider: Rider, call: Call) -> bool:
        is_at_stop = (
            rider.stop_id == call.stop_id if is_first else rider[-2:] == call[-2:]
        )
        is_new = rider.was_ready_s is None or call.time_s < rider.was_ready_s
        return is_at_stop and is_new and call.time_s >= rider.ready_s

    boardings = [
        (rider.origin, call)
        for rider in riders
        for call in calls
        if can_board(rider, call)
    ]
    earliest = {
        (origin, end.stop_id): end.time_s
        for end in sorted(calls, reverse=True)
        for origin, start in boardings
        if start.trip == end.trip and start.time_s < end.time_s
    }
    ready_times = (
        {}
        if is_first
        else {(rider.origin, rider.stop_id): rider.ready_s for rider in riders}
    )
    return sorted(
        (*key, time)
        for key, time in earliest.items()
        if time < ready_times.get(key, time + 1)
    )


@pytest.mark.parametrize("is_first", [True, False])
@pytest.mark.parametrize("pairs_held", [1, 70, 1 << 18])
def test_first_arrivals_match_reference_with_ties_loops_and_overtaking(
    monkeypatch, is_first, pairs_held
):
    monkeypatch.setattr(lines, "_PAIRS_HELD", pairs_held)
    for seed in range(150):
        randrange = random.Random(seed).randrange
        calls = sorted(
            Call(randrange(-5, 15), randrange(5), *make_stop(randrange(1, 8)))
            for _ in range(randrange(1, 40))
        )
        riders = [
            Rider(origin, randrange(-8, 18), randrange(20) or None, *make_stop(stop_id))
            for stop_id in (randrange(3), 3, 5, 7, 9)
            for origin in range(seed % 7, 0, -1)
            if randrange(2)
        ]
        arrays = {
            name: [list(column)] for name, column in zip(Call._fields, zip(*calls))
        }
        line = pa.table({"service_date": [MONDAY], **arrays})
        result = lines.first_arrivals(
            is_first, make_arrow_table(RIDER_SCHEMA, riders), line
        ).to_pylist()
        arrivals = sorted(
            (row["origin"], row["stop_id"], row["time_s"]) for row in result
        )
        assert arrivals == reference_ride(calls, riders, is_first)
        assert all(
            tuple(map(row.get, STOP_SCHEMA)) == make_stop(row["stop_id"])
            for row in result
        )


BUSY_LINE_CALLS = [
    Call(9 * bus + n * (bus % 5 + 3), bus, *make_stop(n))
    for bus in range(40)
    for n in range(6)
]
BUSY_LINE_RIDERS = [
    Rider(origin, 11 * origin, None, *make_stop(origin % 4)) for origin in range(30)
]


def ride_busy_line(spark):
    schema = {
        **DAY_SCHEMA,
        **STOP_SCHEMA,
        "time_s": "bigint",
        "trip": "int",
        "bus_code": "string",
    }
    calls_df = make_df(spark, schema, map(Call._asdict, BUSY_LINE_CALLS), bus_code="B")
    line_calls = lines.LinePartitionedCalls(
        calls_df.withColumnRenamed("trip", "trip_num"), len(BUSY_LINE_RIDERS)
    )
    return line_calls.ride(
        make_df(spark, DAY_SCHEMA | RIDER_SCHEMA, map(Rider._asdict, BUSY_LINE_RIDERS)),
        is_first=True,
    )


def test_busy_line_shuffles_one_row_per_rider(spark):
    arrivals_df = ride_busy_line(spark)
    arrivals = sorted(
        (row.origin, row.stop_id, row.time_s) for row in arrivals_df.collect()
    )
    assert arrivals == reference_ride(BUSY_LINE_CALLS, BUSY_LINE_RIDERS, is_first=True)
    assert max(
        collect_operator_metrics(
            arrivals_df, "ShuffleExchange", "shuffleRecordsWritten"
        )
    ) == len(BUSY_LINE_RIDERS)


def test_skewed_line_is_split_across_partitions(spark):
    with settings(
        spark,
        {SKEW_THRESHOLD_CONF_KEY: "50", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        arrivals_df = ride_busy_line(spark)
    earliest_df = arrivals_df.groupBy("origin", "stop_id").min("time_s")
    assert values(earliest_df) == reference_ride(
        BUSY_LINE_CALLS, BUSY_LINE_RIDERS, is_first=True
    )
    partition_counts_df = (
        arrivals_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    partition_sizes = [size for _, size in values(partition_counts_df)]
    assert len(partition_sizes) > 4 and max(partition_sizes) < sum(partition_sizes) / 2
