"""Build GTFS timetables for trip planners from observed bus runs.

Estimated stop times can be out of order, which GTFS does not allow. Each run keeps its longest
non-decreasing subsequence of times and leaves the rest for the planner to interpolate.
"""

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetrace.functions.codes import normalize_route
from ridetrace.functions.times import day_start, seconds_between
from ridetrace.network.stops import LOCATION_COLUMNS, with_feed
from ridetrace.operators.frames import with_pushdown_barrier
from ridetrace.schemas import RUN_KEY
from ridetrace.service.runs import filter_run_events
from ridetrace.session import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

# GTFS enum values: route_type for a bus, and exception_type for service added on a date.
_ROUTE_TYPE_BUS = 3
_SERVICE_ADDED = 1


@dataclass(frozen=True)
class Agency:
    """GTFS agency metadata: the feed's publisher and the time zone of its stop times."""

    name: str = "Observed bus service"
    url: str = "https://example.org"
    timezone: str = "Etc/GMT+3"


def longest_non_decreasing_indices(times: Sequence[int]) -> list[int]:
    """Return the indices of the longest non-decreasing subsequence, taking the earliest on ties."""
    lengths, tails = [], []
    for time in reversed(times):
        length = bisect_right(tails, -time)
        tails[length : length + 1] = [-time]
        lengths.append(length + 1)
    indices: list[int] = []
    for index, length in enumerate(reversed(lengths)):
        if length == len(tails) - len(indices) and (
            not indices or times[index] >= times[indices[-1]]
        ):
            indices.append(index)
    return indices


def build_observed_runs(
    stop_events: DataFrame, bus_stops: DataFrame, feed_versions: DataFrame
) -> DataFrame:
    """Return one row per run with its ``route_id``, sorted ``calls`` and ``trusted`` call indices.

    Times are seconds since the start of the service day. Earlier events are dropped, as are events
    at stops without coordinates in that day's feed. Events are first deduplicated per shape point,
    so the size of a run is bounded by the length of its shape.
    """

    def find_trusted_indices(run_times: pa.Array) -> pa.Array:
        indices = [
            times and longest_non_decreasing_indices(times)
            for times in run_times.to_pylist()
        ]
        return pa.array(indices, pa.list_(pa.int32()))

    time_s = seconds_between(day_start("service_date"), "event_time")
    events = with_feed(filter_run_events(stop_events), feed_versions).withColumn(
        "time_s", time_s
    )
    located_stops = bus_stops.dropna(subset=LOCATION_COLUMNS)
    runs = (
        events.filter("time_s >= 0")
        .join(located_stops, ["stop_id", "feed_id"], "left_semi")
        .withColumn("route_id", normalize_route("route"))
        .groupBy(*RUN_KEY, "feed_id", "shape_seq")
        .agg(*(F.min(name).alias(name) for name in ("stop_id", "time_s", "route_id")))
        .groupBy(*RUN_KEY, "feed_id")
        .agg(
            F.min("route_id").alias("route_id"),
            F.expr(
                "sort_array(collect_list(struct(shape_seq, stop_id, time_s))) AS calls"
            ),
        )
    )
    # Only runs with out-of-order times need the subsequence search; the rest pass null to the UDF.
    unsorted_times = F.expr("nullif(calls.time_s, sort_array(calls.time_s))")
    trusted_indices = F.arrow_udf(find_trusted_indices, "array<int>")(unsorted_times)
    return with_pushdown_barrier(
        runs,
        trusted=F.coalesce(trusted_indices, F.expr("sequence(0, size(calls) - 1)")),
    )


def stop_times(runs: DataFrame) -> DataFrame:
    """Explode the output of ``build_observed_runs`` into GTFS stop times.

    Each run is trimmed to its first and last trusted calls. Runs with fewer than two are dropped.
    """
    slice_expr = (
        "slice(calls, trusted[0] + 1, element_at(trusted, -1) - trusted[0] + 1)"
    )
    time_expr = "format_string('%02d:%02d:%02d', time_s DIV 3600, time_s DIV 60 % 60, time_s % 60)"
    return (
        runs.filter("size(trusted) > 1")
        .selectExpr(
            *RUN_KEY,
            "route_id",
            "trusted",
            f"posexplode({slice_expr}) AS (place, call)",
        )
        .select("*", "call.*")
        .selectExpr(
            *("service_date", "bus_code", "trip_num", "shape_id"),
            "place + 1 AS stop_sequence",
            "concat_ws(':', url_encode(bus_code), trip_num, url_encode(shape_id)) AS trip_id",
            *("route_id", "shape_seq", "stop_id"),
            f"IF(array_contains(trusted, trusted[0] + place), {time_expr}, NULL) AS arrival_time",
        )
    )


def build_feed_tables(
    calls: DataFrame,
    bus_stops: DataFrame,
    feed_versions: DataFrame,
    agency: Agency = Agency(),
) -> dict[str, DataFrame]:
    """Build each day's GTFS tables from the output of ``stop_times``, which is read three times."""
    service_id = F.expr("replace(string(service_date), '-', '')")
    trips = calls.filter("stop_sequence = 1").select(
        "service_date", "route_id", "trip_id"
    )
    trips = checkpoint(trips.withColumn("service_id", service_id))
    service_days = trips.select("service_date", "service_id").distinct()
    agency_cols = {
        f"agency_{name}": F.lit(value) for name, value in vars(agency).items()
    }
    agency_cols["agency_id"] = F.lit("1")
    routes = (
        trips.select("service_date", "route_id").distinct().withColumns(agency_cols)
    )
    return {
        "agency": service_days.withColumns(agency_cols),
        "stops": _build_feed_stops(calls, bus_stops, feed_versions),
        "routes": routes.selectExpr(
            "*", "route_id AS route_short_name", f"{_ROUTE_TYPE_BUS} AS route_type"
        ),
        "trips": trips,
        "stop_times": calls.withColumn("departure_time", F.col("arrival_time")),
        "calendar_dates": service_days.selectExpr(
            "*", "service_id AS date", f"{_SERVICE_ADDED} AS exception_type"
        ),
    }


def _build_feed_stops(
    calls: DataFrame, bus_stops: DataFrame, feed_versions: DataFrame
) -> DataFrame:
    """Return the served stops and their parent stations.

    A station is included only if it has coordinates and is not itself a served stop.
    """
    located_stops = bus_stops.dropna(subset=LOCATION_COLUMNS)
    join_key = ["stop_id", "feed_id"]
    served_stops = with_feed(
        calls.select("service_date", "stop_id").distinct(), feed_versions
    )
    served_stops = checkpoint(served_stops.join(located_stops, join_key))
    parents = served_stops.selectExpr(
        "parent_station AS stop_id", "feed_id", "service_date"
    ).distinct()
    stations = parents.join(
        served_stops, ["stop_id", "service_date"], "left_anti"
    ).join(located_stops, join_key)
    station_lookup = stations.selectExpr(
        "service_date", "stop_id AS parent_station", "stop_id AS station"
    )
    platforms = served_stops.join(
        station_lookup, ["parent_station", "service_date"], "left"
    )
    name_expr = (
        r"coalesce(nullif(translate(stop_name, '\r\n\t', '   '), ''), string(stop_id))"
    )
    output_cols = [
        "service_date",
        "stop_id",
        f"{name_expr} AS stop_name",
        *LOCATION_COLUMNS,
    ]
    platforms = platforms.selectExpr(
        *output_cols, "0 AS location_type", "station AS parent_station"
    )
    return platforms.union(stations.selectExpr(*output_cols, "1", "NULL"))
