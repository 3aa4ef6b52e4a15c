"""Observed stop calls prepared for journey search, and the keys shared by the search steps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetrace.functions.times import seconds_between
from ridetrace.operators.labels import tiebreak_hash
from ridetrace.service.runs import filter_run_events

ORIGIN_KEY = ["origin", "service_date"]
LABEL_KEY = [*ORIGIN_KEY, "stop_id"]
STOP_DAY_KEY = ["stop_id", "service_date"]
TRIP_KEY = ["bus_code", "trip_num", "service_date"]

# A hub is a transfer point: a station with all its platforms, or a standalone stop.
HUB_KEY = ["hub_id", "is_station"]
HUB_DAY_KEY = [*HUB_KEY, "service_date"]

# A label's predecessor: the previous ride's last stop, and this ride's boarding stop and time.
PREDECESSOR_COLUMNS = ["previous_stop_id", "from_stop_id", "boarded_s"]

# Sort key for complete journeys. The minimum for each origin is its best journey.
JOURNEY_RANK_COLUMNS = ["arrive_s", "all_rides", "last_stop_id"]


def with_hub(stops: DataFrame) -> DataFrame:
    """Add the ``HUB_KEY`` columns to rows with a ``stop_id`` and its ``parent_station``."""
    hub_id = F.coalesce("parent_station", "stop_id")
    return stops.withColumns(
        {"hub_id": hub_id, "is_station": F.isnotnull("parent_station")}
    )


def turn(time_s: Column, stop_id: Column) -> Column:
    """Return a deterministic tie-breaker for calls in the same second: by stop, then by trip."""
    return F.shiftleft(
        tiebreak_hash(time_s, stop_id, stop_id).cast("bigint"), 32
    ) + F.hash(*TRIP_KEY)


def with_turn(calls: DataFrame) -> DataFrame:
    """Add the ``turn`` tie-breaker column to each call."""
    return calls.withColumn("turn", turn(F.col("time_s"), F.col("stop_id")))


def get_trip_calls(
    stop_events: DataFrame, base_time: Column, *extra_columns: str
) -> DataFrame:
    """Return the stop calls of known trips, with ``time_s`` in seconds since ``base_time``."""
    time_s = seconds_between(base_time, "event_time").alias("time_s")
    return filter_run_events(stop_events).select(
        *TRIP_KEY, "stop_id", *extra_columns, time_s
    )


def get_trip_calls_with_hubs(
    stop_events: DataFrame, stops: DataFrame, base_time: Column
) -> DataFrame:
    """Return the result of ``get_trip_calls``, with each call's hub looked up in ``stops``."""
    join_key = [name for name in ("stop_id", "feed_id") if name in stop_events.columns]
    platforms = stops.filter("parent_station IS NOT NULL").select(
        *join_key, "parent_station"
    )
    return get_trip_calls(
        with_hub(stop_events.join(platforms, join_key, "left")), base_time, *HUB_KEY
    )
