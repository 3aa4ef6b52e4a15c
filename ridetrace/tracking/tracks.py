"""Tracks: the pings of one bus on one service day, in time order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetrace.functions.codes import OUT_OF_SERVICE_LINE, is_out_of_service
from ridetrace.functions.geo import haversine_m
from ridetrace.functions.times import epoch_micros, seconds_between
from ridetrace.operators.groups import (
    DEFAULT_SKEW_THRESHOLD_ROWS,
    Groups,
    time_slice_columns,
)
from ridetrace.schemas import TRACK_KEY

PING_ORDER = ["ping_time", "gps_id"]
REQUIRED_FIELDS = ["bus_code", "ping_time", "latitude", "longitude"]

# Number of low bits of the microsecond timestamp and of the ID that are packed into a positive bigint.
_TIME_BITS, _ID_BITS = 37, 26


def filter_valid_pings(pings: DataFrame) -> DataFrame:
    """Keep pings with a non-null bus code, timestamp and coordinates."""
    return pings.filter(" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_FIELDS))


def build_track_groups(pings: DataFrame) -> Groups:
    """Group ``pings`` by track, splitting skewed tracks into slices.

    Slicing by time handles a placeholder code shared by many buses; slicing by ID handles a GPS
    unit whose clock is stuck.
    """
    return Groups.measured(
        pings.filter("bus_code IS NOT NULL"),
        TRACK_KEY,
        *time_slice_columns("ping_time"),
        F.expr(f"gps_id DIV {DEFAULT_SKEW_THRESHOLD_ROWS}"),
    )


def track_route(out_of_service_line: str = OUT_OF_SERVICE_LINE) -> Column:
    """Return an aggregate expression for the first in-service line code of a track."""
    in_service_ping = F.when(
        F.col("line_code") != out_of_service_line, F.struct(*PING_ORDER, "line_code")
    )
    return F.min(in_service_ping)["line_code"].alias("route")


def assign_track_routes(
    pings: DataFrame, out_of_service_line: str = OUT_OF_SERVICE_LINE
) -> DataFrame:
    """Return each track's ``route`` and number of valid ``pings``, without sorting all the pings.

    Aggregating a struct forces a sort aggregate. Pings whose timestamps and IDs share their high
    bits can be ordered by one packed number, so a hash aggregate first reduces each such bucket to
    its earliest ping per line.
    """
    micros = epoch_micros("ping_time")
    high_bits = F.shiftright(micros, _TIME_BITS), F.shiftright("gps_id", _ID_BITS)
    sort_key = F.shiftleft(F.pmod(micros, 1 << _TIME_BITS), _ID_BITS) + F.pmod(
        "gps_id", 1 << _ID_BITS
    )
    buckets = filter_valid_pings(pings).groupBy(*TRACK_KEY, "line_code", *high_bits)
    first_pings = buckets.agg(
        F.min("ping_time").alias("ping_time"),
        F.min_by("gps_id", sort_key).alias("gps_id"),
        F.count("*").alias("pings"),
    )
    return first_pings.groupBy(*TRACK_KEY).agg(
        track_route(out_of_service_line), F.sum("pings").alias("pings")
    )


def _with_steps(pings: DataFrame) -> DataFrame:
    valid_pings = filter_valid_pings(pings)
    ping_pairs = build_track_groups(pings).with_next(
        valid_pings, PING_ORDER, ["latitude", "longitude"]
    )
    return ping_pairs.withColumns(
        {
            "step_m": haversine_m(
                "latitude", "longitude", "next.latitude", "next.longitude"
            ),
            "step_s": seconds_between("ping_time", "next.ping_time"),
        }
    )


def compute_ping_steps(pings: DataFrame) -> DataFrame:
    """Compute the distance, time and speed from each valid ping to the next one in its track."""
    return _with_steps(pings).selectExpr(
        "service_date",
        "gps_id",
        "bus_code",
        "next.gps_id AS next_gps_id",
        "step_m",
        "step_s",
        "try_divide(3.6D * step_m, step_s) AS speed_kmh",
    )


def vehicle_tracks(
    pings: DataFrame,
    profiles: DataFrame,
    out_of_service_line: str = OUT_OF_SERVICE_LINE,
) -> DataFrame:
    """Summarise each track: route, ping counts, time span, largest step and candidate shape count."""
    track_stats = (
        _with_steps(pings)
        .groupBy(*TRACK_KEY)
        .agg(
            track_route(out_of_service_line),
            F.count("*").alias("pings"),
            F.count_if(is_out_of_service("line_code", out_of_service_line)).alias(
                "idle_pings"
            ),
            F.min("ping_time").alias("first_time"),
            F.max("ping_time").alias("last_time"),
            F.max("step_m").alias("max_step_m"),
        )
    )
    return track_stats.join(
        profiles.groupBy("route").count(), "route", "left"
    ).selectExpr(
        "service_date",
        "bus_code",
        "route",
        "pings",
        "idle_pings",
        "first_time",
        "last_time",
        "coalesce(max_step_m, 0) AS max_step_m",
        "coalesce(count, 0) AS candidate_shapes",
    )
