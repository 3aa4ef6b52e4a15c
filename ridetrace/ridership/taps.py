"""Match fare card taps to candidate planned itineraries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridetrace.functions.codes import is_turnstile, normalize_route, tap_kind
from ridetrace.functions.times import seconds_between
from ridetrace.matching.rides import BOARDING_KEY, StopLookup, with_first_arrival
from ridetrace.network.stops import with_feed
from ridetrace.operators.frames import select_prefix
from ridetrace.operators.time_joins import AsOfJoin
from ridetrace.planning.legs import filter_bus_legs, get_first_bus_legs
from ridetrace.schemas import REQUEST_KEY

# A bus is near schedule if its GPS time differs from the planned start by less than this.
SCHEDULE_TOLERANCE_S = 1800

# Routes with dedicated turnstiles that serve no other route.
OWN_TURNSTILE_ROUTES = ("021",)


def origin_taps(boardings: DataFrame) -> DataFrame:
    """Return the distinct origin taps of the tap pairs, classified as on-bus or turnstile."""
    flagged = boardings.withColumn("has_next", F.isnotnull("next_o_boarding_id"))
    taps = select_prefix(
        flagged, "o_", ["service_date", "card_num", "has_next"]
    ).distinct()
    return taps.select(
        "service_date",
        "boarding_id",
        "card_num",
        "route",
        "bus_code",
        "trip_num",
        "stop_id",
        "stop_lat",
        "stop_lon",
        "boarding_time",
        "gps_time",
        tap_kind("bus_code").alias("tap_kind"),
        "has_next",
    )


def normalize_taps(boardings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return distinct taps with planned-leg column names, using the tap id as ``request_id``."""
    return boardings.select(
        "service_date",
        F.col("o_boarding_id").alias("request_id"),
        normalize_route("o_route").alias("route"),
        F.col("o_stop_id").alias("from_stop_id"),
        F.col("o_bus_code").alias("bus_code"),
        F.col("o_trip_num").alias("trip_num"),
        F.col("o_boarding_time").alias("obs_start"),
        *extra_cols,
    ).distinct()


def get_tap_departures(
    boardings: DataFrame, legs: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join each on-bus tap to its itineraries' first bus legs with the same route and stop."""
    taps = normalize_taps(boardings.filter(~is_turnstile("o_bus_code")), *extra_cols)
    return taps.join(get_first_bus_legs(legs), ["request_id", *BOARDING_KEY])


def match_vehicle_taps(
    boardings: DataFrame, legs: DataFrame, stop_events: DataFrame
) -> DataFrame:
    """Return each matched itinerary's first ride, from the tap to arrival at the planned stop."""
    departures = get_tap_departures(boardings, legs, "o_gps_time")
    off_schedule_s = F.abs(seconds_between("sch_start", "o_gps_time"))
    return with_first_arrival(
        departures, StopLookup(filter_bus_legs(legs), stop_events)
    ).select(
        "service_date",
        F.col("request_id").alias("boarding_id"),
        "itinerary_id",
        "leg_id",
        "route",
        "from_stop_id",
        "to_stop_id",
        "bus_code",
        "trip_num",
        "obs_start",
        "obs_end",
        (off_schedule_s < SCHEDULE_TOLERANCE_S).alias("near_schedule"),
    )


def match_terminal_taps(
    boardings: DataFrame,
    legs: DataFrame,
    bus_stops: DataFrame,
    feed_versions: DataFrame,
    dedicated_routes: Sequence[str] = OWN_TURNSTILE_ROUTES,
) -> DataFrame:
    """Match turnstile taps to itineraries whose first bus leg departs from the tapped station."""
    taps = normalize_taps(boardings.filter(is_turnstile("o_bus_code"))).select(
        *REQUEST_KEY,
        F.col("from_stop_id").alias("station_id"),
        F.when(F.col("route").isin(*dedicated_routes), F.col("route")).alias(
            "only_route"
        ),
    )
    platforms = bus_stops.selectExpr(
        "stop_id AS from_stop_id", "parent_station AS station_id", "feed_id"
    )
    return (
        with_feed(taps, feed_versions)
        .join(get_first_bus_legs(legs), REQUEST_KEY)
        .filter("only_route IS NULL OR only_route = route")
        .join(platforms, platforms.columns, "left_semi")
        .selectExpr(
            "service_date",
            "request_id AS boarding_id",
            "itinerary_id",
            "station_id",
            "leg_id",
            "route",
            "from_stop_id",
        )
    )


def match_taps_by_stop(boardings: DataFrame, legs: DataFrame) -> DataFrame:
    """Count the itineraries starting at each tap's route and stop, and find the closest in time.

    Itineraries from all requests are considered. To avoid a many-to-many join, the count is
    computed once per stop, and an as-of join finds the planned starts just before and after a tap.
    """
    planned_starts = (
        get_first_bus_legs(legs)
        .groupBy(*BOARDING_KEY, "sch_start")
        .agg(
            F.count("*").alias("n"),
            F.min(F.struct("request_id", "itinerary_id")).alias("ids"),
        )
        .withColumn("n", F.sum("n").over(Window.partitionBy(*BOARDING_KEY)))
    )
    candidate_exprs = (
        f"IF({side} IS NULL, NULL, struct(abs({side}.sch_start - obs_start) AS gap, {side}.ids))"
        for side in ("earlier", "later")
    )
    planned_stops = filter_bus_legs(legs).select("from_stop_id", "service_date")
    stop_keys = planned_stops.union(boardings.select("o_stop_id", "service_date"))
    return (
        AsOfJoin(BOARDING_KEY, stop_keys)
        .around(normalize_taps(boardings), "obs_start", planned_starts, "sch_start")
        .withColumn("closest", F.least(*map(F.expr, candidate_exprs)))
        .selectExpr(
            "service_date",
            "request_id AS boarding_id",
            "coalesce(earlier.n, later.n, 0) AS itineraries",
            "closest.ids.*",
            "bigint(closest.gap) AS gap_s",
        )
    )
