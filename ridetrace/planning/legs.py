"""Planned legs: local time conversion, route normalization, deduplication and date validation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetrace.functions.codes import normalize_route
from ridetrace.functions.times import add_seconds
from ridetrace.network.stops import LOCATION_COLUMNS, with_feed, with_stop_details
from ridetrace.operators.frames import union_all
from ridetrace.schemas import ITINERARY_KEY, PLANNED_LEGS, REQUEST_KEY

# The planner returns UTC timestamps; bus and tap data are recorded in local time.
UTC_OFFSET_S = -3 * 3600

LEG_KEY = ["service_date", "request_id", "itinerary_id", "leg_id"]

# Legs of the same request that match on these columns are duplicates.
LEG_DEDUP_KEY = [
    "service_date",
    "plan_date",
    "request_id",
    "leg_id",
    "end_utc",
    "leg_mode",
    "route",
    "duration_mins",
    "from_stop_id",
    "to_stop_id",
]


def localize_legs(
    planned_legs: DataFrame,
    utc_offset_s: int = UTC_OFFSET_S,
    only_bus_routes: bool = False,
) -> DataFrame:
    """Convert leg times to local ``sch_start`` and ``sch_end``, and normalize route codes."""
    route = normalize_route("route")
    if only_bus_routes:
        route = F.when(F.col("leg_mode") == "BUS", route).otherwise(F.col("route"))
    return planned_legs.select(
        *LEG_KEY,
        "leg_mode",
        route.alias("route"),
        "from_stop_id",
        "to_stop_id",
        add_seconds("start_utc", utc_offset_s).alias("sch_start"),
        add_seconds("end_utc", utc_offset_s).alias("sch_end"),
        "duration_mins",
    )


def select_legs(
    legs: DataFrame, mode: str | None = None, leg_id: int | None = None
) -> DataFrame:
    """Filter legs by mode, by position in the itinerary, or both."""
    if mode is not None:
        legs = legs.filter(F.col("leg_mode") == mode)
    return legs if leg_id is None else legs.filter(F.col("leg_id") == leg_id)


def filter_bus_legs(legs: DataFrame) -> DataFrame:
    """Return only the bus legs."""
    return select_legs(legs, "BUS")


def get_first_bus_legs(legs: DataFrame) -> DataFrame:
    """Return the first bus leg of each itinerary. Expects localized legs."""
    leg_struct = F.struct("leg_id", "route", "from_stop_id", "to_stop_id", "sch_start")
    first_legs = (
        filter_bus_legs(legs)
        .groupBy(*ITINERARY_KEY)
        .agg(F.min(leg_struct).alias("leg"))
    )
    return first_legs.select(*ITINERARY_KEY, "leg.*")


def collect_itinerary_legs(legs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Collect each itinerary's distinct legs into a ``legs`` array sorted by ``leg_id``.

    Duplicate rows are removed before the shuffle, so the array is bounded by the itinerary length.
    """
    leg_struct = F.struct("leg_id", *fields)
    return legs.groupBy(*ITINERARY_KEY).agg(
        F.sort_array(F.collect_set(leg_struct)).alias("legs")
    )


def prepare_legs(
    planned_legs: DataFrame, bus_stops: DataFrame, feed_versions: DataFrame
) -> DataFrame:
    """Localize and deduplicate legs, and add the parent station and coordinates of both stops.

    Stop details come from the feed version in effect on each leg's day.
    """
    local_legs = localize_legs(planned_legs, only_bus_routes=True).drop("duration_mins")
    legs = with_feed(local_legs.distinct(), feed_versions)
    return with_stop_details(
        legs, bus_stops, ["parent_station", *LOCATION_COLUMNS]
    ).select(
        *LEG_KEY,
        "leg_mode",
        "route",
        "sch_start",
        "sch_end",
        "feed_id",
        "from_stop_id",
        "to_stop_id",
        "from_parent_station",
        "to_parent_station",
        *(prefix + name for prefix in ("from_", "to_") for name in LOCATION_COLUMNS),
    )


def filter_complete_itineraries(planned_legs: DataFrame) -> DataFrame:
    """Keep the itineraries in which every leg has a mode, a start time and an end time."""
    incomplete_legs = planned_legs.filter(
        "leg_mode IS NULL OR start_utc IS NULL OR end_utc IS NULL"
    )
    return planned_legs.join(
        incomplete_legs.select(*ITINERARY_KEY), ITINERARY_KEY, "left_anti"
    )


def dedupe_legs(*dfs: DataFrame) -> DataFrame:
    """Union and deduplicate leg tables, keeping each leg in the first itinerary that contains it.

    ``itineraries`` counts the itineraries that shared the leg. Later itineraries may be left
    incomplete, so use this to count distinct legs, not to prepare them for matching.
    """
    legs = union_all(df.select(*PLANNED_LEGS) for df in dfs)
    return (
        legs.groupBy(*LEG_DEDUP_KEY)
        .agg(
            F.min("itinerary_id").alias("itinerary_id"),
            F.min_by("start_utc", "itinerary_id").alias("start_utc"),
            F.count_distinct("itinerary_id").alias("itineraries"),
        )
        .select(*PLANNED_LEGS, "itineraries")
    )


def get_request_dates(planned_legs: DataFrame, boardings: DataFrame) -> DataFrame:
    """Return each request's ``tap_date`` and ``plan_date``, and flag mismatches.

    If any leg's plan date differs from the tap date, ``plan_date`` is one of the differing dates.
    """
    taps = boardings.selectExpr(
        "service_date",
        "o_boarding_id AS request_id",
        "to_date(o_boarding_time) AS tap_date",
    )
    return (
        planned_legs.groupBy(*REQUEST_KEY)
        .agg(F.min("plan_date").alias("earliest"), F.max("plan_date").alias("latest"))
        .join(
            taps.groupBy(*REQUEST_KEY).agg(F.min("tap_date").alias("tap_date")),
            REQUEST_KEY,
            "left",
        )
        .selectExpr(
            *REQUEST_KEY,
            "tap_date",
            "IF(earliest = tap_date, latest, earliest) AS plan_date",
            "coalesce(plan_date != tap_date, false) AS is_mismatched",
        )
    )


def date_mismatches(request_dates: DataFrame) -> DataFrame:
    """Aggregate ``get_request_dates`` into daily counts of requests, taps and date mismatches."""
    return (
        request_dates.groupBy("service_date")
        .agg(
            F.count("*").alias("requests"),
            F.count("tap_date").alias("with_tap"),
            F.count_if("is_mismatched").alias("mismatched"),
        )
        .withColumn("is_compatible", F.expr("mismatched = 0"))
    )
