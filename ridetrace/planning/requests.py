"""Build trip-planner requests as rows with a relative URL."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetrace.functions import ColumnOrName
from ridetrace.functions.times import (
    SUNDAY,
    day_start,
    format_time,
    period_number,
    add_seconds,
)
from ridetrace.network.stops import WALK_LIMIT_M, with_feed
from ridetrace.operators.frames import exclude_weekdays
from ridetrace.operators.groups import Groups

# Shift the requested departure earlier so the response includes the bus the rider actually took.
LEAD_TIME_S = 120

# Placeholders: router, origin, destination, departure, itinerary count and max walking distance.
URL_PATTERN = (
    "routers/%s/plan?fromPlace=%.6f,%.6f&toPlace=%.6f,%.6f&mode=TRANSIT,WALK"
    "&%s&numItineraries=%d&maxWalkingDistance=%d"
)

DEFAULT_ROUTER = "default"

TAP_LOCATION_COLUMNS = ("o_stop_lat", "o_stop_lon")
NEXT_TAP_LOCATION_COLUMNS = ("next_o_stop_lat", "next_o_stop_lon")

_IDS_PER_DAY = 10**11

Point = tuple[ColumnOrName, ColumnOrName]


def with_request(
    df: DataFrame,
    origin: Point,
    destination: Point,
    time: ColumnOrName,
    router: ColumnOrName,
    num_itineraries: int,
    lead_s: int = LEAD_TIME_S,
    with_time_of_day: bool = True,
) -> DataFrame:
    """Add ``depart_time`` and ``url`` columns. The URL is null when the router is null.

    The points and time may be columns or literals, which supports requests from a stop to a fixed
    campus, from a fixed point to a bus position, or on a fixed date.
    """
    departure_format = (
        "'date='yyyy-MM-dd'&time='HH:mm:ss" if with_time_of_day else "'date='yyyy-MM-dd"
    )
    url = F.format_string(
        URL_PATTERN,
        router,
        *origin,
        *destination,
        format_time("depart_time", departure_format),
        F.lit(num_itineraries),
        F.lit(WALK_LIMIT_M),
    )
    with_departure = df.withColumn("depart_time", add_seconds(time, -lead_s))
    return with_departure.withColumn("url", F.when(F.isnotnull(router), url))


def _skip_reason() -> Column:
    return F.expr(f"""
        CASE
            WHEN weekday(service_date) = {SUNDAY} THEN 'sunday'
            WHEN o_stop_lat + o_stop_lon + next_o_stop_lat + next_o_stop_lon IS NULL
                THEN 'no_coordinates'
        END""")


def filter_eligible_taps(boardings: DataFrame) -> DataFrame:
    """Return distinct taps that have origin and next-tap coordinates, excluding Sundays."""
    taps = boardings.filter(F.isnull(_skip_reason()))
    key_cols = ["service_date", "o_boarding_id"]
    return taps.select(
        *key_cols, "o_boarding_time", *TAP_LOCATION_COLUMNS, *NEXT_TAP_LOCATION_COLUMNS
    ).distinct()


def build_tap_requests(
    boardings: DataFrame, feed_versions: DataFrame, num_itineraries: int = 10
) -> DataFrame:
    """Build one request per tap, from its stop to the card's next tap, using that day's router."""
    taps = with_feed(filter_eligible_taps(boardings), feed_versions)
    endpoints = (TAP_LOCATION_COLUMNS, NEXT_TAP_LOCATION_COLUMNS)
    requests = with_request(
        taps, *endpoints, "o_boarding_time", "feed_id", num_itineraries
    )
    return requests.selectExpr(
        "service_date",
        "o_boarding_id AS request_id",
        "depart_time",
        "feed_id AS router",
        "url",
    )


def count_skipped_taps(boardings: DataFrame) -> DataFrame:
    """Count the taps that are ineligible for a request, by day and reason."""
    return (
        boardings.withColumn("reason", _skip_reason())
        .filter("reason IS NOT NULL")
        .groupBy("service_date", "reason")
        .agg(F.count_distinct("o_boarding_id").alias("taps"))
    )


def get_passages_at_stops(stop_events: DataFrame, stop_ids: Sequence[int]) -> DataFrame:
    """Return the events at the given stops that have a non-null ``event_time``."""
    return stop_events.filter("event_time IS NOT NULL").filter(
        F.col("stop_id").isin(list(stop_ids))
    )


def get_busiest_stops(stop_events: DataFrame, limit: int = 1) -> list[int]:
    """Return the IDs of the stops with the most distinct passage times, excluding Sundays."""
    passages = exclude_weekdays(stop_events.filter("event_time IS NOT NULL"))
    counts = passages.groupBy("stop_id").agg(
        F.count_distinct("event_time").alias("times")
    )
    return [
        row.stop_id for row in counts.orderBy(F.desc("times"), "stop_id").take(limit)
    ]


def build_place_requests(
    stop_events: DataFrame,
    places: DataFrame,
    origin_stops: Sequence[int],
    num_itineraries: int = 500,
) -> DataFrame:
    """Build one request from each bus passage at ``origin_stops`` to each place.

    Request IDs are unique across days and don't depend on which other days are in the batch.
    """
    origin = ("shape_lat", "shape_lon")
    passages = (
        exclude_weekdays(get_passages_at_stops(stop_events, origin_stops))
        .groupBy(
            "service_date",
            "event_time",
            *(F.round(name, 6).alias(name) for name in origin),
        )
        .agg(F.min("stop_id").alias("stop_id"))
    )
    requests = with_request(
        _cross_join_places(passages, places),
        origin,
        ("lat", "lon"),
        "event_time",
        F.lit(DEFAULT_ROUTER),
        num_itineraries,
    )
    return _with_request_id(requests, [*origin, "place_id"]).selectExpr(
        "service_date",
        "place_id",
        "url",
        "stop_id",
        "depart_time",
        f"unix_date(service_date) * {_IDS_PER_DAY} + request_id AS request_id",
    )


def build_position_requests(
    stop_events: DataFrame,
    fixed_origin: Sequence[float] | None = None,
    num_itineraries: int = 500,
) -> DataFrame:
    """Build one request per observed passage, from its stop to the bus's reported GPS position.

    The responses give the walking distance between the estimated stop and the actual position.
    With a ``fixed_origin`` (latitude, longitude), they show how that location connects to buses in
    service throughout the day. Request IDs start at 1 for each day.
    """
    stop_location = ("shape_lat", "shape_lon")
    destination = ("gps_lat", "gps_lon")
    passage_cols = ["event_time", "stop_id", *stop_location, *destination]
    passages = (
        exclude_weekdays(stop_events)
        .select("service_date", *passage_cols)
        .dropna()
        .distinct()
    )
    passages_with_id = _with_request_id(passages, passage_cols[1:])
    origin = _to_literal_point(fixed_origin) if fixed_origin else stop_location
    return with_request(
        passages_with_id,
        origin,
        destination,
        "event_time",
        F.lit(DEFAULT_ROUTER),
        num_itineraries,
    ).select("service_date", "request_id", "stop_id", "depart_time", "url")


def build_fixed_date_requests(
    stop_events: DataFrame,
    destination: Sequence[float],
    travel_date: date,
    num_itineraries: int = 100,
) -> DataFrame:
    """Build one request per day and served stop position, to ``destination`` on ``travel_date``.

    Requests omit the time of day, so responses show which connections exist rather than which
    buses a rider would catch. Request IDs start at 1 for each day, ordered by stop.
    """
    origin = ("shape_lat", "shape_lon")
    rounded_coords = (F.round(name, 6).alias(name) for name in origin)
    served_stops = stop_events.select(
        "service_date", "stop_id", *rounded_coords
    ).distinct()
    day_groups = Groups.measured(
        served_stops, ["service_date"], F.expr("stop_id DIV 4096")
    )
    return with_request(
        day_groups.with_row_number(served_stops, ["stop_id", *origin], "request_id"),
        origin,
        _to_literal_point(destination),
        day_start(F.lit(travel_date)),
        F.lit(DEFAULT_ROUTER),
        num_itineraries,
        lead_s=0,
        with_time_of_day=False,
    ).select("service_date", "request_id", "stop_id", "url")


def _to_literal_point(point: Sequence[float]) -> Point:
    latitude, longitude = map(float, point)
    return F.lit(latitude), F.lit(longitude)


def _with_request_id(passages: DataFrame, tiebreakers: Sequence[str]) -> DataFrame:
    """Add ``request_id``, a 1-based row number within each day ordered by event time."""
    day_groups = Groups.all_sliced(["service_date"], period_number("event_time", 60))
    return day_groups.with_row_number(
        passages, ["event_time", *tiebreakers], "request_id"
    )


def _cross_join_places(origins: DataFrame, places: DataFrame) -> DataFrame:
    """Cross join origins with places. The place list stays small regardless of data volume."""
    places_array = places.agg(
        F.collect_list(F.struct("place_id", "lat", "lon"))
    ).scalar()
    return origins.withColumn("places", places_array).select(
        *origins.columns, F.inline("places")
    )
