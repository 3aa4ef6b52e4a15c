"""Match legs to rides: observed bus movements from one stop to a later stop on the same trip.

Legs are never joined directly to stop events, because both sides grow together on a busy route.
Legs only determine which links (service date, route and stop pair) are needed. Each link's rides
are computed once, and legs are then matched to them with an as-of join. A Bloom filter on the legs'
stops drops irrelevant events before they are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetrace.functions.codes import normalize_route
from ridetrace.functions.times import add_seconds
from ridetrace.operators.bloom import apply_bloom_filter
from ridetrace.operators.grid import fits_in_one_tile, grid_join, get_max_group_sizes
from ridetrace.operators.groups import (
    get_skew_threshold,
    build_skewed_groups,
    find_skewed_groups,
    group_hash,
    salted_join,
)
from ridetrace.operators.time_joins import AsOfJoin
from ridetrace.service.runs import MAX_PLAUSIBLE_TRIP_EVENTS, filter_run_events
from ridetrace.session import checkpoint

# Match tolerance: a bus must depart less than this many seconds before or after the planned time.
BAND_S = 5400

BOARDING_KEY = ["from_stop_id", "route", "service_date"]
LINK_KEY = [*BOARDING_KEY, "to_stop_id"]
ARRIVAL_KEY = ["to_stop_id", "bus_code", "trip_num", "route", "service_date"]
RIDE_COLUMNS = ["obs_start", "obs_end", "bus_code", "trip_num"]

_ROUTE_DAY = ["route", "service_date"]
_TRIP_KEY = ["bus_code", "trip_num", "service_date"]


def get_stop_passages(stop_events: DataFrame) -> DataFrame:
    """Return the stop events that have a known bus and trip, with the route normalised."""
    route = normalize_route("route").alias("route")
    return filter_run_events(stop_events).select(
        "stop_id", "bus_code", "trip_num", route, "service_date", "event_time"
    )


def passages(stop_events: DataFrame) -> DataFrame:
    """Return the deduplicated result of ``get_stop_passages``."""
    return get_stop_passages(stop_events).distinct()


def to_departures(stop_passages: DataFrame) -> DataFrame:
    """Rename the stop and time columns of passages to represent the start of a ride."""
    return stop_passages.withColumnsRenamed(
        {"stop_id": "from_stop_id", "event_time": "obs_start"}
    )


def to_arrivals(stop_passages: DataFrame) -> DataFrame:
    """Rename the stop and time columns of passages to represent the end of a ride."""
    return stop_passages.withColumnsRenamed(
        {"stop_id": "to_stop_id", "event_time": "obs_end"}
    )


class StopLookup(AsOfJoin):
    """An as-of join on any key with a stop and date that splits skewed groups of legs or events.

    A single counting job also determines whether other joins on these events need skew handling.
    ``passed`` holds the stop passages at either end of a leg, plus Bloom filter false positives.
    """

    def __init__(self, legs: DataFrame, stop_events: DataFrame):
        leg_stops = legs.selectExpr(
            "explode(array(from_stop_id, to_stop_id)) AS stop_id", *_ROUTE_DAY
        )
        stop_keys = leg_stops.drop("route").union(
            stop_events.select("stop_id", "service_date")
        )
        max_stop_rows, max_trip_rows = get_max_group_sizes(
            stop_keys, filter_run_events(stop_events).select(*_TRIP_KEY)
        )
        super().__init__(stop_keys.columns, max_stop_rows > get_skew_threshold(legs))
        self.passed = apply_bloom_filter(get_stop_passages(stop_events), leg_stops)
        self.needs_tiles = not fits_in_one_tile(
            legs, max_stop_rows, max(max_stop_rows, max_trip_rows)
        )
        self.has_shared_codes = max_trip_rows > _get_trip_size_limit(legs)

    def pair(self, left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
        """Inner join on a key with a stop and date, using a grid join if any key may be skewed."""
        return (
            grid_join(left, right, on)
            if self.needs_tiles
            else left.join(right, list(on))
        )


def _get_trip_size_limit(df: DataFrame) -> int:
    return min(MAX_PLAUSIBLE_TRIP_EVENTS, get_skew_threshold(df))


def with_first_arrival(departures: DataFrame, lookup: StopLookup) -> DataFrame:
    """Add ``obs_end``: the next passage of a departure's bus and trip at its ``to_stop_id``."""
    arrivals = to_arrivals(lookup.passed)
    joined = lookup.on(ARRIVAL_KEY).around(departures, "obs_start", arrivals, "obs_end")
    return joined.filter("later IS NOT NULL").select(
        *departures.columns, "later.obs_end"
    )


def filter_departures_with_arrival(
    departures: DataFrame, lookup: StopLookup
) -> DataFrame:
    """Keep departures that precede the last passage of their bus and trip at ``to_stop_id``."""
    last_arrivals = (
        to_arrivals(lookup.passed)
        .groupBy(*ARRIVAL_KEY)
        .agg(F.max("obs_end").alias("last_end"))
    )
    skewed_groups = (
        find_skewed_groups(departures, ARRIVAL_KEY) if lookup.has_crowds else None
    )
    joined = salted_join(
        departures, last_arrivals, ARRIVAL_KEY, skewed_groups, departures.columns
    )
    return joined.filter("last_end > obs_start").select(*departures.columns)


def get_candidate_departures(
    legs: DataFrame,
    lookup: StopLookup,
    band_s: int | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the departures on the links of ``legs``.

    If ``band_s`` is set, only those within that many seconds of the link's range of planned start
    times are returned. A departure appears once per distinct value of the ``keep`` columns among
    its link's legs.
    """
    links = legs.groupBy(*LINK_KEY, *keep).agg(
        F.min("sch_start").alias("first_wanted"),
        F.max("sch_start").alias("last_wanted"),
    )
    departures = lookup.pair(to_departures(lookup.passed), links, BOARDING_KEY)
    if band_s is not None:
        time_range = add_seconds("first_wanted", -band_s), add_seconds(
            "last_wanted", band_s
        )
        departures = departures.filter(F.col("obs_start").between(*time_range))
    return departures.drop("first_wanted", "last_wanted")


def all_rides(
    legs: DataFrame,
    lookup: StopLookup,
    band_s: int | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Join each candidate departure for ``legs`` to every later arrival of its bus and trip.

    Duplicate events may produce duplicate rides.
    """
    join_sides = get_candidate_departures(legs, lookup, band_s, keep), to_arrivals(
        lookup.passed
    )
    if lookup.has_shared_codes:
        join_sides = (checkpoint(side.distinct()) for side in join_sides)
    return lookup.pair(*join_sides, ARRIVAL_KEY).filter("obs_end > obs_start")


def get_fastest_rides(
    legs: DataFrame,
    lookup: StopLookup,
    band_s: int | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each departure's fastest ride from ``all_rides``, and possibly a few slower ones."""
    if lookup.has_shared_codes:
        return with_first_arrival(
            get_candidate_departures(legs, lookup, band_s, keep), lookup
        )
    return all_rides(legs, lookup, band_s, keep)


def with_nearest_ride(legs: DataFrame, stop_events: DataFrame) -> DataFrame:
    """Add the ``ride`` closest to each leg's planned start, breaking ties by its planned end.

    A trip normally passes a stop once or twice, so its rides can be enumerated. When buses share a
    bus code, rides grow quadratically with passages, so those route-days use as-of joins instead.
    """
    lookup = StopLookup(legs, stop_events)
    if lookup.has_shared_codes:
        trip_sizes = lookup.passed.groupBy("route", *_TRIP_KEY).count()
        estimated_buses = F.ceil(F.col("count") / _get_trip_size_limit(legs)).alias(
            "buses"
        )
        if skewed_groups := build_skewed_groups(
            trip_sizes.select(group_hash(_ROUTE_DAY), estimated_buses), _ROUTE_DAY
        ):
            is_skewed = skewed_groups[0].holds_row
            skewed_matches = _find_nearest_ride_by_asof_join(
                legs.filter(is_skewed), lookup
            )
            return _find_nearest_ride_by_enumeration(
                legs.filter(~is_skewed), lookup
            ).unionByName(skewed_matches)
    return _find_nearest_ride_by_enumeration(legs, lookup)


def _find_nearest_ride_by_enumeration(legs: DataFrame, lookup: StopLookup) -> DataFrame:
    """Pick the best ride from the nearest departure times before and after the planned start."""
    nearest_ride_expr = """
        array_min(transform(concat(earlier, later), ride -> struct(
            abs(ride.obs_start - sch_start), abs(ride.obs_end - sch_end),
            ride.bus_code, ride.trip_num, ride))).ride AS ride"""
    candidate_rides = all_rides(legs, lookup).select(*LINK_KEY, *RIDE_COLUMNS)
    joined = lookup.on(LINK_KEY).all_around(
        legs, "sch_start", candidate_rides, "obs_start"
    )
    return joined.selectExpr(*legs.columns, nearest_ride_expr)


def _find_nearest_ride_by_asof_join(legs: DataFrame, lookup: StopLookup) -> DataFrame:
    """Find the nearest ride without joining each departure to all of its arrivals.

    The first as-of join finds the nearest departure time among buses that reach the destination.
    The second finds those buses' arrivals just before and after the planned end. Both run on the
    distinct planned rides, whose count is bounded by the timetable.
    """
    planned_ride_key = [*LINK_KEY, "sch_start", "sch_end"]
    arrivals = to_arrivals(lookup.passed)
    departures = filter_departures_with_arrival(
        get_candidate_departures(legs, lookup), lookup
    ).groupBy(*LINK_KEY, "obs_start")
    departures = departures.agg(
        F.collect_set(F.struct("bus_code", "trip_num")).alias("buses")
    )
    nearest_departures_expr = """
        inline(filter(array(earlier, later), side -> abs(side.obs_start - sch_start) = least(
            sch_start - earlier.obs_start, later.obs_start - sch_start)))"""
    boardings = (
        lookup.on(LINK_KEY)
        .around(
            legs.select(*planned_ride_key).distinct(),
            "sch_start",
            departures,
            "obs_start",
        )
        .selectExpr(*planned_ride_key, nearest_departures_expr)
        .selectExpr(*planned_ride_key, "obs_start", "inline(buses)")
    )
    sort_key = F.struct(
        F.expr("abs(obs_end - sch_end)"),
        *RIDE_COLUMNS[1:],
        F.struct(*RIDE_COLUMNS).alias("ride"),
    )
    nearest_rides = (
        lookup.on(ARRIVAL_KEY)
        .around(boardings, F.greatest("sch_end", "obs_start"), arrivals, "obs_end")
        .withColumn("obs_end", F.explode(F.array("earlier.obs_end", "later.obs_end")))
        .filter("obs_end > obs_start")
        .groupBy(*planned_ride_key)
        .agg(F.min(sort_key)["ride"].alias("ride"))
    )
    return legs.join(nearest_rides, planned_ride_key, "left")
