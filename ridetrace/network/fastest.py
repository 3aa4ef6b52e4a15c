"""Compute each rider's fastest journey from observed bus trips, without a trip planner."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridetrace.functions.times import day_start, seconds_between, add_seconds
from ridetrace.network.calls import (
    JOURNEY_RANK_COLUMNS,
    LABEL_KEY,
    ORIGIN_KEY,
    STOP_DAY_KEY,
    TRIP_KEY,
    get_trip_calls,
    with_hub,
)
from ridetrace.network.reachability import TravelConfig
from ridetrace.network.ride_search import RideSearch
from ridetrace.network.separate import NetworkComponents
from ridetrace.network.stops import LOCATION_COLUMNS, WALK_LIMIT_M, with_feed
from ridetrace.operators.proximity import join_within_radius
from ridetrace.planning.requests import (
    LEAD_TIME_S,
    NEXT_TAP_LOCATION_COLUMNS,
    TAP_LOCATION_COLUMNS,
    filter_eligible_taps,
)
from ridetrace.schemas import JOURNEY_RIDES
from ridetrace.session import checkpoint

# Use the same maximum walking distance as the trip planner.
DEFAULT_TRAVEL_CONFIG = TravelConfig(max_walk_m=WALK_LIMIT_M)

_STEP_DDL = "struct<from_stop_id: bigint, boarded_s: bigint, to_stop_id: bigint, alighted_s: bigint>"
_STEPS_PER_CHECKPOINT = 8
_LABEL_TO_STEP_COLUMNS = {
    "rides": "ride_num",
    "stop_id": "to_stop_id",
    "time_s": "alighted_s",
}


def compute_fastest_journeys(
    boardings: DataFrame,
    stop_events: DataFrame,
    bus_stops: DataFrame,
    feed_versions: DataFrame,
    config: TravelConfig = DEFAULT_TRAVEL_CONFIG,
) -> DataFrame:
    """Return one row per ride of the fastest journey from each tap to the card's next tap location.

    The rider departs shortly before the tap, walks to a stop, takes any number of buses and walks
    to the destination. Journeys are ranked by arrival time, then by fewest rides. Walk-only
    journeys are excluded, and a tap without a journey produces no rows.
    """
    midnight = day_start("service_date")
    stop_key = ["stop_id", "feed_id"]
    calls = get_trip_calls(stop_events, midnight)
    served_stops = with_feed(calls.select(*STOP_DAY_KEY).distinct(), feed_versions)
    served_stops = served_stops.join(
        bus_stops.select(*stop_key, "parent_station", *LOCATION_COLUMNS),
        stop_key,
        "left",
    )
    components = NetworkComponents(calls, with_hub(served_stops))
    taps = with_feed(filter_eligible_taps(boardings), feed_versions)
    endpoints = components.ends(
        _get_access_egress_walks(taps, components.stops, config)
    )

    labels = components.search_small(endpoints, config.transfer_s)
    steps = labels.drop("previous_stop_id").withColumnsRenamed(_LABEL_TO_STEP_COLUMNS)
    if large_component_inputs := components.large(endpoints):
        steps = steps.unionByName(
            _search_journeys_iteratively(*large_component_inputs, config)
        )
    # A rider within walking distance of several components has a candidate journey in each.
    journey_rank = F.rank().over(
        Window.partitionBy(*ORIGIN_KEY).orderBy(*JOURNEY_RANK_COLUMNS)
    )
    best_steps = steps.withColumn("place", journey_rank).filter("place = 1")
    int_casts = {
        "rides": F.col("all_rides").cast("int"),
        "ride_num": F.col("ride_num").cast("int"),
    }
    time_columns = {
        "arrive_time": "arrive_s",
        "obs_start": "boarded_s",
        "obs_end": "alighted_s",
    }
    rides = best_steps.withColumns(
        int_casts
        | {name: add_seconds(midnight, source) for name, source in time_columns.items()}
    )
    return rides.withColumnRenamed("origin", "request_id").select(*JOURNEY_RIDES)


def to_matched_legs(journey_rides: DataFrame) -> DataFrame:
    """Convert journey rides to the bus legs of one itinerary per request, for the transfer study."""
    legs = journey_rides.withColumnRenamed("ride_num", "leg_id")
    return legs.withColumns({"itinerary_id": F.lit(1), "leg_mode": F.lit("BUS")})


def _get_access_egress_walks(
    taps: DataFrame, stops: DataFrame, config: TravelConfig
) -> DataFrame:
    """Return each tap's access and egress walks, with the stop's component on that service date."""
    start_s = (
        seconds_between(day_start("service_date"), "o_boarding_time") - LEAD_TIME_S
    )
    stack_expr = f"stack(2, start_s, {', '.join(TAP_LOCATION_COLUMNS)}, NULL, {', '.join(NEXT_TAP_LOCATION_COLUMNS)})"
    endpoints = (
        taps.withColumns(
            {"origin": F.col("o_boarding_id").cast("bigint"), "start_s": start_s}
        )
        .dropna(subset=["origin", "start_s"])
        .selectExpr(*ORIGIN_KEY, "feed_id", f"{stack_expr} AS (start_s, lat, lon)")
    )
    component_by_date = F.expr(
        "map_from_entries(collect_set(struct(service_date, component))) AS networks"
    )
    stop_locations = stops.groupBy("stop_id", "feed_id", *LOCATION_COLUMNS).agg(
        component_by_date
    )
    nearby_stops = join_within_radius(
        endpoints,
        ("lat", "lon"),
        stop_locations,
        tuple(LOCATION_COLUMNS),
        config.max_walk_m,
        ["feed_id"],
    )
    component = F.try_element_at("networks", "service_date")
    walks = nearby_stops.withColumns(
        {"component": component, "walk_s": config.walk_s("distance_m")}
    )
    return walks.filter("component IS NOT NULL")


def _search_journeys_iteratively(
    access: DataFrame, calls: DataFrame, egress: DataFrame, config: TravelConfig
) -> DataFrame:
    """Return the rides and ``JOURNEY_RANK_COLUMNS`` of each origin's fastest journey.

    Supports network components of any size.
    """
    search = RideSearch(access, calls, config.transfer_s)
    labels = search.arrivals(egress=egress)
    best_arrival = F.expr(
        "min(struct(time_s + walk_s AS arrive_s, rides, stop_id)) AS ending"
    )
    best_journeys = (
        labels.join(egress, LABEL_KEY)
        .groupBy(*ORIGIN_KEY)
        .agg(best_arrival)
        .select(*ORIGIN_KEY, "ending.*")
    )
    best_journeys = checkpoint(best_journeys).selectExpr(
        "*", "rides AS all_rides", "stop_id AS last_stop_id"
    )
    return _with_buses(_backtrack_journeys(best_journeys, labels), search.calls)


def _backtrack_journeys(best_journeys: DataFrame, labels: DataFrame) -> DataFrame:
    """Reconstruct each journey by following predecessor labels back from its last stop."""
    (max_rides,) = best_journeys.agg(F.max("rides")).first()
    journeys = best_journeys.withColumn("steps", F.array().cast(f"array<{_STEP_DDL}>"))
    for ride_num in range(max_rides or 0, 0, -1):
        step_expr = f"CAST(struct(from_stop_id, boarded_s, stop_id, time_s) AS {_STEP_DDL}) AS step"
        ride_labels = labels.filter(f"rides = {ride_num}").selectExpr(
            *LABEL_KEY, "previous_stop_id", step_expr
        )
        updates = {
            "steps": F.expr(
                f"IF(rides >= {ride_num}, array_prepend(steps, step), steps)"
            ),
            "stop_id": F.expr(f"IF(rides >= {ride_num}, previous_stop_id, stop_id)"),
        }
        journeys = (
            journeys.join(ride_labels, LABEL_KEY, "left")
            .withColumns(updates)
            .select(*journeys.columns)
        )
        if ride_num % _STEPS_PER_CHECKPOINT == 0:
            journeys = checkpoint(journeys)
    steps = journeys.selectExpr("*", "posexplode(steps) AS (before, step)")
    return steps.selectExpr(
        *ORIGIN_KEY, "before + 1 AS ride_num", *JOURNEY_RANK_COLUMNS, "step.*"
    )


def _with_buses(steps: DataFrame, calls: DataFrame) -> DataFrame:
    """Add the lowest ``(bus_code, trip_num)`` that made both calls of each ride.

    Labels store only numeric values, so the bus has to be looked up afterwards.
    """
    departures = calls.selectExpr(
        *TRIP_KEY, "stop_id AS from_stop_id", "time_s AS boarded_s"
    )
    arrivals = calls.selectExpr(
        *TRIP_KEY, "stop_id AS to_stop_id", "time_s AS alighted_s"
    )
    return (
        steps.join(departures, ["from_stop_id", "boarded_s", "service_date"])
        .join(arrivals, arrivals.columns, "left_semi")
        .groupBy(*steps.columns)
        .agg(F.min(F.struct("bus_code", "trip_num")).alias("bus"))
        .select(*steps.columns, "bus.*")
    )
