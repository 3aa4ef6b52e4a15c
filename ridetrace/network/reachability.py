"""Compute reachable stops and travel times from named places or from every station."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetrace.network.calls import (
    HUB_KEY,
    LABEL_KEY,
    get_trip_calls_with_hubs,
    with_hub,
)
from ridetrace.network.ride_search import RideSearch
from ridetrace.network.stops import LOCATION_COLUMNS, get_stops_for_day
from ridetrace.operators.proximity import join_within_radius
from ridetrace.session import checkpoint


@dataclass(frozen=True)
class TravelConfig:
    """Walking and transfer parameters, and the travel-time bands to report."""

    cutoffs_mins: Sequence[int] = (30, 60, 70)
    max_walk_m: float = 1600
    walk_speed_m_s: float = 1.33
    transfer_s: int = 60

    def walk_s(self, distance_col: str) -> Column:
        """Return the time to walk ``distance_col`` meters, rounded up to whole seconds."""
        return F.ceil(F.col(distance_col) / self.walk_speed_m_s)


def compute_reachability_from_places(
    places: DataFrame,
    stop_events: DataFrame,
    bus_stops: DataFrame,
    feed_versions: DataFrame,
    departure_time: datetime,
    config: TravelConfig = TravelConfig(),
    max_rides: int | None = 2,
) -> DataFrame:
    """Return the stops reachable from each place within the largest cutoff.

    A journey consists of an access walk and up to ``max_rides`` rides.
    """
    stops = get_stops_for_day(departure_time.date(), bus_stops, feed_versions)
    nearby_stops = join_within_radius(
        stops, tuple(LOCATION_COLUMNS), places, ("lat", "lon"), config.max_walk_m
    )
    nearby_stops = nearby_stops.withColumnRenamed("place_id", "origin")
    access = nearby_stops.withColumn("time_s", config.walk_s("distance_m"))
    time_filter = F.col("time_s").between(0, max(config.cutoffs_mins) * 60)
    arrivals = _compute_earliest_arrivals(
        access, stop_events, stops, departure_time, time_filter, config, max_rides
    )
    return arrivals.withColumnRenamed("origin", "place_id")


def compute_reachability_from_stations(
    stop_events: DataFrame,
    bus_stops: DataFrame,
    feed_versions: DataFrame,
    departure_time: datetime,
    config: TravelConfig = TravelConfig(),
) -> DataFrame:
    """Return the earliest arrival at every stop from every station, with any number of rides."""
    stops = get_stops_for_day(departure_time.date(), bus_stops, feed_versions)
    platforms = stops.filter("parent_station IS NOT NULL")
    access = platforms.selectExpr("*", "parent_station AS origin", "0L AS time_s")
    arrivals = _compute_earliest_arrivals(
        access, stop_events, stops, departure_time, F.col("time_s") >= 0, config, None
    )
    return arrivals.withColumnRenamed("origin", "station_id")


def _compute_earliest_arrivals(
    access: DataFrame,
    stop_events: DataFrame,
    stops: DataFrame,
    departure_time: datetime,
    time_filter: Column,
    config: TravelConfig,
    max_rides: int | None,
) -> DataFrame:
    """Return the minimum seconds from ``departure_time`` per origin and stop.

    ``rides`` is the fewest rides that achieve that travel time.
    """
    service_date = F.lit(departure_time.date())
    departure_ts = F.lit(departure_time.isoformat()).cast("timestamp_ntz")
    access = with_hub(access.filter(time_filter)).withColumn(
        "service_date", service_date
    )
    access = checkpoint(access.select(*LABEL_KEY, *HUB_KEY, "time_s"))
    calls = get_trip_calls_with_hubs(
        stop_events.filter(F.col("service_date") == service_date), stops, departure_ts
    )
    bus_arrivals = RideSearch(
        access, calls.filter(time_filter), config.transfer_s, max_rides
    ).arrivals()
    all_arrivals = bus_arrivals.union(access.select(*LABEL_KEY, "time_s", F.lit(0)))
    earliest_arrivals = all_arrivals.groupBy("origin", "stop_id").agg(
        F.min("time_s").alias("travel_s"),
        F.expr("min_by(rides, shiftleft(time_s, 20) + rides) AS rides"),
    )
    return earliest_arrivals.withColumn(
        "band_mins", _travel_time_band_mins(config.cutoffs_mins)
    )


def _travel_time_band_mins(cutoffs_mins: Sequence[int]) -> Column:
    when_clauses = " ".join(
        f"WHEN travel_s <= {mins * 60} THEN {mins}" for mins in sorted(cutoffs_mins)
    )
    return F.expr(f"CASE {when_clauses} END")
