"""Standalone jobs for running each analysis stage individually."""

import logging
from datetime import date, datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from ridetrace.matching import strategies
from ridetrace.models import demand_clusters, late_transfer, ride_time
from ridetrace.network import areas, reachability
from ridetrace.network.fastest import compute_fastest_journeys
from ridetrace.network.stops import LOCATION_COLUMNS, get_stops_for_day
from ridetrace.operators.frames import collect_service_days
from ridetrace.planning.requests import filter_eligible_taps
from ridetrace.plans.planner import check_plan_dates
from ridetrace.ridership import demand, handover
from ridetrace.ridership.inference import DestinationInference, match_rates
from ridetrace.service import runs
from ridetrace.session import checkpoint
from ridetrace.sources import daily
from ridetrace.sources.csv_files import Dialect
from ridetrace.sources.daily import read_daily
from ridetrace.sources.day_tables import write_and_count, write_daily_partitions
from ridetrace.sources.network_files import Network, read_places
from ridetrace.sources.tally import RowCounter
from ridetrace.tracking.map_matching import MapMatching
from ridetrace.tracking.viterbi import PathModel
from ridetrace.transfers import connections, fare_window

log = logging.getLogger(__name__)


def estimate_stop_events(
    spark: SparkSession,
    network_dir: str,
    pings_dir: str,
    output_dir: str,
    start: date | None = None,
    end: date | None = None,
    output_format: Literal["csv", "parquet"] = "csv",
    snap_to: Literal["nearest", "likeliest"] = "nearest",
) -> DataFrame:
    """Map-match pings and write each day's stop events, sorted by time within each bus."""
    network = Network(spark, network_dir)
    pings = read_daily(spark, pings_dir, daily.GPS_PINGS, start, end)
    model = PathModel() if snap_to == "likeliest" else None
    events = MapMatching(pings.rows, network.shape_points).stop_events(
        network.shape_stops, model
    )
    write_options = daily.STOP_EVENTS.layout(output_format)
    return write_and_count(events, output_dir, pings.days, **write_options)


def match_paths(
    spark: SparkSession,
    network_dir: str,
    pings_dir: str,
    output_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Write each run's most likely path along its shape. Returns daily ping and outlier counts."""
    pings = read_daily(spark, pings_dir, daily.GPS_PINGS, start, end)
    paths = MapMatching(
        pings.rows, Network(spark, network_dir).shape_points
    ).likeliest_paths()
    return write_and_count(
        paths, output_dir, pings.days, RowCounter(pings="true", outliers="is_outlier")
    )


def match_legs(
    spark: SparkSession,
    strategy: Literal["all", "earliest", "nearest"],
    plans_dir: str,
    events_dir: str,
    output_dir: str,
    network_dir: str | None = None,
    start: date | None = None,
    end: date | None = None,
    output_format: Literal["csv", "parquet"] = "parquet",
) -> DataFrame:
    """Match planned legs to observed buses. The ``earliest`` strategy requires ``network_dir``."""
    planned_legs = read_daily(spark, plans_dir, daily.PLANNED_LEGS, start, end)
    events = read_daily(spark, events_dir, daily.STOP_EVENTS, start, end)
    if strategy == "earliest":
        if network_dir is None:
            raise ValueError(
                "The earliest strategy needs a network folder, to locate the stops"
            )
        network = Network(spark, network_dir)
        stop_tables = network.bus_stops, network.feed_versions
        matched_legs = strategies.earliest(planned_legs.rows, events.rows, *stop_tables)
    else:
        match_fn = {"all": strategies.all_candidates, "nearest": strategies.nearest}[
            strategy
        ]
        matched_legs = match_fn(planned_legs.rows, events.rows)
    write_options = daily.MATCHED_LEGS.layout(output_format)
    return write_and_count(matched_legs, output_dir, planned_legs.days, **write_options)


def infer_destinations(
    spark: SparkSession,
    plans_dir: str,
    taps_dir: str,
    events_dir: str,
    network_dir: str,
    output_dir: str,
    start: date | None = None,
    end: date | None = None,
    output_format: Literal["csv", "parquet"] = "parquet",
) -> DataFrame:
    """Infer rider destinations. Returns daily counts of matched taps, inferred taps and legs.

    Writes ``itineraries`` and their ``legs`` in the given format, plus ``match_rates`` and any
    ``date_mismatches``.
    """
    mismatches_dir = f"{output_dir}/date_mismatches"
    date_checks = check_plan_dates(
        spark, plans_dir, taps_dir, mismatches_dir, start, end
    )
    for day in collect_service_days(date_checks.filter("NOT is_compatible")):
        log.warning("Some plans of %s are dated differently from their taps", day)

    network = Network(spark, network_dir)
    taps = read_daily(spark, taps_dir, daily.BOARDINGS, start, end)
    planned_legs = read_daily(spark, plans_dir, daily.PLANNED_LEGS, start, end).rows
    events = read_daily(spark, events_dir, daily.STOP_EVENTS, start, end).rows
    itineraries, legs = DestinationInference(
        taps.rows, planned_legs, events, network.bus_stops, network.feed_versions
    ).destinations_and_legs()
    trip_counter, leg_counter = counters = RowCounter(), RowCounter(legs="true")
    if output_format == "csv":
        handover.export_trips(itineraries, legs, output_dir, taps.days, counters)
    else:
        write_daily_partitions(
            itineraries, f"{output_dir}/itineraries", taps.days, trip_counter
        )
        sort_cols = ["boarding_id", "leg_id"]
        write_daily_partitions(
            legs, f"{output_dir}/legs", taps.days, leg_counter, order=sort_cols
        )
    rates = match_rates(taps.rows, planned_legs, trip_counter.report(spark))
    rates = rates.join(leg_counter.report(spark), "service_date", "left").fillna(
        0, ["legs"]
    )
    return write_daily_partitions(rates, f"{output_dir}/match_rates", taps.days).read(
        taps.days
    )


def find_fastest_journeys(
    spark: SparkSession,
    taps_dir: str,
    events_dir: str,
    network_dir: str,
    output_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Write the rides in each tap's fastest journey on observed buses.

    Returns daily counts of taps with and without a journey.
    """
    network = Network(spark, network_dir)
    taps = read_daily(spark, taps_dir, daily.BOARDINGS, start, end)
    events = read_daily(spark, events_dir, daily.STOP_EVENTS, start, end).rows
    rides = compute_fastest_journeys(
        taps.rows, events, network.bus_stops, network.feed_versions
    )
    counter = RowCounter(with_journey="ride_num = 1")
    sort_cols = ["request_id", "ride_num"]
    journey_counts = write_and_count(
        rides, output_dir, taps.days, counter, order=sort_cols
    )
    tap_counts = filter_eligible_taps(taps.rows).groupBy("service_date").count()
    daily_counts = tap_counts.join(journey_counts, "service_date", "left").fillna(0)
    return daily_counts.selectExpr(
        *journey_counts.columns, "count - with_journey AS without_journey"
    )


def report_transfers(
    spark: SparkSession,
    matched_dir: str,
    output_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Write ``transfers``, their ``outliers`` and a ``summary`` of all stored days."""
    matched_legs = read_daily(spark, matched_dir, daily.MATCHED_LEGS, start, end)
    transfers = connections.transfer_times(matched_legs.rows)
    transfer_table = write_daily_partitions(
        transfers, f"{output_dir}/transfers", matched_legs.days
    )
    outliers = connections.outlier_itineraries(transfer_table.read(matched_legs.days))
    write_daily_partitions(outliers, f"{output_dir}/outliers", matched_legs.days)
    return fare_window.write_report(transfer_table.read(), f"{output_dir}/summary")


def map_isochrones(
    spark: SparkSession,
    places_file: str,
    events_dir: str,
    network_dir: str,
    output_dir: str,
    depart: datetime,
    cutoffs_mins: list[int] | None = None,
    max_rides: int = 2,
) -> DataFrame:
    """Write the ``stops`` reachable from each place, and isochrone ``areas`` as GeoJSON lines."""
    network = Network(spark, network_dir)
    places = read_places(spark, places_file)
    day = depart.date()
    events = read_daily(spark, events_dir, daily.STOP_EVENTS, day, day).rows
    config = (
        reachability.TravelConfig(cutoffs_mins)
        if cutoffs_mins
        else reachability.TravelConfig()
    )
    stop_tables = network.bus_stops, network.feed_versions
    reachable_stops = reachability.compute_reachability_from_places(
        places, events, *stop_tables, depart, config, max_rides
    )
    stops = get_stops_for_day(day, *stop_tables).select(
        "stop_id", "stop_name", *LOCATION_COLUMNS
    )
    enriched_stops = checkpoint(reachable_stops.join(stops, "stop_id", "left"))
    enriched_stops.write.options(**Dialect().options).csv(f"{output_dir}/stops")
    areas.build_isochrones(places, enriched_stops, config).select("feature").write.text(
        f"{output_dir}/areas"
    )
    return enriched_stops.groupBy("place_id", "band_mins").count()


def sketch_travel_times(
    spark: SparkSession,
    events_dir: str,
    sketches_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Write daily sketches of stop-to-stop travel times. Returns quantiles over all stored days."""
    events = read_daily(spark, events_dir, daily.STOP_EVENTS, start, end)
    sketch_table = write_daily_partitions(
        runs.build_daily_hop_sketches(events.rows), sketches_dir, events.days
    )
    return runs.estimate_hop_quantiles(sketch_table.read())


def sketch_riders(
    spark: SparkSession,
    taps_dir: str,
    sketches_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Write daily sketches of cards. Returns estimated distinct riders over all stored days."""
    taps = read_daily(spark, taps_dir, daily.BOARDINGS, start, end)
    sketch_table = write_daily_partitions(
        demand.build_daily_rider_sketches(taps.rows), sketches_dir, taps.days
    )
    return demand.estimate_distinct_riders(sketch_table.read())


def backtest_model(
    spark: SparkSession,
    model: Literal["ride-time", "late-transfer"],
    matched_dir: str,
    output_dir: str,
    first_scored_day: date,
) -> DataFrame:
    """Train a model on earlier days and score the rest. Returns model and baseline errors."""
    matched_legs = read_daily(spark, matched_dir, daily.MATCHED_LEGS).rows
    backtest_fn = {
        "ride-time": ride_time.backtest,
        "late-transfer": late_transfer.backtest,
    }[model]
    backtest_fn(matched_legs, first_scored_day, output_dir)
    return spark.read.json(f"{output_dir}/errors")


def cluster_demand(
    spark: SparkSession,
    taps_dir: str,
    output_dir: str,
    groups: int = demand_clusters.NUM_CLUSTERS,
) -> DataFrame:
    """Cluster ``routes`` by daily demand and write the per-cluster ``mean_profiles``."""
    taps = read_daily(spark, taps_dir, daily.BOARDINGS).rows
    routes = demand_clusters.cluster_routes(taps, f"{output_dir}/mean_profiles", groups)
    routes.write.parquet(f"{output_dir}/routes")
    return routes.groupBy("cluster_id").count()
