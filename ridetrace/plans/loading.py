"""Jobs that ingest external files into clean tables and export tables to external formats."""

from dataclasses import replace
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from ridetrace.functions.utm import from_utm, to_utm
from ridetrace.network import placement
from ridetrace.network.stops import check_network
from ridetrace.operators.frames import collect_service_days
from ridetrace.ridership.tap_pairs import PAIRING_COUNTS, tap_pairs
from ridetrace.ridership.taps import origin_taps
from ridetrace.service import timetable
from ridetrace.service.completeness import deduplicate_events
from ridetrace.sources import daily, gps_feeds, gtfs
from ridetrace.sources.daily import read_daily
from ridetrace.sources.day_tables import write_and_count, write_daily_partitions
from ridetrace.sources.network_files import Network
from ridetrace.sources.tables import table_path
from ridetrace.sources.tally import RowCounter, build_value_counter


def ingest_gps(
    spark: SparkSession,
    layout: Literal["wide", "narrow", "unit", "canonical"],
    input_dir: str,
    output_dir: str,
    separator: str = ",",
    width: int | None = None,
    positions: list[int] | None = None,
    utm_zone: str | None = None,
) -> DataFrame:
    """Parse a carrier's raw daily GPS files into canonical pings and quarantine invalid lines.

    ``width`` and ``positions`` (of bus, latitude, longitude, time and line) override the layout's
    defaults. With a ``utm_zone`` such as 25S, the coordinates are read as northing and easting in
    metres. Writes ``pings`` and ``quarantine``; returns rejected line counts by day and reason.
    """
    base_layout = {**gps_feeds.LAYOUTS, "canonical": gps_feeds.CANONICAL_LAYOUT}[layout]
    overrides = {
        "width": width or base_layout.width,
        "positions": tuple(positions or base_layout.positions),
    }
    layouts = {
        layout: replace(
            base_layout, separator=separator, utm_zone=utm_zone, **overrides
        )
    }
    lines = gps_feeds.read_lines(spark, input_dir, layout)
    days = collect_service_days(
        gps_feeds.assign_service_dates(lines.filter("line_no = 1"), layouts)
    )
    pings = gps_feeds.get_canonical_pings(lines, layouts)
    write_daily_partitions(
        pings, f"{output_dir}/pings", days, dialect=daily.GPS_PINGS.dialect
    )
    rejected_lines = gps_feeds.get_rejected_lines(lines, layouts)
    reason_counter = build_value_counter("reason", gps_feeds.REJECTION_REASONS)
    return write_and_count(
        rejected_lines, f"{output_dir}/quarantine", days, reason_counter
    )


def convert_coordinates(
    spark: SparkSession,
    to: Literal["utm", "degrees"],
    input_dir: str,
    output_dir: str,
    latitude: str = "latitude",
    longitude: str = "longitude",
) -> DataFrame:
    """Add UTM columns to a Parquet table from its latitude and longitude, or vice versa.

    The UTM columns are ``zone``, ``hemisphere``, ``easting_m`` and ``northing_m``.
    """
    lat_lon_cols = latitude, longitude
    converted_cols = (
        to_utm(*lat_lon_cols) if to == "utm" else dict(zip(lat_lon_cols, from_utm()))
    )
    spark.read.parquet(input_dir).withColumns(converted_cols).write.parquet(output_dir)
    return spark.read.parquet(output_dir)


def load_network(
    spark: SparkSession,
    network_dir: str,
    output_dir: str,
    separator: str = ",",
    shape_positions: dict[str, int] | None = None,
    shape_stop_positions: dict[str, int] | None = None,
) -> DataFrame:
    """Load a network's text files into a new directory of tables and validate their consistency.

    Also writes ``checks``, and a ``quarantine`` of stop calls with no matching shape vertex.
    Returns the number of stop positions by feed and status.
    """
    network = Network(
        spark, network_dir, separator, shape_positions, shape_stop_positions
    )
    tables = network.tables()
    check_network(**tables).write.parquet(f"{output_dir}/checks")
    matched_calls, unmatched_calls = (
        network.shape_stops.join(network.shape_points, ["shape_id", "seq"], join_type)
        for join_type in ("left_semi", "left_anti")
    )
    unmatched_calls.write.parquet(f"{output_dir}/quarantine")
    for name, df in {**tables, "shape_stops": matched_calls}.items():
        df.write.parquet(table_path(output_dir, name))
    return (
        spark.read.parquet(f"{output_dir}/checks").groupBy("feed_id", "status").count()
    )


def place_stops(spark: SparkSession, network_dir: str, output_dir: str) -> DataFrame:
    """Snap each feed's stops to shape vertices. Returns unplaced call counts by feed and reason.

    ``shape_stops`` is partitioned by feed; map matching reads a partition as
    ``shape_stops.parquet``. Stop calls that can't be placed are written to ``quarantine``.
    """
    network = Network(spark, network_dir)
    tables = network.shape_stops, network.shape_points, network.bus_stops
    placed_stops = placement.place_stops(*tables).withColumnRenamed("shape_seq", "seq")
    placed_stops.write.parquet(f"{output_dir}/shape_stops", partitionBy="feed_id")
    placement.find_unplaced_calls(*tables).write.parquet(f"{output_dir}/quarantine")
    return (
        spark.read.parquet(f"{output_dir}/quarantine")
        .groupBy("feed_id", "reason")
        .count()
    )


def pair_taps(
    spark: SparkSession,
    taps_dir: str,
    events_dir: str,
    network_dir: str,
    output_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Build tap pairs from raw taps for destination inference. Returns counts of located taps."""
    network = Network(spark, network_dir)
    taps = read_daily(spark, taps_dir, daily.RAW_TAPS, start, end)
    events = read_daily(spark, events_dir, daily.STOP_EVENTS, start, end)
    pairs = tap_pairs(taps.rows, events.rows, network.bus_stops, network.feed_versions)
    return write_and_count(pairs, output_dir, taps.days, RowCounter(**PAIRING_COUNTS))


def load_taps(
    spark: SparkSession,
    taps_dir: str,
    output_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Load daily tap-pair files and write the origin taps, classified as on-bus or turnstile."""
    pairs = read_daily(spark, taps_dir, daily.BOARDINGS, start, end)
    tap_kind_counter = build_value_counter(
        "tap_kind", ("vehicle", "terminal", "unknown")
    )
    return write_and_count(
        origin_taps(pairs.rows), output_dir, pairs.days, tap_kind_counter
    )


def load_stop_events(
    spark: SparkSession,
    events_dir: str,
    output_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Load daily stop-event files, normalize routes, deduplicate and write the result."""
    events = read_daily(spark, events_dir, daily.STOP_EVENTS, start, end)
    return write_and_count(deduplicate_events(events.rows), output_dir, events.days)


def export_stop_events(
    spark: SparkSession,
    events_dir: str,
    output_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Export stop events as daily CSV for exchange, named like ``2019_05_13_bus_trips.csv``."""
    events = read_daily(spark, events_dir, daily.STOP_EVENTS, start, end)
    counter = RowCounter()
    daily.export_daily(events.rows, output_dir, daily.STOP_EVENTS, tally=counter)
    return counter.report(spark)


def export_timetable(
    spark: SparkSession,
    events_dir: str,
    network_dir: str,
    output_dir: str,
    start: date | None = None,
    end: date | None = None,
    agency: dict[str, str] | None = None,
    rows_per_file: int = gtfs.ROWS_PER_FILE,
) -> DataFrame:
    """Export each day's observed runs as a GTFS feed.

    ``agency`` optionally sets the publisher's ``name``, ``url`` and ``timezone``. Returns daily
    counts of trips, dropped runs, stop times and untrusted stop calls.
    """
    network = Network(spark, network_dir)
    stop_tables = network.bus_stops, network.feed_versions
    events = read_daily(spark, events_dir, daily.STOP_EVENTS, start, end)
    run_counter = RowCounter(
        trips="size(trusted) > 1", dropped_runs="size(trusted) < 2"
    )
    call_counter = RowCounter(stop_times="true", untrusted_calls="arrival_time IS NULL")
    runs = run_counter.stored(timetable.build_observed_runs(events.rows, *stop_tables))
    stop_times = call_counter.stored(timetable.stop_times(runs))
    max_row_counts = {
        "trips": run_counter.most("trips"),
        "stop_times": call_counter.most("stop_times"),
    }
    tables = timetable.build_feed_tables(
        stop_times, *stop_tables, timetable.Agency(**agency or {})
    )
    gtfs.write_feeds(tables, output_dir, events.days, max_row_counts, rows_per_file)
    return (
        run_counter.report(spark)
        .join(call_counter.report(spark), "service_date", "left")
        .fillna(0)
    )
