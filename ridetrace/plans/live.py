"""Streaming jobs that read Parquet files from landing directories and update output tables."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from ridetrace.sources.network_files import Network
from ridetrace.streaming import legs, pings
from ridetrace.streaming.runtime import LiveTable, arriving


def follow_pings(
    spark: SparkSession,
    table: Literal["clean-pings", "fleet-activity", "vehicle-positions"],
    pings_dir: str,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Update clean pings, ten-minute fleet activity or latest positions as ping files arrive."""
    table_cls = {
        "clean-pings": pings.CleanPings,
        "fleet-activity": pings.FleetActivity,
        "vehicle-positions": pings.VehiclePositions,
    }[table]
    return _run_streams(
        table_cls(spark, output_dir), every, arriving(spark, pings_dir, "gps_pings")
    )


def follow_stop_events(
    spark: SparkSession,
    pings_dir: str,
    network_dir: str,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Update estimated stop times as ping files arrive."""
    network = Network(spark, network_dir)
    table = pings.LiveStopEvents(
        spark, output_dir, network.shape_points, network.shape_stops
    )
    return _run_streams(table, every, arriving(spark, pings_dir, "gps_pings"))


def follow_terminal_dwells(
    spark: SparkSession,
    pings_dir: str,
    network_dir: str,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Update bus dwell times at terminals as ping files arrive."""
    table = pings.TerminalDwells(
        spark, output_dir, Network(spark, network_dir).shape_points
    )
    return _run_streams(table, every, arriving(spark, pings_dir, "gps_pings"))


def follow_distinct_events(
    spark: SparkSession, events_dir: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Deduplicate and write stop events as event files arrive."""
    events = arriving(spark, events_dir, "stop_events")
    return _run_streams(legs.DistinctEvents(spark, output_dir), every, events)


def follow_leg_departures(
    spark: SparkSession,
    plans_dir: str,
    events_dir: str,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Join the stream of planned legs to the stream of observed departures."""
    planned_legs = arriving(spark, plans_dir, "planned_legs")
    events = arriving(spark, events_dir, "stop_events")
    return _run_streams(
        legs.LegDepartures(spark, output_dir), every, planned_legs, events
    )


def follow_fare_window(
    spark: SparkSession, matched_dir: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Update late-transfer counts per day and route as matched-leg files arrive."""
    matched_legs = arriving(spark, matched_dir, "matched_legs")
    return _run_streams(legs.LateTransferCounts(spark, output_dir), every, matched_legs)


def _run_streams(
    table: LiveTable, trigger_interval: str | None, *streams: DataFrame
) -> DataFrame:
    table.start(*streams, every=trigger_interval).awaitTermination()
    return table.read()
