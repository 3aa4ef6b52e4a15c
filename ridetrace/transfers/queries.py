"""Transfer queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ridetrace.network.fastest import to_matched_legs, compute_fastest_journeys
from ridetrace.sources.tables import read_table, read_tables
from ridetrace.transfers import connections, durations, fare_window


def _read_matched_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "matched_legs")


def transfer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time between boardings, and how many transfers exceed the 70-minute fare window."""
    return fare_window.report(
        connections.connections(_read_matched_legs(spark, data_dir))
    )


def transfer_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every transfer as noise, within the window, late or outlier."""
    return connections.transfer_times(_read_matched_legs(spark, data_dir))


def outlier_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itineraries with a transfer of over 100 minutes, which are likely to be mismatched."""
    return connections.outlier_itineraries(
        connections.connections(_read_matched_legs(spark, data_dir))
    )


def every_second_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a systematic 50% sample of each day's transfers for manual review."""
    return connections.systematic_sample(_read_matched_legs(spark, data_dir))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return planned connections missed because the first bus was late, with the time lost."""
    return connections.missed_connections(_read_matched_legs(spark, data_dir))


def transfer_breakdown_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down transfer time at each station into riding, walking and waiting."""
    tables = read_tables(spark, data_dir, "matched_legs", "bus_stops", "feed_versions")
    return connections.breakdown_by_station(*tables)


def fare_window_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers that exceed the fare window, by hour of day."""
    return fare_window.count_late_by_hour(_read_matched_legs(spark, data_dir))


def fare_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transfers that fare windows of 30 to 120 minutes would cover."""
    return fare_window.sweep_window_limits(_read_matched_legs(spark, data_dir))


def worst_route_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 route pairs whose transfers most often exceed the fare window."""
    return fare_window.worst_route_pairs(_read_matched_legs(spark, data_dir))


def ride_time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise observed ride times, overall and per route."""
    return durations.ride_time_summary(_read_matched_legs(spark, data_dir))


def duration_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten-bin histograms of ride, transfer and late transfer times."""
    return durations.compute_histograms(_read_matched_legs(spark, data_dir))


def duration_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of ride, transfer and late transfer times."""
    return durations.compute_box_stats(_read_matched_legs(spark, data_dir))


def transfer_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a smooth density estimate of transfer times."""
    return durations.estimate_transfer_density(_read_matched_legs(spark, data_dir))


def fastest_journey_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fare window report from each rider's fastest feasible journey, without a trip planner."""
    tables = read_tables(
        spark, data_dir, "boardings", "stop_events", "bus_stops", "feed_versions"
    )
    return fare_window.report(
        connections.connections(to_matched_legs(compute_fastest_journeys(*tables)))
    )
