"""Service-quality queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ridetrace.service import completeness, punctuality, regularity, runs, timetable
from ridetrace.session import new_work_dir
from ridetrace.sources.day_tables import write_daily_partitions
from ridetrace.sources.tables import read_table, read_tables

DAILY_TABLES = (
    "gps_pings",
    "stop_events",
    "boardings",
    "plan_responses",
    "planned_legs",
    "matched_legs",
)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_events")


def missing_service_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily row counts and empty days per input, as a check before processing a month."""
    datasets = {name: read_table(spark, data_dir, name) for name in DAILY_TABLES}
    return completeness.count_daily_rows(datasets)


def stop_event_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observed, interpolated, flagged and missing stop times per route and day."""
    return completeness.summarize_event_quality(_events(spark, data_dir))


def interpolation_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the error of interpolated stop times per shape."""
    return runs.interpolation_error(_events(spark, data_dir))


def segment_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute travel time and speed between consecutive stops by hour of day."""
    return runs.segment_travel_times(_events(spark, data_dir))


def approx_travel_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate stop-to-stop travel time quantiles per shape from persisted daily sketches."""
    sketches = runs.build_daily_hop_sketches(_events(spark, data_dir))
    sketch_table = write_daily_partitions(sketches, new_work_dir(spark, "hop-sketches"))
    return runs.estimate_hop_quantiles(sketch_table.read())


def terminal_layovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the layover before each run and flag each bus's longest layover of the day."""
    return runs.compute_layovers(_events(spark, data_dir))


def stop_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headways between consecutive buses at each stop and flag bunching."""
    return regularity.compute_headways(_events(spark, data_dir))


def expected_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected wait of a randomly arriving rider per day, route and stop."""
    return regularity.expected_waits(_events(spark, data_dir))


def schedule_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute departure delay statistics per route and scheduled hour."""
    return punctuality.schedule_deviation(read_table(spark, data_dir, "matched_legs"))


def fleet_and_delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise fleet size, ridership and delay per day and hour."""
    tables = read_tables(spark, data_dir, "stop_events", "boardings", "matched_legs")
    return punctuality.summarize_fleet_and_delay(*tables)


def layover_delay_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise departure delay by the duration of the preceding layover."""
    matched_legs = read_table(spark, data_dir, "matched_legs")
    return punctuality.summarize_delay_by_layover(
        terminal_layovers(spark, data_dir), matched_legs
    )


def export_observed_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's observed runs as GTFS stop times, omitting out-of-order times."""
    tables = read_tables(spark, data_dir, "stop_events", "bus_stops", "feed_versions")
    return timetable.stop_times(timetable.build_observed_runs(*tables))
