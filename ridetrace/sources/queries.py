"""File ingestion and export queries over a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ridetrace.service.completeness import deduplicate_events
from ridetrace.session import new_work_dir
from ridetrace.sources import daily, gps_feeds
from ridetrace.sources.tables import read_table


def ingest_gps_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lines of carriers' raw GPS files into numbered canonical pings."""
    return gps_feeds.get_canonical_pings(read_table(spark, data_dir, "gps_feed_lines"))


def load_stop_event_files(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2019, 5, 9),
    end: date = date(2019, 5, 12),
) -> DataFrame:
    """Export stop events as daily CSV files, then read back and deduplicate a date range."""
    export_dir = new_work_dir(spark, "stop-event-exchange")
    daily.export_daily(
        read_table(spark, data_dir, "stop_events"), export_dir, daily.STOP_EVENTS
    )
    return deduplicate_events(
        daily.read_daily(spark, export_dir, daily.STOP_EVENTS, start, end).rows
    )
