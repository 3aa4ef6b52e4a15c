"""Write one GTFS feed per service day and validate its referential integrity."""

import uuid
from collections.abc import Collection, Mapping
from datetime import date
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetrace.operators.frames import union_all
from ridetrace.sources.csv_files import Dialect
from ridetrace.sources.day_tables import DailyTable, partition_name
from ridetrace.sources.storage import Location

# Output columns for each GTFS file.
FEED_FILES = {
    "agency": ["agency_id", "agency_name", "agency_url", "agency_timezone"],
    "stops": [
        "stop_id",
        "stop_name",
        "stop_lat",
        "stop_lon",
        "location_type",
        "parent_station",
    ],
    "routes": ["route_id", "agency_id", "route_short_name", "route_type"],
    "trips": ["trip_id", "route_id", "service_id"],
    "stop_times": [
        "trip_id",
        "stop_sequence",
        "stop_id",
        "arrival_time",
        "departure_time",
    ],
    "calendar_dates": ["service_id", "date", "exception_type"],
}

# (file, column, referenced file). The referenced key is that file's first column.
FOREIGN_KEYS = [
    ("stop_times", "trip_id", "trips"),
    ("stop_times", "stop_id", "stops"),
    ("trips", "route_id", "routes"),
    ("trips", "service_id", "calendar_dates"),
    ("routes", "agency_id", "agency"),
    ("stops", "parent_station", "stops"),
]

# Roughly 1 GB of stop times.
ROWS_PER_FILE = 20_000_000


class FeedIntegrityError(ValueError):
    """Raised when a written feed contains a dangling foreign key."""


def write_feeds(
    tables: Mapping[str, DataFrame],
    path: str,
    days: Collection[date],
    max_daily_rows: Mapping[str, int],
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write a folder like ``2019_05_13_gtfs`` for each of ``days`` that has trips.

    The files are staged, read back and checked before any feed is published. A day's earlier feed
    is moved to a hidden folder, not deleted. ``most_rows`` says how large a table's largest day is.
    Beyond ``rows_per_file``, no one task writes it: its name is then a folder of parts.
    """
    output_dir = Location(tables["trips"].sparkSession, path)
    output_dir.claim()
    with output_dir.staging_folder() as staging_dir:
        staged_tables = {}
        for name, columns in FEED_FILES.items():
            num_parts = max(1, ceil(max_daily_rows.get(name, 0) / rows_per_file))
            df = tables[name].select("service_date", *columns)
            df = df.repartition(
                "service_date", F.pmod(F.xxhash64(columns[0]), num_parts)
            )
            writer = df.sortWithinPartitions(*df.columns[:3]).write.partitionBy(
                "service_date"
            )
            writer.options(**Dialect().options, maxRecordsPerFile=0).csv(
                str(staging_dir / name)
            )
            schema = {"service_date": "date", **dict.fromkeys(columns, "string")}
            staged_tables[name] = DailyTable(
                staging_dir / name, schema, dialect=Dialect()
            )
        staged_dfs = {name: table.read() for name, table in staged_tables.items()}
        if violations := find_dangling_references(staged_dfs).take(5):
            raise FeedIntegrityError(
                f"The feeds in {staging_dir} have loose ends, such as {violations}"
            )
        for day in days:
            _publish_feed(
                staged_tables,
                day,
                output_dir / f"{day:%Y_%m_%d}_gtfs",
                output_dir,
                staging_dir / str(day),
            )


def find_dangling_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``value``, ``file`` and ``column`` of each unmatched foreign key, per date."""

    def find_unmatched_keys(
        child_table: str, column: str, parent_table: str
    ) -> DataFrame:
        child_keys = (
            tables[child_table]
            .select("service_date", F.col(column).alias("value"))
            .dropna()
            .distinct()
        )
        parent_keys = tables[parent_table].select(
            "service_date", F.col(FEED_FILES[parent_table][0]).alias("value")
        )
        unmatched_df = child_keys.join(parent_keys, child_keys.columns, "left_anti")
        return unmatched_df.withColumns(
            {"file": F.lit(child_table), "column": F.lit(column)}
        )

    return union_all(find_unmatched_keys(*foreign_key) for foreign_key in FOREIGN_KEYS)


def _publish_feed(
    staged_tables: Mapping[str, DailyTable],
    day: date,
    target: Location,
    output_dir: Location,
    feed_dir: Location,
) -> None:
    """Assemble one day's files in ``feed_dir`` and publish it to ``target`` in a single rename."""
    for name, table in staged_tables.items():
        for partition in table.existing([partition_name(day)]):
            feed_dir.make_folder()
            part_files = partition.children()
            (part_files[0] if len(part_files) == 1 else partition).move_to(
                feed_dir / f"{name}.txt"
            )
    if target.exists():
        target.move_to(output_dir / f"_superseded-{uuid.uuid4().hex}-{target.name}")
    if feed_dir.exists():
        feed_dir.move_to(target)
