"""Read and export directories of daily files, deriving the service date from each filename."""

import re
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetrace import schemas
from ridetrace.operators.frames import filter_date_range, collect_service_days
from ridetrace.schemas import Schema, to_ddl
from ridetrace.sources import csv_files
from ridetrace.sources.csv_files import Dialect, MissingColumnError, read_by_name
from ridetrace.sources.day_tables import (
    DailyTable,
    partition_name,
    write_daily_partitions,
)
from ridetrace.sources.storage import Location
from ridetrace.sources.tally import RowCounter

# Matches the last date in a filename or path, formatted as 2019-05-13 or 2019_05_13.
_DATE_PATTERN = r".*(\d{4}[-_]\d{2}[-_]\d{2})"

_COMPATIBLE_TYPES = {"timestamp": "timestamp_ntz", "int": "bigint", "float": "double"}


@dataclass(frozen=True)
class Dataset:
    """A daily dataset's schema, CSV dialect, sort order and filename pattern."""

    schema: Schema
    dialect: Dialect = Dialect()
    order: Sequence[str] = ()
    file_name: str = "%Y_%m_%d.csv"

    def layout(self, file_format: str) -> dict:
        """Return the ``write_daily_partitions`` options for ``csv`` or ``parquet`` output."""
        return {
            "order": self.order,
            "dialect": {"csv": self.dialect, "parquet": None}[file_format],
        }


_LEG_ORDER = ("request_id", "itinerary_id", "leg_id")
_TRIP_ORDER = ("card_num", "boarding_id", "itinerary_id")

GPS_PINGS = Dataset(schemas.GPS_PINGS)
STOP_EVENTS = Dataset(
    schemas.STOP_EVENTS,
    csv_files.STOP_EVENT_CSV,
    ("bus_code", "event_time", "trip_num", "shape_id", "shape_seq"),
    "%Y_%m_%d_bus_trips.csv",
)
BOARDINGS = Dataset(
    schemas.BOARDINGS, csv_files.TAP_CSV, file_name="%Y_%m_%d_user_trips.csv"
)
RAW_TAPS = Dataset(schemas.RAW_TAPS, csv_files.TAP_CSV)
PLAN_REQUESTS = Dataset(schemas.PLAN_REQUESTS)
PLAN_RESPONSES = Dataset(schemas.PLAN_RESPONSES, Dialect(line_breaks_in_text=True))
PLANNED_LEGS = Dataset(schemas.PLANNED_LEGS, csv_files.PLANNED_LEG_CSV, _LEG_ORDER)
RETRIEVED_LEGS = Dataset(
    schemas.PLANNED_LEGS,
    order=("request_id", "itinerary_id", "start_utc", "leg_id"),
    file_name="%Y_%m_%d_planned_legs.csv",
)
MATCHED_LEGS = Dataset(schemas.MATCHED_LEGS, csv_files.MATCHED_LEG_CSV, _LEG_ORDER)

# Exports for external consumers quote embedded line breaks, as standard CSV readers expect.
_DELIVERY_CSV = Dialect(line_breaks_in_text=True, line_end="\n")
INFERRED_ITINERARIES = Dataset(
    schemas.DESTINATIONS, _DELIVERY_CSV, _TRIP_ORDER, "%Y_%m_%d_itins_inf_trips.csv"
)
INFERRED_LEGS = Dataset(
    schemas.DESTINATION_LEGS,
    _DELIVERY_CSV,
    (*_TRIP_ORDER, "leg_id"),
    "%Y_%m_%d_legs_inf_trips.csv",
)


@dataclass(frozen=True)
class DailyInput:
    """The loaded rows and the service dates found, including dates whose file is empty."""

    rows: DataFrame
    days: list[date]


def parse_filename_date(filename: str) -> date | None:
    """Return the date in a filename, or ``None`` if it is missing or invalid."""
    match = re.match(_DATE_PATTERN, filename)
    try:
        return date.fromisoformat(match[1].replace("_", "-")) if match else None
    except ValueError:
        return None


def read_daily(
    spark: SparkSession,
    path: str,
    dataset: Dataset,
    start: date | None = None,
    end: date | None = None,
) -> DailyInput:
    """Read the dates from ``start`` to ``end`` inclusive, validating that all columns exist.

    ``path`` is a Parquet table, or a directory of CSV or JSON Lines files (or subdirectories) with
    a date in each name. Undated names are ignored, and files outside the range are never opened.
    """
    root = Location(spark, path)
    if not root.exists():
        raise FileNotFoundError(f"No input at {path}")
    entry_dates = {
        entry: day
        for entry in root.children() or [root]
        if (day := parse_filename_date(entry.name))
    }
    selected = [
        entry
        for entry, day in entry_dates.items()
        if (start or day) <= day <= (end or day)
    ]
    days = sorted({entry_dates[entry] for entry in selected})
    sample_file = next(
        filter(None, map(Location.first_file, selected if entry_dates else [root])),
        None,
    )

    file_schema = {
        name: dtype for name, dtype in dataset.schema.items() if name != "service_date"
    }
    if sample_file and sample_file.name.endswith(".parquet"):
        if entry_dates and DailyTable(root, dataset.schema).days():
            validate_parquet_schema(sample_file, file_schema)
            return DailyInput(DailyTable(root, dataset.schema).read(days), days)
        df = filter_date_range(read_parquet(root, dataset.schema), start, end)
        return DailyInput(df, collect_service_days(df))
    if sample_file and ".json" in sample_file.name:
        json_df = spark.read.json(
            list(map(str, selected)), to_ddl(file_schema), mode="FAILFAST"
        )
        df = json_df.withColumn("source_path", F.col("_metadata.file_path"))
    else:
        df = read_by_name(spark, selected, file_schema, dataset.dialect)
    day = F.translate(F.regexp_extract("source_path", _DATE_PATTERN, 1), "_", "-").cast(
        "date"
    )
    return DailyInput(df.withColumn("service_date", day).select(*dataset.schema), days)


def read_parquet(source: Location, schema: Schema) -> DataFrame:
    """Read a Parquet file or directory after validating it against ``schema``."""
    validate_parquet_schema(source, schema)
    return source.spark.read.schema(to_ddl(schema)).parquet(str(source)).select(*schema)


def validate_parquet_schema(source: Location, schema: Schema) -> None:
    """Raise if a column is missing or has an incompatible type.

    Spark would otherwise silently read missing columns as nulls.
    """
    actual_types = dict(source.spark.read.parquet(str(source)).dtypes)
    invalid_columns = [
        f"{name} {dtype}"
        for name, dtype in schema.items()
        if dtype
        not in (actual_types.get(name), _COMPATIBLE_TYPES.get(actual_types.get(name)))
    ]
    if invalid_columns:
        raise MissingColumnError(f"{source} has no column {', '.join(invalid_columns)}")


def export_daily(
    df: DataFrame,
    path: str,
    dataset: Dataset,
    overwrite_days: Collection[date] = (),
    tally: RowCounter | None = None,
) -> list[date]:
    """Write one CSV folder per day, named like ``2019_05_13_bus_trips.csv``, in a single pass.

    The export fails if one of the names is taken, unless it is ``replacing`` that day.
    Such a day gets a folder even without rows. Nothing is deleted: its earlier export is kept in a
    hidden folder beside the new one.
    """
    output_dir = Location(df.sparkSession, path)
    if overwrite_days:
        output_dir.claim()
    with output_dir.staging_folder() as staging_dir:
        staged_table = write_daily_partitions(
            df, staging_dir, tally=tally, **dataset.layout("csv")
        )
        for day in set(overwrite_days) - set(staged_table.days()):
            staged_table.write_empty(staging_dir / partition_name(day))
        targets = {
            day: output_dir / day.strftime(dataset.file_name)
            for day in staged_table.days()
        }
        new_targets = (
            target for day, target in targets.items() if day not in overwrite_days
        )
        conflicts = [target.name for target in new_targets if target.exists()]
        if not conflicts:
            for day, target in targets.items():
                if target.exists():
                    target.move_to(
                        output_dir / f"_superseded-{uuid.uuid4().hex}-{target.name}"
                    )
                (staging_dir / partition_name(day)).move_to(target)
    if conflicts:
        raise FileExistsError(f"{path} already holds {', '.join(conflicts)}")
    return list(targets)
