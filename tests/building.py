"""Helpers for building test data."""

from contextlib import contextmanager
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ridetrace.operators.groups import SKEW_THRESHOLD_CONF_KEY
from ridetrace.schemas import TABLES, Schema, to_ddl

MONDAY = date(2019, 5, 13)

# Spark settings that force small tables through the large-data code paths, in a non-UTC time zone.
LARGE_SCALE_SETTINGS = {
    SKEW_THRESHOLD_CONF_KEY: "25",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.session.timeZone": "America/Sao_Paulo",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def time_at(time_of_day: str, seconds: int = 0, day: date = MONDAY) -> datetime:
    """Return the datetime ``seconds`` after ``time_of_day`` on ``day``."""
    return datetime.combine(day, time.fromisoformat(time_of_day)) + timedelta(
        seconds=seconds
    )


def make_arrow_table(schema: Schema, rows, **defaults) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with ``defaults`` or null."""
    row_dicts = (
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    )
    records = [{"service_date": MONDAY, **defaults, **row} for row in row_dicts]
    return pa.Table.from_pylist(
        records,
        pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]),
    )


def make_df(spark, schema: Schema, rows, **defaults):
    """Build a DataFrame from the same arguments as ``make_arrow_table``."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows, **defaults), to_ddl(schema)
    )


def write_tables(directory: Path, tables: dict[str, list]) -> str:
    """Write the given rows as Parquet tables, leaving the others empty, and return the directory."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


def write_files(directory: Path, contents_by_path: dict[str, str]) -> None:
    """Write text files at paths relative to ``directory``."""
    for relative_path, text in contents_by_path.items():
        (directory / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (directory / relative_path).write_text(text, encoding="utf-8")


def values(rows, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    columns = columns or rows.columns
    return [tuple(row) for row in rows.orderBy(*columns).select(*columns).collect()]


@contextmanager
def settings(spark, changes: dict[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
