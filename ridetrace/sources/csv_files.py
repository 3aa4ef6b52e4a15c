"""Read CSV files with an explicit schema, mapping columns by header name or position."""

import csv
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetrace.functions.codes import whole_number
from ridetrace.functions.times import ISO_TIME
from ridetrace.operators.frames import union_all
from ridetrace.schemas import Schema, to_ddl
from ridetrace.sources.storage import Location
from ridetrace.sources.tables import empty_table

_INTEGER_TYPES = ("int", "bigint")

# Characters that would corrupt a CSV line, mapped to the code written after the escape character.
_ESCAPE = "\N{SYMBOL FOR ESCAPE}"
_ESCAPE_CODES = {_ESCAPE: "e", "\n": "n", "\r": "r", "\0": "0"}


class MissingColumnError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


@dataclass(frozen=True)
class Dialect:
    """Formatting options and column aliases for a CSV format."""

    missing: str = ""
    time_pattern: str = ISO_TIME
    separator: str = ","
    line_breaks_in_text: bool = False
    aliases: Mapping[str, str] = field(default_factory=dict)
    line_end: str | None = None

    @property
    def options(self) -> dict[str, str | bool]:
        """Spark CSV reader and writer options for a lossless round trip."""
        return {
            "header": True,
            "sep": self.separator,
            "escape": '"',
            "nullValue": self.missing,
            "timestampNTZFormat": self.time_pattern,
            "multiLine": self.line_breaks_in_text,
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        } | ({"lineSep": self.line_end} if self.line_end else {})

    def escaped(self, df: DataFrame) -> DataFrame:
        """Escape line breaks and strings equal to the null marker before writing ``df``.

        This keeps each record on one line, so large files remain splittable.
        """

        def escape(col: Column) -> Column:
            original = col
            for char, code in _ESCAPE_CODES.items():
                col = F.replace(col, F.lit(char), F.lit(_ESCAPE + code))
            is_null_marker = F.lit(bool(self.missing)) & (original == self.missing)
            return F.when(is_null_marker, _ESCAPE + self.missing).otherwise(col)

        return self._with_texts(df, escape)

    def unescaped(self, df: DataFrame) -> DataFrame:
        """Reverse ``escaped``, leaving all other text unchanged."""

        def unescape(col: Column) -> Column:
            is_null_marker = F.lit(bool(self.missing)) & (col == _ESCAPE + self.missing)
            for char, code in reversed(_ESCAPE_CODES.items()):
                col = F.replace(col, F.lit(_ESCAPE + code), F.lit(char))
            return F.when(is_null_marker, self.missing).otherwise(col)

        return self._with_texts(df, unescape)

    def _with_texts(
        self, df: DataFrame, transform: Callable[[Column], Column]
    ) -> DataFrame:
        string_cols = {
            name: transform(df[name]) for name, dtype in df.dtypes if dtype == "string"
        }
        return (
            df
            if self.line_breaks_in_text or not string_cols
            else df.withColumns(string_cols)
        )


# Dialects for the data exchange formats, with aliases for legacy column names.
STOP_EVENT_CSV = Dialect(
    missing="-",
    time_pattern="dd-MM-yyyy HH:mm:ss",
    aliases={
        "tripNum": "trip_num",
        "shapeId": "shape_id",
        "routeFrequency": "route_frequency",
        "shapeSequence": "shape_seq",
        "shapeLat": "shape_lat",
        "shapeLon": "shape_lon",
        "distanceTraveledShape": "dist_m",
        "busCode": "bus_code",
        "gpsPointId": "gps_id",
        "gpsLat": "gps_lat",
        "gpsLon": "gps_lon",
        "distanceToShapePoint": "snap_m",
        "gps_datetime": "event_time",
        "stopPointId": "stop_id",
    },
)
TAP_CSV = Dialect(
    aliases={
        "cardNum": "card_num",
        "o_busCode": "o_bus_code",
        "o_tripNum": "o_trip_num",
        "o_stopPointId": "o_stop_id",
        "o_boarding_datetime": "o_boarding_time",
        "o_gps_datetime": "o_gps_time",
        "next_o_boarding_datetime": "next_o_boarding_time",
        "next_o_gps_datetime": "next_o_gps_time",
    }
)
PLANNED_LEG_CSV = Dialect(
    missing="-",
    aliases={
        "date": "plan_date",
        "user_trip_id": "request_id",
        "otp_start_time": "start_utc",
        "otp_end_time": "end_utc",
        "mode": "leg_mode",
        "otp_duration_mins": "duration_mins",
    },
)
MATCHED_LEG_CSV = Dialect(
    missing="-",
    aliases={
        "otp_user_trip_id": "request_id",
        "otp_itinerary_id": "itinerary_id",
        "otp_leg_id": "leg_id",
        "otp_mode": "leg_mode",
        "otp_route": "route",
        "bt_bus_code": "bus_code",
        "bt_trip_num": "trip_num",
        "otp_from_stop_id": "from_stop_id",
        "otp_start_time": "sch_start",
        "bt_start_time": "obs_start",
        "otp_to_stop_id": "to_stop_id",
        "otp_end_time": "sch_end",
        "bt_end_time": "obs_end",
    },
)


def read_header(source: Location, dialect: Dialect) -> tuple[str, ...]:
    """Return the header of a CSV file or directory of part files, or ``()`` if it is empty."""
    first_file = source.first_file()
    line = first_file.first_line() if first_file else ""
    return tuple(next(csv.reader([line], delimiter=dialect.separator)))


def read_by_name(
    spark: SparkSession, sources: Sequence[Location], schema: Schema, dialect: Dialect
) -> DataFrame:
    """Read the ``schema`` columns by name from CSV files or directories, adding ``source_path``.

    Spark applies one column order to a whole scan, so each distinct header is scanned separately.
    """
    sources_by_header = defaultdict(list)
    for source in sources:
        if header := read_header(source, dialect):
            sources_by_header[header].append(source)
    scans = [empty_table(spark, {**schema, "source_path": "string"})]
    for header, paths in sources_by_header.items():
        names = [dialect.aliases.get(name.strip(), name.strip()) for name in header]
        if missing_cols := [name for name in schema if name not in names]:
            raise MissingColumnError(
                f"{paths[0]} has no column {', '.join(missing_cols)}"
            )
        positions = {name: names.index(name) for name in schema}
        scans.append(read_by_position(spark, paths, schema, positions, dialect, header))
    return union_all(scans)


def read_by_position(
    spark: SparkSession,
    sources: Sequence[Location],
    schema: Schema,
    positions: Mapping[str, int],
    dialect: Dialect,
    header: Sequence[str],
) -> DataFrame:
    """Read the ``schema`` columns at zero-based ``positions`` in ``header``, plus ``source_path``.

    Columns without a position are null. The read fails if a value cannot be parsed as its type, or
    if a file's header has different column names at those positions.
    """
    is_valid_name = {name: bool(name) and header.count(name) == 1 for name in header}
    csv_names = [
        name if is_valid_name[name] else f"_c{index}"
        for index, name in enumerate(header)
    ]
    read_schema = dict.fromkeys(csv_names, "string")
    for name, index in positions.items():
        if schema[name] not in _INTEGER_TYPES:
            read_schema[csv_names[index]] = schema[name]
    can_validate_header = all(
        is_valid_name[header[index]] for index in positions.values()
    )
    reader = spark.read.options(
        **dialect.options, enforceSchema=not can_validate_header, mode="FAILFAST"
    )
    df = reader.csv(list(map(str, sources)), to_ddl(read_schema))
    typed_cols = {
        name: _cast_column(f"`{csv_names[index]}`", schema[name])
        for name, index in positions.items()
    }
    columns = (
        typed_cols.get(name, F.lit(None).cast(dtype)).alias(name)
        for name, dtype in schema.items()
    )
    source_path = F.col("_metadata.file_path").alias("source_path")
    return dialect.unescaped(df.select(*columns, source_path))


def _cast_column(col_name: str, dtype: str) -> Column:
    """Cast integer columns, which are read as strings because their values may end in ``.0``."""
    if dtype not in _INTEGER_TYPES:
        return F.col(col_name)
    parse_error = F.expr(
        f"IF({col_name} != '', raise_error({col_name} || ' is not whole'), NULL)"
    )
    return F.coalesce(whole_number(col_name, dtype), parse_error)
