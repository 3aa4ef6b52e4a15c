"""Parse carriers' raw daily GPS files, which vary in layout and contain many malformed lines."""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridetrace.functions.codes import decimal_number, whole_number
from ridetrace.functions.times import ISO_TIME, parse_time
from ridetrace.functions.utm import from_utm
from ridetrace.operators.frames import with_pushdown_barrier
from ridetrace.operators.groups import Groups
from ridetrace.schemas import GPS_FEED_LINES, GPS_PINGS
from ridetrace.session import checkpoint

PING_FIELDS = ("bus_code", "latitude", "longitude", "ping_time", "line_code")

# Filename marker for the output of an earlier cleaning run, stored alongside the raw files.
PREPROCESSED_FILE_MARKER = "preprocessed_"
REJECTION_REASONS = (
    "unknown_layout",
    "field_count",
    "no_bus",
    "bad_time",
    "bad_coordinates",
)

_LINES_PER_SLICE = 100_000
_MAX_BROADCAST_BLOCKS = 200_000


@dataclass(frozen=True)
class Layout:
    """A carrier's file format. ``positions`` are the zero-based column indexes of ``PING_FIELDS``.

    ``day_offset`` is added to the filename date to get the service date. ``id_position`` marks
    already cleaned files, whose pings keep their existing IDs. If ``utm_zone`` is set (e.g.
    ``25S``), the latitude field contains northings and the longitude field contains eastings.
    """

    width: int
    positions: tuple[int, int, int, int, int]
    time_pattern: str = ISO_TIME
    name_pattern: str = "yyyy-MM-dd"
    day_offset: int = 0
    separator: str = ","
    id_position: int | None = None
    utm_zone: str | None = None

    def __post_init__(self):
        if self.utm_zone is not None and not re.fullmatch(
            "([1-5]?[0-9]|60)[NS]", self.utm_zone
        ):
            raise ValueError("A UTM zone is a number up to 60, then N or S")

    def degrees(self, lat_col: str, lon_col: str) -> tuple[Column, Column]:
        """Return latitude and longitude in degrees, converting from UTM if needed."""
        if not self.utm_zone:
            return F.col(lat_col), F.col(lon_col)
        return from_utm(
            F.lit(int(self.utm_zone[:-1])), F.lit(self.utm_zone[-1]), lon_col, lat_col
        )


# The three carrier formats, followed by the six-column format of cleaned files.
LAYOUTS = {
    "wide": Layout(17, (12, 16, 6, 8, 9)),
    "narrow": Layout(
        5, (0, 1, 2, 3, 4), "dd/MM/yyyy HH:mm:ss", "yyyy_MM_dd", day_offset=-1
    ),
    "unit": Layout(11, (0, 4, 5, 1, 6)),
}
CANONICAL_LAYOUT = Layout(6, (0, 1, 2, 3, 4), id_position=5)


def read_lines(spark: SparkSession, path: str, layout_name: str) -> DataFrame:
    """Read all files under ``path`` as text, with 1-based line numbers per file.

    Large files are read in parallel blocks. A line number is the line's position in its block plus
    the line counts of the preceding blocks, which avoids shuffling the text.
    """
    block_keys = ["file_path", "file_block_start"]
    lines = checkpoint(
        spark.read.text(path, recursiveFileLookup=True).select(
            *(f"_metadata.{name}" for name in block_keys),
            F.monotonically_increasing_id().alias("position"),
            F.lit(layout_name).alias("layout"),
            F.col("value").alias("line_text"),
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets = checkpoint(
        lines.groupBy(*block_keys)
        .agg(F.count("*").alias("lines"), F.max("position").alias("last"))
        .select(*block_keys, (cumulative_lines - F.col("last")).alias("offset"))
    )
    if offsets.count() <= _MAX_BROADCAST_BLOCKS:
        offsets = F.broadcast(offsets)
    numbered_df = lines.join(offsets, block_keys).withColumn(
        "line_no", F.expr("position + offset")
    )
    return numbered_df.select(*GPS_FEED_LINES)


def assign_service_dates(
    lines: DataFrame, layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Derive ``service_date`` from the filename, dropping undated files.

    Raw layouts also drop preprocessed files. Lines with an unknown layout are kept.
    """
    filename = F.substring_index("file_path", "/", -1)

    def parse_service_date(layout: Layout) -> Column:
        date_str = F.regexp_extract(
            filename, re.sub("[yMd]", "[0-9]", layout.name_pattern), 0
        )
        service_date = F.date_add(
            F.to_date(parse_time(date_str, layout.name_pattern)), layout.day_offset
        )
        is_raw = layout.id_position is None
        return (
            F.when(~filename.contains(PREPROCESSED_FILE_MARKER), service_date)
            if is_raw
            else service_date
        )

    dated_df = with_pushdown_barrier(
        lines, service_date=_select_by_layout(layouts, parse_service_date)
    )
    return dated_df.filter(
        F.isnotnull("service_date") | ~F.col("layout").isin(*layouts)
    )


def parse_lines(lines: DataFrame, layouts: Mapping[str, Layout] = LAYOUTS) -> DataFrame:
    """Parse data lines into typed columns, with a rejection ``reason`` that is null if valid."""

    def split_fields(layout: Layout) -> Column:
        unquoted = F.replace("line_text", F.lit('"'))
        return F.split(unquoted, re.escape(layout.separator), layout.width + 1)

    def extract_field(get_position: Callable[[Layout], int | None]) -> Column:
        position = _select_by_layout(
            layouts, lambda layout: F.lit(get_position(layout)).cast("int")
        )
        return F.nullif(F.trim(F.get("fields", position)), F.lit(""))

    raw_columns = {
        name: extract_field(lambda layout, index=index: layout.positions[index])
        for index, name in enumerate(PING_FIELDS)
    }
    typed_columns = {
        "fits": _select_by_layout(
            layouts, lambda layout: F.size("fields") == layout.width
        ),
        "latitude": decimal_number("latitude"),
        "longitude": decimal_number("longitude"),
        "ping_time": _select_by_layout(
            layouts, lambda layout: parse_time("ping_time", layout.time_pattern)
        ),
        "given_id": whole_number("given_id"),
    }
    parsed_df = (
        assign_service_dates(lines.filter("line_no != 1"), layouts)
        .withColumn("fields", _select_by_layout(layouts, split_fields))
        .withColumns(
            {
                **raw_columns,
                "given_id": extract_field(lambda layout: layout.id_position),
            }
        )
        .withColumns(typed_columns)
    )
    if any(layout.utm_zone for layout in layouts.values()):
        coord_cols = "latitude", "longitude"
        coords = _select_by_layout(
            layouts, lambda layout: F.array(*layout.degrees(*coord_cols))
        )
        parsed_df = with_pushdown_barrier(parsed_df, place=coords)
        parsed_df = parsed_df.withColumns(
            {name: F.col("place")[i] for i, name in enumerate(coord_cols)}
        )
    reason_sql = """
        CASE
            WHEN fits IS NULL THEN 'unknown_layout'
            WHEN NOT fits THEN 'field_count'
            WHEN bus_code IS NULL THEN 'no_bus'
            WHEN ping_time IS NULL THEN 'bad_time'
            WHEN (abs(latitude) <= 90 AND abs(longitude) <= 180) IS NOT TRUE THEN 'bad_coordinates'
        END"""
    return with_pushdown_barrier(parsed_df, reason=F.expr(reason_sql)).drop(
        "fields", "fits", "place"
    )


def _select_by_layout(
    layouts: Mapping[str, Layout], build_expr: Callable[[Layout], Column]
) -> Column:
    branches = (
        F.when(F.col("layout") == name, build_expr(layout))
        for name, layout in layouts.items()
    )
    return F.coalesce(*branches)


def get_canonical_pings(
    lines: DataFrame, layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Return valid lines as pings, numbered from 1 per file unless they already have an ID."""
    parsed_df = parse_lines(lines.filter("file_path IS NOT NULL"), layouts)
    valid_df = (
        parsed_df.filter("reason IS NULL")
        .drop("line_text", "layout", "reason")
        .distinct()
    )
    file_groups = Groups.measured(
        lines, ["file_path"], F.expr(f"line_no DIV {_LINES_PER_SLICE}")
    )
    numbered_df = file_groups.with_row_number(valid_df, ["line_no"], "gps_id")
    return numbered_df.withColumn("gps_id", F.coalesce("given_id", "gps_id")).select(
        "file_path", *GPS_PINGS
    )


def get_rejected_lines(
    lines: DataFrame, layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Return invalid lines with their file path, line number and rejection reason."""
    columns = ["service_date", "file_path", "line_no", "reason", "line_text"]
    return (
        parse_lines(lines, layouts)
        .filter("reason IS NOT NULL")
        .select(*columns)
        .distinct()
    )
