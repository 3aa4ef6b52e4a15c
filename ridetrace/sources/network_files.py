"""Read a transit network directory: route shapes, their stops, and each feed's stop list.

Each table is read from ``<name>.parquet`` if it exists, falling back to text files::

    shapes.csv             by position
    shape_stops.csv        by position; or the timetable's stop_times_shapes.txt
    feed_versions.csv      by header name
    <feed_id>/stops.txt    by header name
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetrace.schemas import (
    BUS_STOPS,
    FEED_VERSIONS,
    PLACES,
    SHAPE_POINTS,
    SHAPE_STOPS,
    TABLES,
    Schema,
)
from ridetrace.sources.csv_files import (
    Dialect,
    MissingColumnError,
    read_header,
    read_by_name,
    read_by_position,
)
from ridetrace.sources.daily import read_parquet
from ridetrace.sources.storage import Location

ColumnPositions = Mapping[str, int]

# Zero-based column indexes for shape files with routes, plain GTFS shape files, three-column
# shape stop lists, and timetables whose stop times are snapped to shape vertices.
ROUTE_SHAPE_POSITIONS = {
    "route": 0,
    "shape_id": 1,
    "lat": 2,
    "lon": 3,
    "seq": 4,
    "dist_m": 5,
    "route_frequency": 6,
}
PLAIN_SHAPE_POSITIONS = {"shape_id": 0, "lat": 1, "lon": 2, "seq": 3, "dist_m": 4}
PLAIN_SHAPE_STOP_POSITIONS = {"stop_id": 0, "shape_id": 1, "seq": 2}
TIMETABLE_SHAPE_STOP_POSITIONS = {"stop_id": 2, "shape_id": 7, "seq": 8}

STOP_LIST_CSV = Dialect(line_breaks_in_text=True)
STOP_LIST_FILENAME = "stops.txt"


def read_places(spark: SparkSession, path: str) -> DataFrame:
    """Read named places from Parquet or from CSV with a header."""
    source = Location(spark, path)
    if not source.exists():
        raise FileNotFoundError(f"No input at {path}")
    if source.name.endswith(".parquet"):
        return read_parquet(source, PLACES)
    return read_by_name(spark, [source], PLACES, Dialect()).select(*PLACES)


@dataclass
class Network:
    """The network tables in ``path``. Positions are inferred from the column count if omitted."""

    spark: SparkSession
    path: str
    separator: str = ","
    shape_positions: ColumnPositions | None = None
    shape_stop_positions: ColumnPositions | None = None

    @cached_property
    def shape_points(self) -> DataFrame:
        """The vertices of all shapes. ``route`` is null for plain five-column files."""
        layouts = (
            [self.shape_positions]
            if self.shape_positions
            else [ROUTE_SHAPE_POSITIONS, PLAIN_SHAPE_POSITIONS]
        )
        return self._table(
            "shape_points",
            lambda: self._positional(
                ["shapes.csv", "shapes.txt"], SHAPE_POINTS, layouts
            ),
        )

    @cached_property
    def shape_stops(self) -> DataFrame:
        """The scheduled stops, each mapped to a shape vertex."""
        custom_positions = self.shape_stop_positions
        layouts = (
            [custom_positions]
            if custom_positions
            else [TIMETABLE_SHAPE_STOP_POSITIONS, PLAIN_SHAPE_STOP_POSITIONS]
        )
        filenames = ["shape_stops.csv", "stop_times_shapes.txt"]
        return self._table(
            "shape_stops", lambda: self._positional(filenames, SHAPE_STOPS, layouts)
        )

    @cached_property
    def bus_stops(self) -> DataFrame:
        """The stops and stations of all feeds. ``feed_id`` is the stop list's directory name."""
        return self._table("bus_stops", self._stop_lists)

    @cached_property
    def feed_versions(self) -> DataFrame:
        """The validity period of each feed."""

        def read_text() -> DataFrame:
            source = self._first_present(["feed_versions.csv"])
            return read_by_name(self.spark, [source], FEED_VERSIONS, Dialect())

        return self._table("feed_versions", read_text)

    def tables(self) -> dict[str, DataFrame]:
        """Return all four tables, keyed by name."""
        table_names = ("shape_points", "shape_stops", "bus_stops", "feed_versions")
        return {name: getattr(self, name) for name in table_names}

    def validated(self) -> "Network":
        """Fail fast if a table or column is missing; otherwise return ``self``."""
        self.tables()
        return self

    @property
    def _folder(self) -> Location:
        return Location(self.spark, self.path)

    def _table(self, name: str, read_text: Callable[[], DataFrame]) -> DataFrame:
        parquet_path = self._folder / f"{name}.parquet"
        df = (
            read_parquet(parquet_path, TABLES[name])
            if parquet_path.exists()
            else read_text()
        )
        return df.select(*TABLES[name])

    def _first_present(self, filenames: list[str]) -> Location:
        for filename in filenames:
            if (self._folder / filename).exists():
                return self._folder / filename
        raise FileNotFoundError(f"{self.path} holds no {' or '.join(filenames)}")

    def _positional(
        self, filenames: list[str], schema: Schema, layouts: list[ColumnPositions]
    ) -> DataFrame:
        source = self._first_present(filenames)
        dialect = Dialect(separator=self.separator)
        header = read_header(source, dialect)
        for positions in layouts:
            if max(positions.values()) < len(header):
                return read_by_position(
                    self.spark, [source], schema, positions, dialect, header
                )
        raise MissingColumnError(f"{source} has only {len(header)} columns")

    def _stop_lists(self) -> DataFrame:
        stop_files = [
            feed_dir / STOP_LIST_FILENAME for feed_dir in self._folder.children()
        ]
        if not any(stop_file.exists() for stop_file in stop_files):
            raise FileNotFoundError(f"{self.path} holds no <feed>/{STOP_LIST_FILENAME}")
        file_schema = {
            name: dtype for name, dtype in BUS_STOPS.items() if name != "feed_id"
        }
        dir_name = F.regexp_extract(
            "source_path", f".*/([^/]+)/{STOP_LIST_FILENAME}", 1
        )
        feed_id = F.url_decode(F.replace(dir_name, F.lit("+"), F.lit("%2B")))
        stops = read_by_name(self.spark, stop_files, file_schema, STOP_LIST_CSV)
        return stops.withColumn("feed_id", feed_id)
