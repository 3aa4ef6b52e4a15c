"""Map-matching queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ridetrace.functions.utm import from_utm, to_utm
from ridetrace.sources.tables import read_table, read_tables
from ridetrace.tracking import diagnostics, shapes, tracks


def shape_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shape's endpoints, length, loop flag and matching threshold."""
    return shapes.build_shape_profiles(read_table(spark, data_dir, "shape_points"))


def vehicle_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route, time span and number of candidate shapes per bus and day."""
    pings = read_table(spark, data_dir, "gps_pings")
    return tracks.vehicle_tracks(pings, shape_profiles(spark, data_dir))


def project_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each ping to UTM metres and back to latitude and longitude."""
    utm_cols = to_utm("latitude", "longitude")
    projected_pings = read_table(spark, data_dir, "gps_pings").withColumns(utm_cols)
    round_trip_cols = dict(zip(("back_lat", "back_lon"), from_utm()))
    return projected_pings.select("service_date", "gps_id", *utm_cols).withColumns(
        round_trip_cols
    )


def snap_pings_to_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ping's distance from its reported line, to detect detours and bad GPS fixes."""
    return diagnostics.snap_to_route(
        *read_tables(spark, data_dir, "gps_pings", "shape_points")
    )


def untagged_bus_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer routes from GPS positions for buses that report no known line."""
    return diagnostics.infer_routes(
        *read_tables(spark, data_dir, "gps_pings", "shape_points")
    )


def gps_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incomplete, duplicate and late pings, and outages, per bus and day."""
    return diagnostics.compute_gps_quality(read_table(spark, data_dir, "gps_pings"))


def ping_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance, time and speed between consecutive pings of each bus."""
    return tracks.compute_ping_steps(read_table(spark, data_dir, "gps_pings"))


def ping_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pings and buses by grid cell and time of day, for a heat map."""
    return diagnostics.count_by_grid_cell(read_table(spark, data_dir, "gps_pings"))


def stop_spacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance between consecutive stops of each shape."""
    return shapes.stop_spacing(
        *read_tables(spark, data_dir, "shape_points", "shape_stops")
    )
