"""Route shapes: the polylines that buses follow, and the stops that lie on them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetrace.functions.geo import haversine_m, planar_distance
from ridetrace.functions.geodesic import geodesic_km

# A shape's threshold is its mean vertex spacing divided by this factor: about 11x the spacing.
THRESHOLD_FACTOR = 0.09


def build_shape_profiles(
    shape_points: DataFrame, factor: float = THRESHOLD_FACTOR
) -> DataFrame:
    """Return one row per shape with its endpoints, length, largest vertex gap, loop flag and threshold.

    The threshold is the maximum distance at which a ping matches the shape or one of its endpoints.
    A shape is a loop if its endpoints are no farther apart than its largest vertex gap.
    """
    seq_window = Window.partitionBy("shape_id").orderBy("seq")
    gap_m = haversine_m(
        F.lag("lat").over(seq_window), F.lag("lon").over(seq_window), "lat", "lon"
    )
    endpoint_distance_m = haversine_m("start_lat", "start_lon", "end_lat", "end_lon")
    return (
        shape_points.withColumn("gap_m", gap_m)
        .groupBy("shape_id")
        .agg(
            F.min_by("route", "seq").alias("route"),
            F.count("*").alias("vertices"),
            F.max_by("dist_m", "seq").alias("length_m"),
            F.min_by("lat", "seq").alias("start_lat"),
            F.min_by("lon", "seq").alias("start_lon"),
            F.max_by("lat", "seq").alias("end_lat"),
            F.max_by("lon", "seq").alias("end_lon"),
            F.coalesce(F.max("gap_m"), F.lit(0.0)).alias("max_gap_m"),
        )
        .withColumns(
            {
                "is_loop": endpoint_distance_m <= F.col("max_gap_m"),
                "threshold_m": _threshold_m(
                    F.col("length_m"), F.col("vertices"), factor
                ),
            }
        )
    )


def with_threshold(
    shape_points: DataFrame, factor: float = THRESHOLD_FACTOR
) -> DataFrame:
    """Add the shape's ``threshold_m`` to each of its vertices."""
    shape_window = Window.partitionBy("shape_id")
    length_m = F.max_by("dist_m", "seq").over(shape_window)
    vertex_count = F.count("*").over(shape_window)
    return shape_points.withColumn(
        "threshold_m", _threshold_m(length_m, vertex_count, factor)
    )


def _threshold_m(length_m: Column, vertex_count: Column, factor: float) -> Column:
    return (length_m / (vertex_count * factor)).cast("int")


def deduplicate_shape_stops(shape_stops: DataFrame) -> DataFrame:
    """Return one stop per (shape_id, seq), keeping the largest ID if the timetable lists several."""
    return (
        shape_stops.dropna(subset=["seq"])
        .groupBy("shape_id", "seq")
        .agg(
            F.max("stop_id").alias("stop_id"),
            F.count_distinct("stop_id").alias("listed_stops"),
        )
    )


def get_stop_vertices(shape_points: DataFrame, shape_stops: DataFrame) -> DataFrame:
    """Return the vertices that are stops, each with its ``stop_id``."""
    stops = deduplicate_shape_stops(shape_stops).drop("listed_stops")
    return shape_points.join(stops, ["shape_id", "seq"])


def with_stop_numbers(shape_points: DataFrame, shape_stops: DataFrame) -> DataFrame:
    """Add a nullable ``stop_id``, the shape's number of ``stops`` and ``stops_before`` to each vertex."""
    stops = shape_stops.groupBy("shape_id", "seq").agg(
        F.max("stop_id").alias("stop_id")
    )
    shape_window = Window.partitionBy("shape_id")
    preceding_window = shape_window.orderBy("seq").rowsBetween(
        Window.unboundedPreceding, -1
    )
    count_windows = {"stops": shape_window, "stops_before": preceding_window}
    return shape_points.join(stops, ["shape_id", "seq"], "left").withColumns(
        {
            name: F.count("stop_id").over(window).cast("int")
            for name, window in count_windows.items()
        }
    )


def stop_spacing(shape_points: DataFrame, shape_stops: DataFrame) -> DataFrame:
    """Compute the road, geodesic and planar (degree) distance from each stop to the next on its shape."""
    seq_window = Window.partitionBy("shape_id").orderBy("seq")
    stop_pairs = get_stop_vertices(shape_points, shape_stops).withColumns(
        {
            f"next_{name}": F.lead(name).over(seq_window)
            for name in ("stop_id", "dist_m", "lat", "lon")
        }
    )
    endpoint_cols = ("lat", "lon", "next_lat", "next_lon")
    return stop_pairs.select(
        "shape_id",
        "seq",
        "stop_id",
        "next_stop_id",
        F.expr("next_dist_m - dist_m").alias("along_m"),
        geodesic_km(*endpoint_cols).alias("geodesic_km"),
        planar_distance(*endpoint_cols).alias("planar_deg"),
    )
