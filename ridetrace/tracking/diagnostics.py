"""GPS ping diagnostics: data quality, coverage, detours and missing line codes."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetrace.functions.codes import OUT_OF_SERVICE_LINE, is_out_of_service
from ridetrace.functions.geo import grid_key
from ridetrace.functions.times import seconds_between, ten_minute_slot
from ridetrace.operators.frames import broadcast_if_small
from ridetrace.operators.groups import (
    get_skew_threshold,
    find_skewed_groups,
    top_n_per_group,
)
from ridetrace.operators.nearest import with_nearest_vertex
from ridetrace.operators.proximity import join_within_radius
from ridetrace.schemas import TRACK_KEY
from ridetrace.session import checkpoint
from ridetrace.tracking.shapes import with_threshold
from ridetrace.tracking.tracks import (
    PING_ORDER,
    build_track_groups,
    track_route,
    filter_valid_pings,
)

OUTAGE_S = 600
NEAR_ROUTE_M = 100

# Heat map rows are narrow, so one task can aggregate this multiple of the skew threshold.
_LARGE_GROUPS_PER_TASK = 2


def compute_gps_quality(pings: DataFrame, outage_s: int = OUTAGE_S) -> DataFrame:
    """Count incomplete, zero-coordinate, duplicate and late pings, and measure gaps, per bus and day.

    IDs are assigned in arrival order, so a ping is late if one with a later timestamp has a smaller
    ID. This definition lets a single pass in time order compute every metric. Pings with a null
    bus code form one group per day.
    """
    valid_pings = build_track_groups(pings).with_least_later(
        filter_valid_pings(pings), PING_ORDER, later_id="gps_id", next_time="ping_time"
    )
    metrics = (
        valid_pings.withColumn("gap_s", seconds_between("ping_time", "next_time"))
        .groupBy(*TRACK_KEY)
        .agg(
            F.count("*").alias("complete"),
            F.expr("count_if(latitude = 0 AND longitude = 0) AS zero_fixes"),
            F.expr(
                "count(*) - count(DISTINCT ping_time, latitude, longitude) AS resent"
            ),
            F.expr("count_if(later_id < gps_id) AS late"),
            F.expr(f"count_if(gap_s > {outage_s}) AS outages"),
            F.max("gap_s").alias("longest_gap_s"),
        )
    )
    count_cols = ["zero_fixes", "resent", "late", "outages"]
    return (
        pings.groupBy(*TRACK_KEY)
        .count()
        .join(metrics, TRACK_KEY, "left")
        .fillna(0, ["complete", *count_cols])
        .selectExpr(
            "service_date",
            "bus_code",
            "count AS pings",
            "count - complete AS incomplete",
            *count_cols,
            "longest_gap_s",
        )
    )


def count_by_grid_cell(pings: DataFrame, width: int = 6) -> DataFrame:
    """Count pings and distinct buses per grid cell and ten-minute slot of the day.

    There are nearly as many groups as pings, and each task holds its groups in memory. The partition
    count therefore scales with the ping count, and is set explicitly so that AQE cannot coalesce it.
    """
    cell = grid_key("latitude", "longitude", width)
    slot = ten_minute_slot("ping_time")
    binned_pings = filter_valid_pings(pings).select(
        cell.alias("cell"), slot.alias("slot"), "bus_code"
    )
    min_partitions = ceil(
        pings.count() / (_LARGE_GROUPS_PER_TASK * get_skew_threshold(pings))
    )
    num_partitions = max(
        min_partitions, pings.sparkSession.sparkContext.defaultParallelism
    )
    bus_counts = (
        binned_pings.repartition(num_partitions, *binned_pings.columns)
        .groupBy(*binned_pings.columns)
        .count()
    )
    return (
        bus_counts.repartition(num_partitions, "cell", "slot")
        .groupBy("cell", "slot")
        .agg(F.sum("count").alias("pings"), F.count("*").alias("buses"))
    )


def snap_to_route(pings: DataFrame, shape_points: DataFrame) -> DataFrame:
    """Snap each ping to the nearest vertex among all shapes of its reported line.

    A ping is off route if its snap distance exceeds that shape's threshold. Pings with null
    coordinates or an unknown line are dropped.
    """
    located_pings = pings.selectExpr(
        "service_date", "gps_id", "latitude", "longitude", "line_code AS route"
    ).filter("latitude IS NOT NULL AND longitude IS NOT NULL")
    known_routes = broadcast_if_small(shape_points.select("route").distinct())
    snapped_pings = with_nearest_vertex(
        located_pings.join(known_routes, "route", "left_semi"),
        ("latitude", "longitude"),
        with_threshold(shape_points).drop("route_frequency"),
        by="route",
        ties=["shape_id", -F.col("seq").cast("bigint")],
        point_id=["gps_id"],
        crowds=find_skewed_groups(pings.selectExpr("line_code AS route"), ["route"]),
    )
    return snapped_pings.selectExpr(
        "service_date",
        "gps_id",
        "vertex.shape_id",
        "vertex.seq AS shape_seq",
        "vertex.dist_m",
        "snap_m",
        "snap_m > vertex.threshold_m AS off_route",
    )


def infer_routes(
    pings: DataFrame,
    shape_points: DataFrame,
    radius_m: float = NEAR_ROUTE_M,
    out_of_service_line: str = OUT_OF_SERVICE_LINE,
) -> DataFrame:
    """For each track whose line has no shape, pick the route with the most in-service pings nearby."""
    in_service_pings = filter_valid_pings(pings).filter(
        ~is_out_of_service("line_code", out_of_service_line)
    )
    known_routes = shape_points.groupBy("shape_id").agg(
        F.min_by("route", "seq").alias("route")
    )
    unmatched_tracks = checkpoint(
        in_service_pings.groupBy(*TRACK_KEY)
        .agg(track_route(out_of_service_line), F.count("*").alias("pings"))
        .join(known_routes, "route", "left_anti")
        .drop("route")
    )
    location_counts = (
        in_service_pings.join(unmatched_tracks, TRACK_KEY, "left_semi")
        .groupBy(*TRACK_KEY, "latitude", "longitude")
        .agg(F.count("*").alias("pings_here"))
    )
    vertices = shape_points.select("route", "lat", "lon")
    route_scores = (
        join_within_radius(
            location_counts,
            ("latitude", "longitude"),
            vertices,
            ("lat", "lon"),
            radius_m,
        )
        .select(*location_counts.columns, "route")
        .distinct()
        .groupBy(*TRACK_KEY, "route")
        .agg(F.sum("pings_here").alias("near_pings"))
    )
    best_routes = top_n_per_group(
        route_scores, TRACK_KEY, [F.desc("near_pings"), "route"]
    )
    return unmatched_tracks.join(best_routes, TRACK_KEY, "left").selectExpr(
        "service_date",
        "bus_code",
        "pings",
        "route",
        "coalesce(near_pings, 0) AS near_pings",
    )
