"""Stop lookups and checks. Stop lists are versioned by feed; each service day uses exactly one."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetrace.functions.geo import haversine_m
from ridetrace.operators.frames import with_prefix
from ridetrace.operators.proximity import join_within_radius
from ridetrace.tracking.shapes import deduplicate_shape_stops

WALK_LIMIT_M = 1000
LOCATION_COLUMNS = ["stop_lat", "stop_lon"]

_FEED_VERSION_EXPRS = ["feed_id", "unix_date(valid_from)", "unix_date(valid_to)"]


def with_feed(df: DataFrame, feed_versions: DataFrame) -> DataFrame:
    """Add the smallest ``feed_id`` whose inclusive date range contains the service day, or null.

    There are few feed versions, so their ranges are inlined into one expression to avoid a join.
    """
    feed_id = F.when(F.lit(False), F.lit(None).cast("string"))
    for version_id, valid_from, valid_to in sorted(
        feed_versions.selectExpr(*_FEED_VERSION_EXPRS).collect()
    ):
        feed_id = feed_id.when(
            F.unix_date("service_date").between(valid_from, valid_to), version_id
        )
    return df.withColumn("feed_id", feed_id)


def get_stops_for_day(
    day: date, bus_stops: DataFrame, feed_versions: DataFrame
) -> DataFrame:
    """Return the stops of the feed that is valid on ``day``."""
    valid_feeds = feed_versions.filter(
        F.lit(day).between(F.col("valid_from"), F.col("valid_to"))
    )
    return bus_stops.filter(
        F.col("feed_id") == valid_feeds.agg(F.min("feed_id")).scalar()
    )


def with_stop_details(
    df: DataFrame,
    bus_stops: DataFrame,
    detail_columns: Sequence[str],
    prefixes: Sequence[str] = ("from_", "to_"),
) -> DataFrame:
    """Look up each ``<prefix>stop_id`` in the row's ``feed_id`` and add ``<prefix><detail>``.

    Most legs are walks, which have a null stop ID. Their join keys are salted, and still match
    nothing, so that the nulls don't all end up in one task.
    """
    for prefix in prefixes:
        stop_id_column = f"{prefix}stop_id"
        stops = with_prefix(
            bus_stops.select("feed_id", "stop_id", *detail_columns), prefix, ["feed_id"]
        )
        salt = F.when(F.isnull(stop_id_column), F.hash(*df.columns)).otherwise(0)
        df = (
            df.withColumn("_scatter", salt)
            .join(
                stops.withColumn("_scatter", F.lit(0)),
                [stop_id_column, "feed_id", "_scatter"],
                "left",
            )
            .select(*df.columns, *(prefix + name for name in detail_columns))
        )
    return df


def walking_links(
    bus_stops: DataFrame, max_distance_m: float = WALK_LIMIT_M
) -> DataFrame:
    """Return all pairs of stops in the same feed within ``max_distance_m``, smaller ID first."""
    stops = bus_stops.select("feed_id", "stop_id", "parent_station", *LOCATION_COLUMNS)
    left, right = (with_prefix(stops, prefix, ["feed_id"]) for prefix in ("a_", "b_"))
    pairs = join_within_radius(
        left,
        ("a_stop_lat", "a_stop_lon"),
        right,
        ("b_stop_lat", "b_stop_lon"),
        max_distance_m,
        ["feed_id"],
    )
    return pairs.filter("a_stop_id < b_stop_id").selectExpr(
        "feed_id",
        "a_stop_id AS stop_a",
        "b_stop_id AS stop_b",
        "distance_m",
        "coalesce(a_parent_station = b_parent_station, false) AS same_station",
    )


def check_network(
    shape_points: DataFrame,
    shape_stops: DataFrame,
    bus_stops: DataFrame,
    feed_versions: DataFrame,
) -> DataFrame:
    """Validate each timetabled stop position against its shape and each feed.

    ``status`` reports a missing vertex, stop or location. ``offset_m`` is the distance from the
    stop to its vertex.
    """
    feed_ids = feed_versions.agg(F.collect_set("feed_id")).scalar()
    status_expr = """
        CASE
            WHEN lat IS NULL THEN 'no_vertex'
            WHEN is_listed IS NULL THEN 'unknown_stop'
            WHEN stop_lat IS NULL OR stop_lon IS NULL THEN 'unlocated'
            ELSE 'ok'
        END AS status"""
    return (
        deduplicate_shape_stops(shape_stops)
        .join(shape_points, ["shape_id", "seq"], "left")
        .withColumn("feeds", feed_ids)
        .withColumn("feed_id", F.explode("feeds"))
        .join(
            bus_stops.withColumn("is_listed", F.lit(True)),
            ["stop_id", "feed_id"],
            "left",
        )
        .select(
            "feed_id",
            "shape_id",
            "seq",
            "stop_id",
            "listed_stops",
            "route",
            F.expr("nullif(stop_name, '') AS stop_name"),
            F.expr(status_expr),
            haversine_m("stop_lat", "stop_lon", "lat", "lon").alias("offset_m"),
        )
    )
