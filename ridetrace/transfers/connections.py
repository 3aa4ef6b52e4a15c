"""Connections between consecutive bus legs of matched itineraries.

Transfer time is measured from the first boarding to the second, because that is what the fare window
applies to. It includes the first ride, the walk and the wait.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetrace.functions.times import seconds_between
from ridetrace.network.stops import with_feed, with_stop_details
from ridetrace.operators.groups import Groups, sample_every_nth
from ridetrace.planning.legs import LEG_KEY, filter_bus_legs, collect_itinerary_legs

# Boardings up to NOISE_THRESHOLD_S apart are matching noise. Beyond FARE_WINDOW_S the rider pays
# again, and beyond OUTLIER_THRESHOLD_S the itinerary is flagged for review.
NOISE_THRESHOLD_S = 605
FARE_WINDOW_S = 70 * 60
OUTLIER_THRESHOLD_S = 100 * 60

TRANSFER_KEY = ["service_date", "request_id", "itinerary_id", "first_leg_id"]

_IDS_PER_SLICE = 4096


def connections(
    matched_legs: DataFrame, fields: Sequence[str] = (), walk_s: Column | None = None
) -> DataFrame:
    """Pair consecutive bus legs as ``first`` and ``second`` structs, and compute ``transfer_s``.

    The structs contain ``leg_id``, ``obs_start`` and ``fields``. If ``walk_s`` is given, it is summed
    over the walking legs between the two bus legs.
    """
    fields = ["obs_start", *fields]
    if walk_s is None:
        itineraries = collect_itinerary_legs(
            filter_bus_legs(matched_legs), fields
        ).withColumn("buses", F.col("legs"))
        total_walk_expr = "NULL"
    else:
        legs = matched_legs.withColumn(
            "walk_s", F.when(F.expr("leg_mode = 'WALK'"), walk_s)
        )
        itineraries = collect_itinerary_legs(
            legs, [*fields, "leg_mode", "walk_s"]
        ).selectExpr("*", "filter(legs, leg -> leg.leg_mode = 'BUS') AS buses")
        total_walk_expr = """aggregate(legs, 0L, (total, leg) -> total + IF(
            leg.leg_id BETWEEN first.leg_id AND second.leg_id, coalesce(leg.walk_s, 0), 0))"""
    pairs_expr = "arrays_zip(buses, slice(buses, 2, size(buses)))"
    return (
        itineraries.selectExpr("*", f"inline({pairs_expr}) AS (first, second)")
        .filter("second IS NOT NULL")
        .select(
            *TRANSFER_KEY[:-1],
            F.col("first.leg_id").alias("first_leg_id"),
            "first",
            "second",
            seconds_between("first.obs_start", "second.obs_start").alias("transfer_s"),
            F.expr(f"bigint({total_walk_expr}) AS walk_s"),
        )
    )


def filter_longer_than(transfers: DataFrame, seconds: int) -> DataFrame:
    """Keep transfers that took strictly more than ``seconds``."""
    return transfers.filter(f"transfer_s > {seconds}")


def counted(transfers: DataFrame, window_s: int = FARE_WINDOW_S) -> DataFrame:
    """Keep transfers above the noise threshold and add ``is_late``; exactly ``window_s`` is on time."""
    return filter_longer_than(transfers, NOISE_THRESHOLD_S).selectExpr(
        "*", f"transfer_s > {window_s} AS is_late"
    )


def get_observed_rides(matched_legs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the distinct bus legs with a positive observed duration, ``ride_s``."""
    ride_s = seconds_between("obs_start", "obs_end").alias("ride_s")
    return (
        filter_bus_legs(matched_legs)
        .filter("obs_end > obs_start")
        .select(*LEG_KEY, *extra_cols, ride_s)
        .distinct()
    )


def transfer_times(matched_legs: DataFrame) -> DataFrame:
    """Return every transfer with its duration and category."""
    return connections(matched_legs, ["route"]).selectExpr(
        *TRANSFER_KEY,
        "second.leg_id AS second_leg_id",
        "first.route AS first_route",
        "second.route AS second_route",
        "first.obs_start AS first_boarding",
        "second.obs_start AS second_boarding",
        "transfer_s",
        f"""CASE
            WHEN transfer_s IS NULL THEN 'unknown'
            WHEN transfer_s <= {NOISE_THRESHOLD_S} THEN 'noise'
            WHEN transfer_s <= {FARE_WINDOW_S} THEN 'within'
            WHEN transfer_s <= {OUTLIER_THRESHOLD_S} THEN 'late'
            ELSE 'outlier'
        END AS category""",
    )


def outlier_itineraries(transfers: DataFrame) -> DataFrame:
    """Return itineraries with a transfer above the outlier threshold, which may be mismatched."""
    return (
        filter_longer_than(transfers, OUTLIER_THRESHOLD_S)
        .groupBy(*TRANSFER_KEY[:-1])
        .agg(F.count("*").alias("outliers"), F.max("transfer_s").alias("longest_s"))
    )


def systematic_sample(matched_legs: DataFrame, n: int = 2) -> DataFrame:
    """Sample every ``n``-th transfer of each day, ordered by transfer key."""
    transfers = transfer_times(matched_legs)
    slice_exprs = (
        f"request_id DIV {_IDS_PER_SLICE}",
        "request_id",
        f"itinerary_id DIV {_IDS_PER_SLICE}",
    )
    day_groups = Groups.measured(
        matched_legs, ["service_date"], *map(F.expr, slice_exprs)
    )
    return sample_every_nth(transfers, day_groups, TRANSFER_KEY[1:], n).select(
        *TRANSFER_KEY, "row_num", "first_boarding", "second_boarding", "transfer_s"
    )


def missed_connections(matched_legs: DataFrame) -> DataFrame:
    """Return connections that were feasible as scheduled but whose first bus's delay exceeded the slack."""
    planned_walk_s = seconds_between("sch_start", "sch_end")
    gap_s = seconds_between("first.sch_end", "second.sch_start")
    return (
        connections(
            matched_legs, ["route", "sch_start", "sch_end", "obs_end"], planned_walk_s
        )
        .select(
            *TRANSFER_KEY,
            F.col("first.route").alias("first_route"),
            F.col("second.route").alias("second_route"),
            (gap_s - F.col("walk_s")).alias("slack_s"),
            seconds_between("first.sch_end", "first.obs_end").alias("arrival_delay_s"),
            seconds_between("second.sch_start", "second.obs_start").alias("lost_s"),
        )
        .filter("slack_s >= 0 AND arrival_delay_s > slack_s")
    )


def breakdown_by_station(
    matched_legs: DataFrame, bus_stops: DataFrame, feed_versions: DataFrame
) -> DataFrame:
    """Compute mean ride, walk and wait seconds, grouped by transfer station and ``is_late``."""
    walk_s = seconds_between("obs_start", "obs_end")
    transfers = (
        counted(connections(matched_legs, ["obs_end", "from_stop_id"], walk_s))
        .withColumn("ride_s", seconds_between("first.obs_start", "first.obs_end"))
        .select(
            "service_date",
            "second.from_stop_id",
            "is_late",
            "transfer_s",
            "ride_s",
            "walk_s",
        )
        .dropna()
    )
    transfers_with_station = with_stop_details(
        with_feed(transfers, feed_versions), bus_stops, ["parent_station"], ["from_"]
    )
    station_id = F.coalesce("from_parent_station", "from_stop_id").alias("station_id")
    return transfers_with_station.groupBy(station_id, "is_late").agg(
        F.count("*").alias("transfers"),
        F.avg("ride_s").alias("mean_ride_s"),
        F.avg("walk_s").alias("mean_walk_s"),
        F.expr("avg(transfer_s - ride_s - walk_s) AS mean_wait_s"),
    )
