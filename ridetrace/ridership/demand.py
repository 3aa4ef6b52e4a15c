"""Demand metrics: origin-destination flows, bus loads and distinct rider counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridetrace.functions.times import seconds_between
from ridetrace.operators.frames import union_all

# 2^14 registers give a standard error of 0.8% in at most 16 KB per route and day.
RIDER_SKETCH_BITS = 14


def od_matrix(
    destinations: DataFrame, boardings: DataFrame, planned_legs: DataFrame
) -> DataFrame:
    """Count inferred trips per stop pair and scale them to all taps at the origin on days with plans."""
    origin_taps = (
        boardings.join(
            planned_legs.select("service_date").distinct(), "service_date", "left_semi"
        )
        .groupBy(F.col("o_stop_id").alias("from_stop_id"))
        .agg(F.count_distinct("service_date", "o_boarding_id").alias("taps"))
    )
    inferred_at_origin = F.sum("trips").over(Window.partitionBy("from_stop_id"))
    return (
        destinations.groupBy("from_stop_id", "to_stop_id")
        .agg(
            F.count("*").alias("trips"),
            F.count_distinct("card_num").alias("cards"),
            F.expr("count_if(num_transfers > 0) AS with_transfer"),
            F.avg("obs_duration_mins").alias("mean_mins"),
        )
        .join(origin_taps, "from_stop_id")
        .withColumn(
            "expanded_trips", F.expr("double(trips) * taps") / inferred_at_origin
        )
        .drop("taps")
    )


def compute_trip_loads(inferred_legs: DataFrame) -> DataFrame:
    """Return the ride count, rider minutes, peak load and earliest peak time for each bus trip.

    Boardings and alightings are netted per second first, which limits each window partition to
    one row per second.
    """
    trip_key = ["service_date", "route", "bus_code", "trip_num"]
    running_load = F.sum("change").over(Window.partitionBy(*trip_key).orderBy("time"))
    return (
        inferred_legs.filter("leg_mode = 'BUS'")
        .withColumn("ride_s", seconds_between("obs_start", "obs_end"))
        .selectExpr(
            *trip_key,
            "stack(2, obs_start, 1, ride_s, obs_end, -1, 0L) AS (time, change, s)"
        )
        .groupBy(*trip_key, "time")
        .agg(
            F.sum("change").alias("change"),
            F.expr("count_if(change > 0) AS boarded"),
            F.sum("s").alias("ride_s"),
        )
        .withColumn("on_board", running_load)
        .groupBy(*trip_key)
        .agg(
            F.sum("boarded").alias("rides"),
            F.expr("sum(ride_s) / 60 AS rider_mins"),
            F.max("on_board").alias("peak_load"),
            F.expr("min_by(time, struct(-on_board, time)) AS peak_time"),
        )
    )


def build_daily_rider_sketches(boardings: DataFrame) -> DataFrame:
    """Return the exact tap count and a HyperLogLog sketch of card numbers per route and day."""
    return (
        boardings.filter("card_num IS NOT NULL AND o_route IS NOT NULL")
        .selectExpr("o_route AS route", "service_date", "o_boarding_id", "card_num")
        .distinct()
        .groupBy("route", "service_date")
        .agg(
            F.count("*").alias("taps"),
            F.hll_sketch_agg("card_num", RIDER_SKETCH_BITS).alias("cards"),
        )
    )


def estimate_distinct_riders(sketches: DataFrame) -> DataFrame:
    """Return tap counts and estimated distinct riders per route and day.

    Includes subtotals and a grand total, in which the rolled-up columns are null.
    """
    aggregates = (
        F.coalesce(F.sum("taps"), F.lit(0)).alias("taps"),
        F.hll_sketch_estimate(F.hll_union_agg("cards")).alias("riders"),
    )
    # Compute the grand total separately, because a cube omits it when the input is empty.
    grouping_sets = [["route", "service_date"], ["route"], ["service_date"]]
    grouped_df = sketches.groupingSets(grouping_sets, "route", "service_date").agg(
        *aggregates
    )
    return union_all([grouped_df, sketches.agg(*aggregates)])
