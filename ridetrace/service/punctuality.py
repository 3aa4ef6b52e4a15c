"""Departure punctuality by hour, fleet size and layover duration."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridetrace.functions.times import period_start, seconds_between
from ridetrace.operators.frames import union_all
from ridetrace.operators.groups import top_n_per_group
from ridetrace.operators.time_joins import AsOfJoin
from ridetrace.planning.legs import filter_bus_legs
from ridetrace.schemas import TRACK_KEY
from ridetrace.session import checkpoint

LAYOVER_BIN_MINS = 5
LAYOVER_CAP_MINS = 40

_DEPARTURE = ["obs_start", "sch_start", *TRACK_KEY, "trip_num", "route", "from_stop_id"]


def departures(matched_legs: DataFrame) -> DataFrame:
    """Deduplicate observed departures across itineraries and add a signed ``delay_s``."""
    deduplicated = filter_bus_legs(matched_legs).select(*_DEPARTURE).dropna().distinct()
    return deduplicated.withColumn("delay_s", seconds_between("sch_start", "obs_start"))


def schedule_deviation(matched_legs: DataFrame) -> DataFrame:
    """Compute departure delay statistics per route and scheduled hour."""
    return (
        departures(matched_legs)
        .groupBy("route", F.hour("sch_start").alias("hour_of_day"))
        .agg(
            F.count("*").alias("departures"),
            F.expr("count_if(delay_s < 0) AS early"),
            F.avg("delay_s").alias("mean_delay_s"),
            F.expr("avg(abs(delay_s)) AS mean_abs_s"),
            F.expr("percentile(delay_s, array(0.5, 0.9))[0] AS median_delay_s"),
            F.expr("percentile(delay_s, array(0.5, 0.9))[1] AS p90_delay_s"),
        )
    )


def summarize_fleet_and_delay(
    stop_events: DataFrame, boardings: DataFrame, matched_legs: DataFrame
) -> DataFrame:
    """Compute bus, tap and departure counts and the mean delay per day and hour."""

    def aggregate_hourly(df: DataFrame, time_col: str, *agg_exprs: str) -> DataFrame:
        hour_start = period_start(time_col, 3600).alias("hour_start")
        grouped = df.filter(F.isnotnull(time_col)).groupBy("service_date", hour_start)
        return grouped.agg(*map(F.expr, agg_exprs))

    hourly_metrics = [
        aggregate_hourly(
            stop_events, "event_time", "count(DISTINCT bus_code) AS buses"
        ),
        aggregate_hourly(
            boardings, "o_boarding_time", "count(DISTINCT o_boarding_id) AS taps"
        ),
        aggregate_hourly(
            departures(matched_legs),
            "sch_start",
            "count(*) AS departures",
            "avg(delay_s) AS delay",
        ),
    ]
    count_cols = ["buses", "taps", "departures"]
    return (
        union_all(hourly_metrics)
        .fillna(0, count_cols)
        .groupBy("service_date", "hour_start")
        .agg(
            *(F.max(name).alias(name) for name in count_cols),
            F.expr("try_divide(max(taps), max(buses)) AS taps_per_bus"),
            F.max("delay").alias("mean_delay_s"),
        )
    )


def summarize_delay_by_layover(
    layovers: DataFrame, matched_legs: DataFrame
) -> DataFrame:
    """Compute departure delay statistics, binned by the layover before each departure's run.

    A departure is assigned to the latest-starting run whose time range contains it. This is almost
    always the most recently started run, which an as-of join finds even when a whole fleet shares
    one bus code. Only the remaining departures fall back to a range join on all runs of their trip.
    """
    trip_key = [*TRACK_KEY, "trip_num"]
    tiebreak_window = Window.partitionBy(*trip_key, "start_time").orderBy(
        F.desc("shape_id")
    )
    precedence = F.row_number().over(tiebreak_window).alias("precedence")
    runs = checkpoint(
        layovers.select(*trip_key, "start_time", precedence, "end_time", "layover_s")
    )
    joined = AsOfJoin(trip_key, traffic=filter_bus_legs(matched_legs)).around(
        departures(matched_legs), "obs_start", runs, "start_time"
    )
    within_latest_run = joined.filter("obs_start <= earlier.end_time")
    asof_matches = within_latest_run.select("delay_s", "earlier.layover_s")
    fallback_candidates = (
        joined.filter("obs_start > earlier.end_time")
        .join(runs, trip_key)
        .filter("obs_start BETWEEN start_time AND end_time")
    )
    fallback_matches = top_n_per_group(
        fallback_candidates, _DEPARTURE, [F.desc("start_time"), F.desc("precedence")]
    )
    bin_expr = f"least(layover_s DIV {LAYOVER_BIN_MINS * 60} * {LAYOVER_BIN_MINS}, {LAYOVER_CAP_MINS})"
    return (
        asof_matches.union(fallback_matches.select(*asof_matches.columns))
        .filter("layover_s >= 0")
        .groupBy(F.expr(f"int({bin_expr}) AS rest_mins"))
        .agg(
            F.count("*").alias("departures"),
            F.avg("delay_s").alias("mean_delay_s"),
            F.median("delay_s").alias("median_delay_s"),
        )
    )
