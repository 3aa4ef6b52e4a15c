"""Run-level metrics. A run is the sequence of stop calls made by one bus on one trip and shape."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridetrace.functions.codes import MatchIssue
from ridetrace.functions.times import seconds_between
from ridetrace.operators.frames import union_all
from ridetrace.operators.groups import Groups, time_slice_columns
from ridetrace.schemas import RUN_KEY, TRACK_KEY

# A KLL sketch of this size keeps the rank error near 0.2%.
HOP_SKETCH_SIZE = 2000
HOP_QUANTILES = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}

# A trip with more stop events than this indicates a bus code shared by multiple vehicles.
MAX_PLAUSIBLE_TRIP_EVENTS = 512


def filter_run_events(stop_events: DataFrame) -> DataFrame:
    """Keep events with a non-null bus code, trip number and event time."""
    return stop_events.filter(
        "bus_code IS NOT NULL AND trip_num IS NOT NULL AND event_time IS NOT NULL"
    )


def calls(stop_events: DataFrame) -> DataFrame:
    """Deduplicate to one row per run and shape point, bounding a run by its shape's length."""
    min_aggs = (F.min(name).alias(name) for name in ("stop_id", "dist_m", "event_time"))
    return filter_run_events(stop_events).groupBy(*RUN_KEY, "shape_seq").agg(*min_aggs)


def hops(stop_events: DataFrame) -> DataFrame:
    """Return positive-duration hops between consecutive calls, with ``hop_s`` and ``hop_m``."""
    run_window = Window.partitionBy(*RUN_KEY).orderBy("shape_seq")
    return (
        calls(stop_events)
        .select(
            *RUN_KEY,
            "event_time",
            F.col("stop_id").alias("from_stop_id"),
            F.lead("stop_id").over(run_window).alias("to_stop_id"),
            seconds_between("event_time", F.lead("event_time").over(run_window)).alias(
                "hop_s"
            ),
            (F.lead("dist_m").over(run_window) - F.col("dist_m")).alias("hop_m"),
        )
        .filter("hop_s > 0")
    )


def segment_travel_times(stop_events: DataFrame) -> DataFrame:
    """Compute travel time and speed between consecutive stops by hour of day.

    Spark's exact percentile keeps a count per distinct value. Durations are whole seconds, so
    its memory use stays bounded.
    """
    return (
        hops(stop_events)
        .groupBy(
            "from_stop_id", "to_stop_id", F.hour("event_time").alias("hour_of_day")
        )
        .agg(
            F.count("*").alias("hops"),
            F.avg("hop_s").alias("mean_s"),
            F.expr("percentile(hop_s, array(0.5, 0.9))[0] AS median_s"),
            F.expr("percentile(hop_s, array(0.5, 0.9))[1] AS p90_s"),
            F.expr("3.6D * sum(hop_m) / sum(hop_s) AS speed_kmh"),
        )
    )


def build_daily_hop_sketches(stop_events: DataFrame) -> DataFrame:
    """Compute the hop count and a mergeable KLL sketch of hop durations per shape and day."""
    return (
        hops(stop_events)
        .groupBy("shape_id", "service_date")
        .agg(
            F.count("*").alias("hops"),
            F.kll_sketch_agg_bigint("hop_s", HOP_SKETCH_SIZE).alias("times"),
        )
    )


def estimate_hop_quantiles(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate hop-time quantiles per shape and overall (null ``shape_id``)."""
    merge_aggs = (
        F.coalesce(F.sum("hops"), F.lit(0)).alias("hops"),
        F.kll_merge_agg_bigint("times", HOP_SKETCH_SIZE).alias("times"),
    )
    merged = union_all(
        [sketches.groupBy("shape_id").agg(*merge_aggs), sketches.agg(*merge_aggs)]
    )
    non_empty_sketch = F.when(F.col("hops") > 0, F.col("times"))
    quantiles = (
        F.kll_sketch_get_quantile_bigint(non_empty_sketch, F.lit(probability)).alias(
            name
        )
        for name, probability in HOP_QUANTILES.items()
    )
    return merged.select("shape_id", "hops", *quantiles)


def interpolation_error(stop_events: DataFrame) -> DataFrame:
    """Compute the leave-one-out interpolation error of observed stop times per shape."""
    run_window = Window.partitionBy(*RUN_KEY).orderBy("shape_seq")
    call = F.struct("dist_m", "event_time")
    dist_fraction = F.expr("(dist_m - before.dist_m) / (after.dist_m - before.dist_m)")
    span_s = seconds_between("before.event_time", "after.event_time")
    return (
        calls(stop_events.filter(F.col("problem") == MatchIssue.NO_PROBLEM.name))
        .withColumns(
            {
                "before": F.lag(call).over(run_window),
                "after": F.lead(call).over(run_window),
            }
        )
        .filter("before.dist_m != after.dist_m")
        .withColumn(
            "error_s",
            dist_fraction * span_s - seconds_between("before.event_time", "event_time"),
        )
        .groupBy("shape_id")
        .agg(
            F.count("*").alias("tested"),
            F.expr("avg(abs(error_s)) AS mean_abs_error_s"),
            F.expr("sqrt(avg(error_s * error_s)) AS rmse_s"),
            F.expr("max(abs(error_s)) AS max_abs_error_s"),
        )
    )


def compute_layovers(stop_events: DataFrame) -> DataFrame:
    """Compute the layover before each run and flag each bus's longest of the day (main break)."""
    events = filter_run_events(stop_events)
    runs = events.groupBy(*RUN_KEY).agg(
        F.min("event_time").alias("start_time"), F.max("event_time").alias("end_time")
    )
    order_cols = ["start_time", "trip_num", "shape_id"]
    bus_groups = Groups.measured(
        events.withColumnRenamed("event_time", "start_time"),
        TRACK_KEY,
        *time_slice_columns("start_time"),
    )
    layovers = (
        bus_groups.with_previous(runs, order_cols, ["end_time"])
        .withColumn("layover_s", seconds_between("previous.end_time", "start_time"))
        .withColumn(
            "rank",
            F.struct(F.expr("layover_s IS NULL"), F.expr("-layover_s"), *order_cols),
        )
    )
    return bus_groups.with_totals(layovers, best=F.min("rank")).selectExpr(
        "service_date",
        "bus_code",
        "trip_num",
        "shape_id",
        "start_time",
        "end_time",
        "layover_s",
        "layover_s IS NOT NULL AND rank = best AS is_longest",
    )
