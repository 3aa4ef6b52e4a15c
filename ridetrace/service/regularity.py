"""Stop-level regularity metrics: headways, bunching and expected wait times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridetrace.functions.codes import normalize_route
from ridetrace.functions.times import seconds_between
from ridetrace.operators.groups import Groups, time_slice_columns

# Two buses are bunched if their headway is below this fraction of the median headway.
BUNCHING_THRESHOLD = 0.25


def compute_headways(
    stop_events: DataFrame, bunching_threshold: float = BUNCHING_THRESHOLD
) -> DataFrame:
    """Compute the headway to the next bus at each stop of a shape and flag bunching."""
    stop_key = ["shape_id", "shape_seq", "service_date"]
    order_cols = ["event_time", "bus_code"]
    valid_events = stop_events.filter("event_time IS NOT NULL AND bus_code IS NOT NULL")
    stop_groups = Groups.measured(
        stop_events, stop_key, *time_slice_columns("event_time")
    )
    headways = stop_groups.with_next(
        valid_events.select(*stop_key, *order_cols).distinct(), order_cols
    ).withColumn("headway_s", seconds_between("event_time", "next.event_time"))
    is_bunched = (
        f"next.bus_code != bus_code AND headway_s < {bunching_threshold}D * usual_s"
    )
    return stop_groups.with_totals(headways, usual_s=F.median("headway_s")).selectExpr(
        "service_date",
        "shape_id",
        "shape_seq",
        "bus_code",
        "event_time",
        "next.bus_code AS next_bus_code",
        "headway_s",
        f"coalesce({is_bunched}, false) AS is_bunched",
    )


def expected_waits(stop_events: DataFrame) -> DataFrame:
    """Compute the expected wait of a randomly arriving rider per day, route and stop.

    Riders are more likely to arrive during a long gap, so the wait is sum(gap^2) / (2 * sum(gap)).
    Only distinct times matter, which limits each window partition to one row per second of the day.
    """
    stop_key = ["stop_id", "route", "service_date"]
    next_event_time = F.lead("event_time").over(
        Window.partitionBy(*stop_key).orderBy("event_time")
    )
    return (
        stop_events.filter("event_time IS NOT NULL")
        .select(
            "stop_id",
            normalize_route("route").alias("route"),
            "service_date",
            "event_time",
        )
        .distinct()
        .withColumn("gap_s", seconds_between("event_time", next_event_time))
        .filter("gap_s IS NOT NULL")
        .groupBy(*reversed(stop_key))
        .agg(
            F.count("*").alias("gaps"),
            F.avg("gap_s").alias("mean_gap_s"),
            F.max("gap_s").alias("max_gap_s"),
            F.expr("sum(pow(gap_s, 2)) / (2 * sum(gap_s)) AS expected_wait_s"),
        )
    )
