"""Data completeness checks to run before analysis."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridetrace.functions.codes import INTERPOLATED, MatchIssue, normalize_route
from ridetrace.functions.times import SUNDAY
from ridetrace.operators.frames import union_all
from ridetrace.schemas import STOP_EVENTS

_TIMED_KINDS = {
    "interpolated": INTERPOLATED,
    "observed": MatchIssue.NO_PROBLEM.name,
    "trip_problems": MatchIssue.TRIP_PROBLEM.name,
    "outliers": MatchIssue.OUTLIER_POINT.name,
}


def deduplicate_events(stop_events: DataFrame) -> DataFrame:
    """Normalise routes and deduplicate stop events, counting occurrences in ``copies``."""
    normalized = stop_events.withColumn("route", normalize_route("route"))
    return normalized.groupBy(*STOP_EVENTS).agg(F.count("*").alias("copies"))


def summarize_event_quality(stop_events: DataFrame) -> DataFrame:
    """Count observed, interpolated, flagged and missing stop times per day and route."""
    return (
        deduplicate_events(stop_events)
        .groupBy("service_date", "route")
        .agg(
            F.count("*").alias("events"),
            F.expr("count_if(event_time IS NULL) AS untimed"),
            *(
                F.expr(
                    f"count_if(event_time IS NOT NULL AND problem = '{label}') AS {name}"
                )
                for name, label in _TIMED_KINDS.items()
            ),
            F.count_distinct("bus_code").alias("buses"),
            F.avg("snap_m").alias("mean_snap_m"),
        )
    )


def count_daily_rows(
    datasets: dict[str, DataFrame], include_dates: Sequence[date] = ()
) -> DataFrame:
    """Count rows per dataset for every day in the datasets' combined date range.

    The range is extended to cover ``include_dates``.
    """
    labelled = union_all(
        df.select(F.lit(name).alias("dataset"), "service_date")
        for name, df in datasets.items()
    )
    counts = labelled.groupBy("dataset", "service_date").count()
    date_bounds = F.array(
        F.min("service_date"), F.max("service_date"), *map(F.lit, include_dates)
    )
    date_spine = (
        counts.agg(
            F.sequence(F.array_min(date_bounds), F.array_max(date_bounds)).alias("days")
        )
        .selectExpr("explode(days) AS service_date")
        .withColumn("dataset", F.explode(F.lit(list(datasets))))
    )
    return (
        date_spine.join(counts, ["dataset", "service_date"], "left")
        .selectExpr(
            "dataset",
            "service_date",
            "coalesce(count, 0) AS row_count",
            "count IS NULL AS is_empty",
            f"weekday(service_date) = {SUNDAY} AS is_sunday",
        )
        .withColumn(
            "empty_days", F.count_if("is_empty").over(Window.partitionBy("dataset"))
        )
    )
