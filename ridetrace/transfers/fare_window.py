"""How often transfers exceed the fare window, by day, hour, route pair and window length."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetrace.functions.times import seconds_between
from ridetrace.operators.statistics import (
    SUMMARY_STATS,
    describe,
    unit_conversion_exprs,
)
from ridetrace.session import checkpoint
from ridetrace.sources.storage import Location
from ridetrace.transfers.connections import (
    FARE_WINDOW_S,
    OUTLIER_THRESHOLD_S,
    connections,
    counted,
)

LATE_PCT_EXPR = "try_divide(100 * late, transfers) AS late_pct"
SWEEP_LIMITS_MINS = range(30, 121, 5)


def late_count_aggregates() -> list[Column]:
    """Return the ``transfers`` and ``late`` aggregate expressions for the output of ``counted``."""
    return [F.count("*").alias("transfers"), F.count_if("is_late").alias("late")]


def report(transfers: DataFrame, window_s: int = FARE_WINDOW_S) -> DataFrame:
    """Report late and on-time counts and transfer time statistics in minutes, per day and for ``all`` days."""
    stats = describe(
        counted(transfers),
        "transfer_s",
        ["service_date"],
        total=True,
        count_above={"late": window_s, "outliers": OUTLIER_THRESHOLD_S},
    )
    return stats.selectExpr(
        "IF(is_total, 'all', string(service_date)) AS period",
        "n AS transfers",
        "late",
        "n - late AS within_window",
        "outliers",
        LATE_PCT_EXPR,
        *unit_conversion_exprs(SUMMARY_STATS, "mins", 60),
    )


def write_report(
    transfers: DataFrame, path: str, window_s: int = FARE_WINDOW_S
) -> DataFrame:
    """Write the ``report`` as CSV and return it, overwriting only the partition for ``window_s``."""
    Location(transfers.sparkSession, path).claim()
    summary = checkpoint(report(transfers, window_s))
    writer = summary.withColumn("window_s", F.lit(window_s)).write.partitionBy(
        "window_s"
    )
    writer.option("partitionOverwriteMode", "dynamic").csv(
        path, "overwrite", header=True
    )
    return summary


def count_late_by_hour(
    matched_legs: DataFrame, window_s: int = FARE_WINDOW_S
) -> DataFrame:
    """Count late transfers by hour of first boarding, and how many were already late as scheduled."""
    planned_s = seconds_between("first.sch_start", "second.sch_start")
    return (
        counted(connections(matched_legs, ["sch_start"]), window_s)
        .groupBy(F.hour("first.obs_start").alias("hour_of_day"))
        .agg(
            *late_count_aggregates(),
            F.count_if(F.col("is_late") & (planned_s > window_s)).alias("planned"),
        )
        .selectExpr(
            "hour_of_day",
            "transfers",
            "late",
            "transfers - late AS within_window",
            LATE_PCT_EXPR,
            "planned AS late_as_planned",
        )
    )


def sweep_window_limits(
    matched_legs: DataFrame, limits_mins: Sequence[int] = SWEEP_LIMITS_MINS
) -> DataFrame:
    """Count the transfers that each window length would cover, and the gain over the current window."""
    coverage_sql = ", ".join(
        f"struct({mins} AS limit_mins, count_if(transfer_s <= {mins * 60}) AS covered)"
        for mins in limits_mins
    )
    return (
        counted(connections(matched_legs))
        .agg(*late_count_aggregates(), F.expr(f"array({coverage_sql}) AS coverage"))
        .select("*", F.inline("coverage"))
        .selectExpr(
            "limit_mins",
            "covered",
            "transfers - covered AS missed",
            "try_divide(100 * missed, transfers) AS missed_pct",
            "late - missed AS gained",
        )
    )


def worst_route_pairs(matched_legs: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` route pairs, ranked by number of late transfers."""
    route_cols = ["first_route", "second_route"]
    sort_exprs = ["-late", "transfers", *route_cols]
    top_pairs = (
        counted(connections(matched_legs, ["route"]))
        .selectExpr("*", "first.route AS first_route", "second.route AS second_route")
        .dropna(subset=route_cols)
        .groupBy(*route_cols)
        .agg(*late_count_aggregates(), F.max("transfer_s").alias("max_s"))
        .filter("late > 0")
        .orderBy(*map(F.expr, sort_exprs))
        .limit(top_n)
    )
    ranked_pairs = F.sort_array(
        F.collect_list(F.struct(*map(F.expr, sort_exprs), "late", "max_s"))
    )
    return (
        top_pairs.agg(ranked_pairs.alias("ranked"))
        .selectExpr("posexplode(ranked) AS (position, pair)")
        .select("position", "pair.*")
        .selectExpr(
            "position + 1 AS pair_rank",
            *route_cols,
            "transfers",
            "late",
            LATE_PCT_EXPR,
            "max_s",
        )
    )
