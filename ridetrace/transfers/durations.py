"""Ride and transfer time distributions: summary statistics, histograms, box plots and densities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetrace.operators import statistics
from ridetrace.operators.statistics import (
    SUMMARY_STATS,
    QUARTILES,
    unit_conversion_exprs,
    value_counts,
)
from ridetrace.transfers.connections import connections, counted, get_observed_rides

_MEASURE_KEY = ["measure"]
_NEGLIGIBLE_DENSITY = 1e-12


def _transfer_durations(matched_legs: DataFrame) -> DataFrame:
    """Return transfer times floored to whole minutes; late ones also appear as ``late_transfer``."""
    return counted(connections(matched_legs)).selectExpr(
        "explode(IF(is_late, array('transfer', 'late_transfer'), array('transfer'))) AS measure",
        "transfer_s DIV 60 * 60 AS seconds",
    )


def _duration_counts(matched_legs: DataFrame) -> DataFrame:
    """Return value counts of all three measures, in whole seconds so bin edges and fences compare exactly."""
    rides = get_observed_rides(matched_legs).selectExpr(
        "'ride' AS measure", "ride_s AS seconds"
    )
    return value_counts(
        rides.union(_transfer_durations(matched_legs)), "seconds", _MEASURE_KEY
    )


def ride_time_summary(matched_legs: DataFrame) -> DataFrame:
    """Compute summary statistics of observed ride times in minutes, per route and overall."""
    rides = get_observed_rides(matched_legs, "route")
    return statistics.describe(rides, "ride_s", ["route"], total=True).selectExpr(
        "IF(is_total, 'all', 'route') AS scope",
        "route",
        "n AS rides",
        *unit_conversion_exprs(SUMMARY_STATS, "mins", 60),
    )


def compute_histograms(matched_legs: DataFrame, bins: int = 10) -> DataFrame:
    """Compute equal-width histograms of ride, transfer and late transfer times in minutes."""
    histograms = statistics.histogram(
        _duration_counts(matched_legs), _MEASURE_KEY, bins, pad=30
    )
    return histograms.selectExpr(
        "measure",
        "bin_num",
        *unit_conversion_exprs(["lower", "upper"], "mins", 60),
        "frequency",
    )


def compute_box_stats(matched_legs: DataFrame) -> DataFrame:
    """Compute box plot statistics of ride, transfer and late transfer times in minutes."""
    stat_exprs = unit_conversion_exprs(
        [*QUARTILES, "low_whisker", "high_whisker"], "mins", 60
    )
    box_stats = statistics.box_stats(_duration_counts(matched_legs), _MEASURE_KEY)
    return box_stats.selectExpr("measure", "n", *stat_exprs, "outliers")


def estimate_transfer_density(
    matched_legs: DataFrame, num_points: int = 1000
) -> DataFrame:
    """Estimate a smooth density curve of transfer times floored to whole minutes."""
    durations = _transfer_durations(matched_legs).filter("measure = 'transfer'")
    counts = value_counts(
        durations.withColumn("mins", F.expr("seconds DIV 60")), "mins", _MEASURE_KEY
    )
    return statistics.density(counts, _MEASURE_KEY, num_points).selectExpr(
        "point_num",
        "position AS mins",
        f"IF(density < {_NEGLIGIBLE_DENSITY}, 0, density) AS density",
    )
