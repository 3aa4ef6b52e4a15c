"""Ordinary least squares regression of arrival delay."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetrace.functions.times import is_peak, is_weekend, minutes_between
from ridetrace.transfers.connections import get_observed_rides

REGRESSION_TERMS = ["intercept", "start_delay", "planned_ride", "peak", "weekend"]

# Singular values below this fraction of the largest are treated as zero (collinear terms).
_RANK_TOLERANCE = 1e-11


def delay_regression(matched_legs: DataFrame) -> DataFrame:
    """Regress arrival delay in minutes and return the coefficients, ride count and R squared.

    A single aggregation computes all pairwise product sums, leaving a 5x5 system to solve on the
    driver. Collinear terms, such as ``weekend`` in weekday-only data, get the least-norm solution.
    """
    variables = get_observed_rides(
        matched_legs, "sch_start", "sch_end", "obs_start", "obs_end"
    ).select(
        F.lit(1.0).alias("intercept"),
        minutes_between("sch_start", "obs_start").alias("start_delay"),
        minutes_between("sch_start", "sch_end").alias("planned_ride"),
        is_peak("sch_start").cast("double").alias("peak"),
        is_weekend("service_date").cast("double").alias("weekend"),
        minutes_between("sch_end", "obs_end").alias("delay"),
    )
    pairs = combinations_with_replacement(variables.columns, 2)
    product_exprs = (f"coalesce(sum({left} * {right}), 0)" for left, right in pairs)
    num_rides, variance, *sums = variables.selectExpr(
        "count(*)", "var_pop(delay)", *product_exprs
    ).first()

    moments = np.zeros((len(REGRESSION_TERMS) + 1,) * 2)
    moments[np.triu_indices_from(moments)] = sums
    moments += np.triu(moments, 1).T
    coefficients = _solve_least_squares(moments[:-1, :-1], moments[:-1, -1])
    residual_sum_squares = max(moments[-1, -1] - coefficients @ moments[:-1, -1], 0)
    r_squared = (
        float(1 - residual_sum_squares / (num_rides * variance)) if variance else None
    )

    base_df = matched_legs.sparkSession.range(1 if num_rides else 0, numPartitions=1)
    coefficient_map = F.map_from_arrays(
        F.lit(REGRESSION_TERMS), F.lit(coefficients.tolist())
    )
    return base_df.select(
        F.explode(coefficient_map).alias("term", "coefficient"),
        F.lit(num_rides).cast("bigint").alias("rides"),
        F.lit(r_squared).cast("double").alias("r_squared"),
    )


def _solve_least_squares(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve the normal equations, scaled to a unit diagonal so that units don't affect the rank."""
    scale = np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1))
    scaled_solution = np.linalg.lstsq(
        gram / np.outer(scale, scale), target / scale, _RANK_TOLERANCE
    )[0]
    return scaled_solution / scale
