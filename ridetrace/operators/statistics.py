"""Exact distribution statistics, computed from value counts.

Counting first allows partial aggregation before the shuffle and spreads a skewed group across the
cluster. For durations in whole seconds, the number of counts is bounded by the time range rather
than by the input size.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ridetrace.operators.groups import Groups
from ridetrace.session import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
SUMMARY_STATS = ["mean", "stddev", "min", *QUARTILES, "max"]


def value_counts(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Count each distinct non-null value per group, as the columns ``value`` and ``weight``."""
    non_null = df.filter(F.isnotnull(value_col))
    return non_null.groupBy(*by, F.col(value_col).alias("value")).agg(
        F.count("*").alias("weight")
    )


def describe(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    total: bool = False,
    count_above: Mapping[str, float] | None = None,
) -> DataFrame:
    """Compute ``n``, mean, sample stddev, min, max and linearly interpolated quartiles per group.

    With ``total``, the result always includes a grand total row, flagged by ``is_total``.
    ``count_above`` maps extra column names to thresholds; each counts the values strictly above.
    """
    thresholds = count_above or {}
    counts = value_counts(df, value_col, by).withColumn("is_total", F.lit(False))
    if total:
        empty_total = df.sparkSession.sql("SELECT 0L AS weight, true AS is_total")
        counts = (
            counts.withColumn("is_total", F.expr("explode(array(false, true))"))
            .withColumns({key: F.expr(f"IF(is_total, NULL, {key})") for key in by})
            .unionByName(empty_total, allowMissingColumns=True)
        )
    counts = counts.select(F.struct(*by, "is_total").alias("key"), "value", "weight")

    groups = Groups(["key"])
    if not isinstance(counts.schema["value"].dataType, IntegralType):
        # Continuous values may have high cardinality, so slice large groups by value range.
        counts = checkpoint(counts)
        groups = Groups.measured(
            counts, ["key"], F.expr("floor(asinh(value * 1000) * 256)")
        )
    cumulative_counts = groups.with_running_sum(counts, ["value"], "weight", "up_to")
    return (
        groups.with_totals(
            cumulative_counts,
            n=F.sum("weight"),
            total=F.expr("sum(weight * double(value))"),
        )
        .withColumn("mean", F.try_divide("total", "n"))
        .groupBy("key", "n", "mean")
        .agg(
            F.expr(
                "sqrt(try_divide(sum(weight * pow(value - mean, 2)), n - 1)) AS stddev"
            ),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
            *(
                F.expr(_quantile_expr(quantile)).alias(name)
                for name, quantile in QUARTILES.items()
            ),
            *(
                F.expr(f"sum(IF(value > {thresholds[name]}, weight, 0)) AS {name}")
                for name in thresholds
            ),
        )
        .select("key.*", "n", *SUMMARY_STATS, *thresholds)
    )


def _quantile_expr(quantile: float) -> str:
    rank = f"(n - 1) * {quantile}D"
    lower, upper = (
        f"max(value) FILTER (WHERE up_to - weight <= {func}({rank}))"
        for func in ("floor", "ceil")
    )
    return f"{lower} + ({upper} - {lower}) * ({rank} - floor({rank}))"


def unit_conversion_exprs(
    columns: Sequence[str], suffix: str, divisor: str | int = 1
) -> list[str]:
    """Return SQL expressions that divide ``columns`` by ``divisor`` and add a unit ``suffix``."""
    return [f"{name} / {divisor} AS {name}_{suffix}" for name in columns]


def histogram(
    counts: DataFrame, by: Sequence[str], bins: int = 10, pad: float = 0.5
) -> DataFrame:
    """Compute an equal-width histogram over each group's range, including empty bins.

    The last bin includes its upper edge. If a group has a single distinct value, its range is first
    widened by ``pad`` on each side.
    """
    window = Window.partitionBy(*by)
    frequencies_sql = ", ".join(
        f"sum(IF(bin = {bin_index}, weight, 0))" for bin_index in range(bins)
    )
    return (
        counts.withColumns(
            {"min": F.min("value").over(window), "max": F.max("value").over(window)}
        )
        .selectExpr(
            "*",
            f"IF(min = max, min - {pad}D, min) AS low",
            f"IF(min = max, 2 * {pad}D, max - min) AS width",
            f"least(floor((value - low) * {bins} / width), {bins - 1}) AS bin",
        )
        .groupBy(*by, "low", "width")
        .agg(F.expr(f"array({frequencies_sql}) AS frequencies"))
        .selectExpr("*", "posexplode(frequencies) AS (bin, frequency)")
        .selectExpr(
            *by,
            "bin + 1 AS bin_num",
            f"low + width * bin / {bins} AS lower",
            f"low + width * (bin + 1) / {bins} AS upper",
            "frequency",
        )
    )


def box_stats(
    counts: DataFrame, by: Sequence[str], iqr_factor: float = 1.5
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts, with Tukey fences at ``iqr_factor`` IQRs."""
    window = Window.partitionBy(*by)
    quartiles = {
        name: F.percentile("value", quantile, F.col("weight")).over(window)
        for name, quantile in QUARTILES.items()
    }
    within_fences = f"value BETWEEN q1 - {iqr_factor}D * (q3 - q1) AND q3 + {iqr_factor}D * (q3 - q1)"
    return (
        counts.withColumns(quartiles)
        .withColumn("inside", F.expr(within_fences))
        .groupBy(*by, *QUARTILES)
        .agg(
            F.sum("weight").alias("n"),
            F.expr("min(value) FILTER (WHERE inside) AS low_whisker"),
            F.expr("max(value) FILTER (WHERE inside) AS high_whisker"),
            F.expr("sum(IF(inside, 0, weight)) AS outliers"),
        )
    )


def density(counts: DataFrame, by: Sequence[str], points: int = 1000) -> DataFrame:
    """Compute a Gaussian kernel density estimate per group, using Scott's rule for the bandwidth.

    The evaluation grid spans twice the group's range. Groups with a single distinct value have zero
    variance and produce no rows.
    """
    window = Window.partitionBy(*by)
    return (
        counts.withColumns(
            {
                "n": F.sum("weight").over(window),
                "total": F.sum(F.expr("weight * double(value)")).over(window),
                "min": F.min("value").over(window),
                "max": F.max("value").over(window),
            }
        )
        .withColumn(
            "squares", F.sum(F.expr("weight * pow(value - total / n, 2)")).over(window)
        )
        .filter("min < max")
        .selectExpr("*", f"explode(sequence(1, {points})) AS point_num")
        .selectExpr(
            *by,
            "point_num",
            "sqrt(squares / (n - 1)) * pow(n, -0.2D) AS bandwidth",
            f"min + (max - min) * (2 * (point_num - 1) / {points - 1} - 0.5D) AS position",
            f"""weight * exp(-pow((position - value) / bandwidth, 2) / 2)
                / (n * bandwidth * {math.sqrt(math.tau)}D) AS share""",
        )
        .groupBy(*by, "point_num", "position")
        .agg(F.sum("share").alias("density"))
    )
