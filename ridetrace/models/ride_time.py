"""Predict ride times by learning corrections to the timetable from historical data.

The log ratio of observed to planned time is modelled as a sum of hour, route and stop-pair effects.
Each effect is the mean residual after the preceding effects, shrunk towards zero for small samples.
The number of routes and stops grows with the network, so effects are stored as tables and applied
with joins. Unseen keys get an effect of zero.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetrace.functions.times import is_weekend, minutes_between
from ridetrace.operators.frames import broadcast_if_small
from ridetrace.planning.legs import LEG_KEY, filter_bus_legs
from ridetrace.session import checkpoint
from ridetrace.sources.day_tables import write_daily_partitions


@dataclass(frozen=True)
class Effect:
    """A correction per value of ``keys``, shrunk by half at a sample size of ``prior_rides``."""

    name: str
    keys: list[str]
    prior_rides: int


EFFECTS = [
    Effect("hour_effect", ["hour", "weekend"], 10),
    Effect("route_effect", ["route"], 20),
    Effect("link_effect", ["from_stop_id", "to_stop_id"], 8),
]

# Clip log-ratio residuals to this magnitude so that outliers such as breakdowns don't skew a mean.
_MAX_RESIDUAL = 0.5

_MIN_PLANNED_MINS = 0.5
_BASE_MINS_EXPR = f"greatest(planned_mins, {_MIN_PLANNED_MINS}D)"


def build_ride_examples(matched: DataFrame) -> DataFrame:
    """Return each distinct bus leg's schedule features, and ``actual_mins`` for observed rides."""
    actual_mins = F.when(
        F.expr("obs_end > obs_start"), minutes_between("obs_start", "obs_end")
    )
    return (
        filter_bus_legs(matched)
        .select(
            *LEG_KEY,
            "route",
            "from_stop_id",
            "to_stop_id",
            F.hour("sch_start").alias("hour"),
            is_weekend("service_date").alias("weekend"),
            minutes_between("sch_start", "sch_end").alias("planned_mins"),
            actual_mins.alias("actual_mins"),
        )
        .distinct()
    )


def train(examples: DataFrame, model_dir: str) -> None:
    """Fit the effects sequentially and save each as a table in the new directory ``model_dir``.

    Residuals are summed as fixed-point integers (millionths), so row order can't affect the model.
    """
    rides = checkpoint(
        examples.filter("actual_mins IS NOT NULL").selectExpr(
            "*", f"ln(actual_mins / {_BASE_MINS_EXPR}) AS residual"
        )
    )
    clipped_residual = f"greatest(least(residual, {_MAX_RESIDUAL}D), -{_MAX_RESIDUAL}D)"
    for effect in EFFECTS:
        shrunk_mean = f"sum(bigint({clipped_residual} * 1e6)) / 1e6 / (count(*) + {effect.prior_rides})"
        valid_rides = rides.dropna(subset=effect.keys)
        effect_df = valid_rides.groupBy(*effect.keys).agg(
            F.expr(shrunk_mean).alias(effect.name)
        )
        effect_df.write.parquet(f"{model_dir}/{effect.name}")
        rides = _with_effect(rides, effect, model_dir).withColumn(
            "residual", F.expr(f"residual - {effect.name}")
        )


def score(examples: DataFrame, model_dir: str) -> DataFrame:
    """Return each leg's planned, actual and predicted minutes, using the model in ``model_dir``."""
    for effect in EFFECTS:
        examples = _with_effect(examples, effect, model_dir)
    correction = " + ".join(effect.name for effect in EFFECTS)
    return examples.selectExpr(
        *LEG_KEY,
        "planned_mins",
        "actual_mins",
        f"{_BASE_MINS_EXPR} * exp({correction}) AS predicted_mins",
    )


def _with_effect(rows: DataFrame, effect: Effect, model_dir: str) -> DataFrame:
    schema = rows.select(*effect.keys, F.lit(0.0).alias(effect.name)).schema
    effect_df = rows.sparkSession.read.schema(schema).parquet(
        f"{model_dir}/{effect.name}"
    )
    return rows.join(broadcast_if_small(effect_df), effect.keys, "left").fillna(
        0, [effect.name]
    )


def errors(predictions: DataFrame) -> DataFrame:
    """Return the mean absolute error, in minutes, of the model and of the timetable baseline."""
    return predictions.selectExpr(
        "count(actual_mins) AS rides",
        "avg(abs(predicted_mins - actual_mins)) AS model_error",
        "avg(abs(planned_mins - actual_mins)) AS timetable_error",
    )


def backtest(matched: DataFrame, first_scored_day: date, output_dir: str) -> DataFrame:
    """Train on the days before ``first_scored_day`` and score the rest with the saved model.

    The model, predictions and error metrics are written to the new directory ``output_dir``.
    """
    examples = build_ride_examples(matched)
    is_train = F.col("service_date") < first_scored_day
    train(examples.filter(is_train), f"{output_dir}/model")
    predictions = score(examples.filter(~is_train), f"{output_dir}/model")
    predictions = write_daily_partitions(
        predictions, f"{output_dir}/predictions"
    ).read()
    errors(predictions).write.json(f"{output_dir}/errors")
    return predictions
