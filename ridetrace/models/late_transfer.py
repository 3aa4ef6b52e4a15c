"""Predict the probability that a transfer misses the fare window, using only schedule features."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetrace.functions.times import is_peak, is_weekend, seconds_between
from ridetrace.session import checkpoint
from ridetrace.sources.day_tables import write_daily_partitions
from ridetrace.transfers.connections import (
    FARE_WINDOW_S,
    TRANSFER_KEY,
    connections,
    counted,
)

# Features are bounded to [-1, 1] so that an outlier can't dominate the fit. The first three encode
# the margin to the fare window at three scales. The rest capture the risk of missing the second
# bus and the resulting wait for the next one.
FEATURES = [
    "tanh(margin_s / 300)",
    "tanh(margin_s / 1200)",
    "tanh(margin_s / 3600)",
    "exp(-greatest(gap_s, 0) / 300)",
    "exp(-greatest(gap_s, 0) / 900)",
    "tanh((planned_s - gap_s) / 1800)",
    "double(peak AND NOT weekend)",
    "double(weekend)",
]

_L2_REG_PARAM = 1e-4


def build_transfer_examples(matched: DataFrame) -> DataFrame:
    """Return each counted transfer with its ``is_late`` label and schedule-based ``features``."""
    planned_s = seconds_between("first.sch_start", "second.sch_start")
    transfers = counted(connections(matched, ["sch_start", "sch_end"])).withColumns(
        {
            "planned_s": planned_s,
            "margin_s": planned_s - FARE_WINDOW_S,
            "gap_s": seconds_between("first.sch_end", "second.sch_start"),
            "peak": is_peak("first.sch_start"),
            "weekend": is_weekend("service_date"),
        }
    )
    features_expr = f"array({', '.join(FEATURES)}) AS features"
    return transfers.selectExpr(*TRANSFER_KEY, "planned_s", "is_late", features_expr)


def train(examples: DataFrame, model_dir: str) -> None:
    """Fit a logistic regression and save it to ``model_dir``, which must not already exist.

    One all-zero example per class is added, as in Laplace smoothing, so that the coefficients stay
    finite when the training set is empty or has only one class.
    """
    prior_examples = examples.sparkSession.sql(
        f"SELECT explode(array(0D, 1D)) AS label, array_repeat(0D, {len(FEATURES)}) AS features"
    )
    train_df = examples.selectExpr("double(is_late) AS label", "features").union(
        prior_examples
    )
    estimator = LogisticRegression(regParam=_L2_REG_PARAM, maxIter=30, tol=1e-4)
    estimator.fit(_vectorize_features(checkpoint(train_df))).save(model_dir)


def score(examples: DataFrame, model_dir: str) -> DataFrame:
    """Predict each transfer's ``late_probability`` with the model saved in ``model_dir``."""
    predictions = LogisticRegressionModel.load(model_dir).transform(
        _vectorize_features(examples)
    )
    probability = vector_to_array(F.col("probability"))[1].alias("late_probability")
    return predictions.select(*TRANSFER_KEY, "planned_s", "is_late", probability)


def _vectorize_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(F.col("features")))


def errors(predictions: DataFrame, train_df: DataFrame) -> DataFrame:
    """Return the mean squared error of the model and of a baseline: the training late rate."""
    late_share = train_df.selectExpr("avg(double(is_late))").scalar()
    return predictions.withColumn("late_share", late_share).selectExpr(
        "count(*) AS transfers",
        "avg(pow(late_probability - double(is_late), 2)) AS model_error",
        "avg(pow(late_share - double(is_late), 2)) AS constant_error",
    )


def backtest(matched: DataFrame, first_scored_day: date, output_dir: str) -> DataFrame:
    """Train on the days before ``first_scored_day`` and score the rest with the saved model.

    The model, predictions and error metrics are written to the new directory ``output_dir``.
    """
    examples = build_transfer_examples(matched)
    is_train = F.col("service_date") < first_scored_day
    train(examples.filter(is_train), f"{output_dir}/model")
    predictions = score(examples.filter(~is_train), f"{output_dir}/model")
    predictions = write_daily_partitions(
        predictions, f"{output_dir}/predictions"
    ).read()
    errors(predictions, examples.filter(is_train)).write.json(f"{output_dir}/errors")
    return predictions
