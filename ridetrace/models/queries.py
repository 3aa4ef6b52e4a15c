"""Modelling queries over a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ridetrace.models import delay, demand_clusters, late_transfer, ride_time
from ridetrace.session import new_work_dir
from ridetrace.sources.tables import read_table

# Default train/test split: models are trained on earlier days and evaluated from this day on.
FIRST_SCORED_DAY = date(2019, 5, 13)


def predict_ride_time(
    spark: SparkSession, data_dir: str, first_scored_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Return planned, actual and predicted ride times, using a model trained on earlier days."""
    matched_legs = read_table(spark, data_dir, "matched_legs")
    return ride_time.backtest(
        matched_legs, first_scored_day, new_work_dir(spark, "ride-time")
    )


def predict_late_transfer(
    spark: SparkSession, data_dir: str, first_scored_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Predict each transfer's probability of missing the fare window from its schedule alone."""
    matched_legs = read_table(spark, data_dir, "matched_legs")
    return late_transfer.backtest(
        matched_legs, first_scored_day, new_work_dir(spark, "late-risk")
    )


def delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress arrival delay on departure delay, planned ride time, peak hours and weekends."""
    return delay.delay_regression(read_table(spark, data_dir, "matched_legs"))


def cluster_route_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group routes into up to four clusters by their hourly demand profile."""
    boardings = read_table(spark, data_dir, "boardings")
    return demand_clusters.cluster_routes(
        boardings, new_work_dir(spark, "demand-groups")
    )
