"""End-to-end pipelines exposed as queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ridetrace.plans import planner, studies
from ridetrace.session import new_work_dir
from ridetrace.sources import daily
from ridetrace.sources.tables import table_path


def transfer_study_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fare-window report from raw pings and planner responses."""
    input_paths = (
        table_path(data_dir, name) for name in ("gps_pings", "plan_responses")
    )
    return studies.study_transfers(
        spark, *input_paths, data_dir, new_work_dir(spark, "study")
    )


def destinations_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer rider destinations from raw pings, planner responses and taps."""
    input_paths = (
        table_path(data_dir, name)
        for name in ("gps_pings", "plan_responses", "boardings")
    )
    return studies.study_destinations(
        spark, *input_paths, data_dir, new_work_dir(spark, "study")
    )


def planned_legs_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay recorded planner responses for each tap and read the legs back from the CSV export."""
    taps_dir = table_path(data_dir, "boardings")
    output_dir = new_work_dir(spark, "retrieval")
    planner_url = planner.REPLAY_PREFIX + table_path(data_dir, "planner_replies")
    planner.retrieve_plans(
        spark, taps_dir, output_dir, planner_url, network_dir=data_dir
    )
    return daily.read_daily(
        spark, f"{output_dir}/planned_legs", daily.RETRIEVED_LEGS
    ).rows
