"""Leg-matching queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ridetrace.functions.times import minutes_between
from ridetrace.matching import repeats
from ridetrace.planning.legs import select_legs
from ridetrace.sources.tables import read_table, read_tables

_INPUT_TABLES = ("planned_legs", "stop_events")


def screen_matched_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag matched itineraries that are duplicates or are not five-leg, one-transfer journeys."""
    return repeats.screen_itineraries(read_table(spark, data_dir, "matched_legs"))


def legs_at_position(spark: SparkSession, data_dir: str, leg_id: int = 4) -> DataFrame:
    """Return the matched legs at position ``leg_id``. Leg 4 is usually the post-transfer ride."""
    legs = select_legs(
        read_table(spark, data_dir, "matched_legs"), leg_id=leg_id
    ).distinct()
    return legs.withColumn("obs_duration_mins", minutes_between("obs_start", "obs_end"))
