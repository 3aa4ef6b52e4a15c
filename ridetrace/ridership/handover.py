"""Export inferred trips as daily CSV files for planners and operators."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetrace.functions.times import seconds_between
from ridetrace.sources import daily
from ridetrace.sources.tally import RowCounter

_EXPORT_FILES = {"itineraries": daily.INFERRED_ITINERARIES, "legs": daily.INFERRED_LEGS}
_TRIP_KEY = ["boarding_id", "service_date", "itinerary_id"]


def export_trips(
    itineraries: DataFrame,
    legs: DataFrame,
    output_dir: str,
    overwrite_days: Collection[date] = (),
    counters: Sequence[RowCounter | None] = (None, None),
) -> None:
    """Write the ``itineraries`` and ``legs`` subdirectories, sorted by card, tap, itinerary and leg."""
    for (name, dataset), df, counter in zip(
        _EXPORT_FILES.items(), (itineraries, legs), counters
    ):
        daily.export_daily(df, f"{output_dir}/{name}", dataset, overwrite_days, counter)


def load_trips(spark: SparkSession, input_dir: str) -> list[DataFrame]:
    """Read the itineraries and legs written by ``export_trips``."""
    return [
        daily.read_daily(spark, f"{input_dir}/{name}", dataset).rows
        for name, dataset in _EXPORT_FILES.items()
    ]


def with_leg_totals(itineraries: DataFrame, legs: DataFrame) -> DataFrame:
    """Return each itinerary with its leg count, ordered bus routes and total ride time in seconds."""
    is_bus_leg = F.col("leg_mode") == "BUS"
    bus_legs = F.sort_array(
        F.collect_list(F.when(is_bus_leg, F.struct("leg_id", "route")))
    )
    totals_df = legs.groupBy(*_TRIP_KEY).agg(
        F.count("*").alias("legs"),
        F.array_join(bus_legs["route"], ">").alias("routes"),
        F.sum(F.when(is_bus_leg, seconds_between("obs_start", "obs_end"))).alias(
            "ride_s"
        ),
    )
    itinerary_cols = ["card_num", "itinerary_id", "to_stop_id", "obs_start", "obs_end"]
    joined_df = itineraries.join(totals_df, _TRIP_KEY, "left").fillna(0, ["legs"])
    return joined_df.select(
        "service_date", "boarding_id", *itinerary_cols, "legs", "routes", "ride_s"
    )
