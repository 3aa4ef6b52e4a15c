"""Ridership queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ridetrace.planning.legs import localize_legs
from ridetrace.ridership import demand, fares, handover, inference, tap_pairs, taps
from ridetrace.session import new_work_dir
from ridetrace.sources.day_tables import write_daily_partitions
from ridetrace.sources.tables import read_table, read_tables

_TAP_AND_PLAN_TABLES = ("boardings", "planned_legs")
_STOP_TABLES = ("bus_stops", "feed_versions")


def _create_inference(
    spark: SparkSession, data_dir: str
) -> inference.DestinationInference:
    tables = read_tables(
        spark, data_dir, *_TAP_AND_PLAN_TABLES, "stop_events", *_STOP_TABLES
    )
    return inference.DestinationInference(*tables)


def build_tap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate each raw tap using its bus's stop events and pair it with the card's next tap."""
    tables = read_tables(spark, data_dir, "boardings", "stop_events", *_STOP_TABLES)
    pairs_df = tap_pairs.tap_pairs(*tables)
    tap_cols = ["boarding_id", "card_num", "boarding_time", "stop_id", "trip_num"]
    location_cols = ["gps_time", "stop_lat", "stop_lon"]
    next_tap_cols = (
        f"next_{name}" for name in ("boarding_id", "boarding_time", *location_cols)
    )
    renamed_df = pairs_df.toDF(*(name.replace("o_", "") for name in pairs_df.columns))
    return renamed_df.select("service_date", *tap_cols, *location_cols, *next_tap_cols)


def match_vehicle_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match on-bus taps to the planned itineraries that start with the tapped bus."""
    boardings, planned_legs, events = read_tables(
        spark, data_dir, *_TAP_AND_PLAN_TABLES, "stop_events"
    )
    return taps.match_vehicle_taps(boardings, localize_legs(planned_legs), events)


def match_terminal_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match turnstile taps to the planned itineraries that depart from the same station."""
    boardings, planned_legs, *stop_tables = read_tables(
        spark, data_dir, *_TAP_AND_PLAN_TABLES, *_STOP_TABLES
    )
    return taps.match_terminal_taps(
        boardings, localize_legs(planned_legs), *stop_tables
    )


def match_taps_by_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match taps without a plan to any rider's itineraries that start at the same route and stop."""
    boardings, planned_legs = read_tables(spark, data_dir, *_TAP_AND_PLAN_TABLES)
    return taps.match_taps_by_stop(boardings, localize_legs(planned_legs))


def tap_itinerary_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each tap's candidate itineraries leg by leg, starting from the tapped bus."""
    return _create_inference(spark, data_dir).replayed_legs()


def itinerary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each replayed itinerary with the location and time of the rider's tap and next tap."""
    return _create_inference(spark, data_dir).features()


def infer_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each tap's destination as the last stop of its fastest plausible itinerary."""
    return _create_inference(spark, data_dir).destinations()


def inferred_itinerary_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legs of each inferred itinerary, with stop coordinates."""
    return _create_inference(spark, data_dir).destinations_and_legs()[1]


def export_inferred_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export inferred itineraries and legs as daily CSV files, then read them back and join them."""
    output_dir = new_work_dir(spark, "inferred-trips")
    handover.export_trips(
        *_create_inference(spark, data_dir).destinations_and_legs(), output_dir
    )
    return handover.with_leg_totals(*handover.load_trips(spark, output_dir))


def itinerary_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of each plausibility measure, for use in tuning its threshold."""
    return inference.summarize_features(itinerary_features(spark, data_dir))


def infer_destinations_by_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer destinations by minimizing a penalty on start time difference, duration and transfers."""
    return _create_inference(spark, data_dir).destinations_by_penalty()


def inference_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the taps remaining after each stage of destination inference, per day."""
    boardings, planned_legs = read_tables(spark, data_dir, *_TAP_AND_PLAN_TABLES)
    inferred_counts = (
        infer_destinations(spark, data_dir).groupBy("service_date").count()
    )
    return inference.match_rates(boardings, planned_legs, inferred_counts)


def od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix of inferred trips, scaled up to all taps."""
    boardings, planned_legs = read_tables(spark, data_dir, *_TAP_AND_PLAN_TABLES)
    return demand.od_matrix(
        infer_destinations(spark, data_dir), boardings, planned_legs
    )


def bus_trip_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inferred ridership, peak load and peak time of each bus trip."""
    return demand.compute_trip_loads(_create_inference(spark, data_dir).chosen_legs())


def card_fare_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paid tap with the number of free taps covered by its fare."""
    return fares.build_fare_chains(read_table(spark, data_dir, "boardings"))


def approx_distinct_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cards per route, per day and overall by merging stored daily sketches."""
    sketches = demand.build_daily_rider_sketches(
        read_table(spark, data_dir, "boardings")
    )
    sketch_table = write_daily_partitions(
        sketches, new_work_dir(spark, "rider-sketches")
    )
    return demand.estimate_distinct_riders(sketch_table.read())
