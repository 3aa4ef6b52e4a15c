"""Trip-planning queries over the tables in a data directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ridetrace.planning import client, legs, requests, responses
from ridetrace.planning.leg_store import LegStore
from ridetrace.schemas import PLAN_ANSWERS
from ridetrace.session import new_work_dir
from ridetrace.sources.day_tables import DailyTable
from ridetrace.sources.storage import Location
from ridetrace.sources.tables import read_table, read_tables


def plan_requests_from_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one planner request per card tap, from its stop to the card's next tap."""
    return requests.build_tap_requests(
        *read_tables(spark, data_dir, "boardings", "feed_versions")
    )


def plan_requests_to_places(
    spark: SparkSession, data_dir: str, origin_stops: Sequence[int] = ()
) -> DataFrame:
    """Build requests from each passage at the origin stops (default: the busiest) to each place."""
    events, places = read_tables(spark, data_dir, "stop_events", "places")
    return requests.build_place_requests(
        events, places, origin_stops or requests.get_busiest_stops(events)
    )


def plan_requests_to_bus_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a request from each observed passage's stop to the bus's reported GPS position."""
    return requests.build_position_requests(read_table(spark, data_dir, "stop_events"))


def plan_requests_from_fixed_origin(
    spark: SparkSession, data_dir: str, point: Sequence[float] = ()
) -> DataFrame:
    """Build requests from ``point`` (default: the first place) to each reported bus position."""
    return requests.build_position_requests(
        *_load_events_and_point(spark, data_dir, point)
    )


def plan_requests_on_fixed_date(
    spark: SparkSession,
    data_dir: str,
    point: Sequence[float] = (),
    travel_date: date = date(2019, 5, 13),
) -> DataFrame:
    """Build date-only requests from each served stop to ``point`` (default: the first place)."""
    return requests.build_fixed_date_requests(
        *_load_events_and_point(spark, data_dir, point), travel_date
    )


def _load_events_and_point(
    spark: SparkSession, data_dir: str, point: Sequence[float]
) -> tuple[DataFrame, Sequence[float]]:
    """Return the stop events and ``point``, falling back to the first place.

    If neither is available, no requests can be built, so the events DataFrame is empty.
    """
    events, places = read_tables(spark, data_dir, "stop_events", "places")
    point = point or places.orderBy("place_id").select("lat", "lon").first()
    return (events, point) if point else (events.limit(0), (0, 0))


def fetch_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay recorded planner responses for each tap request, stopping and resuming the fetch."""
    response_table = DailyTable(
        Location(spark, new_work_dir(spark, "answers")), PLAN_ANSWERS
    )
    planner = client.ReplayPlannerClient(read_table(spark, data_dir, "planner_replies"))
    tap_requests = plan_requests_from_taps(spark, data_dir)
    client.fetch_plans(tap_requests, response_table, planner, stop_after_s=0)
    client.fetch_plans(tap_requests, response_table, planner)
    return client.get_request_outcomes(tap_requests, response_table.read())


def flatten_plan_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the latest response to each request into one row per planned leg."""
    return responses.flatten_responses(read_table(spark, data_dir, "plan_responses"))


def planner_latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize planner latency and retries per day."""
    return responses.summarize_latency(read_table(spark, data_dir, "plan_responses"))


def prepare_planned_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return planned legs in local time, with normalized routes and stops from that day's feed."""
    tables = read_tables(spark, data_dir, "planned_legs", "bus_stops", "feed_versions")
    return legs.prepare_legs(*tables)


def dedupe_planned_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate legs shared by multiple itineraries of the same request."""
    return legs.dedupe_legs(read_table(spark, data_dir, "planned_legs"))


def plan_date_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days on which plans are dated differently from the taps they were requested for."""
    tables = read_tables(spark, data_dir, "planned_legs", "boardings")
    return legs.date_mismatches(legs.get_request_dates(*tables))


def upsert_planned_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert retried and late-arriving responses into the leg store and return its contents."""
    store = LegStore(spark, new_work_dir(spark, "leg-store"))
    store.create(read_table(spark, data_dir, "planned_legs"))
    store.merge(read_table(spark, data_dir, "plan_responses"))
    return store.legs()
