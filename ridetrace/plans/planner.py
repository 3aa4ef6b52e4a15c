"""Jobs that query the trip planner and convert its responses into leg tables."""

from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetrace.planning import client, legs, requests, responses
from ridetrace.planning.leg_store import LegStore
from ridetrace.schemas import (
    PLAN_ANSWERS,
    PLAN_REQUESTS,
    PLAN_RESPONSES,
    PLANNER_REPLIES,
    REQUEST_KEY,
)
from ridetrace.service.completeness import count_daily_rows
from ridetrace.session import checkpoint
from ridetrace.sources import daily
from ridetrace.sources.daily import DailyInput, read_daily, read_parquet
from ridetrace.sources.day_tables import (
    DailyTable,
    write_and_count,
    write_daily_partitions,
)
from ridetrace.sources.network_files import Network, read_places
from ridetrace.sources.storage import Location

# A planner URL with this prefix points to a Parquet table of recorded responses.
REPLAY_PREFIX = "replay:"

RequestKind = Literal["taps", "bus-positions", "fixed-date"]

# Whether to retry requests whose stored outcome is unavailable.
OutagePolicy = Literal["keep", "retry"]


def request_tap_plans(
    spark: SparkSession,
    taps_dir: str,
    network_dir: str,
    output_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Write one planner request per tap. Returns skipped tap counts by day and reason."""
    taps = read_daily(spark, taps_dir, daily.BOARDINGS, start, end)
    requests_df = requests.build_tap_requests(
        taps.rows, Network(spark, network_dir).feed_versions
    )
    write_daily_partitions(requests_df, f"{output_dir}/requests", taps.days)
    skipped = write_daily_partitions(
        requests.count_skipped_taps(taps.rows), f"{output_dir}/skipped", taps.days
    )
    return skipped.read(taps.days)


def request_place_plans(
    spark: SparkSession,
    origin_stops: list[int],
    events_dir: str,
    places_file: str,
    output_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Write a request from each bus passage at the origin stops to each place.

    Returns one row per day on which no bus passed those stops, with the total number of such days.
    """
    events = read_daily(spark, events_dir, daily.STOP_EVENTS, start, end)
    requests_df = requests.build_place_requests(
        events.rows, read_places(spark, places_file), origin_stops
    )
    write_daily_partitions(requests_df, f"{output_dir}/requests", events.days)
    passages = {"passages": requests.get_passages_at_stops(events.rows, origin_stops)}
    expected_days = [day for day in (start, end, *events.days) if day]
    return (
        count_daily_rows(passages, expected_days)
        .filter("is_empty")
        .select("service_date", "empty_days")
    )


def request_stop_plans(
    spark: SparkSession,
    events_dir: str,
    output_dir: str,
    point: list[float] | None = None,
    travel_date: date | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Write requests from each passage's stop, or from ``point``, to the bus's reported position.

    If ``travel_date`` is set, write requests from each served stop to ``point`` on that date instead.
    """
    kind = "fixed-date" if travel_date else "bus-positions"
    plan_requests = _build_requests(
        spark, kind, events_dir, None, point, travel_date, start, end
    )
    return write_and_count(
        plan_requests.rows, f"{output_dir}/requests", plan_requests.days
    )


def fetch_plans(
    spark: SparkSession,
    requests_dir: str,
    responses_dir: str,
    planner_url: str,
    connections: int = 8,
    start: date | None = None,
    end: date | None = None,
    outages: OutagePolicy = "keep",
) -> DataFrame:
    """Fetch every request URL that has no stored outcome. Returns outcomes and latency per day.

    ``planner_url`` is the service URL, or ``replay:`` followed by the path to recorded responses.
    """
    plan_requests = read_daily(spark, requests_dir, daily.PLAN_REQUESTS, start, end)
    responses_df = _fetch_missing_responses(
        plan_requests, responses_dir, planner_url, connections, outages
    )
    return client.summarize_outcomes(
        client.get_request_outcomes(plan_requests.rows, responses_df)
    )


def fetch_tap_plans(
    spark: SparkSession,
    taps_dir: str,
    network_dir: str,
    output_dir: str,
    planner_url: str,
    connections: int = 8,
    start: date | None = None,
    end: date | None = None,
    outages: OutagePolicy = "keep",
) -> DataFrame:
    """Like fetch-plans, but build the requests directly from daily taps."""
    plan_requests = _build_requests(
        spark, "taps", taps_dir, network_dir, None, None, start, end
    )
    responses_df = _fetch_missing_responses(
        plan_requests, output_dir, planner_url, connections, outages
    )
    return client.summarize_outcomes(
        client.get_request_outcomes(plan_requests.rows, responses_df)
    )


def _fetch_missing_responses(
    plan_requests: DailyInput,
    responses_dir: str,
    planner_url: str,
    connections: int,
    outages: OutagePolicy,
) -> DataFrame:
    """Fetch missing responses into ``responses_dir`` and return all responses for the requested days."""
    spark = plan_requests.rows.sparkSession
    response_table = DailyTable(Location(spark, responses_dir), PLAN_ANSWERS)
    planner = _create_planner_client(spark, planner_url, connections)
    client.fetch_plans(
        plan_requests.rows,
        response_table,
        planner,
        retry_unavailable=outages == "retry",
    )
    return response_table.read(plan_requests.days)


def retrieve_plans(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    planner_url: str,
    requests_from: RequestKind = "taps",
    network_dir: str | None = None,
    point: list[float] | None = None,
    travel_date: date | None = None,
    connections: int = 8,
    start: date | None = None,
    end: date | None = None,
    outages: OutagePolicy = "keep",
) -> DataFrame:
    """Fetch plans for daily taps or stop events and export the planned legs as daily CSV files.

    ``taps`` requires a network directory. ``bus-positions`` plans from each stop, or from ``point``,
    to the bus; ``fixed-date`` plans from each stop to ``point`` on ``travel_date``. Writes
    ``requests``, ``answers``, ``quarantine`` and ``planned_legs``. A rerun skips requests that have
    a stored response. Returns daily request counts by result: good, planless, unreadable, refused,
    unavailable or unsent.
    """
    plan_requests = _build_requests(
        spark, requests_from, input_dir, network_dir, point, travel_date, start, end
    )
    requests_df = write_daily_partitions(
        plan_requests.rows, f"{output_dir}/requests", plan_requests.days
    ).read(plan_requests.days)
    plan_requests = DailyInput(requests_df, plan_requests.days)
    responses_df = _fetch_missing_responses(
        plan_requests, f"{output_dir}/answers", planner_url, connections, outages
    )

    current_df = client.get_current_responses(responses_df).join(
        requests_df, list(PLAN_REQUESTS), "left_semi"
    )
    parsed_df = checkpoint(responses.parse_responses(current_df))
    unreadable_df = parsed_df.filter("outcome = 'answered' AND status = 'unreadable'")
    write_daily_partitions(
        unreadable_df.select(*PLAN_RESPONSES),
        f"{output_dir}/quarantine",
        plan_requests.days,
    )
    legs_dir = f"{output_dir}/planned_legs"
    daily.export_daily(
        responses.explode_legs(parsed_df),
        legs_dir,
        daily.RETRIEVED_LEGS,
        plan_requests.days,
    )
    result_col = F.expr(
        "IF(outcome = 'answered', status, coalesce(outcome, 'unsent')) AS result"
    )
    return (
        requests_df.join(parsed_df, REQUEST_KEY, "left")
        .groupBy("service_date", result_col)
        .count()
    )


def _build_requests(
    spark: SparkSession,
    kind: RequestKind,
    input_dir: str,
    network_dir: str | None,
    point: list[float] | None,
    travel_date: date | None,
    *date_range: date | None,
) -> DailyInput:
    if kind == "taps":
        if network_dir is None:
            raise ValueError(
                "Requests from taps need a network folder, to choose the router"
            )
        taps = read_daily(spark, input_dir, daily.BOARDINGS, *date_range)
        feed_versions = Network(spark, network_dir).feed_versions
        return DailyInput(
            requests.build_tap_requests(taps.rows, feed_versions), taps.days
        )
    events = read_daily(spark, input_dir, daily.STOP_EVENTS, *date_range)
    if kind == "bus-positions":
        return DailyInput(
            requests.build_position_requests(events.rows, point), events.days
        )
    if not (point and travel_date):
        raise ValueError("Requests on a fixed date need a point and a travel date")
    return DailyInput(
        requests.build_fixed_date_requests(events.rows, point, travel_date), events.days
    )


def _create_planner_client(
    spark: SparkSession, planner_url: str, connections: int
) -> client.PlannerClient | client.ReplayPlannerClient:
    if planner_url.startswith(REPLAY_PREFIX):
        replay_location = Location(spark, planner_url.removeprefix(REPLAY_PREFIX))
        return client.ReplayPlannerClient(
            read_parquet(replay_location, PLANNER_REPLIES)
        )
    return client.PlannerClient(planner_url, connections=connections)


def flatten_plans(
    spark: SparkSession,
    responses_dir: str,
    output_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Flatten stored responses into ``planned_legs`` and quarantine those that can't be parsed.

    Returns daily request counts by response status: good, planless or unreadable.
    """
    plan_responses = read_daily(spark, responses_dir, daily.PLAN_RESPONSES, start, end)
    parsed_df = checkpoint(responses.parse_responses(plan_responses.rows))
    unreadable_df = (
        parsed_df.filter("status = 'unreadable'").select(*PLAN_RESPONSES).distinct()
    )
    write_daily_partitions(
        unreadable_df, f"{output_dir}/quarantine", plan_responses.days
    )
    latest_df = responses.get_latest_responses(parsed_df)
    sort_cols = ["request_id", "itinerary_id", "start_utc", "leg_id"]
    write_daily_partitions(
        responses.explode_legs(latest_df),
        f"{output_dir}/planned_legs",
        plan_responses.days,
        order=sort_cols,
    )
    return latest_df.groupBy("service_date", "status").count()


def combine_plans(
    spark: SparkSession, plans_dirs: list[str], output_dir: str
) -> DataFrame:
    """Union leg tables, such as one per destination, and deduplicate the legs they share."""
    tables = [
        read_daily(spark, plans_dir, daily.PLANNED_LEGS) for plans_dir in plans_dirs
    ]
    days = {day for table in tables for day in table.days}
    combined_df = legs.dedupe_legs(*(table.rows for table in tables))
    return write_and_count(combined_df, output_dir, days)


def update_plans(
    spark: SparkSession, archive_dir: str, responses_dir: str, store_dir: str
) -> DataFrame:
    """Merge retried and late responses into the leg store, initializing it from the archive if needed."""
    store = LegStore(spark, store_dir)
    store.create(read_daily(spark, archive_dir, daily.PLANNED_LEGS).rows)
    store.merge(read_daily(spark, responses_dir, daily.PLAN_RESPONSES).rows)
    return store.legs().groupBy("service_date").count()


def check_plan_dates(
    spark: SparkSession,
    plans_dir: str,
    taps_dir: str,
    output_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Write the requests whose plan and tap are dated differently. Returns the counts per day."""
    planned_legs = read_daily(spark, plans_dir, daily.PLANNED_LEGS, start, end)
    taps = read_daily(spark, taps_dir, daily.BOARDINGS, start, end)
    dates_df = checkpoint(legs.get_request_dates(planned_legs.rows, taps.rows))
    write_daily_partitions(
        dates_df.filter("is_mismatched").drop("is_mismatched"),
        output_dir,
        planned_legs.days,
    )
    return legs.date_mismatches(dates_df)
