"""The transfer and destination studies, each implemented as a restartable end-to-end job."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ridetrace import schemas
from ridetrace.matching import strategies
from ridetrace.planning.legs import filter_complete_itineraries
from ridetrace.planning.responses import flatten_responses
from ridetrace.plans.progress import RestartableRun
from ridetrace.ridership.inference import DestinationInference
from ridetrace.sources import daily
from ridetrace.sources.daily import DailyInput, read_daily
from ridetrace.sources.network_files import Network
from ridetrace.tracking.map_matching import MapMatching
from ridetrace.transfers.connections import transfer_times
from ridetrace.transfers.fare_window import write_report


def study_transfers(
    spark: SparkSession,
    pings_dir: str,
    responses_dir: str,
    network_dir: str,
    output_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Compute the share of transfers that miss the fare window from raw pings and planner responses."""
    network = Network(spark, network_dir).validated()
    run = RestartableRun(spark, output_dir)
    pings = read_daily(spark, pings_dir, daily.GPS_PINGS, start, end)
    responses = read_daily(spark, responses_dir, daily.PLAN_RESPONSES, start, end)

    (matched_legs,) = run.stage(
        "match_legs",
        _run_shared_stages(run, pings, responses, network),
        {"matched_legs": schemas.MATCHED_LEGS},
        lambda *inputs: [
            strategies.earliest(*inputs, network.bus_stops, network.feed_versions)
        ],
    )
    (transfers,) = run.stage(
        "list_transfers",
        {"matched_legs": matched_legs},
        {"transfers": schemas.TRANSFERS},
        lambda df: [transfer_times(df)],
    )
    run.finish()
    return write_report(transfers.rows, f"{output_dir}/summary")


def study_destinations(
    spark: SparkSession,
    pings_dir: str,
    responses_dir: str,
    taps_dir: str,
    network_dir: str,
    output_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Infer each rider's alighting stop from raw pings, planner responses and card taps."""
    network = Network(spark, network_dir).validated()
    run = RestartableRun(spark, output_dir)
    pings = read_daily(spark, pings_dir, daily.GPS_PINGS, start, end)
    responses = read_daily(spark, responses_dir, daily.PLAN_RESPONSES, start, end)
    taps = read_daily(spark, taps_dir, daily.BOARDINGS, start, end)

    itineraries, _ = run.stage(
        "infer_destinations",
        {"boardings": taps, **_run_shared_stages(run, pings, responses, network)},
        {
            "itineraries": schemas.DESTINATIONS,
            "itinerary_legs": schemas.DESTINATION_LEGS,
        },
        lambda *inputs: DestinationInference(
            *inputs, network.bus_stops, network.feed_versions
        ).destinations_and_legs(),
    )
    run.finish()
    return itineraries.rows


def _run_shared_stages(
    run: RestartableRun, pings: DailyInput, responses: DailyInput, network: Network
) -> dict[str, DailyInput]:
    """Run the initial stages of both studies. They run only once if the output directory is shared."""
    (events,) = run.stage(
        "estimate_stop_events",
        {"gps_pings": pings},
        {"stop_events": schemas.STOP_EVENTS},
        lambda df: [
            MapMatching(df, network.shape_points).stop_events(network.shape_stops)
        ],
    )
    (planned_legs,) = run.stage(
        "flatten_plans",
        {"plan_responses": responses},
        {"planned_legs": schemas.PLANNED_LEGS},
        lambda df: [flatten_responses(df)],
    )
    complete_legs = DailyInput(
        filter_complete_itineraries(planned_legs.rows), planned_legs.days
    )
    return {"planned_legs": complete_legs, "stop_events": events}
