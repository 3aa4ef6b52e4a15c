"""End-to-end tests that run jobs through the CLI, from input to output directory.

Planner responses and other file contents are synthetic.
"""

import csv
import io
import json
from datetime import date, timedelta
from pathlib import Path

import pytest

from ridetrace import catalog, cli, specs
from ridetrace.planning.leg_store import LegStore
from ridetrace.plans.progress import FailedDaysError, RestartableRun
from ridetrace.ridership import handover
from ridetrace.schemas import DESTINATION_LEGS, DESTINATIONS, SHAPE_STOPS
from ridetrace.sources import daily
from ridetrace.sources.daily import DailyInput, read_daily, read_parquet
from ridetrace.sources.day_tables import write_and_count, write_daily_partitions
from ridetrace.sources.storage import Location
from ridetrace.sources.tables import read_table
from ridetrace.sources.tally import build_value_counter
from tests.building import MONDAY, make_df, values, write_files
from tests.comparing import assert_same_rows, run_sql

READING_SCHEMA = {"service_date": "date", "text": "string"}
WEEK = [date(2019, 5, day) for day in range(13, 17)]


@pytest.fixture
def run(spark, odd_dir, tmp_path, capsys):
    """Return a function that runs a CLI command and returns its stdout.

    ``IN`` and ``OUT`` in the command are placeholders for the input and output directories.
    """

    def run_command(command: str) -> str:
        placeholders = {"IN": odd_dir, "OUT": str(tmp_path)}
        split_args = (arg.partition("/") for arg in command.split())
        cli.main(
            [
                placeholders.get(prefix, prefix) + sep + rest
                for prefix, sep, rest in split_args
            ],
            spark,
        )
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def assert_stored(spark, odd_dir, tmp_path):
    """Return a function that asserts an output directory matches the result of a SQL spec."""

    def assert_output_matches(subdir: str, spec_name: str, dataset=None) -> None:
        path = f"{tmp_path}/{subdir}"
        expected = run_sql(odd_dir, specs.build_query(spec_name))
        actual_df = (
            read_daily(spark, path, dataset).rows
            if dataset
            else spark.read.parquet(path)
        )
        assert expected.num_rows
        assert_same_rows(actual_df.select(*expected.column_names).toArrow(), expected)

    return assert_output_matches


def list_part_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


def test_every_command_has_help(capsys):
    commands = [[name] for name in catalog.discover_jobs()] + [
        ["query", name] for name in catalog.queries()
    ]
    parser = cli.build_parser()
    for command in commands:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([arg.replace("_", "-") for arg in command] + ["--help"])
        assert exc_info.value.code == 0 and "usage:" in capsys.readouterr().out


def test_query_prints_preview_or_writes_output(run, assert_stored):
    assert "late_pct" in run("query transfer-report --data-dir IN")
    run("query transfer-times --data-dir IN --output OUT/transfers")
    assert_stored("transfers", "transfer_times")


def test_planner_request_jobs(run, assert_stored):
    skipped_report = run(
        "request-tap-plans --taps-dir IN/boardings.parquet --network-dir IN --output-dir OUT"
    )
    assert "sunday" in skipped_report and "no_coordinates" in skipped_report
    assert_stored("requests", "plan_requests_from_taps")
    empty_days = run(
        "request-place-plans --origin-stops 1 2 --events-dir IN/stop_events.parquet"
        " --places-file IN/places.parquet --output-dir OUT/places --end 2019-05-14"
    )
    assert (
        "2019-05-10" in empty_days
        and "2019-05-14" in empty_days
        and "05-13" not in empty_days
    )


def test_flatten_and_combine_plans_jobs(run, assert_stored, spark, tmp_path):
    statuses = run(
        "flatten-plans --responses-dir IN/plan_responses.parquet --output-dir OUT"
    )
    assert (
        "no_plan" in statuses and spark.read.parquet(f"{tmp_path}/quarantine").count()
    )
    assert_stored("planned_legs", "flatten_plan_responses")
    archive_path = "IN/planned_legs.parquet"
    run(
        f"combine-plans --plans-dirs {archive_path} {archive_path} --output-dir OUT/combined"
    )
    assert_stored("combined", "dedupe_planned_legs")


def test_flatten_plans_accepts_json_lines(run, spark, tmp_path):
    body = json.dumps({"plan": {"itineraries": [{"legs": [{"mode": "WALK"}]}]}})
    response = {
        "request_id": 4,
        "fetched_at": "2019-05-14T02:00:00",
        "response_json": body,
    }
    write_files(tmp_path, {"in/answers_2019-05-13.jsonl": json.dumps(response)})
    run("flatten-plans --responses-dir OUT/in --output-dir OUT")
    legs_df = spark.read.parquet(f"{tmp_path}/planned_legs")
    assert values(legs_df, "service_date", "request_id", "leg_mode") == [
        (MONDAY, 4, "WALK")
    ]


def test_inference_job(run, assert_stored, spark, tmp_path, caplog):
    run(
        "infer-destinations --plans-dir IN/planned_legs.parquet --taps-dir IN/boardings.parquet"
        " --events-dir IN/stop_events.parquet --network-dir IN --output-dir OUT"
    )
    assert_stored("itineraries", "infer_destinations")
    assert_stored("match_rates", "inference_match_rates")
    key_cols = "service_date", "boarding_id", "itinerary_id", "card_num"
    legs_df = spark.read.parquet(f"{tmp_path}/legs")
    itineraries_df = spark.read.parquet(f"{tmp_path}/itineraries")
    assert values(legs_df.select(*key_cols).distinct()) == values(
        itineraries_df, *key_cols
    )
    assert legs_df.filter("from_stop_lat IS NOT NULL").count()
    assert (
        spark.read.parquet(f"{tmp_path}/date_mismatches")
        .filter("plan_date != tap_date")
        .count()
    )
    assert "dated differently" in caplog.text


def test_inferred_trips_are_exported_as_daily_csv(run, assert_stored, tmp_path):
    command = (
        "infer-destinations --plans-dir IN/planned_legs.parquet --taps-dir IN/boardings.parquet"
        " --events-dir IN/stop_events.parquet --network-dir IN --output-dir OUT --output-format csv"
    )
    assert "legs" in run(command)
    saturday_files = list_part_files(tmp_path / "legs/2019_05_11_legs_inf_trips.csv")
    run(f"{command} --start 2019-05-13")
    assert saturday_files and saturday_files < list_part_files(tmp_path)
    assert_stored("itineraries", "infer_destinations", daily.INFERRED_ITINERARIES)
    assert_stored("legs", "inferred_itinerary_legs", daily.INFERRED_LEGS)


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    card_nums = [
        "007",
        " a ",
        'x,"y"',
        "un\nix",
        "do\r\ns",
        "ma\rc",
        "␛n",
        "é漢",
        "\\",
        "#",
    ]
    rows = [
        {"boarding_id": 2**63 - 1 - n, "card_num": card_num}
        for n, card_num in enumerate(card_nums)
    ]
    dfs = (make_df(spark, schema, rows) for schema in (DESTINATIONS, DESTINATION_LEGS))
    handover.export_trips(*dfs, str(tmp_path))
    expected = sorted((row["boarding_id"], row["card_num"]) for row in rows)
    for name, loaded_df in zip(
        ("itineraries", "legs"), handover.load_trips(spark, str(tmp_path))
    ):
        buffers = (
            io.StringIO(part.read_bytes().decode(), "")
            for part in list_part_files(tmp_path / name)
        )
        records = (record for buffer in buffers for record in csv.DictReader(buffer))
        assert (
            sorted(
                (int(record["boarding_id"]), record["card_num"]) for record in records
            )
            == expected
        )
        assert values(loaded_df, "boarding_id", "card_num") == expected


@pytest.mark.parametrize(
    "layout", [{}, {"order": ["text"], "dialect": daily.Dialect()}]
)
def test_rows_are_counted_during_write(spark, tmp_path, layout):
    days = [date(1969, 12, 31) + timedelta(7 * week) for week in range(12)]
    df = make_df(
        spark, READING_SCHEMA, [(days[n % 12], "ab"[n < 30]) for n in range(1200)]
    )
    counter = build_value_counter("text", "abc")
    report_df = write_and_count(
        df.repartition(5), str(tmp_path), days, counter, **layout
    )
    assert not report_df.inputFiles()
    assert values(report_df) == [
        (day, 97 + n // 6, 3 - n // 6, 0) for n, day in enumerate(days)
    ]
    assert not write_and_count(
        df.filter("text = 'c'"), str(tmp_path), days[:1], **layout
    ).collect()


def test_retrieval_rerun_skips_requests_with_final_responses(
    run, assert_stored, spark, odd_dir, tmp_path
):
    command = (
        "retrieve-plans --input-dir IN/boardings.parquet --network-dir IN --output-dir OUT"
        f" --planner-url replay:{odd_dir}/planner_replies.parquet"
    )
    run(f"{command} --end 2019-05-11")
    report = run(command)
    assert all(
        word in report
        for word in ("good", "no_plan", "refused", "unavailable", "unsent")
    )
    assert_stored("planned_legs", "planned_legs_end_to_end", daily.RETRIEVED_LEGS)
    final_df = spark.read.parquet(f"{tmp_path}/answers").filter(
        "outcome != 'unavailable'"
    )
    assert (
        final_df.count()
        == final_df.select("service_date", "request_id").distinct().count()
    )
    assert spark.read.parquet(f"{tmp_path}/quarantine").count()


def test_fetch_tap_plans_is_idempotent(run, odd_dir, tmp_path):
    command = (
        "fetch-tap-plans --taps-dir IN/boardings.parquet --network-dir IN --output-dir OUT"
        f" --planner-url replay:{odd_dir}/planner_replies.parquet"
    )
    report = run(command)
    response_files = list_part_files(tmp_path)
    assert all(
        word in report for word in ("answered", "refused", "unavailable", "median_s")
    )
    assert sorted(run(command).split("\n")) == sorted(report.split("\n"))
    assert list_part_files(tmp_path) == response_files


def test_requests_from_stop_events(run, assert_stored, spark, tmp_path):
    command = "request-stop-plans --events-dir IN/stop_events.parquet --output-dir OUT"
    run(command)
    assert_stored("requests", "plan_requests_to_bus_positions")
    run(f"{command}/dated --point -7.2 -35.9 --travel-date 2019-04-03")
    assert (
        "&date=2019-04-03&num"
        in spark.read.parquet(f"{tmp_path}/dated/requests").first().url
    )


def test_pair_taps_output_is_readable_as_boardings(run, spark, odd_dir, tmp_path):
    raw_df = read_table(spark, odd_dir, "boardings").select(*daily.RAW_TAPS.schema)
    daily.export_daily(raw_df, f"{tmp_path}/raw", daily.RAW_TAPS)
    report = run(
        "pair-taps --taps-dir OUT/raw --events-dir IN/stop_events.parquet --network-dir IN"
        " --output-dir OUT/pairs"
    )
    pairs_df = read_daily(spark, f"{tmp_path}/pairs", daily.BOARDINGS).rows
    assert "unpaired" in report and pairs_df.count() == raw_df.distinct().count()


def test_every_shape_stop_is_placed_or_quarantined(run, spark, odd_dir, tmp_path):
    assert "unknown_shape" in run("place-stops --network-dir IN --output-dir OUT")
    placed_df = read_parquet(
        Location(spark, f"{tmp_path}/shape_stops/feed_id=a"), SHAPE_STOPS
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine").filter(
        "feed_id = 'a'"
    )
    shape_stops_df = read_table(spark, odd_dir, "shape_stops").distinct()
    assert placed_df.count() + quarantined_df.count() == shape_stops_df.count()


def test_transfer_job(run, assert_stored, spark, tmp_path):
    command = "report-transfers --matched-dir IN/matched_legs.parquet --output-dir OUT"
    run(f"{command} --end 2019-05-12")
    run(f"{command} --start 2019-05-12")
    assert_stored("transfers", "transfer_times")
    assert min(values(spark.read.parquet(f"{tmp_path}/outliers"), "longest_s")) > (
        6000,
    )
    assert spark.read.csv(f"{tmp_path}/summary", header=True).count() == 5


def test_isochrone_job(run, spark, tmp_path):
    run(
        "map-isochrones --places-file IN/places.parquet --events-dir IN/stop_events.parquet"
        " --network-dir IN --output-dir OUT --depart 2019-05-11T12:30 --cutoffs-mins 10 45"
    )
    stops_df = spark.read.csv(
        f"{tmp_path}/stops", header=True, multiLine=True, escape='"'
    )
    assert (
        set(values(stops_df, "band_mins")) == {("10",), ("45",)}
        and "stop_lat" in stops_df.columns
    )
    assert (
        values(spark.read.json(f"{tmp_path}/areas"), "geometry.type")
        == [("MultiPolygon",)] * 6
    )


@pytest.mark.parametrize(
    "job",
    [
        "sketch-riders --taps-dir IN/boardings.parquet",
        "sketch-travel-times --events-dir IN/stop_events.parquet",
    ],
)
def test_incremental_sketches_match_full_run(run, job):
    run(f"{job} --sketches-dir OUT/daily --end 2019-05-11")
    incremental_report = run(f"{job} --sketches-dir OUT/daily --start 2019-05-11")
    full_report = run(f"{job} --sketches-dir OUT/whole")
    assert sorted(incremental_report.splitlines()) == sorted(full_report.splitlines())


@pytest.mark.parametrize(
    ("job", "shown", "written"),
    [
        ("load-stop-events --events-dir IN/stop_events.parquet", "2019-05-13", ["."]),
        (
            "cluster-demand --taps-dir IN/boardings.parquet",
            "cluster_id",
            ["routes", "mean_profiles"],
        ),
        (
            "backtest-model --model ride-time --matched-dir IN/matched_legs.parquet"
            " --first-scored-day 2019-05-12",
            "timetable_error",
            ["model", "predictions", "errors"],
        ),
        (
            "follow-terminal-dwells --pings-dir IN/gps_pings.* --network-dir IN",
            "closest_m",
            ["stays"],
        ),
        (
            "match-paths --pings-dir IN/gps_pings.parquet --network-dir IN",
            "outliers",
            ["."],
        ),
        (
            "follow-distinct-events --events-dir IN/stop_events.*",
            "event_time",
            ["stop_events"],
        ),
        ("follow-fare-window --matched-dir IN/matched_legs.*", "late_pct", ["counts"]),
        (
            "follow-leg-departures --plans-dir IN/planned_legs.* --events-dir IN/stop_events.*",
            "delay_s",
            ["pairs"],
        ),
    ],
)
def test_jobs_write_output_tables(run, tmp_path, job, shown, written):
    assert shown in run(f"{job} --output-dir OUT")
    assert all(list_part_files(tmp_path / table) for table in written)


def test_fetched_plans_are_merged_into_leg_store(run, spark, tmp_path):
    response = {"plan": {"itineraries": [{"legs": [{"mode": "FERRY"}]}]}}
    requests_csv = "request_id,url\n-1,answer\n"
    write_files(
        tmp_path,
        {"answer": json.dumps(response), "requests/2019-05-13.csv": requests_csv},
    )
    run(
        "fetch-plans --requests-dir OUT/requests --responses-dir OUT/responses"
        f" --planner-url {tmp_path.as_uri()}"
    )
    run(
        "update-plans --archive-dir IN/planned_legs.parquet --responses-dir OUT/responses"
        " --store-dir OUT/store"
    )
    fetched_df = LegStore(spark, f"{tmp_path}/store").legs().filter("request_id = -1")
    assert values(fetched_df, "service_date", "leg_mode") == [(MONDAY, "FERRY")]


def test_failed_day_raises_and_rerun_retries_only_that_day(spark, tmp_path):
    input_row_counts = []

    def run_stage(texts: list[str]):
        def build(df):
            input_row_counts.append(df.count())
            return [
                df.selectExpr(
                    "service_date", "string(assert_true(text != 'bad')) AS text"
                )
            ]

        job = RestartableRun(spark, str(tmp_path))
        source = DailyInput(make_df(spark, READING_SCHEMA, zip(WEEK, texts)), WEEK)
        (output,) = job.stage(
            "check", {"readings": source}, {"checked": READING_SCHEMA}, build
        )
        job.finish()
        return output

    def read_progress(day: date) -> dict:
        return json.loads((tmp_path / f"_progress/check/{day}.json").read_text())

    with pytest.raises(FailedDaysError, match="check on 2019-05-15;"):
        run_stage(["ok", "ok", "bad", "ok"])
    assert [read_progress(day)["status"] for day in WEEK] == [
        "finished",
        "finished",
        "failed",
        "finished",
    ]

    stale_df = make_df(spark, READING_SCHEMA, [(WEEK[2], "left by a broken run")] * 2)
    write_daily_partitions(stale_df, tmp_path / "checked")
    input_row_counts.clear()
    assert values(run_stage(["ok"] * 4).rows) == [(day, None) for day in WEEK]
    assert input_row_counts == [1] and read_progress(WEEK[2]) == {
        "status": "finished",
        "rows": {"checked": 1},
    }
