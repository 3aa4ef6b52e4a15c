"""Tests for plan requests, the planner client and the leg store, using synthetic responses."""

import json
import subprocess
import sys
import uuid
from collections import Counter
from datetime import date
from pathlib import Path
from urllib.error import HTTPError

from pyspark import cloudpickle
from pyspark.sql import functions as F

from ridetrace import schemas, specs
from ridetrace.planning import client, legs, queries, requests, responses
from ridetrace.planning.leg_store import LegStore
from ridetrace.sources.day_tables import DailyTable
from ridetrace.sources.storage import Location
from ridetrace.sources.tables import read_table, read_tables
from tests.building import MONDAY, time_at, make_df, values
from tests.comparing import assert_matches_spec, assert_same_rows, run_sql


def test_place_requests_have_distinct_ids(spark, odd_dir):
    actual = queries.plan_requests_to_places(spark, odd_dir).toArrow()
    expected = run_sql(odd_dir, specs.build_query("unnumbered_place_requests"))
    assert_same_rows(actual.drop_columns("request_id"), expected)
    assert len(actual["request_id"].drop_null().unique()) == actual.num_rows


def test_place_requests_cover_every_place_in_a_long_list(spark):
    stop_event = {
        "stop_id": 1,
        "shape_lat": 1.0,
        "shape_lon": 2.0,
        "event_time": time_at("08:00"),
    }
    places_df = make_df(
        spark, schemas.PLACES, [(n, "place", n / 100, 0.0) for n in range(600)]
    )
    requests_df = requests.build_place_requests(
        make_df(spark, schemas.STOP_EVENTS, [stop_event] * 2), places_df, [1]
    )
    assert values(requests_df, "place_id") == [(n,) for n in range(600)]


def test_request_just_after_midnight_departs_on_previous_day(spark):
    events_df = make_df(
        spark, schemas.STOP_EVENTS, [{"gps_lat": -7.2, "gps_lon": -35.0}]
    )
    origin = (F.lit(-7.123456), F.lit(-35.9))
    time = F.expr("TIMESTAMP_NTZ '2019-05-13 00:01:00'")
    requests_df = requests.with_request(
        events_df, origin, ("gps_lat", "gps_lon"), time, F.lit("town"), 100
    )
    assert requests_df.first().url == (
        "routers/town/plan?fromPlace=-7.123456,-35.900000&toPlace=-7.200000,-35.000000"
        "&mode=TRANSIT,WALK&date=2019-05-12&time=23:59:00&numItineraries=100"
        "&maxWalkingDistance=1000"
    )


def test_parse_responses_requires_exactly_one_complete_json_value(spark):
    empty = '{"plan": {"itineraries": []}}'
    statuses = {
        f" {empty}\n": "good",
        '{"error": {"id": 404}}': "no_plan",
        '{"plan": {"itineraries": {"legs": []}}}': "no_plan",
        "[1]": "no_plan",
        **dict.fromkeys(
            [empty[:-1], empty + "}", empty + empty, empty + "x"], "unreadable"
        ),
        **dict.fromkeys([empty.replace('"', "'"), "", "<html>", None], "unreadable"),
        **dict.fromkeys(
            [empty + ',"x":1', empty + ',"is_whole":true} <html>'], "unreadable"
        ),
        **dict.fromkeys(
            [f"{empty},{empty}", f'{empty},{{"seal":"0"}}] x'], "unreadable"
        ),
        empty + "]": "unreadable",
        empty[:-1] + ', "x": 1, "x": 2}': "good",
    }
    rows = [{"request_id": n, "response_json": body} for n, body in enumerate(statuses)]
    parsed_df = responses.parse_responses(make_df(spark, schemas.PLAN_RESPONSES, rows))
    assert values(parsed_df, "request_id", "status") == list(
        enumerate(statuses.values())
    )


def test_malformed_array_element_does_not_drop_siblings(spark):
    walk = {"mode": "WALK"}
    bus = {"mode": "BUS", "from": [1], "to": {"stopId": "1:5"}}
    plans = [
        [{"legs": [walk, 5, bus]}],
        [7, {"legs": "none"}, [], {"legs": [bus]}, None],
    ]
    bodies = (
        json.dumps({"plan": {"itineraries": itineraries}}) for itineraries in plans
    )
    rows = [{"request_id": n, "response_json": body} for n, body in enumerate(bodies)]
    legs_df = responses.flatten_responses(make_df(spark, schemas.PLAN_RESPONSES, rows))
    assert values(
        legs_df, "request_id", "itinerary_id", "leg_id", "leg_mode", "to_stop_id"
    ) == [
        (0, 1, 1, "WALK", None),
        (0, 1, 2, None, None),
        (0, 1, 3, "BUS", 5),
        (1, 4, 1, "BUS", 5),
    ]


def test_builds_fixed_origin_and_fixed_date_requests(spark):
    coords = {"shape_lat": 1.0, "shape_lon": 2.0, "gps_lat": 1.5, "gps_lon": 2.5}
    rows = [{"stop_id": 9, "event_time": time_at("08:00")}] * 2 + [{"stop_id": 3}]
    events_df = make_df(spark, schemas.STOP_EVENTS, rows, **coords)
    url = "routers/default/plan?fromPlace={}&toPlace={}&mode=TRANSIT,WALK&{}"
    url += "&maxWalkingDistance=1000"
    stop = "1.000000,2.000000"
    point = "-7.000000,-35.000000"
    bus = "1.500000,2.500000"
    timed_url = url.format(
        point, bus, "date=2019-05-13&time=07:58:00&numItineraries=500"
    )
    fixed_origin_df = requests.build_position_requests(events_df, [-7, -35])
    assert values(fixed_origin_df, "request_id", "url") == [(1, timed_url)]
    fixed_date_df = requests.build_fixed_date_requests(
        events_df, [-7, -35], date(2019, 4, 3)
    )
    untimed_url = url.format(stop, point, "date=2019-04-03&numItineraries=100")
    assert values(fixed_date_df, "request_id", "stop_id", "url") == [
        (1, 3, untimed_url),
        (2, 9, untimed_url),
    ]


def test_fixed_point_defaults_to_first_place(spark, odd_dir):
    from_place_df = queries.plan_requests_from_fixed_origin(spark, odd_dir)
    expected = run_sql(
        odd_dir, specs.build_query("plan_requests_to_bus_positions")
    ).num_rows
    assert (
        from_place_df.filter("url LIKE '%fromPlace=-5.100000,-38.200000&%'").count()
        == expected
    )
    to_place_df = queries.plan_requests_on_fixed_date(spark, odd_dir)
    assert (
        to_place_df.filter("url LIKE '%toPlace=-5.100000,-38.200000&%'").count()
        == 4 * 8
    )


def test_dedupe_ignores_how_legs_are_split_into_tables(spark, odd_dir):
    planned_df = read_table(spark, odd_dir, "planned_legs")
    later_df = planned_df.filter("itinerary_id > 1").select(planned_df.columns[::-1])
    deduped_df = legs.dedupe_legs(later_df, planned_df.filter("itinerary_id <= 2"))
    assert_matches_spec(deduped_df, "dedupe_planned_legs", odd_dir)


def test_leg_store_merge_handles_duplicate_and_out_of_order_batches(
    spark, tmp_path, odd_dir
):
    archive_df, responses_df = read_tables(
        spark, odd_dir, "planned_legs", "plan_responses"
    )
    for day in (14, 13, 14):
        store = LegStore(spark, str(tmp_path))
        store.create(archive_df)
        store.merge(responses_df.filter(f"day(fetched_at) = {day}"))
    assert_matches_spec(store.legs(), "upsert_planned_legs", odd_dir)
    valid_count = run_sql(odd_dir, specs.build_query("good_answers")).num_rows
    assert (
        store.quarantine.read().count() == responses_df.distinct().count() - valid_count
    )


def test_empty_response_deletes_legs_without_rewriting_other_partitions(
    spark, tmp_path
):
    other_day = date(2019, 5, 9)
    archive_rows = [{"request_id": 1}, {"request_id": 1, "service_date": other_day}]
    store = LegStore(spark, str(tmp_path))
    store.create(
        make_df(spark, schemas.PLANNED_LEGS, archive_rows, itinerary_id=1, leg_id=1)
    )
    files_before = sorted((tmp_path / "legs" / f"service_date={other_day}").iterdir())
    response = (1, MONDAY, time_at("23:00"), 0.1, '{"plan": {"itineraries": []}}')
    store.merge(make_df(spark, schemas.PLAN_RESPONSES, [response]))
    assert values(store.legs(), "service_date") == [(other_day,)]
    assert (
        sorted((tmp_path / "legs" / f"service_date={other_day}").iterdir())
        == files_before
    )


def test_fetch_resumes_after_outage_without_duplicate_requests(spark, tmp_path):
    served_dir = tmp_path / "served"
    served_dir.mkdir()

    def make_planner(capacity: int) -> client.PlannerClient:
        def get(url: str) -> str:
            if len(list(served_dir.iterdir())) >= capacity:
                raise ConnectionRefusedError
            (served_dir / uuid.uuid4().hex).write_text(url)
            return json.dumps({"asked": url})

        return client.PlannerClient("base/", get, connections=2, backoff_s=0)

    rows = [(MONDAY, request_id, f"plan/{request_id}") for request_id in range(60)] + [
        (MONDAY, 60, None)
    ]
    requests_df = make_df(spark, schemas.PLAN_REQUESTS, rows + rows[:5])
    response_table = DailyTable(
        Location(spark, str(tmp_path / "responses")), schemas.PLAN_ANSWERS
    )
    assert (
        client.fetch_plans(requests_df, response_table, make_planner(capacity=25)) == 60
    )
    assert (
        client.fetch_plans(requests_df, response_table, make_planner(capacity=999)) == 0
    )
    assert (
        0
        < client.fetch_plans(
            requests_df, response_table, make_planner(999), retry_unavailable=True
        )
        <= 35
    )
    assert (
        client.fetch_plans(
            requests_df, response_table, make_planner(999), retry_unavailable=True
        )
        == 0
    )

    urls = [f"base/plan/{request_id}" for request_id in range(60)]
    assert Counter(map(Path.read_text, served_dir.iterdir())) == Counter(urls)
    actual = values(
        response_table.read().filter("latency_s >= 0"), "request_id", "response_json"
    )
    assert actual == [
        (request_id, json.dumps({"asked": url})) for request_id, url in enumerate(urls)
    ]


def test_identical_urls_are_fetched_once_across_days_and_runs(spark, tmp_path):
    def get(url: str) -> str:
        (tmp_path / f"call-{uuid.uuid4().hex}").touch()
        return url

    response_table = DailyTable(
        Location(spark, str(tmp_path / "answers")), schemas.PLAN_ANSWERS
    )
    rows = [
        (date(2019, 5, day), request_id, "same")
        for day in (9, 11, 13)
        for request_id in (1, 2)
    ]
    for batch in rows[:4], rows[3:]:
        requests_df = make_df(spark, schemas.PLAN_REQUESTS, batch)
        client.fetch_plans(
            requests_df, response_table, client.PlannerClient("base", get)
        )
    assert len(list(tmp_path.glob("call-*"))) == 1
    actual = values(response_table.read(), *schemas.PLAN_REQUESTS, "response_json")
    assert actual == [(*row, "base/same") for row in rows]


def test_refused_requests_do_not_block_later_days(spark, tmp_path):
    def get(url: str) -> str:
        if "refused" in url:
            raise HTTPError(url, 404, "Not Found", {}, None)
        return "{}"

    days = {"refused": date(2019, 5, 11), "good": MONDAY}
    rows = [
        (day, n, f"{prefix}/{n}") for prefix, day in days.items() for n in range(1000)
    ]
    requests_df = make_df(spark, schemas.PLAN_REQUESTS, rows)
    planner = client.PlannerClient("base", get)
    response_table = DailyTable(Location(spark, str(tmp_path)), schemas.PLAN_ANSWERS)
    assert [
        client.fetch_plans(requests_df, response_table, planner) for _ in range(2)
    ] == [2000, 0]
    outcome_counts_df = (
        response_table.read()
        .groupBy("outcome", "http_status", "attempts", "response_json")
        .count()
    )
    assert values(outcome_counts_df) == [
        ("answered", 200, 1, "{}", 1000),
        ("refused", 404, 1, None, 1000),
    ]


def test_stopped_run_resumes_with_unattempted_requests(spark, tmp_path):
    replies = [(n, str(n), 503, 1.0, None) for n in range(400)]
    planner = client.ReplayPlannerClient(
        make_df(spark, schemas.PLANNER_REPLIES, replies)
    )
    requests_df = make_df(
        spark, schemas.PLAN_REQUESTS, [(MONDAY, n, str(n)) for n in range(400)]
    )
    response_table = DailyTable(Location(spark, str(tmp_path)), schemas.PLAN_ANSWERS)
    for _ in range(2):
        client.fetch_plans(requests_df, response_table, planner, stop_after_s=0)
    attempted_ids = values(response_table.read(), "request_id")
    assert 100 < len(attempted_ids) == len(set(attempted_ids)) < 400


def test_replay_stops_at_first_non_retryable_response(spark, odd_dir):
    responses_df = queries.fetch_plans(spark, odd_dir)
    expected = run_sql(odd_dir, specs.build_query("replayed_answers")).drop_columns(
        "fetched_at"
    )
    answered_df = responses_df.filter("outcome = 'answered'").select(
        *expected.column_names
    )
    assert_same_rows(answered_df.toArrow(), expected)
    requests_df = queries.plan_requests_from_taps(spark, odd_dir)
    assert values(responses_df, *schemas.PLAN_REQUESTS) == values(
        requests_df, *schemas.PLAN_REQUESTS
    )
    assert set(values(responses_df.filter("url IS NULL"), "outcome", "attempts")) == {
        ("unavailable", 0)
    }
    assert set(values(responses_df, "outcome")) == {
        ("answered",),
        ("refused",),
        ("unavailable",),
    }


def test_request_is_retried_after_transient_failure():
    outcomes = iter(
        [TimeoutError(), HTTPError("plan", 503, "Unavailable", {}, None), "{}"]
    )

    def get(url: str) -> str:
        if isinstance(outcome := next(outcomes), Exception):
            raise outcome
        return outcome

    assert client.PlannerClient("base", get, backoff_s=0).ask("plan")[2] == "{}"


def test_default_transport_reads_url(tmp_path):
    (tmp_path / "plan").write_text('{"name": "Praça"}', encoding="utf-8")
    planner = client.PlannerClient(tmp_path.as_uri(), backoff_s=0)
    assert planner.ask("plan")[2] == '{"name": "Praça"}'
    assert planner.ask("absent")[1:] == (None, None, None, 3)


def test_planner_client_unpickles_without_ridetrace_installed():
    unpickle_script = "import pickle, sys; sys.modules['ridetrace'] = None; pickle.load(sys.stdin.buffer)"
    payload = cloudpickle.dumps(client.PlannerClient("base"))
    subprocess.run([sys.executable, "-c", unpickle_script], input=payload, check=True)
