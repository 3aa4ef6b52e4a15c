"""Tests for models and sketches, evaluated on held-out days or against exact results."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridetrace import specs
from ridetrace.models import delay, demand_clusters, late_transfer, queries, ride_time
from ridetrace.ridership import demand
from ridetrace.ridership.queries import approx_distinct_riders
from ridetrace.schemas import BOARDINGS, MATCHED_LEGS
from ridetrace.service import runs
from ridetrace.service.queries import approx_travel_time_quantiles
from ridetrace.sources.tables import read_table
from tests.building import MONDAY, time_at, make_df, values
from tests.comparing import run_sql


def test_ride_time_model_beats_timetable_on_held_out_day(spark, small_dir):
    scored_df = queries.predict_ride_time(spark, small_dir)
    errors = ride_time.errors(scored_df).first()
    assert errors.rides >= 500
    assert errors.model_error <= 0.95 * errors.timetable_error


def test_late_transfer_model_beats_base_rate_on_held_out_day(
    spark, small_dir, tmp_path
):
    scored_df = late_transfer.backtest(
        read_table(spark, small_dir, "matched_legs"), MONDAY, tmp_path
    )
    errors = spark.read.json(f"{tmp_path}/errors").first()
    assert (
        errors.transfers
        == scored_df.where("late_probability BETWEEN 0 AND 1").count()
        >= 200
    )
    assert errors.model_error <= 0.9 * errors.constant_error


@pytest.mark.parametrize(
    ("model", "prediction"),
    [(ride_time, "predicted_mins"), (late_transfer, "late_probability")],
)
def test_held_out_observations_do_not_leak_into_predictions(
    spark, odd_dir, tmp_path, model, prediction
):
    matched_df = read_table(spark, odd_dir, "matched_legs")
    shifted_cols = {
        name: F.expr(
            f"IF(service_date < '{MONDAY}', {name}, {name} + INTERVAL {hours} HOURS)"
        )
        for name, hours in (("obs_start", 1), ("obs_end", 2))
    }
    baseline_df, shifted_df = (
        model.backtest(df, MONDAY, f"{tmp_path}/{run}")
        for run, df in enumerate(
            [matched_df, matched_df.withColumns(shifted_cols).repartition(5)]
        )
    )
    key_cols = baseline_df.columns[:4]
    assert values(baseline_df, *key_cols, prediction) == values(
        shifted_df, *key_cols, prediction
    )
    assert all(0 < value < np.inf for (value,) in values(baseline_df, prediction))


@pytest.mark.parametrize(
    ("model", "expected"),
    [(ride_time, [0.5, 0.5]), (late_transfer, [pytest.approx(0.5)])],
)
def test_models_fall_back_to_defaults_without_training_data(
    spark, tmp_path, model, expected
):
    rows = [
        {"leg_id": 1, "obs_start": time_at("08:00")},
        {"leg_id": 2, "obs_start": time_at("09:00")},
    ]
    plan = {
        "request_id": 1,
        "itinerary_id": 1,
        "sch_start": time_at("08:00"),
        "sch_end": time_at("07:00"),
    }
    matched_df = make_df(spark, MATCHED_LEGS, rows, leg_mode="BUS", **plan)
    assert [
        row[-1] for row in model.backtest(matched_df, MONDAY, tmp_path).collect()
    ] == expected


@pytest.mark.parametrize("days", ["true", "weekday(service_date) IN (0, 1)"])
def test_regression_matches_least_squares_even_with_collinear_features(
    spark, odd_dir, days
):
    matched_df = read_table(spark, odd_dir, "matched_legs").where(days)
    rides = (
        matched_df.where("leg_mode = 'BUS' AND obs_end > obs_start")
        .distinct()
        .collect()
    )
    features = np.array(
        [
            [
                1,
                (ride.obs_start - ride.sch_start).total_seconds() / 60,
                (ride.sch_end - ride.sch_start).total_seconds() / 60,
                6 <= ride.sch_start.hour <= 8 or 16 <= ride.sch_start.hour <= 18,
                ride.service_date.weekday() >= 5,
            ]
            for ride in rides
        ]
    )
    delays = np.array(
        [(ride.obs_end - ride.sch_end).total_seconds() / 60 for ride in rides]
    )
    expected = features @ np.linalg.lstsq(features, delays)[0]

    fit = {row.term: row for row in delay.delay_regression(matched_df).collect()}
    assert features @ [
        fit[term].coefficient for term in delay.REGRESSION_TERMS
    ] == pytest.approx(expected)
    assert fit["peak"].rides == len(rides)
    assert fit["peak"].r_squared == pytest.approx(
        1 - np.var(delays - expected) / np.var(delays)
    )


def test_regression_returns_no_rows_for_empty_input(spark):
    assert delay.delay_regression(make_df(spark, MATCHED_LEGS, [])).isEmpty()


def make_taps(spark, hours_by_route):
    taps = [(route, hour) for route, hours in hours_by_route.items() for hour in hours]
    rows = [
        {
            "o_boarding_id": boarding_id,
            "o_route": route,
            "o_boarding_time": time_at(f"{hour:02}:00"),
        }
        for boarding_id, (route, hour) in enumerate(taps)
    ]
    return make_df(spark, BOARDINGS, rows + rows[:3])


def test_clustering_recovers_synthetic_clusters_deterministically(spark, tmp_path):
    rng = random.Random(3)
    hour_patterns = [[6, 7], [12, 13], [17, 18], list(range(5, 23))]
    hours = {
        f"{label}-{n}": rng.choices(hour_patterns[label], k=60)
        for label in range(4)
        for n in range(9)
    }
    taps_df = make_taps(spark, {**hours, None: [3]})
    assignments = values(demand_clusters.cluster_routes(taps_df, f"{tmp_path}/means"))
    assert len({(route[0], cluster) for route, _, _, cluster, _ in assignments}) == 4
    assert {row[3] for row in assignments} == {0, 1, 2, 3}

    profiles = {
        route: np.bincount(route_hours, minlength=24) / 60
        for route, route_hours in hours.items()
    }
    for route, count, peak_hour, _, distance in assignments:
        centroid = np.mean(
            [profiles[other] for other in profiles if other[0] == route[0]], axis=0
        )
        assert (count, peak_hour) == (60, profiles[route].argmax())
        assert distance == pytest.approx(np.linalg.norm(profiles[route] - centroid))
    assert values(spark.read.parquet(f"{tmp_path}/means"), "routes") == [(9,)] * 4
    rerun_df = demand_clusters.cluster_routes(
        taps_df.repartition(3), f"{tmp_path}/again"
    )
    assert values(rerun_df, "route", "cluster_id") == [
        (row[0], row[3]) for row in assignments
    ]


@pytest.mark.parametrize(
    ("hours", "groups"),
    [
        ({}, 0),
        ({"a": [7], "b": [7, 7]}, 1),
        ({"a": [7], "b": [7], "c": [8], "d": [7, 8]}, 3),
    ],
)
def test_few_distinct_profiles_get_one_cluster_each(spark, tmp_path, hours, groups):
    clustered_df = demand_clusters.cluster_routes(
        make_taps(spark, hours), f"{tmp_path}/means"
    )
    assert sorted(set(values(clustered_df, "cluster_id", "distance"))) == [
        (n, 0) for n in range(groups)
    ]


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_approx_distinct_riders_is_close_to_exact_count(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_sql = """
        SELECT o_route, service_date, count(*) AS taps, count(DISTINCT card_num) AS riders
        FROM (SELECT DISTINCT * FROM boardings WHERE card_num IS NOT NULL AND o_route IS NOT NULL)
        GROUP BY CUBE (o_route, service_date)
        ORDER BY o_route NULLS FIRST, service_date NULLS FIRST"""
    assert values(approx_distinct_riders(spark, data_dir)) == [
        (*key, pytest.approx(riders, rel=0.05, abs=2))
        for *key, riders in map(dict.values, run_sql(data_dir, exact_sql).to_pylist())
    ]


def test_card_is_counted_once_across_routes_and_days(spark):
    taps_df = spark.range(300_000).selectExpr(
        "id AS o_boarding_id",
        "date_add('2019-05-13', int(id % 7)) AS service_date",
        "string(id % 3) AS o_route",
        "string(id % 100003) AS card_num",
    )
    grand_total = values(
        demand.estimate_distinct_riders(demand.build_daily_rider_sketches(taps_df))
    )[0]
    assert grand_total == (None, None, 300_000, pytest.approx(100_003, rel=0.05))


def assert_within_rank_error(summary, seconds):
    assert summary.hops == len(seconds)
    for name, quantile in runs.HOP_QUANTILES.items():
        assert np.mean(seconds < summary[name]) <= quantile + 0.01
        assert np.mean(seconds <= summary[name]) >= quantile - 0.01


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_hop_quantiles_are_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    hops = run_sql(data_dir, specs.build_query("hops")).to_pandas()
    estimates = approx_travel_time_quantiles(spark, data_dir).collect()
    summaries = {row.shape_id: row for row in estimates}
    assert summaries.keys() == {None, *hops.shape_id}
    for shape_id, shape_hops in [(None, hops), *hops.groupby("shape_id")]:
        assert_within_rank_error(summaries[shape_id], shape_hops.hop_s)
