"""Tests for the generic operators, checked against brute force on random rows with many ties."""

import math
import random
from collections import Counter
from datetime import date
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridetrace.operators import frames, graphs, statistics
from ridetrace.operators.groups import (
    Groups,
    sample_every_nth,
    find_skewed_groups,
    top_n_per_group,
)
from ridetrace.operators.proximity import join_within_radius
from ridetrace.operators.time_joins import AsOfJoin, band_join
from tests.building import MONDAY, time_at, make_df, settings, values

pytestmark = pytest.mark.usefixtures("as_at_scale")

KEYED_SCHEMA = {"key": "string", "id": "int", "value": "int"}
TIMED_SCHEMA = {"key": "string", "id": "int", "time": "timestamp_ntz"}


@pytest.fixture
def dice():
    return random.Random(7)


@pytest.fixture
def skewed(dice):
    """Return skewed rows, more than a third of which share one hot key."""
    keys = ["hot"] * 4 + list("abcdef")
    return [
        (dice.choice(keys), row_id, dice.randrange(50)) for row_id in range(0, 450, 3)
    ]


def reference_haversine_m(lat1, lon1, lat2, lon2):
    hav_lat, hav_lon = (
        math.sin(math.radians(angle) / 2) ** 2 for angle in (lat2 - lat1, lon2 - lon1)
    )
    haversine = (
        hav_lat + math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * hav_lon
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(haversine))


def test_find_skewed_groups_detects_only_hot_keys(spark, skewed):
    df = make_df(spark, KEYED_SCHEMA, skewed)
    skewed_groups = find_skewed_groups(df, ["key"])
    assert values(df.filter(skewed_groups.holds_row).select("key").distinct()) == [
        ("hot",)
    ]
    tasks_by_key = dict(
        values(df.select("key", skewed_groups.tasks.alias("tasks")).distinct())
    )
    assert tasks_by_key.pop("hot") == math.ceil(
        sum(row[0] == "hot" for row in skewed) / 25
    )
    assert set(tasks_by_key.values()) == {1}
    assert find_skewed_groups(df, ["id"]) is None


def test_find_skewed_groups_sizes_tasks_per_group_for_many_hot_keys(spark):
    groups_df = spark.range(2500).selectExpr("id", "IF(id = 0, 1000, 26) AS size")
    skewed_groups = find_skewed_groups(groups_df, ["id"], weight=F.col("size"))
    task_counts_df = (
        groups_df.filter(skewed_groups.holds_row)
        .groupBy(skewed_groups.tasks.alias("tasks"))
        .count()
    )
    assert values(task_counts_df) == [(2, 2499), (40, 1)]


def test_sliced_windows_match_unsliced_windows(spark, skewed):
    df = make_df(spark, KEYED_SCHEMA, skewed)
    order_by = ["id"]
    groups = Groups.measured(
        df, ["key"], *(F.expr(f"id DIV {size}") for size in (300, 10, 1))
    )
    assert len(groups.levels) == 2
    df = groups.with_row_number(df, order_by, "number")
    df = groups.with_running_sum(df, order_by, "value", "so_far")
    df = groups.with_least_later(df.checkpoint(), order_by, least="value")
    df = groups.with_previous(groups.with_next(df, order_by).checkpoint(), order_by)
    df = groups.with_totals(df, most=F.max("value"))

    expected = []
    for key in {row[0] for row in skewed}:
        ids, amounts = zip(*(row[1:] for row in skewed if row[0] == key))
        for index, row_id in enumerate(ids):
            neighbor_ids = [None, *ids, None][index : index + 3 : 2]
            min_following = min(amounts[index + 1 :], default=None)
            expected.append(
                (
                    row_id,
                    index + 1,
                    sum(amounts[: index + 1]),
                    min_following,
                    *neighbor_ids,
                    max(amounts),
                )
            )
    columns = "id", "number", "so_far", "least", "previous.id", "next.id", "most"
    assert values(df, *columns) == sorted(expected)


def test_skewed_group_is_spread_across_partitions(spark):
    df = spark.range(400_000).selectExpr(
        "'hot' AS key", "id", "sha1(string(id)) AS padding"
    )
    groups = Groups.measured(df, ["key"], F.expr("id DIV 1000"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = groups.with_row_number(df, ["id"], "number").checkpoint()
    assert numbered_df.filter("number != id + 1").isEmpty()
    assert (
        max(
            size
            for _, size in values(numbered_df.groupBy(F.spark_partition_id()).count())
        )
        < 1e5
    )


def test_top_n_per_group_and_sample_every_nth(spark, skewed):
    df = make_df(spark, KEYED_SCHEMA, skewed)
    by_key = [
        [row for row in skewed if row[0] == key]
        for key in sorted({r[0] for r in skewed})
    ]
    top_rows = [min(group, key=lambda row: (row[2], row[1])) for group in by_key]
    assert values(top_n_per_group(df, ["key"], ["value", "id"])) == top_rows
    sampled_df = sample_every_nth(
        df, Groups.all_sliced(["key"], F.expr("id DIV 40")), ["id"], 3
    )
    assert values(sampled_df, *KEYED_SCHEMA) == [
        row for group in by_key for row in group[::3]
    ]


def random_timed_rows(dice, num_rows):
    keys = ["hot", "hot", "a", "b", None]
    return [
        (dice.choice(keys), n, time_at("08:00", 50 * dice.randrange(40)))
        for n in range(num_rows)
    ]


def test_as_of_join(spark, dice):
    probes = [*random_timed_rows(dice, 60), ("alone", 60, time_at("08:00"))]
    entries = random_timed_rows(dice, 90)
    probes += [("hot", row_id, time_at("08:10")) for row_id in range(61, 100)]
    lookup_df = make_df(spark, TIMED_SCHEMA, entries)
    joined_df = AsOfJoin(["key"], lookup_df).around(
        make_df(spark, TIMED_SCHEMA, probes), "time", lookup_df, "time"
    )

    expected = []
    for key, row_id, time in probes:
        candidates = [
            (entry[2], entry[1]) for entry in entries if key and entry[0] == key
        ]
        earlier = max(
            (entry for entry in candidates if entry[0] <= time), default=(None, None)
        )
        later = min(
            (entry for entry in candidates if entry[0] > time), default=(None, None)
        )
        expected.append((row_id, earlier[1], later[1]))
    assert values(joined_df, "id", "earlier.id", "later.id") == expected


def test_band_join_bounds_are_exclusive(spark, dice):
    left = random_timed_rows(dice, 40)
    right = random_timed_rows(dice, 40)
    right_df = make_df(spark, TIMED_SCHEMA, right).toDF("key", "other", "other_time")
    pairs_df = band_join(
        make_df(spark, TIMED_SCHEMA, left),
        right_df,
        ["key"],
        ("time", "other_time"),
        300,
    )
    assert values(pairs_df, "id", "other") == [
        (a[1], b[1])
        for a, b in product(left, right)
        if a[0] and a[0] == b[0] and abs(a[2] - b[2]).total_seconds() < 300
    ]


def test_radius_join_handles_pole_antimeridian_and_equator(spark, dice):
    coords = [(89.99, dice.uniform(-180, 180)) for _ in range(30)]
    coords += [
        (dice.gauss(60, 0.01), dice.choice([-1, 1]) * 179.995) for _ in range(30)
    ]
    coords += [(dice.gauss(0, 0.01), dice.gauss(0, 0.01)) for _ in range(60)]
    points = [(point_id, *coord) for point_id, coord in enumerate(coords)]
    left_df = make_df(
        spark, {"id": "int", "lat": "double", "lon": "double"}, [*points, (-1, None, 0)]
    )
    pairs_df = join_within_radius(
        left_df, ("lat", "lon"), left_df.toDF("other", "y", "x"), ("y", "x"), 1000
    )
    assert values(pairs_df, "id", "other") == [
        (a[0], b[0])
        for a, b in product(points, points)
        if reference_haversine_m(*a[1:], *b[1:]) <= 1000
    ]


@pytest.mark.parametrize("kind", ["bigint", "double"])
def test_describe(spark, dice, kind):
    numbers = [
        dice.randrange(-50, 50) * (1 if kind == "bigint" else 0.37) for _ in range(102)
    ]
    rows = [*((None, number) for number in numbers), ("lone", 7), ("lone", None)]
    df = make_df(spark, {"g": "string", "x": kind}, rows)
    summary_df = statistics.describe(df, "x", ["g"], total=True)

    def expected_stats(sample):
        stddev = np.std(sample, ddof=1) if len(sample) > 1 else None
        quantiles = np.quantile(sample, [0, 0.25, 0.5, 0.75, 1])
        return pytest.approx((len(sample), np.mean(sample), stddev, *quantiles))

    samples = numbers, [*numbers, 7], [7]
    assert [row[2:] for row in values(summary_df)] == list(map(expected_stats, samples))


def make_value_counts(spark, numbers):
    rows = [("all", *pair) for pair in Counter(numbers).items()]
    return make_df(spark, {"g": "string", "value": "bigint", "weight": "bigint"}, rows)


@pytest.mark.parametrize("numbers", [[0, 10, 10, 29, 30, 100], [4, 4]])
def test_histogram(spark, numbers):
    frequencies, edges = np.histogram(numbers)
    histogram_df = statistics.histogram(make_value_counts(spark, numbers), ["g"])
    expected = np.column_stack([edges[:-1], edges[1:], frequencies])
    assert np.array(
        values(histogram_df, "lower", "upper", "frequency")
    ) == pytest.approx(expected)


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    box_df = statistics.box_stats(
        make_value_counts(spark, [-6, 9, 10, 12, 15, 17, 20, 21, 35]), ["g"]
    )
    stats = values(box_df, "q1", "q3", "low_whisker", "high_whisker", "outliers")
    assert stats == [(10, 20, 9, 35, 1)]


def test_density_integrates_to_one(spark, dice):
    numbers = [round(dice.gauss(50, 10)) for _ in range(200)]
    density_df = statistics.density(
        make_value_counts(spark, numbers), ["g"], points=200
    )
    positions, densities = zip(*values(density_df, "position", "density"))
    assert sum(densities) * (positions[1] - positions[0]) == pytest.approx(1)
    assert statistics.density(make_value_counts(spark, [3, 3]), ["g"]).isEmpty()


def test_connected_components_of_chain_star_and_isolated_node(spark):
    edges = (
        [(1, n, n + 1) for n in range(40)]
        + [(2, 99, n) for n in range(5, 35)]
        + [(2, 0, 0)]
    )
    edges_df = make_df(
        spark, {"day": "int", "node": "bigint", "other": "bigint"}, edges
    )
    nodes_df = edges_df.selectExpr(
        "day", "explode(array(node, other)) AS node"
    ).distinct()
    components_df = graphs.connected_components(nodes_df, edges_df, ["day"])
    sizes = Counter(values(components_df, "day", "component", "size"))
    assert sizes == {(1, 0, 41): 41, (2, 5, 31): 31, (2, 0, 1): 1}


def test_hop_counts_along_a_chain(spark):
    memberships = [(n + offset, n) for n in range(5) for offset in (0, 1)] + [(9, 9)]
    hops_df = graphs.compute_hop_counts(
        make_df(spark, {"node": "int", "hub": "int"}, memberships)
    )
    assert values(hops_df) == [
        (a, b, abs(a - b)) for a, b in product(range(6), repeat=2) if a != b
    ]


def test_page_rank_with_dangling_nodes_and_self_loops(spark):
    weights = np.array([[1, 2, 0, 0], [0, 0, 3, 1], [1, 0, 0, 0], [0, 0, 0, 0]])
    edges = [
        (a, b, int(weights[a, b]))
        for a, b in product(range(4), repeat=2)
        if weights[a, b]
    ]
    edges_df = make_df(
        spark, {"source": "int", "target": "int", "weight": "bigint"}, edges
    )
    transitions = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    scores = np.full(4, 0.25)
    for _ in range(7):
        scores = 0.15 / 4 + 0.85 * scores @ (
            transitions / transitions.sum(axis=1, keepdims=True)
        )
    _, outflows, actual_scores = zip(*values(graphs.page_rank(edges_df, passes=7)))
    assert outflows == (3, 4, 1, 0)
    assert actual_scores == pytest.approx(scores, rel=1e-12)


def test_day_filters(spark):
    dates_df = make_df(
        spark,
        {"service_date": "date"},
        [(date(2019, 5, day),) for day in range(10, 15)],
    )
    days = frames.collect_service_days(
        frames.exclude_weekdays(frames.filter_date_range(dates_df, None, MONDAY))
    )
    assert [day.day for day in days] == [10, 11, 13]
    assert frames.collect_service_days(
        frames.filter_date_range(dates_df, MONDAY, MONDAY)
    ) == [MONDAY]


def test_with_prefix_is_idempotent(spark):
    prefixed_df = frames.with_prefix(
        make_df(spark, KEYED_SCHEMA, []), "o_", keep=["key"]
    )
    assert frames.with_prefix(prefixed_df, "o_", keep=["key"]).columns == [
        "key",
        "o_id",
        "o_value",
    ]
    assert frames.select_prefix(prefixed_df, "o_").columns == ["id", "value"]
