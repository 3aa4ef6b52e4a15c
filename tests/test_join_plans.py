"""Tests for bucketing, Bloom filters, grid joins and label tables.

Each must return the same rows as a plain join while shuffling less data.
"""

import random
import re

import pytest
from pyspark.sql import functions as F

from ridetrace import catalog, schemas
from ridetrace.matching import rides
from ridetrace.operators import bloom
from ridetrace.operators.buckets import materialize_bucketed
from ridetrace.operators.grid import grid_join, get_max_group_sizes
from ridetrace.operators.groups import SKEW_THRESHOLD_CONF_KEY
from ridetrace.operators.labels import BestLabels
from ridetrace.operators.time_joins import AsOfJoin
from tests.building import MONDAY, time_at, make_df, settings, values
from tests.comparing import (
    find_operators,
    get_physical_plan,
    collect_operator_metrics,
    stored_frames,
)

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    with settings(spark, NO_BROADCAST_SETTINGS):
        yield


def get_shuffled_columns(*dfs) -> list[list[str]]:
    exchanges = (node for df in dfs for node in find_operators(df, "ShuffleExchange"))
    return [list(node.schema().fieldNames()) for node in exchanges]


@pytest.mark.parametrize("in_place", [False, True])
def test_bucketed_table_joins_without_shuffle_and_leaves_catalog_unchanged(
    spark, in_place
):
    tables_before = spark.catalog.listTables()
    df = spark.range(100).selectExpr("id % 10 AS key", "id AS wide")
    with stored_frames(spark) as dfs:
        bucketed_df = materialize_bucketed(df, ["key"], in_place=in_place)
    assert get_shuffled_columns(*dfs) == ([] if in_place else [df.columns])
    assert spark.catalog.listTables() == tables_before
    totals_df = (
        bucketed_df.join(spark.range(3).toDF("key"), "key").groupBy("key").sum("wide")
    )
    assert values(totals_df) == [(0, 450), (1, 460), (2, 470)]
    assert get_shuffled_columns(totals_df) == [["key"]]


@pytest.mark.parametrize("name", ["inferred_itinerary_legs"])
def test_bucketed_journey_steps_are_not_reshuffled_or_hash_joined(
    spark, tiny_dir, name
):
    with stored_frames(spark) as dfs:
        dfs.append(catalog.queries()[name](spark, tiny_dir))
    _, *downstream_dfs = dfs
    assert not [
        columns
        for columns in get_shuffled_columns(*downstream_dfs)
        if "steps" in columns
    ]
    assert not [df for df in dfs if "ShuffledHashJoin" in get_physical_plan(df)]
    assert "Bucketed: true" in get_physical_plan(dfs[-1])


@pytest.mark.parametrize(
    ("words", "most_strangers"), [("1", 19_000), ("256", 300), ("1048576", 0)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, words, most_strangers):
    df = spark.range(20_000).selectExpr("id", "nullif(id, 0) AS key", "'x' AS kind")
    keys_df = spark.range(1000).selectExpr("'x' AS kind", "int(nullif(id, 0)) AS key")
    with settings(spark, {bloom.NUM_WORDS_CONF_KEY: words}):
        filtered_df = bloom.apply_bloom_filter(df, keys_df)
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 1000)", "count_if(id >= 1000)"
    ).first()
    assert (
        filtered_df.columns == df.columns
        and true_positives == 1000
        and false_positives <= most_strangers
    )
    assert max(collect_operator_metrics(filtered_df, "BroadcastExchange")) <= int(words)


def passages(spark, num_rows: int, stop_id_expr: str, bus_code_expr: str):
    return spark.range(num_rows).selectExpr(
        f"DATE '{MONDAY}' AS service_date",
        f"{stop_id_expr} AS stop_id",
        f"{bus_code_expr} AS bus_code",
        "1 AS trip_num",
        "'010' AS route",
        f"TIMESTAMP_NTZ '{MONDAY} 08:00:00' + CAST(id AS interval second) AS event_time",
    )


def make_single_leg_df(spark):
    leg = {
        "from_stop_id": 1,
        "to_stop_id": 2,
        "sch_start": time_at("08:00"),
        "sch_end": time_at("09:00"),
    }
    return make_df(spark, schemas.MATCHED_LEGS, [leg], route="010").drop(
        *rides.RIDE_COLUMNS
    )


def test_events_matching_no_leg_are_filtered_before_shuffle(spark):
    events_df = passages(spark, 5000, "id % 100", "string(id DIV 100)")
    nearest_df = rides.with_nearest_ride(make_single_leg_df(spark), events_df)
    assert values(nearest_df, "ride.bus_code", "ride.obs_end") == [
        ("0", time_at("08:00:02"))
    ]
    assert (
        max(
            collect_operator_metrics(
                nearest_df, "ShuffleExchange", "shuffleRecordsWritten"
            )
        )
        == 100
    )


def test_skewed_bus_code_is_spread_across_partitions(spark):
    events_df = passages(
        spark, 1800, "id % 2 + 1", "IF(id < 600, 'shared', string(id DIV 2))"
    )
    with settings(spark, {SKEW_THRESHOLD_CONF_KEY: "50"}):
        rides_df = rides.all_rides(
            make_single_leg_df(spark),
            rides.StopLookup(make_single_leg_df(spark), events_df),
        )
    assert rides_df.count() == rides_df.distinct().count() == 300 * 301 // 2 + 600
    partitions_df = rides_df.select(F.spark_partition_id().alias("task"), "bus_code")
    row_counts = [
        count
        for _, count in values(
            partitions_df.filter("bus_code = 'shared'").groupBy("task").count()
        )
    ]
    assert len(row_counts) > 5 and max(row_counts) < sum(row_counts) / 3


def test_grid_join_matches_plain_join_with_skew_on_either_side(spark):
    def make_keyed_df(value_col: str, rows_per_key: dict):
        rows = [
            (key, i % 97) for key, size in rows_per_key.items() for i in range(size)
        ]
        return make_df(spark, {"key": "string", value_col: "int"}, rows)

    left_df = make_keyed_df(
        "one", {"both": 120, "left": 300, "right": 2, "cold": 3, "lone": 99, None: 80}
    )
    right_df = make_keyed_df(
        "other", {"both": 90, "left": 1, "right": 200, "cold": 4, None: 80}
    )
    assert get_max_group_sizes(
        left_df.select("key"), right_df.select("key"), right_df.limit(0)
    ) == [300, 200, 0]
    assert "_band" not in get_physical_plan(grid_join(left_df, right_df, ["key"]))
    with settings(spark, {SKEW_THRESHOLD_CONF_KEY: "25"}):
        joined_df = grid_join(left_df, right_df, ["key"])
    assert "_band" in get_physical_plan(joined_df) and values(joined_df) == values(
        left_df.join(right_df, "key")
    )


@pytest.mark.parametrize("crowd_rows", ["10", "200000"])
def test_as_of_join_returns_all_entries_at_previous_and_next_timestamps(
    spark, crowd_rows
):
    rng = random.Random(0)
    schema = {"key": "int", "time": "timestamp_ntz", "name": "int"}
    entries = [
        (n % 2, time_at("08:00", 400 * rng.randrange(9)), rng.randrange(4))
        for n in range(60)
    ]
    probes = [(n % 3, time_at("08:00", 200 * (n - 2)), n) for n in range(22)]

    def get_expected_entries(key: int, agg_func, predicate) -> list[tuple]:
        times = [
            time
            for entry_key, time, _ in entries
            if entry_key == key and predicate(time)
        ]
        return sorted(
            {row[1:] for row in entries if times and row[:2] == (key, agg_func(times))}
        )

    with settings(spark, {SKEW_THRESHOLD_CONF_KEY: crowd_rows}):
        entries_df = make_df(spark, schema, entries)
        as_of_join = AsOfJoin(["key"], entries_df)
        actual = as_of_join.all_around(
            make_df(spark, schema, probes), "time", entries_df, "time"
        ).collect()
    assert len(actual) == len(probes)
    for key, time, _, earlier, later in actual:
        assert sorted(earlier) == get_expected_entries(key, max, time.__ge__)
        assert sorted(later) == get_expected_entries(key, min, time.__lt__)


def test_label_merge_keeps_improvements_without_shuffling_existing_labels(spark):
    schema = {"key": "int", "cost": "bigint", "via": "int"}
    with stored_frames(spark) as dfs, BestLabels(spark, ["key"], "cost") as labels:
        first_df = labels.merge(
            make_df(spark, schema, [(1, 9, 10), (1, 5, 11), (2, -3, 12), (3, 7, 13)])
        )
        second_df = labels.merge(
            make_df(spark, schema, [(1, 5, 20), (2, -4, 21), (3, 8, 22), (4, 1, 23)])
        )
        assert labels.merge(make_df(spark, schema, [(2, -4, 30)])) is None
        all_labels_df = labels.read()
    assert values(first_df) == [
        (1, 5, 11, None, 1),
        (2, -3, 12, None, 1),
        (3, 7, 13, None, 1),
    ]
    assert values(second_df) == [(2, -4, 21, -3, 2), (4, 1, 23, None, 2)]
    assert all_labels_df.count() == 5
    (join,) = find_operators(dfs[-1], "SortMergeJoin")
    assert re.findall("Exchange|Bucketed: true", join.right().toString()) == [
        "Bucketed: true"
    ]
