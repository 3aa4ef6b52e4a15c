"""Tests for the shared join, running total and connected components helpers, against brute force."""

import random
import re
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridetrace.llm.components import connected_components
from ridetrace.llm.frames import (
    salted_join,
    stored,
    stores_only_its_result,
    filter_duplicate_keys,
    with_running_total,
)
from ridetrace.llm.words import WORD_PATTERN, TokenizedTexts
from ridetrace.sources.storage import Location
from tests.building import values
from tests.llm.corpora import brute_force_components

TEXT_FRAGMENTS = [
    "a",
    "b",
    "é",
    "\x00",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    " ",
    "seven77",
    "x" * 30,
]


@given(st.lists(st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)))
def test_tokenizer_matches_regex_and_hashes_without_collisions(texts):
    tokenized = TokenizedTexts(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [re.findall(WORD_PATTERN, text or "") for text in texts]
    actual = [word.decode() for word in tokenized.strings().to_pylist()]
    assert actual == [word for words in expected for word in words]
    assert tokenized.counts.tolist() == [len(words) for words in expected]
    hashes = tokenized.hashes().tolist()
    assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))


def test_step_cleans_up_only_its_own_intermediate_tables(spark):
    input_df = stored(spark.range(5), "given")
    intermediate_dfs = []

    @stores_only_its_result
    def duplicate_rows(df):
        intermediate_dfs.append(stored(df.union(df), "twice"))
        return intermediate_dfs[0]

    def files_exist(df) -> bool:
        return all(Location(spark, path).exists() for path in df.inputFiles())

    assert duplicate_rows(input_df).count() == 10
    assert files_exist(input_df) and not files_exist(intermediate_dfs[0])


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(9000).selectExpr("id", "IF(id < 8000, 0, id DIV 2) AS key")
    lookup_df = spark.range(4100).selectExpr("id AS key", "-id AS fact")
    joined_df = salted_join(skewed_df, lookup_df, "key", spread_by="id", how="left")
    assert joined_df.filter("fact = -key").count() == 8200
    partition_sizes = [
        size for _, size in values(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 7000


def test_filter_duplicate_keys_handles_hot_and_regular_keys(spark):
    df = spark.range(900).selectExpr(
        "id", "IF(id < 300, 0, IF(id < 600, id DIV 2, id)) AS key"
    )
    actual = values(filter_duplicate_keys(df, "key", first=F.min("id")), "id", "first")
    assert actual == [(n, 0 if n < 300 else n // 2 * 2) for n in range(600)]


def test_running_total_spans_range_partitions_and_handles_null_groups(spark):
    df = spark.range(300).selectExpr("id", "IF(id < 250, NULL, 'small') AS kind")
    totals = values(
        with_running_total(df, "id", ["kind"], ["id"], "test"), "id", "running_total"
    )
    assert [total for _, total in totals] == [
        *accumulate(range(250)),
        *accumulate(range(250, 300)),
    ]


@pytest.mark.parametrize("size", [0, 400])
def test_connected_components_on_chain_star_and_random_graphs(spark, size):
    rng = random.Random(1)
    chain = rng.sample(range(size), size)
    edges = [*zip(chain, chain[1:]), *((5000, 4000 + leaf) for leaf in range(size))]
    edges += [tuple(rng.sample(range(-2 * size, 0), 2)) for _ in range(size)]
    edges_df = spark.createDataFrame(edges, "one bigint, other bigint")
    components_df = connected_components(
        edges_df.selectExpr("struct(one AS id) AS node", "struct(other AS id) AS other")
    )
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    assert values(components_df, "node.id", "root.id") == sorted(expected.items())
