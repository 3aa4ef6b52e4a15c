"""Tests for source mixing: hand-computed targets and systematic sampling guarantees."""

import math
import random
from collections import Counter

import pytest

from ridetrace.llm import frames, queries
from ridetrace.llm.mixing import mix, named_weights, plan_mix, cyclic_weights
from tests.building import settings, values
from tests.comparing import (
    find_operators,
    get_physical_plan,
    stored_frames,
    stored_plans,
)
from tests.llm.corpora import LONG_DOC_WORD_COUNT, EDGE_CASE_DOCUMENTS, documents


def make_sized_documents(spark, sizes_by_source: dict, **extra_columns):
    """Build documents from a mapping of source to per-document word counts."""
    pairs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    rows = [(doc_id, "word " * size) for doc_id, (_, size) in enumerate(pairs)]
    return documents(
        spark, rows, source=[source for source, _ in pairs], **extra_columns
    )


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    # In code point order, the weights are B=3, a=1, é=2, 漢=3 and null=1. Of the 1500-word budget,
    # 漢 gets none and B is capped at 200. Redistributing the excess pushes é over its cap of 600,
    # and the remaining 700 words are split evenly between a and null.
    sizes = {"a": [300], "B": [100], None: [300], "é": [100, 200], "漢": [0]}
    plan = plan_mix(
        make_sized_documents(spark, sizes),
        cyclic_weights([3, 1, 2]),
        budget=1.5,
        max_repeats=2,
    )
    targets = values(plan.select("source", "source_size", "target").distinct())
    assert targets == [
        (None, 300, 350),
        ("B", 100, 200),
        ("a", 300, 350),
        ("é", 300, 600),
        ("漢", 0, 0),
    ]


def test_each_source_is_within_one_document_of_its_target(spark):
    rng = random.Random(0)
    doc_counts = {"hot": 900, "up": 60, "full": 9, "unwanted": 9}
    sizes = {
        name: [int(rng.paretovariate(1.5) * 5) for _ in range(n)]
        for name, n in doc_counts.items()
    }
    docs = make_sized_documents(spark, sizes)
    weights = named_weights({"hot": 4, "up": 1, "full": 5})
    plan = plan_mix(docs, weights, budget=0.6, max_repeats=3)
    for source, group in plan.toPandas().groupby("source"):
        target = group.target.iloc[0]
        rate = (group.target / group.source_size).iloc[0]
        assert abs((group["size"] * group.copies).sum() - target) < max(sizes[source])
        assert set(group.copies) <= {math.floor(rate), math.ceil(rate)} and rate <= 3
        assert abs(group.copies.sum() - rate * len(group)) < 1
    assert values(plan_mix(docs.repartition(7), weights, 0.6, 3)) == values(plan)
    assert values(plan_mix(docs, weights, 0.6, 3, seed=1)) != values(plan)


def test_copy_counts_match_sequential_systematic_sampling(spark):
    sizes = {"big": random.Random(0).sample(range(1, 400), 150), "small": range(1, 60)}
    plan = plan_mix(
        make_sized_documents(spark, sizes),
        named_weights({"big": 3, "small": 1}),
        budget=0.37,
    )
    for _, group in plan.toPandas().sort_values("size").groupby("source"):
        rate = (group.target / group.source_size).iloc[0]

        def sample_from_offset(position: float) -> list[int]:
            copies = []
            for _ in range(len(group)):
                copies.append(math.floor(position + rate) - math.floor(position))
                position += rate
            return copies

        # The sample only changes at offsets where a document boundary falls on an integer.
        offsets = (-rate * i % 1 + 1e-7 for i in range(len(group) + 1))
        assert group.copies.tolist() in map(sample_from_offset, offsets)


def test_edge_case_rows_get_planned_copy_counts(spark):
    rows = [*EDGE_CASE_DOCUMENTS, (1, "word " * LONG_DOC_WORD_COUNT)]
    sources = ["a", None] * 2 + ["a"] * 4 + ["long"]
    docs = documents(
        spark, rows, source=sources, size="mine", copies="mine", copy="clash"
    )
    weights = named_weights({None: 1}, default=1)
    mixed_df = mix(docs, weights, budget=9, max_repeats=2)
    assert mixed_df.columns == docs.columns
    expected = Counter((*row, "mine", copy) for row in rows for copy in (1, 2))
    assert Counter(values(mixed_df, "doc_id", "text", "copies", "copy")) == expected


def test_multi_block_input_matches_plan_without_shuffling_text(spark, monkeypatch):
    monkeypatch.setattr(frames, "_BLOCK_ROWS", 16)
    docs = spark.range(0, 300, numPartitions=3).selectExpr(
        "id AS doc_id", "repeat('word ', id % 23) AS text", "string(id % 2) AS source"
    )
    weights = named_weights({"0": 3, "1": 1})
    no_broadcast_settings = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, no_broadcast_settings), stored_frames(spark) as captured_dfs:
        captured_dfs.append(mixed_df := mix(docs, weights))
        exchanges = [
            node for df in captured_dfs for node in find_operators(df, "Exchange")
        ]
    assert exchanges and not [
        node for node in exchanges if "text" in node.schema().toDDL()
    ]
    planned_copies = values(plan_mix(docs, weights), "doc_id", "copies")
    assert {copies for _, copies in planned_copies} == {0, 1, 2}
    expected = [
        (doc_id, copy + 1)
        for doc_id, copies in planned_copies
        for copy in range(copies)
    ]
    assert values(mixed_df, "doc_id", "copy") == expected


def test_handles_empty_input(spark):
    assert not mix(make_sized_documents(spark, {}), cyclic_weights([1])).collect()


def test_mixes_sample_documents_without_python_operators(spark, tiny_dir):
    with stored_plans(spark) as plans:
        mixed_df = queries.source_mix(spark, tiny_dir)
    plan_text = "".join([*sum(plans.values(), []), get_physical_plan(mixed_df)])
    assert not any(
        keyword in plan_text for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )
    result = mixed_df.toPandas()
    assert len(result) == queries.read(spark, tiny_dir, "documents").count()
    assert result.groupby("source").target.first().sum() == pytest.approx(
        1.5 * result["size"].sum()
    )
    assert (result.taken <= 2 * result["size"]).all()
