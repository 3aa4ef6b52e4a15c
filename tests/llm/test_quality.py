"""Tests for the quality classifier's components and its accuracy on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridetrace.llm import queries
from ridetrace.llm.quality import fit_network, fit_temperature, train_quality_model
from ridetrace.llm.random_indexing import learn_word_vectors
from ridetrace.llm.training import named_views
from tests.building import values
from tests.llm.corpora import (
    LONG_DOC_WORD_COUNT,
    EDGE_CASE_DOCUMENTS,
    documents,
    random_words,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_words_with_same_context_get_same_vector(spark):
    texts = ["the cat sleeps", "the dog sleeps", "a big ship", "big ship sails"] * 3
    docs = documents(spark, list(enumerate(texts)))
    vectors = learn_word_vectors(docs)
    words = documents(spark, list(enumerate(["cat", "dog", "ship"]))).toArrow()["text"]
    cat, dog, ship = vectors.pool(words.combine_chunks())[:, : vectors.features // 2]
    assert cat @ dog == pytest.approx(1) and abs(cat @ ship) < 0.6
    assert np.array_equal(vectors.table, learn_word_vectors(docs.repartition(5)).table)


def test_scores_match_word_by_word_forward_pass(spark):
    # No word repeats consecutively, so each has the same vectors in isolation as in its document.
    texts = [list(dict.fromkeys(random_words(seed, 30, 200))) for seed in range(40)]
    texts = [[word + "!" * (n % 2) for word in words] for n, words in enumerate(texts)]
    docs = documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    )
    labels_df = spark.createDataFrame(
        [(doc_id, 1 - doc_id % 2) for doc_id in range(30)], LABEL_SCHEMA
    )
    model = train_quality_model(docs, labels_df)
    expected = []
    network = model.network
    layers = named_views(model.network.weights, model.network.shapes)
    for words in texts:
        pooled = sum(model.vectors.pool(pa.array([word]))[0] for word in words) / len(
            words
        )
        preactivations = (pooled - network.centre) / network.spread @ layers[
            "hidden"
        ] + layers["hidden_bias"]
        logit = sum(
            max(unit, 0) * weight
            for unit, weight in zip(preactivations, layers["output"])
        )
        expected.append(
            1 / (1 + np.exp(-(logit + layers["output_bias"][0]) / network.temperature))
        )
    scores = [score for _, score in values(model.score(docs), "doc_id", "score")]
    assert scores == pytest.approx(expected, abs=1e-5)


def test_hidden_layer_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).standard_normal((1500, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(int)
    network = fit_network(points[:1000], labels[:1000], hidden=16, seed=0)
    assert (
        (network.probabilities(points[1000:]) >= 0.5) == labels[1000:]
    ).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_held_out_accuracy_and_calibration(spark, small_dir):
    scores_df = queries.quality_scores(spark, small_dir)
    labels_df = queries.read(spark, small_dir, "labels")
    held_out = scores_df.where("held_out").join(labels_df, "doc_id").toPandas()
    recall_by_class = (
        (held_out.predicted == held_out.quality).groupby(held_out.quality).mean()
    )
    assert recall_by_class[1] >= 0.98 and recall_by_class[0] >= 0.9
    assert ((held_out.score - held_out.quality) ** 2).mean() < 0.02


def test_held_out_labels_do_not_leak_into_scores(spark, tiny_dir, tmp_path):
    scores_df = queries.quality_scores(spark, tiny_dir)
    labels_df = queries.read(spark, tiny_dir, "labels").join(scores_df, "doc_id")
    flipped_df = labels_df.withColumn(
        "quality", F.expr("IF(held_out, 1 - quality, quality)")
    )
    flipped_df.select("doc_id", "quality").write.parquet(f"{tmp_path}/labels.parquet")
    queries.read(spark, tiny_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rescored_df = queries.quality_scores(spark, str(tmp_path))
    assert np.array(values(rescored_df)) == pytest.approx(
        np.array(values(scores_df)), abs=1e-6
    )


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, " ".join(random_words(1, LONG_DOC_WORD_COUNT))),
        (2, "JUNK!! " * 50),
    ]
    docs = documents(spark, rows, score="clash", quality="mine", features="mine")
    labels = [
        (1, 1),
        (2, 0),
        (2, 1),
        (1003, 1),
        (1000, None),
        (None, 0),
        (1004, 7),
        (99, 0),
    ]
    model = train_quality_model(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    scored_rows = values(model.score(docs), "doc_id", "score")
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert scores[1000] == scores[1001] == scores[1002] and scores[2] < 0.5 < scores[1]
    assert values(model.accepted(docs).where("doc_id < 9"), "doc_id", "score") == [
        (1, "clash")
    ]


@pytest.mark.parametrize("rows", [[], EDGE_CASE_DOCUMENTS])
def test_scores_default_to_one_half_without_labels(spark, rows):
    docs = documents(spark, rows)
    model = train_quality_model(docs, spark.createDataFrame([], LABEL_SCHEMA))
    assert values(model.score(docs), "score") == [(0.5,)] * len(rows)
