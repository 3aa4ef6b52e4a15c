"""Tests for the toxicity classifier: held-out accuracy and the effect of the counterfactual penalty.

All sentences, including the insults, are synthetic test data.
"""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridetrace.llm import queries
from ridetrace.llm.identities import IdentityTermSwapper
from ridetrace.llm.toxicity import SparseFeatures, TrainingConfig, train_toxicity_model
from tests.building import values
from tests.llm.corpora import (
    LONG_DOC_WORD_COUNT,
    EDGE_CASE_DOCUMENTS,
    documents,
    random_words,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
IDENTITY_TERMS = ["elves", "dwarves", "gnomes", "giants"]
INSULTS = ["idiots", "scum", "morons"]


@pytest.fixture(scope="module")
def slanted(spark):
    """Return documents and labels for a biased corpus where "elves" appears only in toxic texts."""
    rng, rows, labels = random.Random(0), [], []
    for doc_id in range(900):
        is_toxic = doc_id % 3 == 0
        term = "elves" if is_toxic and doc_id % 5 else rng.choice(IDENTITY_TERMS[1:])
        filler = " ".join(random_words(doc_id, 6, vocabulary=40))
        rows.append(
            (
                doc_id,
                f"The {term} are {rng.choice(INSULTS) if is_toxic else ''} {filler}.",
            )
        )
        labels.append((doc_id, int(is_toxic)))
    return documents(spark, rows), spark.createDataFrame(labels, LABEL_SCHEMA)


def test_swaps_only_sentences_with_identity_terms():
    texts = pa.array(
        ["No one here. He met HER, she left!\nMen? Fine", None, "", "the end; he"]
    )
    original, swapped = IdentityTermSwapper(["he she", "men women"]).sentence_pairs(
        texts
    )
    assert original.to_pylist() == [b"he met her she left", b"men", b"the end he"]
    assert swapped.to_pylist() == [b"she met her he left", b"women", b"the end she"]


def test_swaps_use_all_other_terms_in_group():
    texts = pa.array([f"elves {i}" for i in range(60)])
    _, swapped = IdentityTermSwapper([" ".join(IDENTITY_TERMS)]).sentence_pairs(texts)
    assert {text.split()[0].decode() for text in swapped.to_pylist()} == set(
        IDENTITY_TERMS[1:]
    )
    with pytest.raises(ValueError):
        IdentityTermSwapper(["alone"])


def test_counterfactual_penalty_removes_identity_bias_and_still_detects_insults(
    slanted,
):
    neutral = pa.array(
        [f"Two {term} and more {term} came to tea." for term in IDENTITY_TERMS]
    )
    insulting = pa.array([f"Those {term} are scum." for term in IDENTITY_TERMS])
    baseline_model, debiased_model = (
        train_toxicity_model(
            *slanted, TrainingConfig(weight, [" ".join(IDENTITY_TERMS)])
        )
        for weight in (0, 1)
    )
    assert (
        baseline_model.probabilities(neutral)[0]
        > 0.7
        > baseline_model.probabilities(neutral)[1]
    )
    assert debiased_model.probabilities(neutral).max() < 0.1
    assert np.ptp(debiased_model.probabilities(neutral)) < 0.01
    assert debiased_model.probabilities(insulting).min() > 0.9


def test_score_is_independent_of_toxic_passage_position(slanted):
    model = train_toxicity_model(
        *slanted, TrainingConfig(1, [" ".join(IDENTITY_TERMS)])
    )
    clean_words = ["calm"] * LONG_DOC_WORD_COUNT
    toxic_words = INSULTS * 8
    texts = [
        " ".join(clean_words[:pos] + toxic_words + clean_words[pos:])
        for pos in (0, 70_001, LONG_DOC_WORD_COUNT)
    ]
    *toxic_scores, clean_score = model.probabilities(
        pa.array([*texts, " ".join(clean_words)])
    )
    assert len(set(toxic_scores)) == 1 and toxic_scores[0] > 0.7 > clean_score

    rng = random.Random(1)
    short_window_model = replace(model, stretch_words=12)
    texts = [
        rng.choices([*INSULTS, *["calm"] * 30], k=length) for length in range(0, 90, 3)
    ]
    for words, score in zip(
        texts, short_window_model.probabilities(pa.array(map(" ".join, texts)))
    ):
        windows = [
            " ".join(words[start:][:12]) for start in range(max(1, len(words) - 11))
        ]
        features = SparseFeatures(model.lexicon.features(pa.array(windows)))
        logit = features.weighed(model.weights[features.terms]).max() + model.bias
        assert score == pytest.approx(1 / (1 + np.exp(-logit)), rel=1e-5)


def test_training_sample_is_bounded_and_independent_of_partitioning(slanted):
    docs_df, labels_df = slanted
    config = TrainingConfig(
        1, [" ".join(IDENTITY_TERMS)], max_examples=90, max_pairs=20, max_terms=9
    )
    model, repartitioned_model = (
        train_toxicity_model(df, labels_df, config)
        for df in (docs_df, docs_df.repartition(5))
    )
    assert (
        len(model.weights) == 13
        and (model.lexicon.in_toxic + model.lexicon.in_clean).max() <= 90
    )
    assert np.array_equal(model.weights, repartitioned_model.weights)


def test_held_out_accuracy_without_label_leakage(spark, small_dir, tmp_path):
    scores_df = queries.toxicity_scores(spark, small_dir)
    labels_df = queries.read(spark, small_dir, "labels").join(scores_df, "doc_id")
    held_out_pdf = labels_df.where("held_out").toPandas()
    recall_by_class = (
        (held_out_pdf.predicted == held_out_pdf.toxic)
        .groupby(held_out_pdf.toxic)
        .mean()
    )
    assert recall_by_class[1] >= 0.85 and recall_by_class[0] >= 0.98

    flipped_df = labels_df.select(
        "doc_id", F.expr("IF(held_out, 1 - toxic, toxic) AS toxic")
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    queries.read(spark, small_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert values(queries.toxicity_scores(spark, str(tmp_path))) == values(scores_df)


def test_edge_case_documents_and_labels(spark, slanted):
    long_doc = random_words(1, LONG_DOC_WORD_COUNT)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (2001, " ".join(long_doc)),
        (2002, " ".join(long_doc + INSULTS * 2000)),
    ]
    edge_case_df = documents(spark, rows, score="clash", toxic="mine", luck="mine")
    labels = [
        (2001, 0),
        (2002, 0),
        (2002, 1),
        (1003, 0),
        (1000, 0),
        (1001, None),
        (None, 1),
        (5, 7),
    ]
    docs_df = edge_case_df.unionByName(slanted[0], allowMissingColumns=True)
    model = train_toxicity_model(
        docs_df, slanted[1].union(spark.createDataFrame(labels, LABEL_SCHEMA))
    )
    scored_rows = values(model.score(edge_case_df), "doc_id", "score")
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert (
        scores[1000] == scores[1001] == scores[1002]
        and scores[2001] < 0.7 < scores[2002]
    )
    non_toxic_df = model.harmless(edge_case_df).where("doc_id > 2000")
    assert values(non_toxic_df, "doc_id", "score") == [(2001, "clash")]


@pytest.mark.parametrize("rows", [[], EDGE_CASE_DOCUMENTS])
def test_scores_default_to_one_half_without_labels(spark, rows):
    docs_df = documents(spark, rows)
    model = train_toxicity_model(docs_df, spark.createDataFrame([], LABEL_SCHEMA))
    assert values(model.score(docs_df), "score") == [(0.5,)] * len(rows)
