"""End-to-end corpus pipeline tests, checking each stage against the previous stage's output."""

from collections import Counter

import pytest

import corpus_pipeline
from ridetrace.llm import bpe
from ridetrace.llm.frames import stored
from ridetrace.llm.queries import read
from tests.building import values
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, random_words


def collect_stage_results(spark, docs, data_dir: str) -> list:
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(stored(stage(spark, results[-1], data_dir), name))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results


def test_each_stage_applies_its_transformation(spark, small_dir, tokenizer):
    results = collect_stage_results(
        spark, read(spark, small_dir, "documents"), small_dir
    )
    stage_rows = [values(df, "doc_id", "text") for df in results[:-1]]
    raw, filtered, line_deduped, near_deduped, mixed = stage_rows
    labels = dict(values(read(spark, small_dir, "labels"), "doc_id", "quality"))
    passed_counts = Counter(labels.get(doc_id) for doc_id, _ in filtered)
    label_counts = Counter(labels.values())
    assert set(filtered) < set(raw)
    assert (
        passed_counts[1] >= 0.99 * label_counts[1]
        and passed_counts[0] <= 0.05 * label_counts[0]
    )

    assert (
        set(line_deduped) - set(filtered)
        and results[2].filter("n_chars != length(text)").isEmpty()
    )
    assert set(near_deduped) < set(line_deduped) and len(
        {text for _, text in near_deduped}
    ) == len(near_deduped)
    assert set(mixed) <= set(near_deduped) and max(Counter(mixed).values()) == 2
    word_counts = [
        sum(len(text.split()) for _, text in rows) for rows in (mixed, near_deduped)
    ]
    assert word_counts[0] == pytest.approx(1.5 * word_counts[1], rel=0.03)
    decoded = values(
        bpe.decode(results[-1], tokenizer, check_offsets=False), "doc_id", "decoded"
    )
    assert [(doc_id, text.decode()) for doc_id, text in decoded] == mixed


def test_all_stages_handle_edge_case_rows_and_column_name_conflicts(spark, tmp_path):
    empty_labels_df = spark.createDataFrame([], "doc_id bigint, quality int")
    empty_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    rows = [*EDGE_CASE_DOCUMENTS, (1, "\n".join(random_words(0, 30_000, 10**9)))]
    conflicting_columns = dict.fromkeys(
        ["score", "n_removed_lines", "copy", "doc", "row", "a.b"], "mine"
    )
    results = collect_stage_results(
        spark, documents(spark, rows, source=None, **conflicting_columns), str(tmp_path)
    )
    assert [result.count() for result in results[:4]] == [9, 9, 9, 6]
    assert results[4].subtract(results[0]).isEmpty()
    assert results[5].count() == results[4].count() == 9


def test_quality_filter_handles_edge_case_rows(spark, tiny_dir):
    docs = read(spark, tiny_dir, "documents")
    docs = docs.unionByName(
        documents(spark, EDGE_CASE_DOCUMENTS, score="mine"), allowMissingColumns=True
    )
    filtered_df = stored(
        corpus_pipeline.keep_good_documents(spark, docs, tiny_dir), "kept"
    )
    row_counts = Counter(values(filtered_df, "doc_id", "text"))
    assert filtered_df.columns == docs.columns and filtered_df.exceptAll(docs).isEmpty()
    assert 0 < filtered_df.count() < docs.count()
    assert len(
        {row_counts[row] for row in EDGE_CASE_DOCUMENTS[:3]}
    ) == 1 and row_counts[EDGE_CASE_DOCUMENTS[4]] in (0, 2)


def test_near_duplicate_is_dropped_or_stripped_of_shared_lines(spark):
    lines = [" ".join(random_words(seed, 60)) for seed in range(8)]
    every_line_edited = [f"{line} x" for line in lines]
    one_line_edited = [*lines[:7], "a new end"]
    texts = map("\n".join, [lines, every_line_edited, one_line_edited])
    line_deduped_df = corpus_pipeline.remove_repeated_lines(
        spark, documents(spark, [*enumerate(texts)]), ""
    )
    near_deduped_df = corpus_pipeline.keep_one_of_each_group(
        spark, stored(line_deduped_df, "cut"), ""
    )
    assert values(near_deduped_df) == [(0, "\n".join(lines)), (2, "a new end")]


def test_handles_empty_corpus(spark, tiny_dir, tmp_path):
    for name in ("documents", "labels"):
        read(spark, tiny_dir, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert "token_ids" in result.columns and not result.collect()
