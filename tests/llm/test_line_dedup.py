"""Tests for content-defined chunking and line deduplication against a naive reference."""

import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa

from ridetrace.llm import line_dedup, queries
from ridetrace.llm.line_dedup import find_chunk_starts, remove_repeated_chunks
from ridetrace.llm.words import to_byte_buffer, span_hashes
from tests.building import values
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, random_words


def lines(seed: int, count: int) -> list[str]:
    return random_words(seed, count, 10**9)


def split_into_chunks(doc_lines: list[str]) -> list[tuple[str, ...]]:
    data, offsets = to_byte_buffer(pa.array(doc_lines))
    hashes = span_hashes(data, offsets[:-1], np.diff(offsets))
    starts = find_chunk_starts(
        hashes, np.zeros(len(doc_lines), int), window=2, radius=1, max_lines=32
    )
    return [
        tuple(doc_lines[start:end])
        for start, end in pairwise([*starts, len(doc_lines)])
    ]


def reference_line_dedup(texts: list[list[str]]) -> list[tuple[int, str, int]]:
    """Return (index, deduplicated text, removed line count) per text, comparing lines directly."""
    first_seen, results = {}, []
    for doc_id, doc_lines in enumerate(texts):
        removed = set()
        for start, last in pairwise(
            i for i, line in enumerate(doc_lines) if line.strip()
        ):
            if first_seen.setdefault(
                tuple(doc_lines[start : last + 1]), (doc_id, last)
            ) < (doc_id, start):
                removed.update(range(start, last + 1))
        remaining_lines = [line for i, line in enumerate(doc_lines) if i not in removed]
        results.append((doc_id, "\n".join(remaining_lines), len(removed)))
    return results


def make_numbered_documents(spark, texts: list[list[str]]):
    return documents(
        spark,
        [(doc_id, "\n".join(doc_lines)) for doc_id, doc_lines in enumerate(texts)],
    )


def test_inserting_a_line_changes_only_nearby_chunks():
    block = lines(0, 300)
    before = split_into_chunks(block)
    after = split_into_chunks(block[:150] + ["new"] + block[150:])
    assert min(map(len, before)) >= 2 and 80 < len(before) < 120
    assert len(set(before) - set(after)) <= 3


def test_keeps_only_first_occurrence_of_each_chunk(spark):
    footer = lines(0, 20)
    texts = [lines(n, n) + footer + lines(100 + n, n % 3) for n in range(1, 25)]
    texts += [texts[3], lines(50, 12) * 3, ["same"] * 100, lines(51, 30_000) + footer]
    expected = [(*row, "mine") for row in reference_line_dedup(texts)]
    rows = [(doc_id, "\n".join(doc_lines)) for doc_id, doc_lines in enumerate(texts)]
    docs = documents(spark, rows[::-1], n_removed_lines="clash", spans="mine")
    assert values(remove_repeated_chunks(docs)) == expected
    assert (
        expected[0][2] == 0
        and all(row[2] >= 10 for row in expected[1:])
        and not expected[24][1]
    )


def test_removes_short_duplicate_blocks_regardless_of_context(spark):
    blocks = [lines(size, size) for size in range(2, 6)]
    texts = list(blocks)
    expected = [(n, "\n".join(block), 0) for n, block in enumerate(blocks)]
    for doc_id, (block, head_len, tail_len) in enumerate(
        product(blocks, range(5), range(5)), len(texts)
    ):
        head = lines(1000 + doc_id, head_len)
        tail = lines(2000 + doc_id, tail_len)
        texts.append(head + block + tail)
        expected.append((doc_id, "\n".join(head + tail), len(block)))
    assert (
        values(remove_repeated_chunks(make_numbered_documents(spark, texts)))
        == expected
    )


def test_removes_overlapping_duplicates_regardless_of_chunking(spark):
    choices = random.Random(0).choices
    line_pool = [*lines(0, 20), "", " "]
    texts = [choices(line_pool, k=doc_id % 25) for doc_id in range(150)]
    docs = make_numbered_documents(spark, texts)
    expected = reference_line_dedup(texts)
    assert values(remove_repeated_chunks(docs)) == expected
    assert (
        values(remove_repeated_chunks(docs, window=3, radius=2, max_lines=3))
        == expected
    )


def test_run_of_identical_lines_keeps_only_first_pair(spark):
    texts, expected_texts = [], []
    for count, has_context in product([2, 3, 4, 5, 6, 31, 33, 58, 64, 65], [0, 1]):
        line, *context = lines(len(texts), 1 + 2 * has_context)
        texts.append(context[:1] + [line] * count + context[1:])
        expected_texts.append(
            context[:1] + [line] * (2 if count >= 4 else count) + context[1:]
        )
        texts.append([line] * 3)
        expected_texts.append([])
    assert values(remove_repeated_chunks(make_numbered_documents(spark, texts))) == [
        (doc_id, "\n".join(remaining_lines), len(doc_lines) - len(remaining_lines))
        for doc_id, (doc_lines, remaining_lines) in enumerate(
            zip(texts, expected_texts)
        )
    ]


def test_edge_case_rows_and_single_lines_are_unchanged(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "one line"),
        (2, "one line"),
        (3, "\n\n\n"),
        (4, "\n\n\n"),
    ]
    docs = documents(spark, rows)
    assert values(remove_repeated_chunks(docs)) == [(*row, 0) for row in values(docs)]
    assert not remove_repeated_chunks(documents(spark, [])).collect()


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(
        line_dedup, "span_hashes", lambda _, starts, __: np.ones(len(starts), "u8")
    )
    rows = [(1, "a\nb"), (2, "c\nd"), (3, "a\n\nb"), (4, "\nc\nd\n"), (None, "a\nb")]
    assert values(remove_repeated_chunks(documents(spark, rows))) == [
        (None, "", 2),
        (1, "a\nb", 0),
        (2, "c\nd", 0),
        (3, "a\n\nb", 0),
        (4, "\n", 2),
    ]


def test_sample_documents_match_reference(spark, tiny_dir):
    input_rows = values(queries.read(spark, tiny_dir, "documents"), "doc_id", "text")
    expected = reference_line_dedup([text.split("\n") for _, text in input_rows])
    deduped_df = queries.repeated_line_chunks(spark, tiny_dir)
    assert any(num_removed for *_, num_removed in expected)
    assert values(deduped_df, "doc_id", "text", "n_removed_lines") == [
        (input_rows[i][0], *result) for i, *result in expected
    ]
