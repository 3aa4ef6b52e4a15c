"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

import hashlib
import sys
from itertools import pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ridetrace.llm import bpe, queries
from ridetrace.llm.pretokenizer import Pretokenizer
from ridetrace.llm.words import to_byte_buffer
from tests.building import values
from tests.llm.corpora import (
    LONG_DOC_WORD_COUNT,
    EDGE_CASE_DOCUMENTS,
    documents,
    random_words,
)

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXTS = st.text("'''srtevmldS   \n\t\x1c\x85 　é漢1²!.😀", max_size=14)


@pytest.fixture(scope="module")
def library(tokenizer):
    ranks = {
        token: rank for rank, token in enumerate(tokenizer.tokens.to_pylist()[:-1])
    }
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def pretokenizer():
    return Pretokenizer()


def encode_texts(tokenizer, texts) -> list[list[int]]:
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(max_examples=300, deadline=None)
@given(st.lists(EDGE_CASE_TEXTS, max_size=6))
def test_pretokenizer_matches_regex(pretokenizer, texts):
    data, offsets = to_byte_buffer(pa.array(texts, pa.string()))
    piece_offsets = pretokenizer.piece_bounds(data, offsets)
    pieces = [
        data[start:end].tobytes().decode() for start, end in pairwise(piece_offsets)
    ]
    assert pieces == [
        piece for text in texts for piece in regex.findall(PRETOKENIZER_PATTERN, text)
    ]


@pytest.mark.parametrize(
    ("sample", "kind"), [("a", r"\p{L}"), ("1", r"\p{N}"), ("\n", r"\s")]
)
def test_character_classes_match_tiktoken_for_all_code_points(
    pretokenizer, sample, kind
):
    chars = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    class_encoding = tiktoken.Encoding(
        "one", pat_str=kind, mergeable_ranks=byte_ranks, special_tokens={}
    )
    data, offsets = to_byte_buffer(pa.array([sample + char for char in chars]))
    piece_offsets = set(pretokenizer.piece_bounds(data, offsets).tolist())
    same_class_chars = [
        char
        for char, start in zip(chars, offsets.tolist())
        if start + 1 not in piece_offsets
    ]
    assert "".join(same_class_chars) == class_encoding.decode(
        class_encoding.encode_ordinary("".join(chars))
    )


@settings(deadline=None)
@given(st.lists(EDGE_CASE_TEXTS | st.text(max_size=40), max_size=6))
def test_token_ids_match_tiktoken(tokenizer, library, texts):
    assert encode_texts(tokenizer, texts) == [
        library.encode_ordinary(text) for text in texts
    ]


def test_encodes_long_pieces_tied_ranks_and_special_token_text(
    tokenizer, library, monkeypatch
):
    monkeypatch.setattr(bpe, "_CACHE_BYTES", 2)
    texts = [
        "a" * 47,
        "a" * 20_001,
        "ab" * 999,
        " " * 333,
        "漢字" * 99,
        "<|endoftext|>",
        "=" * 50,
    ]
    for _ in range(2):
        assert encode_texts(tokenizer, texts) == [
            library.encode_ordinary(text) for text in texts
        ]


def test_edge_case_rows_round_trip_losslessly(spark, tokenizer, library):
    rows = [*EDGE_CASE_DOCUMENTS, (1, " ".join(random_words(1, LONG_DOC_WORD_COUNT)))]
    docs = documents(
        spark, rows, token_ids="clash", tokens="mine", decoded="clash", row="mine"
    )
    actual = bpe.decode(bpe.encode(docs, tokenizer), tokenizer).collect()
    assert [(row.doc_id, row.text) for row in actual] == rows
    for row in actual:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert (row.decoded.decode(), row.tokens, row.row) == (
            row.text or "",
            "mine",
            "mine",
        )
        spans = pairwise([*row.token_offsets, len(row.decoded)])
        assert [
            row.decoded[start:end] for start, end in spans
        ] == library.decode_tokens_bytes(row.token_ids)


def test_offset_check_detects_missing_token_but_allows_slices(spark, tokenizer):
    encoded_df = bpe.encode(documents(spark, [(1, "one of the others")]), tokenizer)
    cases_df = encoded_df.selectExpr("""stack(4,
            1, slice(token_ids, 2, 2), slice(token_offsets, 2, 2),
            2, slice(token_ids, 2, 9), token_offsets,
            3, array(-1, NULL, 999999), CAST(array(0, 3, 6) AS array<int>),
            4, NULL, NULL) AS (number, token_ids, token_offsets)""")
    decoded = [
        row[1] for row in values(bpe.decode(cases_df, tokenizer), "number", "decoded")
    ]
    assert decoded == [b" of the", None, "�".encode() * 3, b""]


def test_handles_invalid_utf8_and_empty_input(spark, tokenizer):
    # The input is deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert (
        bpe.decode(bpe.encode(invalid_df, tokenizer), tokenizer)
        .first()
        .decoded.decode()
        == "a�b"
    )
    assert not bpe.decode(
        bpe.encode(documents(spark, []), tokenizer), tokenizer
    ).collect()


def test_sample_document_digests_match_tiktoken(spark, tiny_dir, library):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = library.encode_ordinary(text)
        hash_inputs = (",".join(map(str, ids)), text)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(part.encode()).hexdigest() for part in hash_inputs),
        )

    rows = values(queries.read(spark, tiny_dir, "documents"), "doc_id", "text")
    assert values(queries.token_round_trip(spark, tiny_dir)) == [
        build_expected_row(*row) for row in rows
    ]


def test_encode_and_decode_matches_separate_calls(spark, tokenizer):
    docs = documents(
        spark, EDGE_CASE_DOCUMENTS, decoded="clash", added="mine", row="mine"
    )
    expected_df = bpe.decode(bpe.encode(docs, tokenizer), tokenizer)
    assert bpe.encode_and_decode(docs, tokenizer).collect() == expected_df.collect()
    assert not bpe.encode_and_decode(documents(spark, []), tokenizer).collect()
