"""Synthetic documents and embeddings for tests."""

import random

import numpy as np
import pyarrow as pa

LONG_DOC_WORD_COUNT = 120_000

# IDs start at 1000. Covers a null ID, null and blank texts, a duplicate row and a duplicate ID.
EDGE_CASE_DOCUMENTS = [
    (1000, None),
    (1001, ""),
    (1002, " \t\n\x0b\x0c\r"),
    (None, "a text without an id"),
    (1003, "the same row\ntwice over"),
    (1003, "the same row\ntwice over"),
    (1003, "another text under that id"),
    (1004, "Ünïcödé and wide 漢字 😀\x00"),
]

EDGE_CASE_VECTORS = [
    (2000, None),
    (2001, []),
    (2002, [0.0, -0.0]),
    (2003, [1.0, None]),
    (2004, [1.0, float("nan")]),
    (2005, [1.0, float("-inf")]),
    (None, [1.0, 1.0]),
]


def random_words(seed: int, num_words: int, vocabulary: int = 5000) -> list[str]:
    return [
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocabulary), k=num_words)
    ]


def documents(spark, rows, **extra_columns):
    """Build a (doc_id, text) DataFrame. Each extra column is a constant or a per-row list."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    return _make_df_with_extra_columns(spark, columns, len(rows), extra_columns)


def embeddings(spark, rows, **extra_columns):
    """Build a (vec_id, embedding) DataFrame. Each extra column is a constant or a per-row list."""
    vectors = [None if row[1] is None else list(row[1]) for row in rows]
    columns = {
        "vec_id": pa.array([row[0] for row in rows], pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    return _make_df_with_extra_columns(spark, columns, len(rows), extra_columns)


def _make_df_with_extra_columns(
    spark, columns: dict, num_rows: int, extra_columns: dict
):
    for name, value in extra_columns.items():
        columns[name] = pa.array(
            value if isinstance(value, list) else [value] * num_rows, pa.string()
        )
    return spark.createDataFrame(pa.table(columns))


def random_vectors(seed: int, count: int, dim: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((count, dim)).astype(np.float32)


def brute_force_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using label propagation."""
    labels = {node: node for node in nodes}
    while pending_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in pending_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
