"""Helpers to validate embeddings for vector search and convert them to matrices within tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetrace.llm.frames import stored


def select_valid_vectors(
    embeddings: DataFrame, label: Column | None = None, with_zero: bool = False
) -> DataFrame:
    """Return one valid ``vector`` per ``vec_id``, with its ``label`` cast to string.

    A row is dropped if its id or label is null, or if its ``embedding`` is null or contains a null
    or non-finite component. Empty and zero vectors are also dropped unless ``with_zero`` is set.
    The remaining rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    passes_zero_check = F.lit(with_zero) | F.exists(vector, lambda value: value != 0)
    candidates = embeddings.filter(is_finite & passes_zero_check).select(
        F.col("vec_id").cast("bigint"),
        vector.alias("vector"),
        (F.lit("") if label is None else label.cast("string")).alias("label"),
    )
    deduplicated = (
        candidates.dropna()
        .groupBy("vec_id")
        .agg(F.min(F.struct("vector", "label")).alias("least"))
    )
    return stored(deduplicated.select("vec_id", "least.*"), "vectors")


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def group_by_length(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by length and yield the row indices and matrix of each group."""
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        yield indices, as_matrix(vectors.take(indices))
