"""Word vectors learned by random indexing, mean-pooled into document vectors.

Each word has a sparse index vector of random signs, derived from its hash. Its word vector is the
sum of the index vectors of its adjacent words across the corpus. Words are hashed into a fixed
number of rows, so the table doesn't grow with the vocabulary. Because hash collisions make rare
words noisy, each word also contributes to the row for its form (word shape): the classes of its
first and last bytes, its length bin, and whether it repeats the previous word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridetrace.llm.tasks import iter_slices, sum_over_partitions
from ridetrace.llm.words import TokenizedTexts

# Byte classes used to compute a word's form. All unlisted bytes share one additional class.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".",
    b",;:",
    b"!?",
    bytes(range(0x80, 0x100)),
)
_LENGTH_BIN_EDGES = (2, 4, 8)
_FORM_SHAPE = (
    len(_BYTE_CLASSES) + 1,
    len(_BYTE_CLASSES) + 1,
    len(_LENGTH_BIN_EDGES) + 1,
    2,
)
_NUM_FORMS = int(np.prod(_FORM_SHAPE))

_NONZEROS_PER_WORD = 2
_WORDS_PER_BATCH = 1 << 13


@dataclass(frozen=True)
class WordVectors:
    """Embedding table of unit vectors, with the form rows followed by the hashed word rows."""

    table: np.ndarray

    @property
    def features(self) -> int:
        """The dimension of a pooled vector."""
        return 2 * self.table.shape[1]

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Concatenate each text's mean word and form vectors. Texts without words get zeros."""
        words = TokenizedTexts(texts)
        word_indices, form_indices = _get_table_indices(
            words, words.hashes(), len(self.table)
        )
        word_sums = np.zeros((len(texts), self.table.shape[1]))
        for text_index, (start, end) in enumerate(pairwise(words.bounds.tolist())):
            for batch_start in range(start, end, _WORDS_PER_BATCH):
                batch_indices = word_indices[
                    batch_start : min(end, batch_start + _WORDS_PER_BATCH)
                ]
                word_sums[text_index] += self.table.take(batch_indices, axis=0).sum(
                    axis=0
                )
        form_counts = np.bincount(
            words.owners() * _NUM_FORMS + form_indices,
            minlength=len(texts) * _NUM_FORMS,
        )
        form_sums = form_counts.reshape(len(texts), _NUM_FORMS) @ self.table[
            :_NUM_FORMS
        ].astype(np.float64)
        return np.hstack([word_sums, form_sums]) / np.maximum(words.counts, 1)[:, None]


def learn_word_vectors(
    docs: DataFrame, dimensions: int = 48, num_rows: int = 1 << 15
) -> WordVectors:
    """Learn word vectors by summing word contexts in one pass, shuffling only the partial tables."""
    num_rows += _NUM_FORMS

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros(num_rows * dimensions, np.int32)
        for batch in batches:
            for (texts,) in iter_slices(batch["text"]):
                _accumulate_contexts(sums, TokenizedTexts(texts), num_rows, dimensions)
        return sums

    sums = sum_over_partitions(docs.select("text"), sum_contexts, num_rows * dimensions)
    # Take the signed square root so that the most frequent context words don't dominate.
    table = (np.sign(sums) * np.sqrt(np.abs(sums))).reshape(num_rows, dimensions)
    table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)
    return WordVectors(table.astype(np.float32))


def _accumulate_contexts(
    sums: np.ndarray, words: TokenizedTexts, num_rows: int, dimensions: int
) -> None:
    hashes = words.hashes()
    same_text_mask = (np.diff(words.owners()) == 0).astype(np.int32)
    row_offsets = [
        indices * dimensions for indices in _get_table_indices(words, hashes, num_rows)
    ]
    hash_parts = hashes.view(np.uint16).reshape(-1, 4)
    for i in range(_NONZEROS_PER_WORD):
        hash_part = hash_parts[:, i].astype(np.int32)
        dim_indices = hash_part * dimensions >> 16
        signs = (hash_part & 1) * 2 - 1
        for offsets in row_offsets:
            np.add.at(sums, offsets[1:] + dim_indices[:-1], signs[:-1] * same_text_mask)
            np.add.at(sums, offsets[:-1] + dim_indices[1:], signs[1:] * same_text_mask)


def _get_table_indices(
    words: TokenizedTexts, hashes: np.ndarray, num_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding table row indices of each word and of its form."""
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, members in enumerate(_BYTE_CLASSES, 1):
        byte_to_class[list(members)] = class_id
    is_repeat = np.zeros(len(words) + 1, np.uint8)
    is_repeat[1:-1] = hashes[1:] == hashes[:-1]
    is_repeat[words.bounds] = 0
    form_features = (
        byte_to_class[words.data[words.starts]],
        byte_to_class[words.data[words.starts + words.lengths - 1]],
        sum((words.lengths >= edge).view(np.uint8) for edge in _LENGTH_BIN_EDGES),
        is_repeat[:-1],
    )
    word_indices = ((hashes >> 32) * (num_rows - _NUM_FORMS) >> 32).view(
        np.int64
    ) + _NUM_FORMS
    return word_indices, np.ravel_multi_index(form_features, _FORM_SHAPE)
