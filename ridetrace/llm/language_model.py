"""Trains the self-attention model on a whole corpus, and scores every text with it."""

from collections.abc import Iterator
from copy import deepcopy
from functools import partial
from itertools import groupby, pairwise
from math import ceil, log10
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetrace.llm.attention import Architecture, AttentionModel
from ridetrace.llm.bpe import Tokenizer, sanitized_text
from ridetrace.llm.frames import stored, stores_only_its_result, unpack_row
from ridetrace.llm.tasks import apply_batched_udf, iter_slices, sum_over_partitions
from ridetrace.llm.training import Adam
from ridetrace.llm.words import (
    TokenizedTexts,
    from_byte_buffer,
    to_byte_buffer,
    ascii_lowercase,
)

# Per phase: the cumulative fraction of training texts seen by its end, and the learning rate.
_TRAINING_PHASES = ((1 / 32, 0.02), (1 / 4, 0.015), (1.0, 0.008))
_HELD_OUT = -1
_CHUNK_BYTES = 1 << 20
_TEXT_OVERHEAD_BYTES = 64

# Weight deltas are summed in fixed point at this scale, so the sum doesn't depend on their order.
_DELTA_FIXED_POINT_SCALE = 2.0**40


@stores_only_its_result
def score_texts(
    docs: DataFrame,
    tokenizer: Tokenizer,
    learn_from: Column | None = None,
    architecture: Architecture = Architecture(),
    seed: int = 0,
    words_only: bool = False,
    replica_tokens: int = 2_000_000,
) -> DataFrame:
    """Replace ``text`` with ``n_subwords`` and ``score``, the log10 probability of the whole text.

    The model trains for one epoch on the rows where ``learn_from`` is true (all rows by default),
    in phases of increasing size. Each phase's texts are hash-partitioned across model replicas, one
    per ``replica_tokens`` tokens. Each replica trains on its texts in hash order, and the replicas
    are then averaged. More tokens per replica give a better model but longer tasks. The model
    depends only on the rows and the arguments, not on partitioning or batch sizes.

    Overlapping windows then score each subword once, plus an end-of-text token. A null or empty
    text has only that token. Duplicate rows are trained on once per occurrence and get the same
    score. Without training rows the model keeps its initial weights. Texts are tokenised once, and
    only the token ids of training rows are shuffled.

    With ``words_only``, ASCII letters are lowercased and words are joined by single spaces first,
    so that the scores are comparable with those of a word-level model.
    """
    id_type = np.min_scalar_type(tokenizer.size)

    def pack_ids(texts: pa.Array) -> pa.Array:
        if words_only:
            words = TokenizedTexts(ascii_lowercase(texts))
            texts = words.joined(np.arange(len(words)), words.bounds)
        ids, offsets = tokenizer.encode(texts)
        return from_byte_buffer(ids.astype(id_type), offsets * id_type.itemsize).cast(
            pa.binary()
        )

    doc_hash = F.xxhash64(F.lit(seed), "doc_id")
    phase = sum(
        (F.pmod(doc_hash, 2**20) >= fraction * 2**20).cast("int")
        for fraction, _ in _TRAINING_PHASES
    )
    if learn_from is not None:
        phase = F.when(learn_from, phase).otherwise(_HELD_OUT)
    encoded = docs.select(
        F.struct("*").dropFields("text").alias("row"),
        apply_batched_udf(pack_ids, "binary", sanitized_text()).alias("ids"),
        doc_hash.alias("luck"),
        phase.alias("phase"),
    )
    num_subwords = (F.length("ids") / id_type.itemsize).cast("bigint") + 1
    encoded = stored(
        encoded.withColumn("subwords", num_subwords), "subwords", ["phase"]
    )
    model = _train(encoded, tokenizer, id_type, architecture, seed, replica_tokens)

    def score_ids(packed: pa.Array) -> pa.Array:
        return pa.array(text_scores(model, *_unpack_token_ids(packed, id_type)))

    score = apply_batched_udf(score_ids, "double", "ids")
    return unpack_row(encoded, n_subwords=F.col("subwords"), score=score)


def text_scores(
    model: AttentionModel, ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the log10 probability of each text, given token ``ids`` delimited by ``offsets``."""
    windows, window_offsets = model.windows(ids, offsets)
    log_probs = np.empty(window_offsets[-1])
    for start in range(0, len(log_probs), model.batch_windows):
        batch = slice(start, start + model.batch_windows)
        log_probs[batch] = model.log_probabilities(windows.take(batch)).sum(axis=1)
    return np.add.reduceat(log_probs, window_offsets[:-1]) * log10(2)


def _unpack_token_ids(
    packed: pa.Array, id_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_byte_buffer(packed)
    return data.view(id_type), offsets // id_type.itemsize


def _iter_token_batches(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype
) -> Iterator[tuple]:
    for batch in batches:
        for (packed,) in iter_slices(batch["ids"]):
            yield _unpack_token_ids(packed, id_type)


def _train(
    encoded: DataFrame,
    tokenizer: Tokenizer,
    id_type: np.dtype,
    architecture: Architecture,
    seed: int,
    replica_tokens: int,
) -> AttentionModel:
    train_rows = encoded.filter(F.col("phase") != _HELD_OUT)
    vocab_size = tokenizer.size

    def count_ids(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum(
            np.append(np.bincount(ids, minlength=vocab_size), len(offsets) - 1)
            for ids, offsets in _iter_token_batches(batches, id_type)
        )

    counts = sum_over_partitions(train_rows.select("ids"), count_ids, vocab_size + 1)
    alphabetical_order = np.append(
        vocab_size, pc.sort_indices(tokenizer.tokens[:vocab_size]).cast(pa.int64())
    )
    model = AttentionModel(architecture, counts, alphabetical_order, seed)
    for phase, num_tokens in sorted(
        train_rows.groupBy("phase").sum("subwords").collect()
    ):
        num_replicas = ceil(num_tokens / replica_tokens)
        texts = encoded.filter(f"phase = {phase}").selectExpr(
            "xxhash64(luck, ids) AS turn", "ids"
        )
        replica_id = F.pmod("turn", num_replicas).cast("int")
        partitioned = texts.repartitionById(
            num_replicas, replica_id
        ).sortWithinPartitions("turn")
        compute_delta = partial(
            _compute_weighted_delta,
            model,
            id_type,
            _TRAINING_PHASES[phase][1],
            seed,
            num_tokens,
        )
        delta = sum_over_partitions(partitioned, compute_delta, len(model.weights))
        model.weights = model.weights + (delta / _DELTA_FIXED_POINT_SCALE).astype(
            np.float32
        )
    return model


def _compute_weighted_delta(
    model: AttentionModel,
    id_type: np.dtype,
    rate: float,
    seed: int,
    all_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> np.ndarray:
    """Return the fixed-point weight delta from ``batches``, scaled by their share of ``all_tokens``."""
    replica = deepcopy(model)
    optimiser = Adam(replica.weights)
    rng = np.random.default_rng(seed)
    num_tokens = 0
    for packed in _rechunk_by_bytes(batches):
        windows, window_offsets = replica.windows(*_unpack_token_ids(packed, id_type))
        order = rng.permutation(window_offsets[-1])
        for batch in np.array_split(order, ceil(len(order) / replica.batch_windows)):
            optimiser.step(replica.gradient(windows.take(batch)), rate)
        num_tokens += int(windows.real.sum())
    delta = (replica.weights - model.weights).astype(np.float64)
    return np.rint(delta * (num_tokens / all_tokens * _DELTA_FIXED_POINT_SCALE))


def _rechunk_by_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    """Yield ids in chunks of whole texts, split by cumulative bytes rather than batch boundaries."""

    def iter_chunk_slices() -> Iterator[tuple[int, pa.Array]]:
        end_offsets = np.zeros(1, np.int64)
        for packed in (batch["ids"] for batch in batches if len(batch)):
            end_offsets = end_offsets[-1] + np.cumsum(
                pc.binary_length(packed).to_numpy() + _TEXT_OVERHEAD_BYTES
            )
            chunk_ids, starts = np.unique(
                end_offsets // _CHUNK_BYTES, return_index=True
            )
            for chunk_id, (start, end) in zip(
                chunk_ids, pairwise([*starts, len(packed)])
            ):
                yield chunk_id, packed[start:end]

    for _, slices in groupby(iter_chunk_slices(), itemgetter(0)):
        yield pa.concat_arrays([chunk_slice for _, chunk_slice in slices])
