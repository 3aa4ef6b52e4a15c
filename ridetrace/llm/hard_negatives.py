"""Hard negative mining for contrastive training, using a secondary sort of pair scores.

Rows are hash-partitioned into blocks, and every anchor is scored against every block twice: once to
find its positives, and once for the negatives just below them. A block emits only the pairs that
can appear in the result. These are packed into keys that sort by anchor, descending score and id,
and one pass over each sorted partition emits the triplets. That pass keeps only the current
anchor's open score windows in memory.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from math import ceil
from operator import itemgetter
from struct import Struct
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetrace.llm.frames import salt_cells, stored, stores_only_its_result
from ridetrace.llm.tasks import Columns, cogroup_cells
from ridetrace.llm.vectors import select_valid_vectors
from ridetrace.operators.frames import union_all
from ridetrace.operators.groups import top_n_per_group
from ridetrace.session import get_shuffle_partitions

_PAIR_SCHEMA = "anchor_id bigint, score bigint, vec_id bigint"
_TRIPLET_SCHEMA = (
    "anchor_id bigint, positive_id bigint, rank int, negative_id bigint,"
    " positive_score bigint, negative_score bigint"
)

# Unsigned and big-endian, so that keys sort bytewise: anchor_id, inverted score, is_negative, vec_id.
_SORT_KEY_FORMAT = ">QQ?Q"
_ANCHOR_BYTES = 8
_INT64_OFFSET = 1 << 63

_FLOAT64_EXACT_LIMIT = 2.0**52
_MAX_SCORES_IN_MEMORY = 1 << 22


@dataclass(frozen=True)
class MiningConfig:
    """How many rows to select per anchor, and how close a negative must score to its positive.

    Each component x is quantised to floor(``scale`` * x). A task holds about ``block_rows`` vectors
    and scores at most about as many anchors against them. ``block_rows`` does not affect the result.
    """

    positives: int = 5
    negatives: int = 5
    min_percent: int = 80
    scale: float = 256
    block_rows: int = 1 << 16


@stores_only_its_result
def mine_hard_negatives(
    embeddings: DataFrame, anchors: DataFrame, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return triplets of an anchor, a positive with the same ``label``, and a hard negative.

    ``anchors`` references rows of ``embeddings`` by ``vec_id``. A row's score is its integer inner
    product with the anchor; rows are ranked by descending score, with ties broken by smaller id.
    The positives are the top rows with the anchor's label, excluding the anchor. Each is paired
    with the top rows of other labels that score at most its own score and at least ``min_percent``
    of it, with ``rank`` starting at 1. A positive that scores below zero therefore has no negatives.

    A row is skipped if its id, label or ``embedding`` is null, or if a component is null or not
    finite. Zero and empty vectors score 0, and shorter vectors are zero-padded. Scores are exact
    and clamped to the int64 range. Duplicate ids are resolved by keeping the smallest vector.
    Other columns are ignored. Without anchors, or with a single label, the result is empty.
    """
    spark = embeddings.sparkSession
    vectors = select_valid_vectors(embeddings, F.col("label"), with_zero=True)
    num_blocks = max(
        spark.sparkContext.defaultParallelism, ceil(vectors.count() / mining.block_rows)
    )
    queries = stored(
        vectors.join(anchors.select("vec_id"), "vec_id", "left_semi"), "anchors"
    )

    candidates = _score_pairs(vectors, queries, num_blocks, mining, _select_positives)
    positives = top_n_per_group(
        candidates, ["anchor_id"], [F.desc("score"), "vec_id"], mining.positives
    )
    positives = stored(positives, "positives")
    by_anchor = positives.groupBy(F.col("anchor_id").alias("vec_id"))
    queries = stored(
        queries.join(by_anchor.agg(F.collect_set("score").alias("tops")), "vec_id"),
        "tops",
    )
    negatives = stored(
        _score_pairs(vectors, queries, num_blocks, mining, _select_hard_negatives),
        "negatives",
    )

    pairs = positives.select("*", F.lit(False)).union(
        negatives.select("*", F.lit(True))
    )
    keys = pairs.rdd.map(lambda pair: (pack_sort_key(*pair), None))
    sorted_rdd = keys.repartitionAndSortWithinPartitions(
        get_shuffle_partitions(pairs), _anchor_hash
    )
    return spark.createDataFrame(
        sorted_rdd.keys().mapPartitions(partial(triplets, mining)), _TRIPLET_SCHEMA
    )


def pack_sort_key(anchor_id: int, score: int, vec_id: int, is_negative: bool) -> bytes:
    """Pack a key that sorts by anchor, descending score and id. Positives come first on ties."""
    return Struct(_SORT_KEY_FORMAT).pack(
        anchor_id + _INT64_OFFSET,
        _INT64_OFFSET - 1 - score,
        is_negative,
        vec_id + _INT64_OFFSET,
    )


def _anchor_hash(key: bytes) -> int:
    return crc32(key[:_ANCHOR_BYTES])


def triplets(mining: MiningConfig, keys: Iterable[bytes]) -> Iterator[tuple]:
    """Yield triplets from sorted ``keys``.

    Each positive opens a score window, and each negative is paired with every window still open.
    """
    for anchor, pairs in groupby(
        map(Struct(_SORT_KEY_FORMAT).unpack, keys), itemgetter(0)
    ):
        windows: list[tuple[int, int, int]] = []
        for _, inverted_score, is_negative, unsigned_id in pairs:
            score, vec_id = (
                _INT64_OFFSET - 1 - inverted_score,
                unsigned_id - _INT64_OFFSET,
            )
            if not is_negative:
                windows.append((vec_id, score, 0))
                continue
            windows = [
                (positive_id, positive_score, rank + 1)
                for positive_id, positive_score, rank in windows
                if rank < mining.negatives
                and 100 * score >= mining.min_percent * positive_score
            ]
            for positive_id, positive_score, rank in windows:
                yield anchor - _INT64_OFFSET, positive_id, rank, vec_id, positive_score, score


def _score_pairs(
    vectors: DataFrame,
    anchors: DataFrame,
    num_blocks: int,
    mining: MiningConfig,
    choose: Callable,
) -> DataFrame:
    """Score all anchors against each block of ``vectors`` and keep the pairs ``choose`` selects."""
    block_id = F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")
    all_block_ids = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    rows = union_all(
        side.select("*", block.alias("block"), F.lit(side is anchors).alias("visitor"))
        for side, block in ((vectors, block_id), (anchors, all_block_ids))
    )
    num_salts = F.lit(max(1, ceil(anchors.count() / mining.block_rows)))
    cells = salt_cells(
        rows.withColumn("cell", F.struct("block")), num_salts, spread_by="vec_id"
    )
    return cogroup_cells(cells, partial(_score_block, mining, choose), _PAIR_SCHEMA)


def _score_block(
    mining: MiningConfig,
    choose: Callable,
    block: pa.RecordBatch,
    visitors: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    block = block.sort_by("vec_id")
    ids = block["vec_id"].to_numpy()
    matrix = quantise(block["vector"], mining.scale)
    labels = block["label"].dictionary_encode()
    codes = labels.indices.to_numpy()
    step = max(1, _MAX_SCORES_IN_MEMORY // len(block))
    for batch in visitors:
        for start in range(0, len(batch), step):
            anchors = batch[start : start + step]
            scores = inner_products(quantise(anchors["vector"], mining.scale), matrix)
            anchor_codes = (
                pc.index_in(anchors["label"], labels.dictionary)
                .fill_null(-1)
                .to_numpy()
            )
            anchor_records = anchors.drop_columns(["vector", "cell"]).to_pylist()
            selections = [
                choose(mining, anchor, anchor_scores, codes == code, ids)
                for anchor, anchor_scores, code in zip(
                    anchor_records, scores, anchor_codes
                )
            ]
            anchor_indices = np.repeat(
                np.arange(len(selections)), [len(indices) for indices in selections]
            )
            selected = np.concatenate(selections)
            yield anchors["vec_id"].take(anchor_indices), scores[
                anchor_indices, selected
            ], ids[selected]


def _select_positives(
    mining: MiningConfig,
    anchor: dict,
    scores: np.ndarray,
    alike: np.ndarray,
    ids: np.ndarray,
) -> np.ndarray:
    """Return the indices of the block's top rows with the anchor's label, excluding the anchor."""
    indices = np.flatnonzero(alike & (ids != anchor["vec_id"]))
    if len(indices) > mining.positives:
        min_score = np.partition(scores[indices], -mining.positives)[-mining.positives]
        indices = indices[scores[indices] >= min_score]
    return _sort_by_score_desc(indices, scores)[: mining.positives]


def _select_hard_negatives(
    mining: MiningConfig,
    anchor: dict,
    scores: np.ndarray,
    alike: np.ndarray,
    _: np.ndarray,
) -> np.ndarray:
    """Return the indices of the block's top rows of other labels at or below each positive's score."""
    positive_scores = anchor["tops"]
    min_score = mining.min_percent * min(positive_scores) // 100
    indices = _sort_by_score_desc(
        np.flatnonzero(
            ~alike & (scores >= min_score) & (scores <= max(positive_scores))
        ),
        scores,
    )
    starts = np.searchsorted(~scores[indices], ~np.array(positive_scores))
    return np.unique(
        np.concatenate([indices[start : start + mining.negatives] for start in starts])
    )


def _sort_by_score_desc(indices: np.ndarray, scores: np.ndarray) -> np.ndarray:
    return indices[np.argsort(~scores[indices], kind="stable")]


def quantise(vectors: pa.Array, scale: float) -> np.ndarray:
    """Scale and floor ``vectors`` into a float64 matrix, zero-padded to the longest vector."""
    lengths = pc.list_value_length(vectors).to_numpy()
    float_max = np.finfo(np.float64).max
    matrix = np.zeros((len(vectors), lengths.max()))
    with np.errstate(over="ignore"):
        scaled = vectors.flatten().to_numpy().astype(np.float64) * scale
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.floor(
        scaled.clip(-float_max, float_max)
    )
    return matrix


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the exact pairwise inner products of two quantised matrices, clamped to int64.

    float64 is exact while both squared norms are small. Other rows fall back to Python integers.
    """
    width = min(left.shape[1], right.shape[1])
    sides = left[:, :width], right[:, :width]
    with np.errstate(over="ignore"):
        too_large = [
            np.einsum("ij,ij->i", side, side) >= _FLOAT64_EXACT_LIMIT for side in sides
        ]
    if not any(mask.any() for mask in too_large):
        return (sides[0] @ sides[1].T).astype(np.int64)
    scores = inner_products(
        *(np.where(mask[:, None], 0, side) for mask, side in zip(too_large, sides))
    )
    left, right = (np.vectorize(int, otypes=[object])(side) for side in sides)
    scores[too_large[0]] = (left[too_large[0]] @ right.T).clip(
        -_INT64_OFFSET, _INT64_OFFSET - 1
    )
    scores[:, too_large[1]] = (left @ right[too_large[1]].T).clip(
        -_INT64_OFFSET, _INT64_OFFSET - 1
    )
    return scores
