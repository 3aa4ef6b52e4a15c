"""Near-duplicate detection with Order MinHash LSH, verified by banded alignment.

Texts with identical words are deduplicated first. Each text is then aligned with the smallest node
in its LSH bucket, which clusters a group of near duplicates in linear time. Texts still in
different clusters are compared pairwise, in tiles, using a lower bound on edit distance that has no
false negatives. The remaining candidates are joined with their text, shuffled back to their tile
and aligned cluster by cluster. Bucket sizes are therefore never capped, and the only pairs a task
emits are verified edges.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetrace.llm.class_links import ClassLinker
from ridetrace.llm.components import connected_components
from ridetrace.llm.frames import (
    bucket_by_document,
    document_id,
    select_keyed_texts,
    salted_join,
    stored,
    stores_only_its_result,
    unpack_row,
    filter_duplicate_keys,
)
from ridetrace.llm.order_minhash import (
    OrderMinHash,
    max_edit_distance,
    parity_bits,
    shingle_sequences,
    is_within_edit_distance,
)
from ridetrace.llm.tasks import (
    DOC_KEY_DDL,
    DOC_KEY_TYPE,
    Columns,
    map_slices,
    matrix_to_list_array,
    iter_slices,
    cogroup_cells,
)

_PAIR_SCHEMA = f"node {DOC_KEY_TYPE}, other {DOC_KEY_TYPE}"
_MIN_ROWS_PER_SALT = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Each text is ASCII-lowercased and represented as a sequence of ``shingle_words``-word shingles.
    Two texts are near duplicates if 1 - edit distance / longer length is at least ``threshold``.
    Pairs that collide in none of the ``bands`` bands are missed: with the defaults, about one in a
    thousand at similarity 0.8 and one in thirty million at 0.9. ``tile_rows`` sets how many texts
    of a bucket a task holds at a time and does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    picks: int = 4
    tile_rows: int = 1024
    seed: int = 0


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a near-duplicate cluster, returning ``doc_id``, ``class_id`` and ``kept``.

    Clusters are the connected components of the graph of similar pairs. ``class_id`` is the
    smallest id in the cluster, and ``kept`` is true for that document. A text shorter than one
    shingle only matches texts with identical words. Null, empty and blank texts form one cluster.
    Duplicate rows count as one document, and ties between different texts with the same id are
    broken by hash. Other columns are ignored.
    """
    return _roots(select_keyed_texts(docs), similarity).select(
        document_id("doc").alias("doc_id"),
        document_id("root").alias("class_id"),
        (F.col("doc") == F.col("root")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one unchanged row of ``docs`` per cluster found by ``cluster_near_duplicates``."""
    rows = bucket_by_document(docs)
    duplicates = _roots(rows.drop("row"), similarity).filter("doc != root")
    deduplicated = rows.join(duplicates, "doc", "left_anti").dropDuplicates(["doc"])
    return unpack_row(deduplicated, text=F.col("text"))


@stores_only_its_result
def _roots(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    schema = f"{DOC_KEY_DDL}, wording binary, buckets array<bigint>"
    sketches = stored(
        map_slices(texts, partial(_compute_sketches, similarity), schema), "sketches"
    )
    unique_sketches = sketches.groupBy("wording", "buckets").agg(
        F.min("doc").alias("node")
    )
    unique_sketches = stored(unique_sketches, "wordings")
    bucket_entries = unique_sketches.select(
        "node", F.explode("buckets").alias("bucket")
    )
    members = stored(filter_duplicate_keys(bucket_entries, "bucket"), "buckets")
    candidate_texts = texts.toDF("node", "text").join(
        members.select("node").distinct(), "node"
    )
    candidate_texts = stored(candidate_texts.dropDuplicates(["node"]), "suspects")

    pivots = members.groupBy("bucket").agg(F.min("node").alias("other"))
    non_pivots = salted_join(members, pivots, "bucket", spread_by="node").filter(
        "node != other"
    )
    non_pivots = stored(non_pivots, "followers")
    pivot_pairs = stored(non_pivots.select("node", "other").distinct(), "first-pairs")
    roots = connected_components(
        _filter_similar_pairs(pivot_pairs, candidate_texts, similarity)
    )

    tiled = _assign_tiles(non_pivots, roots, candidate_texts, similarity)
    prefiltered = cogroup_cells(
        tiled, partial(_prefilter_tile, similarity), tiled.schema.toDDL()
    )
    remaining = stored(prefiltered, "screened")
    if not remaining.isEmpty():
        remaining = salted_join(remaining, candidate_texts, "node", spread_by="cell")
        edges = stored(
            cogroup_cells(
                remaining, partial(_verify_tile_pairs, similarity), _PAIR_SCHEMA
            ),
            "links",
        )
        roots = roots if edges.isEmpty() else connected_components(edges.union(roots))

    roots_by_hash = unique_sketches.join(roots, "node", "left")
    roots_by_hash = roots_by_hash.select(
        "wording", F.coalesce("root", "node").alias("root")
    )
    return salted_join(
        sketches.select("doc", "wording"), roots_by_hash, "wording", "doc"
    ).drop("wording")


def _compute_sketches(
    similarity: SimilarityConfig, docs: pa.Array, texts: pa.Array
) -> Columns:
    sequences = list(shingle_sequences(texts, similarity.shingle_words))
    return (
        docs,
        [xxhash.xxh3_128_digest(seq) for seq in sequences],
        _compute_lsh_buckets(similarity, sequences),
    )


def _compute_lsh_buckets(
    similarity: SimilarityConfig, sequences: list[np.ndarray]
) -> pa.Array:
    minhash = OrderMinHash(similarity.bands, similarity.picks, similarity.seed)
    return matrix_to_list_array(minhash.buckets(sequences))


def _filter_similar_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``pairs`` whose texts meet the similarity threshold."""
    pairs = salted_join(pairs, texts, "node", spread_by="other")
    pairs = salted_join(
        pairs, texts.toDF("other", "other_text"), "other", spread_by="node"
    )
    pairs = pairs.select("node", "other", "text", "other_text")
    return stored(
        map_slices(pairs, partial(_verify_pairs, similarity), _PAIR_SCHEMA), "links"
    )


def _verify_pairs(
    similarity: SimilarityConfig, nodes: pa.Array, others: pa.Array, *texts: pa.Array
) -> Columns:
    is_similar = [
        is_within_edit_distance(
            left,
            right,
            int(max_edit_distance(max(len(left), len(right)), similarity.threshold)),
        )
        for left, right in zip(
            *(shingle_sequences(column, similarity.shingle_words) for column in texts)
        )
    ]
    return nodes.filter(is_similar), others.filter(is_similar)


def _assign_tiles(
    members: DataFrame, roots: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign the signatures of texts that share a bucket with another cluster to comparison cells.

    Each cell has a build side (``residents``) and a probe side (``visitors``). A bucket's largest
    cluster only probes the tiles of the other clusters, so the cost is never quadratic in its size.
    Each tile is replicated across salts (``lane``) so that a replica gets about as many probe rows
    as build rows, and each probe row goes to one replica. This limits a cell to about twice
    ``tile_rows`` rows.
    """
    cluster_id = F.xxhash64(F.coalesce("root", "node")).alias("group")
    members = stored(
        members.join(roots, "node", "left").select("bucket", "node", cluster_id),
        "groups",
    )
    cluster_sizes = members.groupBy("bucket", "group").count()
    bucket_stats = cluster_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "group"))["group"].alias("largest"),
        (F.sum("count") - F.max("count")).alias("residents"),
        F.sum("count").alias("texts"),
    )
    num_tiles = F.ceil(F.col("residents") / similarity.tile_rows)
    bucket_stats = bucket_stats.filter("residents > 0").withColumn("tiles", num_tiles)
    members = salted_join(members, bucket_stats, "bucket", spread_by="node")
    schema = f"node {DOC_KEY_TYPE}, length bigint, parity binary, buckets array<bigint>"
    members = members.join(
        map_slices(texts, partial(_compute_signatures, similarity), schema), "node"
    )
    build_tile = F.expr("IF(group = largest, tiles, pmod(xxhash64(node), tiles))")
    tile = F.explode(F.sequence(F.lit(0), F.least(build_tile, F.col("tiles") - 1)))
    rows_per_salt = (
        f"greatest(residents / tiles, {min(_MIN_ROWS_PER_SALT, similarity.tile_rows)})"
    )
    num_salts = f"ceil((texts - (tile + 1) * residents / tiles) / {rows_per_salt})"
    salt = f"explode(IF(visitor, array(pmod(hash(node), {num_salts})), sequence(0, {num_salts} - 1)))"
    tiled = members.withColumn("tile", tile).withColumn(
        "visitor", F.col("tile") != build_tile
    )
    return tiled.withColumn("lane", F.expr(salt)).select(
        F.struct("bucket", "tile", "lane").alias("cell"),
        "visitor",
        F.expr(
            "slice(buckets, 1, array_position(buckets, bucket) - 1) AS earlier_buckets"
        ),
        *("node", "group", "length", "parity"),
    )


def _compute_signatures(
    similarity: SimilarityConfig, nodes: pa.Array, texts: pa.Array
) -> Columns:
    sequences = list(shingle_sequences(texts, similarity.shingle_words))
    lengths = [len(seq) for seq in sequences]
    parities = [parity_bits(seq) for seq in sequences]
    return nodes, lengths, parities, _compute_lsh_buckets(similarity, sequences)


def _prefilter_tile(
    similarity: SimilarityConfig,
    residents: pa.RecordBatch,
    visitors: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Yield the rows of a cell that belong to at least one candidate pair."""
    has_candidate = np.zeros(len(residents), bool)
    for probe_rows, candidate_mask in _iter_candidate_pairs(
        similarity, residents, visitors
    ):
        has_candidate |= candidate_mask.any(axis=0)
        if probe_rows is residents:
            has_candidate |= candidate_mask.any(axis=1)
        else:
            yield probe_rows.filter(candidate_mask.any(axis=1)).columns
    yield residents.filter(has_candidate).columns


def _verify_tile_pairs(
    similarity: SimilarityConfig,
    residents: pa.RecordBatch,
    visitors: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Yield enough verified edges to connect all clusters that have a similar pair in this cell."""

    def iter_sequences(rows: pa.RecordBatch) -> Iterator[np.ndarray]:
        for (texts,) in iter_slices(rows["text"]):
            yield from shingle_sequences(texts, similarity.shingle_words)

    cluster_ids = residents["group"].to_numpy()
    linker = ClassLinker(
        list(iter_sequences(residents)), cluster_ids, similarity.threshold
    )
    for probe_rows, candidate_mask in _iter_candidate_pairs(
        similarity, residents, visitors
    ):
        for probe_idx, (seq, cluster_id) in enumerate(
            zip(iter_sequences(probe_rows), probe_rows["group"].to_pylist())
        ):
            if matches := list(
                linker.links(seq, cluster_id, np.flatnonzero(candidate_mask[probe_idx]))
            ):
                yield probe_rows["node"].take([probe_idx] * len(matches)), residents[
                    "node"
                ].take(matches)


def _iter_candidate_pairs(
    similarity: SimilarityConfig,
    residents: pa.RecordBatch,
    visitors: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of a cell's rows, each with a mask of candidate matches in ``residents``."""
    build_signatures = _Outlines(residents)
    if residents["cell"][0]["lane"].as_py() == 0:
        yield residents, build_signatures.possible_pairs(
            build_signatures, similarity.threshold
        )
    for batch in visitors:
        for start in range(0, len(batch), similarity.tile_rows):
            probe_rows = batch[start : start + similarity.tile_rows]
            yield probe_rows, build_signatures.possible_pairs(
                _Outlines(probe_rows), similarity.threshold
            )


class _Outlines:
    """Signatures of texts in a bucket: cluster ids, lengths, parity bits and earlier buckets."""

    def __init__(self, rows: pa.RecordBatch):
        self.groups = rows["group"].to_numpy()
        self.lengths = rows["length"].to_numpy()
        self.parities = [
            np.frombuffer(bits, np.uint64) for bits in rows["parity"].to_pylist()
        ]
        self.earlier = (
            rows["earlier_buckets"].flatten().to_numpy().reshape(len(rows), -1)
        )
        self.sizes = np.array([len(bits) for bits in self.parities])

    def possible_pairs(self, probe: "_Outlines", min_similarity: float) -> np.ndarray:
        """Return a mask of the cross-cluster candidate pairs, with one row per ``probe`` text.

        Pairs that already collided in an earlier band are excluded.
        """
        max_lengths = np.maximum.outer(probe.lengths, self.lengths)
        length_diffs = max_lengths - np.minimum.outer(probe.lengths, self.lengths)
        max_edits = max_edit_distance(max_lengths, min_similarity)
        candidate_mask = (length_diffs <= max_edits) & (
            probe.groups[:, None] != self.groups
        )
        if probe is self:
            candidate_mask = np.tril(candidate_mask)
        get_folded = cache(self._folded)
        for probe_idx in np.flatnonzero(candidate_mask.any(axis=1)):
            candidates = np.flatnonzero(candidate_mask[probe_idx])
            is_first_collision = (
                self.earlier[candidates] != probe.earlier[probe_idx]
            ).all(axis=1)
            size = min(probe.sizes[probe_idx], self.sizes[candidates].min())
            probe_bits = np.bitwise_xor.reduce(
                probe.parities[probe_idx].reshape(-1, size)
            )
            hamming_distances = np.bitwise_count(
                get_folded(size)[candidates] ^ probe_bits
            ).sum(axis=1, dtype=np.int64)
            # Each shingle of the longer text that is missing from the shorter one costs an edit.
            is_within_bound = (
                hamming_distances + length_diffs[probe_idx, candidates]
                <= 2 * max_edits[probe_idx, candidates]
            )
            candidate_mask[probe_idx, candidates] = is_first_collision & is_within_bound
        return candidate_mask

    def _folded(self, size: int) -> np.ndarray:
        folded = np.zeros((len(self.sizes), size), np.uint64)
        for row in np.flatnonzero(self.sizes >= size):
            folded[row] = np.bitwise_xor.reduce(self.parities[row].reshape(-1, size))
        return folded
