"""An equi-join for keys that are skewed on both sides.

Salting splits one side of a hot key and replicates the other, so every task still holds all of the
replicated side. Here both sides are split into bands, and each pair of bands forms a tile with its
own task (Okcan and Riedewald, 2011). Each pair of matching rows is joined in exactly one tile.
"""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetrace.operators.buckets import materialize_bucketed
from ridetrace.operators.frames import union_all
from ridetrace.operators.groups import (
    SkewedGroups,
    get_skew_threshold,
    build_skewed_groups,
    find_skewed_groups,
    group_hash,
)
from ridetrace.session import checkpoint, get_shuffle_partitions

# Output pairs are streamed, not buffered, so a task may emit this many times the skew threshold.
_PAIRS_PER_ROW = 64


def get_max_group_sizes(*key_dfs: DataFrame) -> list[int]:
    """Return the row count of the most frequent key in each of ``key_dfs``, using a single job."""
    hashed_dfs = (
        df.selectExpr(f"{i} AS kind", "xxhash64(*) AS key")
        for i, df in enumerate(key_dfs)
    )
    group_sizes = union_all(hashed_dfs).groupBy("kind", "key").count()
    max_sizes = dict(group_sizes.groupBy("kind").max("count").collect())
    return [max_sizes.get(i, 0) for i in range(len(key_dfs))]


def fits_in_one_tile(rows: DataFrame, left_count: int, right_count: int) -> bool:
    """Check whether one task can join a key with these row counts.

    ``rows`` is only used to look up its session's skew threshold.
    """
    threshold = get_skew_threshold(rows)
    return (
        max(left_count, right_count) <= threshold
        and left_count * right_count <= threshold * _PAIRS_PER_ROW
    )


def grid_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join two tables, splitting hot keys so each task's share passes ``fits_in_one_tile``.

    Keys that already fit use a regular join and keep any bucketing. Both tables are counted first
    and then read twice, so they should be materialized or cheap to compute. Their join keys must
    have the same types.
    """
    on, bands = list(on), _compute_hot_key_bands(left, right, on)
    if not bands:
        return left.join(right, on)
    is_hot = bands[0].holds_row
    tile_key = [*on, "_band0", "_band1"]

    def replicate_to_tiles(rows: DataFrame, side: int) -> DataFrame:
        row_band = F.pmod(F.hash(*rows.columns), bands[side].tasks).alias(
            f"_band{side}"
        )
        opposite_bands = F.explode(
            F.sequence(F.lit(0), bands[1 - side].tasks - 1)
        ).alias(f"_band{1 - side}")
        replicated_df = rows.filter(is_hot).select("*", row_band, opposite_bands)
        # An explicit partition count stops AQE from coalescing tiles because their input is small.
        return replicated_df.repartition(get_shuffle_partitions(rows), *tile_key)

    unskewed_df = left.filter(~is_hot).join(right.filter(~is_hot), on)
    return unskewed_df.union(
        replicate_to_tiles(left, 0)
        .join(replicate_to_tiles(right, 1), tile_key)
        .select(*unskewed_df.columns)
    )


class RepeatedJoin:
    """Joins a series of tables against the same materialized ``rows``.

    ``max_rows_per_key`` bounds the rows per key in ``rows``, and ``max_other_rows_per_key`` bounds
    them in the other tables. If the two bounds fit in one tile, skew detection is skipped. With
    ``in_buckets``, ``rows`` is shuffled once instead of for every join. Skewed keys are left out of
    the buckets, where each would overload a single task.
    """

    def __init__(
        self,
        rows: DataFrame,
        on: list[str],
        max_rows_per_key: int,
        max_other_rows_per_key: int,
        in_buckets: bool,
    ):
        self._on = on
        self._always_fits = fits_in_one_tile(
            rows, max_other_rows_per_key, max_rows_per_key
        )
        self._parts = [rows]
        if in_buckets and max_rows_per_key > get_skew_threshold(rows):
            is_skewed = find_skewed_groups(rows, on).holds_row
            self._parts = [
                materialize_bucketed(rows.filter(~is_skewed), on),
                rows.filter(is_skewed),
            ]
        elif in_buckets:
            self._parts = [materialize_bucketed(rows, on)]

    def join(self, other: DataFrame) -> DataFrame:
        """Inner join ``other`` with the materialized rows."""
        if self._always_fits:
            return other.join(self._parts[0], self._on)
        other = checkpoint(other)
        return union_all(grid_join(other, part, self._on) for part in self._parts)


def _compute_hot_key_bands(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> list[SkewedGroups]:
    """Compute each side's band counts for hot keys. Near-square tiles minimize replication."""
    threshold = get_skew_threshold(left)
    max_pairs = threshold * _PAIRS_PER_ROW
    sides = enumerate([left, right])
    keys = union_all(
        df.select(group_hash(on), F.lit(side).alias("side")) for side, df in sides
    )
    group_sizes = keys.groupBy("group").agg(
        *(F.expr(f"count_if(side = {i}) AS rows{i}") for i in (0, 1))
    )
    capacity_exprs = [
        f"greatest({isqrt(max_pairs)}, try_divide({max_pairs}, rows{other_side}))"
        for other_side in (1, 0)
    ]
    band_exprs = (
        f"ceil(rows{i} / least({threshold}, {capacity_exprs[i]})) AS bands{i}"
        for i in (0, 1)
    )
    return build_skewed_groups(
        group_sizes.filter("least(rows0, rows1) > 0").selectExpr("group", *band_exprs),
        on,
    )
