"""Temporal joins: as-of joins (nearest rows before and after) and band joins (within a range)."""

from collections.abc import Sequence
from copy import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetrace.functions import ColumnOrName, as_column
from ridetrace.functions.times import period_number, seconds_between, add_seconds
from ridetrace.operators.frames import union_all
from ridetrace.operators.grid import grid_join
from ridetrace.operators.groups import Groups, find_skewed_groups, time_slice_columns
from ridetrace.session import checkpoint

_PROBE_TURNS = 1024
_SORT_COLUMNS = ["_at", "_turn"]


class AsOfJoin:
    """Finds the nearest earlier and later right rows for each left row with the same ``by`` key.

    Both sides are unioned and sorted per key, so the join costs one shuffle however many rows a key
    has. ``traffic`` is any cheap table with some of the ``by`` columns, used to detect skew. If it
    is skewed on them, group sizes are measured and large groups are sliced by time, then by hash
    for left rows with the same timestamp. Pass a bool instead if the skew is already known.
    """

    def __init__(self, by: Sequence[str], traffic: DataFrame | bool):
        if not isinstance(traffic, bool):
            traffic = bool(
                find_skewed_groups(
                    traffic, [key for key in by if key in traffic.columns]
                )
            )
        self._by, self.has_crowds = by, traffic

    def on(self, by: Sequence[str]) -> "AsOfJoin":
        """Return a copy with different join keys, whose skew the same ``traffic`` must reflect."""
        clone = copy(self)
        clone._by = by
        return clone

    def around(
        self,
        left: DataFrame,
        left_time: ColumnOrName,
        right: DataFrame,
        right_time: str,
    ) -> DataFrame:
        """Add the structs ``earlier`` (at or before ``left_time``) and ``later`` to each left row.

        Each holds a right row's time and its other non-key columns, which break timestamp ties.
        """
        timeline, groups = self._sequence(left, left_time, right, right_time)
        with_neighbours = groups.with_known_neighbours(
            timeline, [*_SORT_COLUMNS, "_entry"], "_entry"
        )
        return with_neighbours.filter("_turn > 0").select(
            *left.columns, "earlier", "later"
        )

    def all_around(
        self,
        left: DataFrame,
        left_time: ColumnOrName,
        right: DataFrame,
        right_time: str,
    ) -> DataFrame:
        """Like ``around``, but add arrays of all distinct right rows at the two nearest timestamps.

        An array is empty if there is no match on that side.
        """
        timeline, groups = self._sequence(left, left_time, right, right_time)
        ties_struct = F.expr("IF(_turn = 0, struct(_at, ties), NULL)")
        with_ties = groups.with_ties(timeline, _SORT_COLUMNS, "_entry").withColumn(
            "_entry", ties_struct
        )
        match_exprs = (
            f"coalesce({side}.ties, array()) AS {side}" for side in ("earlier", "later")
        )
        with_neighbours = groups.with_known_neighbours(
            with_ties, _SORT_COLUMNS, "_entry"
        )
        return with_neighbours.filter("_turn > 0").selectExpr(
            *left.columns, *match_exprs
        )

    def _sequence(
        self,
        left: DataFrame,
        left_time: ColumnOrName,
        right: DataFrame,
        right_time: str,
    ) -> tuple[DataFrame, Groups]:
        value_cols = [
            name for name in right.columns if name not in (*self._by, right_time)
        ]
        right_rows = right.filter(
            " AND ".join(f"{key} IS NOT NULL" for key in self._by)
        ).select(
            *self._by,
            F.col(right_time).alias("_at"),
            F.struct(right_time, *value_cols).alias("_entry"),
        )
        salt = (
            F.pmod(F.hash(*left.columns), _PROBE_TURNS) + 1
            if self.has_crowds
            else F.lit(1)
        )
        left_rows = left.withColumns({"_at": as_column(left_time), "_turn": salt})
        timeline = union_all([left_rows, right_rows.withColumn("_turn", F.lit(0))])
        if not self.has_crowds:
            return timeline, Groups(self._by)
        timeline = checkpoint(timeline)
        return timeline, Groups.measured(
            timeline, self._by, *time_slice_columns("_at"), F.col("_turn")
        )


def band_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    time_cols: tuple[str, str],
    band_s: int,
    how: str = "inner",
) -> DataFrame:
    """Join rows that match on ``by`` and whose timestamps are less than ``band_s`` seconds apart.

    ``time_cols`` names the (left, right) timestamp columns. Each right row is replicated to the two
    time buckets that its band can overlap. Left rows aren't replicated, so left outer, semi and
    anti joins keep their semantics.
    """
    left, right, join_keys, within_band = _prepare_band_join(
        left, right, by, time_cols, band_s
    )
    key_aliases = {name: f"_key_{name}" for name in join_keys}
    keys_match = F.expr(
        " AND ".join(f"{name} = {alias}" for name, alias in key_aliases.items())
    )
    joined = left.join(
        right.withColumnsRenamed(key_aliases), keys_match & within_band, how
    )
    return joined.drop("_bucket", *key_aliases.values())


def tiled_band_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    time_cols: tuple[str, str],
    band_s: int,
) -> DataFrame:
    """Run an inner ``band_join`` of materialized tables, using ``grid_join`` for skewed buckets."""
    left, right, join_keys, within_band = _prepare_band_join(
        left, right, by, time_cols, band_s
    )
    return grid_join(left, right, join_keys).filter(within_band).drop("_bucket")


def _prepare_band_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    time_cols: tuple[str, str],
    band_s: int,
) -> tuple[DataFrame, DataFrame, list[str], Column]:
    left_time, right_time = time_cols
    first_bucket = period_number(add_seconds(right_time, -band_s), 2 * band_s)
    return (
        left.withColumn("_bucket", period_number(left_time, 2 * band_s)),
        right.withColumn("_bucket", F.explode(F.array(first_bucket, first_bucket + 1))),
        [*by, "_bucket"],
        F.abs(seconds_between(left_time, right_time)) < band_s,
    )
