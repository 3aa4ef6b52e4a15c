"""Skew-aware window operations, for when one group may hold a large share of all rows.

A Spark window processes each group in a single task. That is the fastest plan for typical groups,
but it stalls on hot keys such as a placeholder bus code or a trunk-line stop. ``Groups`` therefore
measures group sizes first. Skewed groups are split into slices along their sort order, windows run
per slice, and a one-row summary of each slice carries row numbers, running totals and lag/lead
values across slice boundaries. Results are the same with or without slicing.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ridetrace.functions import ColumnOrName
from ridetrace.functions.times import period_number

SKEW_THRESHOLD_CONF_KEY = "spark.ridetrace.crowdedGroupRows"
DEFAULT_SKEW_THRESHOLD_ROWS = 200_000

_SKEW_HASH_BUCKETS = 1 << 16


@dataclass(frozen=True)
class SkewedGroups:
    """A predicate for rows in skewed groups, and the number of ``tasks`` a row's group needs."""

    holds_row: Column
    tasks: Column


def get_skew_threshold(df: DataFrame) -> int:
    """Return the maximum number of rows of one group that a single task should process."""
    return int(
        df.sparkSession.conf.get(
            SKEW_THRESHOLD_CONF_KEY, str(DEFAULT_SKEW_THRESHOLD_ROWS)
        )
    )


def group_hash(by: Sequence[str]) -> Column:
    """Return a hash of the grouping columns, aliased as ``group``, for counting group sizes."""
    return F.xxhash64(*by).alias("group")


def find_skewed_groups(
    df: DataFrame, by: Sequence[str], weight: Column | None = None
) -> SkewedGroups | None:
    """Detect skewed groups by row count or total ``weight``; return None if there are none."""
    group_size = F.count("*") if weight is None else F.sum(weight)
    task_counts = df.groupBy(group_hash(by)).agg(
        F.ceil(group_size / get_skew_threshold(df)).alias("tasks")
    )
    return next(iter(build_skewed_groups(task_counts, by)), None)


def build_skewed_groups(
    task_counts: DataFrame, by: Sequence[str]
) -> list[SkewedGroups]:
    """Build one ``SkewedGroups`` per task-count column after ``group``; none if all counts are 1.

    Groups are mapped to a fixed number of hash buckets. This bounds the data collected to the
    driver however many groups are skewed, and avoids a join on the hot keys. A bucket collision
    with a skewed group only causes an unnecessary split.
    """
    count_cols = task_counts.columns[1:]
    skewed = task_counts.filter(" OR ".join(f"{name} > 1" for name in count_cols))
    buckets = (
        skewed.groupBy(F.pmod("group", _SKEW_HASH_BUCKETS)).max(*count_cols).collect()
    )
    if not buckets:
        return []
    bucket_sql = f"pmod(xxhash64({', '.join(by)}), {_SKEW_HASH_BUCKETS})"

    def in_buckets_sql(bucket_ids: Iterable[int]) -> str:
        return f"{bucket_sql} IN ({', '.join(map(str, bucket_ids))})"

    def task_count_expr(col_index: int) -> Column:
        buckets_by_tasks = defaultdict(list)
        for row in buckets:
            buckets_by_tasks[row[col_index]].append(row[0])
        cases = " ".join(
            f"WHEN {in_buckets_sql(ids)} THEN {tasks}"
            for tasks, ids in buckets_by_tasks.items()
        )
        return F.expr(f"CASE WHEN NOT {is_skewed_sql} THEN 1 {cases} END")

    is_skewed_sql = in_buckets_sql(row[0] for row in buckets)
    return [
        SkewedGroups(F.expr(is_skewed_sql), task_count_expr(i + 1))
        for i in range(len(count_cols))
    ]


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    skewed_groups: SkewedGroups | None,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` with ``lookup_df``, salting skewed keys and replicating their lookup rows."""
    if not skewed_groups:
        return df.join(lookup_df, list(on), how)
    salted = df.withColumn("_salt", F.pmod(F.hash(*spread_by), skewed_groups.tasks))
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), skewed_groups.tasks - 1))
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def time_slice_columns(time_col: str) -> list[Column]:
    """Return progressively finer time buckets: 10 minutes, 30 seconds and 1 second."""
    return [period_number(time_col, length_s) for length_s in (600, 30, 1)]


@dataclass(frozen=True)
class _WindowScan:
    """A per-slice window expression, and how to combine it with the earlier (or later) slices."""

    within_slice: Column
    aggregate: Callable[[ColumnOrName], Column]
    value: ColumnOrName
    combine: Callable[[Column, Column], Column] = F.coalesce
    backwards: bool = False


@dataclass(frozen=True)
class Groups:
    """A grouping by the non-null columns ``by``, with the ``levels`` at which groups are sliced.

    Each level pairs a predicate that selects the rows to slice with an expression for their slice
    number. Compared level by level, slice numbers must be non-decreasing in the sort order passed
    to the methods.
    """

    by: Sequence[str]
    levels: Sequence[tuple[Column, Column]] = ()

    @classmethod
    def measured(
        cls, df: DataFrame, by: Sequence[str], *slice_exprs: Column
    ) -> "Groups":
        """Slice the skewed groups of ``df`` by progressively finer ``slice_exprs`` until they fit.

        Each expression considered triggers one count job. Usually only the first is considered.
        """
        groups, still_skewed = cls(by), F.lit(True)
        for slice_expr in slice_exprs:
            skewed_groups = find_skewed_groups(groups._with_slices(df), groups._keys)
            if not skewed_groups:
                break
            still_skewed = still_skewed & skewed_groups.holds_row
            groups = cls(by, [*groups.levels, (still_skewed, slice_expr)])
        return groups

    @classmethod
    def all_sliced(cls, by: Sequence[str], slice_expr: Column) -> "Groups":
        """Slice every group. Intended for inherently large groups, such as files and days."""
        return cls(by, [(F.lit(True), slice_expr)])

    @property
    def is_sliced(self) -> bool:
        """Whether any group is split into slices."""
        return bool(self.levels)

    def with_row_number(
        self, df: DataFrame, order_by: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add the 1-based row number within each group."""
        row_number = F.row_number().over(self._window(order_by)).cast("bigint")
        return self._scanned(
            df, {output_col: _WindowScan(row_number, F.sum, F.lit(1), _add_carry)}
        )

    def with_running_sum(
        self, df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
    ) -> DataFrame:
        """Add the cumulative sum of ``value_col``, including the current row."""
        window = self._window(order_by).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._scanned(
            df,
            {
                output_col: _WindowScan(
                    F.sum(value_col).over(window), F.sum, value_col, _add_carry
                )
            },
        )

    def with_least_later(
        self, df: DataFrame, order_by: Sequence[str], **value_cols: str
    ) -> DataFrame:
        """Add the minimum of each of ``value_cols`` over the following rows of the group."""
        following_rows = self._window(order_by, backwards=True).rowsBetween(
            Window.unboundedPreceding, -1
        )
        scans = {
            name: _WindowScan(
                F.min(value_col).over(following_rows),
                F.min,
                value_col,
                F.least,
                backwards=True,
            )
            for name, value_col in value_cols.items()
        }
        return self._scanned(df, scans)

    def with_next(
        self, df: DataFrame, order_by: Sequence[str], extra_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``next``: the next row's ``order_by`` and ``extra_cols``, null for the last row."""
        row_struct = F.struct(*order_by, *extra_cols)
        next_row = F.lead(row_struct).over(self._window(order_by))
        return self._scanned(
            df, {"next": _WindowScan(next_row, F.min, row_struct, backwards=True)}
        )

    def with_previous(
        self, df: DataFrame, order_by: Sequence[str], extra_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``previous``: the prior row's ``order_by`` and ``extra_cols``, null for the first."""
        row_struct = F.struct(*order_by, *extra_cols)
        previous_row = F.lag(row_struct).over(self._window(order_by))
        return self._scanned(
            df, {"previous": _WindowScan(previous_row, F.max, row_struct)}
        )

    def with_known_neighbours(
        self, df: DataFrame, order_by: Sequence[str], value_col: str
    ) -> DataFrame:
        """Add ``earlier`` and ``later``: the nearest non-null ``value_col`` before and after a row.

        ``value_col`` must increase monotonically with ``order_by``.
        """
        previous_value, next_value = (
            F.expr(f"{func}({value_col}) IGNORE NULLS").over(self._window(order_by))
            for func in ("lag", "lead")
        )
        later_scan = _WindowScan(next_value, F.min, value_col, backwards=True)
        return self._scanned(
            df,
            {
                "earlier": _WindowScan(previous_value, F.max, value_col),
                "later": later_scan,
            },
        )

    def with_ties(
        self, df: DataFrame, order_by: Sequence[str], value_col: str
    ) -> DataFrame:
        """Add ``ties``: the distinct non-null ``value_col`` values of rows tied on ``order_by``."""
        peer_rows = self._window(order_by).rangeBetween(
            Window.currentRow, Window.currentRow
        )
        return self._with_slices(df).withColumn(
            "ties", F.collect_set(value_col).over(peer_rows)
        )

    def with_totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates to every row."""
        if not self.is_sliced:
            window = Window.partitionBy(*self.by)
            return df.withColumns(
                {name: agg.over(window) for name, agg in aggregates.items()}
            )
        agg_exprs = (agg.alias(name) for name, agg in aggregates.items())
        return self.join(df, df.groupBy(*self.by).agg(*agg_exprs))

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        condition: Column | None = None,
        how: str = "inner",
    ) -> DataFrame:
        """Join ``df`` with a few ``lookup_df`` rows per group, replicating them to every slice.

        Uses a sort-merge join, so rows already partitioned by a window aren't shuffled again.
        """
        output_cols = [
            *df.columns,
            *(name for name in lookup_df.columns if name not in self.by),
        ]
        if self.is_sliced:
            df = self._with_slices(df)
            slices = self._only_crowded(df).select(*self._keys).distinct()
            lookup_df = lookup_df.join(slices, list(self.by), "left").fillna(
                0, self._slice_names
            )
        lookup_df = lookup_df.withColumnsRenamed(
            {key: f"_other{key}" for key in self._keys}
        )
        keys_match = F.expr(" AND ".join(f"{key} = _other{key}" for key in self._keys))
        join_condition = keys_match if condition is None else keys_match & condition
        return df.join(lookup_df.hint("merge"), join_condition, how).select(
            *output_cols
        )

    @property
    def _slice_names(self) -> list[str]:
        return [f"_slice{level}" for level in range(len(self.levels))]

    @property
    def _keys(self) -> list[str]:
        return [*self.by, *self._slice_names]

    def _window(self, order_by: Sequence[str], backwards: bool = False) -> WindowSpec:
        return Window.partitionBy(*self._keys).orderBy(
            *map(F.desc, order_by) if backwards else order_by
        )

    def _with_slices(self, df: DataFrame) -> DataFrame:
        for name, (is_skewed, slice_expr) in zip(self._slice_names, self.levels):
            if name not in df.columns:
                df = df.withColumn(
                    name, F.coalesce(F.when(is_skewed, slice_expr), F.lit(0))
                )
        return df

    def _only_crowded(self, df: DataFrame) -> DataFrame:
        is_skewed, _ = self.levels[0]
        return df.filter(is_skewed)

    def _scanned(self, df: DataFrame, scans: dict[str, _WindowScan]) -> DataFrame:
        """Add one column per scan. Slice columns are kept so that later steps reuse the shuffle."""
        window_exprs = {name: scan.within_slice for name, scan in scans.items()}
        if not self.is_sliced:
            return df.withColumns(window_exprs)
        df = self._with_slices(df)
        slice_aggs = []
        carry_exprs = {}
        combined_exprs = {}
        for name, scan in scans.items():
            carry_col = f"_carried_{name}"
            cross_slice_window = (
                Window.partitionBy(*self.by)
                .orderBy(*map(F.desc if scan.backwards else F.asc, self._slice_names))
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            slice_aggs.append(scan.aggregate(scan.value).alias(carry_col))
            carry_exprs[carry_col] = scan.aggregate(carry_col).over(cross_slice_window)
            combined_exprs[name] = scan.combine(F.col(name), F.col(carry_col))
        slices = (
            self._only_crowded(df)
            .groupBy(*self._keys)
            .agg(*slice_aggs)
            .withColumns(carry_exprs)
        )
        joined = df.withColumns(window_exprs).join(slices, self._keys, "left")
        return joined.withColumns(combined_exprs).drop(*carry_exprs)


def _add_carry(within_slice: Column, carried: Column) -> Column:
    return within_slice + F.coalesce(carried, F.lit(0))


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows of each group. Spark pushes the limit below the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(f"_place <= {n}").drop("_place")


def sample_every_nth(
    df: DataFrame, groups: Groups, order_by: Sequence[str], n: int = 2
) -> DataFrame:
    """Return a systematic sample: rows 1, n + 1, 2n + 1, ... of each group, with ``row_num``."""
    numbered = groups.with_row_number(df, order_by, "row_num")
    return numbered.filter(f"(row_num - 1) % {n} = 0").select(*df.columns, "row_num")
