"""DataFrame filter, join and projection helpers shared by several jobs."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetrace.functions.times import SUNDAY


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``keys`` on all its columns, using null-safe equality."""
    return _null_safe_join(df, keys, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no null-safe match in ``keys``, the complement of ``semi_join``."""
    return _null_safe_join(df, keys, "left_anti")


def _null_safe_join(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    condition = F.expr(" AND ".join(f"{name} <=> _key_{name}" for name in keys.columns))
    return df.join(with_prefix(keys, "_key_"), condition, how)


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Count ``df`` and add a broadcast hint if it has at most ``max_rows``. Assumes narrow rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive ``columns`` so that later filters reuse them instead of recomputing them.

    Spark pushes a filter through a projection by inlining it, but never through a generator.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline_outer(F.array(values)))


def collect_service_days(df: DataFrame) -> list[date]:
    """Return the distinct service days, sorted. Only one row per day is collected to the driver."""
    return sorted(
        row.service_date for row in df.select("service_date").distinct().collect()
    )


def filter_service_days(df: DataFrame, days: Iterable[date]) -> DataFrame:
    """Filter to the given service days. Scans of stored tables prune the other days."""
    return df.filter(F.col("service_date").isin(list(days)))


def filter_date_range(df: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Filter to service days from ``start`` to ``end`` inclusive; ``None`` means unbounded."""
    if start:
        df = df.filter(F.col("service_date") >= start)
    return df.filter(F.col("service_date") <= end) if end else df


def exclude_weekdays(df: DataFrame, weekdays: Sequence[int] = (SUNDAY,)) -> DataFrame:
    """Drop rows whose service day falls on one of ``weekdays``, where Monday is 0."""
    return df.filter(~F.weekday("service_date").isin(*weekdays))


def with_prefix(df: DataFrame, prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Prefix every column except those in ``keep`` and those that already have the prefix."""
    columns_to_rename = [
        name for name in df.columns if name not in keep and not name.startswith(prefix)
    ]
    return df.withColumnsRenamed({name: prefix + name for name in columns_to_rename})


def select_prefix(df: DataFrame, prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns, then those starting with ``prefix``, with the prefix removed."""
    prefixed_columns = [name for name in df.columns if name.startswith(prefix)]
    return df.select(
        *keep,
        *(F.col(name).alias(name.removeprefix(prefix)) for name in prefixed_columns),
    )
