"""Track the best label per key across the passes of an iterative search."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetrace.functions import ColumnOrName
from ridetrace.operators.bloom import apply_bloom_filter
from ridetrace.operators.buckets import BucketedTable

_TIEBREAK_BITS = 24


def tiebreak_hash(*columns: ColumnOrName) -> Column:
    """Return a hash of ``columns`` for breaking ties between rows with equal values."""
    return F.pmod(F.hash(*columns), 1 << _TIEBREAK_BITS)


def min_per_key(
    df: DataFrame, key: Sequence[str], value: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the minimum ``value`` per key, with the ``extra_cols`` of that row.

    ``value`` must be an integer below 2 ** 39. Ties are broken by a hash of ``value`` and
    ``extra_cols``. If those columns have fixed-width types, the aggregation needs no sort.
    """
    rank = F.shiftleft(value, _TIEBREAK_BITS) + tiebreak_hash(value, *extra_cols)
    extra_aggs = (F.min_by(name, rank).alias(name) for name in extra_cols)
    return df.groupBy(*key).agg(F.min(value).alias(value), *extra_aggs)


class BestLabels(AbstractContextManager):
    """A table bucketed by ``key``, to which each pass appends the labels that improve their key.

    A pass shuffles only its own candidates, to the buckets that already hold the earlier labels.
    Superseded labels are kept, so the table holds the Pareto front of pass count and ``value``.
    """

    def __init__(self, spark: SparkSession, key: Sequence[str], value: str):
        self._table = BucketedTable(spark, key)
        self._value = value
        self._passes = 0

    def merge(
        self, candidates: DataFrame, filter_df: DataFrame | None = None
    ) -> DataFrame | None:
        """Store and return the candidates that improve their key, or None if there are none.

        Adds a 1-based ``pass_num`` and ``before``, the previous best value, if any. ``filter_df``
        optionally prefilters the stored labels as in ``read``, and must cover every candidate.
        """
        key, value = self._table.key, self._value
        extra_cols = [name for name in candidates.columns if name not in (*key, value)]
        best = min_per_key(candidates, key, value, extra_cols)
        if self._passes:
            previous_best = (
                self.read(filter_df).groupBy(*key).agg(F.min(value).alias("before"))
            )
            best = best.join(previous_best.hint("merge"), key, "left")
            best = best.filter(f"before IS NULL OR {value} < before")
        else:
            best = best.withColumn("before", F.lit(None).cast("bigint"))
        self._passes += 1
        if self._table.append(best.withColumn("pass_num", F.lit(self._passes))).get[
            "rows"
        ]:
            return self._table.read().filter(f"pass_num = {self._passes}")
        return None

    def read(self, filter_df: DataFrame | None = None) -> DataFrame:
        """Return the labels of all passes so far.

        If ``filter_df`` is given, a Bloom filter drops most labels that match none of its rows.
        """
        labels = self._table.read().filter(f"pass_num <= {self._passes}")
        return apply_bloom_filter(labels, filter_df) if filter_df else labels

    def __exit__(self, *error) -> None:
        self._table.__exit__(*error)
