"""Collect row counts per service date during a write, so reports don't need a second scan."""

from collections import defaultdict
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ridetrace.session import new_work_dir

# Observations don't support grouping, so use a histogram. It is exact if each date has its own bin.
_MAX_DAYS = 8192
_EPOCH = date(1970, 1, 1)


class RowCounter:
    """Count rows matching each named SQL condition, or all rows as ``count`` if none are given."""

    def __init__(self, **conditions: str):
        self._conditions = conditions or {"count": "true"}
        self._observation = Observation()

    def watching(self, df: DataFrame) -> DataFrame:
        """Attach the count metrics to ``df``. Write the result once, with no further shuffle."""
        histogram_exprs = (
            f"histogram_numeric(IF({condition}, double(unix_date(service_date)), NULL), {_MAX_DAYS})"
            for condition in self._conditions.values()
        )
        metrics = (
            F.expr(expr).alias(name)
            for expr, name in zip(histogram_exprs, self._conditions)
        )
        return df.observe(self._observation, *metrics)

    def stored(self, df: DataFrame) -> DataFrame:
        """Materialise and count ``df`` in one pass, as Parquet in the shared work directory."""
        work_dir = new_work_dir(df.sparkSession, "counted")
        self.watching(df).write.parquet(work_dir)
        return df.sparkSession.read.schema(df.schema).parquet(work_dir)

    def by_day(self) -> dict[date, dict[str, int]]:
        """Return the counts for each date with matching rows. Available after the write."""
        daily_counts = defaultdict(lambda: dict.fromkeys(self._conditions, 0))
        for name, bins in self._observation.get.items():
            for epoch_day, row_count in bins or ():
                daily_counts[_EPOCH + timedelta(round(epoch_day))][name] += round(
                    row_count
                )
        if len(daily_counts) >= _MAX_DAYS:
            raise ValueError(f"One run can only count under {_MAX_DAYS} days")
        return dict(sorted(daily_counts.items()))

    def most(self, name: str) -> int:
        """Return the maximum daily count for the named condition."""
        return max((counts[name] for counts in self.by_day().values()), default=0)

    def report(self, spark: SparkSession) -> DataFrame:
        """Return ``by_day`` as a DataFrame with one column per condition."""
        columns_ddl = "".join(f", `{name}` bigint" for name in self._conditions)
        rows = [(day, *counts.values()) for day, counts in self.by_day().items()]
        return spark.createDataFrame(rows, f"service_date date{columns_ddl}")


def build_value_counter(column: str, values: Iterable[str]) -> RowCounter:
    """Build a counter with one count per value of ``column``. Values are not SQL-escaped."""
    return RowCounter(**{value: f"{column} = '{value}'" for value in values})
