"""Tables partitioned by service date, so that a rerun overwrites only the affected partitions."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter

from ridetrace.schemas import Schema, to_ddl
from ridetrace.sources.csv_files import Dialect
from ridetrace.sources.storage import Location
from ridetrace.sources.tables import empty_table
from ridetrace.sources.tally import RowCounter

_PARTITION_PREFIX = "service_date="


def partition_name(day: date, **below: int) -> str:
    """Return the table-relative path of a date partition or one of its subpartitions."""
    return "/".join(
        [
            f"{_PARTITION_PREFIX}{day}",
            *(f"{name}={value}" for name, value in below.items()),
        ]
    )


@dataclass(frozen=True)
class DailyTable:
    """A date-partitioned Spark table in ``folder``, stored as Parquet, or CSV given a ``dialect``.

    If ``order`` is set, each date's rows are sorted by those columns within and across its files.
    ``split_by`` lists additional partition columns under the service date.
    """

    folder: Location
    schema: Schema
    order: Sequence[str] = ()
    dialect: Dialect | None = None
    split_by: Sequence[str] = ()

    def days(self) -> list[date]:
        """Return the partition dates in ascending order."""
        names = (entry.name for entry in self.folder.children())
        iso_dates = (
            name.removeprefix(_PARTITION_PREFIX)
            for name in names
            if name.startswith(_PARTITION_PREFIX)
        )
        return [date.fromisoformat(day) for day in iso_dates]

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the partitions for ``days`` (default: all) without listing other dates' files."""
        return self.read_partitions(
            map(partition_name, self.days() if days is None else days)
        )

    def read_partitions(self, partition_names: Iterable[str]) -> DataFrame:
        """Read the named partitions, skipping any that don't exist."""
        paths = [str(partition) for partition in self.existing(partition_names)]
        if not paths:
            return empty_table(self.folder.spark, self.schema)
        reader = self.folder.spark.read.schema(to_ddl(self.schema))
        df = reader.load(paths, basePath=str(self.folder), **self._format).select(
            *self.schema
        )
        return self.dialect.unescaped(df) if self.dialect else df

    def existing(self, partition_names: Iterable[str]) -> list[Location]:
        """Return the locations of the named partitions that exist."""
        partitions = (self.folder / name for name in sorted(set(partition_names)))
        return [partition for partition in partitions if partition.exists()]

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to their date partitions."""
        self._writer(rows).save(str(self.folder), mode="append", **self._format)

    def replace_days(
        self,
        rows: DataFrame,
        days: Iterable[date] = (),
        tally: RowCounter | None = None,
    ) -> None:
        """Overwrite the date partitions present in ``rows``, leaving the others unchanged.

        ``days`` lists the processed dates; existing partitions for any without rows are truncated.
        If given, ``tally`` counts the rows during the write.
        """
        self.replace_partitions(rows, map(partition_name, days), tally)

    def replace_partitions(
        self,
        rows: DataFrame,
        partition_names: Iterable[str] = (),
        tally: RowCounter | None = None,
    ) -> None:
        """Overwrite the partitions present in ``rows`` and truncate the other named partitions."""
        old_files = {
            partition: partition.first_file()
            for partition in self.existing(partition_names)
        }
        if not self.order:
            # Rebalance to avoid small files: otherwise every task writes to every partition.
            rows = rows.hint("rebalance", "service_date", *self.split_by)
        writer = self._writer(rows, tally).option("partitionOverwriteMode", "dynamic")
        writer.save(str(self.folder), mode="overwrite", **self._format)
        for partition, old_file in old_files.items():
            if old_file and old_file.exists():
                self.write_empty(partition)

    def write_empty(self, partition: Location) -> None:
        """Write an empty partition that preserves the table's schema."""
        empty_df = self.read(days=()).drop("service_date", *self.split_by)
        empty_df.write.save(str(partition), mode="overwrite", **self._format)

    @property
    def _format(self) -> dict:
        return (
            {"format": "csv", **self.dialect.options}
            if self.dialect
            else {"format": "parquet"}
        )

    def _writer(
        self, rows: DataFrame, tally: RowCounter | None = None
    ) -> DataFrameWriter:
        self.folder.claim()
        rows = rows.select(*self.schema)
        partition_cols = ["service_date", *self.split_by]
        if self.order:
            sort_cols = [*partition_cols, *self.order]
            rows = rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        rows = tally.watching(rows) if tally else rows
        return (self.dialect.escaped(rows) if self.dialect else rows).write.partitionBy(
            *partition_cols
        )


def write_daily_partitions(
    rows: DataFrame,
    path: str | Location,
    days: Iterable[date] = (),
    tally: RowCounter | None = None,
    **layout,
) -> DailyTable:
    """Write ``rows`` by service date, overwriting only the processed dates; return the table."""
    table = DailyTable(
        Location(rows.sparkSession, str(path)), dict(rows.dtypes), **layout
    )
    table.replace_days(rows, days, tally)
    return table


def write_and_count(
    rows: DataFrame,
    path: str,
    days: Iterable[date],
    tally: RowCounter | None = None,
    **layout,
) -> DataFrame:
    """Call ``write_daily_partitions`` and return the ``tally`` report (default: rows per date)."""
    tally = tally or RowCounter()
    write_daily_partitions(rows, path, days, tally, **layout)
    return tally.report(rows.sparkSession)
