"""Per-day progress tracking, so that a multi-stage job can be interrupted at any point and resumed."""

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from ridetrace.operators.frames import filter_service_days
from ridetrace.schemas import Schema
from ridetrace.sources.daily import DailyInput
from ridetrace.sources.day_tables import DailyTable
from ridetrace.sources.storage import Location
from ridetrace.sources.tally import RowCounter

log = logging.getLogger(__name__)

StageBuilder = Callable[..., Sequence[DataFrame]]


class FailedDaysError(RuntimeError):
    """Raised when some days failed. Successful days are stored, so a rerun only retries the failures."""


class RestartableRun:
    """Writes each stage's tables under ``path``, partitioned by day, and marks completed days.

    The status marker, ``_progress/<stage>/<day>.json``, is written last. A day without one is
    recomputed, overwriting any partial output from an interrupted run.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Location(spark, path)
        self._failures: list[str] = []

    def stage(
        self,
        name: str,
        inputs: Mapping[str, DailyInput],
        outputs: Mapping[str, Schema],
        build: StageBuilder,
    ) -> list[DailyInput]:
        """Run ``build`` on unfinished days that have all ``inputs``; return the outputs for finished days.

        ``build`` takes one DataFrame per input and returns one DataFrame per output.
        """
        tables = [
            DailyTable(self._folder / table_name, schema)
            for table_name, schema in outputs.items()
        ]
        days = sorted({day for source in inputs.values() for day in source.days})
        pending_days = []
        for day in (day for day in days if not self._is_finished(name, day)):
            if missing_inputs := [
                input_name
                for input_name, source in inputs.items()
                if day not in source.days
            ]:
                log.warning(
                    "%s skips %s, which has no %s",
                    name,
                    day,
                    " or ".join(missing_inputs),
                )
                self.note(name, day).write_note(
                    {"status": "missing_input", "inputs": missing_inputs}
                )
            else:
                pending_days.append(day)
        if pending_days:
            self._attempt(name, pending_days, inputs, tables, build)
        finished_days = [day for day in days if self._is_finished(name, day)]
        return [
            DailyInput(table.read(finished_days), finished_days) for table in tables
        ]

    def finish(self) -> None:
        """Raise ``FailedDaysError`` if any day failed."""
        if self._failures:
            raise FailedDaysError(
                f"Failed: {', '.join(self._failures)}; see {self._progress}"
            )

    def note(self, stage: str, day: date) -> Location:
        """Return the location of the status marker for a stage and day."""
        return self._progress / stage / f"{day}.json"

    @property
    def _progress(self) -> Location:
        return self._folder / "_progress"

    def _is_finished(self, stage: str, day: date) -> bool:
        return self.note(stage, day).read_note().get("status") == "finished"

    def _attempt(
        self,
        name: str,
        days: list[date],
        inputs: Mapping[str, DailyInput],
        tables: Sequence[DailyTable],
        build: StageBuilder,
    ) -> None:
        """Process ``days`` as one batch. On failure, bisect the batch to isolate the failing days."""
        counters = {table.folder.name: RowCounter() for table in tables}
        try:
            results = build(
                *(filter_service_days(source.rows, days) for source in inputs.values())
            )
            for table, df, counter in zip(
                tables, results, counters.values(), strict=True
            ):
                table.replace_days(df, days, counter)
        except (PySparkException, Py4JJavaError) as error:
            if len(days) == 1:
                log.error("%s failed on %s: %.300s", name, days[0], error)
                self.note(name, days[0]).write_note(
                    {"status": "failed", "error": str(error)}
                )
                self._failures.append(f"{name} on {days[0]}")
                return
            for half in days[: len(days) // 2], days[len(days) // 2 :]:
                self._attempt(name, half, inputs, tables, build)
            return
        counts = {
            table_name: counter.by_day() for table_name, counter in counters.items()
        }
        for day in days:
            row_counts = {
                table_name: by_day.get(day, {}).get("count", 0)
                for table_name, by_day in counts.items()
            }
            self.note(name, day).write_note({"status": "finished", "rows": row_counts})
