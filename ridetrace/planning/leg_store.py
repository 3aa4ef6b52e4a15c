"""A table of planned legs, kept up to date by upserting retried and late-arriving responses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetrace.operators.frames import union_all
from ridetrace.planning.responses import (
    get_latest_responses,
    explode_legs,
    parse_responses,
)
from ridetrace.schemas import PLAN_RESPONSES, PLANNED_LEGS, REQUEST_KEY
from ridetrace.session import checkpoint
from ridetrace.sources.day_tables import DailyTable
from ridetrace.sources.keyed_tables import KeyedTable
from ridetrace.sources.storage import Location


class LegStore:
    """Planned legs by service day, from the latest valid response to each request.

    Each response also writes one version marker: a row with ``fetched_at`` and no leg. Markers are
    written together with the legs, even for a response that has none. This makes merges idempotent:
    applying a batch twice, out of order or after an interruption always gives the same table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Location(spark, path)
        legs_schema = {**PLANNED_LEGS, "fetched_at": "timestamp_ntz"}
        self._table = KeyedTable(self._folder / "legs", legs_schema, REQUEST_KEY)
        quarantine_schema = {**PLAN_RESPONSES, "status": "string"}
        self.quarantine = DailyTable(self._folder / "quarantine", quarantine_schema)

    def legs(self) -> DataFrame:
        """Return the current legs, excluding version markers."""
        return self._table.read().filter("leg_id IS NOT NULL").select(*PLANNED_LEGS)

    def create(self, archived_legs: DataFrame) -> None:
        """Initialize the table from ``archived_legs``, unless it is already initialized."""
        marker_file = self._folder / "_created.json"
        if not marker_file.read_note():
            null_timestamp = F.lit(None).cast("timestamp_ntz")
            self._table.load(
                archived_legs.distinct().withColumn("fetched_at", null_timestamp)
            )
            marker_file.write_note({"status": "finished"})

    def merge(self, responses: DataFrame) -> None:
        """Upsert ``responses`` in one batch per fetch date, quarantining invalid ones."""
        parsed = checkpoint(parse_responses(responses))
        self._quarantine(parsed.filter("status != 'good'"))
        valid_responses = parsed.filter("status = 'good'").withColumn(
            "batch", F.to_date("fetched_at")
        )
        batches = (
            valid_responses.groupBy("batch")
            .agg(F.collect_set("service_date"))
            .collect()
        )
        for fetch_date, service_dates in sorted(batches):
            self._merge_batch(
                valid_responses.filter(F.col("batch") == fetch_date), service_dates
            )

    def _merge_batch(self, responses: DataFrame, service_dates: list[date]) -> None:
        version_markers = self._table.read(service_dates).filter("leg_id IS NULL")
        newer_responses = checkpoint(
            get_latest_responses(responses)
            .join(
                version_markers.selectExpr(*REQUEST_KEY, "fetched_at AS stored_at"),
                REQUEST_KEY,
                "left",
            )
            .filter("stored_at IS NULL OR fetched_at > stored_at")
        )
        updates = union_all(
            [
                explode_legs(newer_responses),
                newer_responses.select(*REQUEST_KEY, "fetched_at"),
            ]
        )
        self._table.upsert(updates, newer_responses.select(*REQUEST_KEY))

    def _quarantine(self, invalid_responses: DataFrame) -> None:
        dedup_key = [*REQUEST_KEY, "fetched_at"]
        self.quarantine.append(
            invalid_responses.select(*self.quarantine.schema)
            .join(self.quarantine.read(), dedup_key, "left_anti")
            .distinct()
        )
