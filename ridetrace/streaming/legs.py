"""Live tables built from streams of stop events, planned legs and matched legs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetrace.functions.codes import normalize_route
from ridetrace.functions.times import seconds_between
from ridetrace.matching.rides import (
    BAND_S,
    BOARDING_KEY,
    to_departures,
    get_stop_passages,
)
from ridetrace.operators.frames import collect_service_days, union_all
from ridetrace.operators.time_joins import band_join
from ridetrace.planning.legs import LEG_KEY, filter_bus_legs, localize_legs
from ridetrace.schemas import ITINERARY_KEY, MATCHED_LEGS, STOP_EVENTS, Schema
from ridetrace.sources.day_tables import DailyTable
from ridetrace.streaming.runtime import Journal, LiveTable
from ridetrace.transfers.connections import connections, counted
from ridetrace.transfers.fare_window import LATE_PCT_EXPR


def _leg_schema(*names: str) -> Schema:
    return {name: MATCHED_LEGS[name] for name in names}


class DistinctEvents(LiveTable):
    """Deduplicated stop events with normalised routes.

    Duplicates are dropped no matter how late they arrive or how their route code is formatted.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._events = Journal(self.folder / "stop_events", STOP_EVENTS)

    def prepare(self, stop_events: DataFrame) -> DataFrame:
        return stop_events.withColumn(
            "route", normalize_route("route")
        ).dropDuplicates()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._events.record(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._events.read()


class LegDepartures(LiveTable):
    """Planned bus legs joined to observed departures from their first stop within the time band.

    Both streams are written to one journal. Each micro-batch joins its new legs to all departures,
    and earlier legs to its new departures, so each pair is emitted once regardless of arrival order.
    """

    _LEG = [*LEG_KEY, "route", "from_stop_id", "sch_start"]
    _DEPARTURE = [*BOARDING_KEY, "bus_code", "trip_num", "obs_start"]

    def __init__(self, spark: SparkSession, path: str, band_s: int = BAND_S):
        super().__init__(spark, path)
        self._band_s = band_s
        self._inputs = Journal(
            self.folder / "inputs", _leg_schema(*self._LEG, *self._DEPARTURE)
        )
        pair_schema = _leg_schema(
            *LEG_KEY, "bus_code", "trip_num", "obs_start", *self._LEG
        )
        self._pairs = Journal(
            self.folder / "pairs", {**pair_schema, "delay_s": "bigint"}
        )

    def prepare(self, planned_legs: DataFrame, stop_events: DataFrame) -> DataFrame:
        legs = filter_bus_legs(localize_legs(planned_legs)).select(*self._LEG)
        return union_all(
            [
                legs,
                to_departures(get_stop_passages(stop_events)).select(*self._DEPARTURE),
            ]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        days = self._inputs.record_unseen(
            batch_df.distinct(),
            batch_id,
            batch_df.columns,
            collect_service_days(batch_df),
        )

        def join_batches(leg_filter: str, departure_filter: str) -> DataFrame:
            legs = self._inputs.read(days, f"{leg_filter} AND sch_start IS NOT NULL")
            departures = self._inputs.read(
                days, f"{departure_filter} AND obs_start IS NOT NULL"
            )
            return band_join(
                departures.select(*self._DEPARTURE),
                legs.select(*self._LEG),
                BOARDING_KEY,
                ("obs_start", "sch_start"),
                self._band_s,
            )

        new_pairs = join_batches(f"batch = {batch_id}", f"batch <= {batch_id}").union(
            join_batches(f"batch < {batch_id}", f"batch = {batch_id}")
        )
        delay_s = seconds_between("sch_start", "obs_start")
        self._pairs.record(new_pairs.withColumn("delay_s", delay_s), batch_id)

    def read(self) -> DataFrame:
        return self._pairs.read()


class LateTransferCounts(LiveTable):
    """Daily counts of transfers and late transfers per first route.

    An out-of-order leg that falls between two known legs invalidates their transfer. For every
    itinerary affected by a micro-batch, the previous transfers are therefore retracted and the
    recomputed ones are added.
    """

    _ROUTE_DAY = {"service_date": "date", "first_route": "string"}

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        counts_schema = {**self._ROUTE_DAY, "transfers": "bigint", "late": "bigint"}
        self._legs = Journal(
            self.folder / "legs", _leg_schema(*LEG_KEY, "route", "obs_start")
        )
        self._changes = Journal(self.folder / "changes", counts_schema)
        self._totals = DailyTable(
            self.folder / "counts", {**counts_schema, "late_pct": "double"}
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if days := self._legs.record(
            filter_bus_legs(batch_df), batch_id, collect_service_days(batch_df)
        ):
            _, legs = self._legs.touched_by(batch_id, days, ITINERARY_KEY)
            deltas = self._signed(legs, 1).union(
                self._signed(legs.filter(f"batch < {batch_id}"), -1)
            )
            self._changes.record(self._summed(deltas), batch_id)
            totals = self._summed(self._changes.read(days)).filter("transfers > 0")
            self._totals.replace_days(totals.selectExpr("*", LATE_PCT_EXPR), days)

    def read(self) -> DataFrame:
        return self._totals.read()

    def _signed(self, legs: DataFrame, sign: int) -> DataFrame:
        transfers = counted(
            connections(legs.withColumn("leg_mode", F.lit("BUS")), ["route"])
        )
        return transfers.selectExpr(
            "service_date",
            "first.route AS first_route",
            f"{sign} AS transfers",
            f"IF(is_late, {sign}, 0) AS late",
        )

    def _summed(self, deltas: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("transfers", "late"))
        return deltas.groupBy(*self._ROUTE_DAY).agg(*sums)
