"""Earliest-arrival search over observed bus trips, for many origins at once.

Each round adds one ride, as in RAPTOR (Delling, Pajor and Werneck, 2012). A round boards only where
the previous round improved the arrival time, and only buses that could not be boarded there before.
Buses may overtake each other, and pairs of calls within a trip are never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetrace.network.calls import (
    HUB_KEY,
    HUB_DAY_KEY,
    LABEL_KEY,
    ORIGIN_KEY,
    TRIP_KEY,
    PREDECESSOR_COLUMNS,
)
from ridetrace.network.lines import LinePartitionedCalls
from ridetrace.operators.frames import union_all
from ridetrace.operators.grid import RepeatedJoin, get_max_group_sizes
from ridetrace.operators.groups import get_skew_threshold, find_skewed_groups
from ridetrace.operators.labels import BestLabels, min_per_key
from ridetrace.service.runs import MAX_PLAUSIBLE_TRIP_EVENTS
from ridetrace.session import checkpoint, checkpoint_as_parquet

_NULL_DEADLINE_EXPR = "bigint(NULL) AS deadline_s"


@dataclass(frozen=True)
class _JoinBasedTrips:
    """Alternative to ``LinePartitionedCalls`` whose two joins can tile a trip of any size."""

    at_hubs: RepeatedJoin
    on_trips: RepeatedJoin
    way_back: Sequence[str]

    def ride(self, frontier: DataFrame, is_first: bool) -> DataFrame:
        """Board each trip at its earliest boardable call and return arrivals at its later calls."""
        boardable = self.at_hubs.join(
            frontier.withColumnRenamed("stop_id", "previous_stop_id")
        ).filter(
            "time_s >= ready_s AND (time_s >= least(was_ready_s, deadline_s)) IS NOT TRUE"
        )
        if is_first:
            boardable = boardable.filter("stop_id = previous_stop_id")
        boardable = boardable.withColumnsRenamed(
            {"stop_id": "from_stop_id", "time_s": "boarded_s"}
        )
        boarding_key = [*TRIP_KEY, "origin", "deadline_s"]
        earliest_boardings = min_per_key(
            boardable, boarding_key, "boarded_s", self.way_back[:-1]
        )
        arrivals = self.on_trips.join(earliest_boardings)
        arrivals = arrivals.filter(
            "time_s > boarded_s AND (time_s >= deadline_s) IS NOT TRUE"
        )
        return arrivals.select(*LABEL_KEY, "time_s", *HUB_KEY, *self.way_back)


class RideSearch:
    """Round-based search over the calls from ``get_trip_calls_with_hubs``.

    ``access`` holds the starting stops per ``ORIGIN_KEY``, with their hub and ``time_s``, and is
    read several times. The first ride boards at one of those stops. Each later ride boards at the
    hub where the previous one ended, at least ``transfer_s`` later.
    """

    def __init__(
        self,
        access: DataFrame,
        calls: DataFrame,
        transfer_s: int,
        max_rides: int | None = None,
    ):
        self._access = access
        self._transfer_s = transfer_s
        self._max_rides = max_rides
        self.calls = checkpoint_as_parquet(calls.distinct())

    def arrivals(self, egress: DataFrame | None = None) -> DataFrame:
        """Return the Pareto-optimal combinations of ``time_s`` and ``rides`` per ``LABEL_KEY``.

        Round ``max_rides`` may also return dominated arrivals. ``egress`` is a bucketed table of
        the ``walk_s`` from candidate stops to each origin's destination. If it is given, labels
        include ``PREDECESSOR_COLUMNS``, and those not on a fastest journey may be pruned.
        """
        predecessor_columns = PREDECESSOR_COLUMNS if egress else []
        strategies = self._fleets(self._access, self.calls, predecessor_columns)
        active_origins = None
        frontier = self._access.selectExpr(
            *LABEL_KEY,
            *HUB_KEY,
            "time_s AS ready_s",
            "bigint(NULL) AS was_ready_s",
            _NULL_DEADLINE_EXPR,
        )
        with BestLabels(frontier.sparkSession, LABEL_KEY, "time_s") as labels:
            for round_num in count(1):
                round_arrivals = union_all(
                    strategy.ride(frontier, is_first=round_num == 1)
                    for strategy in strategies
                )
                if round_num == self._max_rides:
                    results = [round_arrivals.withColumn("pass_num", F.lit(round_num))]
                    results += [labels.read()] if round_num > 1 else []
                    break
                if not (improved := labels.merge(round_arrivals, active_origins)):
                    results = [labels.read()]
                    break
                active_origins = improved.select(*ORIGIN_KEY)
                egress_labels = egress and labels.read(active_origins).join(
                    egress, LABEL_KEY
                )
                frontier = self._change(improved, egress_labels)
        return union_all(results).selectExpr(
            *LABEL_KEY, "time_s", "pass_num AS rides", *predecessor_columns
        )

    def _fleets(
        self, access: DataFrame, calls: DataFrame, predecessor_columns: Sequence[str]
    ) -> list[LinePartitionedCalls | _JoinBasedTrips]:
        """Split the trips between the two execution strategies, which give the same arrivals.

        Without a ride limit, an origin soon pairs with every bus in its component, and
        ``LinePartitionedCalls`` avoids shuffling those pairs. However, it cannot handle trips above
        the skew threshold or track predecessors on very long trips.
        """
        origin_dates = access.select(*ORIGIN_KEY).distinct().drop("origin")
        join_keys = (HUB_DAY_KEY, TRIP_KEY)
        max_origins, *max_group_sizes = get_max_group_sizes(
            origin_dates, *(calls.select(*key) for key in join_keys)
        )

        def build_join_strategy(calls: DataFrame, in_buckets: bool) -> _JoinBasedTrips:
            joins = (
                RepeatedJoin(calls, *key_and_size, max_origins, in_buckets)
                for key_and_size in zip(join_keys, max_group_sizes)
            )
            return _JoinBasedTrips(*joins, predecessor_columns)

        if self._max_rides is not None:
            return [build_join_strategy(calls, in_buckets=False)]
        traced = bool(predecessor_columns)
        skew_threshold = get_skew_threshold(calls)
        max_trip_calls = (
            min(skew_threshold, MAX_PLAUSIBLE_TRIP_EVENTS) if traced else skew_threshold
        )
        if max_group_sizes[-1] <= max_trip_calls:
            return [LinePartitionedCalls(calls, max_origins, traced)]
        is_skewed = find_skewed_groups(
            calls, TRIP_KEY, F.lit(skew_threshold / max_trip_calls)
        ).holds_row
        join_strategy = build_join_strategy(
            checkpoint(calls.filter(is_skewed)), in_buckets=False
        )
        return [
            LinePartitionedCalls(calls.filter(~is_skewed), max_origins, traced),
            join_strategy,
        ]

    def _change(
        self, improved: DataFrame, egress_labels: DataFrame | None
    ) -> DataFrame:
        """Build the next frontier: the new and previous ready times at each ``improved`` hub."""
        time_columns = {"ready_s": "time_s", "was_ready_s": "before"}
        frontier = improved.selectExpr(
            *LABEL_KEY,
            *HUB_KEY,
            *(
                f"{source} + {self._transfer_s} AS {name}"
                for name, source in time_columns.items()
            ),
        )
        station_frontier = min_per_key(
            frontier.filter("is_station"),
            [*HUB_DAY_KEY, "origin"],
            "ready_s",
            ["stop_id", "was_ready_s"],
        )
        frontier = frontier.filter("NOT is_station").unionByName(station_frontier)
        if not egress_labels:
            return frontier.selectExpr("*", _NULL_DEADLINE_EXPR)
        deadlines = egress_labels.groupBy(*ORIGIN_KEY).agg(
            F.expr("min(time_s + walk_s) AS deadline_s")
        )
        return frontier.join(deadlines, ORIGIN_KEY, "left").filter(
            "(ready_s >= deadline_s) IS NOT TRUE"
        )
