"""Origin-to-destination journey search, partitioned by each day's connected components.

A journey never leaves the component formed by trips and stations. For components within the skew
threshold, origins are hashed into salted partitions (``lane``) that run every search round locally,
without a shuffle between rounds, and return only the rides of the best journeys. Larger components
are searched one distributed round at a time.

Each trip is packed into one row of arrays, as are the access and egress walks of a journey.
Individual calls are shuffled only to build those rows, and individual walks are never shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetrace.network.calls import (
    JOURNEY_RANK_COLUMNS,
    HUB_KEY,
    LABEL_KEY,
    ORIGIN_KEY,
    STOP_DAY_KEY,
    TRIP_KEY,
    PREDECESSOR_COLUMNS,
    turn,
)
from ridetrace.network.ride_table import (
    RideTable,
    find_first_trip_calls,
    factorize_columns,
)
from ridetrace.operators.buckets import materialize_bucketed
from ridetrace.operators.frames import union_all
from ridetrace.operators.graphs import connected_components
from ridetrace.operators.groups import get_skew_threshold, find_skewed_groups
from ridetrace.operators.packing import flattened, packed_stretches, unpacked
from ridetrace.session import (
    checkpoint_as_parquet,
    register_pickle_by_value,
    get_shuffle_partitions,
)

register_pickle_by_value(__name__)

_NETWORK_KEY = ["component", "service_date"]
_LANE_KEY = [*_NETWORK_KEY, "lane"]
_NODE_KEY = ["node", "service_date"]
_CALL_COLUMNS = ["stop_id", "time_s"]
_WALK_COLUMNS = ["stop_id", "walk_s"]
_UNREACHABLE = 1 << 60

# A trip with up to this many calls counts as one row of load. Beyond that, load grows quadratically.
_CALLS_PER_ROW = 16


class NetworkComponents:
    """The output of ``get_trip_calls``, grouped by connected component.

    The ``stops`` argument maps each ``STOP_DAY_KEY`` of the calls to its hub. The ``stops``
    attribute holds the same rows with their ``component`` ID added.
    """

    def __init__(self, calls: DataFrame, stops: DataFrame):
        self._trips = checkpoint_as_parquet(_pack_calls_by_trip(calls.dropna()))
        stops = checkpoint_as_parquet(stops)
        served_stops = self._trips.selectExpr(
            *_NODE_KEY, "explode(stop_id) AS stop_id"
        ).distinct()
        served_stops = checkpoint_as_parquet(
            served_stops.join(stops.select(*STOP_DAY_KEY, "hub_id"), STOP_DAY_KEY)
        )
        hubs = served_stops.groupBy("hub_id", "service_date").agg(
            F.min("node").alias("other")
        )
        edges = served_stops.join(hubs, ["hub_id", "service_date"])
        nodes = self._trips.groupBy(*_NODE_KEY).agg(F.sum("load").alias("load"))
        nodes = nodes.join(
            connected_components(nodes, edges, ["service_date"]), _NODE_KEY
        )
        self._nodes = checkpoint_as_parquet(nodes)
        is_small = (F.sum("load") <= get_skew_threshold(calls)).alias("is_small")
        self._large = checkpoint_as_parquet(
            self._nodes.groupBy(*_NETWORK_KEY).agg(is_small).filter("NOT is_small")
        )
        self._all_small = self._large.isEmpty()
        stop_components = (
            self._with_component(served_stops)
            .select(*STOP_DAY_KEY, "component")
            .distinct()
        )
        self.stops = checkpoint_as_parquet(stops.join(stop_components, STOP_DAY_KEY))

    def ends(self, walks: DataFrame) -> DataFrame:
        """Pack and checkpoint the walks of each ``ORIGIN_KEY`` for ``large`` and ``search_small``.

        Each walk has a ``walk_s`` to or from one of ``stops``. Access walks (to the first bus) also
        have a ``start_s``, which is null for egress walks (to the destination).
        """
        key = [*ORIGIN_KEY, "component", "start_s"]
        return checkpoint_as_parquet(
            packed_stretches(walks.select(*key, *_WALK_COLUMNS), key)
        )

    def large(self, ends: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame] | None:
        """Return access, calls and bucketed egress for components over the skew threshold, if any."""
        if self._all_small:
            return None
        ends, trips = (
            df.join(self._large, _NETWORK_KEY, "left_semi")
            for df in (ends, self._with_component(self._trips))
        )
        egress_walks = ends.filter("start_s IS NULL")
        hubs = self.stops.select(*STOP_DAY_KEY, *HUB_KEY)
        access_walks = ends.filter("start_s IS NOT NULL").join(
            egress_walks, ["origin", *_NETWORK_KEY], "left_semi"
        )
        access = unpacked(access_walks, _WALK_COLUMNS, "place").selectExpr(
            *LABEL_KEY, "start_s + walk_s AS time_s"
        )
        calls = (
            unpacked(trips, _CALL_COLUMNS, "place")
            .select(*TRIP_KEY, *_CALL_COLUMNS)
            .join(hubs, STOP_DAY_KEY)
        )
        egress = unpacked(egress_walks, _WALK_COLUMNS, "place").select(
            *LABEL_KEY, "walk_s"
        )
        return (
            checkpoint_as_parquet(access.join(hubs, STOP_DAY_KEY)),
            calls,
            materialize_bucketed(egress, LABEL_KEY),
        )

    def search_small(self, ends: DataFrame, transfer_s: int) -> DataFrame:
        """Run ``compute_journey_labels`` for each origin in components within the skew threshold."""
        stations = self.stops.filter("is_station").groupBy(*_NETWORK_KEY, "hub_id")
        stations = stations.agg(F.collect_set("stop_id").alias("stop_id"))
        parts = union_all([self._with_component(self._trips), stations])
        if not self._all_small:
            ends, parts = (
                df.join(self._large, _NETWORK_KEY, "left_anti") for df in (ends, parts)
            )
        skewed_groups = find_skewed_groups(ends, _NETWORK_KEY, F.size("stop_id"))
        num_salts = skewed_groups.tasks if skewed_groups else F.lit(1)
        origin_salt = F.pmod(F.hash("origin"), num_salts).alias("lane")
        all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("lane")
        salted_dfs = (
            ends.select(
                "component", origin_salt, *ORIGIN_KEY, "start_s", *_WALK_COLUMNS
            ),
            parts.select("component", all_salts, *TRIP_KEY, *_CALL_COLUMNS, "hub_id"),
        )
        ends, parts = (
            df.repartition(get_shuffle_partitions(df), *_LANE_KEY) for df in salted_dfs
        )
        parts = parts.withColumn("turn", F.zip_with("time_s", "stop_id", turn))
        long_columns = (
            f"0L AS {name}"
            for name in (
                "origin",
                *_CALL_COLUMNS,
                "rides",
                *PREDECESSOR_COLUMNS,
                *JOURNEY_RANK_COLUMNS,
            )
        )
        schema = parts.selectExpr(*TRIP_KEY, *long_columns).schema.toNullable()
        cogrouped = ends.groupBy(*_LANE_KEY).cogroup(parts.groupBy(*_LANE_KEY))
        return cogrouped.applyInArrow(partial(_search_lane, transfer_s), schema)

    def _with_component(self, df: DataFrame) -> DataFrame:
        return df.join(self._nodes.select(*_NODE_KEY, "component"), _NODE_KEY)


def _pack_calls_by_trip(calls: DataFrame) -> DataFrame:
    """Return one row per trip, with its distinct calls as arrays, its ``load`` and a ``node``.

    Trips with the same minimum stop ID share a node. A skewed trip is split across several rows,
    which also share a node.
    """
    skewed_groups = find_skewed_groups(calls, TRIP_KEY)
    num_splits, is_split = (
        (skewed_groups.tasks, skewed_groups.holds_row)
        if skewed_groups
        else (F.lit(1), F.lit(False))
    )
    trips = calls.groupBy(*TRIP_KEY, F.pmod(F.hash(*_CALL_COLUMNS), num_splits))
    trips = trips.agg(
        F.expr("sort_array(collect_set(struct(time_s, stop_id))) AS calls")
    )
    node = F.when(is_split, F.xxhash64(*TRIP_KEY)).otherwise(
        F.array_min("calls.stop_id")
    )
    load = F.greatest(F.lit(1), num_splits * (F.size("calls") / _CALLS_PER_ROW) ** 2)
    array_columns = (f"calls.{name}" for name in _CALL_COLUMNS)
    return trips.select(
        *TRIP_KEY, *array_columns, node.alias("node"), load.alias("load")
    )


def _search_lane(transfer_s: int, ends: pa.Table, parts: pa.Table) -> pa.Table:
    """Unpack and search one salted partition.

    ``parts`` holds the component's trips and stations. Only station rows have a ``hub_id``.
    """
    if not len(ends):
        return pa.table({})
    is_trip = parts["hub_id"].is_null()
    platforms = flattened(parts.select(["hub_id", "stop_id"]).drop_null(), ["stop_id"])
    calls = flattened(
        parts.select([*TRIP_KEY, *_CALL_COLUMNS, "turn"]).filter(is_trip),
        [*_CALL_COLUMNS, "turn"],
    )
    station_ids = platforms["hub_id"].take(
        pc.index_in(calls["stop_id"], platforms["stop_id"])
    )
    calls = calls.append_column("hub_id", pc.coalesce(station_ids, calls["stop_id"]))
    calls = calls.append_column("is_station", station_ids.is_valid())
    ends = flattened(ends.select(["origin", "start_s", *_WALK_COLUMNS]), _WALK_COLUMNS)
    stop_arrival_s = pc.add(ends["start_s"], ends["walk_s"])
    egress_s = pc.if_else(stop_arrival_s.is_null(), ends["walk_s"], None)
    ends = ends.drop_columns("walk_s").append_column("walk_s", egress_s)
    return compute_journey_labels(
        transfer_s, ends.append_column("time_s", stop_arrival_s), calls
    )


def compute_journey_labels(
    transfer_s: int, ends: pa.Table, calls: pa.Table
) -> pa.Table:
    """Return the labels of the fastest journeys over ``calls`` from access stops to egress stops.

    In ``ends``, access rows have a ``time_s`` and egress rows have a ``walk_s``. Each origin gets
    the journey with the lowest ``JOURNEY_RANK_COLUMNS``, and each label gets the first bus that
    made its ride.
    """
    calls = calls.sort_by([("time_s", "ascending"), ("turn", "ascending")])
    ends = ends.sort_by("origin")
    (origin_codes,), (call_stops, walk_stops) = factorize_columns(
        ["origin"], ends
    ), factorize_columns(["stop_id"], calls, ends)
    start_s, walk_s = (
        ends[name].fill_null(2 * _UNREACHABLE).to_numpy()
        for name in ("time_s", "walk_s")
    )
    search = _RoundBasedSearch(calls, call_stops, transfer_s)
    results = [np.empty((8, 0), np.int64)]
    for offset, batch in search.from_stops.shares(origin_codes):
        journeys = search.fastest_ways(
            origin_codes[batch] - offset,
            walk_stops[batch],
            start_s[batch],
            walk_s[batch],
        )
        results += [
            np.stack([origins + offset, *label]) for origins, *label in journeys
        ]
    origins, rides, previous_idx, board_idx, alight_idx, *rank_values = np.concatenate(
        results, axis=1
    )
    trip_call_idx = find_first_trip_calls(
        calls, call_stops, TRIP_KEY, board_idx, alight_idx
    )
    labels = {
        "origin": ends["origin"].unique().take(origins),
        **{name: calls[name].take(trip_call_idx) for name in TRIP_KEY},
        **{name: calls[name].take(alight_idx) for name in _CALL_COLUMNS},
        "rides": rides,
        "previous_stop_id": calls["stop_id"].take(previous_idx),
        "from_stop_id": calls["stop_id"].take(board_idx),
        "boarded_s": calls["time_s"].take(board_idx),
        **dict(zip(JOURNEY_RANK_COLUMNS, rank_values)),
    }
    return pa.table(labels)


class _RoundBasedSearch:
    """Searches a component's ``calls``, which must be sorted by time, adding one ride per round."""

    def __init__(self, calls: pa.Table, stops: np.ndarray, transfer_s: int):
        self._times = calls["time_s"].to_numpy()
        self._stops = stops
        self._transfer_s = transfer_s
        self._stop_ids = calls["stop_id"].to_numpy()
        (trips,), (self._hubs,) = factorize_columns(TRIP_KEY, calls), factorize_columns(
            HUB_KEY, calls
        )
        self.from_stops = RideTable(self._times, trips, stops, stops)
        self._from_hubs = RideTable(self._times, trips, self._hubs, stops)

    def fastest_ways(
        self,
        origins: np.ndarray,
        locations: np.ndarray,
        ready_s: np.ndarray,
        walk_s: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the rides of each origin's fastest journey, as one tuple of arrays per round.

        The arrays hold the origin, the ride number, the previous ride's alighting call, this ride's
        boarding and alighting calls, and the journey's ``JOURNEY_RANK_COLUMNS`` values.
        """
        times = self._times
        stops = self._stops
        hubs = self._hubs
        best_arrival_s, egress_s = np.full(
            (2, origins[-1] + 1, stops.max() + 1), 2 * _UNREACHABLE
        )
        np.minimum.at(egress_s, (origins, locations), walk_s)
        best_ranks = np.full(
            (len(JOURNEY_RANK_COLUMNS), len(best_arrival_s)), _UNREACHABLE
        )
        upper_bounds = best_ranks[0]
        frontier = np.arange(len(origins))
        rounds = []
        ride_table, alight_idx = self.from_stops, None
        while len(
            frontier := frontier[ready_s[frontier] < upper_bounds[origins[frontier]]]
        ):
            query_idx, board_idx, reached_idx = ride_table.earliest(
                origins[frontier], locations[frontier], ready_s[frontier]
            )
            origins = origins[frontier[query_idx]]
            improves = times[reached_idx] < np.minimum(
                best_arrival_s[origins, stops[reached_idx]], upper_bounds[origins]
            )
            origins = origins[improves]
            parents = frontier[query_idx[improves]]
            board_idx = board_idx[improves]
            previous_idx = alight_idx[parents] if rounds else board_idx
            alight_idx = reached_idx[improves]
            best_arrival_s[origins, stops[alight_idx]], dest_arrival_s = (
                times[alight_idx],
                times[alight_idx] + egress_s[origins, stops[alight_idx]],
            )
            best_idx = np.flatnonzero(dest_arrival_s < upper_bounds[origins])
            last_stops = self._stop_ids[alight_idx]
            best_idx = best_idx[
                np.lexsort(
                    (last_stops[best_idx], dest_arrival_s[best_idx], origins[best_idx])
                )
            ]
            best_idx = best_idx[np.diff(origins[best_idx], prepend=-1) > 0]
            rounds.append(
                (origins, best_idx, parents, previous_idx, board_idx, alight_idx)
            )
            rides = np.full(len(best_idx), len(rounds))
            best_ranks[:, origins[best_idx]] = (
                dest_arrival_s[best_idx],
                rides,
                last_stops[best_idx],
            )

            ride_table = self._from_hubs
            locations = hubs[alight_idx]
            ready_s = times[alight_idx] + self._transfer_s
            origin_hub_key = origins * (hubs.max() + 1) + locations
            order = np.argsort(origin_hub_key * len(times) + alight_idx)
            frontier = order[np.diff(origin_hub_key[order], prepend=-1) > 0]

        path_idx = np.empty(0, np.int64)
        for rides, (origins, best_idx, parents, *call_indices) in reversed(
            list(enumerate(rounds, 1))
        ):
            path_idx = np.append(
                path_idx, best_idx[best_ranks[1, origins[best_idx]] == rides]
            )
            path_origins = origins[path_idx]
            path_calls = (indices[path_idx] for indices in call_indices)
            yield path_origins, np.full(len(path_idx), rides), *path_calls, *best_ranks[
                :, path_origins
            ]
            path_idx = parents[path_idx]
