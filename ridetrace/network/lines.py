"""Compute one round of the ride search for many origins, partitioned by line.

Joining riders to calls shuffles a row for every call that an origin can board or reach, and a stop
has one call per passing bus. Instead, this module processes the trips of a line in the same task.
Riders are shuffled to the few lines that serve their hub, and each line returns one arrival per
origin and stop, regardless of how many buses it has.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetrace.network.calls import (
    HUB_KEY,
    HUB_DAY_KEY,
    LABEL_KEY,
    TRIP_KEY,
    PREDECESSOR_COLUMNS,
    with_turn,
)
from ridetrace.network.ride_table import (
    SHORT_TRIP_MAX_CALLS,
    RideTable,
    factorize_columns,
)
from ridetrace.operators.buckets import materialize_bucketed
from ridetrace.operators.grid import RepeatedJoin, get_max_group_sizes
from ridetrace.operators.groups import find_skewed_groups
from ridetrace.service.runs import MAX_PLAUSIBLE_TRIP_EVENTS
from ridetrace.session import (
    checkpoint,
    register_pickle_by_value,
    get_shuffle_partitions,
)

register_pickle_by_value(__name__)

_LINE_KEY = ["line", "service_date"]
_LANE_KEY = [*_LINE_KEY, "lane"]
_CALL_COLUMNS = ["time_s", "trip", "stop_id", *HUB_KEY]

# Calls are scanned but not retained, so this many count as one rider or arrival in load estimates.
_CALLS_PER_ROW = 256
_PAIRS_HELD = 1 << 18

# Origin counts only determine the number of salt buckets, so this relative error is acceptable.
_APPROX_COUNT_ERROR = 0.15


class LinePartitionedCalls:
    """``calls`` materialized and bucketed by line, sized for up to ``max_origins`` origins a day.

    A line is the set of trips on a service date that share the same minimum stop ID. A line with
    too many calls for one task is split, so only individual trips must stay within the skew
    threshold. When a line has many origins, they are salted into buckets (the ``lane`` column) and
    the line is replicated to each bucket.

    If ``traced``, riders have a ``deadline_s`` and arrivals include ``PREDECESSOR_COLUMNS``. Rides
    are then looked up in a ``RideTable``, so no trip may exceed ``MAX_PLAUSIBLE_TRIP_EVENTS`` calls.
    """

    def __init__(self, calls: DataFrame, max_origins: int, traced: bool = False):
        self._traced = traced
        self._lines = materialize_bucketed(
            _pack_calls_by_line(_with_line_ids(calls, traced), traced), _LINE_KEY
        )
        line_stops = self._lines.select(
            *_LINE_KEY, "weight", F.inline(F.arrays_zip("stop_id", *HUB_KEY))
        )
        line_hubs = line_stops.groupBy(*_LINE_KEY, "weight", *HUB_KEY).agg(
            F.collect_set("stop_id").alias("stops")
        )
        (max_lines_per_hub,) = get_max_group_sizes(line_hubs.select(*HUB_DAY_KEY))
        self._at_hubs = RepeatedJoin(
            line_hubs, HUB_DAY_KEY, max_lines_per_hub, max_origins, in_buckets=True
        )

    def ride(self, frontier: DataFrame, is_first: bool) -> DataFrame:
        """Return the earliest ``time_s`` per line and ``LABEL_KEY`` reachable from ``frontier``.

        A bus can be boarded at or after ``ready_s``, and before ``was_ready_s`` if that is not
        null. The first ride boards at the rider's own stop. For later rides, ``frontier`` has one
        row per origin and hub.
        """
        riders = self._at_hubs.join(frontier)
        if is_first:
            riders = riders.filter("array_contains(stops, stop_id)")
        load = F.approx_count_distinct("origin", _APPROX_COUNT_ERROR) * F.max("weight")
        line_loads = checkpoint(riders.groupBy(*_LINE_KEY).agg(load.alias("load")))
        skewed_lines = find_skewed_groups(line_loads, _LINE_KEY, F.col("load"))
        num_salts = skewed_lines.tasks if skewed_lines else F.lit(1)

        origin_salt = F.pmod(F.hash("origin"), num_salts).alias("lane")
        all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("lane")
        time_columns = [
            "ready_s",
            "was_ready_s",
            *(["deadline_s"] if self._traced else []),
        ]
        cogroup_inputs = (
            riders.select("line", origin_salt, *LABEL_KEY, *HUB_KEY, *time_columns),
            self._lines.join(line_loads, _LINE_KEY, "left_semi").select(
                *_LINE_KEY, all_salts, *_CALL_COLUMNS
            ),
        )
        riders, lines = (
            df.repartition(get_shuffle_partitions(df), *_LANE_KEY).groupBy(*_LANE_KEY)
            for df in cogroup_inputs
        )
        arrivals_fn, predecessor_columns = (
            (traced_arrivals, PREDECESSOR_COLUMNS)
            if self._traced
            else (first_arrivals, [])
        )
        placeholder_exprs = (
            f"ready_s AS {name}" for name in ("time_s", *predecessor_columns)
        )
        schema = frontier.selectExpr(*LABEL_KEY, *HUB_KEY, *placeholder_exprs).schema
        return riders.cogroup(lines).applyInArrow(
            partial(arrivals_fn, is_first), schema
        )


def _with_line_ids(calls: DataFrame, traced: bool) -> DataFrame:
    """Add numeric ``trip`` and ``line`` IDs to each call.

    Implausibly long trips, which come from shared bus codes, are grouped into one line.
    """
    line_id = F.expr(
        f"xxhash64(IF(count(*) <= {MAX_PLAUSIBLE_TRIP_EVENTS}, min(stop_id), NULL)) AS line"
    )
    trips = calls.groupBy(*TRIP_KEY).agg(F.count("*").alias("size"), line_id)
    trips = checkpoint(trips.withColumn("trip", F.monotonically_increasing_id()))
    load = F.expr(
        f"size * greatest(1, size / {SHORT_TRIP_MAX_CALLS})" if traced else "size"
    )
    if skewed_lines := find_skewed_groups(trips, _LINE_KEY, load):
        trips = trips.withColumn(
            "line", F.xxhash64("line", F.pmod(F.hash(*TRIP_KEY), skewed_lines.tasks))
        )
    return calls.join(trips, TRIP_KEY)


def _pack_calls_by_line(calls: DataFrame, traced: bool) -> DataFrame:
    """Return one row per line, with time-sorted call arrays and the load per origin as ``weight``."""
    call_struct = (
        F.struct("time_s", "turn", *_CALL_COLUMNS[1:])
        if traced
        else F.struct(*_CALL_COLUMNS)
    )
    lines = (
        with_turn(calls)
        .groupBy(*_LINE_KEY)
        .agg(F.sort_array(F.collect_list(call_struct)).alias("calls"))
    )
    stop_count_expr = "size(array_distinct(calls.stop_id))"
    weight_expr = (
        stop_count_expr
        if traced
        else f"greatest({stop_count_expr}, size(calls) DIV {_CALLS_PER_ROW})"
    )
    return lines.selectExpr(
        *_LINE_KEY,
        *(f"calls.{name}" for name in _CALL_COLUMNS),
        f"{weight_expr} AS weight",
    )


def first_arrivals(is_first: bool, riders: pa.Table, line: pa.Table) -> pa.Table:
    """Return the earliest arrival of each origin in ``riders`` at each stop of a packed ``line``.

    Calls are identified by their index in time order. After the first ride, an arrival is pruned
    if the origin is already ready to board at that stop by then.
    """
    calls = pa.table({name: line[name][0].values for name in _CALL_COLUMNS})
    riders, times, sentinel_idx = (
        riders.sort_by("origin"),
        calls["time_s"].to_numpy(),
        len(calls),
    )
    (trips,), (origin_codes,) = factorize_columns(["trip"], calls), factorize_columns(
        ["origin"], riders
    )
    stops, rider_stops = factorize_columns(["stop_id"], calls, riders)
    places, rider_places = (
        (stops, rider_stops) if is_first else factorize_columns(HUB_KEY, calls, riders)
    )
    ready_idx, prev_ready_idx = (
        np.searchsorted(times, riders[name].fill_null(times[-1] + 1).to_numpy())
        for name in ("ready_s", "was_ready_s")
    )
    calls_by_place = _CallIndex(places, trips)
    calls_by_trip = _CallIndex(trips, stops)
    next_time_idx = np.searchsorted(times, times, "right")
    num_stops = stops.max() + 1

    origins = riders["origin"].unique()
    batch_size = max(1, _PAIRS_HELD // len(calls))
    results = [np.empty((2, 0), np.int64)]
    for start in range(0, len(origins), batch_size):
        batch = slice(*np.searchsorted(origin_codes, [start, start + batch_size]))
        batch_origins = origin_codes[batch] - start
        origin_idx, boarded = calls_by_place.first_calls(
            batch_origins, rider_places[batch], ready_idx[batch], prev_ready_idx[batch]
        )
        origin_idx, alighted = calls_by_trip.first_calls(
            origin_idx, trips[boarded], next_time_idx[boarded], sentinel_idx
        )
        cutoffs = np.full((batch_origins[-1] + 1, num_stops + 1), sentinel_idx)
        if not is_first:
            cutoffs[batch_origins, np.minimum(rider_stops[batch], num_stops)] = (
                ready_idx[batch]
            )
        results.append(
            np.stack([origin_idx + start, alighted])[
                :, alighted < cutoffs[origin_idx, stops[alighted]]
            ]
        )

    origin_idx, alighted = np.concatenate(results, axis=1)
    arrivals = (
        calls.drop_columns("trip")
        .take(alighted)
        .append_column("origin", origins.take(origin_idx))
    )
    return arrivals.append_column(
        "service_date", pa.repeat(line["service_date"][0], len(origin_idx))
    )


def traced_arrivals(is_first: bool, riders: pa.Table, line: pa.Table) -> pa.Table:
    """Return the ``first_arrivals`` before each rider's deadline, with ``PREDECESSOR_COLUMNS``.

    Each rider costs one binary search per stop rather than a scan of every later bus. An arrival
    is also pruned if a bus that the origin could board in an earlier round arrives no later.
    """
    calls = pa.table({name: line[name][0].values for name in _CALL_COLUMNS})
    riders, times = riders.sort_by("origin"), calls["time_s"].to_numpy()
    (trips,), (origin_codes,) = factorize_columns(["trip"], calls), factorize_columns(
        ["origin"], riders
    )
    stops, rider_stops = factorize_columns(["stop_id"], calls, riders)
    places, rider_places = (
        (stops, rider_stops) if is_first else factorize_columns(HUB_KEY, calls, riders)
    )
    ride_table = RideTable(times, trips, places, stops)
    num_stops = stops.max() + 1
    sentinel_s = times[-1] + 1
    ready_s, prev_ready_s, deadline_s = (
        riders[f"{name}_s"].fill_null(sentinel_s).to_numpy()
        for name in ("ready", "was_ready", "deadline")
    )
    results = [np.empty((3, 0), np.int64)]
    for first_origin, batch in ride_table.shares(origin_codes):
        batch_origins = origin_codes[batch] - first_origin
        rows, boarded, alighted = ride_table.earliest(
            batch_origins, rider_places[batch], ready_s[batch]
        )
        cutoffs = np.full((batch_origins[-1] + 1, num_stops + 1), sentinel_s)
        if not is_first:
            cutoffs[batch_origins, np.minimum(rider_stops[batch], num_stops)] = ready_s[
                batch
            ]
        is_before_cutoff = times[alighted] < np.minimum(
            cutoffs[batch_origins[rows], stops[alighted]], deadline_s[batch][rows]
        )
        is_new = times[boarded] < prev_ready_s[batch][rows]
        results.append(
            np.stack([rows + batch.start, boarded, alighted])[
                :, is_before_cutoff & is_new
            ]
        )

    rows, boarded, alighted = np.concatenate(results, axis=1)
    arrivals = {
        "origin": riders["origin"].take(rows),
        "service_date": pa.repeat(line["service_date"][0], len(rows)),
        **{
            name: calls[name].take(alighted) for name in ("stop_id", *HUB_KEY, "time_s")
        },
        "previous_stop_id": riders["stop_id"].take(rows),
        "from_stop_id": calls["stop_id"].take(boarded),
        "boarded_s": calls["time_s"].take(boarded),
    }
    return pa.table(arrivals)


class _CallIndex:
    """Index of a line's calls by group, for finding the earliest call in each category."""

    def __init__(self, groups: np.ndarray, categories: np.ndarray):
        self._kinds = categories
        self._width = categories.max() + 1
        self._size = len(groups)
        self._keys = np.sort(groups * self._size + np.arange(self._size))
        self._calls = self._keys % self._size

    def first_calls(
        self,
        origins: np.ndarray,
        groups: np.ndarray,
        start: np.ndarray,
        end: np.ndarray | int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the earliest call in ``[start, end)`` per origin and category, across its groups."""
        low, high = (
            np.searchsorted(self._keys, groups * self._size + bound)
            for bound in (start, end)
        )
        counts = np.maximum(high - low, 0)
        offsets = np.repeat(low + counts - np.cumsum(counts), counts)
        calls = self._calls[offsets + np.arange(len(offsets))]
        earliest_calls = np.full((origins.max(initial=0) + 1) * self._width, self._size)
        np.minimum.at(
            earliest_calls,
            np.repeat(origins * self._width, counts) + self._kinds[calls],
            calls,
        )
        flat_idx = np.flatnonzero(earliest_calls < self._size)
        return flat_idx // self._width, earliest_calls[flat_idx]
