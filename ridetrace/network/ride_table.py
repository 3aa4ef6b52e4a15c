"""In-memory index of the rides in one task's calls, queried by binary search to scale to many buses."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridetrace.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Building a table enumerates the call pairs in each trip, so longer trips cost more per call.
SHORT_TRIP_MAX_CALLS = 32

_LOOKUPS_HELD = 1 << 20
_PAIRS_HELD = 1 << 18


class RideTable:
    """Lookup table of the rides per boarding place and stop that no later departure dominates.

    Calls are identified by their index in ``times`` order. ``places``, ``trips`` and ``stops`` give
    each call's boarding place, trip and alighting stop. A ride boards at one call and alights at a
    strictly later call of the same trip. Rides are enumerated in batches of places, so the
    dominated ones are never all in memory at once.
    """

    def __init__(
        self,
        times: np.ndarray,
        trips: np.ndarray,
        places: np.ndarray,
        stops: np.ndarray,
    ):
        num_calls = len(times)
        self._times = times
        self._width = stops.max() + 1
        by_trip = np.sort(trips * num_calls + np.arange(num_calls))
        next_call_pos = np.searchsorted(
            by_trip, trips * num_calls + np.searchsorted(times, times, "right")
        )
        trip_ends = np.searchsorted(by_trip, (trips + 1) * num_calls)
        by_trip = by_trip % num_calls
        pair_counts = np.bincount(places, trip_ends - next_call_pos)
        by_place = np.argsort(places, kind="stable")
        batch_ids = ((np.cumsum(pair_counts) - pair_counts) // _PAIRS_HELD)[
            places[by_place]
        ]
        unique_links = []
        keys = []
        arrivals = []
        num_links = 0
        for batch in np.split(by_place, np.flatnonzero(np.diff(batch_ids)) + 1):
            boarded, alighted = _expand_ranges(next_call_pos[batch], trip_ends[batch])
            boarded = batch[boarded]
            alighted = by_trip[alighted]
            links = places[boarded] * self._width + stops[alighted]
            downcast_links = links.astype(np.min_scalar_type(links.max(initial=0)))
            order = np.argsort(downcast_links, kind="stable")
            links = links[order]
            boarded = boarded[order]
            alighted = alighted[order]
            is_new_link = np.diff(links, prepend=-1) > 0
            offsets = (np.cumsum(is_new_link) + (num_links - 1)) * num_calls
            is_nondominated = (
                offsets + alighted
                == np.minimum.accumulate((offsets + alighted)[::-1])[::-1]
            )
            unique_links.append(links[is_new_link])
            keys.append((offsets + boarded)[is_nondominated])
            arrivals.append(alighted[is_nondominated].astype(np.int32))
            num_links += len(unique_links[-1])
        self._places, self._stops = np.divmod(np.concatenate(unique_links), self._width)
        self._keys = np.concatenate([*keys, [num_links * num_calls]])
        self._left = np.concatenate(arrivals)

    def shares(self, origins: np.ndarray) -> Iterator[tuple[int, slice]]:
        """Split ascending ``origins`` into lookup batches, yielding each first origin and row slice."""
        batch_size = max(1, _LOOKUPS_HELD // max(len(self._stops), self._width))
        for first_origin in range(0, origins.max(initial=-1) + 1, batch_size):
            yield first_origin, slice(
                *np.searchsorted(origins, [first_origin, first_origin + batch_size])
            )

    def earliest(
        self, origins: np.ndarray, places: np.ndarray, ready_s: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the earliest-arriving ride per origin and stop.

        Returns the input row, boarding call and alighting call of each ride. The bus is boarded at
        the first call that the origin can catch.
        """
        num_calls = len(self._times)
        rows, links = _expand_ranges(
            *(np.searchsorted(self._places, places + offset) for offset in (0, 1))
        )
        ready_idx = np.searchsorted(self._times, ready_s)
        key_idx = np.searchsorted(self._keys, links * num_calls + ready_idx[rows])
        has_ride = self._keys[key_idx] < (links + 1) * num_calls
        rows = rows[has_ride]
        links = links[has_ride]
        key_idx = key_idx[has_ride]
        encoded_rides = (self._left[key_idx] - links) * num_calls + self._keys[key_idx]
        flat_idx = origins[rows] * self._width + self._stops[links]
        best_rides, best_rows = np.full(
            (2, flat_idx.max(initial=0) + 1), [[num_calls * num_calls], [-1]]
        )
        np.minimum.at(best_rides, flat_idx, encoded_rides)
        is_best = encoded_rides == best_rides[flat_idx]
        best_rows[flat_idx[is_best]] = rows[is_best]
        alighted, boarded = np.divmod(best_rides[best_rows >= 0], num_calls)
        return best_rows[best_rows >= 0], boarded, alighted


def find_first_trip_calls(
    calls: pa.Table,
    stops: np.ndarray,
    trip: Sequence[str],
    boarded: np.ndarray,
    left: np.ndarray,
) -> np.ndarray:
    """Return, for each ride, the index of a call from the matching trip with the lowest ``trip`` key.

    A trip matches if it was at the stops of the boarding (``boarded``) and alighting (``left``)
    calls at the times of those calls.
    """
    (trips,), (times,) = factorize_columns(trip, calls), factorize_columns(
        ["time_s"], calls
    )
    _, first_call_idx, trips = np.unique(trips, return_index=True, return_inverse=True)
    sort_keys = [(name, "ascending") for name in trip]
    trip_order = pc.sort_indices(
        calls.select(trip).take(first_call_idx), sort_keys
    ).to_numpy()
    stop_time_keys = np.unique(times * (stops.max() + 1) + stops, return_inverse=True)[
        1
    ] * len(trip_order)
    call_keys = np.sort(stop_time_keys + np.argsort(trip_order)[trips])
    bounds = (
        np.searchsorted(call_keys, stop_time_keys[boarded] + offset)
        for offset in (0, len(trip_order))
    )
    rides, departure_idx = _expand_ranges(*bounds)
    trip_ranks = call_keys[departure_idx] % len(trip_order)
    arrival_keys = stop_time_keys[left[rides]] + trip_ranks
    has_arrival = (
        call_keys.take(np.searchsorted(call_keys, arrival_keys), mode="clip")
        == arrival_keys
    )
    return first_call_idx[
        trip_order[trip_ranks[has_arrival][np.diff(rides[has_arrival], prepend=-1) > 0]]
    ]


def factorize_columns(columns: Sequence[str], *tables: pa.Table) -> list[np.ndarray]:
    """Encode the values of ``columns`` as integer codes that are consistent across ``tables``.

    For a single column, codes are assigned in order of first appearance.
    """
    codes = np.int64(0)
    for name in columns:
        values = pa.concat_arrays([table[name].combine_chunks() for table in tables])
        encoded = values.dictionary_encode()
        codes = codes * len(encoded.dictionary) + encoded.indices.to_numpy().astype(
            np.int64
        )
    return np.split(codes, np.cumsum([len(table) for table in tables])[:-1])


def _expand_ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``[low, high)`` into parallel arrays of range indices and values."""
    counts = high - low
    range_idx = np.repeat(np.arange(len(low)), counts)
    return range_idx, (high - np.cumsum(counts))[range_idx] + np.arange(len(range_idx))
