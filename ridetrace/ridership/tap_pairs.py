"""Convert raw card taps into the located tap pairs used as input to destination inference."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetrace.functions.codes import is_turnstile, normalize_route
from ridetrace.network.stops import LOCATION_COLUMNS, with_feed, with_stop_details
from ridetrace.operators.groups import (
    DEFAULT_SKEW_THRESHOLD_ROWS,
    Groups,
    time_slice_columns,
)
from ridetrace.operators.time_joins import AsOfJoin
from ridetrace.schemas import BOARDINGS, RAW_TAPS
from ridetrace.session import checkpoint

# Maximum time, in either direction, between a tap and the stop event it is matched to.
MAX_GAP_S = 1800

# SQL predicates for the counts in the tap pairing report.
PAIRING_COUNTS = {
    "taps": "true",
    "located": "o_stop_lat + o_stop_lon IS NOT NULL",
    "unlocated": "o_stop_lat + o_stop_lon IS NULL",
    "unpaired": "next_o_boarding_id IS NULL",
}

_BUS_KEY = ["o_bus_code", "route", "service_date"]
_TAP_TO_EVENT_COLUMNS = {
    "o_gps_time": "event_time",
    "o_stop_id": "stop_id",
    "o_trip_num": "trip_num",
}
_TAP_ORDER = ["o_boarding_time", "o_boarding_id"]
_NEXT_TAP_SOURCE_COLUMNS = ["o_gps_time", "o_stop_lat", "o_stop_lon"]


def tap_pairs(
    raw_taps: DataFrame,
    stop_events: DataFrame,
    bus_stops: DataFrame,
    feed_versions: DataFrame,
    max_gap_s: int = MAX_GAP_S,
) -> DataFrame:
    """Deduplicate and locate taps, and pair each with its card's next tap, in the ``boardings`` schema."""
    taps = raw_taps.select(*RAW_TAPS)
    matched_df = with_feed(
        _with_nearest_stop(taps, stop_events, max_gap_s), feed_versions
    )
    located_df = with_stop_details(matched_df, bus_stops, LOCATION_COLUMNS, ["o_"])
    return _with_next_tap(located_df, taps).select(*BOARDINGS)


def _with_nearest_stop(
    taps: DataFrame, stop_events: DataFrame, max_gap_s: int
) -> DataFrame:
    """Match each on-bus tap to its bus's nearest stop event in time. Turnstile taps keep their station."""
    timed_events = stop_events.filter("event_time IS NOT NULL").withColumnRenamed(
        "bus_code", "o_bus_code"
    )
    deduped_events = (
        timed_events.withColumn("route", normalize_route("route"))
        .groupBy(*_BUS_KEY, "event_time")
        .agg(F.expr("min(struct(stop_id, trip_num IS NULL, trip_num)) AS call"))
        .select(*_BUS_KEY, "event_time", "call.stop_id", "call.trip_num")
    )
    bus_day_key = ["o_bus_code", "service_date"]
    asof_join = AsOfJoin(
        _BUS_KEY, timed_events.select(*bus_day_key).union(taps.select(*bus_day_key))
    )
    deduped_taps = taps.distinct().withColumn("route", normalize_route("o_route"))
    directions = "earlier", "later"
    gap_exprs = {
        direction: f"bigint(abs({direction}.event_time - o_boarding_time))"
        for direction in directions
    }
    candidates = (
        F.expr(
            f"IF({gap} <= {max_gap_s}, struct({gap} AS gap, {direction} AS event), NULL)"
        )
        for direction, gap in gap_exprs.items()
    )
    at_turnstile = is_turnstile("o_bus_code")
    nearest_event = F.when(~at_turnstile, F.least(*candidates)["event"])
    stop_cols = {
        name: nearest_event[field] for name, field in _TAP_TO_EVENT_COLUMNS.items()
    }
    stop_cols["o_stop_id"] = F.when(at_turnstile, F.col("o_stop_id")).otherwise(
        stop_cols["o_stop_id"]
    )
    joined_df = asof_join.around(
        deduped_taps, "o_boarding_time", deduped_events, "event_time"
    )
    return joined_df.withColumns(stop_cols).drop("route", "earlier", "later")


def _with_next_tap(located_df: DataFrame, taps: DataFrame) -> DataFrame:
    """Add the card's next tap of the day, wrapping around from the last tap to the first.

    Each tap without a card number forms its own group, so it stays unpaired.
    """
    holder_key = F.struct(
        "card_num", F.expr("nvl2(card_num, 0L, o_boarding_id) AS tap")
    )
    slice_cols = *time_slice_columns("o_boarding_time"), F.expr(
        f"o_boarding_id DIV {DEFAULT_SKEW_THRESHOLD_ROWS}"
    )
    card_groups = Groups.measured(
        taps.withColumn("holder", holder_key), ["holder", "service_date"], *slice_cols
    )
    located_df = located_df.withColumn("holder", holder_key)
    if card_groups.is_sliced:
        located_df = checkpoint(located_df)
    first_tap = F.min(F.struct(*_TAP_ORDER, *_NEXT_TAP_SOURCE_COLUMNS))
    paired_df = card_groups.with_totals(
        card_groups.with_next(located_df, _TAP_ORDER, _NEXT_TAP_SOURCE_COLUMNS),
        first=first_tap,
    )
    next_tap = F.expr(
        "coalesce(next, IF(first.o_boarding_id != o_boarding_id, first, NULL))"
    )
    return paired_df.withColumns(
        {
            f"next_{name}": next_tap[name]
            for name in _TAP_ORDER + _NEXT_TAP_SOURCE_COLUMNS
        }
    )
