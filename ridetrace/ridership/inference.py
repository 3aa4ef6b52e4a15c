"""Destination inference. Riders only tap when they board, so the alighting stop must be inferred.

The candidates are the planned itineraries from each tap to the card's next tap. Those that start
with the tapped bus are replayed against observed bus trips, and the fastest plausible one is selected.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetrace.functions.codes import is_turnstile
from ridetrace.functions.geodesic import geodesic_km
from ridetrace.functions.times import minutes_between, seconds_between
from ridetrace.matching import journeys
from ridetrace.matching.rides import (
    ARRIVAL_KEY,
    RIDE_COLUMNS,
    StopLookup,
    get_candidate_departures,
    with_first_arrival,
)
from ridetrace.network.stops import LOCATION_COLUMNS, with_feed, with_stop_details
from ridetrace.operators.buckets import materialize_bucketed
from ridetrace.operators.frames import union_all
from ridetrace.operators.groups import top_n_per_group
from ridetrace.operators.statistics import describe
from ridetrace.planning.legs import filter_bus_legs, get_first_bus_legs, localize_legs
from ridetrace.planning.requests import NEXT_TAP_LOCATION_COLUMNS, TAP_LOCATION_COLUMNS
from ridetrace.ridership.taps import normalize_taps, get_tap_departures
from ridetrace.schemas import DESTINATION_LEGS, DESTINATIONS, ITINERARY_KEY, REQUEST_KEY
from ridetrace.session import checkpoint

TAP_KEY = ["boarding_id", "service_date"]

MEASURES = [
    "sch_duration_mins",
    "obs_duration_mins",
    "start_diff_s",
    "next_start_diff_s",
    "origin_km",
    "next_origin_km",
]

FEATURE_COLUMNS = [
    "service_date",
    "boarding_id",
    "itinerary_id",
    "card_num",
    "from_stop_id",
    "to_stop_id",
    "to_stop_lat",
    "to_stop_lon",
    "num_bus_legs",
    "num_transfers",
    "sch_start",
    "sch_end",
    "obs_start",
    "obs_end",
    *MEASURES,
    "is_valid",
]

_TAP_DETAIL_COLUMNS = [
    "card_num",
    "next_o_boarding_time",
    *TAP_LOCATION_COLUMNS,
    *NEXT_TAP_LOCATION_COLUMNS,
]


@dataclass(frozen=True)
class PlausibilityThresholds:
    """Exclusive upper bounds that a candidate itinerary must satisfy to be considered plausible."""

    duration_mins: float = 120
    start_diff_s: int = 5400
    origin_km: float = 0.1
    next_origin_km: float = 2.0
    keep_unlocated: bool = False

    def holds(self) -> Column:
        """Return the plausibility predicate. Null distances fail unless ``keep_unlocated`` is set."""
        return F.expr(f"""
            coalesce(
                obs_duration_mins > 0 AND obs_duration_mins < {self.duration_mins}D
                AND start_diff_s < {self.start_diff_s}
                AND coalesce(origin_km < {self.origin_km}D, {self.keep_unlocated})
                AND coalesce(next_origin_km < {self.next_origin_km}D, {self.keep_unlocated}),
                false)""")


def penalty() -> Column:
    """Return an itinerary's cost in seconds: 2 * start time difference + duration + 10 per transfer."""
    return F.expr("2 * start_diff_s + 10 * num_transfers") + seconds_between(
        "obs_start", "obs_end"
    )


@dataclass
class DestinationInference:
    """Infers the destinations of on-bus taps. Each method returns the output of one stage."""

    boardings: DataFrame
    planned_legs: DataFrame
    stop_events: DataFrame
    bus_stops: DataFrame
    feed_versions: DataFrame
    limits: PlausibilityThresholds = PlausibilityThresholds()

    def replayed_legs(self) -> DataFrame:
        """Return the replayed legs of every candidate itinerary for each tap."""
        return self._legs(self._rides)

    def features(self) -> DataFrame:
        """Return features comparing each candidate with the location and time of its tap and the next."""
        return self._measured.select(*FEATURE_COLUMNS)

    def destinations(self) -> DataFrame:
        """Return the fastest plausible itinerary for each tap; its last stop is the destination."""
        return self._chosen.select(*DESTINATIONS)

    def chosen_legs(self) -> DataFrame:
        """Return the legs of the itineraries in ``destinations``."""
        return self._legs(self._chosen)

    def destinations_and_legs(self) -> tuple[DataFrame, DataFrame]:
        """Return ``destinations`` and their legs with stop coordinates, running inference only once."""
        selected_df = checkpoint(
            self._chosen.select(*DESTINATIONS, "request_id", "rides")
        )
        legs = with_feed(self._legs(selected_df), self.feed_versions)
        located_df = with_stop_details(legs, self.bus_stops, LOCATION_COLUMNS)
        return selected_df.select(*DESTINATIONS), located_df.select(*DESTINATION_LEGS)

    def destinations_by_penalty(self) -> DataFrame:
        """Return the plausible itinerary with the lowest penalty for each tap.

        ``same_destination`` indicates whether the fastest plausible itinerary ends at the same stop.
        """
        candidate_cols = ["itinerary_id", "to_stop_id"]
        return (
            self._measured.groupBy(*TAP_KEY, "card_num")
            .agg(
                _min_valid_by(penalty().alias("penalty"), *candidate_cols).alias(
                    "cheapest"
                ),
                _min_valid_by("obs_duration_mins", *candidate_cols).alias("quickest"),
            )
            .filter("cheapest IS NOT NULL")
            .selectExpr(
                "service_date",
                "boarding_id",
                "card_num",
                *(f"cheapest.{name}" for name in (*candidate_cols, "penalty")),
                "cheapest.to_stop_id = quickest.to_stop_id AS same_destination",
            )
        )

    @cached_property
    def _tapped(self) -> DataFrame:
        """Itineraries that start with a tapped bus, bucketed so that ``steps`` is not shuffled again."""
        legs = localize_legs(self.planned_legs)
        taps = get_tap_departures(self.boardings, legs, *_TAP_DETAIL_COLUMNS)
        initial_rides = F.expr("array(struct(obs_start, obs_start AS obs_end))")
        candidates = (
            journeys.journeys(legs)
            .join(taps, ITINERARY_KEY)
            .withColumn("rides", initial_rides)
        )
        return materialize_bucketed(
            journeys.in_time(candidates).drop("rides"), ITINERARY_KEY
        )

    @cached_property
    def _rides(self) -> DataFrame:
        """Observed rides for each candidate. All arrival times come from a single join with stop events."""
        candidates = self._tapped
        lookup = StopLookup(
            filter_bus_legs(localize_legs(self.planned_legs)), self.stop_events
        )
        first_departures = candidates.select(
            "request_id",
            "itinerary_id",
            *ARRIVAL_KEY,
            "obs_start",
            journeys.bus_legs_ahead(1),
        ).withColumn("rides_before", F.lit(0))
        onward_legs = journeys.wanted_rides(candidates).filter("rides_before > 0")
        onward_departures = get_candidate_departures(
            onward_legs, lookup, keep=["rides_before"]
        )
        candidate_rides = checkpoint(
            with_first_arrival(union_all([first_departures, onward_departures]), lookup)
        )

        initial_state = candidate_rides.filter("rides_before = 0").selectExpr(
            *ITINERARY_KEY,
            f"array(struct({', '.join(RIDE_COLUMNS)})) AS rides",
            "obs_end AS clock",
            "ahead",
        )
        ride_indices = range(1, journeys.most_rides(candidates))
        return journeys.earliest_rides(
            initial_state, candidate_rides, lookup, None, ride_indices
        )

    def _finished(self, rides_df: DataFrame) -> DataFrame:
        planned_df = self._tapped.select(
            *ITINERARY_KEY, *_TAP_DETAIL_COLUMNS, "steps", "num_bus_legs"
        )
        return planned_df.join(
            rides_df.select(*ITINERARY_KEY, "rides").hint("merge"), ITINERARY_KEY
        )

    def _legs(self, rides_df: DataFrame) -> DataFrame:
        legs = journeys.replayed_legs(self._finished(rides_df), "card_num")
        return legs.withColumnRenamed("request_id", "boarding_id")

    @cached_property
    def _measured(self) -> DataFrame:
        summaries = journeys.with_summary(self._finished(self._rides))
        summaries = with_feed(summaries.drop("steps"), self.feed_versions)
        boarding_time = F.expr("rides[0].obs_start")
        features = {
            "boarding_id": F.col("request_id"),
            "num_transfers": F.expr("num_bus_legs - 1"),
            "sch_duration_mins": minutes_between("sch_start", "sch_end"),
            "obs_duration_mins": minutes_between("obs_start", "obs_end"),
            "start_diff_s": F.abs(seconds_between("obs_start", boarding_time)),
            "next_start_diff_s": F.abs(
                seconds_between("obs_end", "next_o_boarding_time")
            ),
            "origin_km": geodesic_km(
                "from_stop_lat", "from_stop_lon", *TAP_LOCATION_COLUMNS
            ),
            "next_origin_km": geodesic_km(
                "to_stop_lat", "to_stop_lon", *NEXT_TAP_LOCATION_COLUMNS
            ),
        }
        located_df = with_stop_details(summaries, self.bus_stops, LOCATION_COLUMNS)
        return located_df.withColumns(features).withColumn(
            "is_valid", self.limits.holds()
        )

    @cached_property
    def _chosen(self) -> DataFrame:
        sort_cols = [F.desc("is_valid"), "obs_duration_mins", "itinerary_id"]
        return top_n_per_group(self._measured, TAP_KEY, sort_cols).filter("is_valid")


def _min_valid_by(*sort_cols: Column | str) -> Column:
    return F.min(F.when(F.col("is_valid"), F.struct(*sort_cols)))


def summarize_features(features: DataFrame) -> DataFrame:
    """Return summary statistics for each measure in ``DestinationInference.features``, ignoring nulls."""
    unpivoted_df = features.unpivot([], MEASURES, "feature", "measured")
    return describe(unpivoted_df, "measured", ["feature"]).drop("is_total")


def match_rates(
    boardings: DataFrame, planned_legs: DataFrame, inferred_counts: DataFrame
) -> DataFrame:
    """Count the taps remaining after each stage per day. Percentages are of on-bus taps with a plan.

    ``inferred_counts`` holds the ``count`` of inferred destinations for each day.
    """
    first_stop_key = [*REQUEST_KEY, "route", "from_stop_id"]
    keys_by_flag = {
        "has_plan": planned_legs.select(*REQUEST_KEY),
        "has_match": get_first_bus_legs(localize_legs(planned_legs)).select(
            *first_stop_key
        ),
    }
    taps = normalize_taps(boardings).withColumn("on_bus", ~is_turnstile("bus_code"))
    for flag, keys_df in keys_by_flag.items():
        taps = taps.join(
            keys_df.distinct().withColumn(flag, F.lit(True)), keys_df.columns, "left"
        )
    return (
        taps.groupBy("service_date")
        .agg(
            F.count("*").alias("taps"),
            F.count_if("on_bus").alias("vehicle_taps"),
            F.expr("count_if(on_bus AND has_plan) AS planned"),
            F.expr("count_if(on_bus AND has_match) AS matched"),
        )
        .join(
            inferred_counts.withColumnRenamed("count", "inferred"),
            "service_date",
            "left",
        )
        .fillna(0, ["inferred"])
        .selectExpr(
            "*",
            "coalesce(try_divide(100 * matched, planned), 0) AS matched_pct",
            "coalesce(try_divide(100 * inferred, planned), 0) AS inferred_pct",
        )
    )
