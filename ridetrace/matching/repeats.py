"""Deduplicate itineraries so that one observed transfer is not counted several times.

An itinerary is a duplicate if any of its legs also occurs in an itinerary with smaller ids. Each
distinct leg is assigned to the first itinerary that contains it, using an aggregation that scales
to any number of copies. An itinerary is unique if and only if it is assigned all of its legs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridetrace.schemas import ITINERARY_KEY, MATCHED_LEGS

# A journey with one transfer has five legs: walk, ride, walk, ride, walk.
ONE_TRANSFER_LEGS = 5

_ITINERARY_ID_COLUMNS = ["request_id", "itinerary_id"]
_LEG_DEDUP_KEY = [
    "sch_start",
    *(
        name
        for name in MATCHED_LEGS
        if name not in (*_ITINERARY_ID_COLUMNS, "sch_start")
    ),
]


def _assign_legs_to_first_itinerary(legs: DataFrame, *extra_columns: str) -> DataFrame:
    first_itinerary = F.min(F.struct(*_ITINERARY_ID_COLUMNS, *extra_columns)).alias(
        "owner"
    )
    return (
        legs.groupBy(*_LEG_DEDUP_KEY)
        .agg(first_itinerary)
        .select(*_LEG_DEDUP_KEY, "owner.*")
    )


def drop_duplicate_itineraries(legs: DataFrame) -> DataFrame:
    """Drop the legs of duplicate itineraries. Each input leg needs its itinerary's ``num_legs``."""
    assigned_count = F.count("*").over(Window.partitionBy(*ITINERARY_KEY))
    return (
        _assign_legs_to_first_itinerary(legs, "num_legs")
        .withColumn("awarded", assigned_count)
        .filter("awarded = num_legs")
        .select(*legs.drop("num_legs").columns)
    )


def screen_itineraries(
    matched_legs: DataFrame, expected_legs: int = ONE_TRANSFER_LEGS
) -> DataFrame:
    """Flag each matched itinerary as too short, a duplicate, or eligible for transfer analysis."""
    assigned_counts = (
        _assign_legs_to_first_itinerary(matched_legs)
        .groupBy(*ITINERARY_KEY)
        .agg(F.count("*").alias("awarded"))
    )
    return (
        matched_legs.groupBy(*ITINERARY_KEY)
        .agg(F.count_distinct("leg_id").alias("legs"))
        .join(assigned_counts, ITINERARY_KEY, "left")
        .selectExpr(
            "service_date",
            *_ITINERARY_ID_COLUMNS,
            "legs",
            f"legs < {expected_legs} AS is_short",
            "coalesce(awarded, 0) < legs AS is_repeat",
            f"NOT is_repeat AND legs = {expected_legs} AS is_kept",
        )
    )
