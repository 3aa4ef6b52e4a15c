"""Group observed taps into fare chains using the fare window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetrace.transfers.connections import FARE_WINDOW_S

_FARE_CHAIN_DDL = """struct<
    boarding_id: bigint, start_time: timestamp_ntz, end_time: timestamp_ntz, n: bigint>"""


def build_fare_chains(boardings: DataFrame, window_s: int = FARE_WINDOW_S) -> DataFrame:
    """Return one row per paid fare, with the number of free taps within its window.

    Whether a tap is charged depends on all earlier fares, so this folds over each card's taps for
    the day. Taps are pre-aggregated per second, which limits the array to one element per second of
    the day, even for a heavily shared card.
    """
    last_chain = "try_element_at(chains, -1)"
    chains_expr = f"""
        aggregate(moments, CAST(array() AS array<{_FARE_CHAIN_DDL}>), (chains, tap) -> IF(
            tap.time <= {last_chain}.start_time + INTERVAL '{window_s}' SECOND,
            array_append(slice(chains, 1, size(chains) - 1), CAST(
                struct({last_chain}.boarding_id, {last_chain}.start_time, tap.time, {last_chain}.n + tap.n)
                AS {_FARE_CHAIN_DDL})),
            array_append(chains, CAST(struct(tap.id, tap.time, tap.time, tap.n) AS {_FARE_CHAIN_DDL}))))"""
    return (
        boardings.filter("card_num IS NOT NULL")
        .groupBy("card_num", "service_date", F.col("o_boarding_time").alias("time"))
        .agg(
            F.min("o_boarding_id").alias("id"),
            F.count_distinct("o_boarding_id").alias("n"),
        )
        .groupBy("card_num", "service_date")
        .agg(F.sort_array(F.collect_list(F.struct("time", "id", "n"))).alias("moments"))
        .selectExpr(
            "service_date",
            "card_num",
            f"posexplode({chains_expr}) AS (position, chain)",
        )
        .selectExpr(
            "service_date",
            "chain.boarding_id",
            "card_num",
            "position + 1 AS chain_num",
            "chain.start_time",
            "chain.end_time",
            "chain.n - 1 AS free_taps",
        )
    )
