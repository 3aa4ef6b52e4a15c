"""Streaming results must converge to the batch result regardless of arrival order or restarts."""

import pyarrow.parquet as pq
import pytest
from ridetrace.schemas import GPS_PINGS, MATCHED_LEGS
from ridetrace.streaming import legs, queries
from tests.building import MONDAY, time_at, make_df, values

NUM_PARTS = 3

DISTINCT_FIXES_SQL = """
    SELECT DISTINCT service_date, bus_code, ping_time, latitude, longitude, line_code
    FROM gps_pings
    WHERE bus_code IS NOT NULL AND ping_time IS NOT NULL AND latitude + longitude IS NOT NULL"""


def test_late_arriving_intermediate_leg_retracts_previous_transfer(spark, tmp_path):
    def make_batch(*rides):
        rows = [
            {"leg_id": leg, "route": route, "obs_start": time_at(time)}
            for leg, route, time in rides
        ]
        return make_df(
            spark, MATCHED_LEGS, rows, request_id=1, itinerary_id=1, leg_mode="BUS"
        )

    table = legs.LateTransferCounts(spark, str(tmp_path))
    table.apply(make_batch((1, "A", "08:00"), (5, "C", "09:20")), 0)
    assert values(table.read()) == [(MONDAY, "A", 1, 1, 100)]
    table.apply(make_batch((3, "B", "08:10")), 1)
    assert values(table.read()) == [(MONDAY, "B", 1, 0, 0)]
