from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ridetrace.functions import codes, geo, times
from ridetrace.functions.geodesic import geodesic_km
from tests.building import time_at, make_df


def evaluate(spark, func, data_type, *inputs):
    """Apply ``func`` to each input (a value or tuple of ``data_type``) and collect the results."""
    rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
    schema = {f"c{i}": data_type for i in range(len(rows[0]))}
    return [
        row[0] for row in make_df(spark, schema, rows).select(func(*schema)).collect()
    ]


def test_normalize_route(spark):
    raw_routes = ["22.0", "5", "903A", "1234", "1.05", "7.0.0", "", None]
    expected = ["022", "005", "903A", "1234", "1.05", "7.0", "000", None]
    assert evaluate(spark, codes.normalize_route, "string", *raw_routes) == expected


def test_numbers_are_parsed_strictly(spark):
    integers = evaluate(
        spark, codes.whole_number, "string", "491551.0", "-3", "1.5", "", "x"
    )
    assert integers == [491551, -3, None, None, None]
    decimals = evaluate(
        spark, codes.decimal_number, "string", "-5.1", ".5", "NaN", "1e1", "2f", "-"
    )
    assert decimals == [-5.1, 0.5, None, None, None, None]


def test_stop_id_is_parsed_from_second_field(spark):
    ids = evaluate(
        spark, codes.stop_id_of, "string", "1:5021", "1:7:x", "5021", "1:tmp9", None
    )
    assert ids == [5021, 7, None, None, None]


def test_tap_kind_is_terminal_only_for_ascii_digits(spark):
    kinds = evaluate(
        spark, codes.tap_kind, "string", "0042", "42 ", "42\n", "٤٢", "AB1", None
    )
    assert kinds == ["terminal", "vehicle", "vehicle", "vehicle", "vehicle", "unknown"]


def test_problem_labels(spark):
    labels = evaluate(spark, codes.problem_label, "int", 0, -1, -2, -3, None)
    assert labels == [
        "NO_PROBLEM",
        "NO_SHAPE",
        "TRIP_PROBLEM",
        "OUTLIER_POINT",
        "BETWEEN",
    ]


def test_haversine(spark):
    pairs = [
        (-7.25281, -35.91329, -7.25285, -35.91188),
        (12, 0, -12, 180),
        (1, 2, 1, 2),
    ]
    assert evaluate(spark, geo.haversine_m, "double", *pairs) == pytest.approx(
        [155.594, 20_015_086.796, 0], abs=1e-3, rel=1e-7
    )
    assert evaluate(spark, geo.haversine_m, "double", (None, 0, 0, 0)) == [None]


def test_geodesic_matches_known_distances(spark):
    expected_km = {
        (-7.25281, -35.91329, -7.25285, -35.91188): 0.15578,
        (-37.95103342, 144.42486789, -37.65282114, 143.92649554): 54.97227,
        (0, 0, 90, 0): 10001.96573,
        (0, 179.5, 0, -179.5): 111.31949,
        (3, 4, 3, 4): 0,
        (3, 4, None, 4): None,
    }
    assert evaluate(spark, geodesic_km, "double", *expected_km) == list(
        expected_km.values()
    )


def test_geodesic_is_accurate_for_near_antipodal_points(spark):
    expected_km = {
        (0, 0, 0, 180): 20003.93146,
        (-5, -38, 5, 142): 20003.93146,
        (90, 0, -90, 77): 20003.93146,
        (0, 0, 0, 179): 19926.18885,
        (0, 0, 0.5, 179.7): 19944.12742,
        (0.5, -179.7, 0, 0): 19944.12742,
        (-30, 0, 29.9, 179.8): 19989.83283,
    }
    distances = evaluate(spark, geodesic_km, "double", *expected_km)
    assert distances == pytest.approx(list(expected_km.values()), abs=1e-5, rel=0)


def test_planar_distance(spark):
    assert evaluate(spark, geo.planar_distance, "double", (1, 1, 4, 5)) == [5]


def test_grid_key(spark):
    points = [(-5.1, -38.20417), (0, 0), (12.3456, -100), (-0.00001, 9.9999999)]
    keys = ["-5.1**-38.20", "0.0**0.0**", "12.34-100.0", "-0.00010.0*"]
    assert evaluate(spark, geo.grid_key, "double", *points) == keys


def test_whole_minutes_rounds_half_to_even(spark):
    seconds = evaluate(spark, times.whole_minutes_s, "double", 2.5, 3.5, 4.5, 0.4)
    assert seconds == [120, 240, 240, 0]


def test_minutes_between(spark):
    intervals = [
        (time_at("08:00"), time_at("08:01:30")),
        (time_at("08:00"), time_at("07:59:30")),
    ]
    assert evaluate(spark, times.minutes_between, "timestamp_ntz", *intervals) == [
        1.5,
        -0.5,
    ]

    def whole_minutes_between(start, end):
        return times.minutes_between(start, end, whole=True)

    assert evaluate(spark, whole_minutes_between, "timestamp_ntz", *intervals) == [
        1,
        -1,
    ]


def test_ten_minute_slot(spark):
    timestamps = time_at("06:13:04"), time_at("00:09:59"), time_at("23:50")
    slots = evaluate(spark, times.ten_minute_slot, "timestamp_ntz", *timestamps)
    assert slots == ["061", "000", "235"]


@pytest.mark.usefixtures("as_at_scale")
def test_timestamp_in_dst_gap_is_preserved(spark):
    dst_gap_time = datetime(2018, 11, 4, 0, 30)
    parsed_col = times.parse_time(F.lit("04/11/2018 00:30:00"), "dd/MM/yyyy HH:mm:ss")
    df = spark.range(1).select(parsed_col.alias("time"))
    assert tuple(
        df.select(
            "time",
            times.format_time("time"),
            times.add_seconds("time", -3600),
            times.period_start("time", 3600),
            times.day_start("time"),
            times.from_epoch_ms(F.lit(1541291400500)),
        ).first()
    ) == (
        dst_gap_time,
        "2018-11-04 00:30:00",
        time_at("23:30", day=date(2018, 11, 3)),
        dst_gap_time.replace(minute=0),
        dst_gap_time.replace(minute=0),
        dst_gap_time.replace(microsecond=500_000),
    )


def test_invalid_timestamps_parse_to_null(spark):
    invalid_inputs = [
        "2019-02-30 10:00:00",
        "2019-05-13 24:00:00",
        "2019-05-13",
        "0000-00-00 00:00:00",
    ]
    assert evaluate(spark, times.parse_time, "string", *invalid_inputs) == [None] * 4
