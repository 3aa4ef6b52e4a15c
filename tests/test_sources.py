"""Tests for readers and writers. All file contents, including malformed lines, are synthetic."""

import gzip
from datetime import date

import pytest

from ridetrace.network.stops import check_network
from ridetrace.plans import loading
from ridetrace.schemas import GPS_PINGS
from ridetrace.sources import daily, gps_feeds, network_files
from ridetrace.sources.csv_files import Dialect, MissingColumnError
from ridetrace.sources.daily import read_daily
from ridetrace.sources.day_tables import write_daily_partitions
from ridetrace.sources.network_files import Network
from ridetrace.sources.tables import read_table, table_path
from tests.building import MONDAY, time_at, make_df, settings, values, write_files
from tests.comparing import assert_matches_spec, assert_same_rows

TUESDAY = date(2019, 5, 14)
NOTE_SCHEMA = {"service_date": "date", "key": "string", "text": "string"}
KEY = ["service_date", "key"]

LEGACY_EVENT_HEADER = (
    "route,tripNum,shapeId,routeFrequency,shapeSequence,shapeLat,shapeLon,distanceTraveledShape,"
    "busCode,gpsPointId,gpsLat,gpsLon,distanceToShapePoint,gps_datetime,stopPointId,problem\n"
)
LEGACY_EVENT_ROW = (
    "022,3.0,9,-,4,-7.2,-35.9,10.5,B1,-,-,-,-,01-05-2019 08:00:00,491551.0,BETWEEN\n"
)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = ["" if line_no % 7 == 0 else f"line {line_no}" for line_no in range(1, 400)]
    write_files(tmp_path, {"a.csv": "\n".join(lines) + "\n", "deep/b.csv": "only\r\n"})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        numbered_lines = values(
            gps_feeds.read_lines(spark, str(tmp_path), "wide").drop("layout")
        )
    assert [row[1:] for row in numbered_lines] == [*enumerate(lines, 1), (1, "only")]


def test_ingest_quarantines_bad_lines_and_overwrites_only_input_dates(spark, tmp_path):
    header = "bus,lat,lon,time,line\n"
    valid_line = '" 007 ",-5.1, -38.2,13/05/2019 06:13:04,"022"\n'
    bad_lat_line = valid_line.replace("-5.1", "91")
    bad_lines = [
        "",
        "A,-5,1,-38,13/05/2019 06:00:00,1",
        ",1,1,,",
        "A,1,1,06:00,",
        bad_lat_line,
    ]
    write_files(
        tmp_path,
        {
            "in/2019_05_14_veiculos.csv": header
            + valid_line
            + "\n".join(bad_lines)
            + valid_line,
            "in/2019_05_15_veiculos.csv": header + valid_line,
            "in/preprocessed_2019_05_14.csv": header + valid_line,
            "in/backup.csv": header + valid_line,
            "again/2019_05_15_veiculos.csv": header,
        },
    )
    output_dir = f"{tmp_path}/out"
    loading.ingest_gps(spark, "narrow", f"{tmp_path}/in", output_dir)
    monday_rows = [
        (gps_id, MONDAY, "007", -5.1, -38.2, time_at("06:13:04"), "022")
        for gps_id in (1, 2)
    ]
    stored_rows = values(read_daily(spark, f"{output_dir}/pings", daily.GPS_PINGS).rows)
    assert stored_rows == sorted([*monday_rows, (1, TUESDAY, *monday_rows[0][2:])])
    reasons = ["field_count", "field_count", "no_bus", "bad_time", "bad_coordinates"]
    quarantine_df = spark.read.parquet(f"{output_dir}/quarantine")
    assert values(quarantine_df, "line_no", "reason") == list(enumerate(reasons, 3))

    loading.ingest_gps(spark, "narrow", f"{tmp_path}/again", output_dir)
    assert (
        values(read_daily(spark, f"{output_dir}/pings", daily.GPS_PINGS).rows)
        == monday_rows
    )


@pytest.mark.parametrize(
    ("layout", "options", "line", "gps_id"),
    [
        ("canonical", {}, '"B1",-5.1,-38.2,2019-05-13 06:13:04,"022",77', 77),
        (
            "unit",
            {"separator": "|", "width": 6, "positions": [5, 4, 3, 2, 0]},
            "022|x,y|2019-05-13 06:13:04|-38.2|-5.1|B1",
            1,
        ),
    ],
)
def test_ingests_canonical_and_custom_layouts(
    spark, tmp_path, layout, options, line, gps_id
):
    write_files(tmp_path, {"in/pings_2019-05-13.csv": f"header\n{line}\n"})
    loading.ingest_gps(spark, layout, f"{tmp_path}/in", f"{tmp_path}/out", **options)
    stored_df = read_daily(spark, f"{tmp_path}/out/pings", daily.GPS_PINGS).rows
    assert values(stored_df) == [
        (gps_id, MONDAY, "B1", -5.1, -38.2, time_at("06:13:04"), "022")
    ]


def test_read_daily_resolves_columns_by_name_and_filters_by_date_range(spark, tmp_path):
    reversed_csv = "".join(
        ",".join(line.strip().split(",")[::-1]) + "\n"
        for line in (LEGACY_EVENT_HEADER, LEGACY_EVENT_ROW)
    )
    (tmp_path / "2019_05_02_bus_trips.csv.gz").write_bytes(
        gzip.compress(reversed_csv.encode())
    )
    write_files(
        tmp_path,
        {
            "2019_05_01_bus_trips.csv": LEGACY_EVENT_HEADER + LEGACY_EVENT_ROW,
            "2019_05_03_bus_trips.csv": "",
            "2019_05_14_bus_trips.csv": "outside the range",
            "2019_02_30_bus_trips.csv": "no such day",
            "notes.txt": "no date",
        },
    )
    result = read_daily(spark, str(tmp_path), daily.STOP_EVENTS, end=MONDAY)
    assert [day.day for day in result.days] == [1, 2, 3]
    columns = (
        "service_date",
        "route",
        "trip_num",
        "stop_id",
        "shape_lat",
        "gps_id",
        "event_time",
    )
    assert values(result.rows, *columns) == [
        (day, "022", 3, 491551, -7.2, None, time_at("08:00", day=date(2019, 5, 1)))
        for day in result.days[:2]
    ]


def test_part_file_with_different_column_order_raises(spark, tmp_path):
    swapped_header = LEGACY_EVENT_HEADER.replace(
        "shapeLat,shapeLon", "shapeLon,shapeLat"
    )
    parts = {
        "a.csv": LEGACY_EVENT_HEADER + LEGACY_EVENT_ROW,
        "b.csv": swapped_header + LEGACY_EVENT_ROW,
    }
    write_files(tmp_path / "2019_05_01", parts)
    with pytest.raises(Exception, match="header does not conform"):
        read_daily(spark, str(tmp_path), daily.STOP_EVENTS).rows.collect()


def test_reads_legs_with_index_column_and_legacy_headers(spark, tmp_path):
    text = (
        ",date,user_trip_id,itinerary_id,leg_id,otp_start_time,otp_end_time,mode,route,"
        "from_stop_id,to_stop_id,otp_duration_mins\n"
        "0,2019-05-13,7.0,1,2,2019-05-13 11:00:00,2019-05-13 11:02:30,BUS,22.0,5.0,,2.5\n"
    )
    write_files(tmp_path, {"2019_05_13_itineraries.csv": text})
    assert values(read_daily(spark, str(tmp_path), daily.PLANNED_LEGS).rows) == [
        (
            MONDAY,
            7,
            1,
            2,
            MONDAY,
            time_at("11:00"),
            time_at("11:02:30"),
            "BUS",
            "22.0",
            5,
            None,
            2.5,
        )
    ]


def test_reads_stops_file_with_byte_order_mark(spark, tmp_path):
    text = "stop_id,stop_code,stop_name,stop_lat,stop_lon,parent_station\r\n5,x,Sé,-5.1,-38.2,\r\n"
    write_files(tmp_path, {"feed 2019+/stops.txt": "\N{BYTE ORDER MARK}" + text})
    stops = Network(spark, str(tmp_path)).bus_stops
    assert values(stops) == [(5, "feed 2019+", "Sé", -5.1, -38.2, None)]


def test_missing_columns_or_path_fail_fast(spark, tmp_path, tiny_dir):
    write_files(tmp_path, {"2019_05_13_user_trips.csv": "cardNum,o_route\n1,2\n"})
    with pytest.raises(MissingColumnError, match="o_boarding_id"):
        read_daily(spark, str(tmp_path), daily.BOARDINGS)
    with pytest.raises(MissingColumnError, match="ping_time"):
        read_daily(spark, table_path(tiny_dir, "boardings"), daily.GPS_PINGS)
    with pytest.raises(FileNotFoundError):
        read_daily(spark, f"{tmp_path}/absent", daily.BOARDINGS)


@pytest.mark.parametrize("damage", [("3.0", "3.5"), ("01-05-2019", "2019/05/01")])
def test_type_mismatch_raises_on_read(spark, tmp_path, damage):
    write_files(
        tmp_path,
        {"2019_05_01.csv": LEGACY_EVENT_HEADER + LEGACY_EVENT_ROW.replace(*damage)},
    )
    with pytest.raises(Exception, match="not whole|MALFORMED_RECORD"):
        read_daily(spark, str(tmp_path), daily.STOP_EVENTS).rows.collect()


def test_stop_events_export_round_trips(spark, tmp_path, odd_dir):
    source_path = table_path(odd_dir, "stop_events")
    loading.export_stop_events(spark, source_path, str(tmp_path))
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        f"2019_05_{day:02}_bus_trips.csv" for day in (9, 11, 12, 13)
    ]
    loaded_df = read_daily(spark, str(tmp_path), daily.STOP_EVENTS).rows
    assert_same_rows(
        loaded_df.toArrow(), read_table(spark, odd_dir, "stop_events").toArrow()
    )
    with pytest.raises(FileExistsError):
        loading.export_stop_events(spark, source_path, str(tmp_path))


@pytest.mark.parametrize("missing", ["-", ""])
def test_special_characters_round_trip_across_csv_splits(spark, tmp_path, missing):
    texts = ["two\nlines", "\r\n", "-", "--", '"a", b ', "a\\n"]
    texts += ["␛", "␛n", "␛-", "␛e\n", "\0", None]
    dataset = daily.Dataset(NOTE_SCHEMA, Dialect(missing))
    rows = [(MONDAY, f"{index:02}", text) for index, text in enumerate(texts)]
    daily.export_daily(make_df(spark, NOTE_SCHEMA, rows), str(tmp_path), dataset)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20"}):
        assert values(read_daily(spark, str(tmp_path), dataset).rows) == rows


def test_export_overwrites_only_specified_dates(spark, tmp_path):
    dataset = daily.Dataset(NOTE_SCHEMA)
    wednesday = date(2019, 5, 15)
    old_rows = [(day, "a", "old") for day in (MONDAY, TUESDAY, wednesday)]
    daily.export_daily(
        make_df(spark, NOTE_SCHEMA, old_rows), str(tmp_path), dataset, [MONDAY]
    )
    new_rows = [(MONDAY, "a", "new")]
    daily.export_daily(
        make_df(spark, NOTE_SCHEMA, new_rows), str(tmp_path), dataset, [MONDAY, TUESDAY]
    )
    assert (
        values(read_daily(spark, str(tmp_path), dataset).rows)
        == new_rows + old_rows[2:]
    )


def test_load_taps_matches_spec(spark, tmp_path, odd_dir):
    daily.export_daily(
        read_table(spark, odd_dir, "boardings"), f"{tmp_path}/in", daily.BOARDINGS
    )
    loading.load_taps(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    stored_df = spark.read.parquet(f"{tmp_path}/out")
    reordered_df = stored_df.select("service_date", *stored_df.columns[:-1])
    assert_matches_spec(reordered_df, "origin_taps", odd_dir)


def test_load_network_validates_and_quarantines_unmatched_stops(
    spark, tmp_path, odd_dir
):
    source = Network(spark, odd_dir)
    files = {
        "shapes.csv": source.shape_points.select(*network_files.ROUTE_SHAPE_POSITIONS),
        "shape_stops.csv": source.shape_stops,
        "feed_versions.csv": source.feed_versions,
        "a/stops.txt": source.bus_stops.filter("feed_id = 'a'").drop("feed_id"),
        "b/stops.txt": source.bus_stops.filter("feed_id = 'b'").select(
            source.bus_stops.columns[::-1]
        ),
    }
    for name, df in files.items():
        df.write.options(**Dialect().options).csv(f"{tmp_path}/in/{name}")
    loading.load_network(spark, f"{tmp_path}/in", f"{tmp_path}/out")

    assert_matches_spec(
        spark.read.parquet(f"{tmp_path}/out/checks"), "network_checks", odd_dir
    )
    stored = Network(spark, f"{tmp_path}/out")
    assert_same_rows(stored.shape_points.toArrow(), source.shape_points.toArrow())
    assert check_network(**stored.tables()).filter("status = 'no_vertex'").isEmpty()
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert values(stored.shape_stops.unionByName(quarantine_df)) == values(
        source.shape_stops
    )


def test_reads_gtfs_shapes_and_stop_times_with_default_or_custom_positions(
    spark, tmp_path
):
    write_files(
        tmp_path,
        {
            "shapes.txt": "a;b;c;d;e\n3217;-25.4;-49.2;3281146;24.4\n",
            "stop_times_shapes.txt": "a;b;c;d;e;f;g;h;i\n8;x;51;;;;;3217;3281146\n",
        },
    )
    network = Network(spark, str(tmp_path), separator=";")
    assert values(network.shape_points) == [
        ("3217", 3281146, None, -25.4, -49.2, 24.4, None)
    ]
    assert values(network.shape_stops) == [(51, "3217", 3281146)]
    custom_network = Network(
        spark, str(tmp_path), ";", None, {"stop_id": 0, "shape_id": 1, "seq": 2}
    )
    assert values(custom_network.shape_stops) == [(8, "x", 51)]


def test_read_daily_prunes_partitions_by_date(spark, tmp_path, tiny_dir):
    pings = read_table(spark, tiny_dir, "gps_pings")
    write_daily_partitions(pings, tmp_path)
    result = read_daily(spark, str(tmp_path), daily.GPS_PINGS, TUESDAY, TUESDAY)
    assert result.days == [TUESDAY]
    assert all(f"service_date={TUESDAY}" in path for path in result.rows.inputFiles())
    assert values(result.rows, *GPS_PINGS) == values(
        pings.filter(pings.service_date == TUESDAY)
    )


def test_write_does_not_overwrite_unmanaged_files(spark, tmp_path):
    write_files(tmp_path, {f"service_date={MONDAY}/theirs.csv": "precious"})
    with pytest.raises(FileExistsError):
        write_daily_partitions(
            make_df(spark, NOTE_SCHEMA, [(MONDAY, "a", "ours")]), tmp_path, [MONDAY]
        )
    assert [path.read_text() for path in tmp_path.rglob("*.*")] == ["precious"]
