"""Test UTM conversion against published reference points and the projection's defining integral."""

import numpy as np
import pytest

from ridetrace.functions.utm import from_utm, to_utm
from ridetrace.plans import loading
from ridetrace.sources import daily
from ridetrace.sources.gps_feeds import Layout
from tests.building import make_df, values, write_files

LAT_LON_SCHEMA = {"lat": "double", "lon": "double"}
UTM_SCHEMA = {
    "zone": "int",
    "hemisphere": "string",
    "easting_m": "double",
    "northing_m": "double",
}


def projected(spark, points) -> list:
    utm_df = make_df(spark, LAT_LON_SCHEMA, points).withColumns(to_utm("lat", "lon"))
    return utm_df.select("*", *from_utm()).collect()


def project_by_integration(lat: float, lon_offset: float) -> complex:
    """Return northing + i * easting by integrating the meridian arc up to the complex latitude."""
    ecc_sq = 1 - (1 - 1 / 298.257223563) ** 2

    def ellipsoid_correction(phi):
        return ecc_sq**0.5 * np.arctanh(ecc_sq**0.5 * np.sin(phi))

    phi = np.radians(lat) + 0j
    isometric_lat = (
        np.arctanh(np.sin(phi))
        - ellipsoid_correction(phi)
        + 1j * np.radians(lon_offset)
    )
    for _ in range(20):
        phi = np.arctan(np.sinh(isometric_lat + ellipsoid_correction(phi)))
    nodes, weights = np.polynomial.legendre.leggauss(30)
    radii = (
        6_378_137
        * (1 - ecc_sq)
        / (1 - ecc_sq * np.sin(phi * (nodes + 1) / 2) ** 2) ** 1.5
    )
    return 0.9996 * phi / 2 * (weights @ radii)


def test_matches_published_reference_points(spark):
    expected = {
        (0.0, 0.0): (31, "N", 166_021.443, 0),
        (0.0, 180.0): (60, "N", 833_978.557, 0),
        (45.0, 9.0): (32, "N", 500_000, 4_982_950.400),
        (-45.0, -177.0): (1, "S", 500_000, 5_017_049.600),
    }
    for row in projected(spark, list(expected)):
        assert row[2:6] == pytest.approx(expected[row[:2]], abs=1e-3)


def test_projection_matches_numerical_integration_and_round_trips(spark):
    points = np.random.default_rng(0).uniform([-80, -180], [84, 180], (200, 2)).tolist()
    points += [
        [lat, lon] for lat in (-80.0, -1e-9, 0.0, 84.0) for lon in (-180.0, -6.0, 180.0)
    ]
    for lat, lon, zone, hemisphere, easting_m, northing_m, *round_trip in projected(
        spark, points
    ):
        assert (zone, hemisphere) == (min(lon // 6 + 31, 60), "S" if lat < 0 else "N")
        expected = (
            project_by_integration(lat, lon - (6 * zone - 183))
            + 1e7 * (lat < 0)
            + 500_000j
        )
        assert abs(complex(northing_m, easting_m) - expected) < 1e-5
        assert round_trip == pytest.approx([lat, lon], abs=1e-9)


def test_out_of_range_or_invalid_coordinates_return_null(spark):
    invalid_lat_lon = [
        (84.01, 0.0),
        (-80.01, 0.0),
        (0.0, 180.01),
        (None, 0.0),
        (0.0, None),
        (90.0, 1e300),
    ]
    assert {row[2:] for row in projected(spark, invalid_lat_lon)} == {(None,) * 6}
    invalid_utm = [
        (0, "N", 5e5, 1.0),
        (61, "N", 5e5, 1.0),
        (1, "n", 5e5, 1.0),
        (1, "S", None, 1.0),
    ]
    assert set(
        make_df(spark, UTM_SCHEMA, invalid_utm).select(*from_utm()).collect()
    ) == {(None, None)}


def test_converts_table_with_only_utm_columns(spark, tmp_path):
    points = [(32, "N", 500_000.0, 4_982_950.4), (60, "N", 945_464.3, 0.0)]
    make_df(spark, UTM_SCHEMA, points).write.parquet(f"{tmp_path}/in")
    converted_df = loading.convert_coordinates(
        spark, "degrees", f"{tmp_path}/in", f"{tmp_path}/out"
    )
    actual = np.array(values(converted_df, "latitude", "longitude"))
    assert actual == pytest.approx(np.array([(0, -179), (45, 9)]), abs=1e-3)


def test_ingests_gps_feed_with_utm_coordinates(spark, tmp_path):
    line_template = "B1,2019-05-17 08:00:00,x,x,{},500000,021,x,x,x,x\n"
    text = (
        "header\n" + line_template.format("5017049.600") + line_template.format("none")
    )
    write_files(tmp_path, {"in/unit_log_2019-05-17.csv": text})
    paths = f"{tmp_path}/in", f"{tmp_path}/out"
    rejection_counts = loading.ingest_gps(spark, "unit", *paths, utm_zone="25S")
    pings = daily.read_daily(spark, f"{tmp_path}/out/pings", daily.GPS_PINGS).rows
    assert values(pings, "latitude", "longitude") == [pytest.approx((-45, -33))]
    assert values(rejection_counts, "bad_coordinates", "bad_time") == [(1, 0)]
    with pytest.raises(ValueError):
        Layout(5, (0, 1, 2, 3, 4), utm_zone="61S")
