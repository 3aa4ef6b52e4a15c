"""Convert between WGS-84 and Universal Transverse Mercator (UTM) coordinates.

Uses the fourth-order Krüger series (Karney, 2011), which is accurate to a micrometre within a
zone. The forward transform maps a point from the ellipsoid to the conformal sphere, projects it,
and applies a complex sine series correction. The inverse transform reverses these three steps.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridetrace.functions import ColumnOrName, as_column

# WGS-84 ellipsoid parameters and UTM grid constants.
_SEMI_MAJOR_M = 6_378_137.0
_FLATTENING = 1 / 298.257223563
_SCALE = 0.9996
_FALSE_EASTING_M = 500_000.0
_FALSE_NORTHING_M = 10_000_000.0
_ZONES = 60

_ECCENTRICITY = math.sqrt(_FLATTENING * (2 - _FLATTENING))
_N = _FLATTENING / (2 - _FLATTENING)
_METRES_PER_RADIAN = _SCALE * _SEMI_MAJOR_M / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)


def _evaluate_series_coefficients(*terms: Sequence[float]) -> list[float]:
    return [
        sum(coeff * _N**power for power, coeff in enumerate(term, 1)) for term in terms
    ]


# Published coefficients. Each row is a polynomial in the third flattening, with powers 1 to 4.
_TO_GRID_COEFFS = _evaluate_series_coefficients(
    (1 / 2, -2 / 3, 5 / 16, 41 / 180),
    (0, 13 / 48, -3 / 5, 557 / 1440),
    (0, 0, 61 / 240, -103 / 140),
    (0, 0, 0, 49561 / 161280),
)
_FROM_GRID_COEFFS = _evaluate_series_coefficients(
    (-1 / 2, 2 / 3, -37 / 96, 1 / 360),
    (0, -1 / 48, -1 / 15, 437 / 1440),
    (0, 0, -17 / 480, 37 / 840),
    (0, 0, 0, -4397 / 161280),
)
_FROM_CONFORMAL_COEFFS = _evaluate_series_coefficients(
    (2, -2 / 3, -2, 116 / 45),
    (0, 7 / 3, -8 / 5, -227 / 45),
    (0, 0, 56 / 15, -136 / 35),
    (0, 0, 0, 4279 / 630),
)


def to_utm(lat: ColumnOrName, lon: ColumnOrName) -> dict[str, Column]:
    """Convert a point in degrees to ``zone``, ``hemisphere``, ``easting_m`` and ``northing_m``.

    Regional zone exceptions are not applied. All four columns are null outside 80° S to 84° N and
    180° W to 180° E.
    """
    lat, lon = as_column(lat), as_column(lon)
    is_in_bounds = lat.between(-80, 84) & lon.between(-180, 180)
    zone = F.when(
        is_in_bounds, F.least(F.floor(lon / 6) + 31, F.lit(_ZONES)).cast("int")
    )
    sin_lat = F.sin(F.radians(lat))
    dlon = F.radians(lon - _central_meridian(zone))
    tan_conformal_lat = F.sinh(
        F.atanh(sin_lat) - _ECCENTRICITY * F.atanh(_ECCENTRICITY * sin_lat)
    )
    north = F.atan2(tan_conformal_lat, F.cos(dlon))
    east = F.atanh(F.sin(dlon) / F.hypot(tan_conformal_lat, F.lit(1)))
    north, east = _apply_series_correction(north, east, _TO_GRID_COEFFS)
    return {
        "zone": zone,
        "hemisphere": F.when(is_in_bounds, F.when(lat < 0, "S").otherwise("N")),
        "easting_m": east * _METRES_PER_RADIAN + _FALSE_EASTING_M,
        "northing_m": north * _METRES_PER_RADIAN
        + F.when(lat < 0, _FALSE_NORTHING_M).otherwise(0),
    }


def from_utm(
    zone: ColumnOrName = "zone",
    hemisphere: ColumnOrName = "hemisphere",
    easting_m: ColumnOrName = "easting_m",
    northing_m: ColumnOrName = "northing_m",
) -> tuple[Column, Column]:
    """Convert UTM coordinates to latitude and longitude.

    Both are null unless the zone is between 1 and 60 and the hemisphere is N or S.
    """
    zone = as_column(zone)
    hemisphere = as_column(hemisphere)
    false_northing_m = F.when(hemisphere == "N", 0).when(
        hemisphere == "S", _FALSE_NORTHING_M
    )
    false_northing_m = F.when(zone.between(1, _ZONES), false_northing_m)
    north = (as_column(northing_m) - false_northing_m) / _METRES_PER_RADIAN
    east = (as_column(easting_m) - _FALSE_EASTING_M) / _METRES_PER_RADIAN
    north, east = _apply_series_correction(north, east, _FROM_GRID_COEFFS)
    conformal_lat = F.asin(F.sin(north) / F.cosh(east))
    terms = (
        c * F.sin(2 * n * conformal_lat)
        for n, c in enumerate(_FROM_CONFORMAL_COEFFS, 1)
    )
    lon = _central_meridian(zone) + F.degrees(F.atan2(F.sinh(east), F.cos(north)))
    # Wrap longitudes past the antimeridian, but keep the sign of a point exactly on it.
    return F.degrees(sum(terms, conformal_lat)), lon - 360 * F.rint(lon / (360 + 1e-8))


def _central_meridian(zone: Column) -> Column:
    return zone * 6.0 - 183


def _apply_series_correction(
    north: Column, east: Column, coeffs: Sequence[float]
) -> tuple[Column, Column]:
    """Return the real and imaginary parts of z + sum(c_n * sin(2nz)), for z = north + i * east."""
    terms = [(c, 2 * n * north, 2 * n * east) for n, c in enumerate(coeffs, 1)]
    return (
        sum(
            (c * F.sin(real) * F.cosh(imaginary) for c, real, imaginary in terms), north
        ),
        sum(
            (c * F.cos(real) * F.sinh(imaginary) for c, real, imaginary in terms), east
        ),
    )
