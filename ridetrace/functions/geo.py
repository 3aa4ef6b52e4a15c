"""Distances and grid cells for WGS-84 coordinates in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridetrace.functions import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)


def haversine_m(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the great-circle distance in metres."""
    lat1, lon1, lat2, lon2 = map(as_column, (lat1, lon1, lat2, lon2))
    hav_lat = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
    hav_lon = F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    hav_angle = hav_lat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * hav_lon
    return F.atan2(F.sqrt(F.abs(hav_angle)), F.sqrt(F.abs(1 - hav_angle))) * (
        2 * EARTH_RADIUS_M
    )


def planar_distance(
    x1: ColumnOrName, y1: ColumnOrName, x2: ColumnOrName, y2: ColumnOrName
) -> Column:
    """Return the Euclidean distance, in the same unit as the coordinates."""
    return F.hypot(as_column(x2) - as_column(x1), as_column(y2) - as_column(y1))


def grid_key(lat: ColumnOrName, lon: ColumnOrName, width: int = 6) -> Column:
    """Build a grid cell key by concatenating a prefix of each coordinate.

    (-5.1, -38.20417) gives ``-5.1**-38.20``. The sign counts towards ``width``, so a positive
    coordinate keeps one character fewer and both hemispheres get cells of the same size.
    """

    def format_prefix(coordinate: Column) -> Column:
        digits = F.abs(coordinate).cast("decimal(18, 6)").cast("string")
        trimmed = F.regexp_replace(digits, "0{1,5}$", "")
        return F.concat(
            F.when(coordinate < 0, "-").otherwise(""), F.rpad(trimmed, width - 1, "*")
        )

    return F.concat(format_prefix(as_column(lat)), format_prefix(as_column(lon)))
