"""Distance on the WGS-84 ellipsoid, by Vincenty's inverse method (1975).

The method iterates, which no native expression does, so it runs on Arrow batches. It is only
applied to stops and itineraries, never to pings. Near the antipode it converges slowly or not at
all; those pairs are solved by bisection on the starting azimuth, as Karney (2013) poses it.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ridetrace.functions import ColumnOrName
from ridetrace.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The WGS-84 ellipsoid.
EQUATOR_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563
POLAR_RADIUS_KM = EQUATOR_RADIUS_KM * (1 - FLATTENING)

_STEPS_BEFORE_BISECTION = 12
_TOLERANCE_RAD = 1e-14


class _Arc(NamedTuple):
    """A geodesic on the auxiliary sphere.

    It has an ``angle``, the sine of its azimuth at the equator, and the cosine of twice the angle
    from the equator to its middle.
    """

    angle: np.ndarray
    sin_azimuth: np.ndarray
    mid: np.ndarray

    def lag(self) -> np.ndarray:
        """How much less longitude the arc spans on the ellipsoid than on the sphere."""
        angle, sin_azimuth, mid = self
        tilt = 1 - sin_azimuth**2
        c = FLATTENING / 16 * tilt * (4 + FLATTENING * (4 - 3 * tilt))
        drift = angle + c * np.sin(angle) * (mid + c * np.cos(angle) * (2 * mid**2 - 1))
        return (1 - c) * FLATTENING * sin_azimuth * drift

    def length_km(self) -> np.ndarray:
        """The arc's length on the ellipsoid."""
        angle, sin_azimuth, mid = self
        sin_arc, cos_arc = np.sin(angle), np.cos(angle)
        u = (1 - sin_azimuth**2) * ((EQUATOR_RADIUS_KM / POLAR_RADIUS_KM) ** 2 - 1)
        a = 1 + u / 16384 * (4096 + u * (u * (320 - 175 * u) - 768))
        b = u / 1024 * (256 + u * (u * (74 - 47 * u) - 128))
        bend = cos_arc * (2 * mid**2 - 1) - b / 6 * mid * (4 * sin_arc**2 - 3) * (
            4 * mid**2 - 3
        )
        return POLAR_RADIUS_KM * a * (angle - b * sin_arc * (mid + b / 4 * bend))


def geodesic_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """The ellipsoidal distance in kilometres, to five decimals; null without both points."""
    return F.arrow_udf(_geodesic_km_batch, "double")(lat1, lon1, lat2, lon2)


def _geodesic_km_batch(
    lat1: pa.Array, lon1: pa.Array, lat2: pa.Array, lon2: pa.Array
) -> pa.Array:
    angles = np.radians(
        [part.to_numpy(zero_copy_only=False) for part in (lat1, lon1, lat2, lon2)]
    )
    reduced = np.arctan((1 - FLATTENING) * np.tan(angles[::2]))
    east = np.abs((angles[3] - angles[1] + np.pi) % (2 * np.pi) - np.pi)

    km = np.empty(len(east))
    rest = np.arange(len(east))
    on_sphere = east
    for _ in range(_STEPS_BEFORE_BISECTION):
        arc = _compute_arc(reduced[:, rest], on_sphere)
        before = on_sphere
        on_sphere = east[rest] + arc.lag()
        moving = np.abs(on_sphere - before) > _TOLERANCE_RAD
        km[rest[~moving]] = _Arc(*(part[~moving] for part in arc)).length_km()
        rest, on_sphere = rest[moving], on_sphere[moving]
    km[rest] = _geodesic_km_by_bisection(reduced[:, rest], east[rest])
    return pa.array(km.round(5), from_pandas=True)


def _compute_arc(latitudes: np.ndarray, apart: np.ndarray) -> _Arc:
    (sin1, sin2), (cos1, cos2) = np.sin(latitudes), np.cos(latitudes)
    east = cos2 * np.sin(apart)
    sin_arc = np.hypot(east, cos1 * sin2 - sin1 * cos2 * np.cos(apart))
    cos_arc = sin1 * sin2 + cos1 * cos2 * np.cos(apart)
    sin_azimuth = _safe_divide(cos1 * east, sin_arc)
    mid = cos_arc - _safe_divide(2 * sin1 * sin2, 1 - sin_azimuth**2)
    return _Arc(np.arctan2(sin_arc, cos_arc), sin_azimuth, mid)


def _geodesic_km_by_bisection(latitudes: np.ndarray, east: np.ndarray) -> np.ndarray:
    """Start from the point nearer a pole, mirrored south. The longitude at which the geodesic rises
    to the other's latitude then grows with its azimuth, from none to half a turn.
    """
    start, end = np.take_along_axis(
        latitudes, np.argsort(-np.abs(latitudes), axis=0), axis=0
    )
    start, end = -np.abs(start), np.where(start > 0, -end, end)
    azimuth = np.full(len(east), np.pi / 2)
    for halvings in range(2, np.finfo(float).nmant + 4):
        sin_azimuth = np.sin(azimuth) * np.cos(start)
        north = np.cos(azimuth) * np.cos(start)
        north_at_end = np.sqrt(
            north**2 + np.abs(np.sin(start - end) * np.sin(start + end))
        )
        angles = np.arctan2(np.sin([start, end]), [north, north_at_end])
        longitudes = np.arctan2(sin_azimuth * np.sin(angles), np.cos(angles))
        arc = _Arc(angles[1] - angles[0], sin_azimuth, np.cos(angles.sum(axis=0)))
        short_by = east - (longitudes[1] - longitudes[0] - arc.lag())
        azimuth = (azimuth + np.sign(short_by) * np.pi / 2**halvings).clip(0, np.pi)
    # Clairaut's rule gives the length of what rounding leaves over.
    return arc.length_km() + EQUATOR_RADIUS_KM * sin_azimuth * short_by


def _safe_divide(above: np.ndarray, below: np.ndarray) -> np.ndarray:
    """``above / below``, or 0 for coincident points and lines along the equator."""
    return np.divide(above, below, out=np.zeros_like(above), where=below != 0)
