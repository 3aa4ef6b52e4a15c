"""Spatial join of points within a given distance of each other, valid anywhere on the globe."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetrace.functions.geo import EARTH_RADIUS_M, haversine_m

_AXES = ("x", "y", "z")

# Floating-point tolerance, so that the prefilters never reject a pair exactly at the radius.
_MARGIN_M = 0.001


def _with_cartesian_coords(
    df: DataFrame, lat_col: str, lon_col: str, prefix: str
) -> DataFrame:
    """Add Earth-centred x, y and z coordinates in metres, dropping rows with no lat or lon."""
    axis_distance_sql = f"{EARTH_RADIUS_M}D * cos(radians({lat_col}))"
    return df.dropna(subset=[lat_col, lon_col]).selectExpr(
        "*",
        f"{axis_distance_sql} * cos(radians({lon_col})) AS {prefix}x",
        f"{axis_distance_sql} * sin(radians({lon_col})) AS {prefix}y",
        f"{EARTH_RADIUS_M}D * sin(radians({lat_col})) AS {prefix}z",
    )


def join_within_radius(
    left: DataFrame,
    left_point: tuple[str, str],
    right: DataFrame,
    right_point: tuple[str, str],
    radius_m: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join rows that match on ``by`` and whose (lat, lon) points are at most ``radius_m`` apart.

    Adds ``distance_m``. Points are bucketed into a 3D grid, which has no discontinuity at the poles
    or the antimeridian. A left row belongs to one cell; a right row is replicated to the eight
    cells that its radius can overlap, so pass the smaller table on the right. Each pair matches in
    exactly one cell.
    """
    padded_radius = f"{radius_m + _MARGIN_M}D"
    cell_size = f"(2 * {padded_radius})"
    left_cells = _with_cartesian_coords(left, *left_point, "_left_").withColumns(
        {
            f"_cube_{axis}": F.expr(f"floor(_left_{axis} / {cell_size})")
            for axis in _AXES
        }
    )
    right_cells = _with_cartesian_coords(right, *right_point, "_right_")
    for axis in _AXES:
        min_cell = f"floor((_right_{axis} - {padded_radius}) / {cell_size})"
        right_cells = right_cells.selectExpr(
            "*", f"explode(array({min_cell}, {min_cell} + 1)) AS _cube_{axis}"
        )
    chord_squared = " + ".join(
        f"pow(_left_{axis} - _right_{axis}, 2)" for axis in _AXES
    )
    return (
        left_cells.join(right_cells, [*(f"_cube_{axis}" for axis in _AXES), *by])
        .filter(f"{chord_squared} <= {padded_radius} * {padded_radius}")
        .withColumn("distance_m", haversine_m(*left_point, *right_point))
        .filter(F.col("distance_m") <= radius_m)
        .select(
            *left.columns,
            *(name for name in right.columns if name not in by),
            "distance_m",
        )
    )
