"""Earth-centred Cartesian coordinates (``x``, ``y``, ``z``, in metres) and a cubic grid for spatial indexing.

The grid needs no special handling at the poles or the antimeridian. Chord distance never exceeds great-circle
distance, so the cubes within a given radius of a point contain every point within that great-circle distance.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asin, expr, sqrt

from fleetwake.functions.geo import EARTH_RADIUS_METERS

AXES = ("x", "y", "z")
CUBE = ("cube_x", "cube_y", "cube_z")
# Exceeds any floating-point error in a position. Added to search radii so that boundary points are not missed.
MARGIN_METERS = 0.01

_DIAMETER = 2 * EARTH_RADIUS_METERS


def earth_centred_coordinates() -> dict[str, Column]:
    """Convert the row's ``lat`` and ``long`` to ``x``, ``y`` and ``z``."""
    return {
        "x": expr(f"{EARTH_RADIUS_METERS} * cos(radians(lat)) * cos(radians(long))"),
        "y": expr(f"{EARTH_RADIUS_METERS} * cos(radians(lat)) * sin(radians(long))"),
        "z": expr(f"{EARTH_RADIUS_METERS} * sin(radians(lat))"),
    }


def chord_distance(point_a: str, point_b: str) -> Column:
    """Return the Euclidean distance between two structs with ``x``, ``y`` and ``z`` fields."""
    return sqrt(
        expr(
            " + ".join(f"pow({point_a}.{axis} - {point_b}.{axis}, 2)" for axis in AXES)
        )
    )


def arc_to_chord(meters: float) -> float:
    """Convert a great-circle distance to a chord length."""
    return _DIAMETER * math.sin(meters / _DIAMETER)


def chord_to_arc(chord: Column) -> Column:
    """Convert a chord length to the haversine distance. Inverse of :func:`arc_to_chord`."""
    return _DIAMETER * asin(chord / _DIAMETER)


def cube_index(cube_size: str | float) -> list[Column]:
    """Return the three grid indices of the cube containing the row's point."""
    return [
        expr(f"floor({axis} / {cube_size}) AS {index_col}")
        for axis, index_col in zip(AXES, CUBE)
    ]


def cube_contains_midpoint(
    point_a: str, point_b: str, cube_size: str | float
) -> Column:
    """Check whether the row's cube contains the midpoint of two structs with ``x``, ``y`` and ``z`` fields."""
    conditions = [
        f"floor(({point_a}.{axis} + {point_b}.{axis}) / 2 / {cube_size}) = {index_col}"
        for axis, index_col in zip(AXES, CUBE)
    ]
    return expr(" AND ".join(conditions))


def explode_to_nearby_cubes(
    points_df: DataFrame, radius: str | float, cube_size: str | float
) -> DataFrame:
    """Explode each point to one row per cube within ``radius`` of it along every axis."""
    for axis, index_col in zip(AXES, CUBE):
        indices = f"sequence(floor(({axis} - {radius}) / {cube_size}), floor(({axis} + {radius}) / {cube_size}))"
        points_df = points_df.selectExpr("*", f"explode({indices}) AS {index_col}")
    return points_df
