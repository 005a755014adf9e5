"""Distance and grid cell expressions for rows with ``lat`` and ``long`` in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_METERS = 6_371_000
METERS_PER_DEGREE = 111_195


def haversine_sql(
    lat_a: str, long_a: str, lat_b: str = "lat", long_b: str = "long"
) -> str:
    """Build SQL for the great-circle distance in metres. The distance is null if any coordinate is null."""
    sin_half_dlat = f"sin(radians({lat_b} / 2 - {lat_a} / 2))"
    sin_half_dlong = f"sin(radians({long_b} / 2 - {long_a} / 2))"
    haversine = f"pow({sin_half_dlat}, 2) + cos(radians({lat_a})) * cos(radians({lat_b})) * pow({sin_half_dlong}, 2)"
    # Rounding error can push the haversine just below 0 for latitudes beyond a pole, and just above 1 at antipodes.
    return (
        f"({2 * EARTH_RADIUS_METERS} * nanvl(asin(sqrt(abs({haversine}))), pi() / 2))"
    )


def meters_to(position_col: str) -> Column:
    """Return the distance in metres from the row's position to the one in the struct column ``position_col``."""
    return expr(haversine_sql(f"{position_col}.lat", f"{position_col}.long"))


def has_finite_coordinates() -> Column:
    """Check that both coordinates are finite, without validating their range."""
    return expr(
        " AND ".join(
            f"{axis} > double('-inf') AND {axis} < double('inf')"
            for axis in ("lat", "long")
        )
    )


def has_valid_coordinates() -> Column:
    """Check that the coordinates are in range and not (0, 0), which trackers report when they have no signal."""
    return expr(
        "lat >= -90 AND lat <= 90 AND long >= -180 AND long <= 180 AND (lat != 0 OR long != 0)"
    )


def latest_position() -> Column:
    """Aggregate to the latest row's ``updated_at``, ``lat`` and ``long``, breaking ties by smallest coordinates."""
    # The sort key contains the full position, so partial aggregates need not store it twice, as ``max_by`` would.
    latest = "max(struct(updated_at, -lat AS south, -long AS west))"
    return expr(
        f"struct({latest}.updated_at AS updated_at, -{latest}.south AS lat, -{latest}.west AS long)"
    )


def map_cell(cells_per_degree: int | str) -> list[Column]:
    """Return ``cell_row`` and ``cell_col`` of the grid cell containing the position."""
    return [
        expr(f"int(floor(lat * {cells_per_degree}))").alias("cell_row"),
        expr(f"int(floor(long * {cells_per_degree}))").alias("cell_col"),
    ]
