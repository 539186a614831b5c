"""Geospatial expressions. Coordinate arguments are the names of columns in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")

# Euclidean distances are only used to prune candidates. This margin covers their rounding errors,
# so borderline cases are decided by great-circle distance alone.
MARGIN_M = 1e-6


def is_valid_point(lat: str = "lat", lng: str = "lng") -> Column:
    """Return whether coordinates are in range and not the placeholder (0, 0). Never null."""
    in_range = F.col(lat).between(-90.0, 90.0) & F.col(lng).between(-180.0, 180.0)
    not_null = F.col(lat).isNotNull() & F.col(lng).isNotNull()
    return not_null & in_range & ((F.col(lat) != 0.0) | (F.col(lng) != 0.0))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinities with null, since JSON and most databases do not support them."""
    return F.when(F.abs(number) < math.inf, number)


def finite_coordinates() -> dict[str, Column]:
    """Return ``lat`` and ``lng`` with NaN and infinities as null."""
    return {name: finite_or_null(F.col(name)) for name in ("lat", "lng")}


def distance_m(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the great-circle distance in metres using the haversine formula."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2) + cos(radians({lat_a})) "
        f"* cos(radians({lat_b})) * pow(sin(radians({lng_b} - {lng_a}) / 2), 2)"
    )
    # Rounding errors can push the sine just above 1 for antipodal points.
    return F.expr(f"2 * {EARTH_RADIUS_M}D * nanvl(asin(sqrt({haversine})), pi() / 2)")


def to_cartesian(lat: str = "lat", lng: str = "lng") -> dict[str, Column]:
    """Return ``x``, ``y`` and ``z`` in metres from the Earth's centre.

    Grids and bounding boxes in this space need no special case for the poles or the antimeridian.
    """
    axis_distance = f"{EARTH_RADIUS_M}D * cos(radians({lat}))"
    return {
        "x": F.expr(f"{axis_distance} * cos(radians({lng}))"),
        "y": F.expr(f"{axis_distance} * sin(radians({lng}))"),
        "z": F.expr(f"{EARTH_RADIUS_M}D * sin(radians({lat}))"),
    }


def grid_cell_key(cell_size_m: float) -> Column:
    """Return the key of the grid cell containing a row's point in :func:`to_cartesian` space."""
    return F.concat_ws(
        " ", *(F.floor(value / cell_size_m) for value in to_cartesian().values())
    )


def chord_length_m(arc_length_m: float) -> float:
    """Convert a great-circle distance to its chord length, both in metres."""
    return (
        2 * EARTH_RADIUS_M * math.sin(min(arc_length_m / EARTH_RADIUS_M, math.pi) / 2)
    )
