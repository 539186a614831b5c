"""Spatial thinning: select points a minimum distance apart, preferring higher-ranked points.

The result matches a greedy scan in rank order that selects each point with no selected point
nearby. That scan is sequential, but its effects are local, so it runs per map tile and resolves
every point that does not depend on a neighbouring tile. It then repeats on the remaining points
with shifted tile boundaries. Each pass resolves the top-ranked unresolved point, which guarantees
termination.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregate.functions.geo import (
    AXES,
    EARTH_RADIUS_M,
    MARGIN_M,
    to_cartesian,
    chord_length_m,
)
from faregate.operators.proximity import join_within_distance
from faregate.scratch import checkpoint

# Maximum number of top-ranked points processed per tile in one pass. The rest are deferred to a
# later pass, unless a selected point suppresses them first.
POINTS_PER_TILE = 1000

_POINT_COLUMNS = ["id", "weight", "lat", "lng"]
_TILE_WIDTH_IN_RADII = 40
_GOLDEN_RATIO = (5**0.5 - 1) / 2


def thin_points(
    points: DataFrame, radius_m: float, max_per_tile: int = POINTS_PER_TILE
) -> DataFrame:
    """Add ``shown_as``, the id of the top-ranked selected point within ``radius_m``.

    Selected points map to their own id. ``points`` has a unique ``id``, ``weight``, ``lat`` and
    ``lng``. Points are ranked by descending weight, with ties going to the lower id.
    """
    points = checkpoint(points.select(*_POINT_COLUMNS))
    selected = points.filter(F.lit(False))
    unresolved = points
    for iteration in count():
        if unresolved.isEmpty():
            break
        newly_selected = checkpoint(
            _select_points_by_tile(unresolved, radius_m, iteration, max_per_tile)
        )
        covered_ids = join_within_distance(unresolved, newly_selected, radius_m).select(
            "id"
        )
        unresolved = checkpoint(unresolved.join(covered_ids, "id", "left_anti"))
        selected = selected.unionByName(newly_selected)

    # Selected points are more than radius_m apart, so each point joins to only a few of them.
    best_id = F.min(F.struct(-F.col("near_weight"), "near_id"))["near_id"]
    return (
        join_within_distance(points, selected, radius_m)
        .groupBy(*points.columns)
        .agg(best_id.alias("shown_as"))
    )


def _select_points_by_tile(
    points: DataFrame, radius_m: float, iteration: int, max_per_tile: int
) -> DataFrame:
    """Return the unresolved points whose selection can be confirmed within their own tile.

    Points near a boundary are replicated to adjacent tiles as halo points (``is_visitor``).
    """
    max_chord = chord_length_m(radius_m) + MARGIN_M
    tile_width = _TILE_WIDTH_IN_RADII * max_chord
    grid_offset = tile_width * (iteration * _GOLDEN_RATIO % 1)

    def to_tile_index(position: Column) -> Column:
        return F.floor((position + grid_offset) / tile_width)

    tile_cols = [f"tile_{axis}" for axis in AXES]
    tiled = points.withColumn("is_visitor", F.lit(False))
    for tile_col, position in zip(tile_cols, to_cartesian().values(), strict=True):
        tile_range = F.sequence(
            to_tile_index(position - max_chord), to_tile_index(position + max_chord)
        )
        is_halo = F.col("is_visitor") | (F.col(tile_col) != to_tile_index(position))
        tiled = tiled.withColumn(tile_col, F.explode(tile_range)).withColumn(
            "is_visitor", is_halo
        )

    rank_window = Window.partitionBy(*tile_cols).orderBy(F.desc("weight"), "id")
    return (
        tiled.withColumn("turn", F.row_number().over(rank_window))
        .filter(F.col("turn") <= max_per_tile)
        .groupBy(*tile_cols)
        .applyInArrow(lambda tile: _thin_tile(tile, radius_m), points.schema)
    )


def _thin_tile(tile: pa.Table, radius_m: float) -> pa.Table:
    """Greedily scan a tile in rank order and return the points confirmed as selected.

    A halo point's outcome may depend on points outside this tile. Unless it is suppressed here, it
    stays unresolved, as do the lower-ranked points within its radius.
    """
    tile = tile.sort_by("turn")
    lat = tile["lat"].to_numpy()
    lng = tile["lng"].to_numpy()
    cos_lat = np.cos(np.radians(lat))
    unresolved = np.array(tile["is_visitor"])
    suppressed = np.zeros_like(unresolved)
    selected = np.zeros_like(unresolved)
    for i in range(len(tile)):
        if suppressed[i]:
            continue
        lng_term = cos_lat[i] * cos_lat * np.sin(np.radians(lng - lng[i]) / 2) ** 2
        haversine = np.sin(np.radians(lat - lat[i]) / 2) ** 2 + lng_term
        within_radius = (
            2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(haversine, 1)))
            <= radius_m
        )
        if unresolved[i]:
            unresolved |= within_radius
        else:
            selected[i] = True
            suppressed |= within_radius
    return tile.filter(selected).select(_POINT_COLUMNS)
