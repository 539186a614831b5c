"""Point counts within a radius of centres, avoiding a quadratic join in dense areas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregate.functions.geo import grid_cell_key
from faregate.operators.boxes import find_nearest_candidates, sum_weights_within_radii
from faregate.operators.proximity import join_within_distance
from faregate.operators.skew import skew_join
from faregate.scratch import checkpoint

DENSITY_THRESHOLD = 64


def count_points_within_radii(
    centres: DataFrame,
    points: DataFrame,
    radii: Sequence[float],
    density_threshold: int = DENSITY_THRESHOLD,
) -> DataFrame:
    """Count the points near any centre of each ``id``, per ``kind``, without double counting.

    ``centres`` has distinct ``id``, ``lat`` and ``lng``, and ``points`` has ``kind``, ``lat`` and
    ``lng``. The result has the array ``counts``, with one entry per radius, and ``nearest_m``. IDs
    with no point within the largest radius are omitted.

    Where centres are sparse, each point matches few of them, so a pairwise join is linear. IDs
    with a centre in a grid cell of more than ``density_threshold`` centres use the bounding-box
    index instead, which is equally exact.
    """
    weighted_points = points.groupBy("kind", "lat", "lng").agg(
        F.count("*").alias("weight")
    )
    centre_cells = centres.withColumn("cell", grid_cell_key(2 * max(radii)))
    dense_cells = (
        centre_cells.groupBy("cell").count().filter(F.col("count") > density_threshold)
    )
    if dense_cells.isEmpty():
        return _count_by_pairs(centres, weighted_points, radii)

    centres_in_dense_cells = skew_join(centre_cells, dense_cells, ["cell"], "left_semi")
    dense_ids = checkpoint(centres_in_dense_cells.select("id").distinct())
    sparse, dense = (
        skew_join(centres, dense_ids, ["id"], how) for how in ("left_anti", "left_semi")
    )
    weighted_points = checkpoint(weighted_points)
    return _count_by_pairs(sparse, weighted_points, radii).union(
        _count_by_boxes(dense, weighted_points, radii)
    )


def _count_by_pairs(
    centres: DataFrame, weighted_points: DataFrame, radii: Sequence[float]
) -> DataFrame:
    count_cols = (
        F.expr(f"sum(if(distance_m <= {radius_m}, weight, 0))") for radius_m in radii
    )
    return (
        join_within_distance(weighted_points, centres, max(radii))
        .groupBy(F.col("near_id").alias("id"), *weighted_points.columns)
        .agg(F.min("distance_m").alias("distance_m"))
        .groupBy("id", "kind")
        .agg(
            F.array(*count_cols).alias("counts"), F.min("distance_m").alias("nearest_m")
        )
    )


def _count_by_boxes(
    centres: DataFrame, weighted_points: DataFrame, radii: Sequence[float]
) -> DataFrame:
    # Wrap kind in a struct to make joins on it null-safe.
    weighted_points = weighted_points.withColumn("kind", F.struct("kind"))
    count_cols = (
        F.expr(f"sum(if(metres = {radius_m}, weight, 0))") for radius_m in radii
    )
    counts = checkpoint(
        sum_weights_within_radii(centres, weighted_points, radii, by=["kind"])
        .groupBy("id", "kind")
        .agg(F.array(*count_cols).alias("counts"))
    )
    return (
        find_nearest_candidates(
            skew_join(centres, counts, ["id"]), weighted_points, ["kind"], max(radii)
        )
        .groupBy("id", "kind.kind", "counts")
        .agg(F.min("distance_m").alias("nearest_m"))
    )
