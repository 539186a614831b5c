"""Exact geospatial DBSCAN that avoids enumerating point pairs in dense regions.

This follows the grid method of Gan and Tao, "DBSCAN Revisited" (SIGMOD 2015). Cells are small
enough that any two points in the same cell are neighbours. Each cell can therefore be treated as
a unit, and only the edges between cells need to be found.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregate.functions.geo import AXES, MARGIN_M, chord_length_m, grid_cell_key
from faregate.operators.boxes import find_nearest_candidates
from faregate.operators.components import connected_components
from faregate.operators.proximity import NEIGHBOUR_PREFIX, join_within_distance
from faregate.operators.skew import skew_join
from faregate.scratch import checkpoint

PROBES_PER_CELL = 16

_COORDINATE_COLUMNS = ["lat", "lng"]


def build_connectivity_edges(
    points: DataFrame, radius_m: float, num_probes: int = PROBES_PER_CELL
) -> DataFrame:
    """Build a sparse edge list between ids that preserves the connectivity of the radius graph.

    ``points`` has ``id``, ``lat`` and ``lng``. Two ids are connected if and only if a path with
    hops of at most ``radius_m`` links a point of one to a point of the other. Every id is included.
    """
    gridded_points = points.withColumn("cell", _grid_cell(radius_m))
    leaders = gridded_points.groupBy("cell").agg(F.min("id").alias("leader"))
    members = checkpoint(skew_join(gridded_points, leaders, ["cell"]))
    locations = members.select("cell", "leader", *_COORDINATE_COLUMNS).distinct()

    # Probe for neighbouring cells from a sample of each cell's locations. This finds every edge
    # of a fully sampled cell, and nearly every edge of a dense one.
    sample_window = Window.partitionBy("cell").orderBy(
        F.xxhash64(*_COORDINATE_COLUMNS), *_COORDINATE_COLUMNS
    )
    probes = checkpoint(
        locations.withColumn("turn", F.row_number().over(sample_window)).filter(
            f"turn <= {num_probes}"
        )
    )
    linked_cells = checkpoint(
        join_within_distance(locations, probes.drop("turn"), radius_m)
        .filter("cell != near_cell")
        .select("cell", "near_cell", "leader", "near_leader")
        .distinct()
    )
    edges = members.select("id", "leader").union(
        linked_cells.select("leader", "near_leader")
    )

    # Sampling can miss the only close pair between two dense cells, so search one cell from every
    # location in the other. The last probes of two linked cells are within 3 * radius_m.
    dense_cells = probes.filter(f"turn = {num_probes}").select(
        "cell", *_COORDINATE_COLUMNS
    )
    if dense_cells.isEmpty():
        return edges
    unresolved_pairs = checkpoint(
        join_within_distance(dense_cells, dense_cells, 3 * radius_m)
        .filter("cell < near_cell")
        .join(linked_cells, ["cell", "near_cell"], "left_anti")
        .selectExpr("cell", "near_cell AS other_cell")
    )
    if unresolved_pairs.isEmpty():
        return edges
    queries = skew_join(locations, unresolved_pairs, ["cell"])
    candidates = locations.withColumnRenamed("cell", "other_cell")
    candidates = skew_join(
        candidates, unresolved_pairs.select("other_cell"), ["other_cell"], "left_semi"
    )
    nearest = find_nearest_candidates(queries, candidates, ["other_cell"], radius_m)
    return edges.union(nearest.select("leader", "near_leader").distinct())


def cluster_by_density(
    points: DataFrame, radius_m: float, min_neighbours: int
) -> DataFrame:
    """Assign a DBSCAN ``role`` and ``cluster_id`` to points with a unique ``id``, ``lat`` and ``lng``.

    A point is ``core`` if at least ``min_neighbours`` points, including itself, are within
    ``radius_m``. Connected core points form a cluster, identified by its minimum core id. Other
    points are ``border`` and take the minimum cluster id of their core neighbours, or ``noise``
    if they have none.
    """
    locations = (
        points.groupBy(*_COORDINATE_COLUMNS)
        .agg(F.min("id").alias("id"), F.count("*").alias("weight"))
        .withColumn("cell", _grid_cell(radius_m))
    )
    cells = locations.groupBy("cell").agg(
        (F.sum("weight") >= min_neighbours).alias("is_full")
    )
    locations = checkpoint(skew_join(locations, cells, ["cell"]).drop("cell"))

    # Every location in a cell with at least min_neighbours points is core. The remaining cells
    # are sparse, so each location has a bounded number of matches in the join below.
    sparse_locations = locations.filter("NOT is_full").select(
        "id", *_COORDINATE_COLUMNS
    )
    classified_sparse = (
        join_within_distance(
            locations.select("weight", *_COORDINATE_COLUMNS), sparse_locations, radius_m
        )
        .groupBy(
            *(
                F.col(NEIGHBOUR_PREFIX + name).alias(name)
                for name in sparse_locations.columns
            )
        )
        .agg((F.sum("weight") >= min_neighbours).alias("is_core"))
    )
    classified_dense = locations.filter("is_full").selectExpr(
        "id", *_COORDINATE_COLUMNS, "true AS is_core"
    )
    classified = checkpoint(classified_dense.unionByName(classified_sparse))

    core = classified.filter("is_core").drop("is_core")
    clusters = connected_components(build_connectivity_edges(core, radius_m)).toDF(
        "id", "cluster_id"
    )
    core = checkpoint(
        core.join(clusters, "id").selectExpr(
            *_COORDINATE_COLUMNS, "cluster_id", "'core' AS role"
        )
    )
    border = (
        join_within_distance(
            core,
            classified.filter("NOT is_core").select(*_COORDINATE_COLUMNS),
            radius_m,
        )
        .groupBy(
            *(
                F.col(NEIGHBOUR_PREFIX + name).alias(name)
                for name in _COORDINATE_COLUMNS
            )
        )
        .agg(F.min("cluster_id").alias("cluster_id"), F.lit("border").alias("role"))
    )
    roles = core.unionByName(border)
    labelled = skew_join(points, roles, _COORDINATE_COLUMNS, "left").fillna(
        {"role": "noise"}
    )
    return labelled.select("id", "role", "cluster_id")


def _grid_cell(radius_m: float) -> Column:
    """Return a point's cell key in a cubic grid whose cell diagonal is just under ``radius_m``."""
    return grid_cell_key((chord_length_m(radius_m) - MARGIN_M) / math.sqrt(len(AXES)))
