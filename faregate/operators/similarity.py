"""Approximate nearest neighbour search by cosine similarity, using a hierarchical k-means tree.

All unit vectors start in one cell. Oversized cells are split by k-means on all their members,
level by level, until none remain. Each query first searches its own cell to get an upper bound on
its neighbour distance, then descends the tree to probe cells whose boundaries are close relative
to that bound.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregate.functions.vectors import dot, mean_vector, squared_distance, to_matrix
from faregate.operators.skew import skew_join
from faregate.scratch import checkpoint, checkpoint_to_parquet

# Maximum number of vectors per leaf cell, and approximate number of queries per search block.
BLOCK_ROWS = 2048
FANOUT = 16

_LLOYD_STEPS = 2
_MEMBER = ("key", "ids", "vector", "cell")


def find_top_k_similar(vectors: DataFrame, k: int, reach: float = 0.5) -> DataFrame:
    """Find the ``k`` most similar other ids for each ``id`` with a non-zero ``vector``.

    Returns ``id``, 1-based ``ranking``, ``similar_id`` and the exact cosine ``similarity``. Ties
    go to the lower id. A cell is probed if its boundaries are within ``reach`` times the distance
    to the k-th neighbour in the query's own cell. ``reach=1`` gives exact results. Lower values
    lose little recall, because a neighbour rarely lies directly across a boundary.
    """
    k_with_self = k + 1
    unit_vector = F.transform("vector", lambda x: F.round(x / F.col("length"), 13))
    normalized = vectors.withColumn(
        "length", F.sqrt(dot("vector", "vector"))
    ).withColumn("vector", unit_vector)
    members, levels = _build_kmeans_tree(
        _deduplicate_vectors(normalized, k_with_self).withColumn("cell", F.lit(0))
    )
    matches = _search_cells(members, members, k_with_self)

    if levels:
        matches = checkpoint(matches)
        kth_distance = F.sqrt(F.greatest(2 - 2 * F.min("similarity"), F.lit(0.0)))
        bound = (
            F.when(F.count("*") == k_with_self, reach * kth_distance)
            .otherwise(2.0)
            .alias("bound")
        )
        queries = members.join(matches.groupBy("key").agg(bound), "key")
        probes = checkpoint(
            _expand_probe_cells(queries.withColumnRenamed("cell", "home"), levels)
        )
        matches = matches.union(_search_cells(probes, members, k_with_self))

    rank_window = Window.partitionBy("id").orderBy(F.desc("similarity"), "similar_id")
    return (
        skew_join(
            normalized, matches.join(members.select("key", "vector"), "key"), ["vector"]
        )
        .filter("id != similar_id")
        .select(
            "id",
            F.row_number().over(rank_window).alias("ranking"),
            "similar_id",
            "similarity",
        )
        .filter(F.col("ranking") <= k)
    )


def _deduplicate_vectors(vectors: DataFrame, keep: int) -> DataFrame:
    """Deduplicate vectors so each is queried once. Only the ``keep`` lowest ``ids`` can be matches."""
    duplicate_window = Window.partitionBy("vector").orderBy("id")
    return (
        vectors.withColumn("place", F.row_number().over(duplicate_window))
        .filter(F.col("place") <= keep)
        .groupBy("vector")
        .agg(F.min("id").alias("key"), F.collect_list("id").alias("ids"))
    )


def _build_kmeans_tree(members: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the members with their leaf cells, and the ``centres`` of the cells split at each level."""
    levels = []
    for level in count():
        members = checkpoint_to_parquet(
            members.withColumn("cell", F.col("cell").cast("bigint"))
        )
        oversized_cells = checkpoint(
            members.groupBy("cell").count().filter(F.col("count") > BLOCK_ROWS)
        )
        if oversized_cells.isEmpty():
            return members, levels
        members_to_split = checkpoint(skew_join(members, oversized_cells, ["cell"]))
        levels.append(_fit_cell_centroids(members_to_split, level))
        reassigned = _with_nearest_centroid(members_to_split, levels[-1]).withColumn(
            "cell", _child_cell_id("nearest")
        )
        unchanged = skew_join(members, oversized_cells, ["cell"], "left_anti")
        members = unchanged.select(*_MEMBER).union(reassigned.select(*_MEMBER))


def _fit_cell_centroids(members: DataFrame, seed: int) -> DataFrame:
    """Fit up to ``FANOUT`` centroids per cell, targeting child cells at about half capacity."""

    def group_centroids_by_cell(centroids: DataFrame) -> DataFrame:
        centroid_array = F.sort_array(F.collect_list("vector")).alias("centres")
        return checkpoint_to_parquet(centroids.groupBy("cell").agg(centroid_array))

    sample_window = Window.partitionBy("cell").orderBy(F.xxhash64(F.lit(seed), "key"))
    centroids = group_centroids_by_cell(
        members.withColumn("place", F.row_number().over(sample_window)).filter(
            f"place <= {FANOUT} AND place <= ceil(2 * count / {BLOCK_ROWS})"
        )
    )
    mean = mean_vector("vector", len(members.first().vector)).alias("vector")
    for _ in range(_LLOYD_STEPS):
        centroids = group_centroids_by_cell(
            _with_nearest_centroid(members, centroids)
            .groupBy("cell", "nearest")
            .agg(mean)
        )
    return centroids


def _with_nearest_centroid(
    rows: DataFrame, centroids: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the ``squared`` distance to each centroid of a row's cell, and the index of the ``nearest``."""
    return (
        skew_join(rows, centroids, ["cell"], how)
        .withColumn(
            "squared", F.transform("centres", lambda c: squared_distance("vector", c))
        )
        .withColumn(
            "nearest", F.expr("int(array_position(squared, array_min(squared))) - 1")
        )
    )


def _child_cell_id(index_col: str) -> Column:
    return F.when(F.col(index_col).isNull(), F.col("cell")).otherwise(
        F.xxhash64("cell", index_col)
    )


def _expand_probe_cells(queries: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Explode each query into one row per other leaf cell whose boundaries are within its bound."""

    def index_if_within_bound(centroid: Column, index: Column) -> Column:
        centroid_distance = F.sqrt(
            squared_distance(centroid, F.expr("centres[nearest]"))
        )
        sq_distance_gap = F.col("squared")[index] - F.expr("squared[nearest]")
        return F.when(
            sq_distance_gap <= 2 * centroid_distance * F.col("bound") + 1e-9, index
        )

    query_cols = ("key", "vector", "home", "bound")
    probes = queries.select(*query_cols, F.lit(0).cast("bigint").alias("cell"))
    for centroids in levels:
        child_index = F.explode_outer(
            F.array_compact(F.transform("centres", index_if_within_bound))
        )
        expanded = _with_nearest_centroid(
            checkpoint(probes), centroids, "left"
        ).withColumn("chosen", child_index)
        probes = expanded.select(*query_cols, _child_cell_id("chosen").alias("cell"))
    return probes.filter("cell != home")


def _search_cells(probes: DataFrame, members: DataFrame, keep: int) -> DataFrame:
    """Return the ``keep`` most similar ids for each query ``key`` across the cells it probes."""
    block_counts = checkpoint(
        probes.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("n"))
    )
    queries = skew_join(probes, block_counts, ["cell"]).selectExpr(
        "cell AS visited",
        "pmod(xxhash64(key), n) AS block",
        "key AS seeker",
        "vector AS sought",
    )
    candidates = members.join(block_counts, "cell").selectExpr(
        "*", "explode(sequence(0L, n - 1)) AS block"
    )
    rank_window = Window.partitionBy("key").orderBy(F.desc("similarity"), "similar_id")
    return (
        queries.groupBy("visited", "block")
        .cogroup(candidates.groupBy("cell", "block"))
        .applyInArrow(
            lambda query_block, candidate_block: _top_k_in_block(
                query_block, candidate_block, keep
            ),
            "key bigint, ids array<bigint>, similarity double",
        )
        .select("key", F.explode("ids").alias("similar_id"), "similarity")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= keep)
    )


def _top_k_in_block(queries: pa.Table, candidates: pa.Table, keep: int) -> pa.Table:
    candidates = candidates.sort_by("key")
    scores = np.zeros((len(queries), len(candidates)))
    if scores.size:
        # Round so that equal similarities compare equal regardless of which block computed them.
        scores = (
            to_matrix(queries["sought"]) @ to_matrix(candidates["vector"]).T
        ).round(12)

    query_indices = np.arange(len(queries))
    top_indices = np.empty((min(keep, len(candidates)), len(queries)), dtype=int)
    similarity = np.empty(top_indices.shape)
    for rank in range(len(top_indices)):
        top_indices[rank] = scores.argmax(axis=1)
        similarity[rank] = scores[query_indices, top_indices[rank]]
        scores[query_indices, top_indices[rank]] = -np.inf
    keys = queries["seeker"].take(np.tile(query_indices, len(top_indices)))
    ids = candidates["ids"].take(top_indices.ravel()).cast(pa.list_(pa.int64()))
    return pa.table({"key": keys, "ids": ids, "similarity": similarity.ravel()})
