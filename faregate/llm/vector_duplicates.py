"""Near-duplicate embedding detection using an inverted multi-index and exact verification.

Each task computes cosine similarities between the queries that probe a cell (``visitors``) and the
vectors indexed in it (``residents``). It returns link counts and spanning edges, never all pairs.
Oversized cells are split into blocks. If a dense cluster is too large for one task, its members
within half the threshold angle of its centroid form a core. The triangle inequality guarantees that
any two core members are linked, so they need no comparison and the cluster takes linear time.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from faregate.llm.arrays import lengths_to_offsets, flatten_lists, with_computed_columns
from faregate.llm.multi_index import (
    IndexSettings,
    MultiIndex,
    sample_unit_vectors,
    fit_index,
    compute_probe_mask,
)
from faregate.llm.vectors import normalize_rows, is_finite
from faregate.operators.components import connected_components, merge_roots
from faregate.operators.skew import repartition_for_compute, skew_join
from faregate.scratch import checkpoint, checkpoint_to_parquet

# Number of sampled vectors tried as dense cluster seeds. The index still finds other clusters.
MAX_CORES = 256

# Tile key: a cell, a block of its query vectors and a block of its indexed vectors.
_TILE = ("cell", "visitors", "residents")
_ROWS_AT_ONCE = 512
_CHUNK_BYTES = 1 << 19


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each row of ``vec_id`` and ``embedding``.

    Two rows are linked if the index finds the pair and their double-precision cosine similarity is
    at least ``threshold``. Each connected component is labelled with its smallest id, and that
    vector is kept. Identical vectors, including duplicate rows, are indexed once and always linked.
    Rows with the same id share a component.

    Rows with a null id, a null, empty or zero vector, or a null or non-finite element have no links
    and are kept. Shorter vectors are zero-padded. Other columns are ignored, and empty input
    returns an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    vector = F.col("embedding").cast("array<double>")
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite(vector)
        & F.exists(vector, lambda x: x != 0)
    )
    digest = F.struct(
        F.xxhash64(vector).alias("a"), F.xxhash64(F.lit(1), vector).alias("b")
    )
    hashed_vectors = vectors.select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        vector.alias("vector"),
        F.when(is_valid, digest).alias("digest"),
    )
    points = checkpoint(
        hashed_vectors.filter("digest IS NOT NULL")
        .groupBy("digest", "vector")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        .withColumn("point", F.monotonically_increasing_id())
    )
    matches = checkpoint(
        _link_similar_points(points.drop("digest"), threshold, settings)
    )

    link_counts = matches.groupBy("point").agg(F.sum("links").alias("links"))
    point_stats = points.join(link_counts, "point", "left").selectExpr(
        "digest", "node", "copies - 1 + coalesce(links, 0) AS n_links"
    )
    members = checkpoint(
        skew_join(hashed_vectors.drop("vector"), point_stats, ["digest"], "left")
    )
    edges = matches.select("node", "root").union(members.select("node", "vec_id"))
    components = connected_components(edges.filter("node != root")).toDF(
        "vec_id", "component"
    )
    return skew_join(members, components, ["vec_id"], "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "coalesce(component = vec_id, true) AS kept",
    )


def _link_similar_points(
    points: DataFrame, threshold: float, settings: IndexSettings
) -> DataFrame:
    """Return rows of ``point``, ``node``, a partial ``links`` count and a connected ``root``."""
    sample, num_points = sample_unit_vectors(points, settings)
    index = fit_index(points, sample, num_points, threshold, settings)
    centroids = _find_dense_centroids(
        sample, threshold, settings.task_rows * len(sample) / max(num_points, 1)
    )
    cos_half_angle = math.sqrt((1 + threshold) / 2) + 1e-12

    def assign_cells_and_cores(vectors: pa.Array) -> list:
        unit_vectors = index.unit_rows(vectors)
        offsets = lengths_to_offsets(np.full(len(unit_vectors), index.probes))
        cores = np.where(
            unit_vectors @ centroids.T >= cos_half_angle, np.arange(len(centroids)), -1
        )
        cells = pa.ListArray.from_arrays(
            offsets, index.nearest_cells(unit_vectors).ravel()
        )
        return [cells, cores.max(axis=1, initial=-1)]

    schema = "cells array<bigint>, core bigint"
    assignments = checkpoint(
        with_computed_columns(
            points, F.col("vector"), assign_cells_and_cores, schema, _CHUNK_BYTES
        )
    )
    core_stats = (
        assignments.filter("core >= 0")
        .groupBy("core")
        .agg(F.sum("copies").alias("members"), F.min("node").alias("root"))
    )
    core_members = assignments.join(F.broadcast(core_stats), "core")
    return _search_cells(assignments, index, threshold, settings.task_rows).union(
        core_members.selectExpr("point", "node", "members - copies", "root")
    )


def _find_dense_centroids(
    sample: np.ndarray, threshold: float, size_threshold: float
) -> np.ndarray:
    """Return unit-length centroids of clusters with over ``size_threshold`` sampled members."""
    centroids = [sample[:0]]
    unassigned = np.ones(len(sample), bool)
    for i, seed_vector in enumerate(sample[:MAX_CORES]):
        if unassigned[i] and (
            in_cluster := unassigned & (sample @ seed_vector >= threshold)
        ).sum() > max(size_threshold, 1):
            centroids.append(sample[in_cluster].mean(axis=0))
            unassigned &= ~in_cluster
    return normalize_rows(np.vstack(centroids))


def _search_cells(
    assignments: DataFrame, index: MultiIndex, threshold: float, task_rows: int
) -> DataFrame:
    """Compare each cell's query and indexed vectors, splitting oversized cells into bounded blocks.

    Members of a cell's largest core get negative block ids. Two such blocks are never compared.
    """
    probes = assignments.select("*", F.posexplode("cells").alias("probe", "cell"))
    largest_core = F.max(
        F.when(F.col("core") >= 0, F.struct("visitors", "residents", "core"))
    )
    oversized_cells = checkpoint_to_parquet(
        probes.groupBy("cell", "core")
        .agg(F.expr("count(*) AS visitors"), F.expr("count_if(probe = 0) AS residents"))
        .groupBy("cell")
        .agg(
            *(F.sum(side).alias(side) for side in _TILE[1:]), largest_core.alias("main")
        )
        .filter(F.col("visitors") > task_rows)
    )

    def count_blocks(side: str) -> tuple[Column, Column]:
        core_count = F.coalesce(f"main.{side}", F.lit(0))
        non_core_count = F.greatest(F.col(side) - core_count, F.lit(1))
        return F.ceil(core_count / task_rows), F.ceil(non_core_count / task_rows)

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
        in_core = F.col("core") == F.col("main.core")
        point_hash = F.xxhash64("point")
        (core_blocks, non_core_blocks), (other_core_blocks, other_non_core_blocks) = (
            count_blocks(side),
            count_blocks(other_side),
        )
        block_id = F.when(in_core, -1 - F.pmod(point_hash, core_blocks)).otherwise(
            F.pmod(point_hash, non_core_blocks)
        )
        other_block_ids = F.sequence(
            F.when(in_core, 0).otherwise(-other_core_blocks), other_non_core_blocks - 1
        )
        tiled = (
            skew_join(df, oversized_cells, ["cell"], "left")
            .withColumn(side, block_id)
            .withColumn(other_side, F.explode(other_block_ids))
            .select(*_TILE, *assignments.columns)
        )
        # Both sides share a lineage, so re-alias the columns to avoid ambiguous references.
        return repartition_for_compute(tiled.toDF(*tiled.columns), *_TILE).groupBy(
            *_TILE
        )

    return (
        group_by_tile(probes, "visitors", "residents")
        .cogroup(group_by_tile(probes.filter("probe = 0"), "residents", "visitors"))
        .applyInArrow(
            lambda visitors, residents: _verify_tile(
                index, threshold, visitors, residents
            ),
            "point bigint, node bigint, links bigint, root bigint",
        )
    )


def _verify_tile(
    index: MultiIndex, threshold: float, visitors: pa.Table, residents: pa.Table
) -> pa.Table:
    """Return each linked point with its count of linked rows and its component root in the tile.

    Two points that probe each other's cells are compared twice, so the pair is counted only when
    the point with the lower id is the query.
    """
    columns = ["point", "node", "copies", "core", "vector", "cells"]
    combined = pa.concat_tables(
        [side.select(columns) for side in (residents, visitors) if len(side)]
    )
    points, nodes, copies, cores = (combined[name].to_numpy() for name in columns[:4])
    unit_vectors = index.unit_rows(combined["vector"])
    cells = flatten_lists(combined["cells"])[0].reshape(len(combined), -1)

    indexed = slice(0, len(residents))
    link_counts = np.zeros(len(combined), np.int64)
    roots = np.arange(len(combined))
    for start in range(len(residents), len(combined), _ROWS_AT_ONCE):
        queries = slice(start, start + _ROWS_AT_ONCE)
        is_candidate = ~compute_probe_mask(cells[indexed], cells[queries, 0]) | (
            points[queries] < points[indexed, None]
        )
        is_candidate &= (cores[queries] < 0) | (cores[queries] != cores[indexed, None])
        is_linked = is_candidate & (
            unit_vectors[indexed] @ unit_vectors[queries].T >= threshold
        )
        indexed_pos, query_pos = np.nonzero(is_linked)
        query_pos += start
        np.add.at(link_counts, indexed_pos, copies[query_pos])
        np.add.at(link_counts, query_pos, copies[indexed_pos])
        roots = merge_roots(roots, np.stack([indexed_pos, query_pos]))
    result = pa.table(
        {"point": points, "node": nodes, "links": link_counts, "root": nodes[roots]}
    )
    return result.filter(link_counts > 0)
