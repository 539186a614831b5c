"""Exact metric-space similarity join of sets, using recursive pivot-based partitioning.

A region that is too large for one task is split by Spark: its pivots are replicated to every slice,
each set is assigned to its Voronoi cell and to any cell whose window it falls in, and the cells
become the next regions. A region that fits in one task is split further locally, in the same way.

Pivots cannot split a dense region, whose sets all lie within one window width. Members that are
already connected through a pivot need not be compared with each other. Only the remaining members
are compared with the whole dense region, in tiles of bounded size.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregate.llm.arrays import lengths_to_offsets
from faregate.llm.voronoi import NUM_PIVOTS, MAX_SPLIT_RATIO, Region
from faregate.operators.components import connected_components
from faregate.operators.skew import repartition_for_compute, skew_join
from faregate.scratch import checkpoint, checkpoint_to_parquet

# Each task processes about this many shingles, or four sets if the sets are very large.
TASK_SHINGLES = 1 << 21

_MEMBER_COLUMNS = ("region", "set_no", "doc_id", "size", "oddness")
_PIVOT_ORDER = [("oddness", "ascending"), ("set_no", "ascending")]


@dataclass(frozen=True)
class MetricJoin:
    """Similarity self-join of ``sets``, with a unique ``set_no``, ``doc_id`` and ``shingles``."""

    sets: DataFrame
    threshold: Fraction
    # Whether to return all edges, or only enough to preserve the connected components.
    every_link: bool
    # The number of small sets per task.
    task_sets: int

    def links(self, members: DataFrame) -> DataFrame:
        """Return the edges within each region as document id pairs, possibly with duplicates.

        ``members`` has ``region``, ``set_no``, ``doc_id``, the set's ``size``, and ``oddness``.
        The sets with the lowest ``oddness`` are considered central and become the initial pivots.
        """
        small_regions = []
        dense_regions = []
        pivot_edges = []
        while True:
            members = checkpoint_to_parquet(members)
            regions = members.groupBy("region").agg(
                self._tasks_for(F.lit(1)).alias("slices")
            )
            large_regions = checkpoint_to_parquet(regions.filter("slices > 1"))
            if large_regions.isEmpty():
                small_regions.append(members)
                break
            small_regions.append(
                skew_join(members, large_regions, ["region"], "left_anti")
            )
            assignments = checkpoint(self._place(members, large_regions))
            pivot_edges.append(assignments.select("doc_id", F.explode("linked")))
            members, dense_members = _split_regions(assignments)
            dense_regions.append(dense_members)

        tiles = reduce(DataFrame.unionByName, small_regions).withColumn(
            "class", F.col("doc_id")
        )
        if dense_regions:
            known_edges = reduce(DataFrame.union, pivot_edges)
            tiles = tiles.unionByName(
                self._tiles(reduce(DataFrame.unionByName, dense_regions), known_edges)
            )
        return reduce(DataFrame.union, pivot_edges, self._join_in_tasks(tiles))

    def _tasks_for(self, weight: Column) -> Column:
        """Return an aggregate for the required task count, counting each set ``weight`` times."""
        min_set_cost = TASK_SHINGLES // self.task_sets
        set_cost = F.least(
            F.greatest("size", F.lit(min_set_cost)), F.lit(TASK_SHINGLES // 4)
        )
        return F.ceil(F.sum(set_cost * weight) / TASK_SHINGLES)

    def _with_shingles(self, members: DataFrame) -> DataFrame:
        return members.join(self.sets.select("set_no", "shingles"), "set_no")

    def _place(self, members: DataFrame, large_regions: DataFrame) -> DataFrame:
        """Return the members of large regions with their ``cells`` and ``linked`` pivots."""
        members = checkpoint(skew_join(members, large_regions, ["region"]))
        centrality_window = Window.partitionBy("region").orderBy("oddness", "set_no")
        pivots = (
            members.withColumn("pivot", F.row_number().over(centrality_window))
            .filter(F.col("pivot") <= NUM_PIVOTS)
            .withColumn("slice", F.explode(F.expr("sequence(0L, slices - 1)")))
        )
        sliced = members.withColumn("slice", F.pmod(F.xxhash64("set_no"), "slices"))
        slices_with_pivots = self._with_shingles(
            sliced.unionByName(pivots, allowMissingColumns=True)
        )
        schema = (
            "region bigint, set_no bigint, doc_id bigint, size int, oddness double, "
            "cells array<bigint>, linked array<bigint>"
        )
        threshold = self.threshold
        grouped = repartition_for_compute(
            slices_with_pivots, "region", "slice"
        ).groupBy("region", "slice")
        return grouped.applyInArrow(
            lambda table: _assign_slice_to_cells(table, threshold), schema
        )

    def _tiles(self, dense_members: DataFrame, known_edges: DataFrame) -> DataFrame:
        """Split dense regions into half-task blocks and pair each open block with every block.

        All blocks are open, except those of a region's largest component when ``every_link`` is
        false.
        """
        components = connected_components(known_edges).toDF("doc_id", "class")
        labelled = dense_members.join(components, "doc_id", "left")
        dense_members = checkpoint(
            labelled.withColumn("class", F.coalesce("class", "doc_id"))
        )
        component_sizes = dense_members.groupBy("region", "class").count()
        largest = component_sizes.groupBy("region").agg(
            F.max(F.struct("count", "class")).alias("largest")
        )
        is_open = F.lit(self.every_link) | (F.col("class") != F.col("largest.class"))
        dense_members = checkpoint(
            skew_join(dense_members, largest, ["region"]).withColumn("open", is_open)
        )

        block_counts = dense_members.groupBy("region").agg(
            self._tasks_for(F.expr("if(open, 2, 0)")).alias("opened"),
            self._tasks_for(F.expr("if(open, 0, 2)")).alias("settled"),
        )
        block_expr = "if(open, pmod(xxhash64(set_no), opened), opened + pmod(xxhash64(set_no), settled))"
        partner_expr = "explode(sequence(0L, opened + if(open, settled, 0) - 1))"
        tile_id = F.expr(
            "xxhash64(region, least(block, partner), greatest(block, partner))"
        )
        return (
            skew_join(dense_members, block_counts.filter("opened > 0"), ["region"])
            .selectExpr("*", f"{block_expr} AS block", f"{partner_expr} AS partner")
            .withColumn("region", tile_id)
            .select(*_MEMBER_COLUMNS, "class")
        )

    def _join_in_tasks(self, tiles: DataFrame) -> DataFrame:
        threshold = self.threshold
        every_link = self.every_link

        def join_region(table: pa.Table) -> pa.Table:
            table = table.sort_by(_PIVOT_ORDER)
            component_ids = None if every_link else table["class"].to_numpy()
            a, b = table["doc_id"].to_numpy()[
                Region(table["shingles"], threshold).links(component_ids)
            ]
            return pa.table({"a": a, "b": b})

        grouped = repartition_for_compute(self._with_shingles(tiles), "region").groupBy(
            "region"
        )
        return grouped.applyInArrow(join_region, "a bigint, b bigint")


def _assign_slice_to_cells(table: pa.Table, threshold: Fraction) -> pa.Table:
    """Assign a region slice to cells. Pivots are compared with every set, so they need no cell."""
    table = table.sort_by("pivot")
    pivots = np.arange(len(table) - table["pivot"].null_count)
    region = Region(table["shingles"], threshold)
    distances, is_match = region.compare(np.arange(len(table)), pivots)

    set_ids = table["set_no"].to_numpy()
    is_self_pair = set_ids[len(pivots) :, None] == set_ids[pivots]
    cell_mask = region.cells(distances) & ~is_self_pair.any(axis=1, keepdims=True)
    is_match = is_match[len(pivots) :] & ~is_self_pair

    def mask_to_lists(mask: np.ndarray, values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            lengths_to_offsets(mask.sum(axis=1)), values[mask.nonzero()[1]]
        )

    assignments = (
        table.slice(len(pivots))
        .select(_MEMBER_COLUMNS)
        .append_column("cells", mask_to_lists(cell_mask, pivots))
    )
    return assignments.append_column(
        "linked", mask_to_lists(is_match, table["doc_id"].to_numpy())
    )


def _split_regions(assignments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the subregions of regions that split well, and the members of the dense regions."""
    exploded = assignments.select(
        *_MEMBER_COLUMNS, F.posexplode("cells").alias("copy", "cell")
    )
    splittable = checkpoint_to_parquet(
        exploded.groupBy("region", "cell")
        .agg(
            F.count("*").alias("sets"),
            F.count_if(F.col("copy") == 0).alias("originals"),
        )
        .groupBy("region")
        .agg(F.expr("sum(pow(sets, 2)) / pow(sum(originals), 2)").alias("share"))
        .filter(F.col("share") <= MAX_SPLIT_RATIO)
    )
    cell_members = skew_join(exploded, splittable, ["region"], "left_semi")
    dense_members = skew_join(
        exploded.filter("copy = 0"), splittable, ["region"], "left_anti"
    )
    subregions = cell_members.withColumn("region", F.xxhash64("region", "cell"))
    return subregions.select(*_MEMBER_COLUMNS), dense_members.select(*_MEMBER_COLUMNS)
