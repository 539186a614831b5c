"""Connected components by iterative graph contraction.

Each task computes the local components of its edge partition. A node that belongs to several
local components links them, and these links form the much smaller graph of the next level. Edges
are partitioned by the lower of their endpoint hashes, with a new seed per level, so even a long
chain shrinks by a constant fraction each time and the number of levels is logarithmic.
"""

from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregate.operators.skew import skew_join
from faregate.scratch import checkpoint

# Arrow batches have 10,000 rows unless overridden in the session config.
_MAX_BUFFERED_BATCHES = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of an edge list with two non-null bigint columns.

    Returns ``node`` and ``component``, the minimum node id in its component. Add a self-loop to
    include an isolated node in the result.
    """
    edges = edges.toDF("a", "b")
    levels = []
    for seed in count():
        # A node has one row per batch group, so the window stays small even for high-degree nodes.
        min_root = F.min("root").over(Window.partitionBy("node"))
        members = checkpoint(
            _local_components(edges, seed).withColumn("component", min_root)
        )
        levels.append(members.filter("root = component").select("node", "component"))
        edges = members.filter("root != component").selectExpr(
            "root AS a", "component AS b"
        )
        if edges.isEmpty():
            break
        edges = edges.distinct()

    labels = levels.pop()
    while levels:
        component_mapping = checkpoint(labels.distinct()).toDF("component", "merged")
        labels = skew_join(
            levels.pop(), component_mapping, ["component"], "left"
        ).select("node", F.coalesce("merged", "component").alias("component"))
    return labels.distinct()


def _local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to ``root``, its minimum connected node within each edge partition."""
    # Rebalancing splits partitions skewed by high-degree nodes and coalesces small ones.
    partition_key = F.least(F.xxhash64("a", F.lit(seed)), F.xxhash64("b", F.lit(seed)))
    partitioned_edges = (
        edges.withColumn("home", partition_key)
        .hint("rebalance", "home")
        .select("a", "b")
    )
    return partitioned_edges.mapInArrow(_merge_edges, "node bigint, root bigint")


def _merge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label a partition's nodes with their roots, one group of batches at a time to bound memory."""
    for batch_group in batched(batches, _MAX_BUFFERED_BATCHES):
        edge_arrays = [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batch_group
        ]
        nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
        roots = merge_roots(np.arange(len(nodes)), endpoints.reshape(2, -1))
        yield pa.record_batch([nodes, nodes[roots]], names=["node", "root"])


def merge_roots(roots: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
    """Return each node's root (minimum connected node) after adding a ``(2, n)`` array of edges.

    Vectorised union-find: link each edge's higher root to its lower root and compress paths,
    repeating until no edge spans two components.
    """
    roots, endpoints = roots.copy(), roots[endpoints]
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
        endpoints = roots[endpoints]
    return roots
