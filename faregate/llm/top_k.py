"""Exact top-k inner product search by norm-bucketed retrieval (LEMP; Teflioudi et al., 2015).

Vectors are sorted by norm and partitioned into task-sized slabs, which are split into buckets of
similar norm. Dividing a query's current k-th best score by its norm and the bucket's maximum norm
gives the cosine similarity threshold for that bucket. Above 1, this and all later buckets are
skipped. Close to 1, each coordinate has a narrow feasible range, so candidates are found by range
search on sorted coordinates. Otherwise, only norm-based pruning applies. Exact inner products are
then computed for all candidates.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregate.llm.arrays import (
    lengths_to_segment_ids,
    concat_ranges,
    with_computed_columns,
)
from faregate.llm.vectors import to_padded_matrix, normalize_rows, is_finite
from faregate.operators.ordering import with_row_index
from faregate.operators.skew import repartition_for_compute
from faregate.scratch import checkpoint
from faregate.session import shuffle_partitions

BUCKET_ROWS = 512
# A bucket ends once norms fall below this fraction of its maximum, but has at least STRIDE vectors.
BUCKET_SPREAD = 0.9
STRIDE = 64
# At or above this local cosine threshold, coordinate pruning outperforms matrix multiplication.
COORDINATE_THRESHOLD = 0.9
FOCUS_COORDINATES = 4

_QUERY_BATCH_SIZE = 1024
_MAX_BATCH_VALUES = 1 << 21
# Relax bounds by this fraction of the maximum possible score so rounding never prunes a valid hit.
_TOLERANCE = 1e-9

# Query indices, vector indices and their inner products.
Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


def find_top_k_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, task_values: int = 1 << 19
) -> DataFrame:
    """Return each query's ``k`` highest inner products: ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. A task processes one
    block of queries and one slab of vectors, each with at most ``task_values`` components. Slabs
    whose norms are too small to reach a query's top k are pruned.

    Ties are broken by ascending id, and self-matches (same id) are excluded. Rows with a null id,
    a null vector or a null or non-finite component are dropped. Vectors with fewer dimensions,
    including empty ones, are zero-padded. Duplicate vectors are separate candidates, queries are
    deduplicated, and queries with the same id share a ranking. Scores are doubles, exact for
    integers up to 2^53. Empty input produces empty output.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    vectors = with_row_index(
        _select_valid_vectors(vectors), [F.desc("length"), "vec_id"], "place"
    )
    queries = checkpoint(_select_valid_vectors(queries).distinct())
    sizes = queries.select(F.size("vector")).union(vectors.select(F.size("vector")))
    dimensions = sizes.groupBy().max().first()[0] or 1
    rows_per_task = max(1, task_values // dimensions)

    longest = vectors.filter(F.col("place") < BUCKET_ROWS + k).toArrow()
    compute_bounds = partial(_compute_initial_lower_bounds, longest, dimensions, k)
    queries_with_bounds = checkpoint(
        with_computed_columns(
            queries, F.struct("vec_id", "vector"), compute_bounds, "floor double"
        )
    )
    min_norm = F.coalesce(F.try_divide("floor", "length"), F.lit(0.0))
    queries = with_row_index(
        queries_with_bounds.withColumn("shortest", min_norm), ["shortest"], "place"
    )

    blocks = queries.withColumn("block", F.expr(f"place DIV {rows_per_task}"))
    rows_per_partition = vectors.count() // shuffle_partitions(vectors.sparkSession)
    rows_per_slab = min(rows_per_task, max(rows_per_partition, BUCKET_ROWS))
    slabs = vectors.withColumn("slab", F.expr(f"place DIV {rows_per_slab}"))
    tiles = checkpoint(_tiles(blocks, slabs))
    query_side = blocks.join(tiles, "block").select(
        "block", "slab", "vec_id", "vector", "floor"
    )
    slab_side = slabs.join(tiles, "slab").select(
        "block", "slab", "vec_id", "vector", "length"
    )
    hits = (
        repartition_for_compute(query_side, "block", "slab")
        .groupBy("block", "slab")
        .cogroup(
            repartition_for_compute(slab_side, "block", "slab").groupBy("block", "slab")
        )
        .applyInArrow(
            lambda block, slab: _search_tile(block, slab, dimensions, k),
            "query_id bigint, vec_id bigint, score double",
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked_df = hits.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked_df.filter(F.col("rank") <= k)


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``vector`` and ``length`` (L2 norm) for finite vectors with an id."""
    vectors = df.selectExpr(
        "bigint(vec_id) vec_id", "CAST(embedding AS array<double>) vector"
    )
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
    is_valid = F.col("vec_id").isNotNull() & is_finite(F.col("vector"))
    return vectors.filter(is_valid).withColumn("length", norm)


def _compute_initial_lower_bounds(
    longest: pa.Table, dimensions: int, k: int, queries: pa.StructArray
) -> list:
    """Compute a lower bound on each query's k-th best score from the highest-norm vectors."""
    if len(longest) < k:
        return [np.full(len(queries), -np.inf)]
    query_matrix = to_padded_matrix(queries.field("vector"), dimensions)
    scores = query_matrix @ to_padded_matrix(longest["vector"], dimensions).T
    scores[
        queries.field("vec_id").to_numpy()[:, None] == longest["vec_id"].to_numpy()
    ] = -np.inf
    tolerance = (
        _TOLERANCE
        * np.linalg.norm(query_matrix, axis=1)
        * longest["length"].to_numpy().max()
    )
    return [np.partition(scores, -k, axis=1)[:, -k] - tolerance]


def _tiles(blocks: DataFrame, slabs: DataFrame) -> DataFrame:
    """Pair each query block with the slabs that meet the minimum norm of at least one query."""
    max_norms = checkpoint(slabs.groupBy("slab").agg(F.max("length").alias("longest")))
    return (
        blocks.groupBy("block")
        .agg(F.min("shortest").alias("shortest"))
        .withColumn(
            "slab", F.explode(F.expr(f"sequence(0L, {max_norms.count()}L - 1)"))
        )
        .join(max_norms, "slab")
        .filter("longest >= shortest")
        .select("block", "slab")
    )


def _search_tile(block: pa.Table, slab: pa.Table, dimensions: int, k: int) -> pa.Table:
    """For each query in a block, return the top-k hits in a slab that meet its lower bound."""
    slab = slab.sort_by([("length", "descending"), ("vec_id", "ascending")])
    vector_ids = slab["vec_id"].to_numpy()
    norms = slab["length"].to_numpy()
    vectors = to_padded_matrix(slab["vector"], dimensions)
    results = []
    for batch in block.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
        query_ids = batch["vec_id"].to_numpy()
        lower_bounds = batch["floor"].to_numpy().copy()
        queries = to_padded_matrix(batch["vector"], dimensions)
        top_k = (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        for bucket in _buckets(norms):
            bucket_hits = scan_bucket(
                queries, lower_bounds, vectors[bucket], norms[bucket]
            )
            hits = [
                (query_idx, vector_ids[bucket][vector_idx], scores)
                for query_idx, vector_idx, scores in bucket_hits
            ]
            query_idx, hit_ids, scores = map(
                np.concatenate, zip(top_k, *hits, strict=True)
            )
            order = np.lexsort((hit_ids, -scores, query_idx))
            order = order[query_ids[query_idx[order]] != hit_ids[order]]
            rank = concat_ranges(1, np.bincount(query_idx[order]))
            lower_bounds[query_idx[order[rank == k]]] = scores[order[rank == k]]
            top_k = tuple(
                column[order[rank <= k]] for column in (query_idx, hit_ids, scores)
            )
        columns = {
            "query_id": query_ids[top_k[0]],
            "vec_id": top_k[1],
            "score": top_k[2],
        }
        results.append(pa.table(columns))
    return pa.concat_tables(results)


def _buckets(norms: np.ndarray) -> Iterator[slice]:
    """Split norms, sorted in descending order, into buckets of similar values."""
    start = 0
    while start < len(norms):
        is_similar = norms[start : start + BUCKET_ROWS] >= BUCKET_SPREAD * norms[start]
        stop = start + max(np.count_nonzero(is_similar), STRIDE)
        yield slice(start, stop)
        start = stop


def scan_bucket(
    queries: np.ndarray,
    lower_bounds: np.ndarray,
    vectors: np.ndarray,
    norms: np.ndarray,
) -> Iterator[Hits]:
    """Yield all hits meeting their query's lower bound, given vectors sorted by descending norm."""
    upper_bounds = np.linalg.norm(queries, axis=1) * norms[0]
    lower_bounds = lower_bounds - _TOLERANCE * upper_bounds
    min_cosines = np.divide(
        lower_bounds,
        upper_bounds,
        out=np.where(lower_bounds > 0, 2.0, -1.0),
        where=upper_bounds > 0,
    )

    norm_scan_idx = np.flatnonzero(min_cosines < COORDINATE_THRESHOLD)
    min_norms = np.maximum(min_cosines[norm_scan_idx], 0) * norms[0]
    strides = -(-np.searchsorted(-norms, -min_norms, side="right") // STRIDE)
    for stride in np.unique(strides):
        query_indices = norm_scan_idx[strides == stride]
        scores = queries[query_indices] @ vectors[: stride * STRIDE].T
        row, vector_idx = np.nonzero(scores >= lower_bounds[query_indices, None])
        yield query_indices[row], vector_idx, scores[row, vector_idx]

    coord_scan_idx = np.flatnonzero(
        (min_cosines >= COORDINATE_THRESHOLD) & (min_cosines <= 1)
    )
    if coord_scan_idx.size:
        query_rows, vector_rows = find_coordinate_candidates(
            normalize_rows(queries[coord_scan_idx]),
            min_cosines[coord_scan_idx],
            normalize_rows(vectors),
        )
        num_batches = 1 + len(query_rows) * vectors.shape[1] // _MAX_BATCH_VALUES
        for query_idx, vector_idx in np.array_split(
            np.stack([coord_scan_idx[query_rows], vector_rows]), num_batches, axis=1
        ):
            scores = np.einsum("ij,ij->i", queries[query_idx], vectors[vector_idx])
            meets_bound = scores >= lower_bounds[query_idx]
            yield query_idx[meets_bound], vector_idx[meets_bound], scores[meets_bound]


def find_coordinate_candidates(
    queries: np.ndarray, min_cosines: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of unit-norm queries and vectors that pass coordinate pruning.

    The angles that two vectors make with an axis differ by at most the angle between them. Each
    query's largest-magnitude coordinate drives a range search over the sorted vectors, and its
    next largest coordinates filter the resulting candidates.
    """
    focus_coords = np.argsort(-np.abs(queries), axis=1)[:, :FOCUS_COORDINATES]
    axis_angles = np.arccos(np.take_along_axis(queries, focus_coords, axis=1))
    max_angles = np.arccos(min_cosines)[:, None]
    low = np.cos(np.minimum(axis_angles + max_angles, np.pi)) - _TOLERANCE
    high = np.cos(np.maximum(axis_angles - max_angles, 0)) + _TOLERANCE

    pairs = []
    for axis in np.unique(focus_coords[:, 0]):
        query_indices = np.flatnonzero(focus_coords[:, 0] == axis)
        order = np.argsort(vectors[:, axis])
        starts, stops = np.searchsorted(
            vectors[order, axis], [low[query_indices, 0], high[query_indices, 0]]
        )
        pairs.append(
            [
                query_indices[lengths_to_segment_ids(stops - starts)],
                order[concat_ranges(starts, stops - starts)],
            ]
        )
    query_rows, vector_rows = np.hstack(pairs)
    for column in range(1, focus_coords.shape[1]):
        values = vectors[vector_rows, focus_coords[query_rows, column]]
        is_feasible = (values >= low[query_rows, column]) & (
            values <= high[query_rows, column]
        )
        query_rows = query_rows[is_feasible]
        vector_rows = vector_rows[is_feasible]
    return query_rows, vector_rows
