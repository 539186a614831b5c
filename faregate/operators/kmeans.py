"""Full-batch k-means on the ``vector`` column, with results independent of partitioning.

MLlib samples its initial centroids per partition, so its result depends on the number of tasks.
Here sampling is based on a row hash, and all initialisations share each pass over the data.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregate.functions.vectors import array_literal, squared_distance, to_matrix

logger = logging.getLogger(__name__)

# Lloyd iterations to run on each initialisation before selecting the best one.
_TRIAL_STEPS = 4


def initialize_centroids(
    vectors: DataFrame, k: int, seed: int = 0, n_init: int = 10
) -> np.ndarray:
    """Return the best of ``n_init`` k-means++ initialisations by sum of squared errors (SSE).

    Returns fewer than ``k`` centroids only if there are fewer than ``k`` distinct vectors.
    """
    centroid_sets = None
    for centroid_index in range(k):
        sampled = _sample_next_centroids(
            vectors, centroid_sets, n_init, F.lit([seed, centroid_index])
        )
        if not len(sampled):
            break
        centroid_sets = (
            sampled[:, None]
            if centroid_sets is None
            else np.hstack([centroid_sets, sampled[:, None]])
        )
    if centroid_sets is None:
        return np.zeros((0, 0))
    for _ in range(_TRIAL_STEPS):
        centroid_sets, _, sse = _lloyd_step(vectors, centroid_sets)
    return centroid_sets[sse.sum(axis=1).round(12).argmin()]


def assign_clusters(
    vectors: DataFrame,
    centroids: np.ndarray,
    max_steps: int = 300,
    tolerance: float = 0.002,
) -> DataFrame:
    """Run Lloyd's algorithm on all rows, one aggregation per step, and add a ``cluster`` column.

    Converges when no centroid moves by more than ``tolerance`` times its cluster's RMS radius.
    Logs a warning if ``max_steps`` is reached first.
    """
    for _ in range(max_steps):
        means, sizes, sse = (
            result[0] for result in _lloyd_step(vectors, centroids[None])
        )
        shifts = np.linalg.norm(means - centroids, axis=1)
        if num_empty := np.count_nonzero(sizes == 0):
            means = np.vstack(
                [
                    means[sizes > 0],
                    *_find_farthest_vectors(vectors, centroids, int(num_empty)),
                ]
            )
        elif all(shifts <= tolerance * np.sqrt(sse / sizes) + 1e-12):
            break
        centroids = means
    else:
        logger.warning("K-means has not converged after %d steps", max_steps)
    sq_distances = _squared_distances_to_centroids(array_literal(centroids))
    return vectors.withColumn(
        "cluster", F.array_position(sq_distances, F.array_min(sq_distances))
    )


def _squared_distances_to_centroids(centroids: Column) -> Column:
    return F.transform(centroids, lambda centroid: squared_distance("vector", centroid))


def _sample_next_centroids(
    vectors: DataFrame, centroid_sets: np.ndarray | None, n_init: int, seed: Column
) -> np.ndarray:
    """Pick the next centroid for each initialisation by weighted sampling with exponential keys."""
    weight = F.lit(1.0)
    if centroid_sets is not None:
        weight = F.array_min(
            _squared_distances_to_centroids(
                array_literal(centroid_sets)[F.col("attempt")]
            )
        )
    row_hash = F.xxhash64(seed, "attempt", *vectors.columns)
    uniform = (F.shiftrightunsigned(row_hash, 12) + 0.5) / 2**52
    sampled = (
        vectors.withColumn("attempt", F.explode(F.lit(list(range(n_init)))))
        .groupBy("attempt")
        .agg(F.min_by("vector", F.try_divide(-F.log(uniform), weight)).alias("vector"))
        .filter("vector IS NOT NULL")
    )
    return np.array([row.vector for row in sorted(sampled.collect())])


def _lloyd_step(
    vectors: DataFrame, centroid_sets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run one Lloyd iteration per centroid set and return each cluster's mean, size and SSE."""
    n_init, k, dimensions = centroid_sets.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_init, k, dimensions + 2))
        for matrix in (to_matrix(batch["vector"]) for batch in batches):
            for centroids, sums in zip(centroid_sets, totals, strict=True):
                sq_distances = np.stack(
                    [((matrix - centroid) ** 2).sum(axis=1) for centroid in centroids]
                )
                row_stats = np.column_stack(
                    [matrix, np.ones(len(matrix)), sq_distances.min(axis=0)]
                )
                sums += np.eye(k)[:, sq_distances.argmin(axis=0)] @ row_stats
        yield pa.record_batch(
            [np.arange(totals.size), totals.ravel()], ["slot", "value"]
        )

    partial_sums = vectors.select("vector").mapInArrow(
        compute_partial_sums, "slot bigint, value double"
    )
    global_sums = partial_sums.groupBy("slot").sum("value").toArrow().sort_by("slot")
    totals = global_sums[1].to_numpy().reshape(n_init, k, -1)
    sizes = totals[..., -2:-1]
    means = np.divide(
        totals[..., :-2], sizes, out=centroid_sets.astype(float), where=sizes > 0
    )
    return means, totals[..., -2], totals[..., -1]


def _find_farthest_vectors(
    vectors: DataFrame, centroids: np.ndarray, count: int
) -> list[list[float]]:
    farthest_first = F.array_min(
        _squared_distances_to_centroids(array_literal(centroids))
    ).desc()
    distinct_vectors = vectors.select("vector").distinct()
    return [
        row.vector
        for row in distinct_vectors.orderBy(farthest_first, "vector").take(count)
    ]
