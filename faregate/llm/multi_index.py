"""An inverted multi-index over unit vectors (Babenko and Lempitsky, 2012).

Vectors are split into two halves, each with its own codebook, and each pair of codewords defines a
cell. A vector is assigned to its nearest cell and probes its nearest few in multi-sequence order.
The probe count is increased until recall, measured against brute-force search, meets the target.
"""

import logging
import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregate.llm.arrays import with_computed_columns
from faregate.llm.corpus import sample_bottom_k
from faregate.llm.vectors import to_padded_matrix, normalize_rows

_LLOYD_STEPS = 12
_BATCH_ROWS = 512
_CHUNK_BYTES = 1 << 19

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IndexSettings:
    """Index training and search settings. All vectors are indexed regardless of sample sizes."""

    # Required recall, both for similar pairs in the data and for pairs exactly at the threshold.
    target_recall: float = 0.98
    # Target number of vectors per cell. Codebook size scales with the data to maintain it.
    cell_rows: int = 128
    # Maximum number of vector components in the codebook training sample.
    sample_values: int = 1 << 22
    # Number of query vectors compared against all others to measure recall.
    recall_queries: int = 1000
    # Cells with more assigned or probing vectors than this are split across multiple tasks.
    task_rows: int = 4096


@dataclass(frozen=True)
class MultiIndex:
    """The codebooks for the two vector halves, and the number of cells probed per vector."""

    front: np.ndarray
    back: np.ndarray
    probes: int = 1

    @property
    def cells(self) -> int:
        return len(self.front) * len(self.back)

    def unit_rows(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Stack vectors into a matrix of L2-normalised rows."""
        return normalize_rows(
            to_padded_matrix(vectors, self.front.shape[1] + self.back.shape[1])
        )

    def widened(self, factor: float) -> "MultiIndex":
        """Return a copy with the probe count scaled by ``factor``, capped at the cell count."""
        return replace(self, probes=min(self.cells, math.ceil(self.probes * factor)))

    def nearest_cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each row's nearest cells in distance order, using multi-sequence traversal.

        With both codebooks sorted by distance, the frontier holds the next unvisited cell for each
        front codeword. Each step selects the nearest entry and advances its back codeword by one.
        """
        codeword_ids, sorted_distances = [], []
        halves = np.hsplit(unit_vectors, [self.front.shape[1]])
        for half, codebook in zip(halves, (self.front, self.back), strict=True):
            distances = _relative_distances(half, codebook)
            codeword_ids.append(
                np.argsort(distances, axis=1, kind="stable")[:, : self.probes]
            )
            sorted_distances.append(
                np.take_along_axis(distances, codeword_ids[-1], axis=1)
            )
        front = sorted_distances[0]
        back = np.pad(sorted_distances[1], ((0, 0), (0, 1)), constant_values=np.inf)

        rows = np.arange(len(unit_vectors))
        next_back_rank = np.zeros(front.shape, int)
        frontier = front + back[:, :1]
        cells = np.empty((len(unit_vectors), self.probes), np.int64)
        for probe in range(self.probes):
            i = frontier.argmin(axis=1)
            j = next_back_rank[rows, i]
            cells[:, probe] = (
                codeword_ids[0][rows, i] * len(self.back) + codeword_ids[1][rows, j]
            )
            next_back_rank[rows, i] = j + 1
            frontier[rows, i] = front[rows, i] + back[rows, j + 1]
        return cells


def sample_unit_vectors(
    points: DataFrame, settings: IndexSettings
) -> tuple[np.ndarray, int]:
    """Return a bounded, L2-normalised sample of the ``vector`` column and the total row count."""
    num_points, dimensions = points.agg(F.count("*"), F.max(F.size("vector"))).first()
    dimensions = max(dimensions or 0, 2)
    sample_size = max(1, settings.sample_values // dimensions)
    sample = sample_bottom_k(
        points.select("vector"), F.xxhash64("vector"), sample_size
    ).toArrow()
    return normalize_rows(to_padded_matrix(sample["vector"], dimensions)), num_points


def fit_index(
    points: DataFrame,
    sample: np.ndarray,
    num_points: int,
    threshold: float,
    settings: IndexSettings,
) -> MultiIndex:
    """Fit codebooks on a sample of unit vectors and tune the probe count to the target recall."""
    if not num_points:
        return MultiIndex(np.zeros((1, 1)), np.zeros((1, 1)))
    num_codewords = min(
        len(sample), math.ceil(math.sqrt(num_points / settings.cell_rows))
    )
    index = MultiIndex(
        *(
            _fit_codebook(half, num_codewords)
            for half in np.array_split(sample, 2, axis=1)
        )
    )

    # Synthesise pairs at the threshold: they are the hardest to find, and the sample may have none.
    queries = sample[-settings.recall_queries :]
    rotated = _rotate_randomly(queries, threshold)
    while (
        index.probes < index.cells
        and _probe_hit_rate(index, queries, rotated) < settings.target_recall
    ):
        index = index.widened(1.2)
    while index.probes < index.cells:
        recall = measure_recall(points, index, queries, threshold)
        logger.info(
            "Recall is %.4f with %d of %d cells.", recall, index.probes, index.cells
        )
        if recall >= settings.target_recall:
            break
        index = index.widened(2)
    return index


def measure_recall(
    points: DataFrame, index: MultiIndex, queries: np.ndarray, threshold: float
) -> float:
    """Return the recall against brute-force search for ``queries`` sampled from ``points``."""
    query_cells = index.nearest_cells(queries)

    def count_matches(vectors: pa.Array) -> list[np.ndarray]:
        unit_vectors = index.unit_rows(vectors)
        cells = index.nearest_cells(unit_vectors)
        is_match = unit_vectors @ queries.T >= threshold
        is_candidate = (
            compute_probe_mask(cells, query_cells[:, 0])
            | compute_probe_mask(query_cells, cells[:, 0]).T
        )
        return [is_match.sum(axis=1), (is_match & is_candidate).sum(axis=1)]

    schema = "linked bigint, found bigint"
    match_counts = with_computed_columns(
        points.select("vector"), F.col("vector"), count_matches, schema, _CHUNK_BYTES
    )
    num_matches, num_found = (
        total - len(queries) for total in match_counts.groupBy().sum().first()
    )
    return num_found / num_matches if num_matches > 0 else 1.0


def _relative_distances(vectors: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to the codewords, minus each vector's squared norm."""
    return (codebook**2).sum(axis=1) - 2 * vectors @ codebook.T


def _fit_codebook(vectors: np.ndarray, num_codewords: int) -> np.ndarray:
    """Fit a k-means codebook, initialised from the first rows of the already shuffled sample."""
    codebook = vectors[:num_codewords].copy()
    batches = np.array_split(vectors, 1 + len(vectors) // _BATCH_ROWS)
    for _ in range(_LLOYD_STEPS):
        assignments = np.hstack(
            [_relative_distances(batch, codebook).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(codebook)
        counts = np.bincount(assignments, minlength=num_codewords)
        np.add.at(sums, assignments, vectors)
        codebook[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return codebook


def _rotate_randomly(unit_vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Rotate each unit vector by ``arccos(cosine)`` in a seeded random direction."""
    noise = np.random.default_rng(0).standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def _probe_hit_rate(index: MultiIndex, left: np.ndarray, right: np.ndarray) -> float:
    """Return the fraction of row pairs in which either vector probes the other's assigned cell."""
    left_cells = index.nearest_cells(left)
    right_cells = index.nearest_cells(right)
    return (
        ((left_cells == right_cells[:, :1]) | (right_cells == left_cells[:, :1]))
        .any(axis=1)
        .mean()
    )


def compute_probe_mask(
    probed_cells: np.ndarray, assigned_cells: np.ndarray
) -> np.ndarray:
    """Return a mask of whether each probe list (row) contains each assigned cell (column)."""
    unique_cells, inverse = np.unique(assigned_cells, return_inverse=True)
    mask = np.zeros((len(probed_cells), len(unique_cells)), bool)
    row, probe = np.nonzero(np.isin(probed_cells, unique_cells))
    mask[row, np.searchsorted(unique_cells, probed_cells[row, probe])] = True
    return mask[:, inverse]
