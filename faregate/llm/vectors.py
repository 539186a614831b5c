"""Helpers for embeddings stored in Spark columns and NumPy matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from faregate.llm.arrays import flatten_lists


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite elements."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < float("inf")), F.lit(False))


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padding shorter ones."""
    values, lengths = flatten_lists(vectors)
    matrix = np.zeros((len(lengths), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = values
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale rows to unit L2 norm, leaving zero rows unchanged."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
