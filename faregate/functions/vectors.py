"""Arithmetic on short ``array<double>`` columns."""

import json

import numpy as np
import pyarrow as pa
from pyarrow.compute import list_flatten
from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: np.ndarray) -> Column:
    """Return model parameters as a single array literal with the same shape as ``values``."""
    data_type = "array<" * values.ndim + "double" + ">" * values.ndim
    return F.from_json(F.lit(json.dumps(values.astype(float).tolist())), data_type)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length vectors to matrix rows within a task."""
    return list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def dot(a: Column | str, b: Column | str) -> Column:
    """Return the dot product."""
    return _sum(F.zip_with(a, b, lambda x, y: x * y))


def squared_distance(a: Column | str, b: Column | str) -> Column:
    """Return the squared Euclidean distance."""
    return _sum(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)))


def mean_vector(column: str, length: int) -> Column:
    """Aggregate vectors into their element-wise mean."""
    return F.expr(f"array({', '.join(f'avg({column}[{i}])' for i in range(length))})")


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
