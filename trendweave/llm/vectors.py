"""Helpers for working with vectors as Spark columns and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from trendweave.llm.tasks import flatten


def is_finite(vector: Column | str) -> Column:
    """Return whether a vector is non-null and all its components are non-null and finite."""
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < float("inf")), F.lit(False))


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as float64 rows, zero-padded or truncated to ``width`` (default: the maximum length)."""
    values, lengths = flatten(vectors)
    matrix = np.zeros((len(lengths), max(lengths.max(initial=1), width or 1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, to avoid overflow and underflow when squaring."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)
