"""Vector validation and NumPy helpers for similarity search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exists, forall, lit, size


def find_common_dimensions(df: DataFrame, vector_col: str, threshold: int) -> list[int]:
    """Return the sorted dimensions shared by more than ``threshold`` vectors."""
    counts_df = df.groupBy(size(vector_col).alias("length")).count()
    return sorted(
        row.length for row in counts_df.filter(col("count") > threshold).collect()
    )


def is_valid_vector(vector_col: str) -> Column:
    """Check that all components of a vector are finite and at least one is non-zero."""
    # Spark orders NaN above infinity.
    is_finite = forall(vector_col, lambda x: F.abs(x) < float("inf"))
    return coalesce(is_finite & exists(vector_col, lambda x: x != 0), lit(False))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return (
        list_array.flatten().to_numpy().astype(np.float64).reshape(len(list_array), -1)
    )


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, to avoid overflow or underflow on squaring."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def l2_normalise(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    scaled = rescale_rows(matrix)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, preferring lower indices on ties."""
    if len(scores) <= k:
        return np.arange(len(scores))
    candidates = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
