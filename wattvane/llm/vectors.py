"""Helpers for validating embedding columns and converting them to NumPy matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattvane.llm.batches import flatten_lists


def is_valid_vector() -> Column:
    """Check that a row has a non-null ``vec_id`` and a finite, non-zero ``embedding`` vector."""
    all_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & all_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return F.coalesce(is_valid, F.lit(False))


def get_count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum ``embedding`` length (at least 1)."""
    n_rows, dimension = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    return n_rows, dimension or 1


def to_matrix(embeddings: pa.ListArray, dimension: int) -> np.ndarray:
    """Convert valid embeddings to the rows of a float64 matrix, zero-padding shorter ones."""
    values, lengths = flatten_lists(embeddings)
    matrix = np.zeros((len(lengths), dimension))
    matrix[np.arange(dimension) < lengths[:, None]] = values
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize vectors along the last axis."""
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product, subject to rounding error."""
    squared_norms = np.square(left).sum(axis=1)[:, None] + np.square(right).sum(axis=1)
    return np.maximum(squared_norms - 2 * left @ right.T, 0)
