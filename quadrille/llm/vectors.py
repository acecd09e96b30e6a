"""Helpers for converting embeddings to matrices and normalizing them."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quadrille.llm.batches import column_to_numpy


def to_dense_matrix(vectors: pa.Array, min_width: int = 0) -> np.ndarray:
    """Convert vectors to float64 rows, zero-padded to the longest vector or ``min_width`` if larger.

    Null elements become NaN, and null vectors become all zeros.
    """
    lengths = column_to_numpy(pc.list_value_length(vectors).fill_null(0))
    matrix = np.zeros((len(vectors), max(lengths.max(initial=1), min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = column_to_numpy(
        vectors.flatten().cast(pa.float64(), safe=False)
    )
    return matrix


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to roughly unit length. This preserves cosine similarity and
    prevents overflow and underflow when squaring."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Zero and non-finite rows have no direction and become all zeros."""
    matrix = rescale_rows(
        np.where(np.isfinite(matrix).all(axis=1, keepdims=True), matrix, 0)
    )
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
