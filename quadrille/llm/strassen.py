"""Exact inner products of integer vectors using Strassen's algorithm (1969).

Each recursion level uses seven half-size block multiplications instead of eight. The extra additions
would lose precision in floating point. With 64-bit integers the result is exact even if
intermediate values overflow, as long as the result itself fits.
"""

import numpy as np

# Multiply directly when blocks are at most this wide, or the work is not much more than this size cubed;
# further recursion would mostly add overhead from the extra additions.
_LEAF_SIDE = 32


def _split_quadrants(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    """Split a matrix into four quadrants in row-major order, zero-padding odd dimensions first."""
    if matrix.shape[0] % 2 or matrix.shape[1] % 2:
        matrix = np.pad(matrix, [(0, dim % 2) for dim in matrix.shape])
    rows, columns = (dim // 2 for dim in matrix.shape)
    return (
        matrix[:rows, :columns],
        matrix[:rows, columns:],
        matrix[rows:, :columns],
        matrix[rows:, columns:],
    )


def inner_products(
    left: np.ndarray, right: np.ndarray, leaf_side: int = _LEAF_SIDE
) -> np.ndarray:
    """Compute pairwise inner products of the rows of ``left`` and ``right``, treating missing components as zero."""
    width = min(left.shape[1], right.shape[1])
    left, right = left[:, :width], right[:, :width]
    if width <= leaf_side or len(left) * len(right) * width <= 4 * leaf_side**3:
        return np.einsum("ik,jk->ij", left, right)

    a11, a12, a21, a22 = _split_quadrants(left)
    b11, b21, b12, b22 = _split_quadrants(right)
    m1 = inner_products(a11 + a22, b11 + b22, leaf_side)
    m2 = inner_products(a21 + a22, b11, leaf_side)
    m3 = inner_products(a11, b12 - b22, leaf_side)
    m4 = inner_products(a22, b21 - b11, leaf_side)
    m5 = inner_products(a11 + a12, b22, leaf_side)
    m6 = inner_products(a21 - a11, b11 + b12, leaf_side)
    m7 = inner_products(a12 - a22, b21 + b22, leaf_side)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[
        : len(left), : len(right)
    ]
