"""Cross products with an exact sign, for robust orientation tests.

Double precision resolves almost every case. When the two products nearly cancel, their rounding
errors are recovered (Dekker 1971). The few remaining cases fall back to exact integer arithmetic.
"""

import math

import numpy as np

# Minimum relative difference between two products for the result to have the correct sign,
# and to also be accurate to about ten digits.
SIGN_ONLY, TEN_DIGITS = 1e-15, 1e-6
_SPLITTER = 2.0**27 + 1
# Products of factors in this range, and their errors, neither overflow nor underflow.
_SMALLEST, _LARGEST = 1e-130, 1e130
UNDERFLOW = _SMALLEST**2


def _product_error(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a_high, b_high = (_SPLITTER * v - (_SPLITTER * v - v) for v in (a, b))
    a_low, b_low = a - a_high, b - b_high
    return a_high * b_high - a * b + a_high * b_low + a_low * b_high + a_low * b_low


def _exact_integer_cross(*coordinates: float) -> float:
    ratios = [value.as_integer_ratio() for value in coordinates]
    scale = max(denominator for _, denominator in ratios)
    ax, ay, bx, by, px, py = (
        numerator * (scale // denominator) for numerator, denominator in ratios
    )
    value = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
    try:
        magnitude = max(abs(value) / scale**2, math.ulp(0.0))
    except OverflowError:
        magnitude = math.inf
    return magnitude if value > 0 else -magnitude if value < 0 else 0.0


def _refine_near_zero_cross(coordinates: np.ndarray) -> np.ndarray:
    ends = coordinates[[2, 5, 3, 4]]
    starts = coordinates[[0, 1, 1, 0]]
    a, b, c, d = factors = ends - starts
    magnitude = np.abs(factors)
    lossless = (ends - factors == starts) & (factors + starts == ends)
    in_range = (magnitude == 0) | (magnitude > _SMALLEST) & (magnitude < _LARGEST)
    value = (a * b - c * d) + (_product_error(a, b) - _product_error(c, d))
    is_resolved = (lossless & in_range).all(axis=0) & ((value != 0) | (a * b == c * d))
    is_zero = ((a == 0) | (b == 0)) & ((c == 0) | (d == 0))
    is_zero |= (coordinates[2:4] == coordinates[4:]).all(axis=0)
    value[is_zero] = 0.0
    needs_exact = ~(is_resolved | is_zero)
    value[needs_exact] = [
        _exact_integer_cross(*triangle)
        for triangle in coordinates[:, needs_exact].T.tolist()
    ]
    return value


def cross(*coordinates: np.ndarray, accuracy: float = TEN_DIGITS) -> np.ndarray:
    """Return twice the signed area of each triangle (a, b, p), given as ax, ay, bx, by, px, py."""
    ax, ay, bx, by, px, py = coordinates
    with np.errstate(all="ignore"):
        left = (bx - ax) * (py - ay)
        right = (by - ay) * (px - ax)
        value = left - right
        is_accurate = (
            np.abs(value) > accuracy * (np.abs(left) + np.abs(right)) + UNDERFLOW
        )
        to_refine = np.flatnonzero(~is_accurate)
        if len(to_refine):
            value[to_refine] = _refine_near_zero_cross(
                np.stack([values[to_refine] for values in coordinates])
            )
    return value
