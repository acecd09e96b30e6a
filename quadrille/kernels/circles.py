"""Minimum enclosing circles, vectorized across groups (based on Elzinga and Hearn, 1972)."""

import numpy as np

from quadrille.kernels.columns import run_start_mask, unbounded

# Each candidate circle is defined by the new point and one or two of the three previous support points.
_FIRST, _SECOND = np.array([[0, 1, 2, 0, 0, 1], [0, 1, 2, 1, 2, 2]])


@unbounded
def smallest_circles(
    group: np.ndarray, x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the first row, centre x, centre y and radius per group; ``group`` is sorted and contiguous from 0."""
    group_starts = np.flatnonzero(run_start_mask(group))
    origin = (x + 1j * y)[group_starts]
    points = x + 1j * y - origin[group]
    support = np.zeros((len(group_starts), 3), complex)
    centre = np.zeros(len(group_starts), complex)
    radius = np.zeros(len(group_starts))
    group_ids = np.arange(len(group_starts))
    while True:
        farthest = points[
            np.lexsort((-np.abs(points - centre[group]), group))[group_starts]
        ]
        a = support[:, _FIRST] - farthest[:, None]
        b = support[:, _SECOND] - farthest[:, None]
        product = a.conj() * b
        a_sq = np.abs(a) ** 2
        b_sq = np.abs(b) ** 2
        is_acute = (
            (product.real > 0) & (product.real < np.minimum(a_sq, b_sq)) & (a != b)
        )
        circumcentre = 1j * (a * b_sq - b * a_sq) / (2 * product.imag)
        offset = np.where(
            a == b,
            a / 2,
            np.where(is_acute & np.isfinite(circumcentre), circumcentre, 0),
        )
        best = np.abs(offset).argmax(axis=1)
        offset = offset[group_ids, best]
        is_larger = np.abs(offset) > radius
        if not is_larger.any():
            return group_starts, (centre + origin).real, (centre + origin).imag, radius
        centre[is_larger], radius[is_larger] = (farthest + offset)[is_larger], np.abs(
            offset
        )[is_larger]
        support[is_larger] = np.stack(
            [
                farthest,
                support[group_ids, _FIRST[best]],
                support[group_ids, _SECOND[best]],
            ],
            axis=1,
        )[is_larger]
