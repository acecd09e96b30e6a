"""Convex hull chains, vectorized across groups of points (based on Andrew's monotone chain, 1979)."""

from collections.abc import Iterator

import numpy as np

from quadrille.kernels.columns import run_start_mask
from quadrille.kernels.orientation import SIGN_ONLY, cross

# Scattered points converge within this many sweeps. Beyond that, a distant point usually keeps
# a long convex run off the hull, and simple sweeps would remove only one point at a time.
_MAX_SIMPLE_SWEEPS = 24


def compute_lower_hulls(
    group: np.ndarray, x: np.ndarray, y: np.ndarray, chain: np.ndarray
) -> np.ndarray:
    """Filter ``chain`` down to each group's lower hull, leaving only strict left turns.

    ``chain`` indexes distinct points sorted by group, x and y. Reverse it to get the upper hulls.
    """

    def is_non_convex(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
        orientation = cross(x[a], y[a], x[b], y[b], x[c], y[c], accuracy=SIGN_ONLY)
        return (group[a] == group[c]) & (orientation <= 0)

    sweeps = 0
    while len(chain) > 2:
        before = chain[:-2]
        current = chain[1:-1]
        after = chain[2:]
        drop_mask = is_non_convex(before, current, after)
        if not drop_mask.any():
            break
        sweeps += 1
        if sweeps > _MAX_SIMPLE_SWEEPS:
            index = np.arange(len(current))
            prev_drop = np.maximum.accumulate(np.where(drop_mask, index, 0))
            next_drop = np.minimum.accumulate(
                np.where(drop_mask, index, index[-1])[::-1]
            )[::-1]
            drop_mask = is_non_convex(
                before[prev_drop], current, after
            ) | is_non_convex(before, current, after[next_drop])
        chain = np.concatenate([chain[:1], current[~drop_mask], chain[-1:]])
    return chain


def convex_layers(
    group: np.ndarray, x: np.ndarray, y: np.ndarray, num_layers: int
) -> Iterator[np.ndarray]:
    """Yield the vertex indices of each group's convex layers, outermost first.

    Each layer is ordered by group, then counter-clockwise from the lexicographically smallest point.
    """
    remaining = np.lexsort((y, x, group))
    remaining = remaining[run_start_mask(group[remaining], x[remaining], y[remaining])]
    for _ in range(num_layers):
        lower = compute_lower_hulls(group, x, y, remaining)
        upper = compute_lower_hulls(group, x, y, remaining[::-1])
        on_hull = np.zeros(len(x), bool)
        on_hull[lower] = True
        ring = np.concatenate([lower, upper[~on_hull[upper]]])
        yield ring[np.argsort(group[ring], kind="stable")]
        on_hull[upper] = True
        remaining = remaining[~on_hull[remaining]]
