"""Find the points in a tile that are candidates for their group's closest pairs."""

import numpy as np

from quadrille.kernels.columns import unbounded

# Once a pass fails to shrink the bound below this ratio, a square of that size contains few points.
_CONVERGENCE_RATIO = 0.75


def _adjacent_pairs_in_strips(
    group: np.ndarray, strip: np.ndarray, y_order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of points that are consecutive in y within a group and vertical strip."""
    order = y_order[np.lexsort((strip[y_order], group[y_order]))]
    a, b = order[:-1], order[1:]
    same_strip = (group[a] == group[b]) & (strip[a] == strip[b])
    return a[same_strip], b[same_strip]


@unbounded
def closest_candidates(
    group: np.ndarray, x: np.ndarray, y: np.ndarray, pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each point, return a tight upper bound on its group's ``pairs``-th smallest nonzero
    distance, and whether another point in the group may lie within that bound."""
    y_order = np.argsort(y)
    bound = np.full(group.max() + 1, np.inf)
    active = y_order
    while len(active):
        a, b = _adjacent_pairs_in_strips(
            group, np.floor(x / (bound[group] / 2)), active
        )
        dist = np.sqrt(np.square(x[a] - x[b]) + np.square(y[a] - y[b]))
        is_closer = (dist > 0) & (dist < bound[group[a]])
        pair_group = group[a][is_closer]
        dist = dist[is_closer]
        counts = np.bincount(pair_group, minlength=len(bound))
        has_enough = counts >= pairs
        prev_bound = bound.copy()
        bound[has_enough] = dist[
            np.lexsort((dist, pair_group))[
                (np.cumsum(counts) - counts)[has_enough] + pairs - 1
            ]
        ]
        active = active[(bound < _CONVERGENCE_RATIO * prev_bound)[group[active]]]

    search_radius = bound[group]
    padded_radius = search_radius * (1 + 1e-9) + 1e-150
    scaled_x = x / np.exp2(np.ceil(np.log2(padded_radius)) + 1)
    column = np.floor(scaled_x)
    is_candidate = np.zeros(len(x), bool)
    for strip in (column, column + (scaled_x - column >= 0.5)):
        a, b = _adjacent_pairs_in_strips(group, strip, y_order)
        in_range = y[b] - y[a] <= padded_radius[a]
        is_candidate[a[in_range]] = is_candidate[b[in_range]] = True
    return search_radius, is_candidate
