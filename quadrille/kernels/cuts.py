"""Compute balanced k-d tree splits from a sample of boxes, treating points as zero-size boxes.

A box that crosses a split is replicated to both children, so splits are scored by each child's load.
Load is measured in box edges, since all boxes with no edge inside a tile are equivalent there.
"""

import numpy as np

_KEY_AXIS = 2
# Prefer another axis if the larger child would get more than this fraction of the load.
_BALANCE_THRESHOLD = 0.55


def _find_most_balanced_split(
    values: np.ndarray, intervals: np.ndarray
) -> tuple[float, float]:
    """Return the larger child's fraction of the load and the minimum value in the upper child.

    Each of ``values`` goes to one child, and each of ``intervals`` (a 2 x n array) goes to every
    child it overlaps. If all values are equal they cannot be split, so the split value is NaN,
    for which ``value >= split`` is always false.
    """
    values, (starts, ends) = np.sort(values), np.sort(intervals)
    split_indices = np.flatnonzero(values[1:] != values[:-1]) + 1
    if not len(split_indices):
        return np.inf, np.nan
    splits = values[split_indices]
    total = len(values) + len(starts)
    max_load = np.maximum(
        split_indices + starts.searchsorted(splits),
        total - split_indices - ends.searchsorted(splits),
    )
    return max_load.min() / total, splits[max_load.argmin()]


def _choose_split(sample: np.ndarray, in_bounds: np.ndarray) -> tuple[int, float]:
    """Choose a balanced split, trying the key, then the longer axis, then the least skewed option."""
    edges = [sample[axis:4:2][in_bounds[axis::2]] for axis in (0, 1)]
    candidates = [(_KEY_AXIS, *_find_most_balanced_split(sample[4], np.empty((2, 0))))]
    for axis in sorted(
        (0, 1), key=lambda axis: -np.ptp(edges[axis] / 2) if len(edges[axis]) else 0
    ):
        intervals = np.repeat(
            sample[axis:4:2], in_bounds[1 - axis :: 2].sum(axis=0), axis=1
        )
        candidates.append((axis, *_find_most_balanced_split(edges[axis], intervals)))
    axis, _, split = min(
        candidates, key=lambda candidate: max(candidate[1], _BALANCE_THRESHOLD)
    )
    return axis, split


def compute_balanced_splits(
    sample: np.ndarray, depth: int, leaf_size: float = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Recursively split a sample to ``depth`` levels, stopping at nodes with at most ``leaf_size`` boxes.

    ``sample`` has one row for each of the four bounds and one for the key hash. Returns the axis
    and split value of each internal node (the root is 1, and node n has children 2n and 2n + 1), and
    four bounds per leaf.
    """
    num_leaves = 1 << depth
    axes = np.zeros(num_leaves, np.int32)
    splits = np.full(num_leaves, np.nan)
    bounds = np.tile([-np.inf, -np.inf, np.inf, np.inf], (2 * num_leaves, 1))
    boxes_by_node = {1: sample}
    for node in range(1, num_leaves):
        boxes, (low, high) = (
            boxes_by_node.pop(node),
            np.tile(bounds[node].reshape(2, 2), 2)[:, :, None],
        )
        in_bounds = np.isfinite(boxes[:4]) & (low <= boxes[:4]) & (boxes[:4] < high)
        keep_mask = in_bounds.any(axis=0)
        covering_indices = np.flatnonzero(~keep_mask)
        keep_mask[
            covering_indices[
                np.unique(boxes[4, covering_indices], return_index=True)[1]
            ]
        ] = True
        boxes = boxes[:, keep_mask]
        if boxes.shape[1] > leaf_size:
            axes[node], splits[node] = _choose_split(boxes, in_bounds[:, keep_mask])
        axis, split = axes[node], splits[node]
        starts_above, ends_above = (
            boxes[[4, 4] if axis == _KEY_AXIS else [axis, axis + 2]] >= split
        )
        boxes_by_node[2 * node], boxes_by_node[2 * node + 1] = (
            boxes[:, ~starts_above],
            boxes[:, ends_above],
        )
        bounds[2 * node] = bounds[2 * node + 1] = bounds[node]
        if axis != _KEY_AXIS and not np.isnan(split):
            bounds[2 * node, axis + 2] = bounds[2 * node + 1, axis] = split
    return axes, splits, bounds[num_leaves:].ravel()
