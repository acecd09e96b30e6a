"""Point-in-polygon ray casting: find a tile's points that lie on an edge or west of an odd number of edges.

Each edge traverses a spatial tree of the points. A node entirely west of an edge is recorded as a single
range of points, so an edge only expands the nodes along its boundary: roughly the square root of the number
of points beside it. Parity only changes at range endpoints, and equal endpoints of a polygon cancel out.
"""

from collections.abc import Iterator

import numpy as np

from quadrille.kernels.columns import unbounded
from quadrille.kernels.orientation import SIGN_ONLY, cross
from quadrille.kernels.search import SpatialTree

_BATCH_SIZE = 1 << 15


def _column_min_x(column: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Return the smallest x with ``floor(x / width) == column``, even when the quotient underflows."""
    return np.where(column == 0, np.ldexp(-width, -1075), column * width)


class _ValueAccumulator:
    """Accumulates and deduplicates batches of integers. With ``cancel``, equal values cancel in pairs."""

    def __init__(self, cancel: bool):
        self._cancel = cancel
        self._parts = [np.empty(0, np.int64)]
        self._added = 0

    def add(self, values: np.ndarray) -> None:
        self._parts.append(values)
        self._added += len(values)
        if self._added > max(16 * _BATCH_SIZE, len(self._parts[0])):
            self._parts, self._added = [self.sorted()], 0

    def sorted(self) -> np.ndarray:
        values, counts = np.unique(np.concatenate(self._parts), return_counts=True)
        return values[counts % 2 == 1] if self._cancel else values


class Rays:
    """Rays cast eastward from a 2 x n array of points."""

    def __init__(self, points: np.ndarray):
        self.tree = SpatialTree(np.tile(points, (2, 1)), np.zeros(points.shape[1]))

    def _entries(
        self, extent: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each depth, the extents first split at that depth, and the nodes containing all their points."""
        # Apply the same rounding as the tree's split values, which are box centres.
        bounds = extent / 2 + extent / 2
        rows = np.arange(extent.shape[1])
        node = np.zeros_like(rows)
        for depth, (axes, split_values) in enumerate(self.tree.splits):
            axis, split_value = axes[node], split_values[node]
            above = bounds[axis, rows] > split_value
            fits_child = above | (bounds[axis + 2, rows] < split_value)
            yield depth, rows[~fits_child], node[~fits_child]
            rows = rows[fits_child]
            node = (2 * node + above)[fits_child]
        yield len(self.tree.splits), rows, node

    @unbounded
    def _marks(
        self, offsets: np.ndarray, edges: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the endpoints of odd-parity ranges and the points on edges, as polygon offset plus position."""
        (x1, y1, x2, y2), (width, first_col, last_col) = edges, columns
        is_wall = np.isnan(x1)
        west = np.where(is_wall, np.inf, np.minimum(x1, x2))
        east = np.where(
            is_wall,
            np.nextafter(_column_min_x(last_col + 1, width), -np.inf),
            np.maximum(x1, x2),
        )
        extent = np.stack(
            [np.where(y1 == y2, west, _column_min_x(first_col, width)), y1, east, y2]
        )
        endpoints = _ValueAccumulator(cancel=True)
        on_edge = _ValueAccumulator(cancel=False)
        stack = list(self._entries(extent))[::-1]
        while stack:
            depth, row, node = stack.pop()
            while stack and stack[-1][0] == depth and len(row) < _BATCH_SIZE:
                row, node = map(np.concatenate, zip((row, node), stack.pop()[1:]))
            box = self.tree.levels[depth].box.take(node, axis=1)
            query = extent.take(row, axis=1)
            contained = (
                (query[0] <= box[0])
                & (query[1] <= box[1])
                & (box[2] <= query[2])
                & (box[3] < query[3])
            )
            intersects = (
                (box[0] <= query[2])
                & (box[1] <= query[3])
                & (query[0] <= box[2])
                & (query[1] <= box[3])
            )
            height = len(self.tree.splits) - depth

            near_edge = np.flatnonzero(intersects & (box[2] >= west[row]))
            edge, (xmin, ymin, xmax, ymax) = edges.take(
                row[near_edge], axis=1
            ), box.take(near_edge, axis=1)
            slopes_up = edge[2] > edge[0]
            min_cross = max_cross = cross(
                *edge, xmin, np.where(slopes_up, ymax, ymin), accuracy=SIGN_ONLY
            )
            if height:
                min_cross = cross(
                    *edge, xmax, np.where(slopes_up, ymin, ymax), accuracy=SIGN_ONLY
                )
            else:
                on_edge.add(
                    offsets[row[near_edge[max_cross == 0]]]
                    + node[near_edge[max_cross == 0]]
                )
            contained[near_edge] &= min_cross > 0
            intersects[near_edge] = max_cross >= 0

            for endpoint in (node[contained], node[contained] + 1):
                endpoints.add(
                    offsets[row[contained]]
                    + np.minimum(endpoint << height, self.tree.size)
                )
            to_expand = np.flatnonzero(intersects & ~contained) if height else []
            for start in range(0, len(to_expand), _BATCH_SIZE):
                chunk = to_expand[start : start + _BATCH_SIZE]
                stack.append(
                    (
                        depth + 1,
                        np.repeat(row[chunk], 2),
                        (2 * node[chunk, None] + (0, 1)).ravel(),
                    )
                )
        return endpoints.sorted(), on_edge.sorted()

    def contacts(
        self, polygon_ids: np.ndarray, edges: np.ndarray, columns: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """Yield batches of polygon ids and points, flagged True if on an edge or False for an odd crossing count.

        ``edges`` has rows x1, y1, x2, y2, lower endpoint first. Edges include only their lower endpoint, and
        walls have NaN for x. ``columns`` holds the width and the first and last index of the grid columns
        that each edge or wall applies to.
        """
        stride = self.tree.size + 1
        points = self.tree.levels[-1].box[:2]
        endpoints, on_edge = self._marks(polygon_ids * stride, edges, columns)
        yield on_edge // stride, points[:, on_edge % stride], True
        totals = np.cumsum(endpoints[1::2] - endpoints[::2])
        for start in range(0, totals[-1] if len(totals) else 0, _BATCH_SIZE):
            indices = np.arange(start, min(start + _BATCH_SIZE, totals[-1]))
            range_idx = np.searchsorted(totals, indices, "right")
            odd_keys = endpoints[2 * range_idx + 1] - totals[range_idx] + indices
            yield odd_keys // stride, points[:, odd_keys % stride], False
