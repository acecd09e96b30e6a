"""Batched nearest-neighbour search within a tile.

Targets are indexed in a complete binary tree of bounding boxes. Queries traverse it level by level
and prune nodes beyond their current distance bound. Node and target distances use the same formula,
so the bounds hold in double precision and ties are never dropped.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np

from quadrille.kernels.columns import run_start_indices, unbounded

NUM_SECTORS = 8
NO_MATCHES = (
    np.empty(0, np.int64),
    np.empty(0, np.int64),
    np.empty(0),
    np.empty(0, np.int64),
)

# Small enough for each step's arrays to fit in the CPU cache.
_QUERY_BATCH_SIZE = 2048
_PAIR_BATCH_SIZE = 1 << 16


class TreeLevel(NamedTuple):
    """Per-node statistics for one tree level. Nodes at the leaf level are individual targets."""

    box: np.ndarray
    least_tag: np.ndarray
    greatest_tag: np.ndarray
    first: np.ndarray
    count: np.ndarray


# A rule takes query boxes, query tags, a level, nodes and node boxes. It returns two masks: nodes
# that may contain a target the query accepts, and nodes that are guaranteed to.
SearchRule = Callable[
    [np.ndarray, np.ndarray, TreeLevel, np.ndarray, np.ndarray], tuple
]


def anything(query, tag, level, node, box):
    """Accept every target."""
    return True, True


def elsewhere(query, tag, level, node, box):
    """Accept every point except the query point itself."""
    return (box != query).any(axis=0), (box[0] > query[0]) | (box[2] < query[0])


def other_tag(query, tag, level, node, box):
    """Accept targets whose tag differs from the query's."""
    has_other_tag = (level.least_tag[node] != tag) | (level.greatest_tag[node] != tag)
    return has_other_tag, has_other_tag


def in_sector(query, tag, level, node, box):
    """Accept points whose direction is between ``45 * tag`` and ``45 * (tag + 1)`` degrees.

    All queries in a call must have the same tag.
    """
    west, south, east, north = box - query
    x_range = (-east, -west) if 2 <= tag[0] <= 5 else (west, east)
    y_range = (-north, -south) if tag[0] >= 4 else (south, north)
    (major_low, major_high), (minor_low, minor_high) = (
        (y_range, x_range) if tag[0] % 4 in (1, 2) else (x_range, y_range)
    )
    may_match = (minor_high >= 0) & (major_high >= minor_low) & (major_high > 0)
    return may_match, (minor_low >= 0) & (major_low >= minor_high) & (major_low > 0)


def _box_distance(query: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    gaps = low - query[2:]
    np.maximum(gaps, query[:2] - high, out=gaps)
    np.maximum(gaps, 0, out=gaps)
    gaps *= gaps
    return np.sqrt(gaps[0] + gaps[1])


class SpatialTree:
    """Spatial index over target boxes (a 4 x n array) with integer tags. Ties go to the lowest target index."""

    @unbounded
    def __init__(self, boxes: np.ndarray, tags: np.ndarray):
        self.size = boxes.shape[1]
        depth = (self.size - 1).bit_length()
        # Pad with NaN so that padding fails every comparison.
        padded = np.full((5, 1 << depth), np.nan)
        padded[:4, : self.size], padded[4, : self.size] = boxes, tags
        centres = padded[:2] / 2 + padded[2:4] / 2
        order = np.arange(1 << depth)
        self.splits = []
        for level in range(depth):
            width = 1 << (depth - level)
            nodes = order[: -(-self.size // width) * width].reshape(-1, width)
            node_centres = centres.take(nodes, axis=1)
            spread = np.fmax.reduce(node_centres, axis=2) - np.fmin.reduce(
                node_centres, axis=2
            )
            split_on_y = spread[1] > spread[0]
            coords = np.where(split_on_y[:, None], node_centres[1], node_centres[0])
            coords[np.isnan(coords)] = np.inf
            split_order = np.argpartition(coords, width // 2, axis=1)
            self.splits.append(
                (
                    1 * split_on_y,
                    coords[np.arange(len(nodes)), split_order[:, width // 2]],
                )
            )
            nodes[:] = np.take_along_axis(nodes, split_order, axis=1)

        padded = padded.take(order, axis=1)
        self.position = np.argsort(order)
        self.levels = [
            TreeLevel(padded[:4], padded[4], padded[4], order, 1 * (order < self.size))
        ]
        for _ in range(depth):
            box, min_tag, max_tag, first, count = self.levels[0]
            merges = zip(
                (np.fmin, np.fmax, np.fmin, np.fmax, np.minimum, np.add),
                (box[:2], box[2:], min_tag, max_tag, first, count),
            )
            low, high, *rest = (merge(v[..., ::2], v[..., 1::2]) for merge, v in merges)
            self.levels.insert(0, TreeLevel(np.concatenate([low, high]), *rest))

    def landing(self, boxes: np.ndarray) -> np.ndarray:
        """Return the leaf position where each query would be inserted."""
        rows = np.arange(boxes.shape[1])
        node = np.zeros_like(rows)
        for axes, split_values in self.splits:
            node = 2 * node + (boxes[axes[node], rows] >= split_values[node])
        return node

    def safe_depth(
        self, boxes: np.ndarray, leaves: np.ndarray, bound: np.ndarray
    ) -> np.ndarray:
        """Return how deep each query can descend towards its leaf before a sibling node is within its bound."""
        rows = np.arange(len(bound))
        radius = bound * (1 + 1e-9) + 1e-150
        depth = np.zeros_like(rows)
        can_descend = np.ones(len(bound), bool)
        for level, (axes, _) in enumerate(self.splits, 1):
            sibling = (leaves >> (len(self.splits) - level)) ^ 1
            axis = axes[sibling >> 1]
            side = 2 - 2 * (sibling & 1)
            gap = (
                self.levels[level].box[axis + side, sibling]
                - boxes[axis + 2 - side, rows]
            ) * (1 - side)
            can_descend &= ~(gap <= radius)
            depth += can_descend
        return depth


class KnnSearch:
    """Batched search for each query's ``k`` nearest accepted targets within its ``max_dist``.

    With the ``other_tag`` rule, queries with the same tag share a distance bound, so only the best
    match in each group is guaranteed to be found.
    """

    def __init__(
        self,
        tree: SpatialTree,
        boxes: np.ndarray,
        tags: np.ndarray,
        max_dist: np.ndarray,
        k: int,
        rule: SearchRule,
    ):
        self.tree = tree
        self.boxes = boxes
        self.tags = tags
        self.k = k
        self.rule = rule
        self.team = tags if rule is other_tag else np.arange(len(tags))
        self.bound = np.full(self.team.max() + 1, np.inf)
        np.minimum.at(self.bound, self.team, max_dist)
        self.first_touched = np.full(len(tags), tree.size)

    def _compare(
        self, level: TreeLevel, q: np.ndarray, node: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        query = self.boxes.take(q, axis=1)
        box = level.box.take(node, axis=1)
        may_match, has_match = self.rule(query, self.tags[q], level, node, box)
        return (
            np.where(may_match, _box_distance(query, box[:2], box[2:]), np.nan),
            has_match,
            query,
            box,
        )

    def _guess(self, q: np.ndarray, leaves: np.ndarray) -> None:
        """Initialise each query's bound from the targets adjacent to its leaf."""
        width = min(self.tree.size, 24 if self.rule is in_sector else 6 + 4 * self.k)
        if width >= self.k:
            start = np.clip(leaves - width // 2, 0, self.tree.size - width)
            candidates = (start[:, None] + np.arange(width)).ravel()
            dist = self._compare(self.tree.levels[-1], np.repeat(q, width), candidates)[
                0
            ]
            np.fmin.at(
                self.bound,
                self.team[q],
                np.sort(dist.reshape(-1, width), axis=1)[:, self.k - 1],
            )

    def _tighten(
        self, level: TreeLevel, q: np.ndarray, node: np.ndarray, has_match, query, box
    ) -> None:
        """Tighten the query bounds using each node's farthest corner and first target."""
        has_k_matches = has_match & (level.count[node] >= self.k)
        upper_bound = np.where(
            has_k_matches, _box_distance(query, box[2:], box[:2]), np.nan
        )
        if self.k == 1:
            first = level.first[node]
            dist = self._compare(self.tree.levels[-1], q, self.tree.position[first])[0]
            upper_bound = np.fmin(upper_bound, dist)
            # A target at distance zero can only be outranked by one with a lower index.
            np.minimum.at(self.first_touched, q[dist == 0], first[dist == 0])
        np.fmin.at(self.bound, self.team[q], upper_bound)

    def _descend(
        self, depth: int, q: np.ndarray, node: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (query, target, distance) arrays for all targets within bounds under the given nodes."""
        stack = [(depth, q, node)]
        expected_pairs = (4 + 4 * self.k) * len(q)
        while stack:
            depth, q, node = stack.pop()
            level = self.tree.levels[depth]
            dist, *details = self._compare(level, q, node)
            if len(q) > min(expected_pairs, _PAIR_BATCH_SIZE):
                self._tighten(level, q, node, *details)
                dist[level.first[node] > self.first_touched[q]] = np.nan
            in_range = np.flatnonzero(dist <= self.bound[self.team[q]])
            if level is self.tree.levels[-1]:
                yield q[in_range], level.first[node[in_range]], dist[in_range]
                continue
            for chunk in _iter_chunks(in_range, _PAIR_BATCH_SIZE):
                children = np.repeat(2 * node[chunk], 2)
                children[1::2] += 1
                stack.append((depth + 1, np.repeat(q[chunk], 2), children))

    def _best(
        self, candidates: Iterable[tuple[np.ndarray, ...]]
    ) -> tuple[np.ndarray, ...]:
        q, target, dist = map(np.concatenate, zip(NO_MATCHES[:3], *candidates))
        order = np.lexsort((target, dist, q))
        rank = np.arange(len(q)) - run_start_indices(q[order]) + 1
        kth = order[rank == self.k]
        top_k = order[rank <= self.k]
        np.minimum.at(self.bound, self.team[q[kth]], dist[kth])
        return q[top_k], target[top_k], dist[top_k], rank[rank <= self.k]

    @unbounded
    def run(self) -> tuple[np.ndarray, ...]:
        """Return the query, target, distance and rank of each match, plus each query's final bound,
        beyond which additional targets cannot change the result."""
        leaves = self.tree.landing(self.boxes)
        group_keys = self.tags if self.rule is in_sector else np.zeros_like(leaves)
        depth = np.empty_like(leaves)
        matches = [NO_MATCHES]
        for q in _batch_similar_queries(group_keys, leaves):
            self._guess(q, leaves[q])
            depth[q] = self.tree.safe_depth(
                self.boxes.take(q, axis=1), leaves[q], self.bound[self.team[q]]
            )
        for q in _batch_similar_queries(group_keys - NUM_SECTORS * depth, leaves):
            start = depth[q[0]]
            matches.append(
                self._best(
                    self._descend(
                        start, q, leaves[q] >> (len(self.tree.splits) - start)
                    )
                )
            )
        return *map(np.concatenate, zip(*matches)), self.bound[self.team]


def _iter_chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))


def _batch_similar_queries(
    group_keys: np.ndarray, leaves: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of indices of nearby queries that share a group key."""
    order = np.argsort(leaves)
    for key in np.unique(group_keys):
        yield from _iter_chunks(order[group_keys[order] == key], _QUERY_BATCH_SIZE)
