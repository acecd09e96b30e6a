"""Vectorized search for empty discs of a fixed radius that touch a tile's points.

The centre of a disc touching a site lies on a circle around that site, and each nearby point blocks an arc
of the circle. An edge goes to each point whose arc starts at an unblocked angle. Each site keeps a bitmask
of definitely blocked sectors and visits only tree nodes that could affect the rest. Floating-point angles
are trusted only beyond a margin: near ties use exact integer arithmetic, and sites with too many candidates
fall back to triangulation.
"""

import math
from collections.abc import Iterator

import numpy as np

from quadrille.kernels.columns import run_start_mask, unbounded
from quadrille.kernels.delaunay import Triangulation, find_empty_disc_neighbours
from quadrille.kernels.search import KnnSearch, SpatialTree, anything

_NUM_SECTORS = 64
_SECTORS_PER_RADIAN = _NUM_SECTORS / math.tau
_ALL_SECTORS_MASK = ~np.uint64(0)
# Measured in sectors. The error of arccos near 1 is less than a twentieth of this.
_MARGIN = 1e-5
_TOLERANCE = 1e-9
_SITE_BATCH_SIZE = 2048
_MAX_CANDIDATES = 128
# Index offsets in tree order, used to sample nearby points at all scales.
_STEPS = (1, 2, 3, 5, 8, 13, 24, 48)
# For radii in this range, no relevant distance overflows or underflows when squared.
_SMALLEST, _LARGEST = 1e-100, 1e100


def _sector_mask(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Return a bitmask of the sectors in ``[start, end)``, which may wrap around the circle."""
    count = np.clip(end - start, 0, _NUM_SECTORS).astype(np.uint64)
    shift = start.astype(np.int64) % _NUM_SECTORS
    bits = _ALL_SECTORS_MASK >> (_NUM_SECTORS - count)
    shift = shift.astype(np.uint64)
    return bits << shift | bits >> (_NUM_SECTORS - shift)


def _blocked_arcs(
    offsets: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end of the arc each point blocks, and the point's distance in diameters."""
    dist = np.hypot(*offsets) / (2 * radius)
    angle = np.arctan2(offsets[1], offsets[0]) * _SECTORS_PER_RADIAN
    half_width = np.arccos(np.minimum(dist, 1)) * _SECTORS_PER_RADIAN
    return angle - half_width, angle + half_width, dist


def _definitely_blocked_sectors(offsets: np.ndarray, radius: float) -> np.ndarray:
    start, end, _ = _blocked_arcs(offsets, radius)
    return _sector_mask(np.ceil(start + _MARGIN), np.floor(end - _MARGIN))


def _possibly_blocked_sectors(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the sectors whose discs may touch each box's bounding circle; bounds are in radii from the site."""
    centre = (low + high) / 2
    dist = np.maximum(np.sqrt((centre**2).sum(axis=0)), 1e-150)
    box_radius = (
        np.sqrt(((high - low) ** 2).sum(axis=0)) * (0.5 + _TOLERANCE)
        + dist * _TOLERANCE
        + 1e-140
    )
    half_width = (
        np.arccos(np.clip((dist - box_radius * (2 + box_radius) / dist) / 2, -1, 1))
        * _SECTORS_PER_RADIAN
        + 2 * _MARGIN
    )
    angle = np.arctan2(centre[1], centre[0]) * _SECTORS_PER_RADIAN
    return np.where(
        np.isnan(half_width + angle),
        _ALL_SECTORS_MASK,
        _sector_mask(np.floor(angle - half_width), np.ceil(angle + half_width)),
    )


class _EmptyDiscSearch:
    """Search state: distinct points in tree order, each with a bitmask of known ``blocked`` sectors."""

    def __init__(self, tree: SpatialTree, radius: float):
        self.tree = tree
        self.radius = radius
        self.reach = 2 * radius * (1 + _TOLERANCE)
        self.points = np.ascontiguousarray(tree.levels[-1].box[:2, : tree.size])
        self.blocked = np.zeros(tree.size, np.uint64)
        self.crowded = np.zeros(tree.size, bool)
        for step in _STEPS:
            forward_mask = _definitely_blocked_sectors(
                self.points[:, step:] - self.points[:, :-step], radius
            )
            self.blocked[:-step] |= forward_mask
            self.blocked[step:] |= (
                forward_mask << _NUM_SECTORS // 2 | forward_mask >> _NUM_SECTORS // 2
            )

    def _offsets(self, site: np.ndarray, candidate: np.ndarray) -> np.ndarray:
        return self.points.take(candidate, axis=1) - self.points.take(site, axis=1)

    def _rivals(self, sites: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pair the sorted ``sites`` with all points that may affect an unblocked sector, skipping ``crowded`` sites."""
        tree, blocked = self.tree, self.blocked
        start_depth = tree.safe_depth(
            np.tile(self.points[:, sites], (2, 1)),
            sites,
            np.full(len(sites), self.reach),
        )
        site = node = sites[:0]
        for depth, level in enumerate(tree.levels):
            height = len(tree.splits) - depth
            new_sites = sites[start_depth == depth]
            site = np.append(np.repeat(site, 2), new_sites)
            node = np.append(2 * node[:, None] + (0, 1), new_sites >> height)
            site_coords = self.points.take(site, axis=1)
            box = level.box.take(node, axis=1)
            low = (box[:2] - site_coords) / self.radius
            high = (box[2:] - site_coords) / self.radius
            in_range = np.flatnonzero(
                (np.maximum(np.maximum(low, -high), 0) ** 2).sum(axis=0)
                <= 4 + _TOLERANCE
            )
            sectors = _possibly_blocked_sectors(
                low.take(in_range, axis=1), high.take(in_range, axis=1)
            )
            keep_mask = (sectors & ~blocked[site[in_range]]) != 0
            site = site[in_range[keep_mask]]
            node = node[in_range[keep_mask]]
            sectors = sectors[keep_mask]

            representative = tree.position[level.first[node]]
            offsets = self._offsets(site, representative)
            nearby = np.flatnonzero(
                (representative != site) & (np.abs(offsets).max(axis=0) < self.reach)
            )
            np.bitwise_or.at(
                blocked,
                site[nearby],
                _definitely_blocked_sectors(offsets.take(nearby, axis=1), self.radius),
            )
            keep_mask = (sectors & ~blocked[site]) != 0
            self.crowded[
                sites[0]
                + np.flatnonzero(
                    np.bincount(site[keep_mask] - sites[0]) > _MAX_CANDIDATES
                )
            ] = True
            keep_mask &= ~self.crowded[site]
            site, node = site[keep_mask], node[keep_mask]
        return site[site != node], node[site != node]

    def _exactly(self, site: int, candidates: np.ndarray) -> list[int]:
        return find_empty_disc_neighbours(
            self.points[:, site].tolist(),
            *self.points[:, candidates].tolist(),
            self.radius
        )

    def swept(self, sites: np.ndarray) -> np.ndarray:
        """Find the outgoing edges of the sorted ``sites`` by angular sweep, skipping any found to be ``crowded``."""
        site, candidate = self._rivals(sites)
        start, end, dist = _blocked_arcs(self._offsets(site, candidate), self.radius)
        start, end = start % _NUM_SECTORS, start % _NUM_SECTORS + (end - start)
        order = np.lexsort((start, site))
        site, candidate, start, end, dist = (
            values[order] for values in (site, candidate, start, end, dist)
        )
        is_first = run_start_mask(site)
        first = np.flatnonzero(is_first)
        last = np.flatnonzero(np.roll(is_first, -1))
        group = np.cumsum(is_first) - 1

        max_end = (
            np.maximum.accumulate(end + 2 * _NUM_SECTORS * group)
            - 2 * _NUM_SECTORS * group
        )
        prev_end = np.maximum(
            np.where(is_first, -np.inf, np.roll(max_end, 1)),
            max_end[last][group] - _NUM_SECTORS,
        )
        next_start = np.roll(start, -1)
        next_start[last] = start[first] + _NUM_SECTORS
        is_unblocked = (
            self.blocked[site] >> start.astype(np.uint64) % _NUM_SECTORS & 1 == 0
        )
        is_edge = is_unblocked & (start > prev_end - _MARGIN)
        is_certain = (
            (start > prev_end + _MARGIN)
            & (start < next_start - _MARGIN)
            & (dist < 1 - _TOLERANCE)
        )
        for ambiguous_group in np.unique(group[is_edge & ~is_certain]):
            rows = np.arange(first[ambiguous_group], last[ambiguous_group] + 1)
            edge_rows = rows[self._exactly(site[rows[0]], candidate[rows])]
            is_edge[rows] = False
            is_edge[edge_rows] = is_unblocked[edge_rows]
        return np.stack([site[is_edge], candidate[is_edge]])

    def triangulated(self, sites: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the sites' outgoing edges using a Delaunay triangulation of the points within the search radius."""
        boxes = np.tile(self.points, (2, 1))
        tags = np.zeros(self.tree.size)
        max_dist = np.full(
            self.tree.size,
            max(self.reach, _SMALLEST) if self.radius < _LARGEST else np.inf,
        )
        nearby = np.sort(
            KnnSearch(
                SpatialTree(boxes[:, sites], tags[sites]),
                boxes,
                tags,
                max_dist,
                1,
                anything,
            ).run()[0]
        )
        triangulation = Triangulation(self.points[:, nearby], len(nearby))
        for site, vertex in zip(
            sites.tolist(), np.searchsorted(nearby, sites).tolist()
        ):
            neighbours = nearby[triangulation.neighbours(vertex)]
            targets = neighbours[self._exactly(site, neighbours)]
            yield np.stack([np.full_like(targets, site), targets])


@unbounded
def empty_disc_edges(
    points: np.ndarray, wanted: np.ndarray, radius: float
) -> np.ndarray:
    """Return the alpha shape edges (4 x m) that start at ``wanted`` points; ``points`` (2 x n) must be distinct."""
    search = _EmptyDiscSearch(
        SpatialTree(np.tile(points, (2, 1)), np.zeros(points.shape[1])), radius
    )
    sites, edges = np.sort(search.tree.position[np.flatnonzero(wanted)]), [
        np.empty((2, 0), np.int64)
    ]
    if _SMALLEST < radius < _LARGEST:
        sites = sites[search.blocked[sites] != _ALL_SECTORS_MASK]
        edges += [
            search.swept(sites[start : start + _SITE_BATCH_SIZE])
            for start in range(0, len(sites), _SITE_BATCH_SIZE)
        ]
        sites = np.flatnonzero(search.crowded)
    if len(sites):
        edges += search.triangulated(sites)
    return np.concatenate(
        [search.points[:, endpoint] for endpoint in np.concatenate(edges, axis=1)]
    )
