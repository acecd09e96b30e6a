"""Task-local Delaunay neighbours and per-site Voronoi cells, using exact integer predicates."""

import math
from collections.abc import Sequence
from functools import cmp_to_key
from itertools import pairwise

import numpy as np

from quadrille.kernels.search import SpatialTree

# A point relative to a site: (dx, dy, squared distance, point index).
Offset = tuple[int, int, int, int | None]


def _scale_to_integers(values: Sequence[float]) -> tuple[list[int], int]:
    """Scale the values to exact integers and return them with the power-of-two scale factor."""
    ratios = [value.as_integer_ratio() for value in values]
    scale = max(denominator for _, denominator in ratios)
    return [
        numerator * (scale // denominator) for numerator, denominator in ratios
    ], scale


def _circumcircle_distance_bound(coordinates: Sequence[int]) -> int:
    """Return a distance beyond the circumcircle of any three points with these coordinates."""
    return 512 * (max(map(abs, coordinates)) + 1) ** 3


def _in_circle(a: Offset, b: Offset, c: Offset) -> int:
    """Return a positive value if the origin lies left of the oriented circle through a, b and c."""
    (ax, ay, a2, _), (bx, by, b2, _), (cx, cy, c2, _) = a, b, c
    return (
        a2 * (bx * cy - by * cx) + b2 * (cx * ay - cy * ax) + c2 * (ax * by - ay * bx)
    )


def spatial_ranks(points: np.ndarray) -> np.ndarray:
    """Rank the points of a 2 x n array in an order that preserves spatial locality."""
    count = points.shape[1]
    return (
        SpatialTree(np.tile(points, (2, 1)), np.zeros(count))
        .position[:count]
        .argsort()
        .argsort()
    )


class Triangulation:
    """Delaunay triangulation of the first ``count`` points, which must be distinct (Bowyer-Watson).

    A super-triangle with vertices outside all circumcircles encloses the points, so collinear points
    and hull edges need no special handling. ``apex[a][b]`` is the third vertex of the triangle to the
    left of the edge from a to b.
    """

    def __init__(self, points: np.ndarray, count: int):
        n, self.count = points.shape[1], count
        scaled, _ = _scale_to_integers(points.ravel().tolist())
        bound = _circumcircle_distance_bound(scaled)
        self.xs = [*scaled[:n], -bound, bound, 0]
        self.ys = [*scaled[n:], -bound, -bound, bound]
        self.apex = {n: {n + 1: n + 2}, n + 1: {n + 2: n}, n + 2: {n: n + 1}}
        self.recent = n
        # Random rounds of growing size keep cavities small; spatial order within a round keeps walks short.
        insertion_round = np.random.default_rng(0).geometric(0.75, count)
        for point in np.lexsort(
            (spatial_ranks(points[:, :count]), -insertion_round)
        ).tolist():
            self._insert(point)

    def _cavity(
        self, point: int
    ) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
        """Return the boundary and interior edges of the triangles whose circumcircles contain the
        point. If it coincides with a vertex, return that vertex's incident edges as the boundary.
        """
        apex, xs, ys = self.apex, self.xs, self.ys
        px, py = xs[point], ys[point]

        def get_offset(vertex: int) -> Offset:
            x, y = xs[vertex] - px, ys[vertex] - py
            return x, y, x * x + y * y, vertex

        a = get_offset(self.recent)
        b = get_offset(next(iter(apex[self.recent])))
        if a[0] * b[1] < a[1] * b[0]:
            a, b = b, a
        while True:
            c = get_offset(apex[a[3]][b[3]])
            if b[0] * c[1] < b[1] * c[0]:
                a = c
            elif c[0] * a[1] < c[1] * a[0]:
                b = c
            else:
                break
        min_dist_sq, self.recent = min(a[2:], b[2:], c[2:])
        if not min_dist_sq:
            return [(self.recent, neighbour) for neighbour in apex[self.recent]], []
        boundary = []
        interior = []
        edges = [(a, b), (b, c), (c, a)]
        while edges:
            a, b = edges.pop()
            opposite = apex[b[3]].get(a[3])
            if opposite is not None and _in_circle(b, a, c := get_offset(opposite)) > 0:
                interior.append((a[3], b[3]))
                edges += (a, c), (c, b)
            else:
                boundary.append((a[3], b[3]))
        return boundary, interior

    def _insert(self, point: int) -> None:
        apex, (boundary, interior) = self.apex, self._cavity(point)
        for a, b in interior:
            del apex[a][b], apex[b][a]
        for a, b in boundary:
            apex[a][b], apex[b][point] = point, a
        apex[point], self.recent = dict(boundary), point

    def neighbours(self, point: int) -> list[int]:
        """Return the vertices adjacent to a point, or those that would be if it were inserted."""
        adjacent = self.apex.get(point) or {
            endpoint for edge in self._cavity(point)[0] for endpoint in edge
        }
        return [vertex for vertex in adjacent if vertex < self.count]


def _compare_directions(a: Offset, b: Offset) -> int:
    return ((a[1], a[0]) < (0, 0)) - ((b[1], b[0]) < (0, 0)) or a[1] * b[0] - a[0] * b[
        1
    ]


def _find_voronoi_neighbours(
    offsets: list[Offset], clip_box: Sequence[int]
) -> list[Offset]:
    """Return the points that share a Voronoi edge with the origin, counter-clockwise from the nearest.

    Each side of ``clip_box`` is the bisector between the origin and its reflection in that side. The
    neighbours are the convex hull vertices of the points under circle inversion, found by Graham scan.
    """
    west, south, east, north = (2 * side for side in clip_box)
    reflections = [
        (x, y, x * x + y * y, None)
        for x, y in ((east, 0), (0, north), (west, 0), (0, south))
    ]
    candidates = sorted(
        offsets + reflections, key=lambda offset: (offset[2], offset[:2])
    )
    ring = candidates[:1]
    candidates.sort(key=cmp_to_key(_compare_directions))
    start = candidates.index(ring[0])
    for previous, offset in pairwise(candidates[start:] + candidates[: start + 1]):
        if _compare_directions(previous, offset):
            while len(ring) > 1 and _in_circle(ring[-2], ring[-1], offset) <= 0:
                ring.pop()
            ring.append(offset)
    return ring[:-1]


def _divide_or_inf(numerator: int, denominator: int) -> float:
    try:
        return numerator / denominator
    except OverflowError:
        return math.inf if numerator > 0 else -math.inf


def voronoi_cell(
    site: Sequence[float],
    xs: Sequence[float],
    ys: Sequence[float],
    extent: Sequence[float],
    margin: float,
) -> tuple[list[int], list[tuple[float, float]], float, float]:
    """Return a site's Voronoi neighbours and the ring, area and perimeter of its cell, clipped to
    ``extent`` expanded by ``margin``. The candidate points must include all true neighbours.
    """
    scaled, scale = _scale_to_integers([*site, margin, *extent, *xs, *ys])
    px, py, pad, west, south, east, north = scaled[:7]
    offsets = ((x - px, y - py) for x, y in zip(scaled[7:], scaled[7 + len(xs) :]))
    bound = _circumcircle_distance_bound(scaled)
    unclipped = _find_voronoi_neighbours(
        [(x, y, x * x + y * y, n) for n, (x, y) in enumerate(offsets)],
        (-bound, -bound, bound, bound),
    )
    neighbours = [offset for offset in unclipped if offset[3] is not None]
    clipped = _find_voronoi_neighbours(
        neighbours,
        (west - pad - px, south - pad - py, east + pad - px, north + pad - py),
    )

    vertices = [
        (a2 * by - b2 * ay, b2 * ax - a2 * bx, 2 * (ax * by - ay * bx))
        for (ax, ay, a2, _), (bx, by, b2, _) in pairwise(clipped[-1:] + clipped)
    ]
    area = perimeter = 0.0
    for (x, y, _, _), ((ax, ay, a), (bx, by, b)) in zip(
        clipped, pairwise(vertices + vertices[:1])
    ):
        length = math.hypot(
            _divide_or_inf(ax * b - bx * a, a * b * scale),
            _divide_or_inf(ay * b - by * a, a * b * scale),
        )
        area += length * math.hypot(x / (4 * scale), y / (4 * scale))
        perimeter += length
    ring = [
        (_divide_or_inf(x + px * w, w * scale), _divide_or_inf(y + py * w, w * scale))
        for x, y, w in vertices
    ]
    return [offset[3] for offset in neighbours], ring, area, perimeter


def find_empty_disc_neighbours(
    site: Sequence[float], xs: Sequence[float], ys: Sequence[float], radius: float
) -> list[int]:
    """Return the indices of candidates that share the boundary of an empty disc of ``radius`` with the site.

    The disc's centre must lie right of the edge from the site to the candidate, with no point on the
    shorter arc between them. The candidates must include all of the site's neighbours.
    """
    (px, py, r, *scaled), _ = _scale_to_integers([*site, radius, *xs, *ys])
    offsets = ((x - px, y - py) for x, y in zip(scaled, scaled[len(xs) :]))
    candidates = [
        (x, y, dist_sq, n)
        for n, (x, y) in enumerate(offsets)
        if (dist_sq := x * x + y * y) <= 4 * r * r
    ]

    def disc_contains(dst: Offset, point: Offset) -> bool:
        dot = point[2] - point[0] * dst[0] - point[1] * dst[1]
        cross = point[0] * dst[1] - point[1] * dst[0]
        depth = cross * abs(cross) * (4 * r * r - dst[2]) - dot * abs(dot) * dst[2]
        return depth > 0 or depth == 0 and cross < 0

    ring = _find_voronoi_neighbours(candidates, (-2 * r, -2 * r, 2 * r, 2 * r))
    triples = zip(ring[-1:] + ring, ring, ring[1:] + ring[:1])
    return [
        dst[3]
        for before, dst, after in triples
        if dst[2] < 4 * r * r
        and not (disc_contains(dst, before) or disc_contains(dst, after))
    ]
