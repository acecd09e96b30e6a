"""Brute-force reference geometry implementations that share no code with the library."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, product

import numpy as np


def distance(a, b) -> float:
    dx, dy = a[0] - b[0], a[1] - b[1]
    return math.sqrt(dx * dx + dy * dy)


def turn(a, b, c) -> Fraction:
    ax, ay, bx, by, cx, cy = map(Fraction, (*a, *b, *c))
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def sides(ring) -> list:
    return list(zip(ring, ring[1:] + ring[:1]))


def hull(points) -> list:
    """Return the non-collinear convex hull vertices, counter-clockwise from the smallest (x, y)."""
    points = sorted(set(points))
    ring = []
    for ordered_points in (points, points[::-1]):
        chain = []
        for point in ordered_points:
            while len(chain) > 1 and turn(*chain[-2:], point) <= 0:
                chain.pop()
            chain.append(point)
        ring += chain[:-1]
    return ring or points


def ring_area(ring) -> float:
    return float(sum(turn((0, 0), a, b) for a, b in sides(ring)) / 2)


def farthest(ring) -> tuple:
    """Return the farthest pair of points and their distance."""
    pairs = list(combinations(sorted(ring), 2)) or [(ring[0], ring[0])]
    a, b = min(pairs, key=lambda pair: (-distance(*pair), pair))
    return a, b, distance(a, b)


def closest_pair(points) -> tuple | None:
    """Return the closest pair of points and their distance, ignoring pairs at distance zero."""
    points, best = sorted(set(points)), (math.inf,)
    for i, a in enumerate(points):
        for j in range(i + 1, len(points)):
            if points[j][0] - a[0] > 2 * best[0]:
                break
            if distance(a, points[j]) > 0:
                best = min(best, (distance(a, points[j]), a, points[j]))
    return (*best[1:], best[0]) if len(best) > 1 else None


def ring_covers(ring, point) -> bool:
    """Return whether the point is inside or on a convex ring, which may degenerate to a segment or point."""
    return min(ring) <= point <= max(ring) and all(
        turn(a, b, point) >= 0 for a, b in sides(ring)
    )


def ring_strictly_contains(ring, point) -> bool:
    return all(turn(a, b, point) > 0 for a, b in sides(ring))


def rings_intersect(ring_a, ring_b) -> bool:
    if any(ring_covers(ring_a, point) for point in ring_b) or any(
        ring_covers(ring_b, point) for point in ring_a
    ):
        return True
    return any(
        turn(a, b, c) * turn(a, b, d) < 0 and turn(c, d, a) * turn(c, d, b) < 0
        for a, b in sides(ring_a)
        for c, d in sides(ring_b)
    )


def min_enclosing_strip_and_box(ring) -> tuple[float, float]:
    if len(ring) < 3:
        return 0.0, 0.0
    sizes = []
    for a, b in sides(ring):
        projections = [
            ((p[0] - a[0]) * (b[0] - a[0]) + (p[1] - a[1]) * (b[1] - a[1]))
            / distance(a, b)
            for p in ring
        ]
        width = float(max(turn(a, b, p) for p in ring)) / distance(a, b)
        sizes.append((width, width * (max(projections) - min(projections))))
    return tuple(map(min, zip(*sizes)))


def enclosing_radius(ring) -> float:
    """Return the minimum enclosing circle's radius: the largest required by any pair or acute triangle."""
    radii = [farthest(ring)[2] / 2]
    for a, b, c in combinations(ring, 3):
        short, middle, long = sorted((distance(a, b), distance(b, c), distance(c, a)))
        if long * long < short * short + middle * middle:
            radii.append(short * middle * long / (2 * abs(float(turn(a, b, c)))))
    return max(radii)


class DisjointSets:
    """Union-find structure whose roots are the smallest member of each set."""

    def __init__(self):
        self.parent = {}

    def find(self, item):
        while (parent := self.parent.setdefault(item, item)) != item:
            self.parent[item] = item = self.parent[parent]
        return item

    def unite(self, a, b) -> bool:
        a, b = sorted((self.find(a), self.find(b)))
        self.parent[b] = a
        return a != b


def rasterize(boxes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the grid lines formed by the box edges plus a margin, and each cell's coverage count."""
    boxes = np.array(boxes, float)
    xs, ys = (
        np.unique([*v.ravel(), -1e200, 1e200]) for v in (boxes[:, ::2], boxes[:, 1::2])
    )
    depth = np.zeros((len(xs) - 1, len(ys) - 1), np.int16)
    for box in boxes:
        depth[
            slice(*xs.searchsorted(box[::2])), slice(*ys.searchsorted(box[1::2]))
        ] += 1
    return xs, ys, depth


def area_and_perimeter(boxes) -> tuple[float, float]:
    xs, ys, depth = rasterize(boxes)
    mask = depth > 0
    widths = np.diff(xs)
    heights = np.diff(ys)
    perimeter = (mask[1:] != mask[:-1]).sum(axis=0) @ heights + (
        mask[:, 1:] != mask[:, :-1]
    ).sum(axis=1) @ widths
    return float(
        sum(width * heights[column].sum() for width, column in zip(widths, mask))
    ), float(perimeter)


def outline_corners(boxes) -> list[tuple]:
    """Return x, y and the number of covered quadrants for each corner of the union."""
    xs, ys, depth = rasterize(boxes)
    mask = (depth > 0).astype(int)
    count = mask[1:, 1:] + mask[:-1, 1:] + mask[:-1, :-1] + mask[1:, :-1]
    corner_indices = np.argwhere(
        (count % 2 == 1) | (count == 2) & (mask[1:, 1:] == mask[:-1, :-1])
    )
    return [(xs[i + 1], ys[j + 1], count[i, j]) for i, j in corner_indices]


def regions(mask: np.ndarray) -> list[list[tuple]]:
    """Return a raster's 4-connected components in sorted order, as runs of (column, start, end)."""
    sets, previous_runs = DisjointSets(), []
    for i, column in enumerate(mask):
        changes = np.flatnonzero(np.diff(column, prepend=False, append=False))
        runs = [(i, *run) for run in changes.reshape(-1, 2).tolist()]
        for run in runs:
            sets.find(run)
            for previous in previous_runs:
                if max(run[1], previous[1]) < min(run[2], previous[2]):
                    sets.unite(run, previous)
        previous_runs = runs
    components = defaultdict(list)
    for run in sorted(sets.parent):
        components[sets.find(run)].append(run)
    return list(components.values())


def find_holes(boxes) -> list[tuple]:
    xs, ys, depth = rasterize(boxes)
    return [
        (
            xs[runs[0][0]],
            ys[runs[0][1]],
            xs[runs[-1][0] + 1] - xs[runs[0][0]],
            ys[max(run[2] for run in runs)] - ys[min(run[1] for run in runs)],
            sum(
                (xs[i + 1] - xs[i]) * (ys[top] - ys[bottom]) for i, bottom, top in runs
            ),
        )
        for runs in regions(depth == 0)[1:]
    ]


def polygons(boxes) -> list[tuple]:
    """Return the union's polygons as one row per polygon, ring and vertex."""
    xs, ys, depth = rasterize(boxes)
    rows = []
    for runs in regions(depth > 0):
        i_offset, j_offset = runs[0][0] - 1, min(run[1] for run in runs) - 1
        ring_ids = np.zeros(
            (runs[-1][0] + 2 - i_offset, max(run[2] for run in runs) + 1 - j_offset),
            int,
        )
        for i, bottom, top in runs:
            ring_ids[i - i_offset, bottom - j_offset : top - j_offset] = -1
        for ring_id, outside_runs in enumerate(regions(ring_ids == 0)):
            for i, bottom, top in outside_runs:
                ring_ids[i, bottom:top] = ring_id
        ring_edges = defaultdict(dict)
        for normal, (a, b) in zip(
            ((0, -1), (1, 0), (0, 1), (-1, 0)), sides([(0, 0), (1, 0), (1, 1), (0, 1)])
        ):
            adjacent_ids = np.roll(ring_ids, np.negative(normal), (0, 1))
            for i, j in np.argwhere((ring_ids < 0) & (adjacent_ids >= 0)).tolist():
                ring_edges[int(adjacent_ids[i, j])][i + a[0], j + a[1]] = (
                    i + b[0],
                    j + b[1],
                )
        for ring_id, successors in ring_edges.items():
            path = [min(successors)]
            while successors[path[-1]] != path[0]:
                path.append(successors[path[-1]])
            corners = [
                p
                for n, (p, q) in enumerate(sides(path))
                if path[n - 1][0] != q[0] and path[n - 1][1] != q[1]
            ]
            key = (xs[runs[0][0]], ys[runs[0][1]])
            rows += [
                (*key, ring_id, pos, xs[i + i_offset], ys[j + j_offset])
                for pos, (i, j) in enumerate(corners, 1)
            ]
    return rows


def spanning_tree(sites) -> list[tuple]:
    """Return the minimum spanning tree of (id, x, y) rows using Kruskal's algorithm."""
    edges = sorted(
        (distance(a[1:], b[1:]), a[0], b[0]) for a, b in combinations(sorted(sites), 2)
    )
    sets = DisjointSets()
    return [(a, b, dist) for dist, a, b in edges if sets.unite(a, b)]


def quadtree(points, capacity: int) -> list[tuple]:
    def subdivide(x, y, side, cell_points):
        cell_points = [
            p for p in cell_points if x <= p[0] < x + side and y <= p[1] < y + side
        ]
        if len(cell_points) <= capacity or side == 1:
            return (
                [(float(x), float(y), float(side), len(cell_points))]
                if cell_points
                else []
            )
        half = side // 2
        return [
            leaf
            for dx in (0, half)
            for dy in (0, half)
            for leaf in subdivide(x + dx, y + dy, half, cell_points)
        ]

    radius = 1
    while not all(-radius <= value < radius for point in points for value in point):
        radius *= 2
    return subdivide(-radius, -radius, 2 * radius, points)


def clip_segment(a, b, box) -> tuple[Fraction, Fraction] | None:
    """Return the parameter interval over which segment a-b is strictly inside the box, if any."""
    t_enter, t_exit = Fraction(0), Fraction(1)
    for start, end, low, high in zip(a, b, box[:2], box[2:]):
        if max(start, end) <= low or min(start, end) >= high:
            return None
        if start != end:
            t_values = [
                (Fraction(side) - Fraction(start)) / (Fraction(end) - Fraction(start))
                for side in (low, high)
            ]
            t_enter = max(t_enter, min(t_values))
            t_exit = min(t_exit, max(t_values))
    return (t_enter, t_exit) if t_enter < t_exit else None


def point_segment_distance(p, a, b) -> float:
    """Return the distance from p to the segment a-b."""
    dx, dy = b[0] - a[0], b[1] - a[1]
    t = min(
        max(((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / (dx * dx + dy * dy or 1), 0), 1
    )
    return math.hypot(p[0] - a[0] - t * dx, p[1] - a[1] - t * dy)


def douglas_peucker(line, tolerance: float) -> list[int]:
    """Return the 1-based positions of the points retained by line simplification."""
    max_dist, neg_idx = max(
        ((point_segment_distance(p, line[0], line[-1]), -n) for n, p in enumerate(line))
    )
    if max_dist <= tolerance:
        return [1, len(line)]
    return douglas_peucker(line[: 1 - neg_idx], tolerance) + [
        pos - neg_idx for pos in douglas_peucker(line[-neg_idx:], tolerance)[1:]
    ]


def conflation(rows, threshold: float = 0.8) -> list[tuple]:
    """Deduplicate (id, xmin, ymin, xmax, ymax) rows by intersection over union.

    Return each distinct row with a retained flag, its representative's id and its occurrence count.
    """

    def is_match(a, b) -> bool:
        overlap_area = max(min(a[2], b[2]) - max(a[0], b[0]), 0) * max(
            min(a[3], b[3]) - max(a[1], b[1]), 0
        )
        union_area = (
            (a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - overlap_area
        )
        return union_area > 0 and overlap_area / union_area >= threshold

    retained, result = [], []
    for feature, count in sorted(Counter(rows).items()):
        representative = next(
            (other for other in retained if is_match(feature[1:], other[1:])), feature
        )
        if representative is feature:
            retained.append(feature)
        result.append((*feature, representative is feature, representative[0], count))
    return result


def _clip_voronoi_cell(box, site, others) -> list[tuple]:
    """Clip a box to the site's Voronoi cell by removing the area closer to any other site."""
    ring = [(box[0], box[1]), (box[2], box[1]), (box[2], box[3]), (box[0], box[3])]
    for other in others:
        diffs = [_squared_distance_difference(corner, site, other) for corner in ring]
        clipped = []
        for a, b, diff_a, diff_b in zip(
            ring, ring[1:] + ring[:1], diffs, diffs[1:] + diffs[:1]
        ):
            if diff_a >= 0:
                clipped.append(a)
            if min(diff_a, diff_b) < 0 < max(diff_a, diff_b):
                clipped.append(
                    tuple(
                        u + (v - u) * diff_a / (diff_a - diff_b) for u, v in zip(a, b)
                    )
                )
        ring = clipped
    return ring


def _squared_distance_difference(point, site, other) -> Fraction:
    return sum((s - o) * (2 * p - s - o) for p, s, o in zip(point, site, other))


def voronoi(sites, margin: int) -> list[tuple]:
    """Return each Voronoi cell's minimum id, site count, neighbours, area and perimeter for (id, x, y) rows."""
    ids = defaultdict(list)
    for site_id, x, y in sites:
        ids[Fraction(x), Fraction(y)].append(site_id)
    xs = [x for x, _ in ids]
    ys = [y for _, y in ids]
    result = []
    for site, site_ids in ids.items():
        others = sorted(ids.keys() - {site}, key=lambda other: math.dist(site, other))
        extent = (
            10 * (max(map(abs, xs + ys)) + 1) * max(v.denominator for v in xs + ys)
        ) ** 4
        full_cell = _clip_voronoi_cell((-extent, -extent, extent, extent), site, others)
        others = [
            other
            for other in others
            if sum(
                _squared_distance_difference(corner, site, other) == 0
                for corner in full_cell
            )
            > 1
        ]
        ring = _clip_voronoi_cell(
            (min(xs) - margin, min(ys) - margin, max(xs) + margin, max(ys) + margin),
            site,
            others,
        )
        edges = list(zip(ring, ring[1:] + ring[:1]))
        area = float(sum(turn(site, a, b) for a, b in edges) / 2)
        perimeter = sum(math.hypot(a[0] - b[0], a[1] - b[1]) for a, b in edges)
        result.append(
            (
                min(site_ids),
                len(site_ids),
                sorted(min(ids[other]) for other in others),
                area,
                perimeter,
            )
        )
    return result


def is_on_segment(point, a, b) -> bool:
    return min(a, b) <= point <= max(a, b) and turn(a, b, point) == 0


def segment_contact(a, b, c, d) -> tuple | None:
    """Return the intersection type and smallest shared point of segments a-b and c-d, if any."""
    if max(a, b) < min(c, d) or max(c, d) < min(a, b):
        return None
    if shared := {p for p in (a, b) if is_on_segment(p, c, d)} | {
        p for p in (c, d) if is_on_segment(p, a, b)
    }:
        return ("overlap" if len(shared) > 1 else "touch", *min(shared))
    if turn(a, b, c) * turn(a, b, d) < 0 and turn(c, d, a) * turn(c, d, b) < 0:
        t = turn(c, d, a) / (turn(c, d, a) - turn(c, d, b))
        return (
            "cross",
            *(
                float(Fraction(p) + t * (Fraction(q) - Fraction(p)))
                for p, q in zip(a, b)
            ),
        )
    return None


def polygon_relation(rings, point) -> str | None:
    """Classify a point as 'inside', 'border' or None (outside) by casting a ray north."""
    edges = [sorted(edge) for ring in rings for edge in sides(ring)]
    edges = [(a, b) for a, b in edges if a[0] <= point[0] <= b[0]]
    if any(is_on_segment(point, *edge) for edge in edges):
        return "border"
    return (
        "inside"
        if sum(point[0] < b[0] and turn(a, b, point) < 0 for a, b in edges) % 2
        else None
    )


def frechet(line_a, line_b) -> float:
    cost = defaultdict(lambda: math.inf, {(-1, -1): 0.0})
    for (i, a), (j, b) in product(enumerate(line_a), enumerate(line_b)):
        cost[i, j] = max(
            distance(a, b), min(cost[i - 1, j], cost[i, j - 1], cost[i - 1, j - 1])
        )
    return cost[len(line_a) - 1, len(line_b) - 1]


def dijkstra(graph: dict, source) -> dict:
    """Return shortest-path costs from ``source``. ``graph`` maps each node to its neighbours and edge costs."""
    settled, frontier = {}, {source: 0}
    while frontier:
        node = min(frontier, key=frontier.get)
        settled[node] = frontier.pop(node)
        for neighbour, cost in graph[node].items():
            if neighbour not in settled:
                frontier[neighbour] = min(
                    frontier.get(neighbour, math.inf), settled[node] + cost
                )
    return settled


def box_paths(boxes) -> list[tuple]:
    boxes = sorted(set(boxes))
    bounds = np.array(boxes)
    centres = [((box[0] + box[2]) / 2, (box[1] + box[3]) / 2) for box in boxes]
    adjacency = [
        np.flatnonzero(
            (bounds[:, :2] <= box[2:]).all(1) & (bounds[:, 2:] >= box[:2]).all(1)
        )
        for box in boxes
    ]
    lengths = [
        {j: distance(centres[i], centres[j]) for j in neighbours.tolist()}
        for i, neighbours in enumerate(adjacency)
    ]
    unit_costs = [dict.fromkeys(neighbours, 1) for neighbours in lengths]
    paths = {}
    for origin, box in enumerate(boxes):
        if origin not in paths:
            hops = dijkstra(unit_costs, origin)
            paths |= {
                n: (*boxes[n], *box[:2], float(cost), hops[n])
                for n, cost in dijkstra(lengths, origin).items()
            }
    return list(paths.values())


def largest_empty_rect(region, obstacles) -> tuple:
    """Find the largest empty rectangle by checking every obstacle gap for each pair of west and east edges."""
    west, south, east, north = region
    in_region = [
        o
        for o in obstacles
        if max(o[0], west) < min(o[2], east) and max(o[1], south) < min(o[3], north)
    ]
    in_region.sort(key=lambda box: box[1])
    best = (math.inf,)
    for left, right in product(
        {west, *(o[2] for o in in_region)}, {east, *(o[0] for o in in_region)}
    ):
        gap_start = south
        in_strip = [o for o in in_region if o[0] < right and o[2] > left]
        for _, bottom, _, top in [*in_strip, (west, north, east, north)]:
            if bottom > gap_start and right > left:
                best = min(
                    best,
                    (
                        -(right - left) * (bottom - gap_start),
                        left,
                        gap_start,
                        right,
                        bottom,
                    ),
                )
            gap_start = max(gap_start, top)
    return (*best[1:], -best[0]) if best[1:] else (None, None, None, None, 0.0)


def best_window(points, side: float) -> tuple:
    (x, y), best = np.transpose(points), (0,)
    for west in set(x):
        in_strip = (x >= west) & (x - west < side)
        for south in set(y[in_strip]):
            in_window = in_strip & (y >= south) & (y - south < side)
            best = min(
                best,
                (
                    -in_window.sum(),
                    x[in_window].min(),
                    south,
                    x[in_window].max(),
                    y[in_window].max(),
                ),
            )
    return (-best[0], *best[1:])


def alpha_edges(points, radius: float) -> list[tuple]:
    """Return the directed edges of the alpha shape.

    A third point excludes an edge depending on whether the circumcentre of all three lies before
    or beyond the centre of the edge's ``radius`` circle along its perpendicular bisector.
    """
    points = sorted(set(points))
    coords, edges = np.array(points), []

    def excludes_edge(a, b, p) -> bool:
        ab, ap, bp = (
            sum((Fraction(u) - Fraction(v)) ** 2 for u, v in zip(*pair))
            for pair in ((a, b), (a, p), (b, p))
        )
        if not (cross := turn(a, b, p)):
            return ap + bp < ab
        # Both offsets are signed squared distances from a-b to a circle's centre, positive to the right.
        circumcentre_offset = (ab * ap * bp / (4 * cross**2) - ab / 4) * (
            1 if (ap + bp < ab) == (cross > 0) else -1
        )
        target_offset = Fraction(radius) ** 2 - ab / 4
        return (
            circumcentre_offset >= target_offset
            if cross > 0
            else circumcentre_offset < target_offset
        )

    for a in points:
        nearby = [
            points[n]
            for n in np.flatnonzero(np.hypot(*(coords - a).T) <= 2.001 * radius)
            if points[n] != a
        ]
        offsets = np.reshape(nearby, (-1, 2)) @ (1, 1j) - complex(*a)
        for b, offset in zip(nearby, offsets):
            if (
                sum((Fraction(u) - Fraction(v)) ** 2 for u, v in zip(a, b))
                < 4 * Fraction(radius) ** 2
            ):
                centre = (
                    offset / 2
                    - 1j
                    * offset
                    / abs(offset)
                    * max(radius**2 - abs(offset) ** 2 / 4, 0) ** 0.5
                )
                relative_dists = np.abs(offsets - centre) / radius
                candidates = (
                    nearby[n]
                    for n in np.flatnonzero(relative_dists < 1.001)
                    if nearby[n] != b
                )
                if relative_dists.min() > 0.999 and not any(
                    excludes_edge(a, b, p) for p in candidates
                ):
                    edges.append((*a, *b))
    return edges
