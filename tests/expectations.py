"""Expected results for the built-in analyses.

Most analyses have reference SQL stored alongside them. The rest are computed here by brute force
or, when more than one result is valid, checked against their documented guarantees.
"""

import inspect
import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from quadrille.queries import (
    density,
    files,
    hulls,
    joins,
    get_reference_sql,
    proximity,
    unions,
    updates,
)
from tests import brute_force as brute
from tests.support import Plain, assert_same_rows, collect_tuples

ANALYSES = {
    name: function
    for module in (files, joins, unions, hulls, proximity, density, updates)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_XY_LINES_SQL = "SELECT xmin, ymin FROM boxes WHERE source = 'xy_lines'"
_SOLID_RECTS_SQL = "SELECT xmin, ymin, xmax, ymax FROM solid_rects"


def _group_by_key(rows) -> dict:
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(tuple(values))
    return groups


def _tracks(data: Plain) -> dict:
    return _group_by_key(
        data.rows("SELECT device_id, x, y FROM points WHERE device_id IS NOT NULL")
    )


def expected_trips(data: Plain) -> list[list[tuple]]:
    """Return each trip as a list of (device, timestamp, location) tuples."""
    fixes = data.rows(
        "SELECT device_id, seen_at, min((x, y)) FROM points "
        "WHERE device_id IS NOT NULL AND seen_at IS NOT NULL GROUP BY ALL ORDER BY ALL"
    )
    trips = [fixes[:1]]
    for a, b in pairwise(fixes):
        if (
            a[0] != b[0]
            or (b[1] - a[1]).total_seconds() > 300
            or brute.distance(a[2], b[2]) > 1000
        ):
            trips.append([])
        trips[-1].append(b)
    return [trip for trip in trips if len(trip) > 1]


def _device_hulls(data: Plain) -> list[tuple]:
    return sorted(
        (device, brute.hull(points)) for device, points in _tracks(data).items()
    )


def _rects_by_union_group(data: Plain) -> dict:
    """Group rectangles by connected component, keyed by the component's smallest (x, y) corner."""
    boxes = sorted(data.rows(_SOLID_RECTS_SQL))
    bounds = np.array(boxes)
    sets = brute.DisjointSets()
    for i, box in enumerate(boxes):
        for j in np.flatnonzero(
            (bounds[:, :2] <= box[2:]).all(axis=1)
            & (bounds[:, 2:] >= box[:2]).all(axis=1)
        ):
            sets.unite(i, j)
    return _group_by_key((boxes[sets.find(i)][:2], *box) for i, box in enumerate(boxes))


def _corners(boxes) -> list[tuple]:
    return [(x, y) for box in boxes for x in box[::2] for y in box[1::2]]


def _compress_gaps(values, max_gap: float) -> np.ndarray:
    """Shift values so that no gap exceeds ``max_gap``, to avoid losing floating-point precision."""
    distinct, index = np.unique(values, return_inverse=True)
    return np.minimum(np.diff(distinct, prepend=distinct[0]), max_gap).cumsum()[index]


def _pair_lines(pair) -> list[tuple]:
    return [(1, *pair[0], pair[2]), (2, *pair[1], pair[2])] if pair and pair[2] else []


class Computed:
    """Compute the expected rows for analyses that have exactly one correct result."""

    def __init__(self, data: Plain):
        self.data = data

    def join_auto_mode_job(self):
        for table, mode, job in (
            ("point_lines", "points", "point"),
            ("rect_lines", "rectangles", "rect"),
        ):
            yield from (
                (table, mode, row[1], row[2])
                for row in self.data.run(get_reference_sql(f"{job}_join_job"))[1]
            )

    def convex_hull_job(self):
        return [
            (pos, *point)
            for pos, point in enumerate(
                sorted(brute.hull(self.data.rows(_XY_LINES_SQL))), 1
            )
        ]

    def closest_pair_job(self):
        return _pair_lines(brute.closest_pair(self.data.rows(_XY_LINES_SQL)))

    def farthest_pair_job(self):
        ring = brute.hull(self.data.rows(_XY_LINES_SQL))
        return _pair_lines(ring and brute.farthest(ring))

    def range_selection_profile(self):
        points = self.data.rows(
            "SELECT x, y FROM points WHERE x > -400000 AND x < 150 AND y > -200 AND y < 600000"
        )
        ring = brute.hull(points)
        distances = (
            (brute.closest_pair(points)[2], brute.farthest(ring)[2])
            if len(ring) > 1
            else (None, None)
        )
        return [
            (
                len(points),
                len(set(points)),
                len(ring),
                brute.ring_area(ring),
                *distances,
            )
        ]

    def union_group_measures(self):
        for key, boxes in _rects_by_union_group(self.data).items():
            yield (
                *key,
                len(boxes),
                *np.ptp(_corners(boxes), axis=0),
                *brute.area_and_perimeter(boxes),
            )

    def union_polygons(self):
        return [
            row
            for boxes in _rects_by_union_group(self.data).values()
            for row in brute.polygons(boxes)
        ]

    def sites_in_union_polygons(self):
        sites = self.data.rows("SELECT site_id, x, y FROM places")
        for key, vertices in _group_by_key(
            (row[:2], row[2], *row[4:]) for row in self.union_polygons()
        ).items():
            rings = list(_group_by_key(vertices).values())
            max_vertex = max(rings[0])
            for site_id, *point in sites:
                if key <= tuple(point) <= max_vertex and (
                    relation := brute.polygon_relation(rings, tuple(point))
                ):
                    yield (site_id, *key, relation)

    def union_gaps(self):
        boxes = self.data.rows(_SOLID_RECTS_SQL)
        return boxes and brute.find_holes(boxes)

    def union_group_hulls(self):
        for key, boxes in _rects_by_union_group(self.data).items():
            ring = brute.hull(_corners(boxes))
            yield (*key, len(ring), brute.ring_area(ring), brute.farthest(ring)[2])

    def device_hull_rings(self):
        return [
            (device, pos, *p)
            for device, ring in _device_hulls(self.data)
            for pos, p in enumerate(ring, 1)
        ]

    def window_hull_measures(self):
        for wid, points in _group_by_key(
            self.data.rows("SELECT DISTINCT wid, x, y FROM window_points")
        ).items():
            ring = brute.hull(points)
            yield wid, len(points), len(ring), brute.ring_area(ring), sum(
                brute.distance(*s) for s in brute.sides(ring)
            )

    def device_farthest_pair(self):
        for device, ring in _device_hulls(self.data):
            a, b, dist = brute.farthest(ring)
            if a != b:
                yield (device, *a, *b, dist)

    def device_enclosing_shapes(self):
        for device, ring in _device_hulls(self.data):
            yield (
                device,
                *brute.min_enclosing_strip_and_box(ring),
                brute.enclosing_radius(ring),
            )

    def device_footprints(self):
        for device, points in _tracks(self.data).items():
            exact_hull = [tuple(map(Fraction, point)) for point in brute.hull(points)]
            hull_area = brute.ring_area(
                brute.hull(
                    _corners((x - 10, y - 10, x + 10, y + 10) for x, y in exact_hull)
                )
            )
            xs, ys = (_compress_gaps(values, 40) for values in zip(*set(points)))
            union_area = brute.area_and_perimeter(
                np.transpose([xs - 10, ys - 10, xs + 10, ys + 10])
            )[0]
            yield device, union_area, hull_area, union_area / hull_area

    def sites_in_device_hulls(self):
        sites = self.data.rows("SELECT site_id, land_use, x, y FROM places")
        for device, ring in _device_hulls(self.data):
            min_vertex, max_vertex = min(ring), max(ring)
            for site in sites:
                if min_vertex < site[2:] < max_vertex and brute.ring_strictly_contains(
                    ring, site[2:]
                ):
                    yield (device, *site[:2])

    def device_hull_overlaps(self):
        for (a, ring_a), (b, ring_b) in combinations(_device_hulls(self.data), 2):
            if (
                ring_a[0] <= max(ring_b)
                and ring_b[0] <= max(ring_a)
                and brute.rings_intersect(ring_a, ring_b)
            ):
                contains = all(brute.ring_covers(ring_a, p) for p in ring_b)
                within = all(brute.ring_covers(ring_b, p) for p in ring_a)
                yield a, b, ("meets", "within", "contains", "equal")[
                    2 * contains + within
                ]

    def hull_peeling(self):
        for device, points in _tracks(self.data).items():
            remaining = set(points)
            for layer in range(1, 6):
                if ring := brute.hull(remaining):
                    remaining -= set(ring)
                    yield device, layer, len(ring), brute.ring_area(ring), len(
                        remaining
                    )

    def stream_device_hulls(self):
        for device, points in _tracks(self.data).items():
            ring = brute.hull(points)
            yield device, len(points), len(ring), brute.ring_area(ring), brute.farthest(
                ring
            )[2]

    def rect_conflation(self):
        return brute.conflation(
            self.data.rows("SELECT rect_id, xmin, ymin, xmax, ymax FROM solid_rects")
        )

    def site_voronoi_cells(self):
        return brute.voronoi(self.data.rows("SELECT site_id, x, y FROM places"), 1000)

    def site_spanning_tree(self):
        return brute.spanning_tree(self.data.rows("SELECT site_id, x, y FROM places"))

    def quadtree_cells(self):
        return brute.quadtree(self.data.rows("SELECT x, y FROM points"), 256)

    def union_group_paths(self):
        return brute.box_paths(
            self.data.rows("SELECT xmin, ymin, xmax, ymax FROM rects")
        )

    def largest_empty_rects(self):
        districts_sql = (
            "SELECT name, xmin, ymin, xmax, ymax FROM boxes WHERE source = 'districts'"
        )
        obstacles = self.data.rows(_SOLID_RECTS_SQL)
        return [
            (name, *brute.largest_empty_rect(box, obstacles))
            for name, *box in self.data.rows(districts_sql)
        ]

    def concave_outline(self):
        return brute.alpha_edges(self.data.rows("SELECT x, y FROM points"), 50)

    def track_window_crossings(self):
        fixes = self.data.rows(
            "SELECT device_id, seen_at, min([x, y]) FROM points "
            "WHERE device_id IS NOT NULL AND seen_at IS NOT NULL GROUP BY ALL ORDER BY ALL"
        )
        windows = self.data.rows("FROM windows")
        crossings = defaultdict(list)
        for (device, start_ts, a), (next_device, end_ts, b) in pairwise(fixes):
            if (
                device != next_device
                or a == b
                or (end_ts - start_ts).total_seconds() > 300
                or brute.distance(a, b) > 1000
            ):
                continue
            parts_by_window = defaultdict(list)
            for wid, *box in windows:
                if interval := brute.clip_segment(a, b, box):
                    parts_by_window[wid].append(
                        (
                            *interval,
                            any(brute.clip_segment(end, end, box) for end in (a, b)),
                        )
                    )
            for wid, parts in parts_by_window.items():
                intervals = pairwise(sorted({t for part in parts for t in part[:2]}))
                coverage = sum(
                    high - low
                    for low, high in intervals
                    if any(p[0] <= low and high <= p[1] for p in parts)
                )
                crossings[wid].append(
                    (
                        device,
                        not any(part[2] for part in parts),
                        coverage * brute.distance(a, b),
                    )
                )
        grouped = ((wid, *zip(*segments)) for wid, segments in crossings.items())
        return [
            (wid, len(ids), len(set(ids)), sum(passes), sum(lengths))
            for wid, ids, passes, lengths in grouped
        ]


def assert_approximate_hull(
    ring: list[tuple], points: list[tuple], relative_error: float
) -> None:
    assert (
        set(ring) <= set(points)
        and ring == brute.hull(ring)
        and bool(ring) == bool(points)
    )
    if len(ring) > 1:
        p = np.array(points)[:, None] @ (1, 1j)
        a, b = (np.array(endpoints) @ (1, 1j) for endpoints in zip(*brute.sides(ring)))
        edge_coords = (p - a) / (b - a)
        distances = np.abs(
            (edge_coords - np.clip(edge_coords.real, 0, 1)) * (b - a)
        ).min(axis=1)
        assert (
            distances[(edge_coords.imag < 0).any(axis=1)].max(initial=0)
            <= relative_error * brute.farthest(ring)[2]
        )


def assert_same_contacts(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows ending in (contact type, x, y) match, with a one-micrometre tolerance for crossings."""
    for row, expected_row in zip(sorted(actual), sorted(expected), strict=True):
        assert row[:-2] == expected_row[:-2] and brute.distance(
            row[-2:], expected_row[-2:]
        ) <= 1e-6 * (row[-3] == "cross")


def assert_good_centres(rows: list[tuple], points: list[tuple], k: int) -> None:
    assert [row[0] for row in sorted(rows, key=lambda row: row[1:3])] == list(
        range(1, min(k, len(set(points))) + 1)
    )
    if not points:
        return
    rows, coords = sorted(rows), np.array(sorted(points))
    sq_errors = np.square(coords[:, None] - [row[1:3] for row in rows]).sum(axis=2)
    nearest = sq_errors.argmin(axis=1)
    centroid_sse = 0.0
    for i, (*_, count, sse) in enumerate(rows):
        assert count == (nearest == i).sum() > 0
        assert sse == pytest.approx(sq_errors[nearest == i, i].sum())
        centroid_sse += count * coords[nearest == i].var(axis=0).sum()
    seed_sq_errors = np.full(len(coords), np.inf)
    for _ in rows:
        seed_sq_errors = np.minimum(
            seed_sq_errors,
            np.square(coords - coords[seed_sq_errors.argmax()]).sum(axis=1),
        )
    total_sse = sq_errors.min(axis=1).sum()
    assert centroid_sse >= 0.99 * total_sse and total_sse <= seed_sq_errors.sum()


def assert_evenly_thinned(
    rows: list[tuple], points: list[tuple], spacing: float
) -> None:
    """Assert that markers are over ``spacing`` apart and each point is assigned to the nearest one in that range."""
    counts = Counter(points)
    markers = sorted(row[:2] for row in rows)
    assignments = defaultdict(list)
    assert set(markers) <= set(counts)
    marker_coords = np.array(markers)
    for point, count in counts.items():
        with np.errstate(over="ignore"):
            distances = np.sqrt(np.square(marker_coords - point).sum(axis=1))
        nearest = markers[distances.argmin()]
        n_in_range = (distances <= spacing).sum()
        assert n_in_range == 1 if nearest == point else n_in_range > 0
        assignments[nearest].append((count, float(distances.min())))
    expected = [
        (*marker, sum(n for n, _ in group), len(group), max(dist for _, dist in group))
        for marker, group in assignments.items()
    ]
    assert_same_rows(rows, expected)


class Promised:
    """Assertions for results that must be correct within a stated tolerance."""

    def __init__(self, data: Plain):
        self.data = data

    def spaced_markers(self, rows):
        assert_evenly_thinned(rows, self.data.rows("SELECT x, y FROM points"), 50)

    def approx_hull(self, rows):
        assert [row[0] for row in sorted(rows)] == list(
            range(1, len(rows) + 1)
        ) and len(rows) <= 200
        assert_approximate_hull(
            [row[1:] for row in sorted(rows)], self.data.rows(_XY_LINES_SQL), 0.001
        )

    def approx_window_counts(self, rows):
        assert_same_rows(
            [row[:5] for row in rows], self.data.rows("SELECT DISTINCT * FROM windows")
        )
        points = np.array(self.data.rows("SELECT x, y FROM points")).reshape(-1, 2)
        for _, *box, estimate in rows:
            border_dist = np.minimum(points - box[:2], box[2:] - points).min(axis=1)
            assert (border_dist > 20).sum() <= estimate <= (border_dist >= -20).sum()

    def approx_union_area(self, rows):
        layers = _group_by_key(
            self.data.rows(
                "SELECT layer, xmin, ymin, xmax, ymax FROM solid_rects WHERE layer NOT NULL"
            )
        )
        exact = [
            (layer, len(boxes), brute.area_and_perimeter(boxes)[0])
            for layer, boxes in layers.items()
        ]
        assert_same_rows(rows, exact, tolerance=0.019)

    def approx_district_distincts(self, rows):
        exact = self.data.rows(
            "SELECT district, count(*), count(DISTINCT device_id), count(DISTINCT (x, y)) "
            "FROM district_points GROUP BY district"
        )
        for actual, expected in zip(sorted(rows), sorted(exact), strict=True):
            assert actual[:2] == expected[:2]
            assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)

    def approx_spacing_quantiles(self, rows):
        spacings = np.array(
            [
                row[-1]
                for row in self.data.run(get_reference_sql("nearest_neighbours"))[1]
            ]
        )
        assert [pct for pct, _ in sorted(rows)] == (
            [5, 25, 50, 75, 95] if len(spacings) > 1 else []
        )
        for pct, estimate in rows:
            assert 100 * (spacings < estimate).mean() <= pct + 1
            assert 100 * (spacings <= estimate).mean() >= pct - 1

    def device_trips(self, rows):
        for row, trip in zip(sorted(rows), expected_trips(self.data), strict=True):
            line, retained_positions = [fix[2] for fix in trip], row[5]
            assert row[:4] == (*trip[0][:2], trip[-1][1], len(trip))
            assert row[4] == pytest.approx(
                sum(brute.distance(a, b) for a, b in pairwise(line))
            )
            assert retained_positions == sorted({1, *retained_positions, len(trip)})
            assert all(
                brute.point_segment_distance(p, line[a - 1], line[b - 1]) <= 10
                for a, b in pairwise(retained_positions)
                for p in line[a:b]
            )
            assert retained_positions == brute.douglas_peucker(line, 10)

    def track_intersections(self, rows):
        segments = [
            (*a, b[2])
            for trip in expected_trips(self.data)
            for a, b in pairwise(trip)
            if a[2] != b[2]
        ]
        contacts = (
            (a, b, brute.segment_contact(*a[2:], *b[2:]))
            for a, b in combinations(segments, 2)
            if a[0] < b[0]
        )
        assert_same_contacts(
            rows, [(*a[:2], *b[:2], *contact) for a, b, contact in contacts if contact]
        )

    def kmeans_centres(self, rows):
        assert_good_centres(rows, self.data.rows("SELECT x, y FROM points"), 16)

    def land_use_classifier(self, rows):
        sites = self.data.rows("SELECT site_id, land_use, x, y FROM places")
        assert_same_rows([row[:2] for row in rows], [site[:2] for site in sites])
        labelled = [site for site in sites if site[1] is not None]
        for site_id, _, predicted in rows:
            assert predicted in (
                {site[1] for site in labelled if site[0] != site_id} or {None}
            )
        baseline_correct = 0
        for site in labelled:
            neighbours = (
                (brute.distance(site[2:], other[2:]), *other[:2])
                for other in labelled
                if other != site
            )
            baseline_correct += (
                min(neighbours, default=(math.inf, 0, None))[2] == site[1]
            )
        assert sum(
            label == predicted for _, label, predicted in rows if label
        ) >= baseline_correct - 0.05 * len(labelled)


def assert_correct_result(name: str, result, data: Plain) -> None:
    """Assert that an Arrow table is a correct result for the named analysis."""
    rows = collect_tuples(result)
    if hasattr(Promised, name):
        getattr(Promised(data), name)(rows)
    elif hasattr(Computed, name):
        assert_same_rows(rows, getattr(Computed(data), name)())
    else:
        columns, expected = data.run(get_reference_sql(name))
        assert result.column_names == columns
        assert_same_rows(rows, expected)
