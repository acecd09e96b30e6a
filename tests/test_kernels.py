"""Tests for the task-local kernels against brute-force references, on generated inputs with many ties."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quadrille.kernels import cover, search
from quadrille.kernels.cells import Tile
from quadrille.kernels.chains import convex_layers
from quadrille.kernels.circles import smallest_circles
from quadrille.kernels.columns import rebatch_by_group
from quadrille.kernels.crowding import closest_candidates
from quadrille.kernels.cuts import compute_balanced_splits
from quadrille.kernels.orientation import SIGN_ONLY, cross
from tests import brute_force as brute

hypothesis_settings = settings(
    max_examples=60, deadline=None, derandomize=True, database=None
)
any_double = st.floats(allow_nan=False, allow_infinity=False)
tenths = st.integers(-12, 12).map(lambda n: n / 10)
lattice_points = st.lists(st.tuples(tenths, tenths), min_size=1, max_size=80)
seeds = st.integers(0, 10**6)

PLANE = np.array([-np.inf, -np.inf, np.inf, np.inf])


def random_boxes(seed: int, least_side: int = 1) -> np.ndarray:
    """Generate up to 400 boxes, from small and sparse to heavily overlapping, on a coarse or fine lattice."""
    rng = np.random.default_rng(seed)
    count = rng.integers(1, 400)
    extent = rng.choice([6, 40, 1000])
    side_limit = rng.choice([3, 12, 300], (2, 1))
    corner = rng.integers(-extent, extent, (2, count))
    return np.concatenate(
        [corner, corner + rng.integers(least_side, side_limit, (2, count))]
    ).astype(float)


def read(kernel, boxes: np.ndarray) -> list[tuple]:
    tile = Tile(
        np.zeros(boxes.shape[1], np.int64),
        boxes,
        np.ones(boxes.shape[1], np.int64),
        PLANE,
    )
    return [
        row
        for _, *columns in kernel(tile)
        for row in zip(*(column.tolist() for column in columns))
    ]


@settings(hypothesis_settings, max_examples=400)
@given(
    st.lists(any_double, min_size=6, max_size=6)
    | st.lists(tenths, min_size=6, max_size=6)
)
def test_cross_product_has_the_exact_sign(values):
    exact = brute.turn(values[:2], values[2:4], values[4:])
    for options in ({}, {"accuracy": SIGN_ONLY}):
        assert np.sign(cross(*np.array(values)[:, None], **options)[0]) == (
            exact > 0
        ) - (exact < 0)


def test_cross_product_of_nearly_collinear_points():
    points = [
        (0.5 + i * 2.0**-53, 0.5 + j * 2.0**-53, 12.0, 12.0, 24.0, 24.0)
        for i in range(30)
        for j in range(30)
    ]
    expected = [float(brute.turn(p[:2], p[2:4], p[4:])) for p in points]
    assert cross(*np.array(points).T).tolist() == pytest.approx(
        expected, rel=1e-9, abs=0
    )


@hypothesis_settings
@given(st.lists(lattice_points, min_size=1, max_size=4))
def test_convex_layers_of_several_groups(groups):
    group, x, y = np.array(
        [(n, *point) for n, points in enumerate(groups) for point in points]
    ).T
    remaining = [set(points) for points in groups]
    for ring in convex_layers(group, x, y, 3):
        hulls = [brute.hull(points) for points in remaining]
        assert list(zip(x[ring], y[ring])) == [
            point for hull in hulls for point in hull
        ]
        remaining = [points - set(hull) for points, hull in zip(remaining, hulls)]


def test_outlier_excludes_long_convex_chain_from_hull():
    x = np.arange(200_000.0)
    y = np.where(x == 70_000, -1e15, x * x)
    (ring,) = convex_layers(np.zeros(len(x)), x, y, 1)
    assert x[ring].tolist() == [0, 70_000, 199_999]


@hypothesis_settings
@given(st.lists(lattice_points, min_size=1, max_size=4))
def test_smallest_circles(groups):
    group, x, y = np.array(
        [(n, *point) for n, points in enumerate(groups) for point in points]
    ).T
    radius = smallest_circles(group.astype(int), x, y)[-1]
    expected = [brute.enclosing_radius(brute.hull(points)) for points in groups]
    assert radius.tolist() == pytest.approx(expected, rel=1e-12)


@hypothesis_settings
@given(lattice_points, st.integers(1, 5))
def test_closest_candidates_include_closest_pairs(points, count):
    points = sorted(set(points))
    bound, is_candidate = closest_candidates(
        np.zeros(len(points), int), *np.array(points).T, count
    )
    pairs = sorted(
        (brute.distance(points[a], points[b]), a, b)
        for a, b in combinations(range(len(points)), 2)
    )
    assert all(dist <= bound[0] for dist, _, _ in pairs[:count])
    assert all(
        is_candidate[a] and is_candidate[b] for dist, a, b in pairs if dist <= bound[0]
    )


def test_closest_pair_bound_is_tight_when_sort_order_lacks_locality():
    n = np.arange(40_000)
    bound, _ = closest_candidates(0 * n, n / len(n), n * (math.sqrt(5) - 1) / 2 % 1, 1)
    assert bound[0] < 2 / math.sqrt(len(n))


@hypothesis_settings
@given(seeds)
def test_union_corners_area_and_perimeter(seed):
    boxes = random_boxes(seed)
    corners = [
        (x, y, quadrants.bit_count()) for x, y, quadrants in read(cover.corners, boxes)
    ]
    assert sorted(corners) == brute.outline_corners(boxes.T)
    assert tuple(
        np.sum(read(cover.measures, boxes), axis=0)
    ) == brute.area_and_perimeter(boxes.T)


@hypothesis_settings
@given(seeds)
def test_patches_cover_union_without_overlap(seed):
    boxes = random_boxes(seed)
    patches = read(cover.patches, boxes)
    assert brute.rasterize(patches)[2].max() == 1
    assert brute.outline_corners(patches) == brute.outline_corners(boxes.T)


def assert_correct_depths(boxes: np.ndarray) -> None:
    xs, ys, depth = brute.rasterize(boxes.T)
    expected = np.bincount(
        depth[1:-1, 1:-1].ravel(),
        np.outer(np.diff(xs[1:-1]), np.diff(ys[1:-1])).ravel(),
    )
    actual = Counter()
    for level, area in read(cover.depths, boxes):
        actual[level] += area
    assert dict(actual) == {
        level: area for level, area in enumerate(expected) if level and area
    }


@hypothesis_settings
@given(seeds)
def test_area_per_depth(seed):
    assert_correct_depths(random_boxes(seed))


def test_area_per_depth_with_near_duplicate_boxes():
    jitter = np.random.default_rng(0).integers(0, 900, (4, 4000))
    assert_correct_depths(jitter + np.array([[0.0], [0], [5000], [5000]]))


@hypothesis_settings
@given(seeds, st.booleans())
def test_connected_boxes(seed, connect_corners):
    boxes = random_boxes(seed, least_side=0 if connect_corners else 1)
    count, sets = boxes.shape[1], brute.DisjointSets()
    overlap = np.minimum(boxes[2:, :, None], boxes[2:, None]) - np.maximum(
        boxes[:2, :, None], boxes[:2, None]
    )
    for a, b in np.argwhere(
        np.triu((overlap >= 0).all(axis=0) & (connect_corners | overlap.any(axis=0)))
    ).tolist():
        sets.unite(a, b)
    tile = Tile(np.zeros(count, np.int64), boxes, np.ones(count, np.int64), PLANE)
    assert tile.connected(connect_corners).tolist() == [
        sets.find(i) for i in range(count)
    ]


def pairwise_distances(queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
    queries = queries[:, :, None]
    targets = targets[:, None]
    dx, dy = np.maximum(
        np.maximum(targets[:2] - queries[2:], queries[:2] - targets[2:]), 0
    )
    return np.sqrt(dx * dx + dy * dy)


def assert_correct_matches(queries, targets, tags, eligible, k, max_dist, rule) -> None:
    tree = search.SpatialTree(targets, np.zeros(targets.shape[1]))
    query, target, _, rank, _ = search.KnnSearch(
        tree, queries, tags, np.full(len(tags), max_dist), k, rule
    ).run()
    expected = []
    for q, dist in enumerate(pairwise_distances(queries, targets)):
        nearest = [
            t
            for t in np.argsort(dist, kind="stable")
            if eligible[q, t] and dist[t] <= max_dist
        ][:k]
        expected += [(q, pos, t) for pos, t in enumerate(nearest, 1)]
    assert sorted(zip(query, rank, target)) == expected


@hypothesis_settings
@given(lattice_points, st.integers(1, 6), st.sampled_from([0.3, math.inf]))
def test_knn_excludes_query_point(points, k, max_dist):
    boxes = np.tile(np.array(sorted(set(points))).T, (2, 1))
    count = boxes.shape[1]
    assert_correct_matches(
        boxes,
        boxes,
        np.zeros(count),
        ~np.eye(count, dtype=bool),
        k,
        max_dist,
        search.elsewhere,
    )


@hypothesis_settings
@given(lattice_points)
def test_nearest_point_per_sector(points):
    boxes = np.tile(np.array(sorted(set(points))).T, (2, 1))
    indices = np.arange(boxes.shape[1])
    dx, dy = boxes[:2, None] - boxes[:2, :, None]
    upper = ((dx, dy), (dy, dx), (dy, -dx), (-dx, dy))
    sectors = np.array(
        [(a >= b) & (b >= 0) & (a > 0) for a, b in (*upper, *np.negative(upper))]
    )
    assert_correct_matches(
        boxes,
        boxes,
        indices % 8,
        sectors[indices % 8, indices],
        1,
        math.inf,
        search.in_sector,
    )


@hypothesis_settings
@given(seeds)
def test_nearest_box(seed):
    queries = random_boxes(seed, 0)
    targets = random_boxes(seed + 1, 0)
    eligible = np.ones((queries.shape[1], targets.shape[1]), bool)
    assert_correct_matches(
        queries,
        targets,
        np.zeros(len(eligible)),
        eligible,
        1,
        math.inf,
        search.anything,
    )


def test_splits_are_balanced_for_vertical_line_and_dense_cluster():
    rng = np.random.default_rng(0)
    line = [np.zeros(2000), rng.random(2000)]
    cluster = 7 + rng.random((2, 2000)) * 1e-9
    x, y = np.concatenate([line, cluster, rng.random((2, 2000)) * 1e9], axis=1)
    bounds = compute_balanced_splits(np.stack([x, y, x, y, 0 * x]), 5)[2].reshape(-1, 4)
    row_counts = [
        ((x >= a) & (y >= b) & (x < c) & (y < d)).sum() for a, b, c, d in bounds
    ]
    assert sum(row_counts) == len(x) and max(row_counts) < 1.3 * len(x) / 32


def test_groups_are_not_split_across_batches():
    keys = [1] * 7 + [2] + [3] * 2 + [4] * 9
    batches = pa.table({"key": keys}).to_batches(max_chunksize=3)
    rebatched = [
        table["key"].to_pylist()
        for table, _ in rebatch_by_group(batches, ["key"], rows=3)
    ]
    assert (
        sum(rebatched, []) == keys and sum(len(set(batch)) for batch in rebatched) == 4
    )
