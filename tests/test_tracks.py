"""Tests for window traffic, trip simplification, segment intersections and route similarity on synthetic tracks."""

import math
import random
from datetime import datetime, timedelta
from itertools import accumulate, combinations, product
from unittest import mock

import numpy as np
import pytest

from quadrille.functions.geometry import BOX
from quadrille.operators import crossings, traffic
from quadrille.operators.crossings import assign_segments_to_tasks, segment_contacts
from quadrille.operators.piles import trim_box_clusters
from quadrille.operators.routes import route_candidates, similar_lines
from quadrille.operators.trips import build_trips
from tests import brute_force as brute
from tests.expectations import assert_same_contacts
from tests.support import (
    BOX_SCHEMA,
    POINT_SCHEMA,
    assert_same_rows,
    frame,
    collect_tuples,
    with_task_rows,
)

CORNER_SCHEMA = "x1 double, y1 double, x2 double, y2 double"
WINDOW_SCHEMA = f"wid string, {BOX_SCHEMA}"
VERTEX_SCHEMA = f"owner long, line long, pos long, {POINT_SCHEMA}"


def generate_random_walk(
    rng: random.Random, steps: int, step_size: float
) -> list[tuple]:
    moves = (
        complex(rng.uniform(-0.5, 1), rng.uniform(-1, 1))
        * rng.choice((0, step_size, step_size))
        for _ in range(steps)
    )
    return [(point.real, point.imag) for point in accumulate(moves)]


def test_window_traffic_limits_candidate_pairs_for_overlapping_boxes(spark):
    rng = random.Random(0)
    boxes = [("w", n / 100, n / 100, 100 + n / 100, 100 + n / 100) for n in range(1000)]
    legs = [(n % 7, n, *(rng.uniform(-40, 150) for _ in range(4))) for n in range(2000)]
    segments_df = frame(
        spark, legs, f"device long, leg long, {CORNER_SCHEMA}"
    ).selectExpr("*", "1D AS length")
    with mock.patch.object(
        traffic, "_entering", wraps=traffic._entering
    ) as entering_spy:
        ((_, n_legs, *_),) = collect_tuples(
            traffic.window_traffic(
                segments_df, frame(spark, boxes, WINDOW_SCHEMA), "device", "wid"
            )
        )
    assert n_legs == sum(
        any(brute.clip_segment(leg[2:4], leg[4:], box[1:]) for box in boxes)
        for leg in legs
    )
    assert entering_spy.call_args.args[0].count() < 7 * len(legs)


def test_trim_box_clusters_preserves_coverage_including_shared_edges_and_boundaries(
    spark,
):
    rng = random.Random(1)
    angle_pairs = [
        (rng.uniform(0, math.pi / 2), rng.uniform(0, math.pi / 2)) for _ in range(400)
    ]
    extents = [
        [
            round(40 + 23 * trig_fn(angle))
            for angle in pair
            for trig_fn in (math.cos, math.sin)
        ]
        for pair in angle_pairs
    ]
    boxes = [
        ("w", -float(west), -float(south), float(east), float(north))
        for west, south, east, north in extents
    ]
    trimmed = collect_tuples(
        trim_box_clusters(frame(spark, boxes, WINDOW_SCHEMA), ["wid"]).select(*BOX)
    )
    coords = np.concatenate(
        [
            np.nextafter(np.arange(-64.0, 65), target)
            for target in (-99, np.arange(-64.0, 65), 99)
        ]
    )

    def compute_coverage_mask(bounds) -> np.ndarray:
        xmin, ymin, xmax, ymax = np.array(bounds)[..., None].transpose(1, 0, 2)
        return ((xmin < coords) & (coords < xmax)).T @ (
            (ymin < coords) & (coords < ymax)
        )

    assert len(trimmed) < len(set(boxes)) / 3
    assert np.array_equal(
        compute_coverage_mask(trimmed),
        compute_coverage_mask([box[1:] for box in boxes]),
    )


@pytest.mark.parametrize("task_rows", [25, 1000])
def test_trip_simplification_is_independent_of_task_row_limit(spark, task_rows):
    straight_line = [(3.0 * n, 4.0 * n) for n in range(80)]
    lines = [
        generate_random_walk(random.Random(2), 150, 9),
        straight_line,
        [(1.0, 1.0)] * 60,
        [(0.0, 0.0)] * 2,
    ]
    start = datetime(2024, 3, 4)
    fixes = [
        (device_id, start + timedelta(seconds=n), *p)
        for device_id, line in enumerate(lines)
        for n, p in enumerate(line)
    ]
    points_df = frame(
        with_task_rows(spark, task_rows),
        fixes,
        f"device long, seen timestamp_ntz, {POINT_SCHEMA}",
    )
    trips = (
        build_trips(points_df, "device", "seen", 1000, timedelta(seconds=1), error=10)
        .orderBy("device")
        .collect()
    )
    for trip, line in zip(trips, lines, strict=True):
        assert trip.kept_fixes == brute.douglas_peucker(
            line, 10
        ) and trip.n_fixes == len(line)
        assert list(map(tuple, trip.line)) == [line[pos - 1] for pos in trip.kept_fixes]


def test_segment_contacts_match_brute_force_with_overlaps_and_near_misses(session):
    rng = random.Random(3)
    grid_segments = [[float(rng.randint(-3, 3)) for _ in range(4)] for _ in range(90)]
    near_collinear_segments = [
        [factor * step for step in rng.sample(range(30), 2) for factor in (0.1, 0.3)]
        for _ in range(30)
    ]
    segments = [
        *grid_segments,
        *near_collinear_segments,
        [-1e3, -1e3, 1e3, 1e3],
        [0.0, 1e-9, 1e-9, 0.0],
        [1.0, 1.0, 1.0, 1.0],
    ]
    rows = sorted(
        (rng.choice((0, 0, 1, 2, 3)), n, *segment) for n, segment in enumerate(segments)
    )
    actual = collect_tuples(
        segment_contacts(
            frame(session, rows, f"owner long, leg long, {CORNER_SCHEMA}"), "owner"
        )
    )
    pair_contacts = (
        (a, b, brute.segment_contact(a[2:4], a[4:], b[2:4], b[4:]))
        for a, b in combinations(rows, 2)
        if a[0] < b[0]
    )
    assert_same_contacts(
        actual,
        [(*a[:2], *b[:2], *contact) for a, b, contact in pair_contacts if contact],
    )
    assert {row[4] for row in actual} == {"cross", "touch", "overlap"}


def test_skewed_owner_has_bounded_task_size_and_no_self_matches(spark):
    endpoint_exprs = "0D AS x1", "0D AS y1", "cos(id) AS x2", "sin(id) AS y2"
    segments_df = (
        with_task_rows(spark, 5000)
        .range(60_000)
        .selectExpr("IF(id = 0, 1, 0) AS owner", *endpoint_exprs)
    )
    task_sizes = [
        count
        for *_, count in collect_tuples(
            assign_segments_to_tasks(segments_df, "owner")
            .groupBy("tile", "_first", "_second")
            .count()
        )
    ]
    assert max(task_sizes) <= 2 * 5000 and sum(task_sizes) < 5 * 60_000
    assert collect_tuples(
        segment_contacts(segments_df, "owner").groupBy("contact", "x", "y").count()
    ) == [("touch", 0, 0, 59_999)]


@pytest.mark.parametrize("layout", ["lanes", "fan", "two piles", "rings"])
def test_prunes_candidate_pairs_for_nearby_disjoint_segments(layout):
    rng = np.random.default_rng(0)
    segment_ids = np.arange(20_000)
    offsets = rng.uniform(0, 300, (2, len(segment_ids))) + [[0], [700]]
    start, end = (
        3e6
        + np.exp(0.7j)
        * {
            "lanes": offsets + 1e-3j * segment_ids,
            "fan": (100 + offsets) * np.exp(1e-4j * segment_ids),
            "two piles": np.array([[0], [1000]]) + 1j * (segment_ids >= 18_000),
            "rings": (500 + segment_ids // 40)
            * np.exp(2j * np.pi / 40 * (segment_ids + [[0], [1]])),
        }[layout]
    )
    owners = {"two piles": segment_ids >= 18_000, "rings": segment_ids // 40}.get(
        layout, segment_ids
    )
    bounds = np.array([-np.inf, -np.inf, np.inf, np.inf])
    _, range_starts, range_ends = crossings._neighbours(
        np.stack([start.real, start.imag, end.real, end.imag]), owners, bounds
    )
    assert (range_ends - range_starts).sum() < 20 * len(segment_ids)


@pytest.mark.parametrize("task_rows", [8, 1000])
def test_similar_lines_match_brute_force_with_and_without_chunking(spark, task_rows):
    rng = random.Random(4)
    route = generate_random_walk(rng, 25, 12)
    lines = [route, route, route[::-1], route[:17]]
    lines += [[(0.0, 0.0)], [(3.0, 4.0)] * 9, [(6.0, 8.0), (0.0, 0.0)], [(15.0, 20.0)]]
    for _ in range(25):
        lines.append(
            [
                (x + rng.gauss(0, 5), y + rng.gauss(0, 5))
                for x, y in route
                if rng.random() < 0.7
            ]
        )
    rows = [
        (n // 2, n, pos, *point)
        for n, line in enumerate(lines, 1)
        for pos, point in enumerate(line, 1)
    ]
    actual_df = similar_lines(
        frame(with_task_rows(spark, task_rows), rows, VERTEX_SCHEMA),
        "owner",
        "line",
        within=20,
    )
    pair_distances = [
        (a, b, brute.frechet(p, q))
        for (a, p), (b, q) in combinations(enumerate(lines, 1), 2)
        if a // 2 < b // 2
    ]
    expected = [pair for pair in pair_distances if pair[2] <= 20]
    assert 100 < len(expected) < len(pair_distances) - 100 and {0, 20} <= {
        pair[2] for pair in expected
    }
    assert_same_rows(collect_tuples(actual_df), expected, tolerance=0)


def test_lower_bounds_prune_route_candidates_with_shared_origin(spark):
    destinations = [(500.0 * i, 500.0 * j) for i, j in product(range(1, 31), repeat=2)]
    lines = [
        [(0.0, 0.0), waypoint, dest]
        for dest in destinations
        for waypoint in (dest, dest, (-500.0, 0.0))
    ]
    rows = [
        (n, n, pos, *point)
        for n, line in enumerate(lines)
        for pos, point in enumerate(line, 1)
    ]
    pairs = collect_tuples(
        route_candidates(frame(spark, rows, VERTEX_SCHEMA), "owner", "line", within=100)
    )
    assert sorted(pairs) == [(n, n + 1) for n in range(0, len(lines), 3)]
