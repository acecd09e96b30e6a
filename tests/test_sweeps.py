"""Tests for sweep-line area, largest empty box and best window against brute force on synthetic data."""

import random
from collections import Counter
from unittest import mock

import numpy as np
import pytest

from quadrille.functions.geometry import BOX
from quadrille.operators import free_land, placement, slabs
from quadrille.operators.union import union_measures
from tests import brute_force as brute
from tests.support import (
    BOX_SCHEMA,
    POINT_SCHEMA,
    arrow_table,
    assert_same_rows,
    frame,
    collect_tuples,
    with_task_rows,
)


def generate_grid_boxes(
    rng: random.Random, count: int, extent: int, max_side: int
) -> list[tuple]:
    corners = [(rng.randrange(extent), rng.randrange(extent)) for _ in range(count)]
    boxes = [
        (*corner, *(min(v + rng.randint(1, max_side), extent) for v in corner))
        for corner in corners
    ]
    return [tuple(map(float, box)) for box in boxes]


def test_slab_areas_match_brute_force():
    rng = random.Random(0)
    box_sets = [
        generate_grid_boxes(rng, rng.randint(1, 30), 20, 12) for _ in range(200)
    ]
    box_sets[3].append((-1e100, -1e100, 1e100, 5.0))
    actual = slabs._slab_areas(
        np.repeat(range(200), list(map(len, box_sets))), np.concatenate(box_sets).T
    )
    assert actual.tolist() == pytest.approx(
        [brute.area_and_perimeter(boxes)[0] for boxes in box_sets], rel=1e-12
    )


def test_two_level_swept_area_matches_union_area(spark):
    rng = random.Random(1)
    boxes = generate_grid_boxes(rng, 600, 900, 40) + generate_grid_boxes(
        rng, 30, 900, 400
    )
    boxes = [tuple(3e6 + coord / 7 for coord in box) for box in boxes]
    rows = [
        (rng.choice((None, "a", "a", "a", "b")), *box)
        for box in boxes + boxes[:50] + [(0.0, 0.0, 0.0, 9.0)]
    ]
    rows += [("pile", 0.0, n / 4, 1.0, 3 + n / 4) for n in range(100)]
    actual_df = slabs.swept_area(
        frame(with_task_rows(spark, 24), rows, f"key string, {BOX_SCHEMA}"), ["key"]
    )
    expected_df = union_measures(
        frame(spark, rows, f"key string, {BOX_SCHEMA}"), ["key"]
    )
    assert_same_rows(
        collect_tuples(actual_df), collect_tuples(expected_df.drop("perimeter"))
    )


def test_sweep_event_count_grows_subquadratically_on_mesh(spark):
    event_counts = []
    for count in (1000, 8000):
        strips = [(0.0, 2.0 * n, 2.0 * count, 2.0 * n + 1) for n in range(count)]
        mesh = strips + [(ymin, xmin, ymax, xmax) for xmin, ymin, xmax, ymax in strips]
        with mock.patch.object(slabs, "numbered", wraps=slabs.numbered) as numbered_spy:
            assert collect_tuples(
                slabs.swept_area(frame(with_task_rows(spark, 200), mesh, BOX_SCHEMA))
            ) == [(3.0 * count**2,)]
        event_counts.append(
            sum(call.args[0].count() for call in numbered_spy.call_args_list)
        )
    assert event_counts[1] < 2 * 8 * event_counts[0]


def test_sweep_finds_largest_empty_box_and_breaks_ties():
    rng = random.Random(2)
    for _ in range(1500):
        obstacles = sorted(
            generate_grid_boxes(rng, rng.randint(1, 25), 9, rng.choice((1, 3, 9)))
        )
        expected = brute.largest_empty_rect((0.0, 0.0, 9.0, 9.0), obstacles)
        assert free_land._largest_empty_rectangle([0.0, 0.0, 9.0, 9.0], obstacles) == (
            expected[:4] if expected[4] else None
        )


def test_largest_empty_boxes_when_obstacles_exceed_task_row_limit(spark):
    rng = random.Random(3)
    diamond_boundary = [
        (150.0 + 4 * n, 50.0 + sign * (40 - 4 * abs(n)))
        for n in range(-10, 10)
        for sign in (1, -1)
    ]
    obstacles = generate_grid_boxes(rng, 150, 100, 4) + [
        (x, y, x + 1, y + 1) for x, y in diamond_boundary
    ]
    obstacles += [
        (-9.0, 40.0, 70.0, 41.0),
        (300.0, 0.0, 400.0, 9.0),
        (5.0, 5.0, 5.0, 99.0),
    ]
    regions = [
        (
            f"random {n}",
            *(rng.randint(-5, 20) + offset for offset in (0.0, 0.0, 80.0, 80.0)),
        )
        for n in range(6)
    ]
    regions += [
        ("diamond", 110, 10, 190, 90),
        ("covered", 310, 0, 320, 9),
        ("touched", 400, 0, 410, 9),
    ]
    limited_session = with_task_rows(spark, 30)
    regions_df = frame(
        limited_session,
        [*regions, ("flat", 0.0, 0.0, 9.0, 0.0)],
        f"name string, {BOX_SCHEMA}",
    )
    actual_df = free_land.largest_empty_boxes(
        regions_df, "name", frame(limited_session, obstacles * 2, BOX_SCHEMA)
    )
    assert_same_rows(
        collect_tuples(actual_df),
        [(name, *brute.largest_empty_rect(box, obstacles)) for name, *box in regions],
    )


def test_segment_tree_finds_best_window_and_breaks_ties(spark):
    rng = random.Random(4)
    for _ in range(500):
        points = [
            (rng.randrange(12) / 10, rng.randrange(12) / 10)
            for _ in range(rng.randint(1, 25))
        ]
        rows = [(*point, weight, 9.0, 9.0) for point, weight in Counter(points).items()]
        block = arrow_table(
            rows, f"{POINT_SCHEMA}, weight long, xmax double, ymax double"
        )
        assert (
            tuple(np.ravel(placement._best_corners(block, 0.3)))
            == brute.best_window(points, 0.3)[:3]
        )


def test_best_windows_match_brute_force_with_bounded_block_size(spark):
    rng = random.Random(5)
    layouts = {
        "crowds": [
            (x + rng.random() / 1e6, rng.random() / 1e6)
            for x in (0, 10)
            for _ in range(70)
        ],
        "line": [(3.0, n / 7) for n in range(150)],
        "line on a border": [(16.0, n / 9) for n in range(80)] + [(45.0, 45.0)] * 81,
        "lattice": [
            (2.5 * rng.randint(-9, 9), 2.5 * rng.randint(-9, 9)) for _ in range(300)
        ],
        "scatter": [(rng.gauss(0, 9), rng.gauss(0, 9)) for _ in range(200)],
        "far apart": [(1e300, -1e300), (-1e18, 5.0), (-1e18, -20.0)],
    }
    rows = [(key, *point) for key, points in layouts.items() for point in points]
    points_df = frame(with_task_rows(spark, 40), rows, f"key string, {POINT_SCHEMA}")
    weighted_df = (
        points_df.groupBy(*points_df.columns)
        .count()
        .withColumnRenamed("count", "weight")
    )
    blocks_df = placement.hopeful_blocks(weighted_df, "key", 10)
    with mock.patch.object(placement, "hopeful_blocks", return_value=blocks_df):
        actual_df = placement.best_windows(points_df, "key", side=10)
    assert_same_rows(
        collect_tuples(actual_df),
        [(key, *brute.best_window(points, 10)) for key, points in layouts.items()],
    )
    assert (
        blocks_df.groupBy("key", "ancestry", *BOX)
        .count()
        .filter("count > 40")
        .isEmpty()
    )
