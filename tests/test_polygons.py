"""Tests for point-in-polygon joins, skylines and alpha shapes on synthetic data, checked against exact arithmetic."""

import cmath
import math
import random
from itertools import product

import pytest

from quadrille.operators.alpha_shape import alpha_edges, prune_interior_points
from quadrille.operators.polygons import join_polygons, ray_contacts
from quadrille.operators.skyline import DIRECTIONS, skylines
from tests import brute_force as brute
from tests.support import (
    POINT_SCHEMA,
    assert_same_rows,
    frame,
    collect_tuples,
    with_task_rows,
)

VERTEX_SCHEMA = f"name string, ring int, pos int, {POINT_SCHEMA}"


def make_square_vertices(radius: int) -> list[tuple]:
    return [(-radius, -radius), (radius, -radius), (radius, radius), (-radius, radius)]


def test_points_in_polygons_with_holes_islands_self_intersections_and_spikes(session):
    rng = random.Random(0)
    polygons = {
        "hole with an island": [
            make_square_vertices(6),
            make_square_vertices(4)[::-1],
            make_square_vertices(1),
        ],
        "comb": [[(-6, -6), *((x, 5 if x % 2 else -4) for x in range(-6, 7)), (6, -6)]],
        "scribble": [[(rng.randint(-6, 6), rng.randint(-6, 6)) for _ in range(40)]],
        "twice round": [make_square_vertices(3) * 2, [(5, 5)] * 3],
        "sliver": [[(0.1, 0.3), (0.1 * 29, 0.3 * 29), (0.1 * 7, 0.3 * 7)]],
        "vast": [
            [(-1e150, -1e150), (1e150, 1e150), (1e-200, 5e150)],
            [(0, 0), (1e-200, 0), (0, -1e-200)],
        ],
        "lone": [[(2, 2)]],
    }
    polygons = {
        name: [[tuple(map(float, p)) for p in ring] for ring in rings]
        for name, rings in polygons.items()
    }
    vertices = [
        (name, ring_index, pos, *point)
        for name, rings in polygons.items()
        for ring_index, ring in enumerate(rings)
        for pos, point in enumerate(ring)
    ]
    points = [(x / 2, y / 2) for x, y in product(range(-14, 15), repeat=2)] + [
        (0.1 * n, 0.3 * n) for n in range(31)
    ]
    actual = join_polygons(
        frame(session, points, POINT_SCHEMA),
        frame(session, vertices, VERTEX_SCHEMA),
        "name",
    )
    expected = [
        (*p, name, brute.polygon_relation(rings, p))
        for p in points
        for name, rings in polygons.items()
    ]
    assert_same_rows(collect_tuples(actual), [row for row in expected if row[3]])


def test_polygon_join_with_ring_exceeding_task_row_limit(spark):
    session = with_task_rows(spark, 2000)
    angle = "2 * pi() * id / 100000"
    circle_exprs = f"50.5 * cos({angle}) AS x", f"50.5 * sin({angle}) AS y"
    ring = session.range(100_000).selectExpr(
        "1 AS key", "1 AS ring", "id AS pos", *circle_exprs
    )
    points = [(float(x), float(y)) for x, y in product(range(-60, 60), repeat=2)]
    actual = join_polygons(frame(session, points, POINT_SCHEMA), ring, "key")
    assert_same_rows(
        collect_tuples(actual),
        [(*point, 1, "inside") for point in points if math.hypot(*point) < 50.5],
    )


def test_ray_casting_matches_few_edges_per_point(spark):
    comb = [("comb", 0, n, float(n), 1e3 * (n % 2)) for n in range(4001)]
    circle_points = [
        (ring, n, (10 + 2 * ring) * cmath.exp(1j * math.tau * n / 400))
        for ring in range(200)
        for n in range(400)
    ]
    rings = [
        ("rings", ring, n, point.real, point.imag - 500)
        for ring, n, point in circle_points
    ]
    rng = random.Random(3)
    points = frame(
        spark,
        [(rng.uniform(-400, 400), rng.uniform(-900, 900)) for _ in range(3000)],
        POINT_SCHEMA,
    )
    assert (
        ray_contacts(points, frame(spark, comb + rings, VERTEX_SCHEMA), "name").count()
        < 4 * 3000
    )


@pytest.mark.parametrize(
    "points, vertices", [([], [("a", 1, 1, 0.0, 0.0)]), ([(0.0, 0.0)], [])]
)
def test_polygon_join_with_empty_input(spark, points, vertices):
    assert join_polygons(
        frame(spark, points, POINT_SCHEMA),
        frame(spark, vertices, VERTEX_SCHEMA),
        "name",
    ).isEmpty()


def test_per_key_skylines_exceeding_task_row_limit(cramped):
    rng = random.Random(1)
    rows = [
        (n % 3 or None, float(n // 2), float(rng.randint(0, 3) - n))
        for n in range(-200, 400)
    ] * 2
    expected = []
    for key, (direction, (x_sign, y_sign)) in product((None, 1, 2), DIRECTIONS.items()):
        group_points = sorted({row[1:] for row in rows if row[0] == key})
        skyline = [
            p
            for p in group_points
            if sum(
                x_sign * (q[0] - p[0]) >= 0 and y_sign * (q[1] - p[1]) >= 0
                for q in group_points
            )
            == 1
        ]
        expected += [
            (key, direction, pos, *point) for pos, point in enumerate(skyline, 1)
        ]
    assert_same_rows(
        collect_tuples(
            skylines(frame(cramped, rows, f"key int, {POINT_SCHEMA}"), ["key"])
        ),
        expected,
    )


def test_alpha_shape_with_hole_and_collinear_and_cocircular_points(spark):
    rng = random.Random(2)
    random_points = [(rng.uniform(0, 40), rng.uniform(0, 25)) for _ in range(1500)]
    circle = [
        (70.0 + x, float(y))
        for x, y in product(range(-5, 6), repeat=2)
        if x * x + y * y == 25
    ]
    lattice = [(-30.0 - 6 * i, 8.0 * j) for i, j in product(range(4), repeat=2)]
    collinear_points = [(100 + 0.1 * n, 0.3 * n) for n in range(0, 200, 7)] + [
        (0.0, -20.0),
        (10.0, -20.0),
        (19.0, -20.0),
    ]
    points = (
        [p for p in random_points if math.dist(p, (30, 12)) > 7]
        + circle
        + lattice
        + collinear_points
    )
    points_df = frame(with_task_rows(spark, 500), points, POINT_SCHEMA)
    assert prune_interior_points(points_df, 5).count() < len(points) - 50
    assert_same_rows(
        collect_tuples(alpha_edges(points_df.union(points_df), 5)),
        brute.alpha_edges(points, 5),
    )
