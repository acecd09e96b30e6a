"""Tests for point-in-polygon joins where many long edges span the same points."""

import cmath
import math
import random
from itertools import product
from unittest import mock

import numpy as np

from quadrille.kernels import rays
from quadrille.operators.join import join_points
from quadrille.operators.polygons import join_polygons, ray_barriers, ray_contacts
from tests import brute_force as brute
from tests.support import (
    POINT_SCHEMA,
    assert_same_rows,
    frame,
    collect_tuples,
    with_task_rows,
)

VERTEX_SCHEMA = f"name string, ring int, pos int, {POINT_SCHEMA}"


def test_self_intersecting_polygon_join_avoids_row_explosion(spark):
    rng = random.Random(0)
    points = list(product(map(float, range(-10, 11)), repeat=2))
    rings = {name: rng.choices(points, k=200) for name in "ab"}
    vertices = [
        (name, 0, pos, *point)
        for name, ring in rings.items()
        for pos, point in enumerate(ring)
    ]
    contacts_df = ray_contacts(
        frame(spark, points, POINT_SCHEMA),
        frame(spark, vertices, VERTEX_SCHEMA),
        "name",
    )
    assert contacts_df.count() <= 2 * len(rings) * len(points)

    limited_session = with_task_rows(spark, 30)
    actual_df = join_polygons(
        frame(limited_session, points, POINT_SCHEMA),
        frame(limited_session, vertices, VERTEX_SCHEMA),
        "name",
    )
    expected = [
        (*p, name, brute.polygon_relation([ring], p))
        for p in points
        for name, ring in rings.items()
    ]
    assert_same_rows(collect_tuples(actual_df), [row for row in expected if row[3]])


def test_ray_casting_prunes_point_comparisons_for_long_edge():
    points = np.random.default_rng(0).random((2, 100_000))
    diagonal = np.array([[0.0], [0.0], [1.0], [1.0]])
    column = np.array([[2.0], [0.0], [0.0]])
    with mock.patch.object(rays, "cross", wraps=rays.cross) as cross_spy:
        actual = np.hstack(
            [
                batch
                for _, batch, _ in rays.Rays(points).contacts(
                    np.zeros(1, int), diagonal, column
                )
            ]
        )
    assert sorted(actual.T.tolist()) == sorted(points.T[points[0] < points[1]].tolist())
    assert sum(len(call.args[0]) for call in cross_spy.call_args_list) < 10_000


def test_ray_barriers_limit_join_size_when_rays_cross_many_edges(spark):
    zigzag_vertices = [("comb", 0, n, float(n), 1e3 * (n % 2)) for n in range(4001)]
    circle_points = [
        (ring, n, (10 + 2 * ring) * cmath.exp(1j * math.tau * n / 400))
        for ring in range(200)
        for n in range(400)
    ]
    ring_vertices = [
        ("rings", ring, n, point.real, point.imag - 500)
        for ring, n, point in circle_points
    ]
    rng = random.Random(3)
    points_df = frame(
        spark,
        [(rng.uniform(-400, 400), rng.uniform(-900, 900)) for _ in range(3000)],
        POINT_SCHEMA,
    )
    joined_df = join_points(
        points_df,
        ray_barriers(
            frame(spark, zigzag_vertices + ring_vertices, VERTEX_SCHEMA), "name"
        ),
        border=True,
    )
    assert joined_df.count() < 4 * 3000
