"""Tests for per-tile alpha shapes against exact arithmetic, covering ties, dense lines and dense clusters."""

import random
from unittest import mock

import numpy as np
import pytest

from quadrille.kernels import discs
from quadrille.operators import alpha_shape
from tests import brute_force as brute
from tests.support import (
    POINT_SCHEMA,
    assert_same_rows,
    frame,
    collect_tuples,
    with_task_rows,
)


def compute_edges(points: list[tuple], radius: float) -> list[tuple]:
    edges = discs.empty_disc_edges(
        np.array(points).T, np.ones(len(points), bool), radius
    )
    return sorted(map(tuple, edges.T.tolist()))


@pytest.mark.parametrize("crowd", [0, 130])
def test_triangulates_only_dense_clusters(spark, crowd):
    rng = random.Random(0)
    points = [(rng.uniform(0, 200), rng.uniform(0, 100)) for _ in range(400)]
    points += [(rng.uniform(20, 22), rng.uniform(20, 22)) for _ in range(crowd)]
    with mock.patch.object(
        alpha_shape, "delaunay_links", wraps=alpha_shape.delaunay_links
    ) as triangulation_spy:
        actual = collect_tuples(
            alpha_shape.alpha_edges(
                frame(with_task_rows(spark, 60), points, POINT_SCHEMA), 5
            )
        )
    assert_same_rows(actual, brute.alpha_edges(points, 5), 0)
    assert triangulation_spy.called == bool(crowd)


@pytest.mark.parametrize("scale", [1.0, 2.0**-300, 2.0**300, 2.0**-600, 2.0**600])
def test_handles_lattice_ties_at_any_scale(scale):
    rng = random.Random(1)
    for count in (1, 2, 3, 30, 60, 120):
        points = sorted(
            {
                (float(rng.randint(0, 40)), float(rng.randint(0, 40)))
                for _ in range(count)
            }
        )
        expected = sorted(
            tuple(scale * value for value in edge)
            for edge in brute.alpha_edges(points, 5)
        )
        assert (
            compute_edges([(scale * x, scale * y) for x, y in points], 5 * scale)
            == expected
        )


def test_dense_line_uses_triangulation_and_yields_edges_in_both_directions():
    line = [(n / 1024, n / 512) for n in range(3000)]
    with mock.patch.object(
        discs, "Triangulation", wraps=discs.Triangulation
    ) as triangulation_spy:
        actual = compute_edges(line, 50.0)
    assert actual == sorted(
        edge for a, b in zip(line, line[1:]) for edge in (a + b, b + a)
    )
    assert triangulation_spy.called
