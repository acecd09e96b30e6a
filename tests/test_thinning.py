"""Tests for spatial thinning against brute-force pairwise checks on synthetic points."""

import math
import random
from itertools import product

import pytest

from quadrille.operators.thinning import thin_points
from tests.expectations import assert_evenly_thinned
from tests.support import POINT_SCHEMA, frame, collect_tuples, with_task_rows


@pytest.mark.parametrize("spacing", [5, 0.75])
def test_thinning_ensures_spacing_and_coverage_regardless_of_partitioning(
    spark, spacing
):
    rng = random.Random(0)
    random_points = [
        (rng.gauss(0, 6 * spacing), rng.gauss(0, 6 * spacing)) for _ in range(1500)
    ]
    threshold_points = [
        (float(spacing * i), float(spacing * j))
        for i, j in product(range(40, 52), repeat=2)
    ]
    extreme_points = [
        (start + 2.0 * n, -start)
        for start in (2.0**52, 2.0**54, -1e300)
        for n in range(12)
    ]
    points = (
        random_points
        + random_points[:50]
        + threshold_points
        + extreme_points
        + [(0.0, 0.0), (1e-200, -5e-324)]
    )
    actual = sorted(
        collect_tuples(thin_points(frame(spark, points, POINT_SCHEMA), spacing))
    )
    assert_evenly_thinned(actual, points, spacing)
    if spacing < 1:
        assert (
            sorted(
                collect_tuples(
                    thin_points(
                        frame(spark, points[::-1], POINT_SCHEMA).repartition(5), spacing
                    )
                )
            )
            == actual
        )


def test_cluster_exceeding_task_row_limit_thins_to_most_frequent_location(spark):
    location_expr = "IF(id < 3, 77, id)"
    cluster_df = (
        with_task_rows(spark, 2000)
        .range(200_000)
        .selectExpr(f"{location_expr} / 1e5D AS x", f"{location_expr} % 2 * 1D AS y")
    )
    ((*retained_point, n_points, n_locations, _),) = collect_tuples(
        thin_points(cluster_df, 50)
    )
    assert (retained_point, n_points, n_locations) == (
        [77 / 1e5, 1.0],
        200_000,
        199_997,
    )


@pytest.mark.parametrize("spacing", [0, -1, math.inf, math.nan])
def test_rejects_invalid_spacing(spark, spacing):
    with pytest.raises(ValueError, match="spacing"):
        thin_points(frame(spark, [], POINT_SCHEMA), spacing)
