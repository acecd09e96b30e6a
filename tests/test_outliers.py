"""Tests for local outlier factors of points whose neighbours may lie in other tiles."""

from unittest import mock

import numpy as np

from quadrille.operators.neighbourhoods import outlier_factors
from tests.support import POINT_SCHEMA, assert_same_rows, frame, collect_tuples


def test_outlier_factors_avoid_joining_most_neighbour_pairs(spark):
    points = np.random.default_rng(0).random((8000, 2)) @ (1, 1j)
    knn_indices = np.array(
        [
            np.argpartition(np.abs(points - point), range(6))[1:6].copy()
            for point in points
        ]
    )
    dist = np.abs(points[knn_indices] - points[:, None])
    density = 1 / np.maximum(dist, dist[knn_indices, -1]).mean(axis=1)
    expected = np.stack(
        [
            points.real,
            points.imag,
            dist[:, -1],
            density[knn_indices].mean(axis=1) / density,
        ]
    ).T.tolist()

    points_df = frame(spark, [row[:2] for row in expected], POINT_SCHEMA)
    with mock.patch.object(
        type(points_df), "join", autospec=True, side_effect=type(points_df).join
    ) as join_spy:
        assert_same_rows(collect_tuples(outlier_factors(points_df, 5)), expected)
    assert (
        max(side.count() for call in join_spy.call_args_list for side in call.args[:2])
        < knn_indices.size / 2
    )


def test_outlier_factor_is_null_when_distances_underflow_to_zero(spark):
    points = [(n * 1e-200, 0.0) for n in range(1, 9)]
    assert_same_rows(
        collect_tuples(outlier_factors(frame(spark, points, POINT_SCHEMA), 5)),
        [(*p, 0.0, None) for p in points],
    )
