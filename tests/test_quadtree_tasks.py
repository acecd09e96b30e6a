"""Tests for how quadtree construction is partitioned across tasks."""

from quadrille.operators.density import quadtree_cells
from tests.support import assert_same_rows, collect_tuples, with_task_rows


def test_points_per_task_are_bounded_for_large_quadtree(spark):
    points = (
        with_task_rows(spark, 1000)
        .range(40_000)
        .selectExpr("double(id DIV 2) AS x", "double(id % 2) AS y")
    )
    leaves = quadtree_cells(points, 4)
    assert_same_rows(
        collect_tuples(leaves),
        [(float(x), 0.0, 2.0, 4) for x in range(0, 20_000, 2)],
        0,
    )
    points_per_task = (
        leaves.selectExpr("spark_partition_id() AS task", "n_points")
        .groupBy("task")
        .sum("n_points")
    )
    assert max(count for _, count in collect_tuples(points_per_task)) < 3000
