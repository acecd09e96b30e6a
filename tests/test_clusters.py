"""Tests for density clusters that span multiple tiles."""

from itertools import product
from unittest import mock

from quadrille.operators import neighbourhoods
from tests.support import (
    POINT_SCHEMA,
    assert_same_rows,
    frame,
    collect_tuples,
    with_task_rows,
)


def test_connected_components_receives_only_cross_tile_edges(spark):
    expected = [(500.0, 500.0, "noise", None, None)]
    for x_offset, x, y in product((0.0, 61.0), range(60), range(60)):
        kind = "border" if {x, y} <= {0, 59} else "core"
        expected.append((x_offset + x, float(y), kind, x_offset, 1.0))
    points_df = frame(
        with_task_rows(spark, 1000), [row[:2] for row in expected], POINT_SCHEMA
    )
    with mock.patch.object(
        neighbourhoods,
        "connected_components",
        wraps=neighbourhoods.connected_components,
    ) as spy:
        assert_same_rows(
            collect_tuples(neighbourhoods.density_clusters(points_df, 1, 3)),
            expected,
            0,
        )
    assert spy.call_args.args[0].count() < 100
