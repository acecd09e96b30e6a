"""Tests for shortest paths on synthetic chains, lattices and overlapping boxes, checked against Dijkstra's algorithm."""

import random
from collections import defaultdict
from unittest import mock

import pytest

from quadrille.operators import paths
from tests import brute_force as brute
from tests.support import (
    BOX_SCHEMA,
    assert_same_rows,
    frame,
    collect_tuples,
    with_task_rows,
)


def assert_shortest_paths(session, edges: list[tuple], source: int) -> None:
    edges_df = frame(
        session,
        [(*edge, edge[0]) for edge in edges],
        "a long, b long, length double, near long",
    )
    actual = paths.shortest_paths(
        edges_df, frame(session, [(source,), (-1,)], "node long")
    )
    weights = defaultdict(dict)
    unit_weights = defaultdict(dict)
    for a, b, length in edges:
        weights[a][b] = weights[b][a] = length
        unit_weights[a][b] = unit_weights[b][a] = 1
    hops = brute.dijkstra(unit_weights, source)
    expected = [
        (node, float(length), hops[node])
        for node, length in brute.dijkstra(weights, source).items()
    ]
    assert_same_rows(collect_tuples(actual), [*expected, (-1, 0.0, 0)])


@pytest.mark.parametrize("thickness", [1, 2])
def test_chain_across_many_partitions_converges_in_few_iterations(spark, thickness):
    rng = random.Random(0)
    steps = range(1, thickness + 1)
    edges = [
        (n, n + step, rng.choice((0.0, rng.random() * step**2)))
        for n in range(12_000)
        for step in steps
    ]
    with mock.patch.object(
        paths._PartitionedGraph,
        "spread",
        autospec=True,
        side_effect=paths._PartitionedGraph.spread,
    ) as spread_spy:
        assert_shortest_paths(
            with_task_rows(spark, 100), [*edges, (20_000, 20_001, 1.0)], source=777
        )
    assert spread_spy.call_count <= 4


def test_lattice_that_does_not_contract_falls_back_to_relaxation(spark):
    rng = random.Random(1)
    edges = [(n, n + step, rng.random() ** 3) for n in range(600) for step in (1, 30)]
    edges += [(n, 5000, 3.0) for n in range(0, 600, 50)]
    with mock.patch.object(
        paths._PartitionedGraph,
        "relaxed",
        autospec=True,
        side_effect=paths._PartitionedGraph.relaxed,
    ) as relaxed_spy:
        assert_shortest_paths(with_task_rows(spark, 320), edges, source=0)
    assert relaxed_spy.called


def test_paths_through_overlapping_boxes_avoid_enumerating_all_pairs(spark):
    rng = random.Random(2)
    clustered_boxes = [
        tuple(coord + rng.uniform(-1, 1) for coord in (x, 0, x + 64, 64))
        for x in (0, 200)
        for _ in range(300)
    ]
    bridge = (30.0, 30.0, 230.0, 31.0)
    spur = (264.97, 5.0, 300.0, 6.0)
    boxes = [
        *clustered_boxes,
        bridge,
        spur,
        (300.0, 6.0, 300.0, 6.0),
        (9e9, 0.0, 9e9, 1.0),
    ]
    with mock.patch.object(
        paths, "shortest_paths", wraps=paths.shortest_paths
    ) as shortest_paths_spy:
        actual = paths.paths_through_boxes(frame(spark, boxes * 2, BOX_SCHEMA))
    assert_same_rows(collect_tuples(actual), brute.box_paths(boxes))
    assert shortest_paths_spy.call_args.args[0].count() < 10 * len(boxes)
