"""Tests for operator edge cases and for code paths that only very large inputs trigger."""

import math
import random
from itertools import combinations, product

import pytest
from pyspark.errors import PySparkException

from quadrille.functions.geometry import BOX, POINT
from quadrille.operators import (
    closest,
    graph,
    join,
    nearest,
    neighbourhoods,
    outline,
    union,
)
from quadrille.operators.centres import kmeans
from quadrille.operators.density import quadtree_cells
from quadrille.operators.groups import GROUP, merged_groups
from quadrille.operators.hull import convex_hull
from quadrille.operators.hull_join import Hulls, hull_relations, points_in_hulls
from quadrille.operators.hull_measures import (
    enclosing_shapes,
    farthest_pair,
    farthest_pairs,
)
from quadrille.operators.hull_sketch import approximate_hull
from quadrille.operators.range_query import QueryWindow, points_in_window
from quadrille.operators.validation import usable_boxes, usable_points
from quadrille.plans.limits import TASK_ROWS_KEY
from quadrille.plans.staging import stage
from tests import brute_force as brute
from tests.expectations import assert_good_centres, assert_approximate_hull
from tests.support import (
    BOX_SCHEMA,
    POINT_SCHEMA,
    assert_same_rows,
    frame,
    collect_tuples,
)


def ellipse(
    count: int, width: float = 1e3, height: float = 1e3, x: float = 0.0
) -> list[tuple]:
    angles = (2 * math.pi * i / count for i in range(count))
    return [(x + width * math.cos(angle), height * math.sin(angle)) for angle in angles]


@pytest.mark.parametrize("corners", [(0, 0, 10, 10), (10, 10, 0, 0), (0, 10, 10, 0)])
def test_window_excludes_boundary_for_any_corner_order(spark, corners):
    points = frame(
        spark,
        [(5, 5), (5, 5), (0, 5), (10, 10), (11, 5), (None, 5), (5, math.nan)],
        POINT_SCHEMA,
    )
    assert collect_tuples(points_in_window(points, QueryWindow(*corners))) == [
        (5, 5),
        (5, 5),
    ]


@pytest.mark.parametrize("value", [None, math.nan, -math.inf])
def test_invalid_coordinates_are_dropped_or_raise_in_strict_mode(spark, value):
    points = frame(spark, [(1, 2), (value, 2)], POINT_SCHEMA)
    corners = points.selectExpr("x AS x1", "y AS y1", "0D AS x2", "0D AS y2")
    for validate, raw_df in ((usable_points, points), (usable_boxes, corners)):
        assert validate(raw_df).count() == 1
        with pytest.raises(PySparkException, match="not finite"):
            validate(raw_df, strict=True).collect()


def test_joins_with_boxes_of_every_size(session):
    sizes = (0.0, 5e-324, 1e-9, 1.0, 16.0, 3e5, 1.7e308)
    boxes = [(-w, -h, w, h) for w, h in product(sizes, sizes[::2])]
    boxes += [(1.0, 1.0, 17.0, 17.0), (1e300, 0.0, 1e300, 1.0)]
    points = list(product((0.0, -1e-9, 0.5, 16.0, 1e300), repeat=2))
    boxes_df = frame(session, boxes, BOX_SCHEMA)
    intersecting = [
        a + b
        for a in boxes
        for b in boxes
        if all(a[i] <= b[i + 2] and b[i] <= a[i + 2] for i in (0, 1))
    ]
    contained = [
        p + b
        for p in points
        for b in boxes
        if b[0] < p[0] < b[2] and b[1] < p[1] < b[3]
    ]
    assert sorted(collect_tuples(join.join_windows(boxes_df, boxes_df))) == sorted(
        intersecting
    )
    assert sorted(
        collect_tuples(
            join.join_windows(frame(session, points, POINT_SCHEMA), boxes_df)
        )
    ) == sorted(contained)


def test_join_reports_conflicting_column_names(spark):
    points = frame(spark, [(1, 1, 1)], f"{POINT_SCHEMA}, id int")
    boxes = frame(spark, [(0, 0, 2, 2, 1)], f"{BOX_SCHEMA}, id int")
    with pytest.raises(ValueError, match="'id'"):
        join.join_points(points, boxes)


def test_contact_types_for_id_with_many_overlapping_boxes(spark):
    same_id_boxes = [(1, -i, -i, 1000 - i, 1000) for i in range(400)] + [
        (1, 2000, 0, 2000, 9)
    ]
    other_boxes = [(2, 1000, 1000, 1001, 1001), (3, 0, 1000, 5, 1001), (4, 5, 5, 6, 6)]
    other_boxes += [(5, 1999, 1, 2001, 2), (6, 7, 7, 7, 7)]
    pairs = join.touching_pairs(
        frame(spark, same_id_boxes + other_boxes, f"id long, {BOX_SCHEMA}"), "id"
    )
    contacts = {2: "corner", 3: "edge", 4: "overlap", 5: "edge", 6: "corner"}
    assert sorted(collect_tuples(pairs)) == [
        (1, other_id, contact) for other_id, contact in contacts.items()
    ]


def test_boxes_touching_at_a_corner_are_one_group_but_two_polygons(spark):
    boxes = frame(spark, [(0, 0, 1, 1), (1, 1, 2, 2)], BOX_SCHEMA)
    assert union.outline_corners(boxes).count() == 7
    assert set(collect_tuples(merged_groups(boxes).select(*GROUP))) == {(0, 0)}
    assert set(
        collect_tuples(merged_groups(boxes, corners_count=False).select(*GROUP))
    ) == {(0, 0), (1, 1)}


def test_shared_edge_produces_nodes_but_no_corners(spark):
    nodes = collect_tuples(
        outline.outline_nodes(
            frame(spark, [(0, 0, 1, 1), (1, 0, 2, 1), (0.5, 0, 0.5, 9)], BOX_SCHEMA)
        )
    )
    assert len(nodes) == 6 and sorted(node[:2] for node in nodes if not node[3]) == [
        (1, 0),
        (1, 1),
    ]


def test_overlapping_boxes_do_not_overload_any_tile(cramped):
    boxes = [(i / 8, i / 8, 500 + i / 8, 500 + i / 8) for i in range(600)] + [
        (0.0, 0.0, 9.0, 9.0)
    ] * 300
    _, tiled_df = union.partition_into_tiles(stage(frame(cramped, boxes, BOX_SCHEMA)))
    assert (
        max(count for _, count in collect_tuples(tiled_df.groupBy("tile").count()))
        < 150
    )


@pytest.mark.parametrize(
    "points",
    [
        [(-3.0, 0.0), (-1.0, 0.0), (-2.0, 2.0)],
        [(1.0, float(y)) for y in range(10)],
        [(float(x), float(y)) for x, y in product(range(3), repeat=2)] * 2,
        [(1.0, 1.0)] * 30,
        [(1.0, 5.0), (1.0, 2.0)],
    ],
    ids=["negative", "upright line", "square with midpoints", "coincident", "equal x"],
)
def test_hull_and_pairs_of_degenerate_sets(spark, points):
    points_df = frame(spark, points, POINT_SCHEMA)
    ring = brute.hull(points)
    assert collect_tuples(convex_hull(points_df).orderBy("pos").select(*POINT)) == ring
    for find_pair, pair in (
        (closest.closest_pair, brute.closest_pair(points)),
        (farthest_pair, brute.farthest(ring)),
    ):
        assert collect_tuples(find_pair(points_df)) == (
            [(*pair[0], *pair[1], pair[2])] if len(ring) > 1 else []
        )


def test_closest_pair_ignores_distances_that_underflow_to_zero(spark):
    points = frame(spark, [(0, 0), (1e-200, 0), (3, 4)], POINT_SCHEMA)
    assert collect_tuples(closest.closest_pair(points)) == [(0, 0, 3, 4, 5)]


def test_hull_with_more_vertices_than_task_row_limit(cramped):
    points = ellipse(90) + ellipse(50, 999, 990) + [(200.0, -1500.0)]
    hull = collect_tuples(
        convex_hull(frame(cramped, points, POINT_SCHEMA).repartition(5)).orderBy("pos")
    )
    ring = brute.hull(points)
    assert [row[2:8] for row in hull] == [
        (*p, *ring[i - 1], *q) for i, (p, q) in enumerate(brute.sides(ring))
    ]
    assert sum(row[-1] for row in hull) == pytest.approx(brute.ring_area(ring))


def test_measures_and_joins_of_hulls_with_many_vertices(spark):
    shapes = {
        1: ellipse(100),
        2: ellipse(81, 900, 3),
        3: ellipse(70, x=1500),
        4: ellipse(5, 9, 9, x=2400),
    }
    points = frame(
        spark,
        [(key, *p) for key, shape in shapes.items() for p in shape],
        f"key long, {POINT_SCHEMA}",
    )
    hulls = Hulls(points, ["key"])
    rings = {k: brute.hull(s) for k, s in shapes.items()}
    farthest_by_key = {key: brute.farthest(ring) for key, ring in rings.items()}
    assert_same_rows(
        collect_tuples(farthest_pairs(hulls)),
        [(key, *a, *b, dist) for key, (a, b, dist) in farthest_by_key.items()],
        0,
    )
    assert_same_rows(
        collect_tuples(enclosing_shapes(hulls)),
        [
            (
                key,
                *brute.min_enclosing_strip_and_box(ring),
                brute.enclosing_radius(ring),
            )
            for key, ring in rings.items()
        ],
    )
    relations = sorted(collect_tuples(hull_relations(hulls)))
    assert relations == [
        (1, 2, "contains"),
        (1, 3, "meets"),
        (2, 3, "meets"),
        (3, 4, "contains"),
    ]
    query_points = sorted({*ellipse(200), *ellipse(33, 999.7, 999.7), (0.0, 0.0)})
    inside = [
        (k, *p)
        for k, ring in rings.items()
        for p in query_points
        if brute.ring_strictly_contains(ring, p)
    ]
    assert (
        sorted(
            collect_tuples(
                points_in_hulls(frame(spark, query_points, POINT_SCHEMA), hulls)
            )
        )
        == inside
    )


@pytest.mark.parametrize("height", [1e3, 150, 0.5])
def test_approximate_hull_has_few_vertices_and_is_within_tolerance(spark, height):
    points = [
        (0.8 * x - 0.6 * y, 0.6 * x + 0.8 * y) for x, y in ellipse(5000, height=height)
    ]
    ring = collect_tuples(
        approximate_hull(frame(spark, points, POINT_SCHEMA), 0.001)
        .orderBy("pos")
        .select(*POINT)
    )
    assert len(ring) <= 200
    assert_approximate_hull(ring, points, 0.001)


def test_approximate_hull_does_not_depend_on_order_or_partitioning(spark):
    points = ellipse(3000, height=700)
    baseline_hull = approximate_hull(frame(spark, points, POINT_SCHEMA), 0.01)
    small_task_session = spark.newSession()
    small_task_session.conf.set(TASK_ROWS_KEY, 1500)
    reordered_df = frame(small_task_session, points[::-1], POINT_SCHEMA).repartition(5)
    assert sorted(collect_tuples(approximate_hull(reordered_df, 0.01))) == sorted(
        collect_tuples(baseline_hull)
    )
    with pytest.raises(ValueError, match="at most"):
        approximate_hull(baseline_hull, 0.05)


def test_connected_components_of_chains_and_star_across_partitions(cramped):
    edges = [(i, i + 1) for i in range(150) if i != 99] + [
        (1000, 1001 + i) for i in range(80)
    ]
    actual = graph.connected_components(
        frame(cramped, edges, "a long, b long").repartition(7, "b")
    )
    expected = [(i, 0 if i < 100 else 100) for i in range(151)] + [
        (1000 + i, 1000) for i in range(81)
    ]
    assert sorted(collect_tuples(actual)) == expected


def test_cycle_positions_across_partitions(cramped):
    nodes = random.Random(0).sample(range(1, 500), 100)
    cycles = [[0, *nodes[:60]], [-1, *nodes[60:]]]
    edges = frame(
        cramped,
        [s for c in cycles for s in brute.sides(c)],
        "node long, successor long",
    )
    actual = collect_tuples(
        graph.cycle_positions(edges.repartition(7, "node")).drop("successor")
    )
    assert sorted(actual) == sorted(
        (node, cycle[0], i) for cycle in cycles for i, node in enumerate(cycle)
    )


def test_spanning_forest_with_tied_edge_weights(cramped):
    nodes = [(i, float(i * 7 % 10), float(i // 10)) for i in range(90)]
    edges = [
        (a[0], b[0], d)
        for a, b in combinations(nodes, 2)
        if (d := brute.distance(a[1:], b[1:])) < 2
    ]
    forest = graph.minimum_spanning_forest(
        frame(cramped, edges, "a long, b long, dist double").repartition(7, "b")
    )
    assert sorted(collect_tuples(forest)) == sorted(brute.spanning_tree(nodes))


def test_knn_with_clustered_queries_far_from_all_targets(cramped):
    queries = [(i / 100, j / 100) for i, j in product(range(12), repeat=2)]
    targets = sorted(ellipse(100, 1e6, 1e6))
    actual = nearest.nearest_targets(
        frame(cramped, queries, POINT_SCHEMA),
        frame(cramped, targets, POINT_SCHEMA),
        k=2,
    )
    ranked = (
        (q, sorted(targets, key=lambda t: brute.distance(q, t))[:2]) for q in queries
    )
    expected = [
        (*q, *t, brute.distance(q, t), pos, 2)
        for q, neighbours in ranked
        for pos, t in enumerate(neighbours, 1)
    ]
    assert sorted(collect_tuples(actual)) == sorted(expected)


def test_own_label_does_not_leak_into_prediction(spark):
    other_points = [(i, "ab"[i % 2], float(i // 4), 0.0) for i in range(1, 14)]
    predictions = set()
    for own_label in ("a", "b", None):
        points = frame(
            spark,
            [(0, own_label, 1.0, 0.0), *other_points],
            f"id long, label string, {POINT_SCHEMA}",
        )
        predicted = neighbourhoods.predict_labels(points, "id", "label")
        predictions.add(predicted.filter("id = 0").first().predicted)
    assert len(predictions) == 1


@pytest.mark.parametrize("blocks", [3, 84])
def test_minority_class_is_predicted_at_any_dataset_size(spark, blocks):
    block = [
        ("retail", 0, 0),
        ("retail", 0, 10),
        *(("housing", x, y) for x, y in product((20, 21), (0, 1))),
    ]
    rows = [
        (6 * n + i, label, 1000 * n + x, y)
        for n in range(blocks)
        for i, (label, x, y) in enumerate(block)
    ]
    predicted = neighbourhoods.predict_labels(
        frame(spark, rows, f"id long, label string, {POINT_SCHEMA}"), "id", "label"
    )
    assert sorted(collect_tuples(predicted)) == [
        (point_id, label, label) for point_id, label, *_ in rows
    ]


def test_accuracy_counts_only_labelled_points(spark):
    predictions = frame(
        spark,
        [("a", "a"), ("a", "b"), (None, "a"), ("b", None)],
        "label string, predicted string",
    )
    assert collect_tuples(neighbourhoods.label_accuracy(predictions, "label")) == [
        (3, 1, 1 / 3)
    ]


@pytest.mark.parametrize("stray", [0.5, 64.0, -64.0, -3e30])
def test_quadtree_at_any_extent(spark, stray):
    points = (
        [(i / 7 - 0.9, -1e-30) for i in range(12)]
        + [(stray, stray)] * 2
        + [(stray / 3, 0.0)]
    )
    assert_same_rows(
        collect_tuples(quadtree_cells(frame(spark, points, POINT_SCHEMA), 2)),
        brute.quadtree(points, 2),
        0,
    )


def test_kmeans_centres_do_not_depend_on_order_or_partitioning(spark):
    rng = random.Random(0)
    points = [(rng.gauss(0, 1) + 9 * (i % 3), rng.gauss(0, 1)) for i in range(400)]
    first = collect_tuples(kmeans(frame(spark, points, POINT_SCHEMA), 4))
    second = collect_tuples(
        kmeans(frame(spark, points[::-1], POINT_SCHEMA).repartition(3), 4)
    )
    assert [row[:4] for row in first] == [row[:4] for row in second]
    assert_good_centres(first, points, 4)


def test_dissolve_merges_boxes_per_key(spark):
    boxes = frame(
        spark,
        [("a", 0, 0, 2, 2), ("a", 1, 0, 3, 2), ("b", 1, 1, 2, 2)],
        f"key string, {BOX_SCHEMA}",
    )
    assert sorted(
        collect_tuples(union.dissolve(boxes, ["key"]).select("key", *BOX))
    ) == [("a", 0, 0, 3, 2), ("b", 1, 1, 2, 2)]
