"""Tests on synthetic layouts prone to partition skew or row explosion: strips, meshes, stacked boxes and lines."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate, pairwise
from unittest import mock

import numpy as np
import pytest

from quadrille.functions.geometry import BOX
from quadrille.jobs.history import join_points_as_of, find_version_candidates
from quadrille.operators import join, nearest, neighbourhoods, union
from quadrille.operators.groups import GROUP, merged_groups
from quadrille.plans.limits import TASK_ROWS_KEY, TILE_LEVELS_KEY
from quadrille.plans.staging import stage
from quadrille.plans.tiling import Tiling
from tests import brute_force as brute
from tests.support import (
    BOX_SCHEMA,
    POINT_SCHEMA,
    assert_same_rows,
    frame,
    collect_tuples,
)

LIMIT = 40


@pytest.fixture(scope="module")
def limited(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_KEY, LIMIT)
    return session


def make_strips(count: int) -> list[tuple]:
    rand = random.Random(count).random
    return [
        (rand() * 1000, 2000 + n * 0.02, 3000 + rand() * 1000, 2000.01 + n * 0.02)
        for n in range(count)
    ]


def transpose_boxes(boxes: list[tuple]) -> list[tuple]:
    return [(ymin, xmin, ymax, xmax) for xmin, ymin, xmax, ymax in boxes]


def make_overlapping_boxes(count: int) -> list[tuple]:
    rand = random.Random(count).random
    return [(rand(), rand(), 100 + rand(), 100 + rand()) for _ in range(count)]


def depth_areas(boxes: list[tuple]) -> Counter:
    xs, ys = (np.unique([box[axis::2] for box in boxes]) for axis in (0, 1))
    depth = np.zeros((len(xs) - 1, len(ys) - 1), int)
    for box in boxes:
        depth[
            slice(*xs.searchsorted(box[::2])), slice(*ys.searchsorted(box[1::2]))
        ] += 1
    areas = np.bincount(depth.ravel(), np.outer(np.diff(xs), np.diff(ys)).ravel())
    return Counter(
        {level: area for level, area in enumerate(areas.tolist()) if level and area}
    )


def count_largest_tile_rows(session, boxes: list[tuple], **options) -> int:
    _, tiled_df = union.partition_into_tiles(
        stage(frame(session, boxes, BOX_SCHEMA)), **options
    )
    return max(count for _, count in collect_tuples(tiled_df.groupBy("tile").count()))


@pytest.mark.parametrize(
    ("boxes", "shapes", "corners"),
    [
        (make_strips(640), 640, 4 * 640),
        (transpose_boxes(make_strips(640)), 640, 4 * 640),
        (make_strips(160) + transpose_boxes(make_strips(160)), 1, 4 * 320 + 4 * 160**2),
    ],
    ids=["level strips", "upright strips", "mesh"],
)
def test_long_boxes_do_not_overload_tiles(limited, boxes, shapes, corners):
    boxes_df = frame(limited, boxes, BOX_SCHEMA)
    assert count_largest_tile_rows(limited, boxes) <= 2 * LIMIT
    assert union.union_measures(boxes_df).first().area == pytest.approx(
        depth_areas(boxes).total()
    )
    assert union.outline_corners(boxes_df).count() == corners
    assert merged_groups(boxes_df).select(*GROUP).distinct().count() == shapes


def test_nested_splits_stay_within_parent_tile(spark):
    session = spark.newSession()
    rand = random.Random(0).random
    session.conf.set(TASK_ROWS_KEY, 12)
    session.conf.set(TILE_LEVELS_KEY, 3)
    origins = [(200 * rand(), 200 * rand()) for _ in range(300)]
    boxes = make_overlapping_boxes(300) + [
        (x, y, x + 90 * rand(), y + 0.1) for x, y in origins
    ]
    staged = stage(frame(session, boxes, BOX_SCHEMA))
    tiled_df = Tiling(staged).place(staged.frame, BOX)
    assert tiled_df.filter("tile_xmin >= tile_xmax OR tile_ymin >= tile_ymax").isEmpty()
    assert_same_rows(
        *(
            collect_tuples(
                union.outline_corners(frame(s, boxes, BOX_SCHEMA)).drop("tile")
            )
            for s in (session, spark)
        )
    )


def test_nearest_box_in_a_mesh(limited):
    boxes = make_strips(120) + transpose_boxes(make_strips(120))
    uniform = random.Random(0).uniform
    points = [(uniform(1999, 2004), uniform(1999, 2004)) for _ in range(100)]

    def distance_to_box(point: tuple, box: tuple) -> float:
        return brute.distance(
            point,
            [min(max(v, low), high) for v, low, high in zip(point, box[:2], box[2:])],
        )

    targets_df = frame(
        limited, [(n, *box) for n, box in enumerate(boxes)], f"id long, {BOX_SCHEMA}"
    )
    result_df = nearest.nearest_targets(
        frame(limited, points, POINT_SCHEMA), targets_df, ties=["id"]
    )
    expected = [
        (*point, *min((distance_to_box(point, box), n) for n, box in enumerate(boxes)))
        for point in points
    ]
    assert_same_rows(
        collect_tuples(result_df.select("x", "y", "dist", "near_id")), expected
    )


def test_depth_areas_keeps_tile_size_bounded_for_overlapping_boxes(limited):
    assert (
        count_largest_tile_rows(limited, make_overlapping_boxes(900), counted=True)
        <= 2 * LIMIT
    )
    assert_same_rows(
        collect_tuples(
            union.depth_areas(frame(limited, make_overlapping_boxes(300), BOX_SCHEMA))
        ),
        depth_areas(make_overlapping_boxes(300)).items(),
    )


def test_join_with_overlapping_windows_does_not_duplicate_points(spark):
    randint = random.Random(0).randint
    boxes = [
        (randint(0, 9), randint(0, 9), randint(41, 50), randint(41, 50))
        for _ in range(400)
    ]
    boxes += [(50, 0, 60, 50), (0, 0, 0, 50)]
    points = [(x, y) for x in range(-1, 62) for y in range(-1, 52)]
    points_df = frame(spark, points, POINT_SCHEMA)
    windows_df = frame(spark, boxes, BOX_SCHEMA).selectExpr("*", "'pile' AS wid")
    inside = {
        (x, y)
        for x, y in points
        if any(a < x < c and b < y < d for a, b, c, d in boxes)
    }
    covered = {
        (x, y)
        for x, y in points
        if any(a <= x <= c and b <= y <= d for a, b, c, d in boxes)
    }
    assert sorted(
        collect_tuples(join.points_per_key(points_df, windows_df, "wid").drop("wid"))
    ) == sorted(inside)
    unmatched = [(*point, point in covered) for point in points if point not in inside]
    assert (
        sorted(collect_tuples(join.unmatched_points(points_df, windows_df)))
        == unmatched
    )
    assert join._contacts(
        points_df, frame(spark, make_overlapping_boxes(2000), BOX_SCHEMA), []
    ).count() <= len(points)


@pytest.mark.parametrize("slope", [0.0, 0.999])
def test_collinear_sites_have_bounded_tile_fanout(limited, slope):
    rng = random.Random(0)
    visit_counts = []
    original_visit = Tiling.visit
    sites = [
        (n, x, slope * x)
        for n, x in enumerate(sorted(rng.uniform(0, 1e4) for _ in range(2500)))
    ]

    def visit_spy(tiling, queries_df, *args):
        visit_counts.append(queries_df.count())
        return original_visit(tiling, queries_df, *args)

    with mock.patch.object(Tiling, "visit", visit_spy):
        tree = collect_tuples(
            neighbourhoods.spanning_tree(
                frame(limited, sites, f"id long, {POINT_SCHEMA}"), "id"
            )
        )
    assert_same_rows(
        tree,
        [(a[0], b[0], brute.distance(a[1:], b[1:])) for a, b in zip(sites, sites[1:])],
    )
    assert sum(visit_counts) < 20 * len(sites)


def test_as_of_join_prunes_versions_of_frequently_edited_box(session):
    rng = random.Random(0)
    start = datetime(2024, 3, 9, 20)
    gaps = [
        timedelta(seconds=rng.choice((0.25, 3, 16, 200, 5000))) for _ in range(1500)
    ]
    edit_times = list(accumulate(gaps, initial=start))
    spans = list(pairwise([None, *edit_times, None]))
    versions = [
        (7, n, *span, *box)
        for n, (span, box) in enumerate(zip(spans, make_overlapping_boxes(len(spans))))
    ]
    event_times = [
        start - gaps[0],
        *edit_times[::3],
        *(ts + gap / 2 for ts, gap in zip(edit_times[::2], gaps[::2])),
    ]
    schema = f"rect_id long, edit_id long, valid_from timestamp_ntz, valid_to timestamp_ntz, {BOX_SCHEMA}"
    history_df = frame(session, versions, schema)
    points_df = frame(
        session,
        [(ts, 50.0, 50.0) for ts in event_times],
        f"at timestamp_ntz, {POINT_SCHEMA}",
    )
    expected = [
        (ts, sum(edit_time <= ts for edit_time in edit_times)) for ts in event_times
    ]
    assert_same_rows(
        collect_tuples(
            join_points_as_of(points_df, history_df, "at").select("at", "edit_id")
        ),
        expected,
    )
    assert find_version_candidates(points_df, history_df, "at").count() < 25 * len(
        event_times
    )
