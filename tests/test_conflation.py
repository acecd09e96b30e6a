"""Tests for conflation on synthetic overlapping layouts, where each box's result depends on many others."""

import random
from unittest import mock

import pytest

from quadrille.operators import conflation
from quadrille.operators.conflation import conflate
from quadrille.plans.limits import TASK_ROWS_KEY
from tests import brute_force as brute
from tests.support import (
    BOX_SCHEMA,
    assert_same_rows,
    frame,
    collect_tuples,
    with_task_rows,
)

FEATURE_SCHEMA = f"feature long, {BOX_SCHEMA}"


def pile(rng: random.Random) -> list[tuple]:
    return [
        (rng.randrange(900), *(coord + rng.uniform(-1, 1) for coord in (0, 0, 16, 16)))
        for _ in range(3000)
    ]


def drift(rng: random.Random) -> list[tuple]:
    return [(n, n - 300.0, 0.0, n - 290.0, 10 + rng.random() / 100) for n in range(700)]


def carpet(rng: random.Random) -> list[tuple]:
    corners = [
        (float(rng.randint(-20, 20)), float(rng.randint(-20, 20))) for _ in range(1500)
    ]
    return [
        (rng.randrange(900), x, y, x + rng.randint(7, 10), y + rng.randint(7, 10))
        for x, y in corners
    ]


@pytest.mark.parametrize(
    "layout, threshold", [(pile, 0.8), (drift, 0.8), (carpet, 0.8), (carpet, 0.5)]
)
def test_tiled_conflation_matches_sequential_conflation(spark, layout, threshold):
    session = spark.newSession()
    rows = layout(random.Random(1))
    session.conf.set(TASK_ROWS_KEY, 400)
    result_df = conflate(frame(session, rows, FEATURE_SCHEMA), "feature", threshold)
    assert_same_rows(collect_tuples(result_df), brute.conflation(rows, threshold))


def test_later_passes_read_only_boxes_near_overlap_chain(spark):
    chain = [(n, n / 4, 0.0, 100 + n / 4, 100.0) for n in range(200)]
    isolated = [(n, 200.0 * n, 0.0, 200.0 * n + 100, 100.0) for n in range(200, 1000)]
    with mock.patch.object(
        conflation, "_matches", wraps=conflation._matches
    ) as matches_spy:
        result_df = conflate(
            frame(with_task_rows(spark, 30), chain + isolated, FEATURE_SCHEMA),
            "feature",
        )
    assert_same_rows(collect_tuples(result_df), brute.conflation(chain + isolated))
    first_count, *later_counts = (
        call.args[0].count() for call in matches_spy.call_args_list
    )
    assert (
        first_count == 1000
        and len(later_counts) > 1
        and max(later_counts) <= len(chain)
    )


def test_replaced_box_does_not_replace_other_boxes(spark):
    rows = [
        (feature_id, 0.0, 0.0, width, 1.0)
        for feature_id, width in enumerate((100.0, 80.0, 64.0))
    ]
    result_df = conflate(
        frame(spark, rows + rows[1:2], FEATURE_SCHEMA), "feature"
    ).drop("xmin", "ymin", "xmax", "ymax")
    assert sorted(collect_tuples(result_df)) == [
        (0, True, 0, 1),
        (1, False, 0, 2),
        (2, True, 2, 1),
    ]


def test_boxes_with_area_overflow_or_underflow_are_unmatched(spark):
    boxes = [
        (-1.7e308, -1.7e308, 1.7e308, 1.7e308),
        (0.0, 0.0, 5e-324, 5e-324),
        (0.0, 0.0, 1e-200, 1e-200),
    ]
    rows = [(feature_id, *box) for feature_id, box in enumerate(boxes * 2)]
    result_df = conflate(frame(spark, rows, FEATURE_SCHEMA), "feature")
    assert_same_rows(
        collect_tuples(result_df), [(*row, True, row[0], 1) for row in rows]
    )


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        conflate(frame(spark, [], FEATURE_SCHEMA), "feature", 0)
