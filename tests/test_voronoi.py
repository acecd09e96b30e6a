"""Tests for Voronoi cells on synthetic layouts that are hard to triangulate or partition."""

import math
import random

import pytest

from quadrille.operators.voronoi import build_overlapping_partitions, voronoi_cells
from quadrille.plans.limits import TASK_ROWS_KEY
from quadrille.plans.staging import stage
from tests import brute_force as brute
from tests.support import POINT_SCHEMA, assert_same_rows, frame, collect_tuples

SITE_SCHEMA = f"id long, {POINT_SCHEMA}"


def towns(count: int) -> list[tuple]:
    rng = random.Random(count)
    centres = [(rng.uniform(-1e6, 1e6), rng.uniform(-1e6, 1e6)) for _ in range(7)]
    return [
        (rng.gauss(x, 300), rng.gauss(y, 300))
        for x, y in rng.choices(centres, range(1, 8), k=count)
    ]


LAYOUTS = {
    "towns": towns,
    "lattice": lambda n: [
        (5.0 * (i % math.isqrt(n)), 5.0 * (i // math.isqrt(n))) for i in range(n)
    ],
    "line": lambda n: [(3.0 * i, -7.0 * i) for i in range(n)],
    "nearly a line": lambda n: [(0.1 * i, 0.3 * i) for i in range(n)],
    "two lines": lambda n: [(float(i), 1e5 * (i % 2)) for i in range(n)],
    "wheel": lambda n: [
        (0.0, 0.0),
        *(
            (math.cos(math.tau * i / n), math.sin(math.tau * i / n))
            for i in range(1, n)
        ),
    ],
}


def numbered(points: list[tuple]) -> list[tuple]:
    return [(site_id, *point) for site_id, point in enumerate(points)]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_partitioned_cells_match_brute_force(cramped, layout):
    points = LAYOUTS[layout](70)
    sites = numbered(points + points[:3])
    cells = collect_tuples(voronoi_cells(frame(cramped, sites, SITE_SCHEMA), "id", 10))
    assert_same_rows([cell[:5] for cell in cells], brute.voronoi(sites, 10))
    for site_id, _, _, area, _, ring in cells:
        vertices = [(vertex["x"], vertex["y"]) for vertex in ring]
        cross_products = [
            brute.turn(points[site_id], a, b)
            for a, b in zip(vertices, vertices[1:] + vertices[:1])
        ]
        assert float(sum(cross_products) / 2) == pytest.approx(area)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_partitioning_respects_task_row_limit_and_preserves_results(spark, layout):
    limited_session = spark.newSession()
    sites = numbered(LAYOUTS[layout](8000))
    limited_session.conf.set(TASK_ROWS_KEY, 1000)
    partitions_df = build_overlapping_partitions(
        stage(
            frame(limited_session, sites, SITE_SCHEMA).selectExpr("*", "1L AS n_sites")
        )
    )
    partition_sizes = [
        size for _, size in collect_tuples(partitions_df.groupBy("part").count())
    ]
    assert max(partition_sizes) <= 1000
    # Rounding errors turn distant, nearly collinear sites into neighbours, increasing replication across partitions.
    assert sum(partition_sizes) < (4 if layout == "nearly a line" else 2) * len(sites)
    unpartitioned, partitioned = (
        sorted(collect_tuples(voronoi_cells(frame(s, sites, SITE_SCHEMA), "id", 10)))
        for s in (spark, limited_session)
    )
    assert partitioned == unpartitioned


def test_margin_must_be_positive(spark):
    with pytest.raises(ValueError, match="margin"):
        voronoi_cells(frame(spark, [], SITE_SCHEMA), "id", 0)
