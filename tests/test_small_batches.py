"""Tests that the cost of a small batch depends on the data it affects, not on table size. All rows are synthetic."""

import contextlib
from collections import Counter, defaultdict
from functools import partial
from itertools import product
from unittest import mock

import pytest

from quadrille.functions.geometry import BOX
from quadrille.jobs import edits as edit_jobs
from quadrille.plans.concurrency import run_concurrently
from quadrille.plans.limits import TABLE_GRAIN_KEY
from quadrille.plans.locality import Regions
from quadrille.sources import store
from quadrille.sources.store import Table
from quadrille.streaming.shapes import DistrictClosestPairs, UnionOutline
from tests.support import BOX_SCHEMA, POINT_SCHEMA, frame, collect_tuples

CORNER_SCHEMA = "x1 double, y1 double, x2 double, y2 double"


@pytest.fixture(scope="module")
def fine(spark):
    session = spark.newSession()
    session.conf.set(TABLE_GRAIN_KEY, 32)
    return session


@contextlib.contextmanager
def reads():
    """Record the input files of every `Table.read` call, keyed by table path."""
    files_read = defaultdict(set)
    original_read = Table.read

    def read_and_record(table, *args):
        df = original_read(table, *args)
        files_read[table.path].update(df.inputFiles())
        return df

    with mock.patch.object(Table, "read", read_and_record):
        yield files_read


def make_disjoint_squares(session, count: int):
    """Return disjoint 10-metre squares on a 300-metre grid."""
    xmin_expr = "id % 200 * 300D"
    ymin_expr = "(id DIV 200) * 300D"
    corners = (
        f"{xmin_expr} AS x1",
        f"{ymin_expr} AS y1",
        "x1 + 10 AS x2",
        "y1 + 10 AS y2",
    )
    return session.range(count).selectExpr(
        "id AS rect_id", *corners, "'parcel' AS layer"
    )


def make_double_height_edits(rects):
    """Return edits that double the height of each square."""
    edit_exprs = (
        "rect_id AS edit_id",
        "'put' AS edit_kind",
        "TIMESTAMP_NTZ '2024-03-04' AS edited_at",
    )
    return rects.selectExpr("* EXCEPT (y2)", "y1 + 20 AS y2", *edit_exprs)


def test_bucket_count_scales_with_table_size(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(TABLE_GRAIN_KEY, 4096)
    table = Table.bucketed(session, str(tmp_path), ["id"])
    bucket_counts = []
    for batch_id, (start, end) in enumerate([(0, 10), (10, 30_000), (30_000, 600_000)]):
        table.append(session.range(start, end), batch_id)
        bucket_counts.append(len(table.partitions_of(table.read())))
        assert table.read().distinct().count() == table.read().count() == end
    assert (
        bucket_counts[0] == 1
        and 4 * bucket_counts[0] < bucket_counts[1] < bucket_counts[2] / 3
    )


def test_adjacent_edits_rewrite_and_regroup_few_rows(fine, tmp_path):
    rects = make_disjoint_squares(fine, 40_000)
    edits = make_double_height_edits(rects.filter("rect_id BETWEEN 7000 AND 7019"))
    windows = frame(
        fine,
        [("all", -1, -1, 1e6, 1e6), ("gained", 0, 10_515, 1e6, 10_516)],
        f"wid string, {BOX_SCHEMA}",
    )
    for job in (
        edit_jobs.StoredRectangles(fine, f"{tmp_path}/rects"),
        edit_jobs.StoredJoin(fine, f"{tmp_path}/matches", windows),
        edit_jobs.StoredGroups(fine, f"{tmp_path}/groups"),
    ):
        job.build(rects)
        files_before = set(job.table.read().inputFiles())
        with mock.patch.object(
            edit_jobs, "pinned", wraps=edit_jobs.pinned
        ) as pinned_spy:
            job.refresh(edits)
        assert all(call.args[0].count() == 20 for call in pinned_spy.call_args_list)
        assert (
            20
            <= fine.read.parquet(
                *set(job.table.read().inputFiles()) - files_before
            ).count()
            < 4000
        )


def test_scattered_edits_rewrite_small_fraction_of_table(fine, tmp_path):
    job = edit_jobs.StoredRectangles(fine, str(tmp_path))
    rects = make_disjoint_squares(fine, 400_000)
    job.build(rects)
    files_before = set(job.table.read().inputFiles())
    job.refresh(make_double_height_edits(rects.filter("rect_id % 20000 = 0")))
    assert (
        20
        <= fine.read.parquet(*set(job.table.read().inputFiles()) - files_before).count()
        < 400_000 / 6
    )


def test_single_point_update_reads_small_fraction_of_dense_district(fine, tmp_path):
    districts = frame(
        fine, [("hub", -1, -1, 1e4, 1e4)], f"district string, {BOX_SCHEMA}"
    )
    job = DistrictClosestPairs(fine, str(tmp_path), districts)
    job.update(
        fine.range(30_000).selectExpr(
            "id % 150 * 8D + id / 1e6D AS x", "(id DIV 150) * 8D + 7 AS y"
        ),
        0,
    )
    with reads() as files_read:
        job.update(frame(fine, [(0.00105, 64.5)], POINT_SCHEMA), 1)
    assert collect_tuples(job.result()) == [("hub", 0.00105, 63, 0.00105, 64.5, 1.5)]
    assert fine.read.parquet(*files_read[job.locations.path]).count() < 3000


def test_single_rectangle_update_reads_small_fraction_of_outline(fine, tmp_path):
    job = UnionOutline(fine, str(tmp_path))
    job.update(make_disjoint_squares(fine, 40_000), 0)
    with reads() as files_read:
        job.update(frame(fine, [(3005, 3005, 3020, 3020)], CORNER_SCHEMA), 1)
    assert sorted(collect_tuples(job.result().groupBy("corner_kind").count())) == [
        ("concave", 2),
        ("convex", 160_002),
    ]
    assert fine.read.parquet(*files_read[job.table.path]).count() < 160_000 / 20
    assert fine.read.parquet(*files_read[job.ground.path]).count() < 40_000 / 8


def test_small_batches_are_compacted(spark, tmp_path):
    districts = frame(
        spark, [("hub", -1, -1, 1e4, 1e4)], f"district string, {BOX_SCHEMA}"
    )
    pairs = DistrictClosestPairs(spark, f"{tmp_path}/pairs", districts)
    outline = UnionOutline(spark, f"{tmp_path}/outline")
    with mock.patch.object(store, "_MOST_FOLDERS", 2):
        for n in range(5):
            point, box = frame(spark, [(n * n, 1)], POINT_SCHEMA), frame(
                spark, [(n, 0, n + 1, 1)], CORNER_SCHEMA
            )
            run_concurrently(
                spark, partial(pairs.update, point, n), partial(outline.update, box, n)
            )
    for table in (pairs.locations, outline.ground):
        assert (
            max(
                Counter(
                    file.split("/")[-2] for file in table.read().inputFiles()
                ).values()
            )
            <= 2
        )
    assert (
        collect_tuples(pairs.result()) == [("hub", 0, 1, 1, 1, 1)]
        and outline.result().count() == 4
    )


def test_region_lookup_covers_all_intersecting_boxes_at_any_scale(spark):
    bounds = [-1e308, -3e6, -100.0, -5e-324, 0.0, 100.0, 199.0, 1601.0, 1e20, 1e308]
    boxes = [
        (xmin, 0.0, xmax, ymax)
        for xmin, xmax, ymax in product(bounds, bounds, (0.0, 250.0))
        if xmin <= xmax
    ]
    regions = Regions(100)
    indexed_boxes = collect_tuples(
        frame(spark, boxes, BOX_SCHEMA).selectExpr(*BOX, regions.of_box())
    )
    for x in bounds:
        candidates = {
            region
            for (region,) in collect_tuples(
                regions.with_boxes_touching(frame(spark, [(x, 0, x, 0)], BOX_SCHEMA))
            )
        }
        assert (
            None in candidates
            or {
                region
                for xmin, _, xmax, _, region in indexed_boxes
                if xmin <= x <= xmax
            }
            <= candidates
        )
        assert (None in candidates) == (x == bounds[0])
