"""Tests for job-maintained tables: reruns, failure recovery and out-of-order batches."""

import math
from datetime import date, datetime
from unittest import mock

import pytest

from quadrille.jobs import ingest
from quadrille.jobs.districts import DailyCounts, DailySketches
from quadrille.jobs.edits import StoredGroups, StoredJoin, StoredRectangles
from quadrille.queries import get_reference_sql
from quadrille.sources import text
from quadrille.sources.dataset import SCHEMAS, Dataset
from quadrille.sources.files import Location
from quadrille.sources.store import Table
from tests.support import (
    BOX_SCHEMA,
    POINT_SCHEMA,
    Stopped,
    assert_same_rows,
    frame,
    stop_before_publishing,
    collect_tuples,
)


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), "key % 4")
    table.replace(spark.range(8).selectExpr("id AS key", "'old' AS value"))
    old_snapshot = table.read()
    table.upsert(
        frame(spark, [(1, "new"), (9, "new")], "key long, value string"), ["key"]
    )
    current = dict(collect_tuples(Table(spark, str(tmp_path)).read()))
    assert current == {**dict.fromkeys(range(8), "old"), 1: "new", 9: "new"}
    assert len(list(tmp_path.glob("data/*/part=*"))) == 4 + 1
    assert dict(collect_tuples(old_snapshot)) == dict.fromkeys(range(8), "old")


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path):
    df = spark.range(3)
    Table(spark, str(tmp_path)).append(df, batch=0)
    with stop_before_publishing(f"{tmp_path}/versions"), pytest.raises(Stopped):
        Table(spark, str(tmp_path)).append(df, batch=1)
    assert Table(spark, str(tmp_path)).read().count() == 3
    for batch_id in (1, 1, 0):
        Table(spark, str(tmp_path)).append(df, batch=batch_id)
    assert Table(spark, str(tmp_path)).read().count() == 6


def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for batch_id in range(2):
        table.append(spark.range(2), batch_id)
    assert not table.unused_folders()
    table.compact()
    assert (
        table.read().count() == 4
        and table.has_applied(1)
        and len(table.unused_folders()) == 2
    )


def test_small_appends_are_compacted_without_rewriting_large_files(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id % 2")
    table.append(spark.range(-50_000, 0, 1, 1), 0)
    large_files = set(table.read().inputFiles())
    for batch_id in range(1, 16):
        table.append(spark.range(2 * batch_id, 2 * batch_id + 2, 1, 1), batch_id)
        assert (
            large_files < set(table.read().inputFiles())
            and len(table.read().inputFiles()) <= 2 * 6
        )
    assert sorted(collect_tuples(table.read().filter("id >= -1"))) == [
        (n,) for n in (-1, *range(2, 32))
    ]


def test_stale_writer_is_rejected(spark, tmp_path):
    writer = Table(spark, str(tmp_path))
    stale_writer = Table(spark, str(tmp_path))
    writer.append(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.append(spark.range(2))


def test_load_retry_does_not_lose_or_duplicate_rows(spark, tmp_path):
    # The non-numeric line is synthetic test data.
    (tmp_path / "in.txt").write_text("1,2\n1,2\nn/a,3\n")
    inputs = {"points": (str(tmp_path / "in.txt"), text.POINTS)}
    output_dir = str(tmp_path / "typed")
    # Simulate partial output left by an interrupted run.
    frame(spark, [(1, 2)], POINT_SCHEMA).write.parquet(f"{output_dir}/points")
    with mock.patch.object(Location, "move_to", side_effect=Stopped), pytest.raises(
        Stopped
    ):
        ingest.load_text(spark, inputs, output_dir)
    for _ in range(2):
        assert collect_tuples(
            ingest.load_text(spark, inputs, output_dir)["points"]
        ) == [(1, 2), (1, 2)]
    assert spark.read.parquet(f"{output_dir}/points.rejected").count() == 1


def test_audit_quarantines_invalid_lines_unchanged(spark, tmp_path):
    lines = frame(
        spark,
        [(1, "1,2"), (2, ""), (5, " 7 "), (8, "1,?")],
        "line_no long, line string",
    )
    ingest.audit_lines({"points": (lines, text.POINTS)}, f"{tmp_path}/quarantine")
    quarantined = collect_tuples(spark.read.parquet(f"{tmp_path}/quarantine"))
    assert sorted(quarantined) == [
        ("points", 5, " 7 ", "short"),
        ("points", 8, "1,?", "bad_coordinate"),
    ]


def test_validation_splits_valid_and_invalid_rectangles(spark, tmp_path):
    rows = [(1, 5, 6, 1, 2), (2, None, 0, math.nan, 1), (3, 0, 0, math.inf, 1)]
    rects = frame(spark, rows, "id long, x1 double, y1 double, x2 double, y2 double")
    with pytest.raises(text.RejectedInputError):
        ingest.validate_rectangles(rects, "id", str(tmp_path), strict=True)
    assert not (tmp_path / "usable").exists()
    ingest.validate_rectangles(rects, "id", str(tmp_path))
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/usable")) == [(1, 1, 2, 5, 6)]
    quarantined = spark.read.parquet(f"{tmp_path}/quarantine").select("id", "status")
    assert sorted(collect_tuples(quarantined)) == [(2, "missing"), (3, "non_finite")]


def make_geo_points(spark, *days_and_devices):
    rows = [
        (1, 1, 1, device, *[datetime(2024, 3, day, 23, 59)] * 2)
        for day, device in days_and_devices
    ]
    return frame(spark, rows, SCHEMAS["geo_points"])


def test_backfill_overwrites_only_selected_days(spark, tmp_path):
    districts = frame(spark, [("all", 0, 0, 2, 2)], f"district string, {BOX_SCHEMA}")
    DailyCounts(spark, str(tmp_path)).run(
        make_geo_points(spark, (4, 1), (5, 1), (6, 1)), districts
    )
    counts = DailyCounts(spark, str(tmp_path))
    counts.run(
        make_geo_points(spark, (4, 1), (4, 2), (5, 1), (5, 2)),
        districts,
        [date(2024, 3, 5), date(2024, 3, 6)],
    )
    for stored_df in (counts.read(), spark.read.parquet(str(tmp_path))):
        assert sorted(
            collect_tuples(stored_df.selectExpr("day(seen_day)", "n_devices"))
        ) == [(4, 1), (5, 2)]
    assert len(list(tmp_path.glob("_replaced/*/old/seen_day=*"))) == 2


def test_sketches_merge_across_selected_days(spark, tmp_path):
    districts = frame(spark, [("all", 0, 0, 2, 2)], f"district string, {BOX_SCHEMA}")
    sketches = DailySketches(spark, str(tmp_path))
    sketches.run(
        make_geo_points(
            spark, (4, 1), (4, 2), (5, 2), (5, 3), (5, None), (6, 4), (7, None)
        ),
        districts,
    )
    assert collect_tuples(sketches.estimate([date(2024, 3, 4), date(2024, 3, 5)])) == [
        ("all", 5, 3, 1)
    ]
    assert collect_tuples(sketches.estimate([date(2024, 3, 7)])) == [("all", 1, 0, 1)]


def test_high_cardinality_sketches_are_within_tolerance_and_ignore_duplicates(
    spark, tmp_path
):
    districts = frame(
        spark, [("all", -1, -1, 1e6, 1)], f"district string, {BOX_SCHEMA}"
    )
    estimates = []
    for row_count in (100_000, 250_000):
        received_at_expr = (
            "make_timestamp_ntz(2024, 3, 4 + id % 3, 0, 0, 0) AS received_at"
        )
        points = spark.range(row_count).selectExpr(
            "id % 100000 AS device_id",
            "double(device_id) AS x",
            "0D AS y",
            received_at_expr,
        )
        sketches = DailySketches(spark, f"{tmp_path}/{row_count}")
        sketches.run(points, districts)
        estimates.append(sketches.estimate().first()[2:])
    assert estimates[0] == estimates[1] == pytest.approx((100_000, 100_000), rel=0.03)


def refresh_out_of_order(job, dataset: Dataset):
    """Apply later edits before earlier ones, retrying a failure between the log write and the table write.
    Then rebuild, replay all edits and assert that the rows match. Return the result of the final refresh.
    """
    edits = dataset.table("rect_edits")
    is_later = "hour(edited_at) IN (2, 3)"
    job.build(dataset.table("geo_rects"))
    with mock.patch.object(job.table, "replace", side_effect=Stopped), pytest.raises(
        Stopped
    ):
        job.refresh(edits.filter(is_later))
    for batch in (edits.filter(is_later), edits.filter(f"NOT {is_later}")):
        job.refresh(batch)
    out_of_order_rows = collect_tuples(job.table.read())
    job.build(dataset.table("geo_rects"))
    replay_result = job.refresh(edits)
    assert_same_rows(collect_tuples(job.table.read()), out_of_order_rows)
    return replay_result
