"""Tests for query plans: predicate pushdown, broadcast size checks and hot key salting."""

import contextlib
import io
from types import SimpleNamespace

import pytest

from quadrille.functions.geometry import POINT
from quadrille.operators.join import join_points
from quadrille.operators.range_query import (
    QueryWindow,
    StoredPoints,
    points_in_window,
    store_by_location,
)
from quadrille.plans.numbering import numbered, with_group_row_number
from quadrille.plans.skew import join_lookup, salted_join
from quadrille.plans.staging import shared_folder, stage
from quadrille.plans.tiling import Tiling
from quadrille.queries.joins import point_window_pairs
from quadrille.sources.dataset import Dataset
from tests.support import (
    BOX_SCHEMA,
    POINT_SCHEMA,
    frame,
    shared_dataset,
    collect_tuples,
)


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def test_window_bounds_are_pushed_down_to_scan(spark):
    points = (
        Dataset(spark, shared_dataset("sf0.001"))
        .table("geo_points")
        .select("point_id", *POINT)
    )
    plan = get_query_plan(points_in_window(points, QueryWindow(9, 2, -1, 4)))
    assert (
        "GreaterThan(x,-1.0), LessThan(x,9.0), GreaterThan(y,2.0), LessThan(y,4.0)"
        in plan
    )
    assert "ReadSchema: struct<point_id:bigint,x:double,y:double>" in plan


def test_stored_range_query_prunes_partitions_outside_window(spark, tmp_path):
    points = spark.range(10_000).selectExpr(
        "id", "double(id % 100) AS x", "double(id DIV 100) AS y"
    )
    store_by_location(points, str(tmp_path / "points"))
    stored = StoredPoints(spark, str(tmp_path / "points"))
    # Deliberately corrupt every tile except the lower-left one, so the query fails if it reads them.
    for file in (tmp_path / "points").rglob("*.parquet"):
        if "tile_xmin=-Infinity/tile_ymin=-Infinity" not in str(file):
            file.write_bytes(b"damaged")
    assert collect_tuples(stored.in_window(QueryWindow(0, 0, 2, 2))) == [(101, 1, 1)]


def test_stored_points_have_bounded_partition_count(cramped, tmp_path):
    points = cramped.range(2500).selectExpr(
        "id", "(id % 50) * 1e6D AS x", "(id DIV 50) * -0.1D AS y"
    )
    store_by_location(points, str(tmp_path / "points"))
    assert len({file.parent for file in tmp_path.rglob("*.parquet")}) == 2**3
    window = QueryWindow(1e7, -1, 4e7, -3)
    actual = StoredPoints(cramped, str(tmp_path / "points")).in_window(window)
    assert sorted(collect_tuples(actual)) == collect_tuples(
        points_in_window(points, window)
    )


def test_spatial_join_is_an_equi_join_that_broadcasts_only_small_windows(
    spark, cramped
):
    broadcast_plan, shuffle_plan = (
        get_query_plan(point_window_pairs(session, shared_dataset("sf0.01")))
        for session in (spark, cramped)
    )
    assert (
        "BroadcastHashJoin" in broadcast_plan
        and "hashpartitioning" not in broadcast_plan
    )
    assert "SortMergeJoin" in shuffle_plan
    assert not any(
        operator in broadcast_plan + shuffle_plan
        for operator in ("NestedLoop", "Cartesian", "Python")
    )


def test_broadcast_size_check_includes_string_length(cramped):
    points = frame(cramped, [(1, 1)], POINT_SCHEMA)
    for window_id, should_broadcast in (("w", True), ("w" * 5000, False)):
        windows = frame(cramped, [(window_id, 0, 0, 2, 2)], f"wid string, {BOX_SCHEMA}")
        for joined in (
            join_points(points, windows),
            join_lookup(points, windows.selectExpr("xmin AS x", "wid"), ["x"]),
        ):
            assert ("BroadcastHashJoin" in get_query_plan(joined)) == should_broadcast


def test_salted_join_spreads_duplicate_hot_key_rows_across_partitions(cramped):
    skewed_df = cramped.range(0, 900, 1, 12).selectExpr("IF(id % 3 = 0, -1, id) AS key")
    lookup_df = cramped.range(-1, 450).selectExpr("id AS key", "2 * id AS value")
    cramped.conf.set("spark.sql.adaptive.enabled", False)
    try:
        joined = collect_tuples(
            salted_join(skewed_df, lookup_df, ["key"], "left").selectExpr(
                "*", "spark_partition_id()"
            )
        )
    finally:
        cramped.conf.unset("spark.sql.adaptive.enabled")
    assert sorted(row[:2] for row in joined) == sorted(
        (k, 2 * k if k < 450 else None) for (k,) in collect_tuples(skewed_df)
    )
    assert len({partition_id for key, _, partition_id in joined if key == -1}) > 2


def test_salted_join_supports_nested_map_columns(cramped):
    nested_expr = "struct(id, map('a', id) AS tags, array(map('b', id)) AS history, parse_json('1') AS loose) AS row"
    skewed_df = cramped.range(0, 600, 1, 1).selectExpr(
        "IF(id % 2 = 0, -1, id) AS key", nested_expr
    )
    joined = salted_join(skewed_df, cramped.range(-1, 0).toDF("key"), ["key"])
    assert sorted(collect_tuples(joined.selectExpr("row.tags['a']"))) == [
        (n,) for n in range(0, 600, 2)
    ]


def test_tile_row_counts_are_bounded_under_spatial_skew(cramped):
    scale = "IF(id % 3 = 0, 1e-9D, 1e6D)"
    points = stage(
        cramped.range(6000).selectExpr(
            f"rand(1) * {scale} AS x", f"rand(2) * {scale} AS y"
        )
    )
    tiled_df = Tiling(points).place(points.frame, POINT * 2)
    in_bounds_df = tiled_df.filter(
        "tile_xmin <= x AND x < tile_xmax AND tile_ymin <= y AND y < tile_ymax"
    )
    tile_counts = [
        count for _, count in collect_tuples(in_bounds_df.groupBy("tile").count())
    ]
    assert sum(tile_counts) == 6000 and max(tile_counts) <= 2 * 24


def test_row_numbering_across_partitions(cramped):
    df = cramped.range(500).selectExpr(
        "id * 7 % 500 AS value", "int(value >= 400) AS key"
    )
    cramped.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        global_df = numbered(df, ["value"])
        per_key_df = with_group_row_number(df, ["key"], ["value"])
    finally:
        cramped.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert global_df.rdd.getNumPartitions() > 1
    assert collect_tuples(global_df.drop("key")) == [
        (value + 1, value) for value in range(500)
    ]
    assert all(
        row.pos == row.value % 400 + 1 and row.group_size == 400 - 300 * row.key
        for row in per_key_df.collect()
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
