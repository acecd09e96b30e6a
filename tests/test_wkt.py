"""Tests for WKT polygon parsing and the polygon join. All input lines, including malformed ones, are synthetic."""

import math

import pytest

from quadrille import cli
from quadrille.jobs import text_jobs
from quadrille.queries import get_reference_sql
from quadrille.sources.dataset import Dataset
from quadrille.sources.text import RejectedInputError
from quadrille.sources.wkt import parse_polygons, explode_ring_vertices
from tests.support import Plain, assert_same_rows, frame, shared_dataset, collect_tuples
from tests.test_text_jobs import write_input_file, read_part_files

TRIANGLE = "(0 0, 4 0, 0 4, 0 0)"
EXPECTED_STATUS_BY_WKT = {
    f"POLYGON ({TRIANGLE})": "ok",
    f' "multipolygon( ({TRIANGLE},{TRIANGLE}) ,\t({TRIANGLE}))"\r': "ok",
    "SRID=3857;POLYGON ZM ((-0 0 1 2, +4. 0 1 2, .0 4e0 1 2, 0 0 9 9))": "ok",
    "POLYGON EMPTY": "ok",
    "MULTIPOLYGON M EMPTY": "ok",
    None: "bad_geometry",
    "": "bad_geometry",
    "POLYGON p": "bad_geometry",
    f"POLYGON {TRIANGLE}": "bad_geometry",
    f"POLYGON ({TRIANGLE}": "bad_geometry",
    f'"POLYGON ({TRIANGLE})': "bad_geometry",
    f"POLYGON ({TRIANGLE} {TRIANGLE})": "bad_geometry",
    f"POLYGON (({TRIANGLE}))": "bad_geometry",
    f"MULTILINESTRING ({TRIANGLE})": "bad_geometry",
    "POLYGON (())": "bad_coordinate",
    "POLYGON ((0 0, 4, 0 4, 0 0))": "bad_coordinate",
    "POLYGON ((0 0, 4 NaN, 0 4, 0 0))": "bad_coordinate",
    "POLYGON ((0 0, 4 1e999, 0 4, 0 0))": "bad_coordinate",
    "POLYGON ((0 0, 4 0, 0 4, 0 0,))": "bad_coordinate",
    "POLYGON ((0 0, 4 0, 4 4, 0 4))": "open_ring",
    f"POLYGON ({TRIANGLE}, (1 1, 2 1, 1 1))": "open_ring",
}


def test_parse_polygons_assigns_validation_status(spark):
    parsed_df = parse_polygons(
        frame(spark, [(wkt,) for wkt in EXPECTED_STATUS_BY_WKT], "shape string"),
        "shape",
    )
    assert (
        dict(collect_tuples(parsed_df.select("shape", "verdict")))
        == EXPECTED_STATUS_BY_WKT
    )


def test_large_multipolygon_round_trips_exactly(spark):
    large_ring = [
        (1e7 * math.cos(n / 8000), 1e-7 * math.sin(n / 8000)) for n in range(50_000)
    ]
    small_rings = [
        [(n / 3, 0.0), (n / 3 + 0.1, 0.0), (n / 3, 0.1)] for n in range(20_000)
    ]
    ring_wkts = [
        "(" + ",".join(f"{x!r} {y!r}" for x, y in [*ring, ring[0]]) + ")"
        for ring in [large_ring, *small_rings]
    ]
    wkt = f"MULTIPOLYGON (({','.join(ring_wkts[:10_000])}), ({'),('.join(ring_wkts[10_000:])}))"
    parsed_df = parse_polygons(
        frame(spark, [(7, wkt)], "key int, shape string"), "shape"
    ).filter("verdict = 'ok'")
    expected = [
        (7, n, pos, *vertex)
        for n, ring in enumerate([large_ring, *small_rings])
        for pos, vertex in enumerate(ring)
    ]
    assert sorted(collect_tuples(explode_ring_vertices(parsed_df, "key"))) == expected


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ([], "atoll,1,1,3\ntwice,1,1,1,1\n"),
        (["--border", "--ids-per-line=4"], "atoll,1,1,3,4\natoll,5\ntwice,1,1,1,1\n"),
    ],
)
def test_polygon_join_handles_holes_and_islands_and_quarantines_invalid_lines(
    spark, tmp_path, options, expected
):
    nested_wkt = "MULTIPOLYGON (((0 0, 9 0, 9 9, 0 9, 0 0), (3 3, 3 8, 8 8, 8 3, 3 3)), ((5 5, 7 5, 5 7, 5 5)))"
    lines = [
        f"atoll,{nested_wkt}",
        *[f"twice,POLYGON ({TRIANGLE})"] * 2,
        "",
        "none,POLYGON EMPTY",
        "lone",
        "x,POINT (1 1)",
    ]
    points_path = write_input_file(
        tmp_path, "points", "1,1,1\n1,1,1\n2,4,4\n3,5.5,5.5\n4,6,6\n5,9,2\n6,10,10\n"
    )
    polygons_path = write_input_file(tmp_path, "polygons", "\n".join(lines))
    output_dir = tmp_path / "out"
    cli.main(["polygon-join", *options, points_path, polygons_path, str(output_dir)])
    assert read_part_files(output_dir) == expected
    rejected_df = spark.read.parquet(
        text_jobs.rejects_path(str(output_dir), "windows")
    ).select("line", "verdict")
    assert dict(collect_tuples(rejected_df)) == {
        "lone": "short",
        "x,POINT (1 1)": "bad_geometry",
    }


def test_polygon_join_fails_on_open_ring_in_strict_mode(spark, tmp_path):
    input_paths = write_input_file(tmp_path, "points", "1,1,1\n"), write_input_file(
        tmp_path, "polygons", "w,POLYGON ((0 0, 4 0, 4 4, 0 4))\n"
    )
    with pytest.raises(RejectedInputError, match="open_ring"):
        text_jobs.polygon_join(spark, *input_paths, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()


def test_polygon_join_on_rectangles_matches_window_join(spark, tmp_path):
    reference_db = Plain(data_dir := shared_dataset("sf0.001"))
    windows = reference_db.rows(
        "SELECT name, xmin, ymin, xmax, ymax FROM boxes WHERE source = 'window_lines'"
    )
    lines = [
        f"{wid},POLYGON (({w} {s}, {e} {s}, {e} {n}, {w} {n}, {w} {s}))\n"
        for wid, w, s, e, n in windows
    ]
    points_path = Dataset(spark, data_dir).as_text_files("point_lines", False)
    polygons_path = write_input_file(tmp_path, "in", "".join(lines))
    actual_df = text_jobs.polygon_join(
        spark, points_path, polygons_path, str(tmp_path / "out")
    )
    assert_same_rows(
        collect_tuples(actual_df),
        reference_db.run(get_reference_sql("point_join_job"))[1],
    )
