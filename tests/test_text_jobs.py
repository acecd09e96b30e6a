"""Tests for text job output files. All input lines, including malformed ones, are synthetic."""

from pathlib import Path
from unittest import mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from quadrille import cli
from quadrille.jobs import text_jobs
from quadrille.plans.staging import stage
from quadrille.sources import text
from quadrille.sources.sinks import write_lines
from tests import brute_force as brute
from tests.support import frame, collect_tuples

WINDOWS_CSV = "2,0,0,10,10\n10,10,10,0,0\n2,4,4,6,6\nunused,50,50,60,60\n"
POINTS_CSV = "0,0\n1E7 , 0.0001\n123,-5,extra\n123,-4\n-0,0\n200,-1\n"


def write_input_file(directory: Path, name: str, content: str) -> str:
    (directory / name).parent.mkdir(parents=True, exist_ok=True)
    (directory / name).write_bytes(content.encode())
    return str(directory / name)


def read_part_files(output_dir: Path) -> str:
    assert (output_dir / "_SUCCESS").exists()
    return "".join(part.read_text() for part in sorted(output_dir.glob("part-*")))


@pytest.mark.parametrize(
    ("command", "inputs", "expected"),
    [
        (
            "range",
            [
                "10,1,1\r\n9,2,2\r\n\r\n09,3,3\r\n4,0,5\r\n",
                "\n10,10,0,0\n-9,-9,99,99\n",
            ],
            "9\n9\n10\n",
        ),
        ("join", ["10,5,5\n9,1,1\n3,0,5\n", WINDOWS_CSV], "10,9,10\n2,9,10,10\n"),
        ("join", ["7,10,10,11,11\n8,20,20,21,21\n", WINDOWS_CSV], "10,7\n2,7\n"),
        (
            "union",
            ["x1,y1,x2,y2\n0,0,1,1\n2,1,1,0\n"],
            "0.0,0.0\n0.0,1.0\n2.0,0.0\n2.0,1.0\n",
        ),
        (
            "join --mode=points --ids-per-line=2",
            ["10,5,5,extra\n9,1,1\n", WINDOWS_CSV],
            "10,9,10\n2,9,10\n2,10\n",
        ),
        (
            "union --all-nodes",
            ["0,0,1,1\n2,1,1,0\n"],
            "0.0,0.0\n0.0,1.0\n1.0,0.0\n1.0,1.0\n2.0,0.0\n2.0,1.0\n",
        ),
        ("hull", [POINTS_CSV], "0.0,0.0\n123.0,-5.0\n1.0E7,1.0E-4\n"),
        ("closest-pair", [POINTS_CSV], "123.0,-5.0\n123.0,-4.0\n"),
        ("farthest-pair", [POINTS_CSV], "0.0,0.0\n1.0E7,1.0E-4\n"),
    ],
)
def test_commands_write_sorted_lines(spark, tmp_path, command, inputs, expected):
    paths = [
        write_input_file(tmp_path, f"{index}.txt", content)
        for index, content in enumerate(inputs)
    ]
    cli.main([*command.split(), *paths, str(tmp_path / "out")])
    assert read_part_files(tmp_path / "out") == expected


@pytest.mark.parametrize("option", ["--single-file", "--no-single-file"])
def test_skyline_output_is_partitioned_by_direction_with_root_success_marker(
    spark, tmp_path, option
):
    cli.main(
        [
            "skyline",
            option,
            write_input_file(tmp_path, "xy.txt", POINTS_CSV + "n/a,1\n"),
            str(output_dir := tmp_path / "out"),
        ]
    )
    partition_dirs = sorted(output_dir.glob("direction=*"))
    assert {
        directory.name[-2:]: "".join(
            map(Path.read_text, sorted(directory.glob("part-*")))
        )
        for directory in partition_dirs
    } == {
        "ne": "1.0E7,1.0E-4\n",
        "nw": "0.0,0.0\n1.0E7,1.0E-4\n",
        "se": "123.0,-5.0\n200.0,-1.0\n1.0E7,1.0E-4\n",
        "sw": "0.0,0.0\n123.0,-5.0\n",
    }
    assert (
        read_part_files(output_dir) == ""
        and spark.read.parquet(text_jobs.rejects_path(str(output_dir))).count() == 1
    )


@pytest.mark.parametrize("single_file", [False, True])
def test_output_is_globally_sorted_in_single_or_multiple_files(
    cramped, tmp_path, single_file
):
    points_path = write_input_file(
        tmp_path, "points", "".join(f"{i * 37 % 200},1,1\n" for i in range(200))
    )
    window_path = write_input_file(tmp_path, "window", "0,0,2,2")
    cramped.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        text_jobs.range_query(
            cramped,
            points_path,
            window_path,
            str(tmp_path / "out"),
            single_file=single_file,
        )
    finally:
        cramped.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert read_part_files(tmp_path / "out") == "".join(f"{i}\n" for i in range(200))
    assert (len(list(tmp_path.glob("out/part-*"))) == 1) == single_file


def test_existing_output_raises_and_is_not_overwritten(spark, tmp_path):
    existing_path = write_input_file(tmp_path, "out/earlier", "result")
    with pytest.raises(FileExistsError):
        text_jobs.convex_hull(
            spark,
            write_input_file(tmp_path, "points", POINTS_CSV),
            str(tmp_path / "out"),
        )
    assert [str(path) for path in (tmp_path / "out").iterdir()] == [existing_path]


def test_invalid_lines_fail_in_strict_mode_and_are_quarantined_otherwise(
    spark, tmp_path
):
    points_path = write_input_file(tmp_path, "points", "1,1\n7\n\n1,n/a\n")
    output_dir = str(tmp_path / "out")
    with pytest.raises(text.RejectedInputError, match="2 unusable lines"):
        text_jobs.convex_hull(spark, points_path, output_dir, strict=True)
    assert not Path(output_dir).exists()
    text_jobs.convex_hull(spark, points_path, output_dir)
    rejected_df = spark.read.parquet(text_jobs.rejects_path(output_dir))
    assert sorted(collect_tuples(rejected_df.drop("file"))) == [
        ("1,n/a", "bad_coordinate"),
        ("7", "short"),
    ]


@pytest.mark.parametrize("job", [text_jobs.convex_hull, text_jobs.farthest_pair])
def test_hull_jobs_prune_interior_points_before_staging(spark, tmp_path, job):
    points = [(float(n * 37 % 199), float(n * 91 % 211)) for n in range(40_000)]
    points_path = write_input_file(
        tmp_path, "points", "".join(f"{x},{y}\n" for x, y in points)
    )
    staged = []

    def stage_spy(df, **aggregates):
        staged.append(stage(df, **aggregates))
        return staged[-1]

    with mock.patch.object(text, "stage", stage_spy):
        actual = collect_tuples(
            job(spark, points_path, str(tmp_path / "out")).select("x", "y")
        )
    hull = brute.hull(points)
    assert actual == sorted(
        hull if job is text_jobs.convex_hull else brute.farthest(hull)[:2]
    )
    assert staged[0].rows < len(points) / 5


def test_closest_pair_job_preserves_duplicate_rejected_lines(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    text_jobs.closest_pair(
        spark, write_input_file(tmp_path, "points", "1,1\n7\n1,1\n7\n2,2\n"), output_dir
    )
    assert (
        collect_tuples(
            spark.read.parquet(text_jobs.rejects_path(output_dir)).drop("file")
        )
        == [("7", "short")] * 2
    )


def test_range_query_requires_valid_window(spark, tmp_path):
    points_path = write_input_file(tmp_path, "points", "1,1,1")
    windows_path = write_input_file(tmp_path, "windows", "\n1,2\n")
    with pytest.raises(ValueError, match="no usable window"):
        text_jobs.range_query(spark, points_path, windows_path, str(tmp_path / "out"))


def test_failed_write_is_not_marked_complete(spark, tmp_path):
    with pytest.raises((Py4JJavaError, PySparkException)):
        write_lines(
            spark.range(0, 4, 1, 2),
            "IF(id = 3, raise_error('stopped'), id)",
            str(tmp_path / "out"),
        )
    assert not [*tmp_path.glob("out/_SUCCESS"), *tmp_path.glob("out/part-*")]


@pytest.mark.parametrize(
    ("first", "mode"),
    [
        ("1,2,3", "points"),
        ("id,x,y", "points"),
        ("1,2,3,", "rectangles"),
        ("", "rectangles"),
    ],
)
def test_join_mode_is_inferred_from_first_line_of_first_nonempty_file(
    spark, tmp_path, first, mode
):
    other_mode_line = "1,2,3\n" if mode == "rectangles" else "1,2,3,4,5\n"
    write_input_file(tmp_path, "in put/a", "")
    write_input_file(tmp_path, "in put/b é 1%", f"{first}\n{other_mode_line}")
    write_input_file(tmp_path, "in put/c", other_mode_line * 50)
    assert text_jobs.join_mode(spark, str(tmp_path / "in put")) == mode


def test_parse_lines_assigns_validation_status(spark):
    lines_by_status = {
        "ok": ["1,2,3", " +01 ,\t-.5e+1 , 3.,extra", "-9223372036854775808,1e-999,0"],
        "blank": ["", " \t\r"],
        "short": ["1,2", "1;2;3", "\u00a0"],
        "bad_id": ["1.0,2,3", ",2,3", "9223372036854775808,2,3", "P1,NaN,3"],
        "bad_coordinate": [
            "1,NaN,3",
            "1,1e999,3",
            "1,2,",
            "1,2f,3",
            "1,0x1p1,3",
            "1,.,3",
            "1,2,3\u0085",
            "1,\x002,3",
        ],
    }
    lines_df = frame(
        spark,
        [(line, status) for status, lines in lines_by_status.items() for line in lines],
        "line string, wanted string",
    )
    assert (
        not text.parse_lines(lines_df, text.POINTS_WITH_ID)
        .filter("NOT verdict <=> wanted")
        .collect()
    )
