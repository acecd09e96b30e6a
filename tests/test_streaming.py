"""Tests that streaming jobs match the batch results, even after a failure during a micro-batch."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quadrille.operators.join import join_points
from quadrille.operators.range_query import QueryWindow
from quadrille.operators.validation import usable_points
from quadrille.sources.dataset import SCHEMAS, Dataset
from quadrille.streaming.joins import (
    HourlyCounts,
    LatestPositions,
    PointMatches,
    RectangleLists,
)
from quadrille.streaming.range_query import RangeQueryStream, read_line_stream
from quadrille.streaming.shapes import DeviceHulls, DistrictClosestPairs, UnionOutline
from tests.expectations import assert_correct_result
from tests.support import Plain, Stopped, collect_tuples

JOBS = {
    "stream_point_join": ("geo_points", PointMatches, lambda data: [data.windows()]),
    "stream_rect_join": ("geo_rects", RectangleLists, lambda data: [data.windows()]),
    "stream_district_hourly_counts": (
        "geo_points",
        HourlyCounts,
        lambda data: [data.districts(), timedelta(hours=1)],
    ),
    "stream_latest_positions": (
        "geo_points",
        LatestPositions,
        lambda data: [data.windows()],
    ),
    "stream_device_hulls": ("geo_points", DeviceHulls, lambda data: []),
    "stream_closest_pair": (
        "geo_points",
        DistrictClosestPairs,
        lambda data: [data.districts()],
    ),
    "stream_union_outline": ("geo_rects", UnionOutline, lambda data: []),
}


def run_with_a_stop(name: str, data: Dataset, folder: Path):
    """Stream a table as three files, injecting a failure right after the second file's result is written."""
    table_name, job_class, get_job_args = JOBS[name]
    arrow_table = pq.read_table(f"{data.folder}/{table_name}.parquet")
    (folder / "in").mkdir()
    stream = data.spark.readStream.schema(SCHEMAS[table_name]).parquet(
        str(folder / "in")
    )

    def write_input_and_create_job(start: int, end: int):
        pq.write_table(arrow_table[start:end], folder / "in" / f"{start}.parquet")
        return job_class(data.spark, str(folder / "state"), *get_job_args(data))

    write_input_and_create_job(0, 3).catch_up(stream)
    job = write_input_and_create_job(3, 120)
    original_replace = job.table.replace

    def replace_and_fail(*args, **kwargs):
        original_replace(*args, **kwargs)
        raise Stopped

    job.table.replace = replace_and_fail
    with pytest.raises(StreamingQueryException, match="Stopped"):
        job.catch_up(stream)
    return (
        write_input_and_create_job(120, arrow_table.num_rows).catch_up(stream).toArrow()
    )


@pytest.fixture(scope="module")
def results(spark, awkward, tmp_path_factory):
    with ThreadPoolExecutor(len(JOBS)) as pool:
        data = Dataset(spark, awkward)
        yield {
            name: pool.submit(
                run_with_a_stop, name, data, tmp_path_factory.mktemp(name)
            )
            for name in JOBS
        }


def test_spatial_join_accepts_streaming_input(session, awkward, tmp_path):
    data = Dataset(session, awkward)
    matches = join_points(usable_points(data.as_stream("geo_points")), data.windows())
    writer = matches.select("wid", "point_id", "x", "y").writeStream.trigger(
        availableNow=True
    )
    writer.start(
        f"{tmp_path}/out", "parquet", checkpointLocation=f"{tmp_path}/checkpoint"
    ).awaitTermination()
    assert_correct_result(
        "point_window_pairs",
        session.read.parquet(f"{tmp_path}/out").toArrow(),
        Plain(awkward),
    )


def test_range_query_stream_resumes_and_stores_rejected_lines(spark, tmp_path):
    (tmp_path / "in").mkdir()
    lines = read_line_stream(spark, str(tmp_path / "in"))
    # The input lines are synthetic test data.
    for file_index, content in enumerate(
        ("1,1,1\n2,0,1\nP3,1,1\n", "1,1,1\n\n4,-0.5E0,1\n5,1.5,.5\n")
    ):
        (tmp_path / "in" / f"{file_index}.txt").write_text(content)
        matches = RangeQueryStream(
            spark, str(tmp_path / "state"), QueryWindow(2, 2, 0, 0)
        ).catch_up(lines)
    assert sorted(collect_tuples(matches)) == [(1, 1, 1), (1, 1, 1), (5, 1.5, 0.5)]
    assert collect_tuples(spark.read.parquet(str(tmp_path / "state" / "rejected"))) == [
        ("P3,1,1", "bad_id")
    ]
