"""Tests for stateful streaming jobs: results after failure recovery, and state store contents."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quadrille.sources.dataset import SCHEMAS, Dataset
from quadrille.streaming.feeds import PointEditMatches
from quadrille.streaming.geofence import AlertRules, GeofenceAlerts
from tests import samples
from tests.expectations import assert_correct_result
from tests.support import Plain, arrow_table, stop_before_publishing, collect_tuples

# Daylight saving time starts shortly after this in the test time zone.
START = datetime(2024, 3, 10, 1)
HOUR = timedelta(hours=1)


class Feed:
    """A file-based streaming source that receives a table's rows as Parquet files."""

    def __init__(self, spark, base_dir: Path, table: str):
        self.folder = base_dir / f"{table}_feed"
        self.schema = SCHEMAS[table]
        self.folder.mkdir()
        self.stream = spark.readStream.schema(self.schema).parquet(str(self.folder))

    def deliver(self, rows: list[tuple]) -> None:
        pq.write_table(
            arrow_table(rows, self.schema),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )


@pytest.fixture
def narrow(spark):
    """Return a session with few shuffle partitions, since each has a state store to load and commit."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    return session


def make_device_positions() -> list[tuple]:
    """Generate positions in arrival order, with gaps near the thresholds, tied timestamps, duplicates and delays."""
    rng, rows = random.Random(0), []
    for device in (1, 2, 3, 2**62 + 1):
        event_time, x = START, 5.0
        for _ in range(130):
            event_time += timedelta(
                seconds=rng.choice((0, 20, 60, 60, 119.999999, 120, 300, 300.000001))
            )
            x = rng.choice((x, x, x, 0.0, 5.0, 10.0, 15.0, 30.0))
            delays = rng.choices(
                (-30, 1, 1, 1, 1800, 3600, 3600.000001), k=rng.choice((1, 1, 2))
            )
            rows += [
                (
                    len(rows),
                    x,
                    5.0,
                    device,
                    event_time,
                    event_time + timedelta(seconds=delay),
                )
                for delay in delays
            ]
    rows += [
        (-1, 5.0, 5.0, None, START, START),
        (-2, None, 5.0, 1, START, START),
        (-3, 5.0, 5.0, 1, None, START),
    ]
    far_past = datetime(1960, 1, 1)
    far_future = datetime(2900, 1, 1)
    rows += [
        (-4, 5.0, 5.0, 9, far_past, far_past),
        (-5, 5.0, 5.0, 9, far_future, START),
    ]
    return sorted(rows, key=lambda row: row[5])


def test_appends_finalized_alerts_and_evicts_idle_devices(narrow, tmp_path):
    points = make_device_positions()
    windows = [
        ("a", 0, 0, 10, 9),
        ("a", 20, 9, 10, 0),
        ("b", 7, 0, 20, 9),
        ("b", 8, 0, 19, 9),
    ]
    data_dir = samples.write_dataset(
        {**samples.make_empty_tables(), "geo_points": points, "geo_windows": windows},
        tmp_path,
    )
    feed = Feed(narrow, tmp_path, "geo_points")
    rules = AlertRules(slice=timedelta(minutes=25))

    def restart_job() -> GeofenceAlerts:
        return GeofenceAlerts(
            narrow, f"{data_dir}/job", Dataset(narrow, data_dir).windows(), rules
        )

    def read_devices_in_state() -> set[int]:
        state_df = narrow.read.format("statestore").load(f"{data_dir}/job/checkpoint")
        return {
            device for (device,) in collect_tuples(state_df.select("key.device_id"))
        }

    feed.deliver(points[:300])
    early_alerts = collect_tuples(restart_job().catch_up(feed.stream))
    assert len(read_devices_in_state()) == 5
    feed.deliver(points[300:450])
    with stop_before_publishing("late/versions"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        restart_job().catch_up(feed.stream)
    feed.deliver(points[450:])
    (job := restart_job()).advance_to(points[-1][5] + 2 * HOUR)
    job.catch_up(feed.stream)
    assert read_devices_in_state() == {9}

    alerts = job.finish(feed.stream).toArrow()
    assert_correct_result("stream_geofence_alerts", alerts, Plain(data_dir))
    assert (
        set(alerts["alert"].to_pylist()) == {"enter", "dwell", "leave", "lost"}
        and not read_devices_in_state()
    )
    watermark = points[299][5] - HOUR
    assert {
        row
        for row in collect_tuples(alerts)
        if row[3] < watermark - timedelta(milliseconds=2)
    } <= set(early_alerts)
    assert len(early_alerts) > 20 and max(row[3] for row in early_alerts) < watermark
    assert sorted(collect_tuples(job.late.read())) == sorted(
        row for row in points if row[4] and row[5] - row[4] > HOUR
    )


@pytest.mark.parametrize(
    "memory", [timedelta(days=3), timedelta(0)], ids=["remembering", "forgetting"]
)
def test_point_edit_join_emits_each_match_once_despite_late_data(
    narrow, tmp_path, memory
):
    rng = random.Random(1)

    def random_time() -> datetime:
        return START + timedelta(
            hours=12 * rng.randint(0, 8), microseconds=rng.choice((0, 0, 1))
        )

    def random_xy() -> list[float]:
        return [128.0 * rng.randint(-3, 3), 128.0 * rng.randint(-3, 3)]

    points = [
        (
            n // 2,
            *random_xy(),
            1,
            ts := random_time(),
            ts + rng.choice((HOUR, 99 * HOUR)),
        )
        for n in range(240)
    ]
    points += [*points[:30], (999, 0.0, 0.0, 1, None, START)]
    edits = [
        (
            n,
            n % 7,
            rng.choice(("put", "put", "delete")),
            *random_xy(),
            *random_xy(),
            None,
            random_time(),
        )
        for n in range(60)
    ]
    edits += [
        (n, 8, "put", -9e6, -9e6, 100.0, 9e6, None, random_time())
        for n in range(60, 66)
    ]
    edits = rng.sample(edits * 2, 2 * len(edits))
    data_dir = samples.write_dataset(
        {**samples.make_empty_tables(), "geo_points": points, "rect_edits": edits},
        tmp_path,
    )
    point_feed = Feed(narrow, tmp_path, "geo_points")
    edit_feed = Feed(narrow, tmp_path, "rect_edits")

    def deliver_and_restart(batch_index: int) -> PointEditMatches:
        point_feed.deliver(points[batch_index::3])
        edit_feed.deliver(edits[batch_index::3])
        return PointEditMatches(
            narrow,
            f"{data_dir}/job",
            edit_feed.stream,
            memory=memory,
            clock_slack=timedelta(0),
        )

    deliver_and_restart(0).catch_up(point_feed.stream)
    with stop_before_publishing("result/versions"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        deliver_and_restart(1).catch_up(point_feed.stream)
    (
        query := (job := deliver_and_restart(2)).start(point_feed.stream)
    ).awaitTermination()

    matches = job.result().toArrow()
    assert_correct_result("stream_point_edit_join", matches, Plain(data_dir))
    assert matches.num_rows > 500 and set(matches["is_late"].to_pylist()) == {
        False,
        True,
    }
    total_state_rows = sum(
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    )
    first_batch_updates = query.recentProgress[0].stateOperators[0].numRowsUpdated
    assert (total_state_rows > 2 * first_batch_updates) == bool(memory)
