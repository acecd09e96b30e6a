"""Tests for geofence alerts when multiple devices share a state store key."""

import random
from datetime import timedelta

import pyarrow as pa

from quadrille.sources.dataset import Dataset
from quadrille.streaming.geofence import AlertRules, GeofenceAlerts
from tests import samples
from tests.expectations import assert_correct_result
from tests.support import Plain, collect_tuples
from tests.test_live_feeds import HOUR, START, Feed


def test_devices_share_state_keys_and_are_evicted_when_idle(spark, tmp_path):
    session = spark.newSession()
    rng = random.Random(0)
    points = []
    session.conf.set("spark.sql.shuffle.partitions", 2)
    # Synthetic positions. Only devices 0 and 1 report again, hours later.
    starts = [(device, START) for device in range(-150, 150)] + [
        (device, START + 4 * HOUR) for device in (0, 1)
    ]
    for device, event_time in starts:
        for _ in range(8):
            event_time += timedelta(seconds=rng.choice((0, 60, 120, 300, 301)))
            points.append(
                (
                    len(points),
                    rng.choice((5.0, 5.0, 8.0, 15.0, 30.0)),
                    5.0,
                    device,
                    event_time,
                    event_time,
                )
            )
    points.sort(key=lambda row: row[5])
    windows = [("a", 0, 0, 10, 9), ("b", 7, 0, 20, 9)]
    data_dir = samples.write_dataset(
        {**samples.make_empty_tables(), "geo_points": points, "geo_windows": windows},
        tmp_path,
    )
    feed = Feed(session, tmp_path, "geo_points")
    job = GeofenceAlerts(
        session,
        f"{data_dir}/job",
        Dataset(session, data_dir).windows(),
        AlertRules(lanes=3),
    )

    def read_devices_per_key() -> list[set[int]]:
        state_df = (
            session.read.format("statestore")
            .load(f"{data_dir}/job/checkpoint")
            .select("value.groupState.sightings")
        )
        return [
            set(pa.ipc.open_stream(blob).read_all()["device"].to_pylist())
            for (blob,) in collect_tuples(state_df)
        ]

    feed.deliver(points[:1500])
    job.catch_up(feed.stream)
    assert list(map(len, read_devices_per_key())) == [100] * 3
    feed.deliver(points[1500:])
    job.catch_up(feed.stream)
    assert sorted(map(sorted, read_devices_per_key())) == [[0], [1]]
    assert_correct_result(
        "stream_geofence_alerts", job.finish(feed.stream).toArrow(), Plain(data_dir)
    )
    assert not read_devices_per_key()
