"""Emit alerts when a device enters, dwells in, leaves or stops reporting inside a geofence (a window ID).

Incoming positions are joined with the windows and buffered in Spark's keyed state until the watermark
guarantees that no earlier position can still arrive on time. Event-time timeouts then emit the
finalized alerts and evict the state of inactive devices.

An alert depends only on the position fixes from the preceding minutes. State is therefore keyed by time
slice, and each slice keeps a copy of the fixes in its lookback period but nothing older. This spreads
even a single busy device's backlog across many tasks. Python overhead is far higher per key than per
fix, so devices are bucketed into lanes by ID modulo the lane count, and each lane is processed together.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quadrille.functions.geometry import POINT
from quadrille.functions.sql import interval
from quadrille.kernels.columns import factorize_keys, run_start_mask
from quadrille.operators.join import join_points
from quadrille.operators.piles import trim_box_clusters
from quadrille.operators.validation import usable_points
from quadrille.plans.concurrency import run_concurrently
from quadrille.plans.staging import stage
from quadrille.sources.files import Location
from quadrille.sources.store import Table
from quadrille.streaming.job import StreamJob

_MICROSECOND = timedelta(microseconds=1)
_MILLISECOND = timedelta(milliseconds=1)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# Spark event time starts in 1970 and pandas timestamps end in 2262, so received_at is clamped to
# [_FIRST_TICK, _LAST_TICK]. Only the end-of-stream tick advances event time past that range.
_FIRST_TICK, _LAST_TICK, _END_TICK = (
    days * (timedelta(days=1) // _MICROSECOND) for days in (1, 80_000, 100_000)
)

_ALERT_SCHEMA = "device_id long, wid string, alert string, time long"
_STATE_SCHEMA = "told_until long, sightings binary"
_ALERT_TYPES = np.array(["enter", "dwell", "leave", "lost"], object)

# Device ID, time in microseconds, location, and the ID of a containing window (or null).
_OBSERVATION_SCHEMA = pa.schema(
    {"device": "int64", "time": "int64", "x": "double", "y": "double", "wid": "string"}
)


@dataclass(frozen=True)
class AlertRules:
    """Alert thresholds. A visit ends after a gap longer than ``silence`` and raises a dwell alert after ``dwell``.
    Positions received more than ``late_after`` after measurement go to a separate table. Positions must arrive
    in ``received_at`` order, to within ``disorder``. ``slice`` and ``lanes`` (state keys per slice) only affect
    partitioning, and must not change across restarts. A prime lane count distributes IDs most evenly.
    """

    dwell: timedelta = timedelta(minutes=2)
    silence: timedelta = timedelta(minutes=5)
    late_after: timedelta = timedelta(hours=1)
    disorder: timedelta = timedelta(0)
    slice: timedelta = timedelta(hours=6)
    lanes: int = 251

    @property
    def lookback(self) -> int:
        """The history needed to compute an alert, in microseconds. A dwell alert depends on the gap
        before the alert, the visit so far, and the gap before the visit."""
        return (self.dwell + 2 * self.silence) // _MICROSECOND

    def alerts(self, tracks: pa.Table) -> dict[str, np.ndarray]:
        """Compute the alert columns from the output of ``_build_tracks``, assuming no more observations follow."""
        dwell = self.dwell // _MICROSECOND
        max_gap = self.silence // _MICROSECOND
        device = tracks["device"].to_numpy()
        time = tracks["time"].to_numpy()
        wid = factorize_keys(tracks, ["wid"])
        is_fix_start = run_start_mask(device, time)
        fix_id = np.cumsum(is_fix_start) - 1
        next_time = np.roll(time[is_fix_start], -1)
        track_continues = ~np.roll(run_start_mask(device[is_fix_start]), -1) & (
            next_time - time[is_fix_start] <= max_gap
        )

        inside_idx = np.flatnonzero(tracks["wid"].is_valid().to_numpy())
        inside_idx = inside_idx[np.argsort(wid[inside_idx], kind="stable")]
        is_entry = (
            run_start_mask(
                wid[inside_idx], fix_id[inside_idx] - np.arange(len(inside_idx))
            )
            | ~track_continues[fix_id[inside_idx] - 1]
        )
        dwell_reached = (
            time[inside_idx] - time[inside_idx[is_entry]][np.cumsum(is_entry) - 1]
            >= dwell
        )
        enter_idx = inside_idx[is_entry]
        last_idx = inside_idx[np.roll(is_entry, -1)]
        dwell_idx = inside_idx[dwell_reached & (is_entry | ~np.roll(dwell_reached, 1))]
        leave_idx = last_idx[track_continues[fix_id[last_idx]]]
        lost_idx = last_idx[~track_continues[fix_id[last_idx]]]
        alert_idx = np.concatenate(
            idx_by_type := [enter_idx, dwell_idx, leave_idx, lost_idx]
        )
        return {
            "device_id": device[alert_idx],
            "wid": tracks["wid"].take(alert_idx).to_numpy(),
            "alert": np.repeat(_ALERT_TYPES, list(map(len, idx_by_type))),
            "time": np.concatenate(
                [
                    time[enter_idx],
                    time[dwell_idx],
                    next_time[fix_id[leave_idx]],
                    time[lost_idx] + max_gap,
                ]
            ),
        }


def _build_tracks(observations: pa.Table) -> pa.Table:
    """Sort and deduplicate fixes by device and time, keeping one row per containing window ID, or one with null."""
    device, time, x, y = (
        observations[name].to_numpy() for name in ("device", "time", *POINT)
    )
    wid = np.where(
        observations["wid"].is_valid().to_numpy(),
        factorize_keys(observations, ["wid"]),
        len(time),
    )
    order = np.lexsort((wid, y, x, time, device))
    device, time, x, y, wid = (values[order] for values in (device, time, x, y, wid))
    is_fix_start = run_start_mask(device, time)
    fix_start_idx = np.flatnonzero(is_fix_start)[np.cumsum(is_fix_start) - 1]
    is_extra_window = (
        (x == x[fix_start_idx])
        & (y == y[fix_start_idx])
        & run_start_mask(wid)
        & (wid < len(time))
    )
    return observations.take(order[is_fix_start | is_extra_window])


def _serialize_tracks(tracks: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, _OBSERVATION_SCHEMA, options=options) as writer:
        writer.write_table(tracks)
    return sink.getvalue().to_pybytes()


def _emit_alerts(
    rules: AlertRules, key: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit the alerts before the watermark for one lane and time slice, and set the next timeout."""
    slice_id = int(key[1])
    slice_micros = rules.slice // _MICROSECOND
    slice_start = slice_id * slice_micros
    slice_end = (slice_id + 1) * slice_micros
    watermark = 1000 * state.getCurrentWatermarkMs()
    final_until = (
        -math.inf
        if watermark <= _FIRST_TICK
        else math.inf if watermark > _LAST_TICK else watermark
    )

    emitted_until, buffered = state.getOption or (slice_start, None)
    chunks = (
        [
            pa.ipc.open_stream(
                buffered, options=pa.ipc.IpcReadOptions(use_threads=False)
            ).read_all()
        ]
        if buffered
        else []
    )
    for pdf in filter(len, pdfs):
        incoming = pa.table(
            [pa.array(pdf[field.name], field.type) for field in _OBSERVATION_SCHEMA],
            schema=_OBSERVATION_SCHEMA,
        )
        time = incoming["time"].to_numpy()
        chunks.append(incoming.filter((time >= final_until) & (time < slice_end)))
    if not any(map(len, chunks)):
        state.remove()
        return

    tracks = (
        chunks[0]
        if buffered and len(chunks) == 1
        else _build_tracks(pa.concat_tables(chunks))
    )
    alerts = rules.alerts(tracks)
    is_pending = (alerts["time"] >= emitted_until) & (alerts["time"] < slice_end)
    is_final = alerts["time"] < final_until
    if (emit_mask := is_pending & is_final).any():
        yield pd.DataFrame({name: values[emit_mask] for name, values in alerts.items()})

    time = tracks["time"].to_numpy()
    is_track_start = run_start_mask(tracks["device"].to_numpy())
    expiry = np.minimum(
        time[np.roll(is_track_start, -1)] + rules.silence // _MICROSECOND, slice_end - 1
    )[np.cumsum(is_track_start) - 1]
    if not (
        retain_mask := (expiry >= final_until) & (time >= final_until - rules.lookback)
    ).any():
        state.remove()
        return
    state.update(
        (max(emitted_until, final_until), _serialize_tracks(tracks.filter(retain_mask)))
    )
    timeout_at = int(
        alerts["time"][is_pending & ~is_final].min(
            initial=expiry[retain_mask].min(initial=_LAST_TICK)
        )
    )
    state.setTimeoutTimestamp(max(timeout_at, _FIRST_TICK) // 1000)


def _epoch_micros_expr(time_expr: str) -> str:
    return f"bigint(cast({time_expr} - {_EPOCH} AS decimal(20, 6)) * 1000000)"


class GeofenceAlerts(StreamJob):
    """Appends finalized alerts to a table of ``device_id``, ``wid``, ``alert`` and ``alert_at``.

    A device's track has one fix per ``seen_at``, the one with the smallest (x, y). A visit is a run of
    consecutive fixes strictly inside the windows of one ID. It emits 'enter' at its first fix and 'dwell'
    at the first fix to reach the dwell threshold. It ends with 'leave' at the next fix, or with 'lost'
    when the inactivity timeout expires. Late positions are written to the ``late`` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        windows_df: DataFrame,
        rules: AlertRules = AlertRules(),
    ):
        super().__init__(spark, folder, ["date(alert_at)"])
        self.late = Table.bucketed(spark, f"{folder}/late", ["date(received_at)"])
        self.windows = trim_box_clusters(windows_df, ["wid"]).drop("bundles")
        self.rules = rules
        self._ticks = f"{folder}/ticks"
        if not Location(spark, self._ticks).exists():
            spark.range(0).write.parquet(self._ticks)

    def advance_to(self, received_until: datetime | None) -> None:
        """Mark all input received before this time as ingested, or the whole stream if None.
        This advances the watermark so that alerts are finalized even if no later position arrives.
        """
        epoch_micros = (
            received_until and (received_until - datetime(1970, 1, 1)) // _MICROSECOND
        )
        tick = _END_TICK if epoch_micros is None else min(epoch_micros, _LAST_TICK)
        self.spark.range(tick, tick + 1, numPartitions=1).write.mode("append").parquet(
            self._ticks
        )

    def finish(self, stream_df: DataFrame) -> DataFrame:
        """Signal the end of the stream and return all alerts. The job must already have caught up."""
        self.advance_to(None)
        return self.catch_up(stream_df)

    def plan(self, stream_df: DataFrame) -> DataFrame:
        rules = self.rules
        is_late = f"received_at - seen_at > {interval(self.rules.late_after)}"
        tick_expr = f"least(greatest({_epoch_micros_expr('received_at')}, {_FIRST_TICK}), {_LAST_TICK}) AS tick"
        on_time_df = usable_points(stream_df).where(
            f"device_id IS NOT NULL AND NOT {is_late}"
        )
        fixes_df = on_time_df.selectExpr(
            "device_id", f"{_epoch_micros_expr('seen_at')} AS time", *POINT, tick_expr
        )
        slice_micros = rules.slice // _MICROSECOND
        affected_range = "time", f"time + {rules.lookback}"
        first_slice, last_slice = (
            f"({time} - pmod({time}, {slice_micros})) DIV {slice_micros}"
            for time in affected_range
        )
        observations_df = (
            join_points(fixes_df, self.windows)
            .unionByName(fixes_df, allowMissingColumns=True)
            .selectExpr("*", f"explode(sequence({first_slice}, {last_slice})) AS slice")
        )
        # Ticks are heartbeats, encoded as dummy observations with no window in a slice before any real one.
        ticks_df = self.spark.readStream.schema("id long").parquet(self._ticks)
        placeholder_exprs = (
            "0L AS device_id",
            "0L AS time",
            "0D AS x",
            "0D AS y",
            f"{-(2**62)}L AS slice",
        )
        ticks_df = ticks_df.selectExpr("id AS tick", *placeholder_exprs)

        def process_group(
            key: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            return _emit_alerts(rules, key, pdfs, state)

        # In the grouping key, device_id holds the lane number shared by all devices in that lane.
        lane_exprs = (
            "bigint(device_id) AS device",
            f"pmod(device_id, {rules.lanes}) AS device_id",
        )
        alerts_df = (
            observations_df.unionByName(ticks_df, allowMissingColumns=True)
            .selectExpr(
                *lane_exprs,
                "slice",
                "time",
                *POINT,
                "wid",
                "timestamp_micros(tick) AS clock",
            )
            .withWatermark(
                "clock",
                f"{(rules.late_after + rules.disorder) // _MILLISECOND + 1} milliseconds",
            )
            .groupBy("device_id", "slice")
            .applyInPandasWithState(
                process_group,
                _ALERT_SCHEMA,
                _STATE_SCHEMA,
                "append",
                GroupStateTimeout.EventTimeTimeout,
            )
        )
        alert_expr = f"struct(device_id, wid, alert, {_EPOCH} + time * INTERVAL '0.000001' SECOND AS alert_at) AS alert"
        late_df = stream_df.where(is_late).selectExpr("struct(*) AS late")
        return alerts_df.selectExpr(alert_expr).unionByName(
            late_df, allowMissingColumns=True
        )

    def update(self, batch_df: DataFrame, batch_id: int | None) -> None:
        tables = {"alert": self.table, "late": self.late}
        staged = stage(batch_df, **{name: f"count({name})" for name in tables})
        names_to_write = (
            name
            for name, table in tables.items()
            if staged.measures[name] or not table.exists
        )
        outputs = {
            name: staged.frame.where(f"{name} IS NOT NULL").select(f"{name}.*")
            for name in names_to_write
        }
        run_concurrently(
            self.spark,
            *(
                partial(tables[name].append, df, batch_id)
                for name, df in outputs.items()
            ),
        )
