"""Trips: continuous runs of a device's fixes, with summary metrics and simplified polylines for rendering."""

from datetime import timedelta
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from quadrille.functions.geometry import POINT, distance
from quadrille.functions.sql import double, exprs
from quadrille.operators.traffic import track_segments
from quadrille.plans.limits import Limits
from quadrille.plans.numbering import numbered
from quadrille.plans.skew import join_lookup
from quadrille.plans.staging import checkpoint, stage, stage_as_table

_STRETCH_KEYS = ["trip", "stretch"]
_MIN_SQUARED_LENGTH = 1e-300


def trip_fixes(
    points: DataFrame, device: str, time: str, max_segment_length: float, gap: timedelta
) -> DataFrame:
    """Return the fixes of each maximal run of a device's ``track_segments``, with their one-based ``pos``,
    the ``length`` of the incoming segment, and the run's ``trip`` number, ``started_at`` and ``n_fixes``.
    """
    segments = numbered(
        track_segments(points, device, time, max_segment_length, gap), ["leg"]
    )
    # Gaps and islands: leg - pos is constant within a run, so it serves as the trip id.
    runs = segments.selectExpr("* EXCEPT (pos)", "leg - pos AS trip")
    aggregates = exprs(
        "min(leg) AS first_leg", "min(left_at) AS started_at", "count(*) + 1 AS n_fixes"
    )
    first_fix = "IF(leg = first_leg, 1L, NULL), left_at, x1, y1, 0D"
    endpoints = (
        f"stack(2, {first_fix}, leg - first_leg + 2, reached_at, x2, y2, length)"
    )
    return checkpoint(
        join_lookup(runs, runs.groupBy("trip").agg(*aggregates), ["trip"])
        .selectExpr(
            device,
            "trip",
            "started_at",
            "n_fixes",
            f"{endpoints} AS (pos, {time}, x, y, length)",
        )
        .filter("pos IS NOT NULL")
    )


def _douglas_peucker_indexes(x: np.ndarray, y: np.ndarray, error: float) -> list[int]:
    """Return the vertex indexes retained by Douglas-Peucker simplification, excluding the first."""
    indexes, stack = [], [(0, len(x) - 1)]
    while stack:
        first, last = stack.pop()
        if last > first + 1:
            px = x[first + 1 : last] - x[first]
            py = y[first + 1 : last] - y[first]
            dx, dy = x[last] - x[first], y[last] - y[first]
            projection = np.clip(
                (px * dx + py * dy) / max(dx * dx + dy * dy, _MIN_SQUARED_LENGTH), 0, 1
            )
            distances = np.sqrt(
                np.square(px - projection * dx) + np.square(py - projection * dy)
            )
            if distances.max() > error:
                farthest = first + 1 + int(distances.argmax())
                stack += [(farthest, last), (first, farthest)]
                continue
        indexes.append(last)
    return indexes


def _segment_distance_sql() -> str:
    """Return SQL for the distance from ``fix`` to segment ``a``-``b``, rounded exactly as in ``_douglas_peucker_indexes``."""
    (px, py), (dx, dy) = (
        [f"({point}.{axis} - a.{axis})" for axis in POINT] for point in ("fix", "b")
    )
    projection = f"({px} * {dx} + {py} * {dy}) / greatest({dx} * {dx} + {dy} * {dy}, {double(_MIN_SQUARED_LENGTH)})"
    return distance(
        (px, py),
        [f"least(greatest({projection}, 0D), 1D) * {delta}" for delta in (dx, dy)],
    )


def _split_long_segments(fixes: DataFrame, error: float) -> DataFrame:
    """Assign each ``fix`` to a ``stretch`` that fits in one task and whose endpoints survive simplification.
    An oversized stretch is split at its farthest fix, found by aggregation, or reduced to its
    endpoints if every fix is within ``error``."""
    rows = fixes.selectExpr("trip", "1L AS stretch", "struct(pos, x, y) AS fix")
    completed = []
    aggregates = exprs(
        "min_by(fix, fix.pos) AS a", "max_by(fix, fix.pos) AS b", "count(*) AS size"
    )
    is_oversized = f"size > {Limits(rows.sparkSession).task_rows + 1}"
    while (
        oversized := stage(
            rows.groupBy(*_STRETCH_KEYS).agg(*aggregates).filter(is_oversized)
        )
    ).rows:
        completed.append(join_lookup(rows, oversized, _STRETCH_KEYS, "anti"))
        oversized_rows = join_lookup(rows, oversized, _STRETCH_KEYS)
        farthest = oversized_rows.groupBy(*_STRETCH_KEYS).agg(
            *exprs(f"min(struct(-{_segment_distance_sql()} AS rank, fix.pos)) AS cut")
        )
        halves = (
            "IF(fix.pos <= cut.pos, a.pos, NULL), IF(fix.pos >= cut.pos, cut.pos, NULL)"
        )
        endpoints = "IF(fix.pos IN (a.pos, b.pos), a.pos, NULL)"
        stretch_ids = (
            f"IF(-cut.rank > {double(error)}, array({halves}), array({endpoints}))"
        )
        with_split_point = join_lookup(
            oversized_rows, oversized.narrowed(checkpoint(farthest)), _STRETCH_KEYS
        )
        rows = stage_as_table(
            with_split_point.selectExpr(
                "trip", f"explode(array_compact({stretch_ids})) AS stretch", "fix"
            )
        ).frame
    return reduce(DataFrame.unionByName, completed, rows)


def build_trips(
    points: DataFrame,
    device: str,
    time: str,
    max_segment_length: float,
    gap: timedelta,
    error: float,
) -> DataFrame:
    """Return each maximal run of a device's ``track_segments`` with its time range, ``n_fixes`` and ``trip_length``.

    ``line`` is the Douglas-Peucker simplification at tolerance ``error``, for trips of any length, and
    ``kept_fixes`` holds the one-based positions of its fixes. Distance ties go to the earliest fix.
    """

    def simplify(xs: pa.Array, ys: pa.Array) -> pa.Array:
        lines = zip(
            xs.to_numpy(zero_copy_only=False), ys.to_numpy(zero_copy_only=False)
        )
        return pa.array(
            [_douglas_peucker_indexes(x, y, error) for x, y in lines],
            pa.list_(pa.int32()),
        )

    fixes = trip_fixes(points, device, time, max_segment_length, gap)
    retained_fixes = (
        "transform(IF(stretch = 1, array_prepend(kept, 0), kept), i -> fixes[i])"
    )
    lines = (
        _split_long_segments(fixes, error)
        .groupBy(*_STRETCH_KEYS)
        .agg(*exprs("sort_array(collect_list(fix)) AS fixes"))
        .withColumn("kept", arrow_udf(simplify, "array<int>")("fixes.x", "fixes.y"))
        .groupBy("trip")
        .agg(*exprs(f"sort_array(flatten(collect_list({retained_fixes}))) AS kept"))
    )
    aggregates = exprs(f"max({time}) AS ended_at", "sum(length) AS trip_length")
    trip_stats = fixes.groupBy(device, "trip", "started_at", "n_fixes").agg(*aggregates)
    return trip_stats.join(lines, "trip").selectExpr(
        *(device, "started_at", "ended_at", "n_fixes", "trip_length"),
        "cast(kept.pos AS array<int>) AS kept_fixes",
        "transform(kept, fix -> struct(fix.x, fix.y)) AS line",
    )
