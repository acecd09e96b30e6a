"""Analyses of position fixes reported by moving devices: extents, visits and encounters."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from quadrille.functions.geometry import POINT, cross, distance, side, buffered_bounds
from quadrille.functions.sql import double, exprs, interval, comma_separated
from quadrille.operators.hull import convex_hulls
from quadrille.operators.hull_measures import hull_sizes
from quadrille.operators.join import points_per_key
from quadrille.operators.overlay import area_of_squares
from quadrille.plans.concurrency import run_concurrently
from quadrille.plans.numbering import numbered
from quadrille.plans.skew import join_lookup
from quadrille.plans.staging import checkpoint, stage

_WEST = ("west_x", "west_y")
_EAST = ("east_x", "east_y")
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def extents(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's row count, first and last location in (x, y) order, and y range."""
    endpoints = ["min(struct(x, y)) AS west", "max(struct(x, y)) AS east"]
    return (
        points.groupBy(*keys)
        .agg(
            *exprs(
                "count(*) AS n_points", *endpoints, "min(y) AS ymin", "max(y) AS ymax"
            )
        )
        .select(*keys, "n_points", "west.*", "east.*", "ymin", "ymax")
        .toDF(*keys, "n_points", *_WEST, *_EAST, "ymin", "ymax")
    )


def farthest_from_axis(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the location count and the farthest location with its ``dist``, per key and ``side`` of the axis.
    The axis is the line through the key's first and last location in (x, y) order."""
    locations = checkpoint(points.select(*keys, *POINT).distinct())
    axes = extents(locations, keys).filter("n_points > 1").select(*keys, *_WEST, *_EAST)
    return (
        join_lookup(locations, axes, keys)
        .groupBy(*keys, *exprs(f"{side(_WEST, _EAST, POINT)} AS side"))
        .agg(
            *exprs(
                "count(*) AS n_locations",
                f"min(struct(-abs({cross(_WEST, _EAST, POINT)}) AS rank, x, y)) AS best",
                f"first({distance(_WEST, _EAST)}) AS length",
            )
        )
        .selectExpr(
            *keys,
            "side",
            "n_locations",
            "best.x",
            "best.y",
            "try_divide(abs(best.rank), length) AS dist",
        )
    )


def footprints(points: DataFrame, keys: Sequence[str], square_side: float) -> DataFrame:
    """Return the area covered by squares around each key's points, their convex hull area, and the ratio.

    The hull of the squares is the Minkowski sum of the points' hull and one square, which adds a
    strip along its width, a strip along its height, and the square itself.
    """
    size = double(square_side)
    vertices, covered_areas = run_concurrently(
        points.sparkSession,
        lambda: convex_hulls(points, keys),
        lambda: area_of_squares(points, keys, square_side),
    )
    hulls = hull_sizes(vertices, keys).selectExpr(
        *keys, f"area + {size} * (width + height + {size}) AS hull_area"
    )
    return (
        hulls.join(covered_areas, list(keys))
        .selectExpr(
            *keys,
            f"least(greatest(area, {size} * {size}), hull_area) AS footprint_area",
            "hull_area",
        )
        .selectExpr("*", "footprint_area / hull_area AS fill_share")
    )


def number_fixes(points: DataFrame, device: str, time: str) -> DataFrame:
    """Deduplicate by device and time, keeping the smallest (x, y), and add a consecutive ``fix_no`` along each track."""
    fixes = points.groupBy(device, time).agg(*exprs("min(struct(x, y)) AS fix"))
    return numbered(fixes.select(device, time, "fix.*"), [device, time], "fix_no")


def _match_fixes_to_windows(
    points: DataFrame, windows: DataFrame, device: str, time: str, key: str
) -> DataFrame:
    """Return each fix once per ``key`` whose windows contain it."""
    return points_per_key(number_fixes(points, device, time), windows, key).drop(*POINT)


def flows(
    points: DataFrame, areas: DataFrame, device: str, time: str, key: str
) -> DataFrame:
    """Count the moves and distinct devices that exit an ``origin`` and enter a ``destination``
    between consecutive fixes. Areas may overlap, but only a few at any one location."""
    unpivot_expr = "stack(2, fix_no, -1, fix_no - 1, 1) AS (step, change)"
    changes = checkpoint(
        _match_fixes_to_windows(points, areas, device, time, key)
        .selectExpr(device, key, unpivot_expr)
        .groupBy(device, "step", key)
        .agg(*exprs("sum(change) AS change"))
        .filter("change != 0")
    )
    exits = changes.filter("change < 0").selectExpr(device, "step", f"{key} AS origin")
    entries = changes.filter("change > 0").selectExpr(
        device, "step", f"{key} AS destination"
    )
    return (
        exits.join(entries, [device, "step"])
        .groupBy("origin", "destination")
        .agg(*exprs("count(*) AS n_moves", f"count(DISTINCT {device}) AS n_devices"))
    )


def visits(
    points: DataFrame, windows: DataFrame, device: str, time: str, key: str
) -> DataFrame:
    """Return each run of a device's consecutive fixes inside the windows of one ``key``.

    Uses gaps and islands: fixes and matches are both numbered in order, so the difference between
    the two numbers is constant within a run and identifies it.
    """
    matches = _match_fixes_to_windows(points, windows, device, time, key)
    return (
        numbered(matches, [key, "fix_no"], "match_no")
        .groupBy(device, key, *exprs("fix_no - match_no AS run"))
        .agg(
            *exprs(
                f"min({time}) AS entered_at",
                f"max({time}) AS last_at",
                "count(*) AS n_fixes",
            )
        )
        .drop("run")
    )


def _space_time_cells(
    time: str, radius: float, gap: timedelta
) -> list[tuple[str, ...]]:
    """Return SQL for the (first, own, last) cell indexes of a fix's search range along x, y and time."""
    cell_size = double(2.0 ** math.ceil(math.log2(4 * radius or 1)))
    west, south, east, north = buffered_bounds(POINT * 2, double(radius))
    epoch_seconds = f"bigint({time} - {_EPOCH})"
    gap_seconds = math.ceil(gap.total_seconds()) + 1
    search_ranges = (
        ((west, "x", east), cell_size),
        ((south, "y", north), cell_size),
        (
            (
                f"{epoch_seconds} - {gap_seconds}",
                epoch_seconds,
                f"{epoch_seconds} + {gap_seconds}",
            ),
            4 * gap_seconds,
        ),
    )
    return [
        tuple(f"floor(({value}) / {size})" for value in values)
        for values, size in search_ranges
    ]


def encounters(
    points: DataFrame, device: str, time: str, radius: float, gap: timedelta
) -> DataFrame:
    """Return the pairs ``device_a < device_b`` that have fixes within ``radius`` and ``gap`` of each other,
    with the number of matching fix pairs, the minimum distance and the earliest time.

    Each fix is joined first to the other devices in nearby space-time cells, and only then to
    their fixes. This avoids comparing a high-volume device's fixes with each other.
    """
    axes = _space_time_cells(time, radius, gap)
    cell_expr = f"xxhash64({comma_separated(index for _, index, _ in axes)}) AS cell"
    fixes = stage(
        points.select(device, time, *POINT).distinct().selectExpr("*", cell_expr)
    )
    other_fixes = fixes.frame.toDF("device_b", "time_b", "x_b", "y_b", "cell")
    cell_devices = fixes.narrowed(other_fixes.select("cell", "device_b").distinct())

    probes = fixes.frame
    for name, (first, _, last) in zip(("_i", "_j", "_k"), axes):
        probes = probes.selectExpr("*", f"explode(sequence({first}, {last})) AS {name}")
    probes = probes.selectExpr(
        f"{device} AS device_a",
        f"{time} AS time_a",
        *POINT,
        "xxhash64(_i, _j, _k) AS cell",
    )
    candidates = checkpoint(
        join_lookup(probes, cell_devices, ["cell"]).filter("device_a < device_b")
    )
    return (
        join_lookup(candidates, fixes.narrowed(other_fixes), ["cell", "device_b"])
        .selectExpr("*", f"{distance(POINT, ('x_b', 'y_b'))} AS dist")
        .filter(f"dist <= {double(radius)} AND abs(time_a - time_b) <= {interval(gap)}")
        .groupBy("device_a", "device_b")
        .agg(
            *exprs(
                "count(*) AS n_encounters",
                "min(dist) AS min_dist",
                "min(least(time_a, time_b)) AS first_at",
            )
        )
    )
