"""Find the largest empty rectangle in each region by divide and conquer.

A subproblem is a bounding frame with obstacles. If it has too many for one task, it is split at their
median, and its best rectangle either lies on one side of the split line or intersects it. A rectangle
that intersects the line cannot extend behind any obstacle, so in that third subproblem all obstacles
are extended away from the line to the frame. After extension along both axes, every obstacle covers a
corner, and only the four corner skylines (Pareto frontiers) matter. Subproblems that fit in one task
are solved with a west-to-east sweep line.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quadrille.functions.geometry import BOX, area, alias_as_box, has_area, intersection
from quadrille.functions.sql import exprs, comma_separated, prefix_columns
from quadrille.kernels.columns import take_with_columns, columns_to_matrix
from quadrille.operators.join import OTHER_BOX, join_boxes
from quadrille.operators.skyline import pareto_maxima
from quadrille.plans.limits import Limits
from quadrille.plans.skew import join_lookup
from quadrille.plans.staging import stage, stage_as_table

_FRAME = prefix_columns("frame_", BOX)
# Bit flags in ``_extended`` for the axes along which a subproblem's obstacles extend to its frame.
_X, _Y = 1, 2


def _largest_empty_rectangle(
    frame: list[float], obstacles: list[list[float]]
) -> tuple[float, ...] | None:
    """Return the largest rectangle in ``frame`` that shares no area with ``obstacles``, which must be sorted.

    An active candidate is a rectangle that cannot grow west, south or north, and is not yet blocked
    to the east. An obstacle closes the candidates that it blocks. Narrower candidates continue above
    and below it, and those with maximal y-intervals restart at its east edge. Candidates that cannot
    beat the current best are pruned.
    """
    west, south, east, north = frame
    active, best = np.array([[west], [south], [north], [-math.inf]]), (math.inf,)
    for xmin, ymin, xmax, ymax in [*obstacles, (east, south, east, north)]:
        is_blocked = (active[1] < ymax) & (active[2] > ymin) & (active[0] <= xmax)
        blocked, successors = sorted(active[:, is_blocked].T.tolist()), {}
        for start, low, high, narrowed_at in blocked:
            if max(start, narrowed_at) < xmin:
                best = min(
                    best, (-(xmin - start) * (high - low), start, low, xmin, high)
                )
            for interval in ((low, ymin), (ymax, high)):
                successors.setdefault(interval, (start, *interval, xmin))
        successors, max_high = list(successors.values()), -math.inf
        for _, low, high, _ in sorted(
            blocked, key=lambda candidate: (candidate[1], -candidate[2])
        ):
            if high > max_high:
                successors.append((xmax, low, max_high := high, -math.inf))
        viable = [
            c
            for c in successors
            if c[0] < east and c[1] < c[2] and (east - c[0]) * (c[2] - c[1]) >= -best[0]
        ]
        if blocked:
            active = np.hstack([active[:, ~is_blocked], np.reshape(viable, (-1, 4)).T])
    return best[1:] or None


def _find_median_splits(obstacles: DataFrame, problem_keys: list[str]) -> DataFrame:
    """Return the subproblems too large for one task, with the ``_axis`` that has more obstacle edges inside
    the frame and their median as ``_cut``. Both are null if no interior edge remains.
    """
    aggregates = ["count(*) AS _size"]
    for axis_bit, (low, high), (start, end) in zip(
        (_X, _Y), zip(BOX, BOX[2:]), zip(_FRAME, _FRAME[2:])
    ):
        interior_edge = f"IF(_extended & {axis_bit} > 0, NULL, coalesce(nullif({low}, {start}), nullif({high}, {end})))"
        aggregates += [
            f"count({interior_edge}) AS _sides_{axis_bit}",
            f"percentile_approx({interior_edge}, 0.5, 100) AS _median_{axis_bit}",
        ]
    oversized = (
        obstacles.groupBy(*problem_keys)
        .agg(*exprs(*aggregates))
        .filter(f"_size > {Limits(obstacles.sparkSession).task_rows}")
    )
    return oversized.selectExpr(
        *problem_keys,
        f"CASE WHEN _sides_{_X} > _sides_{_Y} THEN {_X} WHEN _sides_{_Y} > 0 THEN {_Y} END AS _axis",
        f"IF(_sides_{_X} > _sides_{_Y}, _median_{_X}, _median_{_Y}) AS _cut",
    )


def _split_problems(obstacles: DataFrame, problem_keys: list[str]) -> DataFrame:
    """Split obstacles into three subproblems: before, after and across the split line ``_cut``."""
    frame, box = list(_FRAME), list(BOX)
    for low, axis_bit in enumerate((_X, _Y)):
        high = low + 2
        is_part = f"_axis = {axis_bit} AND _part = '{{}}'".format
        frame[low], frame[high] = (
            f"IF({is_part('a')}, _cut, {frame[low]})",
            f"IF({is_part('b')}, _cut, {frame[high]})",
        )
        box[low] = (
            f"IF({is_part('c')} AND {box[low]} < _cut, {_FRAME[low]}, {box[low]})"
        )
        box[high] = (
            f"IF({is_part('c')} AND {box[high]} > _cut, {_FRAME[high]}, {box[high]})"
        )
    subproblems = obstacles.selectExpr(
        "*", "explode(array('b', 'a', 'c')) AS _part"
    ).selectExpr(
        problem_keys[0],
        "_path || _part AS _path",
        "_extended | IF(_part = 'c', _axis, 0) AS _extended",
        *(f"{bound} AS {name}" for bound, name in zip(frame, _FRAME)),
        *alias_as_box(intersection(box, frame)),
    )
    # Among obstacles that share the same interval of a frame edge, only the longest matters.
    dedup_key = f"""CASE WHEN _extended & {_X} > 0 THEN array(ymin, ymax, double(xmin = frame_xmin))
                     WHEN _extended & {_Y} > 0 THEN array(xmin, xmax, double(ymin = frame_ymin))
                     ELSE array({comma_separated(BOX)}) END"""
    merged_bounds = exprs(
        *alias_as_box(["min(xmin)", "min(ymin)", "max(xmax)", "max(ymax)"])
    )
    return (
        subproblems.filter(has_area())
        .groupBy(*problem_keys, *exprs(dedup_key))
        .agg(*merged_bounds)
        .select(*problem_keys, *BOX)
    )


def _skylines(obstacles: DataFrame, problem_keys: list[str]) -> DataFrame:
    """Return the non-dominated obstacles per frame corner. Every obstacle must cover a corner."""
    corner_obstacles = obstacles.selectExpr(
        "*", "xmin = frame_xmin AS _is_west", "ymin = frame_ymin AS _is_south"
    )
    extents = "IF(_is_west, xmax, -xmin)", "IF(_is_south, ymax, -ymin)"
    return pareto_maxima(
        corner_obstacles, [*problem_keys, "_is_west", "_is_south"], *extents
    ).select(*obstacles.columns)


def partition_subproblems(obstacles: DataFrame, key: str) -> DataFrame:
    """Partition obstacles, already clipped to their frame, into subproblems keyed by ``key`` and ``_path``."""
    problem_keys = [key, "_path", "_extended", *_FRAME]
    leaf_problems = []
    unsplittable = []
    obstacles = obstacles.selectExpr(
        key, "'' AS _path", "0 AS _extended", *_FRAME, *BOX
    )
    while (
        splits := stage(
            _find_median_splits(obstacles, problem_keys),
            uncut="count_if(_axis IS NULL)",
        )
    ).rows:
        leaf_problems.append(join_lookup(obstacles, splits, problem_keys, "anti"))
        oversized = join_lookup(obstacles, splits, problem_keys)
        if splits.measures["uncut"]:
            unsplittable.append(
                oversized.filter("_axis IS NULL").select(*obstacles.columns)
            )
        obstacles = stage_as_table(
            _split_problems(oversized.filter("_axis IS NOT NULL"), problem_keys)
        ).frame
    if unsplittable:
        leaf_problems.append(
            _skylines(reduce(DataFrame.union, unsplittable), problem_keys)
        )
    return reduce(DataFrame.unionByName, leaf_problems, obstacles)


def largest_empty_boxes(
    regions: DataFrame, key: str, obstacles: DataFrame
) -> DataFrame:
    """For each region with positive area, return the largest box inside it that shares no area with any
    obstacle, and its ``area``. ``key`` must be unique. Ties go to the lexicographically smallest bounds.
    A fully covered region has null bounds and an area of 0."""

    def solve_subproblem(table: pa.Table) -> pa.Table:
        rectangle = _largest_empty_rectangle(
            columns_to_matrix(table[:1], _FRAME).ravel().tolist(),
            sorted(columns_to_matrix(table, BOX).T.tolist()),
        )
        bounds = np.array([rectangle] if rectangle else [], float).reshape(-1, 4)
        return take_with_columns(
            table, [key], np.zeros(len(bounds), int), **dict(zip(BOX, bounds.T))
        )

    regions = regions.filter(has_area()).select(key, *BOX)
    pairs = join_boxes(obstacles.filter(has_area()).select(*BOX), regions)
    pairs = pairs.withColumnsRenamed(dict(zip(OTHER_BOX, _FRAME)))
    clipped = stage(
        pairs.selectExpr(key, *_FRAME, *alias_as_box(intersection(BOX, _FRAME)))
        .filter(has_area())
        .distinct()
    )
    subproblems = (
        clipped.frame.selectExpr("*", "'' AS _path")
        if clipped.fits_task
        else partition_subproblems(clipped.frame, key)
    )
    subproblems = subproblems.repartition(
        2 * Limits(regions.sparkSession).partitions, key, "_path"
    )
    candidates = subproblems.groupBy(key, "_path").applyInArrow(
        solve_subproblem, regions.schema.toNullable()
    )
    unobstructed = regions.join(clipped.frame.select(key).distinct(), key, "anti")
    best = (
        candidates.union(unobstructed)
        .groupBy(key)
        .agg(*exprs(f"min(struct(-{area()} AS rank, {comma_separated(BOX)})) AS best"))
    )
    all_regions = regions.select(key).join(best, key, "left")
    return all_regions.selectExpr(
        key, *prefix_columns("best.", BOX), "nvl(-best.rank, 0D) AS area"
    )
