"""Find the square window containing the most points, using branch and bound on its lower-left corner.

Candidate corners are partitioned into blocks, and each block is assigned the points that any of its
windows can contain. That point count is the block's upper bound, and blocks that cannot reach the best
known lower bound are pruned. If all of a block's windows cover a point's x or y, that coordinate is set
to null, and the resulting duplicates are merged. Blocks still too large for one task are split into
quadrants, so even dense clusters end up in small blocks. Each block is then swept with a segment tree.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quadrille.functions.geometry import BOX, POINT, alias_as_box, floor_to
from quadrille.functions.sql import double, exprs, comma_separated, prefix_columns
from quadrille.kernels.columns import (
    take_with_columns,
    columns_to_matrix,
    run_start_indices,
)
from quadrille.plans.limits import Limits
from quadrille.plans.skew import join_lookup
from quadrille.plans.staging import checkpoint, stage, stage_as_table

_TIGHT = prefix_columns("tight_", BOX)
# Adjacent blocks share borders, so two may shrink to the same box. The ancestry hash keeps their keys distinct.
_BLOCK = ("ancestry", *BOX)
_AXES = tuple(zip(POINT, BOX[:2], BOX[2:]))


def _max_prefix_sums(slot: np.ndarray, delta: np.ndarray) -> np.ndarray:
    """Return an array's maximum prefix sum after each update, where update i adds ``delta[i]`` at ``slot[i]``.

    Builds a segment tree level by level, tracking the history of each node's sum and maximum prefix sum.
    """
    time = np.argsort(slot, kind="stable")
    index = np.arange(len(slot))
    node, total = slot[time], delta[time].cumsum()
    total -= (total - delta[time])[run_start_indices(node)]
    max_prefix = np.maximum(total, 0)
    while node[-1]:
        order = np.argsort((node >> 1) * len(slot) + time, kind="stable")
        node, time, total, max_prefix = (
            node[order],
            time[order],
            np.append(total[order], 0),
            np.append(max_prefix[order], 0),
        )
        latest = (
            np.maximum.accumulate(np.where(node & 1 == side, index, -1))
            for side in (0, 1)
        )
        left, right = (
            np.where(entry >= run_start_indices(node >> 1), entry, -1)
            for entry in latest
        )
        node, total, max_prefix = (
            node >> 1,
            total[left] + total[right],
            np.maximum(max_prefix[left], total[left] + max_prefix[right]),
        )
    return max_prefix


def _covering_corner_ranges(
    values: np.ndarray, corners: np.ndarray, side: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index range of sorted corners whose windows cover each value. NaN (nulled) matches all corners."""
    first = np.zeros(len(values), np.int64)
    for bit in reversed(range(len(corners).bit_length())):
        probe = np.minimum(first + (1 << bit), len(corners))
        first = np.where(values - corners[probe - 1] >= side, probe, first)
    return first, np.searchsorted(corners, values, "right")


def _best_corners(block: pa.Table, side: float) -> tuple[np.ndarray, ...]:
    """Return the count, min x and min y of a block's best point set, all empty if another block owns that corner."""
    (x, y), weight = columns_to_matrix(block, POINT), block["weight"].to_numpy()
    xs, ys = (
        np.unique(values[values <= block[high][0].as_py()])
        for values, high in zip((x, y), BOX[2:])
    )
    (enter_idx, exit_idx), (low, high) = _covering_corner_ranges(
        x, xs, side
    ), _covering_corner_ranges(y, ys, side)

    # Sweep the window east. To break ties, weights are doubled and a point on the west edge adds one just
    # before it exits, so the first maximum identifies the smallest x at which an optimal set starts.
    candidate_rows = np.flatnonzero(x <= xs[-1])
    rows = np.append(np.arange(len(x)), candidate_rows.repeat(2))
    deltas = np.append(
        2 * weight,
        np.column_stack(
            [np.ones_like(candidate_rows), -1 - 2 * weight[candidate_rows]]
        ),
    )
    order = np.argsort(
        np.append(2 * enter_idx, 2 * exit_idx[candidate_rows].repeat(2) - 1),
        kind="stable",
    )
    rows, deltas = rows[order], deltas[order]
    # A range update is two point updates. Apply the negative one first to avoid a spurious maximum.
    slots = np.where(
        deltas > 0, [high[rows], low[rows]], [low[rows], high[rows]]
    ).T.ravel()
    west = x[
        rows[
            _max_prefix_sums(slots, np.outer(np.abs(deltas), [-1, 1]).ravel()).argmax()
            // 2
        ]
    ]

    def sum_per_window(weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(low, weights, len(ys) + 1)
            - np.bincount(high, weights, len(ys) + 1)
        ).cumsum()[:-1]

    in_strip = ~((x < west) | (x - west >= side))
    counts = sum_per_window(weight * in_strip).astype(np.int64)
    best = np.flatnonzero(
        (counts == counts.max())
        & (sum_per_window(x == west) > 0)
        & np.isin(ys, y[in_strip])
    )[:1]
    return counts[best], np.full(len(best), west), ys[best]


def _project_onto_blocks(rows: DataFrame, key: str, side: str) -> DataFrame:
    """Keep the points a block's windows can contain, null the coordinates they all cover, and merge duplicates."""
    is_reachable = " AND ".join(
        f"({v} IS NULL OR {v} >= {low} AND {v} - {high} < {side})"
        for v, low, high in _AXES
    )
    masked_coords = (
        f"IF({v} > {high} AND {v} - {low} < {side}, NULL, {v}) AS {v}"
        for v, low, high in _AXES
    )
    merged = (
        rows.filter(is_reachable)
        .groupBy(key, *_BLOCK, *exprs(*masked_coords))
        .agg(*exprs("sum(weight) AS weight"))
    )
    return stage_as_table(merged).frame


def _assign_initial_blocks(points: DataFrame, side: float) -> DataFrame:
    """Replicate each point to the four grid cells whose windows may contain it. Cells are wider than a window."""
    cell_size = double(2.0 ** math.frexp(side)[1])
    rows = points.selectExpr("*", "0L AS ancestry")
    for coord, low, high in _AXES:
        cell_start = floor_to(coord, cell_size)
        rows = rows.selectExpr(
            "*",
            f"explode(array_distinct(array({cell_start}, {cell_start} - {cell_size}))) AS {low}",
        )
        rows = rows.selectExpr("*", f"{low} + {cell_size} AS {high}")
    return rows


def _midpoint_sql(low: str, high: str) -> str:
    """Return SQL for the midpoint of two doubles, which is null unless it lies strictly between them."""
    return f"nullif(nullif({low} / 2 + {high} / 2, {low}), {high})"


def _split_into_quadrants(rows: DataFrame) -> DataFrame:
    """Replicate a block's rows to each quadrant of the bounding box of its candidate corners."""
    rows = rows.selectExpr(
        f"* EXCEPT ({comma_separated(_BLOCK)})",
        f"xxhash64({comma_separated(_BLOCK)}) AS ancestry",
    )
    for (_, *bound_cols), low, high in zip(_AXES, _TIGHT, _TIGHT[2:]):
        midpoint = _midpoint_sql(low, high)
        full_range, lower, upper = (
            f"array({comma_separated(bounds)})"
            for bounds in ((low, high), (low, midpoint), (midpoint, high))
        )
        halves = f"IF({midpoint} IS NULL, array({full_range}), array({lower}, {upper}))"
        rows = rows.selectExpr("*", f"explode({halves}) AS half")
        rows = rows.selectExpr(
            "* EXCEPT (half)",
            *(f"half[{n}] AS {name}" for n, name in enumerate(bound_cols)),
        )
    return rows


def hopeful_blocks(points: DataFrame, key: str, side: float) -> DataFrame:
    """Return the rows of the small blocks that survive pruning. Per key, one contains the best window's corner."""
    cell_size = double(2.0 ** (math.ceil(math.log2(side)) - 1))
    cells = points.groupBy(
        key, *exprs(*(floor_to(coord, cell_size) for coord in POINT))
    )
    lower_bounds = cells.agg(*exprs("sum(weight) AS sure")).select(key, "sure")

    # An optimal window has a point on its west edge and one on its south edge, so only those corners are candidates.
    corners = (
        f"{agg_func}(IF({coord} <= {high}, {coord}, NULL))"
        for agg_func in ("min", "max")
        for coord, _, high in _AXES
    )
    agg_exprs = [f"{corner} AS {name}" for corner, name in zip(corners, _TIGHT)]
    agg_exprs += [
        "count(*) AS size",
        "sum(weight) AS most",
        "sum(IF(x IS NULL AND y IS NULL, weight, 0)) AS sure",
    ]
    midpoints = comma_separated(map(_midpoint_sql, _TIGHT, _TIGHT[2:]))
    can_shrink = f"coalesce({midpoints}) IS NOT NULL OR array({comma_separated(_TIGHT)}) != array({comma_separated(BOX)})"
    is_large = (
        f"size > {Limits(points.sparkSession).task_rows} AND ({can_shrink}) AS is_large"
    )

    rows = _assign_initial_blocks(points, side)
    small_blocks = []
    while True:
        rows = _project_onto_blocks(rows, key, double(side))
        blocks = checkpoint(rows.groupBy(key, *_BLOCK).agg(*exprs(*agg_exprs)))
        best_bounds = stage_as_table(
            lower_bounds.union(blocks.select(key, "sure"))
            .groupBy(key)
            .agg(*exprs("max(sure) AS sure"))
        )
        lower_bounds = best_bounds.frame
        candidates = join_lookup(
            blocks.drop("sure").dropna(), best_bounds, [key]
        ).filter("most >= sure")
        candidates = stage(
            candidates.selectExpr(key, *_BLOCK, *_TIGHT, is_large),
            large="count_if(is_large)",
        )
        candidate_rows = join_lookup(rows, candidates, [key, *_BLOCK])
        small_blocks.append(candidate_rows.filter("NOT is_large").select(*rows.columns))
        if not candidates.measures["large"]:
            return reduce(DataFrame.union, small_blocks)
        rows = _split_into_quadrants(candidate_rows.filter("is_large"))


def best_windows(points: DataFrame, key: str, side: float) -> DataFrame:
    """Return, per ``key``, the size ``n_points`` and bounding box of the largest set of rows that fits strictly
    inside a square of the given ``side``. Ties are broken by the smallest ``xmin``, then ``ymin``.
    """
    if not 0 < side < math.inf:
        raise ValueError("the side must be positive and finite")

    def solve_block(block: pa.Table) -> pa.Table:
        count, west, south = _best_corners(block, side)
        return take_with_columns(
            block, [key], np.zeros(len(count), int), count=count, west=west, south=south
        )

    weighted = checkpoint(points.groupBy(key, *POINT).agg(*exprs("count(*) AS weight")))
    blocks = hopeful_blocks(weighted, key, side).repartition(
        2 * Limits(points.sparkSession).partitions, key, *_BLOCK
    )
    schema = weighted.selectExpr(
        key, "0L AS count", "0D AS west", "0D AS south"
    ).schema.toNullable()
    block_results = blocks.groupBy(key, *_BLOCK).applyInArrow(solve_block, schema)
    best = block_results.groupBy(key).agg(
        *exprs("min(struct(-count, west, south)) AS best")
    )
    corner = "best.west", "best.south"
    in_window = (
        f"{v} >= {start} AND {v} - {start} < {double(side)}"
        for v, start in zip(POINT, corner)
    )
    agg_exprs = exprs(
        "sum(weight) AS n_points",
        *alias_as_box(["min(x)", "min(y)", "max(x)", "max(y)"]),
    )
    return (
        join_lookup(weighted, best, [key])
        .filter(" AND ".join(in_window))
        .groupBy(key)
        .agg(*agg_exprs)
    )
