"""Point counts on square grids: zoom pyramids, quadtrees and summaries for approximate counts."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from quadrille.functions.geometry import BOX, POINT, alias_as_box, floor_to, has_area
from quadrille.functions.sql import double, exprs, comma_separated, prefix_columns
from quadrille.plans.grid import point_candidates
from quadrille.plans.limits import Limits
from quadrille.plans.staging import Staged, checkpoint, stage

# The quadtree is rolled up to blocks at these levels, each holding at most 4096 cells of the previous
# one. Above the last, there are few enough cells to process all remaining levels at once.
_BLOCK_LEVELS = (6, 12)

_SUMMARY_STEPS = (1, 32, 1024)
_PART = prefix_columns("part_", BOX)


def density_pyramid(
    points: DataFrame, sides: Sequence[int], member_column: str
) -> DataFrame:
    """Count rows and distinct ``member_column`` values per square cell, for each side length in ``sides``.

    All sides must be multiples of the smallest, because coarser counts are rolled up from it.
    """
    min_side = min(sides)
    if any(side % min_side for side in sides):
        raise ValueError(f"all sides must be multiples of the least: {sides}")
    ratio = f"(cell_side DIV {min_side})"
    return (
        points.groupBy(
            member_column,
            *exprs(*(f"floor({axis} / {min_side}) AS {axis}" for axis in POINT)),
        )
        .count()
        .selectExpr("*", f"explode(array({comma_separated(sides)})) AS cell_side")
        .groupBy(
            "cell_side",
            *exprs(
                *(f"({a} - pmod({a}, {ratio})) DIV {ratio} AS cell_{a}" for a in POINT)
            ),
        )
        .agg(
            *exprs(
                "sum(count) AS n_points",
                f"count(DISTINCT {member_column}) AS n_members",
            )
        )
    )


def hotspots(points: DataFrame, side: int, day_column: str) -> DataFrame:
    """Return the point count per non-empty square cell and day, the number of non-empty cells and points
    within one cell and one day, and that neighbourhood's Getis-Ord Gi* statistic as ``z_score``.

    The score is null if all cells have the same count, or all lie in the neighbourhood.
    """
    cell_keys = [f"floor({axis} / {side}) AS cell_{axis}" for axis in POINT]
    cells = stage(
        points.filter(f"{day_column} IS NOT NULL")
        .groupBy(*exprs(*cell_keys), day_column)
        .count(),
        total="coalesce(sum(count), 0)",
        squares="coalesce(sum(cast(count AS decimal(18)) * count), 0)",
    )
    n, total = cells.rows, cells.measures["total"]
    scaled_stddev = double(math.sqrt(n * int(cells.measures["squares"]) - total**2))
    numerator = (
        f"double(cast(near_points AS decimal(18)) * {n} - {total}L * near_cells)"
    )
    denominator = (
        f"{scaled_stddev} * sqrt(near_cells * ({n}L - near_cells) / {max(n - 1, 1)})"
    )
    neighbour_keys = (
        "cell_x + step % 3 - 1 AS cell_x",
        "cell_y + step DIV 3 % 3 - 1 AS cell_y",
    )
    return (
        cells.frame.selectExpr("*", "explode(sequence(0, 26)) AS step")
        .selectExpr(
            *neighbour_keys,
            f"date_add({day_column}, int(step DIV 9) - 1) AS {day_column}",
            "count",
            "step = 13 AS is_own",
        )
        .groupBy("cell_x", "cell_y", day_column)
        .agg(
            *exprs(
                "max(IF(is_own, count, NULL)) AS n_points",
                "int(count(*)) AS near_cells",
                "sum(count)",
            )
        )
        .withColumnRenamed("sum(count)", "near_points")
        .filter("n_points IS NOT NULL")
        .selectExpr("*", f"try_divide({numerator}, {denominator}) AS z_score")
    )


def _sum_counts_by_square(cells: DataFrame, side: str, *keys: str) -> DataFrame:
    """Sum ``n_points`` by ``keys`` and square of size ``side``, identified by its lower-left corner ``x``, ``y``."""
    corner = exprs(*(f"{floor_to(axis, side)} AS {axis}" for axis in POINT))
    return cells.groupBy(*keys, *corner).agg(*exprs("sum(n_points) AS n_points"))


def _quadtree_leaves(
    cells: DataFrame, levels: range, capacity: int, *block_keys: str
) -> DataFrame:
    """Return the leaves at the given levels: unsplit squares whose parent is split."""
    cells_by_level = cells.selectExpr(
        "*",
        f"explode(array({comma_separated(double(2.0**level) for level in levels)})) AS side",
    )
    parent_keys = comma_separated(
        [*block_keys, "side", *(floor_to(f"({axis} / 2)", "side") for axis in POINT)]
    )
    return (
        _sum_counts_by_square(cells_by_level, "side", *block_keys, "side")
        .selectExpr(
            "*", f"sum(n_points) OVER (PARTITION BY {parent_keys}) AS in_parent"
        )
        .filter(f"in_parent > {capacity} AND (n_points <= {capacity} OR side = 1)")
        .select(*POINT, "side", "n_points")
    )


def _cells_in_overfull_blocks(cells: Staged, side: str, capacity: int) -> DataFrame:
    """Return the cells whose enclosing block of size ``side`` exceeds ``capacity``, with its ``block`` key.

    The partition count is based on the number of cells. They compress so well that Spark's size-based
    partitioning would give one task millions of cells, each of which is then replicated per level.
    """
    limits = Limits(cells.frame.sparkSession)
    num_partitions = max(math.ceil(cells.rows / limits.task_rows), limits.cores)
    return (
        cells.frame.selectExpr(
            "*",
            f"xxhash64({comma_separated(floor_to(axis, side) for axis in POINT)}) AS block",
        )
        .repartition(num_partitions, "block")
        .selectExpr("*", "sum(n_points) OVER (PARTITION BY block) AS in_block")
        .filter(f"in_block > {capacity}")
    )


def quadtree_cells(points: DataFrame, capacity: int) -> DataFrame:
    """Return the non-empty quadtree leaves as ``xmin``, ``ymin``, ``side`` and ``n_points``.

    The root is the smallest origin-centred square with a power-of-two side that contains all points.
    A square with more than ``capacity`` rows is split into quadrants, down to a side of 1. Counts are
    aggregated bottom-up, and only blocks over capacity are expanded level by level.
    """
    unit_cells = stage(
        _sum_counts_by_square(points.selectExpr(*POINT, "1L AS n_points"), "1D"),
        total="sum(n_points)",
        lowest="min(least(x, y))",
        highest="max(greatest(x, y))",
    )
    total, min_coord, max_coord = (
        int(unit_cells.measures[name] or 0) for name in ("total", "lowest", "highest")
    )
    top_level = max(-min_coord - 1, max_coord, 0).bit_length()
    radius = f"pow(2D, {top_level})"

    def aggregate_squares(cells: DataFrame, *corner_and_side: str) -> DataFrame:
        return (
            cells.groupBy(*exprs(*corner_and_side))
            .sum("n_points")
            .toDF("xmin", "ymin", "side", "n_points")
        )

    if total <= capacity:
        return aggregate_squares(
            unit_cells.frame, f"-{radius}", f"-{radius}", f"2 * {radius}"
        )
    cells, level, leaves = unit_cells, 0, []
    for block_level in (n for n in _BLOCK_LEVELS if n < top_level):
        side = double(2.0**block_level)
        overfull_block_cells = _cells_in_overfull_blocks(cells, side, capacity)
        leaves.append(
            _quadtree_leaves(
                overfull_block_cells, range(level, block_level), capacity, "block"
            )
        )
        cells, level = stage(_sum_counts_by_square(cells.frame, side)), block_level
    if level < top_level:
        leaves.append(_quadtree_leaves(cells.frame, range(level, top_level), capacity))
    quadrants = aggregate_squares(
        cells.frame, *(f"IF({axis} < 0, -{radius}, 0D)" for axis in POINT), radius
    )
    return reduce(
        DataFrame.union, leaves, quadrants.filter(f"n_points <= {capacity} OR side = 1")
    )


class CountSummary:
    """Point counts on three nested grids, used to estimate the count in any query window.

    Only points within ``tolerance`` of the window's boundary can be miscounted.
    """

    def __init__(self, tolerance: float):
        self.side = 2.0 ** math.floor(math.log2(2 * tolerance))
        self.sides = [double(self.side * step) for step in _SUMMARY_STEPS]

    def summarise(self, points: DataFrame) -> DataFrame:
        """Return ``n_points`` per non-empty square ``side``, ``x``, ``y``. Summaries can be merged by appending."""
        finest = _sum_counts_by_square(
            points.selectExpr(*POINT, "1L AS n_points"), self.sides[0]
        )
        coarser = finest.selectExpr(
            "*", f"explode(array({comma_separated(self.sides[1:])})) AS side"
        )
        return _sum_counts_by_square(coarser, "side", "side").union(
            finest.selectExpr(self.sides[0], "*")
        )

    def _whole_squares(self, side: str) -> list[str]:
        """Return SQL bounds of the whole squares of size ``side`` in a window snapped to the finest grid."""
        half_side = double(self.side / 2)
        lower_bounds = [
            f"0D - {floor_to(f'({half_side} - {bound})', side)}" for bound in BOX[:2]
        ]
        return lower_bounds + [
            floor_to(f"({bound} + {half_side})", side) for bound in BOX[2:]
        ]

    def _parts(self, windows: DataFrame) -> DataFrame:
        """Return up to four boxes per window and ``side``: the area covered by that grid but no coarser one."""
        side_pairs = comma_separated(
            f"{side}, {coarser_side}"
            for side, coarser_side in zip(self.sides, [*self.sides[1:], "NULL"])
        )
        west, south, east, north = outer = prefix_columns("outer_", BOX)
        left, bottom, right, top = inner = prefix_columns("inner_", BOX)
        bounds = zip(
            [*self._whole_squares("side"), *self._whole_squares("larger")],
            [*outer, *inner],
        )
        border_boxes = [
            (west, south, east, bottom),
            (west, top, east, north),
            (west, bottom, left, top),
            (right, bottom, east, top),
        ]
        border_expr, outer_expr = (
            f"array({comma_separated(f'struct({comma_separated(alias_as_box(box))})' for box in boxes)})"
            for boxes in (border_boxes, [outer])
        )
        parts_expr = f"inline(IF(larger IS NOT NULL AND {has_area(inner)}, {border_expr}, {outer_expr})) AS ({comma_separated(_PART)})"
        return (
            windows.selectExpr(
                "*", f"stack({len(self.sides)}, {side_pairs}) AS (side, larger)"
            )
            .selectExpr("*", *(f"{bound} AS {name}" for bound, name in bounds))
            .selectExpr(*windows.columns, "side", parts_expr)
            .filter(has_area(_PART))
        )

    def estimate(self, summary: DataFrame, windows: DataFrame) -> DataFrame:
        """Return the distinct windows with ``est_points``. Each window is covered with the largest squares
        that fit, so a large window reads the finer grids only along its boundary."""
        return (
            point_candidates(
                summary,
                POINT,
                checkpoint(self._parts(windows.distinct())),
                _PART,
                ["side"],
            )
            .filter(
                "x >= part_xmin AND x < part_xmax AND y >= part_ymin AND y < part_ymax"
            )
            .select(*windows.columns, "n_points")
            .union(windows.selectExpr("*", "0L"))
            .groupBy(*windows.columns)
            .agg(*exprs("sum(n_points) AS est_points"))
        )
