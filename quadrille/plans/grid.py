"""Spatial joins implemented as equi-joins on a hierarchical grid.

Each box is assigned a size class whose cell size is close to its own, so it covers at most
3 x 3 cells regardless of its extent. Two rows are joined on the grid of the larger one, and
the pair is emitted only in their first shared cell. This avoids a ``distinct`` and preserves
duplicate input rows (Dittrich and Seeger, ICDE 2000).

A single small aggregation computes the size of each class. Small classes use a broadcast
join; the rest are shuffled by cell, with salting for skewed cells.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from quadrille.functions.geometry import Box, Point
from quadrille.functions.sql import double, exprs, comma_separated
from quadrille.plans.limits import Limits
from quadrille.plans.skew import salted_join
from quadrille.plans.staging import row_bytes_expr

# Level n covers extents up to 16 ** (n + 1) and uses cells of half that size.
_OCTAVES_PER_LEVEL = 4
_MIN_LEVEL = -240
# The level of a box's short side is raised by up to this much towards that of its long side,
# so that only boxes with extreme aspect ratios need non-square cells.
_ASPECT_LEVELS = 2
_CELL_BYTES = 16

SizeClass = tuple[int, int]
_POINT_CLASS = (2 * _MIN_LEVEL, 2 * _MIN_LEVEL)


def _level_exprs(box: Box) -> list[str]:
    """Return SQL for the grid levels of a box's width and height (null for a zero extent)."""
    log2_extents = [
        f"log2({high} / 2 - {low} / 2) + 1" for low, high in zip(box[:2], box[2:])
    ]
    return [
        f"ceil(({log2_extent}) / {_OCTAVES_PER_LEVEL}) - 1"
        for log2_extent in log2_extents
    ]


def _cells_per_unit(level: int) -> str:
    return double(2.0 ** (1 - _OCTAVES_PER_LEVEL * (level + 1)))


@dataclass(frozen=True)
class _Side:
    """A join input, or a subset of its size classes, with each class's size in bytes on its own grid."""

    frame: DataFrame
    box: Box
    classes: dict[SizeClass, float]
    finest: int

    @property
    def is_points(self) -> bool:
        return _POINT_CLASS in self.classes

    def only(self, classes: set[SizeClass]) -> "_Side":
        return replace(
            self, classes={c: size for c, size in self.classes.items() if c in classes}
        )

    def without(self, other: "_Side") -> "_Side":
        return self.only(self.classes.keys() - other.classes.keys())

    def placed_bytes(self, other: "_Side") -> dict[SizeClass, float]:
        """Return an upper bound on each class's size across its join grids. Coarser grids never need more cells."""
        return {
            size_class: size
            * len(
                {
                    _choose_join_grid(size_class, other_class)
                    for other_class in other.classes
                }
            )
            for size_class, size in self.classes.items()
        }

    def broadcast_part(self, other: "_Side", budget: int) -> "_Side":
        """Select the classes with the fewest bytes that together fit the broadcast budget."""
        selected = set()
        for size_class, size in sorted(
            self.placed_bytes(other).items(), key=lambda item: item[1]
        ):
            budget -= size
            if budget >= 0:
                selected.add(size_class)
        return self.only(selected)


def _choose_join_grid(a: SizeClass, b: SizeClass) -> tuple[int, int, bool, bool]:
    """Return the grid on which two size classes are joined.

    The result also records which side determines each level. Otherwise small boxes from both
    sides, replicated to a coarse grid only to match large ones, would be compared with each other.
    """
    return max(a[0], b[0]), max(a[1], b[1]), a[0] >= b[0], a[1] >= b[1]


def _collect_size_classes(*inputs: tuple[DataFrame, Box]) -> list[_Side]:
    """Collect the size classes of all inputs in a single aggregation with one row per input and class."""
    size_dfs = []
    for input_index, (df, box) in enumerate(inputs):
        size = f"({row_bytes_expr(df)} + {_CELL_BYTES})"
        for low, high, level in zip(box[:2], box[2:], _level_exprs(box)):
            scale = f"pow(2D, 1 - {_OCTAVES_PER_LEVEL} * (greatest({level}, {_MIN_LEVEL}) + 1))"
            size += f" * (floor({high} * {scale}) - floor({low} * {scale}) + 1)"
        size_dfs.append(df.selectExpr(str(input_index), *_level_exprs(box), size))
    level_stats = (
        reduce(DataFrame.union, size_dfs)
        .toDF("input", "level_x", "level_y", "bytes")
        .groupBy("input", "level_x", "level_y")
        .agg(*exprs("sum(bytes)"))
        .collect()
    )
    levels = [level for row in level_stats for level in row[1:3] if level is not None]
    finest_level = max(min(levels, default=0) - 1, _MIN_LEVEL)
    class_sizes = [defaultdict(int) for _ in inputs]
    for input_index, *xy_levels, size in level_stats:
        x, y = (
            finest_level if level is None else max(level, finest_level)
            for level in xy_levels
        )
        class_sizes[input_index][
            max(x, min(y, x + _ASPECT_LEVELS)), max(y, min(x, y + _ASPECT_LEVELS))
        ] += size
    return [
        _Side(*join_input, dict(sizes), finest_level)
        for join_input, sizes in zip(inputs, class_sizes)
    ]


def _explode_to_cells(
    side: _Side, grids: dict[SizeClass, set[str]], on: Sequence[str], flag_col: str
) -> DataFrame:
    """Explode each row into the cells it covers. The ``flag_col`` bitmask marks its first grid column and row."""
    xmin, ymin, xmax, ymax = side.box
    first_column = f"floor({xmin} * _scale_x)"
    first_row = f"floor({ymin} * _scale_y)"
    grid_arrays = {
        c: f"array({comma_separated(sorted(entries))})"
        for c, entries in sorted(grids.items())
    }
    grid_columns = "(_grid, _scale_x, _scale_y)"
    if side.is_points:
        exploded_df = side.frame.selectExpr(
            "*", f"inline({grid_arrays[_POINT_CLASS]}) AS {grid_columns}"
        )
        cell_key = (
            f"xxhash64({comma_separated(['_grid', first_column, first_row, *on])})"
        )
        return exploded_df.selectExpr(
            f"* EXCEPT {grid_columns}", f"{cell_key} AS _cell", f"3 AS {flag_col}"
        )

    level_x, level_y = (
        f"greatest({level}, {side.finest})" for level in _level_exprs(side.box)
    )
    class_x = f"greatest(_level_x, least(_level_y, _level_x + {_ASPECT_LEVELS}))"
    class_y = f"greatest(_level_y, least(_level_x, _level_y + {_ASPECT_LEVELS}))"
    grids_by_class = comma_separated(
        f"{x * 1024 + y}L, {entries}" for (x, y), entries in grid_arrays.items()
    )
    return (
        side.frame.selectExpr("*", f"{level_x} AS _level_x", f"{level_y} AS _level_y")
        .selectExpr(
            "* EXCEPT (_level_x, _level_y)",
            f"inline(map({grids_by_class})[{class_x} * 1024 + {class_y}]) AS {grid_columns}",
        )
        .selectExpr(
            "*",
            f"posexplode(sequence({first_column}, floor({xmax} * _scale_x))) AS (_i, _column)",
        )
        .selectExpr(
            "*",
            f"posexplode(sequence({first_row}, floor({ymax} * _scale_y))) AS (_j, _row)",
        )
        .selectExpr(
            "* EXCEPT (_grid, _scale_x, _scale_y, _i, _column, _j, _row)",
            f"xxhash64({comma_separated(['_grid', '_column', '_row', *on])}) AS _cell",
            f"int(_i = 0) + 2 * int(_j = 0) AS {flag_col}",
        )
    )


def _join_on_cells(
    probe: _Side,
    build: _Side,
    on: Sequence[str],
    ascending: Sequence[str],
    broadcast: bool,
) -> DataFrame:
    grid_ids = {}
    probe_grids = defaultdict(set)
    build_grids = defaultdict(set)
    for build_class, probe_class in product(
        sorted(build.classes), sorted(probe.classes)
    ):
        join_grid = _choose_join_grid(build_class, probe_class)
        grid_id = grid_ids.setdefault(join_grid, len(grid_ids))
        entry = f"struct({grid_id}, {_cells_per_unit(join_grid[0])}, {_cells_per_unit(join_grid[1])})"
        probe_grids[probe_class].add(entry)
        build_grids[build_class].add(entry)
    probe_df = _explode_to_cells(probe, probe_grids, on, "_probe_first")
    build_df = _explode_to_cells(build, build_grids, on, "_build_first")
    join_keys = ["_cell", *on]

    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        return (
            left.join(F.broadcast(right), join_keys)
            if broadcast
            else salted_join(left, right, join_keys)
        )

    for owner_col in set(ascending) & set(build_df.columns):
        probe_df = join(
            probe_df, build_df.select(*join_keys, owner_col).distinct()
        ).filter(" < ".join(ascending))
        join_keys.append(owner_col)
    return join(probe_df, build_df).filter("(_probe_first | _build_first) = 3")


def _find_candidate_pairs(
    left: _Side, right: _Side, on: Sequence[str], ascending: Sequence[str] = ()
) -> DataFrame:
    right_fields = [field for field in right.frame.schema if field.name not in on]
    if duplicate_columns := {field.name for field in right_fields} & set(
        left.frame.columns
    ):
        raise ValueError(
            f"both sides of the join have the columns {sorted(duplicate_columns)}"
        )
    if not left.classes or not right.classes:
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in right_fields
        ]
        return left.frame.limit(0).select("*", *null_columns)

    budget = Limits(left.frame.sparkSession).broadcast_bytes
    small, large = sorted((right, left), key=lambda side: sum(side.classes.values()))
    small_broadcast = small.broadcast_part(large, budget)
    small_remaining = small.without(small_broadcast)
    large_broadcast = large.broadcast_part(small_remaining, budget)
    join_specs = [
        (large, small_broadcast, True),
        (small_remaining, large_broadcast, True),
        (large.without(large_broadcast), small_remaining, False),
    ]
    output_columns = [*left.frame.columns, *(field.name for field in right_fields)]
    joined_dfs = [
        _join_on_cells(probe, build, on, ascending, broadcast).select(*output_columns)
        for probe, build, broadcast in join_specs
        if probe.classes and build.classes
    ]
    return reduce(DataFrame.union, joined_dfs)


def point_candidates(
    points: DataFrame, point: Point, boxes: DataFrame, box: Box, on: Sequence[str] = ()
) -> DataFrame:
    """Return candidate point-box pairs, once each, including every pair where the box contains the point."""
    (box_side,) = _collect_size_classes((boxes, box))
    point_side = _Side(
        points, (*point, *point), {_POINT_CLASS: float("inf")}, box_side.finest
    )
    return _find_candidate_pairs(point_side, box_side, on)


def box_candidates(
    left: DataFrame,
    left_box: Box,
    right: DataFrame,
    right_box: Box,
    on: Sequence[str] = (),
    ascending: Sequence[str] = (),
) -> DataFrame:
    """Return candidate box pairs, once each, including every pair that overlaps or touches.

    ``ascending`` optionally names an owner column from each side; the first must be less than the second.
    Boxes are then joined to each cell's distinct owners first, so boxes with the same owner are never compared.
    """
    return _find_candidate_pairs(
        *_collect_size_classes((left, left_box), (right, right_box)), on, ascending
    )
