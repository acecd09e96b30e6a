"""Spatial partitioning of the plane into tiles of roughly equal row count, even for skewed data.

A tiling is a balanced k-d tree fitted to a sample. Rows are assigned to tiles in generated JVM
code using only comparisons, so coordinate magnitude does not matter. The tree is built in
tiers: the first on the driver from a fixed-size sample, and each later one with a task per
tile of the previous tier. This bounds the number of points per tile. Boxes are replicated to
every tile they intersect, so their fragments are counted and overloaded tiles are split again.

If keys are given, their hash is a third axis that is split first. Keys with few rows then stay
in one tile, and only hot keys are split spatially.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quadrille.functions.geometry import BOX, Box, alias_as_box, get_bounds_columns
from quadrille.functions.sql import (
    INFINITY,
    double,
    exprs,
    comma_separated,
    prefix_columns,
)
from quadrille.kernels.columns import columns_to_matrix
from quadrille.kernels.cuts import compute_balanced_splits
from quadrille.plans.limits import Limits
from quadrille.plans.numbering import numbered
from quadrille.plans.skew import join_lookup
from quadrille.plans.staging import Staged, checkpoint, stage, stage_as_table

TILE_BOX = prefix_columns("tile_", BOX)

_SAMPLES_PER_TILE = 128
_MIN_TILE_ROWS = 500
# A tile is split again if its fragment count exceeds this multiple of the task row limit.
_OVERLOAD_FACTOR = 2
_TREE_SCHEMA = "tile int, _axes array<int>, _cuts array<double>, _bounds array<double>"


def clearance_expr(box: Box) -> str:
    """Return SQL for a lower bound on the distance from a row to anything outside its tile."""
    gaps = [
        f"{bound} - {tile_bound}" for bound, tile_bound in zip(box[:2], TILE_BOX[:2])
    ]
    gaps += [
        f"{tile_bound} - {bound}" for bound, tile_bound in zip(box[2:], TILE_BOX[2:])
    ]
    return f"(least({comma_separated(gaps)}) * 0.999999999D - 1e-150D)"


def open_bounds_exprs(box: Box = BOX) -> list[str]:
    """Return select expressions for a row's bounds, extending those outside its tile to infinity."""
    lower = [
        f"IF({bound} < {tile_bound}, -{INFINITY}, {bound})"
        for bound, tile_bound in zip(box[:2], TILE_BOX)
    ]
    upper = [
        f"IF({bound} < {tile_bound}, {bound}, {INFINITY})"
        for bound, tile_bound in zip(box[2:], TILE_BOX[2:])
    ]
    return alias_as_box(lower + upper)


class Tiling:
    """A spatial partitioner fitted to staged points or boxes. Tiles include their lower and left boundaries."""

    def __init__(self, data: Staged, keys: Sequence[str] = (), fewest_rows: int = 1):
        self.limits = Limits(data.frame.sparkSession)
        self.key = f"double(xxhash64({comma_separated(keys)}))" if keys else "0D"
        self.tiles = 1
        self.sample: pa.Table | None = None
        self._tiers: list[tuple[int, list[str] | Staged]] = []

        tiles_for_size = data.rows / max(self.limits.task_rows, fewest_rows)
        tiles_for_parallelism = min(
            self.limits.cores, data.rows / max(_MIN_TILE_ROWS, fewest_rows)
        )
        remaining_levels = math.ceil(
            math.log2(max(tiles_for_size, tiles_for_parallelism, 1))
        )
        while remaining_levels:
            depth = min(remaining_levels, self.limits.tile_levels)
            self._add_tier(data, depth)
            remaining_levels -= depth

    def _add_tier(self, data: Staged, depth: int) -> None:
        box = get_bounds_columns(data.frame.columns)
        fraction = min(1.0, (self.tiles << depth) * _SAMPLES_PER_TILE / data.rows)
        sample_df = data.frame.sample(fraction, seed=len(self._tiers))
        if self._tiers:
            # Cap the sample per tile: long boxes can give a tile far more rows than its tree needs.
            rank_expr = f"row_number() OVER (PARTITION BY tile ORDER BY xxhash64({comma_separated([*box, self.key])})) AS _draw"
            tiled_df = (
                self.place(sample_df, box)
                .selectExpr("*", rank_expr)
                .filter(f"_draw <= {4 * _SAMPLES_PER_TILE << depth}")
            )
            trees = stage(self._fitted(tiled_df, box, depth, "0D"))
        else:
            self.sample = sample_df.selectExpr("*", f"{self.key} AS _key").toArrow()
            axes, splits, bounds = compute_balanced_splits(
                columns_to_matrix(self.sample, [*box, "_key"]), depth
            )
            trees = [
                f"array({comma_separated(axes)}) AS _axes",
                f"array({comma_separated(map(double, splits))}) AS _cuts",
                f"array({comma_separated(map(double, bounds))}) AS _bounds",
            ]
        self._tiers.append((depth, trees))
        self.tiles <<= depth

    def _fitted(
        self, sample_df: DataFrame, box: Box, depth: int, leaf_fraction: str
    ) -> DataFrame:
        """Fit a subtree to each splittable tile of a tiled sample, stopping at ``leaf_fraction`` of its rows."""

        def fit_tree(table: pa.Table) -> pa.Table:
            leaf_size = table["_share"][0].as_py() * table.num_rows
            axes, splits, bounds = compute_balanced_splits(
                columns_to_matrix(table, [*BOX, "_key"]), depth, leaf_size
            )
            tree = pa.table(
                {
                    "tile": table["tile"][:1],
                    "_axes": [axes],
                    "_cuts": [splits],
                    "_bounds": [bounds],
                }
            )
            return tree.filter([not np.isnan(splits[1])])

        projected_df = sample_df.selectExpr(
            "tile",
            *open_bounds_exprs(box),
            f"{self.key} AS _key",
            f"{leaf_fraction} AS _share",
        )
        return self.each_tile(projected_df, fit_tree, _TREE_SCHEMA)

    def _descend(
        self, df: DataFrame, box: Box, depth: int, first_leaf: str
    ) -> DataFrame:
        """Traverse the subtree attached to each row and emit one row per leaf it intersects."""
        first_child, last_child = (
            f"2 * _node + IF(CASE _axes[_node] WHEN 0 THEN {x} WHEN 1 THEN {y} ELSE {self.key} END"
            " >= _cuts[_node], 1, 0)"
            for x, y in (box[:2], box[2:])
        )
        # A point reaches one child per level, but its last step still uses a generator. This stops
        # predicate pushdown from inlining all earlier steps into a filter on the tile.
        point_steps = [first_child] * (depth - 1) + [f"explode(array({first_child}))"]
        df = df.selectExpr("*", "1 AS _node")
        for step in (
            point_steps
            if first_child == last_child
            else [f"explode(sequence({first_child}, {last_child}))"] * depth
        ):
            df = df.selectExpr("* EXCEPT (_node)", f"{step} AS _node")
        leaf = f"(_node - {1 << depth})"
        clip_funcs = zip(("greatest", "greatest", "least", "least"), TILE_BOX)
        return df.selectExpr(
            f"* EXCEPT (_node, _axes, _cuts, _bounds, tile, {comma_separated(TILE_BOX)})",
            f"{first_leaf} + {leaf} AS tile",
            *(
                f"{func}({name}, _bounds[4 * {leaf} + {i}]) AS {name}"
                for i, (func, name) in enumerate(clip_funcs)
            ),
        )

    def place(
        self,
        df: DataFrame,
        box: Box,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Replicate each row to every tile its ``box`` intersects, adding ``tile`` and the tile's bounds.

        ``combine`` runs after each tier to merge rows that have become equivalent within a
        tile before they are replicated further.
        """
        root_bounds = [
            f"{sign}{INFINITY} AS {name}" for sign, name in zip("--++", TILE_BOX)
        ]
        df = df.selectExpr("*", "0 AS tile", *root_bounds)
        for depth, trees in self._tiers:
            df = (
                join_lookup(df, trees, ["tile"], "left")
                if isinstance(trees, Staged)
                else df.selectExpr("*", *trees)
            )
            first_leaf = (
                "coalesce(_first, tile)"
                if "_first" in df.columns
                else f"tile * {1 << depth}"
            )
            df = self._descend(df, box, depth, first_leaf).drop("_first")
            df = combine(df) if combine else df
        return df

    def place_boxes(
        self, df: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Call ``place`` on the boxes the tiling was fitted to, then split tiles until none greatly
        exceeds the task row limit. Updates the tiling, so later calls also use the finer tiles.
        """
        row_limit = self.limits.task_rows
        completed_dfs = []
        fragments_df = checkpoint(self.place(df, BOX, combine))
        while True:
            counts_df = (
                fragments_df.groupBy("tile")
                .agg(*exprs("count(*) AS _load"))
                .filter(f"_load > {_OVERLOAD_FACTOR * row_limit}")
            )
            if not (overloaded_tiles := stage(counts_df, most="max(_load)")).rows:
                return reduce(DataFrame.unionByName, completed_dfs, fragments_df)
            # Halving a tile's row count can take one split along each axis.
            depth = min(
                math.ceil(2 * math.log2(overloaded_tiles.measures["most"] / row_limit)),
                self.limits.tile_levels,
            )
            sample_bucket = f"pmod(xxhash64({comma_separated(fragments_df.columns)}), greatest({row_limit}, _load DIV {1 << depth}))"
            sample_df = join_lookup(fragments_df, overloaded_tiles, ["tile"]).filter(
                f"{sample_bucket} < {_SAMPLES_PER_TILE}"
            )
            trees = numbered(
                self._fitted(sample_df, BOX, depth, f"{row_limit} / _load"), ["tile"]
            )
            trees = stage(
                trees.selectExpr(
                    "* EXCEPT (pos)",
                    f"int({self.tiles} + (pos - 1) * {1 << depth}) AS _first",
                )
            )
            self._tiers.append((depth, trees))
            self.tiles += trees.rows << depth
            completed_dfs.append(join_lookup(fragments_df, trees, ["tile"], "anti"))
            refined_df = self._descend(
                join_lookup(fragments_df, trees, ["tile"]), BOX, depth, "_first"
            ).drop("_first")
            fragments_df = stage_as_table(combine(refined_df)).frame

    def place_where(
        self,
        df: DataFrame,
        box: Box,
        indexed_df: DataFrame,
        max_exprs: Mapping[str, str],
        condition: str,
    ) -> DataFrame:
        """Like ``place``, but assign rows only to tiles whose point statistics satisfy ``condition``.

        ``max_exprs`` maps names to SQL expressions over the tiled points in ``indexed_df``. The condition
        can reference their per-tile maxima, and is evaluated after each tier to prune branches early.
        """
        max_aggs = exprs(*(f"max({name}) AS {name}" for name in max_exprs))
        values_df = indexed_df.selectExpr(
            "tile", *(f"{sql} AS {name}" for name, sql in max_exprs.items())
        )
        tier_stats = []
        for depth, _ in reversed(self._tiers):
            tier_stats.append(stage(values_df.groupBy("tile").agg(*max_aggs)))
            values_df = tier_stats[-1].frame.selectExpr(
                f"shiftright(tile, {depth}) AS tile", *max_exprs
            )

        def prune_tiles(tiled_df: DataFrame) -> DataFrame:
            return (
                join_lookup(tiled_df, tier_stats.pop(), ["tile"])
                .filter(condition)
                .drop(*max_exprs)
            )

        return self.place(df, box, prune_tiles)

    def by_tile(self, tiled_df: DataFrame) -> DataFrame:
        """Repartition by tile id, distributing tiles evenly across partitions."""
        # Re-split tiles leave power-of-two gaps in the ids; an odd partition count avoids the resulting skew.
        return tiled_df.repartitionById(
            min(self.tiles, 4 * self.limits.partitions + 1), "tile"
        )

    def each_tile(
        self,
        tiled_df: DataFrame,
        func: Callable[[pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply ``func`` to each tile's rows as an in-memory Arrow table."""
        return self.by_tile(tiled_df).groupBy("tile").applyInArrow(func, schema)

    def visit(
        self,
        probe_df: DataFrame,
        indexed_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType,
        handle_skew: bool,
    ) -> DataFrame:
        """Cogroup probe rows by tile with the rows the tiling was fitted to, and apply ``func``.

        With ``handle_skew``, probe rows are counted first. Tiles over the task row limit are salted
        across several tasks, each with a subset of the probe rows and a copy of the indexed rows.
        """
        if handle_skew and (skewed_tiles := self._crowded_tiles(probe_df)).rows:
            group_keys, num_tasks = ["tile", "_share"], min(
                self.tiles + skewed_tiles.measures["shares"], 2 * self.limits.partitions
            )
            probe_salt = f"pmod(xxhash64({comma_separated(probe_df.columns)}), coalesce(_shares, 1))"
            all_salts = "explode(sequence(0L, coalesce(_shares, 1) - 1))"
            probe_df, indexed_df = (
                join_lookup(side, skewed_tiles, ["tile"], "left")
                .selectExpr("* EXCEPT (_shares)", f"{salt_expr} AS _share")
                .repartition(2 * num_tasks, *group_keys)
                for side, salt_expr in ((probe_df, probe_salt), (indexed_df, all_salts))
            )
        else:
            group_keys, probe_df, indexed_df = (
                ["tile"],
                self.by_tile(probe_df),
                self.by_tile(indexed_df),
            )
        return (
            probe_df.groupBy(*group_keys)
            .cogroup(indexed_df.groupBy(*group_keys))
            .applyInArrow(func, schema)
        )

    def _crowded_tiles(self, tiled_df: DataFrame) -> Staged:
        salt_counts = tiled_df.groupBy("tile").agg(
            *exprs(f"ceil(count(*) / {self.limits.task_rows}) AS _shares")
        )
        return stage(salt_counts.filter("_shares > 1"), shares="sum(_shares)")
