"""The geometric union of boxes: its outline, area and covered region, overall or per key.

Boxes are clipped to load-balanced tiles, and each tile is processed independently. Overlapping
pairs are never enumerated, so duplicate boxes add only a per-row cost. Output coordinates are
always input values.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quadrille.functions.geometry import BOX, alias_as_box, has_area, power_of_two_below
from quadrille.functions.sql import INFINITY, exprs, comma_separated
from quadrille.kernels import cover
from quadrille.kernels.cells import Tile
from quadrille.kernels.columns import (
    take_with_columns,
    factorize_keys,
    columns_to_matrix,
)
from quadrille.plans.staging import Staged, ensure_staged, stage
from quadrille.plans.tiling import TILE_BOX, Tiling, open_bounds_exprs

ANCHOR = ("pin_x", "pin_y")


def pinned(boxes: DataFrame) -> DataFrame:
    """Add an anchor point that near-duplicate boxes share: the first point in the box on a grid
    scaled to its size. Boxes with positive area that share an anchor overlap."""
    anchor_exprs = []
    for name, low, high in zip(ANCHOR, BOX[:2], BOX[2:]):
        step = power_of_two_below(f"{high} - {low}")
        anchor = f"ceil({low} / {step}) * {step}"
        anchor_exprs.append(
            f"IF({anchor} >= {low} AND {anchor} < {high}, {anchor}, {low}) AS {name}"
        )
    return boxes.selectExpr("*", *anchor_exprs)


def _with_open_bounds(placed: DataFrame) -> DataFrame:
    return placed.selectExpr(f"* EXCEPT ({comma_separated(BOX)})", *open_bounds_exprs())


def _merge_bands(placed: DataFrame) -> DataFrame:
    """Deduplicate box fragments, and merge those that share an anchor and span their tile."""
    spans_x = f"(xmin = -{INFINITY} AND xmax = {INFINITY})"
    spans_y_only = f"(ymin = -{INFINITY} AND ymax = {INFINITY} AND NOT {spans_x})"
    group_columns = [name for name in placed.columns if name not in BOX]
    bound_keys = [
        f"IF({mergeable}, NULL, {bound})"
        for bound, mergeable in zip(BOX, (spans_y_only, spans_x) * 2)
    ]
    return (
        _with_open_bounds(placed)
        .groupBy(*group_columns, *exprs(*bound_keys))
        .agg(
            *exprs(*alias_as_box(["min(xmin)", "min(ymin)", "max(xmax)", "max(ymax)"]))
        )
        .select(*group_columns, *BOX)
    )


def _sum_weights(placed: DataFrame) -> DataFrame:
    group_columns = [name for name in placed.columns if name != "weight"]
    return (
        _with_open_bounds(placed)
        .groupBy(*group_columns)
        .agg(*exprs("sum(weight) AS weight"))
    )


def partition_into_tiles(
    boxes: Staged, keys: Sequence[str] = (), *, counted: bool = False
) -> tuple[Tiling, DataFrame]:
    """Return a tiling for the boxes and their per-tile fragments, each with its box's anchor.

    Where overlapping boxes could overload a tile, their fragments are merged during partitioning.
    If ``counted``, only identical fragments are merged, and they have a ``weight`` instead of an anchor.
    """
    tiling = Tiling(boxes, keys)
    rows = (
        boxes.frame.selectExpr("*", "1L AS weight") if counted else pinned(boxes.frame)
    )
    if boxes.fits_task:
        return tiling, _with_open_bounds(tiling.place(rows, BOX))
    return tiling, tiling.place_boxes(rows, _sum_weights if counted else _merge_bands)


def as_tile(fragments: pa.Table, keys: Sequence[str] = ()) -> Tile:
    """Convert one tile's box fragments to a ``Tile`` for the in-memory kernels."""
    weighted = "weight" in fragments.column_names
    weight = (
        fragments["weight"].to_numpy()
        if weighted
        else np.ones(fragments.num_rows, np.int64)
    )
    bounds = columns_to_matrix(fragments.slice(0, 1), TILE_BOX)[:, 0]
    return Tile(
        factorize_keys(fragments, keys),
        columns_to_matrix(fragments, BOX),
        weight,
        bounds,
    )


def _map_tiles(
    tiling: Tiling,
    fragments: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[Tile], Iterator[cover.Columns]],
    output_ddl: str,
) -> DataFrame:
    key_columns = [*keys, "tile"]
    kernel_schema = StructType.fromDDL(output_ddl)
    names = kernel_schema.names

    def apply_kernel(table: pa.Table) -> pa.Table:
        source_rows, *values = map(np.concatenate, zip(*kernel(as_tile(table, keys))))
        return take_with_columns(
            table, key_columns, source_rows, **dict(zip(names, values))
        )

    schema = StructType(
        [fragments.schema[name] for name in key_columns] + kernel_schema.fields
    )
    return tiling.each_tile(fragments.drop(*ANCHOR), apply_kernel, schema)


def _tile_for_union(
    boxes: DataFrame | Staged, keys: Sequence[str]
) -> tuple[Tiling, DataFrame]:
    return partition_into_tiles(
        ensure_staged(boxes, lambda df: df.filter(has_area()).select(*keys, *BOX)), keys
    )


def outline_corners(boxes: DataFrame | Staged, keys: Sequence[str] = ()) -> DataFrame:
    """Return the corners ``x``, ``y`` of each key's union, including those of holes.

    ``quadrants`` is a bitmask of the covered quadrants around the corner (see ``kernels.cover``);
    ``tile`` identifies a rectangular partition with a bounded workload.
    """
    output_ddl = "x double, y double, quadrants int"
    return _map_tiles(*_tile_for_union(boxes, keys), keys, cover.corners, output_ddl)


def union_measures(boxes: DataFrame | Staged, keys: Sequence[str] = ()) -> DataFrame:
    """Return the ``area`` of each key's union and its ``perimeter``, including hole boundaries."""
    cells = _map_tiles(
        *_tile_for_union(boxes, keys),
        keys,
        cover.measures,
        "area double, perimeter double",
    )
    return cells.groupBy(*keys).agg(
        *exprs("sum(area) AS area", "sum(perimeter) AS perimeter")
    )


def dissolve(boxes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Decompose each key's union into non-overlapping boxes."""
    output_ddl = comma_separated(f"{name} double" for name in BOX)
    return _map_tiles(
        *_tile_for_union(boxes, keys), keys, cover.patches, output_ddl
    ).drop("tile")


def depth_areas(boxes: DataFrame) -> DataFrame:
    """Return the ``area`` covered by exactly ``depth`` distinct boxes, for every depth that occurs."""
    distinct_boxes = boxes.filter(has_area()).select(*BOX).distinct()
    tiling, fragments = partition_into_tiles(stage(distinct_boxes), counted=True)
    cells = _map_tiles(tiling, fragments, (), cover.depths, "depth long, area double")
    return cells.groupBy("depth").agg(*exprs("sum(area) AS area"))
