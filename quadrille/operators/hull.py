"""Global and per-key convex hulls, using exact orientation tests and excluding collinear points.

Each input batch is first reduced to its own hull on the map side to minimize the shuffle. Keys
whose remaining points fit in one task are finished there, and the others are reduced again. A
key that no longer shrinks, such as a long curved coastline, is never collected into one task:
its monotone chains are computed block by block.

A hull has one row per vertex: ``pos`` (1-based, counter-clockwise from the minimum vertex),
``n_vertices``, ``x``, ``y``, the neighbours ``prev_x``, ``prev_y``, ``next_x``, ``next_y``, and
``wedge``, the area of the triangle formed by the minimum vertex, this vertex and the next.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BooleanType, StructType

from quadrille.functions.exact import with_exact_cross
from quadrille.functions.geometry import POINT
from quadrille.functions.sql import double, exprs, comma_separated, prefix_columns
from quadrille.kernels.chains import convex_layers, compute_lower_hulls
from quadrille.kernels.columns import (
    take_with_columns,
    factorize_keys,
    columns_to_matrix,
    run_start_indices,
    rebatch_by_group,
)
from quadrille.kernels.orientation import cross
from quadrille.plans.limits import Limits
from quadrille.plans.numbering import numbered, with_group_row_number
from quadrille.plans.skew import join_lookup
from quadrille.plans.staging import Staged, checkpoint, stage, stage_as_table

PREVIOUS = prefix_columns("prev_", POINT)
NEXT = prefix_columns("next_", POINT)
# Placeholder grouping keys used when all points form a single group.
GLOBAL_GROUP_KEYS = ("_everything",)

# Keys with at most this many points per layer in a batch gain little from pruning.
_TYPICAL_VERTEX_COUNT = 16
_FILTER_DIRECTIONS = 8
_VERTEX_SCHEMA = "layer int, pos int, n_vertices int, " + comma_separated(
    f"{name} double" for name in (*POINT, *PREVIOUS, *NEXT, "wedge")
)


def with_global_group(points: DataFrame) -> DataFrame:
    """Select the coordinates and assign all points to one group under ``GLOBAL_GROUP_KEYS``."""
    return points.selectExpr(f"true AS {GLOBAL_GROUP_KEYS[0]}", *POINT)


def may_be_vertex(sample: DataFrame) -> str:
    """Build a SQL predicate that filters out most non-vertex points, given any sample of the points.

    A point that is definitely left of every edge between the sample's extreme points lies inside
    the hull (Akl and Toussaint, 1978).
    """
    angles = (2 * math.pi * n / _FILTER_DIRECTIONS for n in range(_FILTER_DIRECTIONS))
    projections = (
        f"x * {double(math.cos(angle) / 2)} + y * {double(math.sin(angle) / 2)}"
        for angle in angles
    )
    extreme_points = sample.agg(
        *exprs(*(f"max_by(struct(x, y), {projection})" for projection in projections))
    ).first()
    ring = list(dict.fromkeys(filter(None, extreme_points)))
    max_abs_coord = max((abs(value) for point in ring for value in point), default=0)
    if len(ring) < 3 or not 1e-100 < max_abs_coord < 1e100:
        return "true"
    # For coordinates no larger in magnitude than the ring's, a fixed margin covers all rounding error.
    conditions = [f"greatest(abs(x), abs(y)) <= {double(max_abs_coord)}"]
    for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
        u, v = ay - by, bx - ax
        margin = 1e-12 * max_abs_coord * math.hypot(u, v) + 1e-300
        conditions.append(
            f"x * {double(u)} + y * {double(v)} > {double(u * ax + v * ay + margin)}"
        )
    return f"NOT ({' AND '.join(conditions)})"


def hull_candidates(
    points: DataFrame, keys: Sequence[str], layers: int = 1
) -> DataFrame:
    """Prune points that are not on the outer ``layers`` convex layers of their own batch.

    This is safe because adding more points can only move a point to a deeper layer.
    """

    def is_candidate(*columns: pa.Array) -> pa.Array:
        batch = pa.table(list(columns), [*keys, *POINT])
        group_ids = factorize_keys(batch, keys)
        keep_mask = np.bincount(group_ids)[group_ids] <= _TYPICAL_VERTEX_COUNT * layers
        indices_to_check = np.flatnonzero(~keep_mask)
        for ring in convex_layers(
            group_ids[indices_to_check],
            *columns_to_matrix(batch, POINT)[:, indices_to_check],
            layers,
        ):
            keep_mask[indices_to_check[ring]] = True
        return pa.array(keep_mask)

    is_candidate_udf = arrow_udf(is_candidate, BooleanType()).asNondeterministic()
    return points.select(*keys, *POINT).filter(is_candidate_udf(*keys, *POINT))


def _layers_in_tasks(points: Staged, keys: Sequence[str], layers: range) -> DataFrame:
    def compute_layers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group_ids in rebatch_by_group(batches, keys):
            xy = columns_to_matrix(table, POINT)
            for layer, ring in zip(layers, convex_layers(group_ids, *xy, len(layers))):
                starts, sizes = (
                    run_start_indices(group_ids[ring]),
                    np.bincount(group_ids[ring])[group_ids[ring]],
                )
                offsets = np.arange(len(ring)) - starts
                current_xy, prev_xy, next_xy = (
                    xy[:, ring[starts + (offsets + step) % sizes]]
                    for step in (0, -1, 1)
                )
                int_columns = {
                    "layer": np.full(len(ring), layer),
                    "pos": offsets + 1,
                    "n_vertices": sizes,
                }
                yield from take_with_columns(
                    table,
                    keys,
                    ring,
                    **{
                        name: values.astype(np.int32)
                        for name, values in int_columns.items()
                    },
                    **dict(
                        zip(
                            (*POINT, *PREVIOUS, *NEXT),
                            (*current_xy, *prev_xy, *next_xy),
                        )
                    ),
                    wedge=cross(*xy[:, ring[starts]], *current_xy, *next_xy) / 2,
                ).to_batches()

    schema = StructType(
        [points.frame.schema[key] for key in keys]
        + StructType.fromDDL(_VERTEX_SCHEMA).fields
    )
    return (
        points.spread(*keys, effort=len(layers))
        .sortWithinPartitions(*keys)
        .mapInArrow(compute_layers, schema)
    )


def _lower_convex_chains(chains: Staged, keys: Sequence[str]) -> DataFrame:
    """Compute the lower convex chain per key, for chains too long for one task.

    The sorted points are split into blocks. Each block keeps only those of its points that are
    on the lower hull of the block and the endpoints of nearby blocks. A pass that drops nothing
    has verified that every turn is convex. The first and last points retained by each block are
    also replicated, since a point that eliminates its whole block may eliminate many more.
    """
    block_size = max(Limits(chains.frame.sparkSession).task_rows // 2, 8)

    def prune_block(block: pa.Table) -> pa.Table:
        order = np.argsort(block["_rank"].to_numpy())
        chain = compute_lower_hulls(
            factorize_keys(block, keys), *columns_to_matrix(block, POINT), order
        )
        chain = chain[block["_own"].to_numpy()[chain]]
        is_endpoint = np.isin(np.arange(len(chain)), (0, len(chain) - 1))
        return take_with_columns(block, [*keys, *POINT], chain, _shared=is_endpoint)

    while True:
        last_block = (chains.rows - 1) // block_size
        source_block = f"((_rank - 1) DIV {block_size})"
        replication_radius = (
            f"IF(_shared OR _rank % {block_size} <= 1, {block_size // 8}, 0)"
        )
        target_blocks = f"sequence(greatest({source_block} - {replication_radius}, 0), least({source_block} + {replication_radius}, {last_block}))"
        pruned = stage_as_table(
            numbered(chains.frame, [*keys, *POINT], "_rank")
            .selectExpr("*", f"explode({target_blocks}) AS _block")
            .selectExpr("*", f"_block = {source_block} AS _own")
            .groupBy("_block")
            .applyInArrow(prune_block, chains.frame.schema)
        )
        if pruned.rows == chains.rows or last_block <= 0:
            return pruned.frame
        chains = pruned


def _hulls_in_blocks(
    distinct_points: DataFrame, keys: Sequence[str], layer: int
) -> DataFrame:
    """Compute one hull layer for keys with many distinct points.

    The upper chain is computed as the lower chain of the points reflected through the origin.
    """
    reflect_expr = "stack(2, 0, x, y, 1, 0D - x, 0D - y) AS (_upper, x, y)"
    chains = _lower_convex_chains(
        stage(distinct_points.selectExpr(*keys, reflect_expr, "false AS _shared")),
        [*keys, "_upper"],
    )
    vertices = (
        chains.selectExpr(
            *keys, "_upper", *(f"IF(_upper = 1, 0D - {v}, {v}) AS {v}" for v in POINT)
        )
        .groupBy(*keys, *POINT)
        .agg(*exprs("min(_upper) AS _upper"))
        .selectExpr("*", *(f"IF(_upper = 1, 0D - {v}, {v}) AS _{v}" for v in POINT))
    )
    ring = with_group_row_number(vertices, keys, ["_upper", "_x", "_y"])

    def shift_vertices(offset: int, names: Sequence[str]) -> DataFrame:
        position = f"pmod(pos - 1 + {offset}, group_size) + 1"
        return ring.selectExpr(*keys, position, *POINT).toDF(*keys, "pos", *names)

    with_neighbours = ring.join(shift_vertices(1, PREVIOUS), [*keys, "pos"]).join(
        shift_vertices(-1, NEXT), [*keys, "pos"]
    )
    first_vertices = ring.filter("pos = 1").selectExpr(
        *keys, "x AS _first_x", "y AS _first_y"
    )
    return with_exact_cross(
        join_lookup(with_neighbours, first_vertices, keys),
        "_area",
        ("_first_x", "_first_y"),
        POINT,
        NEXT,
    ).selectExpr(
        *keys,
        f"{layer} AS layer",
        "int(pos) AS pos",
        "int(group_size) AS n_vertices",
        *POINT,
        *PREVIOUS,
        *NEXT,
        "_area / 2 AS wedge",
    )


def _peel_layers(points: Staged, keys: Sequence[str], layers: range) -> DataFrame:
    if points.fits_task:
        return _layers_in_tasks(points, keys, layers)
    max_task_rows = Limits(points.frame.sparkSession).task_rows
    skewed_keys = stage(
        points.frame.groupBy(*keys).count().filter(f"count > {max_task_rows}"),
        points="sum(count)",
    )
    if not skewed_keys.rows:
        return _layers_in_tasks(points, keys, layers)

    vertices = _layers_in_tasks(
        points.narrowed(join_lookup(points.frame, skewed_keys, keys, "anti")),
        keys,
        layers,
    )
    skewed_points = (
        join_lookup(points.frame, skewed_keys, keys, "semi")
        .distinct()
        .sortWithinPartitions(*keys)
    )
    candidates = stage(hull_candidates(skewed_points, keys, len(layers)))
    if candidates.rows <= skewed_keys.measures["points"] / 2:
        return vertices.union(_peel_layers(candidates, keys, layers))
    outer_hulls = checkpoint(_hulls_in_blocks(candidates.frame, keys, layers[0]))
    if len(layers) > 1:
        remaining_points = stage(
            candidates.frame.join(outer_hulls, [*keys, *POINT], "anti")
        )
        vertices = vertices.union(_peel_layers(remaining_points, keys, layers[1:]))
    return vertices.union(outer_hulls)


def hull_layers(
    points: DataFrame | Staged, keys: Sequence[str], layers: int
) -> DataFrame:
    """Compute the outermost convex layers of each key.

    ``layer`` n is the hull of the points that remain after removing the earlier layers. Staged
    input is assumed to have been filtered by ``hull_candidates`` already.
    """
    candidates = (
        points
        if isinstance(points, Staged)
        else stage(hull_candidates(points, keys, layers))
    )
    return _peel_layers(candidates, keys, range(1, layers + 1))


def convex_hulls(points: DataFrame | Staged, keys: Sequence[str]) -> DataFrame:
    """Compute the convex hull per key. Coincident points yield one vertex and collinear points two."""
    return hull_layers(points, keys, 1).drop("layer")


def convex_hull(points: DataFrame) -> DataFrame:
    """Compute the convex hull of all points."""
    return convex_hulls(with_global_group(points), GLOBAL_GROUP_KEYS).drop(
        *GLOBAL_GROUP_KEYS
    )
