"""Compute the union area of boxes with a segment tree over slabs, in O(n log n) regardless of overlap.

The plane is partitioned into vertical slabs with equal numbers of box edges, which form the tree's leaves.
At each level, a box fully spans a few nodes and partially overlaps at most two. The boxes spanning a node
cover horizontal bands whose area is counted immediately. Those bands are then collapsed out of the other
boxes' y ranges, so lower levels can ignore them and a wide box is never replicated to every slab it spans.

The upper levels use distributed sorts and running sums. Within a slab, a single task applies the
same algorithm down to the intervals between adjacent edges.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from quadrille.functions.geometry import BOX, has_area
from quadrille.functions.sql import exprs, comma_separated
from quadrille.kernels.columns import (
    take_with_columns,
    columns_to_matrix,
    dense_ranks,
    run_start_mask,
    rebatch_by_group,
)
from quadrille.plans.limits import Limits
from quadrille.plans.numbering import (
    with_running_aggregate,
    numbered,
    with_group_row_number,
)
from quadrille.plans.skew import join_lookup
from quadrille.plans.staging import checkpoint, stage, stage_as_table

_BRANCHING_FACTOR = 16
_NODE_KEYS = ["_key", "node"]


def _slab_areas(slab_ids: np.ndarray, boxes: np.ndarray) -> np.ndarray:
    """Compute the union area per slab using one shared binary tree. Slab IDs start at 0."""
    edge_xs = boxes[::2].ravel()
    edge_slabs = np.tile(slab_ids, 2)
    rank, unique_idx = dense_ranks(edge_slabs, edge_xs)
    (start, end), y_bounds, xs, edge_slabs = (
        rank.reshape(2, -1),
        boxes[1::2],
        edge_xs[unique_idx],
        edge_slabs[unique_idx],
    )
    node = np.zeros(len(slab_ids), np.int64)
    areas = np.zeros(slab_ids[-1] + 1)
    for level in range(len(xs).bit_length(), -1, -1):
        spans_node = (start <= node << level) & (end >= (node + 1) << level)
        if spans_node.any():
            order = np.lexsort((y_bounds.ravel(), np.tile(node, 2)))
            ys = y_bounds.ravel()[order]
            nodes = np.tile(node, 2)[order]
            y_deltas = np.where(run_start_mask(nodes), 0, np.diff(ys, prepend=0))
            is_covered = np.roll(
                np.outer([1, -1], spans_node).ravel()[order].cumsum() > 0, 1
            )
            west = nodes[is_covered] << level
            east = (nodes[is_covered] + 1) << level
            np.add.at(
                areas, edge_slabs[west], y_deltas[is_covered] * (xs[east] - xs[west])
            )
            collapsed = np.empty(len(order))
            collapsed[order] = (
                ys
                - pd.Series(y_deltas * is_covered)
                .groupby(nodes, sort=False)
                .cumsum()
                .to_numpy()
            )
            y_bounds = collapsed.reshape(2, -1)
        midpoint = (2 * node + 1) << level >> 1
        is_remaining = ~spans_node & (y_bounds[0] < y_bounds[1])
        child, rows = np.nonzero(
            [is_remaining & (start < midpoint), is_remaining & (end > midpoint)]
        )
        start = start[rows]
        end = end[rows]
        y_bounds = y_bounds[:, rows]
        node = 2 * node[rows] + child
    return areas


def _assign_slabs(
    boxes: DataFrame, edges_per_slab: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return the boxes with the ``first`` and ``last`` slab containing their vertical edges, the ``west``
    and ``east`` bounds of each ``slab``, and the maximum number of slabs for any key.
    """
    ranked = checkpoint(
        with_group_row_number(
            boxes.selectExpr("*", "explode(array(xmin, xmax)) AS x"), ["_key"], ["x"]
        )
    )
    slab_id = f"(pos - 1) DIV {edges_per_slab}"
    touched_slabs = f"sequence(greatest(pos - 2, 0) DIV {edges_per_slab}, (pos - 1) DIV {edges_per_slab})"
    edges_by_slab = ranked.selectExpr(
        "_key", "x", f"explode({touched_slabs}) AS slab"
    ).groupBy("_key", "slab")
    slabs = stage(
        edges_by_slab.agg(*exprs("min(x) AS west", "max(x) AS east")),
        most="max(slab) + 1",
    )
    pieces = ranked.groupBy("_key", *BOX).agg(
        *exprs(f"min({slab_id}) AS first", f"max({slab_id}) AS last")
    )
    return pieces, slabs.frame, slabs.measures["most"]


def _descend(
    pieces: DataFrame, slabs: DataFrame, size: int
) -> tuple[DataFrame, DataFrame]:
    """Push box pieces down to child nodes of ``size`` slabs each. Return the ``area`` covered by pieces
    that fully span a child, and the remaining pieces with those bands collapsed out of their y ranges.
    """
    child_range = f"greatest(first DIV {size}, node * {_BRANCHING_FACTOR}), least(last DIV {size}, (node + 1) * {_BRANCHING_FACTOR} - 1)"
    spans_node = f"first < node * {size} AND last >= (node + 1) * {size}"
    events = (
        pieces.selectExpr(
            "* EXCEPT (node)", f"explode(sequence({child_range})) AS node"
        )
        .selectExpr(
            "*", f"explode(IF({spans_node}, array(ymin), array(ymin, ymax))) AS y"
        )
        .selectExpr(
            *_NODE_KEYS,
            "y",
            f"IF({spans_node}, ymax, NULL) AS top",
            f"struct({comma_separated(BOX)}, first, last) AS piece",
        )
    )
    # Bands that started earlier already cover the range from an event's y up to ``reach``.
    swept = stage_as_table(
        with_running_aggregate(
            numbered(events, [*_NODE_KEYS, "y"]),
            _NODE_KEYS,
            "pos",
            "max",
            "top",
            "reach",
        )
    ).frame
    swept = swept.selectExpr("*", "greatest(top - greatest(y, reach), 0D) AS gain")
    widths = slabs.groupBy("_key", *exprs(f"slab DIV {size} AS node")).agg(
        *exprs("max(east) - min(west) AS width")
    )
    bands = (
        swept.groupBy(*_NODE_KEYS)
        .agg(*exprs("sum(gain) AS height"))
        .join(widths, _NODE_KEYS)
    )

    collapsed_y = "greatest(y, reach) - nvl(covered, 0D)"
    collapsed = (
        with_running_aggregate(swept, _NODE_KEYS, "pos", "sum", "gain", "covered")
        .where("top IS NULL")
        .groupBy(*_NODE_KEYS, "piece")
        .agg(
            *exprs(
                f"min_by({collapsed_y}, y) AS ymin", f"max_by({collapsed_y}, y) AS ymax"
            )
        )
        .where("ymin < ymax")
        .select(
            *_NODE_KEYS,
            "piece.xmin",
            "ymin",
            "piece.xmax",
            "ymax",
            "piece.first",
            "piece.last",
        )
    )
    return (
        bands.selectExpr("_key", "height * width AS area"),
        stage_as_table(collapsed).frame,
    )


def swept_area(boxes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the union ``area`` of the boxes per key. Unlike ``union.union_measures``, this never builds
    the outline, which has O(n^2) vertices when n long boxes cross."""
    limits = Limits(boxes.sparkSession)
    staged = stage(
        boxes.where(has_area()).selectExpr(
            f"struct({comma_separated([0, *keys])}) AS _key", *BOX
        )
    )
    pieces = staged.frame.selectExpr("*", "0L AS node")
    areas = []
    if not staged.fits_task:
        pieces, slabs, max_slabs = _assign_slabs(staged.frame, limits.task_rows)
        pieces = pieces.selectExpr("*", "0L AS node")
        for size in reversed(
            [
                _BRANCHING_FACTOR**level
                for level in range(max_slabs.bit_length())
                if _BRANCHING_FACTOR**level < max_slabs
            ]
        ):
            level_areas, pieces = _descend(pieces, slabs, size)
            areas.append(level_areas)
        clipped = (
            "greatest(xmin, west) AS xmin",
            "ymin",
            "least(xmax, east) AS xmax",
            "ymax",
        )
        pieces = join_lookup(
            pieces, slabs.withColumnRenamed("slab", "node"), _NODE_KEYS
        ).selectExpr(*_NODE_KEYS, *clipped)

    slab_keys = [*keys, "node"]

    def compute_leaf_areas(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table, slab_ids in rebatch_by_group(batches, slab_keys):
            batch_areas = _slab_areas(slab_ids, columns_to_matrix(table, BOX))
            yield from take_with_columns(
                table, keys, np.flatnonzero(run_start_mask(slab_ids)), area=batch_areas
            ).to_batches()

    leaves = (
        pieces.where(has_area()).select("_key.*", "node", *BOX).select(*slab_keys, *BOX)
    )
    partitioned = leaves.repartition(
        2 * limits.partitions, *slab_keys
    ).sortWithinPartitions(*slab_keys)
    leaf_areas = partitioned.mapInArrow(
        compute_leaf_areas, leaves.selectExpr(*keys, "0D AS area").schema.toNullable()
    )
    partial_areas = reduce(
        DataFrame.union,
        (df.select("_key.*", "area").select(*keys, "area") for df in areas),
        leaf_areas,
    )
    return partial_areas.groupBy(*keys).agg(*exprs("nvl(sum(area), 0D) AS area"))
