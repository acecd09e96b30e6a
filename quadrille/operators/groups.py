"""Group touching or overlapping boxes into connected components."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quadrille.functions.geometry import BOX
from quadrille.functions.sql import exprs
from quadrille.kernels.columns import columns_to_matrix, dense_ranks
from quadrille.operators.graph import connected_components, relabel_nodes
from quadrille.operators.union import (
    ANCHOR,
    as_tile,
    partition_into_tiles,
    pinned,
    union_measures,
)
from quadrille.plans.skew import join_lookup
from quadrille.plans.staging import stage
from quadrille.plans.tiling import TILE_BOX

GROUP = ("group_x", "group_y")

_PARTS_SCHEMA = (
    "pin_x double, pin_y double, x double, y double, leaves boolean, at_home boolean"
)


def _label_tile_components(fragments: pa.Table, corners_count: bool) -> pa.Table:
    """Label each anchor with the minimum point of its connected component within this tile.

    ``leaves`` is true if any of the anchor's boxes extends beyond the tile, and ``at_home`` is
    true if the anchor itself lies in the tile.
    """
    roots = as_tile(fragments).connected(corners_count)
    boxes = columns_to_matrix(fragments, BOX)
    anchors = columns_to_matrix(fragments, ANCHOR)
    tile_bounds = columns_to_matrix(fragments.slice(0, 1), TILE_BOX)
    points = np.where(np.isfinite(boxes[:2]).all(axis=0), boxes[:2], anchors)
    point_ranks, point_indices = dense_ranks(*points)
    min_ranks = np.full(len(roots), len(roots))
    np.minimum.at(min_ranks, roots, point_ranks)
    anchor_ranks, anchor_indices = dense_ranks(*anchors)
    anchors = anchors[:, anchor_indices]
    labels = points[:, point_indices[min_ranks[roots[anchor_indices]]]]
    crosses_boundary = np.bincount(anchor_ranks, np.isinf(boxes).any(axis=0)) > 0
    anchor_in_tile = ((anchors >= tile_bounds[:2]) & (anchors < tile_bounds[2:])).all(
        axis=0
    )
    return pa.table(
        [*anchors, *labels, crosses_boundary, anchor_in_tile],
        [*ANCHOR, "x", "y", "leaves", "at_home"],
    )


def merged_groups(boxes: DataFrame, *, corners_count: bool = True) -> DataFrame:
    """Add ``group_x`` and ``group_y``, the minimum corner of each row's connected component.

    Boxes are connected if they share any point. If ``corners_count`` is false, they must have
    positive area and share at least an edge segment. Components are computed per tile, and only
    those that cross tile boundaries go through the global connected components step.
    """
    staged_boxes = stage(boxes)
    tiling, fragments = partition_into_tiles(
        staged_boxes.narrowed(staged_boxes.frame.select(*BOX))
    )
    tile_components = stage(
        tiling.each_tile(
            fragments,
            lambda tile: _label_tile_components(tile, corners_count),
            _PARTS_SCHEMA,
        ).selectExpr("* EXCEPT (x, y)", "struct(x AS group_x, y AS group_y) AS _part")
    )
    edges = (
        tile_components.frame.filter("leaves")
        .selectExpr(
            "_part AS a",
            "lag(_part) OVER (PARTITION BY pin_x, pin_y ORDER BY _part) AS b",
        )
        .filter("a != b")
    )
    locally_labeled = join_lookup(
        pinned(staged_boxes.frame),
        tile_components.narrowed(
            tile_components.frame.filter("at_home").select(*ANCHOR, "_part")
        ),
        ANCHOR,
    )
    globally_labeled = relabel_nodes(
        locally_labeled, stage(connected_components(edges)), "_part"
    )
    return globally_labeled.select(*boxes.columns, "_part.*")


def group_sizes(grouped: DataFrame, id_column: str) -> DataFrame:
    """Return the minimum id (``group_id``) and row count (``group_rows``) per ``merged_groups`` group."""
    return grouped.groupBy(*GROUP).agg(
        *exprs(f"min({id_column}) AS group_id", "count(*) AS group_rows")
    )


def group_measures(boxes: DataFrame) -> DataFrame:
    """Return the box count, extent, area and perimeter of each connected component."""
    grouped = stage(merged_groups(boxes.select(*BOX)))
    extents = grouped.frame.groupBy(*GROUP).agg(
        *exprs(
            "count(*) AS n_rects",
            "max(xmax) - min(xmin) AS width",
            "max(ymax) - min(ymin) AS height",
        )
    )
    return extents.join(union_measures(grouped, GROUP), list(GROUP))
