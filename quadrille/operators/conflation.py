"""Conflation: deduplicate boxes that were surveyed repeatedly.

Boxes are processed in order, and a box is kept unless it matches an earlier kept box. Matching boxes
have nearly the same size and corner, so each box is indexed in a cell keyed by both and has only a
few candidate cells to search. In each pass, a tile receives the first boxes of its own cells and of
their candidate cells, and keeps those whose outcome does not depend on a box it has not loaded. An
equi-join then resolves all boxes that match them. Kept boxes do not match each other, which bounds
their number per cell and avoids all-pairs comparison in large groups of duplicates. Later passes
read only the candidate cells of unresolved boxes.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quadrille.functions.geometry import (
    BOX,
    POINT,
    area,
    has_area,
    intersection,
    boxes_intersect,
)
from quadrille.functions.sql import double, exprs, comma_separated, prefix_columns
from quadrille.kernels.columns import columns_to_matrix, unbounded
from quadrille.plans.limits import Limits
from quadrille.plans.skew import join_lookup
from quadrille.plans.staging import Staged, stage, stage_as_table
from quadrille.plans.tiling import Tiling

_FEATURE = ("id", *BOX)
_KEPT = prefix_columns("kept_", _FEATURE)
# Up to this many rows per group, Spark applies the window group limit before the shuffle.
_INITIAL_BOXES_PER_CELL = 1000
_ROUNDING_TOLERANCE = 1e-9


def _half_extent(low: str, high: str) -> str:
    return f"greatest({high} / 2 - {low} / 2, 1e-300D)"


def _cells_per_unit(level: str) -> str:
    return f"pow(2D, -2 - {level})"


def _filed(features: DataFrame) -> DataFrame:
    """Add each box's ``_cell`` key, and the cell's centre as ``x`` and ``y``."""
    axis_hashes, centre = [], []
    for axis, low, high in zip(POINT, BOX[:2], BOX[2:]):
        level = f"floor(log2({_half_extent(low, high)}))"
        cell_index = f"floor({low} * {_cells_per_unit(level)})"
        axis_hashes.append(f"xxhash64({level}, {cell_index})")
        centre.append(f"({cell_index} + 0.5D) / {_cells_per_unit(level)} AS {axis}")
    return features.selectExpr(
        "*", f"xxhash64({comma_separated(axis_hashes)}) AS _cell", *centre
    )


def _reach(threshold: float) -> str:
    """Return SQL for the candidate cells that may contain a match. Intersection over union (IoU) along
    each axis is at least the IoU by area, which bounds both a matching box's length and its offset.
    """
    max_level_diff = double(_ROUNDING_TOLERANCE - math.log2(threshold))
    max_offset = double(2 / threshold - 2 + _ROUNDING_TOLERANCE)
    axis_hashes = []
    for low, high in zip(BOX[:2], BOX[2:]):
        half_extent, scale = _half_extent(low, high), _cells_per_unit("level")
        level_range = comma_separated(
            f"floor(log2({half_extent}) {sign} {max_level_diff})" for sign in "-+"
        )
        index_range = comma_separated(
            f"floor({low} * {scale} {sign} {half_extent} * {scale} * {max_offset})"
            for sign in "-+"
        )
        level_hashes = (
            f"transform(sequence({index_range}), step -> xxhash64(level, step))"
        )
        axis_hashes.append(
            f"flatten(transform(sequence({level_range}), level -> {level_hashes}))"
        )
    return f"flatten(transform({axis_hashes[0]}, across -> transform({axis_hashes[1]}, upward -> xxhash64(across, upward))))"


def _intersection_over_union(box: np.ndarray, others: np.ndarray) -> np.ndarray:
    overlap_area = np.maximum(
        np.minimum(box[2:], others[2:]) - np.maximum(box[:2], others[:2]), 0
    ).prod(axis=0)
    return overlap_area / (
        (box[2:] - box[:2]).prod()
        + (others[2:] - others[:2]).prod(axis=0)
        - overlap_area
    )


@unbounded
def _classify_boxes(rows: pa.Table, threshold: float) -> pa.Table:
    """Return a tile's ``_own`` boxes that are not known duplicates; ``is_sure`` marks those definitely kept.

    An ``_unseen`` row is a sentinel for itself and all later boxes in its cell.
    """
    rows = rows.sort_by([(name, "ascending") for name in _FEATURE])
    num_rows, boxes, (is_own, is_sentinel) = (
        rows.num_rows,
        columns_to_matrix(rows, BOX),
        columns_to_matrix(rows, ["_own", "_unseen"]),
    )
    candidate_lists = rows["_reach"].combine_chunks()
    cell_keys, cell_codes = np.unique(
        np.append(rows["_cell"].to_numpy(), candidate_lists.values.to_numpy()),
        return_inverse=True,
    )
    cell_ids = cell_codes[:num_rows]
    candidate_cells = cell_codes[num_rows:]
    offsets = candidate_lists.offsets.to_numpy()
    rows_by_cell = np.argsort(cell_ids)
    cell_sizes = np.bincount(cell_ids, minlength=len(cell_keys))
    cell_starts = np.append(0, cell_sizes.cumsum())

    first_unseen_row = np.zeros(len(cell_keys), np.int64)
    first_unseen_row[candidate_cells[np.repeat(is_own, np.diff(offsets))]] = num_rows
    np.minimum.at(first_unseen_row, cell_ids[is_sentinel], np.flatnonzero(is_sentinel))
    is_confirmed = np.minimum.reduceat(
        first_unseen_row[candidate_cells], offsets[:-1]
    ) > np.arange(num_rows)
    is_active = ~is_sentinel
    for row in np.flatnonzero(
        np.add.reduceat(cell_sizes[candidate_cells], offsets[:-1]) > 1
    ):
        if is_active[row]:
            candidates = np.concatenate(
                [
                    rows_by_cell[cell_starts[c] : cell_starts[c + 1]]
                    for c in candidate_cells[offsets[row] : offsets[row + 1]]
                ]
            )
            if len(candidates := candidates[candidates > row]):
                matches = candidates[
                    _intersection_over_union(boxes[:, row, None], boxes[:, candidates])
                    >= threshold
                ]
                (is_active if is_confirmed[row] else is_confirmed)[matches] = False
    return (
        rows.select(_FEATURE)
        .append_column("is_sure", pa.array(is_confirmed))
        .filter(is_active & is_own)
    )


def _classify_boxes_by_tile(
    top_boxes: Staged, max_rank: int, threshold: float
) -> DataFrame:
    """Run ``_classify_boxes`` on each cell's first boxes. The box at ``max_rank`` is a sentinel for the rest."""
    tiling = Tiling(
        top_boxes.narrowed(top_boxes.frame.select(*POINT)),
        fewest_rows=Limits(top_boxes.frame.sparkSession).task_rows,
    )
    columns = ("_cell", *_FEATURE, f"_rank = {max_rank} AS _unseen")
    rows = tiling.place(top_boxes.frame, POINT * 2).selectExpr(
        "tile", "tile AS _home", *columns
    )
    if tiling.tiles > 1:
        candidate_cells = rows.selectExpr(
            "tile", f"explode(array_remove({_reach(threshold)}, _cell)) AS _cell"
        ).distinct()
        rows = rows.unionByName(
            candidate_cells.join(rows.drop("tile"), "_cell").filter("tile != _home")
        )
    rows = rows.selectExpr(
        "*", "tile = _home AS _own", f"{_reach(threshold)} AS _reach"
    )
    schema = rows.selectExpr(*_FEATURE, "true AS is_sure").schema.toNullable()
    return tiling.each_tile(rows, lambda tile: _classify_boxes(tile, threshold), schema)


def _matches(features: DataFrame, kept: DataFrame, threshold: float) -> DataFrame:
    """Join each feature to every ``kept`` feature that it matches or is identical to."""
    overlap_area = area(intersection(BOX, _KEPT[1:]))
    iou = f"nanvl(try_divide({overlap_area}, {area()} + {area(_KEPT[1:])} - {overlap_area}), 0D)"
    is_self_match = " AND ".join(
        f"{feature_column} = {kept_column}"
        for feature_column, kept_column in zip(_FEATURE, _KEPT)
    )
    kept_by_cell = kept.selectExpr(f"explode({_reach(threshold)})", *_FEATURE).toDF(
        "_cell", *_KEPT
    )
    return (
        join_lookup(_filed(features).drop(*POINT), kept_by_cell, ["_cell"])
        .filter(
            f"{is_self_match} OR {boxes_intersect(BOX, _KEPT[1:])} AND {iou} >= {double(threshold)}"
        )
        .selectExpr(*features.columns, f"{is_self_match} AS is_kept", "kept_id")
    )


def conflate(boxes: DataFrame, id_column: str, threshold: float = 0.8) -> DataFrame:
    """Return ``is_kept``, the replacement ``kept_id`` and ``n_rows`` per distinct id and box with positive area.

    Two boxes match if their intersection over union is at least ``threshold``. In order of id and
    bounds, a box is kept unless it matches an earlier kept box, in which case the earliest such box
    replaces it. Matching is not transitive. Rows with a null id are dropped.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    valid_boxes = boxes.selectExpr(f"{id_column} AS id", *BOX).filter(
        f"id IS NOT NULL AND {has_area()}"
    )
    features = stage(
        valid_boxes.groupBy(*_FEATURE).agg(*exprs("count(*) AS n_rows"))
    ).frame
    max_rank = max(
        2, min(_INITIAL_BOXES_PER_CELL, Limits(boxes.sparkSession).task_rows)
    )
    rank_expr = f"row_number() OVER (PARTITION BY _cell ORDER BY {comma_separated(_FEATURE)}) AS _rank"
    unresolved, resolved_matches = features, []
    while True:
        ranked = _filed(unresolved.select(*_FEATURE)).selectExpr("*", rank_expr)
        top_boxes = stage(
            ranked.filter(f"_rank <= {max_rank}"), full=f"count_if(_rank = {max_rank})"
        )
        classified = stage(
            _classify_boxes_by_tile(top_boxes, max_rank, threshold),
            open="count_if(NOT is_sure)",
        )
        matches = _matches(features, classified.frame.filter("is_sure"), threshold)
        if not (top_boxes.measures["full"] or classified.measures["open"]):
            break
        resolved_matches.append(stage_as_table(matches).frame)
        unresolved = stage_as_table(
            unresolved.join(resolved_matches[-1], list(_FEATURE), "anti")
        ).frame
        # A resolved feature may still match an earlier box kept in a later pass, but only in its candidate cells.
        candidate_cells = unresolved.selectExpr(
            f"explode({_reach(threshold)}) AS _cell"
        ).distinct()
        features = stage_as_table(
            join_lookup(_filed(features), candidate_cells, ["_cell"], "semi").select(
                *features.columns
            )
        ).frame
    return (
        reduce(DataFrame.union, resolved_matches, matches)
        .groupBy(*_FEATURE, "n_rows")
        .agg(*exprs("bool_or(is_kept) AS is_kept", "min(kept_id) AS kept_id"))
        .selectExpr(f"id AS {id_column}", *BOX, "is_kept", "kept_id", "n_rows")
    )
