"""Compute the coverage of a tile's boxes from the grid their edges form in each small cell.

Each kernel yields columns of equal length. The first column holds the index of an input row
from the group that the result belongs to.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from quadrille.kernels.cells import CellLoad, Pieces, Tile, select_cells
from quadrille.kernels.columns import run_start_mask, run_start_indices, unbounded

# Bit flags for the quadrants around a point, and the coverage masks that identify a corner.
NE, NW, SW, SE = 1, 2, 4, 8
ALL_QUADRANTS = NE | NW | SW | SE
CONVEX = (NE, NW, SW, SE)
CONCAVE = tuple(ALL_QUADRANTS - quadrant for quadrant in CONVEX)
PINCHED = (NE | SW, NW | SE)

_NODE_BATCH_SIZE = 1 << 19

Columns = tuple[np.ndarray, ...]


class Grids(NamedTuple):
    """A batch of similarly sized cell grids. ``depth[c, i, j]`` counts the boxes covering the patch
    north-east of ``x[c, i], y[c, j]``. Each cell's grid lines range from minus to plus infinity.
    """

    source: np.ndarray
    x: np.ndarray
    y: np.ndarray
    bounds: np.ndarray
    depth: np.ndarray

    def clipped(self) -> list[np.ndarray]:
        """Return the x and y grid lines clipped to their cell's bounds."""
        return [
            np.clip(lines, *self.bounds[axis::2, :, None])
            for axis, lines in enumerate((self.x, self.y))
        ]

    @unbounded
    def sizes(self) -> list[np.ndarray]:
        """Return the patch widths and heights, using zero for unbounded patches, which are empty."""
        deltas = (np.diff(lines, append=lines[:, -1:]) for lines in self.clipped())
        return [np.where(np.isfinite(delta), delta, 0.0) for delta in deltas]


def _build_grids(tile: Tile, pieces: Pieces, bounds: np.ndarray) -> Grids:
    num_cells = bounds.shape[1]
    lines = []
    edge_positions = []
    for axis, values in enumerate(tile.axes):
        edge_keys = (pieces.cell * len(values) + pieces.box[axis::2]).ravel()
        unique_keys, inverse = np.unique(
            np.append(edge_keys, np.arange(num_cells) * len(values)),
            return_inverse=True,
        )
        cell, rank = np.divmod(unique_keys, len(values))
        position = np.arange(len(unique_keys)) - run_start_indices(cell)
        lines.append(np.full((num_cells, position.max() + 1), np.inf))
        lines[axis][cell, position] = values[rank]
        edge_positions.append(position[inverse[: len(edge_keys)]].reshape(2, -1))
    depth = np.zeros((num_cells, lines[0].shape[1], lines[1].shape[1]), np.int64)
    for i, j, sign in ((0, 0, 1), (0, 1, -1), (1, 0, -1), (1, 1, 1)):
        node = np.ravel_multi_index(
            (pieces.cell, edge_positions[0][i], edge_positions[1][j]), depth.shape
        )
        np.add.at(depth.ravel(), node, sign * pieces.weight)
    depth.cumsum(axis=1, out=depth).cumsum(axis=2, out=depth)
    source = np.empty(num_cells, np.int64)
    source[pieces.cell] = pieces.source
    return Grids(source, *lines, bounds, depth)


def _iter_grid_batches(
    tile: Tile, pieces: Pieces, bounds: np.ndarray
) -> Iterator[Grids]:
    """Yield grids for the cells that satisfy ``allows_grid``, batched by similar shape."""
    load = tile.load(pieces, bounds.shape[1])
    log_cols, log_rows = (
        np.ceil(np.log2(count + 2)).astype(np.int64)
        for count in (load.columns, load.rows)
    )
    for log_width, log_height in set(zip(log_cols.tolist(), log_rows.tolist())):
        in_bucket = (
            (log_cols == log_width) & (log_rows == log_height) & load.allows_grid()
        )
        batch_ids = (
            np.cumsum(in_bucket) << (log_width + log_height)
        ) // _NODE_BATCH_SIZE
        for batch_id in np.unique(batch_ids[in_bucket]):
            yield _build_grids(
                tile, *select_cells(pieces, bounds, in_bucket & (batch_ids == batch_id))
            )


def _iter_tile_grids(tile: Tile) -> Iterator[Grids]:
    for cells in tile.small_cells(tile.drop_nested, CellLoad.allows_grid):
        yield from _iter_grid_batches(tile, *cells)


def corners(tile: Tile) -> Iterator[Columns]:
    """Yield the x, y and covered-quadrant mask of each corner on the union's boundary."""
    is_corner = np.isin(np.arange(16), CONVEX + CONCAVE + PINCHED)
    for grids in _iter_tile_grids(tile):
        covered = (grids.depth > 0).view(np.uint8)
        quadrants = (
            NE * covered[:, 1:, 1:]
            + NW * covered[:, :-1, 1:]
            + SW * covered[:, :-1, :-1]
            + SE * covered[:, 1:, :-1]
        )
        cell, i, j = np.unravel_index(
            np.flatnonzero(is_corner[quadrants]), quadrants.shape
        )
        x, y = grids.x[cell, i + 1], grids.y[cell, j + 1]
        finite = np.isfinite(x) & np.isfinite(y)
        yield grids.source[cell[finite]], x[finite], y[finite], quadrants[cell, i, j][
            finite
        ].astype(np.int32)


def measures(tile: Tile) -> Iterator[Columns]:
    """Yield the union's area and perimeter within each cell."""
    for grids in _iter_tile_grids(tile):
        covered, (width, height) = grids.depth > 0, grids.sizes()
        vertical = np.einsum(
            "cij,cj->ci", covered[:, 1:] != covered[:, :-1], height
        ) * np.isfinite(grids.x[:, 1:])
        horizontal = np.einsum(
            "cij,ci->cj", covered[..., 1:] != covered[..., :-1], width
        ) * np.isfinite(grids.y[:, 1:])
        area = (np.einsum("cij,cj->ci", covered, height) * width).sum(axis=1)
        yield grids.source, area, vertical.sum(axis=1) + horizontal.sum(axis=1)


def patches(tile: Tile) -> Iterator[Columns]:
    """Decompose the union into non-overlapping boxes and yield their bounds."""
    for grids in _iter_tile_grids(tile):
        transitions = np.flatnonzero(np.diff((grids.depth > 0).ravel(), prepend=False))
        cell, i, bottom = np.unravel_index(transitions[::2], grids.depth.shape)
        top = transitions[1::2] % grids.depth.shape[2]
        # Merge identical runs in adjacent grid columns into one box.
        order = np.argsort((cell << 40) + (bottom << 20) + top, kind="stable")
        is_start = run_start_mask(
            cell[order], bottom[order], top[order], i[order] - np.arange(len(order))
        )
        first = order[is_start]
        last = order[np.roll(is_start, -1)]
        (x, y), c = grids.clipped(), cell[first]
        box = np.stack(
            [x[c, i[first]], y[c, bottom[first]], x[c, i[last] + 1], y[c, top[first]]]
        )
        has_area = (box[:2] < box[2:]).all(axis=0)
        yield grids.source[c[has_area]], *box[:, has_area]


def _banded_area_by_depth(tile: Tile, pieces: Pieces, bounds: np.ndarray) -> Columns:
    """Compute the area per depth in a cell spanned by many boxes, such as a cluster of near-duplicates.

    Between consecutive corner y coordinates, depth is a function of x plus a function of y, so its
    distribution is the convolution of their distributions (Barbay et al., COCOON 2017).
    """
    sizes, edge_positions = [], []
    for axis, values in enumerate(tile.axes):
        lines, position = np.unique(pieces.box[axis::2], return_inverse=True)
        sizes.append(np.append(np.diff(np.clip(values[lines], *bounds[axis::2])), 0))
        edge_positions.append(position.reshape(2, -1))
    (left, right), (bottom, top), weight = *edge_positions, pieces.weight

    def compute_depth(
        starts: np.ndarray, ends: np.ndarray, indexer: np.ndarray, length: int
    ) -> np.ndarray:
        deltas = np.bincount(starts[indexer], weight[indexer], length) - np.bincount(
            ends[indexer], weight[indexer], length
        )
        return deltas.cumsum().astype(np.int64)

    is_unbounded = pieces.box == tile.beyond
    spans_x = is_unbounded[::2].all(axis=0)
    spans_y = is_unbounded[1::2].all(axis=0)
    corner_pieces = np.flatnonzero(~spans_x & ~spans_y)
    row_depth = compute_depth(bottom, top, spans_x, len(sizes[1]))
    column_depth = compute_depth(left, right, spans_y & ~spans_x, len(sizes[0]))
    base_depth = weight[spans_x & spans_y].sum()
    areas = np.zeros(weight.sum() - base_depth + 1)
    for low, high in pairwise(
        np.unique([0, len(row_depth) - 1, *bottom[corner_pieces], *top[corner_pieces]])
    ):
        active = corner_pieces[
            (bottom[corner_pieces] <= low) & (low < top[corner_pieces])
        ]
        columns = (
            column_depth + compute_depth(left, right, active, len(column_depth))
        )[:-1]
        rows = row_depth[low:high]
        band_areas = np.convolve(
            np.bincount(columns - columns.min(), sizes[0][:-1]),
            np.bincount(rows - rows.min(), sizes[1][low:high]),
        )
        start = columns.min() + rows.min() - base_depth
        areas[start : start + len(band_areas)] += band_areas
    return np.flatnonzero(areas) + base_depth, areas[areas > 0]


def _grid_area_by_depth(grids: Grids) -> Columns:
    width, height = grids.sizes()
    has_coverage = (
        (grids.depth > 0) & (width > 0)[:, :, None] & (height > 0)[:, None, :]
    )
    depth = grids.depth[has_coverage]
    area = (width[:, :, None] * height[:, None, :])[has_coverage]
    unique_depths = np.unique(depth)
    return unique_depths, np.bincount(
        np.searchsorted(unique_depths, depth), area
    ).astype(float)


def depths(tile: Tile) -> Iterator[Columns]:
    """Yield each positive depth (number of covering boxes) with the area covered at that depth."""
    for pieces, bounds in tile.small_cells(
        tile.add_up_equal, lambda load: load.allows_grid() | load.is_banded()
    ):
        banded = np.flatnonzero(tile.load(pieces, bounds.shape[1]).is_banded())
        partials = [
            _banded_area_by_depth(
                tile, pieces.take(pieces.cell == cell), bounds[:, cell]
            )
            for cell in banded
        ]
        for depth, area in (
            *partials,
            *map(_grid_area_by_depth, _iter_grid_batches(tile, pieces, bounds)),
        ):
            yield np.zeros_like(depth[depth > 0]), depth[depth > 0], area[depth > 0]
