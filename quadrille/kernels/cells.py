"""Recursively split a tile's boxes into cells small enough for pairwise comparison.

Coordinates are compressed to ranks. Within a cell, any box edge outside the cell boundary is
extended to infinity, so boxes that differ only outside the cell become duplicates or nested
and can be dropped. This avoids quadratic time on clusters of near-duplicates (the
simplify-and-cut scheme of Chan, FOCS 2013). A cell includes its lower and left boundaries.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from quadrille.kernels.columns import dense_ranks
from quadrille.kernels.graphs import label_components

_PIECE_BATCH_SIZE = 1 << 17


class Pieces(NamedTuple):
    """Boxes in rank space, each with its cell, source row and the number of boxes it represents."""

    cell: np.ndarray
    box: np.ndarray
    source: np.ndarray
    weight: np.ndarray

    def take(self, indexer: np.ndarray) -> "Pieces":
        indexer = np.flatnonzero(indexer) if indexer.dtype == bool else indexer
        return Pieces(*(values.take(indexer, axis=-1) for values in self))


class CellLoad(NamedTuple):
    """Per-cell counts of pieces, interior vertical and horizontal edges, pieces with a corner in
    the cell, and boxes that only partially cover it."""

    pieces: np.ndarray
    columns: np.ndarray
    rows: np.ndarray
    cornered: np.ndarray
    weight: np.ndarray

    def allows_comparison(self) -> np.ndarray:
        """Return a mask of cells with few enough pieces for pairwise comparison."""
        return self.pieces <= 40

    def allows_grid(self) -> np.ndarray:
        """Return a mask of cells whose box edges form a grid with few nodes per piece."""
        return (self.pieces <= 512) & (self.columns * self.rows <= 96 * self.pieces)

    def is_banded(self) -> np.ndarray:
        """Return a mask of cells with many pieces, nearly all spanning the full width or height."""
        few_corners = self.cornered <= np.minimum(self.pieces / 8, 512)
        return (self.pieces > 512) & few_corners & (self.weight <= 16 * self.pieces)


class Tile:
    """The boxes (a 4 x n array) of one tile. Each group is processed independently."""

    def __init__(
        self,
        group: np.ndarray,
        boxes: np.ndarray,
        weight: np.ndarray,
        bounds: np.ndarray,
    ):
        self.axes = []
        ranked_boxes = np.empty(boxes.shape, np.int64)
        for axis in (0, 1):
            endpoints = np.concatenate(
                [boxes[axis], boxes[axis + 2], [-np.inf, np.inf]]
            )
            values, rank = np.unique(endpoints, return_inverse=True)
            self.axes.append(values)
            ranked_boxes[axis::2] = rank[:-2].reshape(2, -1)
        self.beyond = np.array([0, 0, len(self.axes[0]) - 1, len(self.axes[1]) - 1])[
            :, None
        ]
        self.pieces = Pieces(group, ranked_boxes, np.arange(len(group)), weight)
        self.bounds = np.repeat(bounds[:, None], group.max() + 1, axis=1)
        self.nested: list[np.ndarray] = []

    def drop_nested(self, pieces: Pieces) -> Pieces:
        """Drop pieces contained in their cell's largest piece, or in the largest one that reaches
        the same cell boundaries. Record the source row pairs in ``nested``."""
        boundary_bits = np.array([1, 2, 4, 8]) @ (pieces.box == self.beyond)
        size = (pieces.box[2] - pieces.box[0] + 1) * (pieces.box[3] - pieces.box[1] + 1)
        index = np.arange(len(size))
        drop_mask = np.zeros(len(size), bool)
        score = (np.log2(size) * 1024).astype(np.int64) * len(size) + index
        for bucket in (pieces.cell, pieces.cell * 16 + boundary_bits):
            max_score = np.zeros(bucket.max() + 1, np.int64)
            np.maximum.at(max_score, bucket, score)
            largest = (max_score % len(size))[bucket]
            outer = pieces.box.take(largest, axis=1)
            is_nested = (outer[:2] <= pieces.box[:2]).all(axis=0) & (
                pieces.box[2:] <= outer[2:]
            ).all(axis=0)
            is_nested &= largest != index
            self.nested.append(
                np.stack([pieces.source[is_nested], pieces.source[largest[is_nested]]])
            )
            drop_mask |= is_nested
        return pieces.take(~drop_mask)

    def add_up_equal(self, pieces: Pieces) -> Pieces:
        """Deduplicate pieces within each cell, summing their weights."""
        xmin, ymin, xmax, ymax = pieces.box
        rank, unique_indices = dense_ranks(
            pieces.cell, xmin << 32 | xmax, ymin << 32 | ymax
        )
        return pieces.take(unique_indices)._replace(
            weight=np.bincount(rank, pieces.weight).astype(np.int64)
        )

    def _halve(self, pieces: Pieces, bounds: np.ndarray) -> tuple[Pieces, np.ndarray]:
        """Split each cell at the mean rank of its interior edges, along the lower-cost axis."""
        cell, num_cells = pieces.cell, bounds.shape[1]
        is_interior = pieces.box != self.beyond
        edges = pieces.box * is_interior
        splits, costs = [], []
        for axis in (0, 1):
            total, count = (
                np.bincount(cell, v[axis::2].sum(axis=0), num_cells)
                for v in (edges, is_interior)
            )
            splits.append((total // np.maximum(count, 1)).astype(np.int64) + 1)
            split = splits[axis][cell]
            masks = (
                pieces.box[axis] < split,
                pieces.box[axis + 2] >= split,
                edges[axis::2].max(axis=0) >= split,
            )
            num_below, num_above, num_with_edge_above = (
                np.bincount(cell, mask, num_cells) for mask in masks
            )
            costs.append(
                np.where(
                    num_with_edge_above > 0, num_below**2 + num_above**2 - count, np.inf
                )
            )

        halves, bounds = [], np.repeat(bounds, 2, axis=1)
        for axis, cell_mask in enumerate((costs[0] <= costs[1], costs[0] > costs[1])):
            split_coords = np.clip(
                self.axes[axis][splits[axis]], bounds[axis, ::2], bounds[axis + 2, ::2]
            )
            bounds[axis + 2, ::2][cell_mask] = bounds[axis, 1::2][cell_mask] = (
                split_coords[cell_mask]
            )
            split = splits[axis][cell]
            piece_mask = cell_mask[cell]
            lower = pieces.take(piece_mask & (pieces.box[axis] < split))
            upper = pieces.take(piece_mask & (pieces.box[axis + 2] >= split))
            lower.box[axis + 2, lower.box[axis + 2] >= splits[axis][lower.cell]] = (
                self.beyond[axis + 2]
            )
            upper.box[axis, upper.box[axis] < splits[axis][upper.cell]] = 0
            halves += [
                lower._replace(cell=2 * lower.cell),
                upper._replace(cell=2 * upper.cell + 1),
            ]
        return (
            Pieces(*(np.concatenate(values, axis=-1) for values in zip(*halves))),
            bounds,
        )

    def load(self, pieces: Pieces, num_cells: int) -> CellLoad:
        """Compute load statistics for each cell."""
        is_interior = pieces.box != self.beyond
        vertical = is_interior[::2].sum(axis=0)
        horizontal = is_interior[1::2].sum(axis=0)
        metrics = (
            None,
            vertical,
            horizontal,
            (vertical > 0) & (horizontal > 0),
            pieces.weight * is_interior.any(axis=0),
        )
        return CellLoad(
            *(np.bincount(pieces.cell, metric, num_cells) for metric in metrics)
        )

    def small_cells(
        self,
        simplify: Callable[[Pieces], Pieces],
        is_small: Callable[[CellLoad], np.ndarray],
    ) -> Iterator[tuple[Pieces, np.ndarray]]:
        """Split cells until they satisfy ``is_small``, yielding batches of pieces and 4 x n cell bounds."""
        stack = [(self.pieces, self.bounds)]
        while stack:
            pieces, bounds = stack.pop()
            load = self.load(pieces, bounds.shape[1])
            count, large_mask = load.pieces, ~is_small(load)
            if (small_mask := ~large_mask & (count > 0)).any():
                yield select_cells(pieces, bounds, small_mask)
            batch_ids = np.cumsum(count * large_mask) // _PIECE_BATCH_SIZE
            for batch_id in np.unique(batch_ids[large_mask]):
                batch_pieces, batch_bounds = select_cells(
                    pieces, bounds, large_mask & (batch_ids == batch_id)
                )
                stack.append(self._halve(simplify(batch_pieces), batch_bounds))

    def connected(self, include_corners: bool) -> np.ndarray:
        """Label each box with the index of the first box in its connected component of touching boxes."""
        edges = [np.empty((2, 0), np.int64)]
        for pieces, _ in self.small_cells(self.drop_nested, CellLoad.allows_comparison):
            cell, box, source, _ = pieces.take(np.lexsort((pieces.box[0], pieces.cell)))
            a = b = np.arange(len(cell))
            while len(a):
                a = a[b + 1 < len(cell)]
                b = b[b + 1 < len(cell)] + 1
                is_candidate = (cell[a] == cell[b]) & (box[0, b] <= box[2, a])
                a, b = a[is_candidate], b[is_candidate]
                y_overlap = np.minimum(box[3, a], box[3, b]) - np.maximum(
                    box[1, a], box[1, b]
                )
                is_connected = y_overlap >= (
                    0 if include_corners else box[0, b] == box[2, a]
                )
                edges.append(
                    np.stack([source[a[is_connected]], source[b[is_connected]]])
                )
            labels = label_components(
                len(self.pieces.cell), *np.concatenate(edges + self.nested, axis=1)
            )
            edges, self.nested = [np.stack([self.pieces.source, labels])], []
        return edges[0][1]


def select_cells(
    pieces: Pieces, bounds: np.ndarray, cell_mask: np.ndarray
) -> tuple[Pieces, np.ndarray]:
    """Return the pieces and bounds of the selected cells, renumbering the cells from 0."""
    selected = pieces.take(cell_mask[pieces.cell])
    return (
        selected._replace(cell=(np.cumsum(cell_mask) - 1)[selected.cell]),
        bounds[:, cell_mask],
    )
