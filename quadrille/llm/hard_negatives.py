"""Hard negative mining for contrastive training: find rows with a different label that score just below a positive.

Vectors are quantised to integers and packed into tiles. Anchors are partitioned into blocks that fit
in a task and candidates into stripes, and every stripe is streamed against every block. Tiles are
multiplied with Strassen's algorithm and the scores go directly into top-k heaps, so the cross join
is never materialised. The per-stripe heaps are then merged. The first pass fills one heap of
positives per anchor; the second fills one heap of negatives for each positive's score window.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, desc, expr, lit

from quadrille.functions.sql import exprs
from quadrille.kernels.columns import run_start_indices
from quadrille.llm.batches import Columns, map_batches, column_to_numpy, runs
from quadrille.llm.strassen import inner_products
from quadrille.llm.vectors import to_dense_matrix
from quadrille.plans.limits import Limits
from quadrille.plans.staging import Staged, stage_as_table

_ANCHOR_TILE, _CANDIDATE_TILE = 256, 1024
_BLOCK_BYTES_PER_TASK_ROW = 32
_STRIPE_TASKS = 16
# By the Cauchy-Schwarz inequality, inner products of vectors below this squared norm fit in 64 bits.
_MAX_SQUARED_NORM = 2.0**63 * (1 - 1e-9)
_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max

_TILE_SCHEMA = "is_anchor boolean, ids array<bigint>, labels array<bigint>, width int, components binary"
_HEAP_TYPE = "array<struct<score: bigint, id: bigint>>"


@dataclass(frozen=True)
class MiningConfig:
    """Configuration for hard negative mining.

    ``positives`` is the number of positives per anchor, and ``negatives`` the number of negatives per
    positive. ``window`` is the allowed range of a negative's score, as percentages of the positive's
    score. Each vector component x is quantised to ``floor(scale * x)``.
    """

    positives: int = 5
    negatives: int = 10
    window: tuple[int, int] = (30, 90)
    scale: float = 256

    def __post_init__(self):
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.window[0] <= self.window[1] <= 100
        ):
            raise ValueError(
                "mining needs a positive, a negative, and a window within 0 to 100 percent"
            )

    def bounds(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inclusive integer lower and upper bounds of each positive's score window."""
        (quotient, remainder), (low, high) = np.divmod(scores, 100), self.window
        return (
            low * quotient - (-low * remainder // 100),
            high * quotient + high * remainder // 100,
        )


class TopKHeaps:
    """A vectorised set of bounded heaps, each retaining its top ``size`` entries by score.
    Ties go to the smallest id.

    Each heap is stored as a sorted row, so its root (the next entry to be evicted) is the last element.
    """

    def __init__(self, count: int, size: int):
        self.scores = np.full((count, size), _LOWEST)
        self.ids = np.full((count, size), _HIGHEST)

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the heap index, score and id of every entry."""
        is_occupied = self.scores > _LOWEST
        return (
            np.nonzero(is_occupied)[0],
            self.scores[is_occupied],
            self.ids[is_occupied],
        )

    def merge(
        self, heap_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge in entries, such as those from other heaps, retaining the top k per heap."""
        heap_indices, scores, ids = map(
            np.concatenate, zip(self.entries(), (heap_indices, scores, ids))
        )
        order = np.lexsort((ids, -scores, heap_indices))
        ranks = np.arange(len(order)) - run_start_indices(heap_indices[order])
        top_k = order[ranks < self.scores.shape[1]]
        ranks = ranks[ranks < self.scores.shape[1]]
        (
            self.scores[heap_indices[top_k], ranks],
            self.ids[heap_indices[top_k], ranks],
        ) = (scores[top_k], ids[top_k])

    def offer(self, scores: np.ndarray, mask: np.ndarray, ids: np.ndarray) -> None:
        """Push the scores selected by ``mask`` into each row's heap. Columns must be in ascending id order."""
        size = self.scores.shape[1]
        mask = mask & (scores >= self.scores[:, -1:])
        if len(dense_rows := np.flatnonzero(np.count_nonzero(mask, axis=1) > 4 * size)):
            masked_scores = np.where(mask[dense_rows], scores[dense_rows], _LOWEST)
            cutoff = np.partition(masked_scores, -size, axis=1)[:, [-size]]
            mask[dense_rows] = (masked_scores > cutoff) | (masked_scores == cutoff) & (
                (masked_scores == cutoff).cumsum(axis=1) <= size
            )
        heap_indices, column_indices = np.divmod(np.flatnonzero(mask), len(ids))
        self.merge(
            heap_indices, scores[heap_indices, column_indices], ids[column_indices]
        )


def _pack_tile(
    is_anchor: bool, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray
) -> Columns:
    """Serialise a tile into one row, using the narrowest integer type that fits its components."""
    components = vectors.astype(
        np.min_scalar_type(-int(np.abs(vectors).max()) - 1).newbyteorder("<")
    ).tobytes()
    return {
        "is_anchor": is_anchor,
        "ids": ids,
        "labels": labels,
        "width": vectors.shape[1],
        "components": components,
    }


def _unpack_tiles(tiles: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deserialise a batch of tiles into concatenated ids, labels and int64 vectors."""
    sizes = column_to_numpy(pc.list_value_length(tiles["ids"]))
    widths = column_to_numpy(tiles["width"])
    vectors = np.zeros((sizes.sum(), widths.max()), np.int64)
    for end, size, width, data in zip(
        sizes.cumsum(), sizes, widths, column_to_numpy(tiles["components"])
    ):
        vectors[end - size : end, :width] = np.frombuffer(
            data, f"<i{len(data) // size // width}"
        ).reshape(size, width)
    return (
        column_to_numpy(tiles["ids"].flatten()),
        column_to_numpy(tiles["labels"].flatten()),
        vectors,
    )


def _build_tiles(embeddings: DataFrame, is_anchor: Column, scale: float) -> Staged:
    """Pack the valid rows into tiles sorted by id, and emit an extra single-row tile for each anchor."""

    def pack_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Columns]]:
        for batch in batches:
            for start in range(0, batch.num_rows, _CANDIDATE_TILE):
                rows = batch.slice(start, _CANDIDATE_TILE).sort_by("id")
                with np.errstate(over="ignore", invalid="ignore"):
                    vectors = np.floor(scale * to_dense_matrix(rows["embedding"]))
                    is_valid = np.square(vectors).sum(axis=1) < _MAX_SQUARED_NORM
                if is_valid.any():
                    columns = (
                        column_to_numpy(rows["id"]),
                        column_to_numpy(rows["label"]),
                        vectors,
                    )
                    yield [
                        _pack_tile(False, *(column[is_valid] for column in columns))
                    ] + [
                        _pack_tile(True, *(column[[row_index]] for column in columns))
                        for row_index in np.flatnonzero(
                            is_valid & column_to_numpy(rows["is_anchor"])
                        )
                    ]

    rows = embeddings.select(
        *exprs("bigint(vec_id) AS id", "bigint(label) AS label", "embedding"),
        coalesce(is_anchor, lit(False)).alias("is_anchor"),
    )
    return stage_as_table(
        map_batches(rows.dropna(), pack_tiles, _TILE_SCHEMA).selectExpr(
            "monotonically_increasing_id() AS tile", "*"
        ),
        anchors="count_if(is_anchor)",
        vectors="coalesce(sum(size(ids)), 0)",
        width="coalesce(max(width), 0)",
    )


class _AnchorSearch:
    """Top-k search state for a tile of anchors: one set of heaps when mining positives, or one set
    per positive's score window when mining negatives."""

    def __init__(self, anchors: pa.RecordBatch, config: MiningConfig):
        self.anchors, (self.ids, self.labels, self.vectors) = anchors[
            "tile"
        ], _unpack_tiles(anchors)
        if "positives" in anchors.schema.names:
            positives = anchors["positives"]
            has_positive = (
                np.arange(config.positives)
                < column_to_numpy(pc.list_value_length(positives))[:, None]
            )
            low = np.full(has_positive.shape, _HIGHEST)
            high = np.full(has_positive.shape, _LOWEST)
            low[has_positive], high[has_positive] = config.bounds(
                column_to_numpy(positives.flatten().field("score"))
            )
            self.windows = list(zip(low.T[..., None], high.T[..., None]))
            self.heaps = [
                TopKHeaps(len(has_positive), config.negatives) for _ in self.windows
            ]
        else:
            self.windows = []
            self.heaps = [TopKHeaps(anchors.num_rows, config.positives)]

    def meet(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        scores = inner_products(self.vectors, vectors)
        label_differs = self.labels[:, None] != labels
        if not self.windows:
            self.heaps[0].offer(
                scores, ~label_differs & (self.ids[:, None] != ids), ids
            )
        for heaps, (low, high) in zip(self.heaps, self.windows):
            heaps.offer(scores, label_differs & (low <= scores) & (scores <= high), ids)

    def found(self) -> Iterator[Columns]:
        for slot, heaps in enumerate(self.heaps):
            anchor_indices, scores, ids = heaps.entries()
            yield {
                "tile": self.anchors.take(anchor_indices),
                "slot": np.full(len(anchor_indices), slot),
                "score": scores,
                "id": ids,
            }


def _best(
    anchors: DataFrame, tiles: Staged, config: MiningConfig, size: int
) -> DataFrame:
    """Return the top ``size`` candidates per anchor ``tile`` and ``slot`` as ``heap``, in descending score order."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = (
            batch[run]
            for batch in batches
            for run in runs(
                column_to_numpy(batch["cell"]), column_to_numpy(batch["is_anchor"])
            )
        )
        for _, cell_chunks in groupby(chunks, lambda chunk: chunk["cell"][0]):
            searches = []
            for chunk in cell_chunks:
                if chunk["is_anchor"][0].as_py():
                    step = math.ceil(
                        chunk.num_rows / math.ceil(chunk.num_rows / _ANCHOR_TILE)
                    )
                    searches += [
                        _AnchorSearch(chunk.slice(start, step), config)
                        for start in range(0, chunk.num_rows, step)
                    ]
                    continue
                for row_index in range(chunk.num_rows):
                    candidates = _unpack_tiles(chunk.slice(row_index, 1))
                    for search in searches:
                        search.meet(*candidates)
            for search in searches:
                yield from search.found()

    limits = Limits(anchors.sparkSession)
    stats = tiles.measures
    anchor_bytes = stats["anchors"] * (
        8 * stats["width"] + 16 * config.positives * config.negatives
    )
    num_blocks = anchor_bytes // (_BLOCK_BYTES_PER_TASK_ROW * limits.task_rows) + 1
    num_stripes = max(
        math.ceil(limits.cores / num_blocks),
        stats["vectors"] // (_STRIPE_TASKS * limits.task_rows),
    )
    # Tile ids are consecutive within each partition, so this distributes the tiles evenly.
    round_robin_key = "tile + hash(shiftright(tile, 33))"
    anchor_cells_expr = f"transform(sequence(0L, {num_stripes - 1}), stripe -> pmod({round_robin_key}, {num_blocks}) * {num_stripes} + stripe)"
    candidate_cells_expr = f"sequence(pmod({round_robin_key}, {num_stripes}), {num_blocks * num_stripes - 1}, {num_stripes})"
    cells = (
        anchors.selectExpr("*", f"explode({anchor_cells_expr}) AS cell")
        .unionByName(
            tiles.frame.filter("NOT is_anchor").selectExpr(
                "*", f"explode({candidate_cells_expr}) AS cell"
            ),
            allowMissingColumns=True,
        )
        .repartitionById(
            num_tasks := min(num_blocks * num_stripes, 16 * limits.partitions),
            expr(f"int(cell % {num_tasks})"),
        )
        .sortWithinPartitions("cell", desc("is_anchor"))
    )
    top_k_expr = (
        f"slice(sort_array(collect_list(struct(-score AS cost, id))), 1, {size})"
    )
    return (
        map_batches(
            cells, search_partition, "tile bigint, slot int, score bigint, id bigint"
        )
        .groupBy("tile", "slot")
        .agg(
            *exprs(
                f"cast(transform({top_k_expr}, entry -> struct(-entry.cost, entry.id)) AS {_HEAP_TYPE}) AS heap"
            )
        )
    )


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with both scores and the negative's ``rank``.

    The input must have an integer ``vec_id``, an ``embedding`` and an integer ``label``; other columns
    are only used to evaluate ``is_anchor``. Scores are inner products with the anchor. An anchor's
    positives are the top-scoring rows with the same label and a different id. A positive's negatives
    are the top-scoring rows with a different label within its score window. Ties go to the smaller id.
    The search is exhaustive and exact.

    A row is skipped if its id, label or vector is null, if a component is null or non-finite, or if
    its squared norm after quantisation overflows a bigint. Shorter vectors are zero-padded. Duplicate
    rows count separately, including as anchors. Empty input returns no triplets.
    """
    tiles = _build_tiles(embeddings, is_anchor, config.scale)
    anchors = tiles.frame.filter("is_anchor")
    positives = _best(anchors, tiles, config, config.positives).selectExpr(
        "tile", "heap AS positives"
    )
    anchors = stage_as_table(anchors.join(positives, "tile")).frame
    return (
        _best(anchors, tiles, config, config.negatives)
        .join(anchors.select("tile", "ids", "positives"), "tile")
        .selectExpr(
            "ids",
            "positives[slot] AS positive",
            "posexplode(heap) AS (place, negative)",
        )
        .selectExpr(
            "ids[0] AS anchor_id",
            "positive.id AS positive_id",
            "place + 1 AS rank",
            "negative.id AS negative_id",
            "positive.score AS positive_score",
            "negative.score AS negative_score",
        )
    )
