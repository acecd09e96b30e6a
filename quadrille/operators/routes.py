"""Route similarity join using the discrete Frechet distance (Eiter and Mannila, 1994).

The distances between two lines' start points, end points and corresponding bounding box sides are all
lower bounds on their Frechet distance. Lines are therefore joined on a grid over both endpoints, and the
dynamic programming (DP) table is computed only for pairs that pass every bound. Long lines are split into
parts and their DP table into blocks. Blocks are processed diagonal by diagonal, skipping those that no
coupling reaches within the distance threshold. A line never has to fit in a single task.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quadrille.functions.geometry import (
    BOX,
    POINT,
    alias_as_box,
    distance,
    buffered_bounds,
)
from quadrille.functions.sql import double, exprs, comma_separated, prefix_columns
from quadrille.plans.limits import Limits
from quadrille.plans.skew import join_lookup
from quadrille.plans.staging import Staged, checkpoint, stage, stage_as_table

_BLOCK_KEYS = ["line_a", "line_b", "part_a", "part_b"]
_MAX_PART_STEPS = 4096
_VERTEX_BATCH_SIZE = 1 << 18
_PAIR_COST = 20


def _ends(line: str) -> list[tuple[str, ...]]:
    return [
        prefix_columns(f"{line}.{endpoint}.", POINT) for endpoint in ("start", "end")
    ]


def route_candidates(
    vertices: DataFrame, owner_col: str, line_col: str, within: float
) -> DataFrame:
    """Return the pairs ``line_a``, ``line_b`` with ``owner_a < owner_b`` that pass all lower-bound filters."""
    endpoints = (
        f"{agg_func}(struct(x, y), pos) AS {endpoint}"
        for agg_func, endpoint in (("min_by", "start"), ("max_by", "end"))
    )
    summary_expr = f"struct({comma_separated([*endpoints, *alias_as_box(['min(x)', 'min(y)', 'max(x)', 'max(y)'])])}) AS a"
    lines = stage(
        vertices.groupBy(
            *exprs(f"{owner_col} AS owner_a", f"{line_col} AS line_a")
        ).agg(*exprs(summary_expr))
    )

    cell_size = double(2.0 ** math.ceil(math.log2(4 * within or 1)))
    cell_expr = f"xxhash64({comma_separated(f'floor({coord} / {cell_size})' for endpoint in _ends('b') for coord in endpoint)}) AS cell"
    targets = lines.frame.toDF("owner_b", "line_b", "b").selectExpr("*", cell_expr)
    probes = lines.frame
    cell_cols = []
    for endpoint in _ends("a"):
        cell_bounds = [
            f"floor({bound} / {cell_size})"
            for bound in buffered_bounds(endpoint * 2, double(within))
        ]
        for low, high in zip(cell_bounds[:2], cell_bounds[2:]):
            cell_cols.append(f"_cell_{len(cell_cols)}")
            probes = probes.selectExpr(
                "*", f"explode(sequence({low}, {high})) AS {cell_cols[-1]}"
            )

    # Join to each cell's distinct owners first, so an owner with many lines never generates pairs with itself.
    cell_owners = lines.narrowed(targets.select("cell", "owner_b").distinct())
    probes = probes.selectExpr(
        *lines.frame.columns, f"xxhash64({comma_separated(cell_cols)}) AS cell"
    )
    matched_probes = checkpoint(
        join_lookup(probes, cell_owners, ["cell"]).filter("owner_a < owner_b")
    )
    lower_bounds = [
        *map(distance, _ends("a"), _ends("b")),
        *(distance((f"a.{s}", "0D"), (f"b.{s}", "0D")) for s in BOX),
    ]
    pairs = join_lookup(matched_probes, lines.narrowed(targets, 2), ["cell", "owner_b"])
    return pairs.filter(
        f"greatest({comma_separated(lower_bounds)}) <= {double(within)}"
    ).select("line_a", "line_b")


def _parts(vertices: DataFrame, line_col: str, pairs: DataFrame) -> Staged:
    """Split the lines in ``pairs`` into parts that share endpoints. Consecutive duplicate points are
    dropped because they do not affect the Frechet distance."""
    part_length = min(_MAX_PART_STEPS, Limits(vertices.sparkSession).task_rows)
    line_ids = pairs.selectExpr("explode(array(line_a, line_b)) AS line").distinct()
    rows = join_lookup(
        vertices.selectExpr(f"{line_col} AS line", "pos", *POINT),
        line_ids,
        ["line"],
        "semi",
    )
    parts = (
        rows.selectExpr(
            "*",
            f"explode(sequence(greatest(pos - 2, 0) DIV {part_length}, (pos - 1) DIV {part_length})) AS part",
        )
        .groupBy("line", "part")
        .agg(
            *exprs(
                "sort_array(collect_list(struct(pos, struct(x, y) AS point))).point AS points"
            )
        )
        .selectExpr(
            "line",
            "part",
            f"size(points) <= {part_length} AS is_last",
            "filter(points, (point, i) -> NOT point <=> get(points, i - 1)) AS points",
        )
    )
    return stage(
        parts.selectExpr(
            "line", "part", "struct(is_last, points.x, points.y) AS content"
        )
    )


def _pad_lists(
    values: pa.ListArray, rows: np.ndarray, length: int, fill: float | None = None
) -> np.ndarray:
    """Return the selected lists as matrix columns, padded with ``fill`` or, by default, their last element."""
    offsets = values.offsets.to_numpy()
    flat = np.append(values.values.to_numpy(zero_copy_only=False), fill or 0)
    indices = offsets[rows] + np.arange(length)[:, None]
    ends = offsets[rows + 1]
    return flat[np.where(indices < ends, indices, ends - 1 if fill is None else -1)]


def _filled(
    a: np.ndarray, b: np.ndarray, top: np.ndarray, left: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the last row and column of a batch of DP blocks, given upper bounds on the first row and column.

    Each entry is the minimum coupling distance up to a vertex of ``a`` and a vertex of ``b``. A diagonal
    depends only on the previous two, so each is computed in one vectorised step.
    """
    num_rows, num_cols = len(left), len(top)
    bottom = np.empty_like(top)
    right = np.empty_like(left)
    second_last = last = np.full((num_rows + 1, top.shape[1]), np.inf)
    for diagonal in range(num_rows + num_cols - 1):
        low = max(diagonal - num_cols + 1, 0)
        high = min(diagonal + 1, num_rows)
        best = np.minimum(
            np.minimum(last[low:high], last[low + 1 : high + 1]), second_last[low:high]
        )
        if diagonal < num_cols:
            best[0] = np.minimum(best[0], top[diagonal])
        if diagonal < num_rows:
            best[-1] = np.minimum(best[-1], left[diagonal])
        dx, dy = (
            a[:, low:high] - b[:, diagonal - high + 1 : diagonal - low + 1][:, ::-1]
        )
        second_last = last
        last = np.full_like(last, np.inf)
        last[low + 1 : high + 1] = np.maximum(best, np.sqrt(dx * dx + dy * dy))
        bottom[diagonal - high + 1], right[low] = last[high], last[low + 1]
    return bottom, right


def _compute_frechet_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each block's ``bottom`` row and ``right`` column, batching blocks of similar size together."""
    for batch in batches:
        sizes = np.stack(
            [batch[side].field("x").value_lengths().to_numpy() for side in "ab"]
        )
        size_buckets = np.ceil(np.log2(sizes)).T @ (64, 1)
        for bucket in np.unique(size_buckets):
            bucket_rows = np.flatnonzero(size_buckets == bucket)
            n, m = sizes[:, bucket_rows].max(axis=1)
            for rows in np.array_split(
                bucket_rows, len(bucket_rows) * int(n + m) // _VERTEX_BATCH_SIZE + 1
            ):
                a, b = (
                    np.stack([_pad_lists(batch[s].field(c), rows, k) for c in POINT])
                    for s, k in (("a", n), ("b", m))
                )
                edges = _filled(
                    a,
                    b,
                    _pad_lists(batch["top"], rows, m, np.inf),
                    _pad_lists(batch["left"], rows, n, np.inf),
                )
                result = batch.select([*_BLOCK_KEYS, "is_last"]).take(rows)
                for name, edge, size in zip(
                    ("bottom", "right"), edges, sizes[::-1, rows]
                ):
                    values = edge.T[np.arange(len(edge)) < size[:, None]]
                    result = result.append_column(
                        name,
                        pa.ListArray.from_arrays(np.append(0, size.cumsum()), values),
                    )
                yield result


def similar_lines(
    vertices: DataFrame, owner_col: str, line_col: str, within: float
) -> DataFrame:
    """Return the pairs ``line_a``, ``line_b`` with ``owner_a < owner_b`` and ``frechet_dist <= within``.

    Each row is a vertex ``x``, ``y`` with a 1-based ``pos`` along its line, and each line has one owner. A
    coupling pairs the first vertices of two lines, then advances along one or both until it pairs the
    last. The Frechet distance is the minimum, over all couplings, of the largest distance between paired vertices.
    """
    pairs = stage(route_candidates(vertices, owner_col, line_col, within))
    parts = _parts(vertices, line_col, pairs.frame)
    max_distance = double(within)
    initial_block = (
        "0L AS part_a",
        "0L AS part_b",
        "array(0D) AS top",
        "array(0D) AS left",
    )
    blocks = pairs.narrowed(pairs.frame.selectExpr("*", *initial_block))
    results = []
    while True:
        block_inputs = blocks.spread(*_BLOCK_KEYS, effort=_PAIR_COST)
        for side in "ab":
            join_keys = [f"line_{side}", f"part_{side}"]
            block_inputs = join_lookup(
                block_inputs,
                parts.narrowed(parts.frame.toDF(*join_keys, side)),
                join_keys,
            )
        block_inputs = block_inputs.selectExpr(
            "*", "a.is_last AND b.is_last AS is_last"
        )
        schema = block_inputs.selectExpr(
            *_BLOCK_KEYS, "is_last", "top AS bottom", "left AS right"
        ).schema.toNullable()
        computed = stage_as_table(
            block_inputs.mapInArrow(_compute_frechet_blocks, schema),
            open="count_if(NOT is_last)",
        )
        results.append(
            computed.frame.filter("is_last").selectExpr(
                *_BLOCK_KEYS[:2], "element_at(right, -1) AS frechet_dist"
            )
        )
        if not computed.measures["open"]:
            return reduce(DataFrame.union, results).filter(
                f"frechet_dist <= {max_distance}"
            )
        block_below = "part_a + 1, part_b, bottom, NULL"
        block_right = "part_a, part_b + 1, NULL, right"
        next_blocks = (
            f"stack(2, {block_below}, {block_right}) AS (part_a, part_b, top, left)"
        )
        blocks = stage_as_table(
            computed.frame.filter("NOT is_last")
            .selectExpr(*_BLOCK_KEYS[:2], next_blocks)
            .filter(f"array_min(coalesce(top, left)) <= {max_distance}")
            .groupBy(*_BLOCK_KEYS)
            .agg(
                *exprs(
                    "flatten(collect_list(top)) AS top",
                    "flatten(collect_list(left)) AS left",
                )
            )
        )
