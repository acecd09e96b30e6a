"""Find where segments with different owners cross, touch or overlap.

Segments are assigned to the load-balanced tiles that they span. Each tile is split recursively near
the middle of its segments, along a line parallel or perpendicular to their dominant direction.
Splitting continues while it reduces the number of pairs with different owners, so parallel segments
are separated regardless of length or slope. Segments with the same owner are never paired. Exact
cross products classify the remaining candidate pairs, and the tile containing a contact emits it.

Splitting cannot reduce skew from a point shared by very many segments. Such a tile is bucketed by
owner, and each pair of buckets with different owners is processed in its own task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quadrille.functions.geometry import (
    BOX,
    CORNERS,
    alias_as_box,
    normalize_corners,
    precedes,
)
from quadrille.functions.sql import exprs
from quadrille.kernels.columns import (
    factorize_keys,
    columns_to_matrix,
    run_start_mask,
    unbounded,
)
from quadrille.kernels.orientation import cross
from quadrille.plans.limits import Limits
from quadrille.plans.numbering import with_group_row_number
from quadrille.plans.skew import join_lookup
from quadrille.plans.staging import checkpoint, stage
from quadrille.plans.tiling import TILE_BOX, Tiling

_TASK_KEYS = ["tile", "_first", "_second"]
_CONTACT_TYPES = pa.array(["cross", "touch", "overlap"])
# Stop splitting at this many pairs per fragment, or after this many splits that removed under 10% of pairs.
_FEW_PAIRS, _MOST_STALLS = 4, 3
_PAIR_BATCH_SIZE = 1 << 18
# Fragments extend this far past a split line, relative to their coordinates, to cover all rounding error.
_OVERHANG = 1e-12
# Maximum error of a computed crossing point, relative to the segment lengths.
_PRECISION = 1e-8


def _run_ends(*columns: np.ndarray) -> np.ndarray:
    is_run_start = run_start_mask(*columns)
    return np.append(np.flatnonzero(is_run_start)[1:], len(is_run_start))[
        is_run_start.cumsum() - 1
    ]


def _clip_segments(
    fragments: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Clip fragments to the half-plane ``offsets <= 0``. Return the remaining indices and clipped fragments."""
    indices = np.flatnonzero(~(offsets > 0).all(axis=0))
    (start, end), offsets = fragments[:, indices], offsets[:, indices]
    return indices, np.where(
        offsets > 0,
        start + offsets[0] / (offsets[0] - offsets[1]) * (end - start),
        [start, end],
    )


def _split_line_offsets(
    fragments: np.ndarray, cell_ids: np.ndarray, tolerances: np.ndarray
) -> np.ndarray:
    """Return the signed distance of each fragment endpoint from its cell's best split line."""
    cell_sizes = np.bincount(cell_ids)
    doubled_angles = 2 * np.angle(fragments[1] - fragments[0])
    rotation = np.exp(
        -0.5j
        * np.arctan2(
            np.bincount(cell_ids, np.sin(doubled_angles)),
            np.bincount(cell_ids, np.cos(doubled_angles)),
        )
    )
    rotated = fragments * rotation[cell_ids]
    candidates = []
    costs = []
    for ends in (rotated.real, rotated.imag):
        midpoints = ends.mean(axis=0)
        median = midpoints[
            np.lexsort((midpoints, cell_ids))[cell_sizes.cumsum() - cell_sizes // 2 - 1]
        ]
        for split_line in (median, np.bincount(cell_ids, midpoints) / cell_sizes):
            candidates.append(offsets := ends - split_line[cell_ids])
            costs.append(
                sum(
                    np.bincount(cell_ids, (side * offsets <= tolerances).any(axis=0))
                    ** 2
                    for side in (1, -1)
                )
            )
    return np.choose(np.argmin(costs, axis=0)[cell_ids], candidates)


@unbounded
def _neighbours(
    ends: np.ndarray, party: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Split segments, which must be sorted by owner (``party``), into fragments within a tile. Return each
    fragment's segment index and the index range of later owners' fragments in the same leaf cell.
    """
    fragments, segment_ids = ends[::2] + 1j * ends[1::2], np.arange(len(party))
    tolerances = _OVERHANG * np.abs(fragments).max(axis=0) + 1e-300
    margin = tolerances.max() + _PRECISION * np.abs(fragments[1] - fragments[0]).max()
    for axis, sign, bound in zip((np.real, np.imag) * 2, (-1, -1, 1, 1), bounds):
        indices, fragments = _clip_segments(
            fragments, sign * (axis(fragments) - bound) - margin
        )
        segment_ids = segment_ids[indices]

    child_ids = np.zeros_like(segment_ids)
    prev_pair_counts = np.array([np.inf])
    stalls = np.zeros(1, int)
    results, num_emitted = [(segment_ids[:0],) * 3], 0
    while len(segment_ids):
        is_cell_start = run_start_mask(child_ids)
        starts = _run_ends(child_ids, party[segment_ids])
        stops = _run_ends(child_ids)
        cell_ids = is_cell_start.cumsum() - 1
        parent_ids = child_ids[is_cell_start] // 2
        pair_counts = np.bincount(cell_ids, stops - starts)
        stalls = stalls[parent_ids] + (
            np.bincount(parent_ids, pair_counts)[parent_ids]
            > 0.9 * prev_pair_counts[parent_ids]
        )
        is_leaf = (
            (pair_counts <= _FEW_PAIRS * np.bincount(cell_ids))
            | (stalls >= _MOST_STALLS)
        )[cell_ids]
        index_shift = num_emitted - np.cumsum(~is_leaf)[is_leaf]
        results.append(
            (
                segment_ids[is_leaf],
                starts[is_leaf] + index_shift,
                stops[is_leaf] + index_shift,
            )
        )
        num_emitted += len(index_shift)

        segment_ids, fragments, cell_ids, prev_pair_counts = (
            segment_ids[~is_leaf],
            fragments[:, ~is_leaf],
            cell_ids[~is_leaf],
            pair_counts,
        )
        if len(segment_ids):
            offsets = _split_line_offsets(
                fragments,
                run_start_mask(cell_ids).cumsum() - 1,
                tolerances[segment_ids],
            )
            (lower_indices, lower), (upper_indices, upper) = (
                _clip_segments(fragments, side * offsets - tolerances[segment_ids])
                for side in (1, -1)
            )
            order = np.argsort(
                child_ids := np.append(
                    2 * cell_ids[lower_indices], 2 * cell_ids[upper_indices] + 1
                ),
                kind="stable",
            )
            child_ids, segment_ids = (
                child_ids[order],
                segment_ids[np.append(lower_indices, upper_indices)[order]],
            )
            fragments = np.hstack([lower, upper])[:, order]
    return tuple(map(np.concatenate, zip(*results)))


def _iter_candidate_pairs(
    segment_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct candidate segment pairs from ``_neighbours`` in batches of bounded size."""
    order = np.argsort(segment_ids)
    counts = stops - starts
    batch_ids = (np.bincount(segment_ids, counts).cumsum() // _PAIR_BATCH_SIZE)[
        segment_ids[order]
    ]
    for batch in np.split(order, np.flatnonzero(run_start_mask(batch_ids))[1:]):
        candidates = np.repeat(
            stops[batch] - counts[batch].cumsum(), counts[batch]
        ) + np.arange(counts[batch].sum())
        pair_keys = np.sort(
            np.repeat(segment_ids[batch], counts[batch]) << 32 | segment_ids[candidates]
        )
        yield np.divmod(pair_keys[run_start_mask(pair_keys)], 1 << 32)


def _lexicographic_less(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p[0] < q[0]) | (p[0] == q[0]) & (p[1] < q[1])


@unbounded
def _classify_contacts(
    one: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the intersection mask, contact type and first shared point for segment pairs with sorted endpoints."""
    (a1, a2), (b1, b2) = np.split(one, 2), np.split(other, 2)
    cross_products = np.stack(
        [
            cross(*b1, *b2, *a1),
            cross(*b1, *b2, *a2),
            cross(*a1, *a2, *b1),
            cross(*a1, *a2, *b2),
        ]
    )
    sides = np.sign(cross_products)
    on_line = cross_products == 0
    intersects = (
        (sides[0] * sides[1] <= 0)
        & (sides[2] * sides[3] <= 0)
        & ~_lexicographic_less(a2, b1)
        & ~_lexicographic_less(b2, a1)
    )

    point = a1 + cross_products[0] / (cross_products[0] - cross_products[1]) * (a2 - a1)
    for start, end in ((a1, a2), (b1, b2)):
        point = np.fmin(np.fmax(point, np.minimum(start, end)), np.maximum(start, end))
    for end, on_other_line in zip((a1, a2, b1, b2), on_line):
        point = np.where(on_other_line, end, point)
    is_collinear = on_line.all(axis=0)
    start = np.where(_lexicographic_less(a1, b1), b1, a1)
    contact_type = on_line.any(axis=0).astype(np.int8) + (
        is_collinear & _lexicographic_less(start, a2) & _lexicographic_less(start, b2)
    )
    return intersects, contact_type, np.where(is_collinear, start, point) + 0.0


def assign_segments_to_tasks(segments: DataFrame, owner: str) -> DataFrame:
    """Assign segments to tiles. In a skewed tile, also assign each segment to a bucket (``_share``) and
    replicate it for every bucket pair ``_first``, ``_second`` that it belongs to."""
    max_task_rows = Limits(segments.sparkSession).task_rows
    staged = stage(segments.selectExpr("*", *alias_as_box(normalize_corners())))
    tiled = Tiling(staged).place(staged.frame, BOX).drop(*BOX)
    single_bucket_exprs = [f"0L AS {n}" for n in ("_share", *_TASK_KEYS[1:])]
    if (
        staged.fits_task
        or not (
            skewed_tiles := stage(
                tiled.groupBy("tile").count().filter(f"count > {2 * max_task_rows}")
            )
        ).rows
    ):
        return tiled.selectExpr("*", *single_bucket_exprs)

    ranked = with_group_row_number(
        join_lookup(tiled, skewed_tiles, ["tile"], "semi"), ["tile"], [owner], "_pos"
    )
    bucketed = checkpoint(
        ranked.selectExpr(*tiled.columns, f"(_pos - 1) DIV {max_task_rows} AS _share")
    )
    owner_ranges = checkpoint(
        bucketed.groupBy("tile", "_share").agg(
            *exprs(f"min({owner}) AS _low", f"max({owner}) AS _high")
        )
    )
    bucket_pairs = (
        owner_ranges.selectExpr("tile", "_share AS _first", "_low")
        .join(owner_ranges.selectExpr("tile", "_share AS _second", "_high"), "tile")
        .filter("_first <= _second AND _low < _high")
        .selectExpr(
            *_TASK_KEYS, "explode(array_distinct(array(_first, _second))) AS _share"
        )
    )
    non_skewed = join_lookup(tiled, skewed_tiles, ["tile"], "anti").selectExpr(
        "*", *single_bucket_exprs
    )
    return non_skewed.unionByName(
        join_lookup(bucketed, bucket_pairs, ["tile", "_share"])
    )


def segment_contacts(segments: DataFrame, owner: str) -> DataFrame:
    """Return one row per pair of segments ``x1, y1, x2, y2`` that intersect and differ in ``owner``.

    Other columns get the suffix ``_a`` for the segment whose owner sorts first, and ``_b`` for the
    other. ``contact`` is 'overlap' for a shared subsegment, otherwise 'touch' if the shared point is
    an endpoint of either segment, otherwise 'cross'. This classification is exact. ``x``, ``y`` is the
    lexicographically smallest shared point; for a crossing it is accurate to about nine digits
    relative to the segment lengths. Segments with a null owner are dropped.
    """
    attribute_columns = [name for name in segments.columns if name not in CORNERS]
    contact_exprs = "'' AS contact", "0D AS x", "0D AS y"
    schema = segments.selectExpr(
        *(f"{n} AS {n}_{side}" for side in "ab" for n in attribute_columns),
        *contact_exprs,
    ).schema.toNullable()

    def find_contacts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by(
            [("_share", "ascending"), (owner, "ascending")]
        )
        ends = columns_to_matrix(table, CORNERS)
        bounds = columns_to_matrix(table[:1], TILE_BOX)
        buckets = table["_share"].to_numpy()
        owner_codes = factorize_keys(table, [owner])
        attributes = table.select(attribute_columns)
        if has_two_buckets := buckets[0] != buckets[-1]:
            # Only the owner at the bucket boundary can have segments in both buckets.
            owner_codes = np.sign(owner_codes - owner_codes[buckets.argmax()])
        for a, b in _iter_candidate_pairs(
            *_neighbours(ends, owner_codes, bounds.ravel())
        ):
            intersects, contact_type, point = _classify_contacts(ends[:, a], ends[:, b])
            in_tile = ((point >= bounds[:2]) & (point < bounds[2:])).all(axis=0)
            emit_mask = (
                intersects & in_tile & ((buckets[a] != buckets[b]) == has_two_buckets)
            )
            pair_columns = [
                *attributes.take(a[emit_mask]).columns,
                *attributes.take(b[emit_mask]).columns,
            ]
            yield from pa.table(
                [
                    *pair_columns,
                    _CONTACT_TYPES.take(contact_type[emit_mask]),
                    *point[:, emit_mask],
                ],
                schema.names,
            ).to_batches()

    is_reversed = precedes(CORNERS[2:], CORNERS[:2])
    sorted_endpoints = (
        f"IF({is_reversed}, {CORNERS[n - 2]}, {name}) AS {name}"
        for n, name in enumerate(CORNERS)
    )
    tasks = assign_segments_to_tasks(
        segments.filter(f"{owner} IS NOT NULL").selectExpr(
            *attribute_columns, *sorted_endpoints
        ),
        owner,
    )
    partitioned = tasks.repartition(
        4 * Limits(segments.sparkSession).partitions, *_TASK_KEYS
    )
    return partitioned.groupBy(*_TASK_KEYS).applyInArrow(find_contacts, schema)
