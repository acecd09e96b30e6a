"""Exact Hamming joins of 64-bit fingerprints using vantage-point trees (Yianilos, SODA 1993).

Each node splits fingerprints by their distance to a vantage point. By the triangle inequality, two
fingerprints at most ``reach`` apart have distances that differ by at most ``reach``. The inner and
outer branches overlap by that amount, so no cross-branch search is needed. The top levels of a
tree partition the fingerprints into shards, and each shard's task builds the rest of its subtree.

Distances over 64 bits concentrate around 32, where an overlap of three would replicate a third of
the rows at every level. However, a matching pair differs by at most half the maximum distance in
one half of the bits, so two trees are used, one per half, with a third of the overlap. If many
fingerprints agree on their tree's half, the tree forks the same way on the bits that still vary.
"""

from collections import deque
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quadrille.functions.sql import exprs, comma_separated
from quadrille.kernels.graphs import label_components
from quadrille.llm.batches import Columns, iter_rows, map_batches, column_to_numpy
from quadrille.plans.limits import Limits
from quadrille.plans.skew import join_lookup
from quadrille.plans.staging import stage, stage_as_table

HALF_MASKS = (0x00000000FFFFFFFF, 0xFFFFFFFF00000000)
_ALL_BITS = 0xFFFFFFFFFFFFFFFF
_SHARD_KEYS = ["half", "shard"]
_LINK_SCHEMA = "a bigint, b bigint"

_LEAF_SIZE = 384
_NUM_VANTAGE_CANDIDATES = 4
# A split is accepted only if at most this fraction of the comparisons remains.
_MAX_COMPARISON_RATIO = 0.9
# A fork initially doubles the work, so it needs at least this many balanced bits to be worthwhile.
_FORK_BITS = 12
_COMPARISON_BATCH_SIZE = 1 << 20
# Each tree tier is fitted to a sample of this size and has at most _TIER_NODES nodes.
_SAMPLE_SIZE = 8192
_MIN_SAMPLE_SIZE = 128
_TIER_NODES = 1024


class Split(NamedTuple):
    """A split on the Hamming distance to ``vantage`` over the bits in ``mask``, along with the
    half mask that each branch uses next."""

    vantage: int
    mask: int
    radius: int
    reach: int
    inner_half: int
    outer_half: int

    def branches(self, points: np.ndarray) -> list[tuple[np.ndarray, int]]:
        """Return a boolean point selector and a half mask for the inner and the outer branch."""
        distance = np.bitwise_count(
            (points ^ np.uint64(self.vantage)) & np.uint64(self.mask)
        )
        return [
            (distance < self.radius + self.reach, self.inner_half),
            (distance >= self.radius, self.outer_half),
        ]


def _split_by(
    points: np.ndarray, mask: int, overlap: int, half_mask: int
) -> Split | None:
    candidates = []
    for vantage in points[:: len(points) // _NUM_VANTAGE_CANDIDATES + 1]:
        distance = np.bitwise_count((points ^ vantage) & np.uint64(mask))
        cdf = np.cumsum(np.bincount(distance, minlength=65 + overlap)) / len(points)
        ratios = cdf[overlap:] ** 2 + (1 - cdf[:65]) ** 2
        candidates.append(
            (
                ratios.min(),
                Split(
                    int(vantage),
                    mask,
                    int(ratios.argmin()) + 1,
                    overlap,
                    half_mask,
                    half_mask,
                ),
            )
        )
    comparison_ratio, split = min(candidates)
    return split if comparison_ratio <= _MAX_COMPARISON_RATIO else None


def _fork(points: np.ndarray, max_distance: int) -> Split | None:
    """Return a split that copies all points to both branches and divides the varying bits, if worthwhile."""
    bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
    bit_freqs = (points[:: len(points) // _SAMPLE_SIZE + 1, None] & bits > 0).mean(
        axis=0
    )
    balance = 4 * bit_freqs * (1 - bit_freqs)
    masks = [int(bits[np.argsort(balance)[i::2]].sum()) for i in (0, 1)]
    should_fork = balance.sum() >= _FORK_BITS and all(
        _split_by(points, mask, max_distance // 2, mask) for mask in masks
    )
    return Split(0, 0, 0, 1, *masks) if should_fork else None


def best_split(points: np.ndarray, half_mask: int, max_distance: int) -> Split | None:
    """Return a split that reduces comparisons, or None if the points are too tightly clustered."""
    half_split = _split_by(points, half_mask, max_distance // 2, half_mask)
    return (
        half_split
        or _split_by(points, _ALL_BITS, max_distance, half_mask)
        or _fork(points, max_distance)
    )


def close_pairs(
    points: np.ndarray, half_mask: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index batches of all matching pairs covered by the tree for ``half_mask``. Pairs may repeat."""
    stack = [(np.arange(len(points)), half_mask)]
    while stack:
        indices, half_mask = stack.pop()
        subset = points[indices]
        if len(subset) > _LEAF_SIZE and (
            split := best_split(subset, half_mask, max_distance)
        ):
            stack += [
                (indices[in_branch], child_mask)
                for in_branch, child_mask in split.branches(subset)
            ]
            continue
        step = _COMPARISON_BATCH_SIZE // len(subset) + 1
        for start in range(0, len(subset), step):
            a, b = np.nonzero(
                np.bitwise_count(subset[start : start + step, None] ^ subset[start:])
                <= max_distance
            )
            if (is_ordered := a < b).any():
                yield indices[start + a[is_ordered]], indices[start + b[is_ordered]]


def _fit_tier(
    sample: np.ndarray, half_mask: int, max_distance: int, leaf_size: float
) -> np.ndarray:
    """Fit one tier as ``(node_id, *split)`` rows. The children of row ``i`` are nodes ``2i+1`` and ``2i+2``."""
    tier, queue = [], deque([(0, sample, half_mask)])
    while queue and len(tier) < _TIER_NODES:
        node_id, subset, half_mask = queue.popleft()
        if len(subset) > leaf_size and (
            split := best_split(subset, half_mask, max_distance)
        ):
            branches = enumerate(split.branches(subset), 2 * len(tier) + 1)
            queue += [
                (child_id, subset[in_branch], child_mask)
                for child_id, (in_branch, child_mask) in branches
            ]
            tier.append((node_id, *split))
    return np.array(tier, np.uint64)


def _assign_to_leaves(tier: np.ndarray, points: np.ndarray) -> list[Columns]:
    leaves = {0: (points, 0)}
    for i, (node_id, *split) in enumerate(
        tier.reshape(-1, 1 + len(Split._fields)).tolist()
    ):
        subset, _ = leaves.pop(node_id)
        leaves[2 * i + 1], leaves[2 * i + 2] = (
            (subset[in_branch], mask)
            for in_branch, mask in Split(*split).branches(subset)
        )
    return [
        {
            "leaf": leaf_id,
            "half": np.uint64(half_mask).view(np.int64),
            "members": members.view(np.int64),
        }
        for leaf_id, (members, half_mask) in leaves.items()
    ]


def _to_uint64(values: pa.ListScalar) -> np.ndarray:
    return column_to_numpy(values.values).view(np.uint64)


def _collect_shard_members(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*_SHARD_KEYS, *exprs(*keys)).agg(
        *exprs("sort_array(collect_list(fingerprint)) AS members")
    )


def shards(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Group distinct fingerprints into overlapping ``members`` arrays, so that every pair within
    ``max_distance`` shares at least one shard.

    Shards that are too large for one task are split by another tree tier. Only a dense cluster that
    cannot be split stays oversized, and its size is bounded by the few bits in which it varies.
    """
    max_rows = max(Limits(fingerprints.sparkSession).task_rows // 4, 16)

    def fit_tiers(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Columns]]:
        for row in iter_rows(batches):
            sample, (half_mask, shard, total) = _to_uint64(row["members"]), (
                row[c].as_py() for c in (*_SHARD_KEYS, "total")
            )
            leaf_size = len(sample) * max(
                max_rows / 2 / total, _MIN_SAMPLE_SIZE / _SAMPLE_SIZE
            )
            if (
                tier := _fit_tier(
                    sample, half_mask & _ALL_BITS, max_distance, leaf_size
                )
            ).size:
                yield [
                    {
                        "half": half_mask,
                        "shard": shard,
                        "tier": tier.ravel().view(np.int64),
                    }
                ]

    def split_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Columns]]:
        for row in iter_rows(batches):
            leaves = _assign_to_leaves(
                _to_uint64(row["tier"]), _to_uint64(row["members"])
            )
            yield [{"shard": row["shard"].as_py(), **leaf} for leaf in leaves]

    masks_sql = comma_separated(
        f"{mask}L" for mask in np.array(HALF_MASKS, np.uint64).view(np.int64)
    )
    df = fingerprints.selectExpr(
        f"explode(array({masks_sql})) AS half", "0L AS shard", "fingerprint"
    )
    finished_dfs = []
    while (
        oversized := stage(
            df.groupBy(*_SHARD_KEYS)
            .agg(*exprs("count(*) AS total"))
            .filter(f"total > {max_rows}")
        )
    ).rows:
        with_totals = join_lookup(df, oversized, _SHARD_KEYS)
        sample = _collect_shard_members(
            with_totals.filter(
                f"pmod(xxhash64(fingerprint, shard), total) < {_SAMPLE_SIZE}"
            ),
            "total",
        )
        tiers = stage(
            map_batches(
                sample, fit_tiers, "half bigint, shard bigint, tier array<bigint>"
            )
        )
        finished_dfs.append(join_lookup(df, tiers, _SHARD_KEYS, "left_anti"))
        buckets = join_lookup(
            _collect_shard_members(
                with_totals, f"pmod(xxhash64(fingerprint), total DIV {max_rows} + 1)"
            ),
            tiers,
            _SHARD_KEYS,
        )
        schema = "half bigint, shard bigint, leaf int, members array<bigint>"
        leaves = map_batches(
            buckets.select("shard", "members", "tier"), split_shards, schema
        )
        child_shards = leaves.selectExpr(
            "half", "xxhash64(shard, leaf) AS shard", "explode(members) AS fingerprint"
        )
        df = stage_as_table(child_shards).frame
    assignments = reduce(DataFrame.unionByName, finished_dfs, df)
    return _collect_shard_members(
        assignments.repartition(Limits(df.sparkSession).partitions, *_SHARD_KEYS)
    )


def hamming_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return every pair ``a < b`` of ``fingerprint`` values that differ in at most ``max_distance``
    bits, with their ``distance``. Nulls and duplicates are ignored."""

    def find_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in iter_rows(batches):
            members = column_to_numpy(row["members"].values)
            for a, b in close_pairs(
                members.view(np.uint64), row["half"].as_py() & _ALL_BITS, max_distance
            ):
                yield {"a": members[a], "b": members[b]}

    distinct_df = stage_as_table(
        fingerprints.select("fingerprint").dropna().distinct()
    ).frame
    pairs = map_batches(
        shards(distinct_df, max_distance), find_pairs, _LINK_SCHEMA
    ).distinct()
    return pairs.selectExpr("a", "b", "bit_count(a ^ b) AS distance")


def spanning_links(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``a``-``b`` between distinct fingerprints with the same connected components as
    their matching pairs, using at most one edge per shard member even in dense clusters.
    """

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in iter_rows(batches):
            members = column_to_numpy(row["members"].values)
            roots = np.arange(len(members))
            pending = []
            n_pending = 0
            for pairs in close_pairs(
                members.view(np.uint64), row["half"].as_py() & _ALL_BITS, max_distance
            ):
                pending.append(pairs)
                if (n_pending := n_pending + len(pairs[0])) >= _COMPARISON_BATCH_SIZE:
                    roots = _merge_components(roots, pending)
                    pending = []
                    n_pending = 0
            roots = _merge_components(roots, pending)
            is_child = roots != np.arange(len(members))
            yield {"a": members[roots[is_child]], "b": members[is_child]}

    return map_batches(
        shards(distinct_df, max_distance), find_links, _LINK_SCHEMA
    ).distinct()


def _merge_components(
    roots: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not pairs:
        return roots
    a, b = (roots[np.concatenate(endpoints)] for endpoints in zip(*pairs))
    return label_components(len(roots), a[a != b], b[a != b])[roots]
