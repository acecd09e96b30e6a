"""Exact nearest-neighbour joins that do not require a maximum search distance.

Targets are partitioned into balanced tiles, and each query first searches its own tile, which
resolves most queries. A query that could still have a match beyond the tile boundary is then
replicated to the tiles within its search radius, and the nearest candidates are kept.

All joins return the query columns, the target columns prefixed with ``near_``, the distance
``dist``, the match rank ``pos`` and the query's match count ``n_near``. An unmatched query
produces one row with nulls. Query rows must be distinct. Results are checkpointed.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from quadrille.functions.geometry import (
    BOX,
    POINT,
    Point,
    alias_as_box,
    distance,
    get_bounds_columns,
    intersection,
    buffered_bounds,
)
from quadrille.functions.sql import double, exprs, comma_separated, prefix_columns
from quadrille.kernels import search
from quadrille.kernels.columns import (
    take_with_columns,
    factorize_keys,
    columns_to_matrix,
)
from quadrille.plans.skew import join_lookup
from quadrille.plans.staging import Staged, ensure_staged, checkpoint, stage
from quadrille.plans.tiling import TILE_BOX, Tiling, clearance_expr

_NEAR_PREFIX = "near_"
# Start direction of each sector, counter-clockwise from east.
_DIRECTIONS = ((1, 0), (1, 1), (0, 1), (-1, 1), (-1, 0), (-1, -1), (0, -1), (1, -1))


@dataclass(frozen=True)
class _SearchSpec:
    """Search parameters shared by all tasks of a join."""

    query_columns: Sequence[str]
    target_columns: Sequence[str]
    ties: Sequence[str]
    k: int
    rule: search.SearchRule

    def _tags(self, queries: pa.Table, targets: pa.Table) -> list[np.ndarray]:
        if self.rule is search.other_tag:
            key_columns = {
                t: pa.chunked_array(
                    queries[t].chunks + targets[_NEAR_PREFIX + t].chunks
                )
                for t in self.ties
            }
            return np.split(
                factorize_keys(pa.table(key_columns), self.ties), [queries.num_rows]
            )
        query_tags = (
            queries["sector"].to_numpy()
            if self.rule is search.in_sector
            else np.zeros(queries.num_rows)
        )
        return [query_tags, np.zeros(targets.num_rows)]

    def run(
        self, queries: pa.Table, targets: pa.Table, max_dist: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run ``KnnSearch`` on Arrow tables of queries and targets."""
        if not (queries.num_rows and targets.num_rows):
            return *search.NO_MATCHES, max_dist.copy()
        order = pc.sort_indices(
            targets, [(_NEAR_PREFIX + t, "ascending") for t in self.ties]
        ).to_numpy()
        query_tags, target_tags = self._tags(queries, targets)
        target_boxes = columns_to_matrix(
            targets,
            prefix_columns(_NEAR_PREFIX, get_bounds_columns(self.target_columns)),
        )
        tree = search.SpatialTree(target_boxes[:, order], target_tags[order])
        query_boxes = columns_to_matrix(queries, get_bounds_columns(self.query_columns))
        query_idx, target_idx, *rest = search.KnnSearch(
            tree, query_boxes, query_tags, max_dist, self.k, self.rule
        ).run()
        return query_idx, order[target_idx].astype(np.int64), *rest

    def rows(
        self, queries: pa.Table, targets: pa.Table, matches: list, radius: np.ndarray
    ) -> pa.Table:
        """Build one row per match and per unmatched query. ``radius`` is NaN for resolved queries."""
        query_idx, target_idx, dist, rank = matches
        match_counts = np.bincount(query_idx, minlength=queries.num_rows)
        unmatched = np.flatnonzero(match_counts == 0)
        query_idx = np.append(query_idx, unmatched)
        target_idx, dist, rank = (
            pa.array(
                np.pad(values, (0, len(unmatched))),
                mask=np.arange(len(query_idx)) >= len(dist),
            )
            for values in (target_idx, dist, rank.astype(np.int32))
        )
        match_columns = {
            name: targets[name].take(target_idx)
            for name in prefix_columns(_NEAR_PREFIX, self.target_columns)
        }
        match_columns.update(
            dist=dist,
            pos=rank,
            n_near=match_counts[query_idx],
            _reach=pa.array(radius[query_idx], from_pandas=True),
        )
        return take_with_columns(
            queries, self.query_columns, query_idx, **match_columns
        )

    def merge_pieces(self, tiled: DataFrame) -> DataFrame:
        """Clip target boxes to their tile and deduplicate: only the first of identical boxes can be nearest."""
        clipped = tiled.selectExpr(
            f"* EXCEPT ({comma_separated(BOX)})",
            *alias_as_box(intersection(BOX, TILE_BOX)),
        )
        if self.rule is search.other_tag:
            return clipped.distinct()
        group_keys = ["tile", *TILE_BOX, *BOX]
        value_columns = [
            name
            for name in dict.fromkeys([*self.ties, *self.target_columns])
            if name not in BOX
        ]
        return (
            clipped.groupBy(*group_keys)
            .agg(*exprs(f"min(struct({comma_separated(value_columns)})) AS first"))
            .select(*group_keys, "first.*")
        )


def _route_to_sector_tiles(
    tiling: Tiling, queries: DataFrame, tiled_targets: DataFrame
) -> DataFrame:
    """Route each query to the tiles that may have points in its sector and within its ``_reach``.

    An empty sector has an unbounded search radius. Tiles can still be pruned because a sector is
    the intersection of two half-planes, and a tile's extent in the eight directions shows whether
    it has a point in each half-plane.
    """

    def projection_exprs(point: Point, sign: str) -> list[str]:
        x, y = point
        tolerance = f"(abs({x}) * 1e-15D + abs({y}) * 1e-15D + 1e-300D)"
        return [
            f"{x} * {double(dx / 4)} + {y} * {double(dy / 4)} {sign} {tolerance}"
            for dx, dy in _DIRECTIONS
        ]

    maxima = {
        f"_most{n}": sql
        for n, sql in enumerate(
            projection_exprs(prefix_columns(_NEAR_PREFIX, POINT), "+")
        )
    }
    offsets = [
        f"({max_column} - ({projection}))"
        for max_column, projection in zip(maxima, projection_exprs(POINT, "-"))
    ]
    sector_cases = " ".join(
        f"WHEN {n} THEN least({offsets[n - 6]}, {offsets[n - 1]})"
        for n in range(search.NUM_SECTORS)
    )
    gaps = [f"4 * least({offsets[n]}, {offsets[n + 4]}, 0)" for n in (0, 2)]
    condition = f"CASE sector {sector_cases} END >= 0 AND {distance(gaps, ('0', '0'))} <= _reach"
    return tiling.place_where(
        queries, buffered_bounds(POINT * 2, "_reach"), tiled_targets, maxima, condition
    )


def _nearest_neighbour_join(
    queries: Staged,
    targets: Staged,
    ties: Sequence[str],
    k: int,
    within: float,
    rule: search.SearchRule,
) -> DataFrame:
    query_columns = queries.frame.columns
    target_columns = targets.frame.columns
    query_box = get_bounds_columns(query_columns)
    target_box = get_bounds_columns(target_columns)
    if k < 1 or (k > 1 and target_box == BOX):
        raise ValueError("k must be at least 1, and exactly 1 for boxes as targets")
    spec = _SearchSpec(query_columns, target_columns, ties, k, rule)
    target_fields = [
        StructField(_NEAR_PREFIX + field.name, field.dataType)
        for field in targets.frame.schema
    ]
    match_fields = StructType.fromDDL(
        "dist double, pos int, n_near long, _reach double"
    ).fields
    schema = StructType(queries.frame.schema.fields + target_fields + match_fields)

    tiling = Tiling(targets)
    if target_box == BOX and not targets.fits_task:
        tiled = tiling.place_boxes(targets.frame, spec.merge_pieces)
    else:
        tiled = tiling.place(targets.frame, target_box)
    tiled_targets = tiled.selectExpr(
        "tile", *(f"{name} AS {_NEAR_PREFIX}{name}" for name in target_columns)
    )
    target_sample = tiling.sample and tiling.sample.rename_columns(
        prefix_columns(_NEAR_PREFIX, tiling.sample.column_names)
    )

    def search_local_tile(query_table: pa.Table, target_table: pa.Table) -> pa.Table:
        *matches, radius = spec.run(
            query_table, target_table, np.full(query_table.num_rows, within)
        )
        is_resolved = radius < query_table["_clearance"].to_numpy()
        if target_sample:
            # Use a sample of all targets to bound the search radius of queries with too few local matches.
            radius[~is_resolved] = spec.run(
                query_table.filter(~is_resolved), target_sample, radius[~is_resolved]
            )[-1]
        radius[is_resolved] = np.nan
        return spec.rows(
            query_table,
            target_table,
            [values[is_resolved[matches[0]]] for values in matches],
            radius,
        )

    def search_candidate_tile(
        query_table: pa.Table, target_table: pa.Table
    ) -> pa.Table:
        *matches, radius = spec.run(
            query_table, target_table, query_table["_reach"].to_numpy()
        )
        return spec.rows(query_table, target_table, matches, radius)

    tiled = tiling.place(queries.frame, query_box[:2] * 2).selectExpr(
        *query_columns, "tile", f"{clearance_expr(query_box)} AS _clearance"
    )
    may_be_skewed = (
        rule in (search.anything, search.in_sector) and not queries.fits_task
    )
    first_pass = stage(
        tiling.visit(tiled, tiled_targets, search_local_tile, schema, may_be_skewed),
        open="count(_reach)",
    )
    resolved = first_pass.frame.where("_reach IS NULL").drop("_reach")
    if not first_pass.measures["open"]:
        return resolved

    unresolved = first_pass.frame.where("_reach IS NOT NULL").select(
        *query_columns, "_reach"
    )
    if rule is search.in_sector:
        tiled = _route_to_sector_tiles(tiling, unresolved, tiled_targets).drop(
            *TILE_BOX
        )
    else:
        tiled = tiling.place(unresolved, buffered_bounds(query_box, "_reach")).drop(
            *TILE_BOX
        )
    may_be_skewed = first_pass.measures["open"] > tiling.limits.task_rows
    per_query = f"PARTITION BY {comma_separated(query_columns)}"
    order = comma_separated(["dist NULLS LAST", *prefix_columns(_NEAR_PREFIX, ties)])
    top_k = (
        tiling.visit(tiled, tiled_targets, search_candidate_tile, schema, may_be_skewed)
        .selectExpr(
            "* EXCEPT (pos, n_near, _reach)",
            f"row_number() OVER ({per_query} ORDER BY {order}) AS pos",
        )
        .where(f"pos <= {k} AND (pos = 1 OR dist IS NOT NULL)")
        .selectExpr(
            "* EXCEPT (pos)",
            "IF(dist IS NULL, NULL, pos) AS pos",
            f"count(dist) OVER ({per_query}) AS n_near",
        )
    )
    return resolved.union(checkpoint(top_k))


def nearest_targets(
    queries: DataFrame | Staged,
    targets: DataFrame | Staged,
    *,
    k: int = 1,
    ties: Sequence[str] = POINT,
    within: float = math.inf,
) -> DataFrame:
    """Return the ``k`` nearest targets (points, or boxes for k = 1) for each query, up to the
    distance ``within``. Ties are broken by the ``ties`` columns in ascending order.

    Point targets should have no more than ``k`` rows per location; see ``limit_per_location``.
    """
    return _nearest_neighbour_join(
        ensure_staged(queries),
        ensure_staged(targets),
        ties,
        k,
        float(within),
        search.anything,
    )


def nearest_others(
    locations: DataFrame | Staged, *, k: int = 1, within: float = math.inf
) -> DataFrame:
    """Join distinct locations to their ``k`` nearest other locations, breaking ties by lowest (x, y)."""
    staged = ensure_staged(locations)
    targets = staged.narrowed(staged.frame.select(*POINT))
    return _nearest_neighbour_join(
        staged, targets, POINT, k, float(within), search.elsewhere
    )


def nearest_per_sector(
    locations: DataFrame | Staged,
    *,
    sectors: int = search.NUM_SECTORS,
    ties: Sequence[str] = POINT,
    within: float = math.inf,
) -> DataFrame:
    """Join distinct locations to their nearest neighbour in each 45-degree ``sector``, numbered from east.

    This sparse graph contains the minimum spanning tree (Yao 1982), so it has the same connected
    components as the complete graph at any distance threshold. The upper four sectors are enough
    for this, unless different edge lengths round to the same double.
    """
    staged = ensure_staged(locations)
    per_sector = staged.frame.selectExpr(
        "*", f"explode(sequence(0, {sectors - 1})) AS sector"
    )
    queries = staged.narrowed(per_sector, times=sectors)
    return _nearest_neighbour_join(
        queries, staged, ties, 1, float(within), search.in_sector
    ).where("dist IS NOT NULL")


def nearest_other_key(boxes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key, return the other key with the nearest box and its ``dist``, breaking ties by lowest key."""
    staged = stage(boxes.select(*keys, *BOX))
    near_keys = prefix_columns(_NEAR_PREFIX, keys)
    return (
        _nearest_neighbour_join(staged, staged, keys, 1, math.inf, search.other_tag)
        .groupBy(*keys)
        .agg(
            *exprs(
                f"min(struct(dist, {comma_separated(near_keys)})) FILTER (WHERE dist IS NOT NULL) AS best"
            )
        )
        .select(*keys, *(f"best.{name}" for name in (*near_keys, "dist")))
    )


def limit_per_location(
    points: DataFrame, order_by: Sequence[str], limit: int
) -> DataFrame:
    """Keep the first ``limit`` rows per location, as only these can be among the ``limit`` nearest.

    Spark applies the limit within each partition before the shuffle.
    """
    ranking = (
        f"row_number() OVER (PARTITION BY x, y ORDER BY {comma_separated(order_by)})"
    )
    return (
        points.selectExpr("*", f"{ranking} AS _rank")
        .where(f"_rank <= {limit}")
        .drop("_rank")
    )


def with_nearest(
    points: DataFrame, targets: DataFrame, *, k: int = 1, ties: Sequence[str] = POINT
) -> DataFrame:
    """Run ``nearest_targets`` once per distinct location, allowing duplicate or co-located points."""
    return join_lookup(
        points,
        nearest_targets(points.select(*POINT).distinct(), targets, k=k, ties=ties),
        POINT,
    )
