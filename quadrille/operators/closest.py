"""Closest pairs of points, globally or per key.

Each tile computes an upper bound on the distance from its own points and keeps only those with a
neighbour or the tile boundary within that bound. A distance join on these few candidates gives
the final result. The bound is tight, so each candidate matches a constant number of others.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quadrille.functions.geometry import POINT, precedes
from quadrille.functions.sql import exprs, comma_separated
from quadrille.kernels.columns import (
    take_with_columns,
    factorize_keys,
    columns_to_matrix,
)
from quadrille.kernels.crowding import closest_candidates
from quadrille.operators.join import join_within_distance
from quadrille.plans.skew import join_lookup
from quadrille.plans.staging import Staged, stage
from quadrille.plans.tiling import Tiling, clearance_expr

PAIR = ("x1", "y1", "x2", "y2")


def _candidate_pairs(
    points: DataFrame | Staged, keys: Sequence[str], k: int
) -> DataFrame:
    """Return candidate pairs that include each key's ``k`` closest pairs at a non-zero distance."""
    locations = (
        points
        if isinstance(points, Staged)
        else stage(points.select(*keys, *POINT).distinct())
    )
    tiling = Tiling(locations, keys, fewest_rows=4 * k)
    tiled = tiling.place(locations.frame, POINT * 2).selectExpr(
        *keys, *POINT, "tile", f"{clearance_expr(POINT * 2)} AS _clearance"
    )

    def filter_candidates(tile: pa.Table) -> pa.Table:
        bound, has_close_neighbour = closest_candidates(
            factorize_keys(tile, keys), *columns_to_matrix(tile, POINT), k
        )
        candidate_idx = np.flatnonzero(
            has_close_neighbour | (tile["_clearance"].to_numpy() <= bound)
        )
        return take_with_columns(
            tile, [*keys, *POINT], candidate_idx, _bound=bound[candidate_idx]
        )

    schema = locations.frame.selectExpr("*", "x AS _bound").schema
    candidates = stage(
        tiling.each_tile(tiled, filter_candidates, schema),
        bound="coalesce(min(_bound), 0)",
    )
    query_points = candidates.frame.selectExpr(*keys, "x AS x1", "y AS y1")
    radius = candidates.measures["bound"]
    if keys:
        bounds = candidates.frame.groupBy(*keys).agg(*exprs("min(_bound) AS _radius"))
        query_points = join_lookup(query_points, candidates.narrowed(bounds), keys)
        radius = "_radius"
    return (
        join_within_distance(
            candidates.frame.drop("_bound"), query_points, PAIR[:2], radius, on=keys
        )
        .filter(precedes(PAIR[:2], POINT))
        .selectExpr(*keys, "x1", "y1", "x AS x2", "y AS y2", "dist")
    )


def min_distance_pairs(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the pair with the minimum ``dist`` per key, breaking ties by the smallest ``x1, y1, x2, y2``."""
    best = pairs.groupBy(*keys).agg(
        *exprs(f"min(struct(dist, {comma_separated(PAIR)})) AS best")
    )
    return best.filter("best IS NOT NULL").select(
        *keys, *(f"best.{name}" for name in (*PAIR, "dist"))
    )


def closest_pair(points: DataFrame | Staged) -> DataFrame:
    """Return one row with the points ``x1, y1`` and ``x2, y2`` at the minimum non-zero ``dist``.

    Staged input is assumed to be deduplicated already.
    """
    return min_distance_pairs(_candidate_pairs(points, (), 1).filter("dist > 0"), ())


def closest_pairs(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the closest pair of distinct points for each key that has at least two."""
    return min_distance_pairs(_candidate_pairs(points, keys, 1), keys)


def top_closest_pairs(points: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` closest pairs of distinct points, with their rank in ``pos``."""
    top_pairs = _candidate_pairs(points, (), k).orderBy("dist", *PAIR).limit(k)
    ranking = top_pairs.agg(
        *exprs(
            f"sort_array(collect_list(struct(dist, {comma_separated(PAIR)}))) AS ranking"
        )
    )
    return ranking.selectExpr("posexplode(ranking)").selectExpr(
        "pos + 1 AS pos", *(f"col.{name}" for name in (*PAIR, "dist"))
    )
