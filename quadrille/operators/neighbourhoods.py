"""Nearest-neighbour analyses: clustering, outlier detection, spanning trees, classification and spacing."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quadrille.functions.geometry import POINT
from quadrille.functions.sql import double, exprs, comma_separated, prefix_columns
from quadrille.kernels import search
from quadrille.kernels.columns import columns_to_matrix, dense_ranks, unbounded
from quadrille.kernels.graphs import label_components
from quadrille.operators.graph import (
    connected_components,
    minimum_spanning_forest,
    relabel_nodes,
)
from quadrille.operators.nearest import (
    limit_per_location,
    nearest_others,
    nearest_per_sector,
    nearest_targets,
)
from quadrille.plans.skew import join_lookup
from quadrille.plans.staging import Staged, checkpoint, stage
from quadrille.plans.tiling import Tiling, clearance_expr

_NEAR = prefix_columns("near_", POINT)
_PART = "struct(part_x AS x, part_y AS y)"
_UPPER_SECTORS = 4
_FACTORS_SCHEMA = (
    "x double, y double, k_dist double, density double, score double, "
    "links array<struct<near_x double, near_y double, dist double>>"
)


def _label_tile_clusters(core_points: pa.Table, radius: float) -> pa.Table:
    """Label each location with the lowest (x, y) of its connected component within the tile."""
    core_points = core_points.sort_by([(axis, "ascending") for axis in POINT])
    boxes = columns_to_matrix(core_points, POINT * 2)
    count = core_points.num_rows
    tree = search.SpatialTree(boxes, np.zeros(count))
    root = np.arange(count)
    for sector in range(_UPPER_SECTORS):
        a, b, *_ = search.KnnSearch(
            tree,
            boxes,
            np.full(count, sector),
            np.full(count, radius),
            1,
            search.in_sector,
        ).run()
        root = label_components(count, root[a], root[b])[root]
    return pa.table(
        [*boxes[:2], *boxes[:2, root], core_points["on_rim"]],
        [*POINT, "part_x", "part_y", "on_rim"],
    )


def _label_clusters(core_points: Staged, radius: float) -> DataFrame:
    """Connect distinct locations at most ``radius`` apart and label each ``cluster`` with its lowest (x, y).

    Each tile is clustered locally. Only locations near a tile boundary are searched for cross-tile edges.
    """
    tiling = Tiling(core_points)
    near_boundary_expr = f"{clearance_expr(POINT * 2)} <= {double(radius)} AS on_rim"
    tiled = tiling.place(core_points.frame, POINT * 2).selectExpr(
        "tile", *POINT, near_boundary_expr
    )
    schema = "x double, y double, part_x double, part_y double, on_rim boolean"
    local_clusters = checkpoint(
        tiling.each_tile(
            tiled, lambda tile: _label_tile_clusters(tile, float(radius)), schema
        )
    )
    edges = nearest_per_sector(
        local_clusters.filter("on_rim").drop("on_rim"),
        sectors=_UPPER_SECTORS,
        within=radius,
    )
    cluster_edges = edges.selectExpr(
        f"{_PART} AS a", "struct(near_part_x AS x, near_part_y AS y) AS b"
    ).filter("a != b")
    components = stage(connected_components(cluster_edges.distinct()))
    return relabel_nodes(
        local_clusters.selectExpr(*POINT, f"{_PART} AS cluster"), components, "cluster"
    )


def density_clusters(points: DataFrame, radius: float, neighbours: int) -> DataFrame:
    """Run DBSCAN on distinct locations without enumerating all pairs in dense regions.

    ``point_kind`` is 'core' for a location with at least ``neighbours`` others within ``radius``,
    'border' for a non-core neighbour of a core point, and 'noise' otherwise. A border point is
    assigned to the cluster of its nearest core point. ``cluster_x``, ``cluster_y`` identify the
    cluster by its core point with the lowest (x, y).
    """
    knn = nearest_others(points.select(*POINT).distinct(), k=neighbours, within=radius)
    core_points = _label_clusters(
        stage(knn.filter(f"pos = {neighbours}").select(*POINT)), radius
    )
    # A non-core point has fewer neighbours than requested, so the search returned all of them.
    non_core = knn.filter(f"n_near < {neighbours}")
    core_neighbours = non_core.join(
        core_points.toDF(*_NEAR, "cluster"), list(_NEAR)
    ).select(*POINT, "pos", "cluster")
    return (
        core_neighbours.unionByName(non_core.select(*POINT), allowMissingColumns=True)
        .groupBy(*POINT)
        .agg(
            *exprs(
                "min_by(cluster.x, pos) AS cluster_x",
                "min_by(cluster.y, pos) AS cluster_y",
            )
        )
        .selectExpr(
            *POINT,
            "IF(cluster_x IS NULL, 'noise', 'border') AS point_kind",
            "cluster_x",
            "cluster_y",
        )
        .union(core_points.selectExpr(*POINT, "'core'", "cluster.x", "cluster.y"))
    )


@unbounded
def _tile_outlier_factors(near: pa.Table, k: int) -> pa.Table:
    """Aggregate each location's ``k`` edges into one row. ``score`` is set if the tile contains its neighbours and
    their neighbours, and no density involved is zero or infinite. Otherwise the row keeps its edges in ``links``.
    """
    near = near.sort_by([(name, "ascending") for name in (*POINT, "pos")])
    coords = columns_to_matrix(near, POINT)[:, ::k]
    dist = near["dist"].to_numpy().reshape(-1, k)
    rank, distinct = dense_ranks(*np.hstack([coords, columns_to_matrix(near, _NEAR)]))

    def get_neighbour_values(values: np.ndarray) -> np.ndarray:
        lookup = np.full(len(distinct), np.nan)
        lookup[rank[: len(dist)]] = values
        return lookup[rank[len(dist) :]].reshape(-1, k)

    density = 1 / np.maximum(dist, get_neighbour_values(dist[:, -1])).mean(axis=1)
    density[(density == 0) | np.isinf(density)] = np.nan
    score = get_neighbour_values(density).mean(axis=1) / density
    is_unresolved = np.isnan(score)
    edges = pa.StructArray.from_arrays(
        list(columns_to_matrix(near, [*_NEAR, "dist"])[:, np.repeat(is_unresolved, k)]),
        [*_NEAR, "dist"],
    )
    edges = pa.ListArray.from_arrays(
        np.append(0, k * np.cumsum(is_unresolved)).astype(np.int32), edges
    )
    columns = [
        *coords,
        dist[:, -1],
        density,
        pa.array(score, mask=is_unresolved),
        edges,
    ]
    return pa.table(columns, [*POINT, "k_dist", "density", "score", "links"])


def outlier_factors(points: DataFrame, k: int) -> DataFrame:
    """Return ``k_dist``, the distance to the k-th neighbour, and ``score``, the local outlier factor
    (Breunig et al., 2000), per distinct location. The result is empty for k or fewer locations.

    Most locations are scored within their tile, so only the edges of the rest need to be joined.
    """
    locations = stage(points.select(*POINT).distinct())
    knn = (
        nearest_others(locations, k=k)
        .filter(f"n_near = {k}")
        .select(*POINT, *_NEAR, "dist", "pos")
    )
    replicated = locations.frame.selectExpr(*POINT, f"explode(sequence(1, {k}))")
    tiling = Tiling(locations.narrowed(replicated, times=k))
    tiled = tiling.place(knn, POINT * 2).select("tile", *knn.columns)
    scored = checkpoint(
        tiling.each_tile(
            tiled, lambda tile: _tile_outlier_factors(tile, k), _FACTORS_SCHEMA
        )
    )
    resolved = scored.filter("score IS NOT NULL")
    unresolved_edges = stage(scored.selectExpr(*POINT, "inline(links)"))

    k_distances = scored.select(*POINT, "k_dist").toDF(*_NEAR, "spread")
    densities = checkpoint(
        join_lookup(k_distances, unresolved_edges, _NEAR)
        .groupBy(*POINT)
        .agg(
            *exprs(
                "max(dist) AS k_dist",
                "try_divide(1, avg(greatest(dist, spread))) AS density",
            )
        )
    )
    neighbour_densities = (
        resolved.select(*POINT, "density")
        .union(densities.drop("k_dist"))
        .toDF(*_NEAR, "around")
    )
    return (
        join_lookup(neighbour_densities, unresolved_edges, _NEAR)
        .groupBy(*POINT)
        .agg(*exprs("avg(around) AS around"))
        .join(densities, list(POINT))
        .selectExpr(*POINT, "k_dist", "try_divide(around, density) AS score")
        .union(resolved.select(*POINT, "k_dist", "score"))
    )


def spacing_percentiles(points: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate percentiles of the nearest-neighbour distance between locations, one row per ``pct``.

    ``est_spacing`` comes from a mergeable sketch with a rank error of at most 0.1 percent.
    """
    quantiles = comma_separated(f"{percentile / 100}D" for percentile in percentiles)
    return (
        nearest_others(points.select(*POINT).distinct())
        .agg(*exprs(f"percentile_approx(dist, array({quantiles}), 1000) AS spacings"))
        .selectExpr("posexplode(spacings)")
        .selectExpr(
            f"array({comma_separated(percentiles)})[pos] AS pct", "col AS est_spacing"
        )
    )


def spanning_tree(points: DataFrame, id_column: str) -> DataFrame:
    """Return the Euclidean minimum spanning tree as edges ``a < b`` with their ``dist``.
    Point ids must be unique. Ties between edges of equal length are broken by id."""
    locations = stage(points.groupBy(*POINT).agg(*exprs(f"min({id_column}) AS first")))
    colocated = join_lookup(points.select(id_column, *POINT), locations, POINT).filter(
        f"first < {id_column}"
    )
    edges = nearest_per_sector(locations, ties=["first"]).selectExpr(
        "least(first, near_first) AS a", "greatest(first, near_first) AS b", "dist"
    )
    return minimum_spanning_forest(edges).union(
        colocated.selectExpr("first", id_column, "0D")
    )


def predict_labels(points: DataFrame, id_column: str, label_column: str) -> DataFrame:
    """Return each point with the label of the nearest other labelled point as ``predicted``.

    Ids must be unique, and ties are broken by lowest id. A point's own label is excluded, so the
    predictions for labelled points amount to leave-one-out cross-validation.
    """
    samples = checkpoint(points.select(id_column, label_column, *POINT))
    # Keep two labelled points per location: the first cannot match itself, so it needs the second.
    candidates = limit_per_location(
        samples.filter(f"{label_column} IS NOT NULL"), [id_column], 2
    )
    neighbours = (
        nearest_targets(
            samples.select(*POINT).distinct(), candidates, k=2, ties=[id_column]
        )
        .groupBy(*POINT)
        .agg(
            *exprs(
                f"collect_list(struct(pos, near_{id_column} AS id, near_{label_column} AS label)) AS around"
            )
        )
    )
    nearest_other = f"array_min(filter(around, near -> near.id != {id_column}))"
    return join_lookup(samples, neighbours, POINT).selectExpr(
        id_column, label_column, f"{nearest_other}.label AS predicted"
    )


def label_accuracy(predictions: DataFrame, label_column: str) -> DataFrame:
    """Return one row with the number of labelled points, the number predicted correctly and the accuracy."""
    counts = predictions.agg(
        *exprs(
            f"count({label_column}) AS n_labelled",
            f"count_if(predicted = {label_column}) AS n_correct",
        )
    )
    return counts.selectExpr("*", "try_divide(n_correct, n_labelled) AS accuracy")
