"""k-means clustering with farthest-first seeding and Lloyd iterations. Every pass scans all points."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from quadrille.functions.geometry import POINT
from quadrille.functions.sql import INFINITY, double, exprs, comma_separated
from quadrille.kernels.columns import chunks, columns_to_matrix
from quadrille.plans.staging import stage

# Seeds are estimated from one point per cell of a grid with this many cells per side.
_SEED_GRID_SIZE = 128

Centre = tuple[float, float]


def _local_farthest_first(candidates: set[Centre], k: int) -> list[Centre]:
    """Select up to ``k`` farthest-first seeds from a small in-memory set of points."""
    points = np.array(sorted(candidates))
    seeds = []
    min_sq_dist = np.full(len(points), np.inf)
    while len(seeds) < k and min_sq_dist.max() > 0:
        seeds.append(tuple(points[min_sq_dist.argmax()].tolist()))
        min_sq_dist = np.minimum(min_sq_dist, np.square(points - seeds[-1]).sum(axis=1))
    return seeds


def _farthest_from_prefixes(points: DataFrame, centres: list[Centre]) -> list[Centre]:
    """Return the farthest point from each prefix of ``centres``: the first, the first two, and so on."""

    def find_farthest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in chunks(batches, 50_000):
            (x, y), min_sq_dist, records = columns_to_matrix(table, POINT), np.inf, []
            for i, (centre_x, centre_y) in enumerate(centres):
                min_sq_dist = np.minimum(
                    min_sq_dist, np.square(x - centre_x) + np.square(y - centre_y)
                )
                tied = np.flatnonzero(min_sq_dist == min_sq_dist.max())
                best_idx = tied[np.lexsort((y[tied], x[tied]))[0]]
                records.append(
                    {
                        "number": i,
                        "gap": min_sq_dist[best_idx],
                        "x": x[best_idx],
                        "y": y[best_idx],
                    }
                )
            yield pa.RecordBatch.from_pylist(records)

    candidates = points.mapInArrow(
        find_farthest, "number long, gap double, x double, y double"
    )
    farthest = (
        candidates.groupBy("number").agg(*exprs("min(struct(-gap, x, y))")).collect()
    )
    return [(point.x, point.y) for _, point in sorted(farthest)]


def farthest_first(points: DataFrame, k: int) -> list[Centre]:
    """Select up to ``k`` seeds by farthest-first traversal, starting from the smallest ``(x, y)``.

    To avoid one pass per seed, all seeds are estimated from a coarse grid. Each pass then finds the
    true next seed for every prefix of the estimate and refines it, until the seeds stop changing.
    """
    extent = points.selectExpr("greatest(max(x) - min(x), max(y) - min(y))").first()[0]
    if extent is None:
        return []
    cell_size = double(extent / _SEED_GRID_SIZE or 1)
    cells = points.groupBy(*exprs(f"floor(x / {cell_size})", f"floor(y / {cell_size})"))
    candidates = {
        (row.x, row.y)
        for row in cells.agg(*exprs("first(x) AS x", "first(y) AS y")).collect()
    }
    candidates.add(tuple(points.orderBy(*POINT).first()))
    seeds = _local_farthest_first(candidates, k)
    previous_seeds = None
    while seeds != previous_seeds:
        candidates.update(_farthest_from_prefixes(points, seeds))
        seeds, previous_seeds = _local_farthest_first(candidates, k), seeds
    return seeds


def _aggregate_clusters(points: DataFrame, centres: list[Centre]) -> list[Row]:
    """Assign points to their nearest centre and return statistics for each non-empty cluster."""
    deltas = [(f"(x - {double(x)})", f"(y - {double(y)})") for x, y in centres]
    when_clauses = " ".join(f"WHEN d{i} THEN {i}" for i in range(len(centres)))
    axis_stats = (
        f"array(avg({axis}), min({axis}), max({axis})) AS {axis}" for axis in POINT
    )
    return sorted(
        points.selectExpr(
            "*",
            *(
                f"{dx} * {dx} + {dy} * {dy} AS d{i}"
                for i, (dx, dy) in enumerate(deltas)
            ),
        )
        .selectExpr(
            "*",
            f"least({INFINITY}, {comma_separated(f'd{i}' for i in range(len(centres)))}) AS error",
        )
        .groupBy(*exprs(f"CASE error {when_clauses} END AS centre"))
        .agg(*exprs("count(*) AS n_points", "sum(error) AS sse", *axis_stats))
        .collect()
    )


def _round_mean(mean: float, low: float, high: float) -> float:
    """Round off the mean's least significant digits, which depend on summation order."""
    mean = min(max(mean, low), high)
    step = math.ulp(high / 2 - low / 2) * 2**32
    return min(max(mean - math.remainder(mean, step), low), high) + 0.0


def _run_lloyd_iterations(
    points: DataFrame, centres: list[Centre], tolerance: float
) -> list[tuple[Centre, Row]]:
    """Move centres to their cluster means until convergence within ``tolerance``, reseeding empty clusters."""
    while centres:
        clusters = _aggregate_clusters(points, centres)
        means = [
            (_round_mean(*cluster.x), _round_mean(*cluster.y)) for cluster in clusters
        ]
        shifts = [
            math.dist(centres[cluster.centre], mean)
            for cluster, mean in zip(clusters, means)
        ]
        sse_reduction = sum(
            cluster.n_points * shift * shift for cluster, shift in zip(clusters, shifts)
        )
        if len(means) == len(centres) and sse_reduction <= tolerance * sum(
            cluster.sse for cluster in clusters
        ):
            return list(zip(centres, clusters))
        while len(means) < len(centres):
            means.append(_farthest_from_prefixes(points, means)[-1])
        centres = sorted(means)
    return []


def kmeans(points: DataFrame, k: int, tolerance: float = 0.005) -> DataFrame:
    """Return up to ``k`` centres sorted by coordinates, each with its point count and sum of squared errors.

    Iteration stops when another step would reduce the total error by a fraction of at most
    ``tolerance``. The centres do not depend on row order or partitioning.
    """
    spark = points.sparkSession
    staged = stage(points.select(*POINT))
    points = staged.spread().persist()
    try:
        results = _run_lloyd_iterations(
            points, sorted(farthest_first(points, k)), tolerance
        )
    finally:
        points.unpersist()
    columns = {
        "centre_no": pa.array(range(1, len(results) + 1), pa.int32()),
        "centre_x": pa.array([x for (x, _), _ in results], pa.float64()),
        "centre_y": pa.array([y for (_, y), _ in results], pa.float64()),
        "n_points": pa.array([cluster.n_points for _, cluster in results], pa.int64()),
        "sse": pa.array([cluster.sse for _, cluster in results], pa.float64()),
    }
    return spark.createDataFrame(pa.table(columns))
