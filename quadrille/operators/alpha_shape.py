"""Concave hull of a point set, as the edges of its alpha shape (Edelsbrunner, Kirkpatrick and Seidel, 1983).

Two points form an edge if an empty disc of a given radius touches both. This depends only on points
within one diameter, so each tile computes its edges from its own points plus a halo of that width (see
``kernels.discs``).

Dense regions, where the halo would overload a tile, fall back to a partitioned triangulation. A disc's
centre lies on the boundary between two Voronoi cells, so only Delaunay neighbours are tested, and only
against adjacent neighbours. No empty disc fits in the interior of a dense region, so most interior points
are pruned before triangulation.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from quadrille.functions.geometry import POINT, buffered_bounds
from quadrille.functions.sql import double, exprs
from quadrille.kernels.columns import columns_to_matrix
from quadrille.kernels.delaunay import find_empty_disc_neighbours
from quadrille.kernels.discs import empty_disc_edges
from quadrille.operators.voronoi import delaunay_links
from quadrille.plans.skew import join_lookup
from quadrille.plans.staging import checkpoint, stage
from quadrille.plans.tiling import Tiling

_CELL_KEYS = ["_column", "_row"]
_EDGE = ("from_x", "from_y", "to_x", "to_y")
_EDGE_SCHEMA = ", ".join(f"{name} double" for name in _EDGE)
# Maximum points per tile, including its halo, as a multiple of the per-task row limit.
_OVERLOAD_FACTOR = 2


def prune_interior_points(locations: DataFrame, radius: float) -> DataFrame:
    """Return a subset of the distinct locations that has exactly the same empty discs.

    A grid cell's diagonal is shorter than the radius, so no empty disc is centred in an occupied cell.
    If every cell within the radius of a cell is occupied, that cell only needs to keep one point.
    """
    cell_size = 2.0 ** math.floor(math.log2(radius / 1.5))
    max_offset = math.floor(radius / cell_size) + 1
    cell_exprs = (
        f"IF(abs({v}) < {double(cell_size * 2**52)}, floor({v} / {double(cell_size)}), NULL)"
        for v in POINT
    )
    binned = locations.selectExpr(
        *POINT, *(f"{expr} AS {name}" for expr, name in zip(cell_exprs, _CELL_KEYS))
    )
    cells = checkpoint(
        binned.groupBy(*_CELL_KEYS).agg(
            *exprs("count(*) AS size", "min(struct(x, y)) AS kept")
        )
    )
    neighbours = cells.filter("size > 2")
    for name in _CELL_KEYS:
        neighbours = neighbours.selectExpr(
            "*",
            f"explode(sequence({name} - {max_offset}, {name} + {max_offset})) AS near{name}",
        )
    join_keys = [f"near{name}" for name in _CELL_KEYS]
    occupied_counts = (
        neighbours.join(cells.select(*_CELL_KEYS).toDF(*join_keys), join_keys, "semi")
        .groupBy(*_CELL_KEYS, "kept")
        .count()
    )
    interior_cells = occupied_counts.filter(
        f"count = {(2 * max_offset + 1) ** 2}"
    ).drop("count")
    return (
        join_lookup(binned, interior_cells, _CELL_KEYS, "left")
        .filter("kept IS NULL OR kept = struct(x, y)")
        .select(*POINT)
    )


def _triangulated_edges(points: DataFrame, radius: float) -> DataFrame:
    """Compute ``alpha_edges`` from Delaunay neighbours. This is slow, but does not degrade in dense regions."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            xs, ys = (batch["links"].values.field(axis).to_pylist() for axis in POINT)
            sites, offsets = (
                columns_to_matrix(batch, POINT).T.tolist(),
                batch["links"].offsets.tolist(),
            )
            edges = [
                (*site, xs[start + i], ys[start + i])
                for site, (start, end) in zip(sites, pairwise(offsets))
                for i in find_empty_disc_neighbours(
                    site, xs[start:end], ys[start:end], float(radius)
                )
            ]
            if edges:
                yield pa.record_batch(dict(zip(_EDGE, zip(*edges))))

    pruned = prune_interior_points(checkpoint(points.select(*POINT).distinct()), radius)
    staged_sites = stage(
        pruned.selectExpr("xxhash64(x, y) AS id", "1L AS n_sites", *POINT)
    )
    return delaunay_links(staged_sites).mapInArrow(find_edges, _EDGE_SCHEMA)


def alpha_edges(points: DataFrame, radius: float) -> DataFrame:
    """Return the directed alpha shape edges ``from_x, from_y, to_x, to_y``, with the exterior on their right.

    An edge connects two points less than twice ``radius`` apart if the circle of that radius through both,
    centred on the right, has no point inside it or on the shorter arc between them. The test is exact.
    An edge with the exterior on both sides is returned in both directions.
    """
    if not 0 < radius < math.inf:
        raise ValueError("the radius must be positive and finite")

    def find_edges(tile: pa.Table) -> pa.Table:
        return pa.table(
            list(
                empty_disc_edges(
                    columns_to_matrix(tile, POINT),
                    tile["at_home"].to_numpy(),
                    float(radius),
                )
            ),
            _EDGE,
        )

    locations = stage(points.selectExpr("double(x) AS x", "double(y) AS y").distinct())
    tiling = Tiling(locations)
    in_tile_expr = "x >= tile_xmin AND x < tile_xmax AND y >= tile_ymin AND y < tile_ymax AS at_home"
    halo_bounds = buffered_bounds(POINT * 2, f"2 * {double(radius)}")
    tiled = tiling.place(locations.frame, halo_bounds).selectExpr(
        "tile", *POINT, in_tile_expr
    )
    skewed_tiles = stage(
        tiled.groupBy("tile")
        .count()
        .filter(f"count > {_OVERLOAD_FACTOR * tiling.limits.task_rows}")
    )
    if not skewed_tiles.rows:
        return tiling.each_tile(tiled, find_edges, _EDGE_SCHEMA)
    edges = tiling.each_tile(
        join_lookup(tiled, skewed_tiles, ["tile"], "anti"), find_edges, _EDGE_SCHEMA
    )
    fallback_edges = tiling.place(
        _triangulated_edges(join_lookup(tiled, skewed_tiles, ["tile"], "semi"), radius),
        _EDGE[:2] * 2,
    )
    return edges.union(
        join_lookup(fallback_edges, skewed_tiles, ["tile"], "semi").select(*_EDGE)
    )
