"""Voronoi cells: the region nearest to each site, and its neighbouring sites.

Inputs too large for one task are partitioned by the cells of a random sample (Clarkson and Shor, 1989):
adjacent cells are grouped, and each site is replicated to every group whose cells its own would
overlap. Any two neighbouring sites then share a partition, however far apart they are.
The average replication factor is below six for any distribution, and most sites go to one group.
Each partition is triangulated, and a site's cell is built from its Delaunay edges across all partitions.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quadrille.functions.geometry import BOX, POINT
from quadrille.functions.sql import exprs
from quadrille.kernels.columns import take_with_columns, columns_to_matrix
from quadrille.kernels.delaunay import Triangulation, spatial_ranks, voronoi_cell
from quadrille.kernels.graphs import partition_graph
from quadrille.plans.limits import Limits
from quadrille.plans.skew import join_lookup
from quadrille.plans.staging import Staged, stage, stage_as_table

_SITE_COLUMNS = ("id", "n_sites", *POINT)
_SITE_SCHEMA = "id long, n_sites long, x double, y double"
_CELL_SCHEMA = (
    "id long, n_sites long, neighbour_ids array<long>, area double, perimeter double, "
    "ring array<struct<x double, y double>>"
)
_RING_TYPE = pa.list_(pa.struct([(name, pa.float64()) for name in POINT]))

_MAX_GROUPS = 64
_SAMPLES_PER_GROUP = 256
# If a sampled site is adjacent to every site in a partition, its group receives the whole partition.
# Each sample therefore excludes most sites, and partitions too small for such a sample are not split.
_SITES_PER_SAMPLE = 4
_MIN_PARTITION_ROWS = 32
_TARGET_PARTITION_ROWS = 5000
_OVERLOAD_FACTOR = 2
_CELL_COST_FACTOR = 20


def _assign_to_groups(sites: pa.Table, sample: pa.Table) -> pa.Table:
    """Replicate each site to every sample ``group`` that it would be adjacent to."""
    sample_size, rows, groups = (
        sample.num_rows,
        np.arange(sites.num_rows),
        [{0}] * sites.num_rows,
    )
    if sample_size and len(rows):
        # Sort the sample so that all tasks of a partition form the same groups regardless of row order.
        sample_points = columns_to_matrix(sample.sort_by("id"), POINT)
        points = columns_to_matrix(sites, POINT)
        mesh, rows = (
            Triangulation(np.hstack([sample_points, points]), sample_size),
            spatial_ranks(points).argsort(),
        )
        adjacency = [sorted(mesh.neighbours(vertex)) for vertex in range(sample_size)]
        subgraphs = partition_graph(
            adjacency,
            spatial_ranks(sample_points).argsort().tolist(),
            sample["_groups"][0].as_py(),
        )
        group_by_vertex = {
            vertex: group_id
            for group_id, subgraph in enumerate(subgraphs)
            for vertex in subgraph
        }
        groups = [
            {group_by_vertex[vertex] for vertex in mesh.neighbours(sample_size + row)}
            for row in rows.tolist()
        ]
    replicated_rows = np.repeat(rows, np.fromiter(map(len, groups), np.int64))
    return take_with_columns(
        sites,
        [*_SITE_COLUMNS, "part"],
        replicated_rows,
        group=np.fromiter(chain.from_iterable(groups), np.int32),
    )


def _split_oversized_partitions(
    sites: DataFrame, oversized: Staged, row_limit: int
) -> DataFrame:
    """Subdivide the ``oversized`` partitions. Each task gets one shard of a partition and its full sample."""
    num_shards = f"ceil(count / {row_limit})"
    rows = join_lookup(sites, oversized, ["part"]).selectExpr(
        "*", f"least({num_shards}, {_MAX_GROUPS}) AS _groups"
    )
    stride = (
        f"greatest({_SITES_PER_SAMPLE}, count DIV (_groups * {_SAMPLES_PER_GROUP}))"
    )
    sample = stage_as_table(
        rows.filter(f"pmod(xxhash64(part, x, y), {stride}) = 0")
    ).frame
    num_tasks = 2 * Limits(sites.sparkSession).partitions
    rows, sample = (
        df.selectExpr("*", f"{shard_expr} AS _share")
        .repartition(num_tasks, "part", "_share")
        .groupBy("part", "_share")
        for df, shard_expr in (
            (rows, f"pmod(xxhash64(x, y), {num_shards})"),
            (sample, f"explode(sequence(0L, {num_shards} - 1))"),
        )
    )
    assignments = rows.cogroup(sample).applyInArrow(
        _assign_to_groups, f"{_SITE_SCHEMA}, part string, group int"
    )
    return assignments.selectExpr(*_SITE_COLUMNS, "concat(part, '/', group) AS part")


def build_overlapping_partitions(places: Staged) -> DataFrame:
    """Assign each distinct location to one or a few partitions (``part``) so that any two neighbours share one."""
    limits = Limits(places.frame.sparkSession)
    target_rows = max(_TARGET_PARTITION_ROWS, places.rows // limits.cores)
    row_limit = max(
        _MIN_PARTITION_ROWS, min(limits.task_rows // _OVERLOAD_FACTOR, target_rows)
    )
    sites = places.frame.selectExpr(*_SITE_COLUMNS, "'' AS part")
    completed = []
    if places.rows <= _OVERLOAD_FACTOR * row_limit:
        return sites
    while (
        oversized := stage(
            sites.groupBy("part")
            .count()
            .filter(f"count > {_OVERLOAD_FACTOR * row_limit}")
        )
    ).rows:
        completed.append(join_lookup(sites, oversized, ["part"], "anti"))
        sites = stage_as_table(
            _split_oversized_partitions(sites, oversized, row_limit)
        ).frame
    return reduce(DataFrame.unionByName, completed, sites)


def _add_neighbour_links(sites: pa.Table) -> pa.Table:
    mesh = Triangulation(columns_to_matrix(sites, POINT), sites.num_rows)
    adjacency = pa.array(
        [mesh.neighbours(row) for row in range(sites.num_rows)], pa.list_(pa.int32())
    )
    neighbours = (
        sites.select(["id", *POINT])
        .to_struct_array()
        .combine_chunks()
        .take(adjacency.values)
    )
    return sites.select(_SITE_COLUMNS).append_column(
        "links", pa.ListArray.from_arrays(adjacency.offsets, neighbours)
    )


def delaunay_links(places: Staged) -> DataFrame:
    """Return each distinct location with ``links`` to a small superset of its Voronoi neighbours."""
    partition_links = (
        build_overlapping_partitions(places)
        .repartition(2 * Limits(places.frame.sparkSession).partitions, "part")
        .groupBy("part")
        .applyInArrow(
            _add_neighbour_links,
            f"{_SITE_SCHEMA}, links array<struct<id long, x double, y double>>",
        )
    )
    by_site = (
        places.narrowed(partition_links)
        .spread(*POINT, effort=_CELL_COST_FACTOR)
        .groupBy(*_SITE_COLUMNS)
    )
    return by_site.agg(*exprs("flatten(collect_list(links)) AS links"))


def voronoi_cells(points: DataFrame, id_column: str, margin: float) -> DataFrame:
    """Return each distinct location's minimum id, ``n_sites`` and Voronoi cell. Ids must be unique integers.

    ``neighbour_ids`` lists, in ascending order, the locations whose cells share an edge with it,
    computed exactly and before clipping. ``area``, ``perimeter`` and the counter-clockwise ``ring``
    describe the cell clipped to the bounding box of all points, buffered by ``margin``.
    """
    if not 0 < margin < math.inf:
        raise ValueError("the margin must be positive and finite")
    places = stage(
        points.groupBy(*POINT).agg(
            *exprs(f"bigint(min({id_column})) AS id", "count(*) AS n_sites")
        ),
        **dict(zip(BOX, ("min(x)", "min(y)", "max(x)", "max(y)"))),
    )
    extent = [places.measures[bound] for bound in BOX]

    def compute_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ids, xs, ys = (
                field.to_numpy().tolist() for field in batch["links"].values.flatten()
            )
            cells = []
            for site, (start, end) in zip(
                columns_to_matrix(batch, POINT).T.tolist(),
                pairwise(batch["links"].offsets.tolist()),
            ):
                neighbour_indexes, *geometry = voronoi_cell(
                    site, xs[start:end], ys[start:end], extent, float(margin)
                )
                cells.append(
                    (sorted(ids[start + n] for n in neighbour_indexes), *geometry)
                )
            neighbours, rings, areas, perimeters = zip(*cells)
            columns = {name: batch[name] for name in ("id", "n_sites")}
            columns.update(
                neighbour_ids=pa.array(neighbours, pa.list_(pa.int64())),
                area=areas,
                perimeter=perimeters,
            )
            yield pa.record_batch({**columns, "ring": pa.array(rings, _RING_TYPE)})

    return (
        delaunay_links(places)
        .mapInArrow(compute_cells, _CELL_SCHEMA)
        .withColumnRenamed("id", id_column)
    )
