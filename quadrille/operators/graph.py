"""Connected components, spanning forests and positions along cycles.

Each algorithm first runs locally within the existing partitions, which resolves nearly everything
for spatial data. The remaining graph is contracted with joins until its measured size fits in one task.
Nodes are numbers or structs of numbers.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quadrille.functions.sql import exprs
from quadrille.kernels.columns import chunks, factorize_nodes
from quadrille.kernels.graphs import (
    label_components,
    minimum_spanning_forest_mask,
    find_cycle_segments,
)
from quadrille.plans.limits import Limits
from quadrille.plans.skew import join_lookup
from quadrille.plans.staging import Staged, checkpoint, stage, stage_as_table


def _map_chunks(
    df: DataFrame, transform: Callable[[pa.Table], pa.Table], *output_exprs: str
) -> DataFrame:
    """Apply ``transform`` to each task-sized chunk of rows. ``output_exprs`` define the output schema."""
    chunk_size = Limits(df.sparkSession).task_rows

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in chunks(batches, chunk_size):
            yield from transform(table).to_batches()

    return df.mapInArrow(
        transform_partition, df.selectExpr(*output_exprs).schema.toNullable()
    )


def _local_components(links: DataFrame) -> DataFrame:
    def label_chunk(table: pa.Table) -> pa.Table:
        nodes, endpoints = factorize_nodes(table["a"], table["b"])
        return pa.table(
            {
                "node": nodes,
                "component": nodes.take(label_components(len(nodes), *endpoints)),
            }
        )

    return _map_chunks(links, label_chunk, "a AS node", "a AS component")


def relabel_nodes(df: DataFrame, labels: Staged, column: str) -> DataFrame:
    """Replace each value of ``column`` that matches a ``node`` in ``labels`` with its ``component``."""
    lookup = labels.narrowed(
        labels.frame.selectExpr(f"node AS {column}", "component AS _label")
    )
    columns = [
        f"coalesce(_label, {name}) AS {name}" if name == column else name
        for name in df.columns
    ]
    return join_lookup(df, lookup, [column], "left").selectExpr(*columns)


def _contracted_components(links: Staged) -> DataFrame:
    """Label components by randomised contraction (Boegeholz et al., ICDE 2020). Each round merges every
    node into its lowest-hash neighbour, removing a constant fraction of the nodes for any graph shape.
    """
    mappings = []
    while not links.fits_task:
        seed = len(mappings)
        leader = f"IF(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)"
        mapping = stage_as_table(
            links.frame.selectExpr(
                "explode(array(a, b)) AS node", f"{leader} AS leader"
            )
            .groupBy("node")
            .agg(*exprs(f"min_by(leader, xxhash64({seed}, leader)) AS component"))
        )
        mappings.append(mapping)
        contracted_links = relabel_nodes(
            relabel_nodes(links.frame, mapping, "a"), mapping, "b"
        ).filter("a != b")
        links = stage_as_table(
            contracted_links.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()
        )

    labels = _local_components(links.frame.coalesce(1))
    if not mappings:
        return labels
    for mapping in reversed(mappings):
        labels = relabel_nodes(mapping.frame, stage_as_table(labels), "component")
    labels = checkpoint(labels)
    min_nodes = (
        labels.groupBy("component").agg(*exprs("min(node)")).toDF("node", "component")
    )
    return relabel_nodes(labels, stage(min_nodes), "component")


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` with the smallest node in its ``component``."""
    staged = stage(links.select("a", "b"))
    if staged.fits_task:
        return _contracted_components(staged)
    local_labels = checkpoint(_local_components(staged.frame))
    min_labels = stage(
        local_labels.groupBy("node").agg(*exprs("min(component) AS component"))
    )
    contracted_links = (
        relabel_nodes(local_labels.toDF("a", "b"), min_labels, "a")
        .filter("a != b")
        .distinct()
    )
    return relabel_nodes(
        min_labels.frame,
        stage(_contracted_components(stage(contracted_links))),
        "component",
    )


def _local_forest(links: DataFrame) -> DataFrame:
    def filter_to_forest(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in ("dist", "a", "b")])
        nodes, endpoints = factorize_nodes(table["tree_a"], table["tree_b"])
        return table.filter(minimum_spanning_forest_mask(len(nodes), *endpoints))

    return _map_chunks(links, filter_to_forest, "*")


def minimum_spanning_forest(links: DataFrame) -> DataFrame:
    """Return the edges ``a``, ``b``, ``dist`` of the minimum spanning forest, weighted by ``dist``.
    Ties are broken by ``a``, then ``b``."""
    remaining = stage(
        _local_forest(links.selectExpr("dist", "a", "b", "a AS tree_a", "b AS tree_b"))
    )
    forest_links = []
    while not remaining.fits_task:
        min_links = stage_as_table(
            remaining.frame.selectExpr(
                "explode(array(tree_a, tree_b)) AS tree", "struct(*) AS link"
            )
            .groupBy("tree")
            .agg(*exprs("min(link) AS link"))
            .select("link.*")
            .distinct()
        ).frame
        forest_links.append(min_links)
        tree_labels = stage_as_table(
            connected_components(min_links.selectExpr("tree_a AS a", "tree_b AS b"))
        )
        remaining = stage_as_table(
            relabel_nodes(
                relabel_nodes(remaining.frame, tree_labels, "tree_a"),
                tree_labels,
                "tree_b",
            )
            .filter("tree_a != tree_b")
            .groupBy(*exprs("least(tree_a, tree_b)", "greatest(tree_a, tree_b)"))
            .agg(*exprs("min(struct(dist, a, b, tree_a, tree_b)) AS link"))
            .select("link.*")
        )
    forest_links.append(_local_forest(remaining.frame.coalesce(1)))
    return reduce(DataFrame.unionByName, forest_links).select("a", "b", "dist")


def _local_path_segments(links: DataFrame) -> DataFrame:
    def traverse_paths(table: pa.Table) -> pa.Table:
        nodes, (node, successor) = factorize_nodes(table["node"], table["successor"])
        start, distance = find_cycle_segments(
            len(nodes), node, successor, table["length"].to_numpy()
        )
        path_columns = {
            "start": nodes.take(start[node]),
            "walked": distance[node],
            "is_last": np.equal(start[successor], successor),
        }
        return pa.table(
            {**dict(zip(table.column_names, table.columns)), **path_columns}
        )

    return _map_chunks(
        links, traverse_paths, "*", "node AS start", "0L AS walked", "true AS is_last"
    )


def _pointer_jumping_segments(links: DataFrame) -> DataFrame:
    """Find each node's distance from its cycle's smallest node, doubling the lookback in each pass."""
    pointers = links.selectExpr(
        "successor AS node",
        "node AS back",
        "length",
        "successor AS start",
        "0L AS walked",
    )
    while True:
        predecessors = pointers.selectExpr(
            "node AS back", "struct(back, length, start, walked) AS there"
        )
        staged = stage_as_table(
            pointers.join(predecessors, "back").selectExpr(
                "node",
                "there.back",
                "length + there.length AS length",
                "least(start, there.start) AS start",
                "IF(there.start < start, length + there.walked, walked) AS walked",
                "there.start < start AS changed",
            ),
            changed="count_if(changed)",
        )
        pointers = staged.frame
        if not staged.measures["changed"]:
            return pointers


def cycle_positions(links: DataFrame) -> DataFrame:
    """Annotate the edges ``node -> successor`` of disjoint cycles with their cycle's smallest node as
    ``start`` and the hop count from it as ``walked``. Nearby edges should be colocated in the same
    partition."""
    local_paths = checkpoint(
        _local_path_segments(links.selectExpr("*", "1L AS length"))
    )
    contracted_links = stage(
        local_paths.filter("is_last AND successor != start").selectExpr(
            "start AS node", "successor", "walked + length AS length"
        )
    )
    global_positions = (
        _local_path_segments(contracted_links.frame.coalesce(1))
        if contracted_links.fits_task
        else _pointer_jumping_segments(contracted_links.frame)
    )
    path_offsets = contracted_links.narrowed(
        global_positions.select("node", "start", "walked").toDF(
            "start", "_start", "_walked"
        )
    )
    return join_lookup(local_paths, path_offsets, ["start"], "left").selectExpr(
        *links.columns,
        "coalesce(_start, start) AS start",
        "coalesce(_walked, 0) + walked AS walked",
    )
