"""Shortest paths in spatial graphs, such as the intersection graph of boxes.

Edges are split into task-sized partitions in an order that preserves locality. Nodes shared by
several partitions are boundary nodes (``gates``). Within a partition, a connected component with few
boundary nodes, such as a segment of a chain, is contracted to shortcut edges between them. The smaller
graph is solved recursively, so a chain of any length needs only a few levels. Once contraction stops
shrinking the graph, partitions iteratively relax their boundary nodes with Dijkstra's algorithm until
convergence. A final pass propagates the distances from the boundary nodes to all other nodes.
"""

from collections.abc import Callable
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from quadrille.functions.geometry import (
    BOX,
    POINT,
    distance,
    power_of_two_below,
    boxes_intersect,
)
from quadrille.functions.sql import INFINITY, exprs, comma_separated, prefix_columns
from quadrille.kernels.columns import columns_to_matrix
from quadrille.kernels.graphs import label_components
from quadrille.operators.groups import GROUP, merged_groups
from quadrille.plans.grid import box_candidates
from quadrille.plans.limits import Limits
from quadrille.plans.numbering import numbered
from quadrille.plans.skew import join_lookup
from quadrille.plans.staging import Staged, checkpoint, stage, stage_as_table
from quadrille.plans.tiling import Tiling

# The two edge costs, each minimised independently.
_COSTS = ("length", "hops")
_LABELS_SCHEMA = "node long, length double, hops double"
_LINKS_SCHEMA = "a long, b long, length double, hops double, near long"
_BOUNDARY_NODE_THRESHOLD = 16
_LEVEL_REDUCTION_THRESHOLD = 0.75
_CLUSTER_SIZE_THRESHOLD = 32
_A_BOX = prefix_columns("a_", BOX)
_B_BOX = prefix_columns("b_", BOX)


class _Subgraph:
    """The undirected graph of one partition, with nodes indexed from 0."""

    def __init__(self, links: pa.Table):
        self.nodes, self.ends = np.unique(
            columns_to_matrix(links, ["a", "b"]), return_inverse=True
        )
        order = np.argsort(self.ends.ravel())
        self._first = np.searchsorted(
            self.ends.ravel()[order], np.arange(len(self.nodes) + 1)
        ).tolist()
        self._targets = self.ends[::-1].ravel()[order].tolist()
        self._costs = np.tile(columns_to_matrix(links, _COSTS), 2)[:, order].tolist()

    def _dijkstra(
        self, costs: list[float], queue: list[tuple[float, int]]
    ) -> dict[int, float]:
        settled = {}
        offsets = self._first
        targets = self._targets
        while queue:
            cost, node = heappop(queue)
            if node not in settled:
                settled[node] = cost
                for edge in range(offsets[node], offsets[node + 1]):
                    if targets[edge] not in settled:
                        heappush(queue, (cost + costs[edge], targets[edge]))
        return settled

    def distances(
        self, seeds: list[int], initial_costs: list[list[float]]
    ) -> list[dict[int, float]]:
        """For each cost metric, return the minimum total cost of every node reachable from the seeds."""
        return [
            self._dijkstra(costs, sorted(zip(seed_costs, seeds)))
            for costs, seed_costs in zip(self._costs, initial_costs)
        ]


def _propagate_costs(links: pa.Table, seeds: pa.Table) -> pa.Table:
    subgraph = _Subgraph(links)
    lengths, hops = subgraph.distances(
        np.searchsorted(subgraph.nodes, seeds["node"]).tolist(),
        columns_to_matrix(seeds, _COSTS).tolist(),
    )
    reached = np.fromiter(lengths, np.int64)
    costs = (
        np.fromiter(map(cost_by_node.get, lengths), float)
        for cost_by_node in (lengths, hops)
    )
    return pa.table([subgraph.nodes[reached], *costs], ["node", *_COSTS])


def _build_shortcuts(links: pa.Table, gates: pa.Table) -> pa.Table:
    """Contract a partition to fewer edges where possible, preserving distances between its boundary nodes."""
    subgraph, shortcuts = _Subgraph(links), []
    component, gates = label_components(
        len(subgraph.nodes), *subgraph.ends
    ), np.searchsorted(subgraph.nodes, gates["node"])
    boundary_counts, edge_counts = (
        np.bincount(component[nodes], minlength=len(component))
        for nodes in (gates, subgraph.ends[0])
    )
    can_contract = (boundary_counts <= _BOUNDARY_NODE_THRESHOLD) & (
        boundary_counts * (boundary_counts - 1) // 2 < edge_counts
    )
    pending = set(
        gates[
            can_contract[component[gates]] & (boundary_counts[component[gates]] > 1)
        ].tolist()
    )
    while pending:
        lengths, hops = subgraph.distances([source := min(pending)], [[0.0], [0.0]])
        pending.remove(source)
        shortcuts += [
            (*subgraph.nodes[[source, target]], lengths[target], hops[target])
            for target in lengths
            if target in pending
        ]
    edges = links.select(["a", "b", *_COSTS, "near"])
    shortcut_rows = [
        dict(zip(edges.column_names, (*shortcut, links["near"][0].as_py())))
        for shortcut in shortcuts
    ]
    return pa.concat_tables(
        [
            edges.filter(~can_contract[component[subgraph.ends[0]]]),
            pa.Table.from_pylist(shortcut_rows, edges.schema),
        ]
    )


class _PartitionedGraph:
    """An edge-partitioned graph. ``gates`` holds each partition's boundary nodes: its sources and shared nodes."""

    def __init__(self, links: Staged, sources: DataFrame):
        limits = Limits(sources.sparkSession)
        self.count = -(-links.rows // limits.task_rows)
        self._tasks = max(min(self.count, 4 * limits.partitions), 1)
        partition_expr = f"int((pos - 1) DIV {limits.task_rows}) AS part"
        self.links = numbered(links, ["near"]).selectExpr(
            "a", "b", *_COSTS, "pos AS near", partition_expr
        )
        node_partitions = self.links.selectExpr(
            "explode(array(a, b)) AS node", "part"
        ).distinct()
        boundary_nodes = (
            node_partitions.select("node")
            .union(sources.select("node"))
            .groupBy("node")
            .count()
            .filter("count > 1")
        )
        self.gates = stage_as_table(
            node_partitions.join(boundary_nodes, "node", "semi")
        ).frame

    def each(
        self, links: DataFrame, nodes: DataFrame, step: Callable, schema: str
    ) -> DataFrame:
        links, nodes = (
            df.repartitionById(self._tasks, "part").groupBy("part")
            for df in (links, nodes)
        )
        return links.cogroup(nodes).applyInArrow(step, schema)

    def spread(self, labels: DataFrame) -> DataFrame:
        """Propagate distance labels from the given boundary nodes within their partitions."""
        seeds = stage_as_table(self.gates.join(labels.select("node", *_COSTS), "node"))
        active_edges = join_lookup(
            self.links,
            seeds.narrowed(seeds.frame.select("part").distinct()),
            ["part"],
            "semi",
        )
        return self.each(active_edges, seeds.frame, _propagate_costs, _LABELS_SCHEMA)

    def relaxed(self, sources: DataFrame) -> DataFrame:
        """Return the converged distance labels of the boundary nodes.

        Each iteration processes only the partitions with an improved boundary node.
        """
        min_costs = exprs(*(f"min({cost}) AS {cost}" for cost in _COSTS))
        has_improved = " OR ".join(
            f"min({cost}) < min(IF(is_offer, {INFINITY}, {cost}))" for cost in _COSTS
        )
        labels = frontier = sources.join(self.gates, "node", "semi")
        while True:
            candidates = (
                self.spread(frontier)
                .join(self.gates, "node", "semi")
                .selectExpr("*", "true AS is_offer")
            )
            by_node = candidates.union(
                labels.selectExpr("node", *_COSTS, "false")
            ).groupBy("node")
            merged = stage_as_table(
                by_node.agg(*min_costs, *exprs(f"{has_improved} AS is_new")),
                news="count_if(is_new)",
            )
            labels = merged.frame
            frontier = merged.frame.filter("is_new")
            if not merged.measures["news"]:
                return labels


def _labels(
    links: Staged, sources: DataFrame, allow_contraction: bool = True
) -> DataFrame:
    graph = _PartitionedGraph(links, sources)
    if graph.count <= 1:
        boundary_labels = sources
    elif allow_contraction:
        contracted = stage_as_table(
            graph.each(graph.links, graph.gates, _build_shortcuts, _LINKS_SCHEMA)
        )
        boundary_labels = _labels(
            contracted,
            sources,
            contracted.rows <= _LEVEL_REDUCTION_THRESHOLD * links.rows,
        )
    else:
        boundary_labels = graph.relaxed(sources)
    labels = graph.spread(boundary_labels).union(sources)
    return labels.groupBy("node").agg(
        *exprs(*(f"min({cost}) AS {cost}" for cost in _COSTS))
    )


def shortest_paths(links: DataFrame, sources: DataFrame) -> DataFrame:
    """For each reachable ``node``, return the shortest ``path_length`` and the minimum hop count
    ``min_links`` from any source. The two are minimised independently.

    Node ids are integers. ``links`` holds undirected edges between ``a`` and ``b``, with a non-negative
    ``length`` and a sort key ``near`` that keeps neighbouring edges together.
    """
    weighted_edges = stage_as_table(
        links.selectExpr("a", "b", "length", "1D AS hops", "near")
    )
    labels = _labels(
        weighted_edges,
        checkpoint(sources.selectExpr("node", "0D AS length", "0D AS hops")),
    )
    return labels.selectExpr(
        "node", "length AS path_length", "bigint(hops) AS min_links"
    )


def _anchor_point_sql() -> str:
    """Build SQL for an anchor point in a box that is shared by its near-duplicates. The grid is offset
    from round numbers because the bounds of near-duplicates tend to scatter around them.
    """
    coords = []
    for low, high in zip(BOX[:2], BOX[2:]):
        grid_size = power_of_two_below(f"({high} - {low}) * 0.7D")
        snapped = f"(ceil({low} / {grid_size} - 0.382D) + 0.382D) * {grid_size}"
        coords.append(f"IF({snapped} BETWEEN {low} AND {high}, {snapped}, {low})")
    return f"struct({comma_separated(coords)})"


def touch_links(nodes: DataFrame, sources: DataFrame) -> DataFrame:
    """Return pairs of intersecting boxes, including all pairs needed for shortest paths from ``sources``.
    Input rows have a ``node`` and a box. Output columns are prefixed with ``a_`` and ``b_``.

    Boxes that share an anchor point form a clique, and an indirect path is never shorter than a direct
    edge. Edges within a clique are therefore needed only from a source, or from a box with a neighbour
    that does not intersect every box in the clique.
    """
    anchored = nodes.selectExpr("*", f"{_anchor_point_sql()} AS pile")
    core_box = prefix_columns("core_", BOX)
    intersection_exprs = (
        f"{agg_func}({bound}) AS {name}"
        for agg_func, bound, name in zip(("max", "max", "min", "min"), BOX, core_box)
    )
    cliques = anchored.groupBy("pile").agg(
        *exprs("min(node) AS owner", *intersection_exprs, "count(*) AS size")
    )
    cliques = stage(cliques.filter(f"size > {_CLUSTER_SIZE_THRESHOLD}").drop("size"))
    with_owner = (
        checkpoint(join_lookup(anchored, cliques, ["pile"], "left").drop("pile"))
        if cliques.rows
        else nodes
    )
    with_owner = with_owner.withColumn(
        "owner", coalesce("owner", "node") if cliques.rows else col("node")
    )
    a, b = (
        with_owner.toDF(*prefix_columns(prefix, with_owner.columns))
        for prefix in ("a_", "b_")
    )
    inter_clique_edges = box_candidates(
        a, _A_BOX, b, _B_BOX, ascending=("a_owner", "b_owner")
    ).filter(boxes_intersect(_A_BOX, _B_BOX))
    if not cliques.rows:
        return inter_clique_edges

    inter_clique_edges = checkpoint(inter_clique_edges)
    bidirectional_edges = inter_clique_edges.union(
        inter_clique_edges.select(*b.columns, *a.columns)
    )
    entry_nodes = bidirectional_edges.filter(
        f"NOT {boxes_intersect(prefix_columns('a_', core_box), _B_BOX)}"
    ).select(*a.columns)
    entry_nodes = entry_nodes.unionByName(
        a.join(sources.toDF("a_node"), "a_node", "semi").dropna()
    ).distinct()
    intra_clique_edges = join_lookup(
        b.dropna(), entry_nodes.selectExpr("*", "a_owner AS b_owner"), ["b_owner"]
    )
    return inter_clique_edges.unionByName(intra_clique_edges.filter("a_node != b_node"))


def paths_through_boxes(boxes: DataFrame) -> DataFrame:
    """Return each distinct box with its merged shape and its shortest-path costs from that shape's source.

    The source is the shape's first box in coordinate order. Boxes that share any point are connected by
    an edge weighted by the distance between their centres. ``path_length`` is the minimum total edge
    length, and ``min_links`` is the minimum hop count.
    """
    grouped = merged_groups(boxes.select(*BOX).distinct())
    nodes = checkpoint(grouped.selectExpr("*", "monotonically_increasing_id() AS node"))
    first_per_group = nodes.groupBy(*GROUP).agg(
        *exprs(f"min_by(node, struct({comma_separated(BOX)})) AS node")
    )
    sources = checkpoint(first_per_group.select("node"))
    centre_a, centre_b = (
        [f"({low} + {high}) / 2" for low, high in zip(box[:2], box[2:])]
        for box in (_A_BOX, _B_BOX)
    )
    contact_exprs = "greatest(a_xmin, b_xmin) AS x", "greatest(a_ymin, b_ymin) AS y"
    group_exprs = (f"a_{name} AS {name}" for name in GROUP)
    edge_exprs = (
        "a_node AS a",
        "b_node AS b",
        f"{distance(centre_a, centre_b)} AS length",
    )
    edges = stage(
        touch_links(nodes, sources).selectExpr(
            *group_exprs, *contact_exprs, *edge_exprs
        )
    )
    tiled = Tiling(edges, GROUP, Limits(boxes.sparkSession).task_rows // 4).place(
        edges.frame, POINT * 2
    )
    path_costs = shortest_paths(
        tiled.selectExpr(
            "*", f"struct(tile, {comma_separated([*GROUP, *POINT])}) AS near"
        ),
        sources,
    )
    return nodes.join(path_costs, "node").drop("node")
