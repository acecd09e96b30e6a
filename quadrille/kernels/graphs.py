"""Graph algorithms on the edges held by a single task. Node ids start at 0."""

import numpy as np


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node id in its connected component."""
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        src, dst = root[src], root[dst]
        src, dst = src[src != dst], dst[src != dst]
    return root


def minimum_spanning_forest_mask(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return a mask of the minimum spanning forest (Boruvka). Edges must be sorted by ascending weight."""
    in_forest = np.zeros(len(src), bool)
    while len(cross_edges := np.flatnonzero(src != dst)):
        min_edge = np.full(num_nodes, len(src))
        for endpoint in (src, dst):
            np.minimum.at(min_edge, endpoint[cross_edges], cross_edges)
        selected = min_edge[min_edge < len(src)]
        in_forest[selected] = True
        root = label_components(num_nodes, src[selected], dst[selected])
        src, dst = root[src], root[dst]
    return in_forest


def find_cycle_segments(
    num_nodes: int, node: np.ndarray, successor: np.ndarray, length: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of each node's segment and the node's distance from that start.

    The edges ``node -> successor`` belong to cycles. A segment starts where a cycle enters
    the given nodes, and at the smallest node of each connected component.
    """
    is_local = np.zeros(num_nodes, bool)
    is_local[node] = True
    internal = is_local[successor]
    internal &= (
        label_components(num_nodes, node[internal], successor[internal])[successor]
        != successor
    )
    start = np.arange(num_nodes)
    distance = np.zeros(num_nodes, np.int64)
    start[successor[internal]], distance[successor[internal]] = (
        node[internal],
        length[internal],
    )
    while not np.array_equal(ancestor := start[start], start):
        start, distance = ancestor, distance + distance[start]
    return start, distance


def _bfs_distances(
    adjacency: list[list[int]], nodes: list[int], start: int
) -> dict[int, int]:
    """Return the hop count from ``start`` to each node reachable within ``nodes``, nearest first."""
    allowed = set(nodes)
    hops = {start: 0}
    queue = [start]
    for node in queue:
        for neighbour in adjacency[node]:
            if neighbour in allowed and neighbour not in hops:
                hops[neighbour] = hops[node] + 1
                queue.append(neighbour)
    return hops


def partition_graph(
    adjacency: list[list[int]], nodes: list[int], num_parts: int
) -> list[list[int]]:
    """Split the nodes into ``num_parts`` balanced partitions with few edges between them.

    Each bisection splits nodes by relative distance to two far-apart nodes. Input order breaks ties.
    """
    if num_parts < 2 or len(nodes) < 2:
        return [nodes]
    dist_a = _bfs_distances(
        adjacency,
        nodes,
        next(reversed(_bfs_distances(adjacency, nodes, nodes[len(nodes) // 2]))),
    )
    dist_b = _bfs_distances(adjacency, nodes, next(reversed(dist_a)))
    ordered = sorted(
        nodes, key=lambda node: dist_a.get(node, len(nodes)) - dist_b.get(node, 0)
    )
    half = num_parts // 2
    cut = len(nodes) * half // num_parts
    return partition_graph(adjacency, ordered[:cut], half) + partition_graph(
        adjacency, ordered[cut:], num_parts - half
    )
