"""Near-duplicate detection for embeddings, using connected components of a cosine similarity graph.

Each vector is list-decoded to the spherical-cap filters it passes, and the nearest filter defines
its cell. Candidates are generated by joining cells on their members' filters, so a large cluster of
duplicates contributes only a few cells and the join carries no vectors. Only vectors that have a
candidate are then grouped into bounding balls around their cell's centroid. The triangle inequality
resolves a pair of balls in one step if all or none of their vector pairs are linked; the remaining
pairs are verified tile by tile. Links (edges) are counted without materialising the full edge list.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quadrille.functions.sql import double, exprs
from quadrille.kernels.columns import (
    run_start_mask,
    run_start_indices,
    rebatch_by_group,
)
from quadrille.kernels.graphs import label_components
from quadrille.llm.batches import Columns, to_list_array, map_batches, column_to_numpy
from quadrille.llm.cap_filters import CapFilters
from quadrille.llm.vectors import to_dense_matrix, normalize_rows, rescale_rows
from quadrille.operators.graph import connected_components, relabel_nodes
from quadrille.plans.limits import Limits
from quadrille.plans.skew import join_lookup
from quadrille.plans.staging import Staged, stage, stage_as_table

_KEY = "named_struct('vec_id', bigint(vec_id), 'digest', xxhash64(embedding))"
_KEY_TYPE = "struct<vec_id: bigint, digest: bigint>"
_DECODE_BATCH_SIZE = 1024
_TILE_VECTORS = 512
# Vector components a ball may hold per row of the task row limit. Balls are also capped at the average partition size.
_COMPONENTS_PER_TASK_ROW = 8
# Angular bounds within this tolerance of the threshold fall back to exact cosine comparison.
_ANGLE_TOLERANCE = 1e-5


def _assign_cells(vectors: DataFrame, filters: CapFilters) -> DataFrame:
    """Return each row's ``key``, ``filters`` and ``cell``. A vector that cannot be normalised gets a
    null cell, and one that passes no filter shares a cell with its exact duplicates."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, batch.num_rows, _DECODE_BATCH_SIZE):
                block = batch.slice(start, _DECODE_BATCH_SIZE)
                unit_vectors = normalize_rows(
                    to_dense_matrix(block["embedding"], filters.width)
                )
                row_indices, filter_ids = filters.passed(unit_vectors)
                yield {
                    "key": block["key"],
                    "filters": to_list_array(
                        filter_ids, row_indices, len(unit_vectors)
                    ),
                    "is_usable": unit_vectors.any(axis=1),
                }

    decoded = map_batches(
        vectors, decode, f"key {_KEY_TYPE}, filters array<bigint>, is_usable boolean"
    )
    cell_expr = "IF(is_usable, coalesce(get(filters, 0), key.digest), NULL) AS cell"
    return stage_as_table(decoded.selectExpr("key", "filters", cell_expr)).frame


def _find_candidate_cell_pairs(decoded: DataFrame) -> DataFrame:
    """Return the cell pairs (``cell < other``) whose members have at least one filter in common."""
    postings = decoded.selectExpr("explode(filters) AS filter", "cell")
    shared_filters = (
        postings.groupBy("filter").count().filter("count > 1").select("filter")
    )
    cells = stage_as_table(
        join_lookup(
            postings, stage_as_table(shared_filters), ["filter"], "left_semi"
        ).distinct()
    )
    other_cells = cells.narrowed(cells.frame.toDF("filter", "other"))
    return (
        join_lookup(cells.frame, other_cells, ["filter"])
        .filter("cell < other")
        .select("cell", "other")
        .distinct()
    )


def _mean_directions_and_angles(
    unit_vectors: np.ndarray, group: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the float32 mean direction of each contiguous group, and each row's angle to its group's mean."""
    starts = np.flatnonzero(run_start_mask(group))
    means = normalize_rows(np.add.reduceat(unit_vectors, starts))
    centroids = np.where(
        means.any(axis=1, keepdims=True), means, unit_vectors[starts]
    ).astype(np.float32)
    cosines = np.einsum(
        "ij,ij->i", unit_vectors, normalize_rows(centroids.astype(float))[group]
    )
    return centroids, np.arccos(np.clip(cosines, -1, 1))


def _build_tiles(
    members: DataFrame, rows_per_ball: int, outlier_angle: float
) -> DataFrame:
    """Pack the members into tiles, each carrying the statistics of its ``ball``.

    A ``ball`` and a ``tile`` are identified by their first node. Each shard of a cell (``share``) is
    split into one ball for the vectors within ``outlier_angle`` of its centroid and one for the rest,
    so that a few outliers do not inflate the radius of a dense cluster.
    """
    rows_per_tile = min(_TILE_VECTORS, rows_per_ball)

    def pack_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for table, group in rebatch_by_group(batches, ["cell", "share"], rows_per_ball):
            unit_vectors = normalize_rows(
                to_dense_matrix(table["embedding"].combine_chunks())
            )
            is_outlier = (
                _mean_directions_and_angles(unit_vectors, group)[1] > outlier_angle
            )
            order = np.lexsort((is_outlier, group))
            ball_indices = (
                np.cumsum(run_start_mask(group[order], is_outlier[order])) - 1
            )
            centroids, angles = _mean_directions_and_angles(
                unit_vectors[order], ball_indices
            )
            is_tile_start = (
                np.arange(len(ball_indices)) - run_start_indices(ball_indices)
            ) % rows_per_tile == 0
            tile_indices, tile_starts = np.cumsum(is_tile_start) - 1, np.flatnonzero(
                is_tile_start
            )
            rows = table.take(order).combine_chunks().to_batches()[0]
            yield {
                "cell": rows["cell"].take(tile_starts),
                "ball": rows["node"].take(run_start_indices(ball_indices)[tile_starts]),
                "tile": rows["node"].take(tile_starts),
                "size": np.bincount(ball_indices)[ball_indices[tile_starts]],
                "radius": np.maximum.reduceat(
                    angles, np.flatnonzero(run_start_mask(ball_indices))
                )[ball_indices[tile_starts]],
                "centre": list(centroids[ball_indices[tile_starts]]),
                **{
                    f"{name}s": to_list_array(
                        rows[name], tile_indices, len(tile_starts)
                    )
                    for name in ("node", "vec_id", "embedding")
                },
            }

    partitioned = members.repartition("cell", "share").sortWithinPartitions(
        "cell", "share"
    )
    metadata_schema = "cell bigint, ball bigint, tile bigint, size bigint, radius double, centre array<float>"
    payload_schema = f"nodes array<bigint>, vec_ids array<bigint>, embeddings array<{dict(members.dtypes)['embedding']}>"
    tiles = map_batches(
        partitioned.selectExpr("*", "monotonically_increasing_id() AS node"),
        pack_tiles,
        f"{metadata_schema}, {payload_schema}",
    )
    return stage_as_table(tiles).frame


def _find_ball_pairs(
    cell_pairs: DataFrame, tiles: DataFrame, max_angle: float
) -> Staged:
    """Return the ball pairs (``a``, ``b``) in candidate cells that may contain a link, including
    self-pairs. ``is_whole`` flags the pairs whose vectors are all guaranteed to be linked.
    """
    balls = stage_as_table(
        tiles.filter("tile = ball").selectExpr(
            "cell", "struct(ball, size, radius, centre) AS a"
        )
    )
    other_balls = balls.narrowed(balls.frame.toDF("other", "b"))
    chord_expr = "sqrt(aggregate(zip_with(a.centre, b.centre, (p, q) -> nvl(p, 0D) - nvl(q, 0D)), 0D, (s, d) -> s + d * d))"
    margin_expr = f"(a.radius + b.radius + {double(_ANGLE_TOLERANCE)})"
    pairs = (
        join_lookup(join_lookup(cell_pairs, balls, ["cell"]), other_balls, ["other"])
        .filter("cell < other OR a.ball < b.ball OR a.ball = b.ball AND a.size > 1")
        .selectExpr("*", f"2 * asin(least({chord_expr} / 2, 1D)) AS apart")
        .filter(f"apart - {margin_expr} <= {double(max_angle)}")
    )
    size_exprs = "a.size AS size_a", "b.size AS size_b"
    classified_pairs = pairs.selectExpr(
        "a.ball AS a",
        "b.ball AS b",
        *size_exprs,
        f"apart + {margin_expr} < {double(max_angle)} AS is_whole",
    )
    return stage_as_table(classified_pairs, doubtful="count_if(NOT is_whole)")


def _expand_fully_linked_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand fully linked ball pairs into rows of ``node``, partial ``n_links`` and a connected node (``reaches``)."""
    partial_counts = pairs.selectExpr(
        "stack(2, a, IF(a = b, -1, size_b), b, size_a) AS (ball, n_links)"
    )
    link_counts = partial_counts.groupBy("ball").agg(*exprs("sum(n_links) AS n_links"))
    member_links = join_lookup(members, link_counts, ["ball"]).selectExpr(
        "node", "n_links", "ball AS reaches"
    )
    return member_links.union(pairs.selectExpr("a", "0L", "b"))


def _verified_links(pairs: DataFrame, tiles: DataFrame, threshold: float) -> DataFrame:
    """Find links by computing cosine similarities for every tile pair of the given ball pairs.

    The output has the same schema as ``_expand_fully_linked_pairs``.
    """

    def verify_tile_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            results = [(np.zeros(0, np.int64),) * 3]
            for left, right in zip(batch["one"], batch["other"]):
                nodes = np.concatenate(
                    [column_to_numpy(side["nodes"].values) for side in (left, right)]
                )
                vectors = rescale_rows(
                    to_dense_matrix(
                        pa.concat_arrays(
                            [side["embeddings"].values for side in (left, right)]
                        )
                    )
                )
                num_left = len(left["nodes"])
                squared_norms = np.square(vectors).sum(axis=1)
                cosines = (
                    vectors[:num_left]
                    @ vectors[num_left:].T
                    / np.sqrt(
                        np.outer(squared_norms[:num_left], squared_norms[num_left:])
                    )
                )
                is_self_pair = nodes[0] == nodes[num_left]
                src, dst = np.nonzero(
                    np.triu(cosines >= threshold, 1)
                    if is_self_pair
                    else cosines >= threshold
                )
                dst = dst if is_self_pair else dst + num_left
                linked_indices, degrees = np.unique(
                    np.append(src, dst), return_counts=True
                )
                results.append(
                    (
                        nodes[linked_indices],
                        degrees,
                        nodes[label_components(len(nodes), src, dst)[linked_indices]],
                    )
                )
            yield dict(
                zip(("node", "n_links", "reaches"), map(np.concatenate, zip(*results)))
            )

    tile_ids = stage(tiles.select("ball", "tile"))
    tile_pairs = pairs.select("a", "b")
    for ball_col in ("a", "b"):
        tile_pairs = join_lookup(
            tile_pairs,
            tile_ids.narrowed(tile_ids.frame.toDF(ball_col, f"tile_{ball_col}")),
            [ball_col],
        )
    tile_pairs = stage(tile_pairs.select("tile_a", "tile_b"))
    required_tiles = tile_pairs.frame.selectExpr(
        "explode(array(tile_a, tile_b)) AS tile"
    ).distinct()
    payloads = stage_as_table(
        join_lookup(tiles, required_tiles, ["tile"], "left_semi").selectExpr(
            "tile", "struct(nodes, embeddings) AS content"
        )
    )
    joined_pairs = tile_pairs.spread("tile_a", "tile_b", effort=_TILE_VECTORS)
    for tile_col, payload_col in (("tile_a", "one"), ("tile_b", "other")):
        joined_pairs = join_lookup(
            joined_pairs,
            payloads.narrowed(payloads.frame.toDF(tile_col, payload_col)),
            [tile_col],
        )
    return map_batches(
        joined_pairs.select("one", "other"),
        verify_tile_pairs,
        "node bigint, n_links bigint, reaches bigint",
    )


def _assign_components(members: DataFrame, links: DataFrame) -> DataFrame:
    """Return each member's ``vec_id``, ``n_links`` and ``component_id``."""
    components = stage(
        connected_components(
            links.selectExpr("node AS a", "reaches AS b").filter("a != b")
        )
    )
    with_link_counts = members.join(
        links.groupBy("node").agg(*exprs("sum(n_links) AS n_links")), "node", "left"
    )
    labelled = stage(
        relabel_nodes(
            with_link_counts.selectExpr("vec_id", "nvl(n_links, 0) AS n_links", "node"),
            components,
            "node",
        )
    )
    component_ids = labelled.frame.groupBy("node").agg(
        *exprs("min(vec_id) AS component_id")
    )
    return join_lookup(labelled.frame, labelled.narrowed(component_ids), ["node"]).drop(
        "node"
    )


def group_similar_vectors(
    embeddings: DataFrame, threshold: float = 0.9, recall: float = 0.99, seed: int = 0
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns each row's ``vec_id``, its number of links to other rows (``n_links``), the minimum id in
    its component (``component_id``), and a ``kept`` flag that is true if the row has that id.

    Two rows are linked only if the cosine similarity of their ``embedding`` values, in double
    precision, is at least ``threshold``. A pair at the threshold is found with probability ``recall``,
    and the probability increases with similarity. Exact duplicates are always found.

    Vectors that are null, empty or zero, or have a null or non-finite component, are never linked.
    Shorter vectors are zero-padded. Duplicate rows link to each other and share the same ``kept`` flag.
    ``component_id`` is null only if every id in the component is null. Other columns are ignored, and
    empty input returns no rows.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("the threshold and the recall must lie between 0 and 1")
    vectors = embeddings.selectExpr(f"{_KEY} AS key", "embedding")
    max_angle = math.acos(threshold)
    num_vectors, width = vectors.selectExpr(
        "count(*)", "coalesce(max(size(embedding)), 0)"
    ).first()
    filters = CapFilters.tuned(num_vectors, width, threshold, recall, seed)
    decoded = _assign_cells(vectors, filters)

    cell_sizes = stage(
        decoded.filter("cell IS NOT NULL").groupBy("cell").count().filter("count > 1")
    )
    cell_pairs = stage(
        _find_candidate_cell_pairs(decoded).union(
            cell_sizes.frame.select("cell", "cell")
        )
    ).frame
    limits = Limits(embeddings.sparkSession)
    rows_per_ball = max(
        min(
            _COMPONENTS_PER_TASK_ROW * limits.task_rows // filters.width,
            num_vectors // limits.partitions,
        ),
        16,
    )
    cells = cell_pairs.selectExpr("explode(array(cell, other)) AS cell").distinct()
    cells_with_sizes = join_lookup(cells, cell_sizes, ["cell"], "left")
    shard_counts = stage(
        cells_with_sizes.selectExpr(
            "cell", f"nvl(count, 1) DIV {rows_per_ball} + 1 AS shares"
        )
    )
    cell_assignments = join_lookup(
        decoded.select("key", "cell"), shard_counts, ["cell"], "left"
    )

    # Salt with the partition id to spread identical rows across shards.
    shard_expr = "pmod(xxhash64(key, spark_partition_id()), shares) AS share"
    candidates = join_lookup(
        vectors, cell_assignments.filter("shares IS NOT NULL").distinct(), ["key"]
    )
    tiles = _build_tiles(
        candidates.selectExpr("cell", shard_expr, "key.vec_id", "embedding"),
        rows_per_ball,
        0.4 * max_angle,
    )
    members = tiles.selectExpr(
        "ball", "inline(arrays_zip(nodes, vec_ids)) AS (node, vec_id)"
    )

    pairs = _find_ball_pairs(cell_pairs, tiles, max_angle)
    links = _expand_fully_linked_pairs(pairs.frame.filter("is_whole"), members)
    if pairs.measures["doubtful"]:
        links = links.union(
            _verified_links(pairs.frame.filter("NOT is_whole"), tiles, threshold)
        )
    singletons = cell_assignments.filter("shares IS NULL").selectExpr(
        "key.vec_id", "0L", "key.vec_id AS component_id"
    )
    return (
        _assign_components(members, stage(links).frame)
        .union(singletons)
        .selectExpr("*", "vec_id <=> component_id AS kept")
    )
