"""Spatial joins between points and boxes, and common aggregations of their matches."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from quadrille.functions.geometry import (
    BOX,
    POINT,
    Point,
    distance,
    get_bounds_columns,
    has_area,
    point_in_box,
    intersection,
    buffered_bounds,
    boxes_intersect,
    within,
)
from quadrille.functions.sql import double, exprs, prefix_columns
from quadrille.kernels.cover import ALL_QUADRANTS, NE, NW, SE, SW
from quadrille.operators.union import ANCHOR, dissolve, pinned
from quadrille.plans.grid import box_candidates, point_candidates
from quadrille.plans.numbering import with_group_row_number
from quadrille.plans.skew import join_lookup
from quadrille.plans.staging import checkpoint, stage

OTHER_BOX = prefix_columns("other_", BOX)

_BOX_COUNT_THRESHOLD = 256
_CLUSTER_SIZE_THRESHOLD = 32
_CLUSTER_COLUMNS = dict(zip(ANCHOR, prefix_columns("_pile_", POINT)))


def join_points(
    points: DataFrame, boxes: DataFrame, *, on: Sequence[str] = (), border: bool = False
) -> DataFrame:
    """Join each point to the boxes that contain it, keeping the columns of both.

    A point on a box's boundary only matches if ``border`` is set. ``on`` lists additional
    equi-join keys. ``points`` may be a streaming DataFrame. Both sides may be read more than
    once, so checkpoint any input that is expensive to compute or nondeterministic.
    """
    boxes = boxes if border else boxes.filter(has_area())
    return point_candidates(points, POINT, boxes, BOX, on).filter(
        point_in_box(border=border)
    )


def join_boxes(
    boxes: DataFrame, others: DataFrame, *, on: Sequence[str] = ()
) -> DataFrame:
    """Join boxes that touch or overlap, prefixing the bounds of ``others`` with ``other_``."""
    others = others.withColumnsRenamed(dict(zip(BOX, OTHER_BOX)))
    return box_candidates(boxes, BOX, others, OTHER_BOX, on).filter(
        boxes_intersect(BOX, OTHER_BOX)
    )


def join_boxes_within(boxes: DataFrame, others: DataFrame) -> DataFrame:
    """Like ``join_boxes``, but only return pairs where the first box is contained in the second."""
    others = others.withColumnsRenamed(dict(zip(BOX, OTHER_BOX)))
    return point_candidates(boxes, BOX[:2], others, OTHER_BOX).filter(
        within(BOX, OTHER_BOX)
    )


def join_windows(shapes: DataFrame, windows: DataFrame) -> DataFrame:
    """Dispatch to ``join_boxes`` or ``join_points`` based on the columns of ``shapes``."""
    join_fn = join_boxes if get_bounds_columns(shapes.columns) == BOX else join_points
    return join_fn(shapes, windows)


def join_within_distance(
    points: DataFrame,
    centres: DataFrame,
    centre_columns: Point,
    radius: float | str,
    *,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join each point to the centres at most ``radius`` away, adding their distance as ``dist``.

    ``centre_columns`` names the coordinate columns of ``centres``. ``radius`` is a number or the
    name of a column of ``centres``.
    """
    radius = radius if isinstance(radius, str) else double(radius)
    return (
        point_candidates(
            points,
            POINT,
            centres,
            buffered_bounds((*centre_columns, *centre_columns), radius),
            on,
        )
        .selectExpr("*", f"{distance(POINT, centre_columns)} AS dist")
        .filter(f"dist <= {radius}")
    )


def collect_id_lists(
    matches: DataFrame, keys: Sequence[str], id_column: str, output_column: str = "ids"
) -> DataFrame:
    """Return ``n_matches`` and the matching ids per key, in ascending order and keeping duplicates.

    Each task partially aggregates its ids before the shuffle. A key's list is a single value, so
    it must fit in one row (2 GB); ``collect_id_chunks`` has no such limit.
    """
    id_lists = matches.groupBy(*keys).agg(
        *exprs(f"sort_array(collect_list({id_column})) AS {output_column}")
    )
    return id_lists.selectExpr(
        *keys, f"bigint(size({output_column})) AS n_matches", output_column
    )


def collect_id_chunks(
    matches: DataFrame, keys: Sequence[str], id_column: str, chunk_size: int
) -> DataFrame:
    """Like ``collect_id_lists``, but return rows of up to ``chunk_size`` ids, numbered by ``part`` from 0."""
    ranked = with_group_row_number(matches.select(*keys, id_column), keys, [id_column])
    return collect_id_lists(
        ranked.selectExpr("*", f"(pos - 1) DIV {chunk_size} AS part"),
        [*keys, "part"],
        id_column,
    )


def points_on_union(
    points: DataFrame, boxes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each distinct row of ``points`` with the keys whose union of boxes covers it.

    ``is_interior`` is true if all four quadrants around the point are covered, which includes
    points on internal edges between adjacent boxes.
    """
    east = "x < xmax"
    north = "y < ymax"
    west = "x > xmin"
    south = "y > ymin"
    quadrant_conditions = {
        NE: (north, east),
        NW: (north, west),
        SW: (south, west),
        SE: (south, east),
    }
    quadrant_mask = " + ".join(
        f"IF({a} AND {b}, {bit}, 0)" for bit, (a, b) in quadrant_conditions.items()
    )
    return (
        join_points(points, checkpoint(dissolve(boxes, keys)), border=True)
        .groupBy(*keys, *points.columns)
        .agg(*exprs(f"bit_or({quadrant_mask}) = {ALL_QUADRANTS} AS is_interior"))
    )


def _contacts(points: DataFrame, boxes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the points covered by each key's boxes, with ``is_interior`` set if strictly inside.

    The result may contain duplicates. Large clusters of near-duplicate boxes are dissolved first,
    so a point matches each only once. A cluster's boxes share interior points, so any point
    strictly inside their union is also strictly inside one of them.
    """
    distinct_boxes = pinned(boxes.select(*keys, *BOX).distinct())
    cluster_keys = [*keys, *ANCHOR]
    large_clusters = stage(
        distinct_boxes.filter(has_area())
        .groupBy(*cluster_keys)
        .count()
        .filter(f"count > {_CLUSTER_SIZE_THRESHOLD}")
    )
    match_dfs = []
    if large_clusters.rows:
        with_counts = join_lookup(distinct_boxes, large_clusters, cluster_keys, "left")
        is_clustered = f"count IS NOT NULL AND {has_area()}"
        clustered_boxes = with_counts.filter(is_clustered).withColumnsRenamed(
            _CLUSTER_COLUMNS
        )
        match_dfs.append(
            points_on_union(
                points, clustered_boxes, [*keys, *_CLUSTER_COLUMNS.values()]
            )
        )
        distinct_boxes = with_counts.filter(f"NOT ({is_clustered})")
    direct_matches = join_points(
        points, distinct_boxes.select(*keys, *BOX), border=True
    )
    match_dfs.append(direct_matches.selectExpr("*", f"{point_in_box()} AS is_interior"))
    return reduce(
        DataFrame.union,
        (df.select(*keys, *points.columns, "is_interior") for df in match_dfs),
    )


def points_per_key(points: DataFrame, boxes: DataFrame, key: str) -> DataFrame:
    """Return each distinct row of ``points`` once per ``key`` with a box that strictly contains it."""
    return (
        _contacts(points, boxes, [key])
        .filter("is_interior")
        .drop("is_interior")
        .distinct()
    )


def window_summary(
    points: DataFrame, windows: DataFrame, key: str, member_column: str
) -> DataFrame:
    """For each window ``key``, count its windows, the points in any of them, and their distinct
    ``member_column`` values. Keys without points are included."""
    point_counts = checkpoint(points.groupBy(*POINT, member_column).count())
    matches_by_key = points_per_key(point_counts, windows, key).groupBy(key)
    matches_by_key = matches_by_key.agg(
        *exprs(
            "sum(count) AS n_points", f"count(DISTINCT {member_column}) AS n_members"
        )
    )
    return (
        windows.groupBy(key)
        .agg(*exprs("count(*) AS n_windows"))
        .join(matches_by_key, key, "left")
        .fillna(0)
    )


def unmatched_points(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return the points not strictly inside any box; ``on_border`` flags those on a box's boundary."""
    covered_points = (
        _contacts(checkpoint(points.select(*POINT).distinct()), boxes, [])
        .groupBy(*POINT)
        .agg(*exprs("bool_or(is_interior) AS _matched"))
    )
    return (
        join_lookup(points, covered_points, POINT, "left")
        .filter("_matched IS NOT TRUE")
        .selectExpr(*points.columns, "_matched IS NOT NULL AS on_border")
    )


def touching_pairs(boxes: DataFrame, id_column: str) -> DataFrame:
    """Return the id pairs (``id_a < id_b``) whose boxes intersect, with their highest-dimensional
    ``contact``: 'overlap', 'edge' or 'corner'.

    Only the region that an id covers matters, so ids with many boxes are dissolved first.
    Otherwise their boxes would all match each other in the self-join.
    """
    distinct_boxes = checkpoint(boxes.select(id_column, *BOX).distinct())
    skewed_ids = stage(
        distinct_boxes.groupBy(id_column)
        .count()
        .filter(f"count > {_BOX_COUNT_THRESHOLD}")
    )
    if skewed_ids.rows:
        with_counts = join_lookup(distinct_boxes, skewed_ids, [id_column], "left")
        should_dissolve = f"count IS NOT NULL AND {has_area()}"
        dissolved_boxes = dissolve(with_counts.filter(should_dissolve), [id_column])
        distinct_boxes = checkpoint(
            dissolved_boxes.unionByName(
                with_counts.filter(f"NOT ({should_dissolve})").drop("count")
            )
        )
    boxes_a, boxes_b = (
        distinct_boxes.withColumnRenamed(id_column, name) for name in ("id_a", "id_b")
    )
    xmin, ymin, xmax, ymax = intersection(BOX, OTHER_BOX)
    contact_dimension = f"max(int({xmin} < {xmax}) + int({ymin} < {ymax}))"
    return (
        join_boxes(boxes_a, boxes_b)
        .filter("id_a < id_b")
        .groupBy("id_a", "id_b")
        .agg(
            *exprs(
                f"array('corner', 'edge', 'overlap')[{contact_dimension}] AS contact"
            )
        )
    )
