"""Spatial joins with convex hulls, using exact predicates.

Candidates are found by bounding box. Each point is then compared only with the edges directly
below and above it, so no task needs a whole hull.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quadrille.functions.exact import with_exact_cross
from quadrille.functions.geometry import BOX, POINT, alias_as_box, within
from quadrille.functions.sql import exprs
from quadrille.operators.hull import (
    NEXT,
    GLOBAL_GROUP_KEYS,
    with_global_group,
    convex_hulls,
)
from quadrille.operators.join import OTHER_BOX, join_boxes, join_points
from quadrille.plans.grid import box_candidates
from quadrille.plans.skew import join_lookup
from quadrille.plans.staging import stage

# Hulls with at most this many vertices use an equi-join and a filter instead of a grid join.
_SMALL_HULL_VERTICES = 64

Interval = tuple[str, str]


class Hulls:
    """Per-key or global convex hulls, staged for reuse in joins."""

    def __init__(self, points: DataFrame, keys: Sequence[str] = ()):
        self.keys = list(keys or GLOBAL_GROUP_KEYS)
        vertices = convex_hulls(
            points if keys else with_global_group(points), self.keys
        )
        self._staged = stage(vertices, most_vertices="max(n_vertices)")
        self.vertices = self._staged.frame

    def meeting(
        self,
        queries: DataFrame,
        query_interval: Interval,
        hull_parts: DataFrame,
        part_interval: Interval,
    ) -> DataFrame:
        """Range-join ``queries`` to the ``hull_parts`` of the same hull whose intervals overlap theirs.

        Both inputs must contain the hull keys and ``n_vertices``. ``hull_parts`` may have at most
        two rows per vertex.
        """
        join_keys = [*self.keys, "n_vertices"]
        is_small = f"n_vertices <= {_SMALL_HULL_VERTICES}"
        candidates = join_lookup(
            queries.filter(is_small),
            self._staged.narrowed(hull_parts.filter(is_small), times=2),
            join_keys,
        )
        if (self._staged.measures["most_vertices"] or 0) > _SMALL_HULL_VERTICES:
            query_box, part_box = (
                (low, "0D", high, "0D") for low, high in (query_interval, part_interval)
            )
            large_hull_candidates = box_candidates(
                queries.filter(f"NOT {is_small}"),
                query_box,
                hull_parts.filter(f"NOT {is_small}"),
                part_box,
                join_keys,
            )
            candidates = candidates.unionByName(large_hull_candidates)
        return candidates.filter(
            f"{query_interval[0]} <= {part_interval[1]} AND {part_interval[0]} <= {query_interval[1]}"
        )

    def boxes(self) -> DataFrame:
        """Return the bounding box of each hull."""
        bounds = alias_as_box(["min(x)", "min(y)", "max(x)", "max(y)"])
        return self.vertices.groupBy(*self.keys, "n_vertices").agg(*exprs(*bounds))

    def sides(self, points: DataFrame) -> DataFrame:
        """Join each point to the edges of its hull that span its x coordinate.

        ``side`` is the point's orientation relative to the edge, positive on the interior side.
        """
        edges = self.vertices.selectExpr(
            *self.keys, "n_vertices", "x AS from_x", "y AS from_y", *NEXT
        )
        x_interval = ("least(from_x, next_x)", "greatest(from_x, next_x)")
        point_edge_pairs = self.meeting(points, ("x", "x"), edges, x_interval)
        return with_exact_cross(
            point_edge_pairs, "side", ("from_x", "from_y"), NEXT, POINT
        )


def points_in_hulls(points: DataFrame, hulls: Hulls) -> DataFrame:
    """Return each distinct row of ``points`` with the keys of the hulls that strictly contain it."""
    candidates = stage(join_points(points, hulls.boxes()).drop(*BOX)).spread(effort=2)
    return (
        hulls.sides(candidates)
        .groupBy(*hulls.keys, *points.columns)
        .agg(*exprs("min(side) AS side"))
        .filter("side > 0")
        .drop("side")
    )


def hull_relations(hulls: Hulls) -> DataFrame:
    """Return the intersecting hull pairs (``key_a < key_b``) with their ``relation``: 'equal',
    'contains', 'within' or 'meets'. The hulls must have a single key column.

    Two convex shapes whose bounding boxes intersect are disjoint if and only if one lies above
    the other at the x coordinate of every vertex in their common x range.
    """
    (key,) = hulls.keys
    boxes = hulls.boxes()
    candidate_pairs = stage(
        join_boxes(boxes.toDF("key_a", "n_a", *BOX), boxes.toDF("key_b", "n_b", *BOX))
        .filter("key_a < key_b")
        .selectExpr(
            "key_a",
            "key_b",
            f"{within(BOX, OTHER_BOX)} AS may_be_within",
            f"{within(OTHER_BOX, BOX)} AS may_contain",
            f"""stack(2, true, key_a, n_a, n_b, other_xmin, other_xmax, false, key_b, n_b, n_a, xmin, xmax)
                AS (of_a, {key}, n_vertices, n_other, low, high)""",
        )
    ).spread(effort=10)
    vertices = hulls.vertices.select(key, "n_vertices", *POINT)
    probe_vertices = hulls.meeting(
        candidate_pairs, ("low", "high"), vertices, ("x", "x")
    ).selectExpr(
        f"* EXCEPT ({key}, n_vertices, n_other, low, high)",
        f"IF(of_a, key_b, key_a) AS {key}",
        "n_other AS n_vertices",
    )
    above_filter = "IF(of_a, next_x < from_x, next_x > from_x)"
    below_filter = "IF(of_a, next_x > from_x, next_x < from_x)"
    return (
        hulls.sides(probe_vertices)
        .groupBy("key_a", "key_b")
        .agg(
            *exprs(
                f"bool_and(side < 0) FILTER (WHERE {above_filter}) AS above",
                f"bool_and(side < 0) FILTER (WHERE {below_filter}) AS below",
                "bool_and(may_be_within AND (side >= 0 OR NOT of_a)) AS is_within",
                "bool_and(may_contain AND (side >= 0 OR of_a)) AS contains",
            )
        )
        .filter("above IS NOT TRUE AND below IS NOT TRUE")
        .selectExpr(
            "key_a",
            "key_b",
            """CASE WHEN contains AND is_within THEN 'equal' WHEN contains THEN 'contains'
                    WHEN is_within THEN 'within' ELSE 'meets' END AS relation""",
        )
    )
