"""Convex hull measures: area, diameter and minimum enclosing shapes.

A vertex is the extreme point for all directions between those of its two edges. Finding the
vertex opposite an edge, as in rotating calipers, is therefore a range join of directions with
angle intervals, and takes time linear in the number of vertices.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from quadrille.functions.exact import with_exact_cross
from quadrille.functions.geometry import POINT, distance
from quadrille.functions.sql import double, exprs, comma_separated
from quadrille.kernels.circles import smallest_circles
from quadrille.kernels.columns import (
    take_with_columns,
    columns_to_matrix,
    rebatch_by_group,
)
from quadrille.operators.hull import NEXT, hull_layers
from quadrille.operators.hull_join import Hulls
from quadrille.plans.limits import Limits
from quadrille.plans.skew import join_lookup
from quadrille.plans.staging import stage

# Much larger than the rounding error of a computed angle, so that all near ties are compared.
_ANGLE_TOLERANCE = 1e-7
_HEADING = "atan2(next_y - y, next_x - x)"
_TIP = ("tip_x", "tip_y")


def hull_sizes(vertices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each hull's ``n_vertices``, ``area``, ``perimeter``, and bounding ``width`` and ``height``."""
    return vertices.groupBy(*keys, "n_vertices").agg(
        *exprs(
            "sum(wedge) AS area",
            f"sum({distance(POINT, NEXT)}) AS perimeter",
            "max(x) - min(x) AS width",
            "max(y) - min(y) AS height",
        )
    )


def hull_layer_sizes(points: DataFrame, keys: Sequence[str], layers: int) -> DataFrame:
    """Return ``hull_sizes`` per key and ``layer``, with the remaining distinct point count as ``n_left``."""
    distinct_counts = points.select(*keys, *POINT).distinct().groupBy(*keys).count()
    cumulative_vertices = (
        f"sum(n_vertices) OVER (PARTITION BY {comma_separated(keys)} ORDER BY layer)"
    )
    return (
        hull_sizes(hull_layers(points, keys, layers), [*keys, "layer"])
        .join(distinct_counts, list(keys))
        .selectExpr("* EXCEPT (count)", f"count - {cumulative_vertices} AS n_left")
    )


def _vertex_heading_ranges(vertices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each vertex as ``tip_x``, ``tip_y``, with the heading range ``low`` to ``high``
    between its incoming and outgoing edges."""
    incoming_heading = "atan2(y - prev_y, x - prev_x)"
    wraparound = (
        f"IF({_HEADING} < {incoming_heading} - 1 OR n_vertices = 1, 2 * pi(), 0)"
    )
    return vertices.selectExpr(
        *keys,
        "n_vertices",
        "x AS tip_x",
        "y AS tip_y",
        f"{incoming_heading} - {double(_ANGLE_TOLERANCE)} AS low",
        f"{_HEADING} + {wraparound} + {double(_ANGLE_TOLERANCE)} AS high",
    )


def _with_support_vertices(hulls: Hulls, *quarter_turns: int) -> DataFrame:
    """Join each edge to the support vertices for its heading rotated by each of ``quarter_turns``."""
    wrap_offsets = (
        "explode(sequence(IF(high >= pi(), -1, 0), IF(low <= -pi(), 1, 0))) AS lap"
    )
    heading_ranges = _vertex_heading_ranges(hulls.vertices, hulls.keys).selectExpr(
        "*", wrap_offsets
    )
    headings = comma_separated(
        f"pmod({_HEADING} + {turns + 2} * pi() / 2, 2 * pi()) - pi()"
        for turns in quarter_turns
    )
    edges = hulls.vertices.selectExpr(
        *hulls.keys,
        "n_vertices",
        "pos",
        *POINT,
        *NEXT,
        f"explode(array({headings})) AS heading",
    )
    return hulls.meeting(
        edges,
        ("heading",) * 2,
        heading_ranges,
        ("(low + 2 * pi() * lap)", "(high + 2 * pi() * lap)"),
    )


def farthest_pairs(hulls: Hulls) -> DataFrame:
    """Return each hull's farthest pair of vertices, ``x1, y1`` and ``x2, y2``, and their ``dist``.

    The lexicographically smaller vertex comes first, and ties are broken by the smallest pair.
    A single vertex is paired with itself.
    """
    support_vertex = "struct(tip_x AS x, tip_y AS y)"
    return (
        _with_support_vertices(hulls, 2)
        .selectExpr(*hulls.keys, *_TIP, "stack(2, x, y, next_x, next_y) AS (x, y)")
        .groupBy(*hulls.keys)
        .agg(
            *exprs(
                f"""min(struct(-{distance(POINT, _TIP)} AS rank, least(struct(x, y), {support_vertex}) AS a,
                               greatest(struct(x, y), {support_vertex}) AS b)) AS best"""
            )
        )
        .selectExpr(*hulls.keys, "best.a.*", "best.b.*", "abs(best.rank)")
        .toDF(*hulls.keys, "x1", "y1", "x2", "y2", "dist")
    )


def farthest_pair(points: DataFrame) -> DataFrame:
    """Return the farthest pair of points as one row, or no rows if all points coincide."""
    hull = Hulls(points)
    return farthest_pairs(hull).filter("dist > 0").drop(*hull.keys)


def hull_spans(hulls: Hulls) -> DataFrame:
    """Return ``hull_sizes`` together with each hull's ``diameter``."""
    diameters = farthest_pairs(hulls).selectExpr(*hulls.keys, "dist AS diameter")
    return hull_sizes(hulls.vertices, hulls.keys).join(diameters, hulls.keys)


def _enclosing_circles(hulls: Hulls) -> DataFrame:
    """Compute the ``radius`` of each hull's minimum enclosing circle.

    A hull too large for one task starts from an evenly spaced sample of its vertices. Each
    iteration adds the farthest vertex outside the circle from each stride, until the circle
    encloses all vertices (after Clarkson, 1995).
    """
    keys = hulls.keys
    stride = f"ceil(n_vertices / {max(Limits(hulls.vertices.sparkSession).task_rows // 8, 1)})"
    vertices = hulls.vertices.selectExpr(*keys, "pos", *POINT, f"{stride} AS stride")
    schema = vertices.selectExpr(
        *keys, "stride", "x AS centre_x", "x AS centre_y", "x AS radius"
    ).schema

    def compute_circles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group_ids in rebatch_by_group(batches, keys):
            starts, x, y, radius = smallest_circles(
                group_ids, *columns_to_matrix(table, POINT)
            )
            circles = take_with_columns(
                table, [*keys, "stride"], starts, centre_x=x, centre_y=y, radius=radius
            )
            yield from circles.to_batches()

    sample = vertices.filter("pos % stride = 0")
    while True:
        partitioned = sample.repartition(*keys).sortWithinPartitions(*keys, "pos")
        circles = stage(
            partitioned.mapInArrow(compute_circles, schema),
            partial="count_if(stride > 1)",
        )
        centre_distance = distance(POINT, ("centre_x", "centre_y"))
        outside_vertices = circles.measures["partial"] and stage(
            join_lookup(vertices.filter("stride > 1"), circles, [*keys, "stride"])
            .filter(f"{centre_distance} > radius * (1 + 1e-11D)")
            .join(sample.select(*keys, "pos"), [*keys, "pos"], "anti")
            .groupBy(*keys, *exprs("pos DIV stride"))
            .agg(
                *exprs(
                    f"max_by(struct(pos, x, y, stride), {centre_distance}) AS vertex"
                )
            )
            .select(*keys, "vertex.*")
        )
        if not (outside_vertices and outside_vertices.rows):
            return circles.frame.select(*keys, "radius")
        sample = sample.union(outside_vertices.frame)


def enclosing_shapes(hulls: Hulls) -> DataFrame:
    """Measure each hull's minimum enclosing strip (``min_width``), rotated rectangle
    (``box_area``) and circle (``circle_radius``).

    The optimal strip and rectangle each have a side collinear with a hull edge.
    """
    dot_product = "(tip_x - x) * (next_x - x) + (tip_y - y) * (next_y - y)"
    edge_length = f"first({distance(POINT, NEXT)})"
    return (
        with_exact_cross(
            _with_support_vertices(hulls, 1, 2, 3), "across", POINT, NEXT, _TIP
        )
        .groupBy(*hulls.keys, "pos")
        .agg(
            *exprs(
                f"try_divide(max(across), {edge_length}) AS width",
                f"try_divide(max({dot_product}) - min({dot_product}), {edge_length}) AS length",
            )
        )
        .groupBy(*hulls.keys)
        .agg(
            *exprs(
                "coalesce(min(width), 0) AS min_width",
                "coalesce(min(width * length), 0) AS box_area",
            )
        )
        .join(
            _enclosing_circles(hulls).withColumnRenamed("radius", "circle_radius"),
            hulls.keys,
        )
    )
