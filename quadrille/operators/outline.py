"""Extract the outline of a union of boxes as edges, nodes, polygon rings and enclosed gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quadrille.functions.geometry import BOX, POINT, has_area
from quadrille.functions.sql import exprs, comma_separated
from quadrille.kernels.cover import NE, NW, SE, SW
from quadrille.operators.graph import cycle_positions
from quadrille.operators.groups import GROUP, merged_groups
from quadrille.operators.join import join_points
from quadrille.operators.union import outline_corners
from quadrille.plans.grid import point_candidates
from quadrille.plans.numbering import with_group_row_number
from quadrille.plans.skew import join_lookup
from quadrille.plans.staging import checkpoint

# Headings are numbered counter-clockwise from east.
_EAST, _NORTH, _WEST, _SOUTH = range(4)
# The quadrants to the left and to the right of each heading.
_ADJACENT_QUADRANTS = {
    _EAST: (NE, SE),
    _NORTH: (NW, NE),
    _WEST: (SW, NW),
    _SOUTH: (SE, SW),
}


def box_corners(boxes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the four corners of each box as ``x``, ``y`` rows."""
    return boxes.selectExpr(
        *keys, "stack(4, xmin, ymin, xmax, ymin, xmax, ymax, xmin, ymax) AS (x, y)"
    )


def outline_edges(corners: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the straight edges connecting the corners produced by ``outline_corners``.

    Each edge runs from ``from_x, from_y`` to ``to_x, to_y`` with the interior on its left. Edges
    alternately start and end along a line, so consecutive endpoints in sort order are paired:
    first within each tile, then across tiles. A tile leaves at most two unpaired endpoints per line.
    """
    stack_args = comma_separated(
        f"{heading}, quadrants & {left} > 0, quadrants & {right} > 0"
        for heading, (left, right) in _ADJACENT_QUADRANTS.items()
    )
    endpoints = (
        corners.selectExpr(
            "*", f"stack(4, {stack_args}) AS (heading, on_left, on_right)"
        )
        .filter("on_left != on_right")
        .selectExpr("*", "heading % 2 AS upright", "IF(heading % 2 = 1, x, y) AS line")
    )

    def pair_endpoints(df: DataFrame, *partition_columns: str) -> DataFrame:
        window = f"(PARTITION BY {comma_separated([*partition_columns, *keys])}, upright, line ORDER BY x, y, heading DESC)"
        endpoint = "struct(x, y, quadrants)"
        other_endpoint = f"IF(heading < {_WEST}, lead({endpoint}) OVER {window}, lag({endpoint}) OVER {window})"
        return df.selectExpr(*endpoints.columns, f"{other_endpoint} AS other")

    within_tiles = checkpoint(
        pair_endpoints(endpoints, "tile").filter("on_left OR other IS NULL")
    )
    across_tiles = pair_endpoints(within_tiles.filter("other IS NULL"), "upright")
    return (
        within_tiles.filter("other IS NOT NULL")
        .union(across_tiles.filter("on_left"))
        .selectExpr(
            *keys,
            "x AS from_x",
            "y AS from_y",
            "other.x AS to_x",
            "other.y AS to_y",
            "heading",
            "bit_count(other.quadrants) = 1 AS ends_convex",
            "tile",
        )
    )


def outline_nodes(boxes: DataFrame) -> DataFrame:
    """Return the corners of the union's outline and the box corners that lie along its edges.

    ``n_covered`` counts the covered quadrants around a node; ``is_corner`` is true for outline corners.
    """
    corners = checkpoint(outline_corners(boxes))
    edges = outline_edges(corners).selectExpr(
        "heading % 2 AS upright",
        "IF(heading % 2 = 1, from_x, from_y) AS line",
        "IF(heading % 2 = 1, least(from_y, to_y), least(from_x, to_x)) AS low",
        "IF(heading % 2 = 1, greatest(from_y, to_y), greatest(from_x, to_x)) AS high",
    )
    input_corners = box_corners(boxes.filter(has_area())).selectExpr(
        *POINT, "stack(2, 0, y, x, 1, x, y) AS (upright, line, along)"
    )
    collinear_nodes = (
        point_candidates(
            input_corners,
            ("along", "0D"),
            edges,
            ("low", "0D", "high", "0D"),
            ("upright", "line"),
        )
        .filter("low < along AND along < high")
        .selectExpr(*POINT, "2 AS n_covered", "false AS is_corner")
        .distinct()
    )
    return collinear_nodes.union(
        corners.selectExpr(*POINT, "bit_count(quadrants)", "true")
    )


def _trace_rings(boxes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each edge with its ring's first edge as ``start`` and its offset from it as ``walked``.

    Where the outline touches itself at a point, a ring continues along the same uncovered region.
    """
    edges = outline_edges(outline_corners(boxes, keys), keys).repartition("tile")
    return cycle_positions(
        edges.sortWithinPartitions("tile", "from_x").selectExpr(
            *keys,
            "struct(from_x AS x, from_y AS y, heading) AS node",
            "struct(to_x AS x, to_y AS y, (heading + IF(ends_convex, 1, 3)) % 4 AS heading) AS successor",
        )
    )


def union_polygons(boxes: DataFrame) -> DataFrame:
    """Return the union as valid polygons with holes, with one row per ring vertex.

    Each polygon has a connected interior and is identified by its minimum vertex in (x, y) order.
    Ring 0 is the exterior ring and runs counter-clockwise; holes run clockwise and are numbered in
    order of their minimum vertex. ``pos`` starts at each ring's minimum vertex.
    """
    grouped = merged_groups(boxes.filter(has_area()).select(*BOX), corners_count=False)
    edges = checkpoint(_trace_rings(grouped, GROUP))
    holes = edges.filter(f"walked = 0 AND start.heading = {_NORTH}").select(
        *GROUP, "start"
    )
    ring_numbers = with_group_row_number(holes, GROUP, ["start"], "ring_no").select(
        "start", "ring_no"
    )
    return join_lookup(edges, ring_numbers, ["start"], "left").selectExpr(
        "group_x AS polygon_x",
        "group_y AS polygon_y",
        "int(coalesce(ring_no, 0)) AS ring_no",
        "int(walked + 1) AS pos",
        "node.x",
        "node.y",
    )


def union_gaps(boxes: DataFrame) -> DataFrame:
    """Return the minimum vertex, extent and area of each uncovered region enclosed by the union.

    Every clockwise ring of the outline bounds a gap. A counter-clockwise ring is an island in the
    innermost clockwise ring that contains it, which is found by ray casting to the left.
    """
    vertical_edges = checkpoint(
        _trace_rings(boxes, ())
        .filter("node.heading % 2 = 1")
        .selectExpr(
            "start", "node.x AS side_x", "node.y AS from_y", "successor.y AS to_y"
        )
    )
    rings = checkpoint(
        vertical_edges.groupBy("start").agg(
            *exprs(
                "min(side_x) AS xmin",
                "min(from_y) AS ymin",
                "max(side_x) AS xmax",
                "max(from_y) AS ymax",
                "abs(sum((side_x - start.x) * (to_y - from_y))) AS area",
            )
        )
    )
    is_gap = f"start.heading = {_NORTH}"
    gaps = rings.filter(is_gap)
    islands = rings.filter(f"NOT {is_gap}").selectExpr("start.x", "start.y", "area")
    candidates = join_points(islands, gaps.drop("area")).drop(*BOX)
    y_bounds = ("0D", "least(from_y, to_y)", "0D", "greatest(from_y, to_y)")
    island_areas = (
        point_candidates(
            candidates, ("0D", "y"), vertical_edges.filter(is_gap), y_bounds, ["start"]
        )
        .filter("side_x < x AND (from_y <= y) != (to_y <= y)")
        .groupBy(*POINT, "area", "start")
        .count()
        .filter("count % 2 = 1")
        .groupBy(*POINT, "area")
        .agg(*exprs("max(start) AS start"))
        .groupBy("start")
        .agg(*exprs("sum(area) AS islands"))
    )
    return gaps.join(island_areas, "start", "left").selectExpr(
        "start.x AS gap_x",
        "start.y AS gap_y",
        "xmax - xmin AS width",
        "ymax - ymin AS height",
        "area - coalesce(islands, 0) AS area",
    )
