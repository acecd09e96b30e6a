"""Approximate the convex hull of any number of points with a small convex polygon."""

import math

from pyspark.sql import DataFrame

from quadrille.functions.geometry import Box
from quadrille.functions.sql import double, exprs
from quadrille.operators.hull import convex_hull

# Fractions of the error budget allocated to the two simplification steps.
_STRIP_SHARE, _ARC_SHARE = 0.08, 0.9
# The bound on an arc's distance from its chord only holds for small turning angles.
_MAX_ERROR = 0.01


def _strip_ends(points: DataFrame, bounds: Box, error: float) -> DataFrame:
    """Return the lowest and highest point in each narrow vertical strip (Bentley et al., CACM 1982)."""
    xmin, _, xmax, _ = bounds
    strip_index = f"floor(try_divide(x / 2 - {xmin} / 2, {xmax} / 2 - {xmin} / 2) / {double(error)})"
    extremes = points.groupBy(*exprs(strip_index)).agg(
        *exprs("array(min(struct(y, x)), max(struct(y, x))) AS ends")
    )
    return extremes.selectExpr("inline(ends)")


def _arc_ends(hull: DataFrame, bounds: Box, step: float) -> DataFrame:
    """Split the hull into arcs that each span ``step`` in ``way``, and return their endpoints.

    ``way`` is the cumulative fraction of a full turn plus the cumulative fraction of the Manhattan
    perimeter. An arc of length s that turns by t lies within s * tan(t / 2) / 2 of its chord,
    giving a worst-case error of about pi / 2 * step**2 times the diameter.
    """
    xmin, ymin, xmax, ymax = (f"{bound} / 8" for bound in bounds)
    x = f"(x / 8 - {xmin})"
    y = f"(y / 8 - {ymin})"
    width = f"({xmax} - {xmin})"
    height = f"({ymax} - {ymin})"
    perimeter_offset = f"""CASE WHEN next_y >= y AND next_x > x THEN {x} + {y}
                      WHEN next_y > y THEN 2 * {width} - {x} + {y}
                      WHEN next_x < x THEN 2 * {width} - {x} + 2 * {height} - {y}
                      ELSE 2 * {width} + {x} + 2 * {height} - {y} END"""
    perimeter_fraction = (
        f"coalesce(try_divide({perimeter_offset}, 2 * ({width} + {height})), 0)"
    )
    turn_fraction = "atan2(next_y - y, next_x - x) / (2 * pi()) + IF(next_y < y, 1, 0)"
    return (
        hull.selectExpr(
            "struct(x, y) AS vertex", f"{perimeter_fraction} + {turn_fraction} AS way"
        )
        .groupBy(*exprs(f"floor(way / {double(step)})"))
        .agg(
            *exprs(
                "array(min(struct(way, vertex)).vertex, max(struct(way, vertex)).vertex) AS ends"
            )
        )
        .selectExpr("inline(ends)")
    )


def approximate_hull(points: DataFrame, error: float) -> DataFrame:
    """Compute an approximate convex hull from a small subset of the points.

    No point lies farther outside it than ``error`` times the diameter of the point set. It has at
    most about 5.3 / sqrt(error) vertices, and the exact hull is never built. The selected vertices
    depend only on the set of points. The input is scanned twice, for its extent and for the
    strips. ``error`` must be positive and at most 0.01.
    """
    if not 0 < error <= _MAX_ERROR:
        raise ValueError(f"the error must be above 0 and at most {_MAX_ERROR}")
    extent = points.agg(*exprs("min(x)", "min(y)", "max(x)", "max(y)")).first()
    bounds = [double(bound or 0) for bound in extent]
    strip_hull = convex_hull(_strip_ends(points, bounds, _STRIP_SHARE * error))
    return convex_hull(
        _arc_ends(strip_hull, bounds, math.sqrt(2 * _ARC_SHARE * error / math.pi))
    )
