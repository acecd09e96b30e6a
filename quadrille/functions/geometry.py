"""Planar predicates and measurements.

Each function takes column names or SQL expression strings and returns SQL for use in ``where``,
``selectExpr`` or ``expr``. All expressions compile to generated JVM code.
"""

import sys
from collections.abc import Sequence

from quadrille.functions.sql import INFINITY, double

Point = Sequence[str]
Box = Sequence[str]

POINT = ("x", "y")
BOX = ("xmin", "ymin", "xmax", "ymax")
CORNERS = ("x1", "y1", "x2", "y2")


def get_bounds_columns(columns: Sequence[str]) -> tuple[str, ...]:
    """Return the four bounding box column names, treating a point as a zero-size box."""
    if set(BOX) <= set(columns):
        return BOX
    if set(POINT) <= set(columns):
        return POINT * 2
    raise ValueError(f"expected the columns {POINT} or {BOX}, found {list(columns)}")


def all_finite(*values: str) -> str:
    """Test that no value is null, NaN or infinite. The result is never null."""
    return (
        "("
        + " AND ".join(f"{v} IS NOT NULL AND abs({v}) < {INFINITY}" for v in values)
        + ")"
    )


def normalize_corners(corners: Sequence[str] = CORNERS) -> tuple[str, ...]:
    """Convert two opposite corners to min/max bounds. Adding zero normalizes -0.0 to 0.0."""
    x1, y1, x2, y2 = corners
    return (
        f"(least({x1}, {x2}) + 0D)",
        f"(least({y1}, {y2}) + 0D)",
        f"(greatest({x1}, {x2}) + 0D)",
        f"(greatest({y1}, {y2}) + 0D)",
    )


def alias_as_box(bounds: Box) -> list[str]:
    """Return select expressions that alias four bounds to the standard box column names."""
    return [f"{bound} AS {name}" for bound, name in zip(bounds, BOX)]


def has_area(box: Box = BOX) -> str:
    """Test whether the box has positive width and height."""
    xmin, ymin, xmax, ymax = box
    return f"({xmin} < {xmax} AND {ymin} < {ymax})"


def area(box: Box = BOX) -> str:
    """Return the area of the box."""
    xmin, ymin, xmax, ymax = box
    return f"(({xmax} - {xmin}) * ({ymax} - {ymin}))"


def point_in_box(point: Point = POINT, box: Box = BOX, *, border: bool = False) -> str:
    """Test whether the point is inside the box, including the boundary only if ``border`` is set."""
    (x, y), (xmin, ymin, xmax, ymax) = point, box
    op = "<=" if border else "<"
    return (
        f"({xmin} {op} {x} AND {x} {op} {xmax} AND {ymin} {op} {y} AND {y} {op} {ymax})"
    )


def boxes_intersect(a: Box, b: Box) -> str:
    """Test whether the boxes intersect, including touching at an edge or corner."""
    return f"({a[0]} <= {b[2]} AND {b[0]} <= {a[2]} AND {a[1]} <= {b[3]} AND {b[1]} <= {a[3]})"


def within(inner: Box, outer: Box) -> str:
    """Test whether the inner box is contained in the outer box, boundary included."""
    return f"({point_in_box(inner[:2], outer, border=True)} AND {point_in_box(inner[2:], outer, border=True)})"


def intersection(a: Box, b: Box) -> tuple[str, ...]:
    """Return the bounds of the intersection of two boxes, assuming they intersect."""
    funcs = ("greatest", "greatest", "least", "least")
    return tuple(
        f"{func}({a_bound}, {b_bound})" for func, a_bound, b_bound in zip(funcs, a, b)
    )


def distance(a: Point, b: Point) -> str:
    """Return the Euclidean distance between two points."""
    dx = f"({a[0]} - {b[0]})"
    dy = f"({a[1]} - {b[1]})"
    return f"sqrt({dx} * {dx} + {dy} * {dy})"


def buffered_bounds(box: Box, radius: str) -> tuple[str, ...]:
    """Return finite bounds covering all points whose computed distance to the box is at most ``radius``.

    The buffer is padded to allow for rounding error and for squared terms that underflow to zero.
    """
    padded_radius = f"({radius} * 1.000000001D + 1e-150D)"
    max_double = double(sys.float_info.max)
    lower = [f"greatest({bound} - {padded_radius}, -{max_double})" for bound in box[:2]]
    upper = [f"least({bound} + {padded_radius}, {max_double})" for bound in box[2:]]
    return (*lower, *upper)


def precedes(a: Point, b: Point) -> str:
    """Test whether ``a`` sorts before ``b`` in lexicographic (x, y) order."""
    return f"({a[0]} < {b[0]} OR {a[0]} = {b[0]} AND {a[1]} < {b[1]})"


def cross(a: Point, b: Point, p: Point) -> str:
    """Return twice the signed area of the triangle a, b, p: positive if p is left of the line a-b."""
    return f"(({b[0]} - {a[0]}) * ({p[1]} - {a[1]}) - ({b[1]} - {a[1]}) * ({p[0]} - {a[0]}))"


def side(a: Point, b: Point, p: Point) -> str:
    """Return the orientation of p relative to the line from a to b: 1 if left, -1 if right, else 0."""
    return f"int(nanvl(signum({cross(a, b, p)}), 0D))"


def floor_to(value: str, step: str) -> str:
    """Round ``value`` down to a multiple of ``step`` (a power of two). Safe at any magnitude."""
    quotient = f"({value} / {step})"
    return f"IF(abs({quotient}) < {double(2**52)}, floor({quotient}) * {step}, {value})"


def power_of_two_below(value: str) -> str:
    """Return a power of two between ``value / 2`` and ``value``, or null if ``value`` is not positive."""
    return f"pow(2D, least(floor(log2({value})), 1023))"
