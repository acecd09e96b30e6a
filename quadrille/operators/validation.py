"""Validate and normalize raw coordinates into the points and boxes that other operators expect."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quadrille.functions.geometry import (
    CORNERS,
    POINT,
    alias_as_box,
    all_finite,
    has_area,
    normalize_corners,
)
from quadrille.functions.sql import exprs, comma_separated
from quadrille.plans.skew import join_lookup

UNUSABLE_CONDITION = "status IN ('missing', 'non_finite')"


def _filter_finite(
    rows: DataFrame, coordinates: Sequence[str], strict: bool
) -> DataFrame:
    is_finite = all_finite(*coordinates)
    error_expr = f"raise_error('coordinates are not finite: ' || string(struct({comma_separated(coordinates)})))"
    return rows.filter(f"IF({is_finite}, true, {error_expr})" if strict else is_finite)


def usable_points(rows: DataFrame, *, strict: bool = False) -> DataFrame:
    """Keep rows with finite ``x`` and ``y``, normalizing -0.0 to 0.0. If ``strict``, other rows raise an error."""
    columns = [
        f"{name} + 0D AS {name}" if name in POINT else f"`{name}`"
        for name in rows.columns
    ]
    return _filter_finite(rows, POINT, strict).selectExpr(*columns)


def usable_boxes(
    rows: DataFrame, *, with_area: bool = False, strict: bool = False
) -> DataFrame:
    """Keep rows with finite corners ``x1, y1, x2, y2`` and replace the corners with min/max bounds.

    If ``strict``, a non-finite corner raises an error.
    """
    boxes = _filter_finite(rows, CORNERS, strict).selectExpr(
        *(f"`{name}`" for name in rows.columns if name not in CORNERS),
        *alias_as_box(normalize_corners()),
    )
    return boxes.filter(has_area()) if with_area else boxes


def classify_rects(rows: DataFrame, id_column: str) -> DataFrame:
    """Annotate each row with its ``status``, its min/max bounds, whether its corners were ``swapped``,
    and the number of rows that share its id (``id_rows``).

    The status is 'missing', 'non_finite', 'point', 'segment' or 'area'; the first two have null
    bounds.
    """
    is_finite = all_finite(*CORNERS)
    duplicate_ids = (
        rows.groupBy(id_column).agg(*exprs("count(*) AS id_rows")).filter("id_rows > 1")
    )
    return join_lookup(rows, duplicate_ids, [id_column], "left").selectExpr(
        "* EXCEPT (id_rows)",
        f"""CASE WHEN {" OR ".join(f"{c} IS NULL" for c in CORNERS)} THEN 'missing'
                 WHEN NOT {is_finite} THEN 'non_finite'
                 WHEN x1 = x2 AND y1 = y2 THEN 'point'
                 WHEN x1 = x2 OR y1 = y2 THEN 'segment'
                 ELSE 'area' END AS status""",
        *alias_as_box(
            [f"IF({is_finite}, {bound}, NULL)" for bound in normalize_corners()]
        ),
        f"IF({is_finite}, x1 > x2 OR y1 > y2, NULL) AS swapped",
        "coalesce(id_rows, 1) AS id_rows",
    )
