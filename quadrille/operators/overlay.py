"""Overlays of merged shapes with each other and with points.

Each side is first dissolved into non-overlapping boxes, so the intersection areas from a spatial
join can be summed without double counting.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from quadrille.functions.geometry import (
    BOX,
    POINT,
    area,
    alias_as_box,
    floor_to,
    has_area,
    intersection,
    power_of_two_below,
)
from quadrille.functions.sql import double, exprs, comma_separated
from quadrille.operators.join import OTHER_BOX, join_boxes, points_on_union
from quadrille.operators.union import dissolve, union_measures
from quadrille.plans.concurrency import run_concurrently
from quadrille.plans.numbering import numbered
from quadrille.plans.skew import join_lookup
from quadrille.plans.staging import checkpoint

_SHARED_AREA = f"sum({area(intersection(BOX, OTHER_BOX))})"


def coverage(regions: DataFrame, key: str, cover: DataFrame) -> DataFrame:
    """For each ``key``, return the ``area`` of the union of its boxes and the ``covered_area``
    where that union intersects the boxes in ``cover``."""
    dissolved_regions, dissolved_cover = run_concurrently(
        regions.sparkSession,
        lambda: checkpoint(dissolve(regions, [key])),
        lambda: checkpoint(dissolve(cover)),
    )
    overlaps_by_key = join_boxes(dissolved_cover, dissolved_regions).groupBy(key)
    return (
        dissolved_regions.groupBy(key)
        .agg(*exprs(f"sum({area()}) AS area"))
        .join(overlaps_by_key.agg(*exprs(f"{_SHARED_AREA} AS covered")), key, "left")
        .selectExpr(key, "area", "least(coalesce(covered, 0), area) AS covered_area")
    )


def overlay_areas(boxes: DataFrame, key: str) -> DataFrame:
    """For each pair ``key_a < key_b``, return both dissolved areas and their intersection and union
    areas. Disjoint pairs are included, so ``key`` should have low cardinality."""
    dissolved = checkpoint(dissolve(boxes, [key]))
    a, b = (dissolved.withColumnRenamed(key, name) for name in ("key_a", "key_b"))
    overlaps_by_pair = (
        join_boxes(a, b).filter("key_a < key_b").groupBy("key_a", "key_b")
    )
    areas = numbered(
        dissolved.groupBy(key).agg(*exprs(f"sum({area()}) AS area")), [key]
    )
    pairs = areas.filter("pos > 1").selectExpr(
        f"{key} AS key_b", "area AS area_b", "explode(sequence(1L, pos - 1)) AS pos"
    )
    return (
        join_lookup(pairs, areas.toDF("pos", "key_a", "area_a"), ["pos"])
        .join(
            overlaps_by_pair.agg(*exprs(f"{_SHARED_AREA} AS shared")),
            ["key_a", "key_b"],
            "left",
        )
        .selectExpr(
            "key_a", "key_b", "area_a", "area_b", "coalesce(shared, 0) AS shared_area"
        )
        .selectExpr("*", "area_a + area_b - shared_area AS union_area")
    )


def points_in_union(
    points: DataFrame, boxes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each distinct row of ``points`` to the keys whose union contains it in its interior.

    The interior includes edges shared by adjacent boxes.
    """
    return (
        points_on_union(points, boxes, keys).filter("is_interior").drop("is_interior")
    )


def area_of_squares(
    points: DataFrame, keys: Sequence[str], side_length: float
) -> DataFrame:
    """For each key, return the ``area`` covered by squares of ``side_length`` centred on its points.

    At very large coordinates, doubles lack the precision to represent a square's corners. Such
    points are measured in separate grid cells, each with its own local origin.
    """
    cell_size = double(2.0 ** (math.frexp(side_length)[1] + 44))
    origins = {
        axis: f"IF(abs({axis}) < {cell_size}, 0D, {floor_to(axis, cell_size)})"
        for axis in POINT
    }
    bounds = [
        f"{axis} - {origins[axis]} {sign} {double(side_length / 2)}"
        for sign in "-+"
        for axis in POINT
    ]
    squares = points.selectExpr(
        *keys,
        f"xxhash64({comma_separated(origins.values())}) AS _sheet",
        *alias_as_box(bounds),
    )
    return (
        union_measures(squares.distinct(), [*keys, "_sheet"])
        .groupBy(*keys)
        .agg(*exprs("sum(area) AS area"))
    )


def estimated_union_area(
    boxes: DataFrame, keys: Sequence[str], error: float = 0.02
) -> DataFrame:
    """Estimate the ``area`` of each key's union, guaranteed to be within the relative ``error``.

    Bounds are snapped to a grid scaled to each box, so near-duplicates are deduplicated before
    the shuffle. On each axis, moving interval endpoints by a fraction e of the interval length
    changes the length of their union by a fraction of at most 2e.
    """
    snapped_bounds = []
    for bound, low, high in zip(BOX, BOX[:2] * 2, BOX[2:] * 2):
        grid_size = power_of_two_below(f"({high} - {low}) * {double(error / 2.5)}")
        snapped_bounds.append(
            f"coalesce(rint({bound} / {grid_size}) * {grid_size} + 0D, {bound})"
        )
    snapped_boxes = (
        boxes.filter(has_area())
        .selectExpr(*keys, *alias_as_box(snapped_bounds))
        .distinct()
    )
    # Round off the least significant digits, which depend on the order of summation.
    precision = power_of_two_below("area * 1e-6D")
    return union_measures(snapped_boxes, keys).selectExpr(
        *keys, f"coalesce(rint(area / {precision}) * {precision}, area) AS area"
    )
