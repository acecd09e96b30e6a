"""Geometric union queries on a dataset's map features."""

from pyspark.sql import DataFrame, SparkSession

from quadrille.functions.geometry import BOX, POINT
from quadrille.functions.sql import exprs
from quadrille.operators import (
    conflation,
    free_land,
    groups,
    outline,
    overlay,
    paths,
    polygons,
    slabs,
    union,
)
from quadrille.operators.groups import GROUP
from quadrille.operators.nearest import nearest_other_key
from quadrille.plans.concurrency import run_concurrently
from quadrille.plans.skew import join_lookup
from quadrille.plans.staging import checkpoint, stage_as_table
from quadrille.sources.dataset import Dataset
from quadrille.sources.sinks import replace_parquet


def union_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Label each rectangle with its merged shape (connected component)."""
    grouped = groups.merged_groups(Dataset(spark, folder).rects("rect_id"))
    members = checkpoint(grouped.select("rect_id", *GROUP))
    labelled = join_lookup(members, groups.group_sizes(members, "rect_id"), GROUP)
    return labelled.select("rect_id", "group_id", *GROUP, "group_rows")


def union_group_outlines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outline corners of each merged shape, including holes, keyed by shape."""
    shapes = groups.merged_groups(Dataset(spark, folder).rects(with_area=True))
    return union.outline_corners(shapes, GROUP).select(*GROUP, *POINT)


def union_outline_all_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union outline's corners and the collinear nodes where rectangles meet on its edges."""
    return outline.outline_nodes(Dataset(spark, folder).rects())


def union_group_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the members, extent, area and perimeter of each merged shape."""
    return groups.group_measures(Dataset(spark, folder).rects(with_area=True))


def layer_dissolve_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return each dissolved layer's outline as directed edges with the interior on their left."""
    corners = union.outline_corners(Dataset(spark, folder).layers(), ["layer"])
    return outline.outline_edges(corners, ["layer"]).select(
        "layer", "from_x", "from_y", "to_x", "to_y"
    )


def union_polygons(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of all rectangles as polygons with ordered outer rings and holes."""
    return outline.union_polygons(Dataset(spark, folder).rects())


def sites_in_union_polygons(spark: SparkSession, folder: str) -> DataFrame:
    """Run a point-in-polygon join of sites to ``union_polygons``, including sites on a boundary."""
    dataset = Dataset(spark, folder)
    vertex_exprs = (
        "struct(polygon_x, polygon_y) AS polygon",
        "ring_no AS ring",
        "pos",
        *POINT,
    )
    vertices = stage_as_table(
        outline.union_polygons(dataset.rects()).selectExpr(*vertex_exprs)
    ).frame
    return polygons.join_polygons(dataset.sites(), vertices, "polygon").select(
        "site_id", "polygon.*", "relation"
    )


def union_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the holes, including slivers, enclosed by the union of the rectangles."""
    return outline.union_gaps(Dataset(spark, folder).rects())


def window_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the area and fraction of each window id covered by the union of the rectangles."""
    dataset = Dataset(spark, folder)
    return overlay.coverage(dataset.windows(), "wid", dataset.rects()).selectExpr(
        "wid",
        "area AS window_area",
        "covered_area",
        "try_divide(covered_area, area) AS covered_share",
    )


def layer_overlay_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the intersection area of each pair of dissolved layers."""
    areas = overlay.overlay_areas(Dataset(spark, folder).layers(), "layer")
    return areas.withColumnsRenamed({"key_a": "layer_a", "key_b": "layer_b"})


def overlap_depth_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the area at each overlap depth (number of covering rectangles)."""
    areas = union.depth_areas(Dataset(spark, folder).rects())
    return areas.selectExpr("int(depth) AS cover_depth", "area")


def layer_union_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each layer's exact union area, even for a mesh whose outline would be very large."""
    return slabs.swept_area(Dataset(spark, folder).layers(), ["layer"])


def approx_union_area(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each layer's union area to within 2%."""
    layers = Dataset(spark, folder).layers()
    areas = overlay.estimated_union_area(layers, ["layer"], error=0.02)
    return (
        layers.groupBy("layer")
        .count()
        .join(areas, "layer")
        .toDF("layer", "n_rects", "est_area")
    )


def points_per_union_group(spark: SparkSession, folder: str) -> DataFrame:
    """Count the points and distinct devices in each merged shape, including those on shared interior edges."""
    dataset = Dataset(spark, folder)
    shapes, points = run_concurrently(
        spark,
        lambda: groups.merged_groups(dataset.rects(with_area=True)),
        lambda: checkpoint(
            dataset.points("device_id").groupBy("device_id", *POINT).count()
        ),
    )
    return (
        overlay.points_in_union(points, shapes, GROUP)
        .groupBy(*GROUP)
        .agg(*exprs("sum(count) AS n_points", "count(DISTINCT device_id) AS n_devices"))
    )


def union_group_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """Find each merged shape's nearest neighbour and the distance to it."""
    shapes = groups.merged_groups(Dataset(spark, folder).rects(with_area=True))
    return nearest_other_key(union.dissolve(shapes, GROUP), GROUP).toDF(
        *GROUP, "near_x", "near_y", "dist"
    )


def union_group_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Find shortest paths through touching rectangles from each merged shape's first rectangle to the rest."""
    return paths.paths_through_boxes(Dataset(spark, folder).rects())


def largest_empty_rects(spark: SparkSession, folder: str) -> DataFrame:
    """Find the largest empty rectangle in each district."""
    dataset = Dataset(spark, folder)
    return free_land.largest_empty_boxes(
        dataset.districts(), "district", dataset.rects()
    )


def rect_conflation(spark: SparkSession, folder: str) -> DataFrame:
    """Map near-duplicate rectangles to their replacements and store the deduplicated features."""
    dataset = Dataset(spark, folder)
    features = checkpoint(
        conflation.conflate(dataset.rects("rect_id"), "rect_id", threshold=0.8)
    )
    replace_parquet(
        features.filter("is_kept").select("rect_id", *BOX),
        dataset.new_path("kept_features"),
    )
    return features
