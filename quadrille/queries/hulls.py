"""Convex hull queries on a dataset's devices, windows and merged shapes."""

from pyspark.sql import DataFrame, SparkSession

from quadrille.functions.geometry import POINT
from quadrille.functions.sql import exprs
from quadrille.operators import hull_measures, tracks
from quadrille.operators.alpha_shape import alpha_edges
from quadrille.operators.closest import closest_pair
from quadrille.operators.groups import GROUP, merged_groups
from quadrille.operators.hull import convex_hulls
from quadrille.operators.hull_join import Hulls, hull_relations, points_in_hulls
from quadrille.operators.hull_sketch import approximate_hull
from quadrille.operators.join import points_per_key
from quadrille.operators.outline import box_corners
from quadrille.operators.range_query import points_in_window
from quadrille.operators.validation import usable_points
from quadrille.plans.concurrency import run_concurrently
from quadrille.plans.staging import checkpoint
from quadrille.queries.joins import STANDARD_WINDOWS
from quadrille.sources import text
from quadrille.sources.dataset import Dataset

_DEVICE_KEYS = ["device_id"]


def _device_hulls(dataset: Dataset) -> Hulls:
    return Hulls(dataset.device_points(), _DEVICE_KEYS)


def device_extents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each device's westernmost and easternmost points and its y range."""
    return tracks.extents(Dataset(spark, folder).device_points(), _DEVICE_KEYS)


def farthest_from_line(spark: SparkSession, folder: str) -> DataFrame:
    """Find each device's farthest point on each side of the line through its two extreme points."""
    return tracks.farthest_from_axis(
        Dataset(spark, folder).device_points(), _DEVICE_KEYS
    )


def device_hull_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each device's convex hull as a counter-clockwise ring."""
    return convex_hulls(Dataset(spark, folder).device_points(), _DEVICE_KEYS).select(
        *_DEVICE_KEYS, "pos", *POINT
    )


def window_hull_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Compute size metrics for the convex hull of the points in each window id."""
    dataset = Dataset(spark, folder)
    locations = checkpoint(points_per_key(dataset.points(), dataset.windows(), "wid"))
    sizes = hull_measures.hull_sizes(convex_hulls(locations, ["wid"]), ["wid"]).drop(
        "width", "height"
    )
    return (
        locations.groupBy("wid")
        .agg(*exprs("count(*) AS n_locations"))
        .join(sizes, "wid")
    )


def union_group_hulls(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the vertex count, area and diameter of each merged shape's convex hull."""
    corners = box_corners(
        merged_groups(Dataset(spark, folder).rects(with_area=True)), GROUP
    )
    hull_metrics = hull_measures.hull_spans(Hulls(corners, GROUP))
    return hull_metrics.selectExpr(
        *GROUP, "n_vertices", "area AS hull_area", "diameter"
    )


def device_farthest_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Find the farthest pair of positions for each device, excluding stationary devices."""
    return hull_measures.farthest_pairs(_device_hulls(Dataset(spark, folder))).filter(
        "x1 != x2 OR y1 != y2"
    )


def device_enclosing_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the minimum enclosing strip, rotated rectangle and circle of each device's positions."""
    return hull_measures.enclosing_shapes(_device_hulls(Dataset(spark, folder)))


def device_footprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the area covered by 20-metre squares around each device's points with their convex hull."""
    return tracks.footprints(
        Dataset(spark, folder).device_points(), _DEVICE_KEYS, square_side=20
    )


def sites_in_device_hulls(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sites strictly inside each device's convex hull."""
    dataset = Dataset(spark, folder)
    return points_in_hulls(dataset.sites("land_use"), _device_hulls(dataset)).drop(
        *POINT
    )


def device_hull_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of devices whose convex hulls intersect or contain one another."""
    return hull_relations(_device_hulls(Dataset(spark, folder))).toDF(
        "device_a", "device_b", "relation"
    )


def hull_peeling(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the five outermost convex layers per device; the inner layers exclude outliers."""
    sizes = hull_measures.hull_layer_sizes(
        Dataset(spark, folder).device_points(), _DEVICE_KEYS, layers=5
    )
    return sizes.selectExpr(
        *_DEVICE_KEYS, "layer AS peel", "n_vertices", "area", "n_left"
    )


def approx_hull(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the convex hull with fewer than 200 input points, to within 0.1% of its diameter."""
    points = text.parse_lines(
        Dataset(spark, folder).table("xy_lines"), text.POINTS
    ).filter("verdict = 'ok'")
    return approximate_hull(points, error=0.001).select("pos", *POINT)


def range_selection_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise a region's points in one row: counts, hull size, and closest and farthest pair distances."""
    region_points = points_in_window(
        Dataset(spark, folder).table("geo_points"), STANDARD_WINDOWS["region"]
    )
    locations = checkpoint(usable_points(region_points).groupBy(*POINT).count())
    hull, closest = run_concurrently(
        spark,
        lambda: hull_measures.hull_spans(Hulls(locations)),
        lambda: closest_pair(locations),
    )
    metrics = locations.unionByName(hull, True).unionByName(closest, True)
    return metrics.selectExpr(
        "coalesce(sum(count), 0) AS n_points",
        "count(count) AS n_locations",
        "coalesce(sum(n_vertices), 0) AS n_vertices",
        "coalesce(max(area), 0) AS hull_area",
        "max(dist) AS closest",
        "max(diameter) FILTER (WHERE n_vertices > 1) AS farthest",
    )


def concave_outline(spark: SparkSession, folder: str) -> DataFrame:
    """Return the boundary edges of the points' alpha shape (50-metre radius), including holes."""
    return alpha_edges(Dataset(spark, folder).points(), radius=50)
