"""Closest pairs and nearest neighbours among a dataset's points, sites and rectangles."""

import logging

from pyspark.sql import DataFrame, SparkSession

from quadrille.functions.geometry import POINT
from quadrille.functions.sql import exprs
from quadrille.operators import closest, nearest, neighbourhoods, voronoi
from quadrille.operators.join import points_per_key
from quadrille.plans.staging import checkpoint
from quadrille.sources.dataset import Dataset
from quadrille.sources.sinks import replace_parquet

_log = logging.getLogger(__name__)


def _site_per_location(dataset: Dataset) -> DataFrame:
    return dataset.sites().groupBy(*POINT).agg(*exprs("min(site_id) AS site_id"))


def window_closest_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Find the closest pair of points for each window id."""
    dataset = Dataset(spark, folder)
    return closest.closest_pairs(
        points_per_key(dataset.points(), dataset.windows(), "wid"), ["wid"]
    )


def closest_pairs_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 1000 closest pairs of locations."""
    return closest.top_closest_pairs(Dataset(spark, folder).points(), 1000)


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct location with its point count and nearest neighbour."""
    locations = (
        Dataset(spark, folder)
        .points()
        .groupBy(*POINT)
        .agg(*exprs("count(*) AS n_points"))
    )
    return nearest.nearest_others(locations).drop("pos", "n_near")


def nearest_site_per_point(spark: SparkSession, folder: str) -> DataFrame:
    """Join each point to its nearest site."""
    dataset = Dataset(spark, folder)
    matches = nearest.with_nearest(
        dataset.points("point_id"), _site_per_location(dataset), ties=["site_id"]
    )
    return matches.selectExpr("point_id", *POINT, "near_site_id AS site_id", "dist")


def site_catchments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign points to their nearest site and return the count, mean distance and maximum distance per site."""
    dataset = Dataset(spark, folder)
    matches = nearest.nearest_targets(
        dataset.points().groupBy(*POINT).count(),
        _site_per_location(dataset),
        ties=["site_id"],
    )
    site_stats = matches.groupBy(*exprs("near_site_id AS site_id")).agg(
        *exprs(
            "sum(count) AS n_points",
            "sum(count * dist) / sum(count) AS mean_dist",
            "max(dist) AS max_dist",
        )
    )
    return (
        dataset.sites()
        .select("site_id")
        .join(site_stats, "site_id", "left")
        .fillna({"n_points": 0})
    )


def k_nearest_per_site(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest distinct point locations for each site."""
    dataset = Dataset(spark, folder)
    matches = nearest.with_nearest(
        dataset.sites(), dataset.points().distinct(), k=5
    ).filter("pos IS NOT NULL")
    return matches.selectExpr("site_id", "pos", "near_x AS x", "near_y AS y", "dist")


def nearest_rect_per_site(spark: SparkSession, folder: str) -> DataFrame:
    """Join each site to the rectangle that contains it, or to the nearest one if none does."""
    dataset = Dataset(spark, folder)
    matches = nearest.with_nearest(
        dataset.sites(), dataset.rects("rect_id"), ties=["rect_id"]
    )
    return matches.selectExpr("site_id", "near_rect_id AS rect_id", "dist")


def density_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster locations with DBSCAN (four neighbours within 10 metres); unclustered locations are noise."""
    return neighbourhoods.density_clusters(
        Dataset(spark, folder).points(), radius=10, neighbours=4
    )


def site_spanning_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the minimum spanning tree of the sites."""
    tree = neighbourhoods.spanning_tree(Dataset(spark, folder).sites(), "site_id")
    return tree.toDF("site_a", "site_b", "dist")


def site_voronoi_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's Voronoi cell size and adjacent sites. The cells are clipped
    1000 metres beyond the outermost sites, and are also stored as rings."""
    dataset = Dataset(spark, folder)
    cells = voronoi.voronoi_cells(dataset.sites(), "site_id", margin=1000)
    return replace_parquet(cells, dataset.new_path("voronoi_cells")).drop("ring")


def approx_spacing_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of the nearest-neighbour distance between distinct locations."""
    return neighbourhoods.spacing_percentiles(
        Dataset(spark, folder).points(), [5, 25, 50, 75, 95]
    )


def land_use_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each site's land use from its neighbours and write an accuracy report."""
    dataset = Dataset(spark, folder)
    predictions = checkpoint(
        neighbourhoods.predict_labels(dataset.sites("land_use"), "site_id", "land_use")
    )
    report_path = dataset.new_path("land_use_accuracy")
    neighbourhoods.label_accuracy(predictions, "land_use").write.json(report_path)
    _log.info("leave-one-out accuracy of the land use model: see %s", report_path)
    return predictions


def point_outlier_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each location's outlier factor relative to its five nearest neighbours."""
    return neighbourhoods.outlier_factors(Dataset(spark, folder).points(), k=5)
