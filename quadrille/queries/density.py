"""Point density queries over a dataset."""

from pyspark.sql import DataFrame, SparkSession

from quadrille.operators import centres, density, thinning
from quadrille.sources.dataset import Dataset
from quadrille.sources.sinks import replace_parquet


def density_pyramid(spark: SparkSession, folder: str) -> DataFrame:
    """Count points and devices per grid cell at 100 m, 1 km, 10 km and 100 km resolution."""
    points = (
        Dataset(spark, folder)
        .points("device_id")
        .filter("greatest(abs(x), abs(y)) <= 1e15D")
    )
    cells = density.density_pyramid(points, [100, 1_000, 10_000, 100_000], "device_id")
    return cells.withColumnRenamed("n_members", "n_devices")


def space_time_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Count points per 100 m cell and day, and score how far the density exceeds that expected by chance."""
    points = (
        Dataset(spark, folder)
        .points("seen_at")
        .filter("greatest(abs(x), abs(y)) <= 1e15D")
    )
    return density.hotspots(
        points.selectExpr("*", "date(seen_at) AS seen_day"), 100, "seen_day"
    )


def quadtree_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return quadtree cells with at most 256 points each, except at the minimum width of one metre."""
    return density.quadtree_cells(Dataset(spark, folder).points(), capacity=256)


def approx_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate point counts per window from a stored summary; exact except within 20 metres of the boundary."""
    dataset = Dataset(spark, folder)
    estimator = density.CountSummary(tolerance=20)
    summary = replace_parquet(
        estimator.summarise(dataset.points()), dataset.new_path("point_counts")
    )
    return estimator.estimate(summary, dataset.windows())


def kmeans_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 16 k-means cluster centres for the points."""
    return centres.kmeans(Dataset(spark, folder).points(), k=16)


def spaced_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Thin the points to markers over 50 metres apart that cover all points within that distance, with counts."""
    return thinning.thin_points(Dataset(spark, folder).points(), spacing=50)
