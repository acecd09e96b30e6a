"""Range queries and spatial joins on a dataset's typed tables."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from quadrille.functions.geometry import BOX, CORNERS, POINT, alias_as_box, intersection
from quadrille.jobs.districts import DailyCounts, DailySketches
from quadrille.operators import (
    crossings,
    join,
    placement,
    routes,
    tracks,
    traffic,
    trips,
)
from quadrille.operators.range_query import QueryWindow, StoredPoints, store_by_location
from quadrille.sources.dataset import Dataset
from quadrille.sources.sinks import replace_parquet

STANDARD_WINDOWS = {
    "block": QueryWindow(-100, -100, 150, 100),
    "town": QueryWindow(-400_500, 249_500, -399_500, 250_500),
    "region": QueryWindow(150, -200, -400_000, 600_000),
}


def point_window_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Join each point to every window that strictly contains it."""
    dataset = Dataset(spark, folder)
    return join.join_points(dataset.points("point_id"), dataset.windows()).select(
        "wid", "point_id", *POINT
    )


def rect_window_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Clip each rectangle to every window that it overlaps or touches."""
    dataset = Dataset(spark, folder)
    pairs = join.join_boxes(dataset.rects("rect_id"), dataset.windows())
    return pairs.selectExpr(
        "wid", "rect_id", *alias_as_box(intersection(BOX, join.OTHER_BOX))
    )


def rects_within_windows(spark: SparkSession, folder: str) -> DataFrame:
    """For each window id, list the rectangles fully contained in one of its windows."""
    dataset = Dataset(spark, folder)
    pairs = join.join_boxes_within(dataset.rects("rect_id"), dataset.windows())
    return join.collect_id_lists(pairs, ["wid"], "rect_id", "rect_ids")


def rect_touch_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of intersecting map features with their spatial relation."""
    return join.touching_pairs(Dataset(spark, folder).rects("rect_id"), "rect_id")


def stored_range_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Store the points by location, then run the block, town and region range queries on them."""
    dataset = Dataset(spark, folder)
    path = dataset.new_path("points_by_location")
    store_by_location(dataset.points("point_id"), path)
    stored_points = StoredPoints(spark, path)
    results = (
        stored_points.in_window(window).selectExpr(f"'{name}' AS query_name", "*")
        for name, window in STANDARD_WINDOWS.items()
    )
    return reduce(DataFrame.union, results)


def window_point_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the points and devices per window id, including empty windows."""
    dataset = Dataset(spark, folder)
    summary = join.window_summary(
        dataset.points("device_id"), dataset.windows(), "wid", "device_id"
    )
    return summary.withColumnRenamed("n_members", "n_devices")


def points_outside_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the points that match no window, flagging those on a window boundary."""
    dataset = Dataset(spark, folder)
    return join.unmatched_points(dataset.points("point_id"), dataset.windows())


def district_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count points, point ids and devices per district and day."""
    dataset = Dataset(spark, folder)
    counts = DailyCounts(spark, dataset.new_path("daily_counts"))
    counts.run(dataset.points("point_id", "device_id", "seen_at"), dataset.districts())
    return counts.read()


def approx_district_distincts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct device and location counts per district from stored daily sketches."""
    dataset = Dataset(spark, folder)
    sketches = DailySketches(spark, dataset.new_path("daily_sketches"))
    sketches.run(dataset.points("device_id", "received_at"), dataset.districts())
    return sketches.estimate()


def window_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the entry and last-seen times of each device's visits to a window id."""
    dataset = Dataset(spark, folder)
    return tracks.visits(
        dataset.device_points("seen_at"),
        dataset.windows(),
        "device_id",
        "seen_at",
        "wid",
    )


def district_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Build an origin-destination table of device movements between districts."""
    dataset = Dataset(spark, folder)
    return tracks.flows(
        dataset.device_points("seen_at"),
        dataset.districts(),
        "device_id",
        "seen_at",
        "district",
    )


def track_window_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute traffic per window id from device tracks, including crossings with no point inside the window."""
    dataset = Dataset(spark, folder)
    segments = traffic.track_segments(
        dataset.device_points("seen_at"),
        "device_id",
        "seen_at",
        1000,
        timedelta(minutes=5),
    )
    return traffic.window_traffic(segments, dataset.windows(), "device_id", "wid")


def device_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return each device's trips, also storing them as polylines simplified with a 10-metre tolerance."""
    dataset = Dataset(spark, folder)
    trips_df = trips.build_trips(
        dataset.device_points("seen_at"),
        "device_id",
        "seen_at",
        1000,
        timedelta(minutes=5),
        error=10,
    )
    return replace_parquet(trips_df, dataset.new_path("trips")).drop("line")


def track_intersections(spark: SparkSession, folder: str) -> DataFrame:
    """Find where the tracks of two devices cross, touch or overlap, regardless of time."""
    points = Dataset(spark, folder).device_points("seen_at")
    segments = traffic.track_segments(
        points, "device_id", "seen_at", 1000, timedelta(minutes=5)
    ).filter("x1 != x2 OR y1 != y2")
    return crossings.segment_contacts(
        segments.selectExpr("device_id AS device", "left_at AS start", *CORNERS),
        "device",
    )


def similar_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of trips by different devices within a Frechet distance of 100 metres."""
    points = Dataset(spark, folder).device_points("seen_at")
    trip_points = trips.trip_fixes(
        points, "device_id", "seen_at", 1000, timedelta(minutes=5)
    )
    vertices = trip_points.selectExpr(
        "device_id", "struct(device_id, started_at) AS trip", "pos", *POINT
    )
    pairs = routes.similar_lines(vertices, "device_id", "trip", within=100).select(
        "line_a.*", "line_b.*", "frechet_dist"
    )
    return pairs.toDF("device_a", "start_a", "device_b", "start_b", "frechet_dist")


def best_window_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the point count and the points' bounding box for the densest 200-metre square in each district."""
    dataset = Dataset(spark, folder)
    return placement.best_windows(
        join.join_points(dataset.points(), dataset.districts()), "district", side=200
    )


def site_distance_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each site to all points within 50 metres."""
    dataset = Dataset(spark, folder)
    sites = dataset.sites().toDF("site_id", "site_x", "site_y")
    pairs = join.join_within_distance(
        dataset.points("point_id"), sites, ("site_x", "site_y"), 50
    )
    return pairs.select("site_id", "point_id", "dist")


def device_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of devices observed within 25 metres and five minutes of each other."""
    points = Dataset(spark, folder).device_points("seen_at")
    return tracks.encounters(
        points, "device_id", "seen_at", radius=25, gap=timedelta(minutes=5)
    )
