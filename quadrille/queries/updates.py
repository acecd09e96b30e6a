"""Stored results updated incrementally from a dataset's edits or from its tables replayed as streams."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from quadrille.functions.geometry import CORNERS, POINT
from quadrille.jobs.edits import StoredGroups, StoredJoin, StoredRectangles
from quadrille.jobs.history import join_points_as_of, write_history
from quadrille.jobs.text_jobs import read_query_window
from quadrille.plans.concurrency import run_concurrently
from quadrille.sources.dataset import Dataset
from quadrille.streaming.feeds import PointEditMatches
from quadrille.streaming.geofence import GeofenceAlerts
from quadrille.streaming.joins import (
    HourlyCounts,
    LatestPositions,
    PointMatches,
    RectangleLists,
)
from quadrille.streaming.range_query import RangeQueryStream
from quadrille.streaming.shapes import DeviceHulls, DistrictClosestPairs, UnionOutline


def rect_edits_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the change feed to the rectangle table and return the updated table."""
    dataset = Dataset(spark, folder)
    stored_rects = StoredRectangles(spark, dataset.new_path("rectangles"))
    stored_rects.build(dataset.table("geo_rects"))
    stored_rects.refresh(dataset.table("rect_edits"))
    return stored_rects.table.read()


def rect_join_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the window-rectangle matches added or removed by the edits."""
    dataset = Dataset(spark, folder)
    stored_join = StoredJoin(spark, dataset.new_path("matches"), dataset.windows())
    stored_join.build(dataset.table("geo_rects"))
    return stored_join.refresh(dataset.table("rect_edits"))


def union_groups_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sizes of the merged shapes after applying edits, which may merge, split or remove shapes."""
    dataset = Dataset(spark, folder)
    stored_groups = StoredGroups(spark, dataset.new_path("groups"))
    stored_groups.build(dataset.table("geo_rects"))
    stored_groups.refresh(dataset.table("rect_edits"))
    return stored_groups.sizes()


def points_in_rects_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Join each point to the map feature versions that contained it as of its event time."""
    dataset = Dataset(spark, folder)
    history = write_history(
        dataset.table("geo_rects"),
        dataset.table("rect_edits"),
        dataset.new_path("history"),
    )
    return join_points_as_of(
        dataset.points("point_id", "seen_at"), history, "seen_at"
    ).drop(*POINT)


def stream_range_query(spark: SparkSession, folder: str) -> DataFrame:
    """Filter points streamed from text files to those in the query window."""
    dataset = Dataset(spark, folder)
    output_path = dataset.new_path("range_watch")
    window, lines = run_concurrently(
        spark,
        lambda: read_query_window(
            spark,
            dataset.as_text_files("range_lines"),
            f"{output_path}/rejected_windows",
        ),
        lambda: dataset.as_stream("point_lines"),
    )
    return RangeQueryStream(spark, output_path, window).catch_up(lines)


def stream_point_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join streaming points to windows, deduplicating redelivered points by point id."""
    dataset = Dataset(spark, folder)
    job = PointMatches(spark, dataset.new_path("point_matches"), dataset.windows())
    return job.catch_up(
        dataset.as_stream("geo_points", "point_id", *POINT, "received_at")
    )


def stream_rect_join(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a sorted list of the streaming rectangles that overlap or touch each window id."""
    dataset = Dataset(spark, folder)
    job = RectangleLists(spark, dataset.new_path("rectangle_lists"), dataset.windows())
    return job.catch_up(dataset.as_stream("geo_rects", "rect_id", *CORNERS))


def stream_district_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count streaming points per district and hour; those over an hour late are counted separately."""
    dataset = Dataset(spark, folder)
    job = HourlyCounts(
        spark,
        dataset.new_path("hourly_counts"),
        dataset.districts(),
        timedelta(hours=1),
    )
    return job.catch_up(
        dataset.as_stream("geo_points", *POINT, "seen_at", "received_at")
    )


def stream_latest_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each device's latest position and the windows that contain it."""
    dataset = Dataset(spark, folder)
    job = LatestPositions(
        spark, dataset.new_path("latest_positions"), dataset.windows()
    )
    return job.catch_up(dataset.as_stream("geo_points", "device_id", "seen_at", *POINT))


def stream_device_hulls(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each device's convex hull and diameter from streaming points."""
    dataset = Dataset(spark, folder)
    job = DeviceHulls(spark, dataset.new_path("device_hulls"))
    return job.catch_up(dataset.as_stream("geo_points", "device_id", *POINT))


def stream_closest_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the closest pair among the points received so far in each district."""
    dataset = Dataset(spark, folder)
    job = DistrictClosestPairs(
        spark, dataset.new_path("closest_pairs"), dataset.districts()
    )
    return job.catch_up(dataset.as_stream("geo_points", *POINT))


def stream_union_outline(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the outline corners of the union of streaming rectangles."""
    dataset = Dataset(spark, folder)
    return UnionOutline(spark, dataset.new_path("outline")).catch_up(
        dataset.as_stream("geo_rects", *CORNERS)
    )


def stream_point_edit_join(spark: SparkSession, folder: str) -> DataFrame:
    """Run a stream-stream join of points to the edits that contain them, with event times within one day."""
    dataset = Dataset(spark, folder)
    points, edits = run_concurrently(
        spark,
        lambda: dataset.as_stream("geo_points"),
        lambda: dataset.as_stream("rect_edits"),
    )
    return PointEditMatches(
        spark, dataset.new_path("point_edit_matches"), edits
    ).catch_up(points)


def stream_geofence_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit alerts when a device enters a window id, dwells there for two minutes, and exits or times out."""
    dataset = Dataset(spark, folder)
    job = GeofenceAlerts(spark, dataset.new_path("geofence_alerts"), dataset.windows())
    for stream in dataset.deliveries("geo_points", "received_at"):
        job.catch_up(stream)
    return job.finish(stream)
