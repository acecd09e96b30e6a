"""Rectangular range queries over points in a DataFrame or a spatially partitioned table."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quadrille.functions.geometry import POINT, point_in_box, boxes_intersect
from quadrille.functions.sql import double, comma_separated
from quadrille.plans.staging import stage
from quadrille.plans.tiling import TILE_BOX, Tiling


@dataclass(frozen=True)
class QueryWindow:
    """A rectangle given by two opposite corners in any order."""

    x1: float
    y1: float
    x2: float
    y2: float

    def __post_init__(self) -> None:
        if any(math.isnan(value) for value in (self.x1, self.y1, self.x2, self.y2)):
            raise ValueError(f"a window's corners must be numbers: {self}")

    @property
    def bounds(self) -> tuple[str, ...]:
        """The ordered bounds as SQL literals, which Spark can push down to a file scan."""
        xs, ys = (self.x1, self.x2), (self.y1, self.y2)
        return tuple(map(double, (min(xs), min(ys), max(xs), max(ys))))


def points_in_window(points: DataFrame, window: QueryWindow) -> DataFrame:
    """Return the rows strictly inside the window. Also supports streaming DataFrames."""
    return points.filter(point_in_box(POINT, window.bounds))


def store_by_location(points: DataFrame, path: str) -> None:
    """Write the points as Parquet, sorted by spatial tiles with roughly equal row counts.

    The output is partitioned by the bounds of the top-level tiles (at most 256 by default). Range
    queries use partition pruning first, then skip row groups and pages based on their statistics.
    """

    def with_partition_bounds(df: DataFrame) -> DataFrame:
        has_bounds = "_folder" in df.columns
        return (
            df
            if has_bounds
            else df.selectExpr("*", f"struct({comma_separated(TILE_BOX)}) AS _folder")
        )

    staged = stage(points)
    tiled_points = with_partition_bounds(
        Tiling(staged).place(staged.frame, POINT * 2, with_partition_bounds)
    )
    # Include the source partition ID so that a tile skewed by one very frequent location can be split.
    rows = tiled_points.selectExpr(
        *points.columns, "tile", "_folder.*", "spark_partition_id() AS _source"
    )
    ordered = rows.repartitionByRange("tile", "_source").sortWithinPartitions(
        *TILE_BOX, "tile", *POINT
    )
    ordered.drop("tile", "_source").write.parquet(
        path, partitionBy=list(TILE_BOX) if staged.rows else None
    )


class StoredPoints:
    """A table written by ``store_by_location``. Its file listing is loaded once and reused across queries."""

    def __init__(self, spark: SparkSession, path: str):
        self.tiles = spark.read.parquet(path)

    def in_window(self, window: QueryWindow) -> DataFrame:
        """Return the rows strictly inside the window, reading only the partitions that intersect it."""
        partition_bounds = [f"double({bound})" for bound in TILE_BOX]
        return points_in_window(
            self.tiles.filter(boxes_intersect(partition_bounds, window.bounds)).drop(
                *TILE_BOX
            ),
            window,
        )
