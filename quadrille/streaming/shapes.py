"""Streaming jobs that incrementally maintain convex hulls, closest pairs and the union outline."""

from pyspark.sql import DataFrame, SparkSession

from quadrille.functions.geometry import BOX, POINT, buffered_bounds
from quadrille.functions.sql import INFINITY, double, exprs
from quadrille.operators.closest import closest_pairs, min_distance_pairs
from quadrille.operators.hull_join import Hulls
from quadrille.operators.hull_measures import hull_spans
from quadrille.operators.join import join_boxes, join_points, join_within_distance
from quadrille.operators.union import dissolve, outline_corners
from quadrille.operators.validation import usable_boxes, usable_points
from quadrille.plans.concurrency import run_concurrently
from quadrille.plans.locality import Regions, read_regions
from quadrille.plans.skew import join_lookup
from quadrille.plans.staging import Staged, checkpoint, stage
from quadrille.sources.store import Table
from quadrille.streaming.job import StreamJob

_DEVICE = ["device_id"]
_DISTRICT = ["district"]
_REGION = ["region"]
_DISTRICT_HASH = "xxhash64(district)"


class DeviceHulls(StreamJob):
    """Maintain each device's point count and the vertices, area and diameter of its convex hull.

    The table stores one row per hull vertex, which is the only state later batches need.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, _DEVICE)

    def update(self, batch_df: DataFrame, batch_id: int | None) -> None:
        points = usable_points(
            batch_df.selectExpr(*_DEVICE, *POINT, "1L AS n_points")
        ).dropna()
        if self.table.exists:
            changed_devices = stage(
                points.select(*_DEVICE).distinct(), partitions=self.table.partitions_sql
            )
            existing = join_lookup(
                self.table.read(changed_devices.measures["partitions"]),
                changed_devices,
                _DEVICE,
                "semi",
            )
            points = points.union(
                existing.selectExpr(*_DEVICE, *POINT, "IF(pos = 1, n_points, 0)")
            )
        hulls = Hulls(points, _DEVICE)
        counts = points.groupBy(*_DEVICE).agg(*exprs("sum(n_points) AS n_points"))
        metrics = counts.join(
            hull_spans(hulls).select(*_DEVICE, "n_vertices", "area", "diameter"),
            _DEVICE,
        )
        self.table.upsert(
            join_lookup(
                hulls.vertices.select(*_DEVICE, "pos", *POINT), metrics, _DEVICE
            ),
            _DEVICE,
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.table.read().filter("pos = 1").drop("pos", *POINT)


class DistrictClosestPairs(StreamJob):
    """Maintain the closest pair of locations in each district.

    All locations are stored, since any may pair with a later one. Each batch is compared only with
    stored locations within the district's current minimum distance, which are a few per new location.

    Once that distance is at most ``region_side``, a district's locations are bucketed by region,
    and a batch reads only neighbouring regions. Until then they share one bucket key, and their
    minimum spacing bounds the row count.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        districts: DataFrame,
        region_side: float = 64,
    ):
        super().__init__(spark, folder, _DISTRICT)
        self.locations = Table.bucketed(spark, f"{folder}/locations", _REGION)
        self.districts = districts
        self.regions = Regions(region_side)
        self._is_dense = f"radius <= {double(region_side)}"

    def _with_radius(self, locations: DataFrame) -> DataFrame:
        with_dist = join_lookup(
            locations, self.table.read().select(*_DISTRICT, "dist"), _DISTRICT, "left"
        )
        return with_dist.selectExpr(
            *_DISTRICT, *POINT, f"coalesce(dist, {INFINITY}) AS radius"
        )

    def _known_near(self, incoming: DataFrame) -> DataFrame:
        """Return stored locations that duplicate an incoming one or could form a closer pair with it."""
        centres = self._with_radius(incoming)
        nearby_regions = self.regions.with_points_in(
            centres.filter(self._is_dense), buffered_bounds(POINT * 2, "radius")
        )
        existing = read_regions(
            self.locations, nearby_regions.union(incoming.selectExpr(_DISTRICT_HASH))
        )
        centres = centres.withColumnsRenamed({"x": "new_x", "y": "new_y"})
        neighbours = join_within_distance(
            existing, centres, ("new_x", "new_y"), "radius", on=_DISTRICT
        )
        return checkpoint(neighbours.select(*incoming.columns).distinct())

    def update(self, batch_df: DataFrame, batch_id: int | None) -> None:
        district_points = join_points(
            usable_points(batch_df.select(*POINT)), self.districts
        )
        new_locations = candidates = incoming = checkpoint(
            district_points.select(*_DISTRICT, *POINT).distinct()
        )
        if self.locations.exists:
            neighbours = self._known_near(incoming)
            new_locations = incoming.join(neighbours, incoming.columns, "anti")
            candidates = incoming.union(neighbours)
        self.table.merge(
            closest_pairs(candidates, _DISTRICT),
            lambda existing, updates: min_distance_pairs(
                existing.unionByName(updates.frame), _DISTRICT
            ),
            batch_id,
        )
        region_expr = f"IF({self._is_dense}, {self.regions.of_point()}, {_DISTRICT_HASH}) AS region"
        self.locations.append(
            self._with_radius(new_locations).selectExpr(*incoming.columns, region_expr),
            batch_id,
        )


class UnionOutline(StreamJob):
    """Maintain the corners of the union of all rectangles, classified as 'convex', 'concave' or 'pinch'.

    Corners change only in the area a batch covers, where they are recomputed from the batch and
    the stored rectangles it touches. Corners and rectangles are bucketed by square regions of size
    ``region_side``, so a batch reads only the regions it affects.
    """

    def __init__(self, spark: SparkSession, folder: str, region_side: float = 512):
        super().__init__(spark, folder, _REGION)
        self.ground = Table.bucketed(spark, f"{folder}/ground", _REGION)
        self.regions = Regions(region_side)

    def _filed(self, corners: DataFrame) -> DataFrame:
        return corners.selectExpr(
            *POINT, "quadrants", f"{self.regions.of_point()} AS region"
        )

    def _redraw(self, new_boxes: DataFrame, batch_id: int | None) -> None:
        def filter_to_new_boxes(corners: DataFrame) -> DataFrame:
            return self._filed(join_points(corners, new_boxes, border=True)).distinct()

        def recompute_corners() -> DataFrame:
            nearby_boxes = read_regions(
                self.ground, self.regions.with_boxes_touching(new_boxes)
            )
            touching_boxes = join_boxes(nearby_boxes, new_boxes).select(*BOX).distinct()
            return filter_to_new_boxes(
                checkpoint(outline_corners(new_boxes.union(touching_boxes)))
            )

        def find_stale_corners() -> Staged:
            nearby_corners = read_regions(
                self.table, self.regions.with_points_in(new_boxes)
            )
            return stage(
                filter_to_new_boxes(nearby_corners),
                partitions=self.table.partitions_sql,
            )

        recomputed, stale = run_concurrently(
            self.spark, recompute_corners, find_stale_corners
        )
        partitions = stale.measures["partitions"]
        unchanged = join_lookup(self.table.read(partitions), stale, POINT, "anti")
        self.table.replace(recomputed.unionByName(unchanged), partitions, batch_id)

    def update(self, batch_df: DataFrame, batch_id: int | None) -> None:
        new_boxes = checkpoint(dissolve(usable_boxes(batch_df)))
        if self.ground.exists:
            self._redraw(new_boxes, batch_id)
        else:
            self.table.replace(self._filed(outline_corners(new_boxes)), batch=batch_id)
        self.ground.append(
            new_boxes.selectExpr("*", f"{self.regions.of_box()} AS region"), batch_id
        )

    def result(self) -> DataFrame:
        kind_expr = "array('convex', 'pinch', 'concave')[bit_count(quadrants) - 1]"
        return self.table.read().selectExpr(*POINT, f"{kind_expr} AS corner_kind")
