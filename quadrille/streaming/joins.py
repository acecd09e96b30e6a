"""Stream-static joins of incoming points and rectangles with a fixed set of windows."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from quadrille.functions.geometry import BOX, POINT
from quadrille.functions.sql import exprs, interval
from quadrille.operators.join import collect_id_lists, join_boxes, join_points
from quadrille.operators.validation import usable_boxes, usable_points
from quadrille.plans.locality import id_range_expr
from quadrille.plans.staging import Staged, checkpoint
from quadrille.streaming.job import StreamJob


def _merge_by_aggregation(
    aggregate: Callable[[DataFrame], DataFrame],
) -> Callable[[DataFrame, Staged], DataFrame]:
    """Return a merge function that aggregates the union of existing rows and changes."""
    return lambda existing_df, changes: aggregate(
        existing_df.unionByName(changes.frame)
    )


class PointMatches(StreamJob):
    """Maintains every matched ``wid`` and ``point_id`` pair with its earliest ``received_at``."""

    def __init__(self, spark: SparkSession, folder: str, windows_df: DataFrame):
        super().__init__(spark, folder, [id_range_expr("point_id")])
        self.windows = checkpoint(windows_df.select("wid", *BOX).distinct())

    def update(self, batch_df: DataFrame, batch_id: int | None) -> None:
        def get_earliest_matches(df: DataFrame) -> DataFrame:
            return df.groupBy("wid", "point_id").agg(
                *exprs("min(first_received_at) AS first_received_at")
            )

        points_df = usable_points(
            batch_df.selectExpr("point_id", *POINT, "received_at AS first_received_at")
        )
        self.table.merge(
            get_earliest_matches(join_points(points_df, self.windows)),
            _merge_by_aggregation(get_earliest_matches),
            batch_id,
        )


class RectangleLists(StreamJob):
    """Maintains, per ``wid``, the sorted ``rect_ids`` of all rectangles that intersect one of its windows."""

    def __init__(self, spark: SparkSession, folder: str, windows_df: DataFrame):
        super().__init__(spark, folder, ["wid"])
        self.windows = windows_df.select("wid", *BOX)

    def update(self, batch_df: DataFrame, batch_id: int | None) -> None:
        def merge_id_lists(df: DataFrame) -> DataFrame:
            return df.groupBy("wid").agg(
                *exprs(
                    "sum(n_matches) AS n_matches",
                    "sort_array(flatten(collect_list(rect_ids))) AS rect_ids",
                )
            )

        matches_df = join_boxes(
            usable_boxes(batch_df).select("rect_id", *BOX), self.windows
        )
        self.table.merge(
            collect_id_lists(matches_df, ["wid"], "rect_id", "rect_ids"),
            _merge_by_aggregation(merge_id_lists),
            batch_id,
        )


class HourlyCounts(StreamJob):
    """Counts points per district and hour of ``seen_at``, split into ``n_on_time`` and ``n_late``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        districts: DataFrame,
        late_after: timedelta,
    ):
        super().__init__(spark, folder, ["hour_start"])
        self.districts = districts
        self.is_late = f"received_at - seen_at > {interval(late_after)}"

    def update(self, batch_df: DataFrame, batch_id: int | None) -> None:
        def sum_counts(df: DataFrame) -> DataFrame:
            sum_exprs = exprs("sum(n_on_time) AS n_on_time", "sum(n_late) AS n_late")
            return df.groupBy("district", "hour_start").agg(*sum_exprs)

        # Avoid date_trunc, which converts through the session time zone.
        counts_df = join_points(
            usable_points(batch_df).filter("seen_at IS NOT NULL"), self.districts
        ).selectExpr(
            "district",
            "cast(date(seen_at) AS timestamp_ntz) + make_dt_interval(0, hour(seen_at)) AS hour_start",
            f"int(NOT {self.is_late}) AS n_on_time",
            f"int({self.is_late}) AS n_late",
        )
        self.table.merge(
            sum_counts(counts_df), _merge_by_aggregation(sum_counts), batch_id
        )


class LatestPositions(StreamJob):
    """Maintains each device's latest position by ``seen_at`` and the ``wids`` of the windows containing it."""

    def __init__(self, spark: SparkSession, folder: str, windows_df: DataFrame):
        super().__init__(spark, folder, ["device_id"])
        self.windows = checkpoint(windows_df.select("wid", *BOX).distinct())

    def update(self, batch_df: DataFrame, batch_id: int | None) -> None:
        def get_latest_positions(df: DataFrame) -> DataFrame:
            latest_exprs = exprs(
                "max_by(struct(* EXCEPT (device_id)), struct(seen_at, -x, -y)) AS newest"
            )
            return (
                df.groupBy("device_id")
                .agg(*latest_exprs)
                .select("device_id", "newest.*")
            )

        valid_df = usable_points(
            batch_df.select("device_id", "seen_at", *POINT)
        ).dropna()
        positions_df = get_latest_positions(valid_df)
        enriched_df = (
            join_points(positions_df, self.windows)
            .select(*positions_df.columns, "wid")
            .unionByName(positions_df, allowMissingColumns=True)
            .groupBy(*positions_df.columns)
            .agg(*exprs("sort_array(collect_set(wid)) AS wids"))
        )
        self.table.merge(
            enriched_df, _merge_by_aggregation(get_latest_positions), batch_id
        )
