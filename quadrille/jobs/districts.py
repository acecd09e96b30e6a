"""Daily metrics per district, stored in plain Parquet tables partitioned by day."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quadrille.functions.sql import exprs
from quadrille.operators.join import join_points
from quadrille.sources.sinks import replace_days

# Sketches retain 2 ** 14 hashes: exact up to that many distinct values, with a 0.8% standard error beyond.
_SKETCH_BITS = 14


def _filter_by_days(
    points: DataFrame, time_col: str, days: Collection[date] | None
) -> DataFrame:
    """Filter to ``days`` using range predicates on the raw timestamp, which allows predicate pushdown."""
    if days is None:
        return points.filter(f"{time_col} IS NOT NULL")
    day_starts = (f"TIMESTAMP_NTZ '{day.isoformat()}'" for day in days)
    predicates = (
        f"{time_col} >= {start} AND {time_col} < {start} + INTERVAL 1 DAY"
        for start in day_starts
    )
    return points.filter(" OR ".join(["false", *predicates]))


class DailyCounts:
    """Exact counts of points, distinct point ids and distinct devices per district and ``seen_at`` date."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def run(
        self,
        points: DataFrame,
        districts: DataFrame,
        days: Collection[date] | None = None,
    ) -> None:
        """Recompute the counts for ``days`` (default: all), leaving other partitions unchanged."""
        counts = (
            join_points(_filter_by_days(points, "seen_at", days), districts)
            .groupBy("district", *exprs("date(seen_at) AS seen_day"))
            .agg(
                *exprs(
                    "count(*) AS n_points",
                    "count(DISTINCT point_id) AS n_ids",
                    "count(DISTINCT device_id) AS n_devices",
                )
            )
        )
        replace_days(counts, self.path, "seen_day", days)

    def read(self) -> DataFrame:
        """Read the stored counts. The explicit schema allows reading an empty table."""
        schema = "district string, n_points bigint, n_ids bigint, n_devices bigint, seen_day date"
        counts = self.spark.read.schema(schema).parquet(self.path)
        return counts.select("district", "seen_day", "n_points", "n_ids", "n_devices")


class DailySketches:
    """Distinct-count sketches of devices and locations per district and ``received_at`` date.

    Theta sketches depend only on the set of values, so duplicates and row order do not affect estimates.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def run(
        self,
        points: DataFrame,
        districts: DataFrame,
        days: Collection[date] | None = None,
    ) -> None:
        """Recompute the sketches for ``days`` (default: all), leaving other partitions unchanged."""
        sketches = (
            join_points(_filter_by_days(points, "received_at", days), districts)
            .groupBy("district", *exprs("date(received_at) AS received_day"))
            .agg(
                *exprs(
                    "count(*) AS n_points",
                    f"theta_sketch_agg(device_id, {_SKETCH_BITS}) AS devices",
                    f"theta_sketch_agg(xxhash64(x, y), {_SKETCH_BITS}) AS locations",
                )
            )
        )
        replace_days(sketches, self.path, "received_day", days)

    def estimate(self, days: Collection[date] | None = None) -> DataFrame:
        """Return ``n_points``, ``est_devices`` and ``est_locations`` per district over ``days`` (default: all)."""
        estimate_exprs = (
            f"theta_sketch_estimate(theta_union_agg({name}, {_SKETCH_BITS})) AS est_{name}"
            for name in ("devices", "locations")
        )
        schema = "district string, n_points bigint, devices binary, locations binary, received_day date"
        sketches = self.spark.read.schema(schema).parquet(self.path)
        filtered = (
            sketches
            if days is None
            else sketches.filter(col("received_day").isin(list(days)))
        )
        return filtered.groupBy("district").agg(
            *exprs("sum(n_points) AS n_points", *estimate_exprs)
        )
