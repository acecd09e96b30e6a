"""Size limits that operators check before broadcasting data or processing it in a single task."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

TASK_ROWS_KEY = "spark.quadrille.taskRows"
BROADCAST_BYTES_KEY = "spark.quadrille.broadcastBytes"
TILE_LEVELS_KEY = "spark.quadrille.tileLevels"
TABLE_GRAIN_KEY = "spark.quadrille.tableGrain"


@dataclass(frozen=True)
class Limits:
    """Limits for a Spark session, read from its configuration on each access."""

    spark: SparkSession

    @property
    def task_rows(self) -> int:
        """Row limit for a single in-memory task."""
        return int(self.spark.conf.get(TASK_ROWS_KEY, "250000"))

    @property
    def broadcast_bytes(self) -> int:
        """Broadcast threshold in measured bytes; anything larger is shuffled."""
        return int(self.spark.conf.get(BROADCAST_BYTES_KEY, str(64 << 20)))

    @property
    def tile_levels(self) -> int:
        """Maximum k-d tree depth per tier of a tiling; deeper trees use additional tiers."""
        return int(self.spark.conf.get(TILE_LEVELS_KEY, "8"))

    @property
    def table_grain(self) -> int:
        """Bucket sizing unit in bytes: a maintained table has about sqrt(size / table_grain) buckets."""
        return int(self.spark.conf.get(TABLE_GRAIN_KEY, "4096"))

    @property
    def cores(self) -> int:
        """Number of tasks the cluster can run concurrently."""
        return self.spark.sparkContext.defaultParallelism

    @property
    def partitions(self) -> int:
        """Target number of shuffle partitions, at least one per core."""
        return max(self.cores, int(self.spark.conf.get("spark.sql.shuffle.partitions")))
