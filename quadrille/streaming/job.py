"""Base class for streaming jobs that store their checkpoint and tables under one folder."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quadrille.sources.store import Table


class StreamJob(ABC):
    """Incrementally updates a result ``table``, one micro-batch at a time.

    On restart, Spark replays the last uncommitted batch with the same ID, and each table skips
    batch IDs it has already applied. Restarting a job from the same folder therefore gives
    exactly-once results. Unless a job documents otherwise, late rows are always included.
    """

    def __init__(self, spark: SparkSession, folder: str, bucket_keys: Sequence[str]):
        self.spark, self.folder = spark, folder
        self.table = Table.bucketed(spark, f"{folder}/result", bucket_keys)

    def plan(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``update``, such as stateful operators."""
        return stream_df

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int | None) -> None:
        """Process one micro-batch of the output of ``plan``."""

    def result(self) -> DataFrame:
        """Return the result for all input processed so far."""
        return self.table.read()

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the streaming query. Without a ``trigger``, it processes all available data and stops."""
        return (
            self.plan(stream_df)
            .writeStream.foreachBatch(self.update)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger or {"availableNow": True})
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        if not self.table.exists:
            self.update(
                self.spark.createDataFrame([], self.plan(stream_df).schema), None
            )
        return self.result()
