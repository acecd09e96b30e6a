"""Streaming range query over text input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quadrille.operators.range_query import QueryWindow, points_in_window
from quadrille.sources.text import POINTS_WITH_ID, REJECTED_CONDITION, parse_lines


def read_line_stream(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read the text files arriving in a folder as a streaming DataFrame with a ``line`` column."""
    return spark.readStream.options(**options).text(path, lineSep="\n").toDF("line")


class RangeQueryStream:
    """Appends the ``id,x,y`` points inside a window to ``<folder>/matches`` and invalid lines to
    ``<folder>/rejected``. Both are Spark file sinks, which write every row exactly once.
    """

    def __init__(self, spark: SparkSession, folder: str, window: QueryWindow):
        self.spark = spark
        self.folder = folder
        self.window = window

    def start(self, lines_df: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start one query per sink. Without a ``trigger``, each processes all available data and stops."""
        parsed_df = parse_lines(lines_df, POINTS_WITH_ID)
        outputs = {
            "matches": points_in_window(
                parsed_df.filter("verdict = 'ok'"), self.window
            ).select("id", "x", "y"),
            "rejected": parsed_df.filter(REJECTED_CONDITION).select("line", "verdict"),
        }
        return [
            df.writeStream.option(
                "checkpointLocation", f"{self.folder}/checkpoint/{name}"
            )
            .trigger(**trigger or {"availableNow": True})
            .start(f"{self.folder}/{name}", "parquet")
            for name, df in outputs.items()
        ]

    def catch_up(self, lines_df: DataFrame) -> DataFrame:
        """Process all available data and return all matches so far."""
        for query in self.start(lines_df):
            query.awaitTermination()
        return self.spark.read.schema("id bigint, x double, y double").parquet(
            f"{self.folder}/matches"
        )
