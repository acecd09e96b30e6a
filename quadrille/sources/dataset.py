"""Batch and streaming access to a directory of Parquet tables for one geographic area."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from quadrille.functions.geometry import BOX, POINT
from quadrille.functions.sql import comma_separated
from quadrille.operators.validation import usable_boxes, usable_points
from quadrille.plans.staging import scratch_path
from quadrille.sources import text
from quadrille.sources.sinks import write_lines

_CORNERS_SCHEMA = "x1 double, y1 double, x2 double, y2 double"

# Maps each raw text table (one row per input line) to its line format.
LINE_TABLES = {
    "point_lines": text.POINTS_WITH_ID,
    "xy_lines": text.POINTS,
    "rect_lines": text.RECTS_WITH_ID,
    "window_lines": text.WINDOWS,
    "union_lines": text.RECTS_WITH_HEADERS,
    "range_lines": text.RECTS,
}

SCHEMAS = {
    "geo_points": "point_id bigint, x double, y double, device_id bigint, "
    "seen_at timestamp_ntz, received_at timestamp_ntz",
    "geo_rects": f"rect_id bigint, {_CORNERS_SCHEMA}, layer string",
    "geo_windows": f"wid string, {_CORNERS_SCHEMA}",
    "rect_edits": f"edit_id bigint, rect_id bigint, edit_kind string, {_CORNERS_SCHEMA}, "
    "layer string, edited_at timestamp_ntz",
    "sites": "site_id bigint, x double, y double, land_use string",
    "districts": f"district string, {_CORNERS_SCHEMA}",
    **dict.fromkeys(LINE_TABLES, "line_no bigint, line string"),
}


@dataclass(frozen=True)
class Dataset:
    """Reader for the ``<folder>/<name>.parquet`` tables defined in ``SCHEMAS``.

    The convenience methods return only valid geometry, plus any additional columns requested.
    """

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema, without filtering."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def points(self, *columns: str) -> DataFrame:
        """Return the positions reported by devices."""
        return usable_points(self.table("geo_points").select(*columns, *POINT))

    def device_points(self, *columns: str) -> DataFrame:
        """Return the positions where ``device_id`` and all requested columns are non-null."""
        return self.points("device_id", *columns).dropna(subset=["device_id", *columns])

    def sites(self, *columns: str) -> DataFrame:
        """Return the fixed site locations with their ``site_id``."""
        return usable_points(self.table("sites").select("site_id", *columns, *POINT))

    def rects(self, *columns: str, with_area: bool = False) -> DataFrame:
        """Return the map feature rectangles."""
        return usable_boxes(self.table("geo_rects"), with_area=with_area).select(
            *columns, *BOX
        )

    def layers(self) -> DataFrame:
        """Return the map features with a positive area and a non-null ``layer``."""
        return self.rects("layer", with_area=True).filter("layer IS NOT NULL")

    def windows(self) -> DataFrame:
        """Return the query windows with their ``wid``."""
        return usable_boxes(self.table("geo_windows"))

    def districts(self) -> DataFrame:
        """Return the reporting areas with their ``district``."""
        return usable_boxes(self.table("districts"))

    def new_path(self, name: str) -> str:
        """Return a unique path on shared storage for the output of one run."""
        return scratch_path(self.spark, name)

    def as_text_files(self, name: str, preserve_order: bool = True) -> str:
        """Export a raw text table to text files and return the output directory.

        Set ``preserve_order`` to False to skip the sort when line order does not matter.
        """
        lines = self.table(name)
        path = self.new_path(name)
        write_lines(lines.orderBy("line_no") if preserve_order else lines, "line", path)
        return path

    def as_stream(self, name: str, *columns: str, num_batches: int = 2) -> DataFrame:
        """Replay a whole table as a file stream in approximately ``num_batches`` micro-batches.

        Raw text tables are streamed as text files, with the single column ``line``.
        """
        table = self.table(name)
        path = self.new_path(name)
        is_text = name in LINE_TABLES
        df = (
            table.selectExpr("line AS value")
            if is_text
            else table.select(*columns or "*")
        )
        file_format = "text" if is_text else "parquet"
        batched_df = df.selectExpr(
            "*",
            f"pmod(xxhash64({comma_separated(df.columns)}), {num_batches}) AS delivery",
        )
        batched_df.write.save(path, file_format, partitionBy="delivery")
        options = {
            "format": file_format,
            "schema": df.schema,
            "recursiveFileLookup": True,
            "lineSep": "\n",
        }
        num_files = len(self.spark.read.load(path, **options).inputFiles())
        stream = self.spark.readStream.load(
            path, **options, maxFilesPerTrigger=math.ceil(num_files / num_batches) or 1
        )
        return stream.toDF("line") if is_text else stream

    def deliveries(
        self, name: str, time_col: str, num_batches: int = 2
    ) -> Iterator[DataFrame]:
        """Replay a whole table in batches ordered by ``time_col``, which must be non-null.

        Each iteration appends the next time range to a directory and yields a stream reading from it.
        A job that processes all available data after each iteration sees the batches in time order.
        """
        table = self.table(name)
        path = self.new_path(name)
        epoch_seconds = f"bigint({time_col} - TIMESTAMP_NTZ '1970-01-01 00:00:00')"
        quantiles = comma_separated(n / num_batches for n in range(1, num_batches + 1))
        boundaries = table.selectExpr(
            f"percentile_approx({epoch_seconds}, array({quantiles}), 100)"
        ).first()[0] or [0]
        for start, end in pairwise([-(2**62), *boundaries[:-1], 2**62]):
            table.filter(
                f"{epoch_seconds} >= {start} AND {epoch_seconds} < {end}"
            ).write.mode("append").parquet(path)
            yield self.spark.readStream.schema(table.schema).parquet(path)
