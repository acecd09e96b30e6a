"""Spatiotemporal join of two streams: positions and map edits.

Rows ingested within a few days of each other are matched by a stateful stream-stream join keyed on grid
cell. The watermark is on ingestion time, so it bounds the state without dropping any rows. Both streams
are also written to history tables partitioned by day. Lookups in those tables find the pairs that the
stateful join misses: rows ingested further apart, and very large edits. Every match is emitted exactly
once, however late either side arrives.
"""

import math
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from quadrille.functions.geometry import BOX, CORNERS, POINT, point_in_box
from quadrille.functions.sql import double, interval, comma_separated
from quadrille.operators.join import join_points
from quadrille.operators.validation import usable_boxes, usable_points
from quadrille.plans.concurrency import run_concurrently
from quadrille.plans.skew import join_lookup
from quadrille.plans.staging import stage_as_table
from quadrille.sources.store import Table
from quadrille.streaming.job import StreamJob

_POINT_COLUMNS = ("point_id", *POINT, "seen_at", "is_late", "point_came")
_EDIT_COLUMNS = ("edit_id", "rect_id", *BOX, "edited_at", "edit_came")
_MATCH_COLUMNS = ("edit_id", "rect_id", "point_id", "seen_at", "is_late")
_MICROSECOND = timedelta(microseconds=1)
# Edits wider or taller than this many cells are excluded from the stateful join.
_MAX_CELL_SPAN = 8
# History tables are partitioned by epoch day modulo this value, which bounds the partition count.
_DAYS = 1024


def _epoch_day_expr(time_expr: str) -> str:
    return f"unix_date(date({time_expr}))"


class PointEditMatches(StreamJob):
    """Matches each 'put' edit with every point row strictly inside it and measured within ``reach`` of it.

    The result has ``edit_id``, ``rect_id``, ``point_id``, ``seen_at`` and ``is_late``, which flags points
    received more than ``late_after`` after ``seen_at``. Redelivered edits are deduplicated.

    The keyword-only arguments only affect how work is distributed, and must not change across restarts.
    The stateful join covers rows ingested within ``memory`` of each other. State is retained for an extra
    ``clock_slack``, the maximum backward clock adjustment. ``cell_side`` is the grid cell size, and each
    cell's points are salted across ``salts`` join keys. Use the RocksDB state store for large streams.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        edits_df: DataFrame,
        reach: timedelta = timedelta(hours=24),
        late_after: timedelta = timedelta(hours=1),
        *,
        memory: timedelta = timedelta(days=3),
        clock_slack: timedelta = timedelta(hours=1),
        cell_side: float = 256,
        salts: int = 4,
    ):
        super().__init__(spark, folder, ["date(seen_at)"])
        self.points = Table(
            spark, f"{folder}/points", f"pmod({_epoch_day_expr('seen_at')}, {_DAYS})"
        )
        self.edits = Table(
            spark, f"{folder}/edits", f"pmod({_epoch_day_expr('edited_at')}, {_DAYS})"
        )
        self.edit_feed = edits_df
        self.reach = reach
        self.late_after = late_after
        self.memory = memory
        self.clock_slack = clock_slack
        self.cell_side = double(cell_side)
        self.salts = salts
        self._is_wide = (
            f"greatest(xmax - xmin, ymax - ymin) > {double(_MAX_CELL_SPAN * cell_side)}"
        )
        self._is_close = f"abs(seen_at - edited_at) <= {interval(reach)}"

    def _delivered(self, df: DataFrame, time_col: str) -> DataFrame:
        """Add the micro-batch timestamp as a watermarked column. Spark reuses it when replaying a batch."""
        delay = f"{self.clock_slack // _MICROSECOND} microseconds"
        return df.selectExpr("*", f"current_timestamp() AS {time_col}").withWatermark(
            time_col, delay
        )

    def _joined_in_state(self, points_df: DataFrame, edits_df: DataFrame) -> DataFrame:
        column, row, west, south, east, north = (
            f"floor({coord} / {self.cell_side})" for coord in (*POINT, *BOX)
        )
        salt = f"pmod(xxhash64(point_id, x, y, seen_at), {self.salts})"
        points_df = points_df.selectExpr(
            "*", f"xxhash64({column}, {row}, {salt}) AS point_cell"
        )
        edits_df = edits_df.filter(f"NOT {self._is_wide}").dropDuplicates(
            ["edit_id", "edit_came"]
        )
        for name, bounds in (
            ("column", (west, east)),
            ("row", (south, north)),
            ("salt", ("0L", self.salts - 1)),
        ):
            edits_df = edits_df.selectExpr(
                "*", f"explode(sequence({comma_separated(bounds)})) AS {name}"
            )
        edits_df = edits_df.selectExpr(
            *_EDIT_COLUMNS, "xxhash64(column, row, salt) AS edit_cell"
        )
        retention = interval(self.memory)
        in_retention = f"point_came >= edit_came - {retention} AND point_came <= edit_came + {retention}"
        return points_df.join(
            edits_df,
            expr(
                f"point_cell = edit_cell AND {in_retention} AND {point_in_box()} AND {self._is_close}"
            ),
        )

    def plan(self, stream_df: DataFrame) -> DataFrame:
        """Union the points, edits and joined pairs. The non-null ``*_came`` columns identify each row's type."""
        is_late = f"nvl(received_at - seen_at > {interval(self.late_after)}, false) AS is_late"
        points_df = usable_points(
            stream_df.selectExpr("point_id", *POINT, "seen_at", is_late)
        ).filter("seen_at IS NOT NULL")
        puts_df = self.edit_feed.filter("edit_kind = 'put'").select(
            "edit_id", "rect_id", *CORNERS, "edited_at"
        )
        points_df, edits_df = self._delivered(points_df, "point_came"), self._delivered(
            usable_boxes(puts_df), "edit_came"
        )
        pairs_df = self._joined_in_state(points_df, edits_df)
        output_dfs = (
            df.selectExpr(
                *(
                    f"unix_micros({c}) AS {c}" if c.endswith("_came") else c
                    for c in cols
                )
            )
            for df, cols in (
                (pairs_df, _POINT_COLUMNS + _EDIT_COLUMNS),
                (points_df, _POINT_COLUMNS),
                (edits_df, _EDIT_COLUMNS),
            )
        )
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), output_dfs
        )

    def _earlier(
        self,
        table: Table,
        template_df: DataFrame,
        days: list[int],
        batch_id: int | None,
    ) -> DataFrame:
        """Read rows of earlier batches from the partitions within ``reach`` of the given days."""
        if not table.exists:
            return template_df.limit(0)
        reach_days = math.ceil(self.reach / timedelta(days=1))
        partitions = {
            (day + offset) % _DAYS
            for day in days
            for offset in range(-reach_days, reach_days + 1)
        }
        return (
            table.read(partitions)
            .filter(f"batch < {batch_id or 0}")
            .select(*template_df.columns)
        )

    def _looked_up(self, points_df: DataFrame, edits_df: DataFrame) -> DataFrame:
        first_day, last_day = (
            _epoch_day_expr(f"edited_at {sign} {interval(self.reach)}") for sign in "-+"
        )
        edits_by_day_df = edits_df.selectExpr(
            "*", f"explode(sequence({first_day}, {last_day})) AS day"
        )
        points_by_day_df = points_df.selectExpr(
            "*", f"{_epoch_day_expr('seen_at')} AS day"
        )
        return join_points(points_by_day_df, edits_by_day_df, on=["day"]).filter(
            self._is_close
        )

    def update(self, batch_df: DataFrame, batch_id: int | None) -> None:
        staged = stage_as_table(
            batch_df,
            now="nvl(max(IF(point_came IS NULL, edit_came, IF(edit_came IS NULL, point_came, NULL))), 0)",
            point_days=self.points.partitions_sql,
            edit_days=self.edits.partitions_sql,
        )
        if self.table.exists and not staged.rows:
            return
        batch_time, point_days, edit_days = (
            staged.measures[name] for name in ("now", "point_days", "edit_days")
        )
        points_df = staged.frame.filter("edit_came IS NULL").select(*_POINT_COLUMNS)
        edits_df = (
            staged.frame.filter("point_came IS NULL").select(*_EDIT_COLUMNS).distinct()
        )
        prior_points_df = self._earlier(self.points, points_df, edit_days, batch_id)
        prior_edits_df = self._earlier(
            self.edits, edits_df, point_days + edit_days, batch_id
        )
        edits_df = stage_as_table(
            edits_df.join(prior_edits_df, "edit_id", "anti")
        ).frame
        all_edits_df = prior_edits_df.unionByName(edits_df)

        # The stateful join also matches redelivered edits, so keep only pairs from an edit's first delivery.
        pairs_df = staged.frame.filter(
            "point_came IS NOT NULL AND edit_came IS NOT NULL"
        )
        retention_micros = self.memory // _MICROSECOND
        outside_retention = f"NOT BETWEEN {batch_time - retention_micros} AND {batch_time + retention_micros}"
        match_dfs = run_concurrently(
            self.spark,
            lambda: join_lookup(
                pairs_df,
                all_edits_df.select("edit_id", "edit_came"),
                ["edit_id", "edit_came"],
                "semi",
            ),
            lambda: self._looked_up(
                points_df,
                all_edits_df.filter(
                    f"{self._is_wide} OR edit_came {outside_retention}"
                ),
            ),
            lambda: self._looked_up(prior_points_df, edits_df.filter(self._is_wide)),
            lambda: self._looked_up(
                prior_points_df.filter(f"point_came {outside_retention}"),
                edits_df.filter(f"NOT {self._is_wide}"),
            ),
        )
        history_writes = ((self.points, points_df), (self.edits, edits_df))
        run_concurrently(
            self.spark,
            partial(
                self.table.append,
                reduce(
                    DataFrame.union, (df.select(*_MATCH_COLUMNS) for df in match_dfs)
                ),
                batch_id,
            ),
            *(
                partial(
                    table.append,
                    df.selectExpr("*", f"{batch_id or 0}L AS batch"),
                    batch_id,
                )
                for table, df in history_writes
            ),
        )
