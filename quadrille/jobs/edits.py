"""Incrementally maintain the rectangle table and its derived tables from a change feed of edits.

An edit has an ``edit_id``, a ``rect_id``, an ``edited_at`` and an ``edit_kind``: 'delete' removes
all rows for the id, and 'put' replaces them with one row holding the edit's corners and ``layer``.
The latest edit per id is applied, with ties broken by the highest ``edit_id``.

Each refresh computes its changes from the latest edits and the stored state, so it is idempotent.
Batches may arrive out of order, be delivered twice, or be replayed after an interruption.
"""

from pyspark.sql import DataFrame, SparkSession

from quadrille.functions.geometry import BOX, CORNERS, alias_as_box, all_finite
from quadrille.functions.sql import exprs, comma_separated
from quadrille.operators.groups import GROUP, group_sizes, merged_groups
from quadrille.operators.join import join_boxes
from quadrille.operators.union import ANCHOR, pinned
from quadrille.operators.validation import usable_boxes
from quadrille.plans.concurrency import run_concurrently
from quadrille.plans.locality import Regions, id_range_expr
from quadrille.plans.skew import join_lookup
from quadrille.plans.staging import Staged, checkpoint, stage
from quadrille.sources.store import Table

_ID_COLUMNS = ["rect_id"]
_ID_RANGE_KEYS = [id_range_expr("rect_id")]
VALID_EDIT = (
    f"(edit_kind <=> 'delete' OR edit_kind <=> 'put' AND {all_finite(*CORNERS)})"
)


def _get_latest_edits(edits: DataFrame) -> DataFrame:
    edit_fields = comma_separated(
        ["edited_at", "edit_id", "edit_kind", *CORNERS, "layer"]
    )
    return (
        edits.groupBy(*_ID_COLUMNS)
        .agg(*exprs(f"max(struct({edit_fields})) AS edit"))
        .select(*_ID_COLUMNS, "edit.*")
    )


def _select_ids(latest_edits: Staged) -> Staged:
    return latest_edits.narrowed(latest_edits.frame.select(*_ID_COLUMNS))


def _puts(latest_edits: Staged) -> DataFrame:
    return latest_edits.frame.filter("edit_kind = 'put'")


def _boxes(rects: DataFrame) -> DataFrame:
    return usable_boxes(rects.select(*_ID_COLUMNS, *CORNERS))


class EditLog:
    """Tracks the latest edit per id, including deletes, and quarantines invalid edits."""

    def __init__(self, spark: SparkSession, folder: str):
        self.latest = Table.bucketed(spark, f"{folder}/latest_edits", _ID_RANGE_KEYS)
        self.quarantine = Table.bucketed(
            spark, f"{folder}/invalid_edits", [id_range_expr("edit_id")]
        )

    def record(self, edits: DataFrame) -> Staged:
        """Upsert a batch and return the latest known edit for each id that has a valid edit in the batch."""

        def upsert_valid() -> Staged:
            latest_edits = stage(
                _get_latest_edits(edits.filter(VALID_EDIT)),
                partitions=self.latest.partitions_sql,
            )
            if self.latest.exists:
                existing = join_lookup(
                    self.latest.read(latest_edits.measures["partitions"]),
                    _select_ids(latest_edits),
                    _ID_COLUMNS,
                    "semi",
                )
                latest_edits = stage(
                    _get_latest_edits(existing.unionByName(latest_edits.frame))
                )
            self.latest.upsert(latest_edits.frame, _ID_COLUMNS)
            return latest_edits

        def quarantine_invalid() -> None:
            self.quarantine.upsert(
                edits.filter(f"NOT {VALID_EDIT}").dropDuplicates(["edit_id"]),
                ["edit_id"],
            )

        return run_concurrently(edits.sparkSession, upsert_valid, quarantine_invalid)[0]


class StoredRectangles:
    """The base rectangle table. ``edit_id`` identifies the edit that wrote each row."""

    def __init__(self, spark: SparkSession, folder: str):
        self.log = EditLog(spark, folder)
        self.table = Table.bucketed(spark, f"{folder}/rectangles", _ID_RANGE_KEYS)

    def build(self, rects: DataFrame) -> None:
        """Initialize the table from the rows with finite corners, unless it already exists."""
        if not self.table.exists:
            valid_rects = rects.filter(all_finite(*CORNERS))
            self.table.replace(
                valid_rects.selectExpr(
                    *_ID_COLUMNS, *CORNERS, "layer", "bigint(NULL) AS edit_id"
                )
            )

    def refresh(self, edits: DataFrame) -> None:
        """Apply a batch of edits."""

        def apply_edits(existing: DataFrame, latest_edits: Staged) -> DataFrame:
            unchanged = join_lookup(
                existing, _select_ids(latest_edits), _ID_COLUMNS, "anti"
            )
            return _puts(latest_edits).select(*existing.columns).unionByName(unchanged)

        self.table.merge(self.log.record(edits).frame, apply_edits)


class StoredJoin:
    """A materialized spatial join: the distinct ``wid`` and ``rect_id`` pairs whose boxes intersect."""

    def __init__(self, spark: SparkSession, folder: str, windows: DataFrame):
        self.log = EditLog(spark, folder)
        self.table = Table.bucketed(spark, f"{folder}/matches", _ID_RANGE_KEYS)
        self.windows = windows.select("wid", *BOX).distinct()

    def _matches(self, rects: DataFrame) -> DataFrame:
        return (
            join_boxes(_boxes(rects).distinct(), self.windows)
            .select("wid", *_ID_COLUMNS)
            .distinct()
        )

    def build(self, rects: DataFrame) -> None:
        """Initialize the table by joining all rectangles, unless it already exists."""
        if not self.table.exists:
            self.table.replace(self._matches(rects))

    def refresh(self, edits: DataFrame) -> DataFrame:
        """Rejoin the edited rectangles and return the changed pairs, with ``delta`` set to 'added' or 'removed'."""
        latest_edits = self.log.record(edits)
        old_matches = join_lookup(
            self.table.read(self.table.partitions_of(latest_edits.frame)),
            _select_ids(latest_edits),
            _ID_COLUMNS,
            "semi",
        )
        delta = checkpoint(
            old_matches.selectExpr("wid", *_ID_COLUMNS, "-1 AS change")
            .union(self._matches(_puts(latest_edits)).selectExpr("*", "1"))
            .groupBy("wid", *_ID_COLUMNS)
            .agg(*exprs("sum(change) AS change"))
            .filter("change != 0")
            .selectExpr(
                "wid", *_ID_COLUMNS, "IF(change > 0, 'added', 'removed') AS delta"
            )
        )

        def apply_delta(existing: DataFrame, changes: Staged) -> DataFrame:
            added = changes.frame.filter("delta = 'added'").drop("delta")
            return added.unionByName(
                join_lookup(existing, changes, ["wid", *_ID_COLUMNS], "anti")
            )

        self.table.merge(delta, apply_delta)
        return delta


def _merge_near_duplicate_boxes(boxes: DataFrame) -> DataFrame:
    """Collapse each cluster of near-duplicates to its bounding box, so a stored box matches it only once."""
    bounds = exprs(*alias_as_box(["min(xmin)", "min(ymin)", "max(xmax)", "max(ymax)"]))
    return checkpoint(pinned(boxes).groupBy(*ANCHOR).agg(*bounds).drop(*ANCHOR))


class StoredGroups:
    """A materialized mapping from each rectangle to its group (connected component).

    Groups whose origin is in the same grid cell of size ``region_side`` share a bucket. A refresh scans
    the table to find the affected groups, but shuffles only those groups and rewrites only their buckets.
    """

    def __init__(self, spark: SparkSession, folder: str, region_side: float = 1024):
        self.log = EditLog(spark, folder)
        self.table = Table.bucketed(
            spark, f"{folder}/groups", [Regions(region_side).of_point(GROUP)]
        )

    def build(self, rects: DataFrame) -> None:
        """Initialize the table by grouping all rectangles, unless it already exists."""
        if not self.table.exists:
            self.table.replace(merged_groups(_boxes(rects)))

    def refresh(self, edits: DataFrame) -> None:
        """Recompute the groups that lose a rectangle or are adjacent to a new one; no others can change."""
        latest_edits = self.log.record(edits)
        existing = self.table.read()
        new_boxes = _boxes(_puts(latest_edits))
        edited_groups = join_lookup(
            existing, _select_ids(latest_edits), _ID_COLUMNS, "semi"
        ).select(*GROUP)
        adjacent_groups = join_boxes(
            existing.select(*GROUP, *BOX), _merge_near_duplicate_boxes(new_boxes)
        ).select(*GROUP)
        affected_groups = stage(
            edited_groups.union(adjacent_groups).distinct(),
            partitions=self.table.partitions_sql,
        )

        partitions = affected_groups.measures["partitions"]
        partition_rows = self.table.read(partitions)
        unedited_members = join_lookup(
            join_lookup(partition_rows, affected_groups, GROUP, "semi"),
            _select_ids(latest_edits),
            _ID_COLUMNS,
            "anti",
        )
        regrouped = merged_groups(new_boxes.unionByName(unedited_members.drop(*GROUP)))
        self.table.replace(
            regrouped.unionByName(
                join_lookup(partition_rows, affected_groups, GROUP, "anti")
            ),
            partitions,
        )

    def sizes(self) -> DataFrame:
        """Return ``group_sizes`` for the current groups."""
        return group_sizes(self.table.read(), "rect_id")
