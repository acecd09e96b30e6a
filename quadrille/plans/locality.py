"""Bucket keys that co-locate rows that tend to be updated together."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from quadrille.functions.geometry import BOX, POINT, Box, Point
from quadrille.functions.sql import double, comma_separated
from quadrille.sources.store import Table

_IDS_PER_RANGE = 1024
# Each box is indexed in the finest of these grids whose cells are large enough for it. A region
# is several cells wide, so a lookup rarely has to read an adjacent region.
_SCALES = (1, 16, 256, 4096)
_CELL_BITS = 3
# A lookup spanning more regions than this falls back to a full scan instead of enumerating them.
_MAX_REGIONS = 4096


def id_range_expr(column: str) -> str:
    """Return SQL for a key shared by consecutive ids, since inserts and bulk updates affect contiguous ranges."""
    return f"{column} DIV {_IDS_PER_RANGE}"


@dataclass(frozen=True)
class Regions:
    """Square regions of width ``side``, whose ``region`` id is a table's bucket key."""

    side: float

    def _cell(self, coordinate: str, scale: object) -> str:
        return f"floor({coordinate} / {double(self.side / 2**_CELL_BITS)} / {scale})"

    def _region(self, point: Point, scale: int) -> str:
        return f"xxhash64({scale}, {comma_separated(f'{self._cell(axis, scale)} >> {_CELL_BITS}' for axis in point)})"

    def of_point(self, point: Point = POINT) -> str:
        """Return SQL for the region containing a point."""
        return self._region(point, _SCALES[0])

    def of_box(self) -> str:
        """Return SQL for the region of a box's lower-left corner, in the finest grid where the box
        spans at most two cells per axis. Boxes too large for any grid are assigned region 0.
        """
        cases = []
        for scale in _SCALES:
            west, south, east, north = (self._cell(bound, scale) for bound in BOX)
            fits_grid = f"try_subtract({east}, {west}) <= 1 AND try_subtract({north}, {south}) <= 1"
            cases.append(f"WHEN {fits_grid} THEN {self._region(BOX[:2], scale)}")
        return f"CASE {' '.join(cases)} ELSE 0L END"

    def _reached(
        self, df: DataFrame, box: Box, scales: tuple[int, ...], back: int
    ) -> DataFrame:
        """Return the regions each box overlaps when padded ``back`` cells west and south, or null if too many."""
        west, south = (
            f"try_subtract({self._cell(bound, 'scale')}, {back})" for bound in box[:2]
        )
        east, north = (self._cell(bound, "scale") for bound in box[2:])
        scaled_df = df.selectExpr(
            "*", f"explode(array({comma_separated(scales)})) AS scale"
        )
        bounds_df = scaled_df.selectExpr(
            "scale", *(f"{cell} >> {_CELL_BITS}" for cell in (west, south, east, north))
        )
        within_limit = f"(east - west + 1D) * (north - south + 1D) <= {_MAX_REGIONS}"
        column_regions = "transform(sequence(south, north), j -> xxhash64(scale, i, j))"
        all_regions = f"flatten(transform(sequence(west, east), i -> {column_regions}))"
        ranges_df = bounds_df.toDF("scale", "west", "south", "east", "north")
        return ranges_df.selectExpr(
            f"explode_outer(IF({within_limit}, {all_regions}, NULL)) AS region"
        )

    def with_points_in(self, df: DataFrame, box: Box = BOX) -> DataFrame:
        """Return the regions that may contain points covered by the input boxes."""
        return self._reached(df, box, _SCALES[:1], back=0)

    def with_boxes_touching(self, df: DataFrame) -> DataFrame:
        """Return the regions that may contain boxes intersecting the input boxes."""
        return self._reached(df, BOX, _SCALES, back=1).union(df.selectExpr("0L"))


def read_regions(table: Table, regions: DataFrame) -> DataFrame:
    """Read the buckets containing the given regions, or the whole table if any region is null."""
    partitions, needs_full_scan = regions.selectExpr(
        table.partitions_sql, "bool_or(region IS NULL)"
    ).first()
    return table.read(None if needs_full_scan else partitions)
