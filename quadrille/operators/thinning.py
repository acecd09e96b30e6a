"""Spatial thinning to an evenly spaced subset of points, for map markers and density-sensitive models.

The plane is divided into grid cells small enough to hold at most one representative each. Cells are
processed in phases, in a repeating pattern wide enough that cells of the same phase cannot conflict
(Wei, SIGGRAPH 2008). Each cell selects its most frequent location that is not too close to an earlier
representative. A phase takes one join and one aggregation and reads only its own locations. Any input
needs just 9 or 16 phases, and locations in a dense cluster are never compared pairwise.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from quadrille.functions.geometry import POINT, distance, floor_to
from quadrille.functions.sql import double, exprs, comma_separated, prefix_columns
from quadrille.operators.join import join_within_distance
from quadrille.plans.skew import join_lookup
from quadrille.plans.staging import Staged, scratch_path, stage_as_table

REPRESENTATIVE_COLUMNS = prefix_columns("kept_", POINT)

_CELL_KEYS = ("_west", "_south")
# A representative is replicated to up to four cells per phase, in rows up to three times its own size.
_GUARD_GROWTH = 12


@dataclass(frozen=True)
class _Pattern:
    """A grid of cells, keyed by lower-left corner, whose phases repeat every ``period`` cells on both axes.
    The cell ``side`` is a power of two, which keeps the arithmetic exact at any magnitude.
    """

    side: float
    period: int

    @classmethod
    def of(cls, spacing: float) -> "_Pattern":
        side = 2.0 ** math.floor(math.log2(spacing / 1.42))
        return cls(side, math.floor(spacing / side) + 2)

    def cell(self) -> list[str]:
        """Return select expressions for a location's cell keys."""
        return [
            f"{floor_to(axis, double(self.side))} AS {name}"
            for axis, name in zip(POINT, _CELL_KEYS)
        ]

    def turn(self) -> str:
        """Return SQL for a cell's zero-based phase."""
        column, row = (
            f"int(pmod({name}, {double(self.period * self.side)}) / {double(self.side)})"
            for name in _CELL_KEYS
        )
        return f"{column} * {self.period} + {row}"

    def guards(self, representatives: DataFrame, phase: int) -> DataFrame:
        """Collect nearby representatives as ``_guards`` for each cell of a phase, at most one per surrounding cell."""
        for name in _CELL_KEYS:
            neighbour_keys = comma_separated(
                f"{name} + {double(offset * self.side)}"
                for offset in range(1 - self.period, self.period)
            )
            representatives = representatives.selectExpr(
                f"* EXCEPT ({name})", f"explode(array({neighbour_keys})) AS {name}"
            )
        by_cell = representatives.filter(f"{self.turn()} = {phase}").groupBy(
            *_CELL_KEYS
        )
        return by_cell.agg(*exprs("collect_set(struct(x, y)) AS _guards"))


def _filed(points: DataFrame, pattern: _Pattern) -> DataFrame:
    """Materialize the distinct locations with their ``count`` and cell as Parquet, partitioned by ``_turn``."""
    location_counts = (
        points.selectExpr("x + 0D AS x", "y + 0D AS y").groupBy(*POINT).count()
    )
    locations = location_counts.selectExpr("*", *pattern.cell()).selectExpr(
        "*", f"{pattern.turn()} AS _turn"
    )
    locations.write.partitionBy("_turn").parquet(
        path := scratch_path(points.sparkSession, "turns")
    )
    return points.sparkSession.read.schema(locations.schema).parquet(path)


def _select_representatives(
    locations: DataFrame, pattern: _Pattern, spacing: float
) -> DataFrame:
    too_close = f"exists(_guards, guard -> {distance(POINT, prefix_columns('guard.', POINT))} <= {double(spacing)})"
    phase_results: list[Staged] = []
    for phase in range(pattern.period**2):
        candidates = locations.filter(f"_turn = {phase}")
        if phase_results:
            selected = _union_staged(phase_results)
            neighbours = selected.narrowed(
                pattern.guards(selected.frame, phase), _GUARD_GROWTH
            )
            candidates = join_lookup(candidates, neighbours, _CELL_KEYS, "left").filter(
                f"{too_close} IS NOT TRUE"
            )
        best = candidates.groupBy(*_CELL_KEYS).agg(
            *exprs("min(struct(-count AS rank, x, y)) AS best")
        )
        phase_results.append(
            stage_as_table(best.select(*_CELL_KEYS, "best.x", "best.y"))
        )
    return _union_staged(phase_results).frame.select(*POINT)


def _union_staged(parts: list[Staged]) -> Staged:
    sizes = {
        "rows": sum(part.rows for part in parts),
        "bytes": sum(part.size for part in parts),
    }
    return Staged(reduce(DataFrame.union, (part.frame for part in parts)), sizes)


def assign_representatives(points: DataFrame, spacing: float) -> DataFrame:
    """Return each distinct location with its row ``count`` and its nearest representative as ``kept_x``,
    ``kept_y`` and ``dist``. Ties are broken by the smallest (x, y).

    Representatives are more than ``spacing`` apart, and every location is within that distance of one.
    Each cell selects by highest row count, then smallest (x, y), so the result does not depend on row
    order or partitioning.
    """
    if not 1e-100 < spacing < 1e100:
        raise ValueError("the spacing must lie between 1e-100 and 1e100")
    locations = _filed(points, pattern := _Pattern.of(spacing))
    candidates = join_within_distance(
        locations,
        _select_representatives(locations, pattern, spacing).toDF(
            *REPRESENTATIVE_COLUMNS
        ),
        REPRESENTATIVE_COLUMNS,
        spacing,
    )
    nearest = candidates.groupBy(*POINT, "count").agg(
        *exprs(
            f"min(struct(dist, {comma_separated(REPRESENTATIVE_COLUMNS)})) AS nearest"
        )
    )
    return nearest.select(
        *POINT, "count", *prefix_columns("nearest.", [*REPRESENTATIVE_COLUMNS, "dist"])
    )


def thin_points(points: DataFrame, spacing: float) -> DataFrame:
    """Return the representatives from ``assign_representatives``, each with the ``n_points`` and
    ``n_locations`` assigned to it and the ``max_dist`` to them."""
    aggregates = exprs(
        "sum(count) AS n_points", "count(*) AS n_locations", "max(dist) AS max_dist"
    )
    return (
        assign_representatives(points, spacing)
        .groupBy(*REPRESENTATIVE_COLUMNS)
        .agg(*aggregates)
        .withColumnsRenamed(dict(zip(REPRESENTATIVE_COLUMNS, POINT)))
    )
