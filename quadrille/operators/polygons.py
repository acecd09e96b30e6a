"""Point-in-polygon joins for polygons that may be concave, self-intersecting, multipart or have holes.

Uses ray casting: a point is inside if an eastward ray crosses an odd number of edges. Crossings can be
counted in any order, so polygons are never collected, and rays only need to be traced locally. Each ring
is divided into columns about as wide as its edges. Beyond a column's east boundary, a ray crosses a chain
of edges an odd number of times exactly when its y is between those of the chain's endpoints. A polygon's
chains therefore reduce to a few disjoint parity intervals on that boundary. A point needs only the edges
at its y in its own column and at most one interval, however many edges lie further east. Edges and parity
intervals (together, barriers) are assigned to the point tiles they overlap. Crossings are then counted
for whole runs of points, avoiding a cross join between long edges and points (see ``kernels.rays``).
"""

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quadrille.functions.geometry import (
    BOX,
    CORNERS,
    POINT,
    alias_as_box,
    buffered_bounds,
)
from quadrille.functions.sql import double, exprs, comma_separated
from quadrille.kernels.columns import (
    chunks,
    take_with_columns,
    factorize_keys,
    columns_to_matrix,
    run_start_mask,
)
from quadrille.kernels.rays import Rays
from quadrille.plans.numbering import numbered
from quadrille.plans.skew import join_lookup
from quadrille.plans.staging import checkpoint, stage, stage_as_table
from quadrille.plans.tiling import Tiling

_COLUMNS = ("_width", "_left", "_right")
_BARRIER_BATCH_SIZE = 50_000
# A tile is split across tasks when its barrier count exceeds this multiple of the per-task row limit.
_OVERLOAD_FACTOR = 4


def _edges(vertices: DataFrame, key: str) -> DataFrame:
    """Build the edges ``x1, y1, x2, y2`` of closed rings, lower endpoint first. Each has its ring's column
    ``_width`` (a power of two) and the column indices of its ``_left`` and ``_right`` endpoints.
    """
    ring_keys = [key, "ring"]
    pos_ranges = vertices.groupBy(*ring_keys).agg(
        *exprs("min(pos) AS _start", "max(pos) AS _end")
    )
    next_pos = "IF(pos = _end, _start, pos + 1) AS pos"
    starts = join_lookup(vertices, pos_ranges, ring_keys).selectExpr(
        *ring_keys, next_pos, "struct(y, x) AS one"
    )
    endpoints = starts.join(
        vertices.selectExpr(*ring_keys, "pos", "struct(y, x) AS other"),
        [*ring_keys, "pos"],
    )
    corners = (
        f"{func}(one, other).{axis}" for func in ("least", "greatest") for axis in POINT
    )
    edges = checkpoint(
        endpoints.selectExpr(*ring_keys, *corners).toDF(*ring_keys, *CORNERS)
    )

    half_width = f"greatest(avg(abs(x2 / 2 - x1 / 2)), max(greatest(abs(x1), abs(x2))) * {double(2**-50)}, 1e-300D)"
    widths = edges.groupBy(*ring_keys).agg(
        *exprs(f"pow(2D, least(ceil(log2({half_width})) + 1, 1023)) AS _width")
    )
    column_indices = (
        "floor(least(x1, x2) / _width) AS _left",
        "floor(greatest(x1, x2) / _width) AS _right",
    )
    return join_lookup(edges, widths, ring_keys).selectExpr(
        key, *CORNERS, "_width", *column_indices
    )


def _crossing_parity_intervals(edges: DataFrame, key: str) -> DataFrame:
    """Return each column's intervals ``y1`` to ``y2`` where a ray crosses an odd number of edges beyond the
    column. A closed ring crosses a column boundary an even number of times, so the y values pair up.
    """
    column_keys = [key, "_width", "_left"]
    crossings = edges.filter("_left < _right").selectExpr(
        key,
        "_width",
        "explode(sequence(_left, _right - 1)) AS _left",
        "IF(x1 < x2, y2, y1) AS y",
    )
    paired = numbered(crossings, [*column_keys, "y"]).groupBy(
        *column_keys, *exprs("(pos - 1) DIV 2")
    )
    intervals = paired.agg(*exprs("min(y) AS y1", "max(y) AS y2")).filter("y1 < y2")
    return intervals.selectExpr(*column_keys, "_left AS _right", "y1", "y2")


def ray_barriers(vertices: DataFrame, key: str) -> DataFrame:
    """Return edges and parity intervals (null x), each with a bounding box of the points it can affect."""
    edges = _edges(vertices, key)
    bounds = (
        "_left * _width",
        "y1",
        "nvl(greatest(x1, x2), (_right + 1) * _width)",
        "y2",
    )
    west, _, east, _ = buffered_bounds(bounds, "_width * 1e-9D")
    barriers = edges.unionByName(
        _crossing_parity_intervals(edges, key), allowMissingColumns=True
    )
    return barriers.selectExpr("*", *alias_as_box((west, "y1", east, "y2")))


def _flatten_columns(values: pa.ChunkedArray) -> list:
    """Flatten nested values into scalar columns that uniquely identify them."""
    if pa.types.is_struct(values.type):
        return [
            values.is_null(),
            *(
                column
                for field in values.flatten()
                for column in _flatten_columns(field)
            ),
        ]
    return [
        (
            pa.array(map(repr, values.to_pylist()))
            if pa.types.is_nested(values.type)
            else values
        )
    ]


def _polygon_numbers(keys: pa.ChunkedArray) -> np.ndarray:
    columns = {
        str(index): column for index, column in enumerate(_flatten_columns(keys))
    }
    return factorize_keys(pa.table(columns), list(columns))


def _split_batches_by_turn(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split sorted batches wherever ``_turn`` changes."""
    for batch in batches:
        run_starts = np.flatnonzero(run_start_mask(batch["_turn"].to_numpy())).tolist()
        yield from (
            batch[start:end] for start, end in pairwise([*run_starts, len(batch)])
        )


def _cast_rays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer the locations of each even ``_turn`` and stream the next turn's barriers against their rays."""
    rays = expected_turn = None
    for turn, turn_batches in groupby(
        _split_batches_by_turn(batches), lambda batch: batch["_turn"][0].as_py()
    ):
        if turn % 2 == 0:
            rays = Rays(
                np.hstack(
                    [columns_to_matrix(batch, CORNERS[:2]) for batch in turn_batches]
                )
            )
            expected_turn = turn + 1
        elif turn == expected_turn:
            for barriers in chunks(turn_batches, _BARRIER_BATCH_SIZE):
                polygon_ids = _polygon_numbers(barriers["_key"])
                first_rows = np.unique(polygon_ids, return_index=True)[1]
                for matched_ids, (x, y), on_border in rays.contacts(
                    polygon_ids,
                    columns_to_matrix(barriers, CORNERS),
                    columns_to_matrix(barriers, _COLUMNS),
                ):
                    border_flags = np.full(len(matched_ids), on_border)
                    yield from take_with_columns(
                        barriers,
                        ["_key"],
                        first_rows[matched_ids],
                        x=x,
                        y=y,
                        _is_on=border_flags,
                    ).to_batches()


def ray_contacts(locations: DataFrame, vertices: DataFrame, key: str) -> DataFrame:
    """Match distinct locations to polygon ``key`` values. Emit one row per subset of a polygon's barriers that the
    location's ray crosses an odd number of times, plus one with ``_is_on`` set per subset the location lies on.
    """
    distinct_points = stage(locations.select(*POINT).distinct())
    tiling = Tiling(distinct_points)
    barriers = tiling.place(
        ray_barriers(vertices, key).withColumnRenamed(key, "_key"), BOX
    )
    barriers = stage_as_table(barriers.select("tile", "_key", *CORNERS, *_COLUMNS))
    max_task_rows = _OVERLOAD_FACTOR * tiling.limits.task_rows
    salt_counts = stage(
        barriers.frame.groupBy("tile").agg(
            *exprs(f"ceil(count(*) / {max_task_rows}) AS _shares")
        )
    )
    tiled_points = tiling.place(distinct_points.frame, POINT * 2).selectExpr(
        "tile", "double(x) AS x1", "double(y) AS y1"
    )
    tiled_points = join_lookup(tiled_points, salt_counts, ["tile"]).selectExpr(
        "*", "explode(sequence(0L, _shares - 1)) AS _share"
    )
    salt_expr = (
        f"pmod(xxhash64({comma_separated(barriers.frame.columns)}), _shares) AS _share"
    )
    salted_barriers = join_lookup(barriers.frame, salt_counts, ["tile"]).selectExpr(
        "*", salt_expr
    )
    turn_expr = (
        f"2 * (_share * {tiling.tiles} + tile) + int(_width IS NOT NULL) AS _turn"
    )
    num_partitions = max(
        min(tiling.tiles, 4 * tiling.limits.partitions),
        barriers.rows // max_task_rows + 1,
    )
    rows = (
        salted_barriers.unionByName(tiled_points, allowMissingColumns=True)
        .selectExpr("_key", *CORNERS, *_COLUMNS, turn_expr)
        .repartitionById(num_partitions | 1, *exprs("int(_turn DIV 2)"))
        .sortWithinPartitions("_turn", "_key")
    )
    schema = rows.selectExpr(
        "_key", "x1 AS x", "y1 AS y", "true AS _is_on"
    ).schema.toNullable()
    return rows.mapInArrow(_cast_rays, schema).withColumnRenamed("_key", key)


def locate_in_polygons(
    locations: DataFrame, vertices: DataFrame, key: str
) -> DataFrame:
    """Return the ``relation``, 'border' or 'inside', for each polygon ``key`` and distinct location it covers.

    Polygons are given as vertex rows ``x``, ``y`` with a ``ring`` and a consecutive ``pos`` along it.
    Rings are implicitly closed and may have either winding order. All edges count, including
    duplicate and zero-length edges. Predicates are evaluated exactly on the stored doubles.
    """
    relation = "CASE WHEN bool_or(_is_on) THEN 'border' WHEN count(*) % 2 = 1 THEN 'inside' END AS relation"
    contacts = ray_contacts(locations, vertices, key)
    return (
        contacts.groupBy(key, *POINT)
        .agg(*exprs(relation))
        .filter("relation IS NOT NULL")
    )


def join_polygons(points: DataFrame, vertices: DataFrame, key: str) -> DataFrame:
    """Join each point row to the polygons that cover it, adding the ``relation`` from ``locate_in_polygons``."""
    return join_lookup(points, locate_in_polygons(points, vertices, key), POINT)
