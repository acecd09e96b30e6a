"""Track segments between a device's consecutive fixes, and traffic metrics for the windows they cross."""

from datetime import timedelta
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from quadrille.functions.geometry import (
    BOX,
    CORNERS,
    alias_as_box,
    distance,
    point_in_box,
    normalize_corners,
)
from quadrille.functions.sql import double, exprs, interval
from quadrille.kernels.orientation import cross
from quadrille.operators.join import OTHER_BOX, join_boxes
from quadrille.operators.piles import build_bundle_tree, trim_box_clusters
from quadrille.operators.tracks import number_fixes
from quadrille.plans.skew import join_lookup
from quadrille.plans.staging import stage, stage_as_table

_START, _END = CORNERS[:2], CORNERS[2:]


def track_segments(
    points: DataFrame, device: str, time: str, max_length: float, gap: timedelta
) -> DataFrame:
    """Return the segments ``x1, y1, x2, y2`` between a device's consecutive fixes, each with a ``leg``
    number and ``length``. Segments that exceed ``max_length`` or last longer than ``gap`` are dropped.
    """
    fixes = number_fixes(points, device, time)
    starts = fixes.selectExpr(
        device, "fix_no AS leg", f"{time} AS left_at", "x AS x1", "y AS y1"
    )
    ends = fixes.selectExpr(
        device, "fix_no - 1 AS leg", f"{time} AS reached_at", "x AS x2", "y AS y2"
    )
    segments = stage(
        starts.join(ends, [device, "leg"])
        .filter(f"reached_at - left_at <= {interval(gap)}")
        .selectExpr(
            device,
            "leg",
            "left_at",
            "reached_at",
            *CORNERS,
            f"{distance(_START, _END)} AS length",
        )
        .filter(f"length <= {double(max_length)}")
    )
    # Small inputs are numbered in a single task, so repartition to parallelize downstream work.
    return segments.spread() if segments.fits_task else segments.frame


def _penetration_depth_sql() -> str:
    """Return SQL for how far a segment's line penetrates a window, in units of the rounding error bound."""
    (west, south, east, north), dx, dy = OTHER_BOX, "(x2 - x1)", "(y2 - y1)"
    projected_extent = (
        f"abs({dx}) * ({north} - {south}) + abs({dy}) * ({east} - {west})"
    )
    offset = f"abs({dx} * (({south} - y1) + ({north} - y1)) - {dy} * (({west} - x1) + ({east} - x1)))"
    # If the bounding boxes overlap, every edge is within the window size plus the segment length of the start.
    error_bound = f"1e-14D * ({projected_extent} + abs({dx} * {dy})) + 1e-300D"
    return f"nanvl(({projected_extent} - {offset}) / ({error_bound}), 0D)"


def window_candidates(segments: DataFrame, windows: DataFrame, key: str) -> DataFrame:
    """Pair segments with the trimmed windows they may intersect, flagging definite matches as ``is_sure``.
    The bundle tree of each window cluster is traversed level by level."""
    west, south, east, north = OTHER_BOX
    may_intersect = f"xmax > {west} AND xmin < {east} AND ymax > {south} AND ymin < {north} AND {_penetration_depth_sql()} >= -1"
    segment_boxes = segments.selectExpr("*", *alias_as_box(normalize_corners()))
    tree = stage(build_bundle_tree(trim_box_clusters(windows, [key])))
    child_nodes = tree.narrowed(
        tree.frame.filter("parent IS NOT NULL").withColumnsRenamed(
            dict(zip(BOX, OTHER_BOX))
        )
    )
    pairs = join_boxes(segment_boxes, tree.frame.filter("parent IS NULL"))
    leaf_matches = []
    while True:
        candidates = pairs.filter(may_intersect).selectExpr(
            "* EXCEPT (parent)", f"{_penetration_depth_sql()} > 1 AS is_sure"
        )
        matches = stage_as_table(candidates, bundles="count(bundle)")
        leaf_matches.append(matches.frame.filter("bundle IS NULL").drop("bundle"))
        if not matches.measures["bundles"]:
            return reduce(DataFrame.unionByName, leaf_matches)
        frontier = matches.frame.filter("bundle IS NOT NULL").selectExpr(
            *segment_boxes.columns, "bundle AS parent"
        )
        pairs = join_lookup(frontier, child_nodes, ["parent"])


def _entering(pairs: DataFrame) -> DataFrame:
    """Keep candidates whose window has corners on both sides of the segment's line, using an exact test."""

    def line_crosses_window(*columns: pa.Array) -> pa.Array:
        *endpoints, west, south, east, north = (column.to_numpy() for column in columns)
        orientations = np.array(
            [cross(*endpoints, x, y) for x in (west, east) for y in (south, north)]
        )
        return pa.array((orientations > 0).any(axis=0) & (orientations < 0).any(axis=0))

    verified_pairs = pairs.filter("NOT is_sure").filter(
        arrow_udf(line_crosses_window, "boolean")(*CORNERS, *OTHER_BOX)
    )
    return pairs.filter("is_sure").union(verified_pairs)


def window_traffic(
    segments: DataFrame, windows: DataFrame, device: str, key: str
) -> DataFrame:
    """Per ``key``, count the moving ``track_segments`` that intersect a window's interior, their devices and
    the passes (neither endpoint inside), and sum their ``inside_length``, counting overlaps once.
    """
    (west, east), (south, north) = (
        [
            f"try_divide({side} - {start}, {end} - {start})"
            for side in OTHER_BOX[axis::2]
        ]
        for axis, (start, end) in enumerate(zip(_START, _END))
    )
    preceding_rows = f"PARTITION BY {key}, leg ORDER BY enters ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        _entering(
            window_candidates(segments.filter("x1 != x2 OR y1 != y2"), windows, key)
        )
        .selectExpr(
            *(key, device, "leg", "length"),
            f"greatest(0D, least({west}, {east}), least({south}, {north})) AS enters",
            f"least(1D, greatest({west}, {east}), greatest({south}, {north})) AS leaves",
            f"{point_in_box(_START, OTHER_BOX)} OR {point_in_box(_END, OTHER_BOX)} AS stops",
        )
        .selectExpr(
            "*",
            f"greatest(leaves - greatest(enters, max(leaves) OVER ({preceding_rows})), 0D) AS share",
        )
        .groupBy(key, "leg", device)
        .agg(*exprs("sum(share * length) AS length", "bool_or(stops) AS stops"))
        .groupBy(key)
        .agg(
            *exprs(
                "count(*) AS n_legs",
                f"count(DISTINCT {device}) AS n_devices",
                "count_if(NOT stops) AS n_passes",
                "sum(length) AS inside_length",
            )
        )
    )
