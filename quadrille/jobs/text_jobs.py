"""End-to-end jobs that read and write text files.

Each job fails if ``output`` already exists, and marks its output complete only when it finishes.
Invalid lines are quarantined with a rejection reason in one Parquet directory per input under
``<output>.rejected``; with ``strict`` they also fail the job. Each job returns the rows it wrote,
with their line number in ``pos``.
"""

from concurrent.futures import Future
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quadrille.functions.geometry import BOX, POINT, point_in_box
from quadrille.functions.text import format_id_list, format_point
from quadrille.operators import closest, hull, hull_measures
from quadrille.operators.join import collect_id_chunks, collect_id_lists, join_windows
from quadrille.operators.outline import outline_nodes
from quadrille.operators.polygons import join_polygons
from quadrille.operators.range_query import QueryWindow
from quadrille.operators.skyline import skylines
from quadrille.operators.union import outline_corners
from quadrille.plans.concurrency import run_in_background, run_concurrently
from quadrille.plans.numbering import numbered
from quadrille.plans.skew import join_lookup
from quadrille.plans.staging import Staged, checkpoint, stage_as_table
from quadrille.sources import text, wkt
from quadrille.sources.sinks import fail_if_exists, write_lines

JOIN_MODES = {"points": text.POINTS_WITH_ID, "rectangles": text.RECTS_WITH_ID}

_HULL_SAMPLE_FRACTION = 0.01


def rejects_path(output: str, input_name: str = "input") -> str:
    """Return the path for the rejected lines of a job's 'input' or 'windows'."""
    return f"{output.rstrip('/')}.rejected/{input_name}"


class _JobRun:
    """A single job run. Rejected lines are saved during computation, before any output is written."""

    def __init__(self, spark: SparkSession, output: str, strict: bool):
        fail_if_exists(spark, output)
        self.spark = spark
        self.output = output
        self.strict = strict
        self._storing_rejects: list[Future] = []

    def read(
        self,
        path: str,
        line_format: text.LineFormat,
        input_name: str = "input",
        **options,
    ) -> Staged:
        text_input = text.TextInput(self.spark, path, line_format, **options)
        write_rejects = partial(
            text_input.keep_rejected, rejects_path(self.output, input_name), self.strict
        )
        if self.strict:
            write_rejects()
        else:
            self._storing_rejects.append(run_in_background(self.spark, write_rejects))
        return text_input.accepted

    def read_outer_points(self, path: str) -> DataFrame:
        """Read the ``x,y`` points that are convex hull candidates. Only a sample is parsed twice."""
        sample = text.parse_lines(
            text.read_lines(self.spark, path).sample(_HULL_SAMPLE_FRACTION, seed=0),
            text.POINTS,
        )
        return self.read(
            path, text.POINTS, where=hull.may_be_vertex(sample.filter("verdict = 'ok'"))
        ).frame

    def write(
        self, df: DataFrame, line_expr: str, single_file: bool, by: str | None = None
    ) -> DataFrame:
        for future in self._storing_rejects:
            future.result()
        write_lines(df, line_expr, self.output, single_file=single_file, by=by)
        return df

    def write_lists(
        self, matches: DataFrame, ids_per_line: int | None, single_file: bool
    ) -> DataFrame:
        if ids_per_line:
            id_lists = collect_id_chunks(matches, ["wid"], "id", ids_per_line)
            sort_cols = ["wid", "part"]
        else:
            id_lists = collect_id_lists(matches, ["wid"], "id")
            sort_cols = ["wid"]
        lines = id_lists.selectExpr(
            *sort_cols, "n_matches", f"{format_id_list('wid', 'ids')} AS line"
        )
        return self.write(numbered(lines, sort_cols), "line", single_file)

    def write_pair(self, pair: DataFrame) -> DataFrame:
        endpoints = checkpoint(
            pair.selectExpr("stack(2, 1, x1, y1, 2, x2, y2) AS (pos, x, y)", "dist")
        )
        return self.write(endpoints, format_point(), single_file=True)


def read_query_window(
    spark: SparkSession, path: str, quarantine_path: str, *, strict: bool = False
) -> QueryWindow:
    """Read the first valid ``x1,y1,x2,y2`` line under ``path``, writing invalid lines to ``quarantine_path``."""
    text_input = text.TextInput(spark, path, text.RECTS, with_place=True)
    text_input.keep_rejected(quarantine_path, strict)
    first_row = text_input.accepted.frame.orderBy("place").select(*BOX).first()
    if first_row is None:
        raise ValueError(f"{path} holds no usable window")
    return QueryWindow(*first_row)


def range_query(
    spark: SparkSession,
    source: str,
    window: str,
    output: str,
    *,
    strict: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Write the ids of the ``id,x,y`` points strictly inside the first window, in ascending order."""
    run = _JobRun(spark, output, strict)
    bounds = read_query_window(
        spark, window, rejects_path(output, "windows"), strict=strict
    ).bounds
    matches = run.read(source, text.POINTS_WITH_ID, where=point_in_box(POINT, bounds))
    return run.write(
        numbered(matches.narrowed(matches.frame.select("id")), ["id"]),
        "id",
        single_file,
    )


def join_mode(spark: SparkSession, source: str) -> str:
    """Return 'points' if the first line, valid or not, has exactly three fields, otherwise 'rectangles'."""
    return (
        "points"
        if (text.read_first_line(spark, source) or "").count(",") == 2
        else "rectangles"
    )


def spatial_join(
    spark: SparkSession,
    source: str,
    windows: str,
    output: str,
    *,
    mode: str | None = None,
    ids_per_line: int | None = None,
    strict: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Write ``wid,id,id,...`` for every window id with a match, sorted lexicographically by ``wid``.

    ``id,x,y`` points match the ``wid,x1,y1,x2,y2`` windows that strictly contain them, and
    ``id,x1,y1,x2,y2`` rectangles match the windows they intersect. If ``mode`` is omitted, it is
    inferred from the first line of the source. ``ids_per_line`` splits longer lists across multiple
    lines, so that no task has to hold all of a window's matches.
    """
    run = _JobRun(spark, output, strict)
    mode = mode or join_mode(spark, source)
    geometries, window_boxes = run_concurrently(
        spark,
        lambda: run.read(source, JOIN_MODES[mode]),
        lambda: run.read(windows, text.WINDOWS, "windows"),
    )
    matches = join_windows(geometries.frame, window_boxes.frame)
    return run.write_lists(matches, ids_per_line, single_file).selectExpr(
        "*", f"'{mode}' AS join_mode"
    )


def polygon_join(
    spark: SparkSession,
    source: str,
    polygons: str,
    output: str,
    *,
    border: bool = False,
    ids_per_line: int | None = None,
    strict: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Run a point-in-polygon join and write ``wid,id,id,...`` in the same format as the window join.

    Each window is a line ``wid,POLYGON ((x y, ...))`` or ``wid,MULTIPOLYGON (...)``. The ``id,x,y``
    points are matched using the even-odd rule; points on a ring match only if ``border`` is set.
    """
    run = _JobRun(spark, output, strict)
    points, geometries = run_concurrently(
        spark,
        lambda: run.read(source, text.POINTS_WITH_ID),
        lambda: run.read(polygons, wkt.POLYGONS, "windows"),
    )
    keyed_polygons = stage_as_table(
        geometries.frame.selectExpr(
            "monotonically_increasing_id() AS polygon", "wid", "rings"
        )
    ).frame
    covered_points = join_polygons(
        points.frame,
        stage_as_table(wkt.explode_ring_vertices(keyed_polygons, "polygon")).frame,
        "polygon",
    )
    matches = join_lookup(
        covered_points.filter(f"{border} OR relation = 'inside'"),
        keyed_polygons.drop("rings"),
        ["polygon"],
    )
    return run.write_lists(matches, ids_per_line, single_file)


def rectangle_union(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    all_nodes: bool = False,
    strict: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Compute the union of the ``x1,y1,x2,y2`` rectangles and write its sorted outline vertices.

    ``all_nodes`` also includes the collinear points where rectangles meet along a straight edge.
    """
    run = _JobRun(spark, output, strict)
    boxes = run.read(source, text.RECTS_WITH_HEADERS)
    vertices = outline_nodes(boxes.frame) if all_nodes else outline_corners(boxes)
    return run.write(
        numbered(vertices.select(*POINT), POINT), format_point(), single_file
    )


def convex_hull(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    strict: bool = False,
    single_file: bool = True,
) -> DataFrame:
    """Write the convex hull vertices of the ``x,y`` points, sorted by x and then y."""
    run = _JobRun(spark, output, strict)
    vertices = hull.convex_hull(run.read_outer_points(source)).select(*POINT)
    return run.write(numbered(vertices, POINT), format_point(), single_file)


def skyline(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    strict: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Write the skyline (non-dominated points) of the ``x,y`` points, sorted by x.

    The output is partitioned by the four preference directions; for example, ``direction=ne`` maximizes x and y.
    """
    run = _JobRun(spark, output, strict)
    skyline_points = checkpoint(skylines(run.read(source, text.POINTS).frame))
    return run.write(
        skyline_points.orderBy("direction", "pos"),
        format_point(),
        single_file,
        by="direction",
    )


def closest_pair(
    spark: SparkSession, source: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Write the closest pair of distinct ``x,y`` points, sorted by x and then y."""
    run = _JobRun(spark, output, strict)
    return run.write_pair(
        closest.closest_pair(run.read(source, text.POINTS, distinct=True))
    )


def farthest_pair(
    spark: SparkSession, source: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Write the farthest pair of ``x,y`` points, sorted by x and then y."""
    run = _JobRun(spark, output, strict)
    return run.write_pair(hull_measures.farthest_pair(run.read_outer_points(source)))
