"""Rectangle version history (SCD Type 2) and as-of joins of points against it."""

from pyspark.sql import DataFrame

from quadrille.functions.geometry import BOX, CORNERS
from quadrille.functions.sql import exprs, comma_separated
from quadrille.jobs.edits import VALID_EDIT
from quadrille.operators.join import join_points
from quadrille.operators.validation import usable_boxes
from quadrille.plans.numbering import numbered
from quadrille.plans.skew import join_lookup
from quadrille.plans.staging import checkpoint, stage
from quadrille.sources.sinks import replace_parquet

_HOT_KEY_PUT_THRESHOLD = 64


def write_history(rects: DataFrame, edits: DataFrame, output_dir: str) -> DataFrame:
    """Write and return ``<output_dir>/history``, quarantining invalid edits in ``<output_dir>/invalid_edits``.

    Each version has a ``rect_id``, a box and the ``edit_id`` that created it. It is valid from ``valid_from``
    (inclusive) to ``valid_to`` (exclusive); null means unbounded. If an id has several edits with the
    same timestamp, only the highest ``edit_id`` is applied.
    """
    replace_parquet(
        edits.filter(f"NOT {VALID_EDIT}").dropDuplicates(["edit_id"]),
        f"{output_dir}/invalid_edits",
    )
    latest_edit_expr = (
        f"max(struct(edit_id, edit_kind, {comma_separated(CORNERS)})) AS edit"
    )
    deduped_edits = (
        edits.filter(VALID_EDIT)
        .groupBy("rect_id", "edited_at")
        .agg(*exprs(latest_edit_expr))
    )
    ordered_edits = numbered(
        deduped_edits.selectExpr("rect_id", "edited_at AS valid_from", "edit.*"),
        ["rect_id", "valid_from"],
    )
    end_times = ordered_edits.selectExpr(
        "rect_id", "pos - 1 AS pos", "valid_from AS valid_to"
    )
    put_versions = usable_boxes(ordered_edits.filter("edit_kind = 'put'")).join(
        end_times, ["rect_id", "pos"], "left"
    )
    first_edits = ordered_edits.groupBy("rect_id").agg(
        *exprs("min(valid_from) AS valid_to")
    )
    initial_versions = join_lookup(
        usable_boxes(rects).select("rect_id", *BOX).distinct(),
        first_edits,
        ["rect_id"],
        "left",
    )
    versions = put_versions.unionByName(initial_versions, allowMissingColumns=True)
    return replace_parquet(
        versions.select("rect_id", "edit_id", "valid_from", "valid_to", *BOX),
        f"{output_dir}/history",
    )


def _epoch_seconds(time_col: str) -> str:
    return f"bigint(cast({time_col} - TIMESTAMP_NTZ '1970-01-01' AS INTERVAL SECOND))"


def _time_bucket(time_col: str) -> str:
    """Return SQL for a timestamp's bucket index, where each bucket spans ``16 ** _level`` seconds."""
    return f"shiftright({_epoch_seconds(time_col)}, 4 * _level)"


def find_version_candidates(
    points: DataFrame, history: DataFrame, time_col: str
) -> DataFrame:
    """Join points to candidate versions that contain them, a superset of those valid at ``time_col``.

    Each version of a hot key (a frequently edited id) is assigned to one or two time buckets sized to
    its validity interval, so that a point is not joined to every version of that id.
    """
    hot_keys = stage(
        history.groupBy("rect_id")
        .agg(*exprs("count(edit_id) AS _puts"))
        .filter(f"_puts > {_HOT_KEY_PUT_THRESHOLD}")
    )
    if not hot_keys.rows:
        return join_points(points, history)
    level_expr = f"int(ceil(log2({_epoch_seconds('valid_to')} - {_epoch_seconds('valid_from')} + 1) / 4))"
    versions = join_lookup(history, hot_keys, ["rect_id"], "left")
    versions = versions.selectExpr(
        "* EXCEPT (_puts)", f"IF(_puts IS NULL, NULL, {level_expr}) AS _level"
    )
    versions = stage(versions, levels="array_join(collect_set(string(_level)), ',')")
    unbucketed_matches = join_points(
        points, versions.frame.filter("_level IS NULL").drop("_level")
    )
    if not (levels := versions.measures["levels"]):
        return unbucketed_matches
    buckets_expr = f"explode(sequence({_time_bucket('valid_from')}, {_time_bucket('valid_to')})) AS _slot"
    bucketed_versions = versions.frame.filter("_level IS NOT NULL").selectExpr(
        "*", buckets_expr
    )
    points_by_level = points.selectExpr("*", f"explode(array({levels})) AS _level")
    bucketed_matches = join_points(
        points_by_level.selectExpr("*", f"{_time_bucket(time_col)} AS _slot"),
        bucketed_versions,
        on=["_level", "_slot"],
    )
    return unbucketed_matches.unionByName(bucketed_matches.drop("_level", "_slot"))


def join_points_as_of(
    points: DataFrame, history: DataFrame, time_col: str
) -> DataFrame:
    """Return each point row once per ``rect_id`` that strictly contained it as of ``time_col``, with
    the ``edit_id`` of the version valid at that time."""
    indexed_points = checkpoint(
        points.filter(f"{time_col} IS NOT NULL").selectExpr(
            "*", "monotonically_increasing_id() AS _row"
        )
    )
    as_of_condition = f"({time_col} < valid_from OR {time_col} >= valid_to) IS NOT TRUE"
    matches = find_version_candidates(indexed_points, history, time_col).filter(
        as_of_condition
    )
    return (
        matches.select(*indexed_points.columns, "rect_id", "edit_id")
        .distinct()
        .drop("_row")
    )
