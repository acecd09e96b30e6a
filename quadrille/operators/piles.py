"""Trim clusters of near-duplicate boxes so that a line crossing a cluster intersects only a few of them.

The boxes in a cluster share a common intersection (the core), so their union is bounded by four
staircases of corners. The first and last steps of a staircase extend across the core. The middle step
is clipped to the notch between them, and both halves are then clipped recursively. As a result, at most
eight boxes cover most of the union, and a line crossing a staircase of n steps intersects O(log n) of
them. A bounding box hierarchy over groups of adjacent steps (bundles) is used to find those steps.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quadrille.functions.geometry import BOX, alias_as_box, has_area, normalize_corners
from quadrille.functions.sql import double, exprs, comma_separated
from quadrille.operators.skyline import DIRECTIONS, pareto_maxima
from quadrille.operators.union import ANCHOR, pinned
from quadrille.plans.numbering import with_group_row_number
from quadrille.plans.skew import join_lookup
from quadrille.plans.staging import checkpoint, stage

_CLUSTER_SIZE_THRESHOLD = 32
# Each bundle spans 2**_BUNDLE_BITS times as many steps as one of its children.
_BUNDLE_BITS = 3


def _just_below(value: str) -> str:
    return f"({value} - greatest(abs({value}) * {double(2**-52)}, {double(5e-324)}))"


def _mirror_corner(box_prefix: str, x_sign: int, y_sign: int, facing: int) -> list[str]:
    """Return SQL for the box corner facing a direction (1) or opposite it (-1), mirrored to make it north-east."""
    return [
        f"{sign} * {box_prefix}{BOX[axis + 1 + facing * sign]}"
        for axis, sign in enumerate((x_sign, y_sign))
    ]


def _staircase_boxes(
    clustered_boxes: DataFrame, cluster_keys: Sequence[str]
) -> DataFrame:
    """Return the trimmed boxes of each cluster. Input rows must include their cluster's ``_core``."""
    corners = comma_separated(
        comma_separated(
            [
                x_sign,
                y_sign,
                *_mirror_corner("", x_sign, y_sign, 1),
                *_mirror_corner("_core.", x_sign, y_sign, -1),
            ]
        )
        for x_sign, y_sign in DIRECTIONS.values()
    )
    staircase_keys = [*cluster_keys, "east", "north"]
    mirrored = clustered_boxes.selectExpr(
        *cluster_keys, f"stack(4, {corners}) AS (east, north, u, v, core_u, core_v)"
    )
    steps = checkpoint(
        with_group_row_number(
            pareto_maxima(mirrored, staircase_keys, "u", "v"), staircase_keys, ["u"]
        )
    )
    stride = "((pos - 1) & (1 - pos))"
    null_if_endpoint = "IF(pos IN (1, group_size), NULL, {})".format
    before = null_if_endpoint(f"pos - {stride}")
    after = null_if_endpoint(f"least(pos + {stride}, group_size)")
    notched = (
        steps.selectExpr("*", f"{before} AS before", f"{after} AS after")
        .join(
            steps.selectExpr(*staircase_keys, "pos AS before", "u AS notch_u"),
            [*staircase_keys, "before"],
            "left",
        )
        .join(
            steps.selectExpr(*staircase_keys, "pos AS after", "v AS notch_v"),
            [*staircase_keys, "after"],
            "left",
        )
    )
    u, v = (f"greatest(core_{axis}, {_just_below(f'notch_{axis}')})" for axis in "uv")
    box = alias_as_box(
        normalize_corners((f"east * {u}", f"north * {v}", "east * u", "north * v"))
    )
    all_shifts = f"sequence({_BUNDLE_BITS}, int(log2(group_size)) + {_BUNDLE_BITS}, {_BUNDLE_BITS})"
    shifts = f"filter({all_shifts}, s -> {stride} >> s = 0)"
    bundles = null_if_endpoint(
        f"transform({shifts}, s -> xxhash64({comma_separated(staircase_keys)}, s, (pos - 1) >> s))"
    )
    return notched.selectExpr(*cluster_keys, *box, f"{bundles} AS bundles")


def trim_box_clusters(boxes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return distinct, positive-area boxes whose interiors cover exactly the same points as the input, per key.

    For the inner steps of a cluster, ``bundles`` lists their bundle IDs, innermost first. Otherwise it is null.
    """
    distinct_boxes = checkpoint(
        pinned(boxes.filter(has_area()).select(*keys, *BOX).distinct())
    )
    cluster_keys = [*keys, *ANCHOR]
    core = f"struct({comma_separated(alias_as_box(['max(xmin)', 'max(ymin)', 'min(xmax)', 'min(ymax)']))}) AS _core"
    clusters = stage(
        distinct_boxes.groupBy(*cluster_keys)
        .agg(*exprs(core, "count(*) AS _boxes"))
        .filter(f"_boxes > {_CLUSTER_SIZE_THRESHOLD}")
    )
    if not clusters.rows:
        return distinct_boxes.selectExpr(
            *keys, *BOX, "cast(NULL AS array<bigint>) AS bundles"
        )
    trimmed = _staircase_boxes(
        join_lookup(distinct_boxes, clusters, cluster_keys), cluster_keys
    )
    return checkpoint(
        join_lookup(distinct_boxes, clusters, cluster_keys, "anti")
        .unionByName(trimmed, allowMissingColumns=True)
        .drop(*ANCHOR)
    )


def build_bundle_tree(trimmed: DataFrame) -> DataFrame:
    """Return the ``trim_box_clusters`` rows plus a bounding box per ``bundle``, each with its ``parent`` bundle."""
    members = trimmed.selectExpr("*", "posexplode(bundles) AS (depth, bundle)")
    extents = members.groupBy(
        "bundle", *exprs("get(bundles, depth + 1) AS parent")
    ).agg(*exprs(*alias_as_box(["min(xmin)", "min(ymin)", "max(xmax)", "max(ymax)"])))
    leaves = trimmed.selectExpr("* EXCEPT (bundles)", "get(bundles, 0) AS parent")
    return leaves.unionByName(extents, allowMissingColumns=True)
