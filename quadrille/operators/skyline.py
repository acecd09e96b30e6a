"""Skyline (Pareto frontier) queries: find the points that no other point dominates.

Each input batch is reduced to its local skyline before the shuffle, which removes nearly all rows in
most datasets. The remaining rows are sorted across tasks and filtered with a running maximum, so a
skyline may have any number of points.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quadrille.functions.geometry import POINT
from quadrille.functions.sql import comma_separated
from quadrille.kernels.columns import (
    chunks,
    factorize_keys,
    columns_to_matrix,
    run_start_mask,
)
from quadrille.plans.limits import Limits
from quadrille.plans.numbering import (
    with_running_aggregate,
    numbered,
    with_group_row_number,
)

# The x and y signs that turn each direction into a maximisation problem.
DIRECTIONS = {"ne": (1, 1), "nw": (-1, 1), "se": (1, -1), "sw": (-1, -1)}


def pareto_maxima(
    df: DataFrame, keys: Sequence[str], first_expr: str, second_expr: str
) -> DataFrame:
    """Return the non-dominated rows per key when maximising two SQL expressions, keeping one row per tie."""
    task_rows = Limits(df.sparkSession).task_rows

    def filter_local_skyline(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in chunks(batches, task_rows):
            group_ids, (first_cost, second_cost) = factorize_keys(
                table, keys
            ), columns_to_matrix(table, ["_one", "_other"])
            order = np.lexsort((second_cost, first_cost, group_ids))
            scores = (
                group_ids * len(group_ids)
                - np.unique(second_cost, return_inverse=True)[1]
            )
            yield from table.take(
                order[run_start_mask(np.maximum.accumulate(scores[order]))]
            ).to_batches()

    costs = df.selectExpr(
        "*", f"0D - ({first_expr}) AS _one", f"0D - ({second_expr}) AS _other"
    )
    ordered = numbered(
        costs.mapInArrow(filter_local_skyline, costs.schema),
        [*keys, "_one", "_other"],
        "_pos",
    )
    with_running_max = with_running_aggregate(
        ordered, keys, "_pos", "max", "-_other", "_best"
    )
    return with_running_max.filter("_best IS NULL OR -_other > _best").select(
        *df.columns
    )


def skylines(points: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the distinct non-dominated locations per key and ``direction``, with a 1-based ``pos``
    ordered by ascending x. 'ne' maximises x and y, 'nw' minimises x and maximises y, and so on.
    """
    direction_values = comma_separated(
        f"'{name}', {x_sign}, {y_sign}" for name, (x_sign, y_sign) in DIRECTIONS.items()
    )
    points_by_direction = points.selectExpr(
        *keys, *POINT, f"stack(4, {direction_values}) AS (direction, _east, _north)"
    )
    maxima = pareto_maxima(
        points_by_direction, [*keys, "direction"], "_east * x", "_north * y"
    )
    return with_group_row_number(maxima, [*keys, "direction"], ["x"]).select(
        *keys, "direction", "pos", *POINT
    )
