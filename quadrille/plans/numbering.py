"""Row numbers and running aggregates that avoid moving a whole table or group into one window partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from quadrille.functions.sql import exprs, comma_separated
from quadrille.plans.limits import Limits
from quadrille.plans.skew import join_lookup
from quadrille.plans.staging import Staged, ensure_staged, checkpoint

# monotonically_increasing_id() stores the row index in this many low bits and the partition id above them.
_ROW_BITS = 33


def numbered(
    frame: DataFrame | Staged, order: Sequence[str], name: str = "pos"
) -> DataFrame:
    """Sort by ``order`` and add a global row number starting at 1.

    Inputs too large for one task are range-partitioned and numbered within each partition; only
    the partition row counts are collected. The result stays sorted across partitions.
    """
    staged = ensure_staged(frame)
    partition_id = f"int(shiftright(_serial, {_ROW_BITS}))"
    input_df = staged.frame.coalesce(1) if staged.fits_task else staged.frame
    # Break ties by position in the staged input, so equal rows can be split across partitions.
    sorted_df = checkpoint(
        input_df.selectExpr("*", "monotonically_increasing_id() AS _place")
        .orderBy(*order, "_place")
        .selectExpr("* EXCEPT (_place)", "monotonically_increasing_id() AS _serial")
    )
    row_counts = (
        {}
        if staged.fits_task
        else dict(sorted_df.groupBy(*exprs(partition_id)).count().collect())
    )
    offsets = accumulate(
        (row_counts.get(p, 0) for p in range(max(row_counts, default=0))), initial=1
    )
    offset_expr = (
        f"array({comma_separated(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    return sorted_df.selectExpr(
        f"{offset_expr} + _serial % {1 << _ROW_BITS} AS {name}", "* EXCEPT (_serial)"
    )


def with_group_row_number(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "pos"
) -> DataFrame:
    """Add a row number starting at 1 within each group, and the group's row count as ``group_size``."""
    ranked_df = numbered(frame, [*keys, *order], "_rank").selectExpr(
        "*", f"struct({comma_separated([0, *keys])}) AS _group"
    )
    group_stats = ranked_df.groupBy("_group").agg(
        *exprs("min(_rank) AS _first", "count(*) AS group_size")
    )
    return join_lookup(ranked_df, group_stats, ["_group"]).selectExpr(
        f"_rank - _first + 1 AS {name}", "* EXCEPT (_group, _rank, _first)"
    )


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    row_number_col: str,
    agg_func: str,
    value_expr: str,
    name: str,
) -> DataFrame:
    """Add the running 'max' or 'sum' of a SQL expression over each key's preceding rows (null if none).

    The input must have been ``numbered`` with ``keys`` as the leading sort columns. Each window
    covers either one task-sized block of rows or the totals of those blocks.
    """
    preceding_window = "OVER (PARTITION BY {} ORDER BY {} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)".format
    block_key = f"struct(struct({comma_separated([0, *keys])}) AS key, {row_number_col} DIV {Limits(df.sparkSession).task_rows} AS number)"
    blocks_df = df.selectExpr("*", f"{block_key} AS _block")
    totals_df = blocks_df.groupBy("_block").agg(
        *exprs(f"{agg_func}({value_expr}) AS _total")
    )
    prefix_df = totals_df.selectExpr(
        "_block",
        f"{agg_func}(_total) {preceding_window('_block.key', '_block.number')} AS _carried",
    )
    local_df = blocks_df.selectExpr(
        "*",
        f"{agg_func}({value_expr}) {preceding_window('_block', row_number_col)} AS _local",
    )
    combined_expr = {
        "max": "greatest(_carried, _local)",
        "sum": "coalesce(_carried + _local, _carried, _local)",
    }[agg_func]
    joined_df = join_lookup(
        local_df, prefix_df.filter("_carried IS NOT NULL"), ["_block"], "left"
    )
    return joined_df.selectExpr(*df.columns, f"{combined_expr} AS {name}")
