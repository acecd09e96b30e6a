"""Running totals over groups of any size, using only DataFrame operations.

Rows are range-partitioned by sort key into ranges of roughly equal byte size. The few per-range
totals are accumulated into offsets, and a window within each range adds the local running total.
A row's range depends only on its key, so totals use a narrow projection and full rows are shuffled
only once.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    expr,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from quadrille.functions.sql import exprs
from quadrille.plans.limits import Limits
from quadrille.plans.skew import join_lookup
from quadrille.plans.staging import Staged, checkpoint, row_bytes_expr, stage

_KEY = "struct(series, place)"
_BYTES_PER_TASK_ROW = 256
# These two limits bound the sample sorted in a single task and the boundaries embedded in the query plan.
_MAX_RANGES = 1 << 16
_SAMPLES_PER_RANGE = 16
# A range that exceeds its target size by this factor indicates duplicate keys, not sampling error.
_OVERLOAD_FACTOR = 4


@dataclass(frozen=True)
class PrefixSums:
    """``rows`` holds the input rows plus their per-series ``amount_before`` and ``rows_before``.
    ``keys`` is cheaper to compute and has the same totals with only ``series``, ``place`` and ``amount``.
    """

    rows: DataFrame
    keys: DataFrame
    total: int | Decimal


def count_boundaries_below(
    value: Column, boundaries: Column, num_boundaries: int
) -> Column:
    """Count the elements of the ascending array ``boundaries`` that are less than ``value``, by binary search."""
    steps = lit(
        [1 << bit for bit in range(max(num_boundaries.bit_length() - 1, 0), -1, -1)]
    )
    return aggregate(
        steps,
        lit(0),
        lambda low, step: when(
            get(boundaries, low + step - 1) < value, low + step
        ).otherwise(low),
    )


def _range_partition_id(keys: Staged, num_ranges: int) -> Column:
    """Return each row's range partition ID, using boundaries from a sample weighted by byte size."""
    stride = (keys.measures["load"] or 0) // (num_ranges * _SAMPLES_PER_RANGE) + 1
    sample_df = (
        keys.frame.filter(f"pmod(xxhash64({_KEY}), {stride}) < load")
        .selectExpr(f"{_KEY} AS key")
        .distinct()
    )
    boundaries_expr = f"filter(sort_array(collect_list(key)), (key, i) -> i % {_SAMPLES_PER_RANGE} = 0)"
    boundaries_json, num_boundaries = sample_df.agg(
        *exprs(f"to_json({boundaries_expr})", f"size({boundaries_expr})")
    ).first()
    boundaries = sort_array(
        from_json(lit(boundaries_json), ArrayType(sample_df.schema["key"].dataType))
    )
    return count_boundaries_below(expr(_KEY), boundaries, num_boundaries)


def _earlier(value: str, partition_by: str, order_by: str) -> str:
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"coalesce(sum({value}) OVER (PARTITION BY {partition_by} ORDER BY {order_by} {frame}), 0)"


def prefix_sums(df: DataFrame, distinct_places: bool = False) -> PrefixSums:
    """Compute exclusive prefix sums of ``amount`` (integer or decimal) per ``series``, ordered by ``place``.

    Ties on ``place`` are summed in arbitrary order. If there are enough ties to overload a task, the
    rows are checkpointed with a unique tiebreaker so the skewed key can be split. Set ``distinct_places``
    if such skew cannot occur. The input is read twice and must be deterministic.
    """
    limits = Limits(df.sparkSession)
    narrow_df = df.selectExpr(
        "series", "place", "amount", f"{row_bytes_expr(df)} AS load"
    )
    keys = stage(narrow_df, load="sum(load)", total="sum(amount)")
    total_bytes = keys.measures["load"] or 0
    task_bytes = limits.task_rows * _BYTES_PER_TASK_ROW
    num_ranges = min(max(total_bytes // task_bytes, 4 * limits.partitions), _MAX_RANGES)
    partition_id = _range_partition_id(keys, num_ranges)
    totals = stage(
        keys.frame.withColumn("part", partition_id)
        .groupBy("series", "part")
        .agg(
            *exprs("sum(amount) AS amount", "count(*) AS members", "sum(load) AS load")
        ),
        heaviest="max(load)",
    )
    if not distinct_places and (
        totals.measures["heaviest"] or 0
    ) > _OVERLOAD_FACTOR * max(task_bytes, total_bytes / num_ranges):
        unique_sort_key = struct("place", monotonically_increasing_id().alias("serial"))
        return prefix_sums(
            checkpoint(df.withColumn("place", unique_sort_key)), distinct_places=True
        )

    # Only a series that began in an earlier range has an offset, so there is at most one per range.
    offsets = stage(
        totals.frame.selectExpr(
            "struct(series, part) AS stretch",
            f"{_earlier('amount', 'series', 'part')} AS amount_offset",
            f"{_earlier('members', 'series', 'part')} AS rows_offset",
        ).filter("rows_offset > 0")
    )

    def add_running_totals(input_df: DataFrame) -> DataFrame:
        keyed_df = input_df.withColumn(
            "stretch", struct("series", partition_id.alias("part"))
        )
        local_sums_df = keyed_df.selectExpr(
            "*",
            f"{_earlier('amount', 'stretch', 'place')} AS amount_within",
            f"{_earlier('1', 'stretch', 'place')} AS rows_within",
        )
        return join_lookup(local_sums_df, offsets, ["stretch"], "left").selectExpr(
            *input_df.columns,
            "coalesce(amount_offset, 0) + amount_within AS amount_before",
            "coalesce(rows_offset, 0) + rows_within AS rows_before",
        )

    return PrefixSums(
        add_running_totals(df),
        add_running_totals(keys.frame.drop("load")),
        keys.measures["total"] or 0,
    )
