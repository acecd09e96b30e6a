"""Exact ranks by parallel sorting with regular sampling (Shi and Schaeffer, 1992).

Every partition is sorted where it lies and becomes a run. Rows at regular steps of the runs form
a sample, and rows at regular steps of the sample become splitters. They cut each run into sorted
segments, which are exchanged so that a task holds all that lie between two splitters. The task
merges them, and the number of rows below its first splitter turns its positions into ranks.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, from_json, get, lit, row_number
from pyspark.sql.types import ArrayType

from quadrille.functions.sql import exprs, comma_separated
from quadrille.llm.prefix_sums import count_boundaries_below
from quadrille.plans.limits import Limits
from quadrille.plans.staging import Staged, stage

# monotonically_increasing_id() holds the run above, and the position within it below, this bit.
_POSITION_BITS = 33
# These bound the splitters that go into the plan, and the sample that one task sorts.
_MAX_SEGMENTS = 1 << 16
_MAX_SAMPLE_ROWS = 1 << 20


def _segment_number(runs: Staged, key: str, segments: int) -> Column:
    """The number of splitters below a row's key.

    With one sampled row per run and segment, no task gets over twice its share. The runs start
    their steps at different rows, so that the shares stay even where the sample must be thinner.
    """
    step = -(-runs.rows // min(runs.measures["runs"] * segments, _MAX_SAMPLE_ROWS))
    start = f"pmod(xxhash64(shiftright(_serial, {_POSITION_BITS})), {step})"
    sample = runs.frame.filter(f"_serial % {step} = {start}").selectExpr(
        f"{key} AS key"
    )
    segment_at = f"(i + {{}}L) * {segments} DIV (size(keys) + 1)".format
    opens_segment = f"(key, i) -> {segment_at(1)} < {segment_at(2)}"
    text, count = (
        sample.agg(*exprs("sort_array(collect_list(key)) AS keys"))
        .selectExpr(
            f"slice(filter(keys, {opens_segment}), 1, {segments - 1}) AS splitters"
        )
        .selectExpr("to_json(splitters)", "size(splitters)")
        .first()
    )
    return count_boundaries_below(
        expr(key), from_json(lit(text), ArrayType(sample.schema["key"].dataType)), count
    )


def exact_ranks(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """The rows with their ``rank`` from 1, by the ascending values of the SQL in ``order``.

    Nulls come first. Rows that tie get consecutive ranks, and any number of them may tie.
    """
    in_runs = rows.sortWithinPartitions(*exprs(*order)).selectExpr(
        "*", "monotonically_increasing_id() AS _serial"
    )
    runs = stage(in_runs, runs=f"count_if(_serial % {1 << _POSITION_BITS} = 0)")
    if not runs.rows:
        return runs.frame.withColumnRenamed("_serial", "rank")

    limits = Limits(rows.sparkSession)
    segments = min(max(runs.rows // limits.task_rows, limits.partitions), _MAX_SEGMENTS)
    key = f"struct({comma_separated(f'{sql} AS key_{n}' for n, sql in enumerate(order))}, _serial)"
    cut = runs.frame.withColumn("_segment", _segment_number(runs, key, segments))
    sizes = dict(cut.groupBy("_segment").count().collect())
    below = list(
        accumulate((sizes.get(segment, 0) for segment in range(segments)), initial=0)
    )
    # A task sorts by several columns with TimSort, which finds the sorted segments and merges them.
    position = row_number().over(
        Window.partitionBy("_segment").orderBy(*exprs(*order), "_serial")
    )
    rank = get(from_json(lit(str(below)), "array<bigint>"), "_segment") + position
    return (
        cut.repartitionById(segments, "_segment")
        .withColumn("rank", rank)
        .drop("_serial", "_segment")
    )
