"""Equi-joins that handle skewed join keys."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, xxhash64
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from quadrille.functions.sql import double, comma_separated
from quadrille.plans.limits import Limits
from quadrille.plans.staging import Staged, ensure_staged, stage

# Expected number of sampled rows, during hot key detection, for a key at the task row limit.
_SAMPLES_PER_TASK = 100
# Only the most frequent keys are salted, which bounds the broadcast size. Any other key accounts
# for less than 1 / _MAX_SALTED_KEYS of the rows and is joined unsalted.
_MAX_SALTED_KEYS = 10_000


def _find_hot_keys(df: DataFrame, on: Sequence[str]) -> Staged:
    """Return the hashes of keys that would overload a task, with the number of ``_salts`` each needs."""
    limits = Limits(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_TASK / limits.task_rows)
    num_tasks_expr = f"ceil(count / {double(fraction * limits.task_rows)})"
    return stage(
        df.select(*on)
        .sample(fraction, seed=0)
        .groupBy(xxhash64(*on).alias("_hot_key"))
        .count()
        .filter(f"{num_tasks_expr} > 2")
        .orderBy(desc("count"))
        .limit(_MAX_SALTED_KEYS)
        .selectExpr(
            "_hot_key", f"least({num_tasks_expr}, {4 * limits.partitions}) AS _salts"
        )
    )


def _hashable_field_exprs(schema: StructType, prefix: str = "") -> Iterator[str]:
    """Yield SQL for each scalar field, recursing into structs.

    Maps and variants are skipped because they cannot be hashed, and arrays because they may contain them.
    """
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _hashable_field_exprs(field.dataType, f"{prefix}`{field.name}`.")
        elif not isinstance(field.dataType, (ArrayType, MapType, VariantType)):
            yield f"{prefix}`{field.name}`"


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Shuffle join two DataFrames, salting the hot keys of ``left`` to spread them across tasks.

    Rows of ``right`` with a hot key are replicated once per salt, so ``how`` must be a join type
    that drops unmatched right rows. Detecting hot keys takes an extra scan of ``left``, so a
    streaming ``left`` is joined without salting.
    """
    on = list(on)
    if left.isStreaming or not (hot_keys := _find_hot_keys(left, on)).rows:
        return left.join(right.hint("merge"), on, how)

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        is_hot_key = expr(f"xxhash64({comma_separated(on)}) = _hot_key")
        return df.join(broadcast(hot_keys.frame), is_hot_key, "left").selectExpr(
            "* EXCEPT (_hot_key, _salts)", f"{salt_expr} AS _salt"
        )

    # The partition id spreads out exact duplicates and, unlike a random number, keeps the
    # salt deterministic across task retries.
    hash_inputs = comma_separated(
        ["spark_partition_id()", *_hashable_field_exprs(left.schema)]
    )
    salt_expr = f"IF(_salts IS NULL, 0, pmod(xxhash64({hash_inputs}), _salts))"
    replicated_df = with_salt(right, "explode(sequence(0L, coalesce(_salts, 1) - 1))")
    return (
        with_salt(left, salt_expr)
        .join(replicated_df.hint("merge"), [*on, "_salt"], how)
        .drop("_salt")
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame | Staged, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with few rows per key, using a broadcast join if it fits and a salted join otherwise."""
    staged = ensure_staged(lookup)
    if staged.fits_broadcast:
        return df.join(broadcast(staged.frame), list(on), how)
    return salted_join(df, staged.frame, on, how)
