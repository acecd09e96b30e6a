"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from quadrille.functions.sql import exprs
from quadrille.plans.limits import Limits

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_TARGET_ROWS_PER_TASK = 20_000
# Rows wider than this count as multiple rows towards the task row limit.
_TYPICAL_ROW_BYTES = 256


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if (checkpoint_dir := sc.getCheckpointDir()) is not None:
        return checkpoint_dir
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if checkpoint_dir is None and sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="quadrille-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def _value_bytes_expr(value: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _value_bytes_expr(f"{value}.`{f.name}`", f.dataType)
                    for f in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        if (item_bytes := _value_bytes_expr("item", data_type.elementType)) == "8L":
            return f"24L + 8L * greatest(size({value}), 0)"
        return f"coalesce(aggregate({value}, 24L, (total, item) -> total + {item_bytes}), 8L)"
    if isinstance(data_type, MapType):
        key_bytes = _value_bytes_expr(
            f"map_keys({value})", ArrayType(data_type.keyType)
        )
        return f"{key_bytes} + {_value_bytes_expr(f'map_values({value})', ArrayType(data_type.valueType))}"
    return "8L"


def row_bytes_expr(df: DataFrame) -> str:
    """Return SQL that estimates a row's in-memory size, using actual string and array lengths."""
    return " + ".join(
        ["8L", *(_value_bytes_expr(f"`{f.name}`", f.dataType) for f in df.schema)]
    )


@dataclass(frozen=True)
class Staged:
    """A materialized DataFrame and the metrics observed while writing it."""

    frame: DataFrame
    measures: dict[str, Any]

    @property
    def rows(self) -> int:
        return self.measures["rows"]

    @property
    def size(self) -> int:
        return self.measures["bytes"] or 0

    @property
    def fits_task(self) -> bool:
        return (
            max(self.rows, self.size / _TYPICAL_ROW_BYTES)
            <= Limits(self.frame.sparkSession).task_rows
        )

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= Limits(self.frame.sparkSession).broadcast_bytes

    def spread(self, *keys: str, effort: int = 1) -> DataFrame:
        """Repartition based on row count for compute-heavy steps. Spark sizes partitions by bytes,
        so narrow rows would get few tasks regardless of the per-row cost (``effort``).
        """
        target_partitions = self.rows * effort // _TARGET_ROWS_PER_TASK + 1
        return self.frame.repartition(
            min(target_partitions, Limits(self.frame.sparkSession).partitions), *keys
        )

    def narrowed(self, df: DataFrame, times: int = 1) -> "Staged":
        """Wrap a DataFrame derived from this one, with upper bounds on its row count and size.
        It must have at most ``times`` as many rows, and they must be no wider."""
        return Staged(df, {"rows": times * self.rows, "bytes": times * self.size})


def _observe_metrics(
    df: DataFrame, aggregates: dict[str, str]
) -> tuple[DataFrame, Observation]:
    aggregates = {
        "rows": "count(*)",
        "bytes": f"sum({row_bytes_expr(df)})",
        **aggregates,
    }
    observation = Observation()
    metric_columns = exprs(*(f"{sql} AS `{name}`" for name, sql in aggregates.items()))
    return df.observe(observation, *metric_columns), observation


def stage(df: DataFrame, **aggregates: str) -> Staged:
    """Checkpoint the DataFrame, computing its row count, size and any extra SQL aggregates in the same pass."""
    observed_df, observation = _observe_metrics(df, aggregates)
    return Staged(checkpoint(observed_df), observation.get)


def ensure_staged(
    data: DataFrame | Staged,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Staged:
    """Apply an optional filter or projection, and stage the result unless the input is already staged."""
    return (
        data.narrowed(transform(data.frame))
        if isinstance(data, Staged)
        else stage(transform(data))
    )


def stage_as_table(df: DataFrame, **aggregates: str) -> Staged:
    """Like ``stage``, but materialize the DataFrame as Parquet files.

    Use this in iterative algorithms: a checkpoint inherits its plan's size estimate, which each
    subsequent join multiplies, whereas files report their actual size.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    observed_df, observation = _observe_metrics(df, aggregates)
    observed_df.write.parquet(path)
    return Staged(spark.read.schema(df.schema).parquet(path), observation.get)
