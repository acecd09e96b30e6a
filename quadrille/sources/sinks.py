"""Writers for ordered text output and for plain Parquet output that is replaced on rerun."""

import posixpath
import uuid
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quadrille.sources.files import Location


def fail_if_exists(spark: SparkSession, path: str) -> None:
    """Fail fast if the output path already exists."""
    if Location(spark, path).exists():
        raise FileExistsError(f"the output {path} exists already")


def write_lines(
    df: DataFrame,
    line_expr: str,
    path: str,
    *,
    single_file: bool = False,
    by: str | None = None,
) -> None:
    """Write the SQL expression ``line_expr`` for each row to a new directory, in order, one file per partition.

    The output is partitioned by the column ``by``, if given. With ``single_file``, one task writes all
    rows ordered by ``pos``. Files are committed, followed by the ``_SUCCESS`` marker, only once all
    tasks have succeeded.
    """
    partition_cols = [by] if by else []
    df = (
        df.coalesce(1).sortWithinPartitions(*partition_cols, "pos")
        if single_file
        else df
    )
    df.selectExpr(f"string({line_expr})", *partition_cols).write.mode(
        "errorifexists"
    ).partitionBy(partition_cols).text(path)


def _new_staging_folder(parent: str) -> str:
    """Return a unique staging path for one replacement, hidden from Spark's readers."""
    return posixpath.join(parent, "_replaced", uuid.uuid4().hex)


def _swap_in_staged_folder(
    spark: SparkSession, parent: str, staging_dir: str, name: str
) -> None:
    """Move any existing output to ``<staging_dir>/old/<name>``, then promote ``<staging_dir>/new/<name>`` if present."""
    current = Location(spark, posixpath.join(parent, name))
    staged = Location(spark, f"{staging_dir}/new/{name}")
    if current.exists():
        current.move_to(f"{staging_dir}/old/{name}")
    if staged.exists():
        staged.move_to(current.path)


def replace_parquet(df: DataFrame, path: str) -> DataFrame:
    """Create or replace the Parquet directory at ``path`` and return a DataFrame that reads from it.

    Unlike Spark's overwrite mode, this deletes nothing: existing output stays in place until the new
    output is complete, and is then archived under a sibling ``_replaced`` directory.
    """
    spark, (parent, name) = df.sparkSession, posixpath.split(path.rstrip("/"))
    if Location(spark, path).exists():
        staging_dir = _new_staging_folder(parent)
        df.write.parquet(f"{staging_dir}/new/{name}")
        _swap_in_staged_folder(spark, parent, staging_dir, name)
    else:
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def replace_days(
    df: DataFrame, path: str, date_col: str, days: Collection[date] | None = None
) -> None:
    """Replace all or selected date partitions in the same way as ``replace_parquet``. A replaced
    day with no rows in ``df`` is left without a partition directory."""
    spark = df.sparkSession
    table = Location(df.sparkSession, path)
    writer = df.hint("rebalance", date_col).write.partitionBy(date_col)
    if not table.exists():
        writer.parquet(path)
        return
    staging_dir = _new_staging_folder(path)
    writer.parquet(f"{staging_dir}/new")
    stale_partitions = (
        table.names()
        if days is None
        else [f"{date_col}={day.isoformat()}" for day in days]
    )
    for name in {*stale_partitions, *Location(spark, f"{staging_dir}/new").names()}:
        if name.startswith(f"{date_col}="):
            _swap_in_staged_folder(spark, path, staging_dir, name)
