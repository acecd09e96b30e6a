"""Mutable Parquet tables with atomic commits, so an interrupted job never leaves a partial update."""

import json
import math
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quadrille.functions.sql import comma_separated
from quadrille.plans.limits import Limits
from quadrille.plans.skew import join_lookup
from quadrille.plans.staging import Staged, stage
from quadrille.sources.files import Location

# Maximum number of folders per partition after an append.
_MOST_FOLDERS = 6

# Maps each partition to its folder names.
Folders = Mapping[str, Collection[str]]


class Table:
    """A versioned, partitioned Parquet table that supports a single writer at a time.

    Each commit writes the affected partitions to a new folder under ``data``, then publishes a
    manifest under ``versions`` that lists the current folders. Files are never overwritten or
    deleted, so a DataFrame keeps reading the snapshot it was created from.

    ``partition`` is a SQL expression for a row's partition number; an existing table keeps the
    expression it was created with. Writes that carry a ``batch`` ID are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: str = "0",
        buckets: int | None = None,
    ):
        self.spark, self.path = spark, path
        self._state = {
            "version": 0,
            "batch": -1,
            "partition": partition,
            "buckets": buckets,
            "folders": {},
        }
        if versions := Location(spark, f"{path}/versions").names():
            self._state = json.loads(
                Location(spark, f"{path}/versions/{versions[-1]}").read_text()
            )

    @classmethod
    def bucketed(cls, spark: SparkSession, path: str, keys: Sequence[str]) -> "Table":
        """Return a table hash-partitioned by ``keys``, given as column names or SQL expressions.

        Bucket count and bucket size both grow with the square root of the table size, so small updates
        rewrite a shrinking fraction of the data. The table is rebucketed each time it grows fourfold.
        """
        return cls(spark, path, f"xxhash64({comma_separated(keys)})", buckets=1)

    @property
    def exists(self) -> bool:
        return self._state["version"] > 0

    @property
    def partitions_sql(self) -> str:
        """A SQL aggregate expression that collects the distinct partitions of its input rows."""
        return f"collect_set({self._partition(self._state['buckets'])})"

    def _partition(self, buckets: int | None) -> str:
        return (
            f"pmod({self._state['partition']}, {buckets})"
            if buckets
            else self._state["partition"]
        )

    def partitions_of(self, rows: DataFrame) -> list:
        """Return the partitions that ``rows`` belong to. Only the partition key columns are required."""
        return rows.selectExpr(self.partitions_sql).first()[0]

    def has_applied(self, batch: int | None) -> bool:
        return batch is not None and batch <= self._state["batch"]

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to the given partitions."""
        if not self.exists:
            raise FileNotFoundError(
                f"nothing has been written to the table at {self.path}"
            )
        return self._read(self._folders_of(partitions))

    def _folders_of(self, partitions: Collection | None) -> Folders:
        folders = self._state["folders"]
        return (
            folders
            if partitions is None
            else {part: folders.get(part, {}) for part in map(str, partitions)}
        )

    def _read(self, folders: Folders) -> DataFrame:
        paths = [
            f"{self.path}/data/{name}/part={part}"
            for part in sorted(folders)
            for name in folders[part]
        ]
        reader = self.spark.read.schema(StructType.fromJson(self._state["schema"]))
        return reader.option("recursiveFileLookup", "true").parquet(*paths)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection | None = None,
        batch: int | None = None,
    ) -> None:
        """Atomically drop the given partitions (all by default) and insert ``rows``."""
        if self.has_applied(batch):
            return
        self._publish(rows, self._folders_of(partitions), batch, self._state["buckets"])
        total_bytes = sum(
            sum(sizes.values()) for sizes in self._state["folders"].values()
        )
        target_buckets = math.isqrt(total_bytes // Limits(self.spark).table_grain)
        if self._state["buckets"] and target_buckets >= 2 * self._state["buckets"]:
            self._publish(self.read(), self._state["folders"], None, target_buckets)

    def _publish(
        self, rows: DataFrame, dropped: Folders, batch: int | None, buckets: int | None
    ) -> None:
        commit_id = uuid.uuid4().hex
        partitioned_df = rows.selectExpr("*", f"{self._partition(buckets)} AS part")
        if self._state["partition"] != "0" and buckets != 1:
            partitioned_df = partitioned_df.hint("rebalance", "part")
        partitioned_df.write.parquet(
            commit_path := f"{self.path}/data/{commit_id}", partitionBy="part"
        )

        folders = {
            part: retained
            for part, sizes in self._state["folders"].items()
            if (
                retained := {
                    folder: size
                    for folder, size in sizes.items()
                    if folder not in dropped.get(part, ())
                }
            )
        }
        for part_dir in Location(self.spark, commit_path).names():
            part = part_dir.removeprefix("part=")
            folders[part] = {
                **folders.get(part, {}),
                commit_id: Location(self.spark, f"{commit_path}/{part_dir}").size(),
            }
        state = {
            **self._state,
            "version": self._state["version"] + 1,
            "batch": self._state["batch"] if batch is None else batch,
            "buckets": buckets,
            "schema": rows.schema.jsonValue(),
            "folders": folders,
        }
        Location(
            self.spark, f"{self.path}/versions/{state['version']:012}.json"
        ).publish_text(json.dumps(state))
        self._state = state

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        """Append rows, then compact any partitions that exceed the folder limit."""
        self.replace(rows, (), batch)
        self.compact(_MOST_FOLDERS)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, Staged], DataFrame],
        batch: int | None = None,
    ) -> None:
        """Rewrite only the affected partitions with the result of ``merge_fn(existing_df, staged_changes)``.

        If the table does not exist yet, it is created from ``changes_df``.
        """
        if not self.exists:
            self.replace(changes_df, batch=batch)
        elif not self.has_applied(batch):
            staged_changes = stage(changes_df, partitions=self.partitions_sql)
            if partitions := staged_changes.measures["partitions"]:
                self.replace(
                    merge_fn(self.read(partitions), staged_changes), partitions, batch
                )

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], batch: int | None = None
    ) -> None:
        """Insert ``rows``, replacing all existing rows with the same keys. The keys must determine the partition."""

        def apply_upsert(existing_df: DataFrame, updates: Staged) -> DataFrame:
            updated_keys = updates.narrowed(updates.frame.select(*keys).distinct())
            return updates.frame.unionByName(
                join_lookup(existing_df, updated_keys, keys, "anti")
            )

        self.merge(rows, apply_upsert, batch)

    def compact(self, max_folders: int = 1) -> None:
        """Merge the smallest folders of each partition that has more than ``max_folders``. A further folder
        is included only if it is no larger than those already selected combined, which limits write amplification.
        """
        to_compact = {}
        for part, sizes in self._state["folders"].items():
            if len(sizes) > max_folders:
                names = sorted(sizes, key=sizes.get)
                count = len(sizes) - max_folders + 1
                while count < len(names) and sizes[names[count]] <= sum(
                    map(sizes.get, names[:count])
                ):
                    count += 1
                to_compact[part] = names[:count]
        if to_compact:
            self._publish(
                self._read(to_compact), to_compact, None, self._state["buckets"]
            )

    def unused_folders(self) -> list[str]:
        """List folders left over from earlier versions or interrupted runs. Deleting them is up to the caller."""
        referenced = {
            name for names in self._state["folders"].values() for name in names
        }
        data_dir = Location(self.spark, f"{self.path}/data")
        return [
            f"{data_dir.path}/{name}"
            for name in data_dir.names()
            if name not in referenced
        ]
