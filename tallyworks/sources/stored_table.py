"""Parquet tables with incremental, exactly-once loads.

:class:`KeyedTable` supports upserts and :class:`AppendLog` is append-only. Both assume a single writer.
Loads are atomic: readers never see a partial load, even if the writer crashes.
"""

import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, xxhash64
from pyspark.sql.types import StructType

from tallyworks.functions.dates import SECONDS_PER_DAY
from tallyworks.sources.filesystem import FileSystem
from tallyworks.workspace import (
    PARQUET_OPTIONS,
    cached,
    materialize,
    short_lived_scratch,
)

MergeFunction = Callable[[DataFrame], DataFrame]

DEFAULT_NUM_BUCKETS = 8
MAX_RETAINED_VERSIONS = 100
PARTITION_COLUMN = "part"
LEDGER = "ledger"
LEDGER_SCHEMA = "file_name string, n_rows bigint, checksum decimal(30, 0)"


class LoadId(NamedTuple):
    """Idempotency key for a load: a name and, for streams, the micro-batch ID."""

    name: str
    sequence: int = 0


@dataclass(frozen=True)
class TableVersion:
    """Table snapshot metadata: partition directories, committed loads and the partitioning expression."""

    number: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    loads: dict[str, int] = field(default_factory=dict)
    partitioning: str | None = None


def partition_by_hash(*keys: str, n_buckets: int = DEFAULT_NUM_BUCKETS) -> str:
    """Build a hash partitioning expression over ``keys``. Allow one bucket per few gigabytes of expected table size."""
    return f"pmod(xxhash64({', '.join(keys)}), {n_buckets})"


def partition_by_utc_day(timestamp_col: str) -> str:
    """Build a partitioning expression for the UTC day of a timestamp, regardless of the session time zone."""
    return f"floor(unix_seconds({timestamp_col}) / {SECONDS_PER_DAY})"


class VersionLog:
    """Commit log of numbered files in ``_versions``. The latest lists the directories of the table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._files = FileSystem(spark, path)
        self._known = TableVersion()

    def file_of(self, version_number: int) -> str:
        return f"{self._path}/_versions/{version_number:010d}.json"

    def current(self) -> TableVersion:
        """Return the latest version, listing the log directory only if the cached version is stale."""
        cached_number = self._known.number
        if not self._files.exists(self.file_of(cached_number)) or self._files.exists(
            self.file_of(cached_number + 1)
        ):
            version_files = [
                name
                for name in self._files.names_in(f"{self._path}/_versions")
                if name.endswith(".json")
            ]
            metadata = (
                json.loads(
                    self._files.read_text(
                        f"{self._path}/_versions/{max(version_files)}"
                    )
                )
                if version_files
                else {}
            )
            self._known = TableVersion(**metadata)
        return self._known

    def publish(self, version: TableVersion) -> None:
        self._files.publish_text(
            self.file_of(version.number), json.dumps(asdict(version))
        )
        self._known = version

    def live_folders(self) -> list[str]:
        """List the current data directories. They contain each row once and are readable by any Parquet tool."""
        return [
            f"{self._path}/{directory}"
            for name, directory in self.current().folders.items()
            if name != LEDGER
        ]

    def superseded_folders(self) -> list[str]:
        """List directories left by older versions and failed loads. They may be deleted while no writer is running."""
        write_dirs = (
            name
            for name in self._files.names_in(self._path)
            if name.startswith("write-")
        )
        directories = (
            f"{write_dir}/{name}"
            for write_dir in write_dirs
            for name in self._files.names_in(f"{self._path}/{write_dir}")
        )
        return [
            f"{self._path}/{directory}"
            for directory in sorted({*directories} - {*self.current().folders.values()})
        ]


class KeyedTable:
    """A table whose ``merge_fn`` reduces rows sharing a key to one, e.g. by sum, latest record or union.

    ``partitioning`` is a SQL expression over the key that evaluates to a number, a day or a month. Merges are
    copy-on-write: they read and rewrite only the affected partitions, then commit a small version file that
    points to the new directories. The stored data is therefore always fully merged.

    A DataFrame from :meth:`read` stays valid while its version is among the last ``versions_kept``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: MergeFunction,
        partitioning: str,
        versions_kept: int = MAX_RETAINED_VERSIONS,
    ):
        self.path = path
        self.versions = VersionLog(spark, path)
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._combine = merge_fn
        self._partitioning = partitioning
        self._versions_kept = versions_kept
        self._files = FileSystem(spark, path)
        self._last_use_of_own_paths: dict[str, int] = {}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the latest committed version as a plain scan, optionally limited to ``partitions``."""
        partition_dirs = self.versions.current().folders
        return self._scan(
            partition_dirs.keys() - {LEDGER} if partitions is None else partitions,
            self._schema,
        )

    def partition(self) -> Column:
        """Return the partition column. An existing table keeps the partitioning it was first written with."""
        return (
            expr(self.versions.current().partitioning or self._partitioning)
            .cast("string")
            .alias(PARTITION_COLUMN)
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        return [row[0] for row in df.select(self.partition()).distinct().collect()]

    def holds(self, load_id: LoadId) -> bool:
        """Return whether this load, or a later micro-batch of the same stream, has been committed."""
        return self.versions.current().loads.get(load_id.name, -1) >= load_id.sequence

    def next_load(self) -> LoadId:
        """Return an unused load ID, for callers that detect duplicate loads themselves."""
        return LoadId("next", self.versions.current().number)

    def merge(
        self, updates_df: DataFrame, load_id: LoadId, ledger_df: DataFrame | None = None
    ) -> bool:
        """Upsert rows, which must already be reduced to one per key. Return False if the load is a duplicate."""
        if self.holds(load_id):
            return False
        updates_df = updates_df.select(*self._schema.names)
        if not self.versions.current().folders:
            return self.replace([], self.clustered(updates_df), load_id, ledger_df)
        with cached(updates_df):
            affected_partitions = self.partitions_of(updates_df)
            merged_df = self._combine(
                updates_df.unionByName(self.read(affected_partitions))
            )
            return self.replace(
                affected_partitions, self.clustered(merged_df), load_id, ledger_df
            )

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows so each task writes to few partitions. Large partitions are split across tasks."""
        return (
            df.withColumn(PARTITION_COLUMN, self.partition())
            .hint("rebalance", PARTITION_COLUMN)
            .drop(PARTITION_COLUMN)
        )

    def replace(
        self,
        partitions: Collection[str],
        df: DataFrame,
        load_id: LoadId,
        ledger_df: DataFrame | None = None,
    ) -> bool:
        """Overwrite ``partitions`` with ``df``. Return False if the load is a duplicate."""
        if self.holds(load_id):
            return False
        current = self.versions.current()
        write_dir = f"write-{current.number + 1:010d}-{uuid.uuid4().hex}"
        writer = (
            df.to(self._schema)
            .withColumn(PARTITION_COLUMN, self.partition())
            .write.partitionBy(PARTITION_COLUMN)
        )
        writer.options(**PARQUET_OPTIONS).parquet(f"{self.path}/{write_dir}")
        if ledger_df is not None:
            ledger_df.write.parquet(
                f"{self.path}/{write_dir}/{PARTITION_COLUMN}={LEDGER}"
            )

        partition_dirs = {
            name: directory
            for name, directory in current.folders.items()
            if name not in partitions
        }
        for name in self._files.names_in(f"{self.path}/{write_dir}"):
            if name.startswith(f"{PARTITION_COLUMN}="):
                partition_dirs[name.removeprefix(f"{PARTITION_COLUMN}=")] = (
                    f"{write_dir}/{name}"
                )
        loads = {**current.loads, load_id.name: load_id.sequence}
        version = TableVersion(
            current.number + 1,
            partition_dirs,
            loads,
            current.partitioning or self._partitioning,
        )
        self.versions.publish(version)
        self._expire(
            version,
            made=[f"{self.path}/{write_dir}", self.versions.file_of(version.number)],
        )
        return True

    def _scan(self, partitions: Collection[str], schema: StructType | str) -> DataFrame:
        partition_dirs = self.versions.current().folders
        paths = (
            f"{self.path}/{partition_dirs[name]}"
            for name in sorted(partitions)
            if name in partition_dirs
        )
        return (
            self._spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _expire(self, version: TableVersion, made: list[str]) -> None:
        """Delete paths this instance wrote that no retained version references. Files from earlier runs are kept."""
        self._last_use_of_own_paths.update(dict.fromkeys(made, version.number))
        referenced_paths = {
            f"{self.path}/{directory.split('/')[0]}"
            for directory in version.folders.values()
        }
        for path, last_used_version in list(self._last_use_of_own_paths.items()):
            if path in referenced_paths:
                self._last_use_of_own_paths[path] = version.number
            elif last_used_version <= version.number - self._versions_kept:
                self._files.remove(path)
                del self._last_use_of_own_paths[path]


class FileSummaryTable(KeyedTable, ABC):
    """A table that aggregates each input file exactly once.

    Files are identified by ``file_name`` and a checksum of their rows. The ledger of processed files is
    committed with the table, so deduplication does not depend on a file's location or on how files are batched.
    """

    def add(self, df: DataFrame) -> bool:
        """Merge unprocessed files and return whether there were any. ``df`` must contain every row of each file."""
        checksum = F.sum(xxhash64(*sorted(df.columns)).cast("decimal(20, 0)")).alias(
            "checksum"
        )
        input_files_df = df.groupBy("file_name").agg(
            count("*").alias("n_rows"), checksum
        )
        ledger_df = self._scan([LEDGER], LEDGER_SCHEMA)
        with short_lived_scratch():
            new_files_df = materialize(
                input_files_df.join(ledger_df, ledger_df.columns, "left_anti"),
                "new-files",
            )
            if new_files_df.isEmpty():
                return False
            summary_df = self.summarise(df.join(new_files_df, "file_name", "left_semi"))
            return self.merge(
                summary_df, self.next_load(), ledger_df.union(new_files_df)
            )

    @abstractmethod
    def summarise(self, df: DataFrame) -> DataFrame:
        """Aggregate input file rows into the rows to merge into the table."""


class AppendLog:
    """An append-only Parquet table with one ``batch=<n>`` directory per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.path = path
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._files = FileSystem(spark, path)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        paths = [self.path] if self._files.exists(self.path) else []
        return self._spark.read.schema(self._schema).parquet(*paths).drop("batch")

    def append(self, df: DataFrame, load_id: LoadId) -> bool:
        """Append a batch. Return False if it was already committed."""
        batch_dir = f"{self.path}/batch={load_id.sequence}"
        if self._files.exists(batch_dir):
            return False
        staging_dir = f"{self.path}/_draft-{uuid.uuid4().hex}"
        df.to(self._schema).write.parquet(staging_dir)
        self._files.publish(staging_dir, batch_dir)
        return True
