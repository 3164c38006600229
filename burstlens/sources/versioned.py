"""Partitioned Parquet tables with atomic commits, for jobs that upsert, purge and resume.

Overwriting Parquet partitions in place loses rows if a job fails midway. Instead, each commit
writes to new directories and then publishes a small numbered manifest listing the active ones.
Data files are never deleted, so running reads stay valid; see :meth:`VersionedTable.superseded`.
Concurrent writers are supported on HDFS and mounted disks; object stores allow one at a time.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burstlens.functions.time import EPOCH, as_utc, bin_index, instant
from burstlens.session import create_literal_df
from burstlens.sources.files import Files
from burstlens.sources.schemas import Columns, to_ddl

NULL_PARTITION = "unknown"

# Maximum number of data directories per partition and generation before compaction merges them.
MAX_PIECES = 16

# Short enough that a purge or a late row rewrites a fraction of the lookback window, and long
# enough that a task writes only a few files per batch.
LIVE_PARTITION_INTERVAL = timedelta(hours=4)


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has already replaced the rows that a commit was based on."""


class VersionedTable:
    """A table snapshot that starts at the latest version and advances on commit or refresh.

    ``partition`` is the expression for each row's partition value. ``notes`` holds small metadata
    committed atomically with the rows, such as the last applied batch ID, for idempotent retries.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: Columns, partition: Column
    ) -> None:
        self.spark = spark
        self.path = path
        self.columns = columns
        self.partition = F.coalesce(partition.cast("string"), F.lit(NULL_PARTITION))
        self.notes: dict[str, Any] = {}
        self._files = Files(spark)
        self.version = 0
        self._folders: list[str] = []
        self.refresh()

    @staticmethod
    def open(spark: SparkSession, path: str) -> VersionedTable:
        """Open an existing table for reading, using the schema from its latest manifest."""
        table = VersionedTable(spark, path, {}, F.lit(None))
        if not table.version:
            raise FileNotFoundError(f"there is no table at {path}")
        table.columns = table._files.read_json(table._manifest(table.version))[
            "columns"
        ]
        return table

    @property
    def partitions(self) -> set[str]:
        return {_parse_partition(data_dir) for data_dir in self._folders}

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows``."""
        return {
            partition
            for (partition,) in rows.select(self.partition).distinct().collect()
        }

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. Later commits do not affect the result."""
        return self._read(
            self._folders if partitions is None else self._folders_of(partitions)
        )

    def commit(
        self,
        rows: DataFrame | None = None,
        replace: Iterable[str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically truncate the partitions in ``replace``, append ``rows`` and update ``notes``.

        Rows appended by concurrent writers are preserved.
        """
        removed_dirs = set(self._folders_of(replace))
        self._publish(removed_dirs, [] if rows is None else self._write(rows), notes)

    def compact(self) -> None:
        """Compact the small data directories that appends create in each partition.

        Only directories of the same generation (number of prior compactions) are merged, so the
        number of times a row is rewritten grows logarithmically with the table.
        """
        grouped_dirs = defaultdict(list)
        for data_dir in self._folders:
            grouped_dirs[
                _parse_generation(data_dir), _parse_partition(data_dir)
            ].append(data_dir)
        dirs_to_compact = defaultdict(list)
        for (generation, _), data_dirs in grouped_dirs.items():
            if len(data_dirs) > MAX_PIECES:
                dirs_to_compact[generation] += data_dirs
        for generation, data_dirs in dirs_to_compact.items():
            self._publish(
                set(data_dirs), self._write(self._read(data_dirs), generation + 1)
            )

    def refresh(self) -> None:
        """Load the latest version, using exponential search to avoid a directory listing."""
        version, step = self.version, 1
        while step:
            if self._files.exists(self._manifest(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > self.version:
            self._adopt(version, self._files.read_json(self._manifest(version)))

    def superseded(self) -> list[str]:
        """List directories referenced only by earlier versions, for storage-level cleanup."""
        old_manifests = (
            self._files.read_json(self._manifest(n)) for n in range(1, self.version)
        )
        referenced_dirs = {
            data_dir for manifest in old_manifests for data_dir in manifest["folders"]
        }
        return [
            f"{self.path}/{data_dir}"
            for data_dir in sorted(referenced_dirs - set(self._folders))
        ]

    def _read(self, data_dirs: list[str]) -> DataFrame:
        if not data_dirs:
            return create_literal_df(self.spark, self.columns)
        paths = [f"{self.path}/{data_dir}" for data_dir in data_dirs]
        return self.spark.read.schema(to_ddl(self.columns)).parquet(
            *paths, recursiveFileLookup=True
        )

    def _publish(
        self,
        removed: set[str],
        added: list[str],
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        while True:
            if not removed <= set(self._folders):
                raise ConcurrentWriteError(
                    f"{self.path} was rewritten during this change"
                )
            manifest = {
                "columns": dict(self.columns),
                "folders": [
                    data_dir for data_dir in self._folders if data_dir not in removed
                ]
                + added,
                "notes": {**self.notes, **(notes or {})},
            }
            try:
                self._files.write_json(
                    self._manifest(self.version + 1), manifest, replace=False
                )
            except FileExistsError:
                self.refresh()
            else:
                self._adopt(self.version + 1, manifest)
                return

    def _write(self, rows: DataFrame, generation: int = 0) -> list[str]:
        commit_dir = f"data/{uuid.uuid4().hex}-{generation}"
        projected_df = rows.selectExpr(*(f"`{name}`" for name in self.columns))
        writer = projected_df.withColumn("part", self.partition).write.partitionBy(
            "part"
        )
        writer.parquet(f"{self.path}/{commit_dir}")
        return [
            f"{commit_dir}/{name}"
            for name in self._files.children(f"{self.path}/{commit_dir}")
        ]

    def _adopt(self, version: int, manifest: Mapping[str, Any]) -> None:
        self.version, self._folders, self.notes = (
            version,
            manifest["folders"],
            manifest["notes"],
        )

    def _folders_of(self, partitions: Iterable[str]) -> list[str]:
        partition_set = set(partitions)
        return [
            data_dir
            for data_dir in self._folders
            if _parse_partition(data_dir) in partition_set
        ]

    def _manifest(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"


class TimePartitionedTable(VersionedTable):
    """A versioned table partitioned by fixed intervals of a timestamp column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        time: str,
        span: timedelta = LIVE_PARTITION_INTERVAL,
    ) -> None:
        super().__init__(spark, path, columns, bin_index(time, span))
        self.time, self.span = time, span

    def start_of(self, partition: str) -> datetime:
        return EPOCH + int(partition) * self.span

    def partitions_since(self, cutoff: datetime) -> set[str]:
        """Return the partitions that may contain rows at or after ``cutoff``."""
        cutoff_index = self._span_number(cutoff)
        return {
            name
            for name in self.partitions - {NULL_PARTITION}
            if int(name) >= cutoff_index
        }

    def read_since(self, cutoff: datetime) -> DataFrame:
        """Read the rows at or after ``cutoff``, pruning earlier partitions."""
        return self.read(self.partitions_since(cutoff)).filter(
            F.col(self.time) >= instant(cutoff)
        )

    def expire(self, cutoff: datetime) -> None:
        """Drop rows older than ``cutoff``, and rows with a null timestamp, which no run can use.

        Earlier partitions are dropped without being read. The partition containing the cutoff is
        rewritten only if it has expired rows. If there is nothing to drop, nothing is written.
        """
        boundary = self.partitions & {str(self._span_number(cutoff))}
        if (
            boundary
            and self.read(boundary).filter(F.col(self.time) < instant(cutoff)).isEmpty()
        ):
            boundary = set()
        if (
            stale_partitions := (self.partitions - self.partitions_since(cutoff))
            | boundary
        ):
            retained_df = (
                self.read(boundary).filter(F.col(self.time) >= instant(cutoff))
                if boundary
                else None
            )
            self.commit(retained_df, replace=stale_partitions)

    def _span_number(self, timestamp: datetime) -> int:
        return (as_utc(timestamp) - EPOCH) // self.span


def _parse_generation(data_dir: str) -> int:
    return int(data_dir.split("/")[1].partition("-")[2] or 0)


def _parse_partition(data_dir: str) -> str:
    return unquote(data_dir.partition("/part=")[2])
