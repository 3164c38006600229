"""Upsert and merge operations for versioned tables.

Batch jobs rewrite the affected partitions. Streaming jobs, whose micro-batches span many
partitions, append to an :class:`UpsertLog` instead.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstlens.operators.keyed import (
    deduplicate_by_key,
    join_lookup,
    matching,
    apply_bloom_filter,
    union_all,
)
from burstlens.session import materialize
from burstlens.sources.schemas import Columns
from burstlens.sources.versioned import VersionedTable

type Notes = Mapping[str, Any] | None
type Transform = Callable[[DataFrame], DataFrame]

# The metadata entry that stores an upsert log's key, and the columns the log adds to every row.
UPSERT_KEY = "upsert_key"
LOG_COLUMNS: Columns = {"log_position": "bigint", "log_removed": "boolean"}


@dataclass(frozen=True)
class UpsertLog:
    """A merge-on-read table that resolves each ``key`` to its latest entry in a change ``log``.

    Each change appends only the changed rows. The log includes the :data:`LOG_COLUMNS`, and all
    rows for a key must be in the same partition.
    """

    log: VersionedTable
    key: Sequence[str]

    def change(
        self,
        updates_df: DataFrame,
        removed: DataFrame | None = None,
        notes: Notes = None,
    ) -> None:
        """Delete the keys in ``removed`` and then upsert ``updates_df``, in one commit."""
        position = 2 * self.log.version
        entries = [
            updates_df.selectExpr(
                "*", f"{position + 1}L AS log_position", "false AS log_removed"
            )
        ]
        if removed is not None:
            tombstone_exprs = (f"{position}L AS log_position", "true AS log_removed")
            entries.append(removed.selectExpr(*self.key, *tombstone_exprs))
        self.log.commit(
            union_all(entries), notes={**(notes or {}), UPSERT_KEY: list(self.key)}
        )
        self.log.compact()

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current rows from the given partitions, or from all partitions by default."""
        latest_df = deduplicate_by_key(
            self.log.read(partitions), self.key, ["-log_position"]
        )
        data_columns = (name for name in self.log.columns if name not in LOG_COLUMNS)
        return latest_df.filter("NOT log_removed").select(*data_columns)


def read_current_rows(table: VersionedTable) -> DataFrame:
    """Read a table's current rows, whether or not it is an upsert log."""
    key = table.notes.get(UPSERT_KEY)
    return (UpsertLog(table, key) if key else table).read()


def id_range_partition(column: str) -> Column:
    """Return a range partition expression for increasing ids, so new rows span few partitions."""
    return F.expr(f"pmod({column} div 10000000, 256)")


def read_matching_rows(
    table: VersionedTable, keys_df: DataFrame, key: str
) -> DataFrame:
    """Read the rows whose ``key`` appears in ``keys_df`` from a table partitioned by that key."""
    candidates_df = filter_to_key_range(
        table.read(table.partitions_of(keys_df)), keys_df, key
    )
    return matching(candidates_df, keys_df, [key])


def merge_into(
    table: VersionedTable, updates_df: DataFrame, merge_fn: Transform
) -> None:
    """Rewrite affected partitions by applying ``merge_fn`` to their rows unioned with the updates.

    ``updates_df`` is evaluated twice, so materialize it first if it is expensive to compute.
    """
    affected_partitions = table.partitions_of(updates_df) if table.partitions else set()
    table.commit(
        merge_fn(table.read(affected_partitions).unionByName(updates_df)),
        replace=affected_partitions,
    )


def upsert_first_per_key(
    table: VersionedTable,
    updates_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    notes: Notes = None,
) -> None:
    """Upsert rows, keeping the first row per key by ``order_by`` regardless of arrival order.

    Rows with new keys are appended. A partition is rewritten only in the rare case that an incoming
    row sorts before the existing row for its key.
    """
    output_df = deduplicate_by_key(updates_df, [key], order_by)
    stale_partitions = set()
    if table.partitions:
        sort_key = f"struct({', '.join(order_by)})"
        incoming_min_df = updates_df.groupBy(key).agg(
            F.expr(f"min({sort_key}) AS arrived")
        )
        existing_df = apply_bloom_filter(
            filter_to_key_range(table.read(), updates_df, key), updates_df, [key]
        )
        conflicts_df = join_lookup(
            existing_df.withColumn("part", table.partition), incoming_min_df, [key]
        )
        conflicts_df = materialize(
            conflicts_df.selectExpr(key, "part", f"arrived < {sort_key} AS loses")
        )
        superseded_df = conflicts_df.filter("loses")
        stale_partitions = {
            partition
            for (partition,) in superseded_df.select("part").distinct().collect()
        }
        output_df = output_df.join(conflicts_df.filter("NOT loses"), key, "left_anti")
        if stale_partitions:
            output_df = output_df.unionByName(
                table.read(stale_partitions).join(superseded_df, key, "left_anti")
            )
    table.commit(output_df, stale_partitions, notes)


def filter_to_key_range(
    existing_df: DataFrame, keys_df: DataFrame, key: str
) -> DataFrame:
    """Filter ``existing_df`` to rows whose key is between the min and max key of ``keys_df``.

    The range predicate is pushed down to the scan. When keys increase over time, as revision ids
    do, Parquet statistics let the scan skip all but the recent files.
    """
    min_key, max_key = keys_df.agg(F.expr(f"min({key})"), F.expr(f"max({key})")).first()
    return existing_df.filter(F.col(key).between(min_key, max_key))


def replace_groups(
    table: VersionedTable,
    updates_df: DataFrame,
    affected_groups: DataFrame,
    partitions: Collection[str],
    notes: Notes = None,
) -> None:
    """Replace the ``affected_groups`` of a summary table with their rows in ``updates_df``.

    ``affected_groups`` contains only the grouping columns, and ``partitions`` lists where those
    groups are stored. Affected groups with no rows in ``updates_df`` are deleted. If the partitions
    are still empty, the joins are skipped and all of ``updates_df`` is written.
    """
    if table.partitions & set(partitions):
        keys_df = affected_groups.distinct()
        unchanged_df = table.read(partitions).join(
            keys_df, keys_df.columns, "left_anti"
        )
        updates_df = updates_df.join(keys_df, keys_df.columns, "left_semi").unionByName(
            unchanged_df
        )
    table.commit(updates_df, partitions, notes)
