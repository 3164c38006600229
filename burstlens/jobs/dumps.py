"""Tables loaded incrementally, one history dump at a time."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burstlens.functions.time import DAY, instant
from burstlens.operators import activity, snapshots
from burstlens.operators.revisions import (
    BOT_REASON,
    EDITOR,
    PAGE_HOUR,
    REVISION_COLUMNS,
    event_outcome,
    is_article_event,
)
from burstlens.operators.upserts import merge_into, id_range_partition, replace_groups
from burstlens.session import materialize
from burstlens.sources.dump import read_dumps
from burstlens.sources.schemas import HISTORY, Columns
from burstlens.sources.versioned import TimePartitionedTable, VersionedTable

logger = logging.getLogger(__name__)

ENTITIES = ("revision", "page", "user")

# Revision columns read by the library's jobs.
STORED_COLUMNS = (*REVISION_COLUMNS, "event_comment", BOT_REASON)

_IS_MALFORMED = "ragged OR event_timestamp IS NULL"

# Columns retained for a malformed line so it can be located and repaired.
_RAW_LINE_SCHEMA: Columns = {
    "file_name": "string",
    "line_id": "bigint",
    "line_text": "string",
}


@dataclass(frozen=True)
class LoadReport:
    """Line counts for a dump: kept, quarantined (no valid timestamp) and ragged (not 74 fields)."""

    kept: int
    quarantined: int
    ragged: int


@dataclass(frozen=True)
class Extract:
    """The entity and columns to extract, with optional title and inclusive time range filters.

    Revision and page events are limited to articles, excluding test pages. An unknown entity or
    column raises ``ValueError``.
    """

    entity: str
    columns: Sequence[str]
    titles: Collection[str] | None = None
    first: datetime | None = None
    last: datetime | None = None

    def __post_init__(self) -> None:
        if self.entity not in ENTITIES:
            raise ValueError(f"entity must be one of {ENTITIES}, not {self.entity!r}")
        _get_column_types(self.columns)

    def write(
        self,
        spark: SparkSession,
        dump_paths: Mapping[str, str | Sequence[str]],
        folder: str,
    ) -> LoadReport:
        """Write each dump's matching events, with their ``dump_date``, to a new Parquet folder.

        The files are scanned only once, including for the malformed line counts.
        """
        lines = materialize(
            read_dumps(spark, dump_paths)
            .withColumn(
                "event", F.when(self._is_chosen(), F.struct("dump_date", *self.columns))
            )
            .filter(f"event IS NOT NULL OR {_IS_MALFORMED}")
            .select("event", "event_timestamp", "ragged")
        )
        lines.filter("event IS NOT NULL").select("event.*").write.parquet(folder)
        report = LoadReport(
            *lines.agg(F.count("event"), *_malformed_count_exprs()).first()
        )
        logger.info("extracted %s events: %s", self.entity, report)
        return report

    def _is_chosen(self) -> Column:
        if self.entity == "user":
            predicate = F.expr("event_entity = 'user' AND event_timestamp IS NOT NULL")
        else:
            predicate = is_article_event(self.entity)
        if self.first:
            predicate &= F.col("event_timestamp") >= instant(self.first)
        if self.last:
            predicate &= F.col("event_timestamp") <= instant(self.last)
        if self.titles is not None:
            predicate &= F.col("page_title").isin(list(self.titles))
        return predicate


class DumpStore:
    """Storage for selected ``columns`` of each dump's article revisions and its malformed lines."""

    def __init__(
        self, spark: SparkSession, folder: str, columns: Sequence[str] = STORED_COLUMNS
    ) -> None:
        schema = {
            "dump_date": "string",
            **_get_column_types(["event_timestamp", *columns]),
        }
        schema |= {"ragged": "boolean", "outcome": "string", **_RAW_LINE_SCHEMA}
        partition_expr = F.expr(
            "if(outcome = 'kept', 'kept-', 'rejected-') || dump_date"
        )
        self._table = VersionedTable(spark, folder, schema, partition_expr)

    def load(self, events: DataFrame, dump_date: str) -> LoadReport:
        """Store a parsed dump in a single scan, overwriting any earlier load of the same dump."""
        rows = (
            events.withColumns(
                {"dump_date": F.lit(dump_date), "outcome": snapshots.line_outcome()}
            )
            .filter(f"{_IS_MALFORMED} OR outcome = 'kept'")
            .withColumns(
                {
                    name: F.expr(f"if({_IS_MALFORMED}, {name}, NULL)")
                    for name in _RAW_LINE_SCHEMA
                }
            )
        )
        partitions = [f"kept-{dump_date}", f"rejected-{dump_date}"]
        self._table.commit(rows, replace=partitions)
        count_exprs = F.expr("count_if(outcome = 'kept')"), *_malformed_count_exprs()
        report = LoadReport(*self._table.read(partitions).agg(*count_exprs).first())
        logger.info("loaded dump %s: %s", dump_date, report)
        return report

    @property
    def dump_dates(self) -> list[str]:
        """The dates of the loaded dumps, oldest first."""
        return sorted({name.partition("-")[2] for name in self._table.partitions})

    def revisions(self, dump_dates: Sequence[str] | None = None) -> DataFrame:
        """Return revisions from the given dumps (default: all), with duplicates across dumps."""
        partitions = [
            f"kept-{date}"
            for date in (self.dump_dates if dump_dates is None else dump_dates)
        ]
        return self._table.read(partitions).drop("outcome", *_RAW_LINE_SCHEMA)

    def damaged_lines(self) -> DataFrame:
        """Return lines with no valid timestamp or the wrong field count, even if they were kept."""
        lines = self._table.read().filter("line_text IS NOT NULL")
        return lines.select(
            "dump_date", "file_name", "line_id", "outcome", "ragged", "line_text"
        )


class RevisionTable:
    """A table with one row per revision, taken from the latest dump that contains it."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        lineage_schema = {"dump_date": "string", "line_id": "bigint"}
        columns = {
            "revision_id": "bigint",
            "first_dump_date": "string",
            **lineage_schema,
            **{name: HISTORY[name] for name in snapshots.RESTATED_COLUMNS},
        }
        self._table = VersionedTable(
            spark, f"{folder}/revisions", columns, id_range_partition("revision_id")
        )
        quarantine_schema = {**lineage_schema, "line_text": "string"}
        partition_expr = F.expr("'dump-' || dump_date")
        self._quarantine = VersionedTable(
            spark, f"{folder}/quarantine", quarantine_schema, partition_expr
        )

    def merge(self, events: DataFrame, dump_date: str) -> None:
        """Upsert a parsed dump whose lines have a ``line_id``.

        All ragged lines are quarantined, since their fields may be shifted and cannot reliably
        identify article events. Article revisions without an ID are also quarantined.
        The merge is idempotent and safe to retry after a failure; dumps may arrive in any order.
        """
        is_invalid = "ragged OR revision_id IS NULL"
        lines = materialize(
            events.filter(F.col("ragged") | (event_outcome() == "kept"))
            .withColumns(
                dict.fromkeys(("dump_date", "first_dump_date"), F.lit(dump_date))
            )
            .selectExpr(
                *self._table.columns, f"if({is_invalid}, line_text, NULL) AS line_text"
            )
        )
        self._quarantine.commit(
            lines.filter("line_text IS NOT NULL"), [f"dump-{dump_date}"]
        )
        valid_revisions = lines.filter("line_text IS NULL").drop("line_text")
        merge_into(self._table, valid_revisions, snapshots.latest_statements)

    def revisions(self) -> DataFrame:
        """Return each revision with the dates of the latest and earliest dumps containing it."""
        columns = (
            "revision_id",
            "dump_date",
            "first_dump_date",
            *snapshots.RESTATED_COLUMNS,
        )
        return self._table.read().selectExpr(*columns)

    def quarantined_lines(self) -> DataFrame:
        """Return the lines that could not be merged, with their dump date and line ID."""
        return self._quarantine.read()


class CountStore:
    """Hourly revision and editor counts per title, updated incrementally with each load.

    Distinct editor counts are not additive, so per-editor counts are also stored for each load
    and used to recompute the page-hours that a load affects.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        def build_table(name: str, **columns: str) -> TimePartitionedTable:
            key_schema = {"event_timestamp": "timestamp", "page_title": "string"}
            return TimePartitionedTable(
                spark,
                f"{folder}/{name}",
                key_schema | columns,
                "event_timestamp",
                7 * DAY,
            )

        self._tallies = build_table(
            "tallies", editor="string", revisions="bigint", load="int"
        )
        self._counts = build_table(
            "counts",
            rev_cnt="bigint",
            user_cnt="bigint",
            first_load="int",
            last_load="int",
        )

    def extend(self, revisions: DataFrame, load_name: str) -> None:
        """Apply a named load idempotently, resuming it if it was interrupted."""
        loads = self._tallies.notes.get("loads", [])
        if load_name not in loads:
            loads = [*loads, load_name]
            counts_by_editor = (
                activity.truncate_to_hour(revisions.filter("page_title IS NOT NULL"))
                .groupBy(*PAGE_HOUR, F.expr(f"{EDITOR} AS editor"))
                .agg(F.expr("count(*) AS revisions"), F.expr(f"{len(loads)} AS load"))
            )
            self._tallies.commit(counts_by_editor, notes={"loads": loads})
        if self._counted_loads < len(loads):
            self._recount(len(loads))

    def counts(self) -> DataFrame:
        """Return counts marked as ``inserted``, ``updated`` or ``unchanged`` by the latest load."""
        latest_load = self._counted_loads
        status_expr = f"""CASE WHEN first_load = {latest_load} THEN 'inserted'
                          WHEN last_load = {latest_load} THEN 'updated'
                          ELSE 'unchanged' END AS status"""
        return self._counts.read().selectExpr(
            *PAGE_HOUR, "rev_cnt", "user_cnt", status_expr
        )

    @property
    def _counted_loads(self) -> int:
        return self._counts.notes.get("loads", 0)

    def _recount(self, num_loads: int) -> None:
        affected_keys = (
            self._tallies.read()
            .filter(f"load > {self._counted_loads}")
            .selectExpr(*PAGE_HOUR)
        )
        partitions = self._tallies.partitions
        if self._counted_loads:
            affected_keys = materialize(affected_keys.distinct())
            partitions = self._counts.partitions_of(affected_keys)
        recomputed_counts = (
            self._tallies.read(partitions)
            .groupBy(*PAGE_HOUR)
            .agg(
                F.expr("sum(revisions) AS rev_cnt"),
                F.expr("count(DISTINCT editor) AS user_cnt"),
                F.expr("min(load) AS first_load"),
                F.expr("max(load) AS last_load"),
            )
        )
        replace_groups(
            self._counts,
            recomputed_counts,
            affected_keys,
            partitions,
            {"loads": num_loads},
        )


def _get_column_types(columns: Sequence[str]) -> Columns:
    if unknown_columns := [name for name in columns if name not in HISTORY]:
        raise ValueError(f"a dump has no columns {unknown_columns}")
    return {name: HISTORY[name] for name in columns}


def _malformed_count_exprs() -> tuple[Column, Column]:
    null_timestamp_count = F.expr("count_if(event_timestamp IS NULL) AS quarantined")
    return null_timestamp_count, F.expr("count_if(ragged) AS ragged")
