"""Finalized hot page-hours, written once and never updated, for append-only consumers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from burstlens.config import BurstRule
from burstlens.functions.time import HOUR, MICROSECOND
from burstlens.operators.upserts import UpsertLog
from burstlens.streaming.monitor import (
    TRAFFIC_SCHEMA,
    ChangeSet,
    Monitor,
    PageSummary,
    MaterializedView,
    hot_pages,
)

# Commit metadata key for the first hour not yet finalized, in hours since the Unix epoch.
_FIRST_OPEN_HOUR_KEY = "first_open_hour"


@dataclass(frozen=True)
class FinalizedHotPages:
    """Appends an hour's hot pages on seeing an event emitted more than ``grace`` after the hour ends.

    Only events emitted by that deadline count, deduplicated to the earliest event per revision.
    Events are expected in emission order; any that arrive after their hour is finalized do not
    affect the output. Hours that remain open are not emitted until :meth:`finish` is called.
    """

    spark: SparkSession
    folder: str
    grace: timedelta = timedelta(minutes=30)
    rule: BurstRule = BurstRule()

    def start(
        self, create_events: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start a query over flattened revision-create events, resuming from the checkpoint."""
        return self._monitor.start(create_events, every)

    def finish(self) -> None:
        """Finalize all open hours with their current values, once the stream has stopped permanently."""
        table, hot_table = map(self._monitor.table, (self._view, self._view.hot))
        if hours := hot_table.log.partitions:
            _finalize_hours(table, hot_table, max(map(int, hours)) + 1, {})

    def read(self) -> DataFrame:
        """Return the hot page-hours finalized so far."""
        return self._monitor.table(self._view).log.read().select(*TRAFFIC_SCHEMA)

    @property
    def _view(self) -> _FinalizedView:
        return _FinalizedView(
            "settled", TRAFFIC_SCHEMA, hot_pages(self.rule), self.grace
        )

    @property
    def _monitor(self) -> Monitor:
        return Monitor(
            self.spark, self.folder, [self._view], self.grace, from_hour_end=True
        )


@dataclass(frozen=True)
class _FinalizedView(MaterializedView):
    hot: PageSummary
    grace: timedelta

    def update(self, table: UpsertLog, changes: ChangeSet) -> None:
        hot_table = changes.bring_to(self.hot)
        (batch_max_micros,) = changes.batch.rows.agg(
            F.expr("unix_micros(max(meta_dt))")
        ).first()
        if batch_max_micros is not None:
            first_open_hour = (
                (batch_max_micros - 1) * MICROSECOND - self.grace
            ) // HOUR
            _finalize_hours(table, hot_table, first_open_hour, changes.batch.notes)


def _finalize_hours(
    table: UpsertLog,
    hot_table: UpsertLog,
    first_open_hour: int,
    metadata: Mapping[str, int],
) -> None:
    """Append the hot pages for hours before ``first_open_hour`` that are not yet finalized."""
    prev_open_hour = table.log.notes.get(_FIRST_OPEN_HOUR_KEY, float("-inf"))
    if first_open_hour > prev_open_hour:
        hours = [
            hour
            for hour in hot_table.log.partitions
            if prev_open_hour <= int(hour) < first_open_hour
        ]
        table.change(
            hot_table.read(hours),
            notes={**metadata, _FIRST_OPEN_HOUR_KEY: first_open_hour},
        )
