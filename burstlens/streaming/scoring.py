"""Rescore the hot pages in a sliding lookback window after each micro-batch of the three feeds."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from burstlens.functions.time import from_micros, instant
from burstlens.models import forest
from burstlens.operators import live
from burstlens.settings import Settings
from burstlens.sources.feeds import FeedRows
from burstlens.sources.schemas import Columns
from burstlens.sources.versioned import TimePartitionedTable, VersionedTable
from burstlens.streaming import batches
from burstlens.streaming.batches import MicroBatch

PREDICTIONS_SCHEMA: Columns = {
    "as_of": "timestamp",
    "event_timestamp": "timestamp",
    "page_title": "string",
    "rev_cnt_cur": "double",
    "probability": "double",
    "prediction": "int",
}

_CLOCK_KEY = "clock"


@dataclass(frozen=True)
class LookbackScorer:
    """Maintains the events in the lookback window and a table of predictions derived from them.

    The clock is the latest emission time seen in any feed. ``load_trees`` is called for every
    batch, so a newly registered model is picked up without a restart.
    """

    spark: SparkSession
    folder: str
    load_trees: Callable[[], DataFrame]
    settings: Settings = Settings()

    def start(self, feeds: FeedRows, every: str | None = None) -> StreamingQuery:
        """Start a query over one flattened event stream per feed, resuming from the checkpoint."""
        stream = batches.multiplex(feeds).filter("meta_dt IS NOT NULL")
        return batches.start(
            stream,
            f"{self.folder}/progress",
            batches.with_cached_batch(self._apply),
            every,
        )

    def predictions(self) -> VersionedTable:
        """Return the predictions table, which each batch fully overwrites."""
        return VersionedTable(
            self.spark, f"{self.folder}/predictions", PREDICTIONS_SCHEMA, F.lit("all")
        )

    def _apply(self, batch: MicroBatch) -> None:
        columns = dict(batch.rows.dtypes)
        events_table = TimePartitionedTable(
            self.spark, f"{self.folder}/events", columns, "event_time"
        )
        if batch.is_pending_in(events_table):
            (batch_max_micros,) = batch.rows.agg(
                F.expr("unix_micros(max(meta_dt))")
            ).first()
            if batch_max_micros is None:
                return
            clock_micros = max(
                batch_max_micros, events_table.notes.get(_CLOCK_KEY, batch_max_micros)
            )
            cutoff = from_micros(clock_micros) - self.settings.lookback
            events_table.expire(cutoff)
            recent_events = batch.rows.filter(F.col("event_time") >= instant(cutoff))
            events_table.commit(
                recent_events, notes={**batch.notes, _CLOCK_KEY: clock_micros}
            )
            events_table.compact()
        if batch.is_pending_in(table := self.predictions()):
            runs = live.LiveRuns(
                (from_micros(events_table.notes[_CLOCK_KEY]),), self.settings.lookback
            )
            feeds = batches.demultiplex(events_table.read())
            features = live.compute_hot_page_features(
                feeds, runs, self.settings.rule, self.settings.features
            )
            table.commit(
                forest.classify(features, self.load_trees()),
                table.partitions,
                batch.notes,
            )
