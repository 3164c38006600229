"""Helpers for applying each micro-batch to versioned tables exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from burstlens.operators.events import REVISION_INPUTS
from burstlens.operators.keyed import union_all
from burstlens.session import temporary_work
from burstlens.sources.feeds import FeedRows
from burstlens.sources.versioned import VersionedTable


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. After a failure, Spark replays it with the same rows and batch ID."""

    rows: DataFrame
    query_id: str
    number: int

    @property
    def notes(self) -> dict[str, int]:
        """Commit metadata that marks this batch as applied to a table."""
        return {f"batch:{self.query_id}": self.number}

    def is_pending_in(self, table: VersionedTable) -> bool:
        """Return whether this batch has yet to be committed to ``table``."""
        return table.notes.get(f"batch:{self.query_id}", -1) < self.number


def start(
    stream_df: DataFrame,
    checkpoint_dir: str,
    handler: Callable[[MicroBatch], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query with :func:`start_query` that calls ``handler`` on each micro-batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with temporary_work(batch_df.sparkSession):
            handler(MicroBatch(batch_df, query_id, batch_id))

    return start_query(
        stream_df.writeStream.foreachBatch(process_batch), checkpoint_dir, every
    )


def with_cached_batch(
    handler: Callable[[MicroBatch], None],
) -> Callable[[MicroBatch], None]:
    """Wrap a handler to cache its batch, so repeated reads fetch and decode the rows only once."""

    def handle_cached(batch: MicroBatch) -> None:
        batch.rows.persist()
        try:
            handler(batch)
        finally:
            batch.rows.unpersist()

    return handle_cached


def start_query(
    writer: DataStreamWriter, checkpoint_dir: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query, resuming from any checkpoint in ``checkpoint_dir``.

    If ``every`` is a trigger interval such as ``"1 minute"``, the query runs until stopped.
    Otherwise it processes all available data, including the last partial batch, and terminates.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def multiplex(feed_dfs: FeedRows) -> DataFrame:
    """Union the three feeds into one narrow stream, so they advance together under one checkpoint.

    Each row is tagged with its ``feed``, its ``rev_id`` and the ``event_time`` used for retention.
    """
    return union_all(
        feed_dfs[feed].selectExpr(
            f"'{feed.name}' AS feed",
            f"{feed.revision_column} AS rev_id",
            f"{feed.time_column} AS event_time",
            *(name for name in columns if name != "rev_id"),
        )
        for feed, columns in REVISION_INPUTS.items()
    )


def demultiplex(df: DataFrame) -> FeedRows:
    """Split a multiplexed DataFrame into one DataFrame per feed."""
    return {feed: df.filter(f"feed = '{feed.name}'") for feed in REVISION_INPUTS}
