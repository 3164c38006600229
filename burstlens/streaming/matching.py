"""Join revisions with their tags and size changes across three feeds that may arrive out of order."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from burstlens.config import LOOKBACK
from burstlens.functions.time import is_within_max_delay
from burstlens.operators import events
from burstlens.operators.keyed import join_lookup
from burstlens.operators.revisions import EDITOR
from burstlens.operators.upserts import (
    LOG_COLUMNS,
    UpsertLog,
    id_range_partition,
    read_matching_rows,
)
from burstlens.session import computed_once, materialize
from burstlens.sources.feeds import (
    RECENT_CHANGE,
    RECENT_TAGS,
    REVISION_CREATE,
    FeedRows,
)
from burstlens.sources.schemas import Columns
from burstlens.sources.versioned import VersionedTable
from burstlens.streaming import batches
from burstlens.streaming.batches import MicroBatch

_JOINED_SCHEMA: Columns = {
    "rev_id": "bigint",
    "event_timestamp": "timestamp",
    "page_title": "string",
    "editor": "string",
    "revision_tags": "array<string>",
    "is_revert": "boolean",
    "bytes_diff": "bigint",
}


@dataclass(frozen=True)
class FeedJoiner:
    """Incrementally joins the feeds into a table of enriched revisions.

    A revision is written on arrival, matched or not, and upserted as related events arrive, so
    output never waits for a timeout or for the streams to end. Only events emitted within
    ``horizon`` of the edit are joined. All events are stored, range-partitioned by revision ID, so
    they may arrive late or out of order. Each batch reads only its own ranges and only appends.
    """

    spark: SparkSession
    folder: str
    horizon: timedelta = LOOKBACK

    def start(self, feed_dfs: FeedRows, every: str | None = None) -> StreamingQuery:
        """Start joining the feeds' flattened event streams, resuming from the last checkpoint."""
        stream_df = batches.multiplex(feed_dfs).filter("rev_id IS NOT NULL")
        return batches.start(
            stream_df,
            f"{self.folder}/progress",
            batches.with_cached_batch(self._apply),
            every,
        )

    def revisions(self) -> UpsertLog:
        return UpsertLog(
            self._table("revisions", _JOINED_SCHEMA | LOG_COLUMNS), ["rev_id"]
        )

    def _table(self, name: str, columns: Columns) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", columns, id_range_partition("rev_id")
        )

    def _apply(self, batch: MicroBatch) -> None:
        events_df = batch_df = batch.rows
        events_table = self._table("events", dict(batch_df.dtypes))
        revisions_table = self.revisions()
        prior_snapshot = self._table("events", events_table.columns)
        # Write the batch first, so that a single scan populates its cache. If the job fails after
        # that, the retry also finds these events in the prior snapshot; the duplicates are harmless.
        if batch.is_pending_in(events_table):
            events_table.commit(batch_df, notes=batch.notes)
            events_table.compact()
        if batch.is_pending_in(revisions_table.log):
            if prior_snapshot.partitions:
                events_df = batch_df.unionByName(
                    materialize(read_matching_rows(prior_snapshot, batch_df, "rev_id"))
                )
            feed_dfs = batches.demultiplex(events_df)
            creations_df = feed_dfs[REVISION_CREATE].filter(
                self._soon_after("meta_dt", "rev_timestamp")
            )
            with computed_once(events.first_creations(creations_df)) as revisions_df:
                joined_df = self._match(
                    revisions_df, feed_dfs[RECENT_TAGS], feed_dfs[RECENT_CHANGE]
                )
                revisions_table.change(joined_df, notes=batch.notes)

    def _match(
        self, revisions_df: DataFrame, tags_df: DataFrame, changes_df: DataFrame
    ) -> DataFrame:
        edit_times_df = revisions_df.selectExpr("rev_id", "event_timestamp AS edited")
        in_horizon = self._soon_after("meta_dt", "edited") & self._soon_after(
            "edited", "meta_dt"
        )
        filtered_dfs = (
            join_lookup(df, edit_times_df, ["rev_id"]).filter(in_horizon)
            for df in (tags_df, changes_df)
        )
        return events.enrich_revisions(revisions_df, *filtered_dfs).selectExpr(
            "rev_id",
            "event_timestamp",
            "page_title",
            f"{EDITOR} AS editor",
            "revision_tags",
            "revision_is_identity_revert AS is_revert",
            "revision_text_bytes_diff AS bytes_diff",
        )

    def _soon_after(self, time_column: str, reference_column: str) -> Column:
        return is_within_max_delay(time_column, reference_column, self.horizon)
