"""Ingest a stream of raw feed messages into the landing tables."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from burstlens.config import ARTICLE_NAMESPACE, DOMAIN, LOOKBACK
from burstlens.functions.time import as_utc, instant
from burstlens.operators.keyed import deduplicate_by_key, union_all
from burstlens.operators.upserts import upsert_first_per_key
from burstlens.session import run_concurrently, materialize
from burstlens.sources.feeds import FEEDS, INVALID, KEPT, Feed, decode
from burstlens.sources.files import Files
from burstlens.sources.landing import HAS_DUPLICATES, LandingZone
from burstlens.sources.schemas import FEED_MESSAGES
from burstlens.streaming import batches
from burstlens.streaming.batches import MicroBatch

MISSING_KEY = "missing_key"

_MESSAGE_ORDER = ("message_id",)
_INITIAL_STATE = {"progress": "progress", "since": None}


@dataclass(frozen=True)
class Listener:
    """Decodes, filters and flattens messages from the given feeds into a landing zone.

    By default, messages that pass the filter are appended without a shuffle or deduplication. With
    ``merge``, events are deduplicated, keeping the lowest message ID, and invalid payloads and
    events with missing keys are quarantined. Existing duplicates in the tables are also removed.

    A ``keep`` predicate overrides the domain, namespace and feed-specific filters. It may reference
    the flattened columns common to all ``feeds`` and, through ``message_field``, any other field.
    Null is treated as false.
    """

    zone: LandingZone
    feeds: Sequence[Feed] = FEEDS
    merge: bool = False
    domain: str = DOMAIN
    namespace: int = ARTICLE_NAMESPACE
    lookback: timedelta = LOOKBACK
    keep: Column | None = None

    def start(
        self,
        messages_df: DataFrame,
        fresh_at: datetime | None = None,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start ingesting from the last checkpoint, so that no message is lost or written twice.

        Pass the current time as ``fresh_at`` to reset instead: truncate the tables, use a new
        checkpoint and ingest only events at or after ``fresh_at - lookback``.
        """
        feed_names = sorted(feed.name for feed in self.feeds)
        listener_dir = f"{self.zone.folder}/listeners/{'-'.join(feed_names)}"
        state = self._state(f"{listener_dir}/state.json", fresh_at)
        outcome = F.col("outcome")
        predicate = (
            outcome == KEPT if self.keep is None else (outcome != INVALID) & self.keep
        )
        if state["since"]:
            predicate &= F.col("meta_dt") >= instant(
                datetime.fromisoformat(state["since"])
            )
        if self.merge:
            run_concurrently(self.zone.spark, self._collapse_repeats, self.feeds)
        write_batch = partial(self._merge if self.merge else self._append, predicate)
        stream_df = messages_df.filter(F.col("feed").isin(feed_names))
        return batches.start(
            stream_df, f"{listener_dir}/{state['progress']}", write_batch, every
        )

    def _state(self, path: str, fresh_at: datetime | None) -> dict[str, str | None]:
        """Reset if ``fresh_at`` is set, then return the checkpoint directory and event time cutoff."""
        fs = Files(self.zone.spark)
        if fresh_at is not None:
            for table in map(self.zone.table, self.feeds):
                table.commit(replace=table.partitions)
            cutoff = (as_utc(fresh_at) - self.lookback).isoformat()
            fs.write_json(
                path, {"progress": f"progress-{uuid.uuid4().hex}", "since": cutoff}
            )
        return fs.read_json(path) if fs.exists(path) else _INITIAL_STATE

    def _decode(self, messages_df: DataFrame, feed: Feed) -> DataFrame:
        return decode(
            messages_df, feed, self.domain, self.namespace, carry=list(FEED_MESSAGES)
        )

    def _append(self, predicate: Column, batch: MicroBatch) -> None:
        def append_feed(feed: Feed) -> None:
            if batch.is_pending_in(table := self.zone.table(feed)):
                events_df = self._decode(batch.rows, feed).filter(predicate)
                table.commit(events_df, notes={**batch.notes, HAS_DUPLICATES: True})

        run_concurrently(self.zone.spark, append_feed, self.feeds)

    def _collapse_repeats(self, feed: Feed) -> None:
        if (table := self.zone.table(feed)).notes.get(HAS_DUPLICATES):
            keyed_df = table.read().filter("meta_id IS NOT NULL")
            deduplicated_df = deduplicate_by_key(keyed_df, ["meta_id"], _MESSAGE_ORDER)
            result_df = deduplicated_df.unionByName(
                table.read().filter("meta_id IS NULL")
            )
            table.commit(result_df, table.partitions, {HAS_DUPLICATES: False})

    def _merge(self, predicate: Column, batch: MicroBatch) -> None:
        def merge_feed(feed: Feed) -> DataFrame:
            events_df = materialize(self._with_reasons(batch.rows, feed, predicate))
            if batch.is_pending_in(table := self.zone.table(feed)):
                valid_df = events_df.filter("reason IS NULL").selectExpr(*table.columns)
                upsert_first_per_key(
                    table, valid_df, "meta_id", _MESSAGE_ORDER, batch.notes
                )
            return events_df.filter("reason IS NOT NULL").selectExpr(
                *FEED_MESSAGES, "reason"
            )

        rejected_dfs = run_concurrently(self.zone.spark, merge_feed, self.feeds)
        if batch.is_pending_in(quarantine := self.zone.quarantine()):
            quarantine.commit(union_all(rejected_dfs), notes=batch.notes)

    def _with_reasons(
        self, messages_df: DataFrame, feed: Feed, predicate: Column
    ) -> DataFrame:
        """Return matching and invalid messages. Only rejected rows have a ``reason`` and a payload."""
        is_invalid = f"outcome = '{INVALID}'"
        has_null_key = " OR ".join(f"{name} IS NULL" for name in feed.key_columns)
        reason_expr = f"CASE WHEN {is_invalid} THEN '{INVALID}' WHEN {has_null_key} THEN '{MISSING_KEY}' END"
        return (
            self._decode(messages_df, feed)
            .filter(predicate | F.expr(is_invalid))
            .withColumn("reason", F.expr(reason_expr))
            .withColumn("payload", F.expr("if(reason IS NULL, NULL, payload)"))
        )
