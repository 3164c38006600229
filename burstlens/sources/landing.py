"""Landing tables that store flattened live feed events before classification."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from burstlens.functions.time import DAY
from burstlens.session import run_concurrently
from burstlens.sources.feeds import FEEDS, Feed, FeedRows
from burstlens.sources.schemas import FEED_MESSAGES
from burstlens.sources.versioned import TimePartitionedTable

# Commit metadata key recording whether rows were appended to a table without deduplication.
HAS_DUPLICATES = "has_repeats"


class LandingZone:
    """A directory with one table per feed and a quarantine table for rejected messages.

    Each row carries its source ``message_id``, which is null for imported rows.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.spark, self.folder = spark, base_dir

    def table(self, feed: Feed) -> TimePartitionedTable:
        """Open the latest version of a feed's table, partitioned by its retention time column."""
        columns = {"message_id": "bigint", **feed.columns}
        return TimePartitionedTable(
            self.spark, f"{self.folder}/{feed.name}", columns, feed.time_column
        )

    def quarantine(self) -> TimePartitionedTable:
        """Open the table of raw messages rejected by a merge-mode listener, each with a ``reason``."""
        columns = {**FEED_MESSAGES, "reason": "string"}
        return TimePartitionedTable(
            self.spark, f"{self.folder}/quarantine", columns, "received_at", DAY
        )

    def read(self) -> FeedRows:
        return {feed: self.table(feed).read() for feed in FEEDS}

    def import_rows(self, feed_dfs: FeedRows) -> None:
        """Append flattened rows that were ingested elsewhere."""

        def append_feed(feed: Feed) -> None:
            imported_df = feed_dfs[feed].withColumn(
                "message_id", F.expr("bigint(NULL)")
            )
            self.table(feed).commit(imported_df, notes={HAS_DUPLICATES: True})

        run_concurrently(self.spark, append_feed, feed_dfs)
