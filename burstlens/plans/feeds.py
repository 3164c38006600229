"""Queries that ingest raw feed messages and maintain the landing tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burstlens.functions.time import bin_start
from burstlens.jobs.live import purge
from burstlens.operators import events
from burstlens.operators.keyed import union_all
from burstlens.plans import inputs
from burstlens.session import run_concurrently, new_work_dir
from burstlens.sources.csv import write_csv
from burstlens.sources.feeds import (
    RECENT_CHANGE,
    RECENT_TAGS,
    REVISION_CREATE,
    Feed,
    message_field,
)
from burstlens.sources.landing import LandingZone
from burstlens.sources.tables import read_feeds, read_table, stream_table
from burstlens.streaming.listener import Listener


def ingest_recentchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest recent-change messages for non-bot edits to this wiki's articles."""
    return _ingest(spark, data_dir, RECENT_CHANGE)


def ingest_revisioncreate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest revision-create messages for non-bot edits to this wiki's articles."""
    return _ingest(spark, data_dir, REVISION_CREATE)


def ingest_recenttags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest tag-change messages for this wiki's articles, including bot edits."""
    return _ingest(spark, data_dir, RECENT_TAGS)


def ingest_with_own_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest sister-wiki, non-article, log and bot events, with one table per custom filter."""
    filters = {
        "sister_wiki": (REVISION_CREATE, F.expr("meta_domain = 'de.wiki.example'")),
        "non_articles": (REVISION_CREATE, F.expr("page_namespace > 0")),
        "logs_and_bots": (RECENT_CHANGE, F.expr("type = 'log' OR bot")),
        "bot_tagging": (RECENT_TAGS, message_field("performer.user_is_bot", "boolean")),
    }
    output_columns = "message_id meta_id meta_dt meta_domain page_namespace page_title rev_id comment"
    renames = {
        "namespace": "page_namespace",
        "title": "page_title",
        "revision_new": "rev_id",
    }

    def ingest_filtered(name: str) -> DataFrame:
        df = _ingest(spark, data_dir, *filters[name]).withColumnsRenamed(renames)
        return df.select(F.lit(name).alias("listener"), *output_columns.split())

    return union_all(run_concurrently(spark, ingest_filtered, filters))


def resume_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending messages into the landing tables and return both existing and new events."""
    return union_all(
        df.selectExpr(
            f"'{feed.name}' AS feed",
            "meta_id",
            "meta_dt",
            f"{feed.revision_column} AS rev_id",
            "message_id IS NOT NULL AS is_new",
        )
        for feed, df in inputs.build_caught_up_zone(spark, data_dir).read().items()
    )


def fresh_start_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the listener from scratch and count the replayed rows by feed and hour."""
    zone = LandingZone(spark, new_work_dir(spark, "landing"))
    messages = stream_table(spark, data_dir, "feed_messages")
    Listener(zone).start(messages, fresh_at=inputs.FRESH_START).awaitTermination()
    ingested = union_all(
        df.selectExpr(f"'{feed.name}' AS feed", "meta_id", "meta_dt")
        for feed, df in zone.read().items()
    )
    return ingested.groupBy("feed", bin_start("meta_dt").alias("hour_start")).agg(
        F.expr("count(*) AS landed_rows"),
        F.expr("count(DISTINCT meta_id) AS distinct_events"),
        F.expr("min(meta_dt) AS first_dt"),
        F.expr("max(meta_dt) AS last_dt"),
    )


def purge_landing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the 16-hour retention to copies of the landing tables and return the remaining rows."""
    zone = inputs.copy_landing_zone(spark, data_dir)
    write_csv(purge(zone, inputs.LIVE_RUN), new_work_dir(spark, "purge-report"))
    return union_all(
        df.selectExpr(
            f"'{feed.name}' AS feed", "meta_id", f"{feed.time_column} AS event_time"
        )
        for feed, df in zone.read().items()
    )


def audit_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw messages by feed and outcome: kept, or the filter rule that dropped them."""
    return events.audit_messages(read_table(spark, data_dir, "feed_messages"))


def feed_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched and unmatched revisions across feeds per hour to detect missing events."""
    return events.compute_join_coverage(read_feeds(spark, data_dir))


def revision_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each revision's distinct current and prior tags, with revert and mobile flags."""
    return events.aggregate_tag_sets(read_table(spark, data_dir, RECENT_TAGS.name))


def export_landing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ingested tag events as CSV for stores that support only text and integer types."""
    df = events.serialize_tag_events(read_table(spark, data_dir, RECENT_TAGS.name))
    write_csv(df, new_work_dir(spark, "export"))
    return df


def _ingest(
    spark: SparkSession, data_dir: str, feed: Feed, keep: Column | None = None
) -> DataFrame:
    zone = LandingZone(spark, new_work_dir(spark, "landing"))
    messages = stream_table(spark, data_dir, "feed_messages")
    Listener(zone, [feed], keep=keep).start(messages).awaitTermination()
    return zone.table(feed).read()
