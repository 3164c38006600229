"""Queries that replay the landing tables through the streaming jobs and return the final state."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from burstlens.operators.events import REVISION_INPUTS
from burstlens.session import new_work_dir
from burstlens.sources.feeds import FEEDS, REVISION_CREATE, Feed, FeedRows
from burstlens.sources.tables import read_table
from burstlens.streaming import monitor
from burstlens.streaming.matching import FeedJoiner
from burstlens.streaming.replay import replay
from burstlens.streaming.scoring import LookbackScorer
from burstlens.streaming.settled import FinalizedHotPages


def stream_hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the hot page-hours as revisions arrive."""
    return _run_streaming_view(spark, data_dir, monitor.hot_pages())


def stream_settled_hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each finalized hot page-hour once, 30 minutes after the hour or the input ends."""
    job = FinalizedHotPages(spark, new_work_dir(spark, "settled"))
    replay(
        [_read_feed_archive(spark, data_dir, REVISION_CREATE)],
        job.start,
        new_work_dir(spark, "inbox"),
    )
    job.finish()
    return job.read()


def stream_first_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a page becomes hot, then suppress its alerts for 16 hours."""
    alerts_df = _run_streaming_view(spark, data_dir, monitor.alerts())
    return alerts_df.selectExpr(
        "page_title", "event_timestamp AS alert_hour", "rev_cnt", "user_cnt"
    )


def stream_late_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly revisions up to 16 hours late, along with duplicate and dropped events."""
    return _run_streaming_view(spark, data_dir, monitor.arrivals())


def stream_site_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the site-wide hourly statistics used as context features."""
    return _run_streaming_view(spark, data_dir, monitor.site_stats())


def stream_page_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each article's hourly editor statistics by upserting the affected page-hours."""
    return _run_streaming_view(spark, data_dir, monitor.page_stats())


def stream_max_burst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each page-hour's peak ten-minute revision count, including late revisions."""
    return _run_streaming_view(spark, data_dir, monitor.peaks())


def stream_join_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the three streaming feeds to enrich revisions with their tags and size changes."""
    joiner = FeedJoiner(spark, new_work_dir(spark, "matching"))
    _replay_feed_tables(spark, data_dir, joiner.start)
    return joiner.revisions().read()


def stream_score_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore a sliding 16-hour window after each batch, overwriting the predictions."""
    work_dir = new_work_dir(spark, "scoring")
    scorer = LookbackScorer(
        spark, work_dir, lambda: read_table(spark, data_dir, "model_trees")
    )
    _replay_feed_tables(spark, data_dir, scorer.start)
    return scorer.predictions().read()


def _read_feed_archive(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return read_table(spark, data_dir, feed.name).selectExpr(*REVISION_INPUTS[feed])


def _run_streaming_view(
    spark: SparkSession, data_dir: str, view: monitor.MaterializedView
) -> DataFrame:
    job = monitor.Monitor(spark, new_work_dir(spark, "monitor"), [view])
    replay(
        [_read_feed_archive(spark, data_dir, REVISION_CREATE)],
        job.start,
        new_work_dir(spark, "inbox"),
    )
    return job.table(view).read()


def _replay_feed_tables(
    spark: SparkSession, data_dir: str, start: Callable[[FeedRows], StreamingQuery]
) -> None:
    archives = [_read_feed_archive(spark, data_dir, feed) for feed in FEEDS]
    replay(
        archives,
        lambda *streams: start(dict(zip(FEEDS, streams))),
        new_work_dir(spark, "inbox"),
    )
