"""Recent revisions, hot pages and their features within each live run's lookback window."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burstlens.config import DOMAIN, LOOKBACK, BurstRule, FeatureSettings
from burstlens.functions.text import article_url
from burstlens.functions.time import (
    HOUR,
    as_utc,
    is_within_max_delay,
    bin_start,
    instant,
    format_utc_timestamp,
)
from burstlens.operators import activity, events
from burstlens.operators.features import Timeline, describe
from burstlens.operators.keyed import find_hot_keys, union_all
from burstlens.operators.revisions import EDITOR, PAGE_HOUR, filter_known_editors
from burstlens.session import materialize
from burstlens.sources.feeds import (
    RECENT_CHANGE,
    RECENT_TAGS,
    REVISION_CREATE,
    Feed,
    FeedRows,
)
from burstlens.sources.items import ITEM_FIELDS

# Prediction metadata columns that are not published.
SCORE_DETAILS = ("probability", "model_version")

_RUN_KEY = ("as_of",)


@dataclass(frozen=True)
class LiveRuns:
    """A batch of live runs, each with a lookback window ending at one of ``times``.

    All runs are computed in one query plan, keyed by an ``as_of`` column. With ``as_arrived``, each
    run includes only the events emitted before it, for point-in-time correctness.
    """

    times: tuple[datetime, ...]
    lookback: timedelta = LOOKBACK
    as_arrived: bool = False

    def view(self, df: DataFrame, feed: Feed) -> DataFrame:
        """Return each feed row once per run in which it is visible."""
        run_times = sorted(set(map(as_utc, self.times)))
        visible_df = (
            df.filter(F.col(feed.time_column) >= instant(run_times[0] - self.lookback))
            .withColumn("as_of", F.explode(F.array(*map(instant, run_times))))
            .filter(is_within_max_delay("as_of", feed.time_column, self.lookback))
        )
        if feed is REVISION_CREATE:
            visible_df = visible_df.filter(
                "rev_timestamp < as_of AND rev_id IS NOT NULL"
            )
        return visible_df.filter("meta_dt < as_of") if self.as_arrived else visible_df


def get_recent_revisions(feeds: FeedRows, runs: LiveRuns) -> DataFrame:
    """Return one canonical row per run and recent revision, with tags, flags and size change.

    Runs share most of their events, so events are shuffled once by revision before being replicated
    per run. Hot keys (revisions with very many events) would skew that shuffle, so their events are
    instead replicated map-side and partially aggregated before being shuffled.
    """
    if len(runs.times) == 1:
        return _build_revisions(feeds, runs, by=()).select(
            instant(runs.times[0]).alias("as_of"), "*"
        )
    revision_ids_df = union_all(
        runs.view(feed_df, feed).selectExpr(f"{feed.revision_column} AS rev_id")
        for feed, feed_df in feeds.items()
    )
    hot_ids = find_hot_keys(revision_ids_df, "rev_id")
    # Set the partition count explicitly, or Spark would derive it from the size before replication.
    num_partitions = int(
        revision_ids_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    regular_feeds, skewed_feeds = {}, {}
    for feed, feed_df in feeds.items():
        revision_id = F.col(feed.revision_column)
        regular_feeds[feed] = feed_df.filter(~revision_id.isin(hot_ids)).repartition(
            num_partitions, revision_id
        )
        skewed_feeds[feed] = feed_df.filter(revision_id.isin(hot_ids))
    return union_all(
        _build_revisions(subset, runs, _RUN_KEY)
        for subset in (regular_feeds, skewed_feeds)
    )


def hot_hours(
    creation_events: DataFrame, runs: LiveRuns, rule: BurstRule = BurstRule()
) -> DataFrame:
    """Return every hot page-hour per run, with ``is_first`` marking each page's earliest."""
    revisions = events.first_creations(
        runs.view(creation_events, REVISION_CREATE), _RUN_KEY
    )
    first_hot_hour = F.min("event_timestamp").over(
        Window.partitionBy("as_of", "page_title")
    )
    return (
        revisions.groupBy(
            "page_title", bin_start("event_timestamp").alias("hour"), "as_of"
        )
        .agg(
            F.expr("min_by(page_id, struct(event_timestamp, rev_id)) AS page_id"),
            F.expr("count(*) AS rev_cnt"),
            F.expr(f"count(DISTINCT {EDITOR}) AS user_cnt"),
        )
        .filter(rule.holds())
        .selectExpr(
            "as_of",
            "hour AS event_timestamp",
            "page_title",
            "page_id",
            "rev_cnt",
            "user_cnt",
        )
        .withColumn("is_first", F.col("event_timestamp") == first_hot_hour)
    )


def compute_hot_page_features(
    feeds: FeedRows,
    runs: LiveRuns,
    rule: BurstRule = BurstRule(),
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Compute the features of each page's first hot hour in each run.

    A run's time series start at the first hour in which any of its hot pages was edited. Pages that
    become hot during warm-up, before a full window has elapsed, are excluded. With
    ``settings.first_after_warm_up``, their first hot hour after warm-up is used instead.
    """
    revisions = materialize(
        get_recent_revisions(feeds, runs).filter("page_title IS NOT NULL")
    )
    page_key = ("as_of", "page_title")
    traffic_df = activity.compute_page_traffic(
        filter_known_editors(revisions), _RUN_KEY
    )
    hot_pages = materialize(
        traffic_df.groupBy(*page_key)
        .agg(
            F.expr("min(event_timestamp) AS first_edited"),
            F.collect_list(F.when(rule.holds(), F.col("event_timestamp"))).alias(
                "hot_hours"
            ),
        )
        .filter("size(hot_hours) > 0")
    )
    timeline = _build_timeline(hot_pages, runs)
    hot_hours_df = hot_pages.selectExpr(
        *page_key, "explode(hot_hours) AS event_timestamp"
    )
    has_full_window = timeline.step >= settings.window_hours - 1
    if settings.first_after_warm_up:
        hot_hours_df = hot_hours_df.filter(has_full_window)
    first_hours_df = hot_hours_df.groupBy(*page_key).agg(
        F.expr("min(event_timestamp) AS event_timestamp")
    )
    # Filter early: pages that are hot from the start have the most revisions but produce no output.
    targets_df = first_hours_df.filter(has_full_window).select(*_RUN_KEY, *PAGE_HOUR)
    return describe(revisions, targets_df, timeline, settings)


def with_summaries(df: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add each page's display title, description and thumbnail; null if it has no summary."""
    joined_df = df.join(summaries, "page_title", "left")
    return joined_df.selectExpr(*df.columns, "title", "description", "thumbnail")


def build_prediction_items(
    scored_df: DataFrame, summaries: DataFrame, domain: str = DOMAIN
) -> DataFrame:
    """Format classified pages for the website and append the :data:`SCORE_DETAILS` columns."""
    return (
        with_summaries(
            scored_df.selectExpr(*PAGE_HOUR, "prediction", *SCORE_DETAILS), summaries
        )
        .withColumn("url", article_url("page_title", domain))
        .withColumn(
            "event_timestamp",
            format_utc_timestamp("event_timestamp", separator=" ", zone="+00:00"),
        )
        .selectExpr("page_title", *ITEM_FIELDS, "thumbnail", *SCORE_DETAILS)
    )


def _build_revisions(feeds: FeedRows, runs: LiveRuns, by: Sequence[str]) -> DataFrame:
    creation_events, tag_events, change_events = (
        runs.view(feeds[feed], feed)
        for feed in (REVISION_CREATE, RECENT_TAGS, RECENT_CHANGE)
    )
    return events.enrich_revisions(
        events.first_creations(creation_events, by), tag_events, change_events, by
    )


def _build_timeline(hot_pages: DataFrame, runs: LiveRuns) -> Timeline:
    """Build a timeline of hours since each run's start, inlining the starts as a map literal."""
    run_starts = (
        hot_pages.groupBy(F.expr("unix_micros(as_of)"))
        .agg(F.expr("unix_seconds(min(first_edited))"))
        .collect()
    )
    map_entries = ", ".join(
        f"{run_micros}L, {start_seconds}L" for run_micros, start_seconds in run_starts
    )
    start_sql = f"CAST(map({map_entries}) AS map<bigint, bigint>)[unix_micros(as_of)]"
    step = F.expr(f"(unix_seconds(event_timestamp) - {start_sql}) div 3600")
    return Timeline(
        step, math.ceil(runs.lookback / HOUR) + 1, _RUN_KEY, len(runs.times)
    )
