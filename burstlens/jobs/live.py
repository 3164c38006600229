"""The scheduled live run: enforce retention, classify the hot pages and publish them."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstlens.config import LOOKBACK
from burstlens.functions.time import as_utc, instant
from burstlens.models import forest
from burstlens.operators import live
from burstlens.operators.keyed import union_all
from burstlens.session import run_concurrently, materialize
from burstlens.settings import Settings
from burstlens.sources.feeds import FEEDS, Feed
from burstlens.sources.items import publish_items
from burstlens.sources.landing import LandingZone


def purge(
    zone: LandingZone, as_of: datetime, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Delete landing zone rows older than the lookback window. Listeners may append concurrently.

    Returns one row per ``feed`` with lazily evaluated ``deleted_rows`` and ``kept_rows`` counts.
    """
    cutoff = as_utc(as_of) - lookback

    def purge_feed(feed: Feed) -> DataFrame:
        table = zone.table(feed)
        pre_purge_rows = table.read()
        table.expire(cutoff)
        retained_count = F.count_if(F.col(feed.time_column) >= instant(cutoff))
        return pre_purge_rows.agg(
            F.lit(feed.name).alias("feed"),
            (F.count("*") - retained_count).alias("deleted_rows"),
            retained_count.alias("kept_rows"),
        )

    return union_all(run_concurrently(zone.spark, purge_feed, FEEDS))


def classify_and_publish(
    zone: LandingZone,
    trees: DataFrame,
    summaries: DataFrame,
    as_of: datetime,
    items_path: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Purge expired rows, classify each page's first hot hour and publish the predictions.

    Uses the latest forest and publishes both classes. Returns the published items with their
    page, probability and model.
    """
    purge(zone, as_of, settings.lookback)
    run = live.LiveRuns((as_of,), settings.lookback)
    page_features = live.compute_hot_page_features(
        zone.read(), run, settings.rule, settings.features
    )
    predictions = forest.classify(page_features, trees)
    items = materialize(
        live.build_prediction_items(predictions, summaries, settings.domain)
    )
    publish_items(items, items_path)
    return items
