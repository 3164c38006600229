"""Queries for the scheduled live run, from the landing tables to the published items."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from burstlens.config import FeatureSettings
from burstlens.jobs import live as live_job
from burstlens.models import forest, scaling
from burstlens.operators import live
from burstlens.operators.features import FEATURES
from burstlens.plans import inputs
from burstlens.session import new_work_dir
from burstlens.sources.feeds import REVISION_CREATE
from burstlens.sources.landing import LandingZone
from burstlens.sources.tables import read_feeds, read_table
from burstlens.streaming.scoring import PREDICTIONS_SCHEMA

_RUN = live.LiveRuns((inputs.LIVE_RUN,))


def live_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per revision in the last 16 hours, with its tags, flags and size delta."""
    return live.get_recent_revisions(read_feeds(spark, data_dir), _RUN).drop("as_of")


def live_hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hot page-hours in the last 16 hours, joined with page summaries for display."""
    hot_hours = live.hot_hours(
        read_table(spark, data_dir, REVISION_CREATE.name), _RUN
    ).drop("as_of")
    return live.with_summaries(hot_hours, read_table(spark, data_dir, "page_summaries"))


def live_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 33 features for each page's first hot hour in the last 16 hours."""
    return live.compute_hot_page_features(read_feeds(spark, data_dir), _RUN).drop(
        "as_of"
    )


def live_features_after_warm_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for each page's first hot hour after the warm-up period.

    Unlike ``live_features``, this keeps a page that was hot during warm-up if it is hot again later.
    """
    feeds = read_feeds(spark, data_dir)
    settings = FeatureSettings(first_after_warm_up=True)
    return live.compute_hot_page_features(feeds, _RUN, settings=settings).drop("as_of")


def live_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the live hot pages and the training data.

    Unlike the edit history, the feeds exclude bots, identify reverts by tag and cover only 16 hours.
    """
    features = live.compute_hot_page_features(read_feeds(spark, data_dir), _RUN)
    return scaling.compute_feature_drift(
        inputs.training_rows(spark, data_dir), features, FEATURES
    )


def classify_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled job on copies of the landing tables and return the published items."""
    return _publish(
        inputs.copy_landing_zone(spark, data_dir), data_dir, inputs.LIVE_RUN
    )


def feeds_to_published_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending messages into copies of the landing tables, then classify and publish."""
    return _publish(
        inputs.build_caught_up_zone(spark, data_dir), data_dir, inputs.NEXT_LIVE_RUN
    )


def backtest_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a series of hourly runs, using only the events available at each run time."""
    runs = live.LiveRuns(inputs.BACKTEST_RUNS, as_arrived=True)
    features = live.compute_hot_page_features(read_feeds(spark, data_dir), runs)
    predictions = forest.classify(features, read_table(spark, data_dir, "model_trees"))
    return predictions.selectExpr(*PREDICTIONS_SCHEMA)


def _publish(zone: LandingZone, data_dir: str, as_of: datetime) -> DataFrame:
    trees = read_table(zone.spark, data_dir, "model_trees")
    summaries = read_table(zone.spark, data_dir, "page_summaries")
    items_path = f"{new_work_dir(zone.spark, 'site')}/items.json"
    items = live_job.classify_and_publish(zone, trees, summaries, as_of, items_path)
    return items.drop(*live.SCORE_DETAILS)
