"""Queries for the month's edit activity and edit bursts."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from burstlens.config import BurstRule, FeatureSettings
from burstlens.functions.time import DAY, HOUR, MINUTE
from burstlens.operators import activity, bursts, labels, sketches
from burstlens.operators.counts import compute_page_counts_by_width
from burstlens.operators.revisions import PAGE_HOUR, to_canonical_schema
from burstlens.plans import inputs
from burstlens.plans.inputs import MONTH, load_month_revisions

BIN_WIDTHS = (15 * MINUTE, 7 * HOUR, DAY)
SWEPT_RULES = tuple(
    BurstRule(*pair) for pair in product((5, 10, 15, 20, 30, 50), (1, 2, 3, 5))
)


def article_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month's article revisions in the schema shared by history and live feeds."""
    return to_canonical_schema(
        inputs.load_all_revisions(spark, data_dir).filter(MONTH.holds())
    )


def site_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the edited page count, revision count and page entropy per hour."""
    return activity.site_stats(load_month_revisions(spark, data_dir))


def editor_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate edit activity by editor, article and hour."""
    return activity.compute_editor_stats(load_month_revisions(spark, data_dir))


def page_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 11 hourly activity metrics for each article."""
    return activity.page_stats(load_month_revisions(spark, data_dir))


def page_counts_by_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count revisions and editors per article in 15-minute, 7-hour and 1-day bins."""
    return compute_page_counts_by_width(
        load_month_revisions(spark, data_dir), BIN_WIDTHS
    )


def max_burst_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak revision count over a rolling 10-minute window within each page-hour."""
    minute_df = activity.count_slot_revisions(load_month_revisions(spark, data_dir))
    return activity.peaks(minute_df, FeatureSettings().peak_slots).selectExpr(
        *PAGE_HOUR, "max_burst"
    )


def top_pages_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's 25 most edited articles, with their shares of the top-25 total."""
    return bursts.get_top_pages(load_month_revisions(spark, data_dir), MONTH)


def burst_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each burst with its top editor and its share of the hour's revisions."""
    return bursts.compute_traffic_shares(load_month_revisions(spark, data_dir), MONTH)


def bursts_without_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag historical bursts that still qualify without bot edits, which the live feeds exclude."""
    return bursts.compare_without_bots(load_month_revisions(spark, data_dir))


def burst_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count revisions per minute for each burst hour, zero-filling minutes with no edits."""
    series_df = bursts.build_burst_slot_series(load_month_revisions(spark, data_dir))
    return series_df.withColumnsRenamed(
        {"slot": "minute_of_hour", "slot_cnt": "minute_cnt"}
    )


def first_burst_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's first burst of the month and its total burst count."""
    return bursts.summarize_bursts_per_page(
        bursts.find_bursts(load_month_revisions(spark, data_dir))
    )


def burst_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labelling candidates and known events detected for each threshold pair."""
    events = labels.filter_event_labels(inputs.sheet(spark, data_dir))
    return bursts.sweep_rules(
        load_month_revisions(spark, data_dir), events, SWEPT_RULES
    )


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and month-to-date distinct counts of articles and editors."""
    return sketches.estimate_daily_reach(load_month_revisions(spark, data_dir))


def approx_heavy_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles with over 0.2% of the month's edits, with error within 0.1% of the total."""
    return sketches.find_heavy_hitter_pages(load_month_revisions(spark, data_dir))
