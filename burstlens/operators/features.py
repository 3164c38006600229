"""Compute the 33 page-hour features: 18 for the current hour and 15 for the page's recent trend."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burstlens.config import LOOKBACK, BurstRule, FeatureSettings, Period
from burstlens.functions.time import HOUR, bin_index, utc_date
from burstlens.operators import activity, series
from burstlens.operators.keyed import join_lookup, apply_bloom_filter
from burstlens.operators.revisions import PAGE_HOUR
from burstlens.session import materialize

# Maps each feature to a SQL expression over the hour's site and page statistics.
_PROFILE_EXPRS = {
    "num_pages_cur": "double(num_pages)",
    "page_ent_cur": "page_ent",
    "rev_vol_cur": "double(rev_vol)",
    "avg_rev_per_page_cur": "rev_vol / num_pages",
    "rev_cnt_cur": "double(rev_cnt)",
    "user_count_cur": "double(user_cnt)",
    "user_ent_cur": "user_ent",
    "max_user_edits_cur": "double(max_cnt_user)",
    "perm_revs_pct": "perm_cnt / rev_cnt",
    "revert_revs_pct": "revert_cnt / rev_cnt",
    "minor_revs_pct": "minor_cnt / rev_cnt",
    "web_mob_revs_pct": "web_mob_edits / rev_cnt",
    "mob_revs_pct": "mob_edits / rev_cnt",
    "rev_diff_avg_bytes": "rev_diff_bytes_total / rev_cnt",
    "rev_avg_bytes_tot": "rev_bytes_total / rev_cnt",
    "page_share_cur": "rev_cnt / rev_vol",
    "cur_yr_in_title": "contains(page_title, string(title_year))",
}
_PEAK_EXPRS = {"max_burst_cur": "double(max_burst)"}

# Maps each feature to a statistic of the page's hourly time series.
_TREND_EXPRS = {
    "ema_count_mean": "rev_cnt_ewm_mean",
    "ema_count_var": "rev_cnt_ewm_var",
    "count_1hr_slope": "slope1_rev_cnt",
    "count_2hr_slope": "slope2_rev_cnt",
    "count_3hr_slope": "slope3_rev_cnt",
    "count_1hr_lag": "double(lag1_rev_cnt)",
    "count_2hr_lag": "double(lag2_rev_cnt)",
    "count_3hr_lag": "double(lag3_rev_cnt)",
    "roll_count_mean": "rev_cnt_mean",
    "roll_count_var": "rev_cnt_var",
    "roll_count_skew": "rev_cnt_skew",
    "roll_count_kurt": "rev_cnt_kurt",
    "roll_user_ent_mean": "user_ent_mean",
    "roll_user_count_mean": "user_cnt_mean",
    "roll_revert_count_mean": "revert_cnt_mean",
}

PROFILE_FEATURES = (*_PROFILE_EXPRS, *_PEAK_EXPRS)
TREND_FEATURES = tuple(_TREND_EXPRS)
FEATURES = (*_PROFILE_EXPRS, *_TREND_EXPRS, *_PEAK_EXPRS)

# Rolling statistics are null until a full window of history is available.
HAS_FULL_WINDOW = "roll_count_mean IS NOT NULL"


@dataclass(frozen=True)
class Timeline:
    """Hourly time index for revision time series.

    ``step`` is the offset in hours from the start of a row's series to its ``event_timestamp``, and
    is less than ``hours``. The ``by`` columns define at most ``runs`` independent sets of revisions.
    """

    step: Column
    hours: int
    by: tuple[str, ...] = ()
    runs: int = 1

    @classmethod
    def of(cls, period: Period) -> Timeline:
        """Create a single-run timeline in which every series starts at the period's first hour."""
        return cls(bin_index("event_timestamp", HOUR, period.first_hour), period.hours)


def describe(
    revisions: DataFrame,
    page_hours: DataFrame,
    timeline: Timeline,
    settings: FeatureSettings = FeatureSettings(),
    with_warm_up: bool = False,
) -> DataFrame:
    """Add all features to ``page_hours``, computing site statistics over all ``revisions``.

    Page-hours without a known editor are dropped. Those without a full window of history are also
    dropped unless ``with_warm_up`` is set, in which case some of their features are null.

    Revisions are scanned twice. Site statistics read only the timestamp and title; the other
    features filter to the requested pages before the shuffle.
    """
    stats = _compute_stats_for_pages(revisions, page_hours, settings, timeline.by)
    trends = _with_trend_features(stats, timeline, settings)
    if not with_warm_up:
        trends = trends.filter(HAS_FULL_WINDOW)
    joined = join_lookup(page_hours, trends, activity.page_hour_key(timeline.by))
    features = _with_profile_features(
        _with_site_stats(joined, revisions, timeline), settings
    )
    return features.selectExpr(*page_hours.columns, *FEATURES)


def compute_lookback_features(
    revisions: DataFrame,
    page_hours: DataFrame,
    period: Period,
    lookback: timedelta = LOOKBACK,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Like :func:`describe`, but limit each series to the ``lookback`` ending with its page-hour."""
    hours = lookback // HOUR
    hour_index = Timeline.of(period).step
    # Replicate each page-hour into every lookback window containing it, then prefilter to the
    # requested windows.
    stats = _compute_stats_for_pages(revisions, page_hours, settings).withColumn(
        "last_hour", F.explode(F.sequence(hour_index, hour_index + hours - 1))
    )
    targets = page_hours.withColumn("last_hour", hour_index)
    stats = apply_bloom_filter(stats, targets, ["page_title", "last_hour"])
    step = hour_index - F.greatest(F.col("last_hour") - (hours - 1), F.lit(0))
    trends = _with_trend_features(
        stats, Timeline(step, hours, by=("last_hour",)), settings
    )
    last_hour_trends = trends.filter(hour_index == F.col("last_hour")).filter(
        HAS_FULL_WINDOW
    )
    joined = join_lookup(page_hours, last_hour_trends, activity.page_hour_key())
    features = _with_profile_features(
        _with_site_stats(joined, revisions, Timeline.of(period)), settings
    )
    return features.selectExpr(*page_hours.columns, *FEATURES)


def compute_burst_features(
    revisions: DataFrame,
    period: Period,
    rule: BurstRule = BurstRule(),
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Compute all features for each burst with a full window of history."""
    candidates = _find_candidate_page_hours(revisions, period, rule)
    trends = _with_trend_features(
        _compute_stats_for_pages(revisions, candidates, settings),
        Timeline.of(period),
        settings,
    )
    bursts = (
        trends.filter(rule.holds())
        .filter(HAS_FULL_WINDOW)
        .join(candidates, list(PAGE_HOUR))
    )
    return _with_profile_features(bursts, settings).selectExpr(*PAGE_HOUR, *FEATURES)


def compute_burst_profiles(
    revisions: DataFrame,
    period: Period,
    rule: BurstRule = BurstRule(),
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Compute :data:`PROFILE_FEATURES` for each burst."""
    candidates = _find_candidate_page_hours(revisions, period, rule)
    bursts = (
        _compute_stats_for_pages(revisions, candidates, settings)
        .filter(rule.holds())
        .join(candidates, list(PAGE_HOUR))
    )
    return _with_profile_features(bursts, settings).selectExpr(
        *PAGE_HOUR, *PROFILE_FEATURES
    )


def compute_burst_trends(
    revisions: DataFrame,
    period: Period,
    rule: BurstRule = BurstRule(),
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Compute :data:`TREND_FEATURES` for each burst with a full window of history."""
    page_has_burst = F.bool_or(rule.holds()).over(Window.partitionBy("page_title"))
    stats = activity.page_stats(revisions).withColumn("ever_bursts", page_has_burst)
    trends = _with_trend_features(
        stats.filter("ever_bursts"), Timeline.of(period), settings
    )
    return (
        trends.filter(rule.holds())
        .filter(HAS_FULL_WINDOW)
        .selectExpr(*PAGE_HOUR, *TREND_FEATURES)
    )


def _find_candidate_page_hours(
    revisions: DataFrame, period: Period, rule: BurstRule
) -> DataFrame:
    """Return the page-hours that meet the revision threshold, with hourly site statistics.

    Both derive from one count over a narrow projection. The result is materialized so the optimizer
    knows how small it is.
    """
    candidates = (
        activity.count_page_revisions(revisions)
        .filter(f"rev_cnt >= {rule.min_revs:d}")
        .drop("rev_cnt")
    )
    return materialize(_with_site_stats(candidates, revisions, Timeline.of(period)))


def _with_site_stats(
    df: DataFrame, revisions: DataFrame, timeline: Timeline
) -> DataFrame:
    site_stats = activity.site_stats(revisions, timeline.by)
    join_keys = [*timeline.by, "event_timestamp"]
    return join_lookup(
        df, site_stats, join_keys, max_rows=timeline.hours * timeline.runs
    )


def _compute_stats_for_pages(
    revisions: DataFrame,
    target_pages: DataFrame,
    settings: FeatureSettings,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute statistics and slot counts for all hours of ``target_pages``.

    The result may include other pages due to Bloom filter false positives.
    """
    prefiltered = apply_bloom_filter(revisions, target_pages, ["page_title", *by])
    return activity.compute_page_stats_with_slots(
        prefiltered, settings.slot_minutes, by
    )


def _with_trend_features(
    stats: DataFrame, timeline: Timeline, settings: FeatureSettings
) -> DataFrame:
    grid = series.Grid((*timeline.by, "page_title"), timeline.hours)
    window_hours = settings.window_hours
    mean_cols = ["rev_cnt", "user_ent", "user_cnt", "revert_cnt"]
    df = stats.withColumn("step", timeline.step)
    df = series.with_ewm_stats(df, grid, ["rev_cnt"], window_hours)
    df = series.with_lags(df, grid, ["rev_cnt"], 3)
    df = series.with_rolling_sums(df, grid, mean_cols, window_hours)
    df = series.with_rolling_moments(df, grid, ["rev_cnt"], window_hours)
    feature_exprs = (f"{expr} AS {name}" for name, expr in _TREND_EXPRS.items())
    return df.selectExpr(*stats.columns, *feature_exprs)


def _with_profile_features(df: DataFrame, settings: FeatureSettings) -> DataFrame:
    fixed_year = settings.title_year
    year = (
        F.year(utc_date("event_timestamp")) if fixed_year is None else F.lit(fixed_year)
    )
    feature_exprs = (
        f"{expr} AS {name}" for name, expr in (_PROFILE_EXPRS | _PEAK_EXPRS).items()
    )
    # Exploding a single-element array prevents the nested lambdas from being inlined into a model's
    # Python UDF, which Spark cannot plan.
    peak = F.explode(F.array(activity.max_rolling_count("slots", settings.peak_slots)))
    return df.withColumns({"title_year": year, "max_burst": peak}).selectExpr(
        "*", *feature_exprs
    )
