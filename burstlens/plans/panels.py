"""Queries over the gap-filled hourly time series of each labeled article."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from burstlens.config import FeatureSettings
from burstlens.functions.time import MINUTE
from burstlens.operators import series
from burstlens.operators.activity import PAGE_MEASURES
from burstlens.operators.keyed import union_all
from burstlens.operators.panels import Panel
from burstlens.plans import inputs
from burstlens.plans.inputs import MONTH

type Operator = Callable[..., DataFrame]
type Subjects = Sequence[str] | series.Pairs

WINDOW = FeatureSettings().window_hours
MAIN_MEASURES = ("rev_cnt", "user_cnt", "user_ent", "revert_cnt")
COUNT_MEASURES = ("rev_cnt", "user_cnt", "revert_cnt")
MEASURE_PAIRS = {
    "rev_user": ("rev_cnt", "user_cnt"),
    "rev_revert": ("rev_cnt", "revert_cnt"),
}
BIN_MINUTES = (30, 420, 1440)

_HOURLY = Panel(MONTH)
_GRID = _HOURLY.grid


def dense_page_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per labeled article and hour of the month, zero-filling inactive hours."""
    return _select_with_page_hour(_build_panel(spark, data_dir), PAGE_MEASURES)


def activity_panel_by_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel of labeled articles with site-wide statistics at three bin widths."""
    revisions = inputs.load_all_revisions(spark, data_dir)
    sheet = inputs.sheet(spark, data_dir)
    return union_all(
        Panel(MONTH, minutes * MINUTE)
        .with_site(revisions, sheet)
        .selectExpr(f"{minutes} AS width_minutes", "*")
        for minutes in BIN_MINUTES
    )


def rolling_sums_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six-hour rolling sums and means of all eleven measures."""
    columns = [f"{name}_{stat}" for name in PAGE_MEASURES for stat in ("sum", "mean")]
    rolling_stats = _compute_rolling_stats(
        spark, data_dir, series.with_rolling_sums, PAGE_MEASURES
    )
    return rolling_stats.selectExpr("event_timestamp", "page_title", *columns)


def rolling_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six-hour rolling variance, skewness and kurtosis of revisions, editors and reverts."""
    return _compute_rolling_stats(
        spark, data_dir, series.with_rolling_moments, COUNT_MEASURES
    )


def rolling_corr_cov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six-hour rolling correlation and covariance of revisions with editors and reverts."""
    return _compute_rolling_stats(
        spark, data_dir, series.with_rolling_covariances, MEASURE_PAIRS
    )


def ewm_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted means, variances and standard deviations (six-hour span)."""
    return _compute_ewm_stats(spark, data_dir, series.with_ewm_stats, MAIN_MEASURES)


def ewm_corr_cov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EWM correlation and covariance of revisions with editors and reverts."""
    return _compute_ewm_stats(
        spark, data_dir, series.with_ewm_covariances, MEASURE_PAIRS
    )


def lags_and_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one- to six-hour lags and the mean hourly change over each lag."""
    return _compute_rolling_stats(spark, data_dir, series.with_lags, MAIN_MEASURES)


def _build_panel(
    spark: SparkSession, data_dir: str, padding: int | None = None
) -> DataFrame:
    revisions = inputs.load_all_revisions(spark, data_dir)
    sheet = inputs.sheet(spark, data_dir)
    return _HOURLY.page_series(revisions, sheet, padding)


def _compute_rolling_stats(
    spark: SparkSession, data_dir: str, add: Operator, subjects: Subjects
) -> DataFrame:
    grid = replace(_GRID, padding=WINDOW + 1)
    panel = _build_panel(spark, data_dir, grid.padding)
    return _select_added_columns(
        panel, series.repeat_through_gaps(add(panel, grid, subjects, WINDOW), grid)
    )


def _compute_ewm_stats(
    spark: SparkSession, data_dir: str, add: Operator, subjects: Subjects
) -> DataFrame:
    panel = _build_panel(spark, data_dir, padding=1)
    return _select_added_columns(
        panel, add(panel, _GRID, subjects, WINDOW, through_gaps=True)
    )


def _select_added_columns(input_df: DataFrame, output_df: DataFrame) -> DataFrame:
    """Select the page-hour key and only the columns added by an operator."""
    return _select_with_page_hour(output_df, output_df.columns[len(input_df.columns) :])


def _select_with_page_hour(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.select(
        _HOURLY.step_start.alias("event_timestamp"), "page_title", *columns
    )
