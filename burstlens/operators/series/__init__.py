"""Lags, rolling statistics and exponentially weighted statistics over many time series at once.

A series is the set of rows sharing a :class:`Grid`'s keys, with at most one row per ``step``.
Missing steps count as 0 in every measure, so a page's sparse series gives the same statistics as
its zero-filled panel. Series length is bounded by the grid length regardless of page activity,
and all windows here share one partitioning and one sort.
"""

from burstlens.operators.series.exponential import with_ewm_covariances, with_ewm_stats
from burstlens.operators.series.grid import Grid, Pairs, fill_gaps, repeat_through_gaps
from burstlens.operators.series.rolling import (
    with_lags,
    with_rolling_covariances,
    with_rolling_moments,
    with_rolling_sums,
)

__all__ = [
    "Grid",
    "Pairs",
    "fill_gaps",
    "repeat_through_gaps",
    "with_ewm_covariances",
    "with_ewm_stats",
    "with_lags",
    "with_rolling_covariances",
    "with_rolling_moments",
    "with_rolling_sums",
]
