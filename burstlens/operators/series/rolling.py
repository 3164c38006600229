"""Lags, slopes and rolling window statistics for each time series."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from burstlens.functions.stats import double
from burstlens.operators.series.grid import (
    Grid,
    Pairs,
    add,
    mask_warm_up,
    correlation_sql,
    distinct_measures,
    product_column_name,
    add_variance_pairs,
)


def with_lags(
    series: DataFrame, grid: Grid, measures: Sequence[str], count: int
) -> DataFrame:
    """Add ``lag<k>_<measure>`` and ``slope<k>_<measure>``, the mean change per step over k steps."""
    lags = [(steps, name) for steps in range(1, count + 1) for name in measures]
    lagged_df = add(
        series, {f"lag{k}_{name}": grid.earlier(name, k) for k, name in lags}
    )
    return add(
        lagged_df,
        {f"slope{k}_{name}": f"({name} - lag{k}_{name}) / {k}" for k, name in lags},
    )


def with_rolling_sums(
    series: DataFrame, grid: Grid, measures: Sequence[str], window: int
) -> DataFrame:
    """Add ``<measure>_sum`` and ``_mean`` over the last ``window`` steps; null during warm-up."""
    window_sql = grid.over(f"RANGE BETWEEN {window - 1} PRECEDING AND CURRENT ROW")
    sums = {f"{name}_sum": f"sum({name}) {window_sql}" for name in measures}
    sums_df = add(series, mask_warm_up(sums, window))
    return add(sums_df, {f"{name}_mean": f"{name}_sum / {window}" for name in measures})


def with_rolling_moments(
    series: DataFrame, grid: Grid, measures: Sequence[str], window: int
) -> DataFrame:
    """Add the sample variance and bias-corrected skewness and excess kurtosis of each window.

    The columns are ``<measure>_var``, ``_skew`` and ``_kurt``. A constant window gives 0, 0 and -3.
    """
    if window < 4:
        raise ValueError("kurtosis needs a window of at least 4 steps")
    n = window
    power_sums = {
        f"{name}_power{power}": _sum_of_products([name] * power, n)
        for name in measures
        for power in (2, 3, 4)
    }
    skew_factor = double(n * math.sqrt(n - 1) / (n - 2))
    moments = {}
    for name in measures:
        sum_squares, sum_cubes, sum_fourth_powers = (
            f"{name}_power{power}" for power in (2, 3, 4)
        )
        skew = f"{skew_factor} * {sum_cubes} / ({sum_squares} * sqrt({sum_squares}))"
        kurtosis_term = f"{n * (n + 1)} * {sum_fourth_powers} / ({sum_squares} * {sum_squares}) - {3 * (n - 1)}"
        kurtosis = f"({kurtosis_term}) * {n - 1} / {(n - 2) * (n - 3)}"
        moments[f"{name}_var"] = f"{sum_squares} / {n * n * (n - 1)}"
        moments[f"{name}_skew"] = f"if({sum_squares} = 0, 0D, {skew})"
        moments[f"{name}_kurt"] = f"if({sum_squares} = 0, -3D, {kurtosis})"
    sums_df = add(_with_deviations(series, grid, measures, n), power_sums)
    return add(sums_df, mask_warm_up(moments, n), keep=series.columns)


def with_rolling_covariances(
    series: DataFrame, grid: Grid, pairs: Pairs, window: int
) -> DataFrame:
    """Add each named pair's sample covariance, ``<name>_cov``, and correlation, ``<name>_corr``.

    The correlation is null where either measure is constant over the window.
    """
    if window < 2:
        raise ValueError("a covariance needs a window of at least 2 steps")
    output_exprs = {}
    for name, (x, y) in pairs.items():
        output_exprs[f"{name}_cov"] = (
            f"{product_column_name(x, y)} / {window * window * (window - 1)}"
        )
        output_exprs[f"{name}_corr"] = correlation_sql(x, y, "> 0")
    products = {
        product_column_name(*pair): _sum_of_products(pair, window)
        for pair in add_variance_pairs(pairs)
    }
    sums_df = add(
        _with_deviations(series, grid, distinct_measures(pairs.values()), window),
        products,
    )
    return add(sums_df, mask_warm_up(output_exprs, window), keep=series.columns)


def _with_deviations(
    series: DataFrame, grid: Grid, measures: Sequence[str], window: int
) -> DataFrame:
    """Add ``<measure>_dev<k>``: the deviation of the value at lag k from the window mean.

    Deviations are scaled by the window length, which keeps them whole numbers for counts, and are
    computed from differences to the current value, which makes a constant window exactly zero. They
    are never null: null checks would make the generated code too long for the JVM to compile.
    """
    lags = range(1, window)
    differences = {
        f"{name}_gap{k}": f"coalesce(double({grid.earlier(name, k)}) - {name}, 0D)"
        for name in measures
        for k in lags
    }
    current_deviations = {
        f"{name}_dev0": f"-({' + '.join(f'{name}_gap{k}' for k in lags)})"
        for name in measures
    }
    lagged_deviations = {
        f"{name}_dev{k}": f"{name}_dev0 + {window} * {name}_gap{k}"
        for name in measures
        for k in lags
    }
    return add(add(add(series, differences), current_deviations), lagged_deviations)


def _sum_of_products(measures: Sequence[str], window: int) -> str:
    return " + ".join(
        " * ".join(f"{name}_dev{k}" for name in measures) for k in range(window)
    )
