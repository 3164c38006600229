"""Tests comparing window statistics with pandas on sparse and zero-filled inputs."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from burstlens.operators import series
from tests.rows import make_df, collect_tuples

COLUMNS = {"page": "string", "step": "bigint", "x": "bigint", "y": "bigint"}
PAIR = {"xy": ("x", "y")}

# Long enough that the EWM weights for span=2 must be rebased several times.
LENGTH = 1500


@pytest.fixture(scope="module")
def panel():
    rng = np.random.default_rng(3)

    def make_counts(density):
        return rng.integers(1, 40, (LENGTH, 2)) * (rng.random((LENGTH, 1)) < density)

    endpoints_only = np.zeros((LENGTH, 2), int)
    endpoints_only[[0, -1]] = [[9, 2], [4, 4]]
    pages = {
        "busy": make_counts(0.8),
        "ends": endpoints_only,
        "quiet": make_counts(0.02),
    }
    frames = {
        name: pd.DataFrame(values, columns=["x", "y"]) for name, values in pages.items()
    }
    return pd.concat(frames, names=["page", "step"])


@pytest.fixture(params=["sparse", "filled", "padded"])
def compute(request, spark, panel):
    """Return a function that applies an operator to sparse, zero-filled or padded input.

    For padded input, the results are extended through the remaining gaps.
    """
    grid = series.Grid(("page",), LENGTH)
    sparse_df = make_df(
        spark, COLUMNS, panel[panel.x > 0].reset_index().values.tolist()
    )

    def apply_operator(operator, columns, window):
        if request.param == "sparse":
            return operator(sparse_df, grid, columns, window)
        if request.param == "filled":
            return operator(
                series.fill_gaps(sparse_df, grid, ["x", "y"]), grid, columns, window
            )
        padded_df = series.fill_gaps(sparse_df, grid, ["x", "y"], window + 1)
        if operator in (series.with_ewm_stats, series.with_ewm_covariances):
            return operator(padded_df, grid, columns, window, through_gaps=True)
        stats_df = operator(
            padded_df, replace(grid, padding=window + 1), columns, window
        )
        return series.repeat_through_gaps(stats_df, grid)

    def run(*args):
        actual = (
            apply_operator(*args)
            .toArrow()
            .to_pandas()
            .set_index(["page", "step"])
            .sort_index()
        )
        assert request.param == "sparse" or actual.index.equals(panel.index)
        return actual

    return run


def assert_matches(actual, panel, statistic, tolerance=1e-9):
    expected = (
        panel.groupby("page", group_keys=False).apply(statistic).loc[actual.index]
    )
    np.testing.assert_allclose(
        actual.astype(float), expected, rtol=1e-9, atol=tolerance
    )


def apply_per_window(page, length, statistic):
    """Compute a pandas statistic independently for each window to avoid running-sum error."""
    windows = pd.concat({lag: page.x.shift(lag) for lag in range(length)}, axis=1)
    return getattr(windows, statistic)(axis=1, skipna=False)


def test_lags_and_slopes(compute, panel):
    actual = compute(series.with_lags, ["x"], 3)
    assert_matches(actual.lag3_x, panel, lambda page: page.x.shift(3))
    assert_matches(actual.slope2_x, panel, lambda page: page.x.diff(2) / 2)


def test_rolling_sums(compute, panel):
    actual = compute(series.with_rolling_sums, ["x"], 7)
    assert_matches(actual.x_sum, panel, lambda page: page.x.rolling(7).sum())
    assert_matches(actual.x_mean, panel, lambda page: page.x.rolling(7).mean())


@pytest.mark.parametrize("length", [4, 24])
def test_rolling_moments(compute, panel, length):
    actual = compute(series.with_rolling_moments, ["x"], length)
    assert_matches(
        actual.x_var, panel, lambda page: apply_per_window(page, length, "var")
    )
    assert_matches(
        actual.x_skew, panel, lambda page: apply_per_window(page, length, "skew")
    )
    is_constant = actual.x_var == 0
    assert_matches(
        actual.x_kurt[~is_constant],
        panel,
        lambda page: apply_per_window(page, length, "kurt"),
    )
    assert (actual.x_kurt[is_constant] == -3).all()


def test_rolling_covariances(compute, panel):
    actual = compute(series.with_rolling_covariances, PAIR, 5)
    assert_matches(actual.xy_cov, panel, lambda page: page.x.rolling(5).cov(page.y))
    assert_matches(
        actual.xy_corr.dropna(), panel, lambda page: page.x.rolling(5).corr(page.y)
    )


@pytest.mark.parametrize("span", [2, 6, 48])
def test_ewm_stats_and_covariances(compute, panel, span):
    def get_ewm(page):
        return page.x.ewm(span=span, min_periods=span)

    actual = compute(series.with_ewm_stats, ["x"], span)
    assert_matches(actual.x_ewm_mean, panel, lambda page: get_ewm(page).mean())
    assert_matches(actual.x_ewm_var, panel, lambda page: get_ewm(page).var())
    assert_matches(actual.x_ewm_std, panel, lambda page: get_ewm(page).std())
    actual = compute(series.with_ewm_covariances, PAIR, span)
    assert_matches(actual.xy_cov, panel, lambda page: get_ewm(page).cov(page.y))
    assert_matches(
        actual.xy_corr.dropna(), panel, lambda page: get_ewm(page).corr(page.y)
    )


def test_variance_is_numerically_stable_for_large_constant_values(spark):
    grid = series.Grid(("page",), 200)
    df = make_df(spark, COLUMNS, [("a", step, 10**9 + 7, 0) for step in range(200)])
    df = series.with_rolling_moments(
        series.with_ewm_stats(df, grid, ["x"], 6), grid, ["x"], 6
    )
    full_windows_df = df.where("step >= 5")
    assert set(collect_tuples(full_windows_df, "x_var", "x_skew", "x_kurt")) == {
        (0, 0, -3)
    }
    assert all(
        0 <= variance < 1e-9
        for (variance,) in collect_tuples(full_windows_df, "x_ewm_var")
    )


def test_fills_leading_interior_and_trailing_gaps(spark):
    df = make_df(spark, COLUMNS, [("a", 1, 5, 0), ("a", 3, 7, 0)])
    filled_df = series.fill_gaps(df, series.Grid(("page",), 5), ["x"])
    assert collect_tuples(filled_df, "step", "x") == list(enumerate([0, 5, 0, 7, 0]))
