"""Exact exponentially weighted means, variances and covariances, in time linear in the row count.

Every value back to step 0 is weighted by ``((span - 1) / (span + 1)) ** age``. Variances and
covariances are unbiased, and all results are null until ``span`` steps have passed. With
``through_gaps``, each row is repeated for the missing steps after it, with decaying statistics.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from burstlens.functions.stats import double
from burstlens.operators.series.grid import (
    Grid,
    Pairs,
    add,
    mask_warm_up,
    correlation_sql,
    lag_frame_sql,
    distinct_measures,
    product_column_name,
    repeat_through_gaps,
    add_variance_pairs,
)

# Smaller variances are only the decayed residue of old edits, so the correlation is null.
MIN_VARIANCE = 1e-6

# Upper bound on inverse weights before they are rescaled; doubles overflow near 1e308.
_MAX_WEIGHT = 1e200


def with_ewm_stats(
    series: DataFrame,
    grid: Grid,
    measures: Sequence[str],
    span: int,
    through_gaps: bool = False,
) -> DataFrame:
    """Add ``<measure>_ewm_mean``, ``_ewm_var`` and ``_ewm_std`` columns."""
    output_exprs = {}
    for name in measures:
        output_exprs[f"{name}_ewm_mean"] = f"fade * {name}_total / weight"
        output_exprs[f"{name}_ewm_var"] = product_column_name(name, name)
        output_exprs[f"{name}_ewm_std"] = f"sqrt({product_column_name(name, name)})"
    df = _with_covariances(
        series, grid, [(name, name) for name in measures], span, through_gaps
    )
    return add(df, mask_warm_up(output_exprs, span), keep=series.columns)


def with_ewm_covariances(
    series: DataFrame, grid: Grid, pairs: Pairs, span: int, through_gaps: bool = False
) -> DataFrame:
    """Add each named pair's covariance, ``<name>_cov``, and correlation, ``<name>_corr``."""
    output_exprs = {}
    for name, (x, y) in pairs.items():
        output_exprs[f"{name}_cov"] = product_column_name(x, y)
        output_exprs[f"{name}_corr"] = correlation_sql(
            x, y, f">= {double(MIN_VARIANCE)}"
        )
    df = _with_covariances(series, grid, add_variance_pairs(pairs), span, through_gaps)
    return add(df, mask_warm_up(output_exprs, span), keep=series.columns)


@dataclass(frozen=True)
class _Decay:
    rate: float

    def after(self, steps: str) -> str:
        """Return SQL for the weight of a value that is ``steps`` steps old."""
        return f"pow({double(self.rate)}, {steps})"

    def over(self, steps: str) -> str:
        """Return SQL for the total weight of the latest ``steps`` steps."""
        return f"((1 - {self.after(steps)}) / {double(1 - self.rate)})"


def _with_covariances(
    series: DataFrame,
    grid: Grid,
    pairs: Sequence[tuple[str, str]],
    span: int,
    through_gaps: bool,
) -> DataFrame:
    """Add each pair's covariance, the cumulative ``weight`` and the row's decay factor, ``fade``.

    Consecutive zeros shift the means towards 0 and so add to the co-moments; both have closed forms.
    """
    if span < 2:
        raise ValueError("an exponential window needs a span of at least 2 steps")
    decay = _Decay((span - 1) / (span + 1))
    df = _with_weighted_sums(series, grid, pairs, decay)
    age_sql = "0"
    if through_gaps:
        df = repeat_through_gaps(add(df, {"own_step": "step"}), grid)
        age_sql = "step - own_step"
    weights = {
        "fade": decay.after(age_sql),
        "quiet_share": f"{decay.over(age_sql)} / (past_weight + 1)",
        "weight": decay.over("step + 1"),
        "squared_weights": _Decay(decay.rate**2).over("step + 1"),
    }
    df = add(df, weights)
    df = add(
        df, {"unbias": "if(step = 0, 0D, fade / (weight * weight - squared_weights))"}
    )
    covariances = {
        product_column_name(
            x, y
        ): f"unbias * ({x}_{y}_moment * weight + {x}_total * {y}_total * quiet_share)"
        for x, y in pairs
    }
    return add(df, covariances)


def _with_weighted_sums(
    series: DataFrame, grid: Grid, pairs: Sequence[tuple[str, str]], decay: _Decay
) -> DataFrame:
    """Add each measure's weighted ``_total``, each pair's co-``_moment`` and ``past_weight``.

    Sums of squares would suffer catastrophic cancellation on pages with high but steady activity.
    Instead, the incremental update of West (1979) gives the co-moment increment for each row and
    the gap preceding it. The co-moment is the decayed sum of these increments.
    """
    measures = distinct_measures(pairs)
    df = _with_decayed_prior_sums(series, grid, measures, decay)
    df = add(df, {"quiet": f"coalesce(step - 1 - lag(step) {grid.over()}, 0)"})
    pre_gap_weight_sql = (
        f"greatest({decay.after('quiet')} * {decay.over('step - quiet')}, 1e-300D)"
    )
    weights = {
        "past_weight": f"{double(decay.rate)} * {decay.over('step')}",
        "quiet_odds": f"{decay.over('quiet')} / {pre_gap_weight_sql}",
    }
    df = add(df, weights)
    df = add(
        df,
        {f"{m}_level": f"if(step = 0, 0D, {m}_past / past_weight)" for m in measures},
    )
    increments = {f"{x}_{y}_gain": f"""past_weight * (
            ({x} - {x}_level) * ({y} - {y}_level) / (past_weight + 1)
            + {x}_level * quiet_odds * {y}_level)""" for x, y in pairs}
    totals = {f"{name}_total": f"{name}_past + {name}" for name in measures}
    moments = {f"{x}_{y}_moment": f"{x}_{y}_gain_past + {x}_{y}_gain" for x, y in pairs}
    return add(
        _with_decayed_prior_sums(add(df, increments), grid, list(increments), decay),
        totals | moments,
    )


def _with_decayed_prior_sums(
    series: DataFrame, grid: Grid, columns: Sequence[str], decay: _Decay
) -> DataFrame:
    """Add ``<column>_past``: the sum of ``value * rate ** age`` over preceding rows.

    This is a running sum of ``value / rate ** step``, times ``rate ** step``, with no truncation.
    If the grid is long enough for the powers to overflow, the sum is computed in blocks, each
    carrying over the previous block's total; older values have weights below 1e-200.
    """
    block_size = int(math.log(_MAX_WEIGHT) / -math.log(decay.rate))
    df = add(
        series,
        {
            "block": f"step div {block_size}",
            "unit": decay.after(f"step % {block_size}"),
        },
    )
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    partition_keys = ", ".join(grid.keys)

    def prior_sum_sql(column: str) -> str:
        sum_sql = f"sum({column} / unit)"
        if grid.length <= block_size:
            return f"unit * coalesce({sum_sql} {grid.over(preceding_frame)}, 0)"
        current_block_window = f"OVER (PARTITION BY {partition_keys}, block ORDER BY step {preceding_frame})"
        previous_block_window = (
            f"OVER (PARTITION BY {partition_keys} ORDER BY block {lag_frame_sql(1)})"
        )
        carryover_sql = f"{double(decay.rate**block_size)} * coalesce({sum_sql} {previous_block_window}, 0)"
        return (
            f"unit * ({carryover_sql} + coalesce({sum_sql} {current_block_window}, 0))"
        )

    return add(
        df,
        {f"{column}_past": prior_sum_sql(column) for column in columns},
        keep=series.columns,
    )
