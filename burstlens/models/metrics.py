"""Confusion counts, six derived classification metrics, log loss and model selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstlens.functions.stats import double

# A zero denominator gives 0, except for the false-positive rate, which is null without negatives.
_METRIC_FORMULAS = {
    "precision": "coalesce(try_divide(tp, tp + fp), 0D)",
    "recall": "coalesce(try_divide(tp, tp + fn), 0D)",
    "fpr": "try_divide(fp, fp + tn)",
    "tpr": "coalesce(try_divide(tp, tp + fn), 0D)",
    "f1": "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0D)",
    "accuracy": "coalesce(try_divide(tp + tn, tp + fp + fn + tn), 0D)",
}
METRICS = tuple(_METRIC_FORMULAS)

# Each cell of the confusion matrix as (target, prediction).
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}

_TIE_TOLERANCE = 1e-9
_MIN_PROBABILITY = 1e-7


def confusion(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute confusion counts per group from ``prediction`` and ``target``, with 1 as positive."""
    return scored_df.groupBy(*group_cols).agg(
        *(
            F.expr(
                f"count_if(target = {target} AND prediction = {prediction}) AS {cell}"
            )
            for cell, (target, prediction) in CONFUSION_CELLS.items()
        )
    )


def with_metrics(counts_df: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Add a column for each of ``metrics`` to rows of confusion counts."""
    return counts_df.selectExpr(
        "*", *(f"{_METRIC_FORMULAS[name]} AS {name}" for name in metrics)
    )


def unpivot_metrics(counts_df: DataFrame) -> DataFrame:
    """Compute the six metrics from confusion counts and unpivot to (``metric``, ``value``) rows."""
    stack_args = ", ".join(
        f"'{name}', {formula}" for name, formula in _METRIC_FORMULAS.items()
    )
    passthrough_expr = f"* EXCEPT ({', '.join(CONFUSION_CELLS)})"
    return counts_df.selectExpr(
        passthrough_expr, f"stack({len(METRICS)}, {stack_args}) AS (metric, value)"
    )


def summarize_folds(metrics_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each metric's mean and population standard deviation across folds, ignoring nulls."""
    return metrics_df.groupBy(*group_cols, "metric").agg(
        F.expr("int(count(value)) AS scored_folds"),
        F.expr("avg(value) AS fold_mean"),
        F.expr("stddev_pop(value) AS fold_std"),
    )


def best_per_metric(summary_df: DataFrame, tiebreak_cols: Sequence[str]) -> DataFrame:
    """Return the row with the best ``fold_mean`` per metric, with the number of ``tied`` rows.

    Lower is better for the false-positive rate and higher is better otherwise. Means that differ
    only by floating-point error count as ties, broken by ``tiebreak_cols`` in ascending order.
    """
    score_expr = "if(metric = 'fpr', -fold_mean, fold_mean)"
    fields = ", ".join(name for name in summary_df.columns if name != "metric")
    return (
        summary_df.selectExpr(
            "*",
            f"max({score_expr}) OVER (PARTITION BY metric) - {score_expr} AS shortfall",
        )
        .filter(f"shortfall <= {double(_TIE_TOLERANCE)}")
        .groupBy("metric")
        .agg(
            F.expr(
                f"min_by(struct({fields}), struct({', '.join(tiebreak_cols)})) AS best"
            ),
            F.expr("int(count(*)) AS tied"),
        )
        .selectExpr("metric", "best.*", "tied")
    )


def log_loss(
    scored_df: DataFrame, group_cols: Sequence[str], event_weight: float = 3.0
) -> DataFrame:
    """Compute mean log loss of ``probability`` per group, weighting events by ``event_weight``."""
    low = double(_MIN_PROBABILITY)
    high = double(1 - _MIN_PROBABILITY)
    clipped_expr = f"least(greatest(probability, {low}), {high})"
    loss_expr = f"if(target = 1, -{double(event_weight)} * ln({clipped_expr}), -ln(1 - {clipped_expr}))"
    return scored_df.groupBy(*group_cols).agg(
        F.expr("count(*) AS row_count"),
        F.expr("count_if(target = 1) AS event_count"),
        F.expr(f"avg({loss_expr}) AS weighted_loss"),
    )


def threshold_sweep(scored_df: DataFrame, threshold_pcts: Sequence[int]) -> DataFrame:
    """Compute confusion counts per ``threshold_pct``, predicting an event at or above it."""
    thresholds_expr = (
        f"explode(array({', '.join(f'{pct:d}' for pct in threshold_pcts)}))"
    )
    exploded_df = scored_df.selectExpr(
        "target", "probability", f"{thresholds_expr} AS threshold_pct"
    )
    predictions_df = exploded_df.selectExpr(
        "*", "int(probability >= threshold_pct / 100) AS prediction"
    )
    return confusion(predictions_df, ["threshold_pct"])
