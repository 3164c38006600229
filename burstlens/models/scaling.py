"""Feature scaling for linear models and neural networks, which need comparable input ranges."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstlens.functions.stats import double
from burstlens.operators.keyed import union_all
from burstlens.operators.ordering import compute_exact_quantiles

SCALER_TYPES = ("standard", "robust")

# Heavy-tailed features, transformed with ln(1 + x).
LOG_FEATURES = (
    "num_pages_cur",
    "rev_vol_cur",
    "avg_rev_per_page_cur",
    "user_count_cur",
    "max_user_edits_cur",
    "page_share_cur",
    "ema_count_mean",
    "ema_count_var",
    "count_1hr_lag",
    "count_2hr_lag",
    "count_3hr_lag",
    "roll_count_mean",
    "roll_count_var",
    "roll_count_skew",
    "roll_count_kurt",
    "roll_user_count_mean",
    "roll_revert_count_mean",
)

# Features whose sign matters more than their magnitude, transformed with tanh(x).
TANH_FEATURES = (
    "rev_diff_avg_bytes",
    "count_1hr_slope",
    "count_2hr_slope",
    "count_3hr_slope",
)

_EPSILON = 1e-9


def compress(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Apply log1p, tanh or a cast to double per feature. Null and undefined results become 0."""

    def build_transform_expr(name: str) -> str:
        if name in LOG_FEATURES:
            return f"if({name} >= {double(_EPSILON - 1)}, log1p({name}), 0D)"
        return f"coalesce({'tanh' if name in TANH_FEATURES else 'double'}({name}), 0D)"

    return _replace_columns(df, {name: build_transform_expr(name) for name in features})


@dataclass(frozen=True)
class Scaler:
    """Per-feature centre and scale: mean and standard deviation, or median and IQR."""

    centres: Mapping[str, float]
    spreads: Mapping[str, float]

    def apply(self, df: DataFrame) -> DataFrame:
        """Centre and scale each feature column."""
        scaled_exprs = {
            name: f"({name} - {double(centre)}) * {double(1 / self.spreads[name])}"
            for name, centre in self.centres.items()
        }
        return _replace_columns(df, scaled_exprs)


def validate_scaler_type(scaler_type: str) -> None:
    if scaler_type not in SCALER_TYPES:
        raise ValueError(f"scaling must be one of {SCALER_TYPES}, not {scaler_type!r}")


def fit_scaler(
    df: DataFrame, features: Sequence[str], scaler_type: str
) -> Scaler | None:
    """Fit a scaler on a DataFrame with a ``row_pos`` column. Return None if it is empty."""
    return fit_scalers(df.selectExpr("*", "0 AS fit"), features, scaler_type).get(0)


def fit_scalers(
    df: DataFrame, features: Sequence[str], scaler_type: str
) -> dict[int, Scaler]:
    """Fit one scaler per value of the ``fit`` column in a single job.

    ``standard`` uses the mean and population standard deviation; ``robust`` uses the exact median
    and interquartile range. Features with a near-zero scale are centred but not scaled.
    """
    validate_scaler_type(scaler_type)
    values_sql = ", ".join(f"double({name})" for name in features)
    group_cols = ["fit", "feature"]
    long_df = df.selectExpr(
        "fit", "row_pos", f"posexplode(array({values_sql})) AS (feature, value)"
    )
    if scaler_type == "standard":
        stats_df = long_df.groupBy(*group_cols).agg(
            F.avg("value"), F.stddev_pop("value")
        )
    else:
        quartiles_df = compute_exact_quantiles(
            long_df, group_cols, "value", "row_pos", [0.25, 0.5, 0.75]
        )
        stats_df = quartiles_df.selectExpr(
            *group_cols, "quantiles[1]", "quantiles[2] - quantiles[0]"
        )
    centres = defaultdict(dict)
    scales = defaultdict(dict)
    for fit_id, feature_idx, centre, scale in sorted(stats_df.collect()):
        centres[fit_id][features[feature_idx]] = centre
        scales[fit_id][features[feature_idx]] = scale if scale >= _EPSILON else 1.0
    return {fit_id: Scaler(centres[fit_id], scales[fit_id]) for fit_id in centres}


def with_scaled_inputs(
    df: DataFrame, features: Sequence[str], scaler: Scaler
) -> DataFrame:
    """Add an ``inputs`` array of transformed, scaled features, preserving the original columns."""
    packed_df = df.selectExpr("struct(*) AS original", *features)
    scaled_df = scaler.apply(compress(packed_df, features))
    return scaled_df.selectExpr("original.*", f"array({', '.join(features)}) AS inputs")


def compute_feature_drift(
    train_df: DataFrame, serving_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compare the training and serving means of each feature after :func:`compress`.

    ``shift`` is the difference between the means, in training standard deviations.
    """
    stack_args = ", ".join(f"'{name}', {name}" for name in features)
    long_dfs = (
        compress(df, features).selectExpr(
            f"stack({len(features)}, {stack_args}) AS (feature, {value_col})"
        )
        for value_col, df in {"trained": train_df, "served": serving_df}.items()
    )
    shift_expr = f"if(train_std < {double(_EPSILON)}, NULL, (live_mean - train_mean) / train_std)"
    return (
        union_all(long_dfs)
        .groupBy("feature")
        .agg(
            F.expr("avg(trained) AS train_mean"),
            F.expr("stddev_pop(trained) AS train_std"),
            F.expr("avg(served) AS live_mean"),
        )
        .selectExpr("*", f"{shift_expr} AS shift")
    )


def _replace_columns(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    if missing := sorted(set(exprs) - set(df.columns)):
        raise ValueError(f"the rows lack the features {missing}")
    return df.selectExpr(*(f"{exprs.get(name, name)} AS {name}" for name in df.columns))
