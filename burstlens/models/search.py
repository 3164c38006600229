"""Cross-validated hyperparameter grid search for a model family."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar, Protocol

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from burstlens.models import metrics, splits
from burstlens.models.splits import FOLD_TYPES, Folds
from burstlens.operators.ordering import NumberedRows
from burstlens.session import create_literal_df

type Setting = Mapping[str, Any]

# Confusion matrix counts for one hyperparameter setting on one fold.
type FoldCounts = tuple[int, int, int, int, int, int]
_FOLD_COUNTS_SCHEMA = {
    "config_id": "int",
    "fold": "int",
    **dict.fromkeys(metrics.CONFUSION_CELLS, "bigint"),
}

_SPACINGS = {"linear": np.linspace, "geometric": np.geomspace}


def value_range(
    first: float, last: float, count: int, spacing: str, kind: type = float
) -> tuple:
    """Return ``count`` grid values from ``first`` to ``last`` inclusive. ``kind=int`` truncates."""
    if spacing not in _SPACINGS:
        raise ValueError(f"spacing must be one of {tuple(_SPACINGS)}, not {spacing!r}")
    values = _SPACINGS[spacing](first, last, count)
    return tuple(kind(float(f"{value:.12g}")) for value in values)


@dataclass(frozen=True)
class SearchSettings:
    """Grid search configuration. ``seed`` is used for both shuffling and model fitting.

    ``parallel_fits`` fits run concurrently with ``shards`` tasks each; the defaults use all cluster
    cores. Tree models sample per shard, so set ``shards`` for reproducibility across clusters.
    """

    metric: str = "f1"
    seed: int = 4583
    folds: int = 5
    fold_type: str = "shuffled"
    test_share: float = 0.2
    parallel_fits: int | None = None
    shards: int | None = None

    def __post_init__(self) -> None:
        if self.metric not in metrics.METRICS:
            raise ValueError(
                f"metric must be one of {metrics.METRICS}, not {self.metric!r}"
            )
        if self.fold_type not in FOLD_TYPES:
            raise ValueError(
                f"fold_type must be one of {FOLD_TYPES}, not {self.fold_type!r}"
            )
        if self.folds < 2:
            raise ValueError("cross-validation needs at least two folds")

    def fits_at_once(self, spark: SparkSession, num_fits: int) -> int:
        return min(
            num_fits, self.parallel_fits or spark.sparkContext.defaultParallelism
        )

    def shards_per_fit(self, spark: SparkSession, num_fits: int = 1) -> int:
        num_cores = spark.sparkContext.defaultParallelism
        return self.shards or max(
            2, math.ceil(num_cores / self.fits_at_once(spark, num_fits))
        )

    def make_folds(self, train: NumberedRows) -> Folds:
        if self.fold_type == "time_series":
            return splits.time_series_folds(train, self.folds)
        return splits.shuffled_folds(train, self.folds, self.seed)


class Classifier(Protocol):
    """A fitted model. ``predict`` takes unscaled features and adds a score and ``prediction``."""

    family: ClassVar[str]
    features: Sequence[str]

    def predict(self, df: DataFrame) -> DataFrame: ...


class ModelFamily(Protocol):
    """A classifier type and its hyperparameter grid, ordered from simplest to most complex."""

    name: ClassVar[str]
    search: SearchSettings

    @property
    def settings(self) -> list[Setting]:
        """The hyperparameter grid. Each setting's index is its ``config_id``."""

    def cross_validate(self, folds: Folds, features: Sequence[str]) -> list[FoldCounts]:
        """Fit each setting on each fold and return (config_id, fold, tp, fp, fn, tn) tuples."""

    def fit(
        self, train: NumberedRows, features: Sequence[str], setting: Setting
    ) -> Classifier:
        """Fit a model on the full training set with the given hyperparameters."""


@dataclass(frozen=True)
class SearchResult:
    """Per-fold and aggregate metrics for each setting, plus the best setting and its mean score."""

    fold_values: DataFrame
    summary: DataFrame
    best_id: int
    best_setting: Setting
    best_score: float


def run_search(
    family: ModelFamily, folds: Folds, features: Sequence[str]
) -> SearchResult:
    """Cross-validate every setting and select the best, preferring the simplest on ties."""
    fold_counts = sorted(family.cross_validate(folds, features))
    metrics_df = metrics.unpivot_metrics(
        create_literal_df(folds.rows.sparkSession, _FOLD_COUNTS_SCHEMA, fold_counts)
    )
    summary_df = metrics.summarize_folds(metrics_df, ["config_id"])
    selection_metric_df = summary_df.filter(f"metric = '{family.search.metric}'")
    best = metrics.best_per_metric(selection_metric_df, ["config_id"]).first()
    if best is None:
        raise ValueError(f"no fold has a value for {family.search.metric}")
    best_setting = family.settings[best.config_id]
    return SearchResult(
        metrics_df, summary_df, best.config_id, best_setting, best.fold_mean
    )
