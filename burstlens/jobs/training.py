"""Train a classifier from a feature table: split, tune, refit, save, evaluate and log."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstlens.models import metrics, splits
from burstlens.models.network import EpochLoss, NeuralNet
from burstlens.models.runlog import RunLog
from burstlens.models.search import (
    Classifier,
    ModelFamily,
    SearchResult,
    Setting,
    run_search,
)
from burstlens.models.splits import Split
from burstlens.models.store import load_model, save_model
from burstlens.models.trees import RandomForest
from burstlens.session import run_concurrently, materialize
from burstlens.sources.feature_table import FeatureTable

MIN_TRAINING_ROWS = 5


class InsufficientLabelsError(ValueError):
    """Raised when the training set has too few rows or only one class."""


@dataclass(frozen=True)
class TrainingRun:
    """A completed run. ``model`` was reloaded from ``model_folder`` to score the held-out rows."""

    run_id: str
    model: Classifier
    model_folder: str
    split: Split
    predictions: DataFrame
    test_counts: dict[str, int]
    search: SearchResult | None = None
    losses: Sequence[EpochLoss] = ()


def train(
    table: FeatureTable, family: ModelFamily | NeuralNet, folder: str
) -> TrainingRun:
    """Train and evaluate a family's best model using a chronological train/test split.

    The model is saved under ``folder/models`` and the run is logged under ``folder/log``. Test rows
    are never used for fitting or model selection.
    """
    numbered_rows = splits.number_rows_by_time(
        table.rows.withColumnRenamed(table.target, "target")
    )
    if isinstance(family, NeuralNet):
        split = splits.train_val_test(
            numbered_rows, family.val_share, family.test_share
        )
        fit = _fit_network
    else:
        split = splits.holdout(numbered_rows, family.search.test_share)
        fit = tune
    validate_training_data(split)
    return fit(split, table.features, family, folder)


def validate_training_data(split: Split) -> None:
    """Raise :class:`InsufficientLabelsError` if the training set is too small or has one class."""
    if split.sizes["train"] < MIN_TRAINING_ROWS:
        raise InsufficientLabelsError(
            f"training needs at least {MIN_TRAINING_ROWS} rows"
        )
    if not split.part("train").agg(F.expr("min(target) != max(target)")).first()[0]:
        raise InsufficientLabelsError("the training rows hold only one class")


def tune(
    split: Split, features: Sequence[str], family: ModelFamily, folder: str
) -> TrainingRun:
    """Select hyperparameters by cross-validation on the training set, then refit on all of it."""
    folds = family.search.make_folds(split.train)
    if folds.size < folds.count:
        raise InsufficientLabelsError(
            f"{split.sizes['train']} rows are too few for {folds.count} folds"
        )
    run_log = _start_run_log(split, family, folder)
    search = partial(run_search, family, folds, features)
    if isinstance(family, RandomForest):
        tasks = [search, partial(family.fit_full, split.train, features)]
        result, full_forest = run_concurrently(split.rows.sparkSession, call, tasks)
        model = full_forest.cut(**result.best_setting)
    else:
        result = search()
        model = family.fit(split.train, features, result.best_setting)
    _log_search(run_log, family, result)
    return replace(_save_and_evaluate(model, split, run_log, folder), search=result)


def fit_with_params(
    split: Split,
    features: Sequence[str],
    family: ModelFamily,
    params: Setting,
    folder: str,
) -> TrainingRun:
    """Fit with fixed hyperparameters and no search, for example to retrain on newer labels."""
    validate_training_data(split)
    run_log = _start_run_log(split, family, folder)
    run_log.parameters({"chosen": params})
    return _save_and_evaluate(
        family.fit(split.train, features, params), split, run_log, folder
    )


def _fit_network(
    split: Split, features: Sequence[str], network: NeuralNet, folder: str
) -> TrainingRun:
    run_log = _start_run_log(split, network, folder)
    losses = []
    run_log.parameters({"chosen": {"learning_rate": network.learning_rate}})

    def record_loss(loss: EpochLoss) -> None:
        losses.append(loss)
        run_log.figures(
            "loss", {"train": loss.train_loss, "val": loss.val_loss}, step=loss.epoch
        )

    model = network.fit(split, features, record_loss)
    return replace(_save_and_evaluate(model, split, run_log, folder), losses=losses)


def _start_run_log(
    split: Split, family: ModelFamily | NeuralNet, folder: str
) -> RunLog:
    run_log = RunLog(split.rows.sparkSession, f"{folder}/log", family.name)
    run_log.parameters({"family": family.name, **asdict(family), "rows": split.sizes})
    return run_log


def _log_search(run_log: RunLog, family: ModelFamily, result: SearchResult) -> None:
    run_log.parameters({"settings": family.settings, "chosen": result.best_setting})
    metric_exprs = (
        "string(config_id) AS subject",
        "fold AS step",
        "metric AS name",
        "value",
    )
    run_log.table(result.fold_values.selectExpr("'fold_metric' AS kind", *metric_exprs))
    best_metrics = result.summary.filter(f"config_id = {result.best_id}").collect()
    for statistic in ("fold_mean", "fold_std"):
        run_log.figures(
            statistic,
            {row.metric: row[statistic] for row in best_metrics},
            subject=str(result.best_id),
        )


def _save_and_evaluate(
    fitted_model: Classifier, split: Split, run_log: RunLog, folder: str
) -> TrainingRun:
    """Save and reload the model, then score the held-out rows and log the metrics."""
    spark = split.rows.sparkSession
    model_folder = f"{folder}/models/{run_log.run_id}"
    save_model(spark, fitted_model, model_folder)
    model = load_model(spark, model_folder)
    if hasattr(model, "importances"):
        run_log.figures(
            "importance", dict(zip(model.features, model.importances, strict=True))
        )
    predictions = materialize(model.predict(split.rows.filter("split != 'train'")))
    confusion_counts = {}
    for row in metrics.with_metrics(
        metrics.confusion(predictions, ["split"])
    ).collect():
        confusion_counts[row.split] = {
            cell: row[cell] for cell in metrics.CONFUSION_CELLS
        }
        run_log.figures("confusion", confusion_counts[row.split], split=row.split)
        run_log.figures(
            "metric", {name: row[name] for name in metrics.METRICS}, split=row.split
        )
    return TrainingRun(
        run_log.run_id,
        model,
        model_folder,
        split,
        predictions,
        confusion_counts["test"],
    )
