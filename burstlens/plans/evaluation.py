"""Queries that score historical data with the stored forests and evaluate them against labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from burstlens.jobs.serving import compute_serving_skew
from burstlens.models import forest, metrics, splits
from burstlens.models.forest import MODEL_KEY
from burstlens.models.runlog import RunLog
from burstlens.operators import features
from burstlens.operators.keyed import union_all
from burstlens.operators.revisions import PAGE_HOUR
from burstlens.plans import inputs
from burstlens.session import materialize, new_work_dir
from burstlens.sources.tables import read_table

FOLDS = 5
THRESHOLD_PERCENTS = range(5, 100, 5)


def score_history_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a table of predictions for every burst of the month, labelled or not."""
    bursts = features.compute_burst_features(
        inputs.load_month_revisions(spark, data_dir), inputs.MONTH
    )
    scored_df = forest.classify(bursts, _read_model_trees(spark, data_dir))
    predictions = scored_df.selectExpr(
        *PAGE_HOUR, "model_version", "probability", "prediction"
    )
    output_dir = new_work_dir(spark, "predictions")
    predictions.write.parquet(output_dir)
    return spark.read.schema(predictions.schema).parquet(output_dir)


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each burst's offline and online features and predictions on the same edits."""
    history = read_table(spark, data_dir, "edit_history")
    return compute_serving_skew(
        history, inputs.MONTH, _read_model_trees(spark, data_dir)
    )


def evaluate_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and six metrics for each stored model on the holdout set."""
    scored_df = forest.score_models(
        _load_test_rows(spark, data_dir), _read_model_trees(spark, data_dir)
    )
    return metrics.with_metrics(metrics.confusion(scored_df, MODEL_KEY))


def stored_model_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss per stored model and split, with a positive class weight of 3."""
    split = splits.train_val_test(inputs.load_numbered_training_rows(spark, data_dir))
    scored_df = forest.score_models(split.rows, _read_model_trees(spark, data_dir))
    return metrics.log_loss(scored_df, [*MODEL_KEY, "split"])


def decision_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's precision, recall, F1 and false positive rate per threshold."""
    scored_df = forest.classify(
        _load_test_rows(spark, data_dir), _read_model_trees(spark, data_dir)
    )
    confusion_counts = metrics.threshold_sweep(scored_df, THRESHOLD_PERCENTS)
    return metrics.with_metrics(confusion_counts, ["precision", "recall", "f1", "fpr"])


def fold_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and return each stored model's metrics on five time-series folds and the holdout set."""
    summary = _compute_fold_summary(spark, data_dir)
    unpivot_expr = "stack(3, 'fold_mean', fold_mean, 'fold_std', fold_std, 'metric', holdout_value)"
    log_entries = summary.selectExpr(
        "model_name || '/' || model_version AS subject",
        "metric AS name",
        f"{unpivot_expr} AS (kind, value)",
    )
    RunLog(spark, new_work_dir(spark, "log"), "evaluation").table(log_entries)
    return summary


def best_model_per_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the stored model with the best mean across time-series folds for each metric."""
    best_models = metrics.best_per_metric(
        _compute_fold_summary(spark, data_dir).drop("scored_folds"), MODEL_KEY
    )
    return best_models.withColumnRenamed("tied", "tied_models")


def _read_model_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_trees")


def _load_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.holdout(inputs.load_numbered_training_rows(spark, data_dir)).part(
        "test"
    )


def _compute_fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fold and holdout metrics in one scoring pass. Test rows have a null ``fold``."""
    split = splits.holdout(inputs.load_numbered_training_rows(spark, data_dir))
    folds_df = splits.time_series_folds(split.train, FOLDS).rows.filter("fold >= 0")
    scored_df = forest.score_models(
        union_all([folds_df, split.part("test")]), _read_model_trees(spark, data_dir)
    )
    metrics_df = metrics.unpivot_metrics(
        materialize(metrics.confusion(scored_df, [*MODEL_KEY, "fold"]))
    )
    join_keys = [*MODEL_KEY, "metric"]
    holdout_df = metrics_df.filter("fold IS NULL").selectExpr(
        *join_keys, "value AS holdout_value"
    )
    return metrics.summarize_folds(
        metrics_df.filter("fold IS NOT NULL"), MODEL_KEY
    ).join(holdout_df, join_keys)
