"""Queries that compute burst features and prepare labelled bursts for training."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from burstlens.jobs.features import extend_feature_table, write_feature_table
from burstlens.models import scaling, splits
from burstlens.models.trees import RandomForest
from burstlens.operators import features, sketches
from burstlens.operators.features import FEATURES
from burstlens.operators.ordering import NumberedRows
from burstlens.plans import inputs
from burstlens.plans.inputs import MONTH, load_month_revisions
from burstlens.session import materialize, new_work_dir
from burstlens.sources.files import Files

_LABEL_COLUMNS = ("label_id", "event_timestamp", "page_title", "target")
_SEARCH = RandomForest().search


def burst_profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 18 current-hour features for each burst in the month."""
    return features.compute_burst_profiles(load_month_revisions(spark, data_dir), MONTH)


def burst_trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 15 trend features over the lookback period of each burst in the month."""
    return features.compute_burst_trends(load_month_revisions(spark, data_dir), MONTH)


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each feature across all bursts in the month."""
    bursts = features.compute_burst_features(
        load_month_revisions(spark, data_dir), MONTH
    )
    return sketches.estimate_feature_quartiles(bursts, FEATURES)


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table: a binary target and 33 features per valid label."""
    revisions = inputs.load_all_revisions(spark, data_dir)
    sheet = inputs.sheet(spark, data_dir)
    return write_feature_table(
        revisions, sheet, MONTH, new_work_dir(spark, "features")
    ).rows


def extend_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table, then merge in the next dump's labelled hours and corrections."""
    history = inputs.load_all_revisions(spark, data_dir)
    sheet = inputs.sheet(spark, data_dir)
    table_dir = new_work_dir(spark, "features")
    initial_df = write_feature_table(history, sheet, MONTH, table_dir).rows
    new_revisions = inputs.load_newest_dump_revisions(spark, data_dir)
    updated_df = extend_feature_table(
        history, new_revisions, sheet, inputs.TWO_MONTHS, table_dir
    ).rows
    existing_labels = initial_df.selectExpr("label_id", "false AS is_new")
    return updated_df.join(existing_labels, "label_id", "left").fillna(True, ["is_new"])


def reload_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the training table and load it back as ordered feature vectors and targets."""
    return inputs.round_trip_feature_table(spark, data_dir).vectors()


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled rows chronologically, holding out the latest 20% for testing."""
    return splits.holdout(_load_numbered_labels(spark, data_dir)).rows


def train_val_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled rows chronologically into 70% train, 20% validation and 10% test."""
    return splits.train_val_test(_load_numbered_labels(spark, data_dir)).rows


def kfold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training rows to five shuffled, equal-sized folds for cross-validating the forest."""
    train = splits.holdout(_load_numbered_labels(spark, data_dir)).train
    return _SEARCH.make_folds(train).rows.selectExpr(*_LABEL_COLUMNS, "fold")


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five expanding-window folds in which training rows always precede test rows."""
    train = splits.holdout(_load_numbered_labels(spark, data_dir)).train
    fold_roles = splits.time_series_folds(train, _SEARCH.folds).roles()
    return fold_roles.selectExpr("fold", "label_id", "row_pos", "target", "fold_role")


def compress_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the training features, applying log to counts and tanh to slopes."""
    features_df = inputs.training_rows(spark, data_dir).selectExpr(
        "label_id", "target", *FEATURES
    )
    return scaling.compress(materialize(features_df), FEATURES)


def standard_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the log/tanh features using the train split's mean and standard deviation."""
    return _scale_features(spark, data_dir, "standard")


def robust_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the log/tanh features using the train split's median and interquartile range."""
    return _scale_features(spark, data_dir, "robust")


def _load_numbered_labels(spark: SparkSession, data_dir: str) -> NumberedRows:
    """Load the keys and targets of valid labels in time order, without computing features."""
    valid_labels = inputs.load_validated_labels(spark, data_dir).filter("status = 'ok'")
    return splits.number_rows_by_time(valid_labels.selectExpr(*_LABEL_COLUMNS))


def _scale_features(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    split = splits.holdout(inputs.load_numbered_training_rows(spark, data_dir))
    transformed_df = scaling.compress(split.rows, FEATURES)
    features_df = transformed_df.selectExpr("label_id", "split", "target", *FEATURES)
    scaler = scaling.fit_scaler(
        transformed_df.filter("split = 'train'"), FEATURES, kind
    )
    if scaler is None:
        return features_df.limit(0)
    Files(spark).write_json(
        f"{new_work_dir(spark, 'scaling')}/{kind}.json", asdict(scaler)
    )
    return scaler.apply(features_df)
