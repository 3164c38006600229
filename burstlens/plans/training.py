"""Queries that train burst classifiers on the labelled month.

A query returns no rows if there are too few labels, or too little class variety, to train on.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstlens.jobs import serving, training
from burstlens.jobs.rebuild import rebuild
from burstlens.models import forest, splits
from burstlens.models.linear import LOSSES, LinearSvc, minimize_squared_hinge
from burstlens.models.network import NeuralNet
from burstlens.models.search import ModelFamily, value_range
from burstlens.models.store import Registry
from burstlens.models.trees import BoostedTrees, RandomForest
from burstlens.operators import live
from burstlens.operators.features import FEATURES
from burstlens.plans import inputs
from burstlens.session import run_concurrently, create_literal_df, new_work_dir
from burstlens.settings import Settings
from burstlens.sources.tables import read_feeds, read_table

type Query = Callable[[SparkSession, str], DataFrame]

FOREST = RandomForest()
BOOSTED = BoostedTrees()
LINEAR = LinearSvc()
REFRESHED_FOREST = RandomForest(max_depths=(5,), num_trees=(100,))

# The small hand-labelled dataset gives each replica too few steps for the default learning rate.
NETWORK = NeuralNet(learning_rate=0.02)

_LABEL = "label_id bigint, event_timestamp timestamp, page_title string, target int"
_DECISION = "probability double, prediction int"
_SEARCH_FIGURES = "metric string, cv_mean double, cv_std double, is_best boolean"


def _with_output_schema(*schema: str) -> Callable[[Query], Query]:
    """Make a query return exactly these columns, with no rows if the labels are insufficient."""
    columns = dict(column.split() for column in ", ".join(schema).split(", "))

    def decorator(query: Query) -> Query:
        @wraps(query)
        def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir).selectExpr(*columns)
            except training.InsufficientLabelsError:
                return create_literal_df(spark, columns)

        return wrapper

    return decorator


@_with_output_schema(
    _LABEL, _DECISION, "max_depth int, num_trees int, cv_accuracy double"
)
def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search 50 forests by accuracy, refit and save the best, and predict on the test set."""
    return _test_predictions(spark, data_dir, FOREST)


@_with_output_schema(_LABEL, _DECISION, "max_depth int, cv_f1 double")
def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search ten boosted-tree depths by F1, save the best, and predict on the test set."""
    return _test_predictions(spark, data_dir, BOOSTED)


@_with_output_schema(_LABEL, "margin double, prediction int, c double, cv_f1 double")
def train_linear_svc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search six values of C for the linear SVC by F1, and predict on the test set."""
    return _test_predictions(spark, data_dir, LINEAR)


@_with_output_schema(
    "label_id bigint, split string, target int, logit double, prediction int"
)
def train_neural_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the neural network, and predict on the validation and test sets."""
    return _train(spark, data_dir, NETWORK).predictions


@_with_output_schema(
    "epoch int, train_rows bigint, val_rows bigint, train_loss double, val_loss double"
)
def neural_net_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and validation loss per epoch, to check convergence and overfitting."""
    run = _train(spark, data_dir, NETWORK)
    columns = {"epoch": "int", "train_loss": "double", "val_loss": "double"}
    size_exprs = (
        f"{run.split.sizes[subset]}L AS {subset}_rows" for subset in ("train", "val")
    )
    return create_literal_df(spark, columns, run.losses).selectExpr("*", *size_exprs)


def rebuild_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full offline pipeline and compare the four model families on their test sets."""
    return rebuild(
        inputs.load_all_revisions(spark, data_dir),
        inputs.sheet(spark, data_dir, inputs.PREVIOUS_SHEET),
        inputs.sheet(spark, data_dir),
        inputs.MONTH,
        new_work_dir(spark, "rebuild"),
        Settings(families=(FOREST, BOOSTED, LINEAR, NETWORK)),
    )


@_with_output_schema(
    "model_family string, feature string, importance double, importance_rank int"
)
def tree_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank feature importances for a random forest and boosted trees, both of depth five."""
    split = splits.holdout(inputs.load_numbered_training_rows(spark, data_dir))
    training.validate_training_data(split)
    families = (REFRESHED_FOREST, replace(BOOSTED, max_depths=(5,)))

    def compute_importances(family: ModelFamily) -> list[tuple[str, str, float]]:
        model = family.fit(split.train, FEATURES, *family.settings)
        return [(family.name, *pair) for pair in zip(FEATURES, model.importances)]

    rows = [
        row
        for result in run_concurrently(spark, compute_importances, families)
        for row in result
    ]
    columns = {"model_family": "string", "feature": "string", "importance": "double"}
    rank_expr = "row_number() OVER (PARTITION BY model_family ORDER BY importance DESC, feature)"
    return create_literal_df(spark, columns, rows).selectExpr(
        "*", f"{rank_expr} AS importance_rank"
    )


@_with_output_schema("config_id int, c double", _SEARCH_FIGURES)
def time_series_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all linear SVC grid search results, using expanding-window CV and robust scaling."""
    search = replace(LINEAR.search, fold_type="time_series")
    family = LinearSvc(
        value_range(0.001, 100, 6, "geometric"), scaling="robust", search=search
    )
    return _grid_search_results(spark, data_dir, family)


@_with_output_schema("config_id int, c double, loss string", _SEARCH_FIGURES)
def linear_svc_loss_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hinge loss, which is more robust to label noise, with squared hinge loss."""
    return _grid_search_results(spark, data_dir, replace(LINEAR, losses=LOSSES))


@_with_output_schema(
    "term string, coefficient double, objective double, train_rows bigint"
)
def linear_svc_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the converged linear SVC's coefficients, showing which features indicate an event."""
    train = splits.holdout(inputs.load_numbered_training_rows(spark, data_dir)).train
    if train.count == 0:
        raise training.InsufficientLabelsError("there are no training rows")
    model = minimize_squared_hinge(train, FEATURES, c=1.0)
    terms = [*zip(FEATURES, model.weights), ("intercept", model.intercept)]
    return (
        create_literal_df(spark, {"term": "string", "coefficient": "double"}, terms)
        .withColumn("objective", F.lit(model.objective(train.rows, c=1.0)))
        .withColumn("train_rows", F.lit(train.count).cast("bigint"))
    )


@_with_output_schema(
    "event_timestamp timestamp, page_title string, rev_cnt_cur double, model_version int",
    _DECISION,
)
def retrain_register_and_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a new forest, register it as the next version, and classify the live hot pages."""
    work_dir = new_work_dir(spark, "retraining")
    split = splits.holdout(inputs.load_numbered_training_rows(spark, data_dir))
    (params,), registry = REFRESHED_FOREST.settings, _copy_registry(spark, data_dir)
    run = training.fit_with_params(split, FEATURES, REFRESHED_FOREST, params, work_dir)
    registry.register(run.model)
    features_df = live.compute_hot_page_features(
        read_feeds(spark, data_dir), live.LiveRuns((inputs.LIVE_RUN,))
    )
    return forest.classify(features_df, registry.trees())


@_with_output_schema(
    "page_title string, prediction int, title string, description string, url string",
    "event_timestamp string, thumbnail struct<mimetype:string,width:int,height:int,url:string>",
    "probability double, model_version int, max_depth int, num_trees int, cv_accuracy double",
)
def search_register_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a random forest, register it as the next version, and publish its live items."""
    run, items_df = serving.search_and_publish(
        inputs.load_all_revisions(spark, data_dir),
        inputs.sheet(spark, data_dir),
        inputs.MONTH,
        _copy_registry(spark, data_dir),
        inputs.copy_landing_zone(spark, data_dir),
        read_table(spark, data_dir, "page_summaries"),
        inputs.LIVE_RUN,
        new_work_dir(spark, "serving"),
        Settings(families=(FOREST,)),
    )
    return _with_best_params(items_df, run, FOREST)


def _copy_registry(spark: SparkSession, data_dir: str) -> Registry:
    registry = Registry(spark, new_work_dir(spark, "registry"))
    registry.import_trees(read_table(spark, data_dir, "model_trees"))
    return registry


def _train(
    spark: SparkSession, data_dir: str, family: ModelFamily | NeuralNet
) -> training.TrainingRun:
    feature_table = inputs.round_trip_feature_table(spark, data_dir)
    return training.train(feature_table, family, new_work_dir(spark, "training"))


def _test_predictions(
    spark: SparkSession, data_dir: str, family: ModelFamily
) -> DataFrame:
    run = _train(spark, data_dir, family)
    return _with_best_params(run.predictions, run, family)


def _with_best_params(
    rows: DataFrame, run: training.TrainingRun, family: ModelFamily
) -> DataFrame:
    """Add the best hyperparameters and their cross-validation score to every row."""
    best_values = {
        **run.search.best_setting,
        f"cv_{family.search.metric}": run.search.best_score,
    }
    return rows.withColumns({name: F.lit(value) for name, value in best_values.items()})


def _grid_search_results(
    spark: SparkSession, data_dir: str, family: ModelFamily
) -> DataFrame:
    """Return cross-validation metrics for every parameter combination and save the best model."""
    split = splits.holdout(inputs.load_numbered_training_rows(spark, data_dir))
    result = training.tune(
        split, FEATURES, family, new_work_dir(spark, "training")
    ).search
    param_columns = {
        name: F.get(F.lit([params[name] for params in family.settings]), "config_id")
        for name in result.best_setting
    }
    return (
        result.summary.withColumnsRenamed(
            {"fold_mean": "cv_mean", "fold_std": "cv_std"}
        )
        .withColumns(param_columns)
        .withColumn("is_best", F.col("config_id") == result.best_id)
    )
