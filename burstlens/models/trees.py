"""Random forests and gradient-boosted trees on unscaled features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, product
from typing import ClassVar

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstlens.models import forest, metrics
from burstlens.models.bagging import fit_random_forest
from burstlens.models.boosting import VALIDATION_TOLERANCE, fit_boosted_trees
from burstlens.models.search import FoldCounts, SearchSettings, Setting
from burstlens.models.shards import partition_into_shards
from burstlens.models.splits import Folds
from burstlens.operators.ordering import NumberedRows
from burstlens.session import checkpoint, run_concurrently, materialize, new_work_dir

# Declaring both classes saves MLlib a pass and keeps the output binary if a fold has only one class.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# The subset of MLlib's saved tree node schema needed for scoring.
_SAVED_NODES_SCHEMA = """treeID int, nodeData struct<
    id: int, impurityStats: array<double>, gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"""


# PySpark wraps every tree of a new ensemble in a Python object, which takes longer than training.
# Individual trees are never accessed here, so these subclasses skip the wrappers.
class _FittedForest(RandomForestClassificationModel):
    trees = None


class _FittedBooster(GBTClassificationModel):
    trees = None


class _ForestEstimator(RandomForestClassifier):
    _create_model = _FittedForest


class _BoostingEstimator(GBTClassifier):
    _create_model = _FittedBooster


@dataclass(frozen=True)
class ForestModel:
    """A fitted forest as a DataFrame of trees, the format the registry stores and serves."""

    family: ClassVar[str] = "random_forest"
    features: Sequence[str]
    importances: Sequence[float]
    max_depth: int
    trees: DataFrame

    def predict(self, df: DataFrame) -> DataFrame:
        scored_df = forest.with_probabilities(
            df, self.trees, [F.lit(True)], _max_node_count(self.max_depth)
        )
        scored_df = scored_df.selectExpr(*df.columns, "probabilities[0] AS probability")
        return forest.with_prediction(scored_df)


@dataclass(frozen=True)
class BoostedModel:
    """A fitted gradient-boosted tree model and its ordered input features."""

    family: ClassVar[str] = "boosted_trees"
    features: Sequence[str]
    importances: Sequence[float]
    booster: GBTClassificationModel

    def predict(self, df: DataFrame) -> DataFrame:
        scored_df = _score_with_booster(
            self.booster, _assemble_features(df, self.features)
        )
        return scored_df.selectExpr(*df.columns, "probability", "prediction")


@dataclass(frozen=True)
class FullForest:
    """A forest with the grid's maximum depth and tree count, including each split's ``gain``."""

    features: Sequence[str]
    trees: DataFrame

    def cut(self, max_depth: int, num_trees: int) -> ForestModel:
        """Keep the first ``num_trees`` trees, prune to ``max_depth`` and recompute importances."""

        def build_children_expr(nodes: str) -> str:
            return f"flatten(transform({nodes}, n -> array(left_child[n], right_child[n])))"

        # Nodes are renumbered breadth-first, so split k (1-based) has children 2k - 1 and 2k.
        expanded_splits = f"filter(array(0) || {build_children_expr('above')}, n -> left_child[n] >= 0)"
        levels = f"array_repeat(0, {max_depth:d})"
        empty_array = "CAST(array() AS array<int>)"
        splits = f"aggregate({levels}, {empty_array}, (above, _) -> {expanded_splits})"
        # The first size(splits) retained internal nodes stay splits; the rest become leaves.
        positions = "sequence(0, size(kept) - 1)"
        internal_positions = f"filter({positions}, p -> left_child[kept[p]] >= 0)"
        leaf_positions = f"filter({positions}, p -> left_child[kept[p]] < 0)"
        split_numbers = f"""sort_array(
            transform({internal_positions}, (p, k) -> (p AS place, if(k < size(splits), k + 1, 0) AS number))
            || transform({leaf_positions}, p -> (p AS place, 0 AS number))).number"""
        node_exprs = {
            "split_feature": "if(numbers[p] > 0, split_feature[n], NULL)",
            "threshold": "if(numbers[p] > 0, threshold[n], NULL)",
            "left_child": "2 * numbers[p] - 1",
            "right_child": "if(numbers[p] > 0, 2 * numbers[p], -1)",
            "event_share": "event_share[n]",
        }
        pruned_df = materialize(
            self.trees.filter(F.col("tree_id") < num_trees)
            .selectExpr("*", f"{splits} AS splits")
            .selectExpr("*", f"array(0) || {build_children_expr('splits')} AS kept")
            .selectExpr("*", f"{split_numbers} AS numbers")
            .selectExpr(
                "tree_id",
                *(
                    f"transform(kept, (n, p) -> {expr}) AS {name}"
                    for name, expr in node_exprs.items()
                ),
                "transform(splits, n -> (split_feature[n] AS feature, gain[n] AS gain)) AS gains",
            )
        )
        return ForestModel(
            self.features,
            self._importances(pruned_df),
            max_depth,
            pruned_df.drop("gains"),
        )

    def _importances(self, trees_df: DataFrame) -> list[float]:
        """Return each feature's normalized gain, averaged over trees with at least one split."""
        total_expr = "aggregate(gains.gain, 0D, (total, gain) -> total + gain) AS total"
        gains_df = trees_df.selectExpr(total_expr, "gains").selectExpr(
            "total", "inline(gains)"
        )
        importances = dict(
            gains_df.groupBy("feature").agg(F.expr("sum(gain / total)")).collect()
        )
        return [
            importances.get(name, 0.0) / (sum(importances.values()) or 1)
            for name in self.features
        ]


@dataclass(frozen=True)
class RandomForest:
    """Random forest estimator with a grid over tree depth and tree count.

    Trees are independent and built top-down, so a forest of n trees with depth d is obtained by
    training the grid's largest forest and pruning its first n trees to depth d. This applies to
    both cross-validation and the saved model, so one fit per fold covers the whole grid.
    """

    name: ClassVar[str] = ForestModel.family
    max_depths: Sequence[int] = tuple(range(1, 11))
    num_trees: Sequence[int] = (100, 200, 300, 400, 500)
    search: SearchSettings = SearchSettings(metric="accuracy", seed=4829)

    @property
    def settings(self) -> list[Setting]:
        grid = product(sorted(set(self.max_depths)), sorted(set(self.num_trees)))
        return [
            {"max_depth": depth, "num_trees": num_trees} for depth, num_trees in grid
        ]

    def cross_validate(self, folds: Folds, features: Sequence[str]) -> list[FoldCounts]:
        spark = folds.rows.sparkSession
        depths = sorted(set(self.max_depths))
        tree_counts = sorted(set(self.num_trees))
        tree_filters = [F.expr(f"tree_id < {num_trees:d}") for num_trees in tree_counts]

        def score_fold(fold: int) -> list[FoldCounts]:
            train_df = folds.rows.filter(folds.trains(fold))
            test_df = folds.rows.filter(f"fold = {fold}")
            trees_df = self._full_trees(train_df, features)
            scored_df = forest.with_probabilities(
                test_df, trees_df, tree_filters, _max_node_count(depths[-1]), depths
            )
            scored_df = scored_df.selectExpr(
                "fold",
                "target",
                "posexplode_outer(probabilities) AS (config_id, probability)",
            )
            return metrics.confusion(
                forest.with_prediction(scored_df), ["config_id", "fold"]
            ).collect()

        parallelism = self.search.fits_at_once(spark, folds.count)
        return list(
            chain(*run_concurrently(spark, score_fold, range(folds.count), parallelism))
        )

    def fit(
        self, train: NumberedRows, features: Sequence[str], setting: Setting
    ) -> ForestModel:
        return self.fit_full(train, features).cut(**setting)

    def fit_full(self, train: NumberedRows, features: Sequence[str]) -> FullForest:
        """Fit the unpruned forest shared by all settings. This can run before the search ends."""
        return FullForest(features, self._full_trees(train.rows, features))

    def grow(self, train_df: DataFrame) -> RandomForestClassificationModel:
        """Fit the grid's largest forest with MLlib, given a ``features`` vector and a ``target``.

        MLlib stores a value per (row, tree) and an object per node, so this suits small forests.
        """
        return _ForestEstimator(
            labelCol="target",
            maxDepth=max(self.max_depths),
            numTrees=max(self.num_trees),
            featureSubsetStrategy="sqrt",
            cacheNodeIds=True,
            seed=self.search.seed,
        ).fit(train_df)

    def _full_trees(self, train_df: DataFrame, features: Sequence[str]) -> DataFrame:
        num_shards = self.search.shards_per_fit(
            train_df.sparkSession, self.search.folds + 1
        )
        max_depth = max(self.max_depths)
        num_trees = max(self.num_trees)
        return fit_random_forest(
            train_df, features, max_depth, num_trees, self.search.seed, num_shards
        )


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted tree estimator with a grid over tree depth.

    Each fit trains up to ``num_trees`` trees. One in every ``validate_every`` training rows is held
    out, and training stops when validation loss stops improving. Use 0 to disable early stopping.

    During a search, all depths for a fold are trained in shared passes over the data. A single fit
    gains nothing from this and uses MLlib, which implements the same algorithm.
    """

    name: ClassVar[str] = BoostedModel.family
    max_depths: Sequence[int] = tuple(range(1, 11))
    num_trees: int = 100
    learning_rate: float = 0.3
    validate_every: int = 6
    search: SearchSettings = SearchSettings(metric="f1", seed=4583)

    @property
    def settings(self) -> list[Setting]:
        return [{"max_depth": depth} for depth in sorted(set(self.max_depths))]

    def cross_validate(self, folds: Folds, features: Sequence[str]) -> list[FoldCounts]:
        spark = folds.rows.sparkSession
        depths = sorted(set(self.max_depths))
        seed = self.search.seed
        num_shards = self.search.shards_per_fit(spark, folds.count)

        def score_fold(fold: int) -> list[FoldCounts]:
            train_df = self._with_roles(folds.rows.filter(folds.trains(fold)))
            models = fit_boosted_trees(
                train_df,
                features,
                depths,
                self.num_trees,
                self.learning_rate,
                seed,
                num_shards,
            )
            scored_df = (
                models.with_margins(folds.rows.filter(f"fold = {fold}"))
                .selectExpr(
                    "fold", "target", "posexplode_outer(margins) AS (config_id, margin)"
                )
                .selectExpr("*", "int(margin > 0) AS prediction")
            )
            return metrics.confusion(scored_df, ["config_id", "fold"]).collect()

        parallelism = self.search.fits_at_once(spark, folds.count)
        return list(
            chain(*run_concurrently(spark, score_fold, range(folds.count), parallelism))
        )

    def fit(
        self, train: NumberedRows, features: Sequence[str], setting: Setting
    ) -> BoostedModel:
        num_shards = self.search.shards_per_fit(train.rows.sparkSession)
        booster = self._grow(
            self._with_roles(_prepare_training_data(train.rows, num_shards, features)),
            **setting,
        )
        return BoostedModel(
            features, booster.featureImportances.toArray().tolist(), booster
        )

    def _with_roles(self, df: DataFrame) -> DataFrame:
        """Add the ``validate`` indicator column if early stopping is enabled.

        If there are too few rows to split, every row is used for both training and validation.
        """
        if not self.validate_every:
            return df
        flagged_df = df.withColumn(
            "validate", (F.col("row_pos") + 1) % self.validate_every == 0
        )
        if flagged_df.agg(F.expr("any(validate) AND NOT every(validate)")).first()[0]:
            return flagged_df
        return df.withColumn("validate", F.explode(F.lit([False, True])))

    def _grow(self, train_df: DataFrame, max_depth: int) -> GBTClassificationModel:
        early_stopping = {
            "validationIndicatorCol": "validate",
            "validationTol": VALIDATION_TOLERANCE,
        }
        return _BoostingEstimator(
            labelCol="target",
            maxDepth=max_depth,
            maxIter=self.num_trees,
            stepSize=self.learning_rate,
            seed=self.search.seed,
            **(early_stopping if self.validate_every else {}),
        ).fit(train_df)


def _prepare_training_data(
    df: DataFrame, num_shards: int, features: Sequence[str]
) -> DataFrame:
    """Build MLlib training input, checkpointed so its lineage is not serialized with every job."""
    assembled_df = _assemble_features(partition_into_shards(df, num_shards), features)
    train_df = assembled_df.select("features", "target", "row_pos")
    return checkpoint(train_df).withMetadata("target", _BINARY_LABEL_METADATA)


def _assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


def _score_with_booster(booster: GBTClassificationModel, df: DataFrame) -> DataFrame:
    scored_df = booster.transform(df).drop("prediction", "rawPrediction")
    return forest.with_prediction(
        scored_df.withColumn("probability", vector_to_array("probability")[1])
    )


def _max_node_count(depth: int) -> int:
    return 2 ** (depth + 1) - 1


def build_tree_table(
    spark: SparkSession, model: RandomForestClassificationModel, features: Sequence[str]
) -> DataFrame:
    """Convert an MLlib forest to one row of node arrays per tree, using its saved node data."""
    model_dir = new_work_dir(spark, "forest")
    model.write().session(spark).save(model_dir)
    feature_literals = ", ".join(f"'{name}'" for name in features)
    event_share = "try_divide(impurityStats[1], impurityStats[0] + impurityStats[1])"
    node_exprs = {
        "split_feature": f"get(array({feature_literals}), split.featureIndex)",
        "threshold": "get(split.leftCategoriesOrThreshold, 0)",
        "left_child": "leftChild",
        "right_child": "rightChild",
        "event_share": f"coalesce({event_share}, 0.5D)",
        "gain": "gain * (impurityStats[0] + impurityStats[1])",
    }
    node_fields = ", ".join(f"{expr} AS {name}" for name, expr in node_exprs.items())
    return (
        spark.read.schema(_SAVED_NODES_SCHEMA)
        .parquet(f"{model_dir}/data")
        .selectExpr("bigint(treeID) AS tree_id", "nodeData.*")
        .groupBy("tree_id")
        .agg(F.expr(f"sort_array(collect_list(struct(id, {node_fields}))) AS nodes"))
        .selectExpr("tree_id", *(f"nodes.{name} AS {name}" for name in node_exprs))
    )
