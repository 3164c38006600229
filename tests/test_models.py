"""Tests for classifier training, persistence and scoring on synthetic data."""

import json
import uuid
from dataclasses import replace
from threading import Timer
from types import SimpleNamespace
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from burstlens.jobs.training import InsufficientLabelsError, train
from burstlens.models import bagging, boosting, forest, metrics, shards, splits, trees
from burstlens.models.linear import LinearSvc, minimize_squared_hinge
from burstlens.models.network import NetworkArchitecture, NeuralNet
from burstlens.models.runlog import read_log
from burstlens.models.search import SearchSettings, run_search, value_range
from burstlens.models.store import Registry, load_model, save_model
from burstlens.models.trees import BoostedTrees, RandomForest
from burstlens.session import run_concurrently, materialize
from burstlens.sources.feature_table import FeatureTable
from tests.compare import area_under_roc
from tests.failures import simulate_executor_loss
from tests.rows import august, make_df, make_leaf, make_stump, collect_tuples

FEATURES = ("signal", "noise", "flag", "flat")
SEARCH = SearchSettings(folds=2)
FAMILIES = [
    RandomForest((1, 3), (5, 10), SEARCH),
    BoostedTrees((1, 2), num_trees=3, search=SEARCH),
    LinearSvc(
        (0.01, 1.0), scaling="robust", search=replace(SEARCH, fold_type="time_series")
    ),
    NeuralNet(
        epochs=4, learning_rate=0.02, batch_size=16, event_weight=1.0, replicas=2
    ),
]


@pytest.fixture(scope="module")
def examples(spark):
    """Return 300 rows whose target is determined by ``signal`` plus a little noise."""
    rng = np.random.default_rng(0)
    key_schema = {
        "label_id": "bigint",
        "event_timestamp": "timestamp",
        "page_title": "string",
    }
    value_schema = {
        "target": "int",
        **dict.fromkeys(FEATURES, "double"),
        "flag": "boolean",
    }
    rows = [
        (
            n,
            august(n // 2),
            "Page",
            int(signal + eps / 5 > 0),
            50 + 9 * signal,
            noise,
            n % 3 == 0,
            1,
        )
        for n, (signal, eps, noise) in enumerate(rng.normal(size=(300, 3)).tolist())
    ]
    return materialize(make_df(spark, key_schema | value_schema, rows))


@pytest.fixture(scope="module")
def numbered(examples):
    return splits.number_rows_by_time(examples)


@pytest.mark.parametrize("family", FAMILIES, ids=lambda family: family.name)
def test_training_is_reproducible_without_test_set_leakage(
    spark, folder, examples, family
):
    corrupted_df = examples.withColumn(
        "target", F.expr("if(label_id < 280, target, 1 - target)")
    )
    corrupted_df = corrupted_df.withColumn(
        "noise", F.expr("if(label_id < 299, noise, 1e6)")
    ).repartition(5)
    run, rerun = run_concurrently(
        spark,
        lambda df: train(FeatureTable(df, FEATURES), family, folder),
        [examples, corrupted_df],
    )
    assert (run.test_counts["tp"] + run.test_counts["tn"]) / run.split.sizes[
        "test"
    ] >= 0.85
    scores = [
        collect_tuples(r.predictions.where("label_id < 299").drop("target"))
        for r in (run, rerun)
    ]
    assert scores[0] == scores[1]

    log = (
        read_log(spark, f"{folder}/log").where(F.col("run_id") == run.run_id).toPandas()
    )
    entry_counts = log.groupby("kind").size()
    assert json.loads(log.set_index("name").text["family"]) == family.name
    if isinstance(family, NeuralNet):
        assert (
            entry_counts["loss"],
            entry_counts["metric"],
            entry_counts["confusion"],
        ) == (8, 12, 8)
        assert run.losses[-1].val_loss < run.losses[0].val_loss
    else:
        assert entry_counts["fold_metric"] == len(family.settings) * 2 * 6
        assert (
            entry_counts["fold_std"],
            entry_counts["metric"],
            entry_counts["confusion"],
        ) == (6, 6, 4)
    if isinstance(family, RandomForest | BoostedTrees):
        importances = log[log.kind == "importance"].set_index("name").value
        assert (importances.idxmax(), importances["flat"]) == ("signal", 0)


@pytest.mark.parametrize("family", FAMILIES, ids=lambda family: family.name)
def test_reloaded_model_predictions_match_regardless_of_column_order(
    spark, folder, numbered, family
):
    if isinstance(family, NeuralNet):
        model = replace(family, epochs=1).fit(
            splits.train_val_test(numbered), FEATURES, print
        )
    else:
        model = family.fit(numbered, FEATURES, family.settings[-1])
    save_model(spark, model, folder)
    expected = model.predict(numbered.rows)
    actual = load_model(spark, folder).predict(
        numbered.rows.select(*numbered.rows.columns[::-1])
    )
    assert collect_tuples(actual, *expected.columns) == collect_tuples(expected)


@pytest.mark.parametrize("condition", ["label_id < 6", "target = 1"])
def test_training_rejects_too_few_or_single_class_labels(folder, examples, condition):
    with pytest.raises(InsufficientLabelsError):
        train(FeatureTable(examples.where(condition), FEATURES), LinearSvc(), folder)


@pytest.mark.parametrize("family", FAMILIES[:3], ids=lambda family: family.name)
def test_fold_trained_on_one_class_predicts_that_class(numbered, family):
    df = numbered.rows.where("row_pos < 6").withColumn(
        "target", F.expr("int(row_pos >= 2)")
    )
    folds = splits.time_series_folds(replace(numbered, rows=df, count=6), 2)
    first_fold_counts = {
        tuple(c[2:]) for c in family.cross_validate(folds, FEATURES) if c[1] == 0
    }
    assert first_fold_counts == {(0, 0, 2, 0)}


def signed_inputs(numbered):
    """Return standardized features plus an intercept column, negated for the negative class."""
    data = np.array(collect_tuples(numbered.rows, "target", *FEATURES), float)
    signs, values = 2 * data[:, 0] - 1, data[:, 1:]
    scaled = (values - values.mean(0)) / np.where(values.std(0) > 0, values.std(0), 1)
    return np.column_stack([scaled, np.ones(len(signs))]) * signs[:, None]


@pytest.mark.parametrize("c", [0.01, 100.0])
def test_squared_hinge_fit_minimizes_objective(numbered, c):
    model = minimize_squared_hinge(numbered, FEATURES, c)
    signed = signed_inputs(numbered)
    weights = np.array([*model.weights, model.intercept])
    slack = np.maximum(0, 1 - signed @ weights)
    objective = weights @ weights / 2 + c * slack @ slack
    gradient = weights - 2 * c * slack @ signed
    assert model.objective(numbered.rows, c) == pytest.approx(objective)
    assert gradient @ gradient / 2 <= 1e-8 * objective


def test_hinge_fit_has_small_duality_gap(numbered):
    model = LinearSvc().fit(numbered, FEATURES, {"c": 1.0, "loss": "hinge"})
    signed = signed_inputs(numbered)
    weights = np.array([*model.weights, model.intercept])
    slack = 1 - signed @ weights
    # Any dual multipliers in [0, c] give a lower bound on the optimal primal objective.
    multipliers = np.clip(slack / 0.0032, 0, 1)
    lower_bound = multipliers.sum() - ((multipliers @ signed) ** 2).sum() / 2
    assert weights @ weights / 2 + slack.clip(0).sum() == pytest.approx(
        lower_bound, rel=1e-3
    )


def test_event_weight_increases_positive_predictions_and_keeps_auc_high(numbered):
    def predict_holdout(event_weight):
        split = splits.train_val_test(numbered)
        model = replace(FAMILIES[-1], event_weight=event_weight).fit(
            split, FEATURES, print
        )
        return model.predict(split.rows.where("split != 'train'")).toPandas()

    unweighted = predict_holdout(1.0)
    weighted = predict_holdout(3.0)
    assert weighted.prediction.sum() > unweighted.prediction.sum()
    assert weighted.prediction[weighted.target == 1].mean() >= 0.95
    assert area_under_roc(weighted.logit, weighted.target) >= 0.95


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    architecture = NetworkArchitecture([3, 4, 4, 1])
    parameters = architecture.initial(rng)
    batch = np.column_stack([rng.normal(size=(9, 3)), rng.integers(0, 2, 9)])

    def evaluate(point):
        return architecture.loss_and_gradient(
            point, batch, 3.0, 0.2, np.random.default_rng(4)
        )

    deltas = 1e-6 * np.eye(len(parameters))
    numerical_grad = [
        (evaluate(parameters + d)[0] - evaluate(parameters - d)[0]) / 2e-6
        for d in deltas
    ]
    np.testing.assert_allclose(
        evaluate(parameters)[1] * len(batch), numerical_grad, atol=1e-6
    )


def test_network_fit_is_unaffected_by_executor_loss_after_each_epoch(spark, numbered):
    network = replace(FAMILIES[-1], epochs=3)
    split = splits.train_val_test(numbered)
    recovered_model = network.fit(
        split, FEATURES, on_epoch=lambda _: simulate_executor_loss(spark)
    )
    assert recovered_model == network.fit(split, FEATURES, print)


def test_tree_aggregation_combines_partial_sums(spark, monkeypatch, set_conf):
    monkeypatch.setattr(shards, "FAN_IN", 2)
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    with shards.sharded(spark.range(100).toDF("row_pos"), 5, ["row_pos"]) as sharded:
        total = sharded.total(lambda matrix: np.array([matrix.sum(), len(matrix) > 7]))
        assert total.tolist() == [4950, 0]
        assert sharded.total_by_shard(
            lambda _, shard: np.array([2**shard])
        ).tolist() == [31]


@pytest.mark.parametrize(
    "build",
    [
        lambda: value_range(1, 2, 2, "cubic"),
        lambda: SearchSettings(fold_type="grouped"),
        lambda: SearchSettings(metric="auc"),
        lambda: LinearSvc(scaling="minmax"),
        lambda: LinearSvc(losses=("log",)),
        lambda: NeuralNet(scaling="minmax"),
        lambda: NeuralNet(activation="tanh"),
        lambda: NeuralNet(hidden_layers=0),
    ],
)
def test_invalid_options_are_rejected(build):
    with pytest.raises(ValueError, match="must be"):
        build()


def test_value_range_includes_both_endpoints():
    assert value_range(1, 10, 3, "linear", int) == (1, 5, 10)
    assert value_range(0.001, 100, 6, "geometric") == LinearSvc().c


def test_tree_table_predictions_match_mllib_forest(spark, numbered):
    assembled_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        numbered.rows
    )
    mllib_model = RandomForest((4,), (7,)).grow(assembled_df)
    model = trees.ForestModel(
        FEATURES, (), 4, trees.build_tree_table(spark, mllib_model, FEATURES)
    )
    expected = mllib_model.transform(assembled_df).select(
        "label_id", vector_to_array("probability")[1]
    )
    actual = collect_tuples(model.predict(numbered.rows), "label_id", "probability")
    np.testing.assert_allclose(actual, collect_tuples(expected), atol=1e-12)


def test_forest_is_independent_of_sharding(numbered, monkeypatch):
    def fit_trees(num_shards):
        family = RandomForest((3,), (4,), SearchSettings(shards=num_shards))
        return family.fit_full(numbered, FEATURES).trees.orderBy("tree_id").collect()

    baseline = fit_trees(2)
    monkeypatch.setattr(bagging, "_BLOCK_ROWS", 17)
    assert fit_trees(5) == baseline
    assert len({tuple(tree.event_share) for tree in baseline}) == 4


def test_tree_without_bootstrap_matches_mllib_decision_tree(numbered, monkeypatch):
    monkeypatch.setattr(bagging, "_POISSON", np.array([0.0, 1.0]))
    features = ["signal", "noise"]
    params = {"max_depth": 3, "num_trees": 1}
    model = RandomForest((3,), (1,)).fit(numbered, features, params)
    assembled_df = VectorAssembler(inputCols=features, outputCol="features").transform(
        numbered.rows
    )
    tree = DecisionTreeClassifier(labelCol="target", maxDepth=3).fit(assembled_df)
    actual = collect_tuples(model.predict(numbered.rows), "label_id", "probability")
    expected = collect_tuples(
        tree.transform(assembled_df).select(
            "label_id", vector_to_array("probability")[1]
        )
    )
    np.testing.assert_allclose(actual, expected, atol=1e-12)
    assert model.importances == pytest.approx(tree.featureImportances.toArray())


def test_batched_scoring_of_truncated_forests_matches_manual_traversal(
    numbered, monkeypatch
):
    model = RandomForest((4,), (5,)).fit(
        numbered, FEATURES, {"max_depth": 4, "num_trees": 5}
    )
    tree_rows = model.trees.orderBy("tree_id").collect()

    def predict_probability(tree, row, depth):
        node = 0
        while depth and tree.left_child[node] >= 0:
            goes_left = row[tree.split_feature[node]] <= tree.threshold[node]
            node = (tree.left_child if goes_left else tree.right_child)[node]
            depth = depth - 1
        return tree.event_share[node]

    monkeypatch.setattr(forest, "MAX_BROADCAST_NODES", 62)
    ensembles = [F.expr("tree_id < 3"), F.expr("tree_id < 5")]
    scored_df = forest.with_probabilities(
        numbered.rows, model.trees, ensembles, 31, [1, 4]
    )
    for row in scored_df.collect():
        expected = [
            np.mean(
                [
                    predict_probability(tree, row, depth)
                    for tree in tree_rows[:num_trees]
                ]
            )
            for depth in (1, 4)
            for num_trees in (3, 5)
        ]
        assert row.probabilities == pytest.approx(expected)


def test_large_tree_is_truncated_within_one_minute(spark):
    def node_array_sql(split_value, leaf_value):
        return f"transform(sequence(0, {2**18 - 2}), n -> if(n < {2**17 - 1}, {split_value}, {leaf_value}))"

    tree_df = spark.range(1).selectExpr(
        "id AS tree_id",
        f"{node_array_sql(repr('signal'), 'NULL')} AS split_feature",
        f"{node_array_sql('double(n)', 'NULL')} AS threshold",
        f"{node_array_sql('2 * n + 1', -1)} AS left_child",
        f"{node_array_sql('2 * n + 2', -1)} AS right_child",
        f"{node_array_sql('0.5D', '1D')} AS event_share",
        f"{node_array_sql('1D', '0D')} AS gain",
    )
    timeout_timer = Timer(60, spark.sparkContext.cancelAllJobs)
    timeout_timer.start()
    try:
        truncated = trees.FullForest(FEATURES, tree_df).cut(17, 1)
    finally:
        timeout_timer.cancel()
    assert truncated.trees.collect() == tree_df.drop("gain").collect()


def test_truncated_forests_match_cross_validation_counts(numbered):
    family = RandomForest((1, 2, 6), (2, 9), SEARCH)
    folds = SEARCH.make_folds(numbered)
    cv_counts = {
        row[0]: row[2:] for row in family.cross_validate(folds, FEATURES) if row[1] == 0
    }
    full_forest = family.fit_full(
        replace(numbered, rows=folds.rows.where("fold = 1")), FEATURES
    )
    for config_id, params in enumerate(family.settings):
        scored_df = full_forest.cut(**params).predict(folds.rows.where("fold = 0"))
        assert metrics.confusion(scored_df, []).first() == cv_counts[config_id]


def test_feature_importances_use_only_retained_splits(spark, numbered):
    assembled_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        numbered.rows
    )
    mllib_model = RandomForest((4,), (7,)).grow(assembled_df)
    full_forest = trees.FullForest(
        FEATURES, trees.build_tree_table(spark, mllib_model, FEATURES)
    )
    assert full_forest.cut(4, 7).importances == pytest.approx(
        mllib_model.featureImportances.toArray()
    )
    stumps = full_forest.cut(1, 7)
    roots = [
        names[0]
        for (names,) in stumps.trees.select("split_feature").collect()
        if names[0]
    ]
    assert stumps.importances == pytest.approx(
        [roots.count(f) / len(roots) for f in FEATURES]
    )


def test_boosting_stops_early_only_when_validation_stops_improving(numbered):
    def count_fitted_trees(**overrides):
        family = BoostedTrees(
            num_trees=25, search=SearchSettings(shards=2), **overrides
        )
        return family.fit(numbered, FEATURES, {"max_depth": 1}).booster.getNumTrees

    assert (
        count_fitted_trees(learning_rate=0.01)
        == count_fitted_trees(learning_rate=1, validate_every=0)
        == 25
    )
    assert count_fitted_trees(learning_rate=1) < 25


def count_search_jobs(family, folds):
    sc = folds.rows.sparkSession.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        family.cross_validate(folds, FEATURES)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def test_boosting_search_shares_spark_jobs_across_depths(numbered):
    family = BoostedTrees((1, 2, 3, 4), num_trees=2, validate_every=0, search=SEARCH)
    folds = SEARCH.make_folds(numbered)
    baseline_jobs = count_search_jobs(replace(family, max_depths=(4,)), folds)
    assert 0 < count_search_jobs(family, folds) <= baseline_jobs + 2


def test_each_boosting_round_adds_one_job_per_level_and_fold(numbered):
    family = BoostedTrees((1, 2, 3), num_trees=1, validate_every=0, search=SEARCH)
    folds = SEARCH.make_folds(numbered)
    extra_jobs = count_search_jobs(
        replace(family, num_trees=4), folds
    ) - count_search_jobs(family, folds)
    assert extra_jobs == pytest.approx(3 * max(family.max_depths) * folds.count, abs=2)


@pytest.mark.parametrize(("depths", "validate_every"), [((1, 2, 3), 0), ((1, 2), 6)])
def test_jointly_trained_boosters_match_mllib(
    numbered, monkeypatch, depths, validate_every
):
    monkeypatch.setattr(boosting, "_CACHE_EVERY", 3)
    monkeypatch.setattr(boosting, "_RESTART_EVERY", 9)
    family = BoostedTrees(depths, 8, 0.3, validate_every, SearchSettings(shards=2))
    df = numbered.rows
    if validate_every:
        df = df.withColumn("validate", (F.col("row_pos") + 1) % validate_every == 0)
    scored_df = boosting.fit_boosted_trees(
        df, FEATURES, depths, 8, 0.3, 1, 2
    ).with_margins(df)
    for n, params in enumerate(family.settings):
        actual = scored_df.selectExpr(
            "label_id", f"1 / (1 + exp(-2 * margins[{n}])) AS probability"
        )
        expected = (
            family.fit(numbered, FEATURES, params).predict(df).select(*actual.columns)
        )
        np.testing.assert_allclose(
            collect_tuples(actual), collect_tuples(expected), atol=1e-6
        )


def test_boosting_is_unaffected_by_sharding_and_executor_loss(
    spark, numbered, monkeypatch, set_conf
):
    def fit_trees(num_shards):
        df = numbered.rows.withColumn("validate", F.col("row_pos") % 6 == 0)
        boosters = boosting.fit_boosted_trees(
            df, FEATURES, (1, 4), 2, 0.3, 1, num_shards
        )
        return [
            [tree.tolist() for tree in ensemble]
            for ensemble in boosters.ensembles.values()
        ]

    def add_level_with_executor_loss(*args):
        add_level(*args)
        simulate_executor_loss(spark)

    baseline = fit_trees(2)
    add_level = boosting._add_level
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    for name in ("FAN_IN", "_CACHE_EVERY", "_BLOCK_NODES"):
        monkeypatch.setattr(boosting, name, 3)
    monkeypatch.setattr(boosting, "_add_level", add_level_with_executor_loss)
    assert fit_trees(5) == baseline


def make_large_dataset(spark, features):
    """Return 20,000 rows whose target is determined by the sum of the features plus noise."""
    column_exprs = (
        f"pmod(xxhash64(id, '{name}'), 100) AS {name}" for name in (*features, "blur")
    )
    target_expr = (
        f"int({' + '.join(features)} + blur > {50 * len(features) + 50}) AS target"
    )
    return (
        spark.range(20_000)
        .selectExpr("id AS row_pos", *column_exprs)
        .selectExpr("*", target_expr)
    )


def test_large_shard_builds_histograms_for_feature_pairs(spark, monkeypatch):
    additions = spark.sparkContext.accumulator(0)
    original_totals = boosting._totals

    def totals_spy(*args):
        with patch.object(np, "add", wraps=np.add) as mock_add:
            totals = original_totals(*args)
        additions.add(sum(len(call.args[1]) for call in mock_add.at.call_args_list))
        return totals

    monkeypatch.setattr(boosting, "_totals", totals_spy)
    boosting.fit_boosted_trees(
        make_large_dataset(spark, FEATURES), FEATURES, (1,), 1, 0.3, 1, 2
    )
    # One pass builds the tree, and a second detects that training has finished.
    assert additions.value == 2 * 20_000 * (len(FEATURES) // 2)


@pytest.mark.parametrize("width", [1, 3, 4])
def test_feature_pairing_does_not_change_trees(spark, width):
    features = FEATURES[:width]
    df = make_large_dataset(spark, features).withColumn(
        "validate", F.col("row_pos") % 6 == 0
    )

    def fit_trees(num_shards):
        boosters = boosting.fit_boosted_trees(
            df, features, (1, 3), 2, 0.3, 1, num_shards
        )
        return [
            [tree.tolist() for tree in ensemble]
            for ensemble in boosters.ensembles.values()
        ]

    # Only the single-shard run has enough rows per shard to use feature pairing.
    assert fit_trees(1) == fit_trees(6)


def test_deep_booster_margins_match_manual_traversal(spark):
    df = make_large_dataset(spark, FEATURES)
    boosters = boosting.fit_boosted_trees(df, FEATURES, (4, 5, 8), 1, 0.3, 1, 2)

    def get_leaf_value(tree, row):
        node = 0
        while tree[node]["left_child"] != node:
            _, feature, split_bin, left_child, _ = tree[node]
            node = left_child + (
                row[FEATURES[feature]] > boosters.edges[feature, split_bin]
            )
        return tree[node]["value"]

    for row in boosters.with_margins(df.where("row_pos < 500")).collect():
        assert row.margins == [
            get_leaf_value(tree, row) for (tree,) in boosters.ensembles.values()
        ]


def test_search_selects_best_mean_score_and_prefers_simpler_model_on_ties(numbered):
    # Across two folds of ten rows, the four settings make 12, 16, 16 and 15 correct predictions.
    num_correct = [6, 6, 7, 9, 8, 8, 10, 5]
    cv_counts = [(*divmod(n, 2), tp, 10 - tp, 0, 0) for n, tp in enumerate(num_correct)]
    family = SimpleNamespace(
        settings=RandomForest((5, 2), (200, 100)).settings,
        search=SearchSettings(metric="accuracy"),
        cross_validate=lambda *_: cv_counts,
    )
    result = run_search(family, splits.time_series_folds(numbered, 2), FEATURES)
    assert result.best_setting == {"max_depth": 2, "num_trees": 200}
    assert result.best_score == pytest.approx(0.8)


def test_search_parallelism_uses_all_cores_by_default():
    fake_spark = SimpleNamespace(sparkContext=SimpleNamespace(defaultParallelism=4000))
    assert (
        SearchSettings().fits_at_once(fake_spark, 50),
        SearchSettings().shards_per_fit(fake_spark, 50),
    ) == (50, 80)
    assert (
        SearchSettings().shards_per_fit(fake_spark),
        SearchSettings(shards=3).shards_per_fit(fake_spark),
    ) == (4000, 3)


def test_classify_uses_latest_version_and_inclusive_left_threshold(spark):
    model_trees = [
        make_stump(1, "x", 2.0, 0.5, 0.6, version=10),
        make_leaf(2, 1.0, version=9),
    ]
    model_trees = make_df(
        spark,
        "model_trees",
        [*model_trees, make_leaf(3, 1.0, name="trial", version=12)],
    )
    df = make_df(spark, {"x": "double"}, [(None,), (2.0,), (2.5,)])
    predictions = collect_tuples(
        forest.classify(df, model_trees), "x", "model_version", "prediction"
    )
    assert predictions == [(None, 10, 1), (2.0, 10, 0), (2.5, 10, 1)]
    assert (
        collect_tuples(forest.classify(df, model_trees, "trial"), "probability")
        == [(1.0,)] * 3
    )
    assert forest.classify(df, model_trees, "absent").isEmpty()
    with pytest.raises(ValueError, match="'x'"):
        forest.classify(df.toDF("y"), model_trees)


def test_register_increments_version_and_preserves_existing_models(spark, folder):
    existing_trees = [
        make_leaf(7, 0.1, version=9),
        make_leaf(8, 0.2, name="trial", version=12),
    ]
    Registry(spark, folder).import_trees(make_df(spark, "model_trees", existing_trees))
    model = trees.ForestModel(
        ("b", "a"), (), 0, make_df(spark, "model_trees", [make_leaf(0, 0.9)])
    )
    assert Registry(spark, folder).register(model) == 10
    registry = Registry(spark, folder)
    assert collect_tuples(registry.trees(), "tree_id", "model_version") == [
        (7, 9),
        (8, 12),
        (9, 10),
    ]
    assert registry.features(10) == ["b", "a"]
