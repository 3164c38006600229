"""Tests for queries with no exact expected result: error bounds, invariants and holdout metrics."""

import math
import os
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from burstlens.models.linear import LinearSvc
from burstlens.models.runlog import read_log
from burstlens.models.trees import BoostedTrees, RandomForest
from burstlens.operators import sketches
from burstlens.operators.features import FEATURES
from burstlens.plans import activity_sql, features_sql, live_sql
from burstlens.session import run_concurrently, get_shared_dir
from tests.compare import area_under_roc, run_sql
from tests.rows import collect_tuples
from tests.test_exact_queries import QUERIES, get_reference_sql

QUERIES_WITHOUT_SQL = [name for name in QUERIES if not get_reference_sql(name)]


@pytest.fixture(scope="module")
def sample_dir():
    """Return the path of the only dataset with enough holdout labels to evaluate a model."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="module")
def tables(spark, sample_dir):
    """Run every query that has no reference SQL, using the full hyperparameter grids."""
    results = run_concurrently(
        spark, lambda name: QUERIES[name](spark, sample_dir), QUERIES_WITHOUT_SQL, 3
    )
    return dict(zip(QUERIES_WITHOUT_SQL, results))


@pytest.fixture
def result(tables):
    return lambda name: tables[name].toArrow().to_pandas()


@pytest.fixture
def exact(sample_dir):
    return lambda sql: run_sql(sample_dir, sql).to_pandas()


def accuracy(rows):
    return (rows.target == rows.prediction).mean()


def f1(rows):
    return (
        2
        * (rows.target & rows.prediction).sum()
        / (rows.target.sum() + rows.prediction.sum())
    )


def test_empty_input_returns_no_rows_with_same_schema(spark, tables, empty_dir):
    results = run_concurrently(
        spark, lambda name: QUERIES[name](spark, empty_dir), QUERIES_WITHOUT_SQL
    )
    for name, df in zip(QUERIES_WITHOUT_SQL, results):
        assert (df.dtypes, df.count()) == (tables[name].dtypes, 0), name


def test_approx_daily_reach_is_within_tolerance(result, exact):
    expected = exact(activity_sql.EXACT_DAILY_REACH).set_index("event_date")
    error = (
        (result("approx_daily_reach").set_index("event_date") - expected)
        .abs()
        .loc[expected.index]
    )
    assert (error.revisions == 0).all()
    assert (error <= (0.05 * expected).clip(lower=2)).all(axis=None)


def test_sketch_error_bounds_hold_at_high_cardinality(spark):
    def make_revisions(num_rows, num_partitions):
        title_expr = "CASE WHEN n % 3 = 0 THEN '' WHEN n % 300 = 1 THEN 'Warm' ELSE string(n) END"
        return spark.range(0, num_rows, 1, num_partitions).selectExpr(
            "id % 300000 AS n",
            "timestamp_seconds(n % 2 * 86400) AS event_timestamp",
            f"{title_expr} AS page_title",
            "string(NULL) AS event_user_text_historical",
        )

    columns = ("event_date", "day_pages", "month_pages", "month_editors")
    baseline = collect_tuples(
        sketches.estimate_daily_reach(make_revisions(300_000, 1)), *columns
    )
    assert baseline == collect_tuples(
        sketches.estimate_daily_reach(make_revisions(450_000, 7)), *columns
    )
    assert baseline[1][2:] == (pytest.approx(199_002, rel=0.05), 0)
    assert collect_tuples(
        sketches.find_heavy_hitter_pages(make_revisions(300_000, 5))
    ) == [
        ("", pytest.approx(100_000, abs=300), 300_000),
        ("Warm", pytest.approx(1000, abs=300), 300_000),
    ]


def test_finds_all_heavy_hitter_pages(result, exact):
    totals = exact(activity_sql.EXACT_PAGE_TOTALS).set_index("page_title").revisions
    actual = result("approx_heavy_pages").set_index("page_title")
    error_bound = totals.sum() / 1000
    assert set(totals[totals > 2 * error_bound].index) <= set(actual.index)
    assert (totals[actual.index] >= error_bound).all() and (
        actual.total_revisions == totals.sum()
    ).all()
    assert (
        (actual.estimated_revisions - totals[actual.index]).abs() <= error_bound
    ).all()


def test_quartile_rank_error_is_within_one_percent(result, exact):
    bursts = exact(features_sql.BURST_FEATURES)
    actual = result("approx_feature_quartiles")
    assert sorted(actual.feature) == sorted(FEATURES)
    for row in actual.itertuples():
        values = np.sort(bursts[row.feature].astype(float))
        n = len(bursts)
        assert (row.row_count, row.min_value, row.max_value) == pytest.approx(
            (n, *values[[0, -1]])
        )
        for quantile, estimate in zip((0.25, 0.5, 0.75), (row.q1, row.q2, row.q3)):
            low, high = values[
                [
                    math.floor((quantile - 0.01) * n) - 1,
                    math.ceil((quantile + 0.01) * n),
                ]
            ]
            assert low - 1e-9 <= estimate <= high + 1e-9


def test_kfold_assignment_splits_training_rows_evenly(result, exact):
    folds = result("kfold_assignment")
    train = exact(features_sql.HOLDOUT_SPLIT).query("split == 'train'")
    assert sorted(folds.label_id) == sorted(train.label_id)
    assert np.bincount(folds.fold).tolist() == [
        len(range(k, len(train), 5)) for k in range(5)
    ]


@pytest.mark.parametrize(
    ("family", "score", "boundary", "measure"),
    [
        (RandomForest(), "probability", 0.5, accuracy),
        (BoostedTrees(), "probability", 0.5, f1),
        (LinearSvc(), "margin", 0, f1),
    ],
    ids=["forest", "boosted", "linear"],
)
def test_tuned_models_meet_minimum_holdout_score(
    result, exact, family, score, boundary, measure
):
    rows = result(f"train_{family.name}")
    test = exact(features_sql.HOLDOUT_SPLIT).query("split == 'test'")
    assert sorted(zip(rows.label_id, rows.target)) == sorted(
        zip(test.label_id, test.target)
    )
    assert (rows.prediction == (rows[score] > boundary)).all()
    assert measure(rows) >= 0.8


@pytest.mark.parametrize(
    ("family", "grid"),
    [(RandomForest(), 50), (BoostedTrees(), 10), (LinearSvc(), 6)],
    ids=["forest", "boosted", "linear"],
)
def test_search_selects_simplest_model_with_best_logged_mean_score(
    spark, result, family, grid
):
    metric = family.search.metric
    param_names = [name for name in family.settings[0] if name != "loss"]
    (selected,) = (
        result(f"train_{family.name}")[[*param_names, f"cv_{metric}"]]
        .drop_duplicates()
        .values
    )
    log_dirs = Path(get_shared_dir(spark).removeprefix("file:")).glob("training-*/log")
    logs = pd.concat(read_log(spark, str(log_dir)).toPandas() for log_dir in log_dirs)
    fold_metrics = logs.query("kind == 'fold_metric' and name == @metric").astype(
        {"subject": int}
    )
    best_per_run = []
    for _, run in fold_metrics.groupby("run_id"):
        if len(run) == 5 * grid:
            means = run.groupby("subject").value.mean().round(9)
            tied = (family.settings[n] for n in means.index[means == means.max()])
            best_per_run.append(
                [
                    *min([params[name] for name in param_names] for params in tied),
                    means.max(),
                ]
            )
    assert pytest.approx(list(selected)) in best_per_run


def test_network_meets_minimum_auc_and_validation_loss_decreases(result, exact):
    rows = result("train_neural_net")
    split = exact(features_sql.TRAIN_VAL_TEST_SPLIT)
    holdout = split.query("split != 'train'")
    sizes = split.split.value_counts()
    assert sorted(zip(rows.label_id, rows.split)) == sorted(
        zip(holdout.label_id, holdout.split)
    )
    test = rows.query("split == 'test'")
    assert len(test) >= 150 and area_under_roc(test.logit, test.target) >= 0.8
    curve = result("neural_net_loss_curve").set_index("epoch")
    assert sorted(curve.index) == list(range(10))
    assert set(zip(curve.train_rows, curve.val_rows)) == {
        (sizes["train"], sizes["val"])
    }
    assert 0 < curve.val_loss[9] < curve.val_loss[0]


def test_rebuild_matches_standalone_training(result):
    summary = result("rebuild_all_models")
    assert len(summary) == 4
    for row in summary.itertuples():
        standalone = result(f"train_{row.model_family}")
        standalone = (
            standalone.query("split == 'test'") if "split" in standalone else standalone
        )
        assert (row.test_rows, row.test_events) == (
            len(standalone),
            standalone.target.sum(),
        )
        assert (row.tp + row.fp, row.f1) == (
            standalone.prediction.sum(),
            pytest.approx(f1(standalone)),
        )


def test_importances_are_ranked_normalized_and_favor_editor_over_site_features(result):
    for _, family in result("tree_feature_importances").groupby("model_family"):
        ordered = family.sort_values(["importance", "feature"], ascending=[False, True])
        assert ordered.importance_rank.tolist() == list(range(1, 34))
        assert (
            ordered.importance.sum() == pytest.approx(1)
            and ordered.importance.min() >= 0
        )
        importances = family.set_index("feature").importance
        editor_features = ["user_count_cur", "user_ent_cur", "max_user_edits_cur"]
        assert (
            importances[editor_features].sum() > importances[list(FEATURES[:3])].sum()
        )


def test_grid_search_flags_config_with_best_f1(result):
    table = result("time_series_grid_search")
    scores = table.query("metric == 'f1'").set_index("config_id").sort_index()
    assert scores.c.tolist() == [0.001, 0.01, 0.1, 1, 10, 100] and len(table) == 36
    assert table[table.is_best].config_id.tolist() == [scores.cv_mean.idxmax()] * 6
    assert scores.cv_mean.max() >= 0.78


def test_hinge_and_squared_hinge_have_similar_f1(result):
    scores = result("linear_svc_loss_search").query("metric == 'f1'")
    table = scores.pivot(index="c", columns="loss", values="cv_mean")
    assert table.shape == (6, 2) and table.min(axis=None) >= 0.8
    assert 0 < (table.hinge - table.squared_hinge).abs().max() < 0.05


def test_coefficients_minimize_objective_on_standardized_features(result, exact):
    terms = result("linear_svc_coefficients").set_index("term")
    train = exact(features_sql.STANDARD_SCALE_FEATURES).query("split == 'train'")
    signed = train.assign(intercept=1)[terms.index].mul(2 * train.target - 1, axis=0)
    weights = terms.coefficient
    slack = (1 - signed @ weights).clip(lower=0)
    objective = weights @ weights / 2 + slack @ slack
    gradient = weights - 2 * slack @ signed
    assert terms.objective.tolist() == pytest.approx([objective] * 34)
    assert gradient @ gradient / 2 <= 1e-6 * objective


def test_retrained_forest_mostly_agrees_with_served_model(result, exact):
    rows = result("retrain_register_and_classify").set_index("page_title").sort_index()
    served = exact(live_sql.CLASSIFY_AND_PUBLISH).set_index("page_title").sort_index()
    assert set(rows.model_version) == {11}
    assert (rows.prediction == served.prediction).mean() >= 0.7


def test_published_items_are_scored_by_tuned_forest(result, exact):
    rows = result("search_register_and_publish").set_index("page_title").sort_index()
    served = exact(live_sql.CLASSIFY_AND_PUBLISH).set_index("page_title").sort_index()
    search_cols = ["max_depth", "num_trees", "cv_accuracy"]
    assert (
        rows[search_cols] == result("train_random_forest")[search_cols].iloc[0]
    ).all(axis=None)
    assert set(rows.model_version) == {11} and rows.url.equals(served.url)
    assert (rows.prediction == (rows.probability > 0.5)).all()
    assert (rows.prediction == served.prediction).mean() >= 0.7
