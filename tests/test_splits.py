"""Tests for row numbering, dataset splits, cross-validation folds, feature scaling and metrics."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from burstlens.models import metrics, scaling, splits
from burstlens.operators.ordering import (
    NumberedRows,
    compute_exact_quantiles,
    number_rows,
)
from tests.rows import make_df, collect_tuples


def make_numbered_rows(spark, count):
    key_exprs = (
        "timestamp_seconds(id) AS event_timestamp",
        "'Page' AS page_title",
        "id AS label_id",
    )
    return NumberedRows(
        spark.range(count).selectExpr(*key_exprs, "id AS row_pos"), count
    )


@pytest.fixture
def many_partitions(set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_row_numbers_are_contiguous_across_partitions(spark, many_partitions):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, pmod(hash(id), 50)) AS hour", "id"
    )
    result = number_rows(df, ["hour", "id"])
    assert result.count == 3000
    assert [position for *_, position in collect_tuples(result.rows)] == list(
        range(3000)
    )


def test_quantiles_match_numpy_with_ties_and_small_groups(spark, many_partitions):
    rng = np.random.default_rng(1)
    probabilities = [0, 0.25, 0.5, 0.75, 1]
    groups = [[4.0], [1.0, 2.0], np.maximum(rng.normal(size=502), 0).tolist()]
    records = [
        (g, n, value)
        for g, values in enumerate(groups)
        for n, value in enumerate(values)
    ]
    df = make_df(
        spark, {"g": "int", "n": "int", "x": "double"}, [*records, (0, 1, None)]
    )
    actual = collect_tuples(
        compute_exact_quantiles(df.repartition(3), ["g"], "x", "n", probabilities)
    )
    for (_, quantiles), values in zip(actual, groups, strict=True):
        assert quantiles == pytest.approx(np.quantile(values, probabilities), abs=1e-12)


@pytest.mark.parametrize(
    ("count", "sizes"), [(100, (69, 20, 11)), (10, (6, 2, 2)), (1, (0, 0, 1))]
)
def test_train_val_test_rounds_holdout_sizes_up(spark, count, sizes):
    split = splits.train_val_test(make_numbered_rows(spark, count))
    split_names = [
        name for name, size in zip(("train", "val", "test"), sizes) for _ in range(size)
    ]
    assert collect_tuples(split.rows, "row_pos", "split") == list(
        enumerate(split_names)
    )


def test_split_fractions_must_leave_training_rows(spark):
    assert splits.holdout(make_numbered_rows(spark, 11)).sizes == {
        "train": 8,
        "test": 3,
    }
    with pytest.raises(ValueError, match="shares"):
        splits.train_val_test(make_numbered_rows(spark, 11), 0.5, 0.5)


def test_shuffled_split_samples_test_rows_across_the_time_range(spark):
    split = splits.holdout(
        splits.number_rows_by_hash(make_numbered_rows(spark, 500).rows, seed=1)
    )
    assert 30 <= split.part("test").filter("label_id < 250").count() <= 70


def test_shuffled_folds_are_evenly_sized_deterministic_and_time_independent(
    spark, many_partitions
):
    def assign_folds(df, seed):
        return collect_tuples(
            splits.shuffled_folds(NumberedRows(df, 503), 5, seed).rows,
            "label_id",
            "fold",
        )

    df = make_numbered_rows(spark, 503).rows
    assignments = assign_folds(df, 4829)
    assert Counter(fold for _, fold in assignments) == {
        0: 101,
        1: 101,
        2: 101,
        3: 100,
        4: 100,
    }
    assert all(
        30 <= count <= 70
        for count in Counter(fold for _, fold in assignments[:251]).values()
    )
    assert (
        assignments
        == assign_folds(df.orderBy(F.desc("label_id")).repartition(3), 4829)
        != assign_folds(df, 1)
    )


def test_expanding_window_folds_train_only_on_earlier_rows(spark):
    roles_df = splits.time_series_folds(make_numbered_rows(spark, 7), 2).roles()
    first_fold = ["train"] * 3 + ["test"] * 2
    second_fold = ["train"] * 5 + ["test"] * 2
    assert [
        role for *_, role in collect_tuples(roles_df, "fold", "row_pos", "fold_role")
    ] == first_fold + second_fold
    assert splits.time_series_folds(make_numbered_rows(spark, 5), 5).roles().isEmpty()


def test_undefined_logarithms_become_zero(spark):
    df = make_df(
        spark,
        {"n": "int", "roll_count_kurt": "double"},
        enumerate([-3, -1, None, -0.5]),
    )
    actual = [
        value for _, value in collect_tuples(scaling.compress(df, ["roll_count_kurt"]))
    ]
    assert actual == pytest.approx([0, 0, 0, -0.693147], abs=1e-6)


@pytest.mark.parametrize(
    ("kind", "centre", "spread"), [("standard", 4, 12.5**0.5), ("robust", 2.5, 3)]
)
def test_scalers_centre_constant_features_without_rescaling(
    spark, kind, centre, spread
):
    schema = {"row_pos": "int", "x": "double", "flat": "double"}
    df = make_df(spark, schema, [(n, x, 0.1) for n, x in enumerate([1, 2, 3, 10])])
    scaler = scaling.fit_scaler(df, ["x", "flat"], kind)
    assert scaler.centres == pytest.approx({"x": centre, "flat": 0.1})
    assert scaler.spreads == pytest.approx({"x": spread, "flat": 1})


def test_metrics_match_known_counts_and_handle_zero_denominators(spark):
    pairs = [(1, 1)] * 3 + [(0, 1)] + [(1, 0)] * 2 + [(0, 0)] * 4
    predictions = [("mixed", *pair) for pair in pairs] + [("missed", 1, 0)]
    df = make_df(
        spark, {"model": "string", "target": "int", "prediction": "int"}, predictions
    )
    assert collect_tuples(metrics.with_metrics(metrics.confusion(df, ["model"]))) == [
        ("missed", 0, 0, 1, 0, 0, 0, None, 0, 0, 0),
        ("mixed", 3, 1, 2, 4, 0.75, 0.6, 0.2, 0.6, 2 / 3, 0.7),
    ]


def test_best_per_metric_minimizes_fpr_and_breaks_ties_by_lowest_id(spark):
    means = [0.1, 0.9, 0.9 + 1e-12, None]
    summary = [
        (metric, n, mean) for metric in ("f1", "fpr") for n, mean in enumerate(means)
    ]
    summary_df = make_df(
        spark, {"metric": "string", "id": "int", "fold_mean": "double"}, summary
    )
    best_df = metrics.best_per_metric(summary_df, ["id"])
    assert collect_tuples(best_df, "metric", "id", "tied") == [
        ("f1", 1, 2),
        ("fpr", 0, 1),
    ]
