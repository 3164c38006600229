"""Deploy a tuned random forest and measure training-serving skew."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstlens.config import Period
from burstlens.jobs import live, training
from burstlens.jobs.features import write_feature_table
from burstlens.models import forest
from burstlens.models.store import Registry
from burstlens.models.trees import RandomForest
from burstlens.operators import features
from burstlens.operators.keyed import union_all
from burstlens.operators.revisions import (
    PAGE_HOUR,
    filter_article_events,
    simulate_feed_revisions,
    filter_titled_in_period,
)
from burstlens.session import materialize
from burstlens.settings import Settings
from burstlens.sources.landing import LandingZone


def search_and_publish(
    revisions: DataFrame,
    label_sheet: DataFrame,
    period: Period,
    registry: Registry,
    landing_zone: LandingZone,
    summaries: DataFrame,
    as_of: datetime,
    folder: str,
    settings: Settings = Settings(),
) -> tuple[training.TrainingRun, DataFrame]:
    """Tune and register a random forest, run live scoring, and return the training run and items.

    The feature table, model, run log and ``items.json`` are written to ``folder``. Raises
    ``InsufficientLabelsError`` without registering or publishing if there are too few labels.
    """
    feature_table = write_feature_table(
        revisions, label_sheet, period, f"{folder}/features", settings.features
    )
    run = training.train(feature_table, settings.family(RandomForest.name), folder)
    registry.register(run.model)
    items_path = f"{folder}/items.json"
    return run, live.classify_and_publish(
        landing_zone, registry.trees(), summaries, as_of, items_path, settings
    )


def compute_serving_skew(
    history: DataFrame,
    period: Period,
    trees: DataFrame,
    settings: Settings = Settings(),
) -> DataFrame:
    """Compare each burst's offline features and prediction with those of a simulated live run.

    A live run excludes bots, keeps test pages, detects reverts by tag and only reads the lookback
    window. The ``live_`` columns are null unless the burst is also detected live (``still_hot``).
    """
    dump_revisions = filter_titled_in_period(filter_article_events(history), period)
    feed_revisions = filter_titled_in_period(simulate_feed_revisions(history), period)
    offline_features = features.compute_burst_features(
        dump_revisions, period, settings.rule, settings.features
    )
    offline_features = materialize(offline_features)
    live_features = features.compute_lookback_features(
        feed_revisions,
        offline_features.select(*PAGE_HOUR),
        period,
        settings.lookback,
        settings.features,
    ).filter(settings.rule.holds("rev_cnt_cur", "user_count_cur"))
    predictions = forest.classify(
        union_all([offline_features, live_features.withColumn("is_live", F.lit(True))]),
        trees,
    )

    features_sql = ", ".join(f"double({name})" for name in features.FEATURES)
    result_sql = f"struct(probability, prediction, array({features_sql}) AS features)"
    source_filters = {"dump": "is_live IS NULL", "live": "is_live"}
    return (
        predictions.groupBy(*PAGE_HOUR)
        .agg(
            *(
                F.expr(f"max(if({condition}, {result_sql}, NULL)) AS {source}")
                for source, condition in source_filters.items()
            )
        )
        .selectExpr(
            *PAGE_HOUR,
            "dump.probability",
            "dump.prediction",
            "dump.features AS dump_values",
            "live IS NOT NULL AS still_hot",
            "live.features AS live_values",
            "live.probability AS live_probability",
            "live.prediction AS live_prediction",
        )
    )
