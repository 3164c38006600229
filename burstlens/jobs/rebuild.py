"""End-to-end offline pipeline, from revisions and label sheets to one model per family."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstlens.config import Period
from burstlens.jobs import training
from burstlens.jobs.features import write_feature_table
from burstlens.jobs.labeling import write_worklist
from burstlens.models import metrics
from burstlens.models.network import NeuralNet
from burstlens.models.search import ModelFamily
from burstlens.models.store import Registry, load_model
from burstlens.models.trees import RandomForest
from burstlens.operators.revisions import REVISION_COLUMNS
from burstlens.session import run_concurrently, create_literal_df
from burstlens.settings import Settings
from burstlens.sources.feature_table import FeatureTable
from burstlens.sources.files import Files

logger = logging.getLogger(__name__)

_OUTCOME = {
    "model_family": "string",
    **dict.fromkeys(
        ("train_rows", "test_rows", "test_events", *metrics.CONFUSION_CELLS), "bigint"
    ),
}


def rebuild(
    revisions: DataFrame,
    previous_sheet: DataFrame,
    sheet: DataFrame,
    period: Period,
    folder: str,
    settings: Settings = Settings(),
    revisions_version: str | None = None,
    registry: Registry | None = None,
) -> DataFrame:
    """Write the counts, next label sheet, feature table and models, then compare the models.

    A rerun in the same ``folder`` skips stages that already completed with the same inputs and
    parameters. Inputs are identified by a fingerprint of their rows. Passing ``revisions_version``,
    such as the dump date, replaces the revisions fingerprint and avoids a scan. The result has one
    row of test metrics per family that had enough labels to train on. If a ``registry`` is given,
    a newly trained random forest is registered as its next version.
    """
    spark = revisions.sparkSession
    run_stage = partial(_run_stage_if_needed, Files(spark), f"{folder}/stages")
    revisions_key = revisions_version or _compute_fingerprint(
        revisions.selectExpr(*REVISION_COLUMNS)
    )
    count_params = (settings.width, settings.rule, settings.domain)
    feature_inputs = (
        revisions_key,
        _compute_fingerprint(sheet),
        period,
        settings.features,
    )

    def build_worklist() -> None:
        write_worklist(
            revisions,
            previous_sheet,
            f"{folder}/sheet",
            f"{folder}/counts",
            *count_params,
        )

    def build_features() -> None:
        write_feature_table(
            revisions, sheet, period, f"{folder}/features", settings.features
        )

    def run_training_stage(family: ModelFamily | NeuralNet) -> dict | None:
        return run_stage(
            family.name,
            (feature_inputs, family),
            partial(_train, spark, family, folder),
        )

    run_stage(
        "worklist",
        (revisions_key, _compute_fingerprint(previous_sheet), count_params),
        build_worklist,
    )
    run_stage("features", feature_inputs, build_features)
    results = list(
        filter(None, run_concurrently(spark, run_training_stage, settings.families))
    )
    for result in results:
        if registry and result["model_family"] == RandomForest.name:
            model_folder = result["model_folder"]
            register_model = partial(registry.register, load_model(spark, model_folder))
            run_stage("register", (model_folder, registry.folder), register_model)
    rows = [[result[name] for name in _OUTCOME] for result in results]
    return metrics.with_metrics(
        create_literal_df(spark, _OUTCOME, rows), ["f1", "accuracy"]
    )


def _train(
    spark: SparkSession, family: ModelFamily | NeuralNet, folder: str
) -> dict | None:
    try:
        run = training.train(
            FeatureTable.load(spark, f"{folder}/features"), family, folder
        )
    except training.InsufficientLabelsError as error:
        logger.warning("no %s model: %s", family.name, error)
        return None
    return {
        "model_family": family.name,
        "model_folder": run.model_folder,
        "train_rows": run.split.sizes["train"],
        "test_rows": run.split.sizes["test"],
        "test_events": run.test_counts["tp"] + run.test_counts["fn"],
        **run.test_counts,
    }


def _run_stage_if_needed(
    files: Files, folder: str, name: str, inputs: tuple, work: Callable[[], Any]
) -> Any:
    """Return the cached result if the completion marker matches ``inputs``, else run ``work``."""
    marker_path = f"{folder}/{name}.json"
    fingerprint = hashlib.sha256(repr(inputs).encode()).hexdigest()
    if files.exists(marker_path):
        if (marker := files.read_json(marker_path)).get("inputs") == fingerprint:
            logger.info("stage %s is up to date", name)
            return marker["result"]
        # Invalidate the marker before overwriting the outputs so a failed run cannot look complete.
        files.write_json(marker_path, {})
    result = work()
    files.write_json(marker_path, {"inputs": fingerprint, "result": result})
    return result


def _compute_fingerprint(rows: DataFrame) -> tuple:
    """Return the row count and sum of row hashes, both independent of row order and file layout."""
    hash_args = ", ".join(
        f"`{name}` IS NULL, `{name}`" for name in sorted(rows.columns)
    )
    hash_sum = F.expr(f"sum(CAST(xxhash64({hash_args}) AS decimal(28)))")
    return tuple(rows.agg(F.count("*"), hash_sum).first())
