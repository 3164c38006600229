"""Model persistence: one directory per fitted classifier, and a registry of forests for serving."""

from __future__ import annotations

from dataclasses import asdict, fields
from datetime import UTC, datetime

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstlens.functions.time import instant
from burstlens.models.forest import SERVED_MODEL
from burstlens.models.linear import LinearModel
from burstlens.models.network import NetworkModel
from burstlens.models.scaling import Scaler
from burstlens.models.search import Classifier
from burstlens.models.trees import BoostedModel, ForestModel
from burstlens.sources.files import Files
from burstlens.sources.schemas import MODEL_TREES, TREE_NODES, to_ddl
from burstlens.sources.versioned import VersionedTable

_MODEL_CLASSES = {
    cls.family: cls for cls in (ForestModel, BoostedModel, LinearModel, NetworkModel)
}


def save_model(spark: SparkSession, model: Classifier, path: str) -> None:
    """Save a model to a new directory.

    ``model.json`` is written last, so a partially saved model cannot be loaded.
    """
    model_dict = {field.name: getattr(model, field.name) for field in fields(model)}
    match model:
        case ForestModel():
            model_dict.pop("trees").write.parquet(f"{path}/trees")
        case BoostedModel():
            model_dict.pop("booster").write().session(spark).save(f"{path}/booster")
        case _:
            model_dict = asdict(model)
    Files(spark).write_json(
        f"{path}/model.json", {"family": model.family, **model_dict}, replace=False
    )


def load_model(spark: SparkSession, path: str) -> Classifier:
    """Load a model of any family, including its ordered features and scaler, if any."""
    model_dict = Files(spark).read_json(f"{path}/model.json")
    model_class = _MODEL_CLASSES[model_dict.pop("family")]
    if model_class is ForestModel:
        schema = to_ddl({"tree_id": "bigint", **TREE_NODES})
        model_dict["trees"] = spark.read.schema(schema).parquet(f"{path}/trees")
    elif model_class is BoostedModel:
        model_dict["booster"] = (
            GBTClassificationModel.read().session(spark).load(f"{path}/booster")
        )
    else:
        model_dict["scaling"] = Scaler(**model_dict["scaling"])
    return model_class(**model_dict)


class Registry:
    """Versioned registry of named forests. Versions are committed atomically and are immutable.

    Supports one writer at a time and any number of readers.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = path
        self._table = VersionedTable(spark, path, MODEL_TREES, F.col("model_name"))

    def trees(self) -> DataFrame:
        """Return the trees of all registered versions."""
        self._table.refresh()
        return self._table.read()

    def import_trees(self, trees_df: DataFrame) -> None:
        """Initialize an empty registry from a table of stored trees."""
        if self._table.partitions:
            raise ValueError(f"{self.folder} already holds models")
        self._table.commit(trees_df)

    def register(self, model: ForestModel, name: str = SERVED_MODEL) -> int:
        """Register a forest and its ordered features under ``name`` and return the new version."""
        matching_version = F.when(F.col("model_name") == name, F.col("model_version"))
        max_version, max_tree_id = (
            self.trees().agg(F.max(matching_version), F.max("tree_id")).first()
        )
        version = (max_version or 0) + 1
        registry_cols = {
            "tree_id": F.col("tree_id") + (max_tree_id or 0) + 1,
            "model_name": F.lit(name),
            "model_version": F.lit(version),
            "registered_at": instant(datetime.now(UTC)),
        }
        metadata = {f"features:{name}:{version}": list(model.features)}
        self._table.commit(model.trees.withColumns(registry_cols), notes=metadata)
        return version

    def features(self, version: int, name: str = SERVED_MODEL) -> list[str] | None:
        """Return the ordered features a version was trained on, or None for imported versions."""
        return self._table.notes.get(f"features:{name}:{version}")
