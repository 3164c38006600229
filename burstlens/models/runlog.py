"""An append-only log of training run parameters and metrics."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstlens.models.metrics import METRICS
from burstlens.sources.files import Files
from burstlens.sources.schemas import Columns, to_ddl

# ``subject`` is the evaluated setting or model, ``step`` a fold or epoch, ``text`` a JSON value.
LOG_ENTRY_SCHEMA: Columns = {
    "run_id": "string",
    "kind": "string",
    "subject": "string",
    "split": "string",
    "step": "int",
    "name": "string",
    "value": "double",
    "text": "string",
}


class RunLog:
    """JSON Lines logger for a new run. Each append writes a new file, allowing concurrent runs."""

    def __init__(self, spark: SparkSession, log_dir: str, name: str) -> None:
        self.spark, self.folder = spark, log_dir
        self.run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{name}-{uuid.uuid4().hex[:8]}"

    def parameters(self, params: Mapping[str, Any]) -> None:
        """Log run parameters, serializing each value as JSON."""
        encoded = {
            name: json.dumps(value, default=list) for name, value in params.items()
        }
        self._append(
            "parameter",
            ({"name": name, "text": text} for name, text in encoded.items()),
        )

    def figures(
        self, kind: str, values: Mapping[str, float | None], **labels: str | int
    ) -> None:
        """Log named numeric values. ``labels`` can set their subject, split and step."""
        entries = (
            {"name": name, "value": value, **labels} for name, value in values.items()
        )
        self._append(kind, entries)

    def table(self, entries_df: DataFrame) -> None:
        """Append a DataFrame with ``kind`` and any other columns of :data:`LOG_ENTRY_SCHEMA`."""
        entries_df.withColumn("run_id", F.lit(self.run_id)).write.json(self._new_path())

    def _append(self, kind: str, entries: Iterable[Mapping[str, Any]]) -> None:
        metadata = {"run_id": self.run_id, "kind": kind}
        lines = "".join(json.dumps({**metadata, **entry}) + "\n" for entry in entries)
        Files(self.spark).write_text(f"{self._new_path()}.json", lines)

    def _new_path(self) -> str:
        return f"{self.folder}/{self.run_id}/{uuid.uuid4().hex}"


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read the log entries of all runs under ``log_dir``."""
    return spark.read.json(
        log_dir, schema=to_ddl(LOG_ENTRY_SCHEMA), recursiveFileLookup=True
    )


def compare_runs(log_df: DataFrame) -> DataFrame:
    """Return one row per run with its selected hyperparameters and test metrics."""
    is_test_metric = "kind = 'metric' AND split = 'test'"
    return log_df.groupBy("run_id").agg(
        F.expr("max(text) FILTER (WHERE name = 'chosen') AS chosen"),
        *(
            F.expr(
                f"max(value) FILTER (WHERE {is_test_metric} AND name = '{m}') AS {m}"
            )
            for m in METRICS
        ),
    )
