"""The feature table shared by training jobs, saved with a manifest of column roles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from burstlens.sources.csv import read_csv, write_csv
from burstlens.sources.files import Files


@dataclass(frozen=True)
class FeatureTable:
    """Labelled rows with ordered feature columns (``exog``) and a target column (``endog``)."""

    rows: DataFrame
    features: tuple[str, ...]
    target: str = "target"

    @property
    def keys(self) -> list[str]:
        return [
            name
            for name in self.rows.columns
            if name not in (self.target, *self.features)
        ]

    def save(self, path: str) -> None:
        """Write ``rows/`` as CSV and ``manifest.json`` beside it, replacing an earlier table."""
        roles = {
            **dict.fromkeys(self.keys, "key"),
            self.target: "endog",
            **dict.fromkeys(self.features, "exog"),
        }
        dtypes = dict(self.rows.dtypes)
        manifest = [
            {"position": position, "column": name, "role": role, "type": dtypes[name]}
            for position, (name, role) in enumerate(roles.items())
        ]
        write_csv(self.rows, f"{path}/rows")
        Files(self.rows.sparkSession).write_json(f"{path}/manifest.json", manifest)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureTable:
        """Load a saved table in manifest column order; missing columns raise ``ValueError``."""
        manifest = Files(spark).read_json(f"{path}/manifest.json")
        manifest.sort(key=lambda entry: entry["position"])
        dtypes = {entry["column"]: entry["type"] for entry in manifest}
        features = tuple(
            entry["column"] for entry in manifest if entry["role"] == "exog"
        )
        (target,) = (entry["column"] for entry in manifest if entry["role"] == "endog")
        df = read_csv(spark, f"{path}/rows", dtypes, required=dtypes)
        # Restore empty strings: CSV writes them the same as nulls, and keys are never null.
        return cls(df.selectExpr(*dtypes).fillna(""), features, target)

    def vectors(self) -> DataFrame:
        """Return the keys, target and a ``features`` array per row; booleans become 1 or 0."""
        feature_exprs = ", ".join(f"double({name})" for name in self.features)
        return self.rows.selectExpr(
            *self.keys, self.target, f"array({feature_exprs}) AS features"
        )
