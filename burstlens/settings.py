"""Settings shared by all jobs, with defaults in code and overrides in a TOML file."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields, is_dataclass, replace
from datetime import timedelta
from pathlib import Path
from typing import Any

import pandas as pd

from burstlens.config import (
    ARTICLE_NAMESPACE,
    DOMAIN,
    LOOKBACK,
    BurstRule,
    FeatureSettings,
)
from burstlens.functions.time import HOUR
from burstlens.models.linear import LinearSvc
from burstlens.models.network import NeuralNet
from burstlens.models.search import ModelFamily, value_range
from burstlens.models.trees import BoostedTrees, RandomForest


@dataclass(frozen=True)
class Settings:
    """Settings for the wiki, label sheet bins, live lookback, burst rule, features and models."""

    domain: str = DOMAIN
    namespace: int = ARTICLE_NAMESPACE
    width: timedelta = HOUR
    lookback: timedelta = LOOKBACK
    rule: BurstRule = BurstRule()
    features: FeatureSettings = FeatureSettings()
    families: Sequence[ModelFamily | NeuralNet] = (
        RandomForest(),
        BoostedTrees(),
        LinearSvc(),
        NeuralNet(),
    )

    @classmethod
    def load(cls, path: str) -> Settings:
        """Read a file like ``settings.example.toml``; a misspelt name is a ``ValueError``."""
        overrides = tomllib.loads(Path(path).read_text())
        defaults = cls()
        families = tuple(
            _coerce_override(family, overrides.pop(family.name, {}))
            for family in defaults.families
        )
        return _coerce_override(replace(defaults, families=families), overrides)

    def family(self, name: str) -> ModelFamily | NeuralNet:
        return {family.name: family for family in self.families}[name]


def duration(text: str) -> timedelta:
    """Parse a duration such as ``15min``, ``7h`` or ``1 day``."""
    return pd.Timedelta(text).to_pytimedelta()


def _coerce_override(default: Any, value: Any) -> Any:
    """Coerce a TOML value to the type of the default it overrides."""
    if is_dataclass(default):
        if unknown_keys := sorted(
            set(value) - {field.name for field in fields(default)}
        ):
            raise ValueError(f"{type(default).__name__} has no settings {unknown_keys}")
        return replace(
            default,
            **{k: _coerce_override(getattr(default, k), v) for k, v in value.items()},
        )
    if isinstance(default, timedelta):
        return duration(value)
    if isinstance(default, tuple):
        is_range = isinstance(value, Mapping)
        return value_range(**value, kind=type(default[0])) if is_range else tuple(value)
    return value
