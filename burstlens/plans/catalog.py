"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from burstlens.plans import (
    activity,
    dumps,
    evaluation,
    features,
    feeds,
    labeling,
    live,
    panels,
    streams,
    training,
)

_QUERY_MODULES = (
    dumps,
    labeling,
    activity,
    panels,
    features,
    training,
    evaluation,
    feeds,
    live,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }
