"""Aggregates that Spark lacks, built from sums to allow partial aggregation before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def double(value: float) -> str:
    """Format ``value`` as a SQL double literal without losing precision."""
    return f"({float(value)!r}D)"


def entropy(count_col: str) -> Column:
    """Compute the Shannon entropy, in nats, of a group's distribution of positive counts.

    Uses ``ln N - sum(c ln c) / N`` to avoid a second pass for the total. The result is clamped
    to its mathematical bounds, so a single count gives exactly 0.
    """
    entropy_sql = f"ln(sum({count_col})) - {_deterministic_sum(f'{count_col} * ln({count_col})')} / sum({count_col})"
    return F.expr(f"greatest(0D, least(ln(count({count_col})), {entropy_sql}))")


def _deterministic_sum(value: str) -> str:
    """Build SQL for a floating-point sum whose result is independent of partitioning.

    Each term is split into a coarse and a fine part, each rounded to a fixed binary scale, so both
    sums are exact for millions of terms. Identical groups therefore get identical features, which
    keeps fitted trees reproducible across runs.
    """
    coarse_scale = double(2**12)
    fine_scale = double(2**44)
    coarse = f"rint(({value}) * {coarse_scale}) / {coarse_scale}"
    fine = f"rint((({value}) - {coarse}) * {fine_scale}) / {fine_scale}"
    return f"(sum({coarse}) + sum({fine}))"
