"""Row numbers and exact quantiles from a distributed sort, avoiding a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstlens.functions.stats import double
from burstlens.session import materialize

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class NumberedRows:
    """A DataFrame with row numbers from 0 to ``count - 1``."""

    rows: DataFrame
    count: int


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], position_col: str = "row_pos"
) -> NumberedRows:
    """Assign global row numbers by ``order_by``, which must have no ties.

    Rows are range-partitioned, numbered within each partition and materialized so that task retries
    cannot change the partition boundaries. Only partition sizes are collected, to compute offsets.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("stamp", F.monotonically_increasing_id())
    )
    partition_id_sql = f"int(shiftright(stamp, {_ROW_BITS}))"
    partition_sizes = dict(
        sorted_df.groupBy(F.expr(partition_id_sql)).count().collect()
    )
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_sql}]"
    )
    numbered_df = sorted_df.withColumn(
        position_col, F.expr(f"{offset_sql} + (stamp & {2**_ROW_BITS - 1}L)")
    )
    return NumberedRows(numbered_df.drop("stamp"), sum(partition_sizes.values()))


def compute_exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    row_id_col: str,
    probabilities: Sequence[float],
) -> DataFrame:
    """Compute ``quantiles`` of ``value_col`` per group, interpolated at ``probability * (n - 1)``.

    Spark's built-in exact percentile gathers a group's values in one task. This uses a distributed
    sort instead, with ``row_id_col`` as a tiebreaker that spreads equal values over several tasks.
    """
    values_df = df.selectExpr(*by, f"double({value_col}) AS value", row_id_col).filter(
        "value IS NOT NULL"
    )
    ranked_df = number_rows(values_df, [*by, "value", row_id_col], "position").rows
    quantile_positions_df = (
        ranked_df.groupBy(*by)
        .agg(F.expr("min(position) AS first"), F.expr("count(*) - 1 AS last"))
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(map(double, probabilities))})) AS (slot, share)",
        )
        .selectExpr(
            *by,
            "slot",
            "share * last - floor(share * last) AS fraction",
            "explode(array(first + floor(share * last), first + ceil(share * last))) AS position",
        )
    )
    return (
        quantile_positions_df.join(ranked_df.select("position", "value"), "position")
        .groupBy(*by, "slot", "fraction")
        .agg(F.expr("min(value) + (max(value) - min(value)) * fraction AS quantile"))
        .groupBy(*by)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(slot, quantile))).quantile AS quantiles"
            )
        )
    )
