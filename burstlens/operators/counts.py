"""Revision and editor counts per page id and time bin, used to build labelling sheets."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstlens.config import DOMAIN
from burstlens.functions.text import history_url
from burstlens.functions.time import DAY, EPOCH, HOUR, MINUTE, bin_start, from_micros
from burstlens.operators.revisions import EDITOR

# All unknown editors count as one, so hours with only hidden usernames still appear for labelling.
_COUNT_AGGREGATES = (
    "count(*) AS revision_count",
    f"count(DISTINCT coalesce({EDITOR}, '')) AS num_unique_users",
)


def compute_page_counts(
    revisions: DataFrame, width: timedelta = HOUR, domain: str = DOMAIN
) -> DataFrame:
    """Count revisions and editors per bin and page id.

    Each row includes the first non-null title and the last non-null deletion flag in its bin.
    """
    with_page_id = revisions.filter("page_id IS NOT NULL")
    start = bin_start("event_timestamp", width, get_bin_origin(with_page_id, [width]))
    counts = with_page_id.groupBy("page_id", start.alias("bin_start")).agg(
        *map(F.expr, _COUNT_AGGREGATES),
        F.expr(_non_null_value_sql("min", "page_title")),
        F.expr(_non_null_value_sql("max", "page_is_deleted")),
    )
    return counts.selectExpr(
        "bin_start AS event_timestamp",
        "page_id",
        "revision_count",
        "page_title",
        "page_is_deleted",
        "num_unique_users",
    ).withColumn("page_url", history_url("page_title", domain))


def compute_page_counts_by_width(
    revisions: DataFrame, widths: Sequence[timedelta]
) -> DataFrame:
    """Count revisions and editors per page id for several bin widths in a single aggregation."""
    with_page_id = revisions.filter("page_id IS NOT NULL")
    origin = get_bin_origin(with_page_id, widths)
    bins = [
        F.struct(
            F.lit(width // MINUTE).alias("width_minutes"),
            bin_start("event_timestamp", width, origin).alias("bin_start"),
        )
        for width in widths
    ]
    return (
        with_page_id.select("page_id", EDITOR, F.inline(F.array(*bins)))
        .groupBy("width_minutes", "bin_start", "page_id")
        .agg(*map(F.expr, _COUNT_AGGREGATES))
    )


def get_bin_origin(revisions: DataFrame, widths: Sequence[timedelta]) -> datetime:
    """Return the bin origin: the start of the day of the earliest revision.

    If all widths divide a day evenly, any midnight gives the same bins, so the epoch is returned
    to avoid a scan.
    """
    if all(width and not DAY % width for width in widths):
        return EPOCH
    (origin_micros,) = revisions.agg(
        F.unix_micros(bin_start("min(event_timestamp)", DAY))
    ).first()
    return from_micros(origin_micros or 0)


def _non_null_value_sql(agg_func: str, column: str) -> str:
    """Build SQL for the first (``min``) or last (``max``) non-null value in revision order."""
    sort_key = (
        f"if({column} IS NULL, NULL, struct(event_timestamp, revision_id, {column}))"
    )
    return f"{agg_func}({sort_key}).{column} AS {column}"
