"""Hourly activity aggregates at the site, page and page-editor level.

Metrics are aggregated in stages (editor, page, site) from sums and counts. This limits skew: a page
with a third of all edits is pre-aggregated map-side, then distributed by hour and editor. In the
output, ``event_timestamp`` is the start of the hour, or of the bin when ``bins`` is given. ``by``
lists extra grouping columns that separate independent sets of revisions, such as backtest runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burstlens.config import Bins
from burstlens.functions.flags import is_mobile, is_mobile_web
from burstlens.functions.stats import entropy
from burstlens.operators.revisions import EDITOR, PAGE_HOUR, filter_known_editors

# Aggregates per editor, page and hour. Null sizes count as zero.
_EDITOR_AGGREGATES = {
    "user_rev_cnt": "count(*)",
    "user_perm_cnt": "count_if(event_user_is_permanent)",
    "user_revert_cnt": "count_if(revision_is_identity_revert)",
    "user_minor_rev_cnt": "count_if(revision_minor_edit)",
    "user_rev_diff_bytes_tot": "sum(coalesce(revision_text_bytes_diff, 0))",
    "user_rev_bytes_tot": "sum(coalesce(revision_text_bytes, 0))",
    "user_mob_edit": "count_if(is_mobile)",
    "user_web_mob_edit": "count_if(is_mobile_web)",
}

# Maps each additive page metric to the editor metric it sums.
_PAGE_SUM_COLUMNS = {
    "perm_cnt": "user_perm_cnt",
    "revert_cnt": "user_revert_cnt",
    "minor_cnt": "user_minor_rev_cnt",
    "rev_diff_bytes_total": "user_rev_diff_bytes_tot",
    "rev_bytes_total": "user_rev_bytes_tot",
    "mob_edits": "user_mob_edit",
    "web_mob_edits": "user_web_mob_edit",
}
PAGE_MEASURES = ("user_ent", "rev_cnt", "user_cnt", "max_cnt_user", *_PAGE_SUM_COLUMNS)


def binned(revisions: DataFrame, bins: Bins) -> DataFrame:
    """Truncate ``event_timestamp`` to the start of its bin."""
    return revisions.withColumn("event_timestamp", bins.start())


def truncate_to_hour(revisions: DataFrame) -> DataFrame:
    return binned(revisions, Bins())


def assign_slots(revisions: DataFrame, slot_minutes: int = 1) -> DataFrame:
    """Add the ``slot`` index within the hour and truncate ``event_timestamp`` to the hour."""
    slot = F.expr(
        f"int(pmod(unix_seconds(event_timestamp), 3600) div {60 * slot_minutes})"
    )
    return truncate_to_hour(revisions.withColumn("slot", slot))


def page_hour_key(by: Sequence[str] = ()) -> list[str]:
    """Return the page-hour key columns, highest cardinality first for faster sorting."""
    return ["page_title", "event_timestamp", *by]


def count_page_revisions(
    revisions: DataFrame, by: Sequence[str] = (), bins: Bins = Bins()
) -> DataFrame:
    """Count revisions per page-hour as ``rev_cnt``, including those by unknown editors."""
    return (
        binned(revisions, bins)
        .groupBy(*by, *PAGE_HOUR)
        .agg(F.expr("count(*) AS rev_cnt"))
    )


def compute_page_traffic(revisions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``rev_cnt`` and the exact count of known editors (``user_cnt``) per page-hour."""
    return (
        truncate_to_hour(revisions)
        .groupBy(*by, *PAGE_HOUR)
        .agg(
            F.expr("count(*) AS rev_cnt"),
            F.expr(f"count(DISTINCT {EDITOR}) AS user_cnt"),
        )
    )


def count_site_revisions(revisions: DataFrame) -> DataFrame:
    """Count site-wide revisions per hour as ``rev_vol``."""
    return (
        truncate_to_hour(revisions)
        .groupBy("event_timestamp")
        .agg(F.expr("count(*) AS rev_vol"))
    )


def site_stats(
    revisions: DataFrame, by: Sequence[str] = (), bins: Bins = Bins()
) -> DataFrame:
    """Compute the hourly edited page count, revision entropy across pages and revision count."""
    return (
        count_page_revisions(revisions, by, bins)
        .groupBy(*by, "event_timestamp")
        .agg(
            F.expr("count(*) AS num_pages"),
            entropy("rev_cnt").alias("page_ent"),
            F.expr("sum(rev_cnt) AS rev_vol"),
        )
    )


def compute_editor_stats(
    revisions: DataFrame, by: Sequence[str] = (), bins: Bins = Bins()
) -> DataFrame:
    """Aggregate revision metrics per page-hour and known ``editor``."""
    edits = _with_editor_and_mobile_flags(binned(filter_known_editors(revisions), bins))
    return edits.groupBy(*by, *PAGE_HOUR, "editor").agg(*_editor_agg_exprs())


def page_stats(
    revisions: DataFrame, by: Sequence[str] = (), bins: Bins = Bins()
) -> DataFrame:
    """Compute the eleven :data:`PAGE_MEASURES` per page-hour from revisions by known editors."""
    return (
        compute_editor_stats(revisions, by, bins)
        .groupBy(*by, *PAGE_HOUR)
        .agg(*_page_agg_exprs())
    )


def compute_page_stats_with_slots(
    revisions: DataFrame, slot_minutes: int = 1, by: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`page_stats` and :func:`count_slot_revisions` in a single pass.

    The slot counts are collected into the ``slots`` array column.
    """
    keys = [*by, *PAGE_HOUR]
    partial_aggs = (
        _with_editor_and_mobile_flags(assign_slots(revisions, slot_minutes))
        .groupingSets([[*keys, "editor"], [*keys, "slot"]], *keys, "editor", "slot")
        .agg(*_editor_agg_exprs())
        .selectExpr(
            *keys,
            *(
                f"if(editor IS NULL, NULL, {name}) AS {name}"
                for name in _EDITOR_AGGREGATES
            ),
            "if(slot IS NULL, NULL, struct(slot, user_rev_cnt AS slot_cnt)) AS slot",
        )
    )
    slots = F.collect_list("slot").alias("slots")
    return (
        partial_aggs.groupBy(*keys)
        .agg(*_page_agg_exprs(), slots)
        .filter("user_cnt > 0")
    )


def max_rolling_count(slots_col: str, window_size: int) -> Column:
    """Return a page-hour's maximum revision count over ``window_size`` consecutive slots."""
    count_sql = f"if(latest.slot - other.slot BETWEEN 0 AND {window_size - 1:d}, other.slot_cnt, 0)"
    rolling_sum_sql = (
        f"aggregate({slots_col}, 0L, (total, other) -> total + {count_sql})"
    )
    return F.expr(f"array_max(transform({slots_col}, latest -> {rolling_sum_sql}))")


def count_slot_revisions(
    revisions: DataFrame, slot_minutes: int = 1, by: Sequence[str] = ()
) -> DataFrame:
    """Count revisions per page-hour and ``slot`` as ``slot_cnt``. Empty slots are omitted."""
    slotted = assign_slots(revisions, slot_minutes)
    return slotted.groupBy(*by, *PAGE_HOUR, "slot").agg(F.expr("count(*) AS slot_cnt"))


def with_trailing_count(
    slots: DataFrame, window_size: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``trailing_cnt``, the rolling count over ``window_size`` slots within the same hour."""
    window = (
        Window.partitionBy(page_hour_key(by))
        .orderBy("slot")
        .rangeBetween(1 - window_size, 0)
    )
    return slots.withColumn("trailing_cnt", F.sum("slot_cnt").over(window))


def peaks(slots: DataFrame, window_size: int, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``rev_cnt``, the peak rolling count (``max_burst``) and ``peak_slot`` per page-hour.

    The earliest peak window always ends in a non-empty slot, so no gap filling is needed.
    """
    return (
        with_trailing_count(slots, window_size, by)
        .groupBy(*by, *PAGE_HOUR)
        .agg(
            F.expr("sum(slot_cnt) AS rev_cnt"),
            F.expr("max(trailing_cnt) AS max_burst"),
            F.expr("max_by(slot, trailing_cnt * 60 - slot) AS peak_slot"),
        )
    )


def _with_editor_and_mobile_flags(revisions: DataFrame) -> DataFrame:
    return revisions.withColumns(
        {
            "editor": F.col(EDITOR),
            "is_mobile": is_mobile("revision_tags"),
            "is_mobile_web": is_mobile_web("revision_tags"),
        }
    )


def _editor_agg_exprs() -> list[Column]:
    return [F.expr(f"{expr} AS {name}") for name, expr in _EDITOR_AGGREGATES.items()]


def _page_agg_exprs() -> list[Column]:
    return [
        entropy("user_rev_cnt").alias("user_ent"),
        F.expr("sum(user_rev_cnt) AS rev_cnt"),
        F.expr("count(user_rev_cnt) AS user_cnt"),
        F.expr("max(user_rev_cnt) AS max_cnt_user"),
        *(
            F.expr(f"sum({source}) AS {alias}")
            for alias, source in _PAGE_SUM_COLUMNS.items()
        ),
    ]
