"""Reports on the bursts in a period: their top editors, size and timing."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burstlens.config import BurstRule, FeatureSettings, Period
from burstlens.functions.time import MICROSECOND
from burstlens.operators import activity, series
from burstlens.operators.keyed import join_lookup, union_all
from burstlens.operators.revisions import (
    EDITOR,
    IS_NOT_BOT,
    PAGE_HOUR,
    filter_known_editors,
)
from burstlens.session import create_literal_df


def find_bursts(revisions: DataFrame, rule: BurstRule = BurstRule()) -> DataFrame:
    """Return the page-hours that satisfy ``rule``, counting only revisions by known editors."""
    return activity.compute_page_traffic(filter_known_editors(revisions)).filter(
        rule.holds()
    )


def compute_traffic_shares(
    revisions: DataFrame, period: Period, rule: BurstRule = BurstRule()
) -> DataFrame:
    """Return each burst with its top editor and its share of the site's revisions in that hour.

    Ties for top editor are broken by name, in ascending order.
    """
    bursts = (
        activity.compute_editor_stats(revisions)
        .groupBy("page_title", "event_timestamp")
        .agg(
            F.expr("sum(user_rev_cnt) AS rev_cnt"),
            F.expr("count(*) AS user_cnt"),
            F.expr("min(struct(-user_rev_cnt, editor)).editor AS top_editor"),
            F.expr("max(user_rev_cnt) / sum(user_rev_cnt) AS top_editor_share"),
        )
        .filter(rule.holds())
    )
    return _with_site_volume(bursts, revisions, period).selectExpr(
        "*", "rev_cnt / rev_vol AS page_share"
    )


def compare_without_bots(
    revisions: DataFrame, rule: BurstRule = BurstRule()
) -> DataFrame:
    """Return each burst with its non-bot counts and whether they still satisfy ``rule``."""
    return (
        activity.truncate_to_hour(filter_known_editors(revisions))
        .groupBy(*PAGE_HOUR, EDITOR)
        .agg(
            F.expr("count(*) AS revs"),
            F.expr(f"count_if({IS_NOT_BOT}) AS human_revs"),
        )
        .groupBy(*PAGE_HOUR)
        .agg(
            F.expr("sum(revs) AS rev_cnt"),
            F.expr("count(*) AS user_cnt"),
            F.expr("sum(human_revs) AS human_rev_cnt"),
            F.expr("count_if(human_revs > 0) AS human_user_cnt"),
        )
        .filter(rule.holds())
        .withColumn("still_burst", rule.holds("human_rev_cnt", "human_user_cnt"))
    )


def summarize_bursts_per_page(bursts: DataFrame) -> DataFrame:
    """Return each page's first and last burst times, first burst size and burst count."""
    return bursts.groupBy("page_title").agg(
        F.expr("min(event_timestamp) AS first_burst"),
        F.expr("max(event_timestamp) AS last_burst"),
        F.expr("min_by(rev_cnt, event_timestamp) AS rev_cnt"),
        F.expr("min_by(user_cnt, event_timestamp) AS user_cnt"),
        F.expr("count(*) AS burst_hours"),
    )


def throttle_alerts(bursts: DataFrame, cooldown: timedelta) -> DataFrame:
    """Keep each page's first burst, then each burst at least ``cooldown`` after the last one kept.

    Each decision depends on the previous one, so a page's bursts are collected into a sorted array
    and reduced sequentially. The array has at most one element per hour of the input range.
    """
    fields = ", ".join(name for name in bursts.columns if name not in PAGE_HOUR)
    gap = "unix_micros(hour.event_timestamp) - unix_micros(element_at(kept, -1).event_timestamp)"
    merge = f"if({gap} >= {cooldown // MICROSECOND}L, concat(kept, array(hour)), kept)"
    alerts = f"aggregate(slice(hours, 2, size(hours)), slice(hours, 1, 1), (kept, hour) -> {merge})"
    return (
        bursts.groupBy("page_title")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(event_timestamp, {fields}))) AS hours"
            )
        )
        .selectExpr("page_title", f"inline({alerts})")
    )


def build_burst_slot_series(
    revisions: DataFrame,
    rule: BurstRule = BurstRule(),
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Build a gap-filled series of ``slot`` counts and trailing counts for each burst hour."""
    slots = activity.count_slot_revisions(revisions, settings.slot_minutes)
    burst_slots = slots.join(find_bursts(revisions, rule), list(PAGE_HOUR), "left_semi")
    grid = series.Grid(PAGE_HOUR, 60 // settings.slot_minutes)
    filled = series.fill_gaps(
        burst_slots.withColumnRenamed("slot", "step"), grid, ["slot_cnt"]
    )
    filled = filled.withColumnRenamed("step", "slot")
    return activity.with_trailing_count(filled, settings.peak_slots)


def get_top_pages(revisions: DataFrame, period: Period, top_n: int = 25) -> DataFrame:
    """Return the most edited pages per hour, with their shares of top-N and site-wide revisions.

    Spark applies the top-N limit within each task before shuffling by hour.
    """
    hour_window = Window.partitionBy("event_timestamp")
    rank = F.row_number().over(hour_window.orderBy(F.desc("rev_cnt"), "page_title"))
    top_pages = (
        activity.count_page_revisions(revisions)
        .withColumn("page_rank", rank)
        .filter(f"page_rank <= {top_n:d}")
        .withColumn("top_vol", F.sum("rev_cnt").over(hour_window))
    )
    return _with_site_volume(top_pages, revisions, period).selectExpr(
        *PAGE_HOUR,
        "page_rank",
        "rev_cnt",
        "rev_cnt / top_vol AS top_share",
        "rev_cnt / rev_vol AS site_share",
    )


def sweep_rules(
    revisions: DataFrame, events: DataFrame, rules: Sequence[BurstRule]
) -> DataFrame:
    """Count the page-hours, pages and known ``events`` that each rule would select."""
    thresholds = list(
        dict.fromkeys((rule.min_revs, rule.min_editors) for rule in rules)
    )
    loosest_rule = BurstRule(*map(min, zip(*thresholds)))
    rules_sql = ", ".join(
        f"({revs} AS min_revs, {users} AS min_editors)" for revs, users in thresholds
    )
    known_events = events.selectExpr(*PAGE_HOUR, "true AS is_event").distinct()
    page_counts = (
        find_bursts(revisions, loosest_rule)
        .join(known_events, list(PAGE_HOUR), "left")
        .selectExpr("*", f"inline(array({rules_sql}))")
        .filter("rev_cnt >= min_revs AND user_cnt >= min_editors")
        .groupBy("min_revs", "min_editors", "page_title")
        .agg(F.expr("count(*) AS hours"), F.expr("count(is_event) AS events"))
    )
    rule_schema = {"min_revs": "int", "min_editors": "int"}
    all_rules = create_literal_df(revisions.sparkSession, rule_schema, thresholds)
    return (
        union_all([page_counts, all_rules])
        .groupBy(*rule_schema)
        .agg(
            F.expr("coalesce(sum(hours), 0) AS candidates"),
            F.expr("count(page_title) AS candidate_pages"),
            F.expr("coalesce(sum(events), 0) AS events_caught"),
        )
    )


def _with_site_volume(df: DataFrame, revisions: DataFrame, period: Period) -> DataFrame:
    volumes = activity.count_site_revisions(revisions)
    return join_lookup(df, volumes, ["event_timestamp"], max_rows=period.hours)
