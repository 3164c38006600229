"""Hourly metrics maintained incrementally from a stream of revision-create events.

The ledger permanently stores the earliest event of each revision. Each micro-batch is compared with
it to find revisions to insert and revisions to retract because an earlier event supersedes them.
Both become signed partial aggregates (``tallies``) per minute, page and editor. Each view then
recomputes only the affected page-hours from these aggregates. Metrics are exact, even for open
hours, and independent of event order and batch boundaries; writes are proportional to batch size.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from burstlens.config import LOOKBACK, BurstRule
from burstlens.functions.stats import entropy
from burstlens.functions.time import HOUR, is_within_max_delay, instant
from burstlens.operators import activity, bursts, events
from burstlens.operators.keyed import deduplicate_by_key, matching, union_all
from burstlens.operators.revisions import EDITOR, PAGE_HOUR
from burstlens.operators.upserts import (
    LOG_COLUMNS,
    UpsertLog,
    id_range_partition,
    read_matching_rows,
)
from burstlens.session import materialize
from burstlens.sources.schemas import Columns
from burstlens.sources.versioned import TimePartitionedTable, VersionedTable
from burstlens.streaming import batches
from burstlens.streaming.batches import MicroBatch

_HOUR_KEY: Columns = {"event_timestamp": "timestamp"}
_PAGE_HOUR_KEY: Columns = {**_HOUR_KEY, "page_title": "string"}
TRAFFIC_SCHEMA: Columns = {**_PAGE_HOUR_KEY, "rev_cnt": "bigint", "user_cnt": "bigint"}

# Per-revision expressions summed into the partial aggregates, weighted by ``sign``.
_SUM_EXPRESSIONS = {
    "revs": "sign",
    "perm_cnt": "if(event_user_is_permanent, sign, 0)",
    "minor_cnt": "if(revision_minor_edit, sign, 0)",
    "rev_bytes_total": "sign * coalesce(revision_text_bytes, 0)",
}
_AGGREGATE_KEY: Columns = {**_PAGE_HOUR_KEY, "slot": "int", EDITOR: "string"}


@dataclass(frozen=True)
class Monitor:
    """Maintains the ledger, the partial aggregates and one table per view under ``folder``.

    Events emitted more than ``horizon`` after their edit are discarded. With ``from_hour_end``, the
    horizon is measured from the end of the edit's hour.
    """

    spark: SparkSession
    folder: str
    views: Sequence[MaterializedView]
    horizon: timedelta = LOOKBACK
    from_hour_end: bool = False

    def start(
        self, create_events: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start a query over flattened revision-create events, resuming from the checkpoint."""
        valid_events = events.normalize_create_events(create_events).filter(
            "rev_id IS NOT NULL AND event_timestamp IS NOT NULL AND page_title IS NOT NULL"
        )
        hour_end = (
            "timestamp_seconds(floor(unix_seconds(event_timestamp) / 3600 + 1) * 3600)"
        )
        horizon_start = hour_end if self.from_hour_end else "event_timestamp"
        is_on_time = is_within_max_delay(
            "meta_dt", horizon_start, self.horizon
        ).eqNullSafe(True)
        stream = valid_events.withColumn("in_time", is_on_time)
        return batches.start(
            stream,
            f"{self.folder}/progress",
            batches.with_cached_batch(self._apply),
            every,
        )

    def table(self, view: MaterializedView) -> UpsertLog:
        """Return the view's table as of the last applied batch."""
        key_cols = [name for name in PAGE_HOUR if name in view.columns]
        return UpsertLog(
            self.hourly_table(view.name, view.columns | LOG_COLUMNS), key_cols
        )

    def hourly_table(self, name: str, columns: Columns) -> TimePartitionedTable:
        return TimePartitionedTable(
            self.spark, f"{self.folder}/{name}", columns, "event_timestamp", HOUR
        )

    def _apply(self, batch: MicroBatch) -> None:
        on_time_events = batch.rows.filter("in_time").drop("in_time")
        columns = dict(on_time_events.dtypes)
        ledger = VersionedTable(
            self.spark, f"{self.folder}/ledger", columns, id_range_partition("rev_id")
        )
        if not batch.is_pending_in(ledger):
            return
        aggregates = self.hourly_table(
            "tallies", _AGGREGATE_KEY | dict.fromkeys(_SUM_EXPRESSIONS, "bigint")
        )
        changes = ChangeSet(
            self,
            batch,
            materialize(_compute_revision_deltas(ledger, on_time_events)),
            aggregates,
        )
        # Commit each table before the tables it derives from, so a retried batch sees the same inputs.
        for view in self.views:
            changes.bring_to(view)
        for table, df in (
            (aggregates, changes.added),
            (ledger, changes.revisions.filter("sign > 0")),
        ):
            if batch.is_pending_in(table):
                table.commit(df, notes=batch.notes)
                table.compact()


@dataclass(frozen=True)
class ChangeSet:
    """The changes from one batch: ``revisions`` has ``sign`` 1 for inserts and -1 for retractions."""

    monitor: Monitor
    batch: MicroBatch
    revisions: DataFrame
    tallies: TimePartitionedTable

    @cached_property
    def hours(self) -> set[str]:
        """The hourly partitions affected by the changed revisions."""
        return self.tallies.partitions_of(self.revisions)

    @cached_property
    def added(self) -> DataFrame:
        """The partial aggregates contributed by this batch."""
        sum_exprs = (
            F.expr(f"sum({expr}) AS {name}") for name, expr in _SUM_EXPRESSIONS.items()
        )
        return (
            activity.assign_slots(self.revisions)
            .groupBy(*_AGGREGATE_KEY)
            .agg(*sum_exprs)
        )

    @cached_property
    def touched(self) -> DataFrame:
        """All partial aggregates of the affected page-hours; ``is_new`` flags those from this batch."""
        added = self.added.withColumn("is_new", F.lit(True))
        if not (self.tallies.partitions and self.hours & self.tallies.partitions):
            return added
        stored = matching(
            self.tallies.read(self.hours),
            activity.truncate_to_hour(self.revisions),
            PAGE_HOUR,
        )
        return added.unionByName(materialize(stored).withColumn("is_new", F.lit(False)))

    def bring_to(self, view: MaterializedView) -> UpsertLog:
        """Apply this batch to the view, unless already applied, and return the view's table."""
        table = self.monitor.table(view)
        if self.batch.is_pending_in(table.log):
            view.update(table, self)
        return table


@dataclass(frozen=True)
class MaterializedView(ABC):
    """A metrics table keyed by ``event_timestamp`` (the start of an hour) and optionally by page."""

    name: str
    columns: Columns

    @abstractmethod
    def update(self, table: UpsertLog, changes: ChangeSet) -> None:
        """Apply the changes to the table in a single commit that includes the batch metadata."""


@dataclass(frozen=True)
class PageSummary(MaterializedView):
    """Rolls partial aggregates up to at most one row per page-hour; only retractions delete rows."""

    summarize: Callable[[DataFrame], DataFrame]

    def update(self, table: UpsertLog, changes: ChangeSet) -> None:
        retractions = activity.truncate_to_hour(changes.revisions.filter("sign < 0"))
        table.change(self.summarize(changes.touched), retractions, changes.batch.notes)


@dataclass(frozen=True)
class HourlyTotals(MaterializedView):
    """Running totals per hour, updated with each batch's ``increments``."""

    increments: Callable[[ChangeSet], DataFrame]

    def update(self, table: UpsertLog, changes: ChangeSet) -> None:
        def sum_by_hour(df: DataFrame) -> DataFrame:
            sum_exprs = (
                F.expr(f"CAST(sum({name}) AS {dtype}) AS {name}")
                for name, dtype in self.columns.items()
                if name not in _HOUR_KEY
            )
            return df.groupBy(*_HOUR_KEY).agg(*sum_exprs)

        totals = sum_by_hour(self.increments(changes))
        if table.log.partitions:
            totals = materialize(totals)
            totals = sum_by_hour(
                totals.unionByName(table.read(table.log.partitions_of(totals)))
            )
        table.change(totals, notes=changes.batch.notes)


@dataclass(frozen=True)
class SiteStats(MaterializedView):
    """Site-wide metrics, derived from running ``totals`` to avoid rescanning an hour's pages."""

    totals: HourlyTotals

    def update(self, table: UpsertLog, changes: ChangeSet) -> None:
        totals = changes.bring_to(self.totals).read(changes.hours)
        entropy_expr = (
            "if(num_pages = 1, 0D, ln(rev_vol) - double(log_sum) / rev_vol) AS page_ent"
        )
        stats = totals.filter("rev_vol > 0").selectExpr("*", entropy_expr)
        table.change(stats, totals.filter("rev_vol = 0"), changes.batch.notes)


@dataclass(frozen=True)
class Alerts(MaterializedView):
    """Alerts for hot page-hours, throttled per page by a cooldown of ``silence``."""

    hot: PageSummary
    silence: timedelta

    def update(self, table: UpsertLog, changes: ChangeSet) -> None:
        hot_table = changes.bring_to(self.hot)
        if not changes.hours:
            return
        # Alerts before the earliest affected hour are unchanged; each page's last one seeds its cooldown.
        recompute_start = min(map(changes.tallies.start_of, changes.hours))
        is_affected = F.col("event_timestamp") >= instant(recompute_start)
        stored_alerts, candidates = (
            matching(
                source.read(source.log.partitions_since(start)),
                changes.revisions,
                ["page_title"],
            )
            for source, start in (
                (table, recompute_start - self.silence),
                (hot_table, recompute_start),
            )
        )
        alerts = bursts.throttle_alerts(
            stored_alerts.filter(~is_affected).unionByName(candidates), self.silence
        )
        table.change(
            alerts.filter(is_affected),
            stored_alerts.filter(is_affected),
            changes.batch.notes,
        )


def hot_pages(rule: BurstRule = BurstRule()) -> PageSummary:
    """Build a view of page-hours that satisfy the rule, counting revisions by unknown editors too."""

    def summarize(aggregates: DataFrame) -> DataFrame:
        count_exprs = F.expr("sum(revs) AS rev_cnt"), F.expr(
            f"count({EDITOR}) AS user_cnt"
        )
        return (
            _sum_net_counts(aggregates, EDITOR)
            .groupBy(*PAGE_HOUR)
            .agg(*count_exprs)
            .filter(rule.holds())
        )

    return PageSummary(
        f"hot_pages_{rule.min_revs}_{rule.min_editors}", TRAFFIC_SCHEMA, summarize
    )


def alerts(rule: BurstRule = BurstRule(), cooldown: timedelta = LOOKBACK) -> Alerts:
    """Build a view with one alert per page per ``cooldown``; late events can move an alert earlier."""
    return Alerts("alerts", TRAFFIC_SCHEMA, hot_pages(rule), cooldown)


def arrivals() -> HourlyTotals:
    """Build a view of hourly counts of accepted (including late), duplicate and too-late events."""
    metric_cols = ("counted", "counted_late", "repeats", "discarded")

    def compute_increments(changes: ChangeSet) -> DataFrame:
        is_late = "unix_seconds(meta_dt) - unix_seconds(event_timestamp) >= 3600"
        # Count every on-time event as a duplicate, then subtract the one retained for each revision.
        projections = (
            (changes.batch.rows, ("0", "0", "int(in_time)", "int(NOT in_time)")),
            (changes.revisions, ("sign", f"if({is_late}, sign, 0)", "-sign", "0")),
        )
        return union_all(
            activity.truncate_to_hour(df).selectExpr(
                *_HOUR_KEY, *map(" AS ".join, zip(exprs, metric_cols))
            )
            for df, exprs in projections
        )

    return HourlyTotals(
        "arrivals",
        {**_HOUR_KEY, **dict.fromkeys(metric_cols, "bigint")},
        compute_increments,
    )


def site_stats() -> SiteStats:
    """Build a view of hourly edited page count, revision count and revision entropy across pages."""
    # A page's old term is subtracted when its count changes, which is only exact with decimals.
    decimal_type = "decimal(30, 12)"

    def compute_increments(changes: ChangeSet) -> DataFrame:
        count_exprs = F.expr("sum(revs) AS now"), F.expr(
            "sum(if(is_new, 0, revs)) AS before"
        )
        entropy_term = "CAST({0} * ln(greatest({0}, 1)) AS {1})".format
        return (
            changes.touched.groupBy(*PAGE_HOUR)
            .agg(*count_exprs)
            .selectExpr(
                *_HOUR_KEY,
                "int(now > 0) - int(before > 0) AS num_pages",
                "now - before AS rev_vol",
                f"{entropy_term('now', decimal_type)} - {entropy_term('before', decimal_type)} AS log_sum",
            )
        )

    total_columns = {
        **_HOUR_KEY,
        "num_pages": "bigint",
        "rev_vol": "bigint",
        "log_sum": decimal_type,
    }
    columns = {
        **_HOUR_KEY,
        "num_pages": "bigint",
        "page_ent": "double",
        "rev_vol": "bigint",
    }
    return SiteStats(
        "site_stats",
        columns,
        HourlyTotals("site_totals", total_columns, compute_increments),
    )


def page_stats() -> PageSummary:
    """Build a view of the page metrics that need no tags or size changes from other feeds."""
    total_columns = dict.fromkeys(
        ("perm_cnt", "minor_cnt", "rev_bytes_total"), "bigint"
    )

    def summarize(aggregates: DataFrame) -> DataFrame:
        return (
            _sum_net_counts(aggregates.filter(f"{EDITOR} IS NOT NULL"), EDITOR)
            .groupBy(*PAGE_HOUR)
            .agg(
                F.expr("sum(revs) AS rev_cnt"),
                F.expr("count(*) AS user_cnt"),
                F.expr("max(revs) AS max_cnt_user"),
                entropy("revs").alias("user_ent"),
                *(F.sum(name).alias(name) for name in total_columns),
            )
        )

    columns = {
        **TRAFFIC_SCHEMA,
        "max_cnt_user": "bigint",
        "user_ent": "double",
        **total_columns,
    }
    return PageSummary("page_stats", columns, summarize)


def peaks(window_minutes: int = 10) -> PageSummary:
    """Build a view of each page-hour's busiest sliding window and its end minute (earliest on ties)."""

    def summarize(aggregates: DataFrame) -> DataFrame:
        slot_counts = _sum_net_counts(aggregates, "slot").withColumnRenamed(
            "revs", "slot_cnt"
        )
        return activity.peaks(slot_counts, window_minutes).withColumnRenamed(
            "peak_slot", "peak_minute"
        )

    columns = {
        **_PAGE_HOUR_KEY,
        "rev_cnt": "bigint",
        "max_burst": "bigint",
        "peak_minute": "int",
    }
    return PageSummary("peaks", columns, summarize)


def _compute_revision_deltas(
    ledger: VersionedTable, batch_events: DataFrame
) -> DataFrame:
    """Return each revision's new earliest event (+1) and any stored event it supersedes (-1)."""
    order_cols = events.ARRIVAL_ORDER
    key_cols = ["rev_id"]
    if not ledger.partitions:
        return deduplicate_by_key(batch_events, key_cols, order_cols).withColumn(
            "sign", F.lit(1)
        )
    incoming, stored = (
        deduplicate_by_key(df, key_cols, order_cols).selectExpr(
            "rev_id",
            f"struct(*) AS {alias}",
            f"struct({', '.join(order_cols)}) AS {alias}_rank",
        )
        for alias, df in (
            ("new", batch_events),
            ("old", read_matching_rows(ledger, batch_events, "rev_id")),
        )
    )
    return (
        incoming.join(stored, key_cols, "left")
        .filter("old IS NULL OR new_rank < old_rank")
        .selectExpr("stack(2, new, 1, old, -1) AS (event, sign)")
        .filter("event IS NOT NULL")
        .select("event.*", "sign")
    )


def _sum_net_counts(aggregates: DataFrame, group_col: str) -> DataFrame:
    """Sum partial aggregates by page-hour and ``group_col``, dropping groups with no revisions left."""
    sum_exprs = (F.sum(name).alias(name) for name in _SUM_EXPRESSIONS)
    return aggregates.groupBy(*PAGE_HOUR, group_col).agg(*sum_exprs).filter("revs > 0")
