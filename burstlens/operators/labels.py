"""Validate, carry forward, merge and join manually assigned burst labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstlens.config import BurstRule, FeatureSettings, Period
from burstlens.functions.time import bin_start, instant
from burstlens.operators import activity
from burstlens.operators.features import Timeline, describe
from burstlens.operators.keyed import join_lookup, apply_bloom_filter, union_all
from burstlens.operators.revisions import PAGE_HOUR, filter_known_editors
from burstlens.sources.sheets import CLASSES

ANNOTATION_COLUMNS = ("label", "second_class", "label_comment")

_IS_VALID = f"label IN ({', '.join(map(repr, CLASSES))})"
_IS_EVENT = "label = 'EVENT'"
_HAS_KEY = "event_timestamp IS NOT NULL AND page_title IS NOT NULL"


def list_sheet_versions(labels: DataFrame) -> list[int]:
    """Return the distinct sheet versions in ``labels``, oldest first."""
    return sorted(
        version for (version,) in labels.select("sheet_version").distinct().collect()
    )


def filter_event_labels(sheet: DataFrame) -> DataFrame:
    """Return the labels that attribute a burst to an external event."""
    return sheet.filter(_IS_EVENT)


def filter_candidates(counts: DataFrame, rule: BurstRule = BurstRule()) -> DataFrame:
    """Return the page counts that satisfy ``rule`` as candidates for manual labelling."""
    return counts.filter(rule.holds("revision_count", "num_unique_users"))


def carry_forward_labels(rows: DataFrame, previous_sheet: DataFrame) -> DataFrame:
    """Copy annotations unchanged from ``previous_sheet`` to rows with the same hour and title.

    For duplicate keys, the highest ``label_id`` is used. Missing values become empty strings.
    """
    previous_labels = (
        previous_sheet.filter(_HAS_KEY)
        .groupBy(*PAGE_HOUR)
        .agg(
            F.expr(
                f"max_by(struct({', '.join(ANNOTATION_COLUMNS)}), struct(label_id)) AS verdict"
            )
        )
    )
    return join_lookup(rows, previous_labels, PAGE_HOUR, "left").selectExpr(
        *rows.columns,
        *(f"coalesce(verdict.{name}, '') AS {name}" for name in ANNOTATION_COLUMNS),
    )


def training_rows(
    revisions: DataFrame,
    sheet: DataFrame,
    period: Period,
    settings: FeatureSettings = FeatureSettings(),
    with_warm_up: bool = False,
) -> DataFrame:
    """Build one row per usable label: key, ``target`` (1 for an external event) and features."""
    targets = sheet.filter(
        F.expr(f"{_IS_VALID} AND {_HAS_KEY}") & period.holds()
    ).selectExpr("label_id", *PAGE_HOUR, f"int({_IS_EVENT}) AS target")
    return describe(revisions, targets, Timeline.of(period), settings, with_warm_up)


def filter_unaffected_page_hours(
    rows: DataFrame, new_revisions: DataFrame
) -> DataFrame:
    """Return the page-hours whose features are unaffected by ``new_revisions``.

    A revision affects the site statistics for its hour and its page's series from that hour onward.
    """
    new_revisions = activity.truncate_to_hour(new_revisions)
    changed_pages = new_revisions.groupBy("page_title").agg(
        F.expr("min(event_timestamp) AS changed_since")
    )
    changed_hours = new_revisions.select("event_timestamp").distinct()
    in_unchanged_hours = join_lookup(
        rows, changed_hours, ["event_timestamp"], "left_anti"
    )
    return (
        join_lookup(in_unchanged_hours, changed_pages, ["page_title"], "left")
        .filter("changed_since IS NULL OR event_timestamp < changed_since")
        .select(*rows.columns)
    )


def get_edited_page_hours(revisions: DataFrame) -> DataFrame:
    """Return the page-hours with a revision by a known editor. Only these can have features."""
    return (
        activity.truncate_to_hour(filter_known_editors(revisions))
        .selectExpr(*PAGE_HOUR)
        .distinct()
    )


def validate(
    sheet: DataFrame,
    edited_page_hours: DataFrame,
    period: Period,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Set each label's ``status`` to ``ok`` or the reason :func:`training_rows` excludes it.

    ``edited_page_hours`` must contain every row of :func:`get_edited_page_hours` that the sheet
    references. Extra rows are ignored.
    """
    keys = list(PAGE_HOUR)
    key_counts = sheet.filter(_HAS_KEY).groupBy(*keys).agg(F.expr("count(*) AS uses"))
    matched = edited_page_hours.join(key_counts, keys, "left_semi").selectExpr(
        "*", "true AS found"
    )
    status = (
        F.when(F.expr("coalesce(label, '') = ''"), "blank")
        .when(F.expr(f"NOT {_IS_VALID}"), "typo")
        .when(F.expr(f"NOT ({_HAS_KEY})"), "no_key")
        .when(~period.holds(), "out_of_range")
        .when(F.expr("found IS NULL"), "no_revisions")
        .when(F.col("event_timestamp") < instant(settings.warmed_up(period)), "warm_up")
        .otherwise("ok")
    )
    return (
        join_lookup(sheet, key_counts.join(matched, keys, "left"), keys, "left")
        .withColumn("status", status)
        .selectExpr(
            "label_id",
            *keys,
            "label",
            "status",
            f"if({_IS_VALID}, int({_IS_EVENT}), NULL) AS target",
            "coalesce(uses > 1, false) AS repeated_key",
        )
    )


def get_page_history(
    revisions: DataFrame, sheet: DataFrame, period: Period
) -> DataFrame:
    """Return all revisions of the sheet's pages, with an ``in_labeled_hour`` flag.

    A single join both filters and flags; each page's array of hours is bounded by the period. If
    the sheet is too large to broadcast, only its pages' revisions are shuffled, with hot keys salted.
    """
    hour = bin_start("event_timestamp")
    is_valid_hour = period.holds() & (hour == F.col("event_timestamp"))
    pages = sheet.groupBy("page_title").agg(
        F.collect_set(F.when(is_valid_hour, hour)).alias("hours")
    )
    prefiltered = apply_bloom_filter(revisions, sheet, ["page_title"])
    salt_by = F.struct(*revisions.columns)
    history = join_lookup(
        prefiltered, pages, ["page_title"], max_rows=sheet.count(), salt_by=salt_by
    )
    return history.withColumn("in_labeled_hour", F.array_contains("hours", hour)).drop(
        "hours"
    )


def relink(sheet: DataFrame, revisions: DataFrame) -> DataFrame:
    """Update label titles for renamed pages, preserving the original in ``old_title``.

    ``status`` is ``matched`` if the title has a revision in the label's hour. If only the page id
    does, it is ``relinked`` and the title is taken from the earliest such revision. All other
    labels are marked ``lost`` and left unchanged.
    """
    edits = revisions.filter("page_title IS NOT NULL").withColumn(
        "edit", F.struct("event_timestamp", "revision_id", "page_title")
    )
    edits = activity.truncate_to_hour(edits)
    id_keys = ["event_timestamp", "page_id"]
    titles = apply_bloom_filter(edits, sheet, PAGE_HOUR).selectExpr(
        *PAGE_HOUR, "true AS found"
    )
    first_title = F.expr("min(edit).page_title AS new_title")
    renames = (
        apply_bloom_filter(edits, sheet, id_keys).groupBy(*id_keys).agg(first_title)
    )
    joined = join_lookup(
        join_lookup(sheet, titles.distinct(), PAGE_HOUR, "left"),
        renames,
        id_keys,
        "left",
    )
    return joined.selectExpr(
        "label_id",
        *id_keys,
        "page_title AS old_title",
        "if(found, page_title, coalesce(new_title, page_title)) AS page_title",
        "if(found, 'matched', if(new_title IS NULL, 'lost', 'relinked')) AS status",
        *ANNOTATION_COLUMNS,
    )


def compute_key_overlap(
    rows: DataFrame, labels: DataFrame, versions: Sequence[int]
) -> DataFrame:
    """Classify page-hours per sheet as ``carried`` (in both), ``stale`` (sheet only) or ``new``."""
    versions_sql = (
        f"explode(CAST(array({', '.join(map(str, versions))}) AS array<int>))"
    )
    key_dfs = [
        rows.selectExpr(
            f"{versions_sql} AS sheet_version", *PAGE_HOUR, "false AS on_sheet"
        ),
        labels.selectExpr("sheet_version", *PAGE_HOUR, "true AS on_sheet"),
    ]
    status = "if(every(on_sheet), 'stale', if(any(on_sheet), 'carried', 'new'))"
    all_keys = union_all(key_dfs).filter(_HAS_KEY)
    return all_keys.groupBy("sheet_version", *PAGE_HOUR).agg(
        F.expr(f"{status} AS status")
    )


def verdicts(labels: DataFrame) -> DataFrame:
    """Return the valid labels in the input and output schema of :func:`latest_verdicts`."""
    return labels.filter(f"{_IS_VALID} AND {_HAS_KEY}").selectExpr(
        *PAGE_HOUR,
        "label_id",
        "sheet_version",
        "sheet_version AS first_version",
        *ANNOTATION_COLUMNS,
        "false AS disputed",
    )


def latest_verdicts(rows: DataFrame) -> DataFrame:
    """Return the latest label per page-hour, regardless of input order, batching or duplicates."""
    latest_sql = (
        f"max(struct(sheet_version, label_id, {', '.join(ANNOTATION_COLUMNS)}))"
    )
    return (
        rows.groupBy(*PAGE_HOUR)
        .agg(
            F.expr(f"{latest_sql} AS newest"),
            F.expr("min(first_version) AS first_version"),
            F.expr("any(disputed) OR min(label) != max(label) AS disputed"),
        )
        .selectExpr("*", "newest.*")
        .selectExpr(*rows.columns)
    )
