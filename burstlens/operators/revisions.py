"""Filters that select article revisions from history dump events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstlens.config import Period
from burstlens.functions.flags import is_junk_title, is_revert
from burstlens.functions.text import split_tags

EDITOR = "event_user_text_historical"
BOT_REASON = "event_user_is_bot_by_historical"
IS_NOT_BOT = f"coalesce({BOT_REASON}, '') = ''"
PAGE_HOUR = ("event_timestamp", "page_title")

# The history columns that the counting and feature jobs read.
REVISION_COLUMNS = (
    "event_timestamp",
    "revision_id",
    "page_id",
    "page_title",
    "page_is_deleted",
    EDITOR,
    "event_user_is_permanent",
    "revision_minor_edit",
    "revision_is_identity_revert",
    "revision_text_bytes",
    "revision_text_bytes_diff",
    "revision_tags",
)


def is_article_event(entity: str = "revision") -> Column:
    """Match ``entity`` events on articles, excluding test pages. Null titles are not excluded."""
    return (
        F.expr("event_timestamp IS NOT NULL AND page_namespace = 0")
        & (F.col("event_entity") == entity)
        & ~is_junk_title()
    )


def filter_article_events(history: DataFrame, entity: str = "revision") -> DataFrame:
    return history.filter(is_article_event(entity))


def simulate_feed_revisions(history: DataFrame) -> DataFrame:
    """Select article revisions as the live pipeline does: no bots, all titles, tag-based reverts."""
    revisions = history.filter(
        f"event_entity = 'revision' AND page_namespace = 0 AND {IS_NOT_BOT}"
    )
    return revisions.withColumn(
        "revision_is_identity_revert", is_revert("revision_tags")
    )


def event_outcome() -> Column:
    """Return ``kept`` for revisions passing :func:`filter_article_events`, else the drop reason."""
    return (
        F.when(F.expr("event_timestamp IS NULL"), "bad_timestamp")
        .when(F.expr("event_entity IS DISTINCT FROM 'revision'"), "not_revision")
        .when(F.expr("page_namespace IS DISTINCT FROM 0"), "not_article")
        .when(is_junk_title(), "junk_title")
        .otherwise("kept")
    )


def filter_titled_in_period(revisions: DataFrame, period: Period) -> DataFrame:
    """Keep revisions in ``period`` with a non-null title, as input for per-title statistics."""
    return revisions.filter(period.holds() & F.expr("page_title IS NOT NULL"))


def filter_known_editors(revisions: DataFrame) -> DataFrame:
    return revisions.filter(f"{EDITOR} IS NOT NULL")


def to_canonical_schema(revisions: DataFrame) -> DataFrame:
    """Convert dump revisions to the canonical schema shared with live feed revisions."""
    return revisions.withColumn(
        "revision_tags", split_tags("revision_tags")
    ).selectExpr(
        "revision_id AS rev_id",
        "event_timestamp",
        "page_id",
        "page_title",
        "page_is_deleted",
        EDITOR,
        "event_user_is_permanent",
        "revision_is_identity_revert",
        "revision_minor_edit",
        "revision_text_bytes",
        "revision_text_bytes_diff",
        "revision_tags",
    )
