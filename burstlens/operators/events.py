"""Build revisions from the three live event feeds and run data quality checks on the feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstlens.config import DOMAIN
from burstlens.functions import flags
from burstlens.functions.text import json_list
from burstlens.functions.time import bin_start, format_utc_timestamp
from burstlens.operators.keyed import deduplicate_by_key, union_all
from burstlens.operators.revisions import EDITOR
from burstlens.sources.feeds import (
    FEEDS,
    RECENT_CHANGE,
    RECENT_TAGS,
    REVISION_CREATE,
    FeedRows,
    decode,
)

# Sort order for deduplicating a revision's events; the earliest is kept.
ARRIVAL_ORDER = ("meta_dt", "meta_id")

# Columns required from each feed to build revisions.
REVISION_INPUTS = {
    REVISION_CREATE: (
        *ARRIVAL_ORDER,
        "rev_id",
        "rev_timestamp",
        "page_id",
        "page_title",
        "performer_user_text",
        "performer_user_groups",
        "rev_minor_edit",
        "rev_len",
    ),
    RECENT_TAGS: ("meta_dt", "rev_id", "rev_timestamp", "tags"),
    RECENT_CHANGE: (*ARRIVAL_ORDER, "revision_new", "length_old", "length_new"),
}


def normalize_create_events(
    create_events: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Map revision-create events to the history schema, keeping the arrival order columns."""
    return create_events.withColumn(
        "event_user_is_permanent", flags.is_permanent_account("performer_user_groups")
    ).selectExpr(
        *by,
        "rev_id",
        "rev_timestamp AS event_timestamp",
        "page_id",
        "page_title",
        f"performer_user_text AS {EDITOR}",
        "event_user_is_permanent",
        "rev_minor_edit AS revision_minor_edit",
        "rev_len AS revision_text_bytes",
        *ARRIVAL_ORDER,
    )


def first_creations(create_events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Apply :func:`normalize_create_events` and keep each revision's first event to arrive."""
    return deduplicate_by_key(
        normalize_create_events(create_events, by), ["rev_id", *by], ARRIVAL_ORDER
    )


def enrich_revisions(
    revisions: DataFrame,
    tag_events: DataFrame,
    change_events: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Enrich deduplicated revisions with all observed tags, a revert flag and the size difference.

    Both feeds are first aggregated to one row per revision, so duplicates cannot fan out the join.
    Inputs already partitioned by revision are joined without a shuffle, regardless of ``by``.
    """
    keys = ["rev_id", *by]
    tags = (
        tag_events.selectExpr(*keys, "explode(tags) AS tag")
        .groupBy(*keys)
        .agg(F.expr("sort_array(collect_set(tag)) AS tags"))
    )
    size_diff_sql = (
        f"min_by(length_new - length_old, struct({', '.join(ARRIVAL_ORDER)}))"
    )
    size_diffs = change_events.groupBy(F.expr("revision_new AS rev_id"), *by).agg(
        F.expr(f"{size_diff_sql} AS revision_text_bytes_diff")
    )
    return (
        revisions.transform(_join_revision_details, tags, by)
        .transform(_join_revision_details, size_diffs, by)
        .withColumn("revision_is_identity_revert", flags.is_revert("tags"))
        .selectExpr(
            *by,
            "rev_id",
            "event_timestamp",
            "page_id",
            "page_title",
            EDITOR,
            "event_user_is_permanent",
            "revision_is_identity_revert",
            "revision_minor_edit",
            "revision_text_bytes",
            "revision_text_bytes_diff",
            "coalesce(tags, array()) AS revision_tags",
        )
    )


def aggregate_tag_sets(tag_events: DataFrame) -> DataFrame:
    """Collect the distinct current and prior tags per revision and derive flags from them."""
    zipped_tags = (
        "arrays_zip(coalesce(tags, array()), coalesce(prior_state_tags, array()))"
    )
    return (
        tag_events.selectExpr(
            "rev_id", "meta_id", f"inline_outer({zipped_tags}) AS (tag, prior_tag)"
        )
        .groupBy("rev_id")
        .agg(
            F.expr("count(DISTINCT meta_id) AS tag_events"),
            F.expr("sort_array(collect_set(tag)) AS tags"),
            F.expr("sort_array(collect_set(prior_tag)) AS prior_tags"),
        )
        .withColumns(
            {
                "is_revert": flags.is_revert("tags"),
                "is_mobile": flags.is_mobile("tags"),
                "is_mobile_web": flags.is_mobile_web("tags"),
                "ever_mobile": flags.is_mobile("concat(tags, prior_tags)"),
            }
        )
    )


def serialize_tag_events(tag_events: DataFrame) -> DataFrame:
    """Serialize tag events with arrays as JSON, timestamps as ISO strings and flags as integers."""
    serialized = {
        "rev_timestamp": format_utc_timestamp("rev_timestamp"),
        "meta_dt": format_utc_timestamp("meta_dt", millis=True),
        "rev_minor_edit": F.expr("int(rev_minor_edit)"),
        "tags": json_list("tags"),
        "prior_state_tags": json_list("prior_state_tags"),
    }
    return tag_events.withColumns(serialized).selectExpr(
        "meta_id", "rev_id", "page_title", *serialized
    )


def compute_join_coverage(feeds: FeedRows) -> DataFrame:
    """Count created revisions per hour, along with the matches and orphans in each other feed."""
    time_cols = {
        REVISION_CREATE: "created_at",
        RECENT_TAGS: "tagged_at",
        RECENT_CHANGE: "changed_at",
    }
    all_events = union_all(
        feeds[feed].selectExpr(
            f"{feed.revision_column} AS id", f"{feed.time_column} AS {name}"
        )
        for feed, name in time_cols.items()
    )
    return (
        all_events.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(*(F.expr(f"min({name}) AS {name}") for name in time_cols.values()))
        .groupBy(
            bin_start("coalesce(created_at, tagged_at, changed_at)").alias("hour_start")
        )
        .agg(
            F.expr("count(created_at) AS created"),
            F.expr("count(created_at, changed_at) AS with_change"),
            F.expr("count(created_at, tagged_at) AS with_tags"),
            F.expr(
                "count(changed_at) FILTER (WHERE created_at IS NULL) AS orphan_changes"
            ),
            F.expr("count(tagged_at) FILTER (WHERE created_at IS NULL) AS orphan_tags"),
        )
    )


def audit_messages(messages: DataFrame, domain: str = DOMAIN) -> DataFrame:
    """Count raw messages by feed and ingestion outcome (accepted, or the reason for skipping)."""
    outcomes = union_all(
        decode(messages, feed, domain, carry=("feed", "message_id")).selectExpr(
            "feed", "outcome", "meta_id", "message_id"
        )
        for feed in FEEDS
    )
    return outcomes.groupBy("feed", "outcome").agg(
        F.expr("count(*) AS messages"),
        F.expr("count(DISTINCT meta_id) AS distinct_events"),
        F.expr("min(message_id) AS first_message_id"),
    )


def _join_revision_details(
    revisions: DataFrame, details: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Left join on ``rev_id`` and ``by``, requiring partitioning by ``rev_id`` only.

    Spark shuffles on all equi-join keys, so the ``by`` columns use a range predicate instead.
    """
    aliases = {name: f"details_{name}" for name in ("rev_id", *by)}
    conditions = ["rev_id = details_rev_id"]
    conditions += [f"{name} BETWEEN {aliases[name]} AND {aliases[name]}" for name in by]
    joined = revisions.join(
        details.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), "left"
    )
    return joined.drop(*aliases.values())
