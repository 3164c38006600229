"""Audit, compare and merge successive dump snapshots, each of which restates the previous one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstlens.operators.keyed import join_lookup
from burstlens.operators.revisions import EDITOR, filter_article_events, event_outcome
from burstlens.sources.dump import FIELD_COUNT

# Revision columns whose values may change in a newer dump.
RESTATED_COLUMNS = (
    "event_timestamp",
    "page_id",
    "page_title",
    "page_is_deleted",
    EDITOR,
    "revision_text_bytes",
)


def dump_dates(lines: DataFrame) -> list[str]:
    """Return the distinct dump dates of the archived lines, oldest first."""
    return sorted(date for (date,) in lines.select("dump_date").distinct().collect())


def line_outcome() -> Column:
    """Return ``blank`` for an empty line, otherwise the outcome of its parsed event."""
    return F.when(F.expr("line_text = ''"), "blank").otherwise(event_outcome())


def audit_lines(events: DataFrame) -> DataFrame:
    """Count parsed lines per file and outcome, and how many have too few or too many fields."""
    return events.groupBy("file_name", line_outcome().alias("outcome")).agg(
        F.expr("count(*) AS line_count"),
        F.expr(f"count_if(field_count < {FIELD_COUNT}) AS short_lines"),
        F.expr(f"count_if(field_count > {FIELD_COUNT}) AS long_lines"),
        F.expr("min(line_id) AS first_line_id"),
    )


def latest_statements(revisions: DataFrame) -> DataFrame:
    """Return the latest record per revision, by dump date and then line id.

    The result is unaffected by input order, batching or duplicates.
    """
    fields = ", ".join(("dump_date", "line_id", *RESTATED_COLUMNS))
    return (
        revisions.groupBy("revision_id")
        .agg(
            F.expr(f"max(struct({fields})) AS latest"),
            F.expr("min(first_dump_date) AS first_dump_date"),
        )
        .selectExpr("revision_id", "first_dump_date", "latest.*")
    )


def find_renamed_pages(
    old_dump: DataFrame, new_dump: DataFrame, label_sheet: DataFrame
) -> DataFrame:
    """Find pages whose latest title differs between two parsed dumps, with old-title label counts."""
    renamed_df = (
        _get_latest_titles(old_dump)
        .selectExpr("page_id", "page_title AS old_title")
        .join(_get_latest_titles(new_dump), "page_id")
        .filter("old_title != page_title")
    )
    label_counts_df = label_sheet.groupBy(F.expr("page_title AS old_title")).agg(
        F.expr("count(*) AS labels")
    )
    return join_lookup(renamed_df, label_counts_df, ["old_title"], "left").selectExpr(
        "page_id",
        "old_title",
        "page_title AS new_title",
        "line_count AS restated_lines",
        "coalesce(labels, 0) AS labels_on_old_title",
    )


def _get_latest_titles(events: DataFrame) -> DataFrame:
    return (
        filter_article_events(events)
        .filter("NOT ragged AND page_id IS NOT NULL AND page_title IS NOT NULL")
        .groupBy("page_id")
        .agg(
            F.expr(
                "max_by(page_title, struct(event_timestamp, line_id)) AS page_title"
            ),
            F.expr("count(*) AS line_count"),
        )
    )
