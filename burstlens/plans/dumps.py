"""Queries that load, audit and combine raw history dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstlens.jobs.dumps import CountStore, DumpStore, Extract, RevisionTable
from burstlens.jobs.labeling import repair_sheet, write_worklist
from burstlens.operators import snapshots
from burstlens.operators.keyed import union_all
from burstlens.operators.revisions import (
    BOT_REASON,
    EDITOR,
    REVISION_COLUMNS,
    filter_article_events,
)
from burstlens.plans import inputs
from burstlens.session import run_concurrently, new_work_dir
from burstlens.sources.dump import parse_lines, read_dump, write_dumps
from burstlens.sources.sheets import read_sheet, write_sheet
from burstlens.sources.tables import read_table

_EVENT = (
    "event_entity",
    "event_type",
    "event_timestamp",
    "event_comment",
    EDITOR,
    BOT_REASON,
)
_PAGE_EVENT = (*_EVENT, "page_id", "page_title")
_REVISION = (
    "page_namespace",
    "revision_id",
    "revision_text_bytes_diff",
    "revision_tags",
)
_USER = (
    "user_id",
    "user_text_historical",
    "user_groups_historical",
    "user_blocks_historical",
)
EXTRACTS = (
    Extract("revision", (*_PAGE_EVENT, *_REVISION)),
    Extract("page", (*_PAGE_EVENT, "page_title_historical", "page_is_deleted")),
    Extract("user", (*_EVENT, *_USER)),
)


def load_history_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore each archived dump as text files and load its article revisions into a table."""
    store = DumpStore(spark, new_work_dir(spark, "dumps"), REVISION_COLUMNS)
    for dump_date, dump_path in _restore_dumps(spark, data_dir).items():
        store.load(read_dump(spark, dump_path), dump_date)
    return store.revisions()


def extract_dump_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract selected columns of revisions, page events and user events from the dump files."""
    dump_paths = _restore_dumps(spark, data_dir)
    output_dir = new_work_dir(spark, "extracts")

    def run_extract(spec: Extract) -> DataFrame:
        spec.write(spark, dump_paths, f"{output_dir}/{spec.entity}")
        return spark.read.parquet(f"{output_dir}/{spec.entity}")

    return union_all(run_concurrently(spark, run_extract, EXTRACTS))


def damaged_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file, ID and text of lines quarantined for a bad field count or timestamp."""
    lines = read_table(spark, data_dir, "dump_lines")
    store = DumpStore(spark, new_work_dir(spark, "dumps"), columns=())
    for dump_date in snapshots.dump_dates(lines):
        store.load(parse_lines(_filter_by_dump_dates(lines, [dump_date])), dump_date)
    return store.damaged_lines()


def audit_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each dump file's lines by outcome: kept, or the reason they were dropped."""
    return snapshots.audit_lines(parse_lines(read_table(spark, data_dir, "dump_lines")))


def merge_dump_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the dumps into one revision table so later renames and deletions take precedence."""
    lines = read_table(spark, data_dir, "dump_lines")
    events = parse_lines(lines)
    table = RevisionTable(spark, new_work_dir(spark, "revisions"))
    for dump_date in snapshots.dump_dates(lines):
        table.merge(_filter_by_dump_dates(events, [dump_date]), dump_date)
    return table.revisions()


def renamed_pages_between_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages renamed between the oldest and newest dumps and count labels on the old titles."""
    lines = read_table(spark, data_dir, "dump_lines")
    events = parse_lines(lines)
    dates = snapshots.dump_dates(lines)
    oldest_df = _filter_by_dump_dates(events, dates[:1])
    newest_df = _filter_by_dump_dates(events, dates[-1:])
    return snapshots.find_renamed_pages(
        oldest_df, newest_df, inputs.sheet(spark, data_dir)
    )


def relink_stale_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the latest label sheet, updating renamed pages to their titles in the dumps."""
    newest_df = filter_article_events(
        parse_lines(inputs.load_newest_dump_lines(spark, data_dir))
    )
    revisions = union_all([inputs.load_all_revisions(spark, data_dir), newest_df])
    return repair_sheet(
        inputs.sheet(spark, data_dir), revisions, new_work_dir(spark, "sheet")
    )


def extend_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store historical hourly counts, then update them incrementally from the newest dump."""
    store = CountStore(spark, new_work_dir(spark, "counts"))
    store.extend(inputs.load_all_revisions(spark, data_dir), "history")
    newest_df = parse_lines(inputs.load_newest_dump_lines(spark, data_dir))
    store.extend(filter_article_events(newest_df), "newest dump")
    return store.counts()


def worklist_from_dump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the next label sheet from the newest dump's text files and the latest sheet's CSV."""
    work_dir = new_work_dir(spark, "worklist")
    write_sheet(
        inputs.sheet(spark, data_dir).drop("sheet_version"), f"{work_dir}/previous"
    )
    revisions = inputs.load_newest_dump_revisions(spark, data_dir)
    previous_sheet = read_sheet(spark, f"{work_dir}/previous")
    return write_worklist(
        revisions, previous_sheet, f"{work_dir}/sheet", f"{work_dir}/counts"
    )


def _restore_dumps(spark: SparkSession, data_dir: str) -> dict[str, str]:
    lines = read_table(spark, data_dir, "dump_lines")
    return write_dumps(
        lines, snapshots.dump_dates(lines), new_work_dir(spark, "dump-files")
    )


def _filter_by_dump_dates(lines: DataFrame, dump_dates: list[str]) -> DataFrame:
    return lines.filter(F.col("dump_date").isin(dump_dates))
