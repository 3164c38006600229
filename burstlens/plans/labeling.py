"""Queries that prepare label sheets and validate manual annotations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstlens.jobs.labeling import LabelTable, write_page_counts, write_worklist
from burstlens.operators import labels
from burstlens.operators.counts import compute_page_counts
from burstlens.operators.keyed import union_all
from burstlens.operators.revisions import EDITOR
from burstlens.plans import inputs
from burstlens.plans.inputs import MONTH
from burstlens.session import run_concurrently, new_work_dir
from burstlens.sources.sheets import read_sheet, write_sheet
from burstlens.sources.tables import read_table


def hourly_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write revision and editor counts per article and hour, with a page history URL."""
    return write_page_counts(
        inputs.load_all_revisions(spark, data_dir), new_work_dir(spark, "counts")
    )


def labeling_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sheet of burst candidates, prefilled with labels from the previous sheet."""
    output_dir = new_work_dir(spark, "worklist")
    revisions = inputs.load_all_revisions(spark, data_dir)
    previous_sheet = inputs.sheet(spark, data_dir, inputs.PREVIOUS_SHEET)
    return write_worklist(
        revisions, previous_sheet, f"{output_dir}/sheet", f"{output_dir}/counts"
    )


def label_sheet_csv_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip every label sheet through CSV, simulating the exchange with annotators."""
    all_labels = read_table(spark, data_dir, "burst_labels")
    sheets_dir = new_work_dir(spark, "sheets")

    def round_trip_sheet(version: int) -> DataFrame:
        path = f"{sheets_dir}/sheet-{version}"
        write_sheet(inputs.sheet(spark, data_dir, version).drop("sheet_version"), path)
        return read_sheet(spark, path).withColumn("sheet_version", F.lit(version))

    reloaded_sheets = run_concurrently(
        spark, round_trip_sheet, labels.list_sheet_versions(all_labels)
    )
    return union_all([all_labels.limit(0), *reloaded_sheets])


def validate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each row of the latest sheet as valid for training, or give its rejection reason."""
    return inputs.load_validated_labels(spark, data_dir)


def label_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sheet's keys with the current candidates, marking them carried, stale or new."""
    all_labels = read_table(spark, data_dir, "burst_labels")
    candidates = labels.filter_candidates(
        compute_page_counts(inputs.load_all_revisions(spark, data_dir))
    )
    return labels.compute_key_overlap(
        candidates, all_labels, labels.list_sheet_versions(all_labels)
    )


def merge_label_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the sheets sequentially, keeping the latest valid label for each page-hour."""
    table = LabelTable(spark, new_work_dir(spark, "labels"))
    for version in labels.list_sheet_versions(
        read_table(spark, data_dir, "burst_labels")
    ):
        table.merge(inputs.sheet(spark, data_dir, version))
    return table.verdicts()


def labeled_page_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month's revisions for pages on the latest sheet, including unlabeled hours."""
    revisions = inputs.load_month_revisions(spark, data_dir).selectExpr(
        "revision_id",
        "event_timestamp",
        "page_id",
        "page_title",
        EDITOR,
        "event_comment",
        "revision_text_bytes_diff",
        "revision_tags",
    )
    history = labels.get_page_history(revisions, inputs.sheet(spark, data_dir), MONTH)
    return history.selectExpr(*revisions.columns, "in_labeled_hour")
