"""Jobs that prepare sheets for manual labeling and store the resulting labels."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstlens.config import DOMAIN, BurstRule
from burstlens.functions.time import DAY, HOUR
from burstlens.operators import labels
from burstlens.operators.counts import compute_page_counts
from burstlens.operators.revisions import PAGE_HOUR
from burstlens.operators.upserts import merge_into
from burstlens.session import materialize, create_literal_df
from burstlens.sources.csv import write_csv
from burstlens.sources.schemas import LABELS
from burstlens.sources.sheets import write_sheet
from burstlens.sources.versioned import TimePartitionedTable


def write_page_counts(
    revisions: DataFrame, folder: str, width: timedelta = HOUR, domain: str = DOMAIN
) -> DataFrame:
    """Write counts for all pages as CSV, overwriting existing output, and return them."""
    counts = materialize(compute_page_counts(revisions, width, domain))
    write_csv(counts, folder)
    return counts


def write_worklist(
    revisions: DataFrame,
    previous_sheet: DataFrame,
    sheet_folder: str,
    counts_folder: str,
    width: timedelta = HOUR,
    rule: BurstRule = BurstRule(),
    domain: str = DOMAIN,
) -> DataFrame:
    """Write counts for all pages and the next label sheet, and return the sheet's rows.

    The sheet lists burst candidates in time order, with labels carried forward from
    ``previous_sheet``. Once completed, it serves as the training labels and as the previous sheet
    for the next run.
    """
    counts = write_page_counts(revisions, counts_folder, width, domain)
    worklist = labels.carry_forward_labels(
        labels.filter_candidates(counts, rule), previous_sheet
    )
    sorted_worklist = worklist.orderBy("event_timestamp", "page_id")
    sheet = materialize(
        sorted_worklist.withColumn("label_id", F.monotonically_increasing_id())
    )
    write_sheet(sheet, sheet_folder)
    return sheet.drop("label_id")


def repair_sheet(sheet: DataFrame, revisions: DataFrame, folder: str) -> DataFrame:
    """Write a sheet with stale titles relinked, keeping unmatched labels.

    Returns each label with its relink status.
    """
    relinked = materialize(labels.relink(sheet, revisions))
    repaired = relinked.select(
        "label_id", *PAGE_HOUR, "page_id", *labels.ANNOTATION_COLUMNS
    )
    write_sheet(repaired.orderBy("label_id"), folder)
    return relinked


class LabelTable:
    """A table of the latest valid label for each page-hour across all merged sheets."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = dict(labels.verdicts(create_literal_df(spark, LABELS)).dtypes)
        self._table = TimePartitionedTable(
            spark, folder, schema, "event_timestamp", 28 * DAY
        )

    def merge(self, sheet: DataFrame) -> None:
        """Upsert a sheet with a ``sheet_version`` column. Idempotent and order-independent."""
        merge_into(self._table, labels.verdicts(sheet), labels.latest_verdicts)

    def verdicts(self) -> DataFrame:
        """Return one row per page-hour; ``disputed`` is true if its valid labels ever differed."""
        return self._table.read()
