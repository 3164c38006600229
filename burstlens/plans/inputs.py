"""Date ranges, sheet versions, run timestamps and input loaders shared by the queries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstlens.config import Period
from burstlens.models import splits
from burstlens.operators import labels, snapshots
from burstlens.operators.features import FEATURES
from burstlens.operators.ordering import NumberedRows
from burstlens.operators.revisions import filter_article_events, filter_titled_in_period
from burstlens.session import new_work_dir
from burstlens.sources.dump import read_dump, write_dump
from burstlens.sources.feature_table import FeatureTable
from burstlens.sources.landing import LandingZone
from burstlens.sources.tables import read_feeds, read_table
from burstlens.streaming.listener import Listener
from burstlens.streaming.replay import replay

MONTH = Period.month(2025, 8)
TWO_MONTHS = Period(MONTH.start, Period.month(2025, 9).end)
PREVIOUS_SHEET, LATEST_SHEET = 2, 3

# The scheduled live run, the run after pending messages are ingested, and a later fresh start.
LIVE_RUN = datetime(2025, 10, 6, 22, 30, tzinfo=UTC)
NEXT_LIVE_RUN = datetime(2025, 10, 7, 2, tzinfo=UTC)
FRESH_START = datetime(2025, 10, 7, 16, tzinfo=UTC)
BACKTEST_RUNS = tuple(datetime(2025, 10, 6, hour, tzinfo=UTC) for hour in range(18, 24))


def load_all_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all article revisions from the edit history, with no date filter."""
    return filter_article_events(read_table(spark, data_dir, "edit_history"))


def load_month_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the article revisions in ``MONTH`` that have a page title."""
    return filter_titled_in_period(load_all_revisions(spark, data_dir), MONTH)


def load_newest_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "dump_lines")
    return lines.filter(F.col("dump_date").isin(snapshots.dump_dates(lines)[-1:]))


def load_newest_dump_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest dump to text files and read its article revisions back."""
    dump_dir = new_work_dir(spark, "dump")
    write_dump(load_newest_dump_lines(spark, data_dir), dump_dir)
    return filter_article_events(read_dump(spark, dump_dir))


def sheet(spark: SparkSession, data_dir: str, version: int = LATEST_SHEET) -> DataFrame:
    return read_table(spark, data_dir, "burst_labels").filter(
        f"sheet_version = {version:d}"
    )


def load_validated_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest sheet's labels with their validation status."""
    edited_page_hours = labels.get_edited_page_hours(
        load_month_revisions(spark, data_dir)
    )
    return labels.validate(sheet(spark, data_dir), edited_page_hours, MONTH)


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest sheet's valid labels with their target and feature columns."""
    return labels.training_rows(
        load_month_revisions(spark, data_dir), sheet(spark, data_dir), MONTH
    )


def load_numbered_training_rows(spark: SparkSession, data_dir: str) -> NumberedRows:
    return splits.number_rows_by_time(training_rows(spark, data_dir))


def round_trip_feature_table(spark: SparkSession, data_dir: str) -> FeatureTable:
    """Save the training table as CSV and reload it via its manifest, as a training job would."""
    table_dir = new_work_dir(spark, "features")
    FeatureTable(training_rows(spark, data_dir), FEATURES).save(table_dir)
    return FeatureTable.load(spark, table_dir)


def copy_landing_zone(spark: SparkSession, data_dir: str) -> LandingZone:
    """Create a landing zone populated from the feed tables in ``data_dir``."""
    zone = LandingZone(spark, new_work_dir(spark, "landing"))
    zone.import_rows(read_feeds(spark, data_dir))
    return zone


def build_caught_up_zone(spark: SparkSession, data_dir: str) -> LandingZone:
    """Copy the landing zone and merge in pending messages, restarting the stream halfway."""
    zone = copy_landing_zone(spark, data_dir)
    messages = read_table(spark, data_dir, "feed_messages")
    listener = Listener(zone, merge=True)
    replay([messages], listener.start, new_work_dir(spark, "inbox"), clock="message_id")
    return zone
