"""Jobs that build the feature table used to train all model families."""

from __future__ import annotations

from pyspark.sql import DataFrame

from burstlens.config import FeatureSettings, Period
from burstlens.operators import labels
from burstlens.operators.features import FEATURES, HAS_FULL_WINDOW
from burstlens.operators.keyed import union_all
from burstlens.operators.revisions import (
    PAGE_HOUR,
    REVISION_COLUMNS,
    filter_titled_in_period,
)
from burstlens.session import materialize
from burstlens.sources.csv import write_csv
from burstlens.sources.feature_table import FeatureTable


def write_feature_table(
    revisions: DataFrame,
    sheet: DataFrame,
    period: Period,
    folder: str,
    settings: FeatureSettings = FeatureSettings(),
) -> FeatureTable:
    """Write features and targets for the sheet's usable labels, overwriting any existing table.

    The ``unused_labels/`` subfolder lists each excluded label with the reason, such as a typo or
    an hour without revisions, so annotators can correct the sheet.
    """
    revisions = filter_titled_in_period(revisions, period)
    rows = labels.training_rows(revisions, sheet, period, settings, with_warm_up=True)
    return _write_feature_table(rows, sheet, period, folder, settings)


def extend_feature_table(
    existing_revisions: DataFrame,
    new_revisions: DataFrame,
    sheet: DataFrame,
    period: Period,
    folder: str,
    settings: FeatureSettings = FeatureSettings(),
) -> FeatureTable:
    """Incrementally update a table built from ``existing_revisions`` with ``new_revisions``.

    The sheet may have new labels and the period may end later. Features are computed only for
    labels missing from the table or affected by the new revisions. The result matches a full
    rebuild, so the update is idempotent.
    """
    existing_revisions = filter_titled_in_period(existing_revisions, period).select(
        *REVISION_COLUMNS
    )
    new_revisions = materialize(
        filter_titled_in_period(new_revisions, period).select(*REVISION_COLUMNS)
    )
    stored_rows = FeatureTable.load(sheet.sparkSession, folder).rows
    unaffected_rows = materialize(
        labels.filter_unaffected_page_hours(stored_rows, new_revisions)
    )
    pending_labels = sheet.join(unaffected_rows, "label_id", "left_anti")
    rows = labels.training_rows(
        existing_revisions.union(new_revisions),
        pending_labels,
        period,
        settings,
        with_warm_up=True,
    )
    return _write_feature_table(
        union_all([rows, unaffected_rows]), sheet, period, folder, settings
    )


def _write_feature_table(
    rows: DataFrame,
    sheet: DataFrame,
    period: Period,
    folder: str,
    settings: FeatureSettings,
) -> FeatureTable:
    """Write the feature table and the report of unused labels.

    ``rows`` covers every valid label whose hour has revisions, so the history is not rescanned.
    """
    rows = materialize(rows)
    table = FeatureTable(rows.filter(HAS_FULL_WINDOW), FEATURES)
    table.save(folder)
    validated_labels = labels.validate(
        sheet, rows.select(*PAGE_HOUR).distinct(), period, settings
    )
    write_csv(validated_labels.filter("status != 'ok'"), f"{folder}/unused_labels")
    return table
