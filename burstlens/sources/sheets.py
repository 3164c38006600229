"""Read and write label sheets, the CSV files in which annotators record the cause of each burst."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from burstlens.sources.csv import UNNAMED_COLUMN, read_csv, write_csv

# Allowed label classes. The label column's header is a comma-separated list of them.
CLASSES = ("EVENT", "EDIT_WAR", "VANDALISM", "NONE", "MOVED_OR_DELETED")
COLUMN_HEADERS = {
    "label": ", ".join(CLASSES),
    "second_class": "SECOND_CLASS",
    "label_comment": "COMMENT",
}

_TYPES = {UNNAMED_COLUMN: "bigint", "event_timestamp": "timestamp", "page_id": "bigint"}


def write_sheet(df: DataFrame, output_dir: str) -> None:
    """Write a label sheet, with ``label_id`` as an unnamed first column."""
    other_columns = [name for name in df.columns if name != "label_id"]
    headers = [COLUMN_HEADERS.get(name, name) for name in other_columns]
    write_csv(df.select("label_id", *other_columns).toDF("", *headers), output_dir)


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read labels from a sheet, ignoring extra columns such as the counts shown to annotators.

    Raise ``ValueError`` if the row ID, timestamp, title or label column is missing.
    """
    required_columns = (
        UNNAMED_COLUMN,
        "event_timestamp",
        "page_title",
        COLUMN_HEADERS["label"],
    )
    sheet_df = read_csv(spark, path, _TYPES, required_columns)
    headers = {
        "label_id": UNNAMED_COLUMN,
        **{name: name for name in ("event_timestamp", "page_title", "page_id")},
        **COLUMN_HEADERS,
    }

    def column_or_null(header: str) -> str:
        null_expr = f"CAST(NULL AS {_TYPES.get(header, 'string')})"
        return f"`{header}`" if header in sheet_df.columns else null_expr

    return sheet_df.selectExpr(
        *(f"{column_or_null(header)} AS {name}" for name, header in headers.items())
    )
