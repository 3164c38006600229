"""Read input tables from a data directory with one ``<table>.parquet`` file or directory each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from burstlens.sources import schemas
from burstlens.sources.feeds import FEEDS, FeedRows

TABLE_SCHEMAS = {
    "edit_history": schemas.HISTORY,
    "dump_lines": schemas.DUMP_LINES,
    "burst_labels": schemas.LABELS,
    "feed_messages": schemas.FEED_MESSAGES,
    "page_summaries": schemas.PAGE_SUMMARIES,
    "model_trees": schemas.MODEL_TREES,
    **{feed.name: feed.columns for feed in FEEDS},
}

# Cap the micro-batch size to limit how much of a backlog is reprocessed after a failure.
MAX_BATCH_BYTES = 2**39


def read_with_schema(spark: SparkSession, table_name: str, *paths: str) -> DataFrame:
    """Read Parquet files using the schema of ``table_name``."""
    return spark.read.schema(schemas.to_ddl(TABLE_SCHEMAS[table_name])).parquet(*paths)


def stream_with_schema(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    """Stream a directory of Parquet files using the schema of ``table_name``."""
    reader = spark.readStream.schema(schemas.to_ddl(TABLE_SCHEMAS[table_name]))
    return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_with_schema(spark, table_name, f"{data_dir}/{table_name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    # The file stream source requires a directory or a glob; this glob also matches a single file.
    return stream_with_schema(spark, table_name, f"{data_dir}/{{{table_name}.parquet}}")


def read_feeds(spark: SparkSession, data_dir: str) -> FeedRows:
    """Read the three landing tables from the data directory."""
    return {feed: read_table(spark, data_dir, feed.name) for feed in FEEDS}
