"""History dump files: headerless, unquoted, tab-separated text, plain or compressed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstlens.functions.text import parse_boolean, parse_integer, parse_text
from burstlens.functions.time import parse_dump_time
from burstlens.session import create_literal_df
from burstlens.sources.schemas import DUMP_LINES, HISTORY

FIELD_COUNT = len(HISTORY)

_PARSERS = {
    "string": parse_text,
    "bigint": parse_integer,
    "boolean": parse_boolean,
    "timestamp": parse_dump_time,
}


def read_dump(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read and parse dump files with :func:`parse_lines`, adding ``file_name`` and ``line_id``.

    Plain and bzip2 files are split across tasks. A split has fewer lines than bytes, so adding the
    line index to the split's byte offset preserves file order without a shuffle.
    """
    lines_df = spark.read.text(
        paths if isinstance(paths, str) else list(paths), lineSep="\n"
    )
    row_index = (
        "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33)"
    )
    line_id = f"_metadata.file_block_start + {row_index} AS line_id"
    return parse_lines(
        lines_df.selectExpr("_metadata.file_name", line_id, "value AS line_text")
    )


def read_dumps(
    spark: SparkSession, dumps: Mapping[str, str | Sequence[str]]
) -> DataFrame:
    """Read and union several dumps, adding each dump's key in ``dumps`` as ``dump_date``."""
    dump_dfs = (
        read_dump(spark, dumps[date]).withColumn("dump_date", F.lit(date))
        for date in dumps
    )
    return reduce(
        DataFrame.unionByName,
        dump_dfs,
        parse_lines(create_literal_df(spark, DUMP_LINES)),
    )


def write_dump(lines_df: DataFrame, output_dir: str, compression: str = "none") -> None:
    """Write the ``line_text`` of archived lines as dump files in a new directory."""
    lines_df.select("line_text").write.text(
        output_dir, compression=compression, lineSep="\n"
    )


def write_dumps(
    lines_df: DataFrame, dump_dates: Sequence[str], output_dir: str
) -> dict[str, str]:
    """Write archived lines partitioned by dump in one pass, and return each dump's directory."""
    dump_index = F.array_position(
        F.lit(list(dump_dates)).cast("array<string>"), F.col("dump_date")
    )
    indexed_df = lines_df.select("line_text", dump_index.alias("dump"))
    indexed_df.write.partitionBy("dump").text(output_dir, lineSep="\n")
    return {date: f"{output_dir}/dump={n}" for n, date in enumerate(dump_dates, 1)}


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line_text`` into typed history columns, adding ``field_count`` and ``ragged``.

    Parsing is permissive and drops no lines: empty, missing and malformed fields are null, and
    extra fields are ignored. Quotes and backslashes are literal, so titles stay verbatim. Column
    pruning means Spark converts only the fields used downstream.
    """
    # The one-element explode stops predicate pushdown from repeating the split for each condition.
    fields_df = lines_df.withColumn(
        "fields", F.expr(r"explode(array(split(line_text, '\t', -1)))")
    )
    columns = {
        name: _PARSERS[dtype](f"get(fields, {position})")
        for position, (name, dtype) in enumerate(HISTORY.items())
    }
    columns["field_count"] = F.expr("size(fields)")
    columns["ragged"] = F.expr(f"size(fields) != {FIELD_COUNT}")
    return fields_df.withColumns(columns).drop("fields")
