"""Spreadsheet-compatible CSV I/O: UTF-8, header row, doubled quotes, UTC times, no trimming."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime
from fnmatch import fnmatch

from pyspark.sql import DataFrame, SparkSession

from burstlens.sources.files import Files
from burstlens.sources.schemas import Columns, to_ddl

logger = logging.getLogger(__name__)

UNNAMED_COLUMN = "_c0"

_CSV_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8", "timeZone": "UTC"}
_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
    "lineSep": "\n",
}
_READ_OPTIONS = {
    "multiLine": True,
    "enforceSchema": False,
    "charToEscapeQuoteEscaping": '"',
    # Skip local checksum verification: users edit sheets in place, leaving stale .crc files.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write ``df`` to ``output_dir`` as standard CSV part files, replacing any previous output.

    Users edit sheets in place, so previous output is backed up to ``<output_dir>.editions`` and is
    replaced only after the write completes. Raises ``FileExistsError`` if other files are present.
    """
    fs = Files(df.sparkSession)
    writer = df.write.options(**_CSV_OPTIONS, **_WRITE_OPTIONS)
    output_dir = fs.qualified(output_dir)
    if not fs.exists(output_dir):
        writer.csv(output_dir)
        return
    if unexpected_files := [
        name for name in fs.children(output_dir) if not fnmatch(name, "part-*.csv")
    ]:
        raise FileExistsError(
            f"{output_dir} holds more than an earlier output: {unexpected_files[:3]}"
        )
    version_prefix = f"{output_dir}.editions/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    writer.csv(f"{version_prefix}-new")
    fs.move(output_dir, f"{version_prefix}-replaced")
    fs.move(f"{version_prefix}-new", output_dir)
    logger.info(
        "replaced %s; its earlier content is in %s-replaced", output_dir, version_prefix
    )


def read_csv(
    spark: SparkSession, path: str, dtypes: Columns, required: Iterable[str]
) -> DataFrame:
    """Read a CSV file or directory, matching columns by header name rather than position.

    Columns not in ``dtypes`` are strings, and an unnamed first column is :data:`UNNAMED_COLUMN`.
    Empty fields are null. All files in a directory must have the same header.
    """
    header = spark.read.options(**_CSV_OPTIONS, **_READ_OPTIONS).csv(path).columns
    if missing := [name for name in required if name not in header]:
        raise ValueError(f"{path} lacks the columns {missing}")
    schema = to_ddl(
        {
            "" if name == UNNAMED_COLUMN else name: dtypes.get(name, "string")
            for name in header
        }
    )
    return (
        spark.read.options(**_CSV_OPTIONS, **_READ_OPTIONS)
        .csv(path, schema=schema)
        .toDF(*header)
    )
