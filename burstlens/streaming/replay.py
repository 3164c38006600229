"""Replay archived rows through a streaming job in arrival order, e.g. for a backfill."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from burstlens.operators.keyed import union_all
from burstlens.session import run_concurrently


def replay(
    archives: Sequence[DataFrame],
    start_job: Callable[..., StreamingQuery],
    staging_dir: str,
    clock: str = "meta_dt",
    num_chunks: int = 2,
) -> None:
    """Feed the archives to a streaming job in chunks that cover equal ranges of ``clock``.

    ``clock`` is a non-null timestamp or integer column. ``start_job`` receives one stream per
    archive, and its query must terminate once it has caught up. The job is restarted for each
    chunk and resumes from its checkpoint. ``staging_dir`` must be a new directory.
    """
    spark = archives[0].sparkSession
    clock_values = union_all(df.selectExpr(f"{clock} AS tick") for df in archives)
    is_timestamp = clock_values.dtypes == [("tick", "timestamp")]
    to_long, from_long = (
        ("unix_micros", "timestamp_micros") if is_timestamp else ("bigint", "bigint")
    )
    first, last = clock_values.selectExpr(
        f"{to_long}(min(tick))", f"{to_long}(max(tick))"
    ).first()
    if first is None:
        return
    boundaries = sorted(
        {first + (last + 1 - first) * i // num_chunks for i in range(num_chunks + 1)}
    )

    def stage_chunk(predicate: str, archive_index: int) -> DataFrame:
        df = archives[archive_index]
        path = f"{staging_dir}/{archive_index}"
        df.filter(predicate).write.parquet(path, mode="append")
        return spark.readStream.schema(df.schema).parquet(path)

    for start, end in pairwise(boundaries):
        predicate = f"{clock} BETWEEN {from_long}({start}) AND {from_long}({end - 1})"
        streams = run_concurrently(
            spark, partial(stage_chunk, predicate), range(len(archives))
        )
        start_job(*streams).awaitTermination()
