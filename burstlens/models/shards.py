"""Partition training data for iterative fitting and sum NumPy results across partitions."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of partial sums merged by a single process.
FAN_IN = 32

_PARTIAL = "shard bigint, total binary"

type Measure = Callable[[np.ndarray], np.ndarray]
type ShardMeasure = Callable[[Iterator[np.ndarray], int], np.ndarray]


@dataclass(frozen=True)
class Shards:
    """A cached DataFrame with ``count`` partitions."""

    rows: DataFrame
    count: int

    def total(self, block_fn: Measure) -> np.ndarray:
        """Sum ``block_fn(matrix)`` over all row blocks and return a flat array."""
        return self.total_by_shard(lambda blocks, _shard: sum(map(block_fn, blocks)))

    def total_by_shard(self, shard_fn: ShardMeasure) -> np.ndarray:
        """Sum ``shard_fn(blocks, shard)`` over all shards, loading one block at a time per task.

        Partial sums are tree-aggregated in shard order, so the result does not depend on task
        completion order or retries. All columns must be numeric or boolean.
        """

        def aggregate_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (_batch_to_matrix(batch) for batch in batches if batch.num_rows)
            if (first := next(blocks, None)) is not None:
                shard = TaskContext.get().partitionId()
                yield from _serialize_partial_sum(
                    shard, shard_fn(chain([first], blocks), shard)
                ).to_batches()

        def merge_group(partials: pa.Table) -> pa.Table:
            return _serialize_partial_sum(
                partials["parent"][0].as_py(), _merge_partial_sums(partials)
            )

        partials_df = self.rows.mapInArrow(aggregate_shard, _PARTIAL)
        num_partials = self.count
        while num_partials > FAN_IN:
            groups = partials_df.withColumn(
                "parent", F.expr(f"shard div {FAN_IN}")
            ).groupBy("parent")
            partials_df = groups.applyInArrow(merge_group, _PARTIAL)
            num_partials = math.ceil(num_partials / FAN_IN)
        return _merge_partial_sums(partials_df.toArrow())


def partition_into_shards(rows: DataFrame, count: int) -> DataFrame:
    """Hash-partition by ``row_pos`` into ``count`` shards, each in pseudorandom order.

    Row placement depends only on ``row_pos`` and ``count``, not on the input files. Seeded fits are
    therefore reproducible, and a lost partition is recomputed identically.
    """
    return rows.repartition(count, "row_pos").sortWithinPartitions(
        F.xxhash64("row_pos")
    )


@contextmanager
def sharded(rows: DataFrame, count: int, columns: Sequence[str]) -> Iterator[Shards]:
    """Partition ``rows`` into shards and cache the selected ``columns``, unpersisting on exit."""
    cached_df = partition_into_shards(rows, count).selectExpr(*columns).persist()
    try:
        yield Shards(cached_df, count)
    finally:
        cached_df.unpersist()


def list_column_to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix. Nulls become NaN."""
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), width)
    )


def _batch_to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    return np.column_stack(columns).astype(np.float64, copy=False)


def _serialize_partial_sum(shard: int, total: np.ndarray) -> pa.Table:
    return pa.table(
        {"shard": [shard], "total": [np.asarray(total, np.float64).tobytes()]}
    )


def _merge_partial_sums(partials: pa.Table) -> np.ndarray:
    return sum(
        np.frombuffer(total) for total in partials.sort_by("shard")["total"].to_pylist()
    )
