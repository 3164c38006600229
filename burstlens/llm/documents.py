"""Utilities for processing document text in Spark tasks and joining documents to the results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burstlens.llm.arrays import lengths_to_offsets, iter_row_slices
from burstlens.session import materialize

WORD = r"[^\x20\x09-\x0D]+"

# Bytes of text a task processes at a time. Bounds memory usage and improves CPU cache locality.
SLICE_BYTES = 2**21

# Spark keeps several copies of each Arrow batch it sends to Python, outside its managed memory.
BATCH_BYTES = 8_000_000

# At this row count, a broadcast hash table with a few numeric columns stays under 100 MB.
MAX_BROADCAST_ROWS = 1_000_000


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already configures a limit."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, BATCH_BYTES)


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Configure the Arrow batch size and select ``doc_id`` and ``text`` (empty if null)."""
    configure_arrow_batch_size(docs_df.sparkSession)
    return docs_df.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of at most ``max_bytes`` of text.

    A row that exceeds the limit gets its own slice.
    """
    for batch in batches:
        byte_lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in iter_row_slices(lengths_to_offsets(byte_lengths), max_bytes):
            yield batch.slice(start, end - start)


def map_texts(
    docs_df: DataFrame,
    map_fn: Callable[[pa.Array, pa.Array], pa.RecordBatch],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``map_fn(doc_ids, texts)`` to each slice of documents and return the resulting rows."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_slice in iter_text_slices(batches, max_bytes):
            yield map_fn(batch_slice["doc_id"], batch_slice["text"])

    return select_texts(docs_df).mapInArrow(process_partition, schema)


def broadcast_factory[Built](
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Broadcast ``args`` and return a getter that lazily calls ``factory(*args)`` in tasks.

    The arguments must be plain data of bounded size. The instance is cached in the worker's copy
    of the broadcast, so its caches are reused by later tasks and freed with the broadcast.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow table if ``row_count`` is within the limit; otherwise let it shuffle."""
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def deduplicate_by_doc_id(docs_df: DataFrame) -> DataFrame:
    """Drop null IDs and deduplicate by ``doc_id``, keeping the row whose text sorts first.

    Only the IDs are shuffled to find duplicates, and only the duplicate rows to resolve them.
    """
    docs_df = docs_df.filter(F.col("doc_id").isNotNull())
    duplicate_ids_df = (
        docs_df.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if not (duplicate_id_count := duplicate_ids_df.count()):
        return docs_df
    duplicate_ids_df = broadcast_if_small(
        materialize(duplicate_ids_df), duplicate_id_count
    )
    columns = [F.col(f"`{name.replace('`', '``')}`") for name in docs_df.columns]
    row_struct = F.struct(*columns)
    min_row = F.min_by(
        row_struct, F.struct(text_or_empty(), F.to_json(row_struct))
    ).alias("row")
    deduped_df = (
        docs_df.join(duplicate_ids_df, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(min_row)
    )
    return (
        docs_df.join(duplicate_ids_df, "doc_id", "left_anti")
        .select(*columns)
        .union(deduped_df.select("row.*"))
    )
