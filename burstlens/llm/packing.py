"""Hierarchical packing of documents into training sequences of several context sizes.

Documents are tokenized and split at the maximum context size. The segments are hash-partitioned
into groups of bounded size, so a long document or a large source is spread across the cluster and
token ids are shuffled only once. Within a group:

1. each segment is assigned to the shortest tier that fits it;
2. tiers are packed from longest to shortest, longest segment first;
3. a window's free space is filled with whole segments from shorter tiers, then by splitting one;
4. the windows of a tier are batched into training steps of similar attention cost.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstlens.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    concat_ranges,
    offsets_to_row_indices,
    to_binary,
)
from burstlens.llm.documents import map_texts, text_or_empty
from burstlens.llm.tokenizing import broadcast_encoder

_CHUNK_SCHEMA = "doc_id long, start long, doc_tokens long, ids binary"
_PACKED_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " tier long, step_id long, ids binary"
)

# Number of low bits in a sequence or step id that hold its index within the group.
_GROUP_SHIFT = 24


@dataclass(frozen=True)
class Packing:
    """``tiers`` are the context sizes, ascending; each step trains on ``step_tokens`` of one tier.

    A window of the longest tier is padded by up to ``slack`` tokens to avoid splitting a document.
    Documents are packed in groups of about ``group_bytes`` of text.
    """

    tiers: tuple[int, ...] = (256, 512, 1024)
    step_tokens: int = 16_384
    slack: int = 4
    group_bytes: int = 2**22

    def __post_init__(self) -> None:
        if (
            not self.tiers
            or self.tiers[0] < 1
            or list(self.tiers) != sorted(set(self.tiers))
        ):
            raise ValueError("tiers must be positive and rising")
        if self.step_tokens < self.tiers[-1]:
            raise ValueError("a step must hold a window of the longest tier")


class Segment(NamedTuple):
    """A slice of ``length`` tokens from input row ``row``, starting at offset ``skip``."""

    length: int
    row: int
    skip: int


class ContextWindow(NamedTuple):
    tier: int
    pieces: list[Segment]

    @property
    def cost(self) -> int:
        """Attention cost: the sum of squared segment lengths, as attention stays within a segment."""
        return sum(segment.length**2 for segment in self.pieces)


def pack_documents(
    docs_df: DataFrame, tokenizer: str, eos_id: int, settings: Packing = Packing()
) -> DataFrame:
    """Pack documents into sequences, returning one row per segment with its position.

    A document is its token ids followed by ``eos_id``, ``doc_tokens`` in total, and each token is in
    exactly one segment. A segment stores ``length`` tokens from ``start`` in ``ids``, as little-endian
    unsigned 32-bit integers, and is placed at ``offset`` in ``sequence_id``. The sequence has length
    ``tier`` and belongs to ``step_id``. Shorter-tier sequences are exactly full; only a group's last
    sequence can need more than ``slack`` padding. Sequence and step ids are not consecutive.

    Null or empty text yields only the EOS token, and long text yields multiple segments. Duplicate
    rows are packed separately, and null document ids are preserved. Ties between segments are broken
    by id and content, so the result does not depend on input order or partitioning.
    """
    encoder, dtype = broadcast_encoder(docs_df.sparkSession, tokenizer, eos_id)
    total_bytes = docs_df.agg(F.sum(F.octet_length(text_or_empty()) + 1)).first()[0]
    num_groups = math.ceil((total_bytes or 1) / settings.group_bytes)

    def tokenize_and_chunk(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        return _chunk_documents(doc_ids, *encoder()(texts), settings.tiers[-1])

    def pack(key: tuple[pa.Scalar], chunks: pa.Table) -> pa.Table:
        return _pack_group(key[0].as_py(), chunks, dtype, settings)

    return (
        map_texts(docs_df, tokenize_and_chunk, _CHUNK_SCHEMA)
        .withColumn(
            "group", F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(num_groups))
        )
        .groupBy("group")
        .applyInArrow(pack, _PACKED_SCHEMA)
    )


def assemble_sequences(segments_df: DataFrame, pad_id: int) -> DataFrame:
    """Return one row per sequence, with its ``ids`` padded to its tier and its segment ``lengths``."""
    sorted_segments = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids,
        (4 * F.col("tier")).cast("int"),
        F.lit(pad_id.to_bytes(4, "little")),
    )
    group_keys = ("step_id", "sequence_id", "tier")
    return (
        segments_df.groupBy(*group_keys)
        .agg(sorted_segments.alias("pieces"))
        .select(
            *group_keys,
            F.col("pieces.length").alias("lengths"),
            padded_ids.alias("ids"),
        )
    )


def fill_windows(lengths: Sequence[int], settings: Packing) -> Iterator[ContextWindow]:
    """Bin-pack rows into context windows by length. No length may exceed the longest tier."""
    tiers = settings.tiers
    pools: list[list[Segment]] = [[] for _ in tiers]

    def add_to_pool(segment: Segment) -> None:
        insort(pools[bisect_left(tiers, segment.length)], segment)

    for row_idx, length in enumerate(lengths):
        add_to_pool(Segment(length, row_idx, 0))
    for tier_idx, tier in reversed(list(enumerate(tiers))):
        max_padding = settings.slack if tier == tiers[-1] else 0
        while pools[tier_idx]:
            segments, remaining = [], tier
            for pool in pools[tier_idx::-1]:
                while num_fitting := bisect_left(pool, (remaining + 1,)):
                    segments.append(pool.pop(num_fitting - 1))
                    remaining -= segments[-1].length
            if remaining > max_padding and any(pools):
                length, row_idx, start = next(filter(None, pools)).pop(0)
                segments.append(Segment(remaining, row_idx, start))
                add_to_pool(Segment(length - remaining, row_idx, start + remaining))
                remaining = 0
            yield ContextWindow(tiers[-1] if remaining else tier, segments)


def balance_steps(
    windows: Iterator[ContextWindow], step_tokens: int
) -> Iterator[tuple[ContextWindow, ...]]:
    """Batch windows of the same tier and similar cost into steps, to avoid straggler devices."""
    sorted_windows = sorted(
        windows, key=lambda window: (window.tier, window.cost), reverse=True
    )
    for tier, tier_windows in groupby(sorted_windows, key=lambda window: window.tier):
        yield from batched(tier_windows, step_tokens // tier)


def _chunk_documents(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, max_length: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(offsets)
    chunk_counts = -(-doc_lengths // max_length)
    doc_idx = offsets_to_row_indices(lengths_to_offsets(chunk_counts))
    starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * max_length
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": starts,
            "doc_tokens": doc_lengths[doc_idx],
            "ids": to_binary(
                token_ids, np.append(offsets[doc_idx] + starts, len(token_ids))
            ),
        }
    )


def _pack_group(
    group_id: int, chunks: pa.Table, dtype: str, settings: Packing
) -> pa.Table:
    chunks = chunks.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")]
    )
    token_ids, chunk_offsets = from_binary(chunks["ids"], dtype)
    steps = balance_steps(
        fill_windows(np.diff(chunk_offsets).tolist(), settings), settings.step_tokens
    )
    placements = []
    sequence_id = group_id << _GROUP_SHIFT
    for step_id, step in enumerate(steps, group_id << _GROUP_SHIFT):
        for window in step:
            offset = 0
            for segment in window.pieces:
                placements.append((*segment, sequence_id, offset, window.tier, step_id))
                offset += segment.length
            sequence_id += 1
    lengths, row_idx, starts, *placement_columns = np.array(placements, np.int64).T
    return pa.table(
        {
            "doc_id": chunks["doc_id"].take(row_idx),
            "start": chunks["start"].to_numpy()[row_idx] + starts,
            "length": lengths,
            "doc_tokens": chunks["doc_tokens"].take(row_idx),
            **dict(
                zip(("sequence_id", "offset", "tier", "step_id"), placement_columns)
            ),
            "ids": to_binary(
                token_ids[
                    concat_ranges(chunk_offsets[row_idx] + starts, lengths)
                ].astype("<u4"),
                lengths_to_offsets(lengths),
            ),
        }
    )
