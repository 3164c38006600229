"""Shuffle many small integer records by batching them into a few compressed rows.

One Spark row per token would shuffle several times the corpus size. Instead, each task sorts its
records by destination and emits one compressed *packet* per destination for Spark to shuffle.
Records are the columns of a two-dimensional array of 64-bit integers, with one row per field.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from io import BytesIO
from itertools import batched, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstlens.llm.arrays import find_run_offsets

PACKET_SCHEMA = "key long, packet binary"
EMPTY_PACKET_BATCH = pa.RecordBatch.from_pylist(
    [], pa.schema({"key": pa.int64(), "packet": pa.binary()})
)

_OVERFLOW_THRESHOLD = 2**24 - 1


@dataclass(frozen=True)
class Exchange:
    """Shuffles records of ``fields`` integers to destinations numbered from 0.

    To keep packets large, a task partitions its records at most ``fan_out`` ways. More destinations
    take extra shuffle stages, each routing to a narrower range. Tasks read about ``load`` records
    at a time. ``combine`` is an optional map-side combiner, applied before every shuffle.
    """

    destinations: int
    fields: int
    load: int
    combine: Callable[[np.ndarray], np.ndarray] | None = None
    fan_out: int = 1024

    def send(
        self, destination_ids: np.ndarray, records: Iterable[np.ndarray]
    ) -> pa.RecordBatch:
        """Encode records as ``PACKET_SCHEMA`` rows, keyed for the first shuffle stage."""
        return self._packets([destination_ids, *records], self._spans()[0])

    def deliver_parts(
        self,
        packets_df: DataFrame,
        handler: Callable[[int, np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Call ``handler(destination, records)`` on bounded chunks of each destination's records.

        Spark splits a skewed destination across several tasks.
        """

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (handler(key, chunk) for key, chunk in self._parts(batches))

        return _rebalance_by_key(self._relayed(packets_df)).mapInArrow(
            process_partition, schema
        )

    def deliver_combined(
        self,
        packets_df: DataFrame,
        handler: Callable[[int, np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Call ``handler`` once per destination with its combined records, even if it has none."""
        empty_records = np.zeros((self.fields, 0), np.int64)

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for key, chunks in groupby(self._parts(batches), itemgetter(0)):
                yield handler(key, reduce(merge_chunk, chunks, empty_records))

        def merge_chunk(
            acc: np.ndarray, keyed_chunk: tuple[int, np.ndarray]
        ) -> np.ndarray:
            return self.combine(np.hstack([acc, keyed_chunk[1]]))

        empty_packet = F.lit(_compress_frame([0], [], zstandard.ZstdCompressor()))
        placeholders_df = packets_df.sparkSession.range(self.destinations).select(
            "id", empty_packet
        )
        partitioned_df = (
            self._relayed(packets_df).union(placeholders_df).repartition("key")
        )
        return partitioned_df.sortWithinPartitions("key").mapInArrow(
            process_partition, schema
        )

    def _spans(self) -> list[int]:
        """Return the number of consecutive destinations that share a key at each shuffle stage."""
        spans = [1]
        while spans[0] * self.fan_out < self.destinations:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _relayed(self, packets_df: DataFrame) -> DataFrame:
        def rekey_packets(
            span: int, batches: Iterable[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            return (
                self._packets(chunk, span)
                for _, chunk in self._parts(batches, addressed=True)
            )

        for span in self._spans()[1:]:
            packets_df = _rebalance_by_key(packets_df).mapInArrow(
                partial(rekey_packets, span), PACKET_SCHEMA
            )
        return packets_df

    def _packets(self, addressed: Sequence[np.ndarray], span: int) -> pa.RecordBatch:
        """Build one packet per key, dropping the leading destination field once the key identifies it."""
        if self.combine:
            addressed = self.combine(np.vstack(addressed))
        keys, fields = addressed[0] // span, addressed if span > 1 else addressed[1:]
        if (keys[1:] < keys[:-1]).any():
            order = np.argsort((keys - keys.min()).astype(np.uint16), kind="stable")
            keys, fields = keys.take(order), (field.take(order) for field in fields)
        run_offsets = find_run_offsets(keys)
        packets = pa.array(_encode_packets(fields, run_offsets), pa.binary())
        return pa.record_batch({"key": keys[run_offsets[:-1]], "packet": packets})

    def _parts(
        self, batches: Iterable[pa.RecordBatch], addressed: bool = False
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Decode key-sorted packets into ``(key, records)`` chunks of about ``load`` records."""
        rows = (
            row
            for batch in batches
            for row in zip(batch["key"].to_pylist(), batch["packet"])
        )
        decompressor = zstandard.ZstdDecompressor()
        for key, packets in groupby(rows, itemgetter(0)):
            buffer, num_records = [], 0
            for _, packet in packets:
                if num_records >= self.load:
                    yield key, _drain_buffer(buffer)
                    num_records = 0
                buffer.append(
                    _decode_packet(
                        packet.as_py(), self.fields + addressed, decompressor
                    )
                )
                num_records += buffer[-1].shape[1]
            yield key, _drain_buffer(buffer)


def _rebalance_by_key(df: DataFrame) -> DataFrame:
    """Partition and locally sort rows by ``key``, splitting skewed keys across several tasks."""
    return df.hint("rebalance", "key").sortWithinPartitions("key")


def _drain_buffer(buffer: list[np.ndarray]) -> np.ndarray:
    records = np.hstack(buffer)
    buffer.clear()
    return records


def _encode_packets(
    fields: Iterable[np.ndarray], run_offsets: np.ndarray
) -> list[bytes]:
    """Encode each run of records as one compressed packet."""
    encoded_fields = [_EncodedField.of(field, run_offsets) for field in fields]
    compressor = zstandard.ZstdCompressor(1)
    packets = []
    for run_idx, (start, end) in enumerate(pairwise(run_offsets.tolist())):
        header, blocks = [end - start], []
        for field in encoded_fields:
            overflow_values = field.large[
                field.large_bounds[run_idx] : field.large_bounds[run_idx + 1]
            ]
            header += [field.rising, len(overflow_values), len(field.planes)]
            blocks += [overflow_values, *(plane[start:end] for plane in field.planes)]
        packets.append(_compress_frame(header, blocks, compressor))
    return packets


class _EncodedField(NamedTuple):
    """A field split into up to three byte planes, plus each run's overflow values.

    A field that is non-decreasing within every run is delta-encoded.
    """

    rising: bool
    planes: list[np.ndarray]
    large: np.ndarray
    large_bounds: list[int]

    @classmethod
    def of(cls, field: np.ndarray, run_offsets: np.ndarray) -> _EncodedField:
        field = field.view(np.uint64)
        run_starts = run_offsets[:-1]
        is_decreasing = field[1:] < field[:-1]
        is_decreasing[run_starts[1:] - 1] = False
        values = field
        if is_sorted := not is_decreasing.any():
            values = np.ediff1d(field, to_begin=field[:1])
            values[run_starts] = field[run_starts]
        overflow_idx = np.flatnonzero(values >= _OVERFLOW_THRESHOLD)
        # Add 1 to reserve 0 as the sentinel for an overflow value.
        inline_values = values.astype(np.uint32)
        inline_values += 1
        inline_values[overflow_idx] = 0
        byte_width = -(-int(inline_values.max(initial=0)).bit_length() // 8)
        planes = [
            (inline_values >> 8 * byte).astype(np.uint8) for byte in range(byte_width)
        ]
        overflow_offsets = np.searchsorted(overflow_idx, run_offsets).tolist()
        return cls(
            is_sorted, planes, values[overflow_idx].astype("<u8"), overflow_offsets
        )


def _compress_frame(
    header: list[int], blocks: list[np.ndarray], compressor: zstandard.ZstdCompressor
) -> bytes:
    """Compress into one zstd frame, with a block per byte plane since their distributions differ widely."""
    frame, chunks = compressor.compressobj(), []
    for block in filter(len, (np.array(header, "<i4"), *blocks)):
        chunks += [
            frame.compress(block),
            frame.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*chunks, frame.flush()])


def _decode_packet(
    packet: bytes, num_fields: int, decompressor: zstandard.ZstdDecompressor
) -> np.ndarray:
    stream = BytesIO(decompressor.decompressobj().decompress(packet))
    num_records, *header = np.frombuffer(
        stream.read(4 + 12 * num_fields), "<i4"
    ).tolist()
    records = np.zeros((num_fields, num_records), "<i8")
    for field, (is_delta_encoded, overflow_count, byte_width) in zip(
        records, batched(header, 3)
    ):
        overflow_values = np.frombuffer(stream.read(8 * overflow_count), "<i8")
        for byte in range(byte_width):
            field.view(np.uint8)[byte::8] = np.frombuffer(
                stream.read(num_records), np.uint8
            )
        field -= 1
        if overflow_count:
            field[field < 0] = overflow_values
        if is_delta_encoded:
            field.cumsum(out=field)
    return records
