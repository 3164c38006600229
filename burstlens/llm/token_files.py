"""Read and write a tokenized corpus as flat binary files that a trainer can memory-map.

The corpus is sorted by ``doc_id`` and range-partitioned into shards. Each shard is written by one
task and consists of three files:

- ``.ids``: the token IDs of its documents, as little-endian uint16 or uint32;
- ``.offsets``: each document's start offset in ``.ids``, plus the final end offset, as uint64;
- ``.docs``: each document's ``doc_id``, as int64.

``manifest.json`` records the token ID dtype and each shard's global offsets (prefix sums over the
preceding shards). It is written last, so a missing manifest indicates an incomplete write.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from burstlens.llm import storage
from burstlens.llm.arrays import iter_row_slices, to_binary
from burstlens.llm.documents import iter_text_slices, select_texts
from burstlens.llm.tokenizing import Encoder, broadcast_encoder
from burstlens.sources.files import Files

MANIFEST = "manifest.json"
_IDS_PER_BATCH = 2**20


@dataclass(frozen=True)
class Shard:
    name: str
    n_docs: int
    n_tokens: int
    docs_before: int
    tokens_before: int


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a fully written directory of token shards."""

    folder: str
    dtype: str
    shards: tuple[Shard, ...]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TokenFiles:
        fs = Files(spark)
        manifest = fs.read_json(f"{folder}/{MANIFEST}")
        shards = tuple(Shard(**shard) for shard in manifest["shards"])
        return cls(fs.qualified(folder), manifest["dtype"], shards)

    def __len__(self) -> int:
        return sum(shard.docs_before + shard.n_docs for shard in self.shards[-1:])

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token IDs of the document at ``index`` without reading earlier documents."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        shard = self.shards[
            bisect_right(self.shards, index, key=lambda s: s.docs_before) - 1
        ]
        stem = f"{self.folder}/{shard.name}"
        start, end = _read(
            f"{stem}.offsets", "<u8", index - shard.docs_before, 2
        ).tolist()
        return _read(f"{stem}.ids", self.dtype, start, end - start)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

        ``ids`` is a binary column of little-endian uint32 values. Each shard is read by one task.
        """
        folder, dtype = self.folder, self.dtype
        shards_bc = spark.sparkContext.broadcast(
            [asdict(shard) for shard in self.shards]
        )

        def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard_id in chain.from_iterable(
                batch["id"].to_pylist() for batch in batches
            ):
                yield from _read_shard(
                    folder, Shard(**shards_bc.value[shard_id]), dtype
                )

        shard_ids = spark.range(
            len(self.shards), numPartitions=max(1, len(self.shards))
        )
        return shard_ids.mapInArrow(
            read_shards, "doc_id long, start long, n_tokens long, ids binary"
        )


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, shards: int | None = None
) -> TokenFiles:
    """Tokenize each text, append ``end_id`` and write the token IDs to a new or empty ``folder``.

    If ``shards`` is omitted, Spark chooses the partition count as for any shuffle. Each task holds
    only one slice of its shard in memory at a time, and task retries are idempotent.

    A null or empty text yields only ``end_id``. Long texts are not truncated. Rows with duplicate
    ``doc_id`` values are all written, ordered by text. Rows with a null ``doc_id`` have no sort
    key and are dropped.
    """
    fs = Files(docs.sparkSession)
    if fs.children(folder):
        raise FileExistsError(f"{folder} is not empty")
    folder = fs.qualified(folder)
    get_encoder, dtype = broadcast_encoder(docs.sparkSession, tokenizer, end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            name = f"shard-{TaskContext.get().partitionId():08d}"
            counts = _write_shard(
                f"{folder}/{name}", chain([first_batch], batches), get_encoder()
            )
            yield pa.record_batch(
                {"name": [name], "n_docs": counts[:1], "n_tokens": counts[1:]}
            )

    texts = select_texts(docs).filter("doc_id IS NOT NULL")
    partitioned = texts.repartitionByRange(*([shards] if shards else []), "doc_id")
    shard_stats = sorted(
        partitioned.sortWithinPartitions("doc_id", "text")
        .mapInArrow(write_partition, "name string, n_docs long, n_tokens long")
        .collect()
    )
    docs_before = accumulate((row.n_docs for row in shard_stats), initial=0)
    tokens_before = accumulate((row.n_tokens for row in shard_stats), initial=0)
    entries = [
        Shard(*row, *starts)
        for row, *starts in zip(shard_stats, docs_before, tokens_before)
    ]
    fs.write_json(
        f"{folder}/{MANIFEST}", {"dtype": dtype, "shards": list(map(asdict, entries))}
    )
    return TokenFiles.open(docs.sparkSession, folder)


def _write_shard(
    stem: str, batches: Iterable[pa.RecordBatch], encoder: Encoder
) -> list[int]:
    """Write one shard's files and return its document and token counts."""
    n_docs = n_tokens = 0
    with (
        storage.create(f"{stem}.ids") as id_file,
        storage.create(f"{stem}.offsets") as offset_file,
        storage.create(f"{stem}.docs") as doc_file,
    ):
        for batch in iter_text_slices(batches):
            ids, offsets = encoder(batch["text"])
            id_file.write(ids)
            offset_file.write((n_tokens + offsets[:-1]).astype("<u8"))
            doc_file.write(batch["doc_id"].to_numpy().astype("<i8"))
            n_docs, n_tokens = n_docs + len(batch), n_tokens + len(ids)
        offset_file.write(np.array([n_tokens], "<u8"))
    return [n_docs, n_tokens]


def _read_shard(folder: str, shard: Shard, dtype: str) -> Iterator[pa.RecordBatch]:
    stem = f"{folder}/{shard.name}"
    doc_ids = _read(f"{stem}.docs", "<i8", 0, shard.n_docs)
    shard_offsets = _read(f"{stem}.offsets", "<u8", 0, shard.n_docs + 1).view("<i8")
    with storage.open_mapped(f"{stem}.ids") as id_file:
        for start, end in iter_row_slices(shard_offsets, _IDS_PER_BATCH):
            offsets = shard_offsets[start : end + 1]
            ids = storage.read_flat(
                id_file, dtype, offsets[0], offsets[-1] - offsets[0]
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:end],
                    "start": shard.tokens_before + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary(ids.astype("<u4"), offsets - offsets[0]),
                }
            )


def _read(uri: str, dtype: str, start: int, count: int) -> np.ndarray:
    with storage.open_mapped(uri) as file:
        return storage.read_flat(file, dtype, start, count)
