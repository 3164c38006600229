"""Self-join documents on the Jaccard similarity of their word n-grams (shingles).

1. Compute each document's fingerprint and MinHash LSH band hashes in a single scan.
2. Deduplicate documents with the same words into one distinct text, identified by ``text_id``.
3. Shuffle texts by band hash; texts that share a bucket are candidates.
4. Verify candidates against their full shingle sets.
5. Cluster the verified matches using connected components.

Candidate pairs are never materialized as rows. Each candidate is assigned to a group (the ``home``
column), keyed by the minimum text id across its buckets, and each group is hash-partitioned into
blocks of bounded size. A *tile* is a pair of blocks whose groups share a bucket. A task compares a
whole tile with one matrix multiplication and emits only each text's match count and one edge that
preserves connectivity. Every pair of texts belongs to at most one tile, so no match is counted
twice, and a very large cluster of near-duplicates is spread across many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstlens.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    from_binary,
    concat_ranges,
    offsets_to_row_indices,
    find_run_offsets,
    splitmix64,
    to_binary,
)
from burstlens.llm.components import find_connected_components
from burstlens.llm.documents import (
    broadcast_if_small,
    map_texts,
    deduplicate_by_doc_id,
    iter_text_slices,
    select_texts,
)
from burstlens.llm.words import word_hashes
from burstlens.operators.keyed import join_lookup
from burstlens.session import materialize

_SHINGLES_PER_MATMUL = 8192


@dataclass(frozen=True)
class Similarity:
    """Settings for the Jaccard similarity join.

    Two texts match if their sets of ``shingle_words``-grams have a similarity of at least
    ``threshold``. A pair exactly at the threshold is found with probability ``recall``, and more
    similar pairs with higher probability. On average, a block holds at most ``block_texts`` texts
    and ``block_shingles`` shingles.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    fold_case: bool = True
    recall: float = 0.9999
    max_hashes: int = 128
    block_texts: int = 256
    block_shingles: int = 2**18
    seed: int = 0

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows) meeting the target recall, maximizing rows to cut false positives."""
        if self.shingle_words < 1 or not (
            0 < self.threshold <= 1 and 0 < self.recall < 1
        ):
            raise ValueError(f"settings out of range: {self}")
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - (1 - self.threshold**rows) ** bands >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def jaccard_join(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Return one row per document with ``doc_id``, ``class_id``, ``n_links`` and ``text_id``.

    ``n_links`` counts the other matching documents, including exact duplicates. ``class_id`` is the
    minimum id in the document's connected component, and ``text_id`` is the minimum id among
    documents with the same words.

    A text shorter than the shingle size yields one shingle. A null or empty text yields none and
    matches nothing. Long texts are not truncated, and the threshold is inclusive. Rows are
    deduplicated by id, keeping the text that sorts first; rows with a null id are dropped.
    """
    return _similarity_join(deduplicate_by_doc_id(select_texts(docs)), similarity)


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the minimum id in each :func:`jaccard_join` cluster, with all its columns."""
    docs = deduplicate_by_doc_id(docs)
    duplicate_ids = materialize(
        _similarity_join(docs, similarity).filter("doc_id > class_id").select("doc_id")
    )
    duplicate_ids = broadcast_if_small(duplicate_ids, duplicate_ids.count())
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def shingle_hashes(
    texts: pa.Array, similarity: Similarity
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit shingle hashes in text order and each text's offsets into them."""
    shingle_size = similarity.shingle_words
    words, offsets = word_hashes(
        pc.utf8_lower(texts) if similarity.fold_case else texts
    )
    lengths = np.diff(offsets)
    # Zero-pad between texts so that a short text still fills one shingle.
    starts = offsets[:-1] + shingle_size * np.arange(len(lengths))
    padded = np.zeros(len(words) + shingle_size * (len(lengths) + 1), np.uint64)
    padded[concat_ranges(starts, lengths)] = words
    rolling_hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for step in range(shingle_size):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[step : step + len(rolling_hashes)]
    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    return splitmix64(
        rolling_hashes[concat_ranges(starts, counts)]
    ), lengths_to_offsets(counts)


def band_hashes(
    shingles: np.ndarray, offsets: np.ndarray, similarity: Similarity
) -> np.ndarray:
    """Return one hash per band of each text's MinHash signature."""
    bands, rows = similarity.banding()
    seeds = splitmix64(
        np.arange(1, bands * rows + 1) + (similarity.seed << 32)
    ).reshape(bands, rows)
    keys = shingles.astype(np.uint32)
    has_shingles = np.diff(offsets) > 0
    starts = offsets[:-1][has_shingles]
    permuted = np.empty_like(keys)
    hashes = np.zeros((len(has_shingles), bands), np.uint64)
    for band, band_seeds in enumerate(seeds):
        combined = np.full(len(starts), band_seeds[0])
        for multiplier in band_seeds.astype(np.uint32) | 1:
            np.multiply(keys, multiplier, out=permuted)
            combined = splitmix64(combined ^ np.minimum.reduceat(permuted, starts))
        hashes[has_shingles, band] = combined
    return hashes.view(np.int64)


def _similarity_join(docs: DataFrame, similarity: Similarity) -> DataFrame:
    signatures = materialize(_sign(docs, similarity))
    distinct_texts = (
        signatures.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("text_id"), F.count("*").alias("copies"))
    )
    signatures = materialize(
        join_lookup(signatures, distinct_texts, ["fingerprint"], "left").drop(
            "fingerprint"
        )
    )
    candidates = materialize(
        _candidates(signatures.filter("doc_id = text_id"), similarity)
    )
    matches = materialize(_verify_candidates(docs, candidates, similarity))

    components = find_connected_components(matches.select("text_id", "anchor"))
    match_counts = matches.groupBy("text_id").agg(F.sum("n_links").alias("to_others"))
    match_counts = match_counts.join(
        components.withColumnRenamed("node", "text_id"), "text_id", "left"
    )
    return join_lookup(signatures, match_counts, ["text_id"], "left").selectExpr(
        "doc_id",
        "coalesce(root, text_id, doc_id) AS class_id",
        "coalesce(copies - 1, 0) + coalesce(to_others, 0) AS n_links",
        "coalesce(text_id, doc_id) AS text_id",
    )


def _sign(docs: DataFrame, similarity: Similarity) -> DataFrame:
    bands, _ = similarity.banding()

    def compute_signatures(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        shingles, offsets = shingle_hashes(texts, similarity)
        hashes = band_hashes(shingles, offsets, similarity).ravel()
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "fingerprint": [
                    xxhash.xxh3_128_digest(shingles[start:end])
                    for start, end in pairwise(offsets)
                ],
                "n_shingles": np.diff(offsets),
                "bands": pa.ListArray.from_arrays(
                    np.arange(len(offsets)) * bands, hashes
                ),
            }
        )

    schema = "doc_id long, fingerprint binary, n_shingles long, bands array<long>"
    return map_texts(docs, compute_signatures, schema)


def _candidates(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the texts that share an LSH bucket with another text.

    ``home`` is the text's own group, and ``partners`` lists all groups present in its buckets.
    """
    bucket_entries = texts.select(
        "text_id", "copies", "n_shingles", F.explode("bands").alias("bucket")
    )
    shared_buckets = (
        bucket_entries.groupBy("bucket")
        .agg(F.min("text_id").alias("least"), F.max("text_id").alias("greatest"))
        .filter("least < greatest")
        .drop("greatest")
    )
    bucket_entries = materialize(
        join_lookup(bucket_entries, shared_buckets, ["bucket"])
    )

    assignments = bucket_entries.groupBy("text_id", "copies", "n_shingles").agg(
        F.min("least").alias("id")
    )
    block_fraction = F.greatest(
        F.lit(1 / similarity.block_texts),
        F.least(F.col("n_shingles") / similarity.block_shingles, F.lit(1.0)),
    )
    block_counts = assignments.groupBy("id").agg(
        F.ceil(F.sum(block_fraction)).alias("blocks")
    )
    assignments = materialize(
        join_lookup(assignments, block_counts, ["id"]).selectExpr(
            "text_id", "copies", "struct(id, blocks) AS home"
        )
    )
    bucket_entries = bucket_entries.select("bucket", "text_id")
    bucket_groups = (
        bucket_entries.join(assignments, "text_id")
        .groupBy("bucket")
        .agg(F.expr("collect_set(home) AS met"))
    )
    partners = F.array_distinct(F.flatten(F.collect_list("met"))).alias("partners")
    return (
        join_lookup(bucket_entries, bucket_groups, ["bucket"])
        .groupBy("text_id")
        .agg(partners)
        .join(assignments, "text_id")
    )


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Verify candidates by exact Jaccard similarity, returning one row per matched text and tile.

    ``n_links`` counts the text's matches in the tile, including their exact duplicates. ``anchor``
    is the minimum text id reachable through those matches.
    """

    def add_shingle_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            shingles, offsets = shingle_hashes(batch["text"], similarity)
            shingle_sets = [
                _sorted_unique(shingles[start:end]) for start, end in pairwise(offsets)
            ]
            serialized = to_binary(
                np.concatenate(shingle_sets),
                lengths_to_offsets([len(s) for s in shingle_sets]),
            )
            yield batch.drop_columns("text").append_column("shingles", serialized)

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, similarity.threshold)

    texts = select_texts(docs).withColumnRenamed("doc_id", "text_id")
    (total_partners,) = candidates.agg(F.sum(F.size("partners"))).first()
    texts = texts.join(broadcast_if_small(candidates, total_partners or 0), "text_id")
    schema = texts.drop("text").withColumn("shingles", F.lit(b"")).schema.toNullable()
    return (
        texts.mapInArrow(add_shingle_sets, schema)
        .withColumn(
            "block", F.expr("array(home.id, pmod(xxhash64(text_id), home.blocks))")
        )
        .withColumn("partner", F.explode("partners"))
        .withColumn("number", F.expr("explode(sequence(0L, partner.blocks - 1))"))
        .withColumn("other", F.array("partner.id", "number"))
        .selectExpr(
            "sort_array(array(block, other)) AS tile",
            "block <= other AS is_left",
            "block >= other AS is_right",
            "text_id",
            "copies",
            "shingles",
        )
        .groupBy("tile")
        .applyInArrow(verify, "text_id long, n_links long, anchor long")
    )


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    ids = tile["text_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    shingles, offsets = from_binary(tile["shingles"], np.uint64)
    sizes = np.diff(offsets)
    intersections = _intersection_sizes(shingles, offsets, left, right)
    adjacency = np.zeros((len(ids), len(ids)), bool)
    adjacency[np.ix_(left, right)] = (
        intersections / (sizes[left, None] + sizes[right] - intersections) >= threshold
    )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)

    labels, prev_labels = ids, None
    while not np.array_equal(labels, prev_labels):
        labels, prev_labels = (
            np.where(adjacency, labels, labels[:, None]).min(axis=1),
            labels,
        )
    result = pa.table({"text_id": ids, "n_links": adjacency @ copies, "anchor": labels})
    return result.filter(adjacency.any(axis=1))


def _intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes between the ``left`` and ``right`` shingle sets."""
    _, shingle_ids, doc_freqs = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs > 1
    rows = offsets_to_row_indices(offsets)[is_shared[shingle_ids]]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    intersections = np.zeros((len(left), len(right)))
    for start in range(0, n_shared := is_shared.sum(), _SHINGLES_PER_MATMUL):
        width = min(_SHINGLES_PER_MATMUL, n_shared - start)
        in_chunk = (columns >= start) & (columns < start + width)
        incidence = np.zeros((len(offsets) - 1, width), np.float32)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[find_run_offsets(values)[:-1]]
