"""An interpolated Kneser-Ney language model, stored as sharded Elias-Fano tries.

No n-grams are pruned. The n-grams of each order are sharded by context, so smoothing is local to
each shard. One task builds each shard and emits its n-grams' suffixes as continuation counts for
the next lower order. Bigrams back off to add-one smoothed unigrams.

Scoring shuffles n-grams to the model's shards instead of broadcasting the model. Contexts that end
in the same word map to the same *base partition*, whose bigrams form one shard. In a skewed base
partition, higher-order n-grams are split further by the preceding word. A scoring task therefore
memory-maps one file per order, regardless of model size. Unigram counts of frequent tokens are
broadcast. Other tokens are first scored as unknown and then corrected by a join with the full count
table, so scores do not depend on how many counts are broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstlens.llm import ngram_trie, storage
from burstlens.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, find_run_offsets
from burstlens.llm.documents import (
    map_texts,
    broadcast_factory,
    deduplicate_by_doc_id,
    select_texts,
)
from burstlens.llm.ngram_trie import NgramTrie, add_up
from burstlens.llm.packets import EMPTY_PACKET_BATCH, PACKET_SCHEMA, Exchange
from burstlens.llm.unigrams import (
    BLOCK_BYTES,
    FrequentTokens,
    Unigrams,
    count_unigrams,
    token_hashes,
)
from burstlens.operators.keyed import join_lookup
from burstlens.sources.files import Files

MANIFEST = "manifest.json"

# Log probabilities are quantized to multiples of this, so sums do not depend on addition order.
_UNIT = 2.0**-14

# A partial score is a (doc_id, key, value) record. The key is a rare token id or one of these tags.
_COST, _LENGTH, _FREQUENT_LOGS = _SUMS = range(3)
_TALLIES = "doc_id long, token long, value long, n_tokens long, logs double"


@dataclass(frozen=True)
class ModelSettings:
    """Settings for an ``order``-gram model that subtracts ``discount`` from every count.

    Each shard is built from about ``shard_tokens`` tokens, and a task needs roughly 200 bytes per
    token. The counts of at most ``max_frequent`` tokens are broadcast.
    """

    order: int = 3
    discount: float = 0.85
    shard_tokens: int = 750_000
    max_frequent: int = 2**20

    def __post_init__(self) -> None:
        if self.order < 2 or not 0 < self.discount < 1:
            raise ValueError(
                "a model needs an order of 2 or more and a discount between 0 and 1"
            )


class NgramPartitioner:
    """Converts texts to n-grams of token ids and assigns each n-gram to a shard."""

    def __init__(self, order: int, shard_tokens: int, summary: tuple) -> None:
        self.order = order
        self.frequent = FrequentTokens(*summary)
        _, counts, total, _ = summary
        self._homes = max(1, math.ceil(total / shard_tokens))
        # Only base partitions with frequent tokens can be skewed; the last entry covers all others.
        load = np.append(np.bincount(np.arange(len(counts)) % self._homes, counts), 0)
        load = load + (total - counts.sum()) / self._homes
        self._parts = np.clip(
            np.ceil(load / shard_tokens), 1, None if order > 2 else 1
        ).astype(int)
        self._extra_shards = self._homes + lengths_to_offsets(self._parts - 1)

    def grams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's shard and n-gram, and each text's offsets into them.

        An n-gram is stored as its context, most recent token first, followed by the token itself.
        Contexts at the start of a text are padded with end tokens. The most recent context token's
        id modulo the partition count gives the base partition, so only the quotient is stored.
        """
        hashes, offsets = token_hashes(texts)
        ngrams = np.empty((self.order, len(hashes)), np.int64)
        ngrams[-1] = self.frequent.ids(hashes)
        for position in range(self.order - 1):
            ngrams[position, 1:] = ngrams[position - 1, :-1]
            ngrams[position, offsets[:-1]] = ngrams[-1, -1]
        ngrams[0], base_partition = np.divmod(ngrams[0], self._homes)
        subpartition = _hash_bucket(
            ngrams[1], self._parts.take(base_partition, mode="clip")
        )
        extra_shard = (
            self._extra_shards.take(base_partition, mode="clip") + subpartition - 1
        )
        return np.where(subpartition == 0, base_partition, extra_shard), ngrams, offsets

    def shards(self, order: int) -> int:
        """Return the number of shards for ``order``.

        Base partitions are numbered first, followed by the extra splits of skewed partitions.
        """
        return self._homes if order == 2 else int(self._extra_shards[-1])

    def shard_at(self, order: int, shard: int) -> int:
        """Map a highest-order shard to the shard holding its n-grams truncated to ``order``."""
        if order > 2 or shard < self._homes:
            return shard
        return int(np.searchsorted(self._extra_shards, shard, "right")) - 1


@dataclass(frozen=True)
class LanguageModel:
    """A trained model in ``folder``: a unigram table, one trie per order and shard, and a manifest."""

    folder: str
    settings: ModelSettings
    unigrams: Unigrams

    @classmethod
    def train(
        cls, docs: DataFrame, folder: str, settings: ModelSettings = ModelSettings()
    ) -> LanguageModel:
        """Train on every row of ``docs``, including duplicates, and save to a new or empty folder."""
        spark = docs.sparkSession
        fs = Files(docs.sparkSession)
        if fs.children(folder):
            raise FileExistsError(f"{folder} is not empty")
        with _eager_shuffle_cleanup(spark):
            count_unigrams(docs).write.parquet(f"{folder}/unigrams")
            model = cls._with_unigrams(spark, folder, settings)
            model._build_tries(docs)
        fs.write_json(f"{folder}/{MANIFEST}", asdict(settings))
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        settings = ModelSettings(**Files(spark).read_json(f"{folder}/{MANIFEST}"))
        return cls._with_unigrams(spark, folder, settings)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each ``doc_id``.

        ``score`` is the log10 probability of the text's tokens under the model, and ``base_score``
        is the same under add-one smoothed unigrams. ``n_known`` counts the tokens seen in training.
        If the training corpus was empty, the unknown token has probability 1 and both scores are 0.

        A null or empty text is scored as a single end token. Long texts are not truncated. Rows are
        deduplicated by id, keeping the text that sorts first; rows with a null id are dropped.
        """
        partial_scores = self._tallies(deduplicate_by_doc_id(select_texts(docs)))
        # Salt the null tokens of document total rows with keys that never match, to avoid skew.
        join_key = F.coalesce("token", F.xxhash64("doc_id").bitwiseOR(-(2**63)))
        partial_scores = partial_scores.withColumn("token", join_key)
        with_counts = join_lookup(
            partial_scores, self.unigrams.counts, ["token"], "left"
        )
        is_rare = F.col("token") >= 0
        count = F.coalesce("count", F.lit(0))
        correction = F.rint(
            F.log10(1 + count * F.pow(10, F.col("value") * -_UNIT)) / _UNIT
        )
        n_tokens = F.sum("n_tokens")
        normalizer = self.unigrams.total + self.unigrams.distinct + 1
        log_count_sum = F.sum("logs") + F.sum(F.log10(count + 1))
        return with_counts.groupBy("doc_id").agg(
            n_tokens.alias("n_tokens"),
            (n_tokens - F.count_if(is_rare & (count == 0))).alias("n_known"),
            (log_count_sum - n_tokens * math.log10(normalizer)).alias("base_score"),
            (
                F.sum(F.when(is_rare, correction).otherwise(-F.col("value"))) * _UNIT
            ).alias("score"),
        )

    def _tallies(self, docs: DataFrame) -> DataFrame:
        """Scan once, look up n-grams in their shards and reduce with :func:`_aggregate_scores`."""
        folder = self.folder
        order = self.settings.order
        shard_tokens = self.settings.shard_tokens
        spark = docs.sparkSession
        get_partitioner = self._layout(docs.sparkSession)
        # Per-document statistics go through the same shuffle under a sentinel shard id.
        stats_shard = get_partitioner().shards(order)
        lookup_exchange = Exchange(stats_shard + 1, order + 1, shard_tokens)
        score_exchange = Exchange(
            int(spark.conf.get("spark.sql.shuffle.partitions")), 3, shard_tokens
        )

        def emit_lookups(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
            shards, ngrams, offsets = get_partitioner().grams(texts)
            log_sums = np.add.reduceat(
                get_partitioner().frequent.logs.take(ngrams[-1], mode="clip"),
                offsets[:-1],
            )
            doc_stats = np.zeros((order + 1, len(log_sums)), np.int64)
            doc_stats[:3] = (
                doc_ids.to_numpy(),
                np.diff(offsets),
                log_sums.view(np.int64),
            )
            lookups = lookup_exchange.send(
                shards, [np.repeat(doc_stats[0], doc_stats[1]), *ngrams]
            )
            return pa.concat_batches(
                [
                    lookups,
                    lookup_exchange.send(
                        np.full(len(log_sums), stats_shard), doc_stats
                    ),
                ]
            )

        def emit_scores(
            *partial_scores: tuple[np.ndarray, np.ndarray | int, np.ndarray]
        ) -> pa.RecordBatch:
            records = np.hstack(
                [np.broadcast_arrays(*fields) for fields in partial_scores]
            )
            records = records.take(np.argsort(records[0], kind="stable"), axis=1)
            return score_exchange.send(
                _hash_bucket(records[0], score_exchange.destinations), records
            )

        def score_shard(shard: int, records: np.ndarray) -> pa.RecordBatch:
            doc_ids, ngrams = records[0], records[1:]
            if shard == stats_shard:
                return emit_scores(
                    (doc_ids, _LENGTH, records[1]),
                    (doc_ids, _FREQUENT_LOGS, records[2]),
                )
            probs, unigram_terms = _probabilities(
                folder, get_partitioner(), shard, ngrams
            )
            doc_starts = find_run_offsets(doc_ids)[:-1]
            rare_idx = np.flatnonzero(ngrams[-1] >= get_partitioner().frequent.count)
            return emit_scores(
                (
                    doc_ids[doc_starts],
                    _COST,
                    np.add.reduceat(_quantize_log_probs(probs), doc_starts),
                ),
                (
                    doc_ids[rare_idx],
                    ngrams[-1, rare_idx],
                    _quantize_log_probs(unigram_terms[rare_idx] / probs[rare_idx]),
                ),
            )

        score_packets = lookup_exchange.deliver_parts(
            map_texts(docs, emit_lookups, PACKET_SCHEMA, BLOCK_BYTES),
            score_shard,
            PACKET_SCHEMA,
        )
        return score_exchange.deliver_parts(
            score_packets, lambda _, records: _aggregate_scores(*records), _TALLIES
        )

    @classmethod
    def _with_unigrams(
        cls, spark: SparkSession, folder: str, settings: ModelSettings
    ) -> LanguageModel:
        counts = spark.read.parquet(f"{folder}/unigrams")
        unigrams = Unigrams.summarize(counts, settings.max_frequent)
        return cls(Files(spark).qualified(folder), settings, unigrams)

    def _layout(self, spark: SparkSession) -> Callable[[], NgramPartitioner]:
        order = self.settings.order
        shard_tokens = self.settings.shard_tokens
        return broadcast_factory(
            spark, NgramPartitioner, order, shard_tokens, self.unigrams.summary
        )

    def _build_tries(self, docs: DataFrame) -> None:
        folder = self.folder
        settings = self.settings
        get_partitioner = self._layout(docs.sparkSession)
        exchanges = {
            order: Exchange(
                get_partitioner().shards(order),
                order + 1,
                settings.shard_tokens,
                add_up,
            )
            for order in range(settings.order, 1, -1)
        }

        def emit_unit_counts(shards: np.ndarray, ngrams: np.ndarray) -> pa.RecordBatch:
            return exchanges[len(ngrams)].send(shards, [*ngrams, np.ones_like(shards)])

        def count_ngrams(_: pa.Array, texts: pa.Array) -> pa.RecordBatch:
            return emit_unit_counts(*get_partitioner().grams(texts)[:2])

        def build_shard(shard: int, records: np.ndarray) -> pa.RecordBatch:
            ngrams = records[:-1]
            counts = records[-1]
            order = len(records) - 1
            arrays = ngram_trie.build(ngrams, counts, settings.discount)
            storage.write_arrays(_trie_path(folder, order, shard), arrays)
            if order == 2:
                return EMPTY_PACKET_BATCH
            lower_order_shards = np.full_like(
                counts, get_partitioner().shard_at(order - 1, shard)
            )
            return emit_unit_counts(
                lower_order_shards, _truncate_context(ngrams, order - 1)
            )

        packets = map_texts(docs, count_ngrams, PACKET_SCHEMA, BLOCK_BYTES)
        for exchange in exchanges.values():
            packets = exchange.deliver_combined(packets, build_shard, PACKET_SCHEMA)
        packets.write.format("noop").mode("append").save()


def _probabilities(
    folder: str, partitioner: NgramPartitioner, shard: int, ngrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the interpolated probability and its unigram term for each n-gram in one shard.

    Rare tokens are treated as unknown. To correct their probability, add the unigram term once for
    each occurrence in the training data.
    """
    probs = unigram_terms = partitioner.frequent.probabilities(ngrams[-1])
    for order in range(2, len(ngrams) + 1):
        arrays = storage.mmap_arrays(
            _trie_path(folder, order, partitioner.shard_at(order, shard))
        )
        discounted_probs, backoff_weights = NgramTrie(arrays).terms(
            _truncate_context(ngrams, order)
        )
        probs = discounted_probs + backoff_weights * probs
        unigram_terms = backoff_weights * unigram_terms
    return probs, unigram_terms


def _quantize_log_probs(probs: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(np.minimum(probs, 1.0)) / -_UNIT).astype(np.int64)


def _aggregate_scores(
    doc_ids: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Return one row of totals per document, plus one row per occurrence of a rare ``token``.

    ``value`` is a negative log10 in multiples of ``_UNIT``. It encodes the text's probability in
    document rows, and the unigram term's share of the token's probability in token rows.
    """
    unique_doc_ids, doc_idx = np.unique(doc_ids, return_inverse=True)
    rare_idx = np.flatnonzero(keys >= len(_SUMS))
    zeros = np.zeros(len(rare_idx), np.int64)
    nulls = pa.nulls(len(unique_doc_ids), pa.int64())

    def sum_by_doc(key: int, terms: np.ndarray) -> np.ndarray:
        mask = keys == key
        totals = np.zeros(len(unique_doc_ids), terms.dtype)
        np.add.at(totals, doc_idx[mask], terms[mask])
        return totals

    return pa.record_batch(
        {
            "doc_id": np.append(unique_doc_ids, doc_ids[rare_idx]),
            "token": pa.concat_arrays([nulls, pa.array(keys[rare_idx])]),
            "value": np.append(sum_by_doc(_COST, values), values[rare_idx]),
            "n_tokens": np.append(sum_by_doc(_LENGTH, values), zeros),
            "logs": np.append(
                sum_by_doc(_FREQUENT_LOGS, values.view(np.float64)), zeros
            ),
        }
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when each job ends instead of at garbage collection."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def _truncate_context(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams if order == len(ngrams) else ngrams[[*range(order - 1), -1]]


def _trie_path(folder: str, order: int, shard: int) -> str:
    return f"{folder}/{order}-grams/{shard:08d}.trie"


def _hash_bucket(values: np.ndarray, count: int | np.ndarray) -> np.ndarray:
    return (values.view(np.uint64) * GOLDEN_GAMMA >> np.uint64(33)).view(
        np.int64
    ) * count >> 31
