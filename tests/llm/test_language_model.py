import math
import re
from bisect import bisect_left
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from burstlens.llm import elias_fano, language_model, ngram_trie, storage
from burstlens.llm.language_model import LanguageModel, ModelSettings
from burstlens.llm.packets import PACKET_SCHEMA, Exchange
from tests.failures import simulate_executor_loss
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, documents, prose
from tests.rows import collect_tuples

NUMBERS = st.lists(
    st.integers(0, 40) | st.integers(0, 5000) | st.integers(0, 2**63 - 1)
)


def tokenize(text):
    return [*re.findall(b"[^ \t-\r]+", (text or "").encode().lower()), None]


class ReferenceModel:
    """Dictionary-based interpolated Kneser-Ney model with add-one smoothed unigrams."""

    def __init__(self, texts, order, discount=ModelSettings().discount):
        self.order, self.discount = order, discount
        self.unigrams = Counter(token for text in texts for token in tokenize(text))
        self.denominator = self.unigrams.total() + len(self.unigrams) + 1
        self.counts = order_counts = Counter(
            ngram for text in texts for ngram in self.grams(text)
        )
        for _ in range(order - 2):
            order_counts = Counter(ngram[1:] for ngram in order_counts)
            self.counts = self.counts + order_counts
        self.followers = Counter(ngram[:-1] for ngram in self.counts)
        self.totals = Counter()
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count

    def grams(self, text):
        padded = [None] * (self.order - 1) + tokenize(text)
        return zip(*(padded[i:] for i in range(self.order)))

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.unigrams[ngram[0]] + 1) / self.denominator
        lower_order_prob = self.probability(ngram[1:])
        total = self.totals[ngram[:-1]]
        backoff = self.discount * self.followers[ngram[:-1]] * lower_order_prob
        return (
            (max(self.counts[ngram] - self.discount, 0) + backoff) / total
            if total
            else lower_order_prob
        )

    def row(self, text):
        tokens = tokenize(text)
        return (
            len(tokens),
            sum(token in self.unigrams for token in tokens),
            pytest.approx(
                sum(math.log10(self.probability((token,))) for token in tokens)
            ),
            pytest.approx(
                sum(math.log10(self.probability(ngram)) for ngram in self.grams(text)),
                abs=0.02 + 0.002 * len(tokens),
            ),
        )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(NUMBERS, NUMBERS)
def test_elias_fano_round_trips_values_and_finds_successors(values, extra_targets):
    values, targets = sorted(values), values + extra_targets
    encoded = elias_fano.EliasFano(elias_fano.encode(np.array(values, np.int64)))
    assert encoded[np.arange(len(values))].tolist() == values
    indices, is_match = encoded.successor(np.array(targets, np.int64))
    assert indices.tolist() == [bisect_left(values, target) for target in targets]
    assert is_match.tolist() == [target in values for target in targets]


def test_memory_mapped_trie_is_compact_with_exact_lookups_and_normalized_probabilities(
    folder,
):
    rng = np.random.default_rng(0)
    samples, queries = np.minimum(rng.zipf(1.3, (2, 3, 100_000)), 999)
    *ngrams, counts = ngram_trie.add_up(np.vstack([samples, np.ones_like(samples[0])]))
    storage.write_arrays(
        f"{folder}/trie", ngram_trie.build(np.array(ngrams), counts, 0.75)
    )
    arrays = storage.mmap_arrays(f"{folder}/trie")
    assert sum(array.nbytes for array in arrays.values()) < 3.5 * len(counts)
    assert not any(array.flags.owndata for array in arrays.values())

    trie = ngram_trie.NgramTrie(arrays)
    leaf_indices = {ngram: i for i, ngram in enumerate(zip(*ngrams))}
    assert dict(zip(leaf_indices, counts)) == Counter(zip(*samples))
    assert trie.find(queries)[1].tolist() == [
        leaf_indices.get(ngram, -1) for ngram in zip(*queries)
    ]
    for context in ((1, 1), (3, 7), (5000, 1)):
        continuations = np.array([(*context, word) for word in range(1000)]).T
        discounted_probs, backoff_weights = trie.terms(continuations)
        assert (discounted_probs + backoff_weights * 0.001).sum() == pytest.approx(
            1, abs=0.02
        )


def test_multi_stage_exchange_routes_records_to_their_destinations(spark):
    exchange = Exchange(
        destinations=30, fields=2, load=50, combine=ngram_trie.add_up, fan_out=4
    )

    def send(batches):
        for ids in (batch["id"].to_numpy() for batch in batches):
            yield exchange.send(
                np.where(ids % 3, ids % 29, 0), np.vstack([-(ids % 2) << 63, ids])
            )

    def receive(destination, records):
        return pa.record_batch({"key": [destination], "sums": [records[1].sum()]})

    packets = spark.range(0, 3000, 1, 5).mapInArrow(send, PACKET_SCHEMA)
    expected_totals = Counter()
    for i in range(3000):
        expected_totals[i % 29 if i % 3 else 0] += i
    delivered = exchange.deliver_combined(packets, receive, "key long, sums long")
    assert collect_tuples(delivered) == [
        (key, expected_totals[key]) for key in range(30)
    ]


@pytest.mark.parametrize(("order", "shard_tokens"), [(2, 10**6), (3, 700), (4, 5000)])
def test_scores_match_reference_model_across_shard_sizes(
    spark, folder, monkeypatch, order, shard_tokens
):
    monkeypatch.setattr(language_model, "Exchange", partial(Exchange, fan_out=16))
    train_texts = [*EDGE_CASE_TEXTS, *map(prose, range(200)), "of the " * 3000]
    eval_texts = [
        *train_texts[:20],
        *map(prose, range(200, 220)),
        "Unseen WORDS OF the É é",
    ]
    model_settings = ModelSettings(order=order, shard_tokens=shard_tokens)
    LanguageModel.train(documents(spark, train_texts), folder, model_settings)
    simulate_executor_loss(spark)
    actual = collect_tuples(
        LanguageModel.load(spark, folder).score(documents(spark, eval_texts))
    )
    reference = ReferenceModel(train_texts, order)
    assert actual == [
        (doc_id, *reference.row(text)) for doc_id, text in enumerate(eval_texts)
    ]


def test_non_broadcast_tokens_keep_exact_counts(spark, folder):
    train_texts = [LONG_TEXT, *["one two three four"] * 20]
    seen_text = "one two three four"
    eval_texts = [
        LONG_TEXT,
        seen_text,
        "four three two one",
        "the of",
        "unseen kalo",
        None,
    ]
    model = LanguageModel.train(
        documents(spark, train_texts), folder, ModelSettings(max_frequent=4)
    )
    actual = collect_tuples(model.score(documents(spark, eval_texts)))
    reference = ReferenceModel(train_texts, 2)
    assert len(model.unigrams.summary[0]) == 4
    assert [row[1:4] for row in actual] == [
        reference.row(text)[:3] for text in eval_texts
    ]
    assert actual[2][4] < -10 < -1 < actual[1][4]


def test_scores_are_independent_of_broadcast_token_count(spark, folder):
    train_texts = [*EDGE_CASE_TEXTS, *map(prose, range(100))]
    eval_texts = [
        *train_texts[:20],
        *map(prose, range(100, 110)),
        "unseen the unseen of unseen and",
    ]
    reference = ReferenceModel(train_texts, 3)
    for max_frequent in (0, 30):
        model_settings = ModelSettings(shard_tokens=2000, max_frequent=max_frequent)
        model = LanguageModel.train(
            documents(spark, train_texts), f"{folder}/{max_frequent}", model_settings
        )
        assert len(model.unigrams.summary[0]) <= max_frequent < model.unigrams.distinct
        actual = collect_tuples(model.score(documents(spark, eval_texts)))
        assert actual == [
            (doc_id, *reference.row(text)) for doc_id, text in enumerate(eval_texts)
        ]


def test_model_trained_on_empty_corpus_handles_duplicate_ids_and_empty_input(
    spark, folder
):
    model = LanguageModel.train(documents(spark, []), folder)
    docs = documents(
        spark, [(1, "a b"), (1, "a b"), (2, "b"), (2, "a b c"), (None, "a")]
    )
    assert collect_tuples(model.score(docs)) == [(1, 3, 0, 0, 0), (2, 4, 0, 0, 0)]
    assert model.score(documents(spark, [])).isEmpty()
    with pytest.raises(FileExistsError):
        LanguageModel.train(docs, folder)
