import re
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from burstlens.llm import mixing
from burstlens.llm.mixing import Recipe, assign_cyclic_weights, draw_mix, mix_sources
from tests.llm.corpus import documents, get_physical_plan
from tests.rows import make_df, collect_tuples


def weights(spark, **source_weights):
    return make_df(
        spark, {"source": "string", "weight": "double"}, source_weights.items()
    )


@pytest.fixture(scope="module")
def docs(spark):
    """Return documents from five sources containing 9,000, 100, 400, 0 and 500 words."""
    rows = [("w " * (1 + n % 17), "Big") for n in range(986)] + [("w " * 126, "Big")]
    rows += (
        [("w " * 10, "a")] * 10 + [("w\t" * 20, "b")] * 20 + [(None, "é"), (" ", "é")]
    )
    rows += [("w " * 5, None)] * 100
    return documents(spark, [(n, *row) for n, row in enumerate(rows)])


@pytest.fixture(scope="module")
def drawn(docs):
    return draw_mix(docs, assign_cyclic_weights(docs, (1, 2, 3)))


def test_caps_targets_at_three_epochs_and_redistributes_excess(drawn):
    assert collect_tuples(
        drawn.select("source", "source_size", "target").distinct()
    ) == [
        (None, 500, 1500),
        ("Big", 9000, 7000),
        ("a", 100, 300),
        ("b", 400, 1200),
        ("é", 0, 0),
    ]
    assert set(
        collect_tuples(
            drawn.filter("source IS DISTINCT FROM 'Big'"), "source", "copies"
        )
    ) == {
        *((source, 3) for source in (None, "a", "b")),
        ("é", 0),
    }
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", get_physical_plan(drawn))


def test_partial_epoch_selects_prefix_in_sampling_key_order(docs, drawn):
    keyed_rows = collect_tuples(
        mixing._assign_sampling_keys(docs.filter("source = 'Big'"), Recipe()),
        "key",
        "doc_id",
        "size",
    )
    end_offsets = accumulate(size for *_, size in keyed_rows)
    expected = {
        (doc_id, int(end - size / 2 < 7000))
        for (_, doc_id, size), end in zip(keyed_rows, end_offsets)
    }
    assert (
        set(collect_tuples(drawn.filter("source = 'Big'"), "doc_id", "copies"))
        == expected
    )


def test_mix_replicates_sampled_rows_regardless_of_partitioning(
    docs, drawn, monkeypatch
):
    monkeypatch.setattr("burstlens.llm.documents.MAX_BROADCAST_ROWS", 0)
    mixed_df = mix_sources(docs.repartition(7), assign_cyclic_weights(docs, (1, 2, 3)))
    copies = dict(collect_tuples(drawn, "doc_id", "copies"))
    assert Counter(collect_tuples(mixed_df)) == +Counter(
        {row: copies[row[0]] for row in collect_tuples(docs)}
    )


def test_samples_full_epochs_first_and_weights_remainder_by_quality(spark):
    docs = documents(spark, ["w"] * 2000)
    quality = F.expr(
        "CASE doc_id % 4 WHEN 0 THEN 9D WHEN 1 THEN 1D WHEN 2 THEN double('NaN') END"
    )
    sampled_df = draw_mix(
        docs, weights(spark, web=1), Recipe(share=1.25, quality=quality)
    )
    extra_copies = Counter(
        doc_id % 4
        for (doc_id,) in collect_tuples(sampled_df.filter("copies = 2"), "doc_id")
    )
    assert set(collect_tuples(sampled_df, "copies")) == {(1,), (2,)}
    # The cutoff key t satisfies exp(-9 t) + exp(-t) = 1, giving expected counts of 412 and 88.
    assert extra_copies == {0: pytest.approx(412, abs=25), 1: 500 - extra_copies[0]}


def test_handles_duplicate_rows_null_ids_long_texts_and_unweighted_sources(spark):
    rows = [
        (1, "w w", "a"),
        (1, "w w", "a"),
        (None, "w", "a"),
        (2, "w " * 500_000, "b"),
    ]
    sampled_df = draw_mix(
        documents(spark, [*rows, (3, "w", "c")]), weights(spark, a=1, b=1, d=5)
    )
    expected = [(None, 3), (1, 6), (1, 6), (2, 500_000), (3, 0)]
    assert collect_tuples(sampled_df, "doc_id", "taken") == expected


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [])
    assert draw_mix(docs, assign_cyclic_weights(docs, (1, 2))).isEmpty()
