import re
from dataclasses import replace
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from burstlens.llm.components import find_connected_components
from burstlens.llm.jaccard import (
    Similarity,
    band_hashes,
    drop_near_duplicates,
    jaccard_join,
    shingle_hashes,
)
from tests.failures import simulate_executor_loss
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, documents, edited, prose
from tests.rows import make_df, collect_tuples


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(texts):
    def extract_shingles(text):
        words = re.findall("[^ \t-\r]+", (text or "").lower())
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and 5 * overlap >= 4 * (len(left) + len(right) - overlap)

    shingles = list(map(extract_shingles, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if is_similar(shingles[a], shingles[b])
    ]
    degrees = np.bincount(np.ravel(edges), minlength=len(shingles))
    return [
        (node, root, degrees[node])
        for node, root in connected_components(range(len(shingles)), edges).items()
    ]


@pytest.fixture(scope="module")
def texts():
    rng = Random(0)
    base = prose("base", 150)
    prefix = prose("passage", 60)
    variants = [
        edited(base, *rng.sample(range(150), rng.randint(0, 5))) for _ in range(150)
    ]
    edit_chain = [
        edited(prose("chain", 100), *range(5, 5 + 6 * n, 6)) for n in range(14)
    ]
    shared_prefix = [f"{prefix} {prose(seed, 30)}" for seed in range(100, 130)]
    numeric_texts = [" ".join(map(str, range(count))) for count in (14, 12, 11)]
    corpus = [
        *variants,
        *edit_chain,
        *shared_prefix,
        *numeric_texts,
        *EDGE_CASE_TEXTS,
        None,
        "",
        "WORD\n",
        "two words",
    ]
    rng.shuffle(corpus)
    return [
        *corpus,
        LONG_TEXT,
        edited(LONG_TEXT, 399_999),
        LONG_TEXT[: len(LONG_TEXT) // 2],
    ]


@pytest.mark.parametrize("block_texts", [256, 8])
def test_clusters_and_degrees_match_brute_force_across_block_sizes(
    spark, texts, block_texts
):
    joined = jaccard_join(documents(spark, texts), Similarity(block_texts=block_texts))
    simulate_executor_loss(spark)
    assert collect_tuples(
        joined, "doc_id", "class_id", "n_links"
    ) == brute_force_clusters(texts)


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    text_a, text_b = prose(1), prose(2)
    rows = [
        (5, edited(text_a, 9)),
        (3, text_a),
        (3, text_a),
        (4, text_a),
        (7, text_b),
        (7, "a"),
    ]
    docs = documents(spark, [*rows, (None, text_b), (8, None, None), (9, None)])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_tuples(deduplicated, "doc_id", "text") == [
        (3, text_a),
        (7, "a"),
        (8, None),
        (9, None),
    ]


def test_empty_input_produces_no_clusters(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()


def test_banding_picks_most_selective_config_that_meets_recall():
    assert Similarity().banding() == (24, 5)
    assert Similarity(threshold=0.5, recall=0.99).banding() == (35, 3)
    assert Similarity(threshold=1).banding() == (1, 128)
    with pytest.raises(ValueError, match="cannot reach"):
        Similarity(threshold=0.01).banding()


def test_band_collision_rate_matches_lsh_theory():
    settings = replace(Similarity(), shingle_words=1)
    word_lists = [[f"{pair_id}-{i}" for i in range(100)] for pair_id in range(1000)]
    texts = [
        " ".join(subset) for words in word_lists for subset in (words[:90], words[10:])
    ]
    hashes = band_hashes(*shingle_hashes(pa.array(texts), settings), settings)
    collisions = hashes[0::2] == hashes[1::2]
    assert collisions.mean() == pytest.approx(0.8**5, abs=0.01)
    assert collisions.sum(axis=1).var() == pytest.approx(
        24 * 0.8**5 * (1 - 0.8**5), rel=0.15
    )


def test_finds_connected_components_in_path_and_star_graphs(spark):
    nodes = Random(1).sample(range(-200, 200), 400)
    edges = [
        *zip(nodes[:150], nodes[1:151]),
        *((nodes[200], node) for node in nodes[200:]),
    ]
    roots = find_connected_components(
        make_df(spark, {"a": "bigint", "b": "bigint"}, edges * 2)
    )
    expected = connected_components(nodes, edges).items()
    assert collect_tuples(roots) == sorted(
        (node, root) for node, root in expected if node != root
    )
