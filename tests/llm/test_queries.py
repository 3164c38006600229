"""Tests for the predefined corpus queries, run against the sample tables."""

import hashlib
import zlib

import numpy as np
import pandas as pd
import pytest

from burstlens.llm import queries, queries_sql
from burstlens.session import run_concurrently
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import library_ids
from tests.llm.test_jaccard import brute_force_clusters
from tests.llm.test_language_model import ReferenceModel

QUERIES = (
    queries.near_duplicates,
    queries.language_model_scores,
    queries.nearest_vectors,
    queries.personal_data,
    queries.source_mix,
    queries.quality_rules,
    queries.token_counts,
    queries.url_filters,
    queries.token_files,
    queries.packed_sequences,
)


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    tables = run_concurrently(
        spark, lambda query: query(spark, sample_dir).toArrow(), QUERIES, 4
    )
    return dict(zip(QUERIES, tables))


@pytest.fixture
def by_doc(results):
    return lambda query: results[query].to_pandas().set_index("doc_id").sort_index()


@pytest.fixture(scope="module")
def texts(sample_dir):
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet")
    return docs.set_index("doc_id").sort_index().text.fillna("")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.quality_rules, queries_sql.QUALITY_VERDICTS),
        (queries.url_filters, queries_sql.URL_VERDICTS),
    ],
    ids=["quality", "urls"],
)
def test_query_matches_reference_sql(results, sample_dir, query, sql):
    assert_same_rows(results[query], run_sql(sample_dir, sql, ("documents", "pages")))


def test_quality_rules_match_labels(by_doc, sample_dir):
    labels_df = pd.read_parquet(f"{sample_dir}/labels.parquet").dropna()
    joined_df = labels_df.join(by_doc(queries.quality_rules), on="doc_id").query(
        "n_words >= 50"
    )
    assert (joined_df.kept == joined_df.quality).mean() >= 0.99


def test_near_duplicates_match_brute_force(by_doc, texts):
    clusters_df = by_doc(queries.near_duplicates)
    expected = [
        (texts.index[root], n_links) for _, root, n_links in brute_force_clusters(texts)
    ]
    assert list(zip(clusters_df.class_id, clusters_df.n_links)) == expected


def test_nearest_vectors_meet_recall_target(results, sample_dir):
    vectors_df = pd.read_parquet(f"{sample_dir}/embeddings.parquet").dropna(
        subset="embedding"
    )
    ids = vectors_df.vec_id.to_numpy()
    points = np.stack(vectors_df.embedding).astype(float)
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    exact_neighbours = zip(ids, ids[np.argsort(-scores)[:, :20]])
    expected = {
        (query_id, vec_id)
        for query_id, neighbour_ids in exact_neighbours
        if query_id % 20 == 0
        for vec_id in neighbour_ids
    }
    neighbours_df = results[queries.nearest_vectors].to_pandas()
    assert len(neighbours_df) == len(expected)
    assert len(
        expected & set(zip(neighbours_df.query_id, neighbours_df.vec_id))
    ) >= 0.9 * len(expected)


def test_token_counts_files_and_packed_pieces_match_tokenizers_library(by_doc, texts):
    expected_counts = np.array(
        [len(library_ids(queries.BYTE_TOKENIZER, text)) for text in texts]
    )
    counts_df = by_doc(queries.token_counts)
    assert (counts_df.n_tokens == expected_counts).all() and (
        counts_df.over_limit == (expected_counts > 1024)
    ).all()

    def compute_checksum(ids):
        return zlib.crc32(np.array(ids, "<u4"))

    files_df = by_doc(queries.token_files)
    expected_ids = [[*library_ids(queries.WORD_TOKENIZER, text), 2] for text in texts]
    assert files_df.ids_crc32.tolist() == list(map(compute_checksum, expected_ids))
    assert (
        files_df.start + files_df.n_tokens == np.cumsum(list(map(len, expected_ids)))
    ).all()

    pieces_df = by_doc(queries.packed_sequences)
    assert (pieces_df.groupby("doc_id").length.sum() == expected_counts + 1).all()
    for piece in pieces_df.itertuples():
        ids = [*library_ids(queries.BYTE_TOKENIZER, texts[piece.Index]), 0]
        assert piece.ids_crc32 == compute_checksum(
            ids[piece.start : piece.start + piece.length]
        )
    assert (
        pieces_df.length.sum()
        > 0.99 * pieces_df.groupby("sequence_id").tier.max().sum()
    )


def test_pii_digest_and_counts_match_pattern_spans(by_doc):
    pii_df = by_doc(queries.personal_data)
    for row in pii_df.itertuples():
        kinds = ("email", "ip", "card", "phone")
        pattern_spans = ",".join(
            span for span in row.spans.split(",") if span.startswith(kinds)
        )
        assert row.base_sha256 == hashlib.sha256(pattern_spans.encode()).hexdigest()
        assert row[1:5] == tuple(map(pattern_spans.count, kinds))
    assert (
        pii_df.n_email.any() and pii_df.spans.str.contains("name|address").mean() < 0.01
    )


def test_sampled_source_sizes_are_close_to_targets(by_doc):
    mixed_df = by_doc(queries.source_mix)
    by_source = mixed_df.groupby("source", dropna=False)
    assert (
        (by_source.taken.sum() - by_source.target.max()).abs()
        <= by_source["size"].max() / 2
    ).all()
    assert by_source.target.max().sum() == pytest.approx(mixed_df["size"].sum())


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(by_doc, texts):
    scores_df = by_doc(queries.language_model_scores)
    is_held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts.index]
    )
    reference_model = ReferenceModel(texts[~is_held_out], order=3)
    assert (scores_df.held_out == is_held_out).all()
    assert set(scores_df.train_tokens) == {reference_model.unigrams.total()}
    actual = zip(
        scores_df.n_tokens, scores_df.n_known, scores_df.base_score, scores_df.score
    )
    assert list(actual) == list(map(reference_model.row, texts))
    assert scores_df.score[is_held_out].sum() > scores_df.base_score[is_held_out].sum()
