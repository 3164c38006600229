"""End-to-end pipeline tests on synthetic documents. The email address is fictitious."""

from collections import Counter

import numpy as np

import corpus_pipeline
from burstlens.session import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, edited, library_ids, prose
from tests.rows import collect_tuples


def test_each_stage_processes_previous_stage_output(spark):
    clean_texts = {n: prose(n) for n in range(100, 160)} | {160: prose(160, 30_000)}
    rows = [(n, text, "big" if n > 101 else None) for n, text in clean_texts.items()]
    rows += [
        (200, clean_texts[110], "big"),
        (201, edited(clean_texts[111], 40), "big"),
        rows[5],
        rows[5],
    ]
    rows += [(202, f"{prose(202)} kim@mail.example", "big"), (None, prose(203), "big")]
    rows += [(n, text, "big") for n, text in enumerate(EDGE_CASE_TEXTS[:-2])]
    results = [
        documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "unused")))
    raw_df, filtered_df, deduplicated_df, redacted_df, mixed_df, packed_df = results
    assert all(
        df.dtypes == raw_df.dtypes
        for df in (filtered_df, deduplicated_df, redacted_df, mixed_df)
    )

    def count_doc_ids(docs):
        return Counter(doc_id for (doc_id,) in collect_tuples(docs, "doc_id"))

    assert count_doc_ids(filtered_df) == Counter(
        [*clean_texts, 105, 105, 200, 201, 202, None]
    )
    assert count_doc_ids(deduplicated_df) == Counter([*clean_texts, 202])
    expected_texts = clean_texts | {202: f"{prose(202)} [EMAIL]"}
    expected_rows = [(n, text, len(text)) for n, text in expected_texts.items()]
    assert collect_tuples(redacted_df, "doc_id", "text", "n_chars") == expected_rows
    copies = count_doc_ids(mixed_df)
    assert set(collect_tuples(mixed_df)) <= set(collect_tuples(redacted_df))
    assert (copies[100], copies[101], max(copies[n] for n in range(102, 203))) == (
        3,
        3,
        1,
    )

    packed_token_counts = Counter()
    for doc_id, start, token_bytes in collect_tuples(
        packed_df, "doc_id", "start", "ids"
    ):
        packed_token_counts.update(
            (doc_id, *indexed_token)
            for indexed_token in enumerate(np.frombuffer(token_bytes, "<u4"), start)
        )
    assert packed_token_counts == {
        (doc_id, *indexed_token): count
        for doc_id, count in copies.items()
        for indexed_token in enumerate(
            [*library_ids("byte_bpe_50k.json", expected_texts[doc_id]), 0]
        )
    }


def test_empty_corpus_produces_empty_output(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, folder)
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns
