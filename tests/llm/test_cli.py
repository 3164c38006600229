"""End-to-end tests of the corpus CLI commands on Parquet input. All texts are synthetic."""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from burstlens.llm.cli import main
from burstlens.llm.token_files import TokenFiles
from burstlens.llm.tokenizing import tokenizer_path
from tests.llm.corpus import edited, library_ids, prose

BYTE_BPE_TOKENIZER = "byte_bpe_50k.json"
TEXTS = [
    prose(0),
    edited(prose(0), 79),
    "too short",
    f"{prose(3)} to kalo@mail.example",
    None,
]
DOCS = {
    "doc_id": range(5),
    "text": TEXTS,
    "source": ["web", "web", "web", "books", "web"],
}


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command on a dict of columns or a table path and return its output directory."""
    paths = (str(tmp_path / f"table-{i}") for i in count())

    def run_command(command, source, *options):
        if isinstance(source, dict):
            columns, source = source, next(paths)
            pq.write_table(pa.table(columns), source)
        main([command, source, "--out", output_dir := next(paths), *map(str, options)])
        return output_dir

    return run_command


def rows(path, *columns):
    return sorted(zip(*pq.read_table(path, columns=list(columns)).to_pydict().values()))


def test_commands_chain_from_raw_documents_to_sequences(run):
    deduplicated_dir = run("deduplicate", run("filter-quality", DOCS))
    assert rows(deduplicated_dir, "doc_id") == [(0,), (3,)]
    mix_options = ("--weights", "books=1", "--share", 5, "--max-epochs", 2)
    mixed_dir = run("mix", run("redact", deduplicated_dir), *mix_options)
    redacted_text = f"{prose(3)} to [EMAIL]"
    assert rows(mixed_dir, "doc_id", "text") == [(3, redacted_text)] * 2

    packed_dir = run(
        "pack",
        mixed_dir,
        "--tokenizer",
        tokenizer_path(BYTE_BPE_TOKENIZER),
        "--end-id",
        0,
        "--tiers",
        64,
    )
    sequences = np.array(
        [np.frombuffer(ids, "<u4") for (ids,) in rows(packed_dir, "ids")]
    )
    assert sequences.shape[1] == 64
    assert sorted(sequences[sequences > 0]) == sorted(
        library_ids(BYTE_BPE_TOKENIZER, redacted_text) * 2
    )


def test_quality_report_has_one_row_per_document(run):
    report = rows(run("filter-quality", DOCS, "--report"), "doc_id", "kept")
    assert report == list(enumerate([True, True, False, True, False]))


def test_token_counts_match_token_files(spark, run):
    counts_dir = run(
        "count-tokens", DOCS, "--tokenizer", tokenizer_path(BYTE_BPE_TOKENIZER)
    )
    tokens_dir = run(
        "tokenize",
        DOCS,
        "--tokenizer",
        tokenizer_path(BYTE_BPE_TOKENIZER),
        "--end-id",
        7,
    )
    lengths = [len(ids) - 1 for ids in TokenFiles.open(spark, tokens_dir)]
    assert rows(counts_dir, "doc_id", "n_tokens") == list(enumerate(lengths))


def test_saved_model_scores_training_text_above_reversed_text(run):
    docs = {"doc_id": [0, 1], "text": [prose(0), " ".join(reversed(prose(0).split()))]}
    scores_dir = run("score", docs, "--model", run("train-model", DOCS, "--order", 2))
    assert [doc_id for _, doc_id in rows(scores_dir, "score", "doc_id")] == [1, 0]


def test_judge_pages_applies_url_rules_from_csv(run, tmp_path):
    (rules_path := tmp_path / "rules.csv").write_text(
        "verdict,host,path\nallow,a.example,/en/\n"
    )
    pages = {
        "page_id": [1, 2],
        "url": ["https://www.a.example/en/x", "https://a.example/de/"],
    }
    output_dir = run("judge-pages", pages, "--rules", rules_path, "--default", "block")
    assert rows(output_dir, "page_id", "verdict") == [(1, "allow"), (2, "block")]


def test_neighbours_returns_top_k_for_selected_queries(run):
    vectors = {"vec_id": [1, 2, 3], "embedding": [[1.0, 0.0], [0.0, 1.0], [2.0, 1.0]]}
    output_dir = run("neighbours", vectors, "--queries", "vec_id < 3", "--top", 1)
    assert rows(output_dir, "query_id", "vec_id", "score") == [(1, 3, 2.0), (2, 3, 1.0)]
