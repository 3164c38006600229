"""Check token counts and token files against the tokenizers library run on unchunked texts."""

import json
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from burstlens.llm.token_counts import TokenCounter, count_merges, count_tokens
from burstlens.llm.token_files import TokenFiles, write_token_files
from burstlens.llm.tokenizing import (
    TextChunker,
    Encoder,
    load_tokenizer,
    tokenizer_path,
)
from burstlens.llm.words import WordCache
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    read_tokenizer_json,
    documents,
    library_ids,
)
from tests.rows import collect_tuples

BYTE = "byte_bpe_50k.json"
WORD = "word_bpe_49k.json"
FRAGMENTS = [
    *" \n\t\r\x1c\x00\x85\xa0\u1680\u2003\u2028\u3000.,'!-aAzZ9éΣİ\u0301€😀",
    *("  ", "'s", "'ll", "the", "<|endoftext|>", "<|startoftext|>", "<|"),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join)
)


@pytest.fixture(scope="module", params=[BYTE, WORD])
def tools(request):
    tokenizer_json = read_tokenizer_json(request.param)
    return request.param, Encoder(tokenizer_json, 7), TokenCounter(tokenizer_json)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=TEXTS)
def test_chunked_ids_and_counts_match_tokenizers_library(tools, texts):
    name, encoder, token_counter = tools
    expected = [library_ids(name, text) for text in texts]
    ids, offsets = encoder(pa.array(["skipped ", *texts])[1:])
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets)[1:-1]] == [
        [*x, 7] for x in expected
    ]
    assert token_counter(pa.array(texts, pa.string())).tolist() == list(
        map(len, expected)
    )


@pytest.mark.parametrize("name", [BYTE, WORD])
def test_chunks_texts_for_known_tokenizers(name):
    chunks = TextChunker(load_tokenizer(read_tokenizer_json(name)))(
        pa.array(["to be,  or be ", "\nto"])
    )
    assert chunks.distinct.tolist() == ["to", " be", ", ", " or", " be ", "\nto"]


def test_skips_chunking_when_normalizer_crosses_word_boundaries():
    tokenizer_config = json.loads(read_tokenizer_json(BYTE))
    tokenizer_config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    expected = load_tokenizer(json.dumps(tokenizer_config)).encode("a b, a b").ids
    assert Encoder(json.dumps(tokenizer_config), 70_000)(pa.array(["a b, a b"]))[
        0
    ].tolist() == [
        *expected,
        70_000,
    ]


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert (
        count_merges(list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    )
    assert count_merges(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges([], {}) == 0


def test_word_cache_stays_bounded_and_correct_when_full():
    def get_char_positions(words):
        return [n for word in words for n in range(len(word))], list(map(len, words))

    cache = WordCache(get_char_positions, np.int64, max_words=4)
    for min_length in range(12):
        words = np.array(
            ["often", *("x" * n for n in range(min_length, min_length + 3))], object
        )
        values, offsets = cache(words)
        assert (values.tolist(), np.diff(offsets).tolist()) == get_char_positions(words)
        assert len(cache) <= 8


def test_counts_tokens_for_every_row(spark):
    rows = [*enumerate([*EDGE_CASE_TEXTS, LONG_TEXT]), (3, "word"), (None, "no id")]
    counts_df = count_tokens(documents(spark, rows), tokenizer_path(BYTE))
    expected = [
        (n, len((t or "").encode()), len(library_ids(BYTE, t))) for n, t in rows
    ]
    assert collect_tuples(counts_df) == [expected[-1], *sorted(expected[:-1])]
    assert count_tokens(documents(spark, []), tokenizer_path(BYTE)).isEmpty()


def test_count_tokens_rejects_non_byte_level_tokenizer(spark, tmp_path):
    tokenizer_config = {
        **json.loads(read_tokenizer_json(BYTE)),
        "pre_tokenizer": {"type": "Whitespace"},
    }
    (tmp_path / "other.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(spark.range(0), str(tmp_path / "other.json"))


def test_token_files_store_all_ids_in_document_order(spark, tmp_path):
    rows = [
        (10 * n - 50, text) for n, text in enumerate([*EDGE_CASE_TEXTS, LONG_TEXT])
    ] + [(0, "again")]
    output_dir = str(tmp_path / "with space")
    docs = documents(spark, [*rows, (None, "no id")])
    write_token_files(docs, output_dir, tokenizer_path(WORD), end_id=2, shards=4)
    rows.sort(key=lambda row: (row[0], row[1] or ""))
    expected = [[*library_ids(WORD, text), 2] for _, text in rows]

    shards = [
        np.memmap(path, "<u2", "r") for path in sorted(Path(output_dir).glob("*.ids"))
    ]
    assert len(shards) == 4 and np.concatenate(shards).tolist() == list(
        chain(*expected)
    )
    files = TokenFiles.open(spark, output_dir)
    assert [ids.tolist() for ids in files] == expected
    start_offsets = accumulate(map(len, expected), initial=0)
    assert collect_tuples(files.read(spark)) == [
        (doc_id, start, len(ids), np.array(ids, "<u4").tobytes())
        for (doc_id, _), start, ids in zip(rows, start_offsets, expected)
    ]
    with pytest.raises(FileExistsError):
        write_token_files(docs, output_dir, tokenizer_path(WORD), end_id=2)


def test_writes_uint32_ids_and_empty_input(spark, folder):
    uint32_files = write_token_files(
        documents(spark, [""]), f"{folder}/a", tokenizer_path(WORD), 2**32 - 1
    )
    assert (uint32_files.dtype, uint32_files[0].tolist()) == ("<u4", [2**32 - 1])
    empty_files = write_token_files(
        documents(spark, []), f"{folder}/b", tokenizer_path(WORD), 2
    )
    assert len(empty_files) == 0 and empty_files.read(spark).isEmpty()
