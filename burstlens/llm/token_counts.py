"""Count BPE tokens using a heap and a linked list for merges, without materializing token ids."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from burstlens.llm.arrays import lengths_to_offsets
from burstlens.llm.documents import map_texts, broadcast_factory
from burstlens.llm.tokenizing import TextChunker, load_tokenizer
from burstlens.llm.words import WordCache
from burstlens.sources.files import Files


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row, in a single scan.

    ``tokenizer_path`` points to a byte-level BPE in the ``tokenizers`` JSON format. No BOS or EOS
    token is added to the count; a special token that appears in the text counts as one token.

    Null or empty texts have 0 bytes and 0 tokens. Texts are never truncated, and an n-byte word
    takes O(n log n) time. Duplicate rows and null ids are preserved.
    """
    tokenizer_json = Files(docs.sparkSession).read_text(tokenizer_path)
    _check_supported(json.loads(tokenizer_json))
    get_counter = broadcast_factory(docs.sparkSession, TokenCounter, tokenizer_json)

    def count_batch(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        sizes = pc.binary_length(texts).cast(pa.int64())
        return pa.record_batch(
            {"doc_id": doc_ids, "n_bytes": sizes, "n_tokens": get_counter()(texts)}
        )

    return map_texts(docs, count_batch, "doc_id long, n_bytes long, n_tokens long")


def count_merges(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Count BPE merges, always merging the lowest-ranked adjacent pair (leftmost on ties).

    A merged symbol is stored at the index of its left part. Stale heap entries are deleted lazily:
    a popped entry is skipped if the pair at its index no longer has the recorded rank.
    """
    heap = [
        (ranks[pair], index)
        for index, pair in enumerate(pairwise(symbols))
        if pair in ranks
    ]
    heapify(heap)
    # The empty string never merges, so it is the sentinel for both list ends and for deleted nodes.
    symbols = [*symbols, ""]
    next_indices = list(range(1, len(symbols) + 1))
    prev_indices = list(range(-1, len(symbols)))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_indices[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        prev_index = prev_indices[left]
        next_index = next_indices[right]
        next_indices[left], prev_indices[next_index] = next_index, left
        n_merges += 1
        if (rank := ranks.get((symbols[prev_index], merged))) is not None:
            heappush(heap, (rank, prev_index))
        if (rank := ranks.get((merged, symbols[next_index]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


class TokenCounter:
    """Counts tokens as initial symbols minus merges, after the configured pre-tokenization."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        tokenizer = load_tokenizer(tokenizer_json)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._word_end = config["model"].get("end_of_word_suffix") or ""
        self._ranks = {
            tuple(pair.split(" ") if isinstance(pair, str) else pair): rank
            for rank, pair in enumerate(config["model"]["merges"])
        }
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
        )
        self._chunker = TextChunker(tokenizer)
        self._memo = WordCache(
            lambda chunks: (list(map(self._count, chunks)), 1), np.int64
        )

    def __call__(self, texts: pa.Array) -> np.ndarray:
        chunks = self._chunker(texts)
        counts, _ = self._memo(chunks.distinct)
        return np.diff(lengths_to_offsets(counts[chunks.codes])[chunks.bounds])

    def _count(self, chunk: str) -> int:
        segments = self._special.split(chunk)
        n_tokens = len(segments) - 1
        for segment in segments:
            if self._normalizer is not None:
                segment = self._normalizer.normalize_str(segment)
            for word, _ in self._splitter.pre_tokenize_str(segment):
                symbols = [*word[:-1], word[-1] + self._word_end]
                n_tokens += len(symbols) - count_merges(symbols, self._ranks)
        return n_tokens


def _check_supported(config: dict) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type") != "BPE"
        or '"ByteLevel"' not in json.dumps(config["pre_tokenizer"])
        or any(map(model.get, unsupported_model_options))
        or any(
            token[option]
            for token in added_tokens
            for option in unsupported_token_options
        )
        or (config["normalizer"] and any(token["normalized"] for token in added_tokens))
    ):
        raise ValueError("tokens can be counted only for a plain byte-level BPE")
