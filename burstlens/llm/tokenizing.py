"""Tokenize a corpus with a ``tokenizers`` file, caching the encodings of repeated words.

Texts are split into chunks only where the tokenizer is guaranteed to split. Each worker encodes a
distinct chunk once and assembles texts from its cache. This produces the same token IDs as
encoding whole texts, at a fraction of the cost.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from burstlens.llm.arrays import lengths_to_offsets, from_binary, concat_ranges
from burstlens.llm.documents import broadcast_factory
from burstlens.llm.words import WordCache, EncodedWords
from burstlens.sources.files import Files

# Pre-tokenizer regex used by lowercasing word-level vocabularies.
_WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Pipeline steps that split at every TextChunker boundary, and local steps that never cross one.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
_WORD_LEVEL = {"pattern": {"Regex": _WORD_SPLIT}, "behavior": "Removed", "invert": True}
_LOCAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return (
        f"{folder or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"
    )


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.post_processor = None
    return tokenizer


class TextChunker:
    """Splits texts into chunks that can be tokenized independently.

    Splits occur before the space or newline directly preceding a word, and between an ASCII letter
    and a following comma or period. Texts are left unsplit unless every tokenizer step is known to
    be compatible with these boundaries.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        steps = _get_pipeline_steps(tokenizer.normalizer) + _get_pipeline_steps(
            tokenizer.pre_tokenizer
        )
        is_supported = (len(steps) == 1 and _matches_any(steps[0], _BYTE_LEVEL)) or (
            any(_matches_any(step, _WORD_LEVEL) for step in steps)
            and all(_matches_any(step, _WORD_LEVEL, *_LOCAL_STEPS) for step in steps)
        )
        self._may_cut = is_supported and not any(
            token.lstrip or token.rstrip or set(token.content) & set(" \n.,")
            for token in tokenizer.get_added_tokens_decoder().values()
        )

    def __call__(self, texts: pa.Array) -> EncodedWords:
        data, text_offsets = from_binary(texts, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut and len(data) > 1:
            byte, next_byte = data[:-1], data[1:]
            # In UTF-8, all non-ASCII whitespace starts with byte C2, E1, E2 or E3.
            non_space = (
                (next_byte > 0x20)
                & (next_byte != 0xC2)
                & ((next_byte < 0xE1) | (next_byte > 0xE3))
            )
            is_boundary[:-2] = ((byte == ord(" ")) | (byte == ord("\n"))) & non_space
            # Ignore the lookahead at a text's last byte, since it reads into the next text.
            is_boundary[text_offsets[1:] - 1] = False
            is_letter = ((byte | 0x20) >= ord("a")) & ((byte | 0x20) <= ord("z"))
            is_boundary[1:-1] |= is_letter & (
                (next_byte == ord(".")) | (next_byte == ord(","))
            )
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)]
        chunks = pa.Array.from_buffers(
            pa.large_string(), len(chunk_offsets) - 1, buffers
        )
        return EncodedWords.encode(chunks, np.searchsorted(chunk_offsets, text_offsets))

    def joinable_runs(self, chunks: list[str], max_chunks: int = 256) -> list[int]:
        """Return the offsets of chunk runs that keep their boundaries when concatenated."""

        def can_append(chunk: str) -> bool:
            return self._may_cut and chunk[0] in " \n" and chunk[1:2].isalnum()

        starts = (
            i
            for i, chunk in enumerate(chunks)
            if i % max_chunks == 0 or not can_append(chunk)
        )
        return [*starts, len(chunks)]


class Encoder:
    """Encodes texts as token IDs, appending ``end_id`` to each but no other special tokens."""

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._tokenizer = load_tokenizer(tokenizer_json)
        self._end_id = end_id
        self._chunker = TextChunker(self._tokenizer)
        self._memo = WordCache(
            self._encode_chunks, get_token_id_dtype(self._tokenizer, end_id)
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and per-text offsets."""
        chunks = self._chunker(texts)
        cached_ids, cached_offsets = self._memo(chunks.distinct)
        lengths = np.diff(cached_offsets)[chunks.codes]
        ids = cached_ids[concat_ranges(cached_offsets[chunks.codes], lengths)]
        offsets = lengths_to_offsets(lengths)[chunks.bounds]
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_chunks(self, chunks: list[str]) -> tuple[list[int], np.ndarray]:
        """Encode chunks in batches, mapping each token back to its chunk by start offset."""
        ids = []
        starts = []
        chunk_offsets = lengths_to_offsets(np.fromiter(map(len, chunks), np.int64))
        for start, end in pairwise(self._chunker.joinable_runs(chunks)):
            encoded = self._tokenizer.encode(
                "".join(chunks[start:end]), add_special_tokens=False
            )
            ids += encoded.ids
            token_offsets = np.fromiter(map(itemgetter(0), encoded.offsets), np.int64)
            starts.append(
                np.minimum(chunk_offsets[start] + token_offsets, chunk_offsets[end] - 1)
            )
        chunk_indices = (
            np.searchsorted(chunk_offsets, np.concatenate(starts), "right") - 1
        )
        return ids, np.bincount(chunk_indices, minlength=len(chunks))


def broadcast_encoder(
    spark: SparkSession, tokenizer: str, end_id: int
) -> tuple[Callable[[], Encoder], str]:
    """Broadcast a tokenizer file and return an encoder factory for tasks and the token ID dtype."""
    tokenizer_json = Files(spark).read_text(tokenizer)
    dtype = get_token_id_dtype(load_tokenizer(tokenizer_json), end_id)
    return broadcast_factory(spark, Encoder, tokenizer_json, end_id), dtype


def get_token_id_dtype(tokenizer: Tokenizer, end_id: int) -> str:
    """Return the little-endian uint16 dtype if every token ID fits, otherwise uint32."""
    if not 0 <= end_id < 2**32:
        raise ValueError(f"the end id {end_id} is not an unsigned 32-bit integer")
    max_id = max(end_id, *tokenizer.get_vocab().values())
    return "<u2" if max_id < 2**16 else "<u4"


def _get_pipeline_steps(stage: Normalizer | PreTokenizer | None) -> list[dict]:
    if stage is None:
        return []
    config = json.loads(stage.__getstate__())
    return config.get("normalizers") or config.get("pretokenizers") or [config]


def _matches_any(step: dict, *specs: dict) -> bool:
    return any(
        all(step.get(key) == value for key, value in spec.items()) for spec in specs
    )
