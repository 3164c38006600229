"""Vectorized word hashing, and dictionary encoding so Python handles each distinct word once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.typing import ArrayLike, DTypeLike

from burstlens.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    from_binary,
    concat_ranges,
    splitmix64,
)

_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words, where text i is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def encode(cls, words: pa.Array, offsets: np.ndarray) -> EncodedWords:
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        return cls(distinct, encoded.indices.to_numpy().astype(np.intp), offsets)

    @classmethod
    def split(cls, texts: pa.Array) -> EncodedWords:
        """Split texts on ASCII whitespace. Null texts yield no words."""
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        lengths = pc.list_value_length(word_lists).fill_null(0).to_numpy()
        return cls.encode(word_lists.flatten(), lengths_to_offsets(lengths))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened uint64 word hashes and per-text offsets.

    Words are read in place, eight bytes at a time. Only words over 64 bytes are hashed one by one.
    """
    data, text_offsets = from_binary(texts, np.uint8)
    non_space = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = non_space[1:] & non_space[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(non_space & ~continues_word[:-1])
    lengths = np.flatnonzero(non_space & ~continues_word[1:]) + 1 - starts
    windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))

    def read_block(idx: np.ndarray | slice, offset: int) -> np.ndarray:
        return windows[starts[idx] + offset] & _MASKS.take(
            lengths[idx] - offset, mode="clip"
        )

    hashes = splitmix64(
        read_block(slice(None), 0) ^ (lengths.view(np.uint64) * GOLDEN_GAMMA)
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, 64, 8):
        hashes[pending] = splitmix64(hashes[pending] ^ read_block(pending, offset))
        pending = pending[lengths[pending] > offset + 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes, np.searchsorted(starts, text_offsets)


class WordCache:
    """LFU cache for ``compute``, which maps words to flattened values and per-word lengths.

    When the cache exceeds ``max_words`` or ``max_chars``, the least frequently used words are
    evicted until it fits within half of both limits.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], tuple[ArrayLike, ArrayLike]],
        dtype: DTypeLike,
        max_words: int = 400_000,
        max_chars: int = 2**24,
    ) -> None:
        self._compute = compute
        self._max_words = max_words
        self._max_chars = max_chars
        self._slots: dict[str, int] = {}
        self._values = np.zeros(0, dtype)
        self._bounds = np.zeros(1, np.int64)
        self._uses, self._chars = np.zeros(0, np.int32), 0

    def __len__(self) -> int:
        return len(self._slots)

    def __call__(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened values and offsets for ``words``, which must be distinct."""
        if len(self) > self._max_words or self._chars > self._max_chars:
            self._shrink()
        slots = np.fromiter(
            map(self._slots.get, words, repeat(-1)), np.int64, len(words)
        )
        if (misses := np.flatnonzero(slots < 0)).size:
            slots[misses] = len(self) + np.arange(len(misses))
            self._learn(words[misses].tolist())
        self._uses[slots] += 1
        return self._numbers(slots)

    def _numbers(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = self._bounds[slots]
        lengths = self._bounds[slots + 1] - starts
        return self._values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)

    def _learn(self, words: list[str]) -> None:
        values, lengths = self._compute(words)
        ends = len(self._values) + np.cumsum(np.broadcast_to(lengths, len(words)))
        self._bounds = np.concatenate([self._bounds, ends])
        self._values = np.concatenate(
            [self._values, np.asarray(values, self._values.dtype)]
        )
        self._uses = np.pad(self._uses, (0, len(words)))
        self._slots.update(zip(words, count(len(self))))
        self._chars += sum(map(len, words))

    def _shrink(self) -> None:
        words = np.array(list(self._slots), object)
        word_lengths = np.fromiter(map(len, words), np.int64)
        top_slots = np.argsort(-self._uses, kind="stable")[: self._max_words // 2]
        top_slots = np.sort(
            top_slots[np.cumsum(word_lengths[top_slots]) <= self._max_chars // 2]
        )
        self._values, self._bounds = self._numbers(top_slots)
        self._slots.clear()
        self._slots.update(zip(words[top_slots], count()))
        self._uses, self._chars = self._uses[top_slots], int(
            word_lengths[top_slots].sum()
        )
