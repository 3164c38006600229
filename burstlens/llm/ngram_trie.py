"""Elias-Fano trie for one shard of the n-grams of one order (Pibiri and Venturini, 2017).

Level k stores the k-th words of the n-grams, grouped by prefix. Words get shard-local ids, and each
group's ids are offset by the last value of the previous group, which makes the whole level
monotone. The pointers from nodes to their groups of children are also monotone. Looking up a word
under a node is a successor search for its id plus that node's base offset.

Leaves store their n-gram's discounted probability. Their parents, the context nodes, store the
backoff weight for the next lower order. Both are quantised to a byte.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

from burstlens.llm import elias_fano
from burstlens.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    find_run_offsets,
)
from burstlens.llm.elias_fano import EliasFano

NOT_FOUND = -1

# Frequent words have small, dense ids and the rest are hashes, so the two are encoded separately.
_SMALL_ID_LIMIT = 2**20
_VOCABULARY_KEYS = ("small_words", "large_words")

# Number of n-grams per trie traversal; small enough to fit in the CPU cache.
_LOOKUP_BATCH_SIZE = 2**15


def add_up(counted: np.ndarray) -> np.ndarray:
    """Sort n-grams and sum the counts of duplicates. Columns are n-grams; the last row holds counts."""
    keys = _sort_keys(_dictionary_encode(counted[:-1])[1])
    order = np.argsort(keys)
    run_starts = find_run_offsets(keys[order])[:-1]
    merged = counted.take(order[run_starts], axis=1)
    merged[-1] = np.add.reduceat(counted[-1][order], run_starts)
    return merged


def build(
    ngrams: np.ndarray, counts: np.ndarray, discount: float
) -> dict[str, np.ndarray]:
    """Build trie arrays from sorted, distinct ``ngrams``: one row per position, one column per n-gram."""
    vocabulary, local_ids = _dictionary_encode(ngrams)
    arrays = dict(
        zip(
            _VOCABULARY_KEYS, map(elias_fano.encode, _split_small_large_ids(vocabulary))
        )
    )
    node_offsets = np.array([0, len(counts)])
    for level, level_ids in enumerate(local_ids):
        parent_offsets = node_offsets
        node_offsets = find_run_offsets(*ngrams[: level + 1])
        pointers = np.searchsorted(node_offsets, parent_offsets)
        ids = level_ids[node_offsets[:-1]] + 1
        bases = lengths_to_offsets(ids[pointers[1:-1] - 1])[
            offsets_to_row_indices(pointers)
        ]
        arrays[f"pointers{level}"] = elias_fano.encode(pointers)
        arrays[f"words{level}"] = elias_fano.encode(np.append(0, ids + bases))
    context_totals = np.add.reduceat(counts, parent_offsets[:-1])
    arrays |= _quantize("weight", discount * np.diff(parent_offsets) / context_totals)
    arrays |= _quantize(
        "probability",
        (counts - discount) / context_totals[offsets_to_row_indices(parent_offsets)],
    )
    return arrays


class NgramTrie:
    """Looks up n-grams directly in the arrays returned by :func:`build`."""

    def __init__(self, arrays: Mapping[str, np.ndarray]) -> None:
        self._arrays = arrays

    def terms(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's discounted probability and its context's backoff weight."""
        contexts, leaves = self.find(ngrams)
        weights = self._values("weight", contexts, absent=1.0)
        return self._values("probability", leaves, absent=0.0), weights

    def find(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's context node and leaf, with ``NOT_FOUND`` for missing nodes.

        N-grams are sorted first, so a shared prefix is searched once and levels are read in order.
        """
        words, codes = _dictionary_encode(ngrams)
        local_ids = self._numbers(words)
        levels = [
            (
                EliasFano(self._arrays[f"pointers{level}"]),
                EliasFano(self._arrays[f"words{level}"]),
            )
            for level in range(len(ngrams))
        ]
        order = np.argsort(_sort_keys(codes))
        contexts, leaves = np.empty((2, ngrams.shape[1]), np.int32)
        for batch_idx in np.split(
            order, range(_LOOKUP_BATCH_SIZE, len(order), _LOOKUP_BATCH_SIZE)
        ):
            nodes = np.zeros(len(batch_idx), np.int64)
            for level, level_codes in zip(levels, codes):
                parents = nodes
                nodes = _find_children(
                    *level, nodes, local_ids.take(level_codes.take(batch_idx))
                )
            contexts[batch_idx], leaves[batch_idx] = parents, nodes
        return contexts, leaves

    def _numbers(self, words: np.ndarray) -> np.ndarray:
        """Map sorted words to shard-local ids, with ``NOT_FOUND`` for out-of-vocabulary words."""
        local_ids, offset = [], 0
        for name, word_ids in zip(_VOCABULARY_KEYS, _split_small_large_ids(words)):
            vocabulary = EliasFano(self._arrays[name])
            index, is_match = vocabulary.successor(word_ids)
            local_ids.append(np.where(is_match, offset + index, NOT_FOUND))
            offset += vocabulary.count
        return np.concatenate(local_ids)

    def _values(self, name: str, nodes: np.ndarray, absent: float) -> np.ndarray:
        codebook = self._arrays[f"{name}_values"]
        codes = self._arrays[f"{name}_codes"]
        if not len(codes):
            return np.full(len(nodes), absent)
        return np.where(nodes == NOT_FOUND, absent, codebook.take(codes.take(nodes)))


def _find_children(
    pointers: EliasFano, words: EliasFano, parents: np.ndarray, local_ids: np.ndarray
) -> np.ndarray:
    """Return the child node for each (parent, word) pair, looking up consecutive duplicates once."""
    run_offsets = find_run_offsets(parents, local_ids)
    parents = parents[run_offsets[:-1]]
    local_ids = local_ids[run_offsets[:-1]]
    valid_idx = np.flatnonzero((parents != NOT_FOUND) & (local_ids != NOT_FOUND))
    parent_offsets = find_run_offsets(parents[valid_idx])
    run_parents = parents[valid_idx[parent_offsets[:-1]]]
    sizes = np.diff(parent_offsets)
    # The level has a leading 0, so child i is at index i + 1 and its base is at the parent's pointer.
    base = np.repeat(words[pointers[run_parents]], sizes)
    end = np.repeat(pointers[run_parents + 1], sizes)
    index, is_match = words.successor(base + local_ids[valid_idx] + 1)
    children = np.full(len(parents), NOT_FOUND)
    children[valid_idx] = np.where(is_match & (index <= end), index - 1, NOT_FOUND)
    return np.repeat(children, np.diff(run_offsets))


def _split_small_large_ids(words: np.ndarray) -> list[np.ndarray]:
    return np.split(words, [np.searchsorted(words, _SMALL_ID_LIMIT)])


def _dictionary_encode(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted vocabulary and the n-grams encoded as indices into it.

    Most words have small ids, which a lookup table ranks without sorting them.
    """
    large_idx = np.flatnonzero(ngrams.view(np.uint64) >= _SMALL_ID_LIMIT)
    large_ids, large_codes = np.unique(ngrams.take(large_idx), return_inverse=True)
    slots = ngrams.astype(np.int32)
    slots.put(large_idx, _SMALL_ID_LIMIT + large_codes)
    used_slots = np.zeros(_SMALL_ID_LIMIT + len(large_ids), bool)
    for row in slots:
        used_slots[row] = True
    used_slots = np.flatnonzero(used_slots)
    words = np.concatenate([used_slots[: len(used_slots) - len(large_ids)], large_ids])
    order = np.argsort(words, kind="stable")
    slot_to_code = np.empty(_SMALL_ID_LIMIT + len(large_ids), np.int32)
    slot_to_code[used_slots[order]] = np.arange(len(words))
    for row in slots:
        row[:] = slot_to_code.take(row)
    return words[order], slots


def _sort_keys(codes: np.ndarray) -> np.ndarray:
    """Return one integer sort key per n-gram, preserving lexicographic order."""
    keys = codes[0].astype(np.int64)
    for level_codes in codes[1:]:
        radix = int(level_codes.max(initial=0)) + 1
        if int(keys.max(initial=0)) >= 2**62 // radix:
            keys = np.unique(keys, return_inverse=True)[1]
        keys *= radix
        keys += level_codes
    return keys


def _quantize(name: str, values: np.ndarray) -> dict[str, np.ndarray]:
    """Quantise into log-scale bins, finest for the largest values; each bin decodes to its mean."""
    log_values = np.log(values)
    codes = np.rint(np.sqrt(log_values / log_values.min(initial=-1e-9)) * 255).astype(
        np.uint8
    )
    means = np.bincount(codes, values) / np.maximum(np.bincount(codes), 1)
    return {f"{name}_codes": codes, f"{name}_values": means}
