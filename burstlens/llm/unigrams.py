"""Language model tokenization, corpus token counts and add-one smoothed unigram probabilities.

A text is tokenized into ASCII-lowercased words followed by an end token. Each token is identified
by a 63-bit hash. All counts are stored in a DataFrame. A bounded number of the most frequent
tokens, which would be hot keys in a join, also have their counts broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstlens.llm.arrays import lengths_to_offsets
from burstlens.llm.documents import map_texts
from burstlens.llm.words import word_hashes

END = 2**63 - 1

# Use larger slices than usual to make map-side aggregation more effective.
BLOCK_BYTES = 2**22


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token hashes and per-text offsets."""
    hashes, offsets = word_hashes(pc.ascii_lower(texts))
    hashes >>= np.uint64(1)
    return np.insert(hashes.view(np.int64), offsets[1:], END), offsets + np.arange(
        len(offsets)
    )


class FrequentTokens:
    """Rank and probability lookup for frequent tokens, given in descending order of count."""

    def __init__(
        self, tokens: np.ndarray, counts: np.ndarray, total: int, vocab_size: int
    ) -> None:
        self.count = len(counts)
        self.logs = np.log10(np.append(counts, 0) + 1.0)
        self._probabilities = (np.append(counts, 0) + 1) / (total + vocab_size + 1)
        self._ranks = np.append(np.argsort(tokens), -1)
        self._sorted = np.append(np.sort(tokens), END)
        # Hashes are uniformly distributed, so their high bits give their sorted position to
        # within a probe or two.
        self._shift = 62 - len(tokens).bit_length()
        self._starts = lengths_to_offsets(np.bincount(self._sorted >> self._shift))

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """Map frequent tokens to their ranks, which compress well; leave other hashes unchanged."""
        positions = self._starts[hashes >> self._shift]
        pending = np.flatnonzero(self._sorted[positions] < hashes)
        while pending.size:
            positions[pending] += 1
            pending = pending[self._sorted[positions[pending]] < hashes[pending]]
        is_frequent = (self._sorted[positions] == hashes) & (positions < self.count)
        return np.where(is_frequent, self._ranks[positions], hashes)

    def probabilities(self, ids: np.ndarray) -> np.ndarray:
        """Return add-one smoothed probabilities; infrequent tokens count as out-of-vocabulary."""
        return self._probabilities.take(ids, mode="clip")


@dataclass(frozen=True)
class Unigrams:
    """A DataFrame of ``token`` and ``count``, plus the arguments for :class:`FrequentTokens`."""

    counts: DataFrame
    summary: tuple[np.ndarray, np.ndarray, int, int]

    @classmethod
    def summarize(cls, counts: DataFrame, max_frequent: int) -> Unigrams:
        """Collect all tokens above a count threshold chosen to keep at most ``max_frequent``."""
        # The histogram is safe to collect: N tokens have fewer than sqrt(2 N) distinct counts.
        histogram = counts.groupBy("count").agg(F.count("*").alias("tokens")).toArrow()
        freqs, n_tokens = map(
            np.asarray, histogram.sort_by([("count", "descending")]).columns
        )
        threshold = freqs[np.cumsum(n_tokens) > max_frequent].max(initial=0)
        frequent = (
            counts.filter(F.col("count") > int(threshold))
            .select("token", "count")
            .toArrow()
        )
        frequent = frequent.sort_by([("count", "descending"), ("token", "ascending")])
        totals = int(freqs @ n_tokens), int(n_tokens.sum())
        return cls(counts, (*map(np.asarray, frequent.columns), *totals))

    @property
    def total(self) -> int:
        return self.summary[2]

    @property
    def distinct(self) -> int:
        return self.summary[3]


def count_unigrams(docs: DataFrame) -> DataFrame:
    """Return each distinct ``token`` in the documents with its ``count``."""

    def count_batch(_: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        tokens, counts = np.unique(token_hashes(texts)[0], return_counts=True)
        return pa.record_batch({"token": tokens, "count": counts})

    partial_counts = map_texts(
        docs, count_batch, "token long, count long", 2 * BLOCK_BYTES
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
