"""Elias-Fano encoding of non-decreasing integers, with batched queries on the encoded data.

Each value is split in two. Its low bits are bit-packed; its high part h, for the i-th value,
sets bit ``h + i`` of a bit vector. This takes about ``2 + log2(largest / count)`` bits per value.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

_HEADER_BYTES = 24


def encode(values: np.ndarray) -> np.ndarray:
    """Encode ``values`` for :class:`EliasFano` as a header, the low bits and the high bit vector."""
    count = len(values)
    max_value = int(values[-1]) if len(values) else 0
    # Cap the width so a value's low bits fit in one 8-byte read from the byte where they start.
    low_width = min(max((max_value // max(count, 1)).bit_length() - 1, 0), 57)
    value_bytes = values.astype("<u8").view(np.uint8).reshape(count, 8)
    low_bits = np.unpackbits(value_bytes, axis=1, count=low_width, bitorder="little")
    high_bits = np.zeros(count + (max_value >> low_width) + 1, bool)
    high_bits[(values >> low_width) + np.arange(count)] = True
    return np.concatenate(
        [
            np.array([count, low_width, max_value], "<i8").view(np.uint8),
            np.packbits(low_bits, bitorder="little"),
            np.zeros(8, np.uint8),
            np.packbits(high_bits, bitorder="little"),
        ]
    )


class EliasFano:
    """A view over Elias-Fano encoded bytes, which may be memory-mapped.

    Low bits are read in place. The bit vector's select index is built lazily, and its cost is
    amortised over large query batches.
    """

    def __init__(self, encoded: np.ndarray) -> None:
        self.count, self._width, self.largest = (
            encoded[:_HEADER_BYTES].view("<i8").tolist()
        )
        n_low_bytes = -(-self.count * self._width // 8)
        self._low = np.ndarray(
            n_low_bytes + 1, "<i8", encoded, _HEADER_BYTES, strides=(1,)
        )
        self._high = encoded[_HEADER_BYTES + n_low_bytes + 8 :]

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        low_bits = (self._low[bit_offsets >> 3] >> (bit_offsets & 7)) & (
            (1 << self._width) - 1
        )
        return (self._high_parts.take(indices) << self._width) | low_bits

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match.

        The high parts narrow the search to the range spanning all targets. Only that range is
        decoded, once per call, so nearby targets should be batched together.
        A target greater than all values gets the index ``count``.
        """
        min_target = targets.min(initial=self.largest)
        max_target = targets.max(initial=0)
        start = np.searchsorted(self._high_parts, min_target >> self._width)
        end = np.searchsorted(self._high_parts, max_target >> self._width, "right")
        candidates = self[np.arange(start, end)]
        positions = np.searchsorted(candidates, targets)
        return start + positions, np.append(candidates, -1).take(positions) == targets

    @cached_property
    def _high_parts(self) -> np.ndarray:
        """The high part of each value: the number of zeros before its set bit in the bit vector."""
        high_parts = np.flatnonzero(
            np.unpackbits(self._high, bitorder="little").view(bool)
        )
        high_parts -= np.arange(self.count)
        return high_parts
