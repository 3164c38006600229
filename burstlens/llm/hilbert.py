"""Compute Hilbert curve indices in any number of dimensions (Skilling, 2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates, with ``bits`` bits per axis."""
    if coords.shape[1] * bits > 63:
        raise ValueError("a Hilbert key must fit in 63 bits")
    axes = np.array(coords.T, np.int64, order="C")
    levels = [1 << bit for bit in range(bits - 1, 0, -1)]

    # Undo the reflections and axis swaps within each subcube, from coarsest to finest level.
    for level in levels:
        for axis in axes:
            is_bit_set = (axis & level) > 0
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & (level - 1))
            axes[0] ^= np.where(is_bit_set, level - 1, swap_mask)
            axis ^= swap_mask

    # Interleaving the axes' bits, most significant first, now gives the key's Gray code. Decode it.
    keys = np.zeros(len(coords), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            keys = (keys << 1) | ((keys ^ (axis >> bit)) & 1)
    return keys
