"""Hilbert keys: positions of points along a space-filling curve."""

from __future__ import annotations

import numpy as np


def keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The position on the Hilbert curve of each row of cell numbers below ``2**bits``; at most 63 bits in all.

    Works from the coarsest bit down: each level's cell decides how the axes of the finer levels are flipped and
    swapped. The interleaved result is a Gray code, whose running parity is the position.
    """
    axes = [cells[:, i].astype(np.int64) for i in range(cells.shape[1])]
    for level in range(bits - 1, 0, -1):
        bit, lower = 1 << level, (1 << level) - 1
        for i in range(len(axes)):
            upper = (axes[i] & bit) != 0
            swapped = np.where(upper, 0, (axes[0] ^ axes[i]) & lower)
            axes[0] = np.where(upper, axes[0] ^ lower, axes[0]) ^ swapped
            if i:
                axes[i] = axes[i] ^ swapped
    key, parity = np.zeros(len(cells), dtype=np.int64), np.zeros(len(cells), dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= (axis >> level) & 1
            key = (key << 1) | parity
    return key
