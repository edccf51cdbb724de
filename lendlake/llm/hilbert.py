"""Hilbert curve indexing: points that are close on the curve are also close in space."""

import numpy as np


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of integer coordinates, with `bits` bits per axis.

    A row's coordinates may use at most 63 bits in total. Uses Skilling's algorithm from
    "Programming the Hilbert curve" (2004).
    """
    axes = coords.T.astype(np.int64)
    levels = [1 << bit for bit in reversed(range(bits))]
    # Undo the reflection or axis swap that each level applies to the lower levels.
    for level in levels[:-1]:
        for axis in axes:
            is_bit_set = axis & level > 0
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & (level - 1))
            axis ^= swap_mask
            axes[0] ^= np.where(is_bit_set, level - 1, swap_mask)

    # Interleave the axes' bits and decode the resulting Gray code to get the index.
    keys = np.zeros(len(coords), np.int64)
    for level in levels:
        for axis in axes:
            keys = keys << 1 | (keys & 1) ^ (axis & level > 0)
    return keys
