"""Hilbert curve indexing, based on Skilling, "Programming the Hilbert curve" (2004)."""

import numpy as np


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of `bits`-bit coordinates. Keys must fit in 63 bits."""
    axes = points.T.astype(np.int64)
    for bit in reversed(range(1, bits)):
        low_mask = (1 << bit) - 1
        for axis in axes:
            should_invert = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(should_invert, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(should_invert, low_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits are now the Gray code of the key.
    gray = (axes >> np.arange(bits)[::-1, None, None] & 1).reshape(bits * len(axes), -1)
    return (1 << np.arange(len(gray))[::-1]) @ np.bitwise_xor.accumulate(gray)
