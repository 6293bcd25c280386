"""Vectorised hashing of 64-bit integer arrays within a task."""

import numpy as np

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
GOLDEN_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mix so that the high bits of each value depend on all its input bits."""
    mixed = values >> np.uint64(29)
    mixed ^= values
    mixed *= GOLDEN_MULTIPLIER
    return mixed
