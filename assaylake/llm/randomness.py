"""Seeded permutations that are deterministic across tasks, so failed tasks are safe to retry."""

import numpy as np

_FEISTEL_STEPS = 6


def splitmix64(*values: np.ndarray | int) -> np.ndarray:
    """Hash integers or integer arrays to 64 bits using the SplitMix64 finaliser."""
    state = np.zeros(1, np.uint64)
    for value in values:
        state = (
            state + np.asarray(value).astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
        )
        state = (state ^ state >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        state = (state ^ state >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
        state ^= state >> np.uint64(31)
    return state


def fisher_yates(n: int, *seeds: int) -> np.ndarray:
    """Return a uniformly random permutation of ``range(n)``."""
    order = list(range(n))
    swaps = (
        splitmix64(*seeds, np.arange(n)) % np.arange(1, n + 1, dtype=np.uint64)
    ).tolist()
    for i in reversed(range(n)):
        j = swaps[i]
        order[i], order[j] = order[j], order[i]
    return np.array(order, np.int64)


def permute_indexes(
    indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the permutation of ``range(size)`` determined by its key.

    The permutation is never materialised. A Feistel network permutes the range up to the next power
    of four, and out-of-range values are permuted again, known as cycle walking (Black and Rogaway,
    "Ciphers with arbitrary finite domains", 2002).
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indexes.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        shift = half_bits[pending]
        mask = (np.uint64(1) << shift) - np.uint64(1)
        left = values[pending] >> shift
        right = values[pending] & mask
        for round_index in range(_FEISTEL_STEPS):
            left, right = (
                right,
                left ^ splitmix64(round_index, keys[pending], right) & mask,
            )
        values[pending] = left << shift | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)
