"""A keyed permutation of 0 to n - 1 that any task can evaluate at any index, without a lookup table or a sort.

A Feistel network permutes values over the smallest even bit width that covers the range. Out-of-range results
are permuted again until they fall in range, following the cycle-walking method of Black and Rogaway, "Ciphers with
Arbitrary Finite Domains" (2002). This takes under four passes on average. It is not cryptographically secure.
"""

import numpy as np

from meterbook.llm.arrays import random_keys, splitmix64

_ROUNDS = 8


def permute(indices: np.ndarray, count: int, key: int) -> np.ndarray:
    """Return each index's position in the permutation of `count` items determined by `key`."""
    positions = indices.astype(np.uint64)
    if (positions >= count).any():
        raise ValueError(f"Indexes must lie between 0 and {count - 1}.")
    half_bits = max(((count - 1).bit_length() + 1) // 2, 1)
    half_mask = np.uint64(2**half_bits - 1)
    pending = np.arange(len(positions))
    while len(pending):
        left = positions[pending] >> half_bits
        right = positions[pending] & half_mask
        for subkey in random_keys(key, _ROUNDS):
            left, right = right, left ^ (splitmix64(right ^ subkey) & half_mask)
        positions[pending] = left << half_bits | right
        pending = pending[positions[pending] >= count]
    return positions.view(np.int64)
