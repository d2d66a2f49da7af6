"""A keyed permutation over a domain of any size, without a lookup table (Black and Rogaway, 2002)."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from brokerloom.llm.arrays import chain_hash, splitmix64

NUM_ROUNDS = 8


class FeistelPermutation:
    """A bijection on the integers in ``[0, size)``.

    A balanced Feistel network permutes a domain rounded up to a power of four. Cycle-walking reapplies it until
    the result is below ``size``, which takes fewer than four steps on average.
    """

    def __init__(self, size: int, key: int):
        self._size = size
        self._half_bits = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
        self._mask = (np.uint64(1) << self._half_bits) - np.uint64(1)
        self._keys = chain_hash(
            np.full(NUM_ROUNDS, key % 2**64, np.uint64),
            np.arange(1, NUM_ROUNDS + 1, dtype=np.uint64),
        )

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, lambda values: self._network(values, self._keys))

    def inverse(self, positions: np.ndarray) -> np.ndarray:
        return self._walk(
            positions, lambda values: self._network(values, self._keys[::-1])
        )

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._mask
        for key in round_keys:
            left, right = right, left ^ splitmix64(right + key) & self._mask
        # Swap the halves back so that running the network with reversed round keys inverts it.
        return right << self._half_bits | left

    def _walk(
        self, indices: np.ndarray, step: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self._size).any():
            raise ValueError(f"Only the numbers from 0 up to {self._size} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = step(values[pending])
            pending = pending[values[pending] >= self._size]
        return values.astype(np.int64)
