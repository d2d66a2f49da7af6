"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in small space", 2007).

Only the suffixes at a sparse, periodic sample of positions are fully ranked. The sample is a difference
cover: for any two suffixes, some common shift of less than one period puts both in the sample. Two suffixes that
match for one period can then be compared with two rank lookups, regardless of their common prefix length. The suffix
array can therefore be produced one bucket at a time, and is never fully materialized.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from brokerloom.llm.arrays import run_start_mask

COVER_PERIOD = 64
# Every residue modulo the period is the difference of two of these values.
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)
WORD_BYTES = 8
SPLITTER_SAMPLE_SIZE = 63


class SuffixSorter:
    """Sorts the suffixes of a text lexicographically. A suffix that is a prefix of another sorts first."""

    def __init__(self, text: bytes):
        self._size = len(text)
        padded = text + bytes(COVER_PERIOD + WORD_BYTES)
        self._words = np.ndarray(self._size + COVER_PERIOD, ">u8", padded, strides=1)
        in_cover = np.isin(
            (np.arange(COVER_PERIOD)[:, None] + np.arange(COVER_PERIOD)) % COVER_PERIOD,
            DIFFERENCE_COVER,
        )
        self._distance_to_cover = (in_cover[:, None, :] & in_cover[None, :, :]).argmax(
            axis=2
        )
        self._place_in_cover = np.searchsorted(
            DIFFERENCE_COVER, np.arange(COVER_PERIOD)
        )
        self._random = np.random.default_rng(0)
        self._rank_sample()

    def buckets(self, positions: np.ndarray, bucket_size: int) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``positions`` in consecutive buckets of at most ``bucket_size`` suffixes."""
        stack = [positions]
        while stack:
            bucket = stack.pop()
            if len(bucket) > bucket_size:
                sample = self._sort(
                    self._random.choice(
                        bucket, min(len(bucket), SPLITTER_SAMPLE_SIZE), replace=False
                    )
                )
                is_before = self._precedes(bucket, sample[len(sample) // 2])
                stack += [bucket[~is_before], bucket[is_before]]
            elif len(bucket):
                yield self._sort(bucket)

    def share_prefix(
        self, left: np.ndarray, right: np.ndarray, length: int
    ) -> np.ndarray:
        """Return a mask of suffix pairs whose first ``length`` bytes match. Each suffix must be at least that long."""
        matching_indices = np.arange(len(left))
        for depth in range(0, length, WORD_BYTES):
            excess_bits = np.uint64(8 * max(0, depth + WORD_BYTES - length))
            diff_bits = self._word(left[matching_indices] + depth) ^ self._word(
                right[matching_indices] + depth
            )
            matching_indices = matching_indices[diff_bits >> excess_bits == 0]
        return np.bincount(matching_indices, minlength=len(left)) > 0

    def _word(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions].astype(np.uint64)

    def _sample_index(self, positions: np.ndarray) -> np.ndarray:
        return (
            positions // COVER_PERIOD * len(DIFFERENCE_COVER)
            + self._place_in_cover[positions % COVER_PERIOD]
        )

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        """Look up sampled suffix ranks. Ranks decrease past the end of the text, so the shorter suffix sorts first."""
        ranks = self._ranks.take(self._sample_index(positions), mode="clip")
        return np.where(positions < self._size, ranks, self._size - positions - 1)

    def _rank_sample(self) -> None:
        """Rank the sampled suffixes by prefix doubling. Shifting by whole periods keeps a position in the sample."""
        sample = (
            np.arange(0, self._size + 1, COVER_PERIOD)[:, None] + DIFFERENCE_COVER
        ).ravel()
        self._ranks = np.zeros(len(sample), np.int64)
        order = self._by_first_period(sample[sample < self._size])
        depth = COVER_PERIOD
        while True:
            self._ranks[self._sample_index(order.positions)] = np.cumsum(
                order.opens_group
            )
            if not len(order.tied):
                return
            order.refine(self._rank(order.tied_positions() + depth))
            depth *= 2

    def _by_first_period(self, positions: np.ndarray) -> _PartialOrder:
        order = _PartialOrder(positions)
        for depth in range(0, COVER_PERIOD, WORD_BYTES):
            order.refine(self._word(order.tied_positions() + depth))
        return order

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes that match in their first period, returning -1, 0 or 1 for each."""
        shift = self._distance_to_cover[left % COVER_PERIOD, right % COVER_PERIOD]
        return np.sign(self._rank(left + shift) - self._rank(right + shift))

    def _sort(self, positions: np.ndarray) -> np.ndarray:
        """Sort by the first period, then break ties on the sample ranks with a quicksort vectorized across groups."""
        order = self._by_first_period(positions)
        while len(order.tied):
            tied_positions = order.tied_positions()
            group_starts = np.flatnonzero(order.opens_group[order.tied])
            group_sizes = np.diff(group_starts, append=len(tied_positions))
            pivots = tied_positions[group_starts + self._random.integers(group_sizes)]
            order.refine(
                self._compare_tied(tied_positions, np.repeat(pivots, group_sizes))
            )
        return order.positions

    def _precedes(self, positions: np.ndarray, splitter: np.integer) -> np.ndarray:
        is_before = np.zeros(len(positions), bool)
        tied_indices = np.arange(len(positions))
        for depth in range(0, COVER_PERIOD, WORD_BYTES):
            words = self._word(positions[tied_indices] + depth)
            splitter_word = self._word(splitter + depth)
            is_before[tied_indices] = words < splitter_word
            tied_indices = tied_indices[words == splitter_word]
        is_before[tied_indices] = (
            self._compare_tied(positions[tied_indices], splitter) < 0
        )
        return is_before


class _PartialOrder:
    """Partially sorted suffixes. ``tied`` holds the indices of those in groups with unresolved ties."""

    def __init__(self, positions: np.ndarray):
        self.positions = positions.copy()
        self.tied = np.arange(len(positions))
        self.opens_group = self.tied == 0

    def tied_positions(self) -> np.ndarray:
        return self.positions[self.tied]

    def refine(self, keys: np.ndarray) -> None:
        """Sort each tied group by ``keys``, which holds one sort key per tied suffix in the current order."""
        group_ids = np.cumsum(self.opens_group[self.tied])
        order = (
            np.lexsort((keys, group_ids))
            if len(group_ids) and group_ids[-1] > 1
            else np.argsort(keys)
        )
        self.positions[self.tied] = self.tied_positions()[order]
        is_group_start = self.opens_group[self.tied] = run_start_mask(
            group_ids, keys[order]
        )
        self.tied = self.tied[~(is_group_start & np.roll(is_group_start, -1))]
