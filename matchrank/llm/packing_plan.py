"""Bin packing of chunks into sequences. Planning uses only a length histogram, so its cost is independent of data size."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A combination of chunk ``lengths`` used by ``repeats`` sequences."""

    lengths: tuple[int, ...]
    repeats: int


def plan_sequences(
    length_counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Return patterns that pack all chunks in ``length_counts`` into sequences of at most ``capacity`` tokens.

    In descending order, each length is combined with up to three other chunks that fill a sequence exactly, as many
    times as their counts allow. Chunks with no such complement are then packed with best-fit decreasing.
    """
    if any(not 0 < length <= capacity for length in length_counts):
        raise ValueError(f"Every piece must have from 1 to {capacity} tokens")
    inventory = _PieceInventory(length_counts, capacity)
    patterns = []
    for length in range(capacity, 0, -1):
        while (
            inventory.counts[length]
            and (complement := inventory.complement(length)) is not None
        ):
            patterns.append(inventory.consume((length, *complement)))
    return patterns + best_fit_decreasing(
        dict(enumerate(inventory.counts.tolist())), capacity
    )


def best_fit_decreasing(
    length_counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack chunks with best-fit decreasing, processing identical sequences in bulk."""
    patterns_by_free_space: list[list[PackingPattern]] = [
        [] for _ in range(capacity + 1)
    ]
    for length in sorted(length_counts, reverse=True):
        remaining = length_counts[length]
        free_space = length
        while remaining:
            while free_space < capacity and not patterns_by_free_space[free_space]:
                free_space += 1
            packed_lengths, n_sequences = (
                patterns_by_free_space[free_space].pop()
                if patterns_by_free_space[free_space]
                else ((), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            n_filled = min(n_sequences, remaining // per_sequence)
            patterns_by_free_space[free_space - per_sequence * length].append(
                PackingPattern(packed_lengths + (length,) * per_sequence, n_filled)
            )
            if packed_lengths and n_filled < n_sequences:
                patterns_by_free_space[free_space].append(
                    PackingPattern(packed_lengths, n_sequences - n_filled)
                )
            remaining -= per_sequence * n_filled
    return [pattern for patterns in patterns_by_free_space for pattern in patterns]


class _PieceInventory:
    """Counts of unassigned chunks, with an index of how many ways the available lengths add up to each sum.

    ``_ways[n]`` is the index for sums of ``n`` lengths. Each index is an array addressed directly by the sum.
    """

    def __init__(self, length_counts: Mapping[int, int], capacity: int) -> None:
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(length_counts)] = list(length_counts.values())
        self._ways = [(np.arange(capacity + 1) == 0).astype(np.int64)]
        for _ in range(3):
            self._ways.append(
                np.convolve(self._ways[-1], self.counts > 0)[: capacity + 1]
            )

    def complement(self, length: int) -> tuple[int, ...] | None:
        """Find the fewest other chunks (at most three) that exactly fill a sequence holding a chunk of ``length``."""
        for n_chunks in range(len(self._ways)):
            if (
                lengths := self._split(self.capacity - length, n_chunks, (length,))
            ) is not None:
                return lengths
        return None

    def consume(self, lengths: tuple[int, ...]) -> PackingPattern:
        """Remove this combination of ``lengths`` as many times as the counts allow, and return its pattern."""
        required_counts = Counter(lengths)
        repeats = min(
            int(self.counts[length]) // per_sequence
            for length, per_sequence in required_counts.items()
        )
        for length, per_sequence in required_counts.items():
            self.counts[length] -= repeats * per_sequence
            if not self.counts[length]:
                self._unindex(length)
        return PackingPattern(lengths, repeats)

    def _split(
        self, target: int, n_chunks: int, reserved: tuple[int, ...]
    ) -> tuple[int, ...] | None:
        """Find ``n_chunks`` lengths that sum to ``target``, trying the most even split first to conserve short chunks."""
        if not self._ways[n_chunks][target]:
            return None
        if not n_chunks:
            return ()
        min_lengths = np.arange(target // n_chunks, 0, -1)
        for length in min_lengths[
            (self.counts[min_lengths] > 0)
            & (self._ways[n_chunks - 1][target - min_lengths] > 0)
        ].tolist():
            if self.counts[length] > reserved.count(length):
                if (
                    other_lengths := self._split(
                        target - length, n_chunks - 1, (*reserved, length)
                    )
                ) is not None:
                    return (*other_lengths, length)
        return None

    def _unindex(self, length: int) -> None:
        """Remove sums that use ``length`` one to three times by subtracting their binomial terms from each index."""
        for n_chunks, binomials in ((1, (1,)), (2, (2, 1)), (3, (3, 3, 1))):
            for multiplicity, coefficient in enumerate(binomials, 1):
                ways_view = self._ways[n_chunks][multiplicity * length :]
                ways_view -= (
                    coefficient * self._ways[n_chunks - multiplicity][: len(ways_view)]
                )
