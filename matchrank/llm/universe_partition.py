"""Pigeonhole signatures for Jaccard similarity (Deng, Li, Wen and Feng, 2015).

Similar sets differ in at most H tokens. Tokens are hash-partitioned into segments, and each segment is allocated
0, 1 or 2 units, H + 1 in total. At least one segment then differs in fewer tokens than it has units: with one unit
the two subsets are equal, and with two they are equal or one deletion apart.

Sets are only comparable under the same partitioning, so they are bucketed into size bands, each with its own
segment count. A set belongs to every band from its own up to that of its largest possible match.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from matchrank.llm import arrays

_BAND_GROWTH = 1.5

# Extra segments beyond H + 1 let a set skip those whose keys are frequent (boilerplate or empty subsets).
_SPARE_SHARE, _SPARE_SEGMENTS = 0.15, 2


@dataclass(frozen=True)
class Segments:
    """The per-segment subsets of a batch of sets, and their one-deletion neighbourhoods.

    ``owners`` (set indices), ``bands``, ``numbers`` (segment indices) and ``keys`` have one entry per subset.
    ``tokens`` holds each set's tokens once per band, and ``token_subsets`` maps each token to its subset.
    """

    owners: np.ndarray
    bands: np.ndarray
    numbers: np.ndarray
    keys: np.ndarray
    tokens: np.ndarray
    token_subsets: np.ndarray

    def deletion_keys(self) -> np.ndarray:
        """Return the key of each token's subset with that token removed. Keys are additive over token hashes."""
        return self.keys[self.token_subsets] - self.tokens


@dataclass(frozen=True)
class UniversePartition:
    """Size bands and segments for a Jaccard similarity threshold of ``percent``."""

    percent: int

    @cached_property
    def band_limits(self) -> np.ndarray:
        """The maximum set size in each band."""
        return (8 * _BAND_GROWTH ** np.arange(50)).astype(np.int64)

    @cached_property
    def segment_counts(self) -> np.ndarray:
        """The number of segments in each band."""
        max_units = self.units(self.band_limits, np.arange(len(self.band_limits)))
        return (max_units * (1 + _SPARE_SHARE)).astype(np.int64) + _SPARE_SEGMENTS

    def units(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return H + 1 for sets of the given ``sizes``, covering every possible match within ``bands``."""
        max_match_size = np.minimum(
            sizes * 100 // self.percent, self.band_limits[bands]
        )
        return (sizes + max_match_size) * (100 - self.percent) // (
            100 + self.percent
        ) + 1

    def memberships(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all (set index, band) pairs as two parallel arrays. Empty sets belong to no band."""
        first_band, last_band = (
            np.searchsorted(self.band_limits, size)
            for size in (sizes, sizes * 100 // self.percent)
        )
        band_counts = (last_band - first_band + 1) * (sizes > 0)
        return arrays.sizes_to_run_ids(band_counts), arrays.concat_ranges(
            first_band, band_counts
        )

    def split(self, offsets: np.ndarray, hashes: np.ndarray) -> Segments:
        """Partition each set of token ``hashes``, delimited by ``offsets``, into segments."""
        sizes = np.diff(offsets)
        set_indices, bands = self.memberships(sizes)
        counts = self.segment_counts[bands]
        sizes = sizes[set_indices]
        tokens = hashes[arrays.concat_ranges(offsets[set_indices], sizes)]
        token_subsets = (tokens >> np.uint64(33)).view(np.int64) * np.repeat(
            counts, sizes
        ) >> 31
        token_subsets += np.repeat(arrays.sizes_to_offsets(counts)[:-1], sizes)
        set_indices = np.repeat(set_indices, counts)
        bands = np.repeat(bands, counts)
        segment_indices = arrays.concat_ranges(0, counts)
        keys = arrays.mix64((bands << 32) + segment_indices)
        np.add.at(keys, token_subsets, tokens)
        return Segments(
            set_indices, bands, segment_indices, keys, tokens, token_subsets
        )
