"""An FM-index over sequences tagged with owner IDs.

Matching statistics are computed by backward search (Ohlebusch, Gog and Kügel). All searches are vectorized, so many
query sequences are processed at once.
"""

from __future__ import annotations

import numpy as np

from telemere.llm.suffix_arrays import (
    FIRST_SYMBOL,
    concatenate_sequences,
    build_plcp_array,
    build_suffix_array,
)
from telemere.llm.wavelet_tree import WaveletTree


class RangeMinTree:
    """A range-minimum segment tree over non-negative values."""

    def __init__(self, values: np.ndarray) -> None:
        self._leaves = width = 1 << len(values).bit_length()
        self._nodes = np.full(2 * width, -1, np.min_scalar_type(-int(values.max()) - 1))
        self._nodes[width : width + len(values)] = values
        while width > 1:
            level = self._nodes[width : 2 * width]
            self._nodes[width // 2 : width] = np.minimum(level[::2], level[1::2])
            width //= 2

    def next_below(self, starts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the first index at or after each start with a value below its bound, or `len(values)` if none."""
        nodes = starts + self._leaves
        active = np.flatnonzero(self._nodes[nodes] >= bounds)
        while len(active):
            right = nodes[active] + 1
            nodes[active] = right = right >> np.bitwise_count(~right & (right - 1))
            active = active[self._nodes[right] >= bounds[active]]
        active = np.flatnonzero(nodes < self._leaves)
        while len(active):
            left = 2 * nodes[active]
            nodes[active] = left + (self._nodes[left] >= bounds[active])
            active = active[left < self._leaves]
        return nodes - self._leaves


class FMIndex:
    """Stores the Burrows-Wheeler transform, LCP array and owner IDs, but not the text or its suffix array."""

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, owners: np.ndarray
    ) -> None:
        text, offsets = concatenate_sequences(symbols, offsets)
        suffix_array = build_suffix_array(text)
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._owner_ids, owner_ranks = np.unique(owners, return_inverse=True)
        self._owners = RangeMinTree(
            np.repeat(owner_ranks, np.diff(offsets))[suffix_array]
        )
        lcp = np.append(build_plcp_array(text, suffix_array)[suffix_array], 0)
        self._common = lcp.astype(np.min_scalar_type(lcp.max()))
        self._common_after = RangeMinTree(lcp)
        self._common_before = RangeMinTree(lcp[::-1])

    def matching_statistics(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        owner_limits: np.ndarray,
        threshold: int = 0,
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of the query sequences.

        Only indexed sequences with an owner ID below the query's entry in `owner_limits` are considered. Symbols must
        use the same encoding as the index. A query stops early once it can no longer reach `threshold`, so shorter
        matches may be reported as 0.
        """
        statistics = np.zeros(len(symbols), np.int32)
        starts = offsets[:-1]
        stops = offsets[1:]
        bounds = np.searchsorted(self._owner_ids, owner_limits)
        lengths = np.zeros(len(starts), np.int64)
        intervals = np.repeat([[0], [self._size]], len(starts), axis=1)
        while len(
            active := np.flatnonzero(
                (stops > starts) & (stops - starts + lengths >= threshold)
            )
        ):
            starts = starts[active]
            stops = stops[active]
            bounds = bounds[active]
            lengths = lengths[active]
            intervals = intervals.take(active, axis=1)
            extended = self._transform.sorted_positions(
                symbols[stops - 1] + np.int64(FIRST_SYMBOL), intervals
            )
            found = self._owners.next_below(extended[0], bounds) < extended[1]
            needs_shortening = ~found & (lengths > 0)

            intervals = np.where(found, extended, intervals)
            lengths = lengths + found
            statistics[stops - 1] = lengths * found
            intervals[:, needs_shortening], lengths[needs_shortening] = self._shorten(
                intervals[:, needs_shortening]
            )
            stops -= ~needs_shortening
        return statistics

    def _shorten(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shorten each match to its parent LCP interval. Return the new intervals and match lengths."""
        lengths = self._common[intervals].max(axis=0)
        low = self._size - self._common_before.next_below(
            self._size - intervals[0], np.maximum(lengths, 1)
        )
        high = self._common_after.next_below(intervals[1], np.maximum(lengths, 1))
        return np.where(lengths > 0, [low, high], [[0], [self._size]]), lengths
