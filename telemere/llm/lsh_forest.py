"""Word shingling, MinHash labels and an LSH forest index (Bawa, Condie and Ganesan)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from telemere.llm import arrays
from telemere.llm.texts import Texts, split_words

# A label encodes a path in a tree as a few bits from each of eight MinHash values, the first being most significant.
# Levels beyond the shortest prefix get few bits, leaving the prefix enough to avoid chance collisions in any corpus.
_DEPTH = 8
_DEEP_STEP_BITS = 3


@dataclass(frozen=True)
class Shingles:
    """The 64-bit hashes of each text's word n-grams, including duplicates. Those of text i start at `offsets[i]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, width: int) -> Shingles:
        """Hash each window of `width` words. Shorter texts, including empty ones, are padded to a single shingle."""
        words = split_words(texts)
        padded_offsets = arrays.lengths_to_offsets(np.maximum(words.counts, width))
        codes = np.zeros(padded_offsets[-1], np.uint64)
        codes[arrays.concat_ranges(padded_offsets[:-1], words.counts)] = words.codes()
        hashes = arrays.apply_rolling(
            lambda chunk: arrays.rolling_hashes(chunk, width), codes, width
        )
        counts = np.diff(padded_offsets) - width + 1
        return cls(
            hashes[arrays.concat_ranges(padded_offsets[:-1], counts)],
            arrays.lengths_to_offsets(counts),
        )


@dataclass(frozen=True)
class Forest:
    """An LSH forest sized so that a pair with similarity `threshold` becomes a candidate with probability `recall`."""

    threshold: float
    recall: float

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")

    @property
    def trees(self) -> int:
        """The number of trees needed to reach `recall` at the longest prefix with a collision probability >= 0.3."""
        collision_probs = (self.threshold**depth for depth in range(1, _DEPTH + 1))
        collision_prob = min(
            (
                collision_prob
                for collision_prob in collision_probs
                if collision_prob >= 0.3
            ),
            default=self.threshold,
        )
        return (
            math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))
            if collision_prob < 1
            else 1
        )

    @property
    def shortest_prefix(self) -> int:
        """The minimum prefix length searched: the greatest depth that meets `recall`, or 1 if none does."""
        return next(
            depth
            for depth in range(_DEPTH, 0, -1)
            if depth == 1 or self.recall_at(depth) >= self.recall
        )

    def recall_at(self, depth: int) -> float:
        return 1 - (1 - self.threshold**depth) ** self.trees

    def bits_below(self, depth: int) -> int:
        """Return the number of low-order label bits that encode the levels below `depth`."""
        prefix_length = self.shortest_prefix
        deep_level_bits = [_DEEP_STEP_BITS] * (_DEPTH - prefix_length)
        return sum(
            (
                [(63 - sum(deep_level_bits)) // prefix_length] * prefix_length
                + deep_level_bits
            )[depth:]
        )

    def labels(self, shingles: Shingles) -> np.ndarray:
        """Compute the MinHash labels, with one row per text and one column per tree."""
        values = shingles.hashes.astype(np.uint32) | 1
        permuted = np.empty_like(values)
        minhashes = [
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), shingles.offsets[:-1]
            )
            for multiplier in arrays.odd_constants(self.trees * _DEPTH).astype(
                np.uint32
            )
        ]
        level_hashes = arrays.mix64(
            np.column_stack(minhashes).astype(np.uint64)
        ).reshape(-1, self.trees, _DEPTH)
        shifts = np.array(
            [self.bits_below(depth) for depth in range(_DEPTH + 1)], np.uint64
        )
        return (
            (level_hashes >> (64 - shifts[:-1] + shifts[1:]) << shifts[1:])
            .sum(axis=2)
            .view(np.int64)
        )

    def candidates(self, indexed: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the (query, indexed text) pairs that share a long enough prefix in any tree.

        Each tree is stored as sorted labels, so a node is a contiguous range. All trees are searched bottom-up in
        lockstep. A query stops once it has matched every text or reaches the prefix length that meets `recall`.
        """
        matched = np.zeros((len(queries), (len(indexed) + 7) // 8), np.uint8)
        singleton_bitsets = np.packbits(np.eye(len(indexed), dtype=bool), axis=1)
        tries = [_Trie(labels, singleton_bitsets) for labels in indexed.T]
        active = np.arange(len(queries))
        for depth in range(_DEPTH, self.shortest_prefix - 1, -1):
            suffix_bits = self.bits_below(depth)
            for trie, labels in zip(tries, queries[active].T):
                matched[active] |= trie.members(labels, suffix_bits)
            active = active[
                np.bitwise_count(matched[active]).sum(axis=1) < len(indexed)
            ]
        return np.unpackbits(matched, axis=1, count=len(indexed)).view(bool)


class _Trie:
    def __init__(self, labels: np.ndarray, singleton_bitsets: np.ndarray) -> None:
        order = np.argsort(labels)
        self._labels = labels[order]
        self._members_before = np.bitwise_or.accumulate(
            np.insert(singleton_bitsets[order], 0, 0, axis=0)
        )

    def members(self, labels: np.ndarray, suffix_bits: int) -> np.ndarray:
        """For each label, return a bitset of the texts whose labels match it, ignoring the lowest `suffix_bits`."""
        suffix_mask = (1 << suffix_bits) - 1
        low = np.searchsorted(self._labels, labels & ~suffix_mask)
        high = np.searchsorted(self._labels, labels | suffix_mask, "right")
        return self._members_before[high] ^ self._members_before[low]
