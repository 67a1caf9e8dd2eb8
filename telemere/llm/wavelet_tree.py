"""A Huffman-shaped wavelet tree, which compresses a sequence while supporting rank queries."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from telemere.llm.arrays import lengths_to_offsets


class _Level(NamedTuple):
    """A bit vector holding one bit of each code that reaches this level, with a rank sample every 64 bits."""

    bits: np.ndarray
    ranks: np.ndarray
    zeros: int

    @classmethod
    def of(cls, level_bits: np.ndarray) -> _Level:
        bits = np.packbits(
            np.append(level_bits, np.zeros(64 - len(level_bits) % 64, bool)),
            bitorder="little",
        ).view("<u8")
        ranks = lengths_to_offsets(np.bitwise_count(bits)).astype(np.int32)
        return cls(bits, ranks, len(level_bits) - int(ranks[-1]))

    def descend(self, positions: np.ndarray, branch_bits: np.ndarray) -> np.ndarray:
        """Map positions to the next level, which orders all of this level's zeros before its ones."""
        word_indices = positions >> 6
        rank1 = self.ranks[word_indices] + np.bitwise_count(
            self.bits[word_indices] & ((1 << (positions & 63)) - 1).view(np.uint64)
        )
        rank0 = positions - rank1
        return rank0 + branch_bits * (self.zeros + rank1 - rank0)


class WaveletTree:
    """A pointerless, level-wise wavelet tree. On average, a symbol takes less than the sequence's entropy plus one bit.

    Codes are assigned so that those ending at a level sort last in the next level, which is truncated to drop them.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        counts = np.bincount(symbols)
        self._lengths = huffman_code_lengths(counts)
        self._codes = _assign_level_codes(self._lengths)
        self._levels = []
        codes = self._codes[symbols]
        for level, num_finished in enumerate(
            np.bincount(self._lengths, counts)[1:].astype(int)
        ):
            level_bits = (codes >> level & 1).astype(bool)
            self._levels.append(_Level.of(level_bits))
            codes = np.concatenate(
                [codes.compress(~level_bits), codes.compress(level_bits)]
            )[: len(codes) - num_finished]
        leaf_starts = self._in_leaves(
            np.arange(len(counts)), np.zeros(len(counts), np.int64)
        )
        self._shifts = (lengths_to_offsets(counts)[:-1] - leaf_starts).astype(np.int32)

    @property
    def bit_count(self) -> int:
        """The size of the encoded sequence in bits, excluding the rank samples and the code table."""
        return sum(level.zeros + int(level.ranks[-1]) for level in self._levels)

    def sorted_positions(
        self, symbols: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the count of smaller symbols plus each symbol's rank (its occurrences before the given position)."""
        return self._in_leaves(symbols, positions) + self._shifts[symbols]

    def _in_leaves(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map each position to its symbol's leaf. Sorting by code length keeps the active queries in one slice."""
        lengths = self._lengths[symbols]
        order = np.argsort(lengths, kind="stable")
        codes = self._codes[symbols[order]].astype(np.int64)
        level_positions = positions.take(order, axis=-1)
        for level, num_finished in enumerate(np.cumsum(np.bincount(lengths))[:-1]):
            level_positions[..., num_finished:] = self._levels[level].descend(
                level_positions[..., num_finished:], codes[num_finished:] >> level & 1
            )
        leaf_positions = np.empty_like(level_positions)
        leaf_positions[..., order] = level_positions
        return leaf_positions


def huffman_code_lengths(counts: np.ndarray) -> np.ndarray:
    """Return the Huffman code length of each symbol.

    No new node can weigh less than the two lightest nodes combined, so all nodes up to that weight are paired in one step.
    """
    nodes = np.arange(len(counts))
    weights = counts
    node_count = len(counts)
    merges = []
    while len(nodes) > 1:
        order = np.argsort(weights, kind="stable")
        nodes, weights = nodes[order], weights[order]
        num_paired = np.searchsorted(weights, weights[0] + weights[1], "right") // 2 * 2
        parents = node_count + np.arange(num_paired // 2)
        merges.append((nodes[:num_paired], parents))
        nodes = np.append(nodes[num_paired:], parents)
        node_count = node_count + len(parents)
        weights = np.append(
            weights[num_paired:], weights[:num_paired:2] + weights[1:num_paired:2]
        )
    depths = np.zeros(node_count, np.uint8)
    for children, parents in reversed(merges):
        depths[children] = np.repeat(depths[parents] + 1, 2)
    return depths[: len(counts)]


def _assign_level_codes(lengths: np.ndarray) -> np.ndarray:
    """Assign codes of the given lengths, least significant bit first, so that leaves are the last nodes of each level."""
    max_depth = int(lengths.max())
    codes = np.zeros(len(lengths), np.min_scalar_type(1 << max_depth))
    internal_nodes = np.zeros(1, np.int64)
    for level in range(max_depth):
        nodes = np.append(internal_nodes, internal_nodes | 1 << level)
        leaves = np.flatnonzero(lengths == level + 1)
        internal_nodes, codes[leaves] = np.split(nodes, [len(nodes) - len(leaves)])
    return codes
