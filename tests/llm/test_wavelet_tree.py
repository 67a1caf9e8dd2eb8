"""Test the compressed wavelet tree against naive counting and a reference Huffman implementation."""

from __future__ import annotations

import heapq

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from telemere.llm.wavelet_tree import WaveletTree, huffman_code_lengths


@given(st.lists(st.integers(0, 3) | st.integers(0, 40), min_size=1, max_size=200))
@settings(deadline=None)
def test_sorted_positions_match_naive_counts(symbols):
    tree = WaveletTree(np.array(symbols))
    alphabet = np.arange(max(symbols) + 1)
    bucket_starts = np.searchsorted(sorted(symbols), alphabet)
    expected = [
        bucket_starts + np.bincount(symbols[:end], minlength=len(alphabet))
        for end in range(len(symbols) + 1)
    ]
    positions = np.repeat(np.arange(len(symbols) + 1)[:, None], len(alphabet), axis=1)
    assert np.array_equal(tree.sorted_positions(alphabet, positions), expected)


@given(st.lists(st.integers(0, 9) | st.integers(0, 10**6), min_size=1, max_size=60))
@settings(deadline=None)
def test_encoded_length_matches_heap_based_huffman(counts):
    heap, expected_bits = sorted(counts), 0
    while len(heap) > 1:
        expected_bits += (merged := heapq.heappop(heap) + heapq.heappop(heap))
        heapq.heappush(heap, merged)
    assert huffman_code_lengths(np.array(counts)) @ np.array(counts) == expected_bits


def test_bits_per_word_are_within_one_bit_of_entropy():
    words = np.random.default_rng(0).zipf(1.3, 100_000) % 50_000
    probabilities = np.unique(words, return_counts=True)[1] / len(words)
    assert (
        0
        <= WaveletTree(words).bit_count / len(words)
        + probabilities @ np.log2(probabilities)
        < 1
    )
