"""Suffix arrays via SA-IS (Nong, Zhang and Chan) and permuted LCP arrays (Kärkkäinen et al.)."""

from __future__ import annotations

import numpy as np

from telemere.llm.arrays import read_uint64_windows, lengths_to_offsets, run_offsets

_END, _SEPARATOR = 0, 1
FIRST_SYMBOL = 2

_EMPTY_SLOT = -1
_MIN_LOOKAHEAD = 1024

# Below this many slots, a plain loop is cheaper than the overhead of vectorized operations.
_MIN_VECTORIZED_RUN = 128


def concatenate_sequences(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate sequences into one text for indexing, and return it with the offset of each sequence.

    Symbols are shifted by `FIRST_SYMBOL`. Sequences are delimited by a separator, and the text ends with a sentinel.
    """
    text = np.insert(symbols + FIRST_SYMBOL, offsets[1:], _SEPARATOR)
    text[-1] = _END
    return text, offsets + np.arange(len(offsets))


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. The last symbol must be the only 0."""
    bucket_sizes = np.bincount(text)
    if bucket_sizes.max() == 1:
        return np.argsort(text)

    is_s_type = _classify_suffixes(text)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    sorter = _InducedSorter(text, is_s_type, bucket_sizes)
    substring_order = sorter.induce(lms_positions[_stable_sort(text[lms_positions])[1]])
    reduced_text = _rank_lms_substrings(text, lms_positions, substring_order)
    return sorter.induce(lms_positions[build_suffix_array(reduced_text)])


def build_plcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its sorted predecessor, in text order.

    If both suffixes are preceded by the same symbol, the value is one less than at the previous position. Only the
    remaining (irreducible) values are computed by direct comparison.
    """
    predecessors = np.empty_like(suffix_array)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    prev_symbols = np.roll(text, 1)
    irreducible = np.flatnonzero(prev_symbols != prev_symbols[predecessors])
    positions = np.arange(len(text), dtype=np.int32)
    match_ends = positions.copy()
    match_ends[irreducible] += _common_prefix_lengths(
        text, irreducible, predecessors[irreducible], len(text)
    )
    return np.maximum.accumulate(match_ends) - positions


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next suffix). Equal symbols in a run share the last one's type."""
    runs = run_offsets(text)
    symbols = text[runs[:-1]]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], True), np.diff(runs))


class _InducedSorter:
    """Induced sorting with one bucket per first symbol. In each bucket, L-type suffixes precede S-type suffixes."""

    def __init__(
        self, text: np.ndarray, is_s_type: np.ndarray, bucket_sizes: np.ndarray
    ) -> None:
        self.text = text
        self.edges = lengths_to_offsets(bucket_sizes)
        s_type_counts = np.bincount(text[is_s_type], minlength=len(bucket_sizes))
        sub_bucket_sizes = np.column_stack(
            [bucket_sizes - s_type_counts, s_type_counts]
        ).ravel()
        self.holds_smaller = np.repeat(
            np.tile([False, True], len(bucket_sizes)), sub_bucket_sizes
        )
        # Bucket of the preceding suffix if it is L-type (larger) or S-type (smaller) respectively, otherwise 0.
        # Nothing is ever induced into bucket 0.
        self.larger_before = np.roll(text * ~is_s_type, 1)
        self.smaller_before = np.roll(text * is_s_type, 1)

    def induce(self, lms_positions: np.ndarray) -> np.ndarray:
        """Sort all suffixes from the leftmost S-type (LMS) ones: L-type left to right, then S-type right to left."""
        slots = np.where(self.holds_smaller, 0, _EMPTY_SLOT)
        buckets = self.text[lms_positions]
        cumulative_counts = np.cumsum(
            np.bincount(buckets, minlength=len(self.edges) - 1)
        )
        slots[
            (self.edges[1:] - cumulative_counts)[buckets]
            + np.arange(len(lms_positions))
        ] = lms_positions
        _induce_pass(slots, self.edges[:-1].copy(), self.larger_before)
        slots[1:][self.holds_smaller[1:]] = _EMPTY_SLOT
        _induce_pass(slots[::-1], len(slots) - self.edges[1:], self.smaller_before)
        return slots


def _induce_pass(
    slots: np.ndarray, heads: np.ndarray, prev_buckets: np.ndarray
) -> None:
    """Scan the slots once, placing the suffix that precedes each entry at the head of its bucket.

    All slots before the first empty one are final, so a long run of them is processed in one vectorized step.
    """
    cursor = num_ready = 0
    while cursor < len(slots):
        lookahead = slots[cursor : cursor + 2 * num_ready + _MIN_LOOKAHEAD]
        num_ready = int((lookahead == _EMPTY_SLOT).argmax()) or len(lookahead)
        if num_ready >= _MIN_VECTORIZED_RUN:
            _induce_vectorized(lookahead[:num_ready], slots, heads, prev_buckets)
        else:
            _induce_sequential(
                *map(
                    memoryview,
                    (lookahead[:_MIN_VECTORIZED_RUN], slots, heads, prev_buckets),
                )
            )
        cursor += max(num_ready, _MIN_VECTORIZED_RUN)


def _induce_sequential(
    block: memoryview, slots: memoryview, heads: memoryview, prev_buckets: memoryview
) -> None:
    """Induce one suffix at a time. `block` is a view of `slots`, so its empty slots are filled before they are read."""
    for suffix in block:
        if bucket := prev_buckets[suffix]:
            slots[heads[bucket]] = suffix - 1
            heads[bucket] += 1


def _induce_vectorized(
    block: np.ndarray, slots: np.ndarray, heads: np.ndarray, prev_buckets: np.ndarray
) -> None:
    buckets = prev_buckets[block]
    (active_indices,) = (buckets != 0).nonzero()
    if len(active_indices):
        buckets, order = _stable_sort(buckets[active_indices])
        runs = run_offsets(buckets)
        bucket_ids = buckets[runs[:-1]]
        counts = runs[1:] - runs[:-1]
        slots[
            (heads[bucket_ids] - runs[:-1]).repeat(counts) + np.arange(len(order))
        ] = (block[active_indices[order]] - 1)
        heads[bucket_ids] += counts


def _stable_sort(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted symbols and their original indices in linear time (NumPy radix-sorts keys of up to 16 bits)."""
    order = (symbols if symbols.itemsize == 1 else symbols.astype(np.uint16)).argsort(
        kind="stable"
    )
    for shift in range(16, int(symbols.max()).bit_length(), 16):
        order = order[
            (symbols >> shift).astype(np.uint16)[order].argsort(kind="stable")
        ]
    return symbols[order], order


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, substring_order: np.ndarray
) -> np.ndarray:
    """Return the reduced text: the rank of each LMS substring, which spans from one LMS position to the next."""
    lms_indices = np.full(len(text), -1, np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    order = lms_indices[substring_order]
    order = order[order >= 0]
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=len(text) - 1)[order] + 1
    lcp_lengths = _common_prefix_lengths(text, starts[1:], starts[:-1], lengths[1:])
    differs_from_prev = (lengths[1:] != lengths[:-1]) | (lcp_lengths < lengths[1:])
    ranks = np.empty(len(lms_positions), np.int32)
    ranks[order] = lengths_to_offsets(differs_from_prev)
    return ranks


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limit: np.ndarray | int
) -> np.ndarray:
    """Return the LCP length of each suffix pair, comparing eight bytes at a time until a mismatch or `limit` is reached."""
    chunks = read_uint64_windows(text)
    symbol_bits = 8 * text.itemsize

    def count_matching_symbols(
        left_starts: np.ndarray, right_starts: np.ndarray
    ) -> np.ndarray:
        diff_bits = chunks[left_starts] ^ chunks[right_starts]
        return np.bitwise_count(~diff_bits & (diff_bits - 1)) // symbol_bits

    step = 64 // symbol_bits
    limit = np.broadcast_to(limit, len(left))
    lengths = count_matching_symbols(left, right).astype(np.int32)
    active_pairs = np.flatnonzero((lengths == step) & (limit > step))
    offset = step
    while len(active_pairs):
        match_counts = count_matching_symbols(
            left[active_pairs] + offset, right[active_pairs] + offset
        )
        lengths[active_pairs] += match_counts
        offset += step
        active_pairs = active_pairs[
            (match_counts == step) & (limit[active_pairs] > offset)
        ]
    return lengths
