"""Vectorized NumPy helpers for processing a batch of texts as a single flat array."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_CACHE_CHUNK_SIZE = 1 << 15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_segment_ids(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the ID of the segment that contains each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum `values` per segment. The segments must cover `values`; empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort spans and merge those that overlap or are adjacent within the same segment."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (
        np.diff(find_segment_ids(starts, offsets)) > 0
    )
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def odd_constants(count: int) -> np.ndarray:
    """Generate `count` deterministic, pseudorandom odd 64-bit integers."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64) | 1


def rolling_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of `width` codes by repeatedly doubling the window width."""
    hashes, current_width = codes.astype(np.uint64), 1
    for multiplier in odd_constants((width - 1).bit_length()):
        step = min(current_width, width - current_width)
        hashes = hashes[:-step] * multiplier + hashes[step:]
        current_width += step
    return mix64(hashes + GOLDEN_RATIO_64)


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def apply_rolling(
    func: Callable[[np.ndarray], np.ndarray], values: np.ndarray, width: int
) -> np.ndarray:
    """Apply `func`, which returns one result per window, to overlapping chunks that fit in the CPU cache."""
    starts = range(0, max(len(values) - width + 1, 1), _CACHE_CHUNK_SIZE)
    return np.concatenate(
        [
            func(values[start : start + _CACHE_CHUNK_SIZE + width - 1])
            for start in starts
        ]
    )


def read_uint64_windows(values: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each element as a little-endian uint64, zero-padding past the end."""
    padded = np.concatenate([values, np.zeros(8, values.dtype)])
    return np.ndarray(len(values) + 1, "<u8", padded, strides=padded.strides)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flattened values of a list column."""
    array = column.combine_chunks()
    return (
        lengths_to_offsets(array.value_lengths().to_numpy()),
        array.flatten().to_numpy(),
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
