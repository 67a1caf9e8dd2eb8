"""Store a batch of texts as one UTF-8 byte array, and split it into bytes, words or lines."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from telemere.llm.arrays import (
    GOLDEN_RATIO_64,
    read_uint64_windows,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_segment_ids,
    segment_sums,
)

# An index takes eight times the memory of the byte it points to, so excerpts are gathered in batches of this size.
_EXCERPTS_PER_STEP = 2048


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one contiguous buffer. Text i is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Create a view of a string or binary column. The column must not contain nulls."""
        array = column.cast(pa.large_binary())
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        _, offset_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_binary(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_strings(self) -> pa.Array:
        return self.to_binary().view(pa.large_string())

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Extract the given byte ranges of `data`, one text per range."""
        lengths = ends - starts
        batches = (
            slice(start, start + _EXCERPTS_PER_STEP)
            for start in range(0, len(starts) + 1, _EXCERPTS_PER_STEP)
        )
        parts = [
            self.data[concat_ranges(starts[batch], lengths[batch])] for batch in batches
        ]
        return Texts(np.concatenate(parts), lengths_to_offsets(lengths))

    def distinct(self) -> tuple[Texts, np.ndarray]:
        """Return the distinct texts in order of first occurrence, and each input text's index into them."""
        encoded = self.to_binary().dictionary_encode()
        return Texts.of(encoded.dictionary), encoded.indices.to_numpy()

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return segment_sums(mask, self.offsets)

    def is_blank(self) -> np.ndarray:
        """Return a mask of ASCII whitespace: space and the control characters from tab to carriage return."""
        return (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))

    def is_character_start(self) -> np.ndarray:
        return (self.data & 0xC0) != 0x80


@dataclass(frozen=True)
class TextUnits:
    """Ordered spans of texts. Unit j is `texts.data[starts[j]:ends[j]]`, and the units of text i start at `offsets[i]`."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between(cls, texts: Texts, is_separator: np.ndarray) -> TextUnits:
        """Split each text into maximal runs of non-separator bytes."""
        is_boundary = np.ones(len(is_separator) + 1, bool)
        is_boundary[1:-1] = is_separator[:-1] | is_separator[1:]
        is_boundary[texts.offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & ~is_separator)
        ends = np.flatnonzero(is_boundary[1:] & ~is_separator) + 1
        return cls(texts, starts, ends, np.searchsorted(starts, texts.offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_numbers(self) -> np.ndarray:
        return lengths_to_segment_ids(self.counts)

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the units as zero-based ids. The ids are only valid within this batch."""
        boundaries = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        gaps_and_units = Texts(self.texts.data, boundaries).to_binary()
        return (
            gaps_and_units.take(np.arange(1, len(gaps_and_units), 2))
            .dictionary_encode()
            .indices.to_numpy()
        )

    def codes(self) -> np.ndarray:
        """Return a 64-bit hash of each unit, summed over eight-byte chunks. It depends only on the unit's bytes."""
        chunk_counts = (self.ends - self.starts + 7) >> 3
        offsets = lengths_to_offsets(chunk_counts)
        chunk_indices = concat_ranges(0, chunk_counts)
        values = read_uint64_windows(self.texts.data + 1)[
            np.repeat(self.starts, chunk_counts) + 8 * chunk_indices
        ]
        values[offsets[1:] - 1] <<= (8 * ((self.starts - self.ends) & 7)).view(
            np.uint64
        )
        return np.add.reduceat(
            mix64(values + chunk_indices.view(np.uint64) * GOLDEN_RATIO_64),
            offsets[:-1],
        )


class _ByteUnits(TextUnits):
    def codes(self) -> np.ndarray:
        return self.texts.data


def split_bytes(texts: Texts) -> TextUnits:
    boundaries = np.arange(len(texts.data) + 1, dtype=np.int32)
    return _ByteUnits(texts, boundaries[:-1], boundaries[1:], texts.offsets)


def split_words(texts: Texts) -> TextUnits:
    """Split texts into words on ASCII whitespace, preserving case and punctuation."""
    return TextUnits.between(texts, texts.is_blank())


def split_lines(texts: Texts) -> TextUnits:
    """Split texts into non-empty lines. Only a line feed counts as a line terminator."""
    return TextUnits.between(texts, texts.data == ord("\n"))
