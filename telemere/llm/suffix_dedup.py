"""Exact substring deduplication across documents, using one suffix array per shard."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from telemere.llm.arrays import concat_ranges, run_offsets, lengths_to_segment_ids
from telemere.llm.shards import (
    DedupStrategy,
    Shard,
    TaskSizeLimits,
    remove_duplicate_spans,
    group_spans_by_text,
    remove_byte_ranges,
)
from telemere.llm.suffix_arrays import (
    concatenate_sequences,
    build_plcp_array,
    build_suffix_array,
)
from telemere.llm.texts import Texts, TextUnits, split_bytes


def remove_repeated_bytes(
    docs_df: DataFrame,
    min_bytes: int = 50,
    size_limits: TaskSizeLimits = TaskSizeLimits(),
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that also occurs in a document with a smaller id.

    `text` is replaced by `n_bytes`, `removed` (maximal spans as start and exclusive end) and `kept`, which is binary
    because a span can end inside a character. Substrings are matched against the original input and never cross
    document boundaries. Duplicates within a document or between rows with the same id are retained, as is any text
    shorter than `min_bytes`. Null text is treated as empty, and null ids rank after all non-null ids.
    Empty input returns no rows. Other columns pass through unless an output column has the same name.
    """
    return remove_duplicate_spans(
        docs_df,
        _ByteRemoval(window=min_bytes, anchor=max(min_bytes * 2 // 5, 1)),
        size_limits,
    )


class _ByteRemoval(DedupStrategy):
    unit_bytes = 1
    result_schema = (
        "n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    )

    def units_of(self, texts: Texts) -> TextUnits:
        return split_bytes(texts)

    def find(self, shard: Shard) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        text, offsets = concatenate_sequences(
            shard.fragments.codes(), shard.fragments.offsets
        )
        min_doc_ids = self._earliest_owners(
            text, np.repeat(shard.owners, np.diff(offsets))
        )

        window_counts = shard.fragments.counts[shard.held] - self.window + 1
        occurrence_ids = lengths_to_segment_ids(window_counts)
        positions = concat_ranges(offsets[shard.held], window_counts)
        duplicates = np.flatnonzero(
            min_doc_ids[positions] < shard.doc_ids[occurrence_ids]
        )
        # Gaps and islands: this key stays constant only across consecutive windows of the same occurrence.
        runs = run_offsets(
            duplicates - np.arange(len(duplicates)) + occurrence_ids[duplicates]
        )
        first_windows = duplicates[runs[:-1]]
        matched_ids = occurrence_ids[first_windows]
        return (
            matched_ids,
            positions[first_windows] - offsets[shard.held[matched_ids]],
            np.diff(runs) + self.window - 1,
        )

    def _earliest_owners(self, text: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Return, for each position, the minimum document id among the suffixes that start with the same window."""
        suffix_array = build_suffix_array(text)
        is_group_start = np.append(
            (build_plcp_array(text, suffix_array) < self.window)[suffix_array], True
        )
        non_singletons = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        positions = suffix_array[non_singletons]
        group_starts = np.flatnonzero(is_group_start[non_singletons])
        doc_ids[positions] = np.repeat(
            np.minimum.reduceat(doc_ids[positions], group_starts),
            np.diff(group_starts, append=len(positions)),
        )
        return doc_ids

    def cut(
        self, units: TextUnits, starts: np.ndarray, ends: np.ndarray
    ) -> dict[str, pa.Array]:
        retained_bytes = remove_byte_ranges(units.texts, starts, ends).to_binary()
        return {
            "n_bytes": pa.array(units.counts),
            "removed": group_spans_by_text(units, starts, ends),
            "kept": retained_bytes,
        }
