"""Word-level substring deduplication: remove passages that occur in an earlier document, using per-shard FM-indexes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from telemere.llm.arrays import lengths_to_offsets, concat_ranges, find_segment_ids
from telemere.llm.fm_index import FMIndex
from telemere.llm.shards import (
    DedupStrategy,
    Shard,
    TaskSizeLimits,
    remove_duplicate_spans,
    group_spans_by_text,
    remove_byte_ranges,
)
from telemere.llm.texts import Texts, TextUnits, split_words

# A word-level index is several times smaller than a byte-level index of the same text, so shards can be larger.
_WORD_SIZE_LIMITS = TaskSizeLimits(shard_bytes=12 << 20)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    size_limits: TaskSizeLimits = _WORD_SIZE_LIMITS,
) -> DataFrame:
    """Remove every sequence of `min_words` consecutive words that also occurs in a document with a smaller id.

    `text` is replaced by the remaining text, with its whitespace preserved. `n_words` is the original word count, and
    `removed` lists the maximal removed spans as end-exclusive word offsets. Words must match exactly, but whitespace
    between them is ignored. Duplicates are detected on the original input. Repeats within a document or between rows
    with the same id are kept, as is any text shorter than `min_words` words. Null text is treated as empty, and null
    ids sort after all other ids.
    Empty input returns no rows. Other columns are passed through unless an output column has the same name.
    """
    return remove_duplicate_spans(
        docs,
        _WordDedupStrategy(window=min_words, anchor=max(min_words // 6, 1)),
        size_limits,
    )


class _WordDedupStrategy(DedupStrategy):
    unit_bytes = 6
    result_schema = (
        "text string, n_words long, removed array<struct<start: long, end: long>>"
    )

    def units_of(self, texts: Texts) -> TextUnits:
        return split_words(texts)

    def find(self, shard: Shard) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Permute the ids: first-occurrence order gives long ascending runs, which induced sorting handles word by word.
        word_ids = shard.fragments.numbers()
        permuted_ids = (
            np.random.default_rng(0)
            .permutation(word_ids.max() + 1)
            .astype(np.int32)[word_ids]
        )
        index = FMIndex(permuted_ids, shard.fragments.offsets, shard.owners)

        word_counts = shard.fragments.counts[shard.held]
        queries = permuted_ids[
            concat_ranges(shard.fragments.offsets[shard.held], word_counts)
        ]
        offsets = lengths_to_offsets(word_counts)
        match_lengths = index.matching_statistics(
            queries, offsets, shard.doc_ids, self.window
        )
        # Skip matches that are shorter than the previous one, since they are just its suffix.
        starts = np.flatnonzero(
            (match_lengths >= self.window) & (np.diff(match_lengths, prepend=0) >= 0)
        )
        occurrences = find_segment_ids(starts, offsets)
        return occurrences, starts - offsets[occurrences], match_lengths[starts]

    def cut(
        self, units: TextUnits, starts: np.ndarray, ends: np.ndarray
    ) -> dict[str, pa.Array]:
        """Remove each span with its leading whitespace, and also its trailing whitespace if it starts the text."""
        texts = units.texts
        text_indices = find_segment_ids(starts, units.offsets)
        at_text_start = starts == units.offsets[text_indices]
        at_text_end = ends == units.offsets[text_indices + 1]
        next_word_starts = np.where(
            at_text_end,
            texts.offsets[text_indices + 1],
            units.starts.take(ends, mode="clip"),
        )
        byte_starts = np.where(
            at_text_start, texts.offsets[text_indices], units.ends[starts - 1]
        )
        deduplicated_texts = remove_byte_ranges(
            texts,
            byte_starts,
            np.where(at_text_start, next_word_starts, units.ends[ends - 1]),
        )
        removed_spans = group_spans_by_text(units, starts, ends)
        return {
            "text": deduplicated_texts.to_strings(),
            "n_words": pa.array(units.counts),
            "removed": removed_spans,
        }
