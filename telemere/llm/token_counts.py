"""Count tokens per document without storing the token ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from telemere.llm.arrays import run_offsets, segment_sums
from telemere.llm.frames import iter_bounded_slices, apply_in_batches, text_or_empty
from telemere.llm.texts import Texts
from telemere.llm.tokenizing import encode, find_safe_split_points, broadcast_tokenizer


def count_tokens(
    docs_df: DataFrame,
    tokenizer_path: str,
    piece_bytes: int = 8192,
    batch_bytes: int = 65536,
) -> DataFrame:
    """Add `n_tokens`, the token count of the full text without added special tokens. Requires no shuffle.

    Long texts are split at a safe split point roughly every `piece_bytes` and encoded in batches of `batch_bytes`,
    so tokenizer memory does not scale with the longest document. A span with no safe split point is encoded whole.
    Neither size affects the counts. Null or empty text has 0 tokens, and each row is counted independently.
    Empty input returns no rows. Other columns pass through unless an output column has the same name.
    """
    tokenizer = broadcast_tokenizer(docs_df.sparkSession, tokenizer_path)

    def count_batch_tokens(batch: pa.Array) -> pa.Array:
        texts = Texts.of(batch)
        split_points = find_safe_split_points(texts)
        split_points = np.union1d(
            split_points[run_offsets(split_points // piece_bytes)[:-1]], texts.offsets
        )
        pieces = Texts(texts.data, split_points).to_strings()
        counts = np.zeros(len(pieces), np.int64)
        for batch_slice in iter_bounded_slices(pieces, batch_bytes):
            counts[batch_slice] = [
                len(encoding)
                for encoding in encode(tokenizer.value, pieces[batch_slice].to_pylist())
            ]
        return pa.array(
            segment_sums(counts, np.searchsorted(split_points, texts.offsets))
        )

    return docs_df.withColumn(
        "n_tokens", apply_in_batches(count_batch_tokens, text_or_empty(), "long")
    )
