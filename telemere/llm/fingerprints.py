"""Similarity digests based on statistically improbable features (Roussev).

Each 64-byte window is ranked by how rare its entropy is in the corpus. A window that is the rarest in many
neighbourhoods is selected as a feature, and each text's features are inserted into a sequence of small Bloom filters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemere.llm import arrays
from telemere.llm.frames import iter_bounded_slices, apply_in_batches, text_or_empty
from telemere.llm.texts import Texts, TextUnits

WINDOW_BYTES = 64
ENTROPY_CLASSES = 1001
_LOW_ENTROPY_CLASSES = 101
_MIN_VOTES = 16

_FILTER_BITS = 2048
_FEATURES_PER_FILTER = 160
_BITS_PER_FEATURE = 5

# Two filters match if their overlap exceeds the expected overlap by this many standard deviations plus one bit.
_SIGNIFICANCE = 4

# Increase in c * log2(c) when the count c grows by one, in fixed point so that rolling sums are exact.
_COUNTS = np.arange(WINDOW_BYTES + 1)
_ENTROPY_DELTAS = np.diff(
    np.round(_COUNTS * np.log2(np.maximum(_COUNTS, 1)) * 1024)
).astype(np.int32)


@dataclass(frozen=True)
class EntropyRanking:
    """The rank of each entropy class, rarest first. Digests must use the same ranking to be comparable."""

    ranks: np.ndarray


def fit_entropy_ranking(docs: DataFrame) -> EntropyRanking:
    """Rank entropy classes by their frequency in the corpus. Low-entropy windows are uninformative and rank last."""

    def count_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros(ENTROPY_CLASSES + 1, np.int64)
        for batch in batches:
            for rows in iter_bounded_slices(batch["text"]):
                histogram += np.bincount(
                    compute_entropy_classes(Texts.of(batch["text"][rows])),
                    minlength=len(histogram),
                )
        seen_classes = np.flatnonzero(histogram[:ENTROPY_CLASSES])
        yield pa.record_batch(
            {"entropy": seen_classes, "windows": histogram[seen_classes]}
        )

    counts = np.zeros(ENTROPY_CLASSES)
    partition_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_classes, "entropy long, windows long"
    )
    for entropy_class, num_windows in (
        partition_counts.groupBy("entropy").sum("windows").collect()
    ):
        counts[entropy_class] = num_windows
    counts[:_LOW_ENTROPY_CLASSES] = np.inf
    return EntropyRanking(np.argsort(np.argsort(counts, kind="stable")))


def fingerprint(
    docs: DataFrame,
    ranking: EntropyRanking,
    text: str = "text",
    result: str = "fingerprint",
) -> DataFrame:
    """Add the digest of column `text` as the binary column `result`, 256 bytes per Bloom filter. Does not shuffle.

    Identical texts have identical digests. Null or empty text yields an empty digest, and a text shorter than one
    window is treated as a single feature. Longer texts use more filters.
    Empty input returns no rows. Other columns are preserved unless they share the output column's name.
    """
    digests = apply_in_batches(
        lambda batch: _compute_digests(Texts.of(batch), ranking),
        text_or_empty(text),
        "binary",
    )
    return docs.withColumn(result, digests)


def digest_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the fraction of set bits that two digests share, corrected for chance, from 0 to 1.

    Identical digests score 1, even if both are empty. A null digest is treated as empty.
    """

    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist())
        return pa.array(
            [_compare_digests(a or b"", b or b"") for a, b in pairs], pa.float64()
        )

    return compare(first, second)


def compute_entropy_classes(texts: Texts) -> np.ndarray:
    """Return the entropy of the window starting at each byte, in thousandths of the maximum entropy.

    Windows that extend past the end of their text get the sentinel class `ENTROPY_CLASSES`.
    """
    classes = np.empty(len(texts.data), np.int32)
    if len(classes) >= WINDOW_BYTES:
        classes[: 1 - WINDOW_BYTES] = arrays.apply_rolling(
            _rolling_entropy, texts.data, WINDOW_BYTES
        )
    tail_lengths = np.minimum(texts.lengths, WINDOW_BYTES - 1)
    classes[arrays.concat_ranges(texts.offsets[1:] - tail_lengths, tail_lengths)] = (
        ENTROPY_CLASSES
    )
    return classes


def _rolling_entropy(data: np.ndarray) -> np.ndarray:
    """Compute the entropy class of each window by incrementally updating its sum of c * log2(c).

    The update depends on the number of equal bytes that precede a byte entering the window, or follow one leaving it.
    """
    equal_before = np.zeros(len(data), np.uint8)
    equal_after = np.zeros(len(data), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        is_equal = (data[:-distance] == data[distance:]).view(np.uint8)
        equal_before[distance:] += is_equal
        equal_after[:-distance] += is_equal
    deltas = _ENTROPY_DELTAS.take(equal_before)
    deltas[WINDOW_BYTES:] -= _ENTROPY_DELTAS.take(equal_after[:-WINDOW_BYTES])
    max_sum = int(_ENTROPY_DELTAS.sum())
    return (
        (max_sum - np.cumsum(deltas, dtype=np.int32)[WINDOW_BYTES - 1 :])
        * (ENTROPY_CLASSES - 1)
        // max_sum
    )


def _select_features(texts: Texts, ranking: EntropyRanking) -> TextUnits:
    """Select the windows that are the rarest in at least `_MIN_VOTES` neighbourhoods of 64 windows.

    Ties go to the leftmost window. The windows that extend past the end of a text are just enough padding to keep a
    neighbourhood from containing valid windows of two texts.
    """
    ranks = np.append(ranking.ranks, ENTROPY_CLASSES)[compute_entropy_classes(texts)]
    sort_keys = np.concatenate(
        [
            np.full(WINDOW_BYTES - 1, ENTROPY_CLASSES << 32),
            ranks << 32 | np.arange(len(ranks)),
        ]
    )
    min_keys = arrays.apply_rolling(
        lambda values: arrays.rolling_min(values, WINDOW_BYTES), sort_keys, WINDOW_BYTES
    )
    runs = arrays.run_offsets(min_keys)
    selected = min_keys[runs[:-1][np.diff(runs) >= _MIN_VOTES]]
    is_short = (texts.lengths > 0) & (texts.lengths < WINDOW_BYTES)
    starts = np.sort(
        np.append(
            selected[selected >> 32 < ENTROPY_CLASSES] & 0xFFFFFFFF,
            texts.offsets[:-1][is_short],
        )
    )
    ends = np.minimum(
        starts + WINDOW_BYTES,
        texts.offsets[arrays.find_segment_ids(starts, texts.offsets) + 1],
    )
    return TextUnits(texts, starts, ends, np.searchsorted(starts, texts.offsets))


def _compute_digests(texts: Texts, ranking: EntropyRanking) -> pa.Array:
    features = _select_features(texts, ranking)
    hashes = features.codes()
    text_ids = features.text_numbers()
    first_occurrences = np.sort(
        np.unique(hashes + text_ids.view(np.uint64), return_index=True)[1]
    )
    hashes = hashes[first_occurrences]
    text_ids = text_ids[first_occurrences]

    feature_counts = np.bincount(text_ids, minlength=len(texts))
    filter_offsets = arrays.lengths_to_offsets(
        (feature_counts + _FEATURES_PER_FILTER - 1) // _FEATURES_PER_FILTER
    )
    filter_ids = (
        filter_offsets[text_ids]
        + arrays.concat_ranges(0, feature_counts) // _FEATURES_PER_FILTER
    )
    bits = np.zeros((filter_offsets[-1], _FILTER_BITS), bool)
    for _ in range(_BITS_PER_FEATURE):
        hashes, bit_positions = np.divmod(hashes, _FILTER_BITS)
        bits[filter_ids, bit_positions] = True
    return (
        Texts(np.packbits(bits), filter_offsets * (_FILTER_BITS // 8))
        .to_binary()
        .cast(pa.binary())
    )


def _compare_digests(first: bytes, second: bytes) -> float:
    """Score two digests. All matches of a filter are summed, because insertions shift features into the next filter."""
    if first == second or not (first and second):
        return float(first == second)
    left, right = (
        np.frombuffer(digest, np.uint64).reshape(-1, _FILTER_BITS // 64)
        for digest in (first, second)
    )
    left_bits, right_bits = (
        np.bitwise_count(filters).sum(axis=1, dtype=float) for filters in (left, right)
    )
    matched_left = 0.0
    matched_right = np.zeros(len(right))
    for bloom_filter, set_bits in zip(left, left_bits):
        expected_overlap = set_bits * right_bits / _FILTER_BITS
        excess = np.bitwise_count(right & bloom_filter).sum(axis=1) - expected_overlap
        stddev = np.sqrt(
            expected_overlap
            * (1 - set_bits / _FILTER_BITS)
            * (1 - right_bits / _FILTER_BITS)
        )
        max_overlap = np.minimum(set_bits, right_bits)
        matched = (
            (excess > _SIGNIFICANCE * stddev + 1)
            * max_overlap
            * excess
            / (max_overlap - expected_overlap)
        )
        matched_left += min(matched.sum(), set_bits)
        matched_right += matched
    return float(
        (matched_left + np.minimum(matched_right, right_bits).sum())
        / (left_bits.sum() + right_bits.sum())
    )
